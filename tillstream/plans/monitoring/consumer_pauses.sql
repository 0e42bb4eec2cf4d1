WITH steps AS (
    SELECT
        consumer_group,
        committed_at AS paused_at,
        lead(committed_at) OVER (PARTITION BY consumer_group ORDER BY committed_at) AS resumed_at,
        max(committed_at) OVER () AS last_commit
    FROM offset_commits
)
SELECT
    consumer_group, paused_at, resumed_at,
    (epoch_us(coalesce(resumed_at, last_commit)) - epoch_us(paused_at)) // 1000000 AS pause_seconds
FROM steps
WHERE coalesce(resumed_at, last_commit) > paused_at + INTERVAL 30 MINUTE
