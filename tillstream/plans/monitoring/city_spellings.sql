WITH spellings AS (
    SELECT
        city,
        count(*) AS events,
        replace(lower(nfc_normalize(trim(city, ' '))), 'ß', 'ss') AS plain_name
    FROM spark_order_events
    WHERE trim(city, ' ') != ''
    GROUP BY city
)
SELECT city, events, first(city) OVER (PARTITION BY plain_name ORDER BY events DESC, city) AS usual_city
FROM spellings
