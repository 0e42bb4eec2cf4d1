"""Detect credentials and distinguish live secrets from examples by how widely they are shared.

Regular expressions find candidates. A value that appears under many owners is assumed to be copied
from documentation, while a value with a single owner is probably live, regardless of its repository
count. Values are hashed in the task that reads the text, so no secret reaches a shuffle or checkpoint.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.llm.columns import text_or_empty
from tillstream.operators.joins import lookup_join
from tillstream.workspace import MeasuredFrame, materialize_to_parquet


@dataclass(frozen=True)
class Detector:
    """Detection rule: capture ``group`` of ``pattern`` is the secret value, and ``least`` is its minimum length."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    base: bool = False


# Credential patterns. The vendor prefixes are those published by the issuers for secret scanners.
DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
        base=True,
    ),
    Detector("access", "AKIA[A-Z0-9]{16,}", base=True),
    Detector("hex", "[0-9a-f]{24,}", base=True),
    Detector(
        "vendor",
        r"(?<![\w-])(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[\w-]{20,}",
    ),
    Detector("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Detector("bearer", r"Bearer\x20([\w.~+/=-]{20,})", group=1),
    Detector("url_password", r"://[^\s:/@]++:([^\s/@]{6,}+)@", group=1),
    Detector(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----([A-Za-z0-9+/=\s]{40,}+)-----END [A-Z ]{0,20}PRIVATE KEY-----",
        group=1,
    ),
)

BASE_KINDS = tuple(detector.kind for detector in DETECTORS if detector.base)

# Matches placeholder values: common dummy keywords, template variables or a repeated character.
_PLACEHOLDER = r"(?i)example|sample|dummy|change_?me|placeholder|redacted|your[_-]|^password$|^[$<{]|x{6}|^(.)\1{5}"


def scan_secrets(
    docs: DataFrame,
    repository: str = "doc_id",
    owner: str = "source",
    example_owners: int = 3,
    example_repositories: int = 10,
) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans``, sorted by start offset, then by ``DETECTORS`` order.

    ``repository`` and ``owner`` are column names; null counts as a distinct value in both. Each span has
    ``kind``, ``start`` and exclusive ``end`` offsets in code points, ``base``, ``value_sha256``, corpus-wide
    distinct counts of the value's ``repositories`` and ``owners``, and a ``verdict``:

    * ``example`` if the value has at least ``example_owners`` owners, or multiple owners and at least
      ``example_repositories`` repositories;
    * otherwise ``placeholder`` if it matches the placeholder pattern;
    * otherwise ``live``.

    Base kinds are always reported; other kinds are reported only if live. Matches of the same kind are
    leftmost and non-overlapping. Null or empty text has no spans. Duplicate rows each get their spans
    without inflating the counts. Texts are scanned in full, extra columns are ignored, and empty input
    produces empty output.
    """
    matches = F.concat(
        *(
            _extract_matches(text_or_empty(), detector_id, detector)
            for detector_id, detector in enumerate(DETECTORS)
        )
    )
    scanned = docs.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.col(repository).alias("repository"),
        F.col(owner).alias("owner"),
        matches.alias("matches"),
    )
    rows = materialize_to_parquet(scanned).frame
    candidates = materialize_to_parquet(_locate_matches(rows)).frame

    is_example = f"owners >= {example_owners} OR owners > 1 AND repositories >= {example_repositories}"
    verdict_expr = f"CASE WHEN {is_example} THEN 'example' WHEN placeholder THEN 'placeholder' ELSE 'live' END"
    classified = lookup_join(
        candidates,
        _count_value_occurrences(candidates),
        ["digest"],
        keys_from=candidates,
    )
    classified = classified.withColumn("verdict", F.expr(verdict_expr))
    span_expr = "struct(kind, start, end, base, lower(hex(digest)) AS value_sha256, repositories, owners, verdict)"
    reported_spans_expr = f"collect_list(IF(base OR verdict = 'live', struct(start, detector, {span_expr} AS span), NULL))"
    findings = classified.groupBy("row").agg(
        F.expr(f"sort_array({reported_spans_expr}).span AS spans")
    )
    return rows.join(findings, "row", "left").selectExpr(
        "doc_id", "coalesce(spans, array()) AS spans"
    )


def _extract_matches(text: Column, detector_id: int, detector: Detector) -> Column:
    """Extract all matches, including invalid ones. ``advance`` is the length of the match plus the preceding gap."""
    full_matches = F.regexp_extract_all(text, F.lit(detector.pattern), 0).alias("whole")
    values = F.regexp_extract_all(text, F.lit(detector.pattern), detector.group).alias(
        "value"
    )
    gaps = F.split(text, detector.pattern).alias("gap")

    def build_match_struct(match: Column) -> Column:
        return F.struct(
            F.lit(detector_id).alias("detector"),
            F.lit(detector.kind).alias("kind"),
            F.lit(detector.base).alias("base"),
            (F.length(match["gap"]) + F.length(match["whole"])).alias("advance"),
            F.length(match["whole"]).alias("length"),
            (F.length(match["value"]) >= detector.least).alias("passes"),
            F.unhex(F.sha2(match["value"], 256)).alias("digest"),
            match["value"].rlike(_PLACEHOLDER).alias("placeholder"),
        )

    matches = F.filter(
        F.arrays_zip(full_matches, values, gaps),
        lambda match: match["whole"].isNotNull(),
    )
    return F.when(
        text.rlike(detector.pattern), F.transform(matches, build_match_struct)
    ).otherwise(F.array())


def _locate_matches(rows: DataFrame) -> DataFrame:
    """Return one row per valid match. Spark regexes return no offsets, so use a running sum of ``advance``."""
    matches = rows.select(
        "row", "repository", "owner", F.posexplode("matches").alias("number", "match")
    )
    running_window = (
        Window.partitionBy("row", "detector")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_end = (
        matches.select("*", "match.*")
        .drop("match")
        .withColumn("end", F.sum("advance").over(running_window))
    )
    valid_matches = with_end.where("passes").withColumn(
        "start", F.col("end") - F.col("length")
    )
    return valid_matches.drop("number", "advance", "length", "passes")


def _count_value_occurrences(candidates: DataFrame) -> MeasuredFrame:
    """Compute exact repository and owner counts per value, aggregating in stages to spread hot keys across tasks."""
    occurrences = candidates.select("digest", "owner", "repository").distinct()
    by_owner = occurrences.groupBy("digest", "owner").count()
    return materialize_to_parquet(
        by_owner.groupBy("digest").agg(
            F.sum("count").alias("repositories"), F.count("*").alias("owners")
        )
    )
