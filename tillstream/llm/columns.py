"""Column expressions over a corpus's ``doc_id`` and ``text``."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace characters that delimit words.
WHITE_SPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII text uses ``lower``, which matches ``translate`` but is much faster."""
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def row_key() -> Column:
    """Build a composite key that identifies a row even if ids are null or reused. Only duplicate rows share it."""
    return F.struct("doc_id", F.xxhash64(text_or_empty()).alias("text_hash")).alias(
        "row_key"
    )
