"""Offset bitmaps stored as 64-bit words.

Offsets are dense, so grouping by ``word`` and aggregating with ``bits`` compresses them up to 64x before
a shuffle, deduplicates them, and distributes even a heavily skewed partition across all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_BITS = 64


def word(offset_col: str) -> Column:
    """Return the index of the bitmap word that contains the offset."""
    return F.shiftright(offset_col, 6)


def bits(offset_col: str, condition: Column | None = None) -> Column:
    """Aggregate offsets into a bitmap word, setting a bit for each offset whose row matches ``condition``."""
    bit = F.expr(f"shiftleft(1L, int({offset_col} & {WORD_BITS - 1}))")
    return F.bit_or(bit if condition is None else F.when(condition, bit).otherwise(0))


def is_bit_set(bitmap_col: str, offset_col: str) -> Column:
    """Check whether the offset's bit is set in its bitmap word. Returns false if the word is null."""
    return F.expr(f"getbit({bitmap_col}, int({offset_col} & {WORD_BITS - 1})) <=> 1")
