"""A split-block Bloom filter stored as a table, so it can scale beyond a single machine.

Each value maps to one block of eight 64-bit words and sets one bit in each. The filter is built by
aggregating on block and probed with an equi-join on block.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.files import HadoopFileSystem

_WORD_COLUMNS = [f"word_{index}" for index in range(8)]

# A stored block takes 72 bytes, giving 2.25 bytes per value and a false positive rate of about 0.1%.
_VALUES_PER_BLOCK = 32


@dataclass(frozen=True)
class BloomFilter:
    blocks: DataFrame
    block_count: int

    @classmethod
    def of(cls, df: DataFrame, column: str) -> BloomFilter:
        block_count = max(1, math.ceil(df.count() / _VALUES_PER_BLOCK))
        word_exprs = [
            F.expr(f"bit_or({_bit_mask_sql(index)}) AS {word}")
            for index, word in enumerate(_WORD_COLUMNS)
        ]
        return cls(
            _with_hash_columns(df, column, block_count)
            .groupBy("block")
            .agg(*word_exprs),
            block_count,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BloomFilter:
        metadata = json.loads(
            HadoopFileSystem(spark, path).read_text(f"{path}/_filter.json")
        )
        schema = ", ".join(f"{name} bigint" for name in ["block", *_WORD_COLUMNS])
        return cls(spark.read.schema(schema).parquet(path), metadata["block_count"])

    def save(self, path: str) -> None:
        """Write the filter to a new directory. It cannot be loaded until the write completes."""
        self.blocks.write.parquet(path)
        fs = HadoopFileSystem(self.blocks.sparkSession, path)
        fs.write_new_text(
            f"{path}/_filter.json", json.dumps({"block_count": self.block_count})
        )

    def screen(self, df: DataFrame, column: str, output_column: str) -> DataFrame:
        """Add a boolean ``output_column`` that is false only if the value is definitely not in the filter."""
        all_bits_set = " AND ".join(
            f"({word} & {_bit_mask_sql(index)}) != 0"
            for index, word in enumerate(_WORD_COLUMNS)
        )
        joined_df = _with_hash_columns(df, column, self.block_count).join(
            self.blocks, "block", "left"
        )
        return joined_df.selectExpr(
            *df.columns, f"coalesce({all_bits_set}, false) AS {output_column}"
        )


def _with_hash_columns(df: DataFrame, column: str, block_count: int) -> DataFrame:
    block_sql = f"pmod(xxhash64({column}), {block_count}L) AS block"
    return df.selectExpr("*", block_sql, f"xxhash64('bits', {column}) AS _bits")


def _bit_mask_sql(word_index: int) -> str:
    return f"shiftleft(1L, int(shiftright(_bits, {6 * word_index}) & 63))"
