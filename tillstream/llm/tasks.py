"""Arrow helpers for passing rows between Spark and the NumPy code that runs inside its tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Target bytes of text that a task processes at a time. A single long document can exceed this.
_CHUNK_BYTES = 1 << 20

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_texts(
    docs: DataFrame,
    compute: Callable[[list[str]], Sequence],
    schema: str,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns followed by the computed ``schema`` columns, which replace any of the same name.

    ``compute`` takes a chunk of texts and returns one sequence of values per new column. Each task
    has its own copy of it. There is no shuffle, and ``text`` is sent to Python only once even if it is in ``keep``.
    """
    _set_default_batch_size(docs.sparkSession)
    new_fields = StructType.fromDDL(schema)
    arrow_types = [to_arrow_type(field.dataType) for field in new_fields]
    passthrough_cols = [name for name in keep if name.lower() not in new_fields.names]
    output_cols = [*passthrough_cols, *new_fields.names]
    input_cols = (
        passthrough_cols if "text" in passthrough_cols else [*passthrough_cols, "text"]
    )
    column_order = [*range(len(passthrough_cols)), input_cols.index("text")]

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for passthrough_arrays, texts in iter_text_chunks(
            batch.select(column_order) for batch in batches
        ):
            computed = [
                pa.array(values, dtype)
                for values, dtype in zip(compute(texts), arrow_types, strict=True)
            ]
            yield pa.record_batch([*passthrough_arrays, *computed], names=output_cols)

    columns = [F.col("`" + name.replace("`", "``") + "`") for name in input_cols]
    input_df = docs.select(
        *(column.alias(f"input_{i}") for i, column in enumerate(columns))
    )
    return input_df.mapInArrow(
        map_batches,
        StructType([*(docs.schema[name] for name in passthrough_cols), *new_fields]),
    )


def _set_default_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few chunks, unless the session already has a batch size configured.

    Each task holds several off-heap copies of a batch, and by default a batch grows to 64 MB.
    Spark reads the setting only when a job runs, so it has to stay set. It does not affect results.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(4 * _CHUNK_BYTES))


def iter_text_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list[pa.Array], list[str]]]:
    """Yield small ``(other_columns, texts)`` chunks from batches whose last column is nullable UTF-8 text."""
    for batch in batches:
        offsets = np.cumsum(
            pc.binary_length(batch.columns[-1]).fill_null(0).to_numpy(), dtype=np.int64
        )
        starts = np.unique(offsets // _CHUNK_BYTES, return_index=True)[1].tolist()
        for start, end in pairwise([*starts, batch.num_rows]):
            *others, texts = batch.slice(start, end - start).columns
            yield others, [
                (text or b"").decode(errors="replace")
                for text in texts.cast(pa.large_binary()).to_pylist()
            ]


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), dtype="<u4")


def to_unit_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of non-zero vectors of equal dimension to L2-normalized float64 rows."""
    points = (
        pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1).astype(np.float64)
    )
    points /= np.abs(points).max(axis=1, keepdims=True)
    # ``cumsum`` adds in the same order as Spark's ``aggregate``, so the results are bit-identical.
    return points / np.sqrt(np.square(points).cumsum(axis=1)[:, -1:])


def to_list_array(values: np.ndarray, lengths: Sequence[int]) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )
