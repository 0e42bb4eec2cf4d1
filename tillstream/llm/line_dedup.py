"""Line-level deduplication to remove boilerplate shared by many documents.

``LineIndex`` stores each line's document frequency in sorted runs of line hashes, like an LSM tree.
Each new batch is filtered against the existing runs with a sort-merge anti join, skipping lines already
known to be common, and is written as a new run. A full level is compacted into one run at the next
level, so both the number of runs read per batch and the number of rewrites per hash are logarithmic.

Runs are stored as bucketed, sorted Parquet, so Spark can join and merge them without a shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.files import FolderAllocator
from tillstream.llm.columns import WHITE_SPACE, ascii_lower, row_key, text_or_empty
from tillstream.operators.joins import lookup_join
from tillstream.session import shuffle_partitions
from tillstream.workspace import materialize_to_parquet, create_run_folder


def drop_common_lines(
    docs: DataFrame, min_documents: int = 10, batches: int = 3
) -> DataFrame:
    """Remove every line whose normalized form appears in at least ``min_documents`` documents.

    The corpus is loaded into a new index in ``batches`` batches, which reduces the size of each shuffle
    without affecting the result. See ``LineIndex.strip`` for the output columns.
    """
    index = LineIndex(
        docs.sparkSession, create_run_folder(docs.sparkSession), min_documents
    )
    hashed = materialize_to_parquet(line_hashes(docs)).frame
    for batch_id in range(batches):
        index.add(
            hashed.where(F.pmod(F.xxhash64("row_key"), F.lit(batches)) == batch_id),
            batch_id,
        )
    return index.strip(docs, hashed)


def line_hashes(docs: DataFrame) -> DataFrame:
    """Return each row's ``row_key`` and the 128-bit ``hashes`` of its normalized lines, null for blank lines.

    Text is split on line feeds. Lines are normalized by trimming whitespace and lowercasing A-Z.
    """
    lines = F.split(ascii_lower(text_or_empty()), "\n")
    keys = F.transform(lines, lambda line: F.btrim(line, F.lit(WHITE_SPACE)))
    return docs.select(
        row_key(),
        F.transform(keys, lambda key: F.when(key != "", F.unhex(F.md5(key)))).alias(
            "hashes"
        ),
    )


@dataclass(frozen=True)
class IndexSegment:
    """Metadata for a sorted run that holds the counts for batches ``first`` through ``last``."""

    first: int
    last: int
    level: int
    buckets: int
    min_documents: int
    folder: str


class LineIndex:
    """Single-writer index of document counts per line, persisted in ``folder`` across Spark applications.

    Counts are exact below ``min_documents`` and may saturate at that threshold. Every row counts as a
    document, including duplicate rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_documents: int = 10,
        runs_per_level: int = 2,
    ):
        if runs_per_level < 2:
            raise ValueError("A level must hold at least two runs")
        self._spark = spark
        self._files = FolderAllocator(spark, f"{folder}/data")
        self._folder = self._files.absolute(folder)
        self._min_documents = min_documents
        self._runs_per_level = runs_per_level
        self.runs = self._stored_runs()
        if any(run.min_documents < min_documents for run in self.runs):
            raise ValueError(
                f"The index in {folder} has not counted as far as {min_documents} documents"
            )
        self._buckets = self.runs[0].buckets if self.runs else shuffle_partitions(spark)

    def add(self, hashed: DataFrame, batch_id: int) -> None:
        """Add a batch of ``line_hashes`` to the index. Batch ids increase from 0; replayed batches are ignored."""
        next_batch_id = self.runs[-1].last + 1 if self.runs else 0
        if batch_id >= next_batch_id:
            lines = hashed.selectExpr(
                "explode(array_distinct(transform(hashes, line -> hex(line)))) AS line"
            )
            counts = (
                lines.dropna()
                .groupBy(F.unhex("line").alias("line"))
                .agg(F.count("*").alias("documents"))
            )
            for run in self.runs:
                counts = counts.join(
                    self._common(self._read(run)).hint("merge"), "line", "left_anti"
                )
            self.runs.append(self._write(counts, next_batch_id, batch_id, level=0))
        self._compact()

    def common_lines(self) -> DataFrame:
        """Return the ``line`` hashes that appear in at least ``min_documents`` documents."""
        return self._common(self._merged(self.runs))

    def strip(self, docs: DataFrame, hashed: DataFrame) -> DataFrame:
        """Remove the lines currently known to be common from ``docs``, given their ``line_hashes``.

        All rows are preserved. ``text`` is rewritten, and ``n_lines`` (the original count) and ``n_dropped``
        are added, replacing any columns with those names. Null or empty text counts as one empty line. Blank
        lines are never removed, and a text with all its lines removed becomes empty. Duplicate rows and null
        ids get no special handling, text length is unlimited, and empty input produces empty output.
        """
        line_positions = hashed.select(
            "row_key", F.posexplode("hashes").alias("place", "line")
        ).dropna(subset="line")
        matches = lookup_join(
            line_positions,
            materialize_to_parquet(self.common_lines()),
            ["line"],
            keys_from=line_positions,
        )
        positions_to_drop = materialize_to_parquet(
            matches.groupBy("row_key").agg(F.collect_set("place").alias("dropped"))
        )

        joined = docs.select(F.struct("*").alias("row"), row_key()).join(
            positions_to_drop.for_join(), "row_key", "left"
        )
        with_lines = joined.selectExpr(
            "row", "dropped", r"split(coalesce(row.text, ''), '\n') AS lines"
        )
        kept_lines_expr = "transform(array_except(sequence(0, size(lines) - 1), dropped), place -> lines[place])"
        output_exprs = {
            "text": rf"IF(dropped IS NULL, coalesce(row.text, ''), array_join({kept_lines_expr}, '\n'))",
            "n_lines": "bigint(size(lines))",
            "n_dropped": "bigint(coalesce(array_size(dropped), 0))",
        }
        updated_row = reduce(
            lambda acc, name: acc.withField(name, F.expr(output_exprs[name])),
            output_exprs,
            F.col("row"),
        )
        return with_lines.select(updated_row.alias("row")).select("row.*")

    def _compact(self) -> None:
        merge_factor = self._runs_per_level
        while (
            len(to_merge := self.runs[-merge_factor:]) == merge_factor
            and to_merge[0].level <= to_merge[-1].level
        ):
            self.runs[-merge_factor:] = [
                self._write(
                    self._merged(to_merge),
                    to_merge[0].first,
                    to_merge[-1].last,
                    to_merge[-1].level + 1,
                )
            ]
            for run in to_merge:
                self._files.discard(run.folder)

    def _common(self, counts: DataFrame) -> DataFrame:
        return counts.where(F.col("documents") >= self._min_documents).select("line")

    def _merged(self, runs: Sequence[IndexSegment]) -> DataFrame:
        """Sum the counts across ``runs``, newest first so that only the small partial sums are shuffled.

        Uses joins because Spark 4.1 treats a union of bucketed scans as bucketed and aggregates each scan separately.
        """
        if not runs:
            return self._spark.range(0).selectExpr(
                "binary(NULL) AS line", "id AS documents"
            )
        merged = self._read(runs[-1])
        for run in reversed(runs[:-1]):
            joined = merged.join(
                self._read(run).toDF("line", "earlier").hint("merge"), "line", "full"
            )
            merged = joined.selectExpr(
                "line", "coalesce(documents, 0) + coalesce(earlier, 0) AS documents"
            )
        return merged

    def _write(
        self, counts: DataFrame, first_batch_id: int, last_batch_id: int, level: int
    ) -> IndexSegment:
        """Write a run's data, followed by its commit marker."""
        run = IndexSegment(
            first_batch_id,
            last_batch_id,
            level,
            self._buckets,
            self._min_documents,
            self._files.new_name(),
        )
        writer = (
            counts.repartition(run.buckets, "line")
            .write.bucketBy(run.buckets, "line")
            .sortBy("line")
        )
        with self._table_name() as table:
            writer.saveAsTable(
                table, format="parquet", path=f"{self._folder}/data/{run.folder}"
            )
        self._files.write_new_text(
            f"{self._folder}/runs/{first_batch_id}-{last_batch_id}",
            json.dumps(asdict(run)),
        )
        return run

    def _read(self, run: IndexSegment) -> DataFrame:
        location = f"{self._folder}/data/{run.folder}".replace("\\", "\\\\").replace(
            "'", "\\'"
        )
        with self._table_name() as table:
            self._spark.sql(
                f"CREATE TABLE {table} (line BINARY, documents BIGINT) USING parquet "
                f"CLUSTERED BY (line) SORTED BY (line) INTO {run.buckets} BUCKETS LOCATION '{location}'"
            )
            return self._spark.table(table)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark only tracks bucketing through the catalog. The table is external, so dropping it keeps its files.
        """
        name = f"line_run_{uuid4().hex}"
        try:
            yield name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {name}")

    def _stored_runs(self) -> list[IndexSegment]:
        """Load the committed runs covering all batches so far, oldest first, preferring the widest batch ranges."""
        markers = [
            name
            for name in self._files.names(f"{self._folder}/runs")
            if name[0].isdigit()
        ]
        batch_ranges = dict(
            sorted(tuple(map(int, name.split("-"))) for name in markers)
        )
        runs, first_batch_id = [], 0
        while first_batch_id in batch_ranges:
            runs.append(
                IndexSegment(
                    **json.loads(
                        self._files.read_text(
                            f"{self._folder}/runs/{first_batch_id}-{batch_ranges[first_batch_id]}"
                        )
                    )
                )
            )
            first_batch_id = runs[-1].last + 1
        return runs
