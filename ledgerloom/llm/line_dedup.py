"""Remove boilerplate lines that appear in many documents, such as menus, notices and footers.

The hashes of all lines seen so far are stored in sorted runs, each hash in exactly one. A new batch is sort-merge
anti-joined against the runs. The remaining hashes are new: each is assigned to the largest `doc_id` in the batch
that contains it, and they are written as the next run. Every other line in the batch is a duplicate and is written
to `repeats`. As in an LSM tree, runs start at level 0 and a full level is compacted into one run on the next level,
so the number of runs is logarithmic and a hash is rewritten once per level.

Each run has a table in `tallies` that counts, per hash, the documents in its batches that contain a duplicate.
These counts are compacted with their runs, so cleaning a batch reads only its own duplicates and a few count
tables, regardless of how many batches came before.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import chain, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    btrim,
    col,
    collect_list,
    count_distinct,
    get,
    length,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    unhex,
)
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.functions.columns import (
    alias_columns,
    coalesce_empty_array,
    or_empty_text,
)
from ledgerloom.llm.staging import staging, materialize_if_absent
from ledgerloom.llm.tables import deduplicate_by_id
from ledgerloom.llm.text import ascii_lower
from ledgerloom.operators.grouping import union_all
from ledgerloom.operators.joins import lookup_join
from ledgerloom.plans.broadcast import SizedDataFrame, measure
from ledgerloom.plans.lineage import get_checkpoint_dir
from ledgerloom.session import defaults
from ledgerloom.sources.bucketed import (
    SORTED_SCAN_SETTINGS,
    BucketedTable,
    default_bucket_count,
)
from ledgerloom.sources.files import FileSystemClient
from ledgerloom.sources.tables import empty_dataframe
from ledgerloom.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    checkpoint_path,
    start,
)

HASH_BYTES = 16
_WHITE_SPACE = " \t\n\v\f\r"
_LINES_SCHEMA = "hash BINARY, doc_id BIGINT, line INT"
_COUNTS_SCHEMA = "hash BINARY, documents BIGINT"


@dataclass(frozen=True)
class LineDedupRule:
    """Thresholds for line deduplication.

    A line is removed from all but one document if its key has at least `min_length` code points and appears in at
    least `min_documents` documents. The key is the line with ASCII whitespace trimmed and A-Z lowercased.
    """

    min_length: int = 20
    min_documents: int = 3


class _Manifest(NamedTuple):
    """Index metadata: the runs on each level and the duplicates table of each batch."""

    buckets: int
    min_length: int
    levels: list[list[str]]
    batches: dict[str, str]


class LineIndex:
    """An incremental, single-writer index of line hashes in `index_dir`. A level is compacted at `fan_in` runs.

    A line is retained in the first batch that contains it. Each document must appear in only one batch. A batch is
    committed once `_runs.json` lists it, so a failed batch has no effect and re-adding a batch is a no-op.
    """

    def __init__(
        self,
        spark: SparkSession,
        index_dir: str,
        rule: LineDedupRule = LineDedupRule(),
        fan_in: int = 3,
    ) -> None:
        if fan_in < 2:
            raise ValueError("a level must take at least two runs")
        self.spark = spark
        self.folder = index_dir
        self.rule = rule
        self._fan_in = fan_in
        self._files = FileSystemClient(spark)
        if (indexed_min_length := self._manifest().min_length) != rule.min_length:
            raise ValueError(
                f"{index_dir} holds the lines of {indexed_min_length} code points and more"
            )

    def add(self, docs: DataFrame, batch_name: str) -> None:
        """Index a batch of documents under `batch_name`, unless that batch is already committed."""
        with staging(self.spark) as stage:
            if batch_name not in self._manifest().batches:
                self.add_lines(
                    stage(
                        hash_lines(
                            deduplicate_by_id(docs, "doc_id", ["text"]), self.rule
                        )
                    ),
                    batch_name,
                )

    def add_lines(self, lines: DataFrame, batch_name: str) -> None:
        """Index the `hash_lines` output of a new batch. Only the new lines are shuffled, not the existing runs."""
        manifest = self._manifest()
        run_id = uuid.uuid4().hex
        new_hashes = (
            lines.groupBy("hash")
            .agg(F.max("doc_id").alias("doc_id"))
            .repartition(manifest.buckets, "hash")
        )
        for existing_run_id in chain(*manifest.levels):
            new_hashes = new_hashes.join(
                self._run(existing_run_id).rows.hint("merge"), "hash", "left_anti"
            )
        run = self._run(run_id)
        with defaults(self.spark, SORTED_SCAN_SETTINGS):
            run.write(new_hashes, "hash", manifest.buckets)
        lines.join(run.rows, ["hash", "doc_id"], "left_anti").write.parquet(
            f"{self.folder}/repeats/{run_id}"
        )
        doc_counts = (
            self._read("repeats", [run_id], _LINES_SCHEMA)
            .groupBy("hash")
            .agg(count_distinct("doc_id").alias("documents"))
        )
        doc_counts.write.parquet(f"{self.folder}/tallies/{run_id}")
        manifest.levels[0].append(run_id)
        manifest.batches[batch_name] = run_id
        self._compact(manifest)
        self._files.write_small(
            f"{self.folder}/_runs.json", json.dumps(manifest._asdict()).encode()
        )

    def levels(self) -> list[list[DataFrame]]:
        """Return the runs on each level, newest level first. A run maps each `hash` to the `doc_id` that retains it."""
        return [
            [self._run(run_id).rows for run_id in run_ids]
            for run_ids in self._manifest().levels
        ]

    def dropped_lines(self, batch_name: str | None = None) -> DataFrame:
        """Return the `doc_id` and `line` number of each line to drop, based on all batches indexed so far.

        Pass `batch_name` to restrict the result to one batch.
        """
        manifest = self._manifest()
        run_ids = (
            manifest.batches.values()
            if batch_name is None
            else [manifest.batches[batch_name]]
        )
        duplicates = self._read("repeats", run_ids, _LINES_SCHEMA)
        doc_counts = self._read("tallies", chain(*manifest.levels), _COUNTS_SCHEMA)
        if batch_name is not None:
            doc_counts = lookup_join(
                doc_counts,
                measure(duplicates.select("hash").distinct()),
                ["hash"],
                "left_semi",
            )
        # Add 1 because the counts exclude the document that retains the line.
        frequent_hashes = (
            _sum_document_counts(doc_counts)
            .filter(col("documents") + 1 >= self.rule.min_documents)
            .select("hash")
        )
        return lookup_join(duplicates, frequent_hashes, ["hash"], "left_semi").select(
            "doc_id", "line"
        )

    def clean(self, docs: DataFrame, batch_name: str | None = None) -> DataFrame:
        """Remove the `dropped_lines` from already indexed documents. See `remove_repeated_lines` for the columns.

        If all documents belong to one batch, pass `batch_name` to avoid reading the duplicates of other batches.
        """
        lines_to_drop = lookup_join(
            self.dropped_lines(batch_name),
            docs.select("doc_id"),
            ["doc_id"],
            "left_semi",
        )
        return _drop_lines(
            deduplicate_by_id(docs, "doc_id", ["text"]), measure(lines_to_drop)
        )

    def _read(self, subdir: str, run_ids: Iterable[str], schema: str) -> DataFrame:
        paths = [f"{self.folder}/{subdir}/{run_id}" for run_id in run_ids]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_dataframe(self.spark, schema)
        )

    def _compact(self, manifest: _Manifest) -> None:
        level = 0
        while len(manifest.levels[level]) >= self._fan_in:
            merged_run_id = uuid.uuid4().hex
            merged = union_all(
                self._run(run_id).rows for run_id in manifest.levels[level]
            )
            self._run(merged_run_id).write(merged, "hash", manifest.buckets)
            doc_counts = self._read("tallies", manifest.levels[level], _COUNTS_SCHEMA)
            _sum_document_counts(doc_counts).write.parquet(
                f"{self.folder}/tallies/{merged_run_id}"
            )
            manifest.levels[level] = []
            level += 1
            if level == len(manifest.levels):
                manifest.levels.append([])
            manifest.levels[level].append(merged_run_id)

    def _run(self, run_id: str) -> BucketedTable:
        return BucketedTable(self.spark, f"{self.folder}/runs/{run_id}")

    def _manifest(self) -> _Manifest:
        manifest_json = self._files.read_small(f"{self.folder}/_runs.json")
        if manifest_json is None:
            return _Manifest(
                default_bucket_count(self.spark), self.rule.min_length, [[]], {}
            )
        return _Manifest(**json.loads(manifest_json))


def remove_repeated_lines(
    docs: DataFrame, rule: LineDedupRule = LineDedupRule(), batches: int = 4
) -> DataFrame:
    """Remove duplicate lines from `text`, adding the original (`n_lines`) and dropped (`n_dropped`) line counts.

    The corpus is added to a `LineIndex` in roughly equal `batches` in descending id order, so all occurrences of a
    frequent line are retained in the largest `doc_id` that contains it. The number of batches does not affect the
    result. Keys are compared by their SHA-256 hash, truncated to 128 bits.

    Lines are split on line feeds. A null or empty text counts as one empty line, and a text whose lines are all
    dropped becomes empty. Each text is held in memory in full, along with its lines, and processed in linear time.
    Rows with a null id are dropped, and duplicate ids resolve to the greatest text. Other columns pass through,
    except existing `n_lines` or `n_dropped` columns, which are overwritten. Empty input returns no rows.
    """
    spark = docs.sparkSession
    docs = deduplicate_by_id(docs, "doc_id", ["text"])
    with staging(spark) as stage, FileSystemClient(spark).temporary_folder(
        get_checkpoint_dir(spark), "lines"
    ) as index_dir:
        index = LineIndex(spark, index_dir, rule)
        lines = stage(hash_lines(docs, rule))
        for batch_id, batch_filter in enumerate(
            _descending_batch_filters(lines, batches)
        ):
            index.add_lines(lines.filter(batch_filter), str(batch_id))
        return _drop_lines(docs, measure(index.dropped_lines()))


def start_line_dedup_stream(
    docs: DataFrame,
    index_dir: str,
    output_dir: str,
    rule: LineDedupRule = LineDedupRule(),
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Deduplicate a stream's lines against a `LineIndex`, writing each micro-batch to `batch=N` under `output_dir`.

    Each micro-batch is indexed and then cleaned using the updated counts; earlier output is not rewritten. Wherever
    the job fails, a micro-batch is counted exactly once and published with a single rename. Each document must
    arrive only once.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        partition_name = f"batch={batch_id}"
        index = LineIndex(spark, index_dir, rule)
        batch_name = FileSystemClient(spark).qualified(f"{output_dir}/{partition_name}")
        index.add(batch_df, batch_name)
        materialize_if_absent(
            spark, lambda: index.clean(batch_df, batch_name), output_dir, partition_name
        )

    return start(
        docs.sparkSession,
        docs.writeStream.foreachBatch(process_batch),
        checkpoint_path(output_dir),
        trigger,
    )


def hash_lines(docs: DataFrame, rule: LineDedupRule) -> DataFrame:
    """Return the `hash`, `doc_id` and zero-based `line` number of each line whose key meets `rule.min_length`."""
    lines = docs.select(
        "doc_id", posexplode(_split_lines("text")).alias("line", "content")
    )
    trimmed = lines.withColumn("content", btrim("content", lit(_WHITE_SPACE)))
    digest = unhex(substring(sha2(ascii_lower("content"), 256), 1, 2 * HASH_BYTES))
    eligible_lines = trimmed.filter(length("content") >= rule.min_length)
    return eligible_lines.select(
        *alias_columns(hash=digest, doc_id=col("doc_id").cast("long")), "line"
    )


def _split_lines(text_column: str) -> Column:
    return split(or_empty_text(text_column), "\n")


def _sum_document_counts(doc_counts: DataFrame) -> DataFrame:
    return doc_counts.groupBy("hash").agg(F.sum("documents").alias("documents"))


def _descending_batch_filters(lines: DataFrame, batches: int) -> list[Column]:
    """Return filters that split the lines into disjoint, descending `doc_id` ranges. The last has no lower bound."""
    quantiles = [i / batches for i in range(1, batches)]
    boundaries = (
        lines.agg(percentile_approx("doc_id", quantiles)).first()[0]
        if quantiles
        else None
    )
    above_boundary = [
        lit(False),
        *(
            col("doc_id") > boundary
            for boundary in sorted(set(boundaries or ()), reverse=True)
        ),
        lit(True),
    ]
    return [
        above_lower & ~above_upper
        for above_upper, above_lower in pairwise(above_boundary)
    ]


def _drop_lines(docs: DataFrame, lines_to_drop: SizedDataFrame) -> DataFrame:
    dropped_by_doc = lines_to_drop.narrowed(
        lines_to_drop.rows.groupBy("doc_id").agg(collect_list("line").alias("dropped"))
    )
    joined = lookup_join(
        docs.select("doc_id", struct("*").alias("row")),
        dropped_by_doc,
        ["doc_id"],
        "left",
    )
    with_lines = joined.select(
        "row",
        *alias_columns(
            lines=_split_lines("row.text"), dropped=coalesce_empty_array("dropped")
        ),
    )
    retained_indices = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    cleaned_row = (
        col("row")
        .withField(
            "text",
            array_join(transform(retained_indices, lambda i: get("lines", i)), "\n"),
        )
        .withField("n_lines", size("lines").cast("long"))
        .withField("n_dropped", size("dropped").cast("long"))
    )
    return with_lines.select(cleaned_row.alias("row")).select("row.*")
