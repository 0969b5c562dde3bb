"""Helpers for running Python functions on size-limited Arrow batches inside Spark tasks."""

from __future__ import annotations

import io
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from importlib.resources import files

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.functions.columns import alias_columns, or_empty_text
from ledgerloom.llm import ragged
from ledgerloom.plans.lineage import get_checkpoint_dir
from ledgerloom.sources.files import FileSystemClient

Columns = Mapping[str, Sequence]

# Intermediate arrays use about 20 times as much memory as the input text.
BATCH_BYTES = 2 * 1024 * 1024
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_prepared_contexts: weakref.WeakSet = weakref.WeakSet()
_prepare_lock = threading.Lock()


def map_batches(
    rows: DataFrame, step: Callable[[pa.RecordBatch], Iterator[Columns]], schema: str
) -> DataFrame:
    """Apply `step` to each Arrow batch. It must yield mappings from the column names in `schema` to arrays or lists."""
    prepare_executors(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in step(batch):
                yield pa.RecordBatch.from_pydict(dict(columns), arrow_schema)

    return rows.mapInArrow(process_partition, schema)


def map_texts(
    docs: DataFrame, step: Callable[..., Columns], schema: str, *extra_cols: Column
) -> DataFrame:
    """Call `step(doc_ids, texts, *extra_cols)` on batches of complete texts.

    Null text is replaced with '' and invalid UTF-8 sequences with U+FFFD.
    """

    def process_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        return (
            step(*sub_batch.columns)
            for sub_batch in split_batch_by_bytes(batch, "text")
        )

    input_cols = alias_columns(
        doc_id=col("doc_id").cast("long"), text=make_valid_utf8(or_empty_text("text"))
    )
    return map_batches(docs.select(*input_cols, *extra_cols), process_batch, schema)


def split_batch_by_bytes(
    batch: pa.RecordBatch, column: str
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices in which `column`, excluding its last value, is smaller than `BATCH_BYTES`."""
    byte_offsets = ragged.lengths_to_offsets(
        pc.binary_length(batch[column]).to_numpy()
    )[:-1]
    slice_starts = np.flatnonzero(
        np.diff(byte_offsets // BATCH_BYTES, prepend=-1)
    ).tolist()
    return (
        batch.slice(start, end - start)
        for start, end in zip(slice_starts, [*slice_starts[1:], len(batch)])
    )


def prepare_executors(spark: SparkSession) -> None:
    """Ship this package to the executors and limit the Arrow batch size unless it is already configured."""
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, BATCH_BYTES)
    with _prepare_lock:
        if spark.sparkContext in _prepared_contexts:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for name, source in _iter_source_files("ledgerloom"):
                archive.writestr(name, source)
        path = f"{get_checkpoint_dir(spark)}/ledgerloom-{uuid.uuid4().hex}.zip"
        fs = FileSystemClient(spark)
        fs.write_small(path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(fs.qualified(path))
        _prepared_contexts.add(spark.sparkContext)


def _iter_source_files(package_dir: str) -> Iterator[tuple[str, bytes]]:
    package, _, subpath = package_dir.partition("/")
    for entry in files(package).joinpath(subpath).iterdir():
        if entry.is_dir():
            yield from _iter_source_files(f"{package_dir}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{package_dir}/{entry.name}", entry.read_bytes()
