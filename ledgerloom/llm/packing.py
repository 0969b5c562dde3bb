"""Pack documents into training sequences, so that similar documents share a context window.

Documents are range-sorted by their position on a Hilbert curve and concatenated into a single token stream, which
is split every `capacity` tokens. Only the final sequence needs padding, and the result does not depend on how
the input is partitioned. Texts are tokenized once, and only keys and lengths are sorted.

Sorting an entire mix along the curve would separate its sources again, so the stream is ordered by shard first.
A mix also repeats documents, and a model that sees the same text twice in one context learns to copy it. Each
duplicate of a row within a shard is therefore deferred to a later pass over the curve (the `lap` column).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    when,
)

from ledgerloom.functions.columns import alias_columns, coalesce_zero
from ledgerloom.llm import ragged
from ledgerloom.llm.hilbert import compute_curve_keys
from ledgerloom.llm.staging import materialize
from ledgerloom.llm.tasks import Columns, split_batch_by_bytes, map_batches, map_texts
from ledgerloom.llm.tokenizer import Vocabulary
from ledgerloom.llm.words import Words
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.running import (
    RunningAggregate,
    bucket_by_number,
    add_running_aggregates,
    add_global_running_aggregates,
)
from ledgerloom.plans.broadcast import measure
from ledgerloom.plans.lineage import scratch_folder

ID_TYPE = np.dtype("<u4")

_SORT_KEY = ("curve_key", "doc_id", "content")
_ROW_KEY = ("shard", *_SORT_KEY)
_PIECE_SCHEMA = (
    "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, sequence_id BIGINT, offset BIGINT, "
    "shard INT, curve_key BIGINT, ids BINARY"
)


def pack_pieces(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int, shard: Column | None = None
) -> DataFrame:
    """Pack documents and return one row per piece, the part of a document that falls within a single sequence.

    A piece holds `length` of its document's `doc_tokens` token ids, beginning at `start`, and is placed at `offset`
    in `sequence_id`. Its `ids` are little-endian 32-bit integers. Every row is packed: a duplicate row appears again
    in the next pass, and a null id stays null. A null or empty text yields only the vocabulary's end-of-text token,
    or no piece if there is none. Documents with the same `curve_key` are ordered by id.

    `shard` gives each row's shard number and defaults to 0 when omitted or null. Shards are packed in ascending
    order, and a shard's last sequence is filled from the next shard. See `Vocabulary.encode` for the memory usage
    of long texts.

    The result reads the tokenized documents from a new table in the shared directory, which is not cleaned up.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    shard = coalesce_zero(lit(shard).cast("int"))
    encoded = materialize(
        _encode(docs, vocabulary, shard), scratch_folder(docs.sparkSession, "tokens")
    )
    positions = add_global_running_aggregates(
        _with_occurrence_index(encoded.select(*_ROW_KEY, "row", "doc_tokens")),
        order=["shard", "lap", *_SORT_KEY, "row"],
        position=RunningAggregate(F.sum, "doc_tokens", inclusive=False),
    )
    with_position = lookup_join(
        encoded,
        measure(positions.select("row", coalesce_zero("position").alias("position"))),
        ["row"],
    )
    id_type = vocabulary.id_type

    def split_into_pieces(batch: pa.RecordBatch) -> Iterator[Columns]:
        return (
            _split_at_sequence_boundaries(chunk, id_type, capacity)
            for chunk in split_batch_by_bytes(batch, "ids")
        )

    return map_batches(
        with_position.select("doc_id", "shard", "curve_key", "position", "ids"),
        split_into_pieces,
        _PIECE_SCHEMA,
    )


def assemble_sequences(pieces: DataFrame, capacity: int, pad_id: int = 0) -> DataFrame:
    """Return one row per sequence with its `ids`, its `n_tokens`, and the `doc_ids` and `offsets` of its pieces.

    Sequences are padded to `capacity` unless their length is a power of two, which can be used for training as is.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        *alias_columns(n_tokens=F.sum("length"), pieces=sorted_pieces)
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded_length = (
        when(bit_count("n_tokens") == 1, col("n_tokens"))
        .otherwise(capacity)
        .cast("int")
    )
    padded_ids = rpad(
        token_ids,
        padded_length * ID_TYPE.itemsize,
        lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        *alias_columns(
            doc_ids="pieces.doc_id", offsets="pieces.offset", ids=padded_ids
        ),
    )


def _encode(docs: DataFrame, vocabulary: Vocabulary, shard: Column) -> DataFrame:
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_batch(doc_ids: pa.Array, texts: pa.Array, shards: pa.Array) -> Columns:
        words = Words.of(texts)
        token_ids, offsets = broadcast_vocabulary.value.encode(texts, words)
        token_columns = {
            "doc_tokens": np.diff(offsets),
            "ids": ragged.to_binary_array(token_ids, offsets),
        }
        return {
            "doc_id": doc_ids,
            "shard": shards,
            "curve_key": compute_curve_keys(words),
            **token_columns,
        }

    schema = "doc_id BIGINT, shard INT, curve_key BIGINT, doc_tokens BIGINT, ids BINARY"
    encoded = map_texts(docs, encode_batch, schema, shard.alias("shard"))
    tie_breakers = {"content": crc32("ids"), "row": monotonically_increasing_id()}
    return encoded.filter("doc_tokens > 0").withColumns(tie_breakers)


def _with_occurrence_index(keys: DataFrame) -> DataFrame:
    """Add each row's one-based occurrence index as `lap`, skipping the sort if there are no duplicates."""
    if not keys.groupBy(*_ROW_KEY).count().filter("count > 1").count():
        return keys.withColumn("lap", lit(1))
    return add_running_aggregates(
        keys,
        keys=_ROW_KEY,
        order=["row"],
        bucket=bucket_by_number("row"),
        lap=RunningAggregate(F.sum, lit(1)),
    )


def _split_at_sequence_boundaries(
    docs: pa.RecordBatch, id_type: np.dtype, capacity: int
) -> Columns:
    """Split documents at sequence boundaries, based on each document's `position` in the token stream."""
    token_ids, offsets = ragged.from_binary_array(docs["ids"], id_type)
    doc_lengths = np.diff(offsets)
    doc_starts = docs["position"].to_numpy()
    first_sequence_ids = doc_starts // capacity
    piece_counts = (doc_starts + doc_lengths - 1) // capacity - first_sequence_ids + 1
    doc_idx = ragged.segment_ids(piece_counts)
    sequence_ids = ragged.concat_ranges(first_sequence_ids, piece_counts)
    piece_starts = np.maximum(doc_starts[doc_idx], sequence_ids * capacity)
    piece_lengths = (
        np.minimum((doc_starts + doc_lengths)[doc_idx], (sequence_ids + 1) * capacity)
        - piece_starts
    )
    return {
        "doc_id": docs["doc_id"].take(doc_idx),
        "start": piece_starts - doc_starts[doc_idx],
        "length": piece_lengths,
        "doc_tokens": doc_lengths[doc_idx],
        "sequence_id": sequence_ids,
        "offset": piece_starts % capacity,
        "shard": docs["shard"].take(doc_idx),
        "curve_key": docs["curve_key"].take(doc_idx),
        "ids": ragged.to_binary_array(
            token_ids.astype(ID_TYPE), ragged.lengths_to_offsets(piece_lengths)
        ),
    }
