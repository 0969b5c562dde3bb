"""A supervised text classifier on hashed subword embeddings.

Words, word bigrams and character n-grams are hashed into an embedding table. A document is represented by the
mean of its embeddings, and a softmax layer maps that to class probabilities (Joulin et al., "Bag of Tricks for
Efficient Text Classification", 2016). The model is trained by stochastic gradient descent on a bounded sample
of labelled documents. Scoring reads each text in full and requires no shuffle.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, xxhash64

from ledgerloom.functions.columns import alias_columns
from ledgerloom.llm import ragged
from ledgerloom.llm.tasks import Columns, map_texts
from ledgerloom.llm.words import Words, window_hashes
from ledgerloom.plans.lineage import checkpoint
from ledgerloom.sources.files import FileSystemClient

# Character n-grams are hashed in chunks of this many characters, regardless of word or text length.
SLICE_CHARACTERS = 1 << 16


@dataclass(frozen=True)
class Features:
    """Feature hasher that maps texts to the `2 ** bits` rows of the embedding table.

    Consecutive repeats of a word are replaced with the empty word, so all such repetition shares the same features.
    """

    bits: int = 18
    char_grams: tuple[int, ...] = (2, 3, 4)

    def subwords(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield chunks of (word indices, embedding indices) for the distinct words and their character n-grams.

        Word indices are ascending within a chunk. Words are wrapped in `<` and `>` before n-grams are extracted.
        """
        yield np.arange(len(words.distinct)), self._rows(words.distinct_hashes)
        marked_text = b"".join(
            b"<%b> " % word for word in words.distinct_bytes
        ).decode()
        first_word_idx = 0
        for offset in range(0, len(marked_text), SLICE_CHARACTERS):
            chunk = marked_text[
                offset : offset + SLICE_CHARACTERS + max(self.char_grams, default=0)
            ]
            code_points = np.frombuffer(chunk.encode("utf-32-le"), "<u4").astype(
                np.uint64
            )
            word_indices = first_word_idx + ragged.lengths_to_offsets(
                code_points == ord(" ")
            )
            for width in self.char_grams:
                starts = np.flatnonzero(
                    (word_indices[:-width] == word_indices[width:])[:SLICE_CHARACTERS]
                )
                if len(starts):
                    yield word_indices[starts], self._rows(
                        window_hashes(code_points, starts, width)
                    )
            first_word_idx = word_indices[min(SLICE_CHARACTERS, len(code_points))]

    def pairs(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedding indices of all word bigrams and their per-text offsets."""
        counts = np.maximum(words.counts - 1, 0)
        hashes = window_hashes(
            words.distinct_hashes[words.codes],
            ragged.concat_ranges(words.offsets[:-1], counts),
            2,
        )
        return self._rows(hashes), ragged.lengths_to_offsets(counts)

    def bags(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's bag of features as distinct embedding indices and their mean-pooling weights."""
        for i in range(len(texts)):
            words = _mask_repeated_words(Words.of(texts.slice(i, 1)))
            counts = np.zeros(1 << self.bits, np.int64)
            word_counts = np.bincount(words.codes, minlength=len(words.distinct))
            np.add.at(counts, self.pairs(words)[0], 1)
            for word_indices, rows in self.subwords(words):
                np.add.at(counts, rows, word_counts[word_indices])
            rows = np.flatnonzero(counts > 0)
            yield rows.astype(np.int32), (
                counts[rows] / max(counts[rows].sum(), 1)
            ).astype(np.float32)

    def _rows(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - self.bits)).view(np.int64)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters and sampling limits.

    The sample is the first `max_examples` labelled ids in a seeded random order, or fewer if their full
    texts produce more than `max_entries` sparse feature entries in total, at 8 bytes each. Only this sample
    is collected to the driver.
    """

    classes: int = 2
    dimensions: int = 16
    epochs: int = 10
    learning_rate: float = 0.1
    max_examples: int = 5000
    max_entries: int = 12_000_000
    seed: int = 0


class _Example(NamedTuple):
    rows: np.ndarray
    shares: np.ndarray
    label: int


@dataclass(frozen=True)
class Classifier:
    """A fitted model: the embedding table and the softmax layer."""

    features: Features
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Classifier:
        """Load a model written by `save`."""
        content = FileSystemClient(spark).read_small(path)
        if content is None:
            raise FileNotFoundError(path)
        with np.load(io.BytesIO(content)) as arrays:
            features = Features(
                arrays["bits"].item(), tuple(arrays["char_grams"].tolist())
            )
            return cls(features, arrays["embeddings"], arrays["output"], arrays["bias"])

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new NumPy archive so that later corpora can be scored consistently."""
        fs, buffer = FileSystemClient(spark), io.BytesIO()
        if fs.exists(path):
            raise FileExistsError(path)
        weights = {
            "embeddings": self.embeddings,
            "output": self.output,
            "bias": self.bias,
        }
        np.savez_compressed(buffer, **asdict(self.features), **weights)
        fs.write_small(fs.qualified(path), buffer.getvalue())

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id` and class `probabilities`, predicted from its text only.

        Rows are scored independently, so duplicates and null ids are preserved. A text without words gets only the bias.
        Long texts are not truncated and need about 10x their size in memory, with or without whitespace.
        """
        features, bias = self.features, self.bias
        # Mean pooling and the output layer are both linear, so each embedding reduces to one logit per class.
        broadcast_logits = docs.sparkSession.sparkContext.broadcast(
            self.output.astype(np.float64) @ self.embeddings.T
        )

        def predict(doc_ids: pa.Array, texts: pa.Array) -> Columns:
            probabilities = _softmax(
                _means(broadcast_logits.value, features, Words.of(texts)) + bias
            )
            offsets = np.arange(len(texts) + 1) * len(bias)
            return {
                "doc_id": doc_ids,
                "probabilities": ragged.to_list_array(probabilities.ravel(), offsets),
            }

        return map_texts(docs, predict, "doc_id BIGINT, probabilities ARRAY<DOUBLE>")


def fit(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    features: Features = Features(),
) -> Classifier:
    """Train a classifier on the texts in `docs`. `labels` maps each `doc_id` to a `label`, which is a class index.

    Null, out-of-range and unmatched labels are ignored. If an id has several labels or texts, the maximum
    is used. With no examples, the model predicts a uniform distribution. Training is deterministic.
    """
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((1 << features.bits, config.dimensions), np.float32)
    output = rng.normal(
        0, config.dimensions**-0.5, (config.classes, config.dimensions)
    ).astype(np.float32)
    model = Classifier(
        features, embeddings, output, np.zeros(config.classes, np.float32)
    )

    examples = _sample_examples(docs, labels, config, features)
    example_order = [
        idx for _ in range(config.epochs) for idx in rng.permutation(len(examples))
    ]
    for step, idx in enumerate(example_order):
        _apply_sgd_step(
            model, examples[idx], config.learning_rate * (1 - step / len(example_order))
        )
    return model


def _apply_sgd_step(model: Classifier, example: _Example, rate: float) -> None:
    """Update the model in place with one SGD step on the example's cross-entropy loss."""
    embeddings = model.embeddings
    output = model.output
    bias = model.bias
    vectors = embeddings.take(example.rows, axis=0)
    mean = example.shares @ vectors
    error = _softmax(output @ mean + bias)
    error[example.label] -= 1
    if len(example.rows):
        # Scale the update so that the change in the mean is independent of the number of embeddings.
        update_weights = example.shares / (example.shares @ example.shares)
        embeddings[example.rows] = vectors - np.outer(
            update_weights, rate * error @ output
        )
    output -= np.outer(rate * error, mean)
    bias -= rate * error


def _sample_examples(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig, features: Features
) -> list[_Example]:
    """Sample labelled documents, extract their features on the executors and collect the examples."""
    sort_keys = [xxhash64(lit(config.seed), "doc_id"), col("doc_id")]
    valid_labels = labels.filter(col("label").between(0, config.classes - 1)).join(
        docs, "doc_id", "left_semi"
    )
    deduped_labels = valid_labels.groupBy("doc_id").agg(
        F.max("label").cast("int").alias("label")
    )
    sampled_labels = broadcast(
        checkpoint(deduped_labels.orderBy(*sort_keys).limit(config.max_examples))
    )
    texts = (
        docs.join(sampled_labels, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"))
    )

    def extract_features(doc_ids: pa.Array, batch_texts: pa.Array) -> Columns:
        rows, weights = zip(*features.bags(batch_texts))
        return {
            "doc_id": doc_ids,
            "rows": list(map(bytes, rows)),
            "shares": list(map(bytes, weights)),
        }

    feature_bags = checkpoint(
        map_texts(texts, extract_features, "doc_id BIGINT, rows BINARY, shares BINARY")
    )
    running_total = F.sum(octet_length("rows") / 4).over(Window.orderBy(*sort_keys))
    within_limit = feature_bags.select(
        "doc_id", *alias_columns(entries=running_total)
    ).filter(col("entries") <= config.max_entries)
    sample = feature_bags.join(broadcast(within_limit), "doc_id").join(
        sampled_labels, "doc_id"
    )
    examples = {
        row.doc_id: _Example(
            np.frombuffer(row.rows, np.int32),
            np.frombuffer(row.shares, np.float32),
            row.label,
        )
        for row in sample.toLocalIterator()
    }
    return [examples[doc_id] for doc_id in sorted(examples)]


def _means(table: np.ndarray, features: Features, words: Words) -> np.ndarray:
    """Average each row of `table` over each text's features. Subwords are summed once per distinct word per batch."""
    words = _mask_repeated_words(words)
    # The last row holds the subword counts.
    word_sums = np.zeros((len(table) + 1, len(words.distinct)))
    for word_indices, rows in features.subwords(words):
        for sums, values in zip(word_sums, [*table.take(rows, axis=1), None]):
            sums[word_indices[0] : word_indices[-1] + 1] += np.bincount(
                word_indices - word_indices[0], values
            )

    bigrams, offsets = features.pairs(words)
    *totals, counts = (
        ragged.segment_sums(sums[words.codes], words.offsets) for sums in word_sums
    )
    counts = np.maximum(counts + np.diff(offsets), 1)
    return np.stack(
        [
            (total + ragged.segment_sums(values[bigrams], offsets)) / counts
            for total, values in zip(totals, table)
        ],
        1,
    )


def _mask_repeated_words(words: Words) -> Words:
    """Replace consecutive repeats of a word with the empty word, so all such repetition shares the same features."""
    positions = ragged.concat_ranges(
        words.offsets[:-1] + 1, np.maximum(words.counts - 1, 0)
    )
    codes = words.codes.copy()
    codes[positions[codes[positions] == codes[positions - 1]]] = len(words.distinct)
    return Words(
        pa.concat_arrays([words.distinct, pa.array([""], words.distinct.type)]),
        codes,
        words.offsets,
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
