"""Batch tokenization using a vocabulary file from the `tokenizers` library."""

from __future__ import annotations

import json
import os
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Encoding, Tokenizer

from ledgerloom.llm import ragged
from ledgerloom.llm.latin_words import LATIN_WORD_PATTERN, LatinWordEncoder
from ledgerloom.llm.tasks import split_batch_by_bytes
from ledgerloom.llm.words import Words

# Window size in characters. Limits memory use, since `tokenizers` needs about 200 bytes per character.
WINDOW = 1 << 16
# Consecutive windows overlap by about this many characters and are joined where `_MIN_MATCHING_IDS` ids match.
_OVERLAP_SIZE = 1024
_MIN_MATCHING_IDS = 8
_MAX_SPLIT_ATTEMPTS = 256

_WORDS_PER_CALL = 512
_LONG_WORD_BYTES = 512
_PROBE_TEXT = " Déjà  VU,\n(no.1024)... don't"


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition and an optional end-of-document token id.

    Set `by_word` for a BPE vocabulary that lowercases, drops whitespace and uses an end-of-word suffix. Each
    distinct word in a batch is then encoded only once, which gives the same ids many times faster.
    """

    definition: str
    end_id: int | None = None
    by_word: bool = False

    @classmethod
    def load(
        cls,
        name: str,
        directory: str | None = None,
        *,
        end_id: int | None = None,
        by_word: bool = False,
    ) -> Vocabulary:
        """Load a vocabulary file from `directory` (default: TOKENIZER_DIR). Executors do not need the file."""
        return cls(
            Path(directory or os.environ["TOKENIZER_DIR"], name).read_text("utf-8"),
            end_id,
            by_word,
        )

    @property
    def id_type(self) -> np.dtype:
        """The narrowest little-endian dtype that fits every token id."""
        return _get_encoder(self).id_type

    def encode(self, texts: pa.Array, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `texts` and their offsets. `words` must come from the same texts.

        Long texts and long words are encoded in overlapping windows, giving the same ids as a single pass.
        Memory use stays at about ten times the text size, even for many megabytes without whitespace.
        """
        encoder = _get_encoder(self)
        ids, offsets = (
            encoder.encode_words(words) if self.by_word else encoder.encode_texts(texts)
        )
        if self.end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


class _Encoder:
    """Batch encoder backed by a loaded tokenizer."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        max_id = max(vocabulary.end_id or 0, max(self._tokenizer.get_vocab().values()))
        self.id_type = np.dtype("<u2" if max_id < 1 << 16 else "<u4")
        if vocabulary.by_word:
            model = json.loads(vocabulary.definition)["model"]
            probe = pa.array([_PROBE_TEXT])
            if not model.get("end_of_word_suffix"):
                raise ValueError("by_word needs a vocabulary that marks word ends")
            self._latin = LatinWordEncoder(model, self.id_type)
            if not np.array_equal(
                self.encode_words(Words.of(probe))[0], self.encode_texts(probe)[0]
            ):
                raise ValueError(
                    "this vocabulary does not split words as by_word assumes"
                )

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded_texts = [
            b"".join(np.array(ids, self.id_type) for ids in self._windows(text))
            for text in texts.to_pylist()
        ]
        return ragged.from_binary_array(
            pa.array(encoded_texts, pa.large_binary()), self.id_type
        )

    def encode_words(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        batches = split_batch_by_bytes(
            pa.record_batch({"word": words.distinct}), "word"
        )
        encoded_words = pa.chunked_array(
            [self._encode_distinct(batch["word"]) for batch in batches],
            pa.large_binary(),
        )
        ids, offsets = ragged.from_binary_array(
            encoded_words.combine_chunks().take(words.codes), self.id_type
        )
        return ids, offsets[words.offsets]

    def _encode_distinct(self, words: pa.Array) -> pa.Array:
        is_latin = pc.match_substring_regex(words, LATIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        is_long = pc.binary_length(words).to_numpy() > _LONG_WORD_BYTES
        group_indices = [
            np.flatnonzero(mask) for mask in (is_latin, is_long, ~is_latin & ~is_long)
        ]
        other_words = words.take(group_indices[2]).to_pylist()
        encoded_batches = [
            self._latin.encode(words.take(group_indices[0])),
            self.encode_texts(words.take(group_indices[1])),
            *(
                self._encode_each(other_words[i : i + _WORDS_PER_CALL])
                for i in range(0, len(other_words), _WORDS_PER_CALL)
            ),
        ]
        inverse_indices = np.empty(len(words), np.int64)
        inverse_indices[np.concatenate(group_indices)] = np.arange(len(words))
        return pa.concat_arrays(
            [ragged.to_binary_array(*batch) for batch in encoded_batches]
        ).take(inverse_indices)

    def _windows(self, text: str) -> Iterator[list[int]]:
        """Yield the token ids of `text`, one window at a time.

        A token sequence is the BPE encoding of its text if and only if the same holds for every adjacent pair
        (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). Two encodings can therefore be joined
        at a shared token. If none is found, the window size is doubled.
        """
        start, width = 0, WINDOW
        encoding = self._encode(text[:width])
        while start + width < len(text):
            if split := self._joint(text, start, width, encoding):
                ids, start, encoding = split
                width = WINDOW
                yield ids
            else:
                width *= 2
                encoding = self._encode(text[start : start + width])
        yield encoding.ids

    def _joint(
        self, text: str, start: int, width: int, encoding: Encoding
    ) -> tuple[list[int], int, Encoding] | None:
        """Find a safe split point near the end of the window.

        Return the ids before it and the next window's start offset and encoding, or None if no split is found.
        """
        ids = encoding.ids
        search_end = bisect_right(
            range(len(ids)),
            width - _OVERLAP_SIZE,
            key=lambda i: encoding.token_to_chars(i)[0],
        )
        for i in reversed(range(max(search_end - _MAX_SPLIT_ATTEMPTS, 1), search_end)):
            split_offset = start + encoding.token_to_chars(i)[0]
            expected_ids = ids[i : i + _MIN_MATCHING_IDS]
            # Unicode normalization reorders consecutive combining marks, so avoid splitting them.
            if split_offset == start or unicodedata.combining(text[split_offset]):
                continue
            if (
                self._encode(text[split_offset : start + width]).ids[:_MIN_MATCHING_IDS]
                == expected_ids
            ):
                next_encoding = self._encode(text[split_offset : split_offset + WINDOW])
                return (
                    (ids[:i], split_offset, next_encoding)
                    if next_encoding.ids[: len(expected_ids)] == expected_ids
                    else None
                )
        return None

    def _encode(self, text: str) -> Encoding:
        return self._tokenizer.encode(text, add_special_tokens=False)

    def _encode_each(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, self.id_type), np.searchsorted(
            encoding.word_ids, np.arange(len(words) + 1)
        )


@lru_cache(maxsize=1)
def _get_encoder(vocabulary: Vocabulary) -> _Encoder:
    return _Encoder(vocabulary)
