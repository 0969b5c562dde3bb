"""Vectorised byte-pair encoding (BPE) of Latin words, for lower-cased vocabularies with an end-of-word suffix.

The `tokenizers` library spends most of its time tracking offsets through Unicode normalisation, which ASCII and
Latin-1 words do not need. This module applies their merges as array operations and produces the same token ids.
"""

from __future__ import annotations

import string
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerloom.llm import ragged

# Excludes the apostrophe, which starts contractions, and `<`, which starts special tokens.
LATIN_WORD_PATTERN = r"\A[!-&(-;=-~À-ÖØ-öø-ÿ]{1,32}\z"

_SIGN, _DIGIT, _LETTER = range(3)
_CHAR_CLASSES = np.full(256, _SIGN, np.uint8)
_CHAR_CLASSES[list(string.digits.encode())] = _DIGIT
_CHAR_CLASSES[[*string.ascii_letters.encode(), *range(128, 256)]] = _LETTER


class LatinWordEncoder:
    """Byte-level BPE encoder built from the `model` section of a tokenizer file."""

    def __init__(self, model: Mapping, id_dtype: np.dtype) -> None:
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._pairs = pa.array(
            [vocab[left] << 32 | vocab[right] for left, right in merges], pa.int64()
        )
        self._merged = np.array(
            [vocab[left + right] for left, right in merges], id_dtype
        )
        # Bytes that are visible characters map to themselves; the rest map to code points starting at U+0100.
        invisible = [
            code
            for code in range(256)
            if not chr(code).isprintable() or chr(code) == " "
        ]
        alphabet = [
            chr(256 + invisible.index(code) if code in invisible else code)
            for code in range(256)
        ]
        self._inner_bytes = np.array([vocab[char] for char in alphabet], id_dtype)
        self._last_bytes = np.array(
            [vocab[char + suffix] for char in alphabet], id_dtype
        )

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and offsets for words that match `LATIN_WORD_PATTERN`.

        Each word is first split into runs of letters, runs of punctuation and single digits.
        """
        data, word_offsets = ragged.from_binary_array(
            pc.utf8_lower(words), np.dtype(np.uint8)
        )
        classes = _CHAR_CLASSES[data]
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = (classes[1:] != classes[:-1]) | (classes[1:] == _DIGIT)
        is_boundary[word_offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)

        pieces = ragged.to_binary_array(data, piece_offsets).dictionary_encode()
        merged = self._merge(*ragged.from_binary_array(pieces.dictionary, data.dtype))
        ids, offsets = ragged.take(*merged, pieces.indices.to_numpy())
        return ids, offsets[np.searchsorted(piece_offsets, word_offsets)]

    def _merge(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges, batching pieces of equal length into a matrix, longest first.

        After its best merge is applied, a piece moves to the batch of pieces that are one symbol shorter.
        """
        symbols = self._inner_bytes[data]
        symbols[offsets[1:] - 1] = self._last_bytes[data[offsets[1:] - 1]]
        lengths = np.diff(offsets)
        pieces, matrix = np.empty(0, np.int64), np.empty(
            (0, lengths.max(initial=0)), symbols.dtype
        )
        for length in range(matrix.shape[1], 0, -1):
            columns = np.arange(length)
            new_pieces = np.flatnonzero(lengths == length)
            pieces = np.append(pieces, new_pieces)
            matrix = np.concatenate(
                [matrix, symbols[offsets[new_pieces, None] + columns]]
            )

            rank, column = self._best_merges(matrix)
            done = rank == len(self._merged)
            symbols[offsets[pieces[done], None] + columns], lengths[pieces[done]] = (
                matrix[done],
                length,
            )
            pieces, matrix, rank, column = (
                array.compress(~done, axis=0)
                for array in (pieces, matrix, rank, column)
            )
            matrix = np.where(
                columns[:-1] < column[:, None], matrix[:, :-1], matrix[:, 1:]
            )
            matrix[np.arange(len(matrix)), column] = self._merged[rank]
        return symbols[
            ragged.concat_ranges(offsets[:-1], lengths)
        ], ragged.lengths_to_offsets(lengths)

    def _best_merges(self, matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the rank and column of each row's lowest-ranked merge, taking the leftmost on ties.

        Rows with no applicable merge get a sentinel rank equal to the number of merges.
        """
        ranks = np.full(matrix.shape, len(self._merged), np.int32)
        pairs = matrix[:, :-1].astype(np.int64) << 32 | matrix[:, 1:]
        pair_ranks = pc.index_in(pa.array(pairs.ravel()), self._pairs).fill_null(
            len(self._merged)
        )
        ranks[:, :-1] = pair_ranks.to_numpy().reshape(pairs.shape)
        column = ranks.argmin(axis=1)
        return ranks[np.arange(len(ranks)), column], column
