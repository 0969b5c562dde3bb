"""Tokenize and dictionary-encode a batch of texts so that expensive steps run once per distinct word."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ledgerloom.llm import ragged


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def window_hashes(hashes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Compute an order-sensitive hash of the `width` elements beginning at each index in `starts`."""
    combined = mix(hashes[starts] + np.uint64(width))
    for offset in range(1, width):
        combined = mix(combined + hashes[offset:][starts])
    return combined


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. Text `i` is `distinct[code]` for each code in `codes[offsets[i]:offsets[i + 1]]`."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Tokenize texts on ASCII whitespace. Texts must not be null."""
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy().astype(np.int64)
        offsets = ragged.lengths_to_offsets(tokens.value_lengths().to_numpy())
        # Splitting produces an empty token when a text is empty or has leading or trailing whitespace.
        empty_idx = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
        return cls(
            encoded.dictionary,
            np.delete(codes, empty_idx),
            offsets - np.searchsorted(empty_idx, offsets),
        )

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def distinct_bytes(self) -> list[bytes]:
        """The UTF-8 bytes of each distinct word."""
        return (
            self.distinct.cast(pa.large_binary())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )

    @cached_property
    def distinct_hashes(self) -> np.ndarray:
        """A 64-bit hash of each distinct word."""
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.distinct_bytes),
            np.uint64,
            len(self.distinct),
        )
