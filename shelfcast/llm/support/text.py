"""Batch whole texts into blocks and represent their words and characters as flat arrays."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shelfcast.llm.support.arrays import offsets, iter_runs

SPACE = ord(" ")

# Per-row overhead added to the text size, so that blocks of very short texts also stay small.
_ROW_BYTES = 64
_HASH_BASE = 0x9E3779B97F4A7C15


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into evenly sized blocks with up to about ``block_bytes`` of ``text``."""
    for batch in batches:
        bounds = offsets(
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + _ROW_BYTES
        )
        n_blocks = -(-bounds[-1] // block_bytes)
        for rows in iter_runs(bounds[:-1] * n_blocks // max(bounds[-1], 1)):
            yield batch[rows]
        _release_free_memory()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return all words in order and the word count of each text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    bounds = word_lists.offsets.to_numpy()
    is_empty = pc.binary_length(words).to_numpy() == 0
    n_words = np.diff(bounds - np.searchsorted(np.flatnonzero(is_empty), bounds))
    return words.filter(~is_empty), n_words


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of a text."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


class NormalizedTexts(NamedTuple):
    """Concatenated lowercase texts. Each starts with a space and has one space after every word."""

    codes: np.ndarray
    bounds: np.ndarray
    origins: np.ndarray

    def word_spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of the words in ``codes``."""
        is_space = self.codes == SPACE
        word_bounds = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
        return word_bounds[::2].copy(), word_bounds[1::2].copy()

    def text_of(self, positions: np.ndarray | int) -> np.ndarray:
        """Return the index of the text containing each position in ``codes``."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def original(self, positions: np.ndarray) -> np.ndarray:
        """Map positions in ``codes`` to offsets in the original texts."""
        return (
            self.origins[positions]
            - self.origins[self.bounds[self.text_of(positions)]]
            - 1
        )

    def as_string(self) -> str:
        """Decode ``codes`` to a string."""
        return self.codes.tobytes().decode("utf-32-le")


def normalize_texts(texts: Sequence[str], categories: str = "LMN") -> NormalizedTexts:
    """Lowercase texts and collapse each run of characters outside the Unicode ``categories`` to one space."""
    codes = code_points("".join([f" {text} " for text in texts]))
    bounds = offsets([len(text) + 2 for text in texts])
    translation_table = np.full(max(int(codes.max(initial=0)), 127) + 1, SPACE, "<u4")
    for code in [
        *range(128),
        *np.flatnonzero(np.bincount(codes[codes > 127])).tolist(),
    ]:
        if unicodedata.category(chr(code))[0] in categories:
            translation_table[code] = ord(chr(code).lower()[0])
    codes = translation_table.take(codes)
    keep_mask = codes != SPACE
    keep_mask[1:] = keep_mask[1:] | keep_mask[:-1]
    keep_mask[bounds[:-1]] = True
    origins = np.flatnonzero(keep_mask)
    return NormalizedTexts(
        codes.take(origins), np.searchsorted(origins, bounds), origins
    )


def substring_hashes(
    codes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute polynomial hashes in O(1) per substring. Hashes can collide, so use them only to find candidates."""
    powers = np.full(len(codes) + 1, _HASH_BASE, np.uint64)
    np.cumprod(powers, out=powers)
    prefix_sums = np.zeros_like(powers)
    np.multiply(codes, powers[:-1], out=prefix_sums[1:])
    np.cumsum(prefix_sums, out=prefix_sums)
    # Make hashes position-independent: shift each sum to the end of the text, then back to offset 0.
    return (
        (prefix_sums[ends] - prefix_sums[starts])
        * powers[len(codes) - starts]
        * np.uint64(pow(_HASH_BASE, -len(codes), 1 << 64))
    )


def compute_digests(contents: Iterable[bytes | memoryview]) -> dict[str, np.ndarray]:
    """Return 128-bit digests as the columns ``digest_high`` and ``digest_low``."""
    digest_halves = np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, contents)), "<i8"
    )
    return {
        "digest_high": digest_halves[::2].copy(),
        "digest_low": digest_halves[1::2].copy(),
    }


def _release_free_memory() -> None:
    """Release freed memory that Arrow and NumPy retain, so a reused worker does not hold the sum of their peaks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
