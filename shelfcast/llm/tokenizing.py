"""Encode blocks of text as token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shelfcast.llm.support.arrays import list_array, offsets
from shelfcast.llm.support.text import split_words

MAX_REMEMBERED_WORDS = 2_000_000

_TEXTS_PER_CALL = 256
_WORDS_PER_TEXT = 64
_TRAILING_PUNCTUATION = ".,;:!?"
# Used to detect whether a tokenizer is sensitive to case, whitespace or a word's context.
_PROBE_TEXT = " It's  a\tTest:\r\n\n1,234. (naïve) Été, ΟΔΟΣ?! \x0b\u0301x\x0c'll 語; .\n. etc. USA... 'so'. The end "


class BlockTokenizer:
    """Encodes texts in batches without adding special tokens. Broadcast it to reuse its cache across tasks.

    Most words in a corpus are repeats. If the tokenizer marks word ends, ignores case and whitespace, and
    splits letters from punctuation, each distinct word is encoded once and cached. Any other tokenizer
    falls back to encoding the full texts.
    """

    def __init__(self, tokenizer_file: str) -> None:
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._remembered: list[pa.RecordBatch] = []

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        encoded = (
            self._encode_by_word(texts)
            if self._works_by_word
            else self._encode_whole(texts)
        )
        return encoded.values.to_numpy(), np.diff(encoded.offsets.to_numpy()).astype(
            np.int64
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _ends_word(self) -> np.ndarray:
        """Boolean mask of end-of-word tokens, indexed by token id."""
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        mask = np.zeros(max(vocabulary.values()) + 1, bool)
        mask[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        return mask

    @cached_property
    def _works_by_word(self) -> bool:
        probe = pa.array([_PROBE_TEXT])
        return self._ends_word.any() and self._encode_by_word(probe).equals(
            self._encode_whole(probe)
        )

    def _encode_by_word(self, texts: pa.Array) -> pa.ListArray:
        words, n_words = split_words(texts.cast(pa.string()))
        words = words.dictionary_encode()
        segments = _split_trailing_punctuation(words.dictionary).dictionary_encode()
        ids_by_word = _concat_lists(
            self._look_up(segments.dictionary).take(segments.indices),
            np.full(len(words.dictionary), 2),
        )
        return _concat_lists(ids_by_word.take(words.indices), n_words)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words, encoding only the cache misses."""
        cache = pa.Table.from_batches(
            self._remembered,
            pa.schema({"word": pa.string(), "ids": pa.list_(pa.uint32())}),
        )
        word_indices = pc.index_in(cache["word"], words)
        hit_indices = word_indices.drop_null().to_numpy()
        cached_ids = cache["ids"].filter(word_indices.is_valid())
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        is_alpha = pc.utf8_is_alpha(words.take(miss_indices)).to_numpy(
            zero_copy_only=False
        )
        alpha_indices = miss_indices[is_alpha]
        other_indices = miss_indices[~is_alpha]
        new_ids = pa.concat_arrays(
            [
                self._encode_plain(words.take(alpha_indices)),
                self._encode_whole(words.take(other_indices)),
            ]
        )
        if len(cache) > MAX_REMEMBERED_WORDS:
            # Frequent words tend to be cached early, so evict the newest batches.
            del self._remembered[len(self._remembered) // 2 :]
        self._remembered.append(
            pa.record_batch(
                {
                    "word": words.take(np.append(alpha_indices, other_indices)),
                    "ids": new_ids,
                }
            )
        )
        order = np.empty(len(words), np.int64)
        order[np.concatenate([hit_indices, alpha_indices, other_indices])] = np.arange(
            len(words)
        )
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(order)

    def _encode_plain(self, words: pa.Array) -> pa.ListArray:
        """Encode alphabetic words in space-joined groups, which halves the cost, then split at end-of-word tokens."""
        sizes = np.diff(np.arange(0, len(words), _WORDS_PER_TEXT), append=len(words))
        ids = self._encode_whole(pc.binary_join(list_array(words, sizes), " ")).values
        word_ends = np.flatnonzero(self._ends_word[ids.to_numpy()]) + 1
        return (
            list_array(ids, np.diff(word_ends, prepend=0))
            if len(word_ends) == len(words)
            else self._encode_whole(words)
        )

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        strings = texts.to_numpy(zero_copy_only=False).tolist()
        id_chunks = [np.zeros(0, np.uint32)]
        lengths = []
        for start in range(0, len(strings), _TEXTS_PER_CALL):
            batch = strings[start : start + _TEXTS_PER_CALL]
            id_lists = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            id_chunks.append(np.fromiter(chain.from_iterable(id_lists), np.uint32))
            lengths += map(len, id_lists)
        return list_array(np.concatenate(id_chunks), lengths)


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Split each word into a lowercase stem and trailing punctuation, so ``Word,`` and ``word`` share a cache entry.

    A word with a non-alphabetic stem stays whole in the first segment. So does one whose stem ends in ``İ`` or a
    higher code point: its normalized form may end in an accent, which a tokenizer would merge with the punctuation.
    """
    stems = pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)
    lengths = pc.binary_length(words)
    can_split = pc.and_(
        pc.utf8_is_alpha(stems), pc.less(pc.utf8_slice_codeunits(stems, -1), "İ")
    )
    stem_lengths = pc.if_else(can_split, pc.binary_length(stems), lengths).to_numpy()
    bounds = offsets(
        np.column_stack([stem_lengths, lengths.to_numpy() - stem_lengths]).ravel()
    ).astype(np.int32)
    lowercased = pc.if_else(can_split, pc.ascii_lower(words), words)
    data_buffer = pc.binary_join(list_array(lowercased, [len(lowercased)]), "")[
        0
    ].as_buffer()
    return pa.StringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), data_buffer
    )


def _concat_lists(lists: pa.ListArray, sizes: np.ndarray) -> pa.ListArray:
    """Concatenate consecutive lists in groups of the given ``sizes``."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets(sizes)), lists.values)
