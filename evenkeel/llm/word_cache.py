"""Cache token ids per word so that the tokenizer runs only on cache misses.

Most tokenizers never emit a token that crosses a word boundary, so a text's token ids are the
concatenation of its words' ids. Each optimization is first validated on a probe text and is
disabled if it changes the tokenizer's output.
"""

from collections.abc import Sequence
from itertools import batched, chain
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from evenkeel.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    pack_leading_bytes,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)

_SLOT_BITS = 20
_MAX_KEY_BYTES = 15
_MAX_STORED_IDS = 4_000_000
_WORDS_PER_CALL = 256
_IS_WORD_DELIMITER = np.isin(np.arange(256), list(b" \n.,;:!?"))
_IS_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
# The second-to-last UTF-8 byte of every non-ASCII whitespace character is one of these.
_MAY_START_MULTIBYTE_SPACE = np.isin(np.arange(256), (0xC2, 0x9A, 0x80, 0x81))
# Latin, Greek and Cyrillic are below this code point. Their letters never combine with each other.
_SIMPLE_LETTER_CODE_POINT_LIMIT = 0x530
# Covers every character class next to every type of word separator.
_PROBE_TEXT = "It's a test.\nOf  the 2,048 \t(ways)!\n\n in the\r\nÉté \u0301x\xa0 y ΟΔΟΣ 中文 . e.g., "


class WordCache:
    """A direct-mapped cache from the bytes of a short word to its token ids."""

    def __init__(self, tokenizer: Tokenizer, id_dtype: np.dtype) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        # Each slot holds a key as two 64-bit halves, and the start and end offsets of its ids.
        self._keys = np.zeros((1 << _SLOT_BITS, 2), np.uint64)
        self._spans = np.zeros((1 << _SLOT_BITS, 2), np.int32)
        self._ids = np.empty(1 << 20, id_dtype)
        self._n_ids = 0
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        probe = _PROBE_TEXT + " ".join(token.content for token in added_tokens)
        expected_ids = tokenizer.encode(probe, add_special_tokens=False).ids
        for optimizations in ((True, _spelling(tokenizer)), (True, {}), (False, {})):
            self._by_word, self._spelling = optimizations
            if self.encode(pa.array([probe]))[0].tolist() == expected_ids:
                break
            self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets where each text starts."""
        if self._n_ids > _MAX_STORED_IDS:
            self._forget()
        data, text_offsets = get_bytes_and_offsets(texts)
        padded = np.append(data, np.zeros(16, np.uint8))
        is_boundary = (
            _find_word_starts(padded) if self._by_word else np.zeros(len(padded), bool)
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        starts, ends = self._spans_of(padded, word_offsets).T
        ids = self._ids[concat_ranges(starts, ends - starts)]
        return (
            ids,
            lengths_to_offsets(ends - starts)[
                np.searchsorted(word_offsets, text_offsets)
            ],
        )

    def _forget(self) -> None:
        self._keys[:], self._n_ids = 0, 0

    def _spans_of(self, data: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
        """Return each word's span in the token id buffer, encoding any cache misses first."""
        starts = word_offsets[:-1]
        lengths = np.diff(word_offsets)
        low = pack_leading_bytes(data, starts, lengths)
        high = pack_leading_bytes(data, starts + 8, np.clip(lengths - 8, 0, 7))
        high |= np.minimum(lengths, _MAX_KEY_BYTES + 1).astype(np.uint64) << np.uint64(
            56
        )
        slots = (mix64(low + mix64(high)) >> np.uint64(64 - _SLOT_BITS)).view(np.int64)
        keys = self._keys.take(slots, axis=0)
        spans = self._spans.take(slots, axis=0)
        misses = np.flatnonzero((keys[:, 0] != low) | (keys[:, 1] != high))
        words = to_binary_array(data, word_offsets).take(misses).dictionary_encode()
        spans[misses] = self._store(words.dictionary.cast(pa.string()))[
            words.indices.to_numpy()
        ]

        cacheable = misses[lengths[misses] <= _MAX_KEY_BYTES]
        target_slots, first_indices = np.unique(slots[cacheable], return_index=True)
        to_insert = cacheable[first_indices]
        self._keys[target_slots] = np.column_stack([low[to_insert], high[to_insert]])
        self._spans[target_slots] = spans[to_insert]
        return spans

    def _store(self, words: pa.Array) -> np.ndarray:
        """Encode words and return their spans. Simple words go directly to the subword model."""
        is_simple = np.zeros(len(words), bool)
        if self._spelling:
            pattern = rf"\A ?[{''.join(map(chr, self._spelling)).strip()}]+\z"
            is_simple = pc.match_substring_regex(words, pattern).to_numpy(
                zero_copy_only=False
            )
        strings = words.to_numpy(zero_copy_only=False)
        spans = np.empty((len(words), 2), np.int32)
        for mask, encode in (
            (is_simple, self._by_model),
            (~is_simple, self._by_tokenizer),
        ):
            ids, counts = [], []
            for batch in batched(strings[mask], _WORDS_PER_CALL):
                encode(batch, ids, counts)
            offsets = self._n_ids + lengths_to_offsets(counts)
            if offsets[-1] > len(self._ids):
                self._ids = np.resize(self._ids, 2 * offsets[-1])
            self._ids[self._n_ids : offsets[-1]], self._n_ids = ids, offsets[-1]
            spans[mask] = np.column_stack([offsets[:-1], offsets[1:]])
        return spans

    def _by_model(
        self, words: Sequence[str], ids: list[int], counts: list[int]
    ) -> None:
        tokenize = self._tokenizer.model.tokenize
        translation_table = self._spelling
        tokens = [tokenize(word.translate(translation_table)) for word in words]
        ids.extend(map(attrgetter("id"), chain.from_iterable(tokens)))
        counts.extend(map(len, tokens))

    def _by_tokenizer(
        self, words: Sequence[str], ids: list[int], counts: list[int]
    ) -> None:
        encoded = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        ids.extend(encoded.ids)
        counts.extend(
            np.bincount(np.int64(encoded.word_ids), minlength=len(words)).tolist()
        )


def _spelling(tokenizer: Tokenizer) -> dict[int, str]:
    """Map a leading space, and each letter that does not split words, to its pre-tokenized form."""

    def pre_tokenize(word: str) -> list[str]:
        normalised = (
            tokenizer.normalizer.normalize_str(word) if tokenizer.normalizer else word
        )
        return [
            part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalised)
        ]

    if tokenizer.pre_tokenizer is None or len(pre_tokenize(" aaa")) != 1:
        return {}
    translation_table = {ord(" "): pre_tokenize(" a")[0][:-1]}
    for letter in filter(str.isalpha, map(chr, range(_SIMPLE_LETTER_CODE_POINT_LIMIT))):
        if len(parts := pre_tokenize(f"a{letter}a")) == 1:
            translation_table[ord(letter)] = parts[0][1:-1]
    return translation_table


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Mark starts of whitespace runs, punctuation after a letter, and letters that start a line."""
    positions = np.flatnonzero(_IS_WORD_DELIMITER.take(data))
    delimiter = data[positions]
    prev_byte = data[positions - 1]
    second_prev_byte = data[positions - 2]
    starts_whitespace = (
        (delimiter <= ord(" "))
        & (prev_byte > ord(" "))
        & ~_MAY_START_MULTIBYTE_SPACE[second_prev_byte]
    )
    # All characters with the lead byte C3 are letters, except the signs × and ÷.
    after_accent = (
        (second_prev_byte == 0xC3) & (prev_byte != 0x97) & (prev_byte != 0xB7)
    )
    is_start = np.zeros(len(data), bool)
    is_start[
        positions[starts_whitespace | _IS_ASCII_LETTER[prev_byte] | after_accent]
    ] = True
    line_starts = positions[starts_whitespace & (delimiter == ord("\n"))] + 1
    is_start[line_starts[_IS_ASCII_LETTER[data[line_starts]]]] = True
    return is_start
