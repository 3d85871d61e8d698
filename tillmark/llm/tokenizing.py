"""Batch tokenization that encodes each distinct word once when doing so gives identical ids."""

import re
from array import array
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillmark.llm.arrays import (
    byte_lengths,
    chunk_slices,
    lengths_to_offsets,
    concat_ranges,
    split_words,
)
from tillmark.llm.corpus import CHUNK_BYTES

CACHED_WORDS = 2**21
CACHED_BYTES = 2**24

# Cache overhead per word, excluding its text and token ids: two offsets and a count.
_BYTES_PER_WORD = 20
# Latin letters, except the dotted capital I: its lowercase form ends in a mark that splits a word.
_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-\u012f\u0131-\u024f]+)([.,]?)")
_PROBE = (
    "It's 42 Degrees,\tsaid  Élodie.\nThe SAME.. the same,\r\n unbelievably (naïve)! "
)


class Encoder:
    """Encodes texts with the given tokenizer, without special tokens.

    A tokenizer that discards whitespace encodes each word independently. If a probe text confirms
    this behaviour, token ids are cached per word across calls. The least frequently used words are
    evicted once the cache exceeds `CACHED_WORDS` or `CACHED_BYTES`. Texts are processed in chunks
    of about `CHUNK_BYTES`.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._spellings = {
            codepoint: self._spelling(chr(codepoint)) for codepoint in range(0x250)
        }
        self._endings = {suffix: self._encode_text(suffix) for suffix in ("", ".", ",")}
        self._words = pa.array([], pa.large_binary())
        self._uses = np.zeros(0, np.int32)
        self._ids = np.zeros(0, np.uint32)
        self._offsets = np.zeros(1, np.int64)
        probe_ids, _ = self._encode_by_word(pa.array([_PROBE]))
        self._by_word = probe_ids.tolist() == self._encode_text(_PROBE)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of one or more texts, and the offset of each text."""
        encode = self._encode_by_word if self._by_word else self._encode_by_text
        chunks = chunk_slices(byte_lengths(texts), CHUNK_BYTES)
        ids, lengths = zip(*(encode(texts[chunk]) for chunk in chunks))
        # Arrow would otherwise retain the memory of its hash tables, which numpy cannot reuse.
        pa.default_memory_pool().release_unused()
        return np.concatenate(ids), lengths_to_offsets(np.concatenate(lengths))

    def _encode_by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return _flatten_token_ids(map(self._encode_text, texts.to_pylist()))

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        self._forget_rare_words()
        words = split_words(texts)
        dict_encoded = words.values.dictionary_encode()
        entries = self._entries(dict_encoded.dictionary)
        starts = self._offsets[entries]
        lengths = self._offsets[entries + 1] - self._offsets[entries]
        word_indices = dict_encoded.indices.to_numpy()
        starts = starts[word_indices]
        lengths = lengths[word_indices]
        return self._ids[concat_ranges(starts, lengths)], np.diff(
            lengths_to_offsets(lengths)[words.first]
        )

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Add uncached words and return each word's cache index. `words` must be distinct."""
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        entries = np.full(len(words), -1)
        entries[input_indices[input_indices >= 0]] = np.flatnonzero(input_indices >= 0)
        new_words = words.filter(entries < 0)
        entries[entries < 0] = len(self._words) + np.arange(len(new_words))
        ids, lengths = _flatten_token_ids(
            map(self._encode_word, new_words.to_numpy(zero_copy_only=False))
        )
        self._words = pa.concat_arrays([self._words, new_words])
        self._offsets = np.append(
            self._offsets[:-1], len(self._ids) + lengths_to_offsets(lengths)
        )
        self._ids = np.append(self._ids, ids)
        self._uses = np.pad(self._uses, (0, len(new_words)))
        self._uses[entries] += 1
        return entries

    def _forget_rare_words(self) -> None:
        """Shrink an oversized cache to half its limits, keeping words seen in the most chunks."""
        cache_bytes = (
            self._words.nbytes
            + self._ids.nbytes
            + self._offsets.nbytes
            + self._uses.nbytes
        )
        if len(self._words) <= CACHED_WORDS and cache_bytes <= CACHED_BYTES:
            return
        lengths = np.diff(self._offsets)
        entry_bytes = (
            byte_lengths(self._words) + self._ids.itemsize * lengths + _BYTES_PER_WORD
        )
        most_used = np.argsort(-self._uses, kind="stable")[: CACHED_WORDS // 2]
        keep_mask = np.zeros(len(lengths), bool)
        keep_mask[most_used] = np.cumsum(entry_bytes[most_used]) <= CACHED_BYTES // 2
        self._words, self._uses = self._words.filter(keep_mask), self._uses[keep_mask]
        self._ids, self._offsets = self._ids[
            np.repeat(keep_mask, lengths)
        ], lengths_to_offsets(lengths[keep_mask])

    def _encode_word(self, word: bytes) -> list[int]:
        """Encode a word, using a lookup table to normalize plain Latin words.

        The table bypasses the normalizer and pre-tokenizer, which dominate the run time.
        """
        text = word.decode()
        match = _PLAIN_WORD.fullmatch(text)
        if not match:
            return self._encode_text(text)
        tokens = self._model.tokenize(match[1].translate(self._spellings))
        return [token.id for token in tokens] + self._endings[match[2]]

    def _spelling(self, char: str) -> str:
        """Return a character after normalization and pre-tokenization."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(char) if normalizer else char
        return (
            "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(text))
            if pre_tokenizer
            else text
        )

    def _encode_text(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


def _flatten_token_ids(id_lists: Iterable[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    ids, lengths = array("I"), array("q")
    for id_list in id_lists:
        ids.extend(id_list)
        lengths.append(len(id_list))
    return np.array(ids, np.uint32), np.array(lengths, np.int64)
