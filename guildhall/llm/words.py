"""Word splitting, hashing and normalization for batches of texts, using flat arrays."""

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from guildhall.llm.arrays import lengths_to_offsets, get_bytes_and_offsets, mix_bits

SPACE = ord(" ")
_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

_UNSPACED_SCRIPTS = "Han Hiragana Katakana Bopomofo Yi Thai Lao Khmer Myanmar Tai_Le New_Tai_Lue Tai_Tham".split()
# Matches a character from these scripts or a kana long-vowel sign, plus any combining marks.
_UNSPACED_CHAR_PATTERN = (
    "[" + "".join(rf"\p{{{script}}}" for script in _UNSPACED_SCRIPTS) + r"ーｰ]\pM*"
)


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts: text i is ``codes[bounds[i]:bounds[i + 1]]``.

    Each code is an index into ``vocabulary``, so each distinct word is processed only once.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split non-null texts on runs of ASCII whitespace."""
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten()
        encoded = words.dictionary_encode()
        offsets = lengths_to_offsets(pc.list_value_length(word_lists).to_numpy())
        # Drop the empty strings produced by leading or trailing whitespace.
        empty_indices = np.flatnonzero(pc.binary_length(words).to_numpy() == 0)
        codes = np.delete(encoded.indices.to_numpy(), empty_indices)
        return cls(
            encoded.dictionary, codes, offsets - np.searchsorted(empty_indices, offsets)
        )

    def __getitem__(self, text: int) -> np.ndarray:
        return self.codes[self.bounds[text] : self.bounds[text + 1]]

    def coded_like(self, other: "Words") -> "Words":
        """Re-encode the words with the vocabulary of ``other``, using -1 for out-of-vocabulary words."""
        code_mapping = (
            pc.index_in(self.vocabulary, other.vocabulary).fill_null(-1).to_numpy()
        )
        return Words(other.vocabulary, code_mapping[self.codes], self.bounds)

    def spelled(self, vocab_bytes: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Look up each word in ``vocab_bytes`` and return the concatenated bytes and per-word offsets."""
        return get_bytes_and_offsets(vocab_bytes.take(self.codes))


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit word hashes and per-text offsets, lowercasing A-Z and splitting on ASCII whitespace."""
    data, text_starts = get_bytes_and_offsets(pc.ascii_lower(texts))
    data = np.insert(
        np.append(data, np.full(8, SPACE, np.uint8)), text_starts[:-1], SPACE
    )
    in_word = (data != SPACE) & ((data < ord("\t")) | (data > ord("\r")))
    starts, ends = (np.flatnonzero(np.diff(in_word)) + 1).reshape(-1, 2).T
    text_offsets = np.searchsorted(starts, text_starts + np.arange(len(text_starts)))

    # Read words in 8-byte chunks, mixing each chunk with its distance from the end of the word.
    chunk_counts = (ends - starts + 7) >> 3
    chunk_offsets = lengths_to_offsets(chunk_counts)
    positions = 8 * np.arange(chunk_offsets[-1]) + np.repeat(
        starts - 8 * chunk_offsets[:-1], chunk_counts
    )
    remaining = np.repeat(ends, chunk_counts) - positions
    chunks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))[
        positions
    ] & _PREFIX_MASKS.take(remaining, mode="clip")
    return (
        np.add.reduceat(
            mix_bits(mix_bits(chunks) + remaining.view(np.uint64)), chunk_offsets[:-1]
        ).view(np.int64),
        text_offsets,
    )


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of a text."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


@cache
def folding(categories: str) -> np.ndarray:
    """Build a lookup table that lowercases code points in the given Unicode categories and maps the rest to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    normalized = (
        ord(c.lower()[0]) if unicodedata.category(c)[0] in categories else SPACE
        for c in characters
    )
    return np.fromiter(normalized, np.uint32)


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase texts and replace all but letters, marks and numbers with spaces, preserving character offsets."""
    table = folding("LMN")
    normalized = (
        table.take(code_points(text)).tobytes().decode("utf-32-le")
        for text in texts.to_pylist()
    )
    return pa.array(normalized, pa.large_string())


def word_spans(normalized_text: str) -> np.ndarray:
    """Return the start and end offset of each word in a normalized text, in code points."""
    in_word = code_points(normalized_text) != SPACE
    return np.flatnonzero(np.diff(in_word, prepend=False, append=False)).reshape(-1, 2)


def segment_unspaced_scripts(normalized_texts: pa.Array) -> pa.Array:
    """Pad each character of a script written without spaces so that it becomes a separate word."""
    return pc.replace_substring_regex(normalized_texts, _UNSPACED_CHAR_PATTERN, r" \0 ")


def segmented_word_spans(normalized_text: str) -> np.ndarray:
    """Return the span in ``normalized_text`` of each word produced by ``segment_unspaced_scripts``."""
    starts, ends = word_spans(
        segment_unspaced_scripts(pa.array([normalized_text]))[0].as_py()
    ).T
    positions = np.flatnonzero(code_points(normalized_text) != SPACE)
    offsets = lengths_to_offsets(ends - starts)
    return np.column_stack([positions[offsets[:-1]], positions[offsets[1:] - 1] + 1])
