"""Encode batches of text as token ids using a ``tokenizers`` file."""

from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from guildhall.llm.arrays import lengths_to_offsets
from guildhall.llm.words import Words

TOKEN_DTYPE = np.dtype("<u4")

_CACHE_SCHEMA = pa.schema({"word": pa.large_string(), "ids": pa.large_binary()})
_MAX_CACHE_BYTES = 40 << 20
_WORDS_PER_CALL = 2048


class Encoder:
    """A tokenizer with special tokens, padding and truncation disabled.

    If ``by_word`` is set, each distinct word is tokenized once and cached. This is much faster, and
    produces the same ids for tokenizers that drop whitespace and never merge across it.
    """

    def __init__(self, definition: str, by_word: bool):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._by_word = by_word
        self._memory = _CACHE_SCHEMA.empty_table()

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text."""
        if not self._by_word:
            encodings = (
                self._tokenizer.encode(text, add_special_tokens=False)
                for text in texts.to_pylist()
            )
            return [np.array(encoding.ids, TOKEN_DTYPE) for encoding in encodings]
        words = Words.of(texts)
        id_bytes, offsets = words.spelled(
            self._ids_of(words.vocabulary.cast(pa.large_string()))
        )
        return [
            id_bytes[start:end].view(TOKEN_DTYPE)
            for start, end in pairwise(offsets[words.bounds].tolist())
        ]

    def _ids_of(self, vocabulary: pa.Array) -> pa.Array:
        """Return the token ids of each distinct word as bytes, tokenizing only cache misses."""
        vocab_indices = pc.index_in(self._memory["word"], vocabulary)
        hit_indices = vocab_indices.drop_null().to_numpy()
        is_miss = np.ones(len(vocabulary), bool)
        is_miss[hit_indices] = False
        misses = vocabulary.filter(is_miss)
        batches = (
            self._tokenize(misses[i : i + _WORDS_PER_CALL])
            for i in range(0, len(misses), _WORDS_PER_CALL)
        )
        new_entries = pa.Table.from_batches(batches, _CACHE_SCHEMA)

        ids = pa.concat_tables(
            [self._memory.filter(vocab_indices.is_valid()), new_entries]
        )["ids"].combine_chunks()
        # No eviction is needed: frequent words appear early, so a full cache already contains them.
        if self._memory.nbytes < _MAX_CACHE_BYTES:
            self._memory = pa.concat_tables([self._memory, new_entries])
        return ids.take(
            np.argsort(np.concatenate([hit_indices, np.flatnonzero(is_miss)]))
        )

    def _tokenize(self, words: pa.Array) -> pa.RecordBatch:
        encoding = self._tokenizer.encode(
            words.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        buffers = map(
            pa.py_buffer,
            (
                lengths_to_offsets(counts * TOKEN_DTYPE.itemsize),
                np.array(encoding.ids, TOKEN_DTYPE),
            ),
        )
        ids = pa.Array.from_buffers(pa.large_binary(), len(words), [None, *buffers])
        return pa.record_batch([words, ids], schema=_CACHE_SCHEMA)


@lru_cache(maxsize=1)
def shared_encoder(definition: str, by_word: bool) -> Encoder:
    """Return a cached encoder shared by all tasks in a worker process."""
    return Encoder(definition, by_word)
