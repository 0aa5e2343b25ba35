"""Test the array helpers against pure Python equivalents."""

from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from guildhall.llm.arrays import sum_by_key
from guildhall.llm.tasks import slice_by_bytes
from guildhall.llm.words import Words, normalize_texts, hash_words, word_spans

TEXTS = st.lists(
    st.text("aAé\x00\x1c\xa0 \t\n\x0b\r", max_size=30) | st.text("ab", max_size=20),
    min_size=1,
)
NUMBERS = st.sampled_from([-(2**63), -1, 0, 1, 2**40, 2**63 - 1])


@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashes, offsets = hash_words(pa.array(["cut off", *texts])[1:])
    words = [text.encode().lower().split() for text in texts]
    assert np.diff(offsets).tolist() == list(map(len, words))
    pairs = set(zip(sum(words, []), hashes.tolist(), strict=True))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


@given(TEXTS)
def test_splits_words_on_ascii_whitespace_only(texts):
    words = Words.of(pa.array(texts))
    for i, text in enumerate(texts):
        assert [
            word.encode() for word in words.vocabulary.take(words[i]).to_pylist()
        ] == text.encode().split()


@settings(deadline=None)
@given(st.text())
def test_normalization_preserves_character_offsets(text):
    normalized = normalize_texts(pa.array([text]))
    words = Words.of(normalized)
    (normalized,) = normalized.to_pylist()
    assert len(normalized) == len(text)
    assert [
        normalized[start:end] for start, end in word_spans(normalized)
    ] == words.vocabulary.take(words[0]).to_pylist()


@given(st.lists(st.tuples(NUMBERS, NUMBERS, NUMBERS)))
def test_sums_are_sorted_by_key(keys):
    distinct_keys, (counts,) = sum_by_key(
        np.array(keys, np.int64).reshape(-1, 3).T, np.ones((1, len(keys)), np.int64)
    )
    assert list(zip(map(tuple, distinct_keys.T.tolist()), counts)) == sorted(
        Counter(keys).items()
    )


@given(st.lists(st.none() | st.text("a", max_size=15)))
def test_batches_cover_all_texts_and_split_at_byte_limit(texts):
    batches = list(slice_by_bytes(pa.array(texts, pa.string()), limit=10))
    assert [text for batch in batches for text in texts[batch]] == texts
    assert all(first.stop == second.start for first, second in pairwise(batches))
    assert all(
        sum(len(text or "") for text in texts[batch][:-1]) < 10 for batch in batches
    )
