"""Tests for the Katz backoff model against a pure-Python implementation of its textbook definition."""

import re
import zlib
from collections import Counter, defaultdict
from functools import cache
from math import log10

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from guildhall.llm.backoff import COUNTS, good_turing_discounts
from guildhall.llm.katz import KatzModel, katz_scores
from guildhall.llm.shards import ShardPartitioner, group_by_kind
from guildhall.session import configured
from tests.llm.support import create_documents, generate_words, read_table_rows
from tests.support import values

END = None


def tokens(text):
    return [*re.findall(rb"\S+", (text or "").encode().lower()), END]


def grams(text, order):
    padded = [END] * (order - 1) + tokens(text)
    return [
        tuple(padded[start : start + order]) for start in range(len(padded) - order + 1)
    ]


def build_reference_model(texts, order):
    counts_by_context = defaultdict(dict)
    discounts = {}
    for length in range(1, order + 1):
        counts = Counter(ngram for text in texts for ngram in grams(text, length))
        n = Counter(counts.values())
        for r in range(1, 6):
            if n[1] and n[r] and 6 * n[6] != n[1]:
                factor = ((r + 1) * n[r + 1] / n[r] / r - 6 * n[6] / n[1]) / (
                    1 - 6 * n[6] / n[1]
                )
                discounts[length, r] = factor if 0 < factor < 1 else 1
        for ngram, count in counts.items():
            counts_by_context[ngram[:-1]][ngram[-1]] = count

    @cache
    def get_discounted_probs(context):
        counts = counts_by_context[context]
        discounted_counts = {
            word: count * discounts.get((len(context) + 1, count), 1)
            for word, count in counts.items()
        }
        total = sum(counts.values()) + (discounted_counts == counts)
        return {word: count / total for word, count in discounted_counts.items()}

    @cache
    def get_backoff_weight(context):
        lower_order_mass = (
            sum(
                get_probability((*context[1:], word))
                for word in get_discounted_probs(context)
            )
            if context
            else 0
        )
        return (1 - sum(get_discounted_probs(context).values())) / (
            1 - lower_order_mass
        )

    def get_probability(ngram):
        return get_discounted_probs(ngram[:-1]).get(ngram[-1]) or get_backoff_weight(
            ngram[:-1]
        ) * (get_probability(ngram[1:]) if ngram[1:] else 1)

    return get_probability


def compute_reference_scores(training_texts, rows, order):
    get_probability = build_reference_model(training_texts, order)
    return {
        doc_id: sum(log10(get_probability(ngram)) for ngram in grams(text, order))
        for doc_id, text in rows
    }


# Skewed corpus: one phrase makes up a third of all tokens.
TRAINING_TEXTS = [
    " ".join(generate_words(seed, 100, 2000)) + " of the" * 25 for seed in range(60)
] + [None, "", " É\xa0é  W1\n"]


@given(
    st.lists(
        st.tuples(st.integers(0, 300), st.integers(-(2**63), 2**63 - 1)), min_size=1
    )
)
def test_sharding_preserves_records(records):
    matrix = np.array(records).T
    actual = group_by_kind([ShardPartitioner(300).deal("test", matrix[1], matrix)])[
        "test"
    ]
    assert sorted(map(tuple, actual.T)) == sorted(records)


def test_total_discount_equals_singleton_count():
    frequencies = [0, 1000, 300, 140, 80, 50, 35]
    discounts = good_turing_discounts(frequencies)
    assert sum(
        r * n * (1 - discounts[r]) for r, n in enumerate(frequencies)
    ) == pytest.approx(1000)


@pytest.mark.parametrize(
    "context", [(), (END,), (b"of",), (b"of", b"the"), (b"w1", b"w2"), (b"new", b"w1")]
)
def test_reference_probabilities_sum_to_one(context):
    get_probability = build_reference_model(TRAINING_TEXTS, 3)
    vocabulary = {token for text in TRAINING_TEXTS for token in tokens(text)} | {
        b"unknown"
    }
    assert sum(
        get_probability((*context, word)) for word in vocabulary
    ) == pytest.approx(1, abs=1e-12)


@pytest.mark.parametrize(
    ("order", "relayed"), [(1, False), (2, False), (3, False), (2, True)]
)
def test_sharded_scores_match_reference(spark, monkeypatch, order, relayed):
    if relayed:
        monkeypatch.setattr("guildhall.llm.shards._MOST_DIRECT_SHARDS", 2)
    unseen_texts = [
        "never seen before",
        "the of w1 of",
        " ".join(generate_words(99, 50_000, 3000)),
    ]
    rows = list(enumerate(TRAINING_TEXTS[50:] + unseen_texts, -3))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "32k"}):
        model = KatzModel.fit(
            create_documents(spark, [(None, text) for text in TRAINING_TEXTS]), order
        )
    assert model._shards.count > 2 and (model._shards.group > 1) == relayed
    scores = dict(model.score(create_documents(spark, rows)).collect())
    assert scores == pytest.approx(
        compute_reference_scores(TRAINING_TEXTS, rows, order), rel=1e-10
    )


def test_skewed_context_is_balanced_across_shards(spark, tmp_path):
    texts = [
        " ".join(f"the u{doc_id}x{i}" for i in range(200)) for doc_id in range(100)
    ]
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "64k"}):
        KatzModel.fit(create_documents(spark, enumerate(texts)), folder=str(tmp_path))
    shard_sizes = [
        size
        for (size,) in values(
            spark.read.parquet(f"{tmp_path}/counts/order=2"), "length(records)"
        )
    ]
    assert len(shard_sizes) > 4 and max(shard_sizes) < 1.3 * min(shard_sizes)


def test_small_model_scores_larger_corpus_skewed_by_unseen_ngrams(spark, monkeypatch):
    monkeypatch.setattr("guildhall.llm.katz._SAMPLE_FRACTION", 0.5)
    training_texts = [*TRAINING_TEXTS[:20], "rarely seen"]
    model = KatzModel.fit(create_documents(spark, enumerate(training_texts)))
    rows = [
        (seed, " ".join(generate_words(seed, 60)) + " buy now rarely seen" * 20)
        for seed in range(300)
    ]
    docs_df = create_documents(spark, rows)
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "48k"}):
        levels = model._levels_for(docs_df)
        scores = dict(model.score(docs_df).collect())
    assert scores == pytest.approx(
        compute_reference_scores(training_texts, rows, 2), rel=1e-10
    )
    assert levels[0].shards.count > 2 * model._shards.count
    hot_bigrams, _ = model._vocabulary.grams(pa.array(["buy now rarely seen"]), 2)
    replicated_counts = {
        (first, second): count
        for first, second, count in levels[1].frequent[COUNTS].T[::-1]
    }
    assert [
        replicated_counts[first, second] for first, second in hot_bigrams.T[1:-1]
    ] == [0, 0, 1]


def test_hot_unseen_bigram_backs_off_to_shard_local_unigram(spark, monkeypatch):
    training_texts = ["a b", "rare"]
    rows = [(1, "new rare a b")]
    model = KatzModel.fit(create_documents(spark, enumerate(training_texts)))
    bigrams, _ = model._vocabulary.grams(pa.array(["new rare"]), 2)
    monkeypatch.setattr(
        model,
        "_hot_grams",
        lambda level, _: bigrams[:, 1:2] if level.order == 2 else bigrams[:1, :0],
    )
    assert dict(model.score(create_documents(spark, rows)).collect()) == pytest.approx(
        compute_reference_scores(training_texts, rows, 2)
    )


def test_loaded_model_handles_null_and_duplicate_ids(spark, tmp_path):
    training_texts = ["a b", "a b", "b"]
    KatzModel.fit(
        create_documents(spark, enumerate(training_texts)), folder=str(tmp_path)
    )
    scores_df = KatzModel.load(spark, str(tmp_path)).score(
        create_documents(spark, [(None, "a"), (1, "a c"), (1, "a c")])
    )
    assert dict(scores_df.collect()) == pytest.approx(
        {1: 2 * compute_reference_scores(training_texts, [(1, "a c")], 2)[1]}
    )


def test_handles_empty_training_and_scoring_input(spark):
    model = KatzModel.fit(create_documents(spark, []))
    assert dict(model.score(create_documents(spark, [(1, "any text")])).collect()) == {
        1: 0
    }
    assert model.score(create_documents(spark, []), baseline=True).collect() == []


def test_job_matches_reference_on_sample_corpus(spark, data_root):
    rows = read_table_rows(data_root / "sf0.001", "documents", "doc_id", "text")
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id, _ in rows}
    training_texts = [text for doc_id, text in rows if not held_out[doc_id]]
    counts = Counter(token for text in training_texts for token in tokens(text))
    expected_scores = compute_reference_scores(training_texts, rows, 2)

    result = {
        row.doc_id: row
        for row in katz_scores(spark, str(data_root / "sf0.001")).collect()
    }
    assert len(result) == len(rows)
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokens(text)]
        baseline_score = sum(
            log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        assert result[doc_id][1:5] == (
            held_out[doc_id],
            len(token_counts),
            np.count_nonzero(token_counts),
            counts.total(),
        )
        assert result[doc_id][5:7] == pytest.approx(
            (baseline_score, expected_scores[doc_id]), rel=1e-10
        )
    assert (
        sum(row.score - row.base_score for row in result.values() if row.held_out) > 0
    )
