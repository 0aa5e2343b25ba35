"""Tests for removing documents from a corpus. All texts are synthetic."""

from hashlib import shake_128

from guildhall.llm.corpus import nest_rows, without
from tests.llm.support import create_documents
from tests.shuffles import measure_shuffle
from tests.support import values


def test_dropped_texts_are_not_shuffled(cluster_like):
    rows = [
        (doc_id, shake_128(str(doc_id).encode()).hexdigest(4000))
        for doc_id in range(300)
    ]
    actual = []
    docs_df = nest_rows(create_documents(cluster_like, rows))
    excluded_df = docs_df.where("doc_id % 3 != 0")
    shuffle_metrics = measure_shuffle(
        cluster_like,
        lambda: actual.extend(values(without(docs_df, excluded_df), "doc_id", "text")),
    )
    assert actual == rows[::3]
    assert shuffle_metrics.size < sum(len(text) for _, text in rows) / 10


def test_prefilter_false_positives_are_not_dropped(cluster_like, monkeypatch):
    monkeypatch.setattr("guildhall.operators.prefilter._WORDS", 4)
    docs_df = nest_rows(
        create_documents(
            cluster_like, [(doc_id, "a") for doc_id in (None, 0, *range(300))]
        )
    )
    actual = values(without(docs_df, docs_df.where("doc_id % 3 != 0")), "doc_id")
    assert actual == [(doc_id,) for doc_id in (None, 0, *range(0, 300, 3))]
