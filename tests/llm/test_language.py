"""Test character language models against a reference implementation, and language identification on synthetic data."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from guildhall.llm.kneser_ney import (
    NUM_CODE_POINTS,
    CharacterGrams,
    KneserNey,
    compute_cross_entropies,
    compute_probabilities,
)
from guildhall.llm.language import (
    LanguageIdentifier,
    document_languages,
    filter_known_languages,
)
from tests.llm.support import create_documents, stored, read_table_rows
from tests.support import values

SYLLABLES = {
    "north": "sk ald ur heim vik or en grim",
    "south": "la mi so ra ne ti bel ia",
    "east": "ка ро ми ст на во ле",
    "unlearned": "xo qu zy pf wuj cc",
}


def generate_text(lang, seed, num_words=80):
    rng = random.Random(f"{lang}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def create_labelled_documents(spark, rows):
    return stored(
        spark, {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}, rows
    )


def train_model(texts, order):
    ngrams = CharacterGrams.of(texts, order)
    return KneserNey(ngrams.distinct, np.bincount(ngrams.codes))


def reference_probability(counts, ngram):
    if not ngram:
        return 1 / NUM_CODE_POINTS
    backoff = reference_probability(Counter(seen[1:] for seen in counts), ngram[1:])
    context_counts = [
        count for seen, count in counts.items() if seen[:-1] == ngram[:-1]
    ]
    n = Counter(counts.values())
    discount = n[1] / (n[1] + 2 * n[2]) if n[1] and n[2] else 0.75
    if not context_counts:
        return backoff
    return (
        max(counts[ngram] - discount, 0) + discount * len(context_counts) * backoff
    ) / sum(context_counts)


def test_cross_entropy_matches_reference():
    def get_trigrams(text):
        return [f"  {text} "[start : start + 3] for start in range(len(text) + 1)]

    train_texts = [generate_text("north", seed, 20) for seed in range(3)]
    counts = Counter(ngram for text in train_texts for ngram in get_trigrams(text))
    expected = np.mean(
        [
            -np.log2(reference_probability(counts, ngram))
            for ngram in get_trigrams("skald vik éz or")
        ]
    )
    actual = compute_cross_entropies(
        [train_model(train_texts, 3)],
        CharacterGrams.of(["12", "Skald, VIK 7 Éz\n\nor!", ""], 3),
    )
    assert actual.tolist() == [[0, pytest.approx(expected), 0]]


@pytest.mark.parametrize("context", ["sk", " h", "zs", "zz"])
def test_probabilities_sum_to_one(context):
    ngrams = np.vstack(
        [
            np.repeat([[ord(c)] for c in context], NUM_CODE_POINTS, axis=1),
            np.arange(NUM_CODE_POINTS),
        ]
    )
    (probabilities,) = compute_probabilities(
        [train_model([generate_text("north", 0)], 3)], ngrams
    )
    assert probabilities.sum() == pytest.approx(1)


def test_keeps_known_languages_and_rejects_other_text(spark):
    rows = [
        (seed, generate_text(lang, seed), lang)
        for lang in ("north", "south", "east")
        for seed in range(80)
    ]
    rows += [
        (None, generate_text("north", 0), "north"),
        (1, None, "north"),
        (2, "", "west"),
    ]
    rows += [(3, generate_text("unlearned", 1), None)]
    identifier = LanguageIdentifier.fit(
        create_labelled_documents(spark, rows), sample_bytes=100_000
    )

    mixed_language_text = (
        generate_text("north", 1, 2000) + " " + generate_text("south", 1, 5000) * 100
    )
    texts = [
        generate_text("north", -1).upper(),
        generate_text("east", -1, 4),
        mixed_language_text,
        generate_text("unlearned", 0),
        "汉字" * 40,
    ]
    docs_df = create_documents(spark, enumerate([*texts, None, "", "123 -- 4.5"]))
    predictions_df = docs_df.select(
        "doc_id", identifier.identify(spark, "text").alias("v")
    ).select("doc_id", "v.*")
    _, languages, scores, rejected, _ = zip(*values(predictions_df))
    assert languages[:3] == ("north", "east", "south") and languages[5:] == ("und",) * 3
    assert set(languages[3:5]) <= {"north", "south", "east"}
    assert rejected == (False,) * 3 + (True,) * 5
    assert all(0.5 <= score <= 1 for score in scores[:3]) and all(
        0 <= score < 0.5 for score in scores[3:]
    )

    filtered_df = filter_known_languages(docs_df.union(docs_df), identifier)
    assert filtered_df.dtypes == docs_df.dtypes and values(filtered_df, "doc_id") == [
        (n // 2,) for n in range(6)
    ]
    assert (
        filter_known_languages(create_documents(spark, []), identifier).collect() == []
    )


def test_single_language_model_rejects_other_scripts(spark):
    identifier = LanguageIdentifier.fit(
        create_labelled_documents(
            spark, [(seed, generate_text("north", seed), "north") for seed in range(40)]
        )
    )
    assert identifier.guesses(
        [generate_text("north", -1), generate_text("east", 0)]
    ).field("rejected").to_pylist() == [False, True]


def test_handles_tied_scores_and_empty_training_set(spark):
    tied_identifier = LanguageIdentifier.fit(
        create_labelled_documents(spark, [(1, "same text", "b"), (1, "same text", "a")])
    )
    assert tied_identifier.guesses(["same"])[0]["lang"].as_py() == "a"
    untrained_predictions = (
        LanguageIdentifier.fit(create_labelled_documents(spark, []))
        .guesses(["text", "42"])
        .to_pylist()
    )
    assert [(pred["lang"], pred["rejected"]) for pred in untrained_predictions] == [
        ("und", False),
        ("und", True),
    ]


def test_held_out_accuracy_on_sample_corpus(spark, data_root):
    labels = dict(read_table_rows(data_root / "sf0.01", "documents", "doc_id", "lang"))
    rows = document_languages(spark, str(data_root / "sf0.01")).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        n: zlib.crc32(str(n).encode()) % 3 == 1 for n in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )
    assert np.mean([row.rejected for row in rows]) < 0.01
