"""Tests for detecting verbatim and edited benchmark items in documents. All items and edits are synthetic."""

import random

import pyarrow as pa
import pytest

from guildhall.llm.decontamination import (
    LeakThresholds,
    benchmark_leaks,
    find_leaks,
    remove_contaminated_docs,
)
from tests.llm.support import create_documents, generate_words, stored, read_table_rows
from tests.support import values

BENCHMARK_ITEMS = [generate_words(1000 + n, 40) for n in range(30)]


def create_benchmark(spark, rows=None):
    rows = enumerate(map(" ".join, BENCHMARK_ITEMS)) if rows is None else rows
    return stored(spark, {"item_id": pa.int64(), "text": pa.string()}, rows)


def generate_contaminated_text(seed, passage, before=200):
    return " ".join(
        [*generate_words(seed, before), *passage, *generate_words(-seed, 50)]
    )


def test_detects_edited_copies_and_ignores_clean_documents(spark):
    leaked_passages = [
        BENCHMARK_ITEMS[0],
        [f"«{word.upper()}»," for word in BENCHMARK_ITEMS[1]],
        ["other" if i % 3 == 2 else word for i, word in enumerate(BENCHMARK_ITEMS[2])],
        [word for i, word in enumerate(BENCHMARK_ITEMS[3]) if i % 5],
        [
            f"{word} well" if i % 4 == 0 else word
            for i, word in enumerate(BENCHMARK_ITEMS[4])
        ],
        BENCHMARK_ITEMS[5][20:] + BENCHMARK_ITEMS[5][:20],
        BENCHMARK_ITEMS[6][10:24],
    ]
    clean_passages = [
        BENCHMARK_ITEMS[7][:7],
        random.Random(0).sample(BENCHMARK_ITEMS[8], 40),
        *([] for _ in range(200)),
    ]
    docs_df = create_documents(
        spark,
        [
            (n, generate_contaminated_text(n + 1, words))
            for n, words in enumerate(leaked_passages + clean_passages)
        ],
    )
    leaks = values(
        find_leaks(docs_df, create_benchmark(spark)), "doc_id", "item_id", "similarity"
    )
    assert [leak[:2] for leak in leaks] == [(n, n) for n in range(len(leaked_passages))]
    assert [similarity == 1 for *_, similarity in leaks] == [True] * 2 + [False] * 5
    assert (
        values(
            find_leaks(docs_df, create_benchmark(spark), block_bytes=3000),
            "doc_id",
            "item_id",
            "similarity",
        )
        == leaks
    )


def test_detects_item_present_in_every_document(spark):
    docs_df = create_documents(
        spark,
        [
            (n, generate_contaminated_text(n + 1, BENCHMARK_ITEMS[0], before=3))
            for n in range(300)
        ],
    )
    assert values(find_leaks(docs_df, create_benchmark(spark)), "doc_id") == [
        (n,) for n in range(300)
    ]


def test_ignores_boilerplate_shared_by_all_items(spark):
    preamble = "read the following question with care and then choose the one best answer from those listed".split()
    benchmark_df = create_benchmark(
        spark,
        [(n, " ".join(preamble + words)) for n, words in enumerate(BENCHMARK_ITEMS)],
    )
    docs_df = create_documents(
        spark,
        [
            (1, generate_contaminated_text(1, preamble)),
            (2, generate_contaminated_text(2, preamble + BENCHMARK_ITEMS[9])),
        ],
    )
    assert values(find_leaks(docs_df, benchmark_df), "doc_id", "item_id") == [(2, 9)]


def numbered(prefix, count):
    return [f"{prefix}x{i}" for i in range(count)]


@pytest.mark.parametrize("questions", [10, 11, 40])
def test_shared_passage_matches_all_its_questions(spark, questions):
    passage = generate_words(77, 59)
    benchmark_df = create_benchmark(
        spark, [(n, " ".join(passage + numbered(f"q{n}", 8))) for n in range(questions)]
    )
    docs_df = create_documents(
        spark,
        [
            (1, generate_contaminated_text(1, passage)),
            (2, generate_contaminated_text(2, passage[20:45])),
            (3, generate_contaminated_text(3, [], 9000)),
        ],
    )
    expected = [
        (doc_id, n, score)
        for doc_id, score in [(1, 118), (2, 50)]
        for n in range(questions)
    ]
    assert (
        values(find_leaks(docs_df, benchmark_df), "doc_id", "item_id", "score")
        == expected
    )
    assert values(remove_contaminated_docs(docs_df, benchmark_df), "doc_id") == [(3,)]


def test_reports_leak_for_every_id_of_duplicate_item(spark):
    item_ids = [None, *range(11)]
    benchmark_df = create_benchmark(
        spark,
        [
            (item_id, " ".join(numbered("a", 90)) + "!" * n)
            for n, item_id in enumerate(item_ids)
        ],
    )
    docs_df = create_documents(
        spark, [(1, generate_contaminated_text(1, numbered("a", 90)[40:55], 9000))]
    )
    assert values(find_leaks(docs_df, benchmark_df), "item_id", "score") == [
        (item_id, 30) for item_id in item_ids
    ]


def test_ignores_instruction_before_shared_passages_regardless_of_block_size(spark):
    instruction = numbered("i", 16)
    passages = [numbered("a", 59), numbered("b", 59)]
    rows = [
        (n, " ".join(instruction + passages[n % 2] + numbered(f"q{n}", 8)))
        for n in range(22)
    ]
    docs_df = create_documents(
        spark,
        [
            (1, generate_contaminated_text(1, instruction, 9000)),
            (2, generate_contaminated_text(2, passages[0])),
        ],
    )
    for block_bytes in (1 << 20, 3000):
        leaks_df = find_leaks(
            docs_df, create_benchmark(spark, rows), block_bytes=block_bytes
        )
        assert values(leaks_df, "doc_id", "item_id") == [
            (2, n) for n in range(0, 22, 2)
        ]


def test_template_text_seeds_alignment_of_heavily_edited_copy(spark):
    template = numbered("t", 200)
    benchmark_df = create_benchmark(
        spark, [(n, " ".join(template + numbered(f"q{n}", 400))) for n in range(12)]
    )
    edited_words = [
        word if i % 2 else "other" for i, word in enumerate(numbered("q5", 400))
    ]
    docs_df = create_documents(
        spark, [(1, generate_contaminated_text(1, template + edited_words, 9000))]
    )
    assert values(find_leaks(docs_df, benchmark_df), "item_id", "score") == [(5, 600)]


def test_handles_seed_hits_exceeding_task_batch_size(spark):
    passage = numbered("r", 150)
    rows = [*((n, " ".join([*passage, f"q{n}"])) for n in range(60)), (60, "ha " * 500)]
    docs_df = create_documents(
        spark, [*((n, " ".join(passage)) for n in range(64)), (64, "ha " * 20_000)]
    )
    leaks = values(
        find_leaks(docs_df, create_benchmark(spark, rows), LeakThresholds(rare_bits=0)),
        "doc_id",
        "item_id",
        "score",
    )
    assert leaks == [
        *((doc_id, n, 300) for doc_id in range(64) for n in range(60)),
        (64, 60, 1000),
    ]


def test_detects_verbatim_and_edited_items_in_languages_without_spaces(spark):
    # These questions and the edit are synthetic test data.
    items = [
        "佐恩岛上最高的塔是哪一座，它建于哪一年",
        "ゾーン島でいちばん高いタワーはどれですか",
        "หอคอยใดสูงที่สุดบนเกาะซอร์น",
    ]
    texts = [
        *(f"😀 前言{item}结束" for item in items),
        items[0].replace("高", "矮"),
        "今年岛上的天气很好",
    ]
    leaks_df = find_leaks(
        create_documents(spark, enumerate(texts)),
        create_benchmark(spark, enumerate(items)),
    )
    assert values(leaks_df, "doc_id", "item_id", "similarity = 1", "start", "end") == [
        *((n, n, True, 4, 4 + len(item)) for n, item in enumerate(items)),
        (3, 0, False, 0, len(items[0])),
    ]


def test_ignores_short_phrase_unless_it_covers_entire_item(spark):
    benchmark_df = create_benchmark(
        spark,
        [(0, " ".join(BENCHMARK_ITEMS[0][:14])), (1, " ".join(BENCHMARK_ITEMS[1][:7]))],
    )
    docs_df = create_documents(
        spark,
        enumerate(
            map(
                " ".join,
                [
                    BENCHMARK_ITEMS[0][:7],
                    BENCHMARK_ITEMS[1][:7],
                    generate_words(2, 9000),
                ],
            )
        ),
    )
    assert values(find_leaks(docs_df, benchmark_df), "doc_id", "item_id") == [(1, 1)]


def test_handles_nulls_duplicates_and_leak_at_end_of_long_text(cluster_like):
    item = " ".join(BENCHMARK_ITEMS[0])
    long_text = f"😀 {' '.join(generate_words(5, 600_000))} {item}"
    docs_df = create_documents(
        cluster_like,
        [
            (None, item),
            (1, None),
            (2, ""),
            (3, long_text),
            (4, item),
            (4, item),
            (5, "yes"),
        ],
    )
    benchmark_df = create_benchmark(
        cluster_like, [(None, item), (None, item), (1, None), (2, ""), (3, "yes")]
    )
    full_match = (None, 0, len(item))
    assert values(
        find_leaks(docs_df, benchmark_df), "doc_id", "item_id", "start", "end"
    ) == [
        (None, *full_match),
        (3, None, len(long_text) - len(item), len(long_text)),
        (4, *full_match),
        (4, *full_match),
    ]
    clean_df = remove_contaminated_docs(docs_df, benchmark_df)
    assert clean_df.dtypes == docs_df.dtypes and values(
        clean_df, "doc_id", "score"
    ) == [(n, "extra") for n in (1, 2, 5)]


def test_keeps_clean_rows_with_null_or_duplicate_ids(cluster_like):
    item = "what is the tallest tower on the made up island of zorn"
    clean_rows = [
        (None, "a clean text"),
        (1, "another one"),
        (1, "another one"),
        (2, None),
    ]
    docs_df = create_documents(
        cluster_like, [*clean_rows, (None, item), (1, item), (3, item), (3, item)]
    )
    assert (
        values(
            remove_contaminated_docs(
                docs_df, create_benchmark(cluster_like, [(0, item)])
            ),
            "doc_id",
            "text",
        )
        == clean_rows
    )


def test_detects_long_and_repetitive_items(spark):
    long_item = generate_words(3, 20_000)
    benchmark_df = create_benchmark(spark, [(0, " ".join(long_item)), (1, "ha " * 500)])
    docs_df = create_documents(
        spark,
        [
            (0, generate_contaminated_text(1, long_item)),
            (1, "ha " * 100_000),
            (2, generate_contaminated_text(2, long_item[15_000:15_030])),
        ],
    )
    leaks = values(
        find_leaks(docs_df, benchmark_df), "doc_id", "item_id", "similarity = 1"
    )
    assert leaks == [(0, 0, True), (1, 1, True), (2, 0, False)]


def test_handles_empty_input(spark):
    assert (
        find_leaks(create_documents(spark, []), create_benchmark(spark)).collect() == []
    )
    assert (
        find_leaks(
            create_documents(spark, [(1, "some text")]), create_benchmark(spark, [])
        ).collect()
        == []
    )


def test_job_finds_all_verbatim_leaks_in_sample_corpus_with_few_extra_matches(
    spark, data_root
):
    folder = data_root / "sf0.01"
    docs, items = read_table_rows(
        folder, "documents", "doc_id", "text"
    ), read_table_rows(folder, "benchmark", "item_id", "text")
    items = [(item_id, " ".join(item.split())) for item_id, item in items]
    docs = [(doc_id, " ".join(text.split())) for doc_id, text in docs]
    exact_matches = {
        (doc_id, item_id)
        for doc_id, text in docs
        for item_id, item in items
        if item in text
    }
    leaks = set(values(benchmark_leaks(spark, str(folder)), "doc_id", "item_id"))
    assert (
        exact_matches
        and exact_matches <= leaks
        and len(leaks) <= 1.3 * len(exact_matches)
    )
