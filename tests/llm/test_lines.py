"""Test line deduplication on synthetic texts and against the reference SQL."""

from hashlib import shake_128

import pytest
from pyspark.sql.functions import lit

from guildhall.llm.lines import drop_repeated_lines, line_dedup, apply_line_dedup
from guildhall.llm.sql import LINE_DEDUP
from tests.llm.support import run_sql, create_documents, uses_python_udf
from tests.shuffles import measure_shuffle
from tests.support import assert_same_rows, values

FOOTER = "subscribe to the newsletter for more of this"


@pytest.fixture(params=["spark", "cluster_like"])
def session(request):
    return request.getfixturevalue(request.param)


def deduplicate_lines(session, rows):
    return values(
        drop_repeated_lines(create_documents(session, rows)),
        "doc_id",
        "text",
        "n_lines",
        "n_dropped",
    )


def test_keeps_repeated_line_only_in_last_document(session):
    rows = [
        (None, FOOTER),
        (1, f"a\n{FOOTER}\nb\n"),
        (2, f" \t{FOOTER.upper()}\r\n{FOOTER}"),
        (3, f"{FOOTER}\nc"),
        (3, f"d\n{FOOTER}"),
        (4, FOOTER),
        (4, FOOTER),
        (5, f"{FOOTER}\n{FOOTER}"),
        (6, None),
        (7, ""),
    ]
    assert deduplicate_lines(session, rows) == [
        (None, FOOTER, 1, 0),
        (1, "a\nb\n", 4, 1),
        (2, "", 2, 2),
        (3, "c", 2, 1),
        (3, "d", 2, 1),
        (4, "", 1, 1),
        (4, "", 1, 1),
        (5, f"{FOOTER}\n{FOOTER}", 2, 0),
        (6, None, 1, 0),
        (7, "", 1, 0),
    ]


def test_keeps_short_lines_rare_lines_and_non_ascii_case_variants(spark):
    short_line, long_line = "é" * 39, "É" + "X" * 39
    rows = [
        (doc_id, f"  {short_line}  \n{long_line}\n{FOOTER}\n{FOOTER}")
        for doc_id in (1, 2, 3, 4, 4)
    ]
    rows += [(5, f"{short_line}\n{long_line.lower()}"), (None, FOOTER)]
    assert {n_dropped for *_, n_dropped in deduplicate_lines(spark, rows)} == {0}
    assert [
        n_dropped
        for *_, n_dropped in deduplicate_lines(spark, [*rows[:4], (5, "É" + "x" * 39)])
    ] == [1, 1, 1, 1, 0]


def test_fully_deduplicates_long_text(spark):
    lines = [FOOTER if i % 2 else f"line {i}" for i in range(100_000)]
    rows = [(0, "\n".join(lines)), *((doc_id, FOOTER) for doc_id in range(1, 5))]
    assert deduplicate_lines(spark, rows)[0] == (
        0,
        "\n".join(lines[::2]),
        100_000,
        50_000,
    )


def test_removing_only_common_lines_does_not_shuffle_text(cluster_like):
    bodies = [shake_128(str(doc_id).encode()).hexdigest(4000) for doc_id in range(300)]
    rows = [(doc_id, f"{body}\n{FOOTER}") for doc_id, body in enumerate(bodies)]
    result = []
    shuffle_metrics = measure_shuffle(
        cluster_like, lambda: result.extend(deduplicate_lines(cluster_like, rows))
    )
    assert [text for _, text, *_ in result] == [*bodies[:-1], rows[-1][1]]
    assert shuffle_metrics.size < sum(map(len, bodies)) / 10


@pytest.mark.parametrize("common_lines", [0, 1])
def test_removes_repeated_lines_beyond_common_line_limit(
    session, monkeypatch, common_lines
):
    monkeypatch.setattr("guildhall.llm.lines._COMMON_LINES", common_lines)
    rarer_line = FOOTER[::-1]
    rows = [
        (0, rarer_line),
        *((doc_id, f"{rarer_line}\na\n{FOOTER}") for doc_id in range(1, 6)),
        (6, FOOTER),
        (7, FOOTER),
    ]
    assert [text for _, text, *_ in deduplicate_lines(session, rows)] == [
        "",
        "a",
        "a",
        "a",
        "a",
        f"{rarer_line}\na",
        "",
        FOOTER,
    ]


def test_empty_input_returns_no_rows(session):
    assert deduplicate_lines(session, []) == []


def test_preserves_schema_and_updates_n_chars(spark):
    docs_df = create_documents(
        spark, [(doc_id, f"é\n{FOOTER}") for doc_id in range(5)]
    ).withColumn("n_chars", lit(99))
    result_df = apply_line_dedup(docs_df)
    assert result_df.dtypes == docs_df.dtypes and not uses_python_udf(result_df)
    assert values(result_df, "n_chars", "dropped") == [(1, "extra")] * 4 + [
        (99, "extra")
    ]


def test_job_matches_reference_sql(session, data_root):
    data_dir = data_root / "sf0.01"
    assert_same_rows(
        line_dedup(session, str(data_dir)).collect(),
        run_sql(data_dir, "documents", LINE_DEDUP),
    )
