"""Test license detection on synthetic texts with injected notices."""

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from guildhall.llm import license_terms
from guildhall.llm.license_texts import TEMPLATES, LicenseTemplate
from guildhall.llm.licenses import (
    GUARANTEED_MATCH_BYTES,
    find_licenses,
    license_notices,
    winnow,
)
from guildhall.llm.words import Words
from tests.llm.support import create_documents, generate_words, read_table_rows
from tests.support import values

LETTERS = st.text("abcde", max_size=40)
MIT = next(template.text for template in TEMPLATES if template.license == "MIT")
DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN
THE SOFTWARE."""


def fingerprints(*texts):
    return winnow(Words.of(pa.array(texts)))[0].tolist()


@given(LETTERS, LETTERS, st.text("abcde", min_size=GUARANTEED_MATCH_BYTES, max_size=40))
def test_passage_fingerprints_are_preserved_in_any_context(prefix, suffix, passage):
    assert (
        set()
        < set(fingerprints(passage))
        <= set(fingerprints(f"{prefix} {passage} {suffix}"))
    )


@given(st.lists(LETTERS, min_size=1, max_size=4))
def test_fingerprints_are_independent_of_batching(texts):
    assert fingerprints(*texts) == [
        fingerprint for text in texts for fingerprint in fingerprints(text)
    ]


def test_each_template_matches_only_its_own_license(spark):
    rows = [
        (doc_id, f"😀 w1 w2\n{template.text}\nw3 w4")
        for doc_id, template in enumerate(TEMPLATES)
    ]
    assert values(
        find_licenses(create_documents(spark, rows)),
        "doc_id",
        "license",
        "coverage",
        "start",
        "end",
    ) == [
        (doc_id, template.license, 1, 8, 8 + len(template.text.rstrip(".")))
        for doc_id, template in enumerate(TEMPLATES)
    ]


def test_reports_coverage_for_edited_notices(spark):
    words = MIT.replace("/", " ").split()
    rows = [
        (1, "\n * ".join(words).upper()),
        (
            2,
            " ".join(
                "changed" if i % 10 == 5 else word for i, word in enumerate(words)
            ),
        ),
        (3, " ".join([*words[:30], "by the Made Up Company", *words[30:]])),
        (4, " ".join(words[:30])),
        (
            5,
            "Released under the Imaginary License. Some rights reserved. Licensed under CC BY-NC 9.9",
        ),
    ]
    changed_fraction = len(words[5::10]) / len(words)
    actual = values(
        find_licenses(create_documents(spark, rows)), "doc_id", "license", "coverage"
    )
    assert actual == [
        (1, "MIT", 1),
        (2, "MIT", pytest.approx(1 - changed_fraction)),
        (3, "MIT", 1),
    ]


def test_coverage_and_spans_use_full_license_text(spark):
    grant = MIT.partition(" THE SOFTWARE IS PROVIDED")[0]
    expected = [
        (f"{grant} {DISCLAIMER}", "MIT", 1),
        (grant, "MIT", pytest.approx(87 / 163)),
        (license_terms.CC0_1, "CC0-1.0", 1),
        (license_terms.EPL_2, "EPL-2.0", 1),
        (license_terms.BOOST_1, "BSL-1.0", 1),
    ]
    matches_df = find_licenses(
        create_documents(spark, enumerate(text for text, *_ in expected))
    )
    assert values(matches_df, "doc_id", "license", "coverage", "start", "end") == [
        (doc_id, name, coverage, 0, len(text) - 1)
        for doc_id, (text, name, coverage) in enumerate(expected)
    ]


def test_handles_edge_case_rows_and_long_text_with_many_notices(spark):
    notice = "All rights reserved. "
    long_text = " ".join(generate_words(0, 600_000)) + " " + notice * 1500
    rows = [
        (None, notice),
        (1, None),
        (2, ""),
        (3, notice),
        (3, notice),
        (4, long_text),
    ]
    counts_df = find_licenses(create_documents(spark, rows)).groupBy("doc_id").count()
    assert values(counts_df) == [(None, 1), (3, 2), (4, 1500)]
    assert find_licenses(create_documents(spark, [])).collect() == []


def test_rejects_template_too_short_to_fingerprint(spark):
    with pytest.raises(ValueError, match="at least"):
        find_licenses(
            create_documents(spark, []), [LicenseTemplate("MIT", "MIT License")]
        )


def test_job_matches_substring_search_on_sample_corpus(spark, data_root):
    notices = {
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
        "Released under the MIT License": "MIT",
        "Licensed under the Apache License, Version 2.0": "Apache-2.0",
        "licensed under the GNU General Public License, version 3": "GPL-3.0",
        "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
    }
    texts = dict(read_table_rows(data_root / "sf0.01", "documents", "doc_id", "text"))
    expected = {
        (doc_id, *notice)
        for doc_id, text in texts.items()
        for notice in notices.items()
        if notice[0] in text
    }
    rows = license_notices(spark, str(data_root / "sf0.01")).collect()
    assert (
        expected
        and {
            (row.doc_id, texts[row.doc_id][row.start : row.end], row.license)
            for row in rows
        }
        == expected
    )
