"""Test secret detection against a brute-force regex scan. All credentials here are fake."""

import re
from hashlib import sha256

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from guildhall.llm.secrets import BASE_RULES, FORMAT_RULES, find_secrets, secret_spans
from guildhall.llm.trigrams import MATCH_ALL, TrigramIndex, build_trigram_query
from tests.llm.support import create_documents, generate_words, read_table_rows
from tests.support import values

ATOMS = st.sampled_from(
    [
        "a",
        "b",
        "C",
        "ab",
        "abc",
        "bCa",
        "é",
        "[ab]",
        "[a-c]",
        "[^a]",
        ".",
        r"\w",
        r"\b",
        "(?=a)",
    ]
)
PATTERNS = st.recursive(
    ATOMS,
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=4).map("".join),
        st.lists(inner, min_size=2, max_size=3).map(
            lambda options: f"({'|'.join(options)})"
        ),
        st.builds(
            "(?:{}){}".format,
            inner,
            st.sampled_from(["?", "*", "+", "{2}", "{1,2}", "{4}", "{0}", "+?"]),
        ),
        inner.map("(?i:{})".format),
    ),
    max_leaves=8,
)

FAKE_SECRETS = {
    "assign": "API_Key' : \"not-a-real-value",
    "access": "AKIA" + "X" * 16,
    "hex": "0123456789abcdef",
    "private_key": "-----BEGIN TEST PRIVATE KEY-----\nTk9UIEEgS0VZ\n-----END TEST PRIVATE KEY-----",
    "github_token": "ghp_" + "x" * 36,
    "slack_token": "xoxb-" + "x" * 12,
    "stripe_key": "sk_live_" + "x" * 16,
    "google_key": "AIza" + "x" * 35,
    "web_token": "eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx",
    "bearer_token": "Authorization: Bearer " + "x" * 16,
    "url_password": "://nobody:nothing@",
}


def candidates(pattern, texts):
    query = build_trigram_query(pattern)
    return TrigramIndex(pa.array(texts), query.trigrams()).candidates(query).tolist()


def find_secret_spans(spark, rows):
    return [
        (doc_id, list(map(tuple, spans)))
        for doc_id, spans in values(find_secrets(create_documents(spark, rows)))
    ]


@settings(max_examples=300, deadline=None)
@given(
    PATTERNS,
    st.lists(
        st.lists(
            st.sampled_from(["a", "b", "c", "C", "ab", "abc", "bCa", "é", " "]),
            max_size=8,
        )
    ),
)
def test_trigram_index_has_no_false_negatives(pattern, fragments):
    texts = ["", *map("".join, fragments)]
    matching_indices = {
        i for i, text in enumerate(texts) if re.search(pattern, text, re.ASCII)
    }
    assert matching_indices <= set(candidates(pattern, texts))


def test_trigram_index_prunes_candidates():
    texts = ["a TOKEN here", "tok", "en oke ken", "api key", "my apikey", "passwd"]
    assert candidates(BASE_RULES[0].pattern, texts) == [0, 4, 5]


def test_only_rule_without_required_trigrams_needs_full_scan():
    assert [
        rule.kind
        for rule in BASE_RULES + FORMAT_RULES
        if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


def test_detects_every_secret_kind_with_code_point_offsets(spark):
    rows = [
        (doc_id, f"é😀 {secret} é")
        for doc_id, secret in enumerate(FAKE_SECRETS.values())
    ]
    expected = [[(kind, 3, 3 + len(secret))] for kind, secret in FAKE_SECRETS.items()]
    assert find_secret_spans(spark, rows) == list(enumerate(expected))


def test_handles_near_misses_overlaps_edge_case_rows_and_long_text(spark):
    hex_secret = FAKE_SECRETS["hex"]
    filler = " ".join(generate_words(0, 600_000)) + " "
    near_misses = f"token=token: {'x' * 20} AKIA{'X' * 13} {hex_secret[1:]} {hex_secret.upper()} toKen={'x' * 20}"
    rows = [(None, hex_secret), (1, None), (2, ""), (2, "")]
    rows += [(3, near_misses), (4, f"secret={hex_secret}"), (5, filler + hex_secret)]
    assert find_secret_spans(spark, rows) == [
        (None, [("hex", 0, 16)]),
        (1, []),
        (2, []),
        (2, []),
        (3, []),
        (4, [("assign", 0, 23), ("hex", 7, 23)]),
        (5, [("hex", len(filler), len(filler) + 16)]),
    ]
    assert find_secret_spans(spark, []) == []


def test_job_matches_brute_force_scan(spark, data_root):
    assignment = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    reference_rules = [
        ("assign", assignment, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    expected = []
    for doc_id, text in read_table_rows(
        data_root / "sf0.01", "documents", "doc_id", "text"
    ):
        rule_spans = [
            [
                (kind, *match.span())
                for match in re.finditer(pattern, text)
                if len(match[group]) >= min_length
            ]
            for kind, pattern, group, min_length in reference_rules
        ]
        serialized = ",".join(
            "{}:{}:{}".format(*span)
            for span in sorted(sum(rule_spans, []), key=lambda span: span[1])
        )
        expected.append(
            (
                doc_id,
                *map(len, rule_spans),
                sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert values(secret_spans(spark, str(data_root / "sf0.01"))) == expected
