"""Regex-based secret detection, using a trigram index to prefilter the texts for each rule.

The inverted index is partitioned by document: a task indexes each batch of its texts, evaluates every
rule's trigram query against the posting lists, and verifies the candidates. Posting lists do not grow
with the corpus, and no shuffle is needed. A rule with no required trigrams runs on every text.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, concat_ws, sha2, size, transform

from guildhall.llm.corpus import read_table
from guildhall.llm.tasks import map_texts
from guildhall.llm.trigrams import TrigramIndex, build_trigram_query

_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
_FINDINGS_SCHEMA = pa.schema({"doc_id": pa.int64(), "spans": pa.list_(_SPAN_TYPE)})


@dataclass(frozen=True)
class SecretRule:
    """A regex rule for one kind of secret. The capture ``group`` must have at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    def spans(self, text: str) -> Iterator[tuple[str, int, int]]:
        """Yield ``(kind, start, end)`` for each leftmost, non-overlapping match that satisfies ``min_length``."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            if len(match[self.group] or "") >= self.min_length:
                yield self.kind, *match.span()


# Generic secret patterns: credential assignments, access key ids and long hex strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# The published formats of widely used credentials.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*(-----END [A-Z ]{1,40}-----)?",
    ),
    SecretRule("github_token", r"\bgh[opsur]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google_key", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer_token", r"(?i:authorization: bearer) [\w.~+/-]{16,}=*"),
    SecretRule("url_password", r"://[^\s:/@]{1,64}:[^\s/@]{4,128}@"),
)


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = BASE_RULES + FORMAT_RULES
) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` of its secrets, each with a ``kind`` and code point offsets ``start:end``.

    Spans are sorted by start offset, then by rule order. Spans from different rules may overlap.
    Each input row produces one output row, even if its id is null or duplicated. Null and empty
    texts have no spans, and long texts are scanned in full.
    """
    queries = [build_trigram_query(rule.pattern) for rule in rules]
    trigrams = {trigram for query in queries for trigram in query.trigrams()}

    def scan_batch(doc_ids: pa.Array, texts: pa.Array) -> Iterator[pa.RecordBatch]:
        index = TrigramIndex(texts, trigrams)
        strings = texts.to_pylist()
        spans_by_text = [[] for _ in strings]
        for rule, query in zip(rules, queries, strict=True):
            for text_idx in index.candidates(query).tolist():
                spans_by_text[text_idx] += rule.spans(strings[text_idx])
        sorted_spans = [
            sorted(spans, key=lambda span: span[1]) for spans in spans_by_text
        ]
        yield pa.record_batch([doc_ids, sorted_spans], schema=_FINDINGS_SCHEMA)

    return map_texts(docs, scan_batch, _FINDINGS_SCHEMA)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with a count per base rule and a digest of the base-rule spans."""

    def filter_spans(*rules: SecretRule) -> Column:
        return F.filter(
            "spans", lambda span: span["kind"].isin([rule.kind for rule in rules])
        )

    def format_spans(spans: Column | str) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(rule)).cast("long").alias(f"n_{rule.kind}")
            for rule in BASE_RULES
        ),
        sha2(format_spans(filter_spans(*BASE_RULES)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )
