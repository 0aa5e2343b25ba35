"""Line-level deduplication across documents, using only built-in Spark functions.

Lines are shuffled as 128-bit hashes and positions. The most frequent hashes are sent to every task, so those
lines are removed map-side. A text is shuffled only if it may need to drop a rarer line or retain a common one.
"""

from string import ascii_lowercase, ascii_uppercase, whitespace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_except,
    array_join,
    array_size,
    bool_or,
    btrim,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    desc,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    lower,
    octet_length,
    posexplode,
    sequence,
    sha2,
    size,
    split,
    transform,
    translate,
    when,
    xxhash64,
)

from guildhall.llm.corpus import nest_rows, read_table
from guildhall.operators.joins import Lookup, join_lookups
from guildhall.operators.prefilter import sparse_join, split_possible_matches
from guildhall.operators.sizing import needs_large_shuffle
from guildhall.storage.scratch import materialize

_LINE_KEY = ["key_high", "key_low"]
# The text hash disambiguates line positions when different texts share a doc_id.
_TEXT_KEY = ["doc_id", "text_hash"]
# Maximum number of line hashes sent to every task. The remaining repeated lines are matched with a join.
_COMMON_LINES = 10_000


def drop_repeated_lines(
    docs: DataFrame, min_documents: int = 5, min_length: int = 40
) -> DataFrame:
    """Deduplicate lines found in at least ``min_documents`` documents, keeping them in the highest ``doc_id``.

    Texts are split on line feeds. Lines are compared after trimming ASCII whitespace and
    lowercasing A-Z. Trimmed lines shorter than ``min_length`` code points are never dropped.

    Returns one row per input row, with ``doc_id``, the remaining ``text``, the original ``n_lines``,
    ``n_dropped``, and the unmodified input columns in the ``row`` struct. A null or empty text counts
    as one empty line and is returned as is. A text becomes empty if all its lines are dropped. Rows
    that share an id count as one document. Rows with a null id are neither counted nor modified.
    """
    nested_docs = nest_rows(docs).withColumn("text_hash", xxhash64("row.text"))
    line_hashes = materialize(
        _hash_lines(nested_docs.where(isnotnull("doc_id")), min_length)
    )
    repeated_lines = materialize(
        line_hashes.groupBy(*_LINE_KEY)
        .agg(
            count_distinct("doc_id").alias("documents"), F.max("doc_id").alias("keeper")
        )
        .where(col("documents") >= min_documents)
    )
    common_lines = repeated_lines.orderBy(desc("documents"), *_LINE_KEY).limit(
        _COMMON_LINES
    )
    common_digests = [
        f"{high}:{low}" for high, low in common_lines.select(*_LINE_KEY).collect()
    ]
    if needs_large_shuffle(line_hashes, repeated_lines):
        line_hashes, _ = split_possible_matches(line_hashes, repeated_lines, _LINE_KEY)
    should_drop = col("doc_id") != col("keeper")
    exceptions = materialize(
        join_lookups(line_hashes, Lookup(repeated_lines.drop("documents"), _LINE_KEY))
        .withColumn("digest", concat_ws(":", *_LINE_KEY))
        .groupBy(*_TEXT_KEY)
        .agg(
            collect_set(when(should_drop, col("position"))).alias("dropped"),
            bool_or(should_drop != expr(_digest_in_predicate(common_digests))).alias(
                "is_exception"
            ),
        )
        .where("is_exception")
        .drop("is_exception")
    )

    marked_docs = sparse_join(nested_docs, exceptions, _TEXT_KEY, "left").withColumn(
        "lines", _split_lines()
    )
    marked_docs = _mark_common_lines(marked_docs, common_digests, min_length)
    retained_positions = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    deduped_text = array_join(
        transform(retained_positions, lambda position: get("lines", position)), "\n"
    )
    return marked_docs.select(
        "doc_id",
        when(array_size("dropped") > 0, deduped_text)
        .otherwise(col("row.text"))
        .alias("text"),
        size("lines").cast("long").alias("n_lines"),
        coalesce(array_size("dropped"), lit(0)).cast("long").alias("n_dropped"),
        "row",
    )


def apply_line_dedup(
    docs: DataFrame, min_documents: int = 5, min_length: int = 40
) -> DataFrame:
    """Apply ``drop_repeated_lines`` to ``text``, preserving all input rows and columns.

    If an ``n_chars`` column is present, it is recomputed for texts that changed.
    """
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(col("n_dropped") > 0, length).otherwise(col("row.n_chars"))
        )
    return (
        drop_repeated_lines(docs, min_documents, min_length)
        .select(row.alias("row"))
        .select("row.*")
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts, with a SHA-256 digest of the remaining text."""
    digest = sha2(coalesce("text", lit("")), 256)
    deduped_docs = drop_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduped_docs.select(
        "doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256")
    )


def _split_lines() -> Column:
    return split(coalesce("row.text", lit("")), "\n")


def _trim_lines(lines: Column) -> Column:
    return transform(lines, lambda line: btrim(line, lit(whitespace)))


def _ascii_lower(line: Column) -> Column:
    # ``lower`` is much faster than ``translate``, but it also lowercases non-ASCII characters.
    is_ascii = octet_length(line) == F.length(line)
    return when(is_ascii, lower(line)).otherwise(
        translate(line, ascii_uppercase, ascii_lowercase)
    )


def _hashes(key: Column) -> tuple[Column, Column]:
    return xxhash64(key), xxhash64(lit(1), key)


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    return (
        docs.select(*_TEXT_KEY, posexplode(_trim_lines(_split_lines())))
        .toDF(*_TEXT_KEY, "position", "line")
        .where(F.length("line") >= min_length)
        .select(*_TEXT_KEY, "position", _ascii_lower(col("line")).alias("key"))
        .withColumns(dict(zip(_LINE_KEY, _hashes(col("key")), strict=True)))
        .drop("key")
    )


def _digest_in_predicate(digests: list[str]) -> str:
    # Build a SQL string because ``isin`` makes one JVM call per value.
    return f"digest IN ({', '.join(map(repr, digests))})" if digests else "false"


def _mark_common_lines(
    docs: DataFrame, common_digests: list[str], min_length: int
) -> DataFrame:
    """Where ``dropped`` is null, fill it with the positions of the ``lines`` that match ``common_digests``."""
    if not common_digests:
        return docs
    keys = transform(
        _trim_lines(col("lines")),
        lambda line: when(F.length(line) >= min_length, _ascii_lower(line)),
    )
    digests = transform(
        keys, lambda key: when(isnotnull(key), concat_ws(":", *_hashes(key)))
    )
    positions = expr(
        f"transform(digests, (digest, position) -> if({_digest_in_predicate(common_digests)}, position, NULL))"
    )
    return (
        docs.withColumn(
            "digests", when(isnull("dropped") & isnotnull("doc_id"), digests)
        )
        .withColumn("dropped", coalesce("dropped", array_compact(positions)))
        .drop("digests")
    )
