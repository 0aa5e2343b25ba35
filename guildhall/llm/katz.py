"""A word n-gram language model with Katz backoff, stored in hash-partitioned tables.

See Katz, "Estimation of probabilities from sparse data for the language model component of a
speech recognizer" (1987). For a word w following the context h, where h' is h without its first word::

    P(w | h) = discounted count(h w) / total(h)     if h w was seen,
               weight(h) * P(w | h')                otherwise.

The backoff weight is the probability mass freed by discounting, divided by the mass that the shorter
context assigns to words never seen after h, so every distribution sums to one. The mass freed from the
unigrams is the probability of an out-of-vocabulary word. If discounting frees no mass from a context,
its total is incremented by one so that no word has zero probability.

Each order has a counts table and a contexts table, sharded by context. No n-grams are pruned.
Scoring routes each token to its highest-order shard, then backs off one order at a time while its
n-gram is unseen. Two techniques limit skew from frequent words: the n-grams of a hot context are
spread across all shards, and every task has a bounded cache of the most frequent n-grams.

The corpus being scored may be much larger than the training corpus and have different frequent words.
The tables are therefore repartitioned to suit that corpus, which is also sampled to detect additional
hot keys. This only affects where a token is looked up, never the result of the lookup.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, replace
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit
from pyspark.sql.pandas.types import from_arrow_schema

from guildhall.llm.arrays import hash_columns, sum_by_key
from guildhall.llm.backoff import (
    BOUNDARY,
    CONTEXTS,
    COUNTS,
    BackoffScorer,
    NgramLevel,
    Measure,
    Vocabulary,
    BackoffWeightEstimator,
    good_turing_discounts,
)
from guildhall.llm.corpus import in_fold, read_table, select_texts
from guildhall.llm.shards import (
    SLICES_SCHEMA,
    Batches,
    Shard,
    ShardPartitioner,
    group_by_kind,
    map_slices,
    eager_shuffle_cleanup,
)
from guildhall.llm.tasks import map_texts
from guildhall.operators.frames import union_all
from guildhall.storage.files import Folder
from guildhall.storage.scratch import materialize, new_scratch_path

# Counts above this threshold are considered reliable and are not discounted.
_MAX_DISCOUNTED_COUNT = 5
# An n-gram is frequent if it accounts for this fraction of all tokens, so there are at most 2 ** 21 per order.
_FREQUENT_MIN_SHARE = 2.0**-21
_FREQUENT_MIN_COUNT = 16
# A context, or an n-gram being scored, is a hot key if it would take up more than this fraction of a shard.
_HOT_SHARE = 1 / 8
_SAMPLE_FRACTION = 0.01
# Most unigrams are aggregated or looked up map-side, so they need fewer shards.
_UNIGRAM_SHARE = 1 / 4

_LAYOUT_FILE = "model.json"


class KatzModel:
    """A persisted Katz backoff model. Create one with ``fit`` or ``load``.

    Texts are split on ASCII whitespace with A-Z lowercased, and each gets one end-of-text token.
    Words and n-grams are identified by 64-bit hashes.

    Attributes:
        tokens: The number of training tokens.
        distinct_tokens: The number of distinct training tokens.
    """

    def __init__(self, spark: SparkSession, folder: str, shards: ShardPartitioner):
        self._spark = spark
        self._folder = folder
        self._shards = shards
        self._levels: list[NgramLevel] = []
        self._vocabulary = Vocabulary(np.empty((2, 0), np.int64))
        self.tokens = self.distinct_tokens = 0

    @classmethod
    def fit(cls, docs: DataFrame, order: int = 2, folder: str | None = None) -> Self:
        """Train on the ``text`` column and write the model to a new folder or to scratch space.

        Rows are not deduplicated, and null texts are treated as empty. A model trained on no rows
        has an empty vocabulary and assigns probability 1 to every text.
        """
        if order < 1:
            raise ValueError("the order must be at least 1")
        spark = docs.sparkSession
        shards = ShardPartitioner.for_corpus(docs)
        folder = folder or new_scratch_path(spark, "katz")
        model = cls(spark, folder, shards)
        with eager_shuffle_cleanup(spark):
            for _ in range(order):
                level = model._next_level()
                counts = level.shards.gather(
                    model._dealt_counts(level, docs), partial(_merge_counts, level)
                )
                counts.write.parquet(model._path(COUNTS, level.order))
                level = model._with_discounts(level)
                model._store_contexts(level)
                model._open(level)
        Folder(spark, folder).publish_text(
            _LAYOUT_FILE, json.dumps({"order": order, "shards": asdict(shards)})
        )
        return model

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a model that ``fit`` wrote to ``folder``."""
        metadata = json.loads(Folder(spark, folder).read_text(_LAYOUT_FILE))
        model = cls(spark, folder, ShardPartitioner(**metadata["shards"]))
        for _ in range(metadata["order"]):
            model._open(model._with_discounts(model._next_level()))
        return model

    def score(self, docs: DataFrame, baseline: bool = False) -> DataFrame:
        """Return ``doc_id`` and ``score``, the log10 probability of the text including its end-of-text token.

        If ``baseline`` is set, also return ``n_tokens`` (the token count), ``n_known`` (the number of tokens
        seen in training) and ``base_score`` (the log10 probability under an add-one smoothed unigram model).

        A null or empty text is scored as just the end-of-text token. Rows with the same ID are summed
        as parts of one document, and rows with a null ID are dropped. Empty input yields no rows.
        """
        docs = docs.where(isnotnull("doc_id"))
        levels = self._levels_for(docs)
        scores = self._evaluate(docs, levels, ["score"], _katz_measure)
        if not baseline:
            return scores
        measure = partial(_add_one_measure, self.tokens + self.distinct_tokens + 1)
        unigrams = replace(levels[0], shards=levels[0].shards.scaled(_UNIGRAM_SHARE))
        baseline_scores = self._evaluate(
            docs, [unigrams], ["n_tokens", "n_known", "base_score"], measure
        )
        count_columns = {
            name: col(name).cast("long") for name in ("n_tokens", "n_known")
        }
        return baseline_scores.withColumns(count_columns).join(scores, "doc_id")

    def _next_level(self) -> NgramLevel:
        """Create the next order's level, using the previous order's most frequent n-grams as hot contexts."""
        if not self._levels:
            return NgramLevel(
                1,
                self._shards.scaled(_UNIGRAM_SHARE),
                _hash_hot_contexts(np.empty((0, 0), np.int64)),
            )
        ngram_counts = self._levels[-1].frequent[COUNTS]
        hot_contexts = ngram_counts[
            :-1, ngram_counts[-1] > _HOT_SHARE * self.tokens / self._shards.count
        ]
        return NgramLevel(
            len(self._levels) + 1, self._shards, _hash_hot_contexts(hot_contexts)
        )

    def _dealt_counts(self, level: NgramLevel, docs: DataFrame) -> DataFrame:
        vocabulary_bc = self._spark.sparkContext.broadcast(self._vocabulary)

        def count_ngrams(_: pa.Array, texts: pa.Array) -> Batches:
            ngrams, _ = vocabulary_bc.value.grams(texts, level.order)
            return level.count(ngrams, np.ones_like(ngrams[0]))

        return map_texts(docs, count_ngrams, SLICES_SCHEMA)

    def _with_discounts(self, level: NgramLevel) -> NgramLevel:
        count_cap = _MAX_DISCOUNTED_COUNT + 2
        schema = pa.schema(
            dict.fromkeys(
                ["tokens", *(f"n{count}" for count in range(count_cap + 1))], pa.int64()
            )
        )

        def build_count_histogram(ngram_counts: np.ndarray) -> Batches:
            histogram = np.bincount(
                np.minimum(ngram_counts[-1], count_cap), minlength=count_cap + 1
            )
            yield pa.record_batch(
                [[value] for value in (ngram_counts[-1].sum(), *histogram)],
                schema=schema,
            )

        totals = (
            map_slices(self._table(COUNTS, level.order), build_count_histogram, schema)
            .groupBy()
            .sum()
            .first()
        )
        num_tokens, *histogram = (total or 0 for total in totals)
        if level.order == 1:
            self.tokens, self.distinct_tokens = num_tokens, sum(histogram)
        return replace(level, discounts=good_turing_discounts(histogram[:count_cap]))

    def _store_contexts(self, level: NgramLevel) -> None:
        lower_level = (
            replace(self._levels[-1], shards=level.shards) if self._levels else None
        )
        estimator_bc = self._spark.sparkContext.broadcast(
            BackoffWeightEstimator(level, lower_level)
        )
        sums = map_slices(
            self._table(COUNTS, level.order),
            lambda ngram_counts: estimator_bc.value.ask(ngram_counts),
        )
        if lower_level:
            sums_with_tables = sums.union(self._dealt_tables(lower_level))
            sums = level.shards.gather(
                sums_with_tables, lambda shard: estimator_bc.value.answer(shard)
            )
        contexts = level.shards.gather(
            sums, lambda shard: estimator_bc.value.normalise(shard)
        )
        contexts.write.parquet(self._path(CONTEXTS, level.order))

    def _open(self, level: NgramLevel) -> None:
        """Load a persisted level's frequent n-grams and add the level to the model."""
        frequent = self._frequent(level, np.empty((level.order, 0), np.int64))
        if level.order == 1:
            self._vocabulary = Vocabulary(frequent[COUNTS])
            frequent[COUNTS][0] = self._vocabulary.numbers(frequent[COUNTS][0])
        self._levels.append(replace(level, frequent=frequent))

    def _frequent(self, level: NgramLevel, hot_ngrams: np.ndarray) -> Shard:
        """Collect a level's frequent n-grams, ``hot_ngrams`` (even if unseen) and the contexts they need."""
        min_count = max(self.tokens * _FREQUENT_MIN_SHARE, _FREQUENT_MIN_COUNT)
        keys = {
            COUNTS: hash_columns(hot_ngrams),
            CONTEXTS: np.append(level.hot_contexts, hash_columns(hot_ngrams[:-1])),
        }
        select_entries = replace(level, shards=ShardPartitioner(1)).pick
        filtered_tables = (
            map_slices(
                self._table(kind, level.order),
                partial(select_entries, kind, min_count, hashes),
            )
            for kind, hashes in keys.items()
        )
        entries = group_by_kind(union_all(filtered_tables).toArrow().to_batches())
        # The first entry for an n-gram takes precedence, so the zero count only applies to unseen n-grams.
        counts = np.hstack(
            [level.table(entries, COUNTS), np.pad(hot_ngrams, [(0, 1), (0, 0)])]
        )
        counts[0] = self._vocabulary.numbers(counts[0])
        return entries | {COUNTS: counts}

    def _levels_for(self, docs: DataFrame) -> list[NgramLevel]:
        """Return the levels with their shard count and hot keys adjusted for scoring ``docs``."""
        shards = max(
            self._shards,
            ShardPartitioner.for_corpus(docs),
            key=lambda partitioner: partitioner.count,
        )
        sample = materialize(select_texts(docs).sample(_SAMPLE_FRACTION, seed=0))
        levels = []
        hot_ngrams = np.empty((0, 0), np.int64)
        for stored_level in self._levels:
            hot_contexts = np.union1d(
                stored_level.hot_contexts, _hash_hot_contexts(hot_ngrams)
            )
            level = NgramLevel(
                stored_level.order, shards, hot_contexts, stored_level.discounts
            )
            hot_ngrams = self._hot_grams(level, sample)
            levels.append(replace(level, frequent=self._frequent(level, hot_ngrams)))
        return levels

    def _hot_grams(self, level: NgramLevel, sample: DataFrame) -> np.ndarray:
        """Estimate from a sample which n-grams would skew their shard (at most a few per shard)."""
        sample_level = replace(level, shards=level.shards.scaled(_SAMPLE_FRACTION))
        min_share = _HOT_SHARE * sample_level.shards.count / level.shards.count

        def find_hot_ngrams(shard: Shard) -> Batches:
            ngrams, (counts,) = sum_by_key(shard[COUNTS][:-1], shard[COUNTS][-1:])
            is_hot = counts >= max(min_share * counts.sum(), _FREQUENT_MIN_COUNT)
            return sample_level.count(ngrams[:, is_hot], counts[is_hot])

        hot_counts = sample_level.shards.gather(
            self._dealt_counts(sample_level, sample), find_hot_ngrams
        )
        return level.table(group_by_kind(hot_counts.toArrow().to_batches()), COUNTS)[
            :-1
        ]

    def _evaluate(
        self,
        docs: DataFrame,
        levels: Sequence[NgramLevel],
        columns: list[str],
        measure: Measure,
    ) -> DataFrame:
        scorer_bc = self._spark.sparkContext.broadcast(
            BackoffScorer(self._vocabulary, levels, measure)
        )
        shards = levels[0].shards

        def score_shard(order: int, shard: Shard) -> Batches:
            return scorer_bc.value.step(order, shard)

        slices = map_texts(
            docs,
            lambda doc_ids, texts: scorer_bc.value.start(doc_ids, texts),
            SLICES_SCHEMA,
        )
        for level in reversed(levels):
            slices = shards.gather(
                slices.union(self._dealt_tables(level)),
                partial(score_shard, level.order),
            )
        schema = pa.schema(
            {"doc_id": pa.int64(), **dict.fromkeys(columns, pa.float64())}
        )
        with eager_shuffle_cleanup(self._spark):
            return materialize(
                shards.gather(slices, partial(BackoffScorer.finish, schema), schema)
            )

    def _dealt_tables(self, level: NgramLevel) -> DataFrame:
        reshard = replace(level, frequent={}).deal_table
        tables = (
            map_slices(self._table(kind, level.order), partial(reshard, kind))
            for kind in (COUNTS, CONTEXTS)
        )
        return union_all(tables)

    def _table(self, kind: str, order: int) -> DataFrame:
        return self._spark.read.schema(from_arrow_schema(SLICES_SCHEMA)).parquet(
            self._path(kind, order)
        )

    def _path(self, kind: str, order: int) -> str:
        return f"{self._folder}/{kind}/order={order}"


def katz_scores(spark: SparkSession, data_dir: str, order: int = 2) -> DataFrame:
    """Score all documents with a model trained on six of seven folds, flagging the last as ``held_out``."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(2, 7)
    model = KatzModel.fit(docs.where(~is_held_out), order)
    return model.score(docs, baseline=True).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10, -col("score") / col("n_tokens")).alias("perplexity"),
    )


def _hash_hot_contexts(hot_contexts: np.ndarray) -> np.ndarray:
    """Hash the given contexts along with the start-of-text context, which is always treated as hot."""
    return hash_columns(
        np.hstack([np.full((len(hot_contexts), 1), BOUNDARY), hot_contexts])
    )


def _merge_counts(level: NgramLevel, shard: Shard) -> Batches:
    return level.count(shard[COUNTS][:-1], shard[COUNTS][-1])


def _katz_measure(_: np.ndarray, factors: np.ndarray) -> list[np.ndarray]:
    return [np.log10(factors)]


def _add_one_measure(
    outcomes: int, counts: np.ndarray, _: np.ndarray
) -> list[np.ndarray]:
    return [np.ones(len(counts)), counts > 0, np.log10((counts + 1) / outcomes)]
