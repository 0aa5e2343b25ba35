"""Language identification with one character model per language and rejection of unknown languages.

Each text is assigned the language whose model has the lowest cross-entropy (bits per character) on it.
The rejection threshold, or how far this may exceed the model's typical cross-entropy, is calibrated on
held-out texts: their scores under the best model represent a known language, and their scores under
the second-best model stand in for an unknown one.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    create_map,
    desc,
    lit,
    octet_length,
    pmod,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from guildhall.llm.corpus import in_fold, read_table
from guildhall.llm.kneser_ney import (
    NUM_CODE_POINTS,
    CharacterGrams,
    KneserNey,
    compute_cross_entropies,
)
from guildhall.llm.tasks import (
    slice_by_bytes,
    map_partitions,
    map_texts,
    prepare_workers,
    split_text_batches,
)
from guildhall.storage.scratch import materialize, scratch_scope

UNDETERMINED = "und"
MAX_LANGUAGES = 2000

_PREDICTION_TYPE = pa.struct(
    {
        "lang": pa.string(),
        "score": pa.float64(),
        "rejected": pa.bool_(),
        "bits": pa.float64(),
    }
)
_NGRAM_COUNTS_SCHEMA = pa.schema(
    {
        "lang": pa.string(),
        "gram": pa.string(),
        "count": pa.int64(),
        "held_back": pa.int64(),
    }
)
_MODEL_SCORES_SCHEMA = pa.schema(
    {
        "length": pa.int64(),
        "best": pa.int64(),
        "bits": pa.float64(),
        "second": pa.int64(),
        "second_bits": pa.float64(),
    }
)

# Smaller than other batch sizes because each character needs several 64-bit values.
_BATCH_BYTES = 1 << 20
_CALIBRATION_FOLDS = 5
# At this text length, sampling noise affects cross-entropy as much as writing style does.
_NOISY_LENGTH = 50
_MIN_VARIANCE = 0.01


class _ModelScores(NamedTuple):
    """Each text's character count, and the indices and cross-entropies of its two best models."""

    length: np.ndarray
    best: np.ndarray
    bits: np.ndarray
    second: np.ndarray
    second_bits: np.ndarray


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language character models and their score calibration parameters. Create one with ``fit``."""

    order: int
    models: dict[str, KneserNey]
    usual_bits: dict[str, float] = field(default_factory=dict)
    tolerance: float = 0.0
    steepness: float = 0.0

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int = 4,
        sample_bytes: int = 32 << 20,
        max_ngrams: int = 1 << 21,
        false_rejection_rate: float = 0.001,
    ) -> Self:
        """Train on the rows that have both ``text`` and ``lang``.

        Args:
            sample_bytes: Training data budget, split equally across languages. Whole documents are
                drawn by deterministic random sampling, so each language meets its budget on average.
            max_ngrams: Maximum number of n-grams across all models. The most frequent are kept.
            false_rejection_rate: Maximum fraction of held-out texts to reject. If the sample is too
                small to hold any out, texts that contain letters are never rejected.
        """
        with scratch_scope():
            sample = materialize(_sample_training_docs(docs, sample_bytes))
            partial_counts = map_partitions(
                sample.drop("doc_id"),
                partial(_count_ngrams, order),
                _NGRAM_COUNTS_SCHEMA,
            )
            totals = (
                partial_counts.groupBy("lang", "gram")
                .sum()
                .toDF(*_NGRAM_COUNTS_SCHEMA.names)
            )
            counts = (
                totals.orderBy(desc("count"), "lang", "gram")
                .limit(max_ngrams)
                .toArrow()
            )
            initial = cls(
                order,
                _estimate_models(
                    counts, pc.subtract(counts["count"], counts["held_back"]), order
                ),
            )
            calibrated = (
                initial._calibrated(sample.where("held_back"), false_rejection_rate)
                if initial.models
                else initial
            )
        return replace(
            calibrated, models=_estimate_models(counts, counts["count"], order)
        )

    def identify(self, spark: SparkSession, text: Column | str) -> Column:
        """Return a struct column with the predicted ``lang``, ``score``, ``rejected`` and ``bits`` per character.

        A text is rejected if its calibrated probability of being in a known language is below 0.5.
        The score is that probability times the probability that the top language, rather than the
        runner-up, is correct. Ties go to the language that sorts first.

        Null texts and texts without letters are ``UNDETERMINED`` and rejected, with score 0 and null
        bits. If no models were trained, all other texts are also undetermined but are not rejected.
        Texts are never truncated, and each row is scored independently.
        """
        prepare_workers(spark)
        identifier_bc = spark.sparkContext.broadcast(self)

        def predict_language(texts: pa.Array) -> pa.Array:
            batches = (
                texts[rows].fill_null("").to_pylist()
                for rows in slice_by_bytes(texts, _BATCH_BYTES)
            )
            return pa.concat_arrays(
                [
                    pa.array([], _PREDICTION_TYPE),
                    *map(identifier_bc.value.guesses, batches),
                ]
            )

        return arrow_udf(predict_language, from_arrow_type(_PREDICTION_TYPE))(text)

    def guesses(self, texts: list[str]) -> pa.StructArray:
        """Predict the language of each text in a batch. See ``identify`` for the output fields."""
        no_letters_result = pa.scalar((UNDETERMINED, 0.0, True, None), _PREDICTION_TYPE)
        has_letter = [any(map(str.isalpha, text)) for text in texts]
        if not self.models:
            return pc.if_else(
                has_letter,
                pa.scalar((UNDETERMINED, 0.0, False, None), _PREDICTION_TYPE),
                no_letters_result,
            )
        scores = self._fits(texts)
        margin = self.tolerance - self._excess(scores.length, scores.best, scores.bits)
        p_known = _sigmoid(self.steepness * margin)
        p_best = _sigmoid(
            np.log(2) * scores.length * (scores.second_bits - scores.bits)
        )
        columns = [
            pa.array(list(self.models)).take(scores.best),
            p_known * p_best,
            p_known < 0.5,
            scores.bits,
        ]
        return pc.if_else(
            has_letter,
            pa.StructArray.from_arrays(columns, type=_PREDICTION_TYPE),
            no_letters_result,
        )

    def _fits(self, texts: list[str]) -> _ModelScores:
        ngrams = CharacterGrams.of(texts, self.order)
        bits = compute_cross_entropies(self.models.values(), ngrams)
        ranking = np.argsort(bits, axis=0, kind="stable")
        bits = np.sort(bits, axis=0)
        if len(self.models) > 1:
            return _ModelScores(
                np.diff(ngrams.bounds), ranking[0], bits[0], ranking[1], bits[1]
            )
        # With only one model, approximate an unknown language as text with half its characters out of vocabulary.
        return _ModelScores(
            np.diff(ngrams.bounds),
            ranking[0],
            bits[0],
            ranking[0],
            (bits[0] + np.log2(NUM_CODE_POINTS)) / 2,
        )

    def _excess(
        self, length: np.ndarray, model_idx: np.ndarray, bits: np.ndarray
    ) -> np.ndarray:
        """Return the cross-entropy in excess of the model's baseline, scaled down for short texts."""
        default_bits = max(self.usual_bits.values(), default=0)
        baseline_bits = np.array(
            [self.usual_bits.get(lang, default_bits) for lang in self.models]
        )
        return (bits - baseline_bits[model_idx]) * np.sqrt(
            length / (length + _NOISY_LENGTH)
        )

    def _calibrated(
        self, held_out_docs: DataFrame, false_rejection_rate: float
    ) -> Self:
        """Fit a logistic curve separating known- and unknown-language excess, treating both as Gaussian."""
        identifier_bc = held_out_docs.sparkSession.sparkContext.broadcast(self)

        def score_batch(_: pa.Array, texts: pa.Array) -> Iterator[pa.RecordBatch]:
            yield pa.record_batch(
                list(identifier_bc.value._fits(texts.to_pylist())),
                schema=_MODEL_SCORES_SCHEMA,
            )

        score_table = (
            map_texts(held_out_docs, score_batch, _MODEL_SCORES_SCHEMA)
            .where("length > 0")
            .toArrow()
            .sort_by("bits")
        )
        if not len(score_table):
            return self
        scores = _ModelScores(*(column.to_numpy() for column in score_table.columns))
        languages = list(self.models)
        baseline_bits = {
            languages[i]: float(np.median(scores.bits[scores.best == i]))
            for i in np.unique(scores.best)
        }
        centred = replace(self, usual_bits=baseline_bits)
        known_excess = centred._excess(scores.length, scores.best, scores.bits)
        unknown_excess = centred._excess(
            scores.length, scores.second, scores.second_bits
        )
        gap = max(np.median(unknown_excess) - np.median(known_excess), 0)
        threshold = max(
            np.median(known_excess) + gap / 2,
            np.quantile(known_excess, 1 - false_rejection_rate, method="higher"),
        )
        variance = max((known_excess.var() + unknown_excess.var()) / 2, _MIN_VARIANCE)
        return replace(
            centred, tolerance=float(threshold), steepness=float(gap / variance)
        )


def filter_known_languages(
    docs: DataFrame, identifier: LanguageIdentifier
) -> DataFrame:
    """Drop the documents that ``identifier`` rejects, leaving the schema unchanged."""
    return docs.where(~identifier.identify(docs.sparkSession, "text")["rejected"])


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on two of three folds and flagging the other as ``held_out``."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(1, 3)
    prediction = LanguageIdentifier.fit(docs.where(~is_held_out)).identify(
        spark, "text"
    )
    predictions = docs.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("guess")
    )
    return predictions.select("doc_id", "held_out", "guess.*").withColumnRenamed(
        "lang", "lang_pred"
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _sample_training_docs(docs: DataFrame, sample_bytes: int) -> DataFrame:
    sample_key = shiftrightunsigned(xxhash64("doc_id", "text"), 1) / 2.0**63
    # Split on the text hash so that duplicates cannot leak from the training set into the calibration set.
    is_held_out = pmod(xxhash64("text"), lit(_CALIBRATION_FOLDS)) == 0
    labelled = docs.select("doc_id", col("lang").cast("string"), "text").where(
        "lang IS NOT NULL AND text != ''"
    )
    lang_stats = (
        labelled.groupBy("lang")
        .agg(F.sum(octet_length("text")), F.min(sample_key))
        .take(MAX_LANGUAGES + 1)
    )
    if len(lang_stats) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    rates = {
        lang: max(sample_bytes / len(lang_stats) / num_bytes, min_key)
        for lang, num_bytes, min_key in lang_stats
    }
    rate_by_lang = create_map(
        *(lit(part) for entry in rates.items() for part in entry)
    ).cast("map<string,double>")
    return labelled.where(sample_key <= rate_by_lang[col("lang")]).withColumn(
        "held_back", is_held_out
    )


def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for languages, texts, held_out_flags in split_text_batches(batches):
        for lang in languages.unique():
            lang_mask = pc.equal(languages, lang)
            ngrams = CharacterGrams.of(texts.filter(lang_mask).to_pylist(), order)
            lengths = np.diff(ngrams.bounds)
            is_held_out = np.repeat(
                held_out_flags.filter(lang_mask).to_numpy(zero_copy_only=False), lengths
            )
            ngram_strings = (
                np.ascontiguousarray(ngrams.distinct.T).view(f"U{order}").ravel()
            )
            count_codes = partial(np.bincount, minlength=len(ngram_strings))
            counts = count_codes(ngrams.codes), count_codes(ngrams.codes[is_held_out])
            yield pa.record_batch(
                [pa.repeat(lang, len(ngram_strings)), ngram_strings, *counts],
                schema=_NGRAM_COUNTS_SCHEMA,
            )


def _estimate_models(
    ngrams: pa.Table, counts: pa.ChunkedArray, order: int
) -> dict[str, KneserNey]:
    ngram_counts = (
        ngrams.select(["lang", "gram"])
        .append_column("count", counts)
        .filter(pc.field("count") > 0)
    )
    models = {}
    for lang in sorted(ngram_counts["lang"].unique().to_pylist()):
        lang_counts = ngram_counts.filter(pc.field("lang") == lang)
        characters = (
            np.array(lang_counts["gram"].to_pylist(), f"U{order}")
            .view(np.uint32)
            .reshape(-1, order)
        )
        models[lang] = KneserNey(characters.T, lang_counts["count"].to_numpy())
    return models
