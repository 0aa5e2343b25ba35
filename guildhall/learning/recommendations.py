"""Popularity-based recommendations of craftsmen a customer has not ordered from.

Craftsmen are ranked by buyer count, per category and overall. The ``chart`` column identifies the ranking.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    count,
    explode,
    isnull,
    least,
    lit,
    min_by,
    row_number,
    sequence,
    struct,
    when,
)

from guildhall.defaults import TRAINING_CUTOFF
from guildhall.functions.dates import date_literal
from guildhall.operators.joins import Lookup, join_lookups
from guildhall.operators.numbering import with_row_number_and_lag
from guildhall.operators.sizing import shuffle_partitions
from guildhall.storage.scratch import materialize
from guildhall.warehouse.star import Star

_OVERALL = "overall"

# Reason codes for a customer-craftsman pair. The lowest code takes precedence.
_KNOWN, _IN_FAVOURITE_CATEGORY, _POPULAR = 0, 1, 2

# Long ranges of ranking positions are split into chunks of this size to spread them across tasks.
_POSITION_CHUNK_SIZE = 4096


def recommend_craftsmen(star: Star, top_k: int = 10) -> DataFrame:
    """Return each customer's top craftsmen, excluding those they have already ordered from.

    Craftsmen with the most buyers in the customer's favourite category rank first, then those with
    the most overall. A customer who has ordered from n craftsmen only needs the first n + ``top_k``
    positions of a ranking, so the cost scales with orders rather than customers times craftsmen.
    """
    ranking_key = concat(lit("category "), "product_type").alias("chart")
    grouped_orders = star.orders("product_type").groupBy(
        "customer_id", "craftsman_id", ranking_key
    )
    purchases_df = materialize(grouped_orders.agg(count("*").alias("orders")))
    rankings_df = materialize(_rank_craftsmen(purchases_df))
    candidates_df = join_lookups(
        _get_candidate_positions(purchases_df, rankings_df, top_k),
        Lookup(rankings_df, ["chart", "position"]),
        spread=["customer_id"],
        costly=True,
    )

    pair_keys = ["customer_id", "craftsman_id"]
    reason = when(col("chart") == _OVERALL, _POPULAR).otherwise(_IN_FAVOURITE_CATEGORY)
    preference_window = Window.partitionBy("customer_id").orderBy("preference")
    return (
        candidates_df.select(*pair_keys, _preference(reason, col("position")))
        .union(purchases_df.select(*pair_keys, _preference(lit(_KNOWN), lit(0))))
        .groupBy(*pair_keys)
        .agg(F.min("preference").alias("preference"))
        .where(col("preference.reason") != _KNOWN)
        .select(
            "customer_id",
            row_number().over(preference_window).alias("place"),
            "craftsman_id",
        )
        .where(col("place") <= top_k)
    )


def _preference(reason: Column, position: Column) -> Column:
    return struct(reason.alias("reason"), position.alias("position")).alias(
        "preference"
    )


def _ranking_keys() -> Column:
    """Return an array of the row's category ranking key, if any, and the overall ranking key."""
    return array_compact(array("chart", lit(_OVERALL)))


def _rank_craftsmen(purchases_df: DataFrame) -> DataFrame:
    """Compute each craftsman's ``position`` in each ranking, by descending buyer count."""
    buyer_counts_df = (
        purchases_df.select("craftsman_id", explode(_ranking_keys()).alias("chart"))
        .groupBy("chart", "craftsman_id")
        .agg((-count("*")).alias("minus_buyers"))
    )
    ranked_df = with_row_number_and_lag(
        buyer_counts_df, ["chart"], ["minus_buyers", "craftsman_id"], "craftsman_id"
    )
    return ranked_df.select("chart", "position", "craftsman_id")


def _get_candidate_positions(
    purchases_df: DataFrame, rankings_df: DataFrame, top_k: int
) -> DataFrame:
    """Return the ranking positions that could supply a recommendation for each customer."""
    favourite_category = min_by(
        "chart", struct(isnull("chart"), -col("orders"), "chart")
    )
    profiles_df = (
        purchases_df.groupBy("customer_id", "chart")
        .agg(F.sum("orders").alias("orders"), count("*").alias("known"))
        .groupBy("customer_id")
        .agg(favourite_category.alias("chart"), (F.sum("known") + top_k).alias("depth"))
    )
    length_lookup = Lookup(
        rankings_df.groupBy("chart").agg(count("*").alias("length")), ["chart"], "left"
    )
    required_rankings = when(col("length") >= col("depth"), array("chart")).otherwise(
        _ranking_keys()
    )
    chunk_starts = sequence(lit(1), "depth", lit(_POSITION_CHUNK_SIZE))
    positions = sequence(
        "start", least(col("start") + (_POSITION_CHUNK_SIZE - 1), "depth")
    )
    return (
        join_lookups(profiles_df, length_lookup, spread=["customer_id"], costly=True)
        .select("customer_id", "depth", explode(required_rankings).alias("chart"))
        .withColumn("start", explode(chunk_starts))
        .repartition(
            shuffle_partitions(purchases_df.sparkSession), "customer_id", "start"
        )
        .select("customer_id", "chart", explode(positions).alias("position"))
    )


def craftsman_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Recommend ten new craftsmen to each customer, best first.

    Trains only on orders before the cutoff, holding out later ones to measure the hit rate.
    """
    is_before_cutoff = col("order_created_date") < date_literal(cutoff)
    return recommend_craftsmen(Star.read(spark, data_dir).where(is_before_cutoff))
