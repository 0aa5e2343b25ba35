"""Order completion time prediction."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expm1,
    greatest,
    lit,
    log1p,
    octet_length,
    try_divide,
    when,
    zeroifnull,
)

from guildhall.defaults import TRAINING_CUTOFF
from guildhall.functions.dates import completion_days, date_literal
from guildhall.operators.joins import Lookup, join_lookups
from guildhall.schemas import CRAFTSMAN, CUSTOMER, PRODUCT
from guildhall.storage.scratch import materialize_with_metrics
from guildhall.warehouse.star import Star

# Shrinkage pseudo-count: each effect is estimated with this many extra zero-residual orders.
_PRIOR_ORDERS = 3

_BYTES_PER_EFFECT = 32
_MAX_BROADCAST_BYTES = 1 << 20


def predict_completion(star: Star, cutoff: date) -> DataFrame:
    """Train on orders created before the cutoff and predict the duration of those created on or after it.

    Log duration is modelled as an intercept plus a category effect and a craftsman effect. Unseen
    categories and craftsmen get an effect of zero. The model has one weight per craftsman, so it
    is kept as a DataFrame and joined to the orders.
    """
    days = completion_days()
    is_before_cutoff = col("order_created_date") < date_literal(cutoff)
    history_df, history_metrics = materialize_with_metrics(
        star.where(is_before_cutoff & (days >= 0)).totals_per(
            CRAFTSMAN,
            count("*").alias("orders"),
            F.sum(log1p(days)).alias("log_days"),
            by=["product_type"],
            columns=["product_type"],
        ),
        level=try_divide(F.sum("log_days"), F.sum("orders")),
    )
    intercept = lit(history_metrics["level"] or 0.0)
    category_effects_df, size_metrics = materialize_with_metrics(
        history_df.groupBy("product_type").agg(
            _shrunk_mean_residual(intercept).alias("category_effect")
        ),
        bytes=F.sum(zeroifnull(octet_length("product_type")) + _BYTES_PER_EFFECT),
    )
    # Broadcast if small: shuffling on a low-cardinality key is skewed regardless of category sizes.
    if (size_metrics["bytes"] or 0) <= _MAX_BROADCAST_BYTES:
        category_effects_df = broadcast(category_effects_df)
    category_lookup = Lookup(
        category_effects_df, ["product_type"], "left", nulls_match=True
    )
    craftsman_effects_df = (
        join_lookups(history_df, category_lookup)
        .groupBy(CRAFTSMAN.id)
        .agg(
            _shrunk_mean_residual(intercept + col("category_effect")).alias(
                "craftsman_effect"
            )
        )
    )

    orders_df = star.where(~is_before_cutoff).facts_with(
        Lookup(
            star.dimension(CRAFTSMAN).join(craftsman_effects_df, CRAFTSMAN.id, "left"),
            [CRAFTSMAN.id],
        ),
        Lookup(
            join_lookups(star.dimension(PRODUCT, ["product_type"]), category_lookup),
            [PRODUCT.id],
        ),
        Lookup(star.dimension(CUSTOMER), [CUSTOMER.id]),
    )
    log_days = (
        intercept + zeroifnull("category_effect") + zeroifnull("craftsman_effect")
    )
    return orders_df.select(
        "order_id",
        when(days >= 0, days).alias("actual_days"),
        F.round(greatest(expm1(log_days), lit(0.0)), 2).alias("predicted_days"),
    )


def _shrunk_mean_residual(baseline: Column) -> Column:
    """Build an aggregate of the mean residual relative to ``baseline``, shrunk towards zero."""
    residual_sum = F.sum(col("log_days") - col("orders") * baseline)
    return residual_sum / (F.sum("orders") + _PRIOR_ORDERS)


def completion_days_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the days to completion of each order since the cutoff, as a customer-facing estimate.

    ``actual_days`` is the observed duration, where known. It is not used for training.
    """
    return predict_completion(Star.read(spark, data_dir), cutoff)
