"""Customer churn prediction."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count_if,
    datediff,
    exp,
    isnotnull,
    lit,
    log,
    log1p,
    when,
)

from guildhall.defaults import CHURN_CUTOFF
from guildhall.functions.dates import date_literal
from guildhall.schemas import CUSTOMER
from guildhall.storage.scratch import materialize_with_metrics
from guildhall.warehouse.star import Star

# Lookback windows, in months, for the order count features. An all-time count is also included.
_RECENT_MONTHS = (3, 12)
# Round the weights, since their trailing digits depend on task completion order.
_WEIGHT_DIGITS = 6


def predict_churn(star: Star, cutoff: date, horizon_months: int = 3) -> DataFrame:
    """Predict each existing customer's probability of not ordering in the months from the cutoff.

    Trains a logistic regression on a snapshot from ``horizon_months`` earlier, whose labels are
    known by the cutoff. The features are the days since the last and first order and the order
    counts. Orders on or after the cutoff are only used for the evaluation label, ``churned``.

    Fitting requires both classes. Otherwise, every customer gets the smoothed historical churn rate.
    """
    cutoff_date = date_literal(cutoff)
    train_date = add_months(cutoff_date, -horizon_months)
    horizon_end = add_months(cutoff_date, horizon_months)
    features_df = star.dated().totals_per(
        CUSTOMER,
        _customer_features(train_date).alias("past_habits"),
        _is_inactive(train_date, cutoff_date).alias("past_churned"),
        _customer_features(cutoff_date).alias("habits"),
        _is_inactive(cutoff_date, horizon_end).alias("churned"),
    )
    is_training_row = isnotnull("past_habits")
    customers_df, class_counts = materialize_with_metrics(
        features_df.where(isnotnull("habits")),
        left=count_if(is_training_row & col("past_churned")),
        stayed=count_if(is_training_row & ~col("past_churned")),
    )
    if all(class_counts.values()):
        log_odds = _fit_log_odds(customers_df.where(is_training_row))
    else:
        log_odds = log(lit((class_counts["left"] + 1) / (class_counts["stayed"] + 1)))
    probability = 1 / (1 + exp(-log_odds))
    return customers_df.select(
        "customer_id", "churned", probability.alias("churn_probability")
    )


def _customer_features(as_of_date: Column) -> Column:
    """Build an aggregate of a customer's features as of a date, or null if they have no prior orders."""
    order_date = col("order_created_date")
    is_prior = order_date < as_of_date
    features = [
        datediff(as_of_date, F.max(when(is_prior, order_date))),
        datediff(as_of_date, F.min(order_date)),
        count_if(is_prior),
        *(
            count_if(is_prior & (order_date >= add_months(as_of_date, -n)))
            for n in _RECENT_MONTHS
        ),
    ]
    return when(count_if(is_prior) > 0, array(*map(log1p, features)))


def _is_inactive(start: Column, end: Column) -> Column:
    """Build an aggregate that is true if a customer has no orders in ``[start, end)``."""
    order_date = col("order_created_date")
    return count_if((order_date >= start) & (order_date < end)) == 0


def _fit_log_odds(examples_df: DataFrame) -> Column:
    """Fit on historical features and labels, and return the churn log odds as an expression over ``habits``."""
    training_df = examples_df.select(
        col("past_churned").cast("double").alias("label"),
        array_to_vector("past_habits").alias("features"),
    )
    model = LogisticRegression(regParam=0.01, tol=1e-4).fit(training_df)
    weights = (round(float(weight), _WEIGHT_DIGITS) for weight in model.coefficients)
    terms = (weight * col("habits")[index] for index, weight in enumerate(weights))
    return sum(terms, lit(round(model.intercept, _WEIGHT_DIGITS)))


def customer_churn_model(
    spark: SparkSession, data_dir: str, cutoff: date = CHURN_CUTOFF
) -> DataFrame:
    """Predict each customer's risk of placing no order in the three months from the cutoff.

    ``churned`` is the actual outcome as recorded in the warehouse. It is not used for training.
    """
    return predict_churn(Star.read(spark, data_dir), cutoff)
