"""Impute missing product categories."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_append,
    col,
    concat_ws,
    floor,
    get,
    isnotnull,
    lit,
    log2,
    regexp_extract_all,
    upper,
)

from guildhall.schemas import PRODUCT
from guildhall.warehouse.star import read_table

# Number of feature hashing buckets, which fixes the model size per category.
_NUM_FEATURES = 1 << 15
# The model is held in driver memory, at 256 KB per category.
MAX_CATEGORIES = 1000
_SMOOTHING = 0.05
_WORD_PATTERN = r"[\p{L}\p{M}]+"


def predict_categories(train_df: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``predicted_type`` to products, using naive Bayes on their text tokens and price band.

    Only categories seen in training are predicted; an empty training set gives null predictions.
    Raises ``ValueError`` above ``MAX_CATEGORIES``, as the column is then free text, not categorical.
    """
    num_categories = train_df.select("product_type").distinct().count()
    if num_categories > MAX_CATEGORIES:
        raise ValueError(
            f"product_type has {num_categories} values; at most {MAX_CATEGORIES} can be learned"
        )
    if not num_categories:
        return products.withColumn("predicted_type", lit(None).cast("string"))
    indexer = StringIndexer(
        inputCol="product_type", outputCol="label", stringOrderType="alphabetAsc"
    )
    indexer_model = indexer.fit(train_df)
    classifier = NaiveBayes(
        smoothing=_SMOOTHING, probabilityCol="", rawPredictionCol=""
    )
    model = classifier.fit(_with_features(indexer_model.transform(train_df)))
    predicted_label = get(lit(indexer_model.labels), col("prediction").cast("int"))
    predictions = model.transform(_with_features(products))
    return predictions.select(
        *products.columns, predicted_label.alias("predicted_type")
    )


def _with_features(products: DataFrame) -> DataFrame:
    # Use uppercase rather than lowercase so that the sharp s (U+00DF) and SS normalize identically.
    text = upper(concat_ws(" ", "product_name", "product_description"))
    tokens = regexp_extract_all(text, lit(_WORD_PATTERN), 0)
    price_band = concat_ws(" ", lit("price band"), floor(log2("product_price")))
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_NUM_FEATURES
    )
    return hashing_tf.transform(
        products.withColumn("terms", array_append(tokens, price_band))
    )


def product_type_imputation(
    spark: SparkSession, data_dir: str, hold_out_every: int = 5
) -> DataFrame:
    """Predict a category for each product that lacks one, from its name, description and price.

    A customer month with only uncategorized products is quarantined, so imputing them releases it.
    Products whose id is a multiple of ``hold_out_every`` are held out of training and also scored;
    their ``actual_type`` can be used to evaluate the model.
    """
    products = read_table(spark, data_dir, PRODUCT)
    is_training_row = isnotnull("product_type") & (
        col("product_id") % hold_out_every != 0
    )
    predictions = predict_categories(
        products.where(is_training_row), products.where(~is_training_row)
    )
    return predictions.select(
        "product_id", col("product_type").alias("actual_type"), "predicted_type"
    )
