"""Tests for the ML models: holdout accuracy, data leakage and edge-case input."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest

from guildhall.defaults import CHURN_CUTOFF, TRAINING_CUTOFF
from guildhall.learning.categories import product_type_imputation
from guildhall.learning.churn import customer_churn_model
from guildhall.learning.completion import completion_days_model
from guildhall.learning.recommendations import craftsman_recommendations
from guildhall.learning.segments import customer_segments
from guildhall.learning.sql import CUSTOMERS_TO_SEGMENT, PRODUCTS_TO_PREDICT
from guildhall.warehouse.sql import DATED_ORDERS
from tests.hostile import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    craftsman,
    customer,
    connect_duckdb,
    make_fact,
    product,
    values,
    write_tables,
)


@pytest.fixture(scope="module")
def sample(data_root):
    return str(data_root / "sf0.01")


def _read_orders(folder, columns):
    return (
        connect_duckdb(folder)
        .sql(DATED_ORDERS)
        .select(f"order_created_date, {columns}")
        .fetchall()
    )


def test_completion_days_mae_beats_median_baseline_by_20_percent(spark, sample):
    orders = _read_orders(sample, "order_id, if(days >= 0, days, NULL)")
    median = np.median(
        [
            days
            for order_date, _, days in orders
            if order_date < TRAINING_CUTOFF and days is not None
        ]
    )
    rows = completion_days_model(spark, sample).collect()
    assert_same_rows(
        (row[:2] for row in rows),
        (row[1:] for row in orders if row[0] >= TRAINING_CUTOFF),
    )
    assert all(row.predicted_days >= 0 for row in rows)
    actual, predicted = np.array(
        [row[1:] for row in rows if row.actual_days is not None]
    ).T
    assert np.abs(actual - predicted).mean() < 0.8 * np.abs(actual - median).mean()


def test_category_holdout_accuracy_exceeds_threshold(spark, sample):
    rows = product_type_imputation(spark, sample).collect()
    assert_same_rows(
        (row[:2] for row in rows),
        connect_duckdb(sample).sql(PRODUCTS_TO_PREDICT).fetchall(),
    )
    assert all(row.predicted_type is not None for row in rows)
    assert (
        np.mean(
            [row.actual_type == row.predicted_type for row in rows if row.actual_type]
        )
        > 0.7
    )


def test_category_imputation_ignores_case_and_handles_null_attributes(spark, tmp_path):
    training = [
        product(1, kind="", product_name="weiße Seife"),
        product(2, product_name="Кукла"),
    ]
    to_predict = [
        product(5, product_name="WEISSE"),
        product(3, kind=None, product_name="КУКЛА"),
    ]
    null_product = product(4, None, None, product_name=None, product_description=None)
    folder = write_tables(tmp_path, d_product=[*training, *to_predict, null_product])
    predicted = dict(
        values(product_type_imputation(spark, folder), "product_id", "predicted_type")
    )
    assert (predicted[5], predicted[3]) == ("", "toys") and predicted[4] in ("", "toys")


def test_churn_auc_exceeds_threshold(spark, sample):
    orders = _read_orders(sample, "customer_id")
    existing = {
        customer_id for order_date, customer_id in orders if order_date < CHURN_CUTOFF
    }
    retained = {
        customer_id
        for order_date, customer_id in orders
        if CHURN_CUTOFF <= order_date <= date(2024, 11, 30)
    }
    rows = customer_churn_model(spark, sample).collect()
    assert_same_rows(
        (row[:2] for row in rows),
        ((customer_id, customer_id not in retained) for customer_id in existing),
    )
    churned_scores, retained_scores = (
        np.array([row[2] for row in rows if row.churned == label])
        for label in (True, False)
    )
    assert (np.sign(churned_scores[:, None] - retained_scores).mean() + 1) / 2 > 0.8


@pytest.mark.parametrize("model", [completion_days_model, customer_churn_model])
def test_post_cutoff_data_does_not_leak_into_predictions(
    spark, hostile_dir, tmp_path, model
):
    tables = generate_edge_case_tables()
    overrides = {
        "order_created_date": date(2025, 5, 5),
        "order_completion_date": None,
        "order_status": "lost",
    }
    tables["f_order"] = [
        (
            row | overrides
            if (row["order_created_date"] or date.min) >= CHURN_CUTOFF
            else row
        )
        for row in tables["f_order"]
    ]
    folders = hostile_dir, write_tables(tmp_path, **tables)
    original, modified = (values(model(spark, folder)) for folder in folders)
    assert original != modified
    assert [(row[0], row[2]) for row in original] == [
        (row[0], row[2]) for row in modified
    ]


def test_segments_have_low_inertia_and_are_ordered_by_spend(spark, sample):
    rows = customer_segments(spark, sample).collect()
    assert_same_rows(
        (row[:4] for row in rows),
        connect_duckdb(sample).sql(CUSTOMERS_TO_SEGMENT).fetchall(),
    )
    _, order_counts, spend, recency, segment = np.array(rows, dtype=float).T
    features = np.column_stack([np.log1p(order_counts), np.log1p(spend), recency])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    masks = [segment == segment_id for segment_id in range(1, 6)]
    assert all(mask.any() for mask in masks)
    assert (np.diff([spend[mask].mean() for mask in masks]) > 0).all()
    assert (
        sum(features[mask].var(axis=0).sum() * mask.sum() for mask in masks)
        < 0.3 * features.size
    )


def _split_purchases(folder):
    train = defaultdict(set)
    holdout = defaultdict(set)
    for order_date, customer_id, craftsman_id in _read_orders(
        folder, "customer_id, craftsman_id"
    ):
        (train if order_date < TRAINING_CUTOFF else holdout)[customer_id].add(
            craftsman_id
        )
    return train, holdout


def _get_validated_lists(spark, folder):
    train, _ = _split_purchases(folder)
    items = set().union(*train.values())
    recs = defaultdict(list)
    for user, rank, item in values(craftsman_recommendations(spark, folder)):
        recs[user].append(item)
        assert rank == len(recs[user]) and user in train
    for user, seen in train.items():
        assert (
            len(set(recs[user]) & (items - seen))
            == len(recs[user])
            == min(10, len(items - seen))
        )
    return recs


def test_recommendations_beat_popularity_baseline(spark, sample):
    model_recs, (train, holdout) = _get_validated_lists(
        spark, sample
    ), _split_purchases(sample)
    popularity = Counter(item for seen in train.values() for item in seen)
    ranking = sorted(popularity, key=lambda item: (-popularity[item], item))
    baseline_recs = {
        user: [item for item in ranking if item not in seen][:10]
        for user, seen in train.items()
    }
    hits = [
        sum(bool(holdout[user] & set(recs[user])) for user in train)
        for recs in (model_recs, baseline_recs)
    ]
    assert hits[0] > 1.2 * hits[1]


def test_recommendations_are_complete_for_customers_with_few_unseen_craftsmen(
    cluster_like, hostile_dir
):
    assert _get_validated_lists(cluster_like, hostile_dir)


@pytest.mark.parametrize(
    ("model", "answers"),
    [
        (completion_days_model, 1),
        (product_type_imputation, 1),
        (customer_churn_model, 2),
        (customer_segments, 2),
        (craftsman_recommendations, 0),
    ],
)
def test_models_handle_minimal_or_empty_training_data(
    spark, empty_dir, tmp_path, model, answers
):
    folder = write_tables(
        tmp_path,
        d_customer=[customer(1), customer(2)],
        d_craftsman=[craftsman(1)],
        d_product=[product(1, None, None), product(2)],
        f_order=[make_fact(1), make_fact(2, "2024-08-01", customer_id=2)],
    )
    assert [row[-1] is not None for row in model(spark, folder).collect()] == [
        True
    ] * answers
    assert model(spark, empty_dir).isEmpty()


def test_churn_model_is_fitted_on_minimal_training_data(spark, tmp_path):
    # Synthetic data in which the customer who was inactive for longer is the one who orders again.
    purchases = [(1, "2024-01-05"), (1, "2024-08-30"), (2, "2024-05-30")]
    folder = write_tables(
        tmp_path,
        d_customer=[customer(1), customer(2)],
        d_craftsman=[craftsman(1)],
        d_product=[product(1)],
        f_order=[
            make_fact(i, order_date, customer_id=customer_id)
            for i, (customer_id, order_date) in enumerate(purchases)
        ],
    )
    churn_probabilities = dict(
        values(customer_churn_model(spark, folder), "customer_id", "churn_probability")
    )
    assert churn_probabilities[2] < 0.5
