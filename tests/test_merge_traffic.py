"""Large loads minimize shuffles of text columns. All personal data is synthetic."""

from datetime import datetime
from hashlib import shake_128

import pytest

from guildhall.operators.merge import upsert
from guildhall.schemas import CUSTOMER
from guildhall.session import configured
from guildhall.sources.delivery import SRC3, Delivery
from guildhall.sources.staging import delivered_orders
from guildhall.storage.scratch import materialize
from guildhall.warehouse.dimensions import extract_members
from guildhall.warehouse.star import read_table
from tests.shuffles import measure_shuffle
from tests.support import craftsman, customer, order, values, write_tables

LATER_LOAD_TIME = datetime(2025, 1, 6, 3)
MEMBERS, TEXT_BYTES = 300, 4096
BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


def generate_incompressible_text(seed, size=TEXT_BYTES):
    """Return deterministic synthetic text that compresses poorly."""
    return shake_128(str(seed).encode()).hexdigest(size // 2)


def run_merge(spark, folder, only_changed=False):
    source_df = materialize(
        extract_members(Delivery.from_folder(spark, folder)["ext_customers"], CUSTOMER)
    )
    upserted_df, unchanged_df = upsert(
        read_table(spark, folder, CUSTOMER),
        source_df,
        CUSTOMER,
        MEMBERS,
        LATER_LOAD_TIME,
        only_changed,
    )
    return upserted_df.unionByName(unchanged_df, allowMissingColumns=True).fillna(
        {"action": "keep"}
    )


def test_merge_shuffles_each_source_and_target_row_once(cluster_like, tmp_path):
    customers = [
        customer(i, customer_name=generate_incompressible_text(i))
        for i in range(2 * MEMBERS)
    ]
    merged_df = run_merge(
        cluster_like,
        write_tables(tmp_path, d_customer=customers[:MEMBERS], ext_customers=customers),
    )
    rows = []
    assert (
        measure_shuffle(cluster_like, lambda: rows.extend(merged_df.collect())).size
        < 3.3 * MEMBERS * TEXT_BYTES
    )
    assert (
        sorted(row["action"] for row in rows)
        == ["insert"] * MEMBERS + ["update"] * MEMBERS
    )
    assert len({row["customer_id"] for row in rows}) == 2 * MEMBERS


@pytest.mark.parametrize("only_changed", [False, True])
def test_shuffle_and_broadcast_merges_match_on_duplicates_null_keys_and_ids(
    cluster_like, tmp_path, only_changed
):
    null_attributes = {"customer_address": None, "customer_birthday": None}
    duplicate_row = customer(1, customer_id=9, customer_address="elsewhere")
    null_key_row = customer(4, customer_email=None)
    target_rows = [
        customer(1),
        duplicate_row,
        customer(2),
        customer(2),
        customer(3, customer_id=None),
        null_key_row,
        customer(5),
    ]
    new_rows = [
        customer(6, **null_attributes),
        null_key_row | null_attributes,
        *map(customer, range(10, 90)),
    ]
    source_rows = [
        customer(1),
        customer(2, **null_attributes),
        customer(3),
        null_key_row,
        *new_rows,
    ]
    folder = write_tables(tmp_path, d_customer=target_rows, ext_customers=source_rows)
    with configured(cluster_like, {BROADCAST_THRESHOLD_KEY: "10m"}):
        expected = values(run_merge(cluster_like, folder, only_changed))
    assert len(expected) == len(target_rows) + len(new_rows) + (not only_changed)
    assert values(run_merge(cluster_like, folder, only_changed)) == expected


def test_broadcast_join_runs_after_orders_shuffle(cluster_like, tmp_path):
    folder = write_tables(
        tmp_path,
        src3_orders=[
            order(
                n,
                craftsman_id=n % 20,
                customer_id=n,
                product_name=generate_incompressible_text(n, 512),
            )
            for n in range(1000)
        ],
        src3_customers=[
            customer(n, customer_name=generate_incompressible_text(n, 512))
            for n in range(1000)
        ],
        src3_craftsmen=[
            craftsman(n, craftsman_name=generate_incompressible_text(n))
            for n in range(20)
        ],
    )
    with configured(cluster_like, {BROADCAST_THRESHOLD_KEY: "200k"}):
        orders_df = delivered_orders(
            Delivery.from_folder(cluster_like, folder).only(SRC3)
        )
        rows = []
        shuffle_metrics = measure_shuffle(
            cluster_like, lambda: rows.extend(orders_df.collect())
        )
    assert len(rows) == 1000 and shuffle_metrics.size < 1000 * TEXT_BYTES / 3
