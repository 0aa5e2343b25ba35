"""Tests for loading a persistent warehouse: idempotency, recovery, strict mode and deduplication."""

from datetime import date, datetime

import pytest

from guildhall.operators.constraints import ConstraintError
from guildhall.plans.load import (
    load_facts,
    load_warehouse,
    rejects_table,
    resume_load,
    staging_table,
    warehouse_load,
)
from guildhall.quality.preview import fact_key_conflicts
from guildhall.schemas import CRAFTSMAN, CUSTOMER, ENTITIES, FACT
from guildhall.sources.delivery import SRC1, Delivery
from guildhall.warehouse.cleanup import (
    duplicate_fact_cleanup,
    remove_duplicate_facts,
    removed_facts,
)
from guildhall.warehouse.dimensions import customer_dimension_upsert
from guildhall.warehouse.store import Warehouse
from tests.support import (
    OLD_LOAD_TIME,
    add_file,
    craftsman,
    customer,
    make_fact,
    order,
    product,
    values,
    write_tables,
)

MONDAY = datetime(2025, 1, 6, 3)
TUESDAY = datetime(2025, 1, 7, 3)


@pytest.fixture
def prepare(spark, tmp_path):
    """Return a factory for an order delivery and a month-partitioned warehouse with one row per dimension."""

    def make(orders, facts=()):
        dimensions = {
            "d_customer": [customer(1)],
            "d_craftsman": [craftsman(1)],
            "d_product": [product(1)],
        }
        folder = write_tables(
            tmp_path / "in", src1_orders_wide=orders, f_order=facts, **dimensions
        )
        warehouse = Warehouse(
            spark, str(tmp_path / "warehouse"), partition_above=0
        ).adopt(folder)
        return Delivery.from_folder(spark, folder).only(SRC1), warehouse

    return make


def test_load_is_idempotent_but_redelivery_updates_timestamps_and_reinserts_null_keys(
    prepare,
):
    orders = [order(1, completed="2024-01-12"), order(2, craftsman_email=None)]
    delivery, warehouse = prepare(orders, [make_fact(10), make_fact(11, "2023-05-01")])
    load_warehouse(delivery, warehouse, MONDAY)
    versions = [warehouse[entity].version for entity in ENTITIES]
    folders = warehouse[FACT].folders
    load_warehouse(delivery, warehouse, MONDAY)
    assert [warehouse[entity].version for entity in ENTITIES] == versions

    load_warehouse(delivery, warehouse, TUESDAY)
    facts = values(warehouse[FACT].read(), "order_id", "order_status", "load_dttm")
    assert facts == [(10, "done", TUESDAY), (11, "created", OLD_LOAD_TIME)]
    assert [folder[-7:] for folder in warehouse[FACT].folders if folder in folders] == [
        "2023-05"
    ]
    null_key_df = warehouse[CRAFTSMAN].read().where("craftsman_email IS NULL")
    assert values(null_key_df, "load_dttm") == [(MONDAY,), (TUESDAY,)]
    rejects = values(
        rejects_table(warehouse).read(), "order_id", "reasons", "load_dttm"
    )
    assert rejects == [
        (2, "null_craftsman_key", MONDAY),
        (2, "null_craftsman_key", TUESDAY),
    ]


def test_redelivery_is_noop_with_only_changed(spark, hostile_dir):
    delivery = Delivery.from_folder(spark, hostile_dir)
    warehouse = Warehouse.trial(spark, hostile_dir)
    load_warehouse(delivery, warehouse, MONDAY, only_changed=True)
    assert all(warehouse[entity].properties["inserted"] for entity in ENTITIES)
    load_warehouse(delivery, warehouse, TUESDAY, only_changed=True)
    assert {
        warehouse[e].properties[metric]
        for e in ENTITIES
        for metric in ("inserted", "updated")
    } == {0}


def test_resume_after_dimension_failure_does_not_duplicate_rows(prepare, monkeypatch):
    delivery, warehouse = prepare(
        [order(1, customer_name="new"), order(2, craftsman_email=None)]
    )
    monkeypatch.setattr(warehouse[CUSTOMER], "publish", lambda *_, **__: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        load_warehouse(delivery, warehouse, MONDAY)

    reopened = Warehouse(warehouse.spark, warehouse.folder)
    with pytest.raises(RuntimeError, match="dimensions"):
        load_facts(reopened)
    resume_load(reopened)
    assert [reopened[entity].read().count() for entity in ENTITIES] == [2, 1, 2, 1]
    assert rejects_table(reopened).read().count() == 1


def test_new_customer_does_not_reuse_id_referenced_by_orphaned_facts(prepare):
    delivery, warehouse = prepare(
        [order(1, customer_name="new")], [make_fact(10, customer_id=900)]
    )
    load_warehouse(delivery, warehouse, MONDAY)
    assert values(warehouse[CUSTOMER].read(), "customer_id > 900") == [
        (False,),
        (True,),
    ]


@pytest.mark.parametrize(
    "variant", [{"customer_address": "elsewhere"}, {"order_status": "delivery"}]
)
def test_strict_load_rejects_conflicting_updates(prepare, variant):
    delivery, warehouse = prepare([order(1), order(1, **variant)], [make_fact(10)])
    with pytest.raises(ConstraintError, match="conflicting"):
        load_warehouse(delivery, warehouse, MONDAY, strict=True)
    assert not staging_table(warehouse).exists


def test_rejects_backdated_load(prepare):
    delivery, warehouse = prepare([order(1)])
    load_warehouse(delivery, warehouse, TUESDAY)
    with pytest.raises(ValueError, match="earlier"):
        load_warehouse(delivery, warehouse, MONDAY)
    assert values(warehouse[FACT].read(), "load_dttm") == [(TUESDAY,)]


def test_renamed_source_column_fails_load_without_nulling_existing_values(
    spark, prepare, tmp_path
):
    delivery, warehouse = prepare([order(1)])
    drifted_df = delivery[SRC1.orders].withColumnRenamed("customer_address", "address")
    drifted_df.write.parquet(str(tmp_path / "drifted" / f"{SRC1.orders}.parquet"))
    drifted_delivery = Delivery.from_folder(spark, str(tmp_path / "drifted")).only(SRC1)
    with pytest.raises(ConstraintError, match="customer_address"):
        load_warehouse(drifted_delivery, warehouse, MONDAY)
    assert values(warehouse[CUSTOMER].read(), "customer_address") == [
        ("1 Test Street",)
    ]


def test_deduplication_archives_removed_facts_and_reserves_their_ids(prepare):
    _, warehouse = prepare(
        [],
        [
            make_fact(10),
            make_fact(11, completed="2024-01-12"),
            make_fact(99),
            make_fact(12, None),
        ],
    )
    remove_duplicate_facts(warehouse, MONDAY)
    remove_duplicate_facts(warehouse, TUESDAY)
    deduplicated = values(
        warehouse[FACT].read(), "order_id", "order_completion_date", "load_dttm"
    )
    assert deduplicated == [(11, date(2024, 1, 12), MONDAY), (12, None, OLD_LOAD_TIME)]
    assert values(removed_facts(warehouse).read(), "order_id", "kept_id") == [
        (10, 11),
        (99, 11),
    ]
    assert warehouse[FACT].last_id == 99


def test_orphaned_foreign_key_is_not_reused_when_facts_are_imported_first(
    spark, tmp_path
):
    folder = write_tables(
        tmp_path / "in",
        f_order=[make_fact(10, customer_id=900)],
        src1_orders_wide=[order(1, customer_name="new")],
    )
    output = str(tmp_path / "out")
    duplicate_fact_cleanup(spark, folder, output)
    warehouse_load(spark, folder, output)
    assert values(Warehouse(spark, output)[CUSTOMER].read(), "customer_id > 900") == [
        (True,)
    ]


def test_rejects_different_orders_with_reused_load_time(spark, tmp_path):
    folder = write_tables(tmp_path / "in", src1_orders_wide=[order(1)])
    output = str(tmp_path / "out")
    warehouse_load(spark, folder, output, MONDAY)
    add_file(folder, SRC1.orders, [order(2, "2024-02-02")])
    with pytest.raises(ValueError, match="later load time"):
        warehouse_load(spark, folder, output, MONDAY)
    assert warehouse_load(spark, folder, output, TUESDAY).count() == 2


def test_schema_drift_in_one_file_fails_standalone_job(spark, tmp_path):
    folder = write_tables(
        tmp_path, src1_orders_wide=[order(1)], d_customer=[customer(1)]
    )
    path = f"{folder}/{SRC1.orders}.parquet"
    spark.read.parquet(path).withColumnRenamed(
        "customer_address", "address"
    ).write.parquet(path, mode="append")
    with pytest.raises(ConstraintError, match="address string"):
        customer_dimension_upsert(spark, folder)


def test_key_conflicts_list_duplicate_orders_with_strict_merge_outcome(spark, tmp_path):
    orders = [order(1), order(1), order(1, completed="2024-01-12"), order(2)]
    orders += [
        order(3, customer_name="new"),
        order(4, customer_name="new"),
        order(5, None),
        order(6, None),
    ]
    folder = write_tables(
        tmp_path,
        src1_orders_wide=[*orders, order(7, "2024-05-05")],
        d_customer=[customer(1), customer(1, customer_id=2)],
        d_craftsman=[craftsman(1)],
        d_product=[product(1)],
        f_order=[
            make_fact(1),
            make_fact(2, customer_id=2),
            make_fact(3, craftsman_id=9),
        ],
    )
    columns = (
        "customer_name",
        "staged_rows",
        "source_order_ids",
        "versions",
        "stored_facts",
        "effect",
    )
    assert values(fact_key_conflicts(spark, folder), *columns) == [
        ("customer 1", 3, 2, 2, 2, "merge_error"),
        ("new", 2, 2, 1, 0, "duplicate_insert"),
    ]
