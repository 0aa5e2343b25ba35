"""Large loads look up surrogate keys for orders by natural key hash. All personal data is synthetic."""

from hashlib import shake_128

import pytest
from pyspark.sql.functions import length

from guildhall.defaults import LOAD_TIME
from guildhall.plans.load import (
    load_dimensions,
    load_facts,
    stage_delivery,
    warehouse_first_load,
)
from guildhall.schemas import FACT
from guildhall.sources.delivery import Delivery
from guildhall.warehouse.store import Warehouse
from tests.shuffles import measure_shuffle
from tests.support import order, values, write_tables

ORDERS, TEXT_BYTES = 500, 2048


@pytest.fixture(scope="module")
def delivered(tmp_path_factory):
    names = (
        shake_128(str(i).encode()).hexdigest(TEXT_BYTES // 2) for i in range(ORDERS)
    )
    orders = [order(i, customer_name=name) for i, name in enumerate(names)]
    return write_tables(tmp_path_factory.mktemp("delivered"), src1_orders_wide=orders)


def test_surrogate_key_lookup_does_not_shuffle_text_columns(
    cluster_like, delivered, tmp_path
):
    warehouse = Warehouse(cluster_like, str(tmp_path))
    stage_delivery(Delivery.from_folder(cluster_like, delivered), warehouse, LOAD_TIME)
    load_dimensions(warehouse)
    assert (
        measure_shuffle(cluster_like, lambda: load_facts(warehouse)).size
        < ORDERS * TEXT_BYTES / 4
    )
    assert warehouse[FACT].read().select("customer_id").distinct().count() == ORDERS


def test_hash_collision_does_not_merge_distinct_keys(
    cluster_like, tmp_path, monkeypatch
):
    for module in ("dimensions", "facts"):
        monkeypatch.setattr(
            f"guildhall.warehouse.{module}.key_hash",
            lambda entity: length(entity.key[0]),
        )
    folder = write_tables(
        tmp_path,
        src1_orders_wide=[order(1, customer_name="Ann"), order(2, customer_name="Bob")],
    )
    assert values(warehouse_first_load(cluster_like, folder), "customer_name") == [
        ("Ann",),
        ("Bob",),
    ]
