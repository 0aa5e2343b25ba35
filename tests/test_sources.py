"""Tests for reading source tables from a catalog."""

from datetime import date

import pytest
from guildhall.sources.delivery import SRC1, Delivery
from guildhall.sources.staging import staged_orders
from tests.support import order, values, write_tables

DAY = date(2024, 12, 31)


def test_reads_sources_from_catalog_tables(spark, tmp_path):
    input_dir = write_tables(tmp_path, src1_orders_wide=[order(1), order(1), order(2)])
    Delivery.from_folder(spark, input_dir)[SRC1.orders].createOrReplaceTempView("wide")
    delivery = Delivery.from_catalog(spark, {SRC1.orders: "wide"}).only(SRC1)
    assert values(staged_orders(delivery), "order_id") == [(1,), (2,)]
