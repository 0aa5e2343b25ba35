"""Tests that query plans for large tables avoid shuffling wide rows and repeating joins."""

from datetime import date, datetime
from hashlib import sha256
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from guildhall.functions.columns import commonest_of_sorted, median_of_sorted
from guildhall.marts.delta import prefilter_changed_cells
from guildhall.marts.legacy import customer_report_refresh_legacy
from guildhall.marts.reports import CRAFTSMAN_REPORT, CUSTOMER_REPORT
from guildhall.marts.store import ReportMart
from guildhall.operators.numbering import with_ids_per_partition
from guildhall.plans.load import (
    warehouse_first_load,
    warehouse_load,
    warehouse_load_restart,
)
from guildhall.plans.publication import Publisher
from guildhall.plans.refresh import (
    craftsman_report_refresh,
    customer_report_refresh,
    customer_report_refresh_restart,
    rebuild_report,
    refresh_report,
    report_refresh_status,
)
from guildhall.plans.repairs import missing_dimension_repair
from guildhall.schemas import CUSTOMER, FACT
from guildhall.sources.delivery import SRC1, Delivery
from guildhall.sources.staging import staged_orders
from guildhall.streaming.report import stream_customer_report
from guildhall.streaming.staging import stream_source_staging
from guildhall.warehouse.cleanup import remove_duplicate_facts
from guildhall.warehouse.star import Star, order_star_table
from guildhall.warehouse.store import Warehouse
from tests.shuffles import measure_shuffle
from tests.support import (
    craftsman,
    customer,
    make_fact,
    order,
    product,
    values,
    write_tables,
)

BUILT = date(2024, 12, 1)
LATER = datetime(2025, 1, 6, 3)
MEMBERS, FACTS, TEXT_BYTES = 250, 3000, 1024


def generate_incompressible_text(seed):
    """Return deterministic synthetic text that compresses poorly."""
    return "".join(
        sha256(f"{seed} {i}".encode()).hexdigest() for i in range(TEXT_BYTES // 64)
    )


@pytest.fixture(scope="module")
def stored(tmp_path_factory):
    """Write warehouse tables with one fact per month for each customer, craftsman and product."""
    foreign_keys = ("customer_id", "craftsman_id", "product_id")
    return write_tables(
        tmp_path_factory.mktemp("stored"),
        f_order=[
            make_fact(
                n,
                f"2023-{n // MEMBERS + 1:02}-01",
                **dict.fromkeys(foreign_keys, n % MEMBERS),
            )
            for n in range(FACTS)
        ],
        d_customer=[
            customer(n, customer_name=generate_incompressible_text(n))
            for n in range(MEMBERS)
        ],
        d_craftsman=map(craftsman, range(MEMBERS)),
        d_product=map(product, range(MEMBERS)),
    )


def run_with_shuffle_metrics(spark, job):
    """Run a job and return its collected rows and shuffle metrics."""
    rows = []
    return rows, measure_shuffle(spark, lambda: rows.extend(job().collect()))


@pytest.mark.parametrize(
    "report", [CUSTOMER_REPORT, CRAFTSMAN_REPORT], ids=lambda report: report.name
)
def test_report_rebuild_and_refresh_do_not_shuffle_output_rows(
    cluster_like, stored, tmp_path, report
):
    star = Star.read(cluster_like, stored)
    mart = ReportMart(cluster_like, str(tmp_path), report, partition_above=0)
    # The shuffle budget covers joining the orders to three dimensions and validating the IDs.
    assert (
        measure_shuffle(cluster_like, lambda: rebuild_report(mart, star, BUILT)).rows
        < 5 * FACTS
    )
    ids = values(mart.rows(), *report.cell, "id")

    # Besides the orders, only the existing IDs, prefilters and two key lists are shuffled.
    assert (
        measure_shuffle(
            cluster_like, lambda: refresh_report(mart, star, LATER.date())
        ).rows
        < 10 * FACTS
    )
    assert mart.cells.properties["updated"] == FACTS
    assert values(mart.rows(), *report.cell, "id") == ids


def test_per_partition_ids_are_unique_with_many_partitions(cluster_like):
    numbered_df = with_ids_per_partition(
        cluster_like.range(500, numPartitions=60), "new_id", 7
    )
    ids = {row["new_id"] for row in numbered_df.collect()}
    assert len(ids) == 500 and min(ids) > 7


def test_median_and_mode_handle_short_arrays_and_ties(spark):
    arrays = [[], [4], [1, 2], [1, 2, 2], [1, 1, 2, 2], [1, 2, 2, 3, 3, 3, 4, 4, 4]]
    columns = [lit(array).cast("array<int>") for array in arrays]
    assert values(spark.range(1).select(*map(median_of_sorted, columns))) == [
        (None, 4, 1.5, 2, 1.5, 3)
    ]
    assert values(spark.range(1).select(*map(commonest_of_sorted, columns))) == [
        (None, 4, 1, 2, 1, 3)
    ]


def test_foreign_key_check_drops_and_duplicates_facts_like_inner_join(
    cluster_like, tmp_path
):
    facts = [
        make_fact(order_id, customer_id=customer_id)
        for order_id, customer_id in enumerate([None, 1, 2, 3])
    ]
    star = Star.read(
        cluster_like,
        write_tables(tmp_path, f_order=facts, d_customer=map(customer, [1, 2, 2])),
    )
    assert values(star.linked_to(CUSTOMER).facts, FACT.id) == [(1,), (2,), (2,)]


def test_published_tables_use_zstd_compression(spark, stored, tmp_path):
    Publisher(spark, "compact", str(tmp_path)).publish_warehouse(
        Star.read(spark, stored)
    )
    file_metadata = (
        pq.read_metadata(urlparse(uri).path)
        for uri in spark.table("compact.f_order").inputFiles()
    )
    assert {
        metadata.row_group(0).column(0).compression for metadata in file_metadata
    } == {"ZSTD"}


@pytest.fixture(scope="module")
def delivered(tmp_path_factory):
    """Write wide source orders, including ten exact duplicates and a second version of one order."""
    orders = [
        order(n, product_description=generate_incompressible_text(n))
        for n in range(FACTS)
    ]
    duplicates = [*orders[:10], orders[0] | {"order_status": None}]
    return write_tables(
        tmp_path_factory.mktemp("delivered"), src1_orders_wide=orders + duplicates
    )


def test_staging_shuffles_only_duplicate_orders(cluster_like, delivered):
    delivery = Delivery.from_folder(cluster_like, delivered).only(SRC1)
    rows, shuffle = run_with_shuffle_metrics(
        cluster_like, lambda: staged_orders(delivery)
    )
    assert len(rows) == len(set(rows)) == FACTS + 1
    assert shuffle.size < FACTS * TEXT_BYTES / 10


def test_legacy_replay_does_not_repeat_star_join_per_run(cluster_like, stored):
    rows, shuffle = run_with_shuffle_metrics(
        cluster_like, lambda: customer_report_refresh_legacy(cluster_like, stored)
    )
    assert len(rows) == FACTS
    assert shuffle.rows < 21 * FACTS


def test_duplicate_fact_detection_shuffles_only_hashes(cluster_like, stored, tmp_path):
    warehouse = Warehouse(cluster_like, str(tmp_path)).adopt(stored)
    assert (
        measure_shuffle(
            cluster_like, lambda: remove_duplicate_facts(warehouse, LATER)
        ).size
        < 17 * FACTS
    )


def test_wide_table_is_written_without_shuffle_after_last_join(cluster_like, stored):
    rows, shuffle = run_with_shuffle_metrics(
        cluster_like, lambda: order_star_table(cluster_like, stored)
    )
    assert len(rows) == FACTS
    assert shuffle.rows < 4 * FACTS


def test_prefilter_skips_materialization_when_most_facts_changed(cluster_like, stored):
    star = Star.read(cluster_like, stored)
    prefiltered_df = prefilter_changed_cells(
        star, CUSTOMER_REPORT, datetime(1900, 1, 1)
    ).facts
    assert (prefiltered_df.inputFiles(), prefiltered_df.count()) == (
        star.facts.inputFiles(),
        FACTS,
    )


def test_counting_recovered_orders_does_not_shuffle_all_facts_or_marts(
    cluster_like, stored, monkeypatch
):
    monkeypatch.setattr("guildhall.plans.repairs.repair_and_refresh", lambda *_: None)
    rows, shuffle = run_with_shuffle_metrics(
        cluster_like, lambda: missing_dimension_repair(cluster_like, stored)
    )
    assert len(rows) == 2 * FACTS
    # Building the two initial marts accounts for 8 * FACTS shuffled rows.
    assert shuffle.rows < 9.5 * FACTS


def test_loaded_facts_join_customer_attributes_after_last_shuffle(cluster_like, stored):
    facts_df = warehouse_load(cluster_like, stored)
    rows, shuffle = run_with_shuffle_metrics(cluster_like, lambda: facts_df)
    assert len(rows) == FACTS
    assert shuffle.size < 2.5 * MEMBERS * TEXT_BYTES


def test_streaming_staging_shuffles_only_duplicate_orders(cluster_like, delivered):
    rows, shuffle = run_with_shuffle_metrics(
        cluster_like, lambda: stream_source_staging(cluster_like, delivered)
    )
    assert len(rows) == len(set(rows)) == FACTS + 1
    assert shuffle.size < FACTS * TEXT_BYTES / 10


def test_streaming_report_compares_versions_only_for_duplicate_facts(
    cluster_like, tmp_path
):
    facts = [
        *(
            make_fact(n, order_status=generate_incompressible_text(n))
            for n in range(500)
        ),
        make_fact(0, completed="2024-01-12", load_dttm=LATER),
    ]
    dimensions = {
        "d_customer": [customer(1)],
        "d_craftsman": [craftsman(1)],
        "d_product": [product(1)],
    }
    input_dir = write_tables(tmp_path, f_order=facts, **dimensions)
    (row,), shuffle = run_with_shuffle_metrics(
        cluster_like, lambda: stream_customer_report(cluster_like, input_dir)
    )
    assert (row["count_order"], row["count_order_done"]) == (500, 1)
    assert shuffle.size < 500 * TEXT_BYTES / 5


def test_refresh_status_does_not_shuffle_output_rows_of_either_mart(
    cluster_like, stored
):
    rows, shuffle = run_with_shuffle_metrics(
        cluster_like, lambda: report_refresh_status(cluster_like, stored)
    )
    assert len(rows) == 2 and shuffle.rows < 10 * FACTS


def test_initial_load_shuffles_descriptions_only_to_match_products(
    cluster_like, delivered
):
    shuffle = measure_shuffle(
        cluster_like, lambda: warehouse_first_load(cluster_like, delivered)
    )
    assert shuffle.size < 4.5 * FACTS * TEXT_BYTES


def test_customer_refresh_does_not_shuffle_output_rows(cluster_like, stored):
    rows, shuffle = run_with_shuffle_metrics(
        cluster_like, lambda: customer_report_refresh(cluster_like, stored)
    )
    assert len(rows) == FACTS and shuffle.rows < 5 * FACTS


def test_craftsman_refresh_does_not_shuffle_output_rows(cluster_like, stored):
    rows, shuffle = run_with_shuffle_metrics(
        cluster_like, lambda: craftsman_report_refresh(cluster_like, stored)
    )
    assert len(rows) == FACTS and shuffle.rows < 5 * FACTS


def test_restarted_load_shuffles_descriptions_only_to_match_products(
    cluster_like, delivered
):
    shuffle = measure_shuffle(
        cluster_like, lambda: warehouse_load_restart(cluster_like, delivered)
    )
    assert shuffle.size < 6.2 * FACTS * TEXT_BYTES


def test_restarted_refresh_does_not_shuffle_output_rows(cluster_like, stored):
    rows, shuffle = run_with_shuffle_metrics(
        cluster_like, lambda: customer_report_refresh_restart(cluster_like, stored)
    )
    assert len({row["id"] for row in rows}) == FACTS and shuffle.rows < 5 * FACTS
