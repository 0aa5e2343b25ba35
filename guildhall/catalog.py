"""Registry of standalone jobs, indexed by area and by name.

A job is a function of ``(spark, data_dir)`` that returns a DataFrame; any other parameters have
defaults. Jobs treat ``data_dir`` as read-only and write only to scratch space or to their
``output_dir``, which persists between runs.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from guildhall.analytics import customers, fulfilment, products, sketches
from guildhall.identity import lineage, matching
from guildhall.learning import categories, churn, completion, recommendations, segments
from guildhall.marts import delta, favourites, legacy, reports, summaries
from guildhall.plans import erasure, load, nightly, publication, refresh, repairs
from guildhall.quality import deliveries, preview, profile
from guildhall.quality import reports as report_audits
from guildhall.quality import warehouse as warehouse_audits
from guildhall.sources import landing, staging
from guildhall.streaming import monitors, upserts
from guildhall.streaming import report as streamed_report
from guildhall.streaming import staging as streamed_staging
from guildhall.warehouse import cleanup, dimensions, facts, history, star

type Job = Callable[[SparkSession, str], DataFrame]

JOBS_BY_AREA: dict[str, list[Job]] = {
    "Sources": [
        landing.source_snapshot_landing,
        staging.unify_sources,
    ],
    "Loading the warehouse": [
        load.warehouse_load,
        load.warehouse_first_load,
        load.external_source_load,
        load.warehouse_load_restart,
        dimensions.craftsman_dimension_upsert,
        dimensions.product_dimension_upsert,
        dimensions.customer_dimension_upsert,
        dimensions.customer_upsert_changed_only,
        history.customer_dimension_history,
        dimensions.new_product_key_assignment,
        facts.fact_key_lookup,
        facts.order_fact_upsert,
    ],
    "Reports": [
        refresh.customer_report_rebuild,
        refresh.customer_report_refresh,
        refresh.customer_report_refresh_restart,
        refresh.craftsman_report_refresh,
        refresh.report_refresh_status,
        refresh.report_load_log_history,
        refresh.report_period_restate,
        nightly.nightly_load_and_report,
        nightly.nightly_load_and_all_reports,
        delta.report_delta,
        delta.report_affected_customers,
        reports.report_quarantine,
        favourites.customer_top_categories_tied,
        favourites.customer_top_master,
        summaries.sales_summary_by_month,
        summaries.sales_summary_by_category,
        star.order_star_table,
        publication.warehouse_catalog_publish,
    ],
    "Explaining legacy marts": [
        legacy.customer_report_refresh_legacy,
        legacy.legacy_report_insert_rows,
        legacy.legacy_report_update_rows,
    ],
    "Checking a delivery": [
        profile.source_column_profile,
        deliveries.rejected_source_orders,
        deliveries.load_reconciliation,
        preview.merge_key_conflicts,
        preview.fact_key_conflicts,
        preview.dimension_change_log,
        preview.source_overlap,
        preview.order_status_transitions,
        preview.orders_missing_from_sources,
    ],
    "Auditing the warehouse": [
        warehouse_audits.warehouse_constraint_audit,
        warehouse_audits.orphaned_facts,
        warehouse_audits.order_rule_violations,
        warehouse_audits.late_fact_loads,
        report_audits.report_reconciliation,
        report_audits.report_drift_audit,
        report_audits.craftsman_report_drift_audit,
    ],
    "Repairs": [
        cleanup.duplicate_fact_cleanup,
        cleanup.customer_twin_merge,
        cleanup.craftsman_twin_merge,
        cleanup.product_twin_merge,
        repairs.report_refresh_after_cleanup,
        repairs.missing_dimension_repair,
        erasure.customer_data_erasure,
    ],
    "Lineage and identity": [
        lineage.source_customer_crosswalk,
        lineage.source_order_crosswalk,
        lineage.customer_address_history,
        matching.external_customer_fuzzy_match,
        matching.customer_identity_resolution,
    ],
    "Analyses": [
        customers.customer_spend_trend,
        customers.customer_cohort_retention,
        customers.customer_value_scores,
        customers.sales_by_age_group,
        products.top_craftsmen_by_category,
        products.product_sales_concentration,
        products.product_price_history,
        fulfilment.open_order_backlog_daily,
        fulfilment.craftsman_completion_times,
        sketches.approx_active_customers,
        sketches.approx_order_percentiles,
        sketches.approx_hot_keys,
    ],
    "Models": [
        completion.completion_days_model,
        categories.product_type_imputation,
        churn.customer_churn_model,
        segments.customer_segments,
        recommendations.craftsman_recommendations,
    ],
    "Streams": [
        streamed_staging.stream_source_staging,
        upserts.stream_customer_upsert,
        upserts.stream_fact_upsert,
        streamed_report.stream_customer_report,
        monitors.stream_daily_sales,
        monitors.stream_open_order_tracker,
    ],
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOBS_BY_AREA.values() for job in jobs
}
