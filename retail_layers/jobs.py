"""Named jobs and reports, and a command line to run one.

    python -m retail_layers.jobs <name> <source_dir> [--out <path>] [--show N]
    python -m retail_layers.jobs <stage> <source_dir> --layers <layer_dir>
    python -m retail_layers.jobs --list

``source_dir`` holds the raw tables as ``<name>.parquet``. With ``--out`` the result
is written there as Parquet; otherwise ``--show`` prints its first rows. Jobs that
store tables (layers, snapshots, streams) put them below ``spark.checkpoint.dir``. With
``--layers`` a stage reads and writes the layer folder given there, so the stages of a
job can be scheduled one by one.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from retail_layers.plans import (
    analytics, anonymous, baskets, customers, erasure, exports, history, models, pipelines, publications, quality,
    receipt_loads, recommendations, reconciliation, restatements, returns, sales, single_view, sketches,
)
from retail_layers.sources.tables import CONTACT_CONSENTS, LEGACY, read_source

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # cleaners and gold tables
    "clean_customers": customers.run_clean_customers,
    "clean_consents": customers.run_clean_consents,
    "clean_addresses": customers.run_clean_addresses,
    "clean_sales": sales.run_clean_sales,
    "clean_orders": sales.run_clean_orders,
    "clean_sale_items": sales.run_clean_sale_items,
    "clean_order_links": sales.run_clean_order_links,
    "customer_gold": customers.run_customer_gold,
    "sales_gold": sales.run_sales_gold,
    "anonymous_sales": sales.run_anonymous_sales,
    # layer jobs
    "customers_raw_to_processed": pipelines.customers_raw_to_processed,
    "sales_raw_to_processed": pipelines.sales_raw_to_processed,
    "customer_gold_publish": pipelines.customer_gold_publish,
    "sales_gold_publish": pipelines.sales_gold_publish,
    "cleaning_quarantine": pipelines.cleaning_quarantine,
    "legacy_calendar_roundtrip": pipelines.legacy_calendar_roundtrip,
    # data quality
    "raw_null_profile": quality.raw_null_profile,
    "processed_null_profile": quality.processed_null_profile,
    "gold_null_profile": quality.gold_null_profile,
    "duplicate_check": quality.duplicate_check,
    "layer_row_counts": quality.layer_row_counts,
    "consent_id_audit": quality.consent_id_audit,
    "distinct_count": quality.distinct_count,
    "length_histogram": quality.length_histogram,
    "pattern_violations": quality.pattern_violations,
    "character_probe": quality.character_probe,
    "key_coverage": quality.key_coverage,
    "customers_without_consent": quality.customers_without_consent,
    "customers_without_address": quality.customers_without_address,
    "complete_matches": quality.complete_matches,
    "customer_key_investigation": quality.customer_key_investigation,
    "preview_rows": quality.preview_rows,
    "contract_conformance": quality.contract_conformance,
    "referential_integrity_report": quality.referential_integrity_report,
    "data_freshness": quality.data_freshness,
    "receipt_number_collisions": quality.receipt_number_collisions,
    "duplicate_receipts": quality.duplicate_receipts,
    "order_link_multiplicity": quality.order_link_multiplicity,
    "late_receipts_report": quality.late_receipts_report,
    "anonymous_share_by_branch": quality.anonymous_share_by_branch,
    "id_case_mismatch": quality.id_case_mismatch,
    "basket_size_histogram": quality.basket_size_histogram,
    "discount_type_summary": quality.discount_type_summary,
    "channel_gap_causes": quality.channel_gap_causes,
    "customer_gold_fanout": quality.customer_gold_fanout,
    "consent_gap_causes": quality.consent_gap_causes,
    # analytics
    "revenue_by_branch_day": analytics.revenue_by_branch_day,
    "channel_mix_monthly": analytics.channel_mix_monthly,
    "branch_rank_monthly": analytics.branch_rank_monthly,
    "top_items_monthly": analytics.top_items_monthly,
    "customer_rfm": analytics.customer_rfm,
    "repeat_purchase_gaps": analytics.repeat_purchase_gaps,
    "cohort_retention": analytics.cohort_retention,
    "customer_running_spend": analytics.customer_running_spend,
    "consent_reach_by_state": analytics.consent_reach_by_state,
    "sales_by_age_band": analytics.sales_by_age_band,
    "sales_with_customer_profile": analytics.sales_with_customer_profile,
    "anomalous_branch_days": analytics.anomalous_branch_days,
    "approx_distinct_customers_by_branch": analytics.approx_distinct_customers_by_branch,
    "approx_item_price_quantiles": analytics.approx_item_price_quantiles,
    "heavy_hitter_items": analytics.heavy_hitter_items,
    "price_outlier_lines": analytics.price_outlier_lines,
    "returns_traced": returns.returns_traced,
    "closed_month_restatements": restatements.closed_month_restatements,
    "customer_single_view": single_view.customer_single_view,
    "sales_line_facts": single_view.sales_line_facts,
    "sales_gold_reconciliation": reconciliation.sales_gold_reconciliation,
    "k_anonymous_customers": anonymous.k_anonymous_customers,
    "customer_data_export": exports.customer_data_export,
    # stored, changing tables
    "monthly_customer_sketches": sketches.monthly_customer_sketches,
    "receipts_load_ledger": receipt_loads.receipts_load_ledger,
    "receipt_dedup_latest": history.receipt_dedup_latest,
    "customer_latest_upsert": history.customer_latest_upsert,
    "customer_history_scd2": history.customer_history_scd2,
    "receipts_incremental_append": history.receipts_incremental_append,
    "sales_gold_upsert": history.sales_gold_upsert,
    # baskets and models
    "frequent_itemsets": baskets.frequent_itemsets,
    "item_pair_affinity": baskets.item_pair_affinity,
    "item_recommendations": recommendations.item_recommendations,
    "consent_propensity": models.consent_propensity,
    "customer_segments": models.customer_segments,
    "repurchase_prediction": models.repurchase_prediction,
    "item_demand_forecast": models.item_demand_forecast,
}


#: Stages over a layer folder of the caller's: functions of (spark, source folder, layer folder).
STAGES: dict[str, Callable[[SparkSession, str, str], DataFrame]] = {
    "customers_raw_to_processed": lambda spark, source, layers: pipelines.customers_to_processed(
        spark, source, f"{layers}/processed", calendar=LEGACY),
    "customers_processed_to_gold": lambda spark, _, layers: pipelines.customers_processed_to_gold(spark, layers),
    "customer_gold_publish": pipelines.customer_pipeline,
    "sales_raw_to_processed": lambda spark, source, layers: pipelines.sales_to_processed(
        spark, source, f"{layers}/processed"),
    "sales_processed_to_gold": lambda spark, _, layers: pipelines.sales_processed_to_gold(spark, layers),
    "sales_gold_publish": pipelines.sales_pipeline,
    "customer_erasure": lambda spark, source, layers: erasure.erase_customers(
        spark, layers, erasure.refused_everything(read_source(spark, source, CONTACT_CONSENTS))),
    "sales_gold_changes": lambda spark, source, layers: publications.publish_sales_changes(
        spark, f"{layers}/publications/sales", *publications.read_sources(spark, source)),
}


def describe(name: str) -> str:
    """First line of a job's docstring."""
    return (JOBS[name].__doc__ or "").strip().splitlines()[0]


def main(argv=None) -> None:
    from retail_layers.session import build_session

    parser = argparse.ArgumentParser(description="Run one retail layer job or report.")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("name", nargs="?", choices=sorted({*JOBS, *STAGES}))
    parser.add_argument("source_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--layers", help="layer folder for the stages " + ", ".join(STAGES))
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    if args.list:
        for name in JOBS:
            print(f"{name:38s} {describe(name)}")
        return
    if not args.name or not args.source_dir:
        parser.error("name and source_dir are required")
    if args.name not in (STAGES if args.layers else JOBS):
        parser.error(f"{args.name} {'takes no' if args.layers else 'needs'} --layers")
    spark = build_session()
    if args.layers:
        result = STAGES[args.name](spark, args.source_dir, args.layers)
    else:
        result = JOBS[args.name](spark, args.source_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
