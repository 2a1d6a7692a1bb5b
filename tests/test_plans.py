"""Check the physical plans of expensive jobs for scan efficiency and skew handling."""

import re

import pytest
from pyspark.sql import functions as F

from perilworks.operators.results.losses import sum_event_losses
from perilworks.operators.totals import loaded
from perilworks.plans import audit, extraction, reconciliation, totals, validation
from perilworks.sources.tables import read_table, read_tables
from tests.support import (
    SMALL_PARTITION_SETTINGS,
    UNSCALABLE_PLAN_PATTERN,
    assert_same_rows,
    executed_plans,
    get_final_plan,
)

PARTITIONING = {
    "exposures": "date_value",
    "edm_accounts": "db_name",
    "edm_locations": "db_name",
}


@pytest.fixture(autouse=True)
def unabridged_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": "9999"})


def find_file_scans(plan: str, table: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table}." in line
    ]


def test_single_cycle_job_prunes_partitions(spark, data_dir, tmp_path):
    for table, partition_col in PARTITIONING.items():
        df = read_table(spark, data_dir, table)
        df.write.parquet(str(tmp_path / f"{table}.parquet"), partitionBy=partition_col)
    result_df = reconciliation.reconcile_location_drilldown(spark, str(tmp_path))
    plan = get_final_plan(result_df)
    for table in PARTITIONING:
        filters = re.findall(
            "PartitionFilters(.*?)PushedFilters",
            "\n".join(find_file_scans(plan, table)),
        )
        assert filters and all("202509" in predicate for predicate in filters)
    assert_same_rows(
        result_df, reconciliation.reconcile_location_drilldown(spark, data_dir)
    )


def test_totals_for_eight_programs_use_single_column_pruned_scan(spark, data_dir):
    for job in (totals.working_totals_perils, totals.import_totals_perils):
        (scan,) = find_file_scans(get_final_plan(job(spark, data_dir)), "exposures")
        assert "street" not in scan and "fl_limit_a" not in scan


def test_non_flood_totals_prune_flood_limit_arrays(spark, data_dir):
    account_scans = find_file_scans(
        get_final_plan(totals.edm_totals_perils(spark, data_dir)), "edm_accounts"
    )
    assert account_scans and not any("_limits" in scan for scan in account_scans)


def test_event_loss_comparison_uses_single_scan_with_filter_pushdown(spark, data_dir):
    (scan,) = find_file_scans(
        get_final_plan(validation.compare_event_losses(spark, data_dir)), "losses"
    )
    assert "EqualTo(loss_table,ELT)" in scan and "period_id" not in scan


def test_portfolio_totals_use_skew_join_for_skewed_account(spark, data_root, configure):
    configure(SMALL_PARTITION_SETTINGS)
    tables_dir = str(data_root / "sf0.1")
    accounts_df, locations_df = read_tables(
        spark, tables_dir, "edm_accounts", "edm_locations"
    )
    hot_account = accounts_df.first()
    skewed_key_exprs = {
        key: F.when(F.col("locid") % 3 == 0, hot_account[key]).otherwise(F.col(key))
        for key in ("db_name", "accgrpid")
    }
    skewed_df = locations_df.repartition(8).withColumns(skewed_key_exprs)
    assert "skew=true" in get_final_plan(
        loaded.compute_portfolio_totals(accounts_df, skewed_df)
    )


def test_sum_event_losses_uses_skew_join_for_skewed_analysis(spark, configure):
    configure(SMALL_PARTITION_SETTINGS)
    losses_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 997) AS analysis_id",
        "id AS row_id",
        "id % 2 AS event_id",
        "'ELT' AS loss_table",
        "'GR' AS perspective",
        "1d AS position_value",
        "1d AS rate",
    )
    members_df = spark.range(997).selectExpr("id AS analysis_id", "'all' AS group_name")
    assert "skew=true" in get_final_plan(
        sum_event_losses(members_df, losses_df, ["group_name"])
    )


@pytest.mark.parametrize(
    ("job", "scans"),
    [
        (extraction.data_extraction, 3),
        (reconciliation.import_edm_reconcile, 3),
        (totals.import_totals_flood, 1),
    ],
)
def test_exposures_scan_count_across_all_actions(
    spark, data_dir, configure, job, scans
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    with executed_plans(spark) as plans:
        job(spark, data_dir).collect()
    assert sum(plan.count("/exposures.parquet") for plan in plans) == scans
    assert not UNSCALABLE_PLAN_PATTERN.findall("\n".join(plans))


def test_period_diff_compares_row_hashes_without_sort_aggregate(spark, data_dir):
    with executed_plans(spark) as plans:
        audit.exposure_period_diff(spark, data_dir).collect()
    assert "xxhash64" in "".join(plans) and "SortAggregate" not in "".join(plans)


def test_sample_limit_is_applied_before_first_shuffle(spark, data_dir):
    with executed_plans(spark) as plans:
        validation.compare_event_losses_sampled(spark, data_dir)
    plan_below_limit = "".join(plans).split("500, Partial")[1].split("FileScan")[0]
    assert "Exchange" not in plan_below_limit
