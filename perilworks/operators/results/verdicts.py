"""Aggregate comparison findings into pass/fail statuses, pass rates and failure reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perilworks.functions.amounts import percent
from perilworks.functions.columns import (
    any_of,
    case_when,
    alias_columns,
    fill_null,
    named_struct,
)
from perilworks.functions.tolerance import Tolerance
from perilworks.operators.relational import join_lookup, get_first_n_per_key, union_all
from perilworks.operators.results import summaries
from perilworks.operators.results.losses import event_findings, period_findings
from perilworks.operators.results.pairs import LISTING_KEY, PAIR_KEY, per_listing
from perilworks.operators.results.records import (
    DIFFERENT,
    EXTRA,
    MISSING,
    difference_struct,
)
from perilworks.operators.workbooks.sheets import WORKBOOK_ID

# Result endpoints are compared per perspective; settings are compared once per pair.
RESULT_ENDPOINTS = ("stats", "ep", "elt", "plt")
LOSS_ENDPOINTS = ("elt", "plt")
ALL_ENDPOINTS = ("settings", *RESULT_ENDPOINTS)

_OUTCOMES = {"missing": MISSING, "extra": EXTRA, "different": DIFFERENT}

FAILURE_DOCUMENT_SCHEMA = """configuration_id bigint, pair_row int, test_name string,
    perspectives array<struct<perspective string, endpoints array<struct<endpoint string,
    missing_count bigint, extra_count bigint, different_count bigint, missing_sample array<bigint>,
    extra_sample array<bigint>, different_sample array<bigint>>>>>"""


def compare_endpoints(
    pairs: DataFrame,
    analyses: DataFrame,
    losses: DataFrame,
    endpoints: Sequence[str],
    perspectives: Sequence[str],
    tolerance: Tolerance,
) -> DataFrame:
    """Compare the given endpoints and union their findings into a common schema.

    Columns: the pair key, ``perspective``, ``endpoint``, ``finding``, ``event_id`` and
    ``differences``.
    """
    losses = losses.filter(F.col("perspective").isin(*perspectives))
    different_finding = F.lit(DIFFERENT).alias("finding")

    def compare_settings() -> DataFrame:
        return summaries.setting_differences(pairs, analyses).select(
            *PAIR_KEY, different_finding
        )

    def compare_statistics() -> DataFrame:
        mismatches = summaries.statistic_differences(
            pairs, analyses, perspectives, tolerance
        )
        differences = F.array(F.struct("field", "prod_value", "test_value"))
        return mismatches.select(
            *PAIR_KEY,
            "perspective",
            different_finding,
            differences.alias("differences"),
        )

    def compare_ep_curves() -> DataFrame:
        mismatches = summaries.compare_curves(pairs, analyses, perspectives, tolerance)
        is_missing_or_extra = F.col("finding").isin(MISSING, EXTRA)
        finding = F.when(is_missing_or_extra, F.col("finding")).otherwise(DIFFERENT)
        field = F.lit("position_values")
        differences = F.transform(
            "points",
            lambda point: difference_struct(
                field, point["prod_value"], point["test_value"]
            ),
        )
        return mismatches.select(
            *PAIR_KEY,
            "perspective",
            *alias_columns(finding=finding, differences=differences),
        )

    loss_columns = [*PAIR_KEY, "perspective", "finding", "event_id", "differences"]
    comparisons = {
        "settings": compare_settings,
        "stats": compare_statistics,
        "ep": compare_ep_curves,
        "elt": lambda: event_findings(pairs, losses, tolerance).select(loss_columns),
        "plt": lambda: period_findings(pairs, losses, tolerance).select(loss_columns),
    }
    return union_all(
        comparisons[name]().withColumn("endpoint", F.lit(name)) for name in endpoints
    )


def summarize_pairs(
    resolved_pairs: DataFrame, findings: DataFrame, perspectives: Sequence[str]
) -> DataFrame:
    """Return each listed pair's status for its settings and for every perspective and endpoint.

    Each status is PASS, FAIL, ERROR or N/A.
    """
    label = F.lower(F.concat_ws("_", "perspective", "endpoint"))
    failed_checks = findings.select(*PAIR_KEY, label.alias("label")).distinct()
    failed_checks = failed_checks.groupBy(*PAIR_KEY).agg(
        F.collect_list("label").alias("failed")
    )
    is_unresolved = any_of(F.col(side).isNull() for side in PAIR_KEY)

    def build_status_column(name: str, *overrides: tuple[Column, str]) -> Column:
        cases = [*overrides, (F.array_contains("failed", name), "FAIL")]
        return case_when(cases, "PASS").alias(name)

    status_columns = [build_status_column("settings", (is_unresolved, "N/A"))]
    for perspective in perspectives:
        for endpoint in RESULT_ENDPOINTS:
            not_applicable = (
                [(~F.col("has_periods"), "N/A")] if endpoint == "plt" else []
            )
            name = f"{perspective.lower()}_{endpoint}"
            status_columns.append(
                build_status_column(name, (is_unresolved, "ERROR"), *not_applicable)
            )
    overall_status = F.when(
        is_unresolved | F.col("failed").isNotNull(), "FAIL"
    ).otherwise("PASS")
    return join_lookup(resolved_pairs, failed_checks, PAIR_KEY).select(
        *LISTING_KEY,
        "prod_id",
        "test_id",
        "test_name",
        overall_status.alias("status"),
        *status_columns,
    )


def compute_pass_rates(summary: DataFrame, perspectives: Sequence[str]) -> DataFrame:
    """Compute each pair list's pass rate per perspective and across all perspectives ('ALL')."""
    columns_by_scope = {
        p: [f"{p.lower()}_{endpoint}" for endpoint in RESULT_ENDPOINTS]
        for p in perspectives
    }
    columns_by_scope["ALL"] = [
        name for names in columns_by_scope.values() for name in names
    ]

    def build_outcome(scope: str) -> Column:
        statuses = F.array("settings", *columns_by_scope[scope])
        has_error = F.array_contains(statuses, "ERROR")
        passed = ~(has_error | F.array_contains(statuses, "FAIL"))
        return named_struct(perspective=F.lit(scope), passed=passed, erred=has_error)

    outcomes = summary.select(
        WORKBOOK_ID, F.inline(F.array(*map(build_outcome, columns_by_scope)))
    )
    pair_count = F.count("*")
    passed_count = F.count_if("passed")
    return outcomes.groupBy(WORKBOOK_ID, "perspective").agg(
        *alias_columns(
            pair_count=pair_count,
            passed_count=passed_count,
            failed_count=pair_count - passed_count,
            error_count=F.count_if("erred"),
            pass_rate=percent(passed_count, pair_count),
            all_passed=passed_count == pair_count,
        )
    )


def find_largest_differences(findings: DataFrame) -> DataFrame:
    """Return the largest absolute difference for each pair, perspective and endpoint."""
    group_keys = [*PAIR_KEY, "perspective", "endpoint"]
    differences = findings.select(*group_keys, F.inline("differences")).dropna(
        subset=["prod_value", "test_value"]
    )
    delta = F.col("test_value") - F.col("prod_value")
    largest = F.min(
        F.struct((-F.abs(delta)).alias("rank"), "field", "prod_value", "test_value")
    )
    largest_diffs = (
        differences.groupBy(*group_keys)
        .agg(largest.alias("largest"))
        .select(*group_keys, "largest.*")
    )
    return largest_diffs.drop("rank").withColumns(
        {
            "absolute_diff": F.abs(delta),
            "percent_diff": percent(delta, F.abs("prod_value")),
        }
    )


def build_failure_documents(
    resolved_pairs: DataFrame, findings: DataFrame, sample_size: int
) -> DataFrame:
    """Build one ``FAILURE_DOCUMENT_SCHEMA`` row for each listed pair with findings.

    Each document holds the full finding counts and a sample of the lowest event IDs, so its size
    is bounded by ``sample_size`` regardless of the number of findings.
    """
    group_keys = [*PAIR_KEY, "perspective", "endpoint"]
    counts = findings.groupBy(*group_keys, "finding").count()
    events = (
        findings.select(*group_keys, "finding", "event_id")
        .dropna(subset="event_id")
        .distinct()
    )
    samples = get_first_n_per_key(
        events, [*group_keys, "finding"], "event_id", sample_size
    )

    def get_value_for_finding(finding: str, column_name: str) -> Column:
        return F.when(F.col("finding") == finding, F.col(column_name))

    aggregations = {
        f"{name}_count": fill_null(F.sum(get_value_for_finding(f, "count")), 0)
        for name, f in _OUTCOMES.items()
    }
    for name, finding in _OUTCOMES.items():
        aggregations[f"{name}_sample"] = F.sort_array(
            F.collect_list(get_value_for_finding(finding, "event_id"))
        )

    def collect_sorted_structs(*fields: str) -> Column:
        return F.sort_array(F.collect_list(F.struct(*fields)))

    # Few rows remain per pair, so repartition by pair to share one shuffle across all three aggregations.
    documents = (
        union_all([counts, samples])
        .repartition(*PAIR_KEY)
        .groupBy(*group_keys)
        .agg(*alias_columns(**aggregations))
        .groupBy(*PAIR_KEY, "perspective")
        .agg(collect_sorted_structs("endpoint", *aggregations).alias("endpoints"))
        .groupBy(*PAIR_KEY)
        .agg(collect_sorted_structs("perspective", "endpoints").alias("perspectives"))
    )
    return per_listing(documents, resolved_pairs, "test_name")


def flatten_failures(documents: DataFrame) -> DataFrame:
    """Flatten failure documents to one row per pair, perspective and endpoint."""
    perspectives = documents.select(*LISTING_KEY, "test_name", F.inline("perspectives"))
    endpoints = perspectives.select(
        *LISTING_KEY, "perspective", "test_name", F.inline("endpoints")
    )
    finding_columns = [
        f"{name}_{suffix}" for suffix in ("count", "sample") for name in _OUTCOMES
    ]
    return endpoints.select(
        *LISTING_KEY, "perspective", "endpoint", "test_name", *finding_columns
    )
