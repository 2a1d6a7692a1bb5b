"""Regression validation of test analyses against their production baselines.

After a process or platform change, the same exposures must produce the same losses. A pair list
specifies the analyses to compare, and a ``Tolerance`` defines when two numbers match. Results are
keyed by the list's workbook and row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perilworks.concurrency import run_concurrently
from perilworks.functions.columns import alias_columns
from perilworks.functions.tolerance import Tolerance
from perilworks.operators.results import losses, pairs, summaries, verdicts
from perilworks.operators.results.pairs import LISTING_KEY, PERSPECTIVES
from perilworks.operators.workbooks.intake import to_sheet_rows
from perilworks.operators.workbooks.schema import PAIRS
from perilworks.sources.delimited import (
    COMMA,
    MALFORMED,
    read_external_files,
    write_delimited,
)
from perilworks.sources.scratch import materialize
from perilworks.sources.store import Store
from perilworks.sources.tables import Input, read_table

DEFAULT_TOLERANCE = Tolerance()
SAMPLING_TOLERANCE = Tolerance(relative=1e-4, decimals=0, absolute=1.0)


def analysis_pairs_load(spark: SparkSession, data_dir: Input) -> DataFrame:
    """Load the listed production and test analysis pairs, flagging rows without two valid ids."""
    return pairs.parse_pair_lists(read_table(spark, data_dir, "sheet_rows"))


def compare_settings(spark: SparkSession, data_dir: Input) -> DataFrame:
    """Return the model settings that differ between each test and production analysis.

    Check these first when losses differ. Profiles and schemes are compared by name, since their
    ids differ between environments.
    """
    comparison = _Comparison(spark, data_dir)
    return comparison.per_listing(
        summaries.setting_differences(comparison.pairs, comparison.analyses)
    )


def compare_statistics(
    spark: SparkSession, data_dir: Input, *, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Return mismatched summary statistics, compared by position within each perspective.

    Lists of different lengths are not compared and produce a single 'record_count' difference.
    """
    comparison = _Comparison(spark, data_dir)
    differences = summaries.statistic_differences(
        comparison.pairs, comparison.analyses, PERSPECTIVES, tolerance
    )
    return comparison.per_listing(differences)


def compare_ep_curves(
    spark: SparkSession,
    data_dir: Input,
    *,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
    shown_points: int = 5,
) -> DataFrame:
    """Return mismatched loss exceedance curves, counting differing points and showing the first few.

    A curve may be missing or extra, have different RETURN_PERIODS, or have POINTS out of tolerance.
    """
    comparison = _Comparison(spark, data_dir)
    differences = summaries.compare_curves(
        comparison.pairs, comparison.analyses, PERSPECTIVES, tolerance
    )
    first_points = F.slice("points", 1, shown_points)
    detail_cols = alias_columns(
        point_count=F.size("points").cast("bigint"),
        shown_periods=first_points["return_period"],
        prod_values=first_points["prod_value"],
        test_values=first_points["test_value"],
    )
    return comparison.per_listing(differences.select("*", *detail_cols).drop("points"))


def compare_event_losses(
    spark: SparkSession, data_dir: Input, *, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Return missing, extra and mismatched events in each test analysis's event loss table.

    Records are deduplicated by keeping the last one fetched. ``fields`` lists mismatched fields.
    """
    comparison = _LossComparison(spark, data_dir)
    return comparison.per_listing(
        _extract_field_names(
            losses.event_findings(comparison.pairs, comparison.losses, tolerance)
        )
    )


def compare_period_losses(
    spark: SparkSession, data_dir: Input, *, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Return missing and mismatched period loss records for high-definition test analyses.

    A record is an event in a simulated period, with its two dates. Test-only records are reported
    only if production has no period losses for that perspective.
    """
    comparison = _LossComparison(spark, data_dir)
    return comparison.per_listing(
        _extract_field_names(
            losses.period_findings(comparison.pairs, comparison.losses, tolerance)
        )
    )


def compare_event_losses_sampled(
    spark: SparkSession,
    data_dir: Input,
    *,
    sample_size: int = 500,
    tolerance: Tolerance = SAMPLING_TOLERANCE,
) -> DataFrame:
    """Spot-check event losses per pair and perspective, sampling the lowest production event ids.

    Test events outside the sample are ignored, unless production has no events at all.
    """
    comparison = _LossComparison(spark, data_dir)
    table = losses.EVENT_LOSSES
    results = losses.compare_sampled_losses(
        comparison.pairs, comparison.losses, table, PERSPECTIVES, sample_size, tolerance
    )
    return comparison.per_listing(results)


def compare_period_losses_sampled(
    spark: SparkSession,
    data_dir: Input,
    *,
    sample_size: int = 500,
    tolerance: Tolerance = SAMPLING_TOLERANCE,
) -> DataFrame:
    """Spot-check period losses of high-definition pairs, sampling the lowest production event ids.

    ``sample_size`` is a number of events; all period records of the sampled events are compared.
    """
    comparison = _LossComparison(spark, data_dir)
    table = losses.PERIOD_LOSSES
    hd_pairs = comparison.pairs.filter(F.col("has_periods"))
    results = losses.compare_sampled_losses(
        hd_pairs, comparison.losses, table, PERSPECTIVES, sample_size, tolerance
    )
    return comparison.per_listing(results)


def approx_loss_drift_quantiles(spark: SparkSession, data_dir: Input) -> DataFrame:
    """Estimate how far test losses drift from production losses, to help choose tolerances.

    Per perspective and peril, the count and maximum of all non-zero drifts are exact. The median,
    90th and 99th percentiles are approximated to avoid a sort.
    """
    comparison = _LossComparison(spark, data_dir)
    return losses.compute_drift_quantiles(
        comparison.per_listing(
            losses.compute_drift(comparison.pairs, comparison.losses)
        )
    )


def validation_largest_difference(
    spark: SparkSession, data_dir: Input, *, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Return the largest numeric difference in each failed comparison.

    This helps distinguish rounding errors from real changes without reviewing every finding.
    """
    comparison = _LossComparison(spark, data_dir)
    findings = comparison.findings(verdicts.RESULT_ENDPOINTS, PERSPECTIVES, tolerance)
    return comparison.per_listing(verdicts.find_largest_differences(findings))


def validation_pass_rates(
    spark: SparkSession, data_dir: Input, *, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Compute the pass rate of each pair list, per perspective and overall."""
    comparison = _LossComparison(spark, data_dir)
    findings = comparison.findings(verdicts.ALL_ENDPOINTS, PERSPECTIVES, tolerance)
    summary = verdicts.summarize_pairs(comparison.resolved, findings, PERSPECTIVES)
    return verdicts.compute_pass_rates(summary, PERSPECTIVES)


def validation_failure_report(
    spark: SparkSession,
    data_dir: Input,
    *,
    store: Store | None = None,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
    sample_size: int = 10,
) -> DataFrame:
    """Export failed loss comparisons as one JSON document per pair, then reload and flatten them.

    Each document in 'loss_failures.json' counts all findings and includes the ``sample_size``
    lowest event ids of each finding type as examples.
    """
    comparison = _LossComparison(spark, data_dir)
    findings = comparison.findings(
        verdicts.LOSS_ENDPOINTS, PERSPECTIVES, tolerance
    ).drop("differences")
    documents = verdicts.build_failure_documents(
        comparison.resolved, materialize(findings), sample_size
    )
    with (store or Store(spark)).export("loss_failures.json") as output_dir:
        documents.write.json(output_dir)
    exported_df = spark.read.schema(verdicts.FAILURE_DOCUMENT_SCHEMA).json(
        output_dir, mode="FAILFAST"
    )
    return verdicts.flatten_failures(exported_df)


def result_validation(
    spark: SparkSession,
    data_dir: Input,
    *,
    store: Store | None = None,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
    perspectives: Sequence[str] = PERSPECTIVES,
    sample_size: int = 10,
    pair_file: str | None = None,
) -> DataFrame:
    """Validate every listed pair on settings, statistics, curves and both loss tables.

    Pairs are read from the CSV ``pair_file`` if given, otherwise from all workbooks. A pair with
    an unknown analysis is marked ERROR without stopping the others. Stores the summary (also
    exported as CSV), the failures as nested JSON, and the skipped pair list rows.
    """
    store, comparison = store or Store(spark), _LossComparison(
        spark, data_dir, pair_file
    )
    findings = comparison.findings(
        verdicts.ALL_ENDPOINTS, perspectives, tolerance
    ).drop("differences")
    findings = materialize(findings)

    def store_summary() -> None:
        summary = verdicts.summarize_pairs(comparison.resolved, findings, perspectives)
        with store.export("validation_summary.csv") as output_dir:
            write_delimited(
                store.replace("validation_summary", summary), output_dir, COMMA
            )

    def store_failures() -> None:
        with store.export("validation_failures.json") as output_dir:
            verdicts.build_failure_documents(
                comparison.resolved, findings, sample_size
            ).write.json(output_dir)

    def store_skipped_rows() -> None:
        store.replace(
            "skipped_pair_rows",
            comparison.listed.filter(~F.col("accepted")).select(LISTING_KEY),
        )

    with store.commit():
        run_concurrently(spark, store_summary, store_failures, store_skipped_rows)
    return store.read("validation_summary")


class _Comparison:
    """Comparison inputs: the listed pairs, resolved against the analyses table."""

    def __init__(
        self, spark: SparkSession, data_dir: Input, pair_file: str | None = None
    ):
        if pair_file:
            schema = ", ".join(
                f"{header} string" for header in pairs.PAIR_HEADERS.values()
            )
            records = read_external_files(spark, pair_file, schema, COMMA).drop(
                MALFORMED
            )
            sheet_rows = to_sheet_rows({PAIRS: records}, configuration_id=0)
        else:
            sheet_rows = read_table(spark, data_dir, "sheet_rows")
        self.analyses = read_table(spark, data_dir, "analyses")
        self.listed = pairs.parse_pair_lists(sheet_rows)
        self.resolved = pairs.resolve_pairs(self.listed, self.analyses)

    @property
    def pairs(self) -> DataFrame:
        return pairs.get_distinct_pairs(self.resolved)

    def per_listing(self, results: DataFrame) -> DataFrame:
        return pairs.per_listing(results, self.resolved)


class _LossComparison(_Comparison):
    """Comparison inputs that also include the loss tables.

    The pairs are materialized first so that Spark knows they are small. It can then filter the
    losses without shuffling them by analysis.
    """

    def __init__(
        self, spark: SparkSession, data_dir: Input, pair_file: str | None = None
    ):
        super().__init__(spark, data_dir, pair_file)
        self.resolved = materialize(self.resolved)
        self.losses = read_table(spark, data_dir, "losses")

    def findings(
        self,
        endpoints: Sequence[str],
        perspectives: Sequence[str],
        tolerance: Tolerance,
    ) -> DataFrame:
        return verdicts.compare_endpoints(
            self.pairs, self.analyses, self.losses, endpoints, perspectives, tolerance
        )


def _extract_field_names(findings: DataFrame) -> DataFrame:
    with_field_names = findings.withColumn("differences", F.col("differences.field"))
    return with_field_names.withColumnRenamed("differences", "fields")
