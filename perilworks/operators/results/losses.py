"""Comparison and aggregation of event and period loss tables, by far the largest results.

Production and test records are aligned in a single aggregation on the pair and record key. Event
ids distribute even the largest analysis across all tasks, and records that were fetched twice are
deduplicated before the shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perilworks.functions.columns import alias_columns, fill_null, named_struct
from perilworks.functions.tolerance import Tolerance
from perilworks.operators.relational import (
    join_lookup,
    get_first_n_per_key,
    with_match_flag,
    semi_join,
)
from perilworks.operators.results.pairs import PAIR_KEY
from perilworks.operators.results.records import (
    DIFFERENT,
    EXTRA,
    MISSING,
    diff_aligned_records,
    align_by_key,
)
from perilworks.sources.scratch import materialize


@dataclass(frozen=True)
class LossTable:
    """A loss table type, with its record key within a perspective and its value fields."""

    name: str
    keys: tuple[str, ...]
    fields: tuple[str, ...]


_SHARED_FIELDS = ("position_value", "peril", "region")
EVENT_LOSSES = LossTable(
    "ELT",
    ("event_id",),
    (
        *_SHARED_FIELDS,
        "source_id",
        "std_dev_i",
        "std_dev_c",
        "exp_value",
        "rate",
        "oep_wuc",
    ),
)
PERIOD_LOSSES = LossTable(
    "PLT",
    ("event_id", "period_id", "event_date", "loss_date"),
    (*_SHARED_FIELDS, "weight"),
)

_SERIES_KEY = ["analysis_id", "perspective"]

DRIFT_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Approximate percentiles have a relative rank error of at most 1 / DRIFT_ACCURACY.
DRIFT_ACCURACY = 2_000


def align_losses(pairs: DataFrame, losses: DataFrame, table: LossTable) -> DataFrame:
    """Return the most recently fetched ``prod`` and ``test`` records per pair and record key."""
    return _align_records(
        _filter_loss_table(losses, table).join(_unpivot_pairs(pairs), "analysis_id"),
        table,
    )


def event_findings(
    pairs: DataFrame, losses: DataFrame, tolerance: Tolerance
) -> DataFrame:
    """Return event losses that are missing from one analysis or differ between the two."""
    return _build_loss_findings(align_losses(pairs, losses, EVENT_LOSSES), tolerance)


def period_findings(
    pairs: DataFrame, losses: DataFrame, tolerance: Tolerance
) -> DataFrame:
    """Return period loss mismatches for pairs whose production engine generates period losses.

    Test-only records are reported only if production has no records for that perspective.
    """
    aligned = align_losses(pairs.filter(F.col("has_periods")), losses, PERIOD_LOSSES)
    period_losses = _filter_loss_table(losses, PERIOD_LOSSES).withColumnRenamed(
        "analysis_id", "prod_analysis"
    )
    findings = with_match_flag(
        _build_loss_findings(aligned, tolerance),
        period_losses,
        ["prod_analysis", "perspective"],
        "in_production",
    )
    return findings.filter((F.col("finding") != EXTRA) | ~F.col("in_production")).drop(
        "in_production"
    )


def compare_sampled_losses(
    pairs: DataFrame,
    losses: DataFrame,
    table: LossTable,
    perspectives: Sequence[str],
    sample_size: int,
    tolerance: Tolerance,
) -> DataFrame:
    """Compare each pair and perspective on the ``sample_size`` lowest production event ids.

    Each task keeps only its lowest event ids to find the sample's upper bound, and full records
    are shuffled only up to that bound.
    """
    events = _filter_loss_table(losses, table).filter(F.col("event_id").isNotNull())
    sample_bounds = materialize(
        _compute_sample_bounds(pairs, events, perspectives, sample_size)
    )
    sampled_events = events.join(
        _unpivot_pairs(sample_bounds, "perspective", "last_event"), _SERIES_KEY
    ).filter(F.col("event_id") <= F.col("last_event"))
    findings = _build_loss_findings(_align_records(sampled_events, table), tolerance)
    finding_counts = findings.groupBy(*PAIR_KEY, "perspective").agg(
        F.count_if(F.col("finding") == MISSING).alias("missing"),
        F.count_if(F.col("finding") == DIFFERENT).alias("different"),
    )
    counts = {
        "missing_count": fill_null("missing", 0),
        "different_count": fill_null("different", 0),
        "extra_count": F.when(F.col("sampled") == 0, F.col("test_events")).otherwise(0),
    }
    return sample_bounds.join(
        finding_counts, [*PAIR_KEY, "perspective"], "left"
    ).select(
        *PAIR_KEY,
        "perspective",
        "sampled",
        *alias_columns(**counts, passed=F.greatest(*counts.values()) == 0),
    )


def compute_drift(pairs: DataFrame, losses: DataFrame) -> DataFrame:
    """Return the absolute loss difference and production peril for events with unequal losses."""
    table = LossTable(EVENT_LOSSES.name, EVENT_LOSSES.keys, ("position_value", "peril"))
    prod_loss = F.col("prod.position_value")
    test_loss = F.col("test.position_value")
    mismatched = align_losses(pairs, losses, table).filter(prod_loss != test_loss)
    return mismatched.select(
        *PAIR_KEY,
        "perspective",
        "prod.peril",
        F.abs(test_loss - prod_loss).alias("drift"),
    )


def compute_drift_quantiles(drift_df: DataFrame) -> DataFrame:
    """Summarize drift per perspective and peril: exact count and maximum, approximate percentiles."""
    percentiles = F.percentile_approx(
        "drift", list(DRIFT_PERCENTILES.values()), DRIFT_ACCURACY
    )
    return drift_df.groupBy("perspective", "peril").agg(
        *alias_columns(drift_count=F.count("*"), max_drift=F.max("drift")),
        *[
            percentiles[index].alias(name)
            for index, name in enumerate(DRIFT_PERCENTILES)
        ],
    )


def sum_event_losses(
    members: DataFrame, losses: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Sum the losses of member analyses by ``group_keys``, perspective and event."""
    latest_losses = (
        semi_join(_filter_loss_table(losses, EVENT_LOSSES), members, "analysis_id")
        .filter(F.col("event_id").isNotNull())
        .groupBy(*_SERIES_KEY, "event_id")
        .agg(
            *alias_columns(
                loss=F.max_by("position_value", "row_id"),
                rate=F.max_by("rate", "row_id"),
            )
        )
    )
    annual_loss = F.sum(F.col("loss") * F.col("rate"))
    aggregates = alias_columns(
        member_count=F.count("*"), loss=F.sum("loss"), annual_loss=annual_loss
    )
    member_losses = latest_losses.join(members, "analysis_id")
    return member_losses.groupBy(*group_keys, "perspective", "event_id").agg(
        *aggregates
    )


def _compute_sample_bounds(
    pairs: DataFrame, events: DataFrame, perspectives: Sequence[str], sample_size: int
) -> DataFrame:
    """Return the sample sizes and upper bound for each pair and perspective.

    ``sampled`` and ``test_events`` are the production and test sample sizes. ``last_event`` is the
    highest sampled production event id.
    """
    event_ids = events.select(*_SERIES_KEY, "event_id")
    analysis_bounds = (
        get_first_n_per_key(
            event_ids, _SERIES_KEY, "event_id", sample_size, distinct=True
        )
        .groupBy(*_SERIES_KEY)
        .agg(
            *alias_columns(
                size=F.count_distinct("event_id"), last_event=F.max("event_id")
            )
        )
    )
    sides = _unpivot_pairs(pairs).withColumn(
        "perspective", F.explode(F.lit(list(perspectives)))
    )
    is_prod = F.col("is_prod")
    aggregates = alias_columns(
        sampled=fill_null(F.max(F.when(is_prod, F.col("size"))), 0),
        test_events=fill_null(F.max(F.when(~is_prod, F.col("size"))), 0),
        last_event=F.max(F.when(is_prod, F.col("last_event"))),
    )
    return (
        join_lookup(sides, analysis_bounds, _SERIES_KEY)
        .groupBy(*PAIR_KEY, "perspective")
        .agg(*aggregates)
    )


def _filter_loss_table(losses: DataFrame, table: LossTable) -> DataFrame:
    return losses.filter(F.col("loss_table") == table.name)


def _unpivot_pairs(pairs: DataFrame, *extra_cols: str) -> DataFrame:
    sides = F.array(
        named_struct(analysis_id="prod_analysis", is_prod=F.lit(True)),
        named_struct(analysis_id="test_analysis", is_prod=F.lit(False)),
    )
    return pairs.select(*PAIR_KEY, *extra_cols, F.inline(sides))


def _align_records(records: DataFrame, table: LossTable) -> DataFrame:
    return align_by_key(
        records, [*PAIR_KEY, "perspective", *table.keys], table.fields, "row_id"
    )


def _build_loss_findings(aligned: DataFrame, tolerance: Tolerance) -> DataFrame:
    loss_cols = alias_columns(
        prod_loss="prod.position_value", test_loss="test.position_value"
    )
    return (
        diff_aligned_records(aligned, tolerance)
        .select("*", *loss_cols)
        .drop("prod", "test")
    )
