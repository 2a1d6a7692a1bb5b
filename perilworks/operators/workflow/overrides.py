"""Skip jobs on request, or resubmit them with or without a corrected configuration.

Configurations are immutable. An override adds a new configuration and links it to the original in
both directions, so each attempt can be traced to the configuration it ran with.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perilworks.functions.columns import case_when, is_true, alias_columns, fill_null
from perilworks.functions.text import fold, strip_whitespace
from perilworks.operators.relational import (
    join_lookup,
    with_match_flag,
    with_row_number,
    update,
)
from perilworks.operators.workflow.statuses import is_live
from perilworks.operators.workflow.submissions import (
    max_id_subquery,
    add_successor_jobs,
)

RESUBMIT = "RESUBMIT"
SKIP = "SKIP"

OVERRIDDEN = "OVERRIDDEN"
RESUBMITTED = "RESUBMITTED"
SKIPPED = "SKIPPED"


def resolve_override_requests(requests: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return the ``outcome`` of the latest request for each job, with any newly assigned ids.

    Conflicting requests that tie for the latest ``request_id`` are all rejected.
    """
    payload = F.struct(fold("action").alias("action"), "config_data", "reason").alias(
        "asked"
    )
    request_id = fill_null("request_id", 0)
    latest_requests = requests.groupBy("job_id").agg(
        F.max("request_id").alias("request_id"),
        F.max(F.struct(request_id, payload))["asked"].alias("asked"),
        F.min(F.struct(-request_id, payload))["asked"].alias("also_asked"),
    )
    action = F.col("asked.action")
    config_data = F.col("asked.config_data")
    has_reason = strip_whitespace(fill_null("asked.reason", "")) != ""
    outcome = case_when(
        [
            (F.col("batch_id").isNull(), "UNKNOWN_JOB"),
            (~is_live(), "ALREADY_SKIPPED"),
            (F.col("asked") != F.col("also_asked"), "CONFLICTING_REQUESTS"),
            (~is_true(action.isin(RESUBMIT, SKIP)), "UNKNOWN_ACTION"),
            (action == SKIP, F.when(has_reason, SKIPPED).otherwise("NO_REASON")),
            (config_data.isNull(), RESUBMITTED),
            (F.json_object_keys(config_data).isNull(), "NO_JSON_OBJECT"),
            (~has_reason, "NO_REASON"),
        ],
        OVERRIDDEN,
    )
    job_columns = ["job_id", "batch_id", "job_configuration_id"]
    decisions = latest_requests.join(
        jobs.select(*job_columns, "skipped"), "job_id", "left"
    ).select(
        *job_columns,
        "request_id",
        outcome.alias("outcome"),
        "asked.reason",
        "asked.config_data"
    )
    # Number overrides first, so one row number yields consecutive job and configuration ids.
    is_override = F.col("outcome") == OVERRIDDEN
    is_accepted = F.col("outcome").isin(OVERRIDDEN, RESUBMITTED)
    numbered = with_row_number(
        decisions, "number", [~is_override, ~is_accepted, "job_id"]
    )

    def next_id(id_column: str, condition: Column) -> Column:
        return F.when(condition, max_id_subquery(jobs, id_column) + F.col("number"))

    new_ids = alias_columns(
        new_job_id=next_id("job_id", is_accepted),
        new_configuration_id=next_id("job_configuration_id", is_override),
    )
    return numbered.select(*decisions.columns, *new_ids)


def build_override_configurations(decisions: DataFrame) -> DataFrame:
    return _filter_overridden(decisions).select(
        F.col("new_configuration_id").alias("job_configuration_id"),
        "batch_id",
        "config_data",
    )


def apply_overrides(
    jobs: DataFrame, decisions: DataFrame, as_of: datetime
) -> DataFrame:
    """Replace or skip the jobs of accepted requests and mark obsolete configurations as skipped."""
    corrections = _filter_overridden(decisions).select(
        *alias_columns(
            job_id="new_job_id", own_id="new_configuration_id", own_data="config_data"
        )
    )
    corrected_jobs = update(
        add_successor_jobs(jobs, decisions, as_of).join(corrections, "job_id", "left"),
        where=F.col("own_id").isNotNull(),
        job_configuration_id=F.col("own_id"),
        parent_configuration_id=F.col("job_configuration_id"),
        override_configuration_id=F.lit(None),
        config_skipped=F.lit(False),
        config_data=F.col("own_data"),
    )
    replaced_by = F.max("new_configuration_id").alias("replaced_by")
    replacements = (
        _filter_overridden(decisions).groupBy("job_configuration_id").agg(replaced_by)
    )
    updated_jobs = update(
        join_lookup(corrected_jobs, replacements, ["job_configuration_id"]),
        where=F.col("replaced_by").isNotNull(),
        override_configuration_id=F.col("replaced_by"),
        config_skipped=F.lit(True),
    )
    return _apply_skips(updated_jobs, decisions).select(jobs.columns)


def _filter_overridden(decisions: DataFrame) -> DataFrame:
    return decisions.filter(F.col("outcome") == OVERRIDDEN)


def _apply_skips(jobs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Skip the requested jobs and any configuration left with no live job, so its batch can end."""
    config_key = ["job_configuration_id"]
    skips = decisions.filter(F.col("outcome") == SKIPPED)
    flagged = with_match_flag(jobs, skips, ["job_id"], "is_given_up")
    updated_jobs = update(flagged, F.col("is_given_up"), skipped=F.lit(True))
    orphaned_configs = skips.join(
        updated_jobs.filter(is_live()).select(config_key).distinct(),
        config_key,
        "left_anti",
    )
    flagged = with_match_flag(
        updated_jobs, orphaned_configs, config_key, "is_abandoned"
    )
    return update(flagged, F.col("is_abandoned"), config_skipped=F.lit(True))
