"""Plan reruns of analysis and grouping jobs, whose existing results must be removed first."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perilworks.functions.columns import case_when, alias_columns, fill_null
from perilworks.operators.platform.inventory import ENTITY_KEY, get_result_entities
from perilworks.operators.relational import join_lookup, with_row_number
from perilworks.operators.workflow import batch_types
from perilworks.operators.workflow.batches import with_batch_type
from perilworks.operators.workflow.statuses import IN_PROGRESS, has_status, is_live
from perilworks.operators.workflow.submissions import max_id_subquery, products

WAIT = "WAIT"

_RESULT_BATCHES = (batch_types.ANALYSIS, batch_types.GROUPING, batch_types.ROLLUP)


def plan_reruns(
    batches: DataFrame,
    jobs: DataFrame,
    analyses: DataFrame,
    job_ids: Sequence[int] | None,
) -> DataFrame:
    """Return live analysis and grouping jobs with their result count (``matches``) and action.

    Selects the jobs in ``job_ids``, or all jobs of active cycles if it is None. The action is WAIT
    for a job in progress, REPLACE if it has a match (the oldest is ``analysis_id``), else CREATE.
    """
    batches = batches.filter(F.col("batch_type").isin(*_RESULT_BATCHES))
    jobs = jobs.filter(is_live())
    if job_ids is None:
        batches = batches.filter(F.col("cycle_status") == "ACTIVE")
    else:
        jobs = jobs.filter(F.col("job_id").isin(list(job_ids)))
    results_by_key = get_result_entities(analyses).groupBy(*ENTITY_KEY)
    match_stats = results_by_key.agg(
        *alias_columns(matches=F.count("*"), oldest=F.min("analysis_id"))
    )
    is_in_progress = has_status(*IN_PROGRESS)
    decision_columns = alias_columns(
        matches=fill_null("matches", 0),
        action=case_when(
            [(is_in_progress, WAIT), (F.col("matches") > 0, "REPLACE")], "CREATE"
        ),
        analysis_id=F.when(~is_in_progress, F.col("oldest")),
    )
    expected_artifacts = products(with_batch_type(jobs, batches, "batch_status"))
    job_columns = ["job_id", "batch_id", "status", "batch_status"]
    return join_lookup(expected_artifacts, match_stats, ENTITY_KEY).select(
        *job_columns, *decision_columns
    )


def with_new_job_ids(rerun_plan: DataFrame, jobs: DataFrame) -> DataFrame:
    """Add ``new_job_id``, which is null for jobs that must wait or have not been submitted yet."""
    keeps_job_id = (F.col("action") == WAIT) | has_status("INITIATED")
    new_job_id = F.when(
        ~keeps_job_id, max_id_subquery(jobs, "job_id") + F.col("number")
    )
    numbered = with_row_number(rerun_plan, "number", [keeps_job_id, "job_id"])
    return numbered.withColumn("new_job_id", new_job_id).drop("number")
