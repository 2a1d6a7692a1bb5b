"""A single entry point that runs a cycle's data steps and can resume after an interruption."""

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from perilworks.plans import delivery, extraction, portfolios, reconciliation, workbooks
from perilworks.plans.defaults import CYCLE_TYPE, PERIOD
from perilworks.sources.run_log import (
    ACTIVE,
    COMPLETED,
    RUN_LOG,
    Run,
    read_runs,
    write_runs,
)
from perilworks.sources.store import Store
from perilworks.sources.tables import Input

logger = logging.getLogger(__name__)

Steps = Mapping[str, Callable[[], DataFrame]]


def run_cycle(
    spark: SparkSession,
    data_dir: Input,
    *,
    store: Store | None = None,
    period: str = PERIOD,
    cycle_type: str = CYCLE_TYPE,
    extracted_periods: Sequence[str] | None = None,
) -> DataFrame:
    """Run a cycle's data steps in order and return the run log.

    The steps load the workbooks, extract and reconcile the import files, split and reconcile the
    databases of ``period``, and list the exports and post-processing variables. Extraction covers
    the whole working table unless restricted by ``extracted_periods``.

    Use one store per cycle. Relaunch with the same store to resume after an interruption.
    """
    store = store or Store(spark)
    return run_steps(
        cycle_steps(data_dir, store, period, cycle_type, extracted_periods), store
    )


def cycle_steps(
    data_dir: Input,
    store: Store,
    period: str,
    cycle_type: str,
    extracted_periods: Sequence[str] | None = None,
) -> Steps:
    """Return the jobs of a cycle, keyed by name and in execution order."""
    cycle_options = {"store": store, "cycle_type": cycle_type}
    # Do not reuse totals from an earlier launch, since the underlying data may have changed.
    reuse_options = {"reuse_totals": reconciliation.IMPORT_TOTALS not in store}
    jobs = [
        (workbooks.workbook_load, {"store": store}),
        (extraction.data_extraction, cycle_options | {"periods": extracted_periods}),
        (
            reconciliation.extraction_reconcile,
            cycle_options | {"periods": extracted_periods},
        ),
        (portfolios.portfolio_split_apply, cycle_options | {"period": period}),
        (
            reconciliation.import_edm_reconcile,
            cycle_options | {"period": period} | reuse_options,
        ),
        (delivery.export_list, {}),
        (delivery.post_processing_variables, {}),
    ]
    return {
        job.__name__: partial(job, store.spark, data_dir, **options)
        for job, options in jobs
    }


def run_steps(steps: Steps, store: Store) -> DataFrame:
    """Run the steps that have not completed yet, storing each result as 'step_<number>_<name>'.

    A step's writes are committed atomically with its completion log entry, so an interrupted step
    leaves only a failed run in the log. A failure aborts the launch.
    """
    # A run that is still active belongs to a launch that was killed before it could log a failure.
    runs = [
        run.failed("the launch was stopped") if run.status == ACTIVE else run
        for run in read_runs(store)
    ]
    launch_num = max((run.launch for run in runs), default=0) + 1
    for step_num, (name, step) in enumerate(steps.items(), start=1):
        prior_statuses = [run.status for run in runs if run.step_num == step_num]
        if COMPLETED in prior_statuses:
            logger.info("step %d, %s, was completed before", step_num, name)
        else:
            runs.append(
                _run_step(
                    step,
                    Run(step_num, len(prior_statuses) + 1, name, launch_num),
                    runs,
                    store,
                )
            )
    return store.read(RUN_LOG)


def _run_step(
    step: Callable[[], DataFrame], run: Run, prior_runs: Sequence[Run], store: Store
) -> Run:
    """Log the start of a run, execute the step, and return the completed run."""
    logger.info("starting step %d, %s", run.step_num, run.step_name)
    write_runs(store, [*prior_runs, run])
    try:
        with store.commit():
            write_metrics = Observation()
            result = step().observe(write_metrics, F.count("*").alias("rows"))
            store.replace(f"step_{run.step_num}_{run.step_name}", result)
            completed_run = run.completed(write_metrics.get["rows"])
            write_runs(store, [*prior_runs, completed_run])
    except Exception as error:
        write_runs(store, [*prior_runs, run.failed(str(error))])
        raise
    return completed_run
