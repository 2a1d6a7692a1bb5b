"""Job statuses and null-safe predicates on them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from perilworks.functions.columns import is_true

IN_PROGRESS = ("SUBMITTED", "PENDING", "QUEUED", "RUNNING")
CANCELLATION_IN_PROGRESS = ("CANCEL_REQUESTED", "CANCELLING")
# Final statuses reported by the platform. Excludes ERROR, which means it was unreachable.
ENDED = ("FINISHED", "FAILED", "CANCELLED")
TERMINAL = (*ENDED, "ERROR")
UNSUCCESSFUL = ("FAILED", "CANCELLED", "ERROR")
POLLABLE = (*IN_PROGRESS, "ERROR")
JOB_STATUSES = ("INITIATED", *IN_PROGRESS, *CANCELLATION_IN_PROGRESS, *TERMINAL)


def has_status(*statuses: str) -> Column:
    return is_true(F.col("status").isin(*statuses))


def is_live() -> Column:
    """Return whether a job is not skipped. Replaced and abandoned jobs are marked as skipped."""
    return ~F.col("skipped").eqNullSafe(True)


def count_live(*statuses: str) -> Column:
    """Count the live jobs, optionally restricted to the given ``statuses``."""
    return F.count_if(is_live() & has_status(*statuses) if statuses else is_live())
