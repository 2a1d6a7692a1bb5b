"""Persistent log of step runs, used to resume an interrupted cycle."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import UTC, datetime
from typing import Self

from pyspark.sql.types import StructType

from perilworks.sources import files
from perilworks.sources.store import Store

RUN_LOG = "step_runs"
_SCHEMA = """step_num int, run_num int, step_name string, status string, launch int,
    row_count bigint, started_ts timestamp, ended_ts timestamp, error_message string"""

ACTIVE = "ACTIVE"
COMPLETED = "COMPLETED"
FAILED = "FAILED"


def _now() -> str:
    return datetime.now(UTC).isoformat()


@dataclass(frozen=True)
class Run:
    """A single attempt at a step. ``launch`` is the number of the launch that started it."""

    step_num: int
    run_num: int
    step_name: str
    launch: int
    status: str = ACTIVE
    started_ts: str = field(default_factory=_now)
    ended_ts: str | None = None
    row_count: int | None = None
    error_message: str | None = None

    def completed(self, row_count: int) -> Self:
        return replace(self, status=COMPLETED, ended_ts=_now(), row_count=row_count)

    def failed(self, message: str) -> Self:
        return replace(self, status=FAILED, ended_ts=_now(), error_message=message)


def read_runs(store: Store) -> list[Run]:
    if RUN_LOG not in store:
        return []
    (folder,) = store.folders(RUN_LOG)
    lines = files.read_text(store.spark, f"{folder}/runs.json").splitlines()
    return [Run(**json.loads(line)) for line in lines]


def write_runs(store: Store, runs: Sequence[Run]) -> None:
    """Replace the run log. No Spark job is needed, so this works even when jobs are failing."""
    folder = store.new_folder(RUN_LOG)
    lines = [json.dumps(asdict(run)) for run in runs]
    files.create_text(store.spark, f"{folder}/runs.json", "\n".join(lines))
    store.publish(RUN_LOG, folder, StructType.fromDDL(_SCHEMA), "json")
