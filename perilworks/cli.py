"""Run a job from the command line: python -m perilworks JOB INPUT [options]."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from types import NoneType, UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perilworks.functions.columns import is_true
from perilworks.functions.tolerance import Tolerance
from perilworks.operators.quality import Rule
from perilworks.plans import (
    audit,
    batches,
    cycle,
    delivery,
    extraction,
    groups,
    housekeeping,
    loading,
    portfolios,
    readiness,
    reconciliation,
    reports,
    totals,
    validation,
    workbooks,
)
from perilworks.session import build_session
from perilworks.sources.store import Store
from perilworks.sources.tables import WithChanges

PREVIEW_ROWS = 200

# Listed in cycle execution order, which is also the order in the help text.
_JOB_MODULES = (
    cycle,
    loading,
    workbooks,
    audit,
    extraction,
    portfolios,
    totals,
    reconciliation,
    readiness,
    batches,
    reports,
    groups,
    validation,
    delivery,
    housekeeping,
)
_COMMON_OPTION_NAMES = ("job", "input", "output", "require", "master", "store")

# argparse settings for parsing an option into a job parameter, keyed by type annotation.
_ARGPARSE_KWARGS_BY_TYPE: dict[Any, dict[str, Any]] = {
    bool: {"action": argparse.BooleanOptionalAction},
    datetime: {"type": datetime.fromisoformat, "metavar": "ISO_TIME"},
    Sequence[str]: {"nargs": "*"},
    Sequence[int]: {"nargs": "*", "type": int},
    Sequence[Rule]: {
        "type": lambda text: [Rule(**r) for r in json.loads(text)],
        "metavar": "JSON",
    },
    Tolerance: {"type": lambda text: Tolerance(**json.loads(text)), "metavar": "JSON"},
    Mapping: {"type": json.loads, "metavar": "JSON"},
}


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover the public functions in ``plans`` that take a SparkSession and one input path."""
    jobs = {}
    for module in _JOB_MODULES:
        for name, job in inspect.getmembers(module, inspect.isfunction):
            arg_names = inspect.getfullargspec(job).args
            is_public_member = (
                job.__module__ == module.__name__ and not name.startswith("_")
            )
            if is_public_member and arg_names in (
                ["spark", "data_dir"],
                ["spark", "path"],
            ):
                jobs[name] = job
    return jobs


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("perilworks", description=__doc__)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in find_jobs().items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        _add_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job, source, output, condition, master, store_root = map(
        options.pop, _COMMON_OPTION_NAMES
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session(master)
    parameters = inspect.signature(job).parameters
    if store_root:
        store = Store(spark, store_root)
        if "data_dir" in parameters:
            source = WithChanges(source, store)
        if "store" in parameters:
            options["store"] = store
    _output_and_validate(job(spark, source, **options), output, condition)


def _output_and_validate(
    result: DataFrame, output: str | None, condition: str | None
) -> None:
    """Write or preview the result, then exit with an error if any row violates ``condition``."""
    if output:
        result.write.parquet(output)
        result = result.sparkSession.read.schema(result.schema).parquet(output)
    else:
        result.show(PREVIEW_ROWS, truncate=False)
    if condition and (
        n_violations := result.filter(~is_true(F.expr(condition))).count()
    ):
        raise SystemExit(f"{n_violations} rows do not meet {condition}")


def _add_options(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    """Add the common options, plus one for each of the job's keyword-only parameters."""
    parameters = dict(inspect.signature(job).parameters)
    store_parameter = parameters.pop("store", None)
    parser.set_defaults(job=job)
    parser.add_argument(
        "input", help="the folder of the input tables, or what the job is to read"
    )
    parser.add_argument(
        "--output", help="a new folder for the result; else a preview is shown"
    )
    parser.add_argument(
        "--require", metavar="SQL", help="fail unless every row meets this"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--store",
        required=store_parameter is not None
        and store_parameter.default is store_parameter.empty,
        help="the folder of the store; tables that it holds are read instead of the input's",
    )
    for parameter in parameters.values():
        if parameter.kind is parameter.KEYWORD_ONLY:
            parser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                default=argparse.SUPPRESS,
                required=parameter.default is parameter.empty,
                **_get_argparse_kwargs(parameter.annotation),
            )


def _get_argparse_kwargs(annotation: Any) -> dict[str, Any]:
    if isinstance(annotation, UnionType):
        (annotation,) = set(get_args(annotation)) - {NoneType}
    return (
        _ARGPARSE_KWARGS_BY_TYPE.get(annotation)
        or _ARGPARSE_KWARGS_BY_TYPE.get(get_origin(annotation))
        or {"type": annotation}
    )
