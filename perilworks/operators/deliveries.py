"""Validation of delivered records. Adds a ``fault`` column that is null for valid records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perilworks.functions.columns import case_when, fill_null
from perilworks.functions.text import matches_fully, non_empty
from perilworks.operators.workflow.statuses import JOB_STATUSES
from perilworks.sources.delimited import MALFORMED


def validate_locations(records: DataFrame) -> DataFrame:
    """Require a location number and a blank or integer year. Convert empty strings to null."""
    string_columns = [name for name, dtype in records.dtypes if dtype == "string"]
    year_text = fill_null(F.trim("YearBuilt"), "")
    year = F.when(matches_fully(year_text, "[0-9]{1,9}"), year_text.try_cast("int"))
    validated = _with_validation_error(
        records.withColumns({name: non_empty(name) for name in string_columns}),
        (F.col("LocNum").isNull(), F.lit("no location number")),
        ((year_text != "") & year.isNull(), F.concat(F.lit("no year: "), year_text)),
    )
    return validated.withColumn("YearBuilt", year)


def validate_jobs(records: DataFrame) -> DataFrame:
    """Require each job's status to be a known value or null."""
    return _with_validation_error(
        records, (~F.col("status").isin(*JOB_STATUSES), F.lit("unknown status"))
    )


def _with_validation_error(
    records: DataFrame, *checks: tuple[Column, Column]
) -> DataFrame:
    """Set ``fault`` to the first matching error. Malformed-record errors take precedence."""
    malformed = (
        F.col(MALFORMED).isNotNull(),
        F.concat(F.lit("malformed: "), MALFORMED),
    )
    return records.withColumn("fault", case_when([malformed, *checks])).drop(MALFORMED)
