"""Validate each planned analysis's event rate scheme against its profile's peril and region."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perilworks.functions.columns import alias_columns
from perilworks.functions.text import non_empty
from perilworks.operators.relational import join_lookup, get_last_per_key
from perilworks.operators.workbooks.schema import ANALYSES
from perilworks.operators.workbooks.sheets import WORKBOOK_ID, read_sheet

_CODE_COLUMNS = ("peril_code", "model_region_code")


def check_schemes(sheet_rows: DataFrame, references: DataFrame) -> DataFrame:
    """Count the schemes that match each analysis row by name, and how many are compatible.

    Only rows with both a profile and a scheme are checked. A scheme is compatible if it matches
    every code set on the profile. Profiles are deduplicated by name, keeping the lowest
    ``reference_id``.
    """
    headers = {"profile_name": "Analysis Profile", "scheme_name": "Event Rate"}
    planned_analyses = read_sheet(sheet_rows, ANALYSES, **headers).filter(
        F.col("profile_name").isNotNull() & (F.col("scheme_name") != "")
    )
    all_profiles = references.filter(F.col("kind") == "model_profile").select(
        "reference_id",
        *alias_columns(
            profile_name="name", **{code: non_empty(code) for code in _CODE_COLUMNS}
        )
    )
    profiles = get_last_per_key(
        all_profiles, ["profile_name"], [-F.col("reference_id")], _CODE_COLUMNS
    )
    joined_df = join_lookup(planned_analyses, profiles, ["profile_name"])

    counts_by_codes = _count_by_required_codes(
        references.filter(F.col("kind") == "event_rate_scheme")
    )
    counts_by_name = counts_by_codes.filter(F.coalesce(*_CODE_COLUMNS).isNull()).drop(
        *_CODE_COLUMNS
    )
    joined_df = join_lookup(
        joined_df, counts_by_name.toDF("scheme_name", "named_schemes"), ["scheme_name"]
    )
    count_columns = ["named_schemes", "fitting_schemes"]
    joined_df = join_lookup(
        joined_df, counts_by_codes, ["scheme_name", *_CODE_COLUMNS]
    ).fillna(0, count_columns)
    error_code = F.when(F.col("fitting_schemes") == 0, "API-REF-003").alias("code")
    return joined_df.select(
        WORKBOOK_ID, "row_num", *headers, *_CODE_COLUMNS, *count_columns, error_code
    )


def _count_by_required_codes(schemes: DataFrame) -> DataFrame:
    """Count schemes per name and combination of required codes, where null is a wildcard."""
    for code in _CODE_COLUMNS:
        schemes = schemes.withColumn(
            code, F.explode(F.array_distinct(F.array(code, F.lit(None))))
        )
    grouped = schemes.groupBy(F.col("name").alias("scheme_name"), *_CODE_COLUMNS)
    return grouped.agg(F.count("*").alias("fitting_schemes"))
