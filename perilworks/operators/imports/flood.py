"""Materialize the flood subset of the working table once for all flood programs.

Flood is a small share of the book, but its filters compare normalized strings and cannot be pushed
down to Parquet. Without materialization, each of its six import tables would need a full scan.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from perilworks.operators.imports.programs import (
    is_commercial_flood,
    is_excess_flood,
    is_other_flood,
)
from perilworks.operators.relational import align_columns
from perilworks.sources.schemas import MODELED_PERILS, deductible_columns, limit_columns
from perilworks.sources.scratch import materialize

_OTHER_PERIL_COLUMNS = [
    name
    for peril in MODELED_PERILS
    for name in (
        *limit_columns(peril),
        *deductible_columns(peril),
        f"{peril}_deductible",
    )
]
# Columns used only to filter or aggregate the non-flood programs.
_OTHER_PROGRAM_COLUMNS = (
    """eq_bucket hu_bucket ff_bucket th_bucket eq_modeled hu_modeled ff_modeled
    th_modeled eq_coverage hu_coverage flood_flag const_code_eq gross_exposed_limit limit_a limit_b
    limit_c limit_d""".split()
)
# Columns used only by the full platform layout.
_DETAIL_COLUMNS = """street city county county_nbr zipcode floor_area policy_number property_type
    const_code_hu occ_type roof_age roof_covering roof_shape clad_code_eq clad_code_hu chimney
    skylights ff_coverage cr_indicator fund_indicator grouped_lob legal_entity""".split()
# Geocoding and year-built columns, which no control total depends on.
_DESCRIPTIVE_COLUMNS = "geocoding_level latitude longitude year_built".split()


def materialize_flood_exposures(
    exposures: DataFrame, for_totals: bool = False, core_only: bool = False
) -> DataFrame:
    """Materialize the flood rows and return them with unused columns set to null.

    ``core_only`` also prunes the platform layout's detail columns; ``for_totals`` prunes further.
    """
    flood_df = exposures.filter(
        is_other_flood() | is_commercial_flood() | is_excess_flood()
    )
    return align_columns(
        materialize(flood_df.drop(*_unused_columns(for_totals, core_only))), exposures
    )


def materialize_flood_exposures_with_periods(
    exposures: DataFrame, core_only: bool = False
) -> tuple[DataFrame, list[str]]:
    """Materialize the flood rows and collect the sorted periods of all input rows in one scan."""
    observation = Observation()
    # Spark does not push column pruning below an observation, so drop unused columns first.
    pruned_df = exposures.drop(*_unused_columns(False, core_only))
    flood_df = materialize_flood_exposures(
        pruned_df.observe(observation, F.collect_set("date_value").alias("periods"))
    )
    return align_columns(flood_df, exposures), sorted(
        observation.get.get("periods", [])
    )


def _unused_columns(for_totals: bool, core_only: bool) -> list[str]:
    detail_columns = _DETAIL_COLUMNS if for_totals or core_only else []
    return (
        _OTHER_PERIL_COLUMNS
        + _OTHER_PROGRAM_COLUMNS
        + detail_columns
        + (_DESCRIPTIVE_COLUMNS if for_totals else [])
    )
