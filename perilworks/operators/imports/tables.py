"""Build account and location tables for programs that share a schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from perilworks.operators.imports import associations, sites
from perilworks.operators.imports.layouts import ACCOUNT, LOCATION, core_columns
from perilworks.operators.imports.programs import (
    PERIL_FAMILIES,
    ProgramFamily,
    Program,
    get_programs_by_family,
)

_ASSOCIATION_BUILDERS = {
    (ProgramFamily.COMMERCIAL_FLOOD, ACCOUNT): associations.commercial_accounts,
    (ProgramFamily.COMMERCIAL_FLOOD, LOCATION): associations.commercial_locations,
    (ProgramFamily.EXCESS_FLOOD, ACCOUNT): associations.excess_accounts,
    (ProgramFamily.EXCESS_FLOOD, LOCATION): associations.excess_locations,
}


def group_by_schema(programs: Sequence[Program]) -> list[list[Program]]:
    """Group programs by schema so each group can be built as one table in a single scan."""
    family_sets = [
        PERIL_FAMILIES,
        *[(f,) for f in ProgramFamily if f not in PERIL_FAMILIES],
    ]
    groups = [
        get_programs_by_family(*families, among=programs) for families in family_sets
    ]
    return [group for group in groups if group]


def complete_rows(
    exposures: DataFrame,
    lookups: DataFrame | None,
    programs: Sequence[Program],
    kind: str,
    excluded_policies: Sequence[str] = sites.SUPPRESSION_EXCLUDED_POLICIES,
) -> DataFrame:
    """Build import rows with all non-constant fields. Only associations need the flood ``lookups``."""
    builder = _ASSOCIATION_BUILDERS.get((programs[0].family, kind))
    if builder:
        return builder(exposures, lookups, programs)
    if kind == ACCOUNT:
        return sites.build_site_accounts(exposures, programs)
    return sites.build_site_locations(exposures, programs, excluded_policies)


def core_rows(
    exposures: DataFrame,
    lookups: DataFrame | None,
    programs: Sequence[Program],
    kind: str,
) -> DataFrame:
    """Build import rows in the core layout. Unused source columns are pruned from the scan."""
    import_df = complete_rows(exposures, lookups, programs, kind)
    return import_df.select(core_columns(programs[0].family, kind))
