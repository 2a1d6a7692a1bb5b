"""Compute the import table control totals expected after the platform joins accounts to locations."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perilworks.functions.amounts import totals
from perilworks.functions.columns import alias_columns, fill_null
from perilworks.functions.text import fold, is_one_of
from perilworks.operators.imports.layouts import ACCOUNT, FILE_TYPES, LOCATION
from perilworks.operators.imports.programs import (
    CLIENT_UNIT,
    PERIL_FAMILIES,
    TOTALLED_PROGRAMS,
    ProgramFamily,
    Program,
    get_programs_by_family,
)
from perilworks.operators.relational import union_all
from perilworks.operators.totals import exposure_groups, linking
from perilworks.operators.totals.attributes import ALL_ATTRIBUTES, PERIL_ATTRIBUTES

# Returns the account or location rows for the given programs, either stored or derived on demand.
ImportTableProvider = Callable[[Sequence[Program], str], DataFrame]

_ASSOCIATION_GROUPS = {
    ProgramFamily.COMMERCIAL_FLOOD: exposure_groups.COMMERCIAL_FLOOD,
    ProgramFamily.EXCESS_FLOOD: exposure_groups.EXCESS_FLOOD,
}
# The ID column to count and the terms to sum for each file type.
_ASSOCIATION_SIDES = {
    ACCOUNT: ("accntnum", linking.ACCOUNT_TERMS),
    LOCATION: ("locnum", linking.LOCATION_TERMS),
}


def compute_peril_totals(
    table_provider: ImportTableProvider, product_groups: DataFrame
) -> DataFrame:
    """Compute totals per period and exposure group for the non-flood programs."""
    linked = linking.link_tables(
        *_get_import_tables(table_provider, *PERIL_FAMILIES), _peril_labels()
    )
    return _sum_peril_groups(linked, product_groups)


def derive_peril_totals(exposures: DataFrame, product_groups: DataFrame) -> DataFrame:
    """Derive the ``compute_peril_totals`` result from exposures, without building import tables."""
    programs = get_programs_by_family(*PERIL_FAMILIES, among=TOTALLED_PROGRAMS)
    linked = linking.link_exposures(exposures, programs, _peril_labels())
    return _sum_peril_groups(linked, product_groups)


def compute_flood_totals(table_provider: ImportTableProvider) -> DataFrame:
    """Compute totals per period and exposure group for the three flood programs."""
    other_flood_totals = _compute_other_flood_totals(
        *_get_import_tables(table_provider, ProgramFamily.OTHER_FLOOD)
    )
    return union_all([_compute_association_totals(table_provider), other_flood_totals])


def _get_import_tables(
    table_provider: ImportTableProvider, *families: ProgramFamily
) -> list[DataFrame]:
    return [
        table_provider(
            get_programs_by_family(*families, among=TOTALLED_PROGRAMS), file_type
        )
        for file_type in FILE_TYPES
    ]


def _peril_labels() -> dict[str, Column]:
    is_client_business = is_one_of("usertxt2", CLIENT_UNIT)
    return exposure_groups.label_sources(
        is_client_business, "policyusertxt1", "accntname"
    )


def _sum_peril_groups(linked: DataFrame, product_groups: DataFrame) -> DataFrame:
    is_client_business = F.col("by_client")
    is_caribbean = F.col("program").isin(
        [p.name for p in get_programs_by_family(ProgramFamily.CARIBBEAN)]
    )
    reportable = linked.filter(
        is_client_business.isNotNull() & ~(is_client_business & is_caribbean)
    )
    labelled = exposure_groups.with_exposure_group(reportable, product_groups)
    group_totals = linking.sum_linked(
        labelled, exposure_groups.LABEL_SOURCE_COLUMNS, flags=["by_client"]
    )
    # Wildfire reports no deductible for a client whose replacement value is zero or null.
    omit_deductible = (
        (F.col("program") == "USWF")
        & is_client_business
        & (fill_null("replacement_value", 0) == 0)
    )
    adjusted_totals = group_totals.withColumn(
        "location_deductible", F.when(~omit_deductible, F.col("location_deductible"))
    )
    return adjusted_totals.select("date_value", "exposure_group", *PERIL_ATTRIBUTES)


def _compute_other_flood_totals(accounts: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute single-location flood totals per period and product."""
    exposure_group = exposure_groups.other_flood_group(
        F.col("lobname") == "FLD Other CB", "usertxt1"
    )
    linked = linking.link_tables(
        accounts, locations, {"exposure_group": exposure_group}
    )
    group_totals = linking.sum_linked(linked, ["exposure_group"])
    return group_totals.select("date_value", "exposure_group", *ALL_ATTRIBUTES)


def _compute_association_totals(table_provider: ImportTableProvider) -> DataFrame:
    """Compute commercial and excess flood totals per period, without an account-location join."""

    def select_amounts(family: ProgramFamily, file_type: str) -> DataFrame:
        df = table_provider(
            get_programs_by_family(family, among=TOTALLED_PROGRAMS), file_type
        )
        id_column, terms = _ASSOCIATION_SIDES[file_type]
        label_columns = alias_columns(
            exposure_group=F.lit(_ASSOCIATION_GROUPS[family]), kind=F.lit(file_type)
        )
        value_columns = alias_columns(
            number=fold(id_column), **linking.attribute_amounts(df, terms)
        )
        return df.select("date_value", *label_columns, *value_columns)

    is_account = F.col("kind") == ACCOUNT
    record_id = F.col("number")
    counts = alias_columns(
        has_accounts=F.bool_or(is_account),
        policy_count=F.count(F.when(is_account, record_id)),
        location_count=F.count(F.when(~is_account, record_id)),
    )
    sums = totals(*linking.ACCOUNT_TERMS, *linking.LOCATION_TERMS)
    return (
        union_all(
            select_amounts(family, file_type)
            for family in _ASSOCIATION_GROUPS
            for file_type in FILE_TYPES
        )
        .groupBy("date_value", "exposure_group", "kind", "number")
        .agg(*sums)
        .groupBy("date_value", "exposure_group")
        .agg(*counts, *sums)
        .filter(F.col("has_accounts"))
        .select("date_value", "exposure_group", *ALL_ATTRIBUTES)
    )
