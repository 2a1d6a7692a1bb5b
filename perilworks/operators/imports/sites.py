"""Build import rows for programs with one account per insured location.

Each operator runs as a single scan with no shuffle, regardless of the number of programs.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perilworks.functions.amounts import MONEY_TYPE, add
from perilworks.functions.columns import (
    case_when,
    is_true,
    alias_columns,
    fill_null,
    translate,
)
from perilworks.functions.text import fold, contains_ignore_case, is_one_of, is_yes
from perilworks.operators.imports.fields import (
    CURRENCY,
    DEDUCTIBLE_FIELDS,
    LIMIT_FIELDS,
    VALUE_FIELDS,
    building_fields,
)
from perilworks.operators.imports.programs import (
    CLIENT_UNIT,
    ISLAND_COUNTRIES,
    ProgramFamily,
    Program,
    is_island,
    case_by_peril,
    case_by_program,
    peril_column,
    explode_by_program,
)
from perilworks.sources.schemas import COVERAGES, VALUE_COLUMNS

# Map reinsurance bucket substrings to lines of business. The first match takes precedence.
HURRICANE_LOB_NAMES = {
    "ENTA": "ENTA",
    "ENTB": "ENTB",
    "GH - HU - FL": "GH FL",
    "GH - HU - xFL": "GH xFL",
    "GS - HU - FL": "GS FL",
    "GS - HU - xFL": "GS xFL",
}
CARIBBEAN_LOB_NAMES = {
    "Marisel": "Marisel Bank",
    "Tovan": "Tovan Bank",
    "Quenby": "Quenby",
    "lend": "Other Lending",
}

# Coordinates at these levels are only a postal centroid; 0 makes the platform geocode the address.
COARSE_GEOCODING = ("Zipcode Level", "UW_Spectrum_Zipcode Level")

# Eligibility criteria for the wildfire suppression service.
SUPPRESSION_PROPERTIES = ("Mobile Home", "Single Family Dwelling")
SUPPRESSION_EXCLUDED_PRODUCTS = ("09", "69")
SUPPRESSION_EXCLUDED_POLICIES = ("MASTER 0001",)
SUPPRESSION_CLIENT_START = date(2025, 2, 1)


def build_site_accounts(exposures: DataFrame, programs: Sequence[Program]) -> DataFrame:
    """Build one single-policy account row per exposure and program."""
    fields = _account_fields(programs)
    return explode_by_program(exposures, programs).select(
        "date_value", "program", *fields
    )


def build_site_accounts_with_terms(
    exposures: DataFrame, programs: Sequence[Program]
) -> DataFrame:
    """Build site account rows that include their location's values, limits and deductibles."""
    fields = [*_account_fields(programs), *alias_columns(**_coverage_terms(programs))]
    return explode_by_program(exposures, programs).select(
        "date_value", "program", *fields
    )


def build_site_locations(
    exposures: DataFrame,
    programs: Sequence[Program],
    excluded_policies: Sequence[str] = SUPPRESSION_EXCLUDED_POLICIES,
) -> DataFrame:
    """Build one location row per exposure and program, with the terms for the program's peril.

    ``excluded_policies`` never get the wildfire suppression flag.
    """
    is_precise = ~is_one_of("geocoding_level", *COARSE_GEOCODING)
    fields = alias_columns(
        accntnum="location_id",
        locnum="location_id",
        locname="policy_number",
        statecode=F.when(
            ~_is_family(programs, ProgramFamily.CARIBBEAN), F.col("state")
        ),
        cntrycode=fill_null(translate(fold("state"), ISLAND_COUNTRIES), "USA"),
        latitude=F.when(is_precise, F.col("latitude")).otherwise(0.0),
        longitude=F.when(is_precise, F.col("longitude")).otherwise(0.0),
        bldgclass=case_by_peril(programs, _construction_code),
        numstories="stories",
        cladding="clad_code_eq",
        urmchimney="chimney",
        architect="skylights",
        wfsuppress=_has_suppression(excluded_policies).cast("int"),
        usertxt1="cr_indicator",
        usertxt2="product_type",
        **building_fields(),
        **_coverage_terms(programs),
    )
    return explode_by_program(exposures, programs).select(
        "date_value", "program", *fields
    )


def _account_fields(programs: Sequence[Program]) -> list[Column]:
    is_flood = _is_family(programs, ProgramFamily.OTHER_FLOOD)
    bucket = peril_column(programs, "bucket")
    is_client_unit = is_one_of("business_unit", CLIENT_UNIT)
    return alias_columns(
        accntnum="location_id",
        accntname="product_group_roe",
        branchname="policy_number",
        lobname=case_by_program(
            programs, "family", lambda family: _line_of_business(family, bucket)
        ),
        policytype=case_by_program(programs, "policy_type", F.lit),
        inceptdate="effective_date",
        expiredate="expiration_date",
        undcovamt=F.when(is_flood, F.col("fl_attachment_a")).otherwise(0),
        blandedamt=F.when(is_flood, F.coalesce("fl_deductible", "fl_ded_a")).otherwise(
            0
        ),
        blanlimamt=F.when(is_flood, F.col("fl_modeled_tiv")).otherwise(
            F.col("policy_limit")
        ),
        blanpreamt="policy_premium",
        userdef1=bucket,
        userdef2="fund_indicator",
        userdef3="qs_indicator",
        userdef4="product_type",
        usertxt1="qem_product_group",
        usertxt2="business_unit",
        policyusertxt1=F.when(is_client_unit, F.col("client_name")).otherwise(
            F.col("account_number")
        ),
        policyusertxt2="grouped_lob",
        policyusertxt3="net_legal_entity",
        policyusertxt4="legal_entity",
        currency=F.lit(CURRENCY),
    )


def _coverage_terms(programs: Sequence[Program]) -> dict[str, Column]:
    """Return the value, limit and deductible expressions, keyed by import field.

    The site deductible applies if no coverage has its own. Flood carries that deductible on the
    policy instead, and its building value includes the layer below the attachment point.
    """
    is_flood = _is_family(programs, ProgramFamily.OTHER_FLOOD)
    terms = {field: F.col(value) for field, value in zip(VALUE_FIELDS, VALUE_COLUMNS)}
    ground_up_value = add("value_a", "fl_attachment_a").cast(MONEY_TYPE)
    terms["cv4val"] = F.when(is_flood, ground_up_value).otherwise(terms["cv4val"])
    for field, coverage in zip(LIMIT_FIELDS, COVERAGES):
        terms[field] = peril_column(programs, f"limit_{coverage}")
    deductibles = [peril_column(programs, f"ded_{coverage}") for coverage in COVERAGES]
    use_site_deductible = add(*deductibles) == 0
    for field, deductible in zip(DEDUCTIBLE_FIELDS, deductibles):
        terms[field] = F.when(use_site_deductible, 0).otherwise(deductible)
    site_deductible = peril_column(programs, "deductible")
    terms["siteded"] = F.when(
        use_site_deductible & ~is_flood, site_deductible
    ).otherwise(0)
    return terms


def _is_family(programs: Sequence[Program], target_family: ProgramFamily) -> Column:
    return case_by_program(
        programs, "family", lambda family: F.lit(family is target_family)
    )


def _line_of_business(family: ProgramFamily, bucket: Column) -> Column:
    if family is ProgramFamily.OTHER_FLOOD:
        is_client_unit = is_one_of("main_bu", CLIENT_UNIT)
        cases = [(is_island(), "FLD Other CB"), (is_client_unit, "FLD Other Clay")]
        return case_when(cases, "FLD Other")
    if family is ProgramFamily.MAINLAND:
        cases = [(is_one_of("business_unit", unit), unit) for unit in ("Lend", "Prop")]
    else:
        lob_names = (
            HURRICANE_LOB_NAMES
            if family is ProgramFamily.HURRICANE
            else CARIBBEAN_LOB_NAMES
        )
        cases = [
            (contains_ignore_case(bucket, substring), lob)
            for substring, lob in lob_names.items()
        ]
    return case_when(cases, "LOB")


def _construction_code(peril: str) -> Column:
    """Return the earthquake construction code for shake and fire, or the hurricane code otherwise."""
    return F.col("const_code_eq" if peril in ("eq", "ff") else "const_code_hu")


def _has_suppression(excluded_policies: Sequence[str]) -> Column:
    is_client_unit = is_one_of("business_unit", CLIENT_UNIT)
    is_enrolled = F.when(
        is_client_unit, F.col("effective_date") >= SUPPRESSION_CLIENT_START
    )
    return is_true(
        is_one_of("state", "CA")
        & is_yes("ff_coverage")
        & is_one_of("property_type", *SUPPRESSION_PROPERTIES)
        & ~is_one_of("product_type", *SUPPRESSION_EXCLUDED_PRODUCTS)
        & F.col("policy_number").isNotNull()
        & ~is_one_of("policy_number", *excluded_policies)
        & is_enrolled.otherwise(~is_client_unit)
    )
