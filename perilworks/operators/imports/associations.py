"""Import rows for commercial and excess flood, where an association insures many buildings.

Both lookup tables grow with the book of business, so neither has a broadcast hint. Accounts are
aggregated before the lookup join so that large associations don't cause skew.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perilworks.functions.amounts import TOTAL_TYPE, add, total, zero_total
from perilworks.functions.columns import (
    ColumnOrName,
    case_when,
    is_true,
    alias_columns,
    fill_null,
)
from perilworks.functions.text import fold, is_one_of, is_yes
from perilworks.operators.imports.fields import (
    DEDUCTIBLE_FIELDS,
    LIMIT_FIELDS,
    VALUE_FIELDS,
    building_fields,
)
from perilworks.operators.imports.programs import (
    Program,
    replicate_per_program,
    is_commercial_flood,
    is_excess_flood,
    case_by_program,
)
from perilworks.sources.schemas import VALUE_COLUMNS, deductible_columns, limit_columns

# How a blanket limit, blanket deductible or sublimit applies.
PER_POLICY = "Policy Level Per Occurrence"
PER_YEAR = "Annual Aggregate"
PER_OCCURRENCE = "Per Occurrence"
PER_BUILDING = "Per Building Per Occurrence"
TERM_TYPES = (
    "blanket_limit_type",
    "blanket_separate",
    "blanket_ded_type",
    "sublimit_type",
)

# Platform codes for a sublimit condition and an insurer-supplied elevation.
SUBLIMIT_CONDITION = 2
SUPPLIED_ELEVATION = 13
UNKNOWN_ELEVATION = "-999"

# String columns that distinguish an association's policies, keyed by import field.
_POLICY_TEXT_FIELDS = {
    "userdef1": "association_name",
    "userdef2": "qem_product_group",
    "userdef3": "qs_indicator",
    "userdef4": "product_type",
    "usertxt1": "net_legal_entity",
}
_POLICY_AGGREGATES = {
    "policy_limit": total,
    "policy_premium": total,
    "blanket_combined_limit": F.max,
    "blanket_building_limit": F.max,
    "blanket_content_limit": F.max,
    "fl_deductible": F.max,
    "sublimit": F.max,
    "effective_date": F.min,
    "expiration_date": F.max,
}


def commercial_accounts(
    exposures: DataFrame, lookups: DataFrame, programs: Sequence[Program]
) -> DataFrame:
    """Build one policy per association and set of term types, counting blanket amounts once."""
    keys = {field: fold(source) for field, source in _POLICY_TEXT_FIELDS.items()}
    keys |= {name: fold(name) for name in TERM_TYPES}
    policies = aggregate_association_policies(
        exposures.filter(is_commercial_flood()), lookups, keys
    )
    has_sublimit = is_one_of("sublimit_type", PER_POLICY)
    return _build_account_rows(
        policies,
        programs,
        lobname=F.lit("FLD Comm"),
        usertxt2=F.lit("CommercialFlood"),
        cond1type=F.when(has_sublimit, SUBLIMIT_CONDITION).otherwise(0),
        cond1name=F.when(has_sublimit, "Policy_Sublimit"),
        **blanket_terms(),
    )


def excess_accounts(
    exposures: DataFrame, lookups: DataFrame, programs: Sequence[Program]
) -> DataFrame:
    """Build one policy per association and product, summing the limits of its buildings."""
    keys = {field: fold(source) for field, source in _POLICY_TEXT_FIELDS.items()}
    return _build_account_rows(
        aggregate_association_policies(
            exposures.filter(is_excess_flood()), lookups, keys
        ),
        programs,
        lobname=F.lit("FLD Excess"),
        usertxt2=F.lit("ExcessFlood"),
        blanlimamt="policy_limit",
        blandedamt=zero_total(),
    )


def commercial_locations(
    exposures: DataFrame, lookups: DataFrame, programs: Sequence[Program]
) -> DataFrame:
    """Build commercial locations with per-building terms; only split ones get a primary row."""
    buildings = exposures.filter(is_commercial_flood())
    return _build_location_rows(
        buildings, lookups, programs, building_terms(), _has_contents_row()
    )


def excess_locations(
    exposures: DataFrame, lookups: DataFrame, programs: Sequence[Program]
) -> DataFrame:
    """Build excess flood locations, using attachment points as deductibles."""
    terms = {
        field: F.col(limit) for field, limit in zip(LIMIT_FIELDS, limit_columns("fl"))
    }
    terms |= {"cv4ded": F.col("fl_attachment_a"), "cv6ded": F.col("fl_attachment_c")}
    return _build_location_rows(
        exposures.filter(is_excess_flood()), lookups, programs, terms, F.lit(True)
    )


def aggregate_association_policies(
    buildings: DataFrame, lookups: DataFrame, keys: Mapping[str, Column]
) -> DataFrame:
    """Aggregate buildings by period, account number and ``keys``, once per lookup match."""
    aggregates = [
        agg_func(name).alias(name) for name, agg_func in _POLICY_AGGREGATES.items()
    ]
    pre_aggregated = buildings.groupBy(
        "date_value", *alias_columns(association_key=fold("association_name"), **keys)
    ).agg(*aggregates)
    joined = pre_aggregated.join(
        _get_account_number_lookup(lookups), ["association_key", "date_value"]
    )
    return joined.groupBy(
        "date_value", *alias_columns(accntnum=fold("accntnum")), *keys
    ).agg(*aggregates)


def blanket_terms() -> dict[str, Column]:
    """Return policy limits, deductible and sublimit for ``aggregate_association_policies`` rows."""
    is_blanket = is_one_of("blanket_limit_type", PER_POLICY, PER_YEAR)
    is_separate = is_blanket & is_yes("blanket_separate")
    is_combined = is_blanket & is_one_of("blanket_separate", "N")
    is_scheduled = fill_null(fold("blanket_limit_type"), "") == ""
    cases_by_field = {
        "blanlimamt": [
            (is_combined, "blanket_combined_limit"),
            (is_scheduled, "policy_limit"),
        ],
        "cov1limit": [(is_separate, "blanket_building_limit")],
        "cov2limit": [(is_separate, "blanket_content_limit")],
        "blandedamt": [
            (is_one_of("blanket_ded_type", PER_OCCURRENCE), "fl_deductible")
        ],
        "cond1limit": [(is_one_of("sublimit_type", PER_POLICY), "sublimit")],
    }
    return {
        field: case_when(
            [(condition, F.col(source)) for condition, source in cases], 0
        ).cast(TOTAL_TYPE)
        for field, cases in cases_by_field.items()
    }


def building_terms() -> dict[str, Column]:
    """Return commercial building limits and deductibles; per-building blankets take precedence."""
    is_blanket = is_one_of("blanket_limit_type", PER_BUILDING)
    is_separate = is_blanket & is_yes("blanket_separate")
    terms = {
        field: F.col(limit) for field, limit in zip(LIMIT_FIELDS, limit_columns("fl"))
    }
    for field, coverage in (("cv4limit", "building"), ("cv6limit", "content")):
        terms[field] = F.when(
            is_separate, F.col(f"blanket_{coverage}_limit")
        ).otherwise(terms[field])
    use_site_deductible = is_one_of("blanket_ded_type", PER_BUILDING) | (
        add(*deductible_columns("fl")) == 0
    )
    for field, deductible in zip(DEDUCTIBLE_FIELDS, deductible_columns("fl")):
        terms[field] = F.when(use_site_deductible, 0).otherwise(F.col(deductible))
    terms["siteded"] = F.when(use_site_deductible, F.col("fl_deductible")).otherwise(0)
    terms["combinedlim"] = (
        F.when(
            is_blanket & is_one_of("blanket_separate", "N"),
            F.col("blanket_combined_limit"),
        )
        .when(is_one_of("sublimit_type", PER_BUILDING), F.col("sublimit"))
        .otherwise(0)
    )
    return terms


def _build_account_rows(
    policies: DataFrame, programs: Sequence[Program], **extra_fields: ColumnOrName
) -> DataFrame:
    fields = alias_columns(
        policytype=case_by_program(programs, "policy_type", F.lit),
        blanpreamt="policy_premium",
        inceptdate="effective_date",
        expiredate="expiration_date",
        **extra_fields,
    )
    df = replicate_per_program(policies, programs)
    return df.select("date_value", "program", "accntnum", *_POLICY_TEXT_FIELDS, *fields)


def _build_location_rows(
    buildings: DataFrame,
    lookups: DataFrame,
    programs: Sequence[Program],
    terms: Mapping[str, Column],
    is_primary: Column,
) -> DataFrame:
    """Build location rows, splitting a multi-storey building's contents into a one-storey row.

    The main row keeps all terms and a placeholder contents value of 1, because the platform drops
    any coverage that has no value, along with its limit.
    """
    join_keys = {
        "association_key": fold("association_name"),
        "location_key": fold("location_id"),
    }
    # Join elevations last: that join key redistributes large associations evenly across partitions.
    enriched = (
        buildings.withColumns(join_keys)
        .join(_get_account_number_lookup(lookups), ["association_key", "date_value"])
        .join(_get_elevation_lookup(lookups), ["location_key", "date_value"])
    )
    contents_flags = F.when(_has_contents_row(), F.lit([False, True])).otherwise(
        F.lit([False])
    )
    df = replicate_per_program(
        enriched.withColumn("contents_row", F.explode(contents_flags)), programs
    )

    is_contents = F.col("contents_row")
    amounts = {
        field: F.col(value) for field, value in zip(VALUE_FIELDS, VALUE_COLUMNS)
    } | dict(terms)
    amounts = {
        field: F.when(is_contents, 0).otherwise(value)
        for field, value in amounts.items()
    }
    amounts["cv6val"] = F.when(~is_contents & (F.col("stories") > 1), 1).otherwise(
        F.col("value_c")
    )
    fields = alias_columns(
        locnum="location_id",
        primarybldg=is_true(is_primary & ~is_contents).cast("int"),
        numstories=F.when(is_contents, 1).otherwise(F.col("stories")),
        statecode="state",
        cntrycode=F.lit("USA"),
        latitude="latitude",
        longitude="longitude",
        bldgclass="const_code_hu",
        usertxt1="fl_bucket",
        usertxt2="product_type",
        elevation="custom_elevation",
        elevmatch=_elevation_match("custom_elevation"),
        buildingelevation="lfe_feet",
        buildingelevationmatch=_elevation_match("lfe_feet"),
        **building_fields(),
        **amounts,
    )
    return df.select("date_value", "program", "accntnum", "contents_row", *fields)


def _has_contents_row() -> Column:
    return (F.col("stories") > 1) & (F.col("value_c") != 0)


def _elevation_match(elevation: str) -> Column:
    return F.when(
        ~is_one_of(elevation, UNKNOWN_ELEVATION), SUPPLIED_ELEVATION
    ).otherwise(0)


def _get_account_number_lookup(lookups: DataFrame) -> DataFrame:
    fields = alias_columns(
        association_key=fold("association_name"), accntnum="association_acct_num"
    )
    return lookups.filter(F.col("lookup") == "association").select(
        "date_value", *fields
    )


def _get_elevation_lookup(lookups: DataFrame) -> DataFrame:
    return lookups.filter(F.col("lookup") == "elevation").select(
        "date_value",
        *alias_columns(location_key=fold("location_id")),
        "custom_elevation",
        "lfe_feet",
    )
