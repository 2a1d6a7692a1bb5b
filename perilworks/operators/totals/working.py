"""Control totals for the working table, used as the expected results of extraction.

The row filters are deliberately independent of those in the import programs, so that
reconciliation exposes any discrepancy between the two.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perilworks.functions.amounts import add, total, totals, zero_total
from perilworks.functions.columns import ColumnOrName, column, alias_columns
from perilworks.functions.text import fold, is_one_of, is_yes
from perilworks.operators.imports import associations
from perilworks.operators.imports.fields import DEDUCTIBLE_FIELDS, LIMIT_FIELDS
from perilworks.operators.imports.programs import (
    CLIENT_UNIT,
    PERIL_FAMILIES,
    TOTALLED_PROGRAMS,
    ProgramFamily,
    Program,
    is_commercial_flood,
    is_excess_flood,
    is_other_flood,
    is_island,
    is_mainland,
    case_by_peril,
    get_programs_by_family,
    with_peril,
)
from perilworks.operators.relational import explode_by_conditions
from perilworks.operators.totals import exposure_groups
from perilworks.operators.totals.attributes import ALL_ATTRIBUTES, LOCATION_AMOUNTS
from perilworks.sources.schemas import (
    COVERAGES,
    MODELED_PERILS,
    VALUE_COLUMNS,
    deductible_columns,
    limit_columns,
)

_POLICY_AMOUNTS = ("policy_premium", "policy_limit", "gross_exposed_limit")


def peril_totals(exposures: DataFrame, product_groups: DataFrame) -> DataFrame:
    """Compute totals per period and exposure group for the eight non-flood programs in one scan.

    Rows are pre-aggregated by product to reduce the input to the product lookup join.
    """
    programs = get_programs_by_family(*PERIL_FAMILIES, among=TOTALLED_PROGRAMS)
    program_filters = {program.name: _is_modeled(program) for program in programs}
    rows = with_peril(
        explode_by_conditions(exposures, "program", program_filters), programs
    )
    group_by_client = is_mainland() & is_one_of("main_bu", CLIENT_UNIT)
    sources = exposure_groups.label_sources(
        group_by_client, "client_name", "product_group_roe"
    )
    source_totals = rows.groupBy(
        "date_value", "program", *alias_columns(**sources)
    ).agg(
        *totals(*_POLICY_AMOUNTS),
        *alias_columns(
            location_count=F.count("*"),
            replacement_value=total(add(*VALUE_COLUMNS)),
            location_limit=total(case_by_peril(programs, _effective_limit)),
            location_deductible=total(case_by_peril(programs, _effective_deductible)),
        ),
    )
    labeled_totals = exposure_groups.with_exposure_group(source_totals, product_groups)
    return labeled_totals.groupBy("date_value", "exposure_group").agg(
        F.sum("location_count").alias("location_count"),
        *totals(*_POLICY_AMOUNTS, *LOCATION_AMOUNTS),
    )


def compute_commercial_flood_totals(
    exposures: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Total commercial flood by period, applying building terms per row and blanket terms per policy."""
    buildings = exposures.filter(is_commercial_flood())
    building_totals = (
        buildings.withColumns(associations.building_terms())
        .groupBy("date_value")
        .agg(
            *alias_columns(
                policy_count=F.count_distinct(fold("association_name")),
                policy_premium=total("policy_premium"),
                location_count=F.count("*"),
                replacement_value=total(add(*VALUE_COLUMNS)),
                location_limit=total(add(*LIMIT_FIELDS, "combinedlim")),
                location_deductible=total(add(*DEDUCTIBLE_FIELDS, "siteded")),
            )
        )
    )
    keys = {
        name: fold(name) for name in ("product_group_roe", *associations.TERM_TYPES)
    }
    keys["deductible"] = F.col("fl_deductible")
    policy_totals = (
        associations.aggregate_association_policies(buildings, lookups, keys)
        .withColumns(associations.blanket_terms())
        .groupBy("date_value")
        .agg(
            *alias_columns(
                policy_deductible=total(F.greatest("blandedamt", zero_total())),
                policy_limit=total(add("blanlimamt", "cov1limit", "cov2limit")),
                policy_sublimit=total("cond1limit"),
            )
        )
    )
    group = F.lit(exposure_groups.COMMERCIAL_FLOOD)
    return (
        building_totals.join(policy_totals, "date_value", "left")
        .withColumns({"exposure_group": group, "attachment_point": zero_total()})
        .select("date_value", "exposure_group", *ALL_ATTRIBUTES)
    )


def compute_excess_and_other_flood_totals(exposures: DataFrame) -> DataFrame:
    """Compute totals per period for excess flood, and for other flood by product, in one scan."""
    rows = explode_by_conditions(
        exposures, "book", {"excess": is_excess_flood(), "other": is_other_flood()}
    )
    is_excess = F.col("book") == "excess"

    def case_by_book(excess: ColumnOrName, other: ColumnOrName) -> Column:
        return F.when(is_excess, column(excess)).otherwise(column(other))

    is_caribbean = is_one_of("qem_product_group", "Lender Placed") & ~is_mainland()
    group = case_by_book(
        F.lit(exposure_groups.EXCESS_FLOOD),
        exposure_groups.other_flood_group(is_caribbean, "qem_product_group"),
    )
    attachment = case_by_book(F.lit(0), "fl_attachment_a")
    deductible = case_by_book(
        add("fl_attachment_a", "fl_attachment_c"), add(*deductible_columns("fl"))
    )
    association_count = F.count_distinct(F.when(is_excess, fold("association_name")))
    return rows.groupBy("date_value", group.alias("exposure_group")).agg(
        *alias_columns(
            policy_count=association_count + F.count_if(~is_excess),
            policy_premium=total("policy_premium"),
            attachment_point=total(attachment),
            policy_deductible=total(
                case_by_book(F.lit(0), F.coalesce("fl_deductible", "fl_ded_a"))
            ),
            policy_limit=total(case_by_book("policy_limit", "fl_modeled_tiv")),
            policy_sublimit=zero_total(),
            location_count=F.count("*"),
            replacement_value=total(add(*VALUE_COLUMNS, attachment)),
            location_limit=total(add(*limit_columns("fl"))),
            location_deductible=total(deductible),
        )
    )


def compute_product_totals(
    exposures: DataFrame, product_groups: DataFrame
) -> DataFrame:
    """Compute totals per period, modeled peril and product group. ``exposures`` may be a stream."""
    lookup = exposure_groups.build_product_lookup(product_groups)
    joined = exposures.join(
        lookup, fold("product_group_roe") == F.col("product"), "left"
    )
    group = F.when(F.col("product").isNull(), "UNMATCHED").otherwise(
        F.col("product_group")
    )
    rows = explode_by_conditions(
        joined, "peril", {p: is_yes(f"{p}_modeled") for p in MODELED_PERILS}
    )
    return rows.groupBy("date_value", "peril", group.alias("product_group")).agg(
        *alias_columns(
            location_count=F.count("*"),
            policy_premium=total("policy_premium"),
            replacement_value=total(add(*VALUE_COLUMNS)),
        )
    )


def _is_modeled(program: Program) -> Column:
    in_territory = (
        is_island() if program.family is ProgramFamily.CARIBBEAN else is_mainland()
    )
    modeled = in_territory & is_yes(f"{program.peril}_modeled")
    if program.family is ProgramFamily.HURRICANE:
        return modeled & is_one_of("flood_flag", "Y" if program.covers_flood else "N")
    return modeled


def _effective_limit(peril: str) -> Column:
    """Sum the four coverage limits, falling back to the base limit where the peril limit is 0."""
    return add(
        *[
            F.when(F.col(peril_limit) == 0, F.col(f"limit_{coverage}")).otherwise(
                F.col(peril_limit)
            )
            for peril_limit, coverage in zip(limit_columns(peril), COVERAGES)
        ]
    )


def _effective_deductible(peril: str) -> Column:
    coverage_total = add(*deductible_columns(peril))
    return F.when(coverage_total == 0, F.col(f"{peril}_deductible")).otherwise(
        coverage_total
    )
