"""Control totals for the working table, the import tables and the exposure databases.

Each stage of a cycle sums the same attributes, so that ``reconciliation`` can identify between
which stages a policy or an amount was lost. In the working and import totals, a null term makes
its row's amount null, and a group with only null amounts sums to null. In the database totals,
nulls are ignored and such a group sums to 0.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from perilworks.operators.imports.flood import materialize_flood_exposures
from perilworks.operators.imports.tables import core_rows
from perilworks.operators.platform.databases import in_cycle
from perilworks.operators.totals import geocoding, imported, loaded, working
from perilworks.plans.defaults import CYCLE_TYPE, PERIOD
from perilworks.plans.inputs import read_databases
from perilworks.sources.tables import Input, read_table, read_tables


def working_totals_perils(spark: SparkSession, data_dir: Input) -> DataFrame:
    """Compute working-table totals per period and exposure group for the eight non-flood programs.

    An exposure group combines a program with either a product group, such as USEQ_CONDO, or a
    client. A peril limit of 0 falls back to the base limit, and a location without coverage
    deductibles uses its site deductible.
    """
    return working.peril_totals(
        *read_tables(spark, data_dir, "exposures", "product_groups")
    )


def working_totals_flood_commercial(spark: SparkSession, data_dir: Input) -> DataFrame:
    """Compute working-table totals per period for commercial flood.

    Blanket terms are counted once per policy. Every building in an association repeats its
    policy's blanket limit, deductible and sublimit, so a plain sum would overstate them.
    """
    exposures, lookups = read_tables(spark, data_dir, "exposures", "flood_lookups")
    return working.compute_commercial_flood_totals(exposures, lookups)


def working_totals_flood_excess_other(
    spark: SparkSession, data_dir: Input
) -> DataFrame:
    """Compute working-table totals per period for excess flood, and for other flood by product.

    Excess flood counts one policy per association. Other flood counts one per location, and
    reports lender-placed business in the territories as a separate group.
    """
    return working.compute_excess_and_other_flood_totals(
        read_table(spark, data_dir, "exposures")
    )


def working_totals_products(spark: SparkSession, data_dir: Input) -> DataFrame:
    """Compute working-table totals per period, peril and product group, including unknown products.

    Products missing from the lookup table appear here as UNMATCHED; the other totals drop them.
    """
    return working.compute_product_totals(
        *read_tables(spark, data_dir, "exposures", "product_groups")
    )


def import_totals_perils(spark: SparkSession, data_dir: Input) -> DataFrame:
    """Compute non-flood import totals per period and exposure group.

    Accounts are joined to locations by number, as they are on the platform, so a duplicate
    location id inflates these totals and the platform's in the same way.
    """
    exposures, product_groups = read_tables(
        spark, data_dir, "exposures", "product_groups"
    )
    return imported.derive_peril_totals(exposures, product_groups)


def import_totals_flood(spark: SparkSession, data_dir: Input) -> DataFrame:
    """Compute commercial, excess and other flood import totals per period and exposure group.

    The inland-flood programs are excluded because they duplicate these rows for a second model.
    """
    exposures, lookups = read_tables(spark, data_dir, "exposures", "flood_lookups")
    flood_exposures = materialize_flood_exposures(exposures, for_totals=True)
    return imported.compute_flood_totals(partial(core_rows, flood_exposures, lookups))


def edm_totals_perils(
    spark: SparkSession,
    data_dir: Input,
    *,
    period: str = PERIOD,
    cycle_type: str = CYCLE_TYPE
) -> DataFrame:
    """Compute policy and location totals per portfolio in a cycle's non-flood exposure databases.

    The databases are selected by name. An account is counted once per membership, so adding it to
    a portfolio twice causes a mismatch.
    """
    databases = read_databases(spark, data_dir, in_cycle(period, cycle_type))
    return loaded.compute_portfolio_totals(*databases, flood=False)


def edm_totals_flood(
    spark: SparkSession,
    data_dir: Input,
    *,
    period: str = PERIOD,
    cycle_type: str = CYCLE_TYPE
) -> DataFrame:
    """Compute policy and location totals per portfolio in a cycle's flood exposure databases.

    Flood totals merge the client portfolios into one, count accounts instead of policies and
    report sublimits. Commercial flood also includes coverage limits and site deductibles.
    """
    databases = read_databases(spark, data_dir, in_cycle(period, cycle_type))
    return loaded.compute_portfolio_totals(*databases, flood=True)


def geocoding_summary(
    spark: SparkSession,
    data_dir: Input,
    *,
    period: str = PERIOD,
    cycle_type: str = CYCLE_TYPE
) -> DataFrame:
    """Aggregate a cycle's risks, limits and values by base portfolio and geocoding resolution.

    Loss estimates are less accurate for risks geocoded by postcode than by coordinates, so this
    summary indicates how reliable the modelled results are.
    """
    return geocoding.summarize_geocoding(
        *read_databases(spark, data_dir, in_cycle(period, cycle_type))
    )


def approx_portfolio_location_counts(spark: SparkSession, data_dir: Input) -> DataFrame:
    """Estimate distinct location counts per portfolio, per database and overall, as a quick check.

    ``location_rows`` is exact and ``approx_locations`` has a standard error below one percent.
    Only sketches are shuffled for the count, not the location numbers.
    """
    accounts, locations = read_tables(spark, data_dir, "edm_accounts", "edm_locations")
    return loaded.approximate_location_counts(accounts, locations)
