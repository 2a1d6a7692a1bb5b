"""Assign exposure groups, the reporting dimension for control totals before and after extraction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perilworks.functions.columns import ColumnOrName, alias_columns, fill_null
from perilworks.functions.text import fold

COMMERCIAL_FLOOD = "USFL_COMMERCIAL"
EXCESS_FLOOD = "USFL_EXCESS"

# This product group is reported at product level for the programs listed below.
DETAILED_PRODUCT_GROUP = "Vol. HO (HIP)"
DETAILED_PROGRAMS = ("USFF", "USOW", "USWF", "USHU_Leak")

# Columns that determine a row's group: the client business flag, and the client or product key.
LABEL_SOURCE_COLUMNS = ("by_client", "label_key")


def build_product_lookup(product_groups: DataFrame) -> DataFrame:
    """Build a normalized ``product`` to ``product_group`` lookup, keeping duplicates and nulls."""
    normalized_columns = alias_columns(
        product=fold("product_group_roe"), product_group=fold("product_group")
    )
    return product_groups.select(*normalized_columns)


def label_sources(
    is_client_business: Column, client_column: str, product_column: str
) -> dict[str, Column]:
    """Build ``LABEL_SOURCE_COLUMNS`` so rows can be pre-aggregated before the product lookup join."""
    label_key = fold(
        F.when(is_client_business, F.col(client_column)).otherwise(
            F.col(product_column)
        )
    )
    return dict(zip(LABEL_SOURCE_COLUMNS, (is_client_business, label_key)))


def with_exposure_group(df: DataFrame, product_groups: DataFrame) -> DataFrame:
    """Add ``exposure_group`` to a DataFrame with ``program`` and the ``LABEL_SOURCE_COLUMNS``.

    Client business is labelled by client. Other rows are joined to the product lookup, so
    unmatched products are dropped and duplicate lookup entries produce duplicate rows.
    """
    is_client_business = F.col("by_client")
    label_key = F.col("label_key")
    join_condition = ~is_client_business & (label_key == F.col("product"))
    joined = df.join(build_product_lookup(product_groups), join_condition, "left")
    is_detailed_group = F.col("product_group") == DETAILED_PRODUCT_GROUP.upper()
    is_product_level = F.col("program").isin(*DETAILED_PROGRAMS) & is_detailed_group
    label = F.when(is_client_business | is_product_level, label_key).otherwise(
        F.col("product_group")
    )
    # USHU_Leak becomes USHU_<label>_LEAK.
    program_parts = F.split(F.upper("program"), "_")
    exposure_group = F.concat_ws(
        "_", program_parts[0], fill_null(label, ""), F.get(program_parts, 1)
    )
    has_group = is_client_business | (
        F.col("product").isNotNull() & is_product_level.isNotNull()
    )
    labelled = joined.filter(has_group).withColumn("exposure_group", exposure_group)
    return labelled.drop("product", "product_group")


def other_flood_group(is_caribbean: Column, product_group: ColumnOrName) -> Column:
    label = F.when(is_caribbean, "OTHER_CB").otherwise(
        fill_null(fold(product_group), "")
    )
    return F.concat(F.lit("USFL_OTHER_"), label)
