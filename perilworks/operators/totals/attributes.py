"""Control total attributes reconciled between pipeline stages, in report order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from perilworks.functions.columns import ColumnOrName, column

ALL_ATTRIBUTES = (
    "policy_count",
    "policy_premium",
    "attachment_point",
    "policy_deductible",
    "policy_limit",
    "policy_sublimit",
    "location_count",
    "replacement_value",
    "location_limit",
    "location_deductible",
)
FLOOD_ONLY_ATTRIBUTES = ("attachment_point", "policy_deductible", "policy_sublimit")
PERIL_ATTRIBUTES = tuple(
    name for name in ALL_ATTRIBUTES if name not in FLOOD_ONLY_ATTRIBUTES
)
LOCATION_AMOUNTS = ("replacement_value", "location_limit", "location_deductible")


def is_flood(name: ColumnOrName) -> Column:
    """Check whether an exposure group or portfolio name has the flood prefix."""
    return column(name).startswith("USFL_")


def extract_peril(name: ColumnOrName) -> Column:
    """Extract the territory and peril prefix (e.g. USEQ) of an exposure group or portfolio name."""
    return F.substring_index(name, "_", 1)
