"""Import fields shared by all programs. Coverages a to d map to platform coverages 4 to 7."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from perilworks.functions.columns import ColumnOrName

CURRENCY = "USD"

COVERAGE_FIELDS = ("cv4", "cv5", "cv6", "cv7")
VALUE_FIELDS = tuple(f"{coverage}val" for coverage in COVERAGE_FIELDS)
LIMIT_FIELDS = tuple(f"{coverage}limit" for coverage in COVERAGE_FIELDS)
DEDUCTIBLE_FIELDS = tuple(f"{coverage}ded" for coverage in COVERAGE_FIELDS)


def building_fields() -> dict[str, ColumnOrName]:
    """Map the address and construction import fields to their source columns."""
    return {
        "streetname": "street",
        "city": "city",
        "postalcode": "zipcode",
        "county": "county",
        "countycode": "county_nbr",
        "floorarea": "floor_area",
        "occtype": "occ_type",
        "yearbuilt": _year_built(),
        "roofage": "roof_age",
        "roofsys": "roof_covering",
        "roofgeom": "roof_shape",
        "cladsys": "clad_code_hu",
    }


def _year_built() -> Column:
    """Format the year built as a date string, using 9999 if unknown. Years compare as strings."""
    year = F.when(F.rtrim("year_built") <= "1800", "9999").otherwise(
        F.col("year_built")
    )
    return F.concat(F.lit("12/31/"), year)
