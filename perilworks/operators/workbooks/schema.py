"""Configuration workbook schema: required sheets, headers and settings."""

from dataclasses import dataclass, field

METADATA = "Metadata"
DATABASES = "Databases"
PORTFOLIOS = "Portfolios"
TREATIES = "Reinsurance Treaties"
THRESHOLDS = "GeoHaz Thresholds"
ANALYSES = "Analysis Table"
GROUPINGS = "Groupings"
PRODUCTS = "Products and Perils"
PLATFORM_LISTS = "Reference Data"
PORTNAMES = "ExposureGroup <-> Portname"
PAIRS = "Analysis Pairs"

TREATY_HEADERS = tuple(f"Reinsurance Treaty {number}" for number in range(1, 6))
ITEM_HEADERS = tuple(f"Item{number}" for number in range(1, 51))


@dataclass(frozen=True)
class SheetSchema:
    """A sheet's non-nullable (``filled``) and nullable (``optional``) columns and non-string ``types``."""

    filled: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    types: dict[str, str] = field(default_factory=dict)

    @property
    def headers(self) -> tuple[str, ...]:
        return self.filled + self.optional


_TREATY_TERMS = {
    "Treaty Name": "string",
    "Treaty Number": "string",
    "Type": "string",
    "Per-Risk Limit": "bigint",
    "Occurrence Limit": "bigint",
    "Attachment Point": "bigint",
    "Inception Date": "date",
    "Expiration Date": "date",
    "Currency": "string",
    "Attachment Basis": "string",
    "Exposure Level": "string",
    "% Covered": "double",
    "% Place": "double",
    "% Share": "double",
    "% Retention": "double",
    "Premium": "double",
    "Reinstatements": "bigint",
    "% Reinstatement Charge": "double",
    "Aggregate Limit": "bigint",
    "Aggregate Deductible Amount": "bigint",
    "Inuring Priority": "bigint",
}

SHEETS = {
    METADATA: SheetSchema(("Key", "Value")),
    DATABASES: SheetSchema(("Database", "Store in Data Bridge?")),
    PORTFOLIOS: SheetSchema(
        ("Portfolio", "Database", "Import File", "Base Portfolio?")
    ),
    TREATIES: SheetSchema(tuple(_TREATY_TERMS), ("Producer", "Tags"), _TREATY_TERMS),
    THRESHOLDS: SheetSchema(
        ("Geocode Level", "Import File", "% of Grand Total", "Threshold %"),
        types={"% of Grand Total": "double", "Threshold %": "double"},
    ),
    ANALYSES: SheetSchema(
        (
            "Database",
            "Portfolio",
            "Analysis Name",
            "Analysis Profile",
            "Output Profile",
            "Tag 1",
        ),
        ("Event Rate", *TREATY_HEADERS, "Tag 2", "Tag 3", "Tag 4", "Tag 5"),
    ),
    GROUPINGS: SheetSchema(("Group_Name",), ITEM_HEADERS),
    PRODUCTS: SheetSchema(("Analysis Name",), ("Peril", "Product Group")),
    PLATFORM_LISTS: SheetSchema(
        optional=("Model Profiles", "Output Profiles", "Event Rate Schemes")
    ),
    PORTNAMES: SheetSchema(("ExposureGroup", "Portname")),
}

PERIOD_SETTING = "Current Date Value"
CYCLE_TYPE_SETTING = "Cycle Type"
EXPORT_SETTING = "Export RDM Name"
MODEL_VERSION_SETTING = "DLM Model Version"

YES_NO_PATTERN = "Y|N"
_VERSION_PATTERN = "[0-9].*"

# Expected type and optional validation regex for each Metadata key.
SETTINGS = {
    PERIOD_SETTING: {"kind": "string"},
    "EDM Data Version": {"kind": "string", "pattern": _VERSION_PATTERN},
    "Geocode Version": {"kind": "string", "pattern": _VERSION_PATTERN},
    "Hazard Version": {"kind": "string", "pattern": _VERSION_PATTERN},
    MODEL_VERSION_SETTING: {"kind": "integer"},
    "Validate DLM Model Versions?": {"kind": "string", "pattern": YES_NO_PATTERN},
    "Wildfire HD Model Version": {"kind": "integer"},
    "SCS HD Model Version": {"kind": "integer"},
    "Inland Flood HD Model Version": {"kind": "number"},
    "Validate HD Model Versions?": {"kind": "string", "pattern": YES_NO_PATTERN},
    EXPORT_SETTING: {"kind": "string"},
    CYCLE_TYPE_SETTING: {"kind": "string"},
}
