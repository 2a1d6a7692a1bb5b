"""Batch types that a cycle submits to the platform."""

EXTRACTION = "Data Extraction"
DATABASE_CREATION = "EDM Creation"
PORTFOLIO_CREATION = "Portfolio Creation"
MRI_IMPORT = "MRI Import"
TREATY_CREATION = "Create Reinsurance Treaties"
DATABASE_UPGRADE = "EDM DB Upgrade"
GEOCODING = "GeoHaz"
PORTFOLIO_MAPPING = "Portfolio Mapping"
ANALYSIS = "Analysis"
GROUPING = "Grouping"
ROLLUP = "Grouping Rollup"
EXPORT = "Export to RDM"

EXECUTION_ORDER = (
    EXTRACTION,
    DATABASE_CREATION,
    PORTFOLIO_CREATION,
    MRI_IMPORT,
    TREATY_CREATION,
    DATABASE_UPGRADE,
    GEOCODING,
    PORTFOLIO_MAPPING,
    ANALYSIS,
    GROUPING,
    ROLLUP,
    EXPORT,
)

# Maps each stage number to its name and the batch types its steps submit.
STAGES = {
    2: ("Extract", (EXTRACTION,)),
    3: ("Load", EXECUTION_ORDER[1:8]),
    4: ("Model", (ANALYSIS,)),
    5: ("Combine", (GROUPING, ROLLUP)),
    6: ("Deliver", (EXPORT,)),
}
