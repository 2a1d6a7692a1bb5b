"""Column layouts and naming conventions for import files.

The core layout holds the fields that vary by program logic, under peril-neutral names. The
platform layout is the complete file that the modelling platform reads.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from perilworks.operators.imports.fields import (
    COVERAGE_FIELDS,
    CURRENCY,
    DEDUCTIBLE_FIELDS,
    LIMIT_FIELDS,
    VALUE_FIELDS,
)
from perilworks.operators.imports.programs import PERIL_FAMILIES, ProgramFamily, Program

ACCOUNT = "Account"
LOCATION = "Location"
FILE_TYPES = (ACCOUNT, LOCATION)

_AMOUNT_COLUMNS = " ".join([*VALUE_FIELDS, *LIMIT_FIELDS])
_DEDUCTIBLE_COLUMNS = " ".join([*DEDUCTIBLE_FIELDS, "siteded"])

_CORE_COLUMNS = {
    **dict.fromkeys(
        PERIL_FAMILIES,
        {
            ACCOUNT: """accntname lobname policytype inceptdate expiredate blanlimamt blanpreamt
                userdef1 usertxt1 usertxt2 policyusertxt1 currency""",
            LOCATION: f"""locnum streetname postalcode cntrycode latitude longitude yearbuilt
                {_AMOUNT_COLUMNS} {_DEDUCTIBLE_COLUMNS}""",
        },
    ),
    ProgramFamily.OTHER_FLOOD: {
        ACCOUNT: """accntname lobname policytype inceptdate expiredate undcovamt blandedamt
            blanlimamt blanpreamt userdef1 usertxt1 usertxt2 policyusertxt1""",
        LOCATION: f"locnum cntrycode latitude longitude yearbuilt {_AMOUNT_COLUMNS} {_DEDUCTIBLE_COLUMNS}",
    },
    ProgramFamily.COMMERCIAL_FLOOD: {
        ACCOUNT: """blanlimamt cov1limit cov2limit blanpreamt blandedamt cond1limit inceptdate
            expiredate""",
        LOCATION: f"locnum contents_row elevation elevmatch {_AMOUNT_COLUMNS} {_DEDUCTIBLE_COLUMNS} combinedlim",
    },
    ProgramFamily.EXCESS_FLOOD: {
        ACCOUNT: """userdef1 userdef2 userdef3 userdef4 usertxt1 policytype blanlimamt blanpreamt
            blandedamt inceptdate expiredate""",
        LOCATION: f"""locnum primarybldg numstories elevation elevmatch buildingelevation
            buildingelevationmatch {_AMOUNT_COLUMNS} cv4ded cv6ded""",
    },
}

# Platform file headers, in column order. '*' is a placeholder for the peril prefix.
PERIL_PREFIXES = {1: "EQ", 2: "WS", 3: "TO", 4: "FL", 5: "FR"}


def _expand_coverage_columns(*suffixes: str) -> str:
    return " ".join(
        f"*{cv.upper()}{suffix}" for cv in COVERAGE_FIELDS for suffix in suffixes
    )


_VALUE_AND_LIMIT_COLUMNS = f"{_expand_coverage_columns('VAL', 'VCUR')} {_expand_coverage_columns('LIMIT', 'LCUR')}"
_TERM_COLUMNS = f"""{_VALUE_AND_LIMIT_COLUMNS} {_expand_coverage_columns("DED", "DCUR")} *SITELIM *SITELCUR *SITEDED
    *SITEDCUR *COMBINEDLIM *COMBINEDLCUR *COMBINEDDED *COMBINEDDCUR"""
_ROOF_AND_CLADDING_HEADERS = "ROOFAGE ROOFANCH ROOFSYS CLADRATE ROOFGEOM CLADSYS"

_SITE_ACCOUNT_HEADERS = """ACCNTNUM ACCNTNAME ACCGRPNAME UWRITRNAME PRODID BRANCHNAME PRODNAME CEDANTID
    CEDANTNAME POLICYNUM LOBNAME INCEPTDATE EXPIREDATE UNDCOVAMT UNDCOVCUR PARTOF PARTOFCUR
    POLICYTYPE POLICYSTRUCTURE MINDEDAMT MINDEDCUR MAXDEDAMT MAXDEDCUR BLANDEDAMT BLANDEDCUR
    BLANLIMAMT BLANLIMCUR BLANPREAMT BLANPRECUR COMBINEDLIM COMBINEDLCUR COMBINEDDED COMBINEDDCUR
    COMBINEDPREM COMBINEDPCUR COVBASE LIMITGU USERDEF1 USERDEF2 USERDEF3 USERDEF4 USERTXT1 USERTXT2
    POLICYUSERTXT1 POLICYUSERTXT2 POLICYUSERTXT3 POLICYUSERTXT4"""
_SITE_LOCATION_HEADERS = f"""ACCNTNUM LOCNUM LOCNAME ADDRESSNUM STREETNAME DISTRICT DSTRCTCODE CITY CITYCODE
    STATE STATECODE POSTALCODE COUNTY COUNTYCODE CRESTA LATITUDE LONGITUDE FLOORAREA AREAUNIT
    CNTRYSCHEME CNTRYCODE NUMBLDGS BLDGSCHEME BLDGCLASS OCCSCHEME OCCTYPE YEARBUILT NUMSTORIES
    {_TERM_COLUMNS} {{features}} USERID1 USERID2 PRIMARYBLDG"""
_WIND_FEATURES = f"RESISTOPEN {_ROOF_AND_CLADDING_HEADERS} USERTXT1 USERTXT2"
_OTHER_FEATURES = {
    "CBEQ": "CLADDING USERTXT1 USERTXT2",
    "USEQ": "CLADDING USERTXT1 USERTXT2",
    "USFF": "CLADDING USERTXT1 USERTXT2 URMCHIMNEY",
    "USOW": f"{_WIND_FEATURES} ARCHITECT",
    "USWF": "WFROOFSYS WFROOFGEOM WFROOFAGE CLADDING WFARCHITECT WFSUPPRESS USERTXT1 USERTXT2",
}

_ASSOCIATION_HEADERS = {
    ACCOUNT: """ACCNTNUM POLICYNUM POLICYTYPE {terms} LOBNAME INCEPTDATE EXPIREDATE USERDEF1
        USERDEF2 USERDEF3 USERDEF4 USERTXT1 USERTXT2 UNDCOVCUR CEDANTID CEDANTNAME""",
    LOCATION: f"""ACCNTNUM LOCNUM SITENAME PRIMARYBLDG STREETNAME COUNTY COUNTYCODE CITY STATECODE
        POSTALCODE CNTRYSCHEME CNTRYCODE LATITUDE LONGITUDE ADDRMATCH BLDGCLASS BLDGSCHEME OCCTYPE
        OCCSCHEME {_ROOF_AND_CLADDING_HEADERS} YEARBUILT NUMSTORIES {{terms}} FLOORAREA AREAUNIT USERTXT1
        USERTXT2 USERID1 USERID2 ELEVATION ELEVMATCH BUILDINGELEVATION BUILDINGELEVATIONMATCH""",
}
_ASSOCIATION_TERMS = {
    ProgramFamily.COMMERCIAL_FLOOD: {
        ACCOUNT: """BLANLIMAMT COV1LIMIT COV2LIMIT BLANPREAMT BLANDEDAMT COND1TYPE COND1NAME
            COND1LIMIT""",
        LOCATION: _TERM_COLUMNS,
    },
    ProgramFamily.EXCESS_FLOOD: {
        ACCOUNT: "BLANLIMAMT BLANPREAMT BLANDEDAMT",
        LOCATION: f"{_VALUE_AND_LIMIT_COLUMNS} *CV4DED *CV6DED",
    },
}

# Platform fields that are copied from another field or set to a constant.
_COPIED_FIELDS = {
    "accgrpname": "accntname",
    "policynum": "accntnum",
    "partof": "blanlimamt",
    "sitename": "locnum",
    "wfroofsys": "roofsys",
    "wfroofgeom": "roofgeom",
    "wfroofage": "roofage",
    "wfarchitect": "architect",
}
_ZERO_FIELDS = """mindedamt maxdedamt combinedlim combinedded combinedprem covbase limitgu sitelim
    resistopen roofanch cladrate"""
_BLANK_FIELDS = """uwritrname prodid prodname addressnum addrmatch district dstrctcode citycode
    state cresta userid1 userid2 primarybldg"""
_CONSTANT_FIELDS = {
    "policystructure": 1,
    "numbldgs": 1,
    "areaunit": 2,
    "cntryscheme": "ISO3A",
    "bldgscheme": "RMS",
    "occscheme": "ATC",
    **dict.fromkeys(_ZERO_FIELDS.split(), 0),
    **dict.fromkeys(_BLANK_FIELDS.split(), None),
}


def file_name_parts(
    period: Column | str, cycle_type: str, program: Column | str, file_type: str
) -> list[Column | str]:
    return ["Modeling", period, cycle_type, program, file_type]


def build_file_name(
    period: str, cycle_type: str, program: str, file_type: str, modifier: str = ""
) -> str:
    """Build a standard import file name, such as Modeling_202509_Quarterly_USEQ_Account.

    ``modifier`` is appended to the program name. An empty ``cycle_type`` is omitted.
    """
    variant = f"{program}_{modifier}" if modifier else program
    return "_".join(
        filter(None, file_name_parts(period, cycle_type, variant, file_type))
    )


def core_columns(family: ProgramFamily, file_type: str) -> list[str]:
    return [
        "date_value",
        "program",
        "accntnum",
        *_CORE_COLUMNS[family][file_type].split(),
    ]


def platform_headers(program: Program, file_type: str) -> list[str]:
    """Return the column headers of a program's file in the platform layout."""
    prefix = PERIL_PREFIXES[program.policy_type]
    return [
        header.replace("*", prefix) for header in _header_templates(program, file_type)
    ]


def group_by_headers(
    programs: Sequence[Program], file_type: str
) -> list[list[Program]]:
    """Group programs with identical platform headers so their files can be written together."""
    by_headers: dict[tuple[str, ...], list[Program]] = {}
    for program in programs:
        by_headers.setdefault(tuple(platform_headers(program, file_type)), []).append(
            program
        )
    return list(by_headers.values())


def build_platform_projection(
    program: Program, file_type: str, available_columns: Sequence[str], cedant: str
) -> list[Column]:
    """Build the projection from import rows with ``available_columns`` to the platform layout."""
    constants = _CONSTANT_FIELDS | {"cedantid": cedant, "cedantname": cedant}

    def resolve_field(field: str) -> Column:
        if field in available_columns or field in _COPIED_FIELDS:
            return F.col(_COPIED_FIELDS.get(field, field))
        return F.lit(CURRENCY if field.endswith("cur") else constants[field]).cast(
            "string"
        )

    fields = [
        header.lstrip("*").lower() for header in _header_templates(program, file_type)
    ]
    return [
        resolve_field(f).alias(h)
        for f, h in zip(fields, platform_headers(program, file_type))
    ]


def _header_templates(program: Program, file_type: str) -> list[str]:
    if program.family in _ASSOCIATION_TERMS:
        terms = _ASSOCIATION_TERMS[program.family][file_type]
        return _ASSOCIATION_HEADERS[file_type].format(terms=terms).split()
    if file_type == LOCATION:
        features = _OTHER_FEATURES.get(program.name, _WIND_FEATURES)
        return _SITE_LOCATION_HEADERS.format(features=features).split()
    omitted = ["POLICYUSERTXT2"] if program.covers_flood else []
    return [header for header in _SITE_ACCOUNT_HEADERS.split() if header not in omitted]
