"""Definitions of the fifteen import programs and their exposure filters."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perilworks.functions.columns import case_when
from perilworks.functions.text import is_one_of, is_yes
from perilworks.operators.relational import explode_by_conditions


class ProgramFamily(Enum):
    """A group of programs that share filtering and transformation logic."""

    MAINLAND = "mainland"
    HURRICANE = "hurricane"
    CARIBBEAN = "caribbean"
    OTHER_FLOOD = "other_flood"
    COMMERCIAL_FLOOD = "commercial_flood"
    EXCESS_FLOOD = "excess_flood"


@dataclass(frozen=True)
class Program:
    """An import program, which produces one account file and one location file.

    ``peril`` selects the working table's limit and deductible columns, and ``policy_type`` is the
    platform's code for the model that runs on them. ``covers_flood`` splits the hurricane book by
    whether a policy also covers flood.
    """

    name: str
    family: ProgramFamily
    peril: str
    policy_type: int
    covers_flood: bool = False


PROGRAMS = (
    Program("CBEQ", ProgramFamily.CARIBBEAN, "eq", 1),
    Program("CBHU", ProgramFamily.CARIBBEAN, "hu", 2),
    Program("USEQ", ProgramFamily.MAINLAND, "eq", 1),
    Program("USFF", ProgramFamily.MAINLAND, "ff", 1),
    Program("USOW", ProgramFamily.MAINLAND, "th", 3),
    Program("USWF", ProgramFamily.MAINLAND, "ff", 5),
    Program("USHU_Full", ProgramFamily.HURRICANE, "hu", 2, covers_flood=True),
    Program("USHU_Leak", ProgramFamily.HURRICANE, "hu", 2),
    Program("USIF_Full", ProgramFamily.HURRICANE, "hu", 4, covers_flood=True),
    Program("USFL_Other", ProgramFamily.OTHER_FLOOD, "fl", 2),
    Program("USIF_Other", ProgramFamily.OTHER_FLOOD, "fl", 4),
    Program("USFL_Commercial", ProgramFamily.COMMERCIAL_FLOOD, "fl", 2),
    Program("USIF_Commercial", ProgramFamily.COMMERCIAL_FLOOD, "fl", 4),
    Program("USFL_Excess", ProgramFamily.EXCESS_FLOOD, "fl", 2),
    Program("USIF_Excess", ProgramFamily.EXCESS_FLOOD, "fl", 4),
)
PROGRAM_NAMES = tuple(program.name for program in PROGRAMS)
PERIL_FAMILIES = (
    ProgramFamily.MAINLAND,
    ProgramFamily.HURRICANE,
    ProgramFamily.CARIBBEAN,
)

# Inland flood runs the same exposures through a second model, so it is excluded from totals.
TOTALLED_PROGRAMS = tuple(
    program for program in PROGRAMS if not program.name.startswith("USIF_")
)

ISLAND_COUNTRIES = {"PR": "PRI", "VI": "VIR"}
TERRITORIES = ("PR", "VI", "GU")

# The business unit whose book is reported by client rather than by product.
CLIENT_UNIT = "Clay"


def get_programs_by_family(
    *families: ProgramFamily, among: Iterable[Program] = PROGRAMS
) -> list[Program]:
    return [program for program in among if program.family in families]


def get_programs_by_name(names: Sequence[str]) -> list[Program]:
    unknown = sorted(set(names) - set(PROGRAM_NAMES))
    if unknown:
        raise ValueError(
            f"unknown programs {unknown}; choose from {', '.join(PROGRAM_NAMES)}"
        )
    return [program for program in PROGRAMS if program.name in names]


def is_island() -> Column:
    return is_one_of("state", *ISLAND_COUNTRIES)


def is_mainland() -> Column:
    return ~is_one_of("state", *TERRITORIES)


def is_commercial_flood() -> Column:
    return is_one_of("product_type", "FB")


def is_excess_flood() -> Column:
    return is_one_of("product_type", "EF", "EG")


def is_other_flood() -> Column:
    return is_yes("other_flood_ind")


def belongs_to_program(program: Program) -> Column:
    """Return a predicate matching the exposures that ``program`` imports."""
    match program.family:
        case ProgramFamily.MAINLAND:
            return is_mainland() & is_yes(f"{program.peril}_modeled")
        case ProgramFamily.HURRICANE:
            flood_flag_matches = is_yes("flood_flag") == program.covers_flood
            return is_mainland() & is_yes("hu_modeled") & flood_flag_matches
        case ProgramFamily.CARIBBEAN:
            is_covered = is_yes(f"{program.peril}_coverage")
            is_reinsured = ~is_one_of(f"{program.peril}_bucket", "NULL")
            return (
                is_island()
                & is_covered
                & is_reinsured
                & ~is_one_of("main_bu", CLIENT_UNIT)
            )
        case ProgramFamily.OTHER_FLOOD:
            return is_other_flood()
        case ProgramFamily.COMMERCIAL_FLOOD:
            return is_commercial_flood()
        case ProgramFamily.EXCESS_FLOOD:
            return is_excess_flood()


def explode_by_program(exposures: DataFrame, programs: Sequence[Program]) -> DataFrame:
    """Return one row per exposure and matching ``program``, with its ``peril``, in one scan."""
    if len(programs) == 1 or all(
        program.family is ProgramFamily.OTHER_FLOOD for program in programs
    ):
        exploded_df = replicate_per_program(
            exposures.filter(belongs_to_program(programs[0])), programs
        )
    else:
        exploded_df = explode_by_conditions(
            exposures, "program", {p.name: belongs_to_program(p) for p in programs}
        )
    return with_peril(exploded_df, programs)


def replicate_per_program(df: DataFrame, programs: Sequence[Program]) -> DataFrame:
    """Replicate each row across programs that differ only in name and policy type."""
    return df.withColumn(
        "program", F.explode(F.lit([program.name for program in programs]))
    )


def case_by_program(
    programs: Sequence[Program], attribute: str, value_fn: Callable[..., Column]
) -> Column:
    """Build a CASE expression mapping each row's ``program`` to ``value_fn(program.<attribute>)``."""
    names_by_attribute: dict[object, list[str]] = {}
    for program in programs:
        names_by_attribute.setdefault(getattr(program, attribute), []).append(
            program.name
        )
    *case_keys, default_key = sorted(
        names_by_attribute, key=lambda key: len(names_by_attribute[key])
    )
    cases = [
        (F.col("program").isin(names_by_attribute[key]), value_fn(key))
        for key in case_keys
    ]
    return case_when(cases, value_fn(default_key))


def with_peril(df: DataFrame, programs: Sequence[Program]) -> DataFrame:
    """Add a ``peril`` column derived from ``program``, for use by ``case_by_peril``."""
    return df.withColumn("peril", case_by_program(programs, "peril", F.lit))


def case_by_peril(
    programs: Sequence[Program], value_fn: Callable[[str], Column]
) -> Column:
    """Build a CASE expression mapping each row's ``peril`` to ``value_fn(peril)``.

    Assumes that every row's peril belongs to one of ``programs``.
    """
    *case_perils, default_peril = dict.fromkeys(program.peril for program in programs)
    return case_when(
        [(F.col("peril") == peril, value_fn(peril)) for peril in case_perils],
        value_fn(default_peril),
    )


def peril_column(programs: Sequence[Program], suffix: str) -> Column:
    """Select the working-table column ``<peril>_<suffix>`` for each row's ``peril``."""
    return case_by_peril(programs, lambda peril: F.col(f"{peril}_{suffix}"))
