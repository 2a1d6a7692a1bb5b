"""Rules that assign a base portfolio's accounts to sub-portfolios.

Policies and portfolio memberships are nested in the account row, so all rules for all bases are
evaluated without a join. Rules may overlap, and a null condition counts as no match.
"""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perilworks.functions.columns import ColumnOrName, named_struct, translate
from perilworks.functions.text import fold, contains_ignore_case, is_one_of
from perilworks.operators.imports.programs import PROGRAM_NAMES
from perilworks.operators.relational import with_optimizer_barrier

_HOME_BASES = ("USFF", "USOW", "USWF", "USHU_Leak")
_FULL_BASES = ("USHU_Full", "USIF_Full")
_FLOOD_BASES = ("USFL_Other", "USIF_Other")
BASE_PORTFOLIOS = ("USEQ", *_HOME_BASES, *_FULL_BASES, *_FLOOD_BASES)

# Maps each client rule to the substring that at least one of the account's policies must contain.
CLIENT_RULES = {"Clay_Mortgage": "mortgage", "Clay_Homes": "homes"}
CARIBBEAN_FLOOD_BUCKET = "Puerto Rico - FLD -"
HIP2_SHARE_CHANGE_DATE = date(2024, 1, 1)


class SplitRule(NamedTuple):
    """Assigns accounts in each of ``bases`` to '<base>_<name>' when ``holds`` is true."""

    name: str
    bases: Sequence[str]
    holds: Column


def build_split_rules() -> list[SplitRule]:
    """Return all split rules in sub-portfolio creation order."""
    product_col = "usertxt1"
    unit_col = "usertxt2"
    bucket_col = "userid1"
    is_lender = contains_ignore_case(product_col, "lender")
    is_caribbean = is_one_of(bucket_col, CARIBBEAN_FLOOD_BUCKET)
    is_lending = is_one_of(unit_col, "LEND")
    is_client = contains_ignore_case(unit_col, "clay")
    is_hip2 = is_lending & contains_ignore_case(bucket_col, "HIP 2.0")
    has_old_share = F.array_min("policies.inceptdate") < HIP2_SHARE_CHANGE_DATE
    has_new_share = F.array_max("policies.inceptdate") >= HIP2_SHARE_CHANGE_DATE
    clients = F.array_join("policies.useridtxt1", "\n")
    return [
        SplitRule("Lender_P", (*_HOME_BASES, *_FULL_BASES), is_lender),
        SplitRule("Lender_P", _FLOOD_BASES, is_lender & ~is_caribbean),
        SplitRule("CB", _FLOOD_BASES, is_lender & is_caribbean),
        SplitRule(
            "HIP1",
            _HOME_BASES,
            is_lending & contains_ignore_case(bucket_col, "HIP 1.0"),
        ),
        SplitRule("HIP2_50", _HOME_BASES, is_hip2 & has_old_share),
        SplitRule("HIP2_75", _HOME_BASES, is_hip2 & has_new_share),
        SplitRule(
            "Manufactured", BASE_PORTFOLIOS, contains_ignore_case(product_col, "mobile")
        ),
        SplitRule(
            "Renters", BASE_PORTFOLIOS, contains_ignore_case(product_col, "renter")
        ),
        SplitRule(
            "Condo", ("USEQ", *_HOME_BASES), contains_ignore_case(product_col, "condo")
        ),
        SplitRule(
            "CHFS", ("USEQ", *_HOME_BASES), contains_ignore_case(product_col, "choice")
        ),
        SplitRule(
            "Other",
            BASE_PORTFOLIOS,
            contains_ignore_case(product_col, "other") & ~is_client,
        ),
        *[
            SplitRule(
                name,
                BASE_PORTFOLIOS,
                is_client & contains_ignore_case(clients, substring),
            )
            for name, substring in CLIENT_RULES.items()
        ],
    ]


def rules_for_base(base: ColumnOrName) -> Column:
    """Return a base's rules in order, with their ``name`` and ``index`` in ``build_split_rules``."""
    rules = list(enumerate(build_split_rules()))
    rules_by_base = {
        name: [
            {"name": rule.name, "index": index}
            for index, rule in rules
            if name in rule.bases
        ]
        for name in PROGRAM_NAMES
    }
    return translate(base, rules_by_base, "array<struct<name string, index int>>")


def with_rule_results(accounts: DataFrame) -> DataFrame:
    """Add ``verdicts``, an array with the account's result for each rule in ``build_split_rules``."""
    return with_optimizer_barrier(
        accounts, verdicts=F.array(*[rule.holds for rule in build_split_rules()])
    )


def matched_rules_by_base(bases: Sequence[str] = BASE_PORTFOLIOS) -> Column:
    """Return each ``base`` an account belongs to, with the ``rules`` it matches there.

    Requires the ``verdicts`` column added by ``with_rule_results``.
    """
    canonical_names = {base.upper(): base for base in bases}
    account_bases = F.transform(
        "portfolios.portname", lambda name: translate(fold(name), canonical_names)
    )

    def match_rules(base: Column) -> Column:
        matched = F.filter(
            rules_for_base(base), lambda rule: F.col("verdicts")[rule["index"]]
        )
        return named_struct(base=base, rules=matched["name"])

    return F.transform(F.array_distinct(F.array_compact(account_bases)), match_rules)


def sub_portfolio_name(base: ColumnOrName, rule: ColumnOrName) -> Column:
    return F.concat_ws("_", base, rule)
