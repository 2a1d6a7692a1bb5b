import json
from datetime import date

from perilworks.plans import portfolios, totals
from tests.support import assert_same_rows, get_final_plan, sheet, collect_sorted_tuples

DATABASE = "RM_EDM_202509_Quarterly_USFF"


def make_account(number: int, base: str, policies=(), **text_fields: str) -> dict:
    memberships = [{"portacctid": 100 - number, "portname": base}]
    row = {"db_name": DATABASE, "accgrpid": number, "portfolios": memberships}
    return row | {"policies": list(policies)} | text_fields


def make_portfolio(number: int, name: str) -> dict:
    row = {"object_id": number, "kind": "portfolio", "db_name": DATABASE, "name": name}
    return row | {"details": f'{{"portinfoid": {number}}}'}


def test_split_rules_can_overlap_and_do_not_match_nulls(spark, make_tables):
    policies = [{"inceptdate": date(2023, 12, 31)}, {"inceptdate": date(2024, 1, 1)}]
    accounts = [
        make_account(1, "usff ", policies, usertxt2="lend", userid1="Partner HIP 2.0"),
        make_account(
            2, "USFL_Other", usertxt1="Lender", userid1="Puerto Rico - FLD - "
        ),
        make_account(3, "USFL_Other", usertxt1="Lender"),
        make_account(4, "USHU_Full", usertxt1="Lender"),
        make_account(5, "USEQ", usertxt1="Other"),
    ]
    assignments_df = portfolios.portfolio_split(
        spark, make_tables(edm_accounts=accounts)
    )
    assert collect_sorted_tuples(assignments_df, "accgrpid", "portname") == [
        (1, "USFF_HIP2_50"),
        (1, "USFF_HIP2_75"),
        (2, "USFL_Other_CB"),
        (4, "USHU_Full_Lender_P"),
    ]


def test_portfolio_split_does_not_shuffle(spark, data_dir):
    assert "Exchange" not in get_final_plan(portfolios.portfolio_split(spark, data_dir))


def test_split_apply_continues_id_sequences_and_inserts_only_new_rows(
    spark, make_tables, store
):
    objects = [make_portfolio(3, "USEQ")]
    accounts = [
        make_account(1, "USEQ", usertxt1="Condo"),
        make_account(2, "USEQ", usertxt1="Mobile condo"),
    ]
    tables_dir = make_tables(edm_accounts=accounts, platform_objects=objects)
    initial_df = portfolios.portfolio_split_apply(spark, tables_dir, store=store)
    assert collect_sorted_tuples(
        initial_df, "portacctid", "portinfoid", "portname", "accgrpid"
    ) == [
        (100, 4, "USEQ_Manufactured", 2),
        (101, 6, "USEQ_Condo", 2),
        (102, 6, "USEQ_Condo", 1),
    ]
    assert_same_rows(
        portfolios.portfolio_split_apply(spark, tables_dir, store=store), initial_df
    )
    assert (store.read("portfolios").count(), store.read("memberships").count()) == (
        8,
        5,
    )

    accounts.append(make_account(3, "USEQ", usertxt1="Renters"))
    tables_dir = make_tables(edm_accounts=accounts, platform_objects=objects)
    updated_df = portfolios.portfolio_split_apply(spark, tables_dir, store=store)
    assert collect_sorted_tuples(
        updated_df.exceptAll(initial_df), "portacctid", "portinfoid"
    ) == [(103, 5)]
    assert collect_sorted_tuples(store.read("id_seeds")) == [(DATABASE, 10, 103)]


def test_split_summary_includes_empty_and_skipped_portfolios(spark, make_tables):
    accounts = [
        make_account(1, "USEQ", usertxt1="Mobile condo"),
        make_account(2, "USEQ"),
        make_account(3, "CBEQ"),
    ]
    objects = [
        make_portfolio(1, "USEQ"),
        make_portfolio(2, "USEQ"),
        make_portfolio(3, "CBEQ"),
    ]
    tables_dir = make_tables(edm_accounts=accounts, platform_objects=objects)
    summary = collect_sorted_tuples(
        portfolios.portfolio_split_summary(spark, tables_dir).drop("db_name", "base")
    )
    assert summary[:2] == [
        ("CBEQ", "SKIPPED", 0, 1, 1),
        ("USEQ_CHFS", "CREATED", 0, 2, 1),
    ]
    assert [name for name, _, account_count, *_ in summary if account_count] == [
        "USEQ_Condo",
        "USEQ_Manufactured",
    ]
    assert len(summary) == 8


def test_fanout_decimal_overflow_nulls_only_the_affected_value(spark, make_tables):
    text_fields = {
        "usertxt1": "lender mobile renter condo choice other",
        "usertxt2": "LEND",
    }
    policies = [{"inceptdate": date(2023, 1, 1)}, {"inceptdate": date(2025, 1, 1)}]
    tables_dir = make_tables(
        edm_accounts=[
            make_account(1, "USFF", policies, userid1="HIP 2.0", **text_fields),
            make_account(2, "USFF", usertxt1="lender"),
        ],
        edm_locations=[{"db_name": DATABASE, "accgrpid": 1}] * 60_000,
    )
    rules = "Lender_P HIP2_50 HIP2_75 Manufactured Renters Condo CHFS".split()
    expected = {
        f"USFF_{rule}": (1, 60_000 * 60_001**n, 0, 1) for n, rule in enumerate(rules)
    }
    expected |= {"USFF_Lender_P": (2, 60_000, 1, 1), "USFF_Other": (1, None, 0, 1)}
    actual = portfolios.portfolio_split_fanout(spark, tables_dir).collect()
    assert {row.portname: row[2:] for row in actual} == expected
