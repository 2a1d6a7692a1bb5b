"""Test import rows and control totals against hand-calculated values for a few buildings."""

import pytest

from perilworks.plans import audit, extraction, reconciliation, totals
from tests.support import sheet, collect_sorted_tuples

DATABASE = "RM_EDM_202509_Quarterly_USFL"
BLANKET_POLICY_FIELDS = {
    "product_type": "fb ",
    "association_name": "Pier",
    "blanket_limit_type": "Annual Aggregate",
    "blanket_separate": "N",
    "blanket_combined_limit": 5000,
    "blanket_ded_type": "Per Occurrence",
    "sublimit_type": "Policy Level Per Occurrence",
    "sublimit": 700,
}


def make_building(location_id: str | None, **overrides) -> dict:
    """Build an exposure row with default totals: value 400, limit 200, deductible 4, premium 10."""
    amounts = {"value": 100, "fl_limit": 50, "fl_ded": 1}
    row = {
        f"{prefix}_{coverage}": amount
        for prefix, amount in amounts.items()
        for coverage in "abcd"
    }
    row |= {
        "policy_premium": 10,
        "policy_limit": 300,
        "fl_modeled_tiv": 90,
        "fl_deductible": 25,
    }
    row |= {"fl_attachment_a": 20, "fl_attachment_c": 3, "stories": 1}
    return row | {"date_value": "202509", "location_id": location_id} | overrides


def make_account(number: int, *portnames: str, **policy) -> dict:
    portfolios = [{"portacctid": number, "portname": name} for name in portnames]
    row = {"db_name": DATABASE, "accgrpid": number, "portfolios": portfolios}
    return row | {"policies": [{"blanlimamt": 100, "blanpreamt": 10} | policy] * 2}


def location(
    number: int, locnum: str, resolution_code: int | None, **overrides
) -> dict:
    row = {"db_name": DATABASE, "accgrpid": number, "locnum": locnum}
    row["coverages"] = [{"valueamt": 400, "limitamt": 200, "deductamt": 4}]
    row["details"] = [
        {"peril": "hu", "sitededamt": 5},
        {"peril": "fl", "sitededamt": 900},
    ]
    return row | {"address": {"georesolutioncode": resolution_code}} | overrides


@pytest.fixture(scope="module")
def book(make_tables) -> str:
    lender_fields = {"other_flood_ind": "y", "qem_product_group": "Lender Placed"}
    caribbean_fields = {
        "state": "pr ",
        "eq_coverage": "Y",
        "hu_coverage": "Y",
        "main_bu": "Lend",
    }
    exposures = [
        make_building("C1", **BLANKET_POLICY_FIELDS),
        make_building(
            "C2",
            **BLANKET_POLICY_FIELDS | {"association_name": "PIER ", "value_b": None},
        ),
        make_building("C3", **BLANKET_POLICY_FIELDS | {"association_name": "Unlisted"}),
        make_building("E1", product_type="EF", association_name="Pier", stories=2),
        make_building("E2", product_type="EG"),
        make_building(
            "O1",
            **lender_fields,
            **caribbean_fields,
            eq_bucket="tovan lend",
            hu_bucket="null ",
        ),
        *[
            make_building(
                "O2", **lender_fields, state="GU", main_bu="clay", fl_deductible=None
            )
        ]
        * 2,
        make_building(None, other_flood_ind="Y", fl_attachment_a=None, fl_ded_a=-3),
    ]
    lookups = [
        {
            "lookup": "association",
            "association_name": "pier",
            "association_acct_num": "7",
        }
    ]
    lookups += [
        {"lookup": "elevation", "location_id": loc_id}
        for loc_id in ("C1", "C3", "E1", "e1 ")
    ]
    mapping = {
        "ExposureGroup": "USFL_OTHER_LENDER PLACED",
        "Portname": "USFL_Other_Clay",
    }
    return make_tables(
        exposures=exposures,
        flood_lookups=[row | {"date_value": "202509"} for row in lookups],
        edm_accounts=[
            make_account(
                1,
                "USFL_Commercial",
                coverage_limits=[7, 8],
                condition_limits=[350, None],
            ),
            make_account(2, "A clay", "CLAY B"),
        ],
        edm_locations=[
            *[location(1, "C1", 1), location(1, "c1 ", 1), location(1, "C2", 0)],
            *[location(1, "C3", 1, address=None), location(2, "O2", None)],
        ],
        sheet_rows=sheet("ExposureGroup <-> Portname", mapping),
    )


def collect_totals(df) -> dict[str, tuple]:
    return {row[1]: row[2:] for row in df.collect()}


def test_caribbean_accounts_require_valid_bucket_and_use_first_matching_lob(
    spark, book
):
    accounts_df = extraction.import_accounts_caribbean(spark, book)
    actual = collect_sorted_tuples(
        accounts_df, "program", "accntnum", "lobname", "policytype", "userdef1"
    )
    assert actual == [("CBEQ", "O1", "Tovan Bank", 1, "tovan lend")]


def test_other_flood_accounts_fall_back_to_building_deductible(spark, book):
    accounts_df = extraction.import_accounts_flood_other(spark, book).filter(
        "policytype = 4"
    )
    assert collect_sorted_tuples(
        accounts_df, "accntnum", "lobname", "undcovamt", "blandedamt", "blanlimamt"
    ) == [
        (None, "FLD Other", None, 25, 90),
        ("O1", "FLD Other CB", 20, 25, 90),
        *[("O2", "FLD Other Clay", 20, 1, 90)] * 2,
    ]


def test_other_flood_locations_add_attachment_and_zero_out_offsetting_deductibles(
    spark, book
):
    locations_df = extraction.import_locations_flood_other(spark, book).filter(
        "program = 'USFL_Other'"
    )
    assert collect_sorted_tuples(
        locations_df, "locnum", "cntrycode", "cv4val", "cv4ded", "cv5ded", "siteded"
    ) == [
        (None, "USA", None, 0, 0, 0),
        ("O1", "PRI", 120, 1, 1, 0),
        *[("O2", "USA", 120, 1, 1, 0)] * 2,
    ]


def test_commercial_blanket_terms_count_once_and_only_for_listed_associations(
    spark, book
):
    assert collect_totals(totals.working_totals_flood_commercial(spark, book)) == {
        "USFL_COMMERCIAL": (2, 30, 0, 25, 5000, 700, 3, 800, 600, 12)
    }


def test_policy_count_uses_associations_for_excess_and_rows_for_other_flood(
    spark, book
):
    assert collect_totals(totals.working_totals_flood_excess_other(spark, book)) == {
        "USFL_EXCESS": (1, 20, 0, 0, 600, 0, 2, 800, 400, 46),
        "USFL_OTHER_OTHER_CB": (3, 30, 60, 27, 270, 0, 3, 1260, 600, 12),
        "USFL_OTHER_": (1, 10, None, 25, 90, 0, 1, None, 200, 0),
    }


def test_import_totals_fan_out_on_duplicate_ids_and_apply_lookups(spark, book):
    assert collect_totals(totals.import_totals_flood(spark, book)) == {
        "USFL_COMMERCIAL": (1, 20, 0, 25, 5000, 700, 1, 400, 200, 4),
        "USFL_EXCESS": (1, 10, 0, 0, 300, 0, 1, 802, 400, 46),
        "USFL_OTHER_OTHER_CB": (1, 10, 20, 25, 90, 0, 1, 420, 200, 4),
        "USFL_OTHER_LENDER PLACED": (4, 40, 80, 4, 360, 0, 1, 1680, 800, 16),
        "USFL_OTHER_": (1, 10, None, 25, 90, 0, 0, None, None, None),
    }


def test_lookup_gaps_report_missing_null_and_duplicate_keys(spark, book):
    assert collect_sorted_tuples(
        audit.exposure_lookup_gaps(spark, book).drop("date_value")
    ) == [
        ("association", None, 0, 1, 400),
        ("association", "UNLISTED", 0, 1, 400),
        ("elevation", "C2", 0, 1, 300),
        ("elevation", "E1", 2, 1, 400),
        ("elevation", "E2", 0, 1, 400),
        ("product", None, 0, 9, 3500),
    ]


def test_edm_flood_totals_merge_client_portfolios_and_add_commercial_terms(spark, book):
    assert collect_totals(totals.edm_totals_flood(spark, book)) == {
        "USFL_Commercial": (1, 20, 0, 0, 430, 700, 3, 4, 1600, 800, 36),
        "USFL_Other_Clay": (1, 40, 0, 0, 400, 0, 1, 2, 800, 400, 8),
    }


def test_geocoding_summary_counts_base_portfolio_locations_with_an_address(spark, book):
    assert collect_sorted_tuples(
        totals.geocoding_summary(spark, book).drop("db_name")
    ) == [
        ("USFL_Commercial", 0, "Null", 1, 200, 400),
        ("USFL_Commercial", 1, "Coordinate", 1, 400, 800),
    ]


def test_import_and_edm_totals_join_on_mapped_portfolio_name(spark, book):
    comparison_df = reconciliation.import_edm_reconcile(spark, book)
    assert collect_sorted_tuples(
        comparison_df.filter("attribute = 'policy_count'").drop("attribute")
    ) == [
        ("USFL_COMMERCIAL", 1, 1, 0, "MATCH"),
        ("USFL_EXCESS", 1, None, None, "MISSING"),
        ("USFL_OTHER_", 1, None, None, "MISSING"),
        ("USFL_OTHER_CLAY", 4, 1, -3, "MISMATCH"),
        ("USFL_OTHER_OTHER_CB", 1, None, None, "MISSING"),
    ]
    assert comparison_df.count() == 5 * 10
