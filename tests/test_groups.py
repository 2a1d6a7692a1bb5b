"""Test analysis groups, simulation sets and exports against hand-calculated results."""

import json

import pytest

from perilworks.plans import delivery, groups, workbooks
from tests.support import sheet, collect_sorted_tuples


def make_analysis(
    analysis_id: int, name: str, rate_scheme_id: int | None, *regions: dict, **overrides
) -> dict:
    properties = [{"key": "eventRateSchemeId", "properties": [{"id": rate_scheme_id}]}]
    row = {
        "analysis_id": analysis_id,
        "analysis_name": name,
        "edm_name": "DB",
        "is_group": False,
    }
    row |= {
        "settings": {"peril_code": "WS", "region_code": "NA"},
        "regions": list(regions),
    }
    return row | {"additional_properties": json.dumps(properties)} | overrides


def make_region(engine_version: str, sub_region: str = "FL", **overrides) -> dict:
    return {
        "framework": "ELT",
        "engine_version": engine_version,
        "sub_region": sub_region,
    } | overrides


@pytest.fixture(scope="module")
def platform(make_tables) -> str:
    simulation_defaults = {
        "modelRegionCode": "NAWS",
        "rlVersion": "RL22 , RL23",
        "defaultPeriods": 100,
    }
    objects = [
        (
            "simulation_set",
            "first",
            simulation_defaults | {"id": 11, "eventRateSchemeId": 1},
        ),
        (
            "simulation_set",
            "second",
            simulation_defaults | {"id": 12, "eventRateSchemeId": 2},
        ),
        ("pet", "pet", {"id": 5, "modelRegionCode": "EUFL"}),
        ("model_version", "RL22", {"modelRegionCode": "NAWS", "modelVersion": "9"}),
        ("model_version", "RL23", {"modelRegionCode": "other", "modelVersion": "9"}),
    ]
    members = {"mixed": ["A", "B", "A", "gone"], "top": ["mixed", "A"], "odd": ["twin"]}
    members |= {"periods": ["C"], "none": ["gone"]}
    grouping_rows = [
        {"Group_Name": name} | {f"Item{n}": item for n, item in enumerate(items, 1)}
        for name, items in members.items()
    ]
    analysis_row = {
        "Analysis Name": "A",
        "Reinsurance Treaty 1": "T",
        "Reinsurance Treaty 3": "T",
    }
    analysis_rows = [
        analysis_row | {"Database": name, "Reinsurance Treaty 2": "t"}
        for name in ("OLD", "DB", "DB")
    ]
    treaty_rows = [
        {"Treaty Name": "T", "Type": treaty_type, "Occurrence Limit": 9}
        for treaty_type in "XY"
    ]
    loss_records = [
        (1, 7, 999.0, 0.5),
        (1, 7, 10.0, 0.5),
        (2, 7, 4.0, None),
        (2, None, 1.0, 1.0),
    ]
    loss_columns = ("analysis_id", "event_id", "position_value", "rate")
    export_config = {"rdm_name": "R", "analysis_names": ["A", "A", "a", None]}
    return make_tables(
        analyses=[
            make_analysis(
                1, "A", 1, make_region("RL22"), make_region("RL23"), rdm_name="R"
            ),
            make_analysis(
                2,
                "B",
                2,
                make_region("RL22"),
                make_region("RL22", "TX", rate_scheme_id=77),
            ),
            make_analysis(
                3,
                "C",
                None,
                make_region("RL23"),
                make_region("HDv2", framework="PLT", pet_id=5),
            ),
            make_analysis(4, "A", 3, edm_name="OLD", rdm_name="R"),
            *[
                make_analysis(5, "twin", None),
                make_analysis(6, "twin", None, rdm_name="R"),
            ],
            make_analysis(7, "none", None, is_group=True, rdm_name="R"),
        ],
        platform_objects=[
            {
                "object_id": object_id,
                "kind": kind,
                "name": name,
                "details": json.dumps(details),
            }
            for object_id, (kind, name, details) in enumerate(objects)
        ],
        sheet_rows=[
            *sheet("Groupings", *grouping_rows),
            *sheet("Analysis Table", *analysis_rows),
            *sheet("Reinsurance Treaties", *treaty_rows),
            *sheet(
                "Metadata",
                *[{"Key": "Export RDM Name", "Value": name} for name in "QR"],
            ),
        ],
        losses=[
            dict(
                zip(loss_columns, record),
                row_id=row_id,
                loss_table="ELT",
                perspective="GR",
            )
            for row_id, record in enumerate(loss_records)
        ],
        cycle_steps=[{"batch_id": 1, "batch_type": "Export to RDM"}],
        jobs=[
            {
                "job_id": 1,
                "batch_id": 1,
                "skipped": True,
                "config_data": json.dumps(export_config),
            }
        ],
    )


def test_members_resolve_within_their_configured_database(spark, platform):
    assert collect_sorted_tuples(
        groups.grouping_precheck(spark, platform).drop("configuration_id")
    ) == [
        (2, "mixed", [1, 2], ["gone"], [], "WARNING", False),
        (3, "top", [1], ["mixed"], [], "WARNING", False),
        (4, "odd", [], [], ["twin"], "AMBIGUOUS", False),
        (5, "periods", [3], [], [], "READY", False),
        (6, "none", [], ["gone"], [], "NO_MEMBERS", True),
    ]


def test_group_losses_deduplicate_members_and_use_latest_loss_record(spark, platform):
    assert collect_sorted_tuples(groups.group_event_losses(spark, platform)) == [
        (1, "mixed", "GR", 7, 2, 14.0, 5.0),
        (1, "top", "GR", 7, 2, 14.0, 5.0),
    ]


def test_mixed_rate_schemes_or_plt_regions_require_simulation_set(spark, platform):
    assert collect_sorted_tuples(groups.simulation_set_need(spark, platform)) == [
        (1, 2, "mixed", [1, 2], 4, False, True, True),
        (1, 3, "top", [1], 2, False, False, False),
        (1, 5, "periods", [], 2, True, False, True),
    ]


def test_regions_without_rate_scheme_fall_back_to_highest_matching_simulation_set(
    spark, platform
):
    assert collect_sorted_tuples(groups.simulation_set_regions(spark, platform)) == [
        (1, 1, "ELT", "RL22", "FLWS", "WS", "NA", "9", 1, 11, 100),
        (1, 2, "ELT", "RL23", "FLWS", "WS", "NA", "9", 1, 11, 100),
        (2, 1, "ELT", "RL22", "FLWS", "WS", "NA", "9", 2, 12, 100),
        (2, 2, "ELT", "RL22", "TXWS", "WS", "NA", "9", 77, 0, 0),
        (3, 1, "ELT", "RL23", "FLWS", "WS", "NA", "9", 2, 12, 100),
        (3, 2, "PLT", "HDv2", "FLFL", "FL", "EU", "2", 0, 5, 0),
    ]


def test_simulation_set_keeps_first_row_per_region_and_merges_engine_versions(
    spark, platform
):
    assert collect_sorted_tuples(groups.simulation_set_build(spark, platform)) == [
        (1, 2, "FLWS", "WS", "NA", "9", 1, 11, 100, "RL23,RL22"),
        (1, 2, "TXWS", "WS", "NA", "9", 77, 0, 0, "RL22"),
        (1, 5, "FLFL", "FL", "EU", "2", 0, 5, 0, "HDv2"),
        (1, 5, "FLWS", "WS", "NA", "9", 2, 12, 100, "RL23"),
    ]


def test_treaties_are_deduplicated_per_analysis_and_use_last_definition(
    spark, platform
):
    assert collect_sorted_tuples(workbooks.treaty_database_pairs(spark, platform)) == [
        (1, "T", "DB", 1, 2, "Y", 9),
        (1, "T", "OLD", 2, 1, "Y", 9),
    ]


def test_export_list_keeps_duplicates_and_orders_analyses_before_groups(
    spark, platform
):
    assert collect_sorted_tuples(delivery.export_list(spark, platform))[:4] == [
        *[
            (1, position, "A", position == 1, False, "DB", "R")
            for position in (1, 2, 3)
        ],
        (1, 4, "mixed", False, True, None, "R"),
    ]


def test_rdm_contents_are_listed_and_verified_by_exact_name(spark, platform):
    contents_df = delivery.export_contents(spark, platform)
    assert collect_sorted_tuples(contents_df, "position", "analysis_id") == [
        (1, 1),
        (2, 4),
        (3, 6),
        (4, 7),
    ]
    assert collect_sorted_tuples(delivery.export_verify(spark, platform)) == [
        (1, "A", "R", "MATCHED", 2, False),
        (1, "a", "R", "MISSING", 0, None),
        (1, "none", "R", "EXTRA", 1, True),
        (1, "twin", "R", "EXTRA", 1, False),
    ]
