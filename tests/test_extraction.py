import csv
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from perilworks.operators.imports import layouts
from perilworks.operators.imports.programs import PROGRAMS
from perilworks.plans import extraction
from tests.support import get_final_plan, collect_sorted_tuples


def make_exposure(location_id: str, **overrides) -> dict:
    amounts = {f"value_{coverage}": Decimal(100) for coverage in "abcd"}
    return (
        {"date_value": "202509", "location_id": location_id, "state": "CA"}
        | amounts
        | overrides
    )


def lookups(*location_ids: str) -> list[dict]:
    association = {
        "lookup": "association",
        "association_name": "BAY ",
        "association_acct_num": "a1",
    }
    elevations = [
        {
            "lookup": "elevation",
            "location_id": location_id,
            "custom_elevation": "-999",
            "lfe_feet": "4",
        }
        for location_id in location_ids
    ]
    return [row | {"date_value": "202509"} for row in [association, *elevations]]


def read_file(store, name: str) -> tuple[list[str], list[dict]]:
    (folder,) = store.folders(f"{name}.tsv")
    headers, records = [], []
    for path in Path(folder).glob("part-*"):
        with path.open(newline="", encoding="utf-8") as file:
            reader = csv.DictReader(file, delimiter="\t")
            headers, records = reader.fieldnames, records + list(reader)
    return headers, records


def test_flood_flag_determines_hurricane_programs(spark, make_tables):
    flags = {"full": "y ", "leak": "N", "blank": "", "unknown": None}
    rows = [
        make_exposure(name, hu_modeled="Y", flood_flag=flag)
        for name, flag in flags.items()
    ]
    rows.append(make_exposure("guam", hu_modeled="Y", flood_flag="Y", state="gu"))
    accounts_df = extraction.import_accounts_hurricane(
        spark, make_tables(exposures=rows)
    )
    assert collect_sorted_tuples(accounts_df, "accntnum", "program", "policytype") == [
        ("blank", "USHU_Leak", 2),
        ("full", "USHU_Full", 2),
        ("full", "USIF_Full", 4),
        ("leak", "USHU_Leak", 2),
    ]


def test_site_deductible_applies_only_when_coverage_deductibles_sum_to_zero(
    spark, make_tables
):
    cases = {"cancel": (5, -5, 0, 0), "own": (5, 0, 0, 0), "unknown": (0, 0, 0, None)}
    rows = [
        make_exposure(name, eq_modeled="Y", eq_deductible=Decimal(77))
        | {
            f"eq_ded_{c}": None if d is None else Decimal(d)
            for c, d in zip("abcd", deductibles)
        }
        for name, deductibles in cases.items()
    ]
    locations_df = extraction.import_locations_perils(
        spark, make_tables(exposures=rows)
    )
    expected = [("cancel", 0, 77), ("own", 5, 0), ("unknown", 0, 0)]
    assert (
        collect_sorted_tuples(locations_df, "locnum", "cv4ded", "siteded") == expected
    )


def test_year_built_is_compared_as_string(spark, make_tables):
    rows = [
        make_exposure(year, eq_modeled="Y", year_built=year)
        for year in ("0", "1800 ", "999", None)
    ]
    locations_df = extraction.import_locations_perils(
        spark, make_tables(exposures=rows)
    )
    expected = [
        (None, None),
        ("0", "12/31/9999"),
        ("1800 ", "12/31/9999"),
        ("999", "12/31/999"),
    ]
    assert collect_sorted_tuples(locations_df, "locnum", "yearbuilt") == expected


def test_wildfire_suppression(spark, make_tables, store):
    eligible_fields = {
        "ff_modeled": "Y",
        "ff_coverage": "Y",
        "property_type": "mobile home",
        "product_type": "01",
        "policy_number": "P1",
        "business_unit": "Prop",
    }
    variants = {
        "eligible": {},
        "client, late": {"business_unit": "CLAY", "effective_date": date(2025, 2, 1)},
        "client, early": {"business_unit": "CLAY", "effective_date": date(2025, 1, 31)},
        "excluded": {"policy_number": "p2 "},
        "no unit": {"business_unit": None},
    }
    tables = make_tables(
        exposures=[make_exposure(n, **eligible_fields | v) for n, v in variants.items()]
    )
    locations_df = extraction.import_locations_wildfire(
        spark, tables, excluded_policies=["P2"]
    )
    assert collect_sorted_tuples(locations_df.filter("wfsuppress = 1"), "locnum") == [
        ("client, late",),
        ("eligible",),
    ]

    options = {"store": store, "programs": ["USWF"], "excluded_policies": ["P2"]}
    extraction.import_files_full_layout(spark, tables, **options)
    _, records = read_file(store, "platform_Modeling_202509_Quarterly_USWF_Location")
    assert {r["LOCNUM"] for r in records if r["WFSUPPRESS"] == "1"} == {
        "client, late",
        "eligible",
    }


def test_blanket_limit_is_counted_once_and_multistory_building_twice(
    spark, make_tables
):
    terms = {
        "product_type": "fb",
        "association_name": "Bay",
        "blanket_limit_type": "Annual Aggregate",
        "blanket_separate": "N",
        "blanket_combined_limit": Decimal(900),
        "policy_premium": Decimal(10),
    }
    rows = [
        make_exposure(name, stories=n, **terms)
        for name, n in (("low", 1), ("tall", 3), ("lost", 1))
    ]
    tables = make_tables(exposures=rows, flood_lookups=lookups("low", "TALL"))
    accounts_df = extraction.import_accounts_flood_commercial(spark, tables)
    assert (
        collect_sorted_tuples(accounts_df, "accntnum", "blanlimamt", "blanpreamt")
        == [("A1", 900, 30)] * 2
    )
    locations_df = extraction.import_locations_flood_commercial(spark, tables)
    assert collect_sorted_tuples(
        locations_df.filter("program LIKE 'USFL%'"), "locnum", "cv4val", "cv6val"
    ) == [
        ("low", 100, 100),
        ("tall", 0, 100),
        ("tall", 100, 1),
    ]


def test_peril_programs_share_one_pruned_scan(spark, data_dir, configure):
    configure(
        {
            "spark.sql.maxMetadataStringLength": "9999",
            "spark.sql.debug.maxToStringFields": "999",
        }
    )
    plan = get_final_plan(extraction.import_locations_perils(spark, data_dir))
    assert plan.count("FileScan") == 1
    assert (
        "Exchange" not in plan
        and "fl_limit_a" not in plan
        and "client_name" not in plan
    )


def test_rerun_overwrites_only_selected_programs(spark, make_tables, store):
    street = 'Mill "B"\tRear\r\nc\\o'
    rows = [make_exposure("L1", eq_modeled="Y", th_modeled="Y", street=street)]
    extraction.data_extraction(spark, make_tables(exposures=rows), store=store)
    manifest_df = extraction.data_extraction(
        spark, make_tables(), store=store, periods=["202509"], programs=["USEQ"]
    )
    assert collect_sorted_tuples(manifest_df, "kind", "row_count") == [
        ("Account", 0),
        ("Location", 0),
    ]
    assert store.read("Modeling_202509_Quarterly_USEQ_Location").isEmpty()
    headers, records = read_file(store, "Modeling_202509_Quarterly_USEQ_Location")
    assert "cv4val" in headers and records == []
    _, (record,) = read_file(store, "Modeling_202509_Quarterly_USOW_Location")
    assert record["streetname"] == street


@pytest.mark.parametrize(
    "options",
    [
        {"programs": ["USXX"]},
        {"programs": []},
        {"periods": []},
        {"periods": ["Q3"]},
        {"cycle_type": ""},
    ],
)
def test_rejects_invalid_parameters(spark, data_dir, store, options):
    with pytest.raises(ValueError):
        extraction.data_extraction(spark, data_dir, store=store, **options)


def test_platform_layout_has_prefixes_constants_and_all_headers(
    spark, make_tables, store
):
    rows = [
        make_exposure(
            "L1", ff_modeled="Y", chimney=2, roof_shape=5, policy_limit=Decimal(9)
        ),
        make_exposure(
            "L2", product_type="EF", association_name="Bay", fl_attachment_a=Decimal(3)
        ),
    ]
    tables = make_tables(exposures=rows, flood_lookups=lookups("L2"))
    extraction.import_files_full_layout(spark, tables, store=store, cedant="C9")
    records = {}
    for program in PROGRAMS:
        for file_type in layouts.FILE_TYPES:
            name = layouts.build_file_name(
                "202509", "Quarterly", program.name, file_type
            )
            headers, records[program.name, file_type] = read_file(
                store, f"platform_{name}"
            )
            assert headers == layouts.platform_headers(program, file_type)
            assert len(set(headers)) == len(headers)
    expected = {
        ("USFF", "Account"): {
            "PARTOF": "9.00",
            "CEDANTID": "C9",
            "POLICYTYPE": "1",
            "PRODID": "",
        },
        ("USFF", "Location"): {
            "EQCV4VAL": "100.00",
            "EQCV4VCUR": "USD",
            "URMCHIMNEY": "2",
        },
        ("USWF", "Location"): {
            "FRSITELIM": "0",
            "WFROOFGEOM": "5",
            "STATE": "",
            "STATECODE": "CA",
        },
        ("USIF_Excess", "Account"): {
            "POLICYNUM": "A1",
            "POLICYTYPE": "4",
            "LOBNAME": "FLD Excess",
        },
        ("USIF_Excess", "Location"): {
            "FLCV4DED": "3.00",
            "BUILDINGELEVATIONMATCH": "13",
        },
    }
    for file_key, expected_fields in expected.items():
        (record,) = records[file_key]
        assert expected_fields.items() <= record.items()


def test_file_names():
    assert (
        layouts.build_file_name("202509", "", "USEQ", "Account")
        == "Modeling_202509_USEQ_Account"
    )
    with_modifier = layouts.build_file_name(
        "202509", "Annual", "USHU", "Location", modifier="Leak"
    )
    assert with_modifier == "Modeling_202509_Annual_USHU_Leak_Location"
