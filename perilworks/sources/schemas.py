"""Declared schemas of the input tables.

Coverages a to d are building, other structures, contents and loss of use. The perils are
earthquake, hurricane, fire following, tornado/hail and flood.
"""

from collections.abc import Iterable

from perilworks.functions.amounts import MONEY_TYPE

COVERAGES = ("a", "b", "c", "d")
PERILS = ("eq", "hu", "ff", "th", "fl")
MODELED_PERILS = ("eq", "hu", "ff", "th")
VALUE_COLUMNS = tuple(f"value_{coverage}" for coverage in COVERAGES)


def limit_columns(peril: str) -> list[str]:
    return [f"{peril}_limit_{coverage}" for coverage in COVERAGES]


def deductible_columns(peril: str) -> list[str]:
    return [f"{peril}_ded_{coverage}" for coverage in COVERAGES]


def _typed_fields(data_type: str, names: str | Iterable[str]) -> str:
    names = names.split() if isinstance(names, str) else names
    return ", ".join(f"{name} {data_type}" for name in names)


def _join_fields(*fields: str) -> str:
    return ", ".join(fields)


def _struct_array_field(name: str, *fields: str) -> str:
    return f"{name} array<struct<{_join_fields(*fields)}>>"


_EXPOSURES = _join_fields(
    _typed_fields(
        "string",
        """location_id date_value policy_number account_number client_name association_name
        product_group_roe qem_product_group product_type business_unit main_bu net_legal_entity
        legal_entity grouped_lob eq_bucket hu_bucket ff_bucket th_bucket fl_bucket fund_indicator
        qs_indicator cr_indicator street city county county_nbr state zipcode geocoding_level""",
    ),
    _typed_fields("double", "latitude longitude floor_area"),
    "year_built string, stories int, property_type string",
    _typed_fields(
        "int",
        """const_code_eq const_code_hu occ_type roof_age roof_covering roof_shape clad_code_eq
        clad_code_hu chimney skylights""",
    ),
    _typed_fields(
        MONEY_TYPE,
        ["policy_limit", "policy_premium", "gross_exposed_limit", *VALUE_COLUMNS],
    ),
    _typed_fields(MONEY_TYPE, [f"limit_{coverage}" for coverage in COVERAGES]),
    *[
        _typed_fields(
            MONEY_TYPE, [*limit_columns(p), *deductible_columns(p), f"{p}_deductible"]
        )
        for p in PERILS
    ],
    _typed_fields(
        MONEY_TYPE,
        """fl_attachment_a fl_attachment_c fl_modeled_tiv blanket_building_limit
        blanket_content_limit blanket_combined_limit sublimit""",
    ),
    _typed_fields(
        "string",
        """eq_modeled hu_modeled ff_modeled th_modeled eq_coverage hu_coverage ff_coverage
        flood_flag other_flood_ind blanket_separate blanket_limit_type blanket_ded_type
        sublimit_type""",
    ),
    _typed_fields("date", "effective_date expiration_date"),
)

_PROFILE = "struct<id int, code string, name string>"
_SETTINGS = _join_fields(
    _typed_fields(
        "string",
        """engine_type engine_version engine_sub_type analysis_type analysis_mode
        analysis_framework peril peril_code sub_peril region region_code loss_amplification
        insurance_type vulnerability_curve""",
    ),
    "is_multi_event boolean",
    _typed_fields(_PROFILE, "model_profile output_profile"),
    f"event_rate_schemes array<{_PROFILE}>",
)

SCHEMAS = {
    "exposures": _EXPOSURES,
    "product_groups": "product_group_roe string, product_group string",
    "flood_lookups": _typed_fields(
        "string",
        """lookup date_value association_name association_acct_num location_id custom_elevation
        lfe_feet""",
    ),
    "edm_accounts": _join_fields(
        "accgrpid bigint",
        _typed_fields("string", "db_name accgrpnum cedantid usertxt1 usertxt2 userid1"),
        _struct_array_field("portfolios", "portacctid bigint, portname string"),
        _struct_array_field(
            "policies",
            "policyid bigint",
            _typed_fields(MONEY_TYPE, "blanlimamt blanpreamt undcovamt blandedamt"),
            "useridtxt1 string, inceptdate date",
            _typed_fields(f"array<{MONEY_TYPE}>", "coverage_limits condition_limits"),
        ),
    ),
    "edm_locations": _join_fields(
        "locid bigint, db_name string, accgrpid bigint, locnum string",
        "address struct<georesolutioncode int, statecode string>",
        _struct_array_field(
            "coverages",
            "coverage string",
            _typed_fields(MONEY_TYPE, "valueamt limitamt deductamt"),
        ),
        _struct_array_field("details", f"peril string, sitededamt {MONEY_TYPE}"),
    ),
    "platform_objects": _join_fields(
        "object_id bigint", _typed_fields("string", "kind db_name name details")
    ),
    "sheet_rows": "configuration_id bigint, sheet string, row_num int, cells string",
    "analyses": _join_fields(
        "analysis_id bigint",
        _typed_fields("string", "app_analysis_id analysis_name edm_name"),
        "is_group boolean, rdm_name string",
        f"settings struct<{_SETTINGS}>, additional_properties string",
        _struct_array_field(
            "regions",
            _typed_fields("string", "framework engine_version sub_region"),
            _typed_fields("int", "rate_scheme_id pet_id periods"),
        ),
        _struct_array_field(
            "stats",
            "perspective string, ep_type string",
            _typed_fields(
                "double",
                """pure_premium total_std_dev cv net_pure_premium activation exhaustion
                total_loss_ratio limit_amount premium net_std_dev exhaust_all_reinstatements""",
            ),
        ),
        _struct_array_field(
            "ep_curves",
            "perspective string, ep_type string",
            _typed_fields("array<double>", "return_periods position_values"),
        ),
    ),
    "losses": _join_fields(
        "row_id bigint, analysis_id bigint, perspective string, loss_table string",
        "event_id bigint, position_value double, peril string, region string, source_id bigint",
        _typed_fields("double", "std_dev_i std_dev_c exp_value rate oep_wuc"),
        "period_id bigint, event_date date, loss_date date, weight double",
    ),
    "cycle_steps": _join_fields(
        "step_id bigint, cycle_id bigint, cycle_name string, cycle_status string",
        "cycle_created_ts timestamp, configuration_id bigint",
        "stage_num int, stage_name string, step_num int, step_name string",
        _struct_array_field(
            "runs",
            "run_num int, status string, started_ts timestamp, completed_ts timestamp",
            "started_by string, error_message string",
        ),
        "batch_id bigint, batch_type string, batch_status string",
        _typed_fields(
            "timestamp", "batch_created_ts batch_submitted_ts batch_completed_ts"
        ),
    ),
    "jobs": _join_fields(
        _typed_fields("bigint", "job_id batch_id job_configuration_id"),
        "workflow_id string, status string, skipped boolean",
        "parent_job_id bigint, last_error string",
        _typed_fields("timestamp", "created_ts submitted_ts completed_ts updated_ts"),
        "config_skipped boolean",
        _typed_fields("bigint", "parent_configuration_id override_configuration_id"),
        "config_data string",
    ),
    "job_tracking": _join_fields(
        "tracking_id bigint, job_id bigint, tracked_ts timestamp",
        _typed_fields("string", "workflow_id job_status tracking_data"),
    ),
    "override_requests": _join_fields(
        "request_id bigint, job_id bigint",
        _typed_fields("string", "action config_data reason"),
    ),
    "platform_references": _join_fields(
        "reference_id bigint",
        _typed_fields("string", "kind name peril_code model_region_code"),
    ),
}
