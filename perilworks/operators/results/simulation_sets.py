"""Build simulation sets, which let the platform group analyses with different event catalogues."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perilworks.functions.columns import (
    is_true,
    length_of,
    alias_columns,
    fill_null,
    named_struct,
)
from perilworks.operators.platform.inventory import get_objects_by_kind
from perilworks.operators.relational import join_lookup
from perilworks.operators.workbooks.sheets import WORKBOOK_ID

GROUP_KEY = [WORKBOOK_ID, "row_num"]
PERIOD_BASED = "PLT"

_CODE_COLUMNS = ("model_region_code", "peril_code", "region_code")
_SET_FIELDS = ("scheme_id", "set_id", "periods")
_PROPERTIES_SCHEMA = (
    "array<struct<key string, properties array<struct<id string, value string>>>>"
)


def scheme_id() -> Column:
    """Extract the event rate scheme ID, which group and single analyses store differently."""

    def get_first_property(key: str) -> Column:
        entries = F.from_json("additional_properties", _PROPERTIES_SCHEMA)
        first_entry = F.get(F.filter(entries, lambda entry: entry["key"] == key), 0)
        return F.get(first_entry["properties"], 0)

    group_scheme_id = F.get_json_object(
        get_first_property("eventRateSchemes")["value"], "$.eventRateSchemeId"
    )
    single_scheme_id = get_first_property("eventRateSchemeId")["id"]
    return (
        F.when(F.col("is_group"), group_scheme_id)
        .otherwise(single_scheme_id)
        .try_cast("bigint")
    )


def check_simulation_set_required(groups: DataFrame, analyses: DataFrame) -> DataFrame:
    """Flag the groups that require a simulation set.

    A set is required if the analyses in ``member_ids`` have at least one region and either
    include period losses or use multiple event rate schemes for the same model.
    """
    is_period_based = is_true(
        F.col("settings.analysis_framework") == PERIOD_BASED
    ) | is_true(F.array_contains("regions.framework", PERIOD_BASED))
    analysis_metadata = analyses.select(
        "analysis_id",
        *alias_columns(
            model=F.struct(*_analysis_codes()),
            scheme=scheme_id(),
            is_period_based=is_period_based,
            regions=length_of("regions.framework"),
        ),
    )
    members = groups.withColumn("analysis_id", F.explode("member_ids")).join(
        analysis_metadata, "analysis_id"
    )

    def count_distinct_with_scheme(*fields: str) -> Column:
        return F.size(
            F.collect_set(F.when(F.col("scheme").isNotNull(), F.struct(*fields)))
        )

    has_plt = F.bool_or("is_period_based")
    has_mixed_rates = count_distinct_with_scheme(
        "model", "scheme"
    ) > count_distinct_with_scheme("model")
    return members.groupBy(*GROUP_KEY, "group_name", "member_ids").agg(
        *alias_columns(
            scheme_ids=F.sort_array(F.collect_set("scheme")),
            region_count=F.sum("regions"),
            has_plt=has_plt,
            mixed_rates=has_mixed_rates,
            needed=(F.sum("regions") > 0) & (has_plt | has_mixed_rates),
        )
    )


def resolve_regions(analyses: DataFrame, platform_objects: DataFrame) -> DataFrame:
    """Return one row per analysis region with its codes, simulation set and model version."""
    defaults = dict.fromkeys(("framework", "engine_version", "sub_region"), "")
    defaults |= dict.fromkeys(("rate_scheme_id", "pet_id", "periods"), 0)
    regions = (
        analyses.select(
            "analysis_id",
            *_analysis_codes(),
            scheme_id().alias("own_scheme"),
            "regions",
        )
        .select("*", F.posexplode("regions").alias("index", "region"))
        .withColumns(
            {
                name: fill_null(f"region.{name}", default)
                for name, default in defaults.items()
            }
        )
    )
    for apply_lookup in (
        _with_period_table_codes,
        _with_simulation_set,
        _with_model_version,
    ):
        regions = apply_lookup(regions, platform_objects)
    derived_columns = {
        "position": F.col("index") + 1,
        "model_region_code": F.concat("sub_region", "peril_code"),
    }
    return regions.withColumns(derived_columns).select(
        "analysis_id",
        "position",
        "framework",
        "engine_version",
        *_CODE_COLUMNS,
        "model_version",
        "set.*",
    )


def build_simulation_sets(requirements: DataFrame, regions: DataFrame) -> DataFrame:
    """Build the required simulation sets, deduplicating regions and merging engine versions."""
    members = requirements.filter(F.col("needed")).select(
        *GROUP_KEY, F.posexplode("member_ids").alias("member", "analysis_id")
    )
    period_table = F.when(F.col("framework") == PERIOD_BASED, F.col("set_id"))
    first_seen = F.min_by(
        F.struct("model_version", *_SET_FIELDS), F.struct("member", "position")
    )
    deduplicated = (
        members.join(regions, "analysis_id")
        .groupBy(
            *GROUP_KEY,
            *_CODE_COLUMNS,
            "engine_version",
            period_table.alias("period_table"),
        )
        .agg(first_seen.alias("first"))
        .select(*GROUP_KEY, *_CODE_COLUMNS, "engine_version", "first.*")
    )
    versions = F.array_join(
        F.sort_array(F.collect_set("engine_version"), asc=False), ","
    )
    grouped = deduplicated.groupBy(
        *GROUP_KEY, *_CODE_COLUMNS, "model_version", *_SET_FIELDS
    )
    return grouped.agg(versions.alias("engine_versions"))


def _analysis_codes() -> list[Column]:
    return [
        fill_null(f"settings.{code}", "").alias(code)
        for code in ("peril_code", "region_code")
    ]


def _to_bigint_or_zero(column_name: str) -> Column:
    return fill_null(F.col(column_name).try_cast("bigint"), 0)


def _get_earliest_per_key(
    objects: DataFrame, keys: dict[str, Column | str], **values: Column
) -> DataFrame:
    """Build a lookup table from the oldest object (lowest ``object_id``) for each key."""
    aggregations = {
        name: F.min_by(value, "object_id") for name, value in values.items()
    }
    return objects.groupBy(*alias_columns(**keys)).agg(*alias_columns(**aggregations))


def _with_period_table_codes(
    regions: DataFrame, platform_objects: DataFrame
) -> DataFrame:
    """Override the codes of period-based regions with those of their period event table.

    The table's model region code is the region code followed by a two-character peril code.
    """
    period_tables = get_objects_by_kind(
        platform_objects, "pet", id="id", code="modelRegionCode"
    )
    code_lookup = _get_earliest_per_key(
        period_tables,
        {"pet_id": _to_bigint_or_zero("id")},
        pet_code=fill_null("code", ""),
    )
    code = F.col("pet_code")
    should_override = (F.col("framework") == PERIOD_BASED) & code.isNotNull()

    def extract_code_part(group_index: int, fallback_column: str) -> Column:
        part = F.regexp_extract(code, r"(?s)\A(.*)(..)\z", group_index)
        return F.when(should_override, part).otherwise(F.col(fallback_column))

    return (
        join_lookup(regions, code_lookup, ["pet_id"])
        .withColumn("region_code", extract_code_part(1, "region_code"))
        .withColumn("peril_code", extract_code_part(2, "peril_code"))
        .withColumn("model_code", F.concat("region_code", "peril_code"))
    )


def _with_simulation_set(regions: DataFrame, platform_objects: DataFrame) -> DataFrame:
    """Add the ``set`` column with each region's simulation set.

    Look up the set by the region's rate scheme, or by the analysis's if the region has none.
    If neither has a scheme, use the latest set for the model and engine version.
    Period-based regions use their period event table instead.
    """
    simulation_sets = get_objects_by_kind(
        platform_objects,
        "simulation_set",
        scheme_id="eventRateSchemeId",
        set_id="id",
        periods="defaultPeriods",
        code="modelRegionCode",
        engines="rlVersion",
    ).withColumn(
        "set", named_struct(**{name: _to_bigint_or_zero(name) for name in _SET_FIELDS})
    )
    scheme_lookup = _get_earliest_per_key(
        simulation_sets, {"scheme": "set.scheme_id"}, by_scheme=F.col("set")
    )
    engine_lookup = (
        simulation_sets.withColumn(
            "engine", F.explode(F.split(fill_null("engines", ""), ","))
        )
        .groupBy(
            *alias_columns(
                model_code=fill_null("code", ""), engine_version=F.trim("engine")
            )
        )
        .agg(
            F.max_by("set", F.struct("set.set_id", -F.col("object_id"))).alias(
                "by_engine"
            )
        )
    )
    schemes = [
        F.when(F.col(name) > 0, F.col(name))
        for name in ("rate_scheme_id", "own_scheme")
    ]
    joined = join_lookup(
        regions.withColumn("scheme", F.coalesce(*schemes)), scheme_lookup, ["scheme"]
    )
    joined = join_lookup(joined, engine_lookup, ["model_code", "engine_version"])

    def build_set_struct(*values: Column | int) -> Column:
        return named_struct(
            **{n: F.lit(v).cast("bigint") for n, v in zip(_SET_FIELDS, values)}
        )

    matched_set = F.when(F.col("scheme").isNull(), F.col("by_engine")).otherwise(
        F.col("by_scheme")
    )
    resolved_set = F.when(
        F.col("framework") == PERIOD_BASED,
        build_set_struct(0, F.col("pet_id"), F.col("periods")),
    ).otherwise(
        F.coalesce(matched_set, build_set_struct(F.col("rate_scheme_id"), 0, 0))
    )
    return joined.withColumn("set", resolved_set)


def _with_model_version(regions: DataFrame, platform_objects: DataFrame) -> DataFrame:
    """Add ``model_version``, looked up by engine version and model code.

    Fall back to a lookup by engine version alone, then to the engine's version number.
    """
    versions = get_objects_by_kind(
        platform_objects,
        "model_version",
        code="modelRegionCode",
        version="modelVersion",
    )
    version = fill_null("version", "")
    model_keys = {"engine_version": "name", "model_code": fill_null("code", "")}
    engine_keys = {"engine_version": "name"}
    joined = join_lookup(
        regions,
        _get_earliest_per_key(versions, model_keys, for_model=version),
        list(model_keys),
    )
    joined = join_lookup(
        joined,
        _get_earliest_per_key(versions, engine_keys, for_engine=version),
        list(engine_keys),
    )
    engine_version_number = F.regexp_replace(
        F.regexp_replace("engine_version", "HDv", ""), "RL", ""
    )
    return joined.withColumn(
        "model_version", F.coalesce("for_model", "for_engine", engine_version_number)
    )
