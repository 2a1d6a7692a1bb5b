"""Regression models that predict job durations and building values from historical data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perilworks.functions.columns import case_when, length_of, alias_columns
from perilworks.functions.json_values import json_fields
from perilworks.functions.text import fold
from perilworks.functions.times import MINUTE, elapsed
from perilworks.operators import regression
from perilworks.operators.workflow.batches import with_batch_type
from perilworks.operators.workflow.statuses import has_status
from perilworks.sources.scratch import materialize

# Hold out one in every N labeled jobs from training for model evaluation.
HOLD_OUT_EVERY = 5


def predict_job_durations(jobs: DataFrame, batches: DataFrame) -> DataFrame:
    """Predict each job's duration in minutes from its batch type and request, alongside actuals."""
    minutes = elapsed("submitted_ts", "completed_ts", MINUTE)
    actual = F.when(has_status("FINISHED") & (minutes > 0), minutes)
    is_held_out = F.col("job_id") % HOLD_OUT_EVERY == 0
    request_fields = json_fields(
        "config_data",
        database="Database",
        portfolio="Portfolio",
        profile="Analysis Profile",
        items="items",
    )
    requests = with_batch_type(jobs, batches).select("*", request_fields)
    features = materialize(
        requests.select(
            "job_id",
            "batch_type",
            *alias_columns(
                role=case_when(
                    [(actual.isNull(), "SCORE"), (is_held_out, "TEST")], "TRAIN"
                ),
                actual_minutes=actual,
                size=length_of(F.from_json("items", "array<string>")) + 1,
            ),
            regression.feature_struct(
                batch_type="batch_type",
                # Use only the peril suffix: the period in the database name changes every cycle.
                peril=F.substring_index("database", "_", -1),
                profile="profile",
                portfolio="portfolio",
            ),
        )
    )
    model = regression.fit(features.filter(F.col("role") == "TRAIN"), "actual_minutes")
    return model.predict(features, "predicted_minutes").drop("size", "traits")


def predict_building_values(exposures: DataFrame, outlier_ratio: float) -> DataFrame:
    """Predict the latest period's building values from earlier periods and flag outliers."""
    is_valid = (
        (F.col("value_a") > 0) & (F.col("floor_area") > 0) & ~F.isnan("floor_area")
    )
    features = exposures.filter(is_valid).select(
        "date_value",
        "location_id",
        "value_a",
        F.col("floor_area").alias("size"),
        regression.feature_struct(
            state=fold("state"),
            property=fold("property_type"),
            decade=F.substring(fold("year_built"), 1, 3),
            stories="stories",
            frame="const_code_eq",
            walls="const_code_hu",
        ),
    )
    latest_period = exposures.agg(F.max("date_value")).first()[0]
    train_df = features.filter(F.col("date_value") < latest_period).select(
        "value_a", "size", "traits"
    )
    model = regression.fit_without_outliers(
        materialize(train_df), "value_a", outlier_ratio
    )
    value = F.col("value_a").cast("double")
    expected = F.col("expected_value")
    is_outlier = (value > expected * outlier_ratio) | (value < expected / outlier_ratio)
    scored = model.predict(
        features.filter(F.col("date_value") == latest_period), "expected_value"
    )
    return scored.select(
        "location_id", "value_a", "expected_value", is_outlier.alias("is_suspect")
    )
