"""Multiplicative regression models for a positive target: a base value times one factor per feature.

Input rows have ``traits``, a struct of categorical string features such as state, and a positive
``size`` that scales the target by a learned exponent. The model is fitted in log space by
backfitting: each feature in turn is fitted to the mean residual of the others. Factors are stored
in a DataFrame and joined at prediction time, so features may have any cardinality.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perilworks.functions.columns import (
    ColumnOrName,
    column,
    alias_columns,
    fill_null,
    named_struct,
)
from perilworks.operators.relational import join_lookup
from perilworks.sources.scratch import materialize

# Regularization: shrinks each factor towards 1 about as much as this many zero-effect rows would.
SHRINKAGE = 0.2
# Stop once a sweep over all features reduces the squared error by less than this fraction.
MIN_GAIN = 0.05
# Round coefficients so that predictions do not depend on task completion order.
DECIMALS = 6
_NEGLIGIBLE_ERROR = 1e-4
_LOG_BOUND = 100.0
# Both columns are regressed on the features; the size exponent is the slope between their residuals.
_LOG_COLUMNS = ("log_amount", "log_size")


def feature_struct(**features: ColumnOrName) -> Column:
    """Build the ``traits`` struct, ideally ordered coarse to fine. Null is its own category."""
    string_cols = {
        name: column(value).cast("string") for name, value in features.items()
    }
    return named_struct(**string_cols).alias("traits")


@dataclass(frozen=True)
class FactorModel:
    """A model fitted on ``n_rows`` rows.

    ``factors`` holds a ``log_factor`` for each ``trait`` and ``value`` seen in training.
    """

    log_base: float
    size_power: float
    factors: DataFrame
    n_rows: int

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a prediction column that is positive and finite, even for unseen categories."""
        df = df.withColumn(output_col, _log_size() * self.size_power + self.log_base)
        for feature in _get_feature_names(df):
            feature_factors = (
                self.factors.filter(F.col("trait") == feature)
                .drop("trait")
                .toDF("_value", "_log")
            )
            keyed = df.withColumn("_value", F.col("traits")[feature])
            df = join_lookup(keyed, feature_factors, ["_value"])
            df = df.withColumn(
                output_col, F.col(output_col) + fill_null("_log", 0.0)
            ).drop("_value", "_log")
        return df.withColumn(output_col, F.exp(_clip_log(F.col(output_col))))


def fit(train_df: DataFrame, target_col: str, max_sweeps: int = 20) -> FactorModel:
    """Fit a model of ``target_col`` on ``traits`` and ``size``, scanning the input only once."""
    features = _get_feature_names(train_df)
    stats = _aggregate_sufficient_stats(train_df, target_col)
    n_rows, *means = stats.agg(
        fill_null(F.sum("rows"), 0), *map(_weighted_mean, _LOG_COLUMNS)
    ).first()
    stats = stats.withColumns(
        {log_col: F.col(log_col) - mean for log_col, mean in zip(_LOG_COLUMNS, means)}
        | {
            f"{feature}_{log_col}": F.lit(0.0)
            for feature in features
            for log_col in _LOG_COLUMNS
        }
    )
    error = math.inf
    for _ in range(max_sweeps):
        for feature in features:
            stats = materialize(_refit_feature(stats, feature))
        previous_error, (size_power, error) = error, _compute_slope_and_error(stats)
        if (
            error >= (1 - MIN_GAIN) * previous_error
            or error <= _NEGLIGIBLE_ERROR * n_rows
        ):
            break

    def build_factor(feature: str) -> Column:
        log_factor = F.col(f"{feature}_log_amount") - size_power * F.col(
            f"{feature}_log_size"
        )
        value = F.col("traits")[feature]
        return named_struct(
            trait=F.lit(feature), value=value, log_factor=F.round(log_factor, DECIMALS)
        )

    factors = materialize(
        stats.select(F.inline(F.array(*map(build_factor, features)))).distinct()
    )
    return FactorModel(
        round(means[0] - size_power * means[1], DECIMALS), size_power, factors, n_rows
    )


def fit_without_outliers(
    train_df: DataFrame, target_col: str, max_ratio: float
) -> FactorModel:
    """Fit a rough model, then refit on the rows within a factor of ``max_ratio`` of its predictions."""
    initial_model = fit(train_df, target_col, max_sweeps=1)
    is_inlier = F.abs(F.log(F.col(target_col) / F.col("_expected"))) <= math.log(
        max_ratio
    )
    refitted_model = fit(
        initial_model.predict(train_df, "_expected").filter(is_inlier), target_col
    )
    return refitted_model if refitted_model.n_rows else initial_model


def _aggregate_sufficient_stats(train_df: DataFrame, target_col: str) -> DataFrame:
    """Compute the row count and log-space means, variances and covariance per feature combination."""
    log_df = train_df.select(
        "traits", *alias_columns(log_amount=F.log(target_col), log_size=_log_size())
    )
    aggregates = alias_columns(
        rows=F.count("*"),
        **{log_col: F.avg(log_col) for log_col in _LOG_COLUMNS},
        amount_variance=F.var_pop("log_amount"),
        size_variance=F.var_pop("log_size"),
        covariance=F.covar_pop(*_LOG_COLUMNS),
    )
    return materialize(log_df.groupBy("traits").agg(*aggregates))


def _refit_feature(stats: DataFrame, feature: str) -> DataFrame:
    """Add a feature's effect back to the residuals, then subtract their new mean per category."""
    effect_cols = {log_col: f"{feature}_{log_col}" for log_col in _LOG_COLUMNS}
    partial_residuals = stats.withColumns(
        {
            log_col: F.col(log_col) + F.col(effect)
            for log_col, effect in effect_cols.items()
        }
        | {"value": F.col("traits")[feature]}
    ).drop(*effect_cols.values())
    means = [
        _weighted_mean(log_col, SHRINKAGE).alias(effect)
        for log_col, effect in effect_cols.items()
    ]
    refitted = join_lookup(
        partial_residuals,
        partial_residuals.groupBy("value").agg(*means),
        ["value"],
        "inner",
    )
    return refitted.withColumns(
        {
            log_col: F.col(log_col) - F.col(effect)
            for log_col, effect in effect_cols.items()
        }
    )


def _compute_slope_and_error(stats: DataFrame) -> tuple[float, float]:
    def sum_products(cov_col: str, x_col: str, y_col: str) -> Column:
        return fill_null(
            F.sum(F.col("rows") * (F.col(cov_col) + F.col(x_col) * F.col(y_col))), 0.0
        )

    target_sum_sq, size_sum_sq, cross_sum = stats.agg(
        sum_products("amount_variance", "log_amount", "log_amount"),
        sum_products("size_variance", "log_size", "log_size"),
        sum_products("covariance", *_LOG_COLUMNS),
    ).first()
    slope = round(cross_sum / (size_sum_sq + SHRINKAGE), DECIMALS)
    return slope, target_sum_sq - 2 * slope * cross_sum + slope**2 * size_sum_sq


def _weighted_mean(value: str, extra_rows: float = 0.0) -> Column:
    weighted_sum = F.sum(F.col("rows") * F.col(value))
    return fill_null(F.try_divide(weighted_sum, F.sum("rows") + extra_rows), 0.0)


def _get_feature_names(df: DataFrame) -> list[str]:
    return df.schema["traits"].dataType.names


def _log_size() -> Column:
    return _clip_log(F.log("size"))


def _clip_log(log_value: Column) -> Column:
    return F.greatest(F.least(log_value, F.lit(_LOG_BOUND)), F.lit(-_LOG_BOUND))
