"""Forecast an institution's complaints from its earlier quarters.

A history of a few quarters is too short for a per-institution model, so one model is pooled over all institutions. It
is fitted on a log scale by predicting the last quarter of each history from the preceding ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    element_at,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    shiftright,
    sort_array,
    struct,
    when,
)

from bankweave.domain import PUBLISHED_FILES, quarter_number
from bankweave.learning.least_squares import fit_least_squares
from bankweave.plans.complaint_history import get_latest_complaints
from bankweave.sources.tables import read_table
from bankweave.workspace import materialize

MIN_HISTORY_QUARTERS = 3

_PREDICTORS = ["to_median", "to_mean", "horizon"]
# Prevents overflow when inverting the log transform. The cap exceeds the log of any 15-digit count.
_MAX_LEVEL = 40.0


def forecast_quarter(complaints: DataFrame, quarter: str) -> DataFrame:
    """Return ``forecast_total`` for a quarter such as ``2022_4``, along with the held-out ``actual_total``."""
    year_quarter = col("year_quarter")
    total = col("qtd_total")
    entry = struct(
        quarter_number(year_quarter).alias("number"),
        total.alias("total"),
        log1p(total).alias("level"),
    )
    # Each name has one current row per quarter, so the number of quarters bounds the size of the collected list.
    histories = materialize(
        get_latest_complaints(complaints)
        .groupBy("clean_name")
        .agg(
            sort_array(
                collect_list(when((year_quarter < quarter) & total.isNotNull(), entry))
            ).alias("history"),
            F.max(when(year_quarter == quarter, total)).alias("actual_total"),
        )
        .filter(F.size("history") >= MIN_HISTORY_QUARTERS)
    )

    history = col("history")
    latest = element_at("history", -1)
    log_change = (latest["level"] - element_at(history, -2)["level"]).alias("step")
    training_df = histories.withColumns(
        _build_predictors(F.slice(history, 1, F.size(history) - 1), latest["number"])
    )
    fit = fit_least_squares(
        training_df.select(*_PREDICTORS, log_change), _PREDICTORS, "step"
    )

    log_forecast = least(
        greatest(latest["level"] + fit.prediction(), lit(0.0)), lit(_MAX_LEVEL)
    )
    return histories.withColumns(
        _build_predictors(history, quarter_number(lit(quarter)))
    ).select(
        "clean_name",
        F.size(history).alias("history_quarters"),
        latest["total"].alias("last_total"),
        "actual_total",
        expm1(log_forecast).alias("forecast_total"),
    )


def _build_predictors(history: Column, target_quarter: Column) -> dict[str, Column]:
    """Build the offsets from the latest log count to the median and mean, and the horizon from the mean quarter."""
    size = F.size(history)
    levels = sort_array(history["level"])
    latest_level = element_at(history, -1)["level"]

    def mean(values: Column) -> Column:
        return aggregate(values, lit(0.0), lambda acc, x: acc + x) / size

    median = (levels[shiftright(size - 1, 1)] + levels[shiftright(size, 1)]) / 2
    horizon = target_quarter - mean(history["number"])
    return dict(
        zip(_PREDICTORS, [median - latest_level, mean(levels) - latest_level, horizon])
    )


def complaints_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each institution's complaints for the last published quarter and include the actual total."""
    return forecast_quarter(
        read_table(spark, data_dir, "complaints"), max(PUBLISHED_FILES.values())
    )
