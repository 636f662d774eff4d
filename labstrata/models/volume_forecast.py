"""Forecasts of daily patient volume per origin."""

import logging
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    datediff,
    explode,
    floor,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    sequence,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from labstrata.clinical.observations import COLLECTION_DATE
from labstrata.clinical.workload import daily_volumes
from labstrata.models.store import save_metrics
from labstrata.sources.scratch import materialize

log = logging.getLogger(__name__)

ACTIVE_WEEKS = 4

# Weekly exponential decay factors. The level uses whichever of DECAYS backtests best. Weekday shares
# and backtest errors need a slower decay, so they use MEMORY. The history is never truncated.
DECAYS = (0.05, 0.25, 0.5, 0.75)
MEMORY = 0.95


def forecast_volumes(
    exams: DataFrame, start: date, folder: str, horizon_days: int = 14
) -> DataFrame:
    """Return daily `forecast` and `actual` patient counts from `start` for each recently active origin.

    A forecast is the origin's exponentially smoothed weekly level times its usual share for that
    weekday. The decay is selected by backtesting on all earlier weeks, and no data from `start`
    onward is used for training. The total absolute error is logged and saved in `folder`, along
    with that of a seasonal naive baseline that repeats the last week.
    """
    volumes = materialize(
        daily_volumes(exams).select("de_origem", COLLECTION_DATE, "patients")
    )
    histories = _build_volume_histories(volumes, start)
    decay = _select_best_decay(histories, DECAYS)
    weekday = F.weekday(COLLECTION_DATE)
    weekday_share = (col("by_weekday")[weekday] + 1) / (
        _array_sum(col("by_weekday")) + 7
    )
    forecast_dates = sequence(lit(start), lit(start + timedelta(horizon_days - 1)))
    forecasts = (
        histories.withColumn(COLLECTION_DATE, explode(forecast_dates))
        .join(volumes, ["de_origem", COLLECTION_DATE], "left")
        .select(
            "de_origem",
            COLLECTION_DATE,
            coalesce("patients", lit(0)).alias("actual"),
            (_smoothed_level(lit(0), decay) * weekday_share).alias("forecast"),
            col("last_week")[weekday].alias("repeated"),
        )
    )
    errors = forecasts.agg(
        F.sum(F.abs(col("forecast") - col("actual"))).alias("forecast_error"),
        F.sum(F.abs(col("repeated") - col("actual"))).alias("repeated_week_error"),
    ).first()
    log.info(
        "Total absolute error: %s, against %s for repeating the last week", *errors
    )
    save_metrics(exams.sparkSession, folder, decay=decay, **errors.asDict())
    return forecasts.drop("repeated")


def _build_volume_histories(volumes: DataFrame, start: date) -> DataFrame:
    """Aggregate each active origin's volume before `start` into `by_week`, `by_weekday` and `last_week`."""
    week, weekdays = col("week"), range(7)
    day_totals = (
        F.sum(when(F.weekday(COLLECTION_DATE) == day, col("patients")).otherwise(0))
        for day in weekdays
    )

    def sum_by_weekday(weight: Column) -> Column:
        return array(
            *(F.round(F.sum(col("days")[day] * weight), 9) for day in weekdays)
        )

    return (
        volumes.filter(col(COLLECTION_DATE) < start)
        .groupBy(
            "de_origem",
            floor((datediff(lit(start), COLLECTION_DATE) - 1) / 7).alias("week"),
        )
        .agg(F.sum("patients").alias("volume"), array(*day_totals).alias("days"))
        .groupBy("de_origem")
        .agg(
            map_from_entries(sort_array(collect_list(struct(week, "volume")))).alias(
                "by_week"
            ),
            sum_by_weekday(F.pow(MEMORY, week)).alias("by_weekday"),
            sum_by_weekday((week == 0).cast("int")).alias("last_week"),
        )
        .filter(array_min(map_keys("by_week")) < ACTIVE_WEEKS)
    )


def _select_best_decay(histories: DataFrame, decays: Sequence[float]) -> float:
    """Return the decay with the lowest backtest error over the two weeks after each week with patients."""

    def backtest_error(decay: float) -> Column:
        def week_error(week: Column) -> Column:
            actuals = (
                zeroifnull(try_element_at("by_week", week - horizon))
                for horizon in (1, 2)
            )
            return F.pow(MEMORY, week) * sum(
                F.abs(volume - _smoothed_level(week, decay)) for volume in actuals
            )

        return F.sum(
            _array_sum(
                transform(
                    F.filter(map_keys("by_week"), lambda week: week >= 2), week_error
                )
            )
        )

    errors = histories.agg(*map(backtest_error, decays)).first()
    return min(zip((total or 0.0 for total in errors), decays))[1]


def _smoothed_level(weeks_back: Column, decay: float) -> Column:
    """Return the exponentially smoothed weekly level as of `weeks_back` weeks before the forecast start."""
    history = F.filter(map_entries("by_week"), lambda week: week["key"] >= weeks_back)
    return (1 - decay) * _array_sum(
        transform(
            history, lambda week: week["value"] * F.pow(decay, week["key"] - weeks_back)
        )
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
