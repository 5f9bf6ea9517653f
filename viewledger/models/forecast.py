"""Seven-day view forecast per channel: its recent level multiplied by its weekly seasonality.

Both are fitted on the log scale, so a single spike does not inflate the forecast as it would an arithmetic mean.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    explode,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    map_from_entries,
    row_number,
    sequence,
    struct,
    try_element_at,
    weekday,
    when,
)

from viewledger.functions.measures import ON_TIME_DAYS
from viewledger.models.holdout import get_latest_day
from viewledger.operators.days import latest_daily_views
from viewledger.sources.storage import materialize

HORIZON_DAYS = 7
MIN_HISTORY_DAYS = 28
BASELINE_DAYS = 7

# Half-life of the exponential weights for the level, counted in observations rather than calendar days.
HALF_LIFE_DAYS = 14
# Shrink each weekday effect by adding this many pseudo-observations with zero effect.
PRIOR_WEEKS = 1
# Cap on a single day's contribution to its weekday effect, on the log scale.
MAX_DEVIATION = 0.7
# Half-life of an inactive channel's forecast, counted in days that its export is overdue.
INACTIVITY_HALF_LIFE_DAYS = 7


def forecast_next_week(dates: DataFrame) -> DataFrame:
    """Forecast the seven days after the network's latest date for every channel with at least one observation.

    ``history_days`` and ``last_reported`` describe the training data. A channel that has not reported for longer
    than the normal export delay may be inactive, so its forecast decays.
    """
    daily_views = _prepare_daily_views(dates)
    latest_day = get_latest_day(daily_views)
    forecast_dates = explode(
        sequence(date_add(latest_day, 1), date_add(latest_day, HORIZON_DAYS))
    )
    days_overdue = greatest(
        datediff(latest_day, "last_reported") - ON_TIME_DAYS, lit(0)
    )
    return (
        _with_predictions(
            _fit_channel_models(daily_views).withColumn("date", forecast_dates)
        )
        .withColumn(
            "predicted",
            col("predicted") * F.pow(0.5, days_overdue / INACTIVITY_HALF_LIFE_DAYS),
        )
        .select(
            "channel_id",
            "date",
            "baseline",
            "predicted",
            "history_days",
            "last_reported",
        )
    )


def backtest(dates: DataFrame) -> DataFrame:
    """Forecast the network's last seven days from earlier data and return predicted and actual views.

    ``baseline`` is the moving average forecast. Only channels with at least four weeks of history are evaluated.
    """
    daily_views = _prepare_daily_views(dates)
    is_holdout = datediff(get_latest_day(daily_views), "date") < HORIZON_DAYS
    models = _fit_channel_models(daily_views.filter(~is_holdout)).filter(
        col("history_days") >= MIN_HISTORY_DAYS
    )
    forecasts = _with_predictions(
        daily_views.filter(is_holdout).join(models, "channel_id")
    )
    return forecasts.select(
        "channel_id", "date", col("views").alias("actual"), "baseline", "predicted"
    )


def _prepare_daily_views(dates: DataFrame) -> DataFrame:
    return materialize(latest_daily_views(dates.filter(col("views") >= 0)))


def _fit_channel_models(history: DataFrame) -> DataFrame:
    """Return one row per channel with its ``baseline``, ``level`` and day-of-week ``effects``."""
    newest_first = Window.partitionBy("channel_id").orderBy(col("date").desc())
    log_views = log1p("views")
    deviation = log_views - avg(log_views).over(newest_first.rowsBetween(-3, 3))
    weighted_history = history.withColumns(
        {
            "age": row_number().over(newest_first) - 1,
            "deviation": greatest(
                least(deviation, lit(MAX_DEVIATION)), lit(-MAX_DEVIATION)
            ),
        }
    ).withColumn("weight", F.pow(0.5, col("age") / HALF_LIFE_DAYS))
    weekday_stats = weighted_history.groupBy(
        "channel_id", weekday("date").alias("weekday")
    ).agg(
        count("*").alias("days"),
        F.max("date").alias("last_reported"),
        (F.sum("deviation") / (count("*") + PRIOR_WEEKS)).alias("effect"),
        F.sum("weight").alias("weight"),
        F.sum(col("weight") * log_views).alias("weighted"),
        F.sum(when(col("age") < BASELINE_DAYS, col("views"))).alias("recent_views"),
    )
    return weekday_stats.groupBy("channel_id").agg(
        F.sum("days").alias("history_days"),
        F.max("last_reported").alias("last_reported"),
        (F.sum("recent_views") / least(F.sum("days"), lit(BASELINE_DAYS))).alias(
            "baseline"
        ),
        (
            F.sum(col("weighted") - col("weight") * col("effect")) / F.sum("weight")
        ).alias("level"),
        map_from_entries(collect_list(struct("weekday", "effect"))).alias("effects"),
    )


def _with_predictions(df: DataFrame) -> DataFrame:
    effect = coalesce(try_element_at("effects", weekday("date")), lit(0.0))
    return df.withColumn("predicted", greatest(expm1(col("level") + effect), lit(0.0)))
