"""Expected daily views from a two-way fixed effects model: log views = channel effect + day effect.

Given the day effects, a channel's effect is the mean of its residuals. Substituting this leaves one
linear equation per calendar day, regardless of the number of channels. The system is solved with the
conjugate gradient method, which also handles channels that have few or no days in common.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    count,
    date_from_unix_date,
    exp,
    inline,
    log,
    struct,
    unix_date,
)

from viewledger.operators.days import daily_totals
from viewledger.sources.storage import materialize

# Up to this many days, the linear system is collected in one pass as a matrix of at most 32 MB.
# Above this limit, each solver iteration makes its own pass over the data.
MAX_MATRIX_DAYS = 2_000

_TOLERANCE = 1e-10
_CELLS_PER_CHUNK = 4_000_000


def expected_daily_views(
    dates: DataFrame, max_matrix_days: int = MAX_MATRIX_DAYS
) -> DataFrame:
    """Return expected views and ``lift`` (actual / expected) for each channel and day with positive views."""
    channels = materialize(
        daily_totals(dates)
        .filter(col("views") > 0)
        .groupBy("channel_id")
        .agg(
            collect_list(struct(unix_date("date").alias("day"), "views")).alias("days"),
            avg(log("views")).alias("mean_log"),
        )
    )
    daily_views = channels.select("channel_id", "mean_log", inline("days"))
    day_effects = _fit_day_effects(channels, daily_views, max_matrix_days)
    expected = exp(
        col("mean_log")
        + col("effect")
        - avg("effect").over(Window.partitionBy("channel_id"))
    )
    return (
        daily_views.join(broadcast(day_effects), "day")
        .select(
            "channel_id",
            date_from_unix_date("day").alias("date"),
            "views",
            expected.alias("expected_views"),
        )
        .withColumn("lift", col("views") / col("expected_views"))
    )


def _fit_day_effects(
    channels: DataFrame, daily_views: DataFrame, max_matrix_days: int
) -> DataFrame:
    demeaned_sum = F.sum(log("views") - col("mean_log"))
    day_stats = (
        daily_views.groupBy("day")
        .agg(count("*").alias("rows"), demeaned_sum.alias("excess"))
        .toArrow()
        .sort_by("day")
    )
    days, counts, demeaned_sums = (column.to_numpy() for column in day_stats.columns)
    matrix = (
        _sum_channel_means(channels, days, None)
        if len(days) <= max_matrix_days
        else None
    )

    def matvec(effects: np.ndarray) -> np.ndarray:
        mean_sums = (
            _sum_channel_means(channels, days, effects)[:, 0]
            if matrix is None
            else matrix @ effects
        )
        return counts * effects - mean_sums

    effects = _solve_conjugate_gradient(matvec, demeaned_sums, counts)
    return channels.sparkSession.createDataFrame(
        pa.table({"day": days, "effect": effects})
    )


def _sum_channel_means(
    channels: DataFrame, days: np.ndarray, effects: np.ndarray | None
) -> np.ndarray:
    """Sum the active channels' mean day effects per day. If ``effects`` is None, return this linear map's matrix."""
    num_cols = len(days) if effects is None else 1

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(days), num_cols))
        for batch in batches:
            chunk_size = max(1, _CELLS_PER_CHUNK // len(days))
            for start in range(0, len(batch), chunk_size):
                chunk = batch[0][start : start + chunk_size]
                lengths = chunk.value_lengths().to_numpy()
                active = np.zeros((len(chunk), len(days)))
                active[
                    np.repeat(np.arange(len(chunk)), lengths),
                    np.searchsorted(days, chunk.flatten()),
                ] = 1
                sums += (active.T / lengths) @ (
                    active if effects is None else active @ effects[:, None]
                )
        indices = np.flatnonzero(sums)
        yield pa.record_batch({"cell": indices, "value": sums.flat[indices]})

    partial_sums = channels.select("days.day").mapInArrow(
        compute_partial_sums, "cell bigint, value double"
    )
    indices, values = partial_sums.groupBy("cell").sum("value").toArrow().columns
    total = np.zeros((len(days), num_cols))
    total.flat[indices.to_numpy()] = values.to_numpy()
    return total


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Solve ``matvec(x) = rhs``, iterating until every day's mean residual (residual / count) is within tolerance."""
    solution = np.zeros(len(rhs))
    residual = rhs.copy()
    direction = residual / counts
    rho = residual @ direction
    for _ in range(10 * len(rhs) + 10):
        if np.abs(residual / counts).max(initial=0.0) < _TOLERANCE:
            return solution
        product = matvec(direction)
        step_size = rho / (direction @ product)
        solution += step_size * direction
        residual -= step_size * product
        prev_rho = rho
        rho = residual @ (residual / counts)
        direction = residual / counts + rho / prev_rho * direction
    raise ArithmeticError("the day effects did not converge")
