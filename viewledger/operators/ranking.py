"""Ranks, running totals, lagged values, percentiles and medians.

A plain window sorts each group in one task. That suits naturally bounded groups (a channel's days
or traffic sources) and top-N queries, which Spark limits in each task before the shuffle. Groups
that grow with the data (a channel's videos, all channels) use ``with_running_totals`` and
``with_previous``. These check the size of the largest group and, if it is too large for one task,
split the sorted rows into range partitions (``_slice``) that are processed independently.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
    try_divide,
    when,
)

from viewledger.operators.joins import salted_join
from viewledger.sources.storage import materialize

MAX_GROUP_ROWS_SETTING = "spark.viewledger.maxGroupRows"
MAX_GROUP_ROWS = 50_000


def descending_order(value_col: str, *tiebreakers: str) -> list[Column]:
    """Return the standard ranking order: value descending (nulls last), then tiebreakers ascending (nulls first)."""
    return [
        col(value_col).desc_nulls_last(),
        *(col(name).asc_nulls_first() for name in tiebreakers),
    ]


def with_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    limit: int | None = None,
) -> DataFrame:
    """Add ``rank``, a 1-based row number, globally or per group. Groups must be small unless a ``limit`` is given."""
    if not group_cols and limit is None:
        counted_df = with_running_totals(df, group_cols, order_by, {"rows": lit(1)})
        return counted_df.select(
            *df.columns, col("running_rows").cast("int").alias("rank")
        )
    if not group_cols:
        df = df.orderBy(*order_by).limit(limit)
    ranked_df = df.withColumn(
        "rank", row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    )
    return ranked_df if limit is None else ranked_df.filter(col("rank") <= limit)


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add ``running_<name>`` (including the current row) and ``total_<name>`` per group for each measure.

    For large groups, each range partition's running sum is offset by the total of the preceding partitions.
    ``group_cols`` and measures must not be null, and ``order_by`` must leave no ties.
    """
    df = materialize(df)
    group_window = Window.partitionBy(*group_cols)

    def build_running_sums(*partition_cols: str) -> dict[str, Column]:
        running_window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return {
            f"running_{name}": F.sum(measure).over(running_window)
            for name, measure in measures.items()
        }

    if groups_are_small(df, group_cols):
        totals = {
            f"total_{name}": F.sum(measure).over(group_window)
            for name, measure in measures.items()
        }
        return df.withColumns({**build_running_sums(*group_cols), **totals})

    partitioned_df = range_partition(df, group_cols, order_by)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        partitioned_df.groupBy(*group_cols, "_slice")
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
        .select(
            *group_cols,
            "_slice",
            *(
                coalesce(F.sum(name).over(preceding_window), lit(0)).alias(
                    f"running_{name}"
                )
                for name in measures
            ),
            *(
                F.sum(name).over(group_window).alias(f"total_{name}")
                for name in measures
            ),
        )
    )
    running_totals = {
        name: col(name) + local_sum
        for name, local_sum in build_running_sums(*group_cols, "_slice").items()
    }
    return (
        partitioned_df.join(offsets_df, [*group_cols, "_slice"])
        .withColumns(running_totals)
        .drop("_slice")
    )


def with_previous(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], value: Column
) -> DataFrame:
    """Add ``previous``: the preceding row's ``value`` per group, or null for the first row. ``value`` must not be null.

    For large groups, the first row of each range partition takes the last value of the preceding partition.
    """
    df = materialize(df)
    group_window = Window.partitionBy(*group_cols)
    if groups_are_small(df, group_cols):
        return df.withColumn(
            "previous", lag(value).over(group_window.orderBy(*order_by))
        )

    partition_cols = [*group_cols, "_slice"]
    partition_window = Window.partitionBy(*partition_cols).orderBy(*order_by)
    lagged_df = range_partition(df, group_cols, order_by).withColumns(
        {
            "previous": lag(value).over(partition_window),
            "_is_last": lead(value).over(partition_window).isNull(),
        }
    )
    boundary_df = lagged_df.filter("_is_last").select(
        *partition_cols,
        lag(value).over(group_window.orderBy("_slice")).alias("_handed_on"),
    )
    return lagged_df.join(boundary_df, partition_cols).select(
        *df.columns, coalesce("previous", "_handed_on").alias("previous")
    )


def frequency_distribution(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return ``frequency``, ``smaller`` (count of rows with a lower value) and ``group_size`` per group and value."""
    counts_df = df.groupBy(*group_cols, value_col).agg(count("*").alias("frequency"))
    return with_running_totals(
        counts_df, group_cols, [col(value_col).asc()], {"rows": col("frequency")}
    ).select(
        *group_cols,
        value_col,
        "frequency",
        (col("running_rows") - col("frequency")).alias("smaller"),
        col("total_rows").alias("group_size"),
    )


def distribution_median(value_col: str) -> Column:
    """Aggregate a ``frequency_distribution`` group to its exact median, averaging the middle values for even sizes."""
    midpoint = col("group_size") / 2
    contains_midpoint = (col("smaller") <= midpoint) & (
        midpoint <= col("smaller") + col("frequency")
    )
    return avg(when(contains_midpoint, col(value_col)))


def with_percentile(df: DataFrame, metric_col: str, value_col: str) -> DataFrame:
    """Add ``percentile``, each row's percent rank within its metric, and the metric's ``median``.

    ``metric_col`` must hold a small, fixed set of names, since one row per metric is broadcast.
    """
    df = materialize(df)
    distribution_df = frequency_distribution(df, [metric_col], value_col)
    percentile = coalesce(try_divide("smaller", col("group_size") - 1), lit(0.0))
    percentiles_df = distribution_df.select(
        metric_col, value_col, percentile.alias("percentile")
    )
    medians_df = distribution_df.groupBy(metric_col).agg(
        distribution_median(value_col).alias("median")
    )
    ranked_df = salted_join(
        df, percentiles_df, [metric_col, value_col], spread=struct(*df.columns)
    )
    return ranked_df.join(broadcast(medians_df), metric_col)


def groups_are_small(df: DataFrame, group_cols: Sequence[str]) -> bool:
    """Return whether every group is small enough to be sorted by one task."""
    max_rows = int(
        df.sparkSession.conf.get(MAX_GROUP_ROWS_SETTING, str(MAX_GROUP_ROWS))
    )
    return (
        df.groupBy(*group_cols)
        .agg(count("*").alias("_rows"))
        .filter(col("_rows") > max_rows)
        .isEmpty()
    )


def range_partition(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Split the rows into evenly sized range partitions and add the partition ID as ``_slice``.

    The boundaries are sampled, so the result is materialized: a retried task must see the same partitions.
    """
    return materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
