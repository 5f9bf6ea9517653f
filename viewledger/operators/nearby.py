"""Match rows within a time tolerance without a range join."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    greatest,
    inline,
    lit,
    pmod,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from viewledger.operators.rows import union_by_name


def with_nearby_max(
    df: DataFrame,
    other_df: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    value_col: str,
    tolerance: timedelta,
) -> DataFrame:
    """Add ``nearby_max``: the maximum ``value_col`` in ``other_df`` for the same key within the time ``tolerance``.

    A range join would produce every matching pair. Instead, time is split into buckets twice as wide
    as ``tolerance``. Each ``other_df`` row covers an interval from some offset in one bucket to the same
    offset in the next, so forward and backward running maxima per bucket find all matches in linear time.
    """
    tolerance_micros = tolerance // timedelta(microseconds=1)
    time_micros = unix_micros(time_col)
    bucket_width = 2 * tolerance_micros

    def make_boundary(boundary_micros: Column, is_start: bool) -> Column:
        return struct(
            timestamp_micros(boundary_micros).alias(time_col),
            when(lit(is_start), col(value_col)).alias("_from_here"),
            when(lit(not is_start), col(value_col)).alias("_until_here"),
        )

    boundaries = array(
        make_boundary(time_micros - tolerance_micros, True),
        make_boundary(time_micros + tolerance_micros, False),
    )
    timeline_df = union_by_name(
        [
            df.withColumn("_is_row", lit(True)),
            other_df.select(*key_cols, inline(boundaries)),
        ]
    )
    timeline_df = timeline_df.withColumn(
        "_slot",
        call_function(
            "div", time_micros - pmod(time_micros, bucket_width), lit(bucket_width)
        ),
    )
    bucket_window = Window.partitionBy(*key_cols, "_slot")
    forward_max = F.max("_from_here").over(bucket_window.orderBy(col(time_col).asc()))
    backward_max = F.max("_until_here").over(
        bucket_window.orderBy(col(time_col).desc())
    )
    matched_df = timeline_df.withColumn(
        "nearby_max", greatest(forward_max, backward_max)
    )
    return matched_df.filter("_is_row").select(*df.columns, "nearby_max")
