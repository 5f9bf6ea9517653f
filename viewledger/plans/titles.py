"""Topic metrics and change history for video titles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lag,
    lead,
    lit,
    lower,
    regexp_extract_all,
    transform,
)

from viewledger.functions.labels import extract_subject
from viewledger.operators.ranking import groups_are_small, range_partition
from viewledger.operators.rows import filter_not_null
from viewledger.plans.episodes import VIDEO_KEY
from viewledger.sources.storage import materialize

_WORD_PATTERN = r"[\p{L}\p{Nd}]+"


def title_topic_views(content_df: DataFrame) -> DataFrame:
    """Aggregate view, video and channel counts for each word in the title subjects.

    Titles are tokenized once per video rather than once per daily row. Distinct videos and channels are counted
    with a multi-stage aggregation to limit skew: even a word in every title reaches its final task pre-aggregated.
    """
    words = transform(
        regexp_extract_all(extract_subject(col("title")), lit(_WORD_PATTERN), 0),
        lambda word: lower(word),
    )
    total_views = F.sum("views").alias("views")
    return (
        filter_not_null(content_df, "video_id", "title", "views")
        .groupBy(*VIDEO_KEY, "title")
        .agg(total_views)
        .select(*VIDEO_KEY, "views", explode(array_distinct(words)).alias("word"))
        .groupBy("word", "channel_id")
        .agg(total_views, count_distinct("video_id").alias("videos"))
        .groupBy("word")
        .agg(total_views, F.sum("videos").alias("videos"), count("*").alias("channels"))
        .withColumn("views_per_video", col("views") / col("videos"))
    )


def video_title_history(content_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per video and run of consecutive exports with the same title.

    ``valid_to`` is null for the current version. If a video has too many exports for one task,
    intervals are first merged within range partitions.
    """
    exports_df = materialize(
        filter_not_null(content_df, "video_id", "title")
        .groupBy(*VIDEO_KEY, col("exported_at").alias("valid_from"))
        .agg(F.max("title").alias("title"), lit(1).alias("exports"))
    )
    if not groups_are_small(exports_df, VIDEO_KEY):
        exports_df = _merge_adjacent_intervals(
            range_partition(exports_df, VIDEO_KEY, [col("valid_from")]),
            [*VIDEO_KEY, "_slice"],
        )
    intervals_df = _merge_adjacent_intervals(exports_df, VIDEO_KEY)
    valid_to = lead("valid_from").over(
        Window.partitionBy(*VIDEO_KEY).orderBy("version")
    )
    return intervals_df.select(
        *VIDEO_KEY,
        "version",
        "title",
        "valid_from",
        valid_to.alias("valid_to"),
        "exports",
    )


def _merge_adjacent_intervals(
    intervals_df: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Merge consecutive intervals with the same title and assign each a sequential ``version``."""
    time_window = Window.partitionBy(*partition_cols).orderBy("valid_from")
    title_changed = ~col("title").eqNullSafe(lag("title").over(time_window))
    return (
        intervals_df.withColumn(
            "version", count_if(title_changed).over(time_window).cast("int")
        )
        .groupBy(*partition_cols, "version", "title")
        .agg(F.min("valid_from").alias("valid_from"), F.sum("exports").alias("exports"))
    )
