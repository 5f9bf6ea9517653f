"""Group videos of the same episode into families: connected components linked by shared titles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from viewledger.functions.measures import total
from viewledger.operators.components import MAX_EDGES_PER_TASK, connected_components
from viewledger.operators.joins import salted_join
from viewledger.plans.episodes import VIDEO_KEY
from viewledger.sources.storage import materialize


def video_title_families(
    content: DataFrame, max_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return each video's family ID (the family's smallest ``video_id``), family size and total family views.

    Videos that have shared a title are linked only to the one with the smallest ID, so a title used by
    n videos in a channel adds n - 1 edges rather than one per pair.
    """
    title_key = ["channel_id", "title"]
    family_key = ["channel_id", "component"]
    video_titles = materialize(
        content.filter(col("video_id").isNotNull())
        .groupBy(*VIDEO_KEY, "title")
        .agg(total("views").alias("views"))
    )
    titled_videos = video_titles.filter(col("title") != "")
    shared_titles = (
        titled_videos.groupBy(*title_key)
        .agg(F.min("video_id").alias("a"), count("*").alias("videos"))
        .filter("videos > 1")
    )
    edges = (
        salted_join(titled_videos, shared_titles, title_key, spread="video_id")
        .withColumnRenamed("video_id", "b")
        .filter("a != b")
    )
    components = connected_components(edges, "channel_id", max_edges).withColumnRenamed(
        "node", "video_id"
    )
    videos = materialize(
        video_titles.groupBy(*VIDEO_KEY)
        .agg(F.sum("views").alias("views"))
        .join(components, list(VIDEO_KEY), "left")
        .withColumn("component", coalesce("component", "video_id"))
    )
    families = videos.groupBy(*family_key).agg(
        F.min("video_id").alias("family_id"),
        count("*").alias("family_size"),
        F.sum("views").alias("family_views"),
    )
    members = salted_join(videos, families, family_key, spread="video_id")
    return members.select(*VIDEO_KEY, "family_id", "family_size", "family_views")
