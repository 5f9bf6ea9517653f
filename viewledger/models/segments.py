"""Channel segmentation: k-means clustering on each channel's share of views by traffic source.

Traffic mixes and centroids stay in long format (source, share), so any number of sources is supported.
Results are deterministic: segments are initialized by each channel's top source rather than at random,
and sums use decimal arithmetic, which does not depend on row order.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    bit_xor,
    broadcast,
    coalesce,
    col,
    get,
    greatest,
    lit,
    octet_length,
    sqrt,
    struct,
    when,
    xxhash64,
)

from viewledger.functions.measures import top_label
from viewledger.operators.joins import salted_join
from viewledger.operators.ranking import descending_order
from viewledger.operators.rows import filter_not_null
from viewledger.sources.storage import materialize

SEGMENTS = 4

# Stop iterating when at most this fraction of channels would be reassigned to a closer centroid.
CONVERGENCE_THRESHOLD = 0.005

# A centroid table larger than this is joined with a shuffle instead of being broadcast.
MAX_BROADCAST_BYTES = 8 << 20

_MIN_DISTANCE_IMPROVEMENT = 1e-7


def traffic_mix_segments(traffic: DataFrame, num_segments: int = SEGMENTS) -> DataFrame:
    """Return each channel's top source, segment and distance from the segment's centroid.

    Each iteration lowers the sum of squared distances, so the loop terminates and never worsens the initial clustering.
    """
    shares = _init_segments_by_top_source(
        _compute_traffic_shares(traffic), num_segments
    )
    sizes = _count_segment_sizes(shares)
    while True:
        if len(sizes) < num_segments:
            shares, sizes = _fill_empty_segments(shares, sizes, num_segments)
        shares = _with_centroid_distances(shares, sizes, num_segments)
        transitions = (
            _select_top_source_rows(shares)
            .groupBy("segment", "nearest")
            .count()
            .collect()
        )
        if (
            sum(count for segment, nearest, count in transitions if segment != nearest)
            <= CONVERGENCE_THRESHOLD * sizes.total()
        ):
            return _select_top_source_rows(shares).select(
                "channel_id", "top_source", "segment", "distance"
            )
        shares = shares.withColumn("segment", col("nearest"))
        sizes = sum(
            (Counter({nearest: count}) for _, nearest, count in transitions), Counter()
        )


def _compute_traffic_shares(traffic: DataFrame) -> DataFrame:
    channel_window = Window.partitionBy("channel_id")
    return materialize(
        filter_not_null(traffic, "traffic_source")
        .filter(col("views") > 0)
        .groupBy("channel_id", "traffic_source")
        .agg(F.sum("views").alias("views"))
        .select(
            "channel_id",
            "traffic_source",
            (col("views") / F.sum("views").over(channel_window)).alias("share"),
            top_label("traffic_source", over=channel_window).alias("top_source"),
        )
    )


def _select_top_source_rows(shares: DataFrame) -> DataFrame:
    return shares.filter(col("traffic_source") == col("top_source"))


def _count_segment_sizes(shares: DataFrame) -> Counter:
    return Counter(
        dict(_select_top_source_rows(shares).groupBy("segment").count().collect())
    )


def _init_segments_by_top_source(shares: DataFrame, num_segments: int) -> DataFrame:
    """Assign one segment to each of the most frequent top sources, and the last segment to all other channels."""
    counts = _select_top_source_rows(shares).groupBy("top_source").count()
    top_sources = counts.orderBy(*descending_order("count", "top_source")).take(
        num_segments - 1
    )
    segment_cases = (
        when(col("top_source") == row.top_source, segment)
        for segment, row in enumerate(top_sources)
    )
    return shares.withColumn("segment", coalesce(*segment_cases, lit(num_segments - 1)))


def _fill_empty_segments(
    shares: DataFrame, sizes: Counter, num_segments: int
) -> tuple[DataFrame, Counter]:
    """Reseed each empty segment with the mix farthest from its centroid, while any segment has multiple mixes."""
    mix_hash = bit_xor(xxhash64("traffic_source", "share")).over(
        Window.partitionBy("channel_id")
    )
    for empty_segment in [
        segment for segment in range(num_segments) if segment not in sizes
    ]:
        shares = _with_centroid_distances(shares, sizes, num_segments).withColumn(
            "mix", mix_hash
        )
        candidates = (
            _select_top_source_rows(shares)
            .groupBy("segment")
            .agg(
                F.max(struct("distance", "mix")).alias("farthest"),
                (F.min("mix") < F.max("mix")).alias("mixed"),
            )
        )
        farthest = candidates.filter("mixed").agg(F.max("farthest")).first()[0]
        if farthest is None:
            break
        shares = shares.withColumn(
            "segment",
            when(col("mix") == farthest.mix, empty_segment).otherwise(col("segment")),
        )
        sizes = _count_segment_sizes(shares)
    return shares, sizes


def _with_centroid_distances(
    shares: DataFrame, sizes: Counter, num_segments: int
) -> DataFrame:
    """Add each channel's ``distance`` from its segment's centroid, and the ``nearest`` segment."""
    segment_ids = range(num_segments)
    share = col("share")

    def build_centroid_expr(segment: int) -> Column:
        share_sum = _exact_sum(when(col("segment") == segment, share)).cast("double")
        return (share_sum / max(sizes[segment], 1)).alias(f"mean_{segment}")

    centroids = materialize(
        shares.groupBy("traffic_source").agg(*map(build_centroid_expr, segment_ids))
    )
    size_bytes, *squared_norms = centroids.agg(
        F.sum(octet_length("traffic_source") + 8 * num_segments),
        *(
            _exact_sum(col(f"mean_{segment}") ** 2).cast("double")
            for segment in segment_ids
        ),
    ).first()
    if (size_bytes or 0) <= MAX_BROADCAST_BYTES:
        shares_with_centroids = shares.join(broadcast(centroids), "traffic_source")
    else:
        shares_with_centroids = salted_join(
            shares, centroids, ["traffic_source"], spread="channel_id"
        )

    def build_distance_expr(segment: int) -> Column:
        """Compute distance using |x - m|^2 = |m|^2 + sum(x * (x - 2m)), so a channel's missing sources add no terms."""
        terms = share * (share - 2 * col(f"mean_{segment}"))
        squared_distance = (
            _exact_sum(terms).over(Window.partitionBy("channel_id")).cast("double")
            + squared_norms[segment]
        )
        return (
            sqrt(greatest(squared_distance, lit(0.0)))
            if sizes[segment]
            else lit(float("inf"))
        )

    distances = col("distances")
    current_distance = get(distances, "segment")
    min_distance = array_min(distances)
    nearest = when(
        min_distance < current_distance - _MIN_DISTANCE_IMPROVEMENT,
        array_position(distances, min_distance) - 1,
    ).otherwise(col("segment"))
    return materialize(
        shares_with_centroids.withColumn(
            "distances", array(*map(build_distance_expr, segment_ids))
        )
        .withColumns({"distance": current_distance, "nearest": nearest.cast("int")})
        .select(
            "channel_id",
            "traffic_source",
            "share",
            "top_source",
            "segment",
            "distance",
            "nearest",
        )
    )


def _exact_sum(values: Column) -> Column:
    return F.sum(coalesce(values, lit(0.0)).cast("decimal(28,22)"))
