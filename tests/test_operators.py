"""Compare the operators that distribute skewed groups across tasks with simple reference implementations."""

from __future__ import annotations

import statistics
from collections import Counter, defaultdict
from datetime import timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lit, sin, spark_partition_id

from tests.support.compare import assert_rows_equal, collect_sorted_rows
from tests.support.made_up import NOON
from viewledger.operators import ranking
from viewledger.operators.components import connected_components
from viewledger.operators.heavy_hitters import heavy_hitters
from viewledger.operators.joins import salted_join
from viewledger.operators.nearby import with_nearby_max
from viewledger.operators.regression import fit_fixed_effects, fit_ridge


@pytest.fixture
def skewed(spark, set_conf):
    """Return 400 rows, about half sharing one hot key, and configure Spark to split them into many partitions."""
    set_conf(ranking.MAX_GROUP_ROWS_SETTING, 50)
    set_conf("spark.sql.shuffle.partitions", 9)
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = Random(0)
    rows = [
        (rng.choice([0, rng.randrange(60)]), number, rng.randint(-3, 20))
        for number in range(400)
    ]
    return spark.createDataFrame(rows, "key int, number int, value bigint")


def test_running_totals_match_window_sum(skewed):
    sort_order = ranking.descending_order("value", "number")
    window = Window.partitionBy("key")
    expected_df = skewed.select(
        "*",
        F.sum("value").over(window.orderBy(*sort_order)).alias("running"),
        F.sum("value").over(window),
    )
    assert_rows_equal(
        ranking.with_running_totals(
            skewed, ["key"], sort_order, {"value": col("value")}
        ),
        collect_sorted_rows(expected_df),
    )


def test_with_previous_matches_window_lag(skewed):
    expected_df = skewed.withColumn(
        "previous", lag("value").over(Window.partitionBy("key").orderBy("number"))
    )
    result_df = ranking.with_previous(skewed, ["key"], [col("number")], col("value"))
    assert_rows_equal(result_df, collect_sorted_rows(expected_df))


def test_percentiles_and_medians_are_exact(skewed):
    rows = skewed.collect()
    values_by_key = defaultdict(list)
    for key, _, value in rows:
        values_by_key[key].append(value)

    def compute_expected_row(row):
        num_smaller = sum(value < row.value for value in values_by_key[row.key])
        num_others = len(values_by_key[row.key]) - 1
        return (
            row.number,
            num_smaller / max(num_others, 1),
            float(statistics.median(values_by_key[row.key])),
        )

    result_df = ranking.with_percentile(skewed, "key", "value")
    assert_rows_equal(
        result_df.select("number", "percentile", "median"),
        map(compute_expected_row, rows),
    )


@pytest.mark.parametrize("max_edges", [20, 10_000])
def test_connected_components_handles_long_chain_star_and_separate_keys(
    spark, max_edges
):
    chain = [f"c{number}" for number in Random(0).sample(range(300), 300)]
    star = [f"s{number}" for number in range(100)]
    edges = (
        [(1, *pair) for pair in zip(chain, chain[1:])]
        + [(1, star[0], node) for node in star]
        + [(1, "x", "y")]
    )
    edges = spark.createDataFrame(
        [*edges, (2, "c1", "s1")], "key int, a string, b string"
    )

    nodes_by_component = defaultdict(list)
    for key, node, component in connected_components(edges, "key", max_edges).collect():
        nodes_by_component[key, component].append(node)
    assert all(
        component in nodes for (_, component), nodes in nodes_by_component.items()
    )
    expected = [
        (1, sorted(chain)),
        (1, sorted(star)),
        (1, ["x", "y"]),
        (2, ["c1", "s1"]),
    ]
    assert (
        sorted((key, sorted(nodes)) for (key, _), nodes in nodes_by_component.items())
        == expected
    )


def test_component_ids_are_stable_across_edge_orders_and_batches(spark, set_conf):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    edges = [
        (key, node + 1, node) for key in range(20) for node in range(12) if node != 5
    ]
    expected = [
        (key, node, 0 if node <= 5 else 6) for key in range(20) for node in range(13)
    ]
    for seed in range(2):
        shuffled_df = spark.createDataFrame(
            Random(seed).sample(edges, len(edges)), "key int, a long, b long"
        )
        assert_rows_equal(connected_components(shuffled_df, "key"), expected)


def test_heavy_hitters_stay_within_error_bound_with_fewer_counters_than_keys(
    spark, set_conf
):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    rng, totals = Random(0), Counter()
    rows = [(str(int(rng.paretovariate(0.3))), rng.randint(1, 9)) for _ in range(5000)]
    for key, weight in rows:
        totals[key] += weight
    estimates = dict(
        heavy_hitters(
            spark.createDataFrame(rows, ["title", "views"]), "title", "views", 30
        ).collect()
    )
    assert len(estimates) < len(totals) / 4
    assert all(
        0 <= total - estimates.get(key, 0) <= totals.total() / 31
        for key, total in totals.items()
    )


def test_heavy_hitters_return_keys_for_uniform_weights(spark):
    uniform_df = spark.range(0, 100, 1, 1).selectExpr(
        "string(id) AS title", "1 AS views"
    )
    assert heavy_hitters(uniform_df, "title", "views", 10).count() == 10


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join_and_splits_hot_key(skewed, set_conf, how):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    counts_df = skewed.groupBy("key").count().filter("count > 2")
    joined_df = salted_join(skewed, counts_df, ["key"], "number", how)
    assert_rows_equal(
        joined_df, collect_sorted_rows(skewed.join(counts_df, "key", how))
    )
    assert (
        max(
            Counter(
                joined_df.select(spark_partition_id(), "count").toArrow()[0].to_pylist()
            ).values()
        )
        < 150
    )


def test_nearby_max_matches_range_join(spark):
    rng, hour = Random(0), timedelta(hours=1)

    def make_event(number):
        time = NOON + timedelta(
            minutes=20 * rng.randrange(60), microseconds=rng.randint(-1, 1)
        )
        return rng.randrange(3), number, time, rng.randrange(100)

    left_rows = list(map(make_event, range(300)))
    right_rows = list(map(make_event, range(30)))
    expected = [
        (
            number,
            max(
                (
                    value
                    for right_key, _, right_time, value in right_rows
                    if right_key == key and abs(right_time - time) <= hour
                ),
                default=None,
            ),
        )
        for key, number, time, _ in left_rows
    ]
    input_dfs = (
        spark.createDataFrame(rows, "key int, number int, time timestamp, value int")
        for rows in (left_rows, right_rows)
    )
    assert_rows_equal(
        with_nearby_max(*input_dfs, ["key"], "time", "value", hour).select(
            "number", "nearby_max"
        ),
        expected,
    )


def test_fixed_effects_fit_controls_for_group_intercepts(skewed):
    features = [col("value") + col("key"), sin("number")]
    coefficients, row_count = fit_fixed_effects(
        skewed, "key", features, 2 * features[0] - 3 * features[1] - 100 * col("key")
    )
    assert row_count == 400 and np.allclose(coefficients, [2, -3])


@pytest.mark.parametrize("second", ["key / 10", "3 * value + key / 7"])
def test_fixed_effects_fit_rejects_collinear_features(skewed, second):
    assert fit_fixed_effects(
        skewed, "key", [col("value"), expr(second)], col("number")
    ) == (None, 400)


def test_ridge_fit_recovers_linear_target_and_predicts_zero_for_empty_input(skewed):
    features = [lit(1.0), col("value")]
    target = 5 - 2 * col("value")
    prediction, empty_fit_prediction = (
        fit_ridge(df, features, target, penalty=1e-9)
        for df in (skewed, skewed.limit(0))
    )
    assert (
        max(
            skewed.agg(
                F.max(F.abs(prediction - target)), F.max(F.abs(empty_fit_prediction))
            ).first()
        )
        < 1e-6
    )
