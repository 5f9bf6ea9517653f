"""Tests for model edge cases and target leakage."""

from __future__ import annotations

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, regexp_replace, when

from tests.support import model_checks
from tests.support.compare import (
    assert_rows_equal,
    collect_sorted_rows,
    run_duckdb_query,
)
from tests.support.made_up import append_rows
from viewledger.models import (
    day_effects,
    families,
    forecast,
    outlook,
    segments,
    sketches,
    subscribers,
)
from viewledger.sources.tables import Tables

MONDAY = date(2024, 1, 1)


def create_dates_dataset(spark, data_dir, rows):
    """Create the dates dataset from (channel ID, days since ``MONDAY``, views) tuples."""
    rows = [
        (channel_id, str(MONDAY + timedelta(day)), views)
        for channel_id, day, views in rows
    ]
    append_rows(
        data_dir,
        "channel_daily",
        [dict(zip(("channel_id", "report_date", "views"), row)) for row in rows],
    )
    return Tables(spark, data_dir).daily("dates")


def assert_same_predictions(model, input_df, perturbed_df):
    original_result_df = model(input_df)
    perturbed_result_df = model(perturbed_df)
    assert_rows_equal(
        perturbed_result_df.drop("actual"),
        collect_sorted_rows(original_result_df.drop("actual")),
    )
    assert collect_sorted_rows(
        perturbed_result_df.select("actual")
    ) != collect_sorted_rows(original_result_df.select("actual"))


def test_forecast_does_not_leak_holdout_views(spark, folders):
    dates_df = Tables(spark, folders["sf0.01"]).daily("dates")
    is_holdout = (
        col("date") >= forecast.backtest(dates_df).agg(F.min("date")).first()[0]
    )
    perturbed_df = dates_df.withColumn(
        "views", col("views") * when(is_holdout, 7).otherwise(1)
    )
    assert_same_predictions(forecast.backtest, dates_df, perturbed_df)


def test_subscriber_gain_model_does_not_leak_holdout_gains(spark, folders):
    dates_df = Tables(spark, folders["sf0.01"]).daily("dates")
    is_holdout = (
        col("date")
        >= subscribers.subscriber_gain_model(dates_df).agg(F.min("date")).first()[0]
    )
    scaled_gains = when(
        is_holdout, regexp_replace("subscribers_gained", "^([0-9]+)$", "$1e1")
    )
    perturbed_df = dates_df.withColumn(
        "subscribers_gained", coalesce(scaled_gains, "subscribers_gained")
    )
    assert_same_predictions(subscribers.subscriber_gain_model, dates_df, perturbed_df)


def test_outlook_does_not_leak_views_after_first_week(spark, folders):
    content_df = Tables(spark, folders["sf0.01"]).daily("content")
    holdout_video_ids = [
        row.video_id for row in outlook.episode_outlook(content_df).collect()
    ]
    is_holdout = col("video_id").isin(holdout_video_ids) & (
        datediff("date", "published") >= 7
    )
    perturbed_df = content_df.withColumn(
        "views", col("views") * when(is_holdout, 7).otherwise(1)
    )
    assert_same_predictions(outlook.episode_outlook, content_df, perturbed_df)


def test_outlook_outperforms_baseline_on_large_network(spark, folders):
    result_pdf = (
        outlook.episode_outlook(Tables(spark, folders["sf0.1"]).daily("content"))
        .toArrow()
        .to_pandas()
    )
    assert len(result_pdf) >= 500 and model_checks.error_ratio(result_pdf) <= 0.9


def test_next_week_forecast_follows_weekly_seasonality(spark, tmp_path):
    history = [(1, day, 150 if day % 7 == 5 else 100) for day in range(70)]
    predicted = {
        row.date: row.predicted
        for row in forecast.forecast_next_week(
            create_dates_dataset(spark, tmp_path, history)
        ).collect()
    }
    expected = {
        MONDAY + timedelta(day): 150 if day % 7 == 5 else 100 for day in range(70, 77)
    }
    assert predicted == pytest.approx(expected, rel=0.05)


def test_next_week_forecast_includes_new_channel_and_decays_for_inactive_channel(
    spark, tmp_path
):
    history = [(1, 199, 40), *((2, day, 1000) for day in range(60))]
    forecast_df = forecast.forecast_next_week(
        create_dates_dataset(spark, tmp_path, history)
    ).drop("date")
    new_channel_row = (1, 40.0, 40.0, 1, MONDAY + timedelta(199))
    inactive_channel_row = (2, 1000.0, 1000 * 0.5**19, 60, MONDAY + timedelta(59))
    assert_rows_equal(forecast_df, [new_channel_row, inactive_channel_row] * 7)


@pytest.mark.parametrize("max_matrix_days", [0, 100])
def test_day_effects_fit_channels_with_minimal_date_overlap(
    spark, tmp_path, max_matrix_days
):
    chain_rows = [
        (channel_id, day, (channel_id + 1) * 3**day)
        for channel_id in range(6)
        for day in (channel_id, channel_id + 1)
    ]
    disconnected_rows = [
        (10, 50, 1),
        (10, 51, 4),
        (11, 50, 4),
        (11, 51, 1),
        (12, 90, 7),
    ]
    result_df = day_effects.expected_daily_views(
        create_dates_dataset(spark, tmp_path, chain_rows + disconnected_rows),
        max_matrix_days,
    )
    expected = [
        (channel_id, views, 2.0 if channel_id in (10, 11) else float(views))
        for channel_id, _, views in chain_rows + disconnected_rows
    ]
    assert_rows_equal(
        result_df.select("channel_id", "views", "expected_views"),
        expected,
        tolerance=1e-6,
    )


@pytest.mark.parametrize("mixes", [1, 3, 4, 6])
def test_segments_are_populated_when_channels_share_top_source(spark, tmp_path, mixes):
    rows = [
        dict(channel_id=channel_id, traffic_source=source, views=views)
        for channel_id in range(12)
        for source, views in (("Search", 100), ("Ads", 10 * (channel_id % mixes)))
    ]
    append_rows(tmp_path, "traffic_daily", rows)
    result_df = segments.traffic_mix_segments(Tables(spark, tmp_path).daily("traffic"))
    assert result_df.select("segment").distinct().count() == min(mixes, 4)


def test_segments_are_independent_of_row_order_and_join_strategy(
    spark, folders, set_conf, monkeypatch
):
    traffic_df = Tables(spark, folders["sf0.01"]).daily("traffic")
    expected = collect_sorted_rows(segments.traffic_mix_segments(traffic_df))
    set_conf("spark.sql.adaptive.enabled", "false")
    monkeypatch.setattr(segments, "MAX_BROADCAST_BYTES", 0)
    assert (
        collect_sorted_rows(segments.traffic_mix_segments(traffic_df.repartition(5)))
        == expected
    )


def test_video_estimates_are_independent_of_duplicates_and_row_order(spark, folders):
    content_df = Tables(spark, folders["sf0.1"]).daily("content")
    expected_df, result_df = map(
        sketches.approx_watched_videos,
        (content_df, content_df.union(content_df).repartition(5)),
    )
    assert_rows_equal(
        result_df.drop("views"), collect_sorted_rows(expected_df.drop("views"))
    )


def test_title_families_match_sql_when_channels_exceed_max_edges(spark, folders):
    result_df = families.video_title_families(
        Tables(spark, folders["sf0.01"]).daily("content"), max_edges=3
    )
    assert_rows_equal(
        result_df, run_duckdb_query("video_title_families", folders["sf0.01"])
    )
