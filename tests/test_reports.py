"""Tests for report options and for reports whose generated text has no reference SQL."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime

import pytest

from tests.support.compare import assert_rows_equal
from tests.support.made_up import write_tables
from viewledger.plans import charts, queries, questions


@pytest.fixture
def geography(spark):
    rows = [(1, None, 5), (1, "Unknown", 3), (1, "US", 9), (1, "ZZ", None)]
    return spark.createDataFrame(
        rows, "channel_id bigint, country string, views bigint"
    )


def test_null_country_is_merged_with_unknown_only_when_enabled(geography):
    unmerged_df = questions.top_countries(geography)
    merged_df = questions.top_countries(geography, merge_unknown=True, limit=2)
    assert unmerged_df.collect() == [
        (1, "US", 9),
        (2, "Unknown", 5),
        (3, "Unknown", 3),
        (4, "ZZ", None),
    ]
    assert merged_df.collect() == [(1, "US", 9), (2, "Unknown", 8)]


@pytest.mark.parametrize(("share_of", "share"), [("shown", 1.0), ("all", 0.75)])
def test_country_share_denominator_is_configurable(spark, geography, share_of, share):
    country_names_df = spark.createDataFrame(
        [("US", "United States")], "code string, country_name string"
    )
    series_df = charts.country_share_series(
        geography, country_names_df, limit=1, share_of=share_of
    )
    assert_rows_equal(series_df, [(1, 1, "US", "United States", 9, share, 3, True)])


def test_rank_label_totals_supports_any_measure(spark):
    df = spark.createDataFrame(
        [("a", 1), ("a", 2), ("b", None), (None, 5)], "title string, likes bigint"
    )
    assert questions.rank_label_totals(df, "title", "likes").collect() == [
        (1, None, 5),
        (2, "a", 3),
        (3, "b", None),
    ]


def test_daily_views_are_sorted_by_date(spark, folders):
    dates = [
        row.date for row in queries.daily_views(spark, folders["awkward"]).collect()
    ]
    assert dates == sorted(dates)


def test_recommendations_rank_outlier_metrics_first(spark, tmp_path):
    click_rates = {1: 0.5, 2: 5.0, 3: 6.0}
    search_views_by_channel = {1: 51, 2: 60, 3: 90}
    tables = {
        "channel_daily": [
            dict(channel_id=channel_id, views=100, impressions_ctr=rate)
            for channel_id, rate in click_rates.items()
        ],
        "traffic_daily": [
            dict(channel_id=channel_id, traffic_source=source, views=views)
            for channel_id, search_views in search_views_by_channel.items()
            for source, views in (("Search", search_views), ("Ads", 100 - search_views))
        ],
    }
    recommendations_df = queries.campaign_recommendations(
        spark, write_tables(tmp_path, tables)
    )
    expected = [
        (1, 1, "click_through"),
        (1, 2, "traffic"),
        (2, 1, "traffic"),
        (3, 1, "traffic"),
    ]
    assert_rows_equal(
        recommendations_df.select("channel_id", "rank", "topic"), expected
    )
    finding = recommendations_df.filter("topic = 'click_through'").first().finding
    assert finding == "0.5% of impressions lead to a click (network median 5.0%)"


def test_recommendations_normalize_and_resolve_country_codes_and_include_older_episodes(
    spark, tmp_path
):
    def make_episode(channel_id: int, month: str, views: int) -> dict:
        report_date = f"{datetime.strptime(f'{month} 7, 2024', '%b %d, %Y'):%Y-%m-%d}"
        metadata = dict(
            video_id=month, video_title=month, video_publish_time=f"{month} 1, 2024"
        )
        return dict(
            metadata,
            channel_id=channel_id,
            report_date=report_date,
            views_from_playlist=views,
        )

    recent_episodes = {"May": 100, "Jun": 500, "Jul": 100, "Aug": 100}
    episodes_by_channel = {
        1: recent_episodes,
        2: {"Jan": 9000, "Feb": 1, "Mar": 1, "Apr": 1, **recent_episodes},
    }
    tables = {
        "content_daily": [
            make_episode(channel_id, *episode)
            for channel_id, episodes in episodes_by_channel.items()
            for episode in episodes.items()
        ],
        "geography_daily": [
            dict(geography=code, views=views)
            for code, views in (("US", 30), ("us", 30), ("DE", 40))
        ],
        "country_names": [dict(code="US", country_name="Usonia")],
    }
    recommendations_df = queries.campaign_recommendations(
        spark, write_tables(tmp_path, tables)
    )
    follow_up_template = "Make a follow-up to '{}' and open playlists with it"
    country_row = (
        1,
        60.0,
        0.0,
        "Choose release hours, captions and guests for viewers in Usonia",
    )
    expected = [
        (1, 2.5, 0.0, follow_up_template.format("Jun")),
        (2, 9000 / (9803 / 8), 1.0, follow_up_template.format("Jan")),
        country_row,
    ]
    assert_rows_equal(
        recommendations_df.select("channel_id", "value", "priority", "advice"), expected
    )


def test_top_episode_priority_is_adjusted_for_episode_count(spark, tmp_path):
    views_by_channel = {
        1: [9000, 1000],
        2: [3000] + [1000] * 3,
        3: [3000] + [1000] * 39,
        4: [21_000] + [1000] * 39,
    }
    date_fields = dict(video_publish_time="Jan 1, 2024", report_date="2024-01-07")
    rows = [
        dict(
            date_fields,
            channel_id=channel_id,
            video_id=f"v{number}",
            video_title=f"Part {number}",
            views_from_playlist=views,
        )
        for channel_id, first_week_views in views_by_channel.items()
        for number, views in enumerate(first_week_views)
    ]
    recommendations_df = queries.campaign_recommendations(
        spark, write_tables(tmp_path, {"content_daily": rows})
    )
    expected = [(3, 3000 / 1050, 0.0), (1, 1.8, 2 / 3), (2, 2.0, 1 / 3), (4, 14.0, 1.0)]
    assert_rows_equal(
        recommendations_df.select("channel_id", "value", "priority"), expected
    )


def test_low_volume_recommendations_are_kept_with_lower_priority(spark, tmp_path):
    views_by_channel = {
        1: (7, 0),
        2: (9000, 1000),
        3: (6000, 4000),
        4: (6000, 4000),
        5: (5500, 4500),
    }
    rows = [
        dict(channel_id=channel_id, traffic_source=source, views=count)
        for channel_id, counts in views_by_channel.items()
        for source, count in zip(("Search", "Ads"), counts)
    ]
    recommendations_df = queries.campaign_recommendations(
        spark, write_tables(tmp_path, {"traffic_daily": rows})
    )
    assert dict(recommendations_df.select("channel_id", "priority").collect()) == {
        2: 1,
        1: 0.75,
        3: 0.25,
        4: 0.25,
        5: 0,
    }


@pytest.mark.parametrize("network", ["sf0.001", "awkward", "empty"])
def test_recommendations_have_no_nulls_and_are_ranked_by_priority(
    spark, folders, network
):
    rows_by_channel = defaultdict(list)
    for row in sorted(
        queries.campaign_recommendations(spark, folders[network]).collect()
    ):
        assert None not in tuple(row) and 0 <= row.priority <= 1
        rows_by_channel[row.channel_id].append(row)
    assert bool(rows_by_channel) == (network != "empty")
    for rows in rows_by_channel.values():
        assert [row.rank for row in rows] == list(
            range(1, len({row.topic for row in rows}) + 1)
        )
        assert [row.priority for row in rows] == sorted(
            (row.priority for row in rows), reverse=True
        )
