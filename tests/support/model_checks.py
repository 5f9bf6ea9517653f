"""Validate approximate queries and models against exact reference values from DuckDB and NumPy.

Each function in ``CHECKS`` takes the query result as a pandas DataFrame and a ``sql`` callable that runs a
statement against the typed daily rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd


def assert_frames_match(
    result: pd.DataFrame,
    expected: pd.DataFrame,
    key_columns: list[str],
    tolerance: float = 1e-9,
) -> None:
    def normalize_and_sort(df):
        df = df.assign(
            **{
                name: pd.to_datetime(df[name])
                for name in ("date", "month")
                if name in key_columns
            }
        )
        return df[list(expected.columns)].sort_values(key_columns, ignore_index=True)

    pd.testing.assert_frame_equal(
        normalize_and_sort(result),
        normalize_and_sort(expected),
        check_dtype=False,
        rtol=tolerance,
        atol=1e-7,
    )


def error_ratio(result: pd.DataFrame, transform=np.log1p) -> float:
    def mean_absolute_error(column):
        return np.abs(transform(result[column]) - transform(result["actual"])).mean()

    return mean_absolute_error("predicted") / mean_absolute_error("baseline")


def approx_watched_videos(result, sql):
    exact_counts = sql("""
        SELECT coalesce(left(report_date, 7), 'all') AS period, count(DISTINCT video_id) AS exact,
            coalesce(sum(views), 0)::BIGINT AS views
        FROM content WHERE video_id IS NOT NULL AND views > 0 AND date IS NOT NULL
        GROUP BY ROLLUP (left(report_date, 7))
    """)
    assert_frames_match(result, exact_counts[["period", "views"]], ["period"])
    joined = result.merge(exact_counts, on="period")
    assert (
        (joined.videos - joined.exact).abs() <= np.maximum(2, 0.05 * joined.exact)
    ).all()


def approx_daily_view_quantiles(result, sql):
    observed = sql(
        "SELECT month, views FROM dates WHERE views IS NOT NULL AND date IS NOT NULL"
    )
    assert len(result) == 3 * observed.month.nunique()
    for month, quantiles in result.sort_values("percentile").groupby("month"):
        views = observed.views[observed.month == pd.Timestamp(month)]
        assert (
            list(quantiles.percentile) == [50, 90, 99]
            and quantiles.views.is_monotonic_increasing
        )
        for row in quantiles.itertuples():
            assert row.observations == len(views) and (views == row.views).any()
            assert (views < row.views).sum() <= (row.percentile / 100 + 0.005) * len(
                views
            ) + 1
            assert (views <= row.views).sum() >= (row.percentile / 100 - 0.005) * len(
                views
            ) - 1


def approx_top_titles(result, sql):
    totals = sql(
        "SELECT title, sum(views)::BIGINT AS total FROM content WHERE views > 0 GROUP BY title"
    ).dropna()
    totals = totals.set_index("title").total
    error_bound = totals.sum() / 100_000
    result = result.sort_values(["estimated_views", "title"], ascending=[False, True])
    assert (
        list(result["rank"]) == list(range(1, min(10, len(totals)) + 1))
        and result.title.is_unique
    )
    assert (
        np.abs(totals[result.title].to_numpy() - result.estimated_views) <= error_bound
    ).all()
    assert (
        totals.drop(result.title) <= totals[result.title].min() + 2 * error_bound
    ).all()


def expected_daily_views(result, sql):
    daily_df = sql("SELECT channel_id, date, views FROM channel_days WHERE views > 0")
    design_matrix = pd.get_dummies(
        daily_df[["channel_id", "date"]].astype("category")
    ).to_numpy(float)
    effects = np.linalg.lstsq(
        design_matrix.T @ design_matrix,
        design_matrix.T @ np.log(daily_df.views.to_numpy(float)),
        rcond=1e-12,
    )[0]
    expected = np.exp(design_matrix @ effects)
    assert_frames_match(
        result,
        daily_df.assign(expected_views=expected, lift=daily_df.views / expected),
        ["channel_id", "date"],
        1e-6,
    )


def traffic_mix_segments(result, sql):
    totals = sql("""
        SELECT channel_id, traffic_source, sum(views)::BIGINT AS total
        FROM traffic WHERE traffic_source IS NOT NULL AND views > 0 GROUP BY ALL
    """).pivot(index="channel_id", columns="traffic_source", values="total").fillna(0)
    assert sorted(result.channel_id) == list(totals.index)
    if totals.empty:
        return
    shares = totals.div(totals.sum(axis=1), axis=0)
    result = result.set_index("channel_id").sort_index()
    assert list(result.top_source) == list(totals.idxmax(axis=1))
    assert set(result.segment) <= {0, 1, 2, 3}
    assert result.segment.nunique() == min(4, len(shares.drop_duplicates()))

    def compute_centroid_distances(labels):
        return np.linalg.norm(shares - shares.groupby(labels).transform("mean"), axis=1)

    np.testing.assert_allclose(
        result.distance, compute_centroid_distances(result.segment), atol=1e-9
    )
    centroids = shares.groupby(result.segment).mean().to_numpy()
    min_distances = np.min(
        [np.linalg.norm(shares - centroid, axis=1) for centroid in centroids], axis=0
    )
    assert (min_distances < result.distance - 1e-6).mean() <= 0.01
    top_sources = (
        result.top_source.value_counts()
        .sort_index()
        .sort_values(ascending=False, kind="stable")
        .index[:3]
    )
    baseline_labels = result.top_source.map(
        {source: label for label, source in enumerate(top_sources)}
    ).fillna(3)
    assert (result.distance**2).sum() <= (
        compute_centroid_distances(baseline_labels) ** 2
    ).sum() + 1e-9


def view_drivers_regression(result, sql):
    daily_df = sql("""
        SELECT channel_id, ln(views) AS target, impressions_ctr, average_percentage_viewed,
            (isodow(date) >= 6)::DOUBLE AS weekend, (released IS NOT NULL)::DOUBLE AS release_day
        FROM dates
        LEFT JOIN (SELECT DISTINCT channel_id, published AS date, 1 AS released FROM content) USING (channel_id, date)
        WHERE date IS NOT NULL AND views > 0 AND isfinite(impressions_ctr) AND isfinite(average_percentage_viewed)
    """)
    features = list(daily_df.columns[2:])
    design_matrix = np.hstack(
        [daily_df[features], pd.get_dummies(daily_df.channel_id).to_numpy(float)]
    )
    coefficients, _, rank, _ = np.linalg.lstsq(
        design_matrix, daily_df.target.to_numpy(float), rcond=None
    )
    factors = (
        np.exp(coefficients[:4])
        if rank == design_matrix.shape[1]
        else np.full(4, np.nan)
    )
    expected = pd.DataFrame(
        {"feature": features, "factor": factors, "observations": len(daily_df)}
    )
    assert_frames_match(result, expected, ["feature"], 1e-7)


def daily_views_forecast(result, sql):
    expected = sql("""
        WITH figures AS (
            SELECT channel_id, date, last(views ORDER BY exported_at, views) AS actual,
                date > max(date) OVER () - 7 AS tested
            FROM dates WHERE views >= 0 AND date IS NOT NULL GROUP BY channel_id, date
        )
        SELECT channel_id, date, actual, baseline
        FROM figures JOIN (
            SELECT channel_id, list_avg(list(actual ORDER BY date DESC)[:7]) AS baseline
            FROM figures WHERE NOT tested GROUP BY channel_id HAVING count(*) >= 28
        ) USING (channel_id)
        WHERE tested
    """)
    assert_frames_match(result, expected, ["channel_id", "date"])
    assert np.isfinite(result.predicted).all() and (result.predicted >= 0).all()
    assert len(result) < 200 or error_ratio(result) <= 0.9


def subscriber_gain_model(result, sql):
    expected = sql("""
        WITH kept AS (
            SELECT channel_id, date, views, gain, date > max(date) OVER () - 28 AS tested
            FROM dates WHERE views > 0 AND date IS NOT NULL AND gain IS NOT NULL
            QUALIFY row_number() OVER (
                PARTITION BY channel_id, date ORDER BY exported_at DESC, views DESC, gain DESC
            ) = 1
        )
        SELECT channel_id, date, gain AS actual, views * rate AS baseline
        FROM kept JOIN (SELECT channel_id, sum(gain) / sum(views) AS rate FROM kept WHERE NOT tested GROUP BY ALL)
            USING (channel_id)
        WHERE tested
    """)
    assert_frames_match(result, expected, ["channel_id", "date"])
    assert np.isfinite(result.predicted).all()
    assert len(result) < 500 or error_ratio(result, np.arcsinh) <= 0.95


def episode_outlook(result, sql):
    expected = sql("""
        WITH days AS (
            SELECT channel_id, video_id, date, last(views ORDER BY exported_at, views) AS figure,
                min(min(published)) OVER (PARTITION BY channel_id, video_id) AS released,
                max(date) OVER () AS last_day
            FROM content WHERE video_id IS NOT NULL AND views >= 0 AND date IS NOT NULL
            GROUP BY channel_id, video_id, date
        ), videos AS (
            SELECT channel_id, video_id, last_day - released >= 56 AS trains,
                sum(figure) FILTER (date - released < 7)::BIGINT AS first_week,
                sum(figure) FILTER (date - released >= 7)::BIGINT AS actual
            FROM days WHERE date - released BETWEEN 0 AND 27 GROUP BY ALL HAVING count(*) = 28
        )
        SELECT channel_id, video_id, first_week, actual,
            first_week * (SELECT coalesce(sum(actual) / nullif(sum(first_week), 0), 1) FROM videos WHERE trains)
                AS baseline
        FROM videos WHERE NOT trains
    """)
    assert_frames_match(result, expected, ["channel_id", "video_id"])
    assert np.isfinite(result.predicted).all() and (result.predicted >= 0).all()
    assert len(result) < 50 or error_ratio(result) <= (0.9 if len(result) >= 500 else 1)


CHECKS = {
    check.__name__: check
    for check in (
        approx_watched_videos,
        approx_daily_view_quantiles,
        approx_top_titles,
        expected_daily_views,
        traffic_mix_segments,
        view_drivers_regression,
        daily_views_forecast,
        subscriber_gain_model,
        episode_outlook,
    )
}
