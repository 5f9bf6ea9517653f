"""Rules that map CSV headers to target columns for each stage and dataset."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

HeaderMappings = dict[str, dict[str, list[str]]]


@dataclass(frozen=True)
class ColumnRules:
    """Header mappings for each stage, as ``{dataset: {target column: [headers in priority order]}}``.

    ``standardize`` lists aliases to rename, ``warehouse`` lists the exact source headers for each table
    column, and ``resolve`` lists candidate names for the analysis job's fuzzy matching.
    """

    standardize: HeaderMappings = field(default_factory=dict)
    warehouse: HeaderMappings = field(default_factory=dict)
    resolve: HeaderMappings = field(default_factory=dict)

    @classmethod
    def from_table(cls, rules_df: DataFrame) -> ColumnRules:
        """Load rules from a DataFrame with priority, stage, dataset, target and header columns."""
        mappings_by_stage: dict[str, HeaderMappings] = {
            "standardize": {},
            "warehouse": {},
            "resolve": {},
        }
        for row in sorted(rules_df.collect(), key=lambda rule: rule.priority):
            if row.stage in mappings_by_stage:
                mappings_by_stage[row.stage].setdefault(row.dataset, {}).setdefault(
                    row.target, []
                ).append(row.header)
        return cls(**mappings_by_stage)


# Known header variants from the video platform's exports and from manually created files.
DEFAULT_RULES = ColumnRules(
    standardize={
        "content": {
            "views": ["view_count", "views_total"],
            "title": ["video_title"],
            "video_id": ["videoId", "id"],
            "likes": ["like_count"],
            "avg_view_duration": ["avg_watch_seconds", "avg_view_duration_sec"],
        },
        "traffic": {
            "traffic_source": ["source", "traffic_source_type"],
            "views": ["view_count"],
        },
        "geography": {
            "country": [
                "country_name",
                "country_code",
                "region",
                "region_name",
                "location",
                "geo",
            ],
            "views": ["view_count"],
        },
        "subscriptions": {
            "subs_gained": ["subscribers_gained", "subs_added", "subscribers_added"]
        },
        "dates": {
            "date": ["day", "report_date", "dt", "timestamp"],
            "subs_gained": [
                "subscribers_gained",
                "subs_added",
                "subscribers_added",
                "net_subscribers",
                "subscribers_net",
                "subs",
            ],
        },
    },
    warehouse={
        "content": {
            "video_id": ["Content", "video_id"],
            "title": ["Video title", "title"],
            "views": ["Views from playlist", "views"],
            "likes": ["likes"],
            "avg_view_duration": ["Duration", "avg_view_duration"],
        },
        "traffic": {
            "traffic_source": ["Traffic source", "traffic_source"],
            "views": ["Views", "views"],
        },
        "geography": {"country": ["Geography", "country"], "views": ["Views", "views"]},
        "subscriptions": {
            "audience_type": ["Subscription status", "audience_type"],
            "views": ["Views", "views"],
        },
        "dates": {
            "date": ["date"],
            "views": ["Views", "views"],
            "subs_gained": ["subs_gained"],
        },
    },
    resolve={
        "content": {
            "views": ["views", "view_count", "views_total", "views_sum"],
            "title": ["title", "video_title", "video title", "name", "videoname"],
            "video_id": [
                "video_id",
                "video id",
                "content",
                "content_id",
                "id",
                "videoid",
            ],
            "likes": ["likes", "like_count", "likes_total"],
            "avg_view_duration": [
                "avg_view_duration",
                "average_view_duration",
                "avg_watch_seconds",
                "avg_view_duration_sec",
                "duration",
            ],
        },
        "traffic": {
            "traffic_source": ["traffic_source", "source", "traffic_source_type"],
            "views": ["views", "view_count"],
        },
        "geography": {
            "country": [
                "country",
                "country_name",
                "country_code",
                "geo",
                "location",
                "region",
                "region_name",
                "region_code",
            ],
            "views": ["views", "view_count"],
        },
        "subscriptions": {
            "audience_type": [
                "audience_type",
                "viewer_status",
                "subscription_status",
                "subscriber_status",
                "status",
            ],
            "views": ["views", "view_count", "views_total", "views_sum"],
        },
        "dates": {
            "date": ["date", "day", "report_date"],
            "subs_gained": [
                "subs_gained",
                "subscribers_gained",
                "subs_added",
                "subscribers_added",
                "subs",
                "subscribers",
                "net_subscribers",
                "subscribers_net",
            ],
        },
    },
)
