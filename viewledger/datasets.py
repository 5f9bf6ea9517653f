"""Definitions of the five datasets that every channel exports and their warehouse table schemas."""

from __future__ import annotations

from dataclasses import dataclass

COLUMN_TYPES = {
    "video_id": "string",
    "title": "string",
    "traffic_source": "string",
    "country": "string",
    "audience_type": "string",
    "date": "date",
    "views": "bigint",
    "likes": "bigint",
    "avg_view_duration": "double",
    "subs_gained": "double",
}
CONVERTED_COLUMNS = [
    name for name, data_type in COLUMN_TYPES.items() if data_type != "string"
]


@dataclass(frozen=True)
class Dataset:
    """Schema and folder naming rules for an exported dataset.

    The export folder name is one of ``folder_prefixes`` followed by the channel handle. With ``exact_folder``
    the name must match exactly; otherwise case and any suffix are ignored, and earlier prefixes take precedence.
    """

    name: str
    daily_table: str
    columns: tuple[str, ...]
    folder_prefixes: tuple[str, ...]
    exact_folder: bool

    @property
    def key(self) -> str:
        """The name of the dataset's key column."""
        return self.columns[0]

    @property
    def label(self) -> str | None:
        """The dimension column (the key), or None if the dataset is keyed by date."""
        return None if self.key == "date" else self.key

    @property
    def schema(self) -> str:
        """The warehouse table schema as a DDL string."""
        return ", ".join(
            [
                "channel_id bigint",
                *(f"{name} {COLUMN_TYPES[name]}" for name in self.columns),
            ]
        )


DATASETS = {
    dataset.name: dataset
    for dataset in (
        Dataset(
            name="content",
            daily_table="content_daily",
            columns=("video_id", "title", "views", "likes", "avg_view_duration"),
            folder_prefixes=("Content_",),
            exact_folder=True,
        ),
        Dataset(
            name="traffic",
            daily_table="traffic_daily",
            columns=("traffic_source", "views"),
            folder_prefixes=("Traffic Source_", "Traffic Sources_"),
            exact_folder=False,
        ),
        Dataset(
            name="geography",
            daily_table="geography_daily",
            columns=("country", "views"),
            folder_prefixes=("Geography_",),
            exact_folder=True,
        ),
        Dataset(
            name="subscriptions",
            daily_table="subscription_daily",
            columns=("audience_type", "views"),
            folder_prefixes=("Subscription_", "Subscription Status_"),
            exact_folder=False,
        ),
        Dataset(
            name="dates",
            daily_table="channel_daily",
            columns=("date", "views", "subs_gained"),
            folder_prefixes=("Date_",),
            exact_folder=True,
        ),
    )
}
