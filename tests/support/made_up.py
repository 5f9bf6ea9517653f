"""Synthetic test tables. All names, titles and malformed files are fictitious."""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from dataclasses import asdict
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from viewledger.rules import DEFAULT_RULES
from viewledger.sources.tables import SCHEMAS

NOON = datetime(2024, 3, 1, 12, tzinfo=UTC)

_ARROW_TYPES = dict(
    bigint=pa.int64(),
    double=pa.float64(),
    string=pa.string(),
    timestamp=pa.timestamp("us", "UTC"),
)
_DAILY_DEFAULTS = {
    "channel_id": 1,
    "report_date": "2024-02-28",
    "source_folder": "made up",
    "exported_at": NOON,
}

_INVALID_DATES = [
    None,
    "",
    "Total",
    "2024-02-30",
    "2024-1-05",
    "2024-01-05 ",
    "2024-01-05\n",
    "20240105",
    "0000-01-01",
]
_VIEW_COUNTS = [
    None,
    None,
    0,
    0,
    1,
    1,
    2,
    5,
    5,
    40,
    -1,
    -5,
    999,
    1000,
    2469,
    3_000_000_000,
]
_SUBSCRIBER_GAINS = [
    None,
    "",
    "0",
    "3.0",
    " 2 ",
    "-1",
    "+6",
    "1.5",
    "1e1",
    "1,204",
    "NaN",
    "4d",
    "1e999",
    "\t2",
    ".5",
    "٣",
]
_PUBLISH_DATES = [
    None,
    "Draft",
    "Dec 25, 2023",
    "dec 25, 2023",
    "JAN 03, 2024",
    "Jan 3, 2024",
    "Feb 30, 2024",
    "Jan 3,2024",
]
_TITLES = [
    None,
    "",
    "Ai",
    "ai",
    "AI",
    "Ai Ai_ Aid éAi 𝒜Ai Ai1 (Ai)",
    "Show | Episode 1: Ai: Tides",
    "Show:\u00a0 Tides\u3000\n",
    "Ends with:",
    " no colon ",
    "Café",
    "Cafe\u0301",
    'He said "tides, tides"',
    "Two\nlines",
    "😀 10 tips",
    "\uff21 wide",
]
_SOURCES = [
    None,
    "",
    "Unknown",
    "External",
    "external",
    "External ",
    "Search",
    "Playlists",
    "😀",
    "\uff21",
]
_COUNTRIES = [
    None,
    "",
    "Unknown",
    "NA",
    "na",
    "US",
    "us",
    "US ",
    "DE",
    "IN",
    "ZZ",
    "FR",
    "BR",
    "JP",
]
_STATUSES = [
    None,
    "",
    "Subscribed",
    "Not subscribed",
    "SUBSCRIBED",
    "Unsubscribed",
    "not_subscribed",
    'Abonné, "oui" \\',
]

_HEADERS = {
    "content": [
        "Content",
        "id",
        "Video title",
        "title",
        "Views from playlist",
        "view_count",
        "likes",
        "Duration",
        "#",
    ],
    "traffic": [
        "Date",
        "Traffic source",
        "traffic_source",
        "source",
        "Views",
        "view_count",
        "VIEWS",
    ],
    "geography": ["Date", "Geography", "Views", "Market", "region"],
    "subscriptions": [
        "Date",
        "Subscription status",
        "Who",
        "Views",
        "Plays",
        "subs_added",
    ],
    "dates": [
        "date",
        "day",
        "Date",
        "dt",
        "Views",
        "subs",
        "subs_gained",
        "New sub count",
        "a,b",
    ],
}
_NUMBER_CELLS = [
    "",
    "0",
    "7",
    "12",
    "-3",
    "12.0",
    "2.5",
    " 7 ",
    "1e3",
    "25e-1",
    "9" * 20,
]
_INVALID_NUMBER_CELLS = ["1,234", "NaN", "1d", " "]
_ISO_DATE_CELLS = [
    "2024-03-04",
    "2024-03-05",
    "2024/03/06",
    "20240307",
    "2024-03-04 08:00:00",
    "2024-03-08T23:59:59",
]
_OTHER_DATE_CELLS = [
    "Mar 4, 2024",
    "mar 09, 2024",
    "Feb 30, 2024",
    "2024-02-30",
    "Total",
    "",
    " 2024-03-04",
]
_TEXT_CELLS = [
    "",
    "NA",
    "null",
    "US",
    "Subscribed",
    "Not subscribed",
    "a,b",
    'say "hi"',
    "two\r\nlines",
    "back\\",
    "é😀",
]


def write_tables(output_dir: Path, tables: Mapping[str, Sequence[dict]]) -> str:
    """Write all tables to ``output_dir``. Omitted tables are empty, except ``column_rules``, which gets the defaults."""
    for name in SCHEMAS:
        append_rows(
            output_dir,
            name,
            tables.get(name, default_rule_rows() if name == "column_rules" else []),
        )
    return str(output_dir)


def append_rows(output_dir: Path, table_name: str, rows: Sequence[dict]) -> None:
    """Append rows to a table as a new Parquet file. Missing columns are null, or use a default if non-nullable."""
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype])
        for name, dtype in map(str.split, SCHEMAS[table_name].split(","))
    )
    table_dir = Path(output_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        [{**_DAILY_DEFAULTS, **row} for row in rows], schema
    )
    pq.write_table(arrow_table, table_dir / f"{len(os.listdir(table_dir)):03}.parquet")


def write_file_tree(root: Path, files: Mapping[str, str | bytes]) -> str:
    """Write files at paths relative to ``root``, increasing the modification time by one minute per file."""
    for index, (relative_path, body) in enumerate(files.items()):
        path = root / relative_path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(body.encode() if isinstance(body, str) else body)
        os.utime(path, (0, NOON.timestamp() + 60 * index))
    return str(root)


def read_file_tree(root: Path | str, pattern: str = "[0-9]*/*") -> dict[str, str]:
    """Return the text of each channel file, keyed by relative path."""
    return {
        path.relative_to(root).as_posix(): path.read_bytes().decode()
        for path in Path(root).glob(pattern)
    }


def default_rule_rows() -> list[dict]:
    """Return the default column rules as table rows."""
    rules = (
        {"stage": stage, "dataset": dataset, "target": target, "header": header}
        for stage, datasets in asdict(DEFAULT_RULES).items()
        for dataset, targets in datasets.items()
        for target, headers in targets.items()
        for header in headers
    )
    return [{"priority": priority, **rule} for priority, rule in enumerate(rules)]


def generate_edge_case_network(seed: int) -> dict[str, list[dict]]:
    """Generate a channel network from a few edge-case values, producing many ties, duplicates, nulls and near matches.

    Channel 1 has over a third of the daily rows, channel 0 has no data, and channel 12 is missing from ``channels``.
    """
    rng, channel_ids = Random(seed), range(1, 13)
    return {
        "channels": [
            {
                "channel_id": channel_id,
                "handle": f"Kanä-{channel_id}",
                "channel_name": rng.choice([None, "Made-up Show"]),
            }
            for channel_id in range(12)
        ],
        "country_names": [
            {"code": "NA", "country_name": "Namibia"},
            {"code": "US", "country_name": "United States"},
        ],
        "column_rules": rng.sample(default_rule_rows(), len(default_rule_rows())),
        "export_files": [
            file
            for channel_id in channel_ids
            for file in _generate_exports(rng, channel_id)
        ],
        "processed_files": [
            {
                "channel_id": channel_id,
                "dataset": dataset,
                "body": _generate_csv_body(rng, dataset),
            }
            for channel_id in range(1, 31)
            for dataset in _HEADERS
            if rng.random() < 0.9
        ],
        "content_daily": _generate_daily_rows(
            rng,
            video_id=[None, "a", "A", "b", "c", "d", "e", "f", "g"],
            video_title=_TITLES,
            video_publish_time=_PUBLISH_DATES,
            duration=[None, -1, 0, 599, 600, 4000],
            views_from_playlist=_VIEW_COUNTS,
            likes=[None, 0, 3],
        ),
        "traffic_daily": _generate_daily_rows(
            rng, traffic_source=_SOURCES, views=_VIEW_COUNTS
        ),
        "geography_daily": _generate_daily_rows(
            rng, geography=_COUNTRIES, views=_VIEW_COUNTS
        ),
        "subscription_daily": _generate_daily_rows(
            rng, subscription_status=_STATUSES, views=_VIEW_COUNTS
        ),
        "channel_daily": _generate_daily_rows(
            rng,
            views=_VIEW_COUNTS,
            watch_time_hours=[None, 0.25, 8.5, float("nan"), float("inf")],
            average_view_duration=[
                None,
                "0:00:26",
                "100:59:59",
                "5:47",
                "--",
                "0:61:00",
                "1000:00:00",
                " 0:00:26",
            ],
            average_percentage_viewed=[None, 12.5, 40.0, 130.0, float("nan")],
            impressions_ctr=[None, 0.0, 2.5, 7.0, float("-inf")],
            unique_viewers=[None, 1, 30],
            playlist_saves=[None, 0, 2],
            subscribers_gained=_SUBSCRIBER_GAINS,
        ),
    }


def _generate_daily_rows(rng: Random, **column_choices: Sequence) -> list[dict]:
    rows = []
    for channel_id, max_rows in enumerate(
        [300, 150, 80, 30, 10, 5, 3, 2, 2, 1, 1, 20], start=1
    ):
        for _ in range(rng.randint(max_rows // 2, max_rows)):
            day = date(2023, 12, 20) + timedelta(rng.randrange(80))
            delay = timedelta(
                rng.choice([2, 2, 2, 7, 8, 40]),
                rng.choice([0, 0, 3600, 3601, 7200, 86_399]),
            )
            rows.append(
                {
                    "channel_id": channel_id,
                    "report_date": (
                        day.isoformat()
                        if rng.random() < 0.9
                        else rng.choice(_INVALID_DATES)
                    ),
                    "exported_at": datetime(day.year, day.month, day.day, tzinfo=UTC)
                    + delay,
                    **{
                        name: rng.choice(choices)
                        for name, choices in column_choices.items()
                    },
                }
            )
    rows += rng.choices(rows, k=40)
    return rng.sample(rows, len(rows))


def _generate_exports(rng: Random, channel_id: int) -> list[dict]:
    folder_templates = {
        "content": ["Content_{}", "content_{}"],
        "traffic": ["TRAFFIC SOURCE_{} (1)", "Traffic Source_{}", "Traffic Sources_{}"],
        "geography": ["Geography_{}", "geography_{} (1)"],
        "subscriptions": ["Subscription_{}", "subscription status_{}"],
        "dates": ["Date_{}"],
    }
    return [
        {
            "channel_id": channel_id,
            "folder": template.format(f"Kanä-{channel_id}"),
            "file_name": name,
            "modified_at": NOON + timedelta(hours=rng.choice([0, 0, 1, 30, 31])),
            "body": _generate_csv_body(rng, dataset),
        }
        for dataset, templates in folder_templates.items()
        for template in templates
        for name in rng.sample(
            ["a.csv", "B.csv", "é 100%.csv", "_c.csv", "d.CSV", "e.txt"],
            rng.randint(0, 4),
        )
    ]


def _generate_csv_body(rng: Random, dataset: str) -> str:
    names = _HEADERS[dataset]
    header = rng.sample(names, rng.randint(1, len(names))) + rng.choices(
        names, k=rng.randint(0, 1)
    )
    choices = [_cell_choices(rng, name.lower()) for name in header]
    records = [
        [rng.choice(cells) for cells in choices]
        for _ in range(rng.choice([0, 1, 5, 5, 15, 30]))
    ]
    lines = [
        header,
        *(record[: rng.choice([None] * 8 + [1, -1])] for record in records),
    ]

    def format_cell(cell: str) -> str:
        return (
            '"' + cell.replace('"', '""') + '"'
            if set(cell) & set('",\n') or rng.random() < 0.05
            else cell
        )

    line_ending = rng.choice(["\n", "\r\n", "\n\n"])
    text = rng.choice(["", "", "\ufeff"]) + line_ending.join(
        ",".join(map(format_cell, line)) for line in lines
    )
    malformed_bodies = [
        "",
        "\n",
        *(
            text + line_ending + bad_line
            for bad_line in ('"cut off', 'in"si"de', '"a"b', "," * len(header))
        ),
    ]
    return (
        rng.choice(malformed_bodies)
        if rng.random() < 0.15
        else text + rng.choice([line_ending, ""])
    )


def _cell_choices(rng: Random, name: str) -> list[str]:
    if name in ("date", "day", "dt"):
        return _OTHER_DATE_CELLS + _ISO_DATE_CELLS[: rng.choice([0, 1, 6, 6])]
    if any(
        part in name for part in ("view", "subs_", "count", "like", "duration", "plays")
    ) or name in ("#", "subs"):
        return rng.choice(
            [
                _NUMBER_CELLS[1:5],
                _NUMBER_CELLS,
                _NUMBER_CELLS * 3 + _INVALID_NUMBER_CELLS,
            ]
        )
    return _TEXT_CELLS
