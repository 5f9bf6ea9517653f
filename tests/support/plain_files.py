"""Pure-Python reference implementations of the file jobs, written for clarity rather than speed.

Each function in ``REFERENCE_IMPLEMENTATIONS`` takes the tables as lists of dicts and yields the expected rows as tuples.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from datetime import date, datetime
from decimal import Decimal
from itertools import compress
from typing import NamedTuple

FOLDER_PREFIXES = {
    "content": ["Content_"],
    "traffic": ["Traffic Source_", "Traffic Sources_"],
    "geography": ["Geography_"],
    "subscriptions": ["Subscription_", "Subscription Status_"],
    "dates": ["Date_"],
}
TEXT_TARGETS = ("video_id", "title", "traffic_source", "country", "audience_type")
TYPED_TARGETS = ("date", "views", "likes", "avg_view_duration", "subs_gained")


class Csv(NamedTuple):
    header: list[str]
    records: list[list[str | None]]

    def column(self, index: int | None) -> list[str | None]:
        return [None if index is None else record[index] for record in self.records]

    def index(self, names) -> int | None:
        return next(
            (self.header.index(name) for name in names if name in self.header), None
        )

    def is_numeric(self, index: int) -> bool:
        return bool(self.records) and all(
            cell is None or number(cell) is not None for cell in self.column(index)
        )


def parse_csv(body: str) -> Csv | None:
    """Parse CSV text into a header and null-padded records, or return None if it is malformed."""
    rows, row, cell, state = [], [], "", "start"
    for token in [*re.findall(r"\r\n|.", body.removeprefix("\ufeff"), re.DOTALL), "\n"]:
        if state == "quoted":
            cell, state = (cell, "closed") if token == '"' else (cell + token, state)
        elif token == '"':
            if state == "plain":
                return None
            cell, state = cell + '"' * (state == "closed"), "quoted"
        elif token == ",":
            row, cell, state = [*row, cell], "", "start"
        elif token.endswith("\n"):
            if row or state != "start":
                rows.append([*row, cell])
            row, cell, state = [], "", "start"
        elif state == "closed":
            return None
        else:
            cell, state = cell + token, "plain"
    if state == "quoted" or not rows or any(len(row) > len(rows[0]) for row in rows):
        return None
    header, *records = rows
    return Csv(
        header,
        [
            [cell or None for cell in record] + [None] * (len(header) - len(record))
            for record in records
        ],
    )


def number(cell: str | None) -> float | None:
    if (
        cell
        and re.fullmatch(r" *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *", cell)
        and math.isfinite(float(cell))
    ):
        return float(cell)
    return None


def is_fractional(cell: str | None) -> bool:
    return (
        number(cell) is not None and Decimal(cell) != Decimal(cell).to_integral_value()
    )


def whole(cell: str | None) -> int | None:
    if (
        number(cell) is None
        or is_fractional(cell)
        or not -(2**63) <= Decimal(cell) < 2**63
    ):
        return None
    return int(Decimal(cell))


def iso_day(cell: str | None) -> date | None:
    patterns = (
        r"(\d{4})-(\d\d)-(\d\d)(?:[ T]\d\d:\d\d:\d\d)?",
        r"(\d{4})/(\d\d)/(\d\d)",
        r"(\d{4})(\d\d)(\d\d)",
    )
    for pattern in patterns:
        if match := re.fullmatch(pattern, cell or "", re.ASCII):
            try:
                return date(*map(int, match.groups()))
            except ValueError:
                return None
    return None


def parse_month_name_date(cell: str | None) -> date | None:
    try:
        match = re.fullmatch(r"[A-Za-z]{3} \d\d?, \d{4}", cell or "", re.ASCII)
        return datetime.strptime(cell, "%b %d, %Y").date() if match else None
    except ValueError:
        return None


def parse_dates(cells: list[str | None]) -> list[date | None]:
    iso_dates = [iso_day(cell) for cell in cells]
    return (
        iso_dates if any(iso_dates) else [parse_month_name_date(cell) for cell in cells]
    )


def cast_cells(target: str, cells: list[str | None]) -> list:
    if target in TEXT_TARGETS:
        return cells
    return (
        parse_dates(cells)
        if target == "date"
        else list(map(whole if target in ("views", "likes") else number, cells))
    )


def sum_or_none(values):
    non_null = [value for value in values if value is not None]
    return sum(non_null) if non_null else None


def get_header_candidates(tables, stage: str, dataset: str) -> dict[str, list[str]]:
    candidates = defaultdict(list)
    for rule in sorted(tables["column_rules"], key=lambda rule: rule["priority"]):
        if (rule["stage"], rule["dataset"]) == (stage, dataset):
            candidates[rule["target"]].append(rule["header"])
    return candidates


def iter_readable_files(tables):
    for file in tables["processed_files"]:
        if csv := parse_csv(file["body"]):
            yield file["channel_id"], file["dataset"], csv


def group_exports_by_folder(tables) -> dict[tuple[int, str], list[dict]]:
    """Group CSV exports by channel and folder, most recently modified first."""
    folders = {
        (file["channel_id"], file["folder"]): [] for file in tables["export_files"]
    }
    by_name = sorted(tables["export_files"], key=lambda file: file["file_name"])
    for file in sorted(by_name, key=lambda file: file["modified_at"], reverse=True):
        if file["file_name"].endswith(".csv"):
            folders[file["channel_id"], file["folder"]].append(file)
    return folders


def select_latest_exports(tables):
    folders = group_exports_by_folder(tables)
    folder_names = defaultdict(list)
    for channel_id, folder in sorted(folders):
        folder_names[channel_id].append(folder)
    for channel in tables["channels"]:
        channel_id = channel["channel_id"]
        for dataset, prefixes in FOLDER_PREFIXES.items():
            matching_folders = (
                name
                for expected in (prefix + channel["handle"] for prefix in prefixes)
                for name in folder_names[channel_id]
                if (
                    name == expected
                    if len(prefixes) == 1
                    else name.lower().startswith(expected.lower())
                )
            )
            folder = next(matching_folders, None)
            yield channel_id, dataset, folder, next(
                iter(folders.get((channel_id, folder), [])), None
            )


def standardize_csv(tables, dataset: str, csv: Csv) -> Csv:
    aliases = {
        name: target
        for target, names in get_header_candidates(
            tables, "standardize", dataset
        ).items()
        for name in names
    }
    renamed = [aliases.get(name, name) for name in csv.header]
    header = list(dict.fromkeys(renamed))
    records = [
        {
            name: next(
                (
                    cell
                    for column, cell in zip(renamed, record)
                    if column == name and cell
                ),
                None,
            )
            for name in header
        }
        for record in csv.records
    ]
    if dataset == "dates" and "date" in header:
        parsed_dates = parse_dates([record["date"] for record in records])
        records = [
            {**record, "date": day.isoformat()}
            for record, day in zip(records, parsed_dates)
            if day
        ]
    if dataset == "dates" and "subs_gained" in header:
        records = [
            (
                {**record, "subs_gained": "0"}
                if number(record["subs_gained"]) is None
                else record
            )
            for record in records
        ]
    return Csv(header, [list(record.values()) for record in records])


def load_typed_columns(tables, dataset: str, csv: Csv) -> dict[str, list]:
    candidates = get_header_candidates(tables, "warehouse", dataset)
    return {
        target: cast_cells(target, csv.column(csv.index(candidates[target])))
        for target in TEXT_TARGETS + TYPED_TARGETS
    }


def resolve(
    dataset: str, target: str, candidates: list[str], csv: Csv
) -> tuple[str, int | None]:
    def normalize(name):
        return re.sub("[^a-z0-9]", "", name.lower())

    def iter_matches(names):
        pairs = [
            (normalize(name), normalize(column), index)
            for name in names
            for index, column in enumerate(csv.header)
        ]
        yield from (("exact", index) for name, column, index in pairs if name == column)
        for name, column, index in pairs:
            if min(len(name), len(column)) >= 3 and (name in column or column in name):
                yield "partial", index

    def iter_fallbacks():
        if target == "date":
            yield from (index for _, index in iter_matches(["dt", "timestamp"]))
        for index, name in enumerate(csv.header):
            expects_text = target in ("country", "audience_type")
            is_subs_candidate = (
                target == "subs_gained" and dataset == "dates" and "sub" in name.lower()
            )
            if (
                expects_text
                or is_subs_candidate
                or (dataset, target) == ("subscriptions", "views")
            ):
                if csv.is_numeric(index) != expects_text:
                    yield index

    return next(iter_matches(candidates), None) or next(
        (("fallback", index) for index in iter_fallbacks()), ("missing", None)
    )


def ingest_latest_exports(tables):
    for channel_id, dataset, folder, file in select_latest_exports(tables):
        csv = file and parse_csv(file["body"])
        status = "ok" if csv else "error" if file else "missing"
        yield channel_id, dataset, status, folder, file and file[
            "file_name"
        ], csv and len(csv.records)


def standardize_processed_files(tables):
    for file in tables["processed_files"]:
        channel_id = file["channel_id"]
        dataset = file["dataset"]
        csv = parse_csv(file["body"])
        if not csv:
            yield channel_id, dataset, "error", None, None, None, None
            continue
        header, records = standardized = standardize_csv(tables, dataset, csv)
        has_subs = dataset == "dates" and "subs_gained" in header
        subs_gained = (
            sum(
                map(float, standardized.column(standardized.index(["subs_gained"]))),
                0.0,
            )
            if has_subs
            else None
        )
        status = "no_date" if dataset == "dates" and "date" not in header else "ok"
        yield channel_id, dataset, status, "|".join(header), len(records), len(
            csv.records
        ) - len(records), subs_gained


def build_warehouse(tables):
    for channel_id, dataset, csv in iter_readable_files(tables):
        yield from (
            (dataset, channel_id, *values)
            for values in zip(*load_typed_columns(tables, dataset, csv).values())
        )


def coercion_rejects(tables):
    for channel_id, dataset, csv in iter_readable_files(tables):
        for target, candidates in get_header_candidates(
            tables, "warehouse", dataset
        ).items():
            if target in TYPED_TARGETS:
                index = csv.index(candidates)
                cells = csv.column(index)
                valid = len(cells) - cast_cells(target, cells).count(None)
                empty = cells.count(None)
                fractional = (
                    sum(map(is_fractional, cells))
                    if target in ("views", "likes")
                    else 0
                )
                source_column = None if index is None else csv.header[index]
                invalid = len(cells) - valid - empty - fractional
                yield channel_id, dataset, target, source_column, valid, empty, fractional, invalid


def resolve_columns(tables):
    for channel_id, dataset, csv in iter_readable_files(tables):
        for target, candidates in get_header_candidates(
            tables, "resolve", dataset
        ).items():
            method, index = resolve(dataset, target, candidates, csv)
            column = (None, None) if index is None else (csv.header[index], index + 1)
            has_warning = method in ("fallback", "missing") and (
                dataset != "content" or target == "views"
            )
            yield channel_id, dataset, target, method, *column, has_warning


def analysis_run(tables):
    channels = {
        file["channel_id"]: defaultdict(list) for file in tables["processed_files"]
    }
    for channel_id, dataset, csv in iter_readable_files(tables):
        columns = channels[channel_id]
        columns[dataset, "video_id"] = columns[dataset, "date"] = range(
            1, len(csv.records) + 1
        )
        for target, candidates in get_header_candidates(
            tables, "resolve", dataset
        ).items():
            if (index := resolve(dataset, target, candidates, csv)[1]) is not None:
                columns[dataset, target] = cast_cells(target, csv.column(index))
    for channel_id, columns in channels.items():
        durations = [
            value
            for value in columns["content", "avg_view_duration"]
            if value is not None
        ]
        audience_views = [
            (status.lower(), views or 0)
            for status, views in zip(
                columns["subscriptions", "audience_type"],
                columns["subscriptions", "views"],
            )
            if status
        ]
        total_views = sum(views for _, views in audience_views)
        subscriber_views = sum(
            views
            for status, views in audience_views
            if "sub" in status and "not" not in status
        )
        yield (
            channel_id,
            len(set(columns["content", "video_id"]) - {None}),
            sum_or_none(columns["content", "views"]) or 0,
            sum_or_none(columns["content", "likes"]) or 0,
            sum(durations) / len(durations) if durations else None,
            sum(
                filter(
                    None,
                    compress(columns["dates", "subs_gained"], columns["dates", "date"]),
                ),
                0.0,
            ),
            subscriber_views / total_views if total_views else None,
        )


def data_dictionary_report(tables):
    for channel_id, dataset, csv in iter_readable_files(tables):
        for index, name in enumerate(csv.header):
            all_integers = all(
                whole(cell) is not None and re.fullmatch("[-+ 0-9]+", cell)
                for cell in csv.column(index)
            )
            dtype = (
                "object"
                if not csv.is_numeric(index)
                else "int64" if all_integers else "float64"
            )
            yield channel_id, dataset, index + 1, name, dtype, ""


def notebook_questions_run(tables):
    questions = {
        "traffic": ("traffic", "traffic_source", None, "Unknown"),
        "content": ("titles", "title", 10, None),
        "geography": ("countries", "country", 10, "Unknown"),
        "subscriptions": ("audience", "audience_type", None, None),
        "dates": ("daily", "date", None, None),
    }
    for channel_id, dataset, csv in iter_readable_files(tables):
        question, group_key, limit, null_label = questions[dataset]
        columns, groups = load_typed_columns(tables, dataset, csv), defaultdict(list)
        for label, views in zip(columns[group_key], columns["views"]):
            groups[str(label or "")].append(views)
        totals = sorted(
            (label, sum_or_none(views))
            for label, views in groups.items()
            if label or group_key != "date"
        )
        if group_key != "date":
            totals.sort(key=lambda pair: math.inf if pair[1] is None else -pair[1])
        for rank, (label, views) in enumerate(totals[:limit], start=1):
            yield channel_id, question, rank, label or null_label, views


def full_refresh(tables):
    for channel_id, dataset, folder, file in select_latest_exports(tables):
        if csv := file and parse_csv(file["body"]):
            header = csv.header if "source" in csv.header else [*csv.header, "source"]
            records = [
                [
                    folder if name == "source" else cell
                    for name, cell in zip(header, [*record, None])
                ]
                for record in csv.records
            ]
            views = load_typed_columns(
                tables, dataset, standardize_csv(tables, dataset, Csv(header, records))
            )["views"]
            yield channel_id, dataset, True, len(views), sum_or_none(views)
        else:
            yield channel_id, dataset, False, 0, None


def apply_new_exports(tables):
    def get_distinct_dates(csv):
        date_headers = ("date", "day", "report_date", "dt", "timestamp")
        date_indices = [
            index
            for index, name in enumerate(csv.header if csv else [])
            if name.lower() in date_headers
        ]
        return (
            set(parse_dates(csv.column(date_indices[0]))) - {None}
            if date_indices
            else set()
        )

    existing_files = {
        (channel_id, dataset): csv
        for channel_id, dataset, csv in iter_readable_files(tables)
    }
    for channel_id, dataset, _, file in select_latest_exports(tables):
        old_csv = existing_files.get((channel_id, dataset))
        new_csv = file and parse_csv(file["body"])
        action = (
            ("replaced" if old_csv else "added")
            if new_csv
            else ("kept" if old_csv else "absent")
        )
        old_dates = get_distinct_dates(old_csv)
        new_dates = get_distinct_dates(new_csv or old_csv)
        yield channel_id, dataset, action, len(new_dates - old_dates), len(
            old_dates - new_dates
        ), max(new_dates, default=None)


def sql_script_run(tables):
    columns = defaultdict(list)
    for _, dataset, csv in iter_readable_files(tables):
        for target, values in load_typed_columns(tables, dataset, csv).items():
            columns[dataset, target] += values

    def sum_by_key(dataset, key, measure="views"):
        groups = defaultdict(list)
        for label, value in zip(columns[dataset, key], columns[dataset, measure]):
            groups[label and str(label)].append(value)
        return [(label, None, sum_or_none(values)) for label, values in groups.items()]

    content = zip(
        *(columns["content", target] for target in ("video_id", "title", "views"))
    )
    query_results = [
        (
            [
                (video_id or "", title or "", views, None)
                for video_id, title, views in content
            ],
            10,
            None,
        ),
        (
            [(*row, None) for row in sum_by_key("traffic", "traffic_source")],
            None,
            "Unknown",
        ),
        ([(*row, None) for row in sum_by_key("geography", "country")], 10, "Unknown"),
        (
            [
                (day, None, None, subs_gained)
                for day, _, subs_gained in sum_by_key("dates", "date", "subs_gained")
            ],
            None,
            None,
        ),
        (
            [(*row, None) for row in sum_by_key("subscriptions", "audience_type")],
            None,
            None,
        ),
    ]
    for statement_no, (rows, limit, null_label) in enumerate(query_results, start=1):
        rows.sort(
            key=lambda row: (
                math.inf if row[2] is None else -row[2],
                row[0] or "",
                row[1] or "",
            )
        )
        for position, (label, *rest) in enumerate(rows[:limit], start=1):
            yield statement_no, position, null_label if label is None else label, *rest


def input_warnings(tables):
    handles = {
        channel["channel_id"]: channel["handle"] for channel in tables["channels"]
    }
    folders = defaultdict(set)
    file_names = defaultdict(set)
    for file in tables["export_files"]:
        folders[file["channel_id"]].add(file["folder"])
        file_names[file["channel_id"], file["folder"]].add(file["file_name"])
    for channel_id, dataset, folder, file in select_latest_exports(tables):
        if folder is None:
            expected_folders = [
                prefix + handles[channel_id] for prefix in FOLDER_PREFIXES[dataset]
            ]
            yield channel_id, dataset, "folder", expected_folders, sorted(
                folders[channel_id]
            )
        elif file is None:
            yield channel_id, dataset, "file", [folder], sorted(
                file_names[channel_id, folder]
            )
    for channel_id, dataset, csv in iter_readable_files(tables):
        for target, candidates in get_header_candidates(
            tables, "resolve", dataset
        ).items():
            is_required = channel_id in handles and (
                dataset != "content" or target == "views"
            )
            if is_required and resolve(dataset, target, candidates, csv)[0] in (
                "fallback",
                "missing",
            ):
                yield channel_id, dataset, target, candidates, sorted(set(csv.header))


def dataset_availability(tables):
    files = {
        (file["channel_id"], file["dataset"]): parse_csv(file["body"])
        for file in tables["processed_files"]
    }
    for key in (
        (channel["channel_id"], dataset)
        for channel in tables["channels"]
        for dataset in FOLDER_PREFIXES
    ):
        if csv := files.get(key):
            yield *key, "ready" if csv.records else "empty", len(csv.header), len(
                csv.records
            )
        else:
            yield *key, "broken" if key in files else "missing", None, None


def clean_export_dates(tables):
    for channel_id, dataset, csv in iter_readable_files(tables):
        index = Csv([name.lower() for name in csv.header], []).index(
            ["date", "day", "report_date", "dt", "timestamp"]
        )
        if dataset == "dates" and index is not None:
            parsed_dates = parse_dates(csv.column(index))
            rejected_count = parsed_dates.count(None)
            for record_no, (cell, day) in enumerate(
                zip(csv.column(index), parsed_dates), start=1
            ):
                date_format = "iso" if iso_day(cell) else "named" if day else "rejected"
                yield channel_id, record_no, cell, date_format, day, rejected_count


def export_schema_drift(tables):
    for key, files in group_exports_by_folder(tables).items():
        file_headers = [
            (file["file_name"], csv.header)
            for file in files
            if (csv := parse_csv(file["body"]))
        ]
        for (name, header), (prev_name, prev_header) in zip(
            file_headers, file_headers[1:]
        ):
            if header != prev_header:
                yield *key, name, prev_name, sorted(
                    set(header) - set(prev_header)
                ), sorted(set(prev_header) - set(header))


def merge_export_snapshots(tables):
    latest_records, snapshot_counts = {}, Counter()
    by_name = sorted(
        tables["export_files"], key=lambda file: (file["folder"], file["file_name"])
    )
    for file in sorted(by_name, key=lambda file: file["modified_at"], reverse=True):
        is_snapshot = file["folder"].lower().startswith("geography_") and file[
            "file_name"
        ].endswith(".csv")
        if (
            is_snapshot
            and (csv := parse_csv(file["body"]))
            and {"Date", "Geography", "Views"} <= set(csv.header)
        ):
            date_cells, countries, view_counts = (
                csv.column(csv.index([name])) for name in ("Date", "Geography", "Views")
            )
            views_by_key = {
                (file["channel_id"], day, country): whole(views)
                for day, country, views in zip(
                    parse_dates(date_cells), countries, view_counts
                )
                if day and country
            }
            snapshot_counts.update(views_by_key.keys())
            for key, views in views_by_key.items():
                latest_records.setdefault(
                    key, (views, file["folder"], file["file_name"])
                )
    return (
        (*key, *record, snapshot_counts[key]) for key, record in latest_records.items()
    )


def stream_export_ingest(tables):
    for key, files in group_exports_by_folder(tables).items():
        if files:
            csv = parse_csv(files[0]["body"])
            latest_metadata = files[0]["file_name"], files[0]["modified_at"]
            yield *key, len(files), *latest_metadata, (
                "ok" if csv else "error"
            ), csv and len(csv.records)


REFERENCE_IMPLEMENTATIONS = {
    implementation.__name__: implementation
    for implementation in (
        ingest_latest_exports,
        standardize_processed_files,
        build_warehouse,
        coercion_rejects,
        resolve_columns,
        analysis_run,
        data_dictionary_report,
        notebook_questions_run,
        full_refresh,
        apply_new_exports,
        sql_script_run,
        input_warnings,
        dataset_availability,
        clean_export_dates,
        export_schema_drift,
        merge_export_snapshots,
        stream_export_ingest,
    )
}
