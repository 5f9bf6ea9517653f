"""Convert parsed CSV files to typed records with logical column names.

Files keep their own column order. Each file has a ``positions`` map from logical column name to
column index, so a single plan can process any number of files with different layouts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    lit,
    transform_values,
    try_element_at,
    when,
)

from viewledger.datasets import COLUMN_TYPES, CONVERTED_COLUMNS, DATASETS
from viewledger.functions import cells, headers
from viewledger.functions.csv_text import cell_at
from viewledger.operators.csv_files import FILE_KEY, column_has, records
from viewledger.operators.rows import with_pushdown_barrier
from viewledger.rules import HeaderMappings
from viewledger.sources.storage import scratch_folder, write_table

_SECOND_PREFIX = "second_"


class TypedFiles(NamedTuple):
    """File metadata and typed records.

    ``files`` has one row per file, and ``records`` maps each dataset to its typed records.
    ``second`` holds the records for the secondary header mappings, if requested.
    """

    files: DataFrame
    records: dict[str, DataFrame]
    second: dict[str, DataFrame]


def with_positions(
    pieces: DataFrame, header_mappings: HeaderMappings, prefix: str = ""
) -> DataFrame:
    """Add ``positions`` to parsed files, locating each target by its first candidate header that matches exactly."""
    candidates_by_target = headers.lookup_dataset_settings(
        header_mappings, "array<string>"
    )
    positions = transform_values(
        candidates_by_target,
        lambda _, candidates: headers.find_exact_match(col("header"), candidates),
    )
    return with_pushdown_barrier(pieces, f"{prefix}positions", positions)


def column_position(target: str, prefix: str = "") -> Column:
    """Look up a logical column's index in the file's ``positions`` map."""
    return try_element_at(f"{prefix}positions", lit(target))


def with_date_format(
    pieces: DataFrame, date_position: Column, prefix: str = ""
) -> DataFrame:
    """Add ``has_iso_days``. Any ISO date in a file's date column disables month-name parsing for that column."""
    return with_pushdown_barrier(
        pieces, f"{prefix}has_iso_days", column_has("iso_day", date_position)
    )


def cast_cell(text: Column, data_type: str, prefix: str = "") -> Column:
    """Cast a cell to 'bigint', 'double' or 'date', returning null if invalid. Dates require ``with_date_format``."""
    if data_type == "date":
        return cells.parse_date_cell(text, col(f"{prefix}has_iso_days"))
    return {"bigint": cells.whole_number, "double": cells.number}[data_type](text)


@contextmanager
def typed_files(
    pieces: DataFrame,
    about_file: Sequence[str],
    keep: Sequence[str] = (),
    targets: Sequence[str] = tuple(COLUMN_TYPES),
    second: HeaderMappings | None = None,
) -> Iterator[TypedFiles]:
    """Cast the records of files that have ``positions``, and stage them as Parquet until the context exits.

    Parsing is expensive, so it runs once for all downstream tables and reports. Each file gets a
    sentinel record, number 0, which carries the metadata columns in ``about_file``. The columns in ``keep``
    pass through to both files and records. ``second`` gives secondary exact-match header mappings for the
    same files; their cells are cast and stored only where they resolve to a different column than the primary.
    """
    typed_df = _cast_records(
        _with_sentinel_record(pieces), [*FILE_KEY, *keep, *about_file], targets, second
    )
    is_file_row = col("record_no") == 0
    typed_df = typed_df.withColumns(
        {
            **{name: when(is_file_row, col(name)) for name in about_file},
            "part": when(is_file_row, "files").when(
                col("dataset").isin(*DATASETS), col("dataset")
            ),
        }
    )
    with scratch_folder(pieces.sparkSession) as scratch_dir:
        staged_df = write_table(typed_df, scratch_dir, "records", "part")
        partition_col = col("part")
        secondary_values = {
            name: expr(f"if(same_{name}, {name}, {_SECOND_PREFIX}{name})")
            for name in targets
        }

        def split_by_dataset(df: DataFrame) -> dict[str, DataFrame]:
            df = df.select("channel_id", *keep, *targets, "record_no", "part")
            return {
                name: df.filter(partition_col == name).drop("part") for name in DATASETS
            }

        files_df = staged_df.filter(partition_col == "files").select(
            *FILE_KEY, *keep, *about_file
        )
        yield TypedFiles(
            files_df,
            split_by_dataset(staged_df),
            (
                {}
                if second is None
                else split_by_dataset(staged_df.withColumns(secondary_values))
            ),
        )


def _with_sentinel_record(pieces: DataFrame) -> DataFrame:
    """Prepend an empty sentinel record to each file, even if the file is empty or malformed."""
    is_first_piece = col("piece") == 0
    data_records = coalesce("records", array())
    return pieces.withColumns(
        {
            "records": when(
                is_first_piece, concat(array(array()), data_records)
            ).otherwise(data_records),
            "records_before": when(is_first_piece, -1).otherwise(col("records_before")),
        }
    )


def _cast_records(
    pieces: DataFrame,
    keep: Sequence[str],
    targets: Sequence[str],
    second: HeaderMappings | None,
) -> DataFrame:
    prefixes, position_exprs = [""], {
        target: column_position(target) for target in targets
    }
    if second is not None:
        prefixes, pieces = ["", _SECOND_PREFIX], with_positions(
            pieces, second, _SECOND_PREFIX
        )
        for target in targets:
            is_same_position = column_position(target).eqNullSafe(
                column_position(target, _SECOND_PREFIX)
            )
            position_exprs |= {
                f"same_{target}": is_same_position,
                _SECOND_PREFIX
                + target: when(
                    ~is_same_position, column_position(target, _SECOND_PREFIX)
                ),
            }
    for prefix in prefixes:
        pieces = with_date_format(pieces, position_exprs[f"{prefix}date"], prefix)

    date_format_cols = [f"{prefix}has_iso_days" for prefix in prefixes]
    records_df = records(
        pieces,
        *keep,
        *date_format_cols,
        *(column.alias(name) for name, column in position_exprs.items()),
    )
    target_cols = [prefix + target for prefix, target in product(prefixes, targets)]
    records_df = records_df.withColumns(
        {name: cell_at(col("cells"), col(name)) for name in target_cols}
    )
    # In a single projection, the casts would generate a method too large for the JVM to compile.
    for prefix, target in product(prefixes, targets):
        if target in CONVERTED_COLUMNS:
            value = cast_cell(col(prefix + target), COLUMN_TYPES[target], prefix)
            records_df = with_pushdown_barrier(records_df, prefix + target, value)
    return records_df.drop("cells", *date_format_cols)
