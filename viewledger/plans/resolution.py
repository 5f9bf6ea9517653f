"""Resolve logical columns in CSV files with header drift.

Each target column is resolved by an exact match of the normalized header against its candidate names,
then by a partial match, and finally by a fallback that inspects the cell values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    explode,
    get,
    lit,
    lower,
    sequence,
    size,
    sort_array,
    to_json,
    transform_values,
    try_element_at,
    when,
)

from viewledger.functions.headers import (
    find_exact_match,
    find_partial_match,
    lookup_dataset_settings,
    normalize_header,
    normalize_column_name,
)
from viewledger.operators.csv_files import FILE_KEY, is_broken, is_numeric
from viewledger.operators.rows import with_pushdown_barrier
from viewledger.rules import HeaderMappings

# Used for the date column only when none of its candidate names match.
FALLBACK_DATE_NAMES = ["dt", "timestamp"]


def resolved(chunks_df: DataFrame, candidates: HeaderMappings) -> DataFrame:
    """Add a ``positions`` map from each of the dataset's target columns to its position in the parsed file."""
    normalized_names = col("_names")

    def match_by_name(candidate_names: Column) -> Column:
        return coalesce(
            find_exact_match(normalized_names, candidate_names),
            find_partial_match(normalized_names, candidate_names),
        )

    def resolve_position(target: Column, candidate_names: Column) -> Column:
        fallback = when(
            target == "date", match_by_name(lit(FALLBACK_DATE_NAMES))
        ).otherwise(_infer_position_by_type(target))
        return coalesce(match_by_name(candidate_names), fallback)

    chunks_df = with_pushdown_barrier(
        chunks_df, "_names", normalize_header(col("header"))
    )
    positions = when(
        ~is_broken(), transform_values(_candidate_names(candidates), resolve_position)
    )
    return with_pushdown_barrier(chunks_df, "positions", positions).drop("_names")


def resolution_report(
    files_df: DataFrame, candidates: HeaderMappings, explain: bool = False
) -> DataFrame:
    """Return the matched column, match method and warning flag for each resolved file and target.

    The content dataset only requires views, so its other targets never produce warnings. With ``explain``,
    warning rows also include the ``tried`` and ``available`` names as JSON strings.
    """
    target = col("target")
    position = col("position")
    normalized_names = col("_names")
    candidate_names = try_element_at(_candidate_names(candidates), target)
    method = (
        when(position.isNull(), "missing")
        .when(arrays_overlap(normalized_names, candidate_names), "exact")
        .when(
            find_partial_match(normalized_names, candidate_names).isNotNull(), "partial"
        )
        .otherwise("fallback")
    )
    diagnostic_cols = (
        {"tried": _attempted_names(candidates), "available": col("header")}
        if explain
        else {}
    )
    return (
        files_df.withColumn("_names", normalize_header(col("header")))
        .select(
            *FILE_KEY,
            "header",
            "_names",
            explode("positions").alias("target", "position"),
        )
        .withColumns({"method": method, "column_name": get("header", position - 1)})
        .withColumn(
            "warning", col("method").isin("fallback", "missing") & _is_required()
        )
        .withColumns(
            {
                name: when(col("warning"), to_json(column))
                for name, column in diagnostic_cols.items()
            }
        )
        .select(
            *FILE_KEY,
            target,
            "method",
            "column_name",
            position,
            "warning",
            *diagnostic_cols,
        )
    )


def find_missing_columns(files_df: DataFrame, candidates: HeaderMappings) -> DataFrame:
    """Return each required ``target`` with no name match in a readable file, with the ``tried`` and ``available`` names."""
    normalized_names = normalize_header(col("header"))
    candidate_names = col("wanted")
    available_names = sort_array(array_distinct("header")).alias("available")
    return (
        files_df.filter(~is_broken())
        .select(
            *FILE_KEY,
            "header",
            explode(_candidate_names(candidates)).alias("target", "wanted"),
        )
        .filter(
            _is_required()
            & ~arrays_overlap(normalized_names, candidate_names)
            & find_partial_match(normalized_names, candidate_names).isNull()
        )
        .select(
            *FILE_KEY,
            "target",
            _attempted_names(candidates).alias("tried"),
            available_names,
        )
    )


def _is_required() -> Column:
    return (col("dataset") != "content") | (col("target") == "views")


def _attempted_names(candidates: HeaderMappings) -> Column:
    return try_element_at(
        lookup_dataset_settings(candidates, "array<string>"), col("target")
    )


def _candidate_names(candidates: HeaderMappings) -> Column:
    normalized_candidates = {
        dataset: {
            target: [normalize_column_name(name) for name in names]
            for target, names in targets.items()
        }
        for dataset, targets in candidates.items()
    }
    return lookup_dataset_settings(normalized_candidates, "array<string>")


def _infer_position_by_type(target: Column) -> Column:
    """Return the position of the first text column for a dimension or numeric column for a metric, if it has a fallback."""
    is_subs_gained = target == "subs_gained"
    expects_numeric = is_subs_gained | (
        (col("dataset") == "subscriptions") & (target == "views")
    )

    def matches_target(position: Column) -> Column:
        name_matches = ~is_subs_gained | lower(get("header", position - 1)).contains(
            "sub"
        )
        return name_matches & (is_numeric(position) == expects_numeric)

    first_match = aggregate(
        sequence(lit(1), size("header")),
        lit(None).cast("int"),
        lambda acc, position: coalesce(acc, when(matches_target(position), position)),
    )
    return when(expects_numeric | target.isin("country", "audience_type"), first_match)
