"""Build a Markdown executive summary for each channel from its KPIs and chart headlines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    collect_list,
    concat,
    format_string,
    lit,
    regexp_replace,
    size,
    sort_array,
    struct,
    when,
)

from viewledger.functions.labels import concat_text
from viewledger.operators.rows import union_by_name
from viewledger.plans.headlines import INSIGHTS
from viewledger.plans.kpis import kpi_lines

KPIS_UNAVAILABLE = "KPIs are unavailable: none have been saved yet."


def executive_summaries(kpis_df: DataFrame, headlines_df: DataFrame) -> DataFrame:
    """Return one Markdown ``body`` per channel, built from at most six KPI lines and five headlines."""
    single_line_headline = regexp_replace("headline", r"\s+", " ")
    bullets_df = union_by_name(
        [
            kpi_lines(kpis_df, ["channel_id"]).select(
                "channel_id", "position", col("line").alias("kpi")
            ),
            headlines_df.select(
                "channel_id",
                array_position(lit(list(INSIGHTS)), col("insight")).alias("position"),
                concat_text(
                    "**", single_line_headline, "**  \n  ", col("subtitle")
                ).alias("finding"),
            ),
        ]
    )
    return bullets_df.groupBy("channel_id").agg(
        concat(
            format_string("# Executive summary of channel %d\n", "channel_id"),
            _format_section("Key figures", "kpi", KPIS_UNAVAILABLE),
            _format_section("Findings", "finding", "There is nothing to chart yet."),
        ).alias("body")
    )


def _format_section(title: str, bullet_col: str, fallback_text: str) -> Column:
    items = sort_array(
        collect_list(when(col(bullet_col).isNotNull(), struct("position", bullet_col)))
    )[bullet_col]
    text = when(
        size(items) > 0, concat_text("- ", array_join(items, "\n- "))
    ).otherwise(fallback_text)
    return concat_text(f"\n## {title}\n\n", text, "\n")
