"""Map country codes to display names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, upper


def with_country_label(df: DataFrame, country_names_df: DataFrame | None) -> DataFrame:
    """Add a ``label`` column by looking up the uppercased ``country`` code, falling back to the original code."""
    if country_names_df is None:
        return df.withColumn("label", col("country"))
    joined_df = df.join(country_names_df, upper("country") == col("code"), "left")
    return joined_df.select(
        *df.columns, coalesce("country_name", "country").alias("label")
    )
