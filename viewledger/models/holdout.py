"""Time-based holdout: predictive models are evaluated on the most recent data, which is excluded from training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import date_from_unix_date, lit, unix_date


def get_latest_day(df: DataFrame, date_col: str = "date") -> Column:
    """Return the latest date in ``date_col`` as a literal column, or null if there are no dates."""
    return date_from_unix_date(
        lit(df.agg(F.max(unix_date(date_col))).first()[0]).cast("int")
    )
