"""Logging for non-fatal job issues. Counts are logged, while the details are stored in a table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

log = logging.getLogger("viewledger")


def log_file_status_warnings(
    job_name: str, files: DataFrame, status_col: str, ok_status: str
) -> None:
    """Log a warning with the file count for each status other than ``ok_status``."""
    for status, count in sorted(
        files.filter(col(status_col) != ok_status).groupBy(status_col).count().collect()
    ):
        log.warning("%s: %d files have %s '%s'", job_name, count, status_col, status)
