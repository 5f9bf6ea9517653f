"""The warehouse: five Parquet tables in one directory, registered in the Spark catalog for SQL queries."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from viewledger.datasets import COLUMN_TYPES, DATASETS
from viewledger.functions.measures import total
from viewledger.operators.rows import union_by_name
from viewledger.session import run_concurrently
from viewledger.sources.storage import join_path, make_folder, glob_paths, qualify_path

_PUBLISHED = "published"


class Warehouse:
    """Opens the warehouse at a location and registers any of its tables that are missing from the catalog.

    The database name is derived from the location, so several warehouses can be open at once and
    a later session resolves the same tables.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = qualify_path(spark, location)
        self.database = (
            f"viewledger_{hashlib.sha256(self.location.encode()).hexdigest()[:16]}"
        )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {_quote_sql_string(self.location)}"
        )
        for name, dataset in DATASETS.items():
            make_folder(spark, join_path(self.location, name))
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.database}.{name} ({dataset.schema}) "
                f"USING parquet LOCATION {_quote_sql_string(join_path(self.location, name))}"
            )
        for success_marker in glob_paths(
            spark, join_path(self.location, _PUBLISHED), "*/_SUCCESS"
        ):
            table_path = success_marker.rpartition("/")[0]
            qualified_name = f"{self.database}.{table_path.rpartition('/')[2]}"
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {qualified_name} USING parquet LOCATION {_quote_sql_string(table_path)}"
            )

    def publish(self, name: str, rows: DataFrame) -> DataFrame:
        """Save rows as an additional table, overwriting any previous version, and return it."""
        qualified_name = f"{self.database}.{name}"
        rows.write.saveAsTable(
            qualified_name,
            "parquet",
            "overwrite",
            path=join_path(self.location, _PUBLISHED, name),
        )
        return self.spark.table(qualified_name)

    def replace(self, datasets: Mapping[str, DataFrame]) -> None:
        """Overwrite the named tables. Columns are matched by name, and extra columns are ignored."""
        run_concurrently(
            self.spark,
            (partial(self._replace, name, df) for name, df in datasets.items()),
        )

    def table_names(self) -> list[str]:
        """Return the sorted names of the warehouse's catalog tables."""
        catalog_tables = self.spark.sql(f"SHOW TABLES IN {self.database}").collect()
        return sorted(
            table.tableName for table in catalog_tables if not table.isTemporary
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return the five dataset tables, keyed by name."""
        return {name: self.spark.table(f"{self.database}.{name}") for name in DATASETS}

    def sql(self, query: str) -> DataFrame:
        """Run a Spark SQL query, resolving unqualified table names against the warehouse database."""
        previous_database = self.spark.catalog.currentDatabase()
        self.spark.catalog.setCurrentDatabase(self.database)
        try:
            return self.spark.sql(query)
        finally:
            self.spark.catalog.setCurrentDatabase(previous_database)

    def all_rows(self) -> DataFrame:
        """Union the dataset tables, adding a ``dataset`` column and filling missing columns with null."""
        combined_df = union_by_name(
            df.withColumn("dataset", lit(name)) for name, df in self.tables().items()
        )
        return combined_df.select("dataset", "channel_id", *COLUMN_TYPES)

    def overview(self) -> DataFrame:
        """Summarize each dataset table: position in name order, row count, distinct key count and total views."""
        table_names = self.table_names()
        return union_by_name(
            df.agg(
                lit(name).alias("table_name"),
                lit(table_names.index(name) + 1).alias("position"),
                count("*").alias("row_count"),
                count_distinct(DATASETS[name].key).alias("key_count"),
                total("views").alias("total_views"),
            )
            for name, df in sorted(self.tables().items())
        )

    def _replace(self, name: str, rows: DataFrame) -> None:
        rows.select("channel_id", *DATASETS[name].columns).write.insertInto(
            f"{self.database}.{name}", overwrite=True
        )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
