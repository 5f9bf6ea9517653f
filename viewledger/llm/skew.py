"""Salted joins that distribute the rows of skewed keys across tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)

MAX_HOT_KEYS = 1 << 18


class HotKeys:
    """Keys whose weight exceeds the target weight per salt bucket (``piece``), each with its number of buckets.

    ``counts`` must be materialized and have one row per fixed-width key, with that key's ``weight``. The target is
    at least the total weight divided by ``MAX_HOT_KEYS``, so fewer than ``MAX_HOT_KEYS`` keys are broadcast.
    """

    def __init__(self, counts: DataFrame, key: str, weight: str, piece: float = 100):
        total_weight = counts.agg(F.sum(weight)).first()[0] or 0
        num_salts = ceil(col(weight) / max(piece, total_weight / MAX_HOT_KEYS)).cast(
            "int"
        )
        self._key = key
        self._hot = broadcast(
            counts.filter(num_salts > 1).select(key, num_salts.alias("_pieces"))
        )

    def deal(self, rows: DataFrame, spread: Column | str, name: str) -> DataFrame:
        """Add the salt column ``name``: a 1-based hash bucket of ``spread`` for hot keys, and 0 for all others.

        The hash includes the partition id, which spreads even identical rows while staying deterministic on retry.
        """
        salt = pmod(F.hash(spread, spark_partition_id()), col("_pieces")) + 1
        return (
            rows.join(self._hot, self._key, "left")
            .withColumn(name, coalesce(salt, lit(0)))
            .drop("_pieces")
        )

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        spread: Column | str,
        how: str = "inner",
    ) -> DataFrame:
        """Join ``rows`` to ``lookup`` on the salted key, replicating lookup rows per salt. Each input is read once."""
        salts = coalesce(sequence(lit(1), "_pieces"), array(lit(0)))
        replicated = (
            lookup.join(self._hot, self._key, "left")
            .withColumn("_piece", explode(salts))
            .drop("_pieces")
        )
        return (
            self.deal(rows, spread, "_piece")
            .join(replicated, [self._key, "_piece"], how)
            .drop("_piece")
        )
