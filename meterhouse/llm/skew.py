"""Salted joins for skewed data, where one key (e.g. a host or a duplicated text) may dominate.

Rows with a hot key are spread across salt buckets (the ``lane`` column), and the matching row from
the other side is replicated to each bucket. Sampling only determines the number of buckets: every
row is joined regardless of the sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.config import DEFAULT_SEED
from meterhouse.functions.frames import fits_broadcast, create_local_dataframe

LANE_ROWS = 100_000
# Any key beyond this limit has less than 1 / MAX_HOT_KEYS of the rows and gets one salt bucket.
MAX_HOT_KEYS = 10_000
_SAMPLES_PER_SALT_BUCKET = 100


def join_lookup_table(
    rows: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a materialized table with one row per key, broadcasting if small and salting otherwise."""
    if fits_broadcast(lookup_df):
        return rows.join(F.broadcast(lookup_df), key, how)
    return SkewedRows(rows, key).join(lookup_df, how)


class SkewedRows:
    """A DataFrame with its hot ``keys`` detected by sampling. The salt is a hash of all columns,
    so bucket assignment is deterministic across task retries."""

    def __init__(self, rows: DataFrame, *keys: str) -> None:
        dtypes = dict(rows.dtypes)
        self._rows, self._keys = rows, list(keys)
        self._hash = F.xxhash64(*(F.col(key).cast(dtypes[key]) for key in keys))
        sample_fraction = min(1.0, _SAMPLES_PER_SALT_BUCKET / LANE_ROWS)
        self._hot = (
            rows.select(*keys)
            .sample(sample_fraction, DEFAULT_SEED)
            .groupBy(self._hash)
            .agg(F.ceil(F.count("*") / (sample_fraction * LANE_ROWS)).alias("lanes"))
            .filter(F.col("lanes") > 1)
            .orderBy(F.desc("lanes"))
            .take(MAX_HOT_KEYS)
        )

    def join(self, lookup_df: DataFrame, how: str = "inner") -> DataFrame:
        """Inner- or left-join a table with few rows per key, salting any hot keys."""
        if not self._hot:
            return self._rows.join(lookup_df, self._keys, how)
        all_salts = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
        replicated_df = self._with_lanes(lookup_df).select(
            *lookup_df.columns, all_salts.alias("lane")
        )
        return self.dealt().join(replicated_df, [*self._keys, "lane"], how).drop("lane")

    def dealt(self) -> DataFrame:
        """Return the rows with their salt bucket in a ``lane`` column."""
        salt = F.pmod(F.xxhash64(*self._rows.columns), "lanes")
        return self._with_lanes(self._rows).select(
            *self._rows.columns, salt.alias("lane")
        )

    def _with_lanes(self, df: DataFrame) -> DataFrame:
        hot_keys_df = F.broadcast(
            create_local_dataframe(
                df.sparkSession, self._hot, "hot_key long, lanes long"
            )
        )
        return df.join(hot_keys_df, self._hash == F.col("hot_key"), "left").fillna(
            {"lanes": 1}
        )
