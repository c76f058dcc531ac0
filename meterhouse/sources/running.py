"""Aggregate tables that are updated incrementally, without reprocessing earlier trips."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.calendar import month_start
from meterhouse.sources.dataset import Dataset, Notes

_INTERNAL_COLUMNS = ("sums", "first_load", "last_load", "stored_month")


@dataclass(frozen=True)
class RunningTable:
    """Sums grouped by ``keys`` and partitioned by the month of the first key, a date or timestamp.

    ``present`` derives the output columns from the sums and passes other columns through; it
    always receives whole months. Each row also stores its unrounded sums for the next merge.
    Loads are idempotent: the load number is committed with the rows, so a load that is retried
    after a failure is never counted twice.
    """

    dataset: Dataset
    keys: Sequence[str]
    present: Callable[[DataFrame], DataFrame]

    def last_load(self) -> int:
        """Return the last committed load number, or 0 if nothing has been loaded."""
        return self.dataset.notes().get("load_no", 0)

    def add(
        self, batch_df: DataFrame, load_no: int, notes: Notes | None = None
    ) -> None:
        """Merge a batch of keys and sums, overwriting only the affected month partitions."""
        last_load = self.last_load()
        if load_no <= last_load:
            return
        notes = {**(notes or {}), "load_no": load_no}
        batch_df = batch_df.withColumns(
            {"first_load": F.lit(load_no), "last_load": F.lit(load_no)}
        )
        if not last_load:
            self.dataset.draft(self._merged(batch_df), ["stored_month"]).noting(
                notes
            ).replace()
            return
        batch_df.persist()
        try:
            merged_df = self._merged(batch_df.unionByName(self._stored_sums(batch_df)))
            self.dataset.draft(merged_df, ["stored_month"]).noting(
                notes
            ).replace_partitions()
        finally:
            batch_df.unpersist()

    def _month(self) -> Column:
        return month_start(F.col(self.keys[0]).cast("date")).alias("stored_month")

    def _stored_sums(self, batch_df: DataFrame) -> DataFrame:
        months = [
            row.stored_month
            for row in batch_df.select(self._month()).distinct().collect()
        ]
        existing_df = self.dataset.read().filter(F.col("stored_month").isin(months))
        return existing_df.select(*self.keys, "sums.*", "first_load", "last_load")

    def _merged(self, partial_sums_df: DataFrame) -> DataFrame:
        sum_columns = [
            name
            for name in partial_sums_df.columns
            if name not in (*self.keys, *_INTERNAL_COLUMNS)
        ]
        merged_df = (
            partial_sums_df.withColumn("stored_month", self._month())
            .repartition("stored_month")
            .groupBy("stored_month", *self.keys)
            .agg(
                *(F.sum(name).alias(name) for name in sum_columns),
                F.min("first_load").alias("first_load"),
                F.max("last_load").alias("last_load"),
            )
        )
        return self.present(merged_df.withColumn("sums", F.struct(*sum_columns)))


def change_type_since(load_no: int) -> Column:
    """Classify each row as 'inserted', 'updated' or 'kept' by the loads after ``load_no``."""
    return (
        F.when(F.col("first_load") > load_no, "inserted")
        .when(F.col("last_load") > load_no, "updated")
        .otherwise("kept")
    )
