"""Streaming sources for the trips and price requests in the input folder.

A Parquet stream requires a single schema, but input files store counts as either integers or
floats. Spark therefore streams only the paths of new files, and each micro-batch reads the files
with their own schemas and casts them to the declared schema.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.config import FLEETS
from meterhouse.functions.frames import union_all
from meterhouse.sources import schemas
from meterhouse.sources.filesystem import escape_glob
from meterhouse.sources.inputs import (
    PRICE_REQUEST_TABLE,
    Inputs,
    late_table_name,
    trip_patterns,
    to_unified_schema,
)

# By default Spark silently skips files that are a week older than the newest one it has seen.
_MAX_FILE_AGE = "3650000d"


@dataclass(frozen=True)
class Pace:
    """Trigger settings: ``processingTime`` if ``interval`` is set, otherwise ``availableNow``."""

    interval: str | None = None
    max_files_per_batch: int | None = None


AVAILABLE_NOW = Pace()


@dataclass(frozen=True)
class FileStream:
    """A stream of new file paths, with a ``read`` function that loads each batch's rows."""

    files: DataFrame
    read: Callable[[DataFrame], DataFrame]
    pace: Pace


def trip_stream(
    inputs: Inputs, trigger: Pace = AVAILABLE_NOW, with_late: bool = False
) -> FileStream:
    """Stream all fleets' raw trips in the unified schema, optionally with late-arriving files."""
    path_streams = []
    for fleet in FLEETS:
        # Validate the latest file so a missing column fails at startup, not in the first batch.
        if latest_paths := inputs.trip_files(fleet)[-1:]:
            inputs.read_trips(fleet, latest_paths)
        patterns = trip_patterns(fleet) + [late_table_name(fleet)] * with_late
        path_streams.append(
            _stream_file_paths(inputs, patterns, trigger).withColumn(
                "fleet", F.lit(fleet.taxi_type)
            )
        )

    def read_batch(files_df: DataFrame) -> DataFrame:
        files = files_df.collect()
        return union_all(
            to_unified_schema(inputs.read_trips(fleet, paths), fleet)
            for fleet in FLEETS
            if (paths := [file.path for file in files if file.fleet == fleet.taxi_type])
        )

    return FileStream(union_all(path_streams), read_batch, trigger)


def request_stream(inputs: Inputs, trigger: Pace = AVAILABLE_NOW) -> FileStream:
    """Stream what-if requests from the pricing page."""

    def read_batch(files_df: DataFrame) -> DataFrame:
        dfs = inputs.open_alike([file.path for file in files_df.collect()])
        return union_all(
            schemas.conform_to_schema(df, schemas.PRICE_REQUESTS, first_path)
            for first_path, df in dfs.items()
        )

    return FileStream(
        _stream_file_paths(inputs, [PRICE_REQUEST_TABLE], trigger), read_batch, trigger
    )


def _stream_file_paths(
    inputs: Inputs, patterns: Sequence[str], trigger: Pace
) -> DataFrame:
    """Emit each file's ``path`` once if the file or a parent folder matches a pattern."""
    reader = (
        inputs.spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .options(recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE)
    )
    if trigger.max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", trigger.max_files_per_batch)
    return reader.load(
        f"{escape_glob(inputs.folder.path)}/{{{','.join(patterns)}}}"
    ).select("path")
