"""Zone lookup reader, with a fallback for when the lookup cannot be read."""

from __future__ import annotations

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from meterhouse.config import DEFAULT_RULES, CleaningRules
from meterhouse.errors import MissingInputError, SchemaError
from meterhouse.sources import schemas
from meterhouse.sources.filesystem import Folder, escape_glob

log = logging.getLogger(__name__)


def read_zone_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet or CSV zone lookup, mapping its four columns by position rather than name."""
    if not Folder(spark, path).exists():
        raise MissingInputError(f"zone lookup {path} is absent")
    if path.lower().endswith(".csv"):
        reader = spark.read.options(
            header=True, multiLine=True, escape='"', mode="FAILFAST"
        )
        lookup_df = reader.csv(escape_glob(path))
    else:
        lookup_df = spark.read.parquet(escape_glob(path))
    if len(lookup_df.columns) != len(schemas.ZONES):
        raise SchemaError(
            f"zone lookup {path} must have four columns, not {lookup_df.columns}"
        )
    return schemas.conform_to_schema(
        lookup_df.toDF(*schemas.ZONES), schemas.ZONES, path
    )


def build_fallback_zones(
    spark: SparkSession, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Build a placeholder zone for every valid zone ID, so all cleaned trips match in joins."""
    return spark.range(rules.min_zone, rules.max_zone + 1, numPartitions=1).selectExpr(
        "id AS location_id",
        "'Unknown' AS borough",
        "concat('Zone ', id) AS zone_name",
        "'Unknown' AS service_zone",
    )


def read_zones_or_fallback(
    spark: SparkSession, path: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Read the lookup, or warn and use fallback zones if it is missing, corrupt or malformed.

    A noop write forces a full scan, since any row may be corrupt. It stores nothing, so only a
    read failure can trigger the fallback.
    """
    try:
        lookup_df = read_zone_lookup(spark, path)
        lookup_df.write.format("noop").mode("overwrite").save()
        return lookup_df
    except (MissingInputError, SchemaError, PySparkException, Py4JJavaError) as error:
        log.warning(
            "zone lookup could not be read, going on with stand-in zones: %s", error
        )
        return build_fallback_zones(spark, rules)
