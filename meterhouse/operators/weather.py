"""Clean daily weather data and upsert revisions into it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.numeric import nan_to_null
from meterhouse.sources.schemas import WEATHER_MEASURES

# A day is rainy if precipitation exceeds this threshold. The codes are WMO weather codes.
RAIN_THRESHOLD_MM = 1.0
SNOW_CODES = (71, 73, 75, 77, 85, 86)
CLOUD_CODES = (1, 2, 3, 45, 48)


def clean_weather(weather: DataFrame) -> DataFrame:
    """Fill missing precipitation with 0 and mean temperatures with their median; add flags."""
    double_columns = [
        name for name, data_type in WEATHER_MEASURES.items() if data_type == "double"
    ]
    weather = weather.withColumns({name: nan_to_null(name) for name in double_columns})
    median_temp = weather.select(F.median("temp_mean_c")).scalar()
    precipitation = F.zeroifnull("precipitation_mm")
    return weather.withColumns(
        {
            "temp_mean_c": F.coalesce("temp_mean_c", median_temp),
            "precipitation_mm": precipitation,
            "is_rainy": (precipitation > RAIN_THRESHOLD_MM).cast("int"),
            "is_snowy": F.when(F.col("weathercode").isin(*SNOW_CODES), 1).otherwise(0),
        }
    )


def merge_revisions(existing: DataFrame, revisions: DataFrame) -> DataFrame:
    """Upsert ``revisions`` by date; ``action`` marks each day as kept, inserted or updated.

    A revision overwrites all measures for its day, even with nulls. No rows are deleted.
    """
    value_columns = [*WEATHER_MEASURES, "response_id"]
    old_df = existing.select("weather_date", F.struct(*value_columns).alias("old"))
    new_df = revisions.select("weather_date", F.struct(*value_columns).alias("new"))
    action = (
        F.when(F.isnull("new"), "kept")
        .when(F.isnull("old"), "inserted")
        .otherwise("updated")
    )
    return (
        old_df.join(new_df, "weather_date", "full")
        .withColumn("current", F.coalesce("new", "old"))
        .select("weather_date", "current.*", action.alias("action"))
    )
