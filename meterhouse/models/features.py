"""Feature engineering for the daily revenue and fare models."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.analytics.reports import selection_filter
from meterhouse.analytics.star import Star
from meterhouse.analytics.trends import daily_revenue
from meterhouse.config import DEFAULT_SEED, Selection
from meterhouse.functions.exact import cast_decimals_to_double
from meterhouse.functions.frames import broadcast_if_under_row_limit
from meterhouse.functions.numeric import encode_cyclical
from meterhouse.operators.dimensions import with_calendar
from meterhouse.operators.sampling import (
    DEFAULT_SAMPLE_SIZE,
    DEFAULT_TEST_SHARE,
    sample_rows,
    train_test_split,
)
from meterhouse.operators.statistics import describe
from meterhouse.session import materialize

DAILY_FEATURES = (
    "month_sin",
    "month_cos",
    "day_of_week_sin",
    "day_of_week_cos",
    "is_weekend",
    "is_holiday",
    "temp_mean_c",
    "precipitation",
    "is_rainy",
    "is_snowy",
)

FARE_FLAGS = ("is_rainy", "is_snowy", "is_holiday", "is_weekend")
FARE_FEATURES = ("trip_distance", "duration_minutes", "temp_mean_c", *FARE_FLAGS)

# Longer trips are mostly meters left running, and say little about prices.
MAX_MODELLED_MINUTES = 120


def is_modelled() -> Column:
    """Return a predicate matching cleaned trips within the fare model's duration limit."""
    return F.col("duration_minutes") <= MAX_MODELLED_MINUTES


def daily_revenue_features(star: Star) -> DataFrame:
    """Return :data:`DAILY_FEATURES` and ``total_revenue`` per day with trips and a temperature."""
    return with_calendar(_daily_revenue_with_weather(star), star.holidays()).select(
        "trip_date",
        *encode_cyclical("month", F.col("month"), 12),
        *encode_cyclical("day_of_week", F.col("day_of_week"), 7),
        *_cast_flags_to_int("is_weekend", "is_holiday"),
        "temp_mean_c",
        "precipitation",
        *_cast_flags_to_int("is_rainy", "is_snowy"),
        "total_revenue",
    )


def daily_revenue_statistics(star: Star) -> DataFrame:
    """Return revenue summary statistics for the days in :func:`daily_revenue_features`."""
    return describe(
        _daily_revenue_with_weather(star), "total_revenue", "days", "revenue"
    )


def fare_features(
    star: Star, selection: Selection | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Return :data:`FARE_FEATURES` and ``total_amount`` for each modelled trip with weather data.

    ``keep`` lists additional trip columns to include in the output.
    """
    trips = star.trips().filter(is_modelled())
    if selection:
        trips = trips.filter(selection_filter(selection))
    return _join_weather_and_calendar(trips, star, keep)


def split_fare_features(
    star: Star,
    selection: Selection | None = None,
    test_share: float = DEFAULT_TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return :func:`fare_features` with a ``split`` column set to 'train' or 'test'."""
    return train_test_split(fare_features(star, selection), test_share, seed)


class SharedFareSplit:
    """A :func:`split_fare_features` result, split and counted once for multiple selections.

    A row's split depends only on its own values, so it is consistent across selections.
    """

    def __init__(
        self, star: Star, selections: Collection[Selection], seed: int = DEFAULT_SEED
    ):
        combined_selection = Selection.of(
            [
                taxi_type
                for selection in selections
                for taxi_type in selection.taxi_types
            ],
            [year for selection in selections for year in selection.years],
        )
        split_df = split_fare_features(star, combined_selection, seed=seed)
        self._rows = split_df.withColumn("trip_year", F.year("trip_date"))
        self._counts = (
            self._rows.groupBy("taxi_type", "trip_year", "split").count().collect()
        )

    def rows(self, selection: Selection) -> DataFrame:
        """Return the :func:`split_fare_features` rows for one of the selections."""
        return self._rows.filter(selection_filter(selection)).drop("trip_year")

    def sizes(self, selection: Selection) -> Counter[str]:
        """Return the train and test row counts for ``selection``."""
        split_counts = Counter()
        for taxi_type, year, split, count in self._counts:
            if taxi_type in selection.taxi_types and year in selection.years:
                split_counts[split] += count
        return split_counts


def sample_fare_trips(
    star: Star, size: int = DEFAULT_SAMPLE_SIZE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Uniformly sample trips of any duration, flagging modelled trips with ``in_model_frame``."""
    sample = sample_rows(_join_weather_and_calendar(star.trips(), star), size, seed)
    return sample.withColumn("in_model_frame", is_modelled())


def sampled_fare_statistics(
    star: Star, size: int = DEFAULT_SAMPLE_SIZE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return fare summary statistics for the modelled trips in :func:`sample_fare_trips`."""
    modelled_trips = sample_fare_trips(star, size, seed).filter("in_model_frame")
    return describe(modelled_trips, "total_amount", "sample_rows", "fare")


def _daily_revenue_with_weather(star: Star) -> DataFrame:
    weather = star.weather_by_trip_date().filter("temp_mean_c IS NOT NULL")
    return cast_decimals_to_double(daily_revenue(star)).join(weather, "trip_date")


def _join_weather_and_calendar(
    trips: DataFrame, star: Star, keep: Sequence[str] = ()
) -> DataFrame:
    """Add weather and calendar features, pre-joined so the trips need only one broadcast join."""
    weather = star.weather_by_trip_date().filter(F.year("trip_date").isin(*star.years))
    date_features = with_calendar(weather, star.holidays()).select(
        "trip_date",
        F.zeroifnull("temp_mean_c").alias("temp_mean_c"),
        *_cast_flags_to_int(*FARE_FLAGS),
    )
    date_features = broadcast_if_under_row_limit(
        materialize(date_features), max_rows=366 * len(star.years)
    )
    return (
        trips.join(date_features, "trip_date")
        .withColumn("duration_minutes", F.col("duration_minutes").cast("double"))
        .select("taxi_type", "trip_date", *FARE_FEATURES, "total_amount", *keep)
    )


def _cast_flags_to_int(*flags: str) -> list[Column]:
    return [F.col(flag).cast("int").alias(flag) for flag in flags]
