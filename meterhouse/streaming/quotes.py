"""Streaming price predictions for what-if requests."""

from __future__ import annotations

from pyspark.sql import DataFrame

from meterhouse.analytics.star import Star
from meterhouse.config import DEFAULT_SELECTION, Selection
from meterhouse.models import pricing
from meterhouse.models.fare import FareModelStore
from meterhouse.session import materialize
from meterhouse.sources.inputs import Inputs
from meterhouse.sources.lake import Lake
from meterhouse.streaming.sinks import StreamingJob, append_once, start
from meterhouse.streaming.sources import AVAILABLE_NOW, Pace, request_stream


def start_price_quote_stream(
    inputs: Inputs,
    lake: Lake,
    star: Star,
    trigger: Pace = AVAILABLE_NOW,
    selection: Selection = DEFAULT_SELECTION,
) -> StreamingJob:
    """Start a stream that appends a price quote for each valid request.

    The saved fare model and the typical trips per zone are loaded once at startup, so the stream
    is stateless and needs no shuffle.
    """
    model = FareModelStore(lake, selection).load()
    typical_trips_df = materialize(pricing.typical_trips(star, selection))
    output = lake.streamed("price_quotes")

    def score_batch(requests_df: DataFrame, load_no: int) -> None:
        quotes_df = pricing.predict_prices(
            pricing.build_request_features(requests_df, typical_trips_df), model
        )
        append_once(output, quotes_df, load_no)

    return start(request_stream(inputs, trigger), score_batch, output)
