"""Taxi trip analytics on Spark: ingestion, cleaning, a star schema, marts, reports and models."""

from meterhouse.config import FLEETS, CleaningRules, Fleet, Selection
from meterhouse.session import build_session
from meterhouse.sources.inputs import Inputs
from meterhouse.sources.lake import Lake

__all__ = [
    "FLEETS",
    "CleaningRules",
    "Fleet",
    "Inputs",
    "Lake",
    "Selection",
    "build_session",
]
