"""Spark ML models of daily revenue, trip prices and zone demand."""
