"""Job execution helpers: concurrent steps, retries on transient failures and log previews."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from time import sleep
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from meterhouse.errors import MeterhouseError

log = logging.getLogger(__name__)

Key = TypeVar("Key")
Result = TypeVar("Result")

MAX_CONCURRENT_STEPS = 16


def run_together(
    spark: SparkSession, steps: Mapping[Key, Callable[[], Result]]
) -> dict[Key, Result]:
    """Run independent steps concurrently, so that small Spark jobs don't wait for large ones.

    Waits for all steps to finish before returning or raising. Steps inherit the caller's job group.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(step))
            for key, step in steps.items()
        }
    return {key: future.result() for key, future in futures.items()}


@dataclass(frozen=True)
class RetryPolicy:
    """The maximum number of retries for a failed step and the fixed delay between attempts."""

    retries: int
    pause_seconds: float

    def run(self, name: str, step: Callable[[], Result]) -> Result:
        """Run ``step`` with retries. It must be idempotent. ``MeterhouseError`` is not retried."""
        for attempt in range(1, self.retries + 1):
            try:
                return step()
            except MeterhouseError:
                raise
            except Exception as error:
                log.warning(
                    "%s failed, retry %d of %d: %s", name, attempt, self.retries, error
                )
                sleep(self.pause_seconds)
        return step()


def format_preview(df: DataFrame, rows: int = 25) -> str:
    """Format the first rows of a DataFrame as an aligned table for logging."""
    lines = [df.columns, *([str(value) for value in row] for row in df.take(rows))]
    widths = [max(map(len, column)) for column in zip(*lines, strict=True)]
    return "\n".join("  ".join(map(str.rjust, line, widths)) for line in lines)
