"""Helpers for running an active streaming query to a known point and stopping it."""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql.streaming import StreamingQuery

POLL_SECONDS = 0.05


def drain(query: StreamingQuery) -> None:
    """Process all available input, then stop the query."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


@contextmanager
def running(query: StreamingQuery) -> Iterator[StreamingQuery]:
    """Keep a query running during the ``with`` block, then process any remaining input and stop it."""
    try:
        yield query
        query.processAllAvailable()
    finally:
        query.stop()


def run_to_offset(
    query: StreamingQuery,
    stop_condition: Callable[[dict], bool],
    timeout: float | None = None,
) -> None:
    """Stop the query once a checkpointed epoch's end offset, parsed from JSON, satisfies ``stop_condition``."""
    start_time = time.monotonic()
    try:
        while not query.awaitTermination(POLL_SECONDS):
            progress = query.lastProgress
            end_offset = (
                json.loads(progress.json)["sources"][0]["endOffset"]
                if progress and progress.sources
                else None
            )
            if end_offset and stop_condition(end_offset):
                return
            if timeout is not None and time.monotonic() - start_time > timeout:
                raise TimeoutError(
                    f"The stream was still at {end_offset} after {timeout} seconds"
                )
        raise RuntimeError("The stream was stopped before it reached the offset")
    finally:
        query.stop()
