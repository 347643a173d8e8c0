"""Routing of n-grams from text blocks to their owning shards, and of lookup responses back to the blocks.

A message is one row containing many packed n-grams. If every block sent to every shard, the message count would
grow quadratically with the corpus, so each block sends to a bounded number of spans (ranges of shards). For
multi-shard spans, each relay collects about one shard's worth of messages, deduplicates the n-grams and forwards
them to narrower spans. Responses follow the request path in reverse. Results are independent of the number of hops.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tablefeed.llm.arrays import lengths_to_offsets, pack_integers, unpack_integers
from tablefeed.llm.ngrams import (
    group_by_shard,
    distinct_grams,
    pack_grams,
    unpack_grams,
)
from tablefeed.llm.stages import stage, temporary_stage

SHARD_KEY = ["length", "shard"]
RELAY_KEY = [*SHARD_KEY, "relay"]
# ``block`` is the id of the sending block or relay, and ``shard`` is the first shard of the destination span.
MESSAGE_ARROW_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "length": pa.int32(),
        "shard": pa.int32(),
        "parts": pa.list_(pa.binary()),
    }
)
MESSAGE_SCHEMA = "block long, length int, shard int, parts array<binary>"

NgramLookup = Callable[[Sequence[np.ndarray]], Sequence[np.ndarray]]


class Route(NamedTuple):
    """Routing plan: ``spans`` for the remaining hops, ``readers`` relays per shard and ``tasks`` tasks per hop."""

    shards: int
    spans: list[int]
    readers: int
    tasks: int

    def onward(self) -> Route:
        return self._replace(spans=self.spans[1:])

    def deal(self, ngrams: Sequence[np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
        return group_by_shard(ngrams, self.shards, self.spans[0])


def messages(
    sender_id: int, columns: list[np.ndarray], length: int, route: Route
) -> pa.RecordBatch:
    """Partition n-grams into one message per span. The first ``length`` columns are the keys, sorted ascending."""
    rows = [
        {
            "block": sender_id,
            "length": length,
            "shard": shard,
            "parts": pack_grams([column[indices] for column in columns]),
        }
        for shard, indices in route.deal(columns[:length])
    ]
    return pa.RecordBatch.from_pylist(rows, MESSAGE_ARROW_SCHEMA)


def build_responses(lookup_ngrams: NgramLookup, requests: list[dict]) -> pa.RecordBatch:
    """Look up the n-grams of all requests in one batch and return one response per request."""
    ngrams, offsets = _concat_requests(requests)
    results = lookup_ngrams(ngrams)
    rows = [
        request | {"parts": [pack_integers(values[start:end]) for values in results]}
        for request, start, end in zip(requests, offsets, offsets[1:])
    ]
    return pa.RecordBatch.from_pylist(rows, MESSAGE_ARROW_SCHEMA)


def match_responses(
    ngrams: Sequence[np.ndarray], responses: pa.Table, route: Route
) -> np.ndarray:
    """Align the context and n-gram values in ``responses`` with a sender's n-grams by repeating their partitioning."""
    length_responses = responses.filter(responses["length"].to_numpy() == len(ngrams))
    parts_by_shard = dict(
        zip(
            length_responses["shard"].to_pylist(), length_responses["parts"].to_pylist()
        )
    )
    values = np.zeros((2, len(ngrams[0])), np.int64)
    for shard, indices in route.deal(ngrams):
        values[0][indices], values[1][indices] = map(
            unpack_integers, parts_by_shard[shard]
        )
    return values


def merge_counts(
    batches: Iterator[pa.RecordBatch], length: int, max_pending: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Sum counts per distinct n-gram across messages, merging early when over ``max_pending`` rows are buffered."""

    def merge_pending(pending: list[list[np.ndarray]]) -> list[np.ndarray]:
        *columns, counts = map(np.concatenate, zip(*pending))
        distinct, index = distinct_grams(columns)
        return [*distinct, np.bincount(index, counts).astype(np.int64)]

    pending, num_pending = [[np.zeros(0, np.int64)] * (length + 1)], 0
    for batch in batches:
        for parts in batch["parts"].drop_null():
            pending.append(unpack_grams(parts.as_py()))
            num_pending += len(pending[-1][0])
            if num_pending > max_pending:
                pending, num_pending = [merge_pending(pending)], 0
    *ngrams, counts = merge_pending(pending)
    return ngrams, counts


def route_counts(
    partial_counts: DataFrame, route: Route, max_pending: int
) -> DataFrame:
    """Forward n-gram count messages along ``route`` until each message targets a single shard."""
    if len(route.spans) == 1:
        return partial_counts

    def forward_counts(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        length, _, relay_id = (part.as_py() for part in key)
        ngrams, counts = merge_counts(batches, length, max_pending)
        yield messages(relay_id, [*ngrams, counts], length, route.onward())

    forwarded = _group_by_relay(_with_relay(partial_counts, route), route).applyInArrow(
        forward_counts, MESSAGE_SCHEMA
    )
    return route_counts(forwarded, route.onward(), max_pending)


def query_shards(
    requests: DataFrame, route: Route, handler: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Send ``requests`` along ``route`` and return materialized responses. ``handler`` serves single-shard requests."""
    if len(route.spans) == 1:
        return stage(handler(requests))

    def forward_requests(
        key: tuple[pa.Scalar, ...], relay_requests: pa.Table
    ) -> pa.Table:
        length, _, relay_id = (part.as_py() for part in key)
        ngrams, _ = distinct_grams(_concat_requests(relay_requests.to_pylist())[0])
        return pa.table(messages(relay_id, ngrams, length, route.onward()))

    def lookup_ngrams(responses: pa.Table, ngrams: Sequence[np.ndarray]) -> np.ndarray:
        distinct, index = distinct_grams(ngrams)
        return match_responses(distinct, responses, route.onward())[:, index]

    def fan_out_responses(relay_requests: pa.Table, responses: pa.Table) -> pa.Table:
        return pa.table(
            build_responses(
                partial(lookup_ngrams, responses), relay_requests.to_pylist()
            )
        )

    with temporary_stage(_with_relay(requests, route)) as staged:
        responses = query_shards(
            _group_by_relay(staged, route).applyInArrow(
                forward_requests, MESSAGE_SCHEMA
            ),
            route.onward(),
            handler,
        )
        span_responses = responses.withColumn(
            "span", F.col("shard") - F.col("shard") % route.spans[0]
        )
        cogrouped = _group_by_relay(staged, route).cogroup(
            _group_by_relay(span_responses, route, ["length", "span", "block"])
        )
        return stage(cogrouped.applyInArrow(fan_out_responses, MESSAGE_SCHEMA))


def _with_relay(messages_df: DataFrame, route: Route) -> DataFrame:
    return messages_df.withColumn(
        "relay", F.pmod(F.xxhash64("block"), F.lit(route.spans[0] * route.readers))
    )


def _group_by_relay(
    messages_df: DataFrame, route: Route, keys: Sequence[str] = RELAY_KEY
) -> GroupedData:
    return messages_df.repartition(route.tasks, *keys).groupBy(*keys)


def _concat_requests(requests: list[dict]) -> tuple[list[np.ndarray], np.ndarray]:
    """Concatenate the n-grams of all requests and return them with each request's offsets."""
    unpacked = [unpack_grams(request["parts"]) for request in requests]
    return [np.concatenate(column) for column in zip(*unpacked)], lengths_to_offsets(
        np.array([len(ngrams[0]) for ngrams in unpacked])
    )
