"""Training and scoring for an n-gram language model stored in sharded Elias-Fano tries.

Text is split on ASCII whitespace, A to Z are lowercased, and one EOS token is appended.
Words are identified by a 62-bit hash. The unigram probability is (count + 0.1) / (N + 0.1 * (V + 1)),
for N training tokens and vocabulary size V. Each higher order is interpolated with the next lower one
using absolute discounting. No n-grams are pruned.

The model grows with the corpus, so it is never collected to the driver. For both counting and scoring,
text blocks send their distinct n-grams to the owning shards, and a task memory-maps one shard at a time.
The n-grams of a hot context are distributed across all shards, and only its totals are broadcast.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefeed.llm.arrays import lengths_to_offsets, runs
from tablefeed.llm.ngram_routes import (
    MESSAGE_SCHEMA,
    SHARD_KEY,
    Route,
    query_shards,
    route_counts,
    merge_counts,
    messages,
    match_responses,
    build_responses,
)
from tablefeed.llm.ngram_trie import RARE_WORD_OFFSET, NgramTrie
from tablefeed.llm.ngrams import (
    HOT_CONTEXTS,
    Block,
    CommonWords,
    HashedTexts,
    hop_spans,
    hot_context_ids,
    split_into_blocks,
)
from tablefeed.llm.stages import most_frequent, stage, temporary_stage
from tablefeed.llm.texts import text_or_empty
from tablefeed.session import new_scratch_path, qualify
from tablefeed.sinks.storage import Folder

ADDITIVE_SMOOTHING = 0.1
SHARD_TOKENS = 2**20
TASK_TOKENS = 2**21
# Requests to the same shard are looked up in batches of roughly this many packed bytes.
SEARCH_BYTES = 2**17
# Log probabilities are quantized to 1/64 bit, keeping probabilities within 0.55%. Code 0 means absent.
STEPS_PER_BIT = 64


@dataclass(frozen=True)
class LanguageModel:
    """Model metadata that accompanies the trie files. Its size is independent of the corpus.

    ``hot_totals[n - 1]`` holds the token count and distinct successor count for each hot context of the n-grams.
    """

    folder: str
    order: int
    discount: float
    shards: int
    tokens: int
    kinds: int
    common: CommonWords
    hot_totals: np.ndarray


def fit(
    documents: DataFrame,
    order: int = 2,
    discount: float = 0.9,
    folder: str | None = None,
    shard_tokens: int = SHARD_TOKENS,
) -> LanguageModel:
    """Count all n-grams of up to ``order`` tokens in ``text`` and write their tries to a shared folder.

    Null or empty text yields only the EOS token, and duplicate rows are each counted. With empty input,
    every token has probability 1. Each n-gram length gets one shard per ``shard_tokens`` training tokens.
    """
    with temporary_stage(
        _with_block_id(
            _hash_texts(documents.select(F.lit(None).alias("doc_id"), "text"))
        )
    ) as blocks:
        return _fit_blocks(blocks, order, discount, folder, shard_tokens)


def score(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each row's full ``text``, returning doc_id, n_tokens, n_known, base_score and score.

    ``base_score`` and ``score`` are log10 probabilities under the unigram model and the full model.
    ``n_known`` counts tokens seen in training. Null or empty text yields only the EOS token. Duplicate
    rows are preserved, and other columns are dropped.
    """
    return _score_blocks(stage(_with_block_id(_hash_texts(documents))), model)


def fit_and_score(
    documents: DataFrame,
    is_training: Column,
    order: int = 2,
    discount: float = 0.9,
    folder: str | None = None,
    shard_tokens: int = SHARD_TOKENS,
) -> tuple[LanguageModel, DataFrame]:
    """Run ``fit`` on the rows matching ``is_training`` and ``score`` on all rows, tokenizing each text only once.

    Rows where the condition is null are scored but excluded from training. Empty input produces no scores.
    """
    training, held_out = (
        _hash_texts(documents.filter(is_training.eqNullSafe(True) == flag)).withColumn(
            "is_training", F.lit(flag)
        )
        for flag in (True, False)
    )
    blocks = stage(_with_block_id(training.union(held_out)))
    model = _fit_blocks(
        blocks.filter("is_training"), order, discount, folder, shard_tokens
    )
    return model, _score_blocks(blocks, model)


def _hash_texts(documents: DataFrame) -> DataFrame:
    """Return one row per text block with its doc_ids, token count and packed ``HashedTexts``."""

    def hash_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in split_into_blocks(batches):
            texts = HashedTexts.of(rows["text"])
            doc_ids = pa.ListArray.from_arrays([0, len(rows)], rows["doc_id"])
            num_tokens = len(texts.words) + len(rows)
            yield pa.record_batch(
                {"doc_ids": doc_ids, "size": [num_tokens], "content": [texts.pack()]}
            )

    texts = documents.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    return texts.mapInArrow(
        hash_blocks, "doc_ids array<long>, size long, content array<binary>"
    )


def _with_block_id(blocks: DataFrame) -> DataFrame:
    """Add a unique ``block`` id, which is nondeterministic until the result is materialized."""
    return blocks.withColumn("block", F.monotonically_increasing_id())


def _iter_hashed_texts(
    batches: Iterable[pa.RecordBatch | pa.Table],
) -> Iterator[HashedTexts]:
    return (
        HashedTexts.unpack(content.as_py())
        for batch in batches
        for content in batch["content"]
    )


def _iter_blocks(
    batches: Iterable[pa.RecordBatch], common_words: CommonWords
) -> Iterator[tuple[int, Block]]:
    for batch in batches:
        yield from zip(
            batch["block"].to_pylist(),
            (Block.of(texts, common_words) for texts in _iter_hashed_texts([batch])),
        )


def _fit_blocks(
    blocks: DataFrame,
    order: int,
    discount: float,
    folder: str | None,
    shard_tokens: int,
) -> LanguageModel:
    if order < 1 or not 0 < discount < 1:
        raise ValueError(
            f"Expected an order from 1 and a discount between 0 and 1, got {order} and {discount}"
        )
    spark = blocks.sparkSession
    folder = (
        qualify(spark, folder) if folder else new_scratch_path(spark, "language-model")
    )
    common_words, num_tokens, vocab_size = _build_vocabulary(blocks.select("content"))
    num_shards = max(1, -(-num_tokens // shard_tokens))
    route = Route(num_shards, hop_spans(num_shards), 1, _task_count(spark, num_tokens))

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, block in _iter_blocks(batches, common_words):
            for length in range(1, order + 1):
                ngrams, counts = block.counted_grams(length)
                yield messages(block_id, [*ngrams, counts], length, route)

    def write_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        length, shard = (part.as_py() for part in key)
        trie, stats = _build_trie(
            *merge_counts(batches, length, shard_tokens), discount, num_tokens
        )
        Folder(folder).publish(_file_name(length, shard), trie.serialize())
        yield pa.record_batch(
            {
                "length": np.full(len(stats[0]), length),
                **dict(zip(("context", "total", "kinds"), stats)),
            }
        )

    # Write a file for every shard so that a missing file indicates an error rather than an empty shard.
    placeholders = spark.range(num_shards).select(
        F.explode(F.sequence(F.lit(1), F.lit(order))).alias("length"),
        F.col("id").cast("int").alias("shard"),
    )
    block_counts = blocks.select("block", "content").mapInArrow(
        count_ngrams, MESSAGE_SCHEMA
    )
    routed = route_counts(block_counts, route, shard_tokens).unionByName(
        placeholders, allowMissingColumns=True
    )
    by_shard = routed.repartition(route.tasks, *SHARD_KEY).groupBy(*SHARD_KEY)
    shard_stats = by_shard.applyInArrow(
        write_shard, "length long, context long, total long, kinds long"
    )
    hot_stats = stage(
        shard_stats.groupBy("length", "context").agg(
            F.sum("total").alias("total"), F.sum("kinds").alias("kinds")
        )
    )
    length, context, *totals = (
        column.to_numpy() for column in hot_stats.toArrow().columns
    )
    hot_totals = np.zeros((order, HOT_CONTEXTS, 2), np.int64)
    hot_totals[length - 1, context] = np.column_stack(totals)
    return LanguageModel(
        folder,
        order,
        discount,
        num_shards,
        num_tokens,
        vocab_size,
        common_words,
        hot_totals,
    )


def _score_blocks(blocks: DataFrame, model: LanguageModel) -> DataFrame:
    num_tokens = blocks.agg(F.sum("size")).first()[0] or 0
    # If the corpus is much larger than the training set, spread each shard's lookups across several tasks.
    num_readers = max(1, num_tokens // (model.shards * SHARD_TOKENS))
    route = Route(
        model.shards,
        hop_spans(model.shards),
        num_readers,
        _task_count(blocks.sparkSession, num_tokens),
    )

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, block in _iter_blocks(batches, model.common):
            for length in range(1, model.order + 1):
                yield messages(block_id, block.counted_grams(length)[0], length, route)

    def lookup_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        requests = (request for batch in batches for request in batch.to_pylist())
        for (length, shard), shard_requests in groupby(
            requests, lambda request: (request["length"], request["shard"])
        ):
            trie = NgramTrie.load(Folder(model.folder).map(_file_name(length, shard)))
            yield from (
                build_responses(trie.find, request_batch)
                for request_batch in _batch_requests(shard_requests)
            )

    def handle_requests(requests: DataFrame) -> DataFrame:
        routed = requests.repartition(
            route.tasks, *SHARD_KEY, F.pmod(F.xxhash64("block"), F.lit(num_readers))
        )
        return routed.sortWithinPartitions(*SHARD_KEY).mapInArrow(
            lookup_ngrams, MESSAGE_SCHEMA
        )

    def score_block(blocks: pa.Table, responses: pa.Table) -> pa.Table:
        scores = _score_texts(
            Block.of(next(_iter_hashed_texts([blocks])), model.common),
            responses,
            model,
            route,
        )
        return pa.table({"doc_id": blocks["doc_ids"][0].values, **scores})

    requests = blocks.select("block", "content").mapInArrow(
        build_requests, MESSAGE_SCHEMA
    )
    cogroup_inputs = blocks, query_shards(requests, route, handle_requests)
    texts, responses = (
        df.repartition(route.tasks, "block").groupBy("block") for df in cogroup_inputs
    )
    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double"
    return texts.cogroup(responses).applyInArrow(score_block, schema)


def _task_count(spark: SparkSession, num_tokens: int) -> int:
    """Return a task count that bounds the tokens per task, regardless of the session's shuffle partition setting."""
    return max(spark.sparkContext.defaultParallelism, -(-num_tokens // TASK_TOKENS))


def _build_vocabulary(contents: DataFrame) -> tuple[CommonWords, int, int]:
    """Return the common words, token count and vocabulary size. EOS tokens are counted under a null hash."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, words, sizes in _iter_hashed_texts(batches):
            yield pa.record_batch(
                {"hash": hashes, "count": np.bincount(words, minlength=len(hashes))}
            )
            yield pa.record_batch(
                {"hash": pa.nulls(1, pa.int64()), "count": [len(sizes)]}
            )

    partial_counts = contents.mapInArrow(count_words, "hash long, count long")
    word_counts = stage(
        partial_counts.groupBy("hash").agg(F.sum("count").alias("count"))
    )
    num_tokens, vocab_size = word_counts.agg(F.sum("count"), F.count("*")).first()
    top_words = most_frequent(word_counts.dropna(), RARE_WORD_OFFSET - 1).toArrow()
    return (
        CommonWords.of(top_words["hash"].to_numpy(), top_words["count"].to_numpy()),
        num_tokens or 0,
        vocab_size,
    )


def _batch_requests(requests: Iterable[dict]) -> Iterator[list[dict]]:
    """Batch consecutive requests, flushing each batch as soon as it reaches ``SEARCH_BYTES``."""
    batch, batch_bytes = [], 0
    for request in requests:
        batch.append(request)
        batch_bytes += sum(map(len, request["parts"]))
        if batch_bytes >= SEARCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _build_trie(
    ngrams: list[np.ndarray], counts: np.ndarray, discount: float, num_tokens: int
) -> tuple[NgramTrie, list[np.ndarray]]:
    """Build a shard's trie and its partial hot-context statistics: context id, token count and successor count.

    Unigrams store exact counts. Higher-order n-grams store discounted probabilities, and their contexts
    store backoff weights. For hot contexts, probabilities are normalized by the corpus token count.
    """
    if len(ngrams) == 1:
        return (
            NgramTrie.of(ngrams, np.zeros(1, np.int64), counts),
            [np.zeros(0, np.int64)] * 3,
        )
    starts, context_index = runs(*ngrams[:-1])
    totals = np.bincount(context_index, counts).astype(np.int64)
    num_successors = np.bincount(context_index)
    hot_ids = hot_context_ids([column[starts] for column in ngrams])
    masses = (counts - discount) / np.where(hot_ids >= 0, num_tokens, totals)[
        context_index
    ]
    weights = np.where(hot_ids >= 0, 0, _quantize(discount * num_successors / totals))
    return NgramTrie.of(ngrams, weights, _quantize(masses)), [
        column[hot_ids >= 0] for column in (hot_ids, totals, num_successors)
    ]


def _score_texts(
    block: Block, responses: pa.Table, model: LanguageModel, route: Route
) -> dict[str, np.ndarray]:
    """Compute token log probabilities from a block's lookup responses and sum them per text."""
    for length in range(1, model.order + 1):
        ngrams, index = block.grams(length)
        context_values, ngram_values = match_responses(ngrams, responses, route)
        if length == 1:
            counts = ngram_values[index]
            probs = base_probs = (counts + ADDITIVE_SMOOTHING) / (
                model.tokens + ADDITIVE_SMOOTHING * (model.kinds + 1)
            )
            continue
        masses = _dequantize(ngram_values, absent=0)
        weights = _dequantize(context_values, absent=1)
        hot_ids = hot_context_ids(ngrams)
        totals, num_successors = model.hot_totals[length - 1][hot_ids].T
        is_hot = (hot_ids >= 0) & (totals > 0)
        masses[is_hot] *= model.tokens / totals[is_hot]
        weights[is_hot] = model.discount * num_successors[is_hot] / totals[is_hot]
        probs = masses[index] + weights[index] * probs

    starts = lengths_to_offsets(block.sizes)[:-1]
    per_token = {
        "n_known": (counts > 0).astype(np.int64),
        "base_score": np.log10(base_probs),
        "score": np.log10(probs),
    }
    return {"n_tokens": block.sizes} | {
        name: np.add.reduceat(values, starts) for name, values in per_token.items()
    }


def _quantize(probabilities: np.ndarray) -> np.ndarray:
    return np.rint(-np.log2(probabilities) * STEPS_PER_BIT).astype(np.int64) + 1


def _dequantize(codes: np.ndarray, absent: float) -> np.ndarray:
    return np.where(codes > 0, np.exp2((1 - codes) / STEPS_PER_BIT), absent)


def _file_name(length: int, shard: int) -> str:
    return f"{length}-grams/{shard:08d}.arrow"
