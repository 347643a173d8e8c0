"""BPE encoding via a lookup table of the corpus's distinct words, and decoding via a table of token pieces.

Tasks split the texts into words and Spark groups them, so each distinct word is tokenized once. Token IDs
are joined back in two ways to avoid skew. Common words, the hot keys, use a map-side lookup against a
size-bounded broadcast. All other words go through a shuffle join and are reassembled by position.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablefeed.llm.arrays import (
    binary_array,
    byte_buffers,
    byte_lengths,
    concatenate_lists,
    list_offsets,
    lengths_to_offsets,
    pack_integers,
    slices,
    iter_string_slices,
    unpack_integers,
)
from tablefeed.llm.stages import (
    most_frequent,
    limit_arrow_batch_size,
    stage,
    temporary_stage,
)
from tablefeed.llm.texts import DOCUMENT_KEY, text_or_empty
from tablefeed.llm.tokenizer import WordEncoder, read_tokenizer, split_spaced_words
from tablefeed.plans import lookup

COMMON_WORDS = 2**19
COMMON_WORD_BYTES = 32
SLICE_ITEMS = 2**19
SLICE_TEXT_BYTES = 8 << 20


def encode(
    docs: DataFrame, tokenizer_path: str, common_words: int = COMMON_WORDS
) -> DataFrame:
    """Return doc_id and the token ``ids`` of the full text for each input row, without adding special tokens.

    Special tokens that appear in the text are encoded as such. Null or empty text yields no IDs, duplicate
    rows are kept, other columns are dropped, and empty input returns an empty DataFrame. At most
    ``common_words`` words of up to 32 bytes are broadcast; this limit does not affect the result. If executor
    memory is limited, materialize the result inside ``limit_arrow_batch_size``.
    """
    # Any number of rows may have a null doc_id, so fall back to a second hash of the text.
    text = text_or_empty()
    id_col = F.coalesce(
        F.col("doc_id").cast("long"), F.xxhash64(F.lit("id"), text)
    ).alias("id")
    texts_df = docs.select(
        "doc_id", id_col, F.xxhash64(text).alias("digest"), text.alias("text")
    )
    spark = docs.sparkSession
    with limit_arrow_batch_size(spark), temporary_stage(
        build_word_table(docs, tokenizer_path)
    ) as words_df:
        common_df = most_frequent(
            words_df.filter(F.octet_length("word") <= COMMON_WORD_BYTES), common_words
        )
        ranked_words = common_df.toArrow().sort_by(
            [("count", "descending"), ("word", "ascending")]
        )
        words_broadcast = spark.sparkContext.broadcast(
            ranked_words["word"].combine_chunks().cast(pa.string())
        )
        ids_broadcast = spark.sparkContext.broadcast(
            ranked_words["ids"].combine_chunks().cast(pa.list_(pa.int32()))
        )
        rare_ids_df = _lookup_rare_word_ids(texts_df, words_df, words_broadcast)

    @F.arrow_udf("binary")
    def pack_word_ranks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Pack each word's common-word rank (0 if rare), reducing shuffle data to a third of the text size."""
        for batch in batches:
            for _, words, offsets in _iter_word_slices(batch):
                ranks = _common_word_ranks(words, words_broadcast.value)
                packed_ranks = [
                    pack_integers(ranks[start:end])
                    for start, end in zip(offsets, offsets[1:])
                ]
                yield pa.array(packed_ranks, pa.binary())

    @F.arrow_udf("array<int>")
    def gather_token_ids(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        common_ids = ids_broadcast.value
        for packed_ranks, rare_id_lists in batches:
            for row_slice in slices(byte_lengths(packed_ranks), SLICE_ITEMS):
                yield _assemble_token_ids(
                    packed_ranks[row_slice],
                    common_ids,
                    rare_id_lists[row_slice].flatten().cast(common_ids.type),
                )

    ranks_df = texts_df.select(
        "doc_id", *DOCUMENT_KEY, pack_word_ranks("text").alias("numbers")
    )
    # A broadcast join would run the UDFs before and after it in one task, each with its own Python worker.
    joined_df = lookup(ranks_df, rare_ids_df.hint("merge"), DOCUMENT_KEY, "left")
    return joined_df.select(
        "doc_id", gather_token_ids("numbers", "rare_ids").alias("ids")
    )


def build_word_table(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return each distinct word with its count and token IDs."""
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        read_tokenizer(tokenizer_path)
    )

    @F.arrow_udf("array<int>")
    def encode_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(
            WordEncoder(tokenizer_broadcast.value).encode, iter_string_slices(batches)
        )

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, words, _ in _iter_word_slices(batch["text"]):
                yield pa.record_batch(
                    words.value_counts().flatten(), names=["word", "count"]
                )

    counts_df = docs.select(text_or_empty().alias("text")).mapInArrow(
        count_words, "word string, count long"
    )
    return (
        counts_df.groupBy("word")
        .agg(F.sum("count").alias("count"))
        .withColumn("ids", encode_words("word"))
    )


def decode(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``ids`` into a ``text`` column, keeping special tokens. Requires a byte-level tokenizer.

    The vocabulary has a fixed size, so it is broadcast and looked up map-side without a shuffle.
    Null and unknown IDs are skipped, a null array decodes to an empty string, and invalid UTF-8
    bytes become replacement characters.
    """
    pieces_broadcast = encoded_df.sparkSession.sparkContext.broadcast(
        build_piece_table(tokenizer_path)
    )

    # Returning the IDs too lets Spark chain this UDF in the Python worker that encoded them, instead of starting another.
    @F.arrow_udf(f"struct<ids: {encoded_df.select('ids').dtypes[0][1]}, text: string>")
    def decode_token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = pieces_broadcast.value
        unknown_id = len(pieces) - 1
        for id_lists in _iter_list_slices(batches):
            ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
            data, offsets = byte_buffers(
                pieces.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
            )
            texts = binary_array(data, offsets[list_offsets(id_lists)]).to_pylist()
            decoded = pa.array(
                [text.decode(errors="replace") for text in texts], pa.string()
            )
            yield pa.StructArray.from_arrays([id_lists, decoded], ["ids", "text"])

    decoded_df = encoded_df.withColumn("ids", decode_token_ids("ids"))
    return decoded_df.withColumns(
        {"ids": F.col("ids")["ids"], "text": F.col("ids")["text"]}
    )


def build_piece_table(tokenizer_path: str) -> pa.Array:
    """Return each token's bytes indexed by token ID, plus a trailing empty entry for unknown IDs."""
    tokenizer_config = json.loads(read_tokenizer(tokenizer_path))
    if (tokenizer_config["decoder"] or {}).get("type") != "ByteLevel":
        raise ValueError(f"The tokenizer {tokenizer_path} has no byte-level decoder")
    # Byte-level BPE maps printable bytes to themselves and all other bytes to code points starting at 256.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)) - set(printable))
    char_to_byte = {chr(byte): byte for byte in printable} | {
        chr(256 + index): byte for index, byte in enumerate(non_printable)
    }

    vocab = tokenizer_config["model"]["vocab"] | {
        token["content"]: token["id"] for token in tokenizer_config["added_tokens"]
    }
    pieces = [b""] * (max(vocab.values()) + 2)
    for token, token_id in vocab.items():
        pieces[token_id] = (
            bytes(map(char_to_byte.get, token))
            if set(token) <= char_to_byte.keys()
            else token.encode()
        )
    return pa.array(pieces, pa.binary())


def ids_digest(ids: Column) -> Column:
    """Return the SHA-256 of the comma-separated decimal IDs, for comparing encodings without storing them."""
    # to_json writes the digits directly into one buffer, whereas a cast would allocate a string per ID.
    return F.sha2(F.btrim(F.to_json(ids), F.lit("[]")), 256)


def _lookup_rare_word_ids(
    texts_df: DataFrame, words_df: DataFrame, words_broadcast: Broadcast
) -> DataFrame:
    """Return each document's token IDs for the words not in ``words_broadcast``, ordered by position."""

    def extract_rare_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, words, offsets in _iter_word_slices(batch["text"]):
                rare_indices = np.flatnonzero(
                    _common_word_ranks(words, words_broadcast.value) == 0
                )
                row_indices = np.searchsorted(offsets, rare_indices, side="right") - 1
                key_columns = {
                    name: batch[name][row_slice].take(row_indices)
                    for name in DOCUMENT_KEY
                }
                positions = (rare_indices - offsets[row_indices]).astype(np.int32)
                yield pa.record_batch(
                    key_columns
                    | {"position": positions, "word": words.take(rare_indices)}
                )

    rare_df = texts_df.select(*DOCUMENT_KEY, "text").mapInArrow(
        extract_rare_words, "id long, digest long, position int, word string"
    )
    # The word table is unique on the join key, so its partitions are balanced and a hash join avoids the sort.
    joined_df = rare_df.join(words_df.hint("shuffle_hash"), "word")
    # Materialize the join to release its two shuffles before the next one is written.
    with temporary_stage(
        joined_df.select(*DOCUMENT_KEY, "position", "ids")
    ) as staged_df:
        ordered_ids = F.sort_array(F.collect_set(F.struct("position", "ids")))["ids"]
        return stage(
            staged_df.groupBy(*DOCUMENT_KEY).agg(ordered_ids.alias("rare_ids"))
        )


def _assemble_token_ids(
    packed_ranks: pa.Array, common_ids: pa.Array, rare_ids: pa.Array
) -> pa.Array:
    """Assemble each document's token IDs in word order. The nth word with rank 0 takes the nth ``rare_ids`` entry."""
    ranks_by_doc = [unpack_integers(packed) for packed in packed_ranks.to_pylist()]
    indices = np.concatenate(ranks_by_doc) - 1
    indices[indices < 0] = len(common_ids) + np.arange(len(rare_ids))
    ids_by_word = pa.concat_arrays([common_ids, rare_ids]).take(indices)
    return concatenate_lists(
        ids_by_word,
        lengths_to_offsets(np.array([len(ranks) for ranks in ranks_by_doc])),
    )


def _common_word_ranks(words: pa.Array, common_words: pa.Array) -> np.ndarray:
    """Return each word's 1-based rank in ``common_words``, or 0 if it is absent.

    The hash table is built on the distinct input words, which are the smaller side.
    """
    dict_encoded = words.dictionary_encode()
    missing_index = len(dict_encoded.dictionary)
    ranks = np.zeros(missing_index + 1, np.int32)
    ranks[
        pc.index_in(common_words, dict_encoded.dictionary)
        .fill_null(missing_index)
        .to_numpy()
    ] = np.arange(1, len(common_words) + 1)
    return ranks[dict_encoded.indices.to_numpy()]


def _iter_word_slices(texts: pa.Array) -> Iterator[tuple[slice, pa.Array, np.ndarray]]:
    """Yield the row slice, flattened words and per-text word offsets for each slice of ``texts``."""
    for row_slice in slices(byte_lengths(texts), SLICE_TEXT_BYTES):
        yield row_slice, *split_spaced_words(texts[row_slice])


def _iter_list_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for lists in batches:
        for row_slice in slices(
            pc.list_value_length(lists).fill_null(0).to_numpy(), SLICE_ITEMS
        ):
            yield lists[row_slice]
