from __future__ import annotations

import hashlib
import json
import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, pre_tokenizers

from tablefeed.llm import bpe, jobs, packing
from tablefeed.llm.arrays import pack_integers, unpack_integers
from tablefeed.llm.tokenizer import (
    LETTERS,
    WORD_SUFFIXES,
    WordEncoder,
    read_tokenizer,
    split_spaced_words,
    tokenizer_file,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, load_sample_documents
from tests.support import to_multiset, data_dir

BYTES = tokenizer_file(jobs.BYTE_TOKENIZER)
WORDS = tokenizer_file(jobs.WORD_TOKENIZER)
TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u2028\u3000\u200b\u180eaZé\u0301'中😀1.",
    "  ",
    "'s",
    "<|endoftext|>",
]
FUZZ_ROWS = [
    (100 + seed, "".join(random.Random(seed).choices(TEXT_FRAGMENTS, k=40)))
    for seed in range(400)
]


def encode_full_texts(path: str, texts) -> list[list[int]]:
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def assert_contiguous(chunks, capacity: int) -> int:
    """Assert that each sequence's chunks are contiguous from offset 0, and return the sequence count."""
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset)):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert (
        list(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return len(sequence_lengths)


@pytest.mark.parametrize(
    "path, common_words", [(BYTES, 0), (BYTES, 60), (WORDS, bpe.COMMON_WORDS)]
)
def test_encode_matches_full_text_tokenization(spark, path, common_words):
    rows = EDGE_CASE_ROWS + FUZZ_ROWS
    encoded = bpe.encode(documents(spark, rows), path, common_words).collect()
    expected = zip(
        (doc_id for doc_id, _ in rows),
        map(tuple, encode_full_texts(path, (text for _, text in rows))),
    )
    assert Counter((doc_id, tuple(ids)) for doc_id, ids in encoded) == Counter(expected)


def test_hash_collision_does_not_merge_texts_with_same_or_null_id(spark):
    texts = [
        "note d6a52c0e9479dc6c833c78da46a1c4e3",
        "note b66ad409e0ea6ddda117a6a861e82b94",
    ]
    colliding_df = documents(
        spark, [(doc_id, text) for doc_id in (None, 1) for text in texts]
    )
    assert colliding_df.select(F.hash("text")).distinct().count() == 1
    decoded_df = bpe.decode(bpe.encode(colliding_df, BYTES, common_words=0), BYTES)
    assert to_multiset(decoded_df.drop("ids")) == to_multiset(
        colliding_df.select("doc_id", "text")
    )


def test_word_table_deduplicates_words(spark):
    words_df = bpe.build_word_table(
        documents(spark, [(1, "to be or"), (2, "to be")]), BYTES
    )
    assert sorted(words_df.collect()) == [
        (" be", 2, [307]),
        (" or", 1, [393]),
        ("to", 2, [1462]),
    ]


def test_decode_matches_tokenizer_including_invalid_utf8(spark):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(BYTES)
    id_lists = [rng.choices([*range(300), 50256, 60000], k=30) for _ in range(200)] + [
        list(range(50257)),
        [],
    ]
    ids_df = spark.createDataFrame(
        [(ids,) for ids in [*id_lists, None, [None, -1, 64]]], "ids array<int>"
    )
    decoded = [row.text for row in bpe.decode(ids_df, BYTES).collect()]
    assert decoded == [
        *tokenizer.decode_batch(id_lists, skip_special_tokens=False),
        "",
        "a",
    ]


def test_round_trip_job(spark):
    rows = load_sample_documents()
    expected = {
        (
            row["doc_id"],
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(row["text"]),
        ): 1
        for row, ids in zip(
            rows, encode_full_texts(BYTES, (row["text"] for row in rows))
        )
    }
    assert to_multiset(jobs.token_round_trip(spark, data_dir("sf0.001"))) == expected


def test_rejects_unsupported_tokenizers(tmp_path):
    definition = json.loads(Path(BYTES).read_bytes())
    definition["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixed.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="differently"):
        read_tokenizer(tokenizer_file("prefixed.json", str(tmp_path)))
    with pytest.raises(ValueError, match="byte-level"):
        bpe.build_piece_table(WORDS)


@pytest.mark.parametrize("path", [BYTES, WORDS])
def test_plain_word_fast_path_preserves_token_ids(path):
    rng = random.Random(0)
    encoder = WordEncoder(read_tokenizer(path))
    stems = [
        "".join(rng.choices(rng.choice([LETTERS, "etaoinsΣ"]), k=rng.randint(1, 9)))
        for _ in range(20_000)
    ]
    words = [
        rng.choice(["", " ", "\n", "\n ", "  "])
        + stem
        + rng.choice([*WORD_SUFFIXES, "'s", ".."])
        for stem in stems
    ]
    assert encoder.has_shortcut and encoder.encode(
        words
    ).to_pylist() == encode_full_texts(path, words)


def test_fast_path_is_disabled_when_tokenizer_splits_words_or_adds_tokens():
    case_splitting = Tokenizer.from_file(BYTES)
    with_added_token = Tokenizer.from_file(BYTES)
    splitters = [
        pre_tokenizers.Split(Regex(r"\p{Lu}"), "isolated"),
        case_splitting.pre_tokenizer,
    ]
    case_splitting.pre_tokenizer = pre_tokenizers.Sequence(splitters)
    with_added_token.add_tokens(["quux"])
    assert (
        not WordEncoder(case_splitting.to_str()).has_shortcut
        and not WordEncoder(with_added_token.to_str()).has_shortcut
    )


def test_split_spaced_words_handles_sliced_array():
    words, offsets = split_spaced_words(
        pa.array(["skipped", "", "a  b\n", "", " c\u00a0 d", ""])[1:]
    )
    assert (words.to_pylist(), offsets.tolist()) == (
        ["a", "  b", "\n", " c\u00a0 d"],
        [0, 0, 3, 3, 4, 4],
    )


@pytest.mark.parametrize("values", [[], [0], [255, 256, 0, 2**63 - 1, 65536, 7]])
def test_pack_integers_round_trip(values):
    assert unpack_integers(pack_integers(np.array(values, np.int64))).tolist() == values


@pytest.mark.parametrize("path", [BYTES, WORDS])
def test_chunks_contain_each_token_exactly_once(spark, path, monkeypatch):
    monkeypatch.setattr(packing, "CACHED_WORDS", 10)
    rows = EDGE_CASE_ROWS + FUZZ_ROWS
    expected = Counter()
    for (doc_id, _), ids in zip(
        rows, encode_full_texts(path, (text for _, text in rows))
    ):
        ids = np.array([*ids, 1], "<u4")
        for start in range(0, len(ids), 64):
            expected[
                doc_id,
                start,
                len(ids[start : start + 64]),
                len(ids),
                ids[start : start + 64].tobytes(),
            ] += 1
    assert (
        to_multiset(
            packing.tokenize_and_chunk(
                documents(spark, rows), path, end_id=1, capacity=64
            )
        )
        == expected
    )


@pytest.mark.parametrize("seed", range(20))
def test_plan_patterns_matches_naive_worst_fit_decreasing(seed):
    rng = random.Random(seed)
    histogram = {
        length: rng.randint(1, 30)
        for length in rng.sample(range(1, 33), rng.randint(1, 12))
    }
    bins = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        bins.sort()
        if bins and bins[0] + length <= 32:
            bins[0] += length
        else:
            bins.append(length)
    patterns = packing.plan_patterns(histogram, 32).patterns
    assert sorted(
        pattern.used for pattern in patterns for _ in range(pattern.sequences)
    ) == sorted(bins)
    assert len(patterns) <= 3 * len(histogram)


@pytest.mark.parametrize(
    "lengths", [[1025], range(1100, 1400), [700], [2000], range(1025, 2049)]
)
def test_plan_patterns_splits_chunks_to_meet_max_padding(lengths):
    histogram = {length: 10**6 + length for length in lengths}
    patterns = packing.plan_patterns(histogram, 2048, max_padding=0.01).patterns
    total_tokens = sum(pattern.used * pattern.sequences for pattern in patterns)
    assert total_tokens == sum(length * count for length, count in histogram.items())
    assert total_tokens > 0.9899 * 2048 * sum(pattern.sequences for pattern in patterns)
    assert patterns[0].used <= 2048 and len(patterns) <= 3 * 2048


def test_word_cache_is_bounded_and_retains_common_words(monkeypatch):
    monkeypatch.setattr(packing, "CACHED_WORDS", 10)
    cache = {}
    encoder = WordEncoder(read_tokenizer(WORDS))
    for task in range(5):
        texts = [
            "of the " + "long" * 20,
            "",
            " ".join(f"rare{task}x{i}" for i in range(4 * task)),
        ]
        with mock.patch.object(encoder, "encode", wraps=encoder.encode) as encode_spy:
            ids, offsets = packing._CachingEncoder(encoder, cache).encode(
                pa.array(texts)
            )
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == encode_full_texts(WORDS, texts)
        assert (" the" in encode_spy.call_args.args[0]) == (task == 0)
        assert len(cache) <= 10 and max(map(len, cache)) <= packing.CACHED_WORD_BYTES


def test_worker_reuses_word_cache_across_tasks(spark, monkeypatch):
    def fake_encode(words):
        """Return fake token IDs that identify the process and call that encoded each word."""
        return pa.array(
            [[os.getpid(), random.getrandbits(31)] for _ in words], pa.list_(pa.int32())
        )

    monkeypatch.setattr(
        packing, "WordEncoder", lambda definition: SimpleNamespace(encode=fake_encode)
    )
    docs_df = spark.range(64, numPartitions=64).selectExpr(
        "id AS doc_id", "'word' AS text"
    )
    encodings = {
        bytes(chunk.ids)
        for chunk in packing.tokenize_and_chunk(docs_df, WORDS, end_id=1).collect()
    }
    assert len(encodings) == len({ids[: packing.ID_BYTES] for ids in encodings}) < 64


def test_split_chunks_contain_each_token_exactly_once(spark):
    lengths = {
        key: random.Random(key).choice([3, 33, 33, 40, 60, 61]) for key in range(300)
    }
    ids = {
        key: np.arange(100 * key, 100 * key + length, dtype="<u4").tobytes()
        for key, length in lengths.items()
    }
    rows = [
        (key, 64, lengths[key], id_bytes, zlib.crc32(id_bytes))
        for key, id_bytes in ids.items()
    ]
    chunks_df = spark.createDataFrame(
        rows, "doc_id long, start long, length long, ids binary, ids_crc32 long"
    )
    packed = sorted(packing.pack(chunks_df, 64, max_padding=0).collect())
    reassembled = defaultdict(bytes)
    for chunk in packed:
        assert (chunk.start, chunk.length) == (
            64 + len(reassembled[chunk.doc_id]) // 4,
            len(chunk.ids) // 4,
        )
        assert chunk.ids_crc32 == zlib.crc32(chunk.ids)
        reassembled[chunk.doc_id] += chunk.ids
    assert reassembled == ids and assert_contiguous(packed, 64) == -(
        -sum(lengths.values()) // 64
    )


def test_pack_is_partition_independent_with_ties_duplicates_and_column_collisions(
    spark,
):
    rows = [
        (key % 50 or None, 0, 3 if key % 3 == 0 else key % 16 + 1) for key in range(200)
    ] * 2
    chunks_df = spark.createDataFrame(rows, "doc_id long, start long, length int")
    chunks_df = chunks_df.withColumns(
        dict.fromkeys(["rank", "serial", "row", "offset"], F.lit("extra"))
    )
    packed_df = packing.pack(chunks_df, 16)
    assert_contiguous(packed_df.collect(), 16)
    assert to_multiset(packed_df.drop("sequence_id", "offset")) == to_multiset(
        chunks_df.drop("offset")
    )
    assert to_multiset(packing.pack(chunks_df.repartition(3), 16)) == to_multiset(
        packed_df
    )
    with pytest.raises(ValueError, match="no length"):
        packing.pack(chunks_df, 15)


def test_packing_job_has_low_padding(spark):
    rows = load_sample_documents("sf0.01")
    chunks = jobs.packed_sequences(spark, data_dir("sf0.01")).collect()
    texts = (row["text"] for row in rows)
    ids = {
        row["doc_id"]: np.array([*tokens, 1], "<u4")
        for row, tokens in zip(rows, encode_full_texts(WORDS, texts))
    }
    for chunk in chunks:
        assert chunk.ids_crc32 == zlib.crc32(
            ids[chunk.doc_id][chunk.start : chunk.start + chunk.length]
        )
        assert chunk.doc_tokens == len(ids[chunk.doc_id])
    total_tokens = sum(map(len, ids.values()))
    assert (
        sum(chunk.length for chunk in chunks)
        == total_tokens
        > 0.98 * 2048 * assert_contiguous(chunks, 2048)
    )


def test_empty_table(spark):
    empty_df = documents(spark, [])
    assert bpe.decode(bpe.encode(empty_df, BYTES), BYTES).collect() == []
    assert (
        packing.pack(packing.tokenize_and_chunk(empty_df, WORDS, end_id=1)).collect()
        == []
    )
