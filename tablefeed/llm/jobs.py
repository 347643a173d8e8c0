"""Jobs that run the LLM data operators on the stored tables with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefeed.llm import (
    bpe,
    language,
    language_model,
    near_duplicates,
    packing,
    pii,
    substrings,
    top_k,
    urls,
)
from tablefeed.llm.clustering import cluster_vectors, quantize_to_grid
from tablefeed.llm.embedding_duplicates import cluster_duplicate_embeddings
from tablefeed.llm.fingerprints import to_hex
from tablefeed.llm.stages import limit_arrow_batch_size, stage
from tablefeed.llm.texts import sample_fold
from tablefeed.llm.tokenizer import tokenizer_file
from tablefeed.tables import load

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
SEQUENCE_LENGTH = 2048
MAX_PADDING = 0.01
URL_RULES = [
    ("org", "/", urls.ALLOW),
    ("example.org", "/es/", urls.BLOCK),
    ("example.org", "/en/1", urls.BLOCK),
    ("com", "/fr/", urls.ALLOW),
    ("com", "/de/", urls.BLOCK),
]


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbors of every 50th embedding by quantized inner product."""
    vectors = load(spark, data_dir, "embeddings").withColumn(
        "embedding", top_k.quantize(F.col("embedding"), 256)
    )
    neighbors = top_k.top_k_inner_products(
        vectors, vectors.filter(F.col("vec_id") % 50 == 0), k=5
    )
    return neighbors.withColumn("score", F.col("score").try_cast("long"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen passages from each document and report how much text was removed."""
    return substrings.remove_repeated_spans(
        load(spark, data_dir, "documents").select("doc_id", "text")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, training on two thirds of the documents and holding out the rest."""
    documents = load(spark, data_dir, "documents").withColumn(
        "held_out", sample_fold(3).eqNullSafe(1)
    )
    predictions = language.with_language(
        documents, language.fit_dictionaries(documents.filter(~F.col("held_out")))
    )
    return predictions.select(
        "doc_id",
        "held_out",
        "lang_pred",
        F.col("lang_margin").alias("score"),
        F.col("lang_accepted").alias("accepted"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with the byte-level tokenizer, returning digests of the ids and decoded text."""
    path = tokenizer_file(BYTE_TOKENIZER)
    digests = bpe.decode(
        bpe.encode(load(spark, data_dir, "documents"), path), path
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        bpe.ids_digest(F.col("ids")).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
    with limit_arrow_batch_size(spark):
        return stage(digests)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences and return each chunk's position and checksum."""
    documents = load(spark, data_dir, "documents")
    chunks = packing.tokenize_and_chunk(
        documents, tokenizer_file(WORD_TOKENIZER), EOS_TOKEN_ID, SEQUENCE_LENGTH
    )
    checksummed = chunks.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )
    return packing.pack(checksummed, SEQUENCE_LENGTH, MAX_PADDING).drop("ids")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a bigram model on 90% of the documents and return unigram and bigram scores for all of them."""
    documents = load(spark, data_dir, "documents")
    held_out = sample_fold(10).eqNullSafe(0)
    model, scores = language_model.fit_and_score(documents, ~held_out)
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page according to the longest rule matching its URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.with_url_verdict(
        load(spark, data_dir, "pages").select("page_id", "url"), rules
    ).drop("url")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by the SimHash of their 3-word shingles, linking pairs within Hamming distance 2."""
    clusters = near_duplicates.cluster_near_duplicates(
        load(spark, data_dir, "documents"), shingle_words=3, radius=2
    )
    return clusters.withColumn("fingerprint", to_hex(F.col("fingerprint")))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PII spans in each document, with counts and a digest for the four core kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span.kind.isin(*kinds))

    return pii.with_pii_spans(load(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.CORE_KINDS
        ],
        F.sha2(pii.format_spans(filter_spans(*pii.CORE_KINDS)), 256).alias(
            "base_sha256"
        ),
        pii.format_spans(F.col("pii_spans")).alias("spans"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings within each label by cosine similarity >= 0.98, keeping the first of each cluster."""
    return cluster_duplicate_embeddings(
        load(spark, data_dir, "embeddings"), threshold=0.98, within="label"
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign quantized embeddings to 40 clusters in 5 iterations, adding each cluster's inertia and centroid digest."""
    vectors = load(spark, data_dir, "embeddings").withColumn(
        "embedding", quantize_to_grid(F.col("embedding"), 256)
    )
    members, clusters = cluster_vectors(
        vectors, width=64, clusters=40, rounds=5, seed=2
    )
    digest = F.sha2(
        F.array_join(F.col("centroid").cast("array<string>"), ","), 256
    ).alias("centroid_sha256")
    cluster_stats = clusters.select("cluster", "cluster_inertia", "inertia", digest)
    return members.join(F.broadcast(cluster_stats), "cluster").select(
        *members.columns, *cluster_stats.columns[1:]
    )
