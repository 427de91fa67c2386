"""Queries that run each corpus operator over its full table in an input directory."""

from datetime import UTC, datetime
from math import inf
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchfeed.functions.times import integer_divide
from merchfeed.llm import corpus
from merchfeed.llm.chat import render_participant_examples
from merchfeed.llm.corpus import read_table
from merchfeed.llm.fingerprints import match_fingerprints
from merchfeed.llm.linking import SimilarityConfig
from merchfeed.llm.main_text import extract_main_text
from merchfeed.llm.mixing import mix_sources, count_words
from merchfeed.llm.near_dedup import find_near_duplicate_groups
from merchfeed.llm.neighbours import VectorIndex
from merchfeed.llm.pii import pseudonymize_pii
from merchfeed.llm.warc import read_warc, resolve_revisits, write_warc
from merchfeed.operators.counted import COPIES, explode_copies_distributed
from merchfeed.sources.workspace import materialize, new_folder_path, workspace


def get_reference_sql(name: str) -> str:
    """Return the DuckDB SQL reference implementation of the named query."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 embeddings by inner product for every 20th id."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    return VectorIndex.build(embeddings).search(
        embeddings.filter("vec_id % 20 = 0"), k=20
    )


def token_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokenizer = corpus.load_tokenizer(tokenizer_dir)
    docs = read_table(spark, sf_dir, "documents")
    return docs.withColumn("ids", tokenizer.encode(F.col("text"), packed=True)).select(
        "doc_id",
        F.expr("length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(tokenizer.decode(F.col("ids"), packed=True), 256).alias(
            "decoded_sha256"
        ),
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_table(spark, sf_dir, "pages")
    texts = pages.select(
        "page_id", "url", extract_main_text(F.col("html")).alias("text")
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many words each document contributes to the mix, and its first shard.

    Duplicate input rows are preserved, each reported with its own share.
    """
    docs = read_table(spark, sf_dir, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", count_words(F.col("text")).alias("size"))
    )
    mix = mix_sources(doc_sizes, corpus.source_weights, F.col("size"))
    grouped = doc_sizes.unionByName(mix.rows, allowMissingColumns=True).groupBy(
        *doc_sizes.columns
    )
    input_count = F.count_if(F.isnull("shard"))
    counts = grouped.agg(
        input_count.alias(COPIES),
        integer_divide(F.count("shard"), input_count).alias("times_taken"),
        F.min("shard").alias("first_shard"),
    )
    doc_usage = explode_copies_distributed(counts, together="doc_id")
    join_condition = doc_usage["source"].eqNullSafe(mix.sources["source"])
    return doc_usage.join(F.broadcast(mix.sources), join_condition).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("times_taken")).alias("taken"),
        doc_usage["source"],
        "times_taken",
        "first_shard",
    )


def archive_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC, read them back, and return each page's payload size and digest.

    Identical rows are deduplicated. Raises `ValueError` if a record cannot be restored.
    """
    with workspace(spark) as outer_workspace:
        path = new_folder_path(spark, "warc")
        write_warc(read_table(spark, sf_dir, "pages"), path, datetime.now(UTC))
        # Each record already fit in a single column value, so no size limit is needed.
        records = read_warc(spark, path, max_record_bytes=inf).select(
            F.col("page_id").cast("long"),
            F.length("payload").cast("long").alias("payload_bytes"),
            F.sha2("payload", 256).alias("payload_digest"),
            "record_type",
            "record_id",
            "refers_to",
            "problem",
        )
        records = materialize(records.distinct(), outer_workspace)
    if invalid := records.filter("problem IS NOT NULL").first():
        raise ValueError(
            f"cannot restore {invalid.record_id or 'an archive'}: {invalid.problem}"
        )
    payload_cols = ("payload_bytes", "payload_digest")
    return resolve_revisits(records, "page_id", *payload_cols).select(
        "page_id",
        *(F.coalesce(f"original.{name}", name).alias(name) for name in payload_cols),
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )


def surrogate_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogate values."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    pseudonymized = pseudonymize_pii(docs, corpus.get_surrogate_key(spark))
    return pseudonymized.select(
        "doc_id",
        "text",
        F.size("surrogates").alias("n_replaced"),
        F.array_join(F.array_sort(F.array_distinct("surrogates.kind")), ",").alias(
            "kinds"
        ),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality."""
    score = corpus.train_quality_model(spark, sf_dir).score(F.col("text"))
    scored = read_table(spark, sf_dir, "documents").select(
        "doc_id", corpus.is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def fingerprint_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a class by matching fingerprints."""
    return match_fingerprints(read_table(spark, sf_dir, "documents"))


def chat_perspectives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Render each conversation as one training example per participant."""
    return render_participant_examples(read_table(spark, sf_dir, "conversations"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents using 4-word shingles and a similarity threshold of 0.8."""
    return find_near_duplicate_groups(
        read_table(spark, sf_dir, "documents"), SimilarityConfig(4, 0.8)
    )
