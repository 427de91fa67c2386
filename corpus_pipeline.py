"""Pipeline that converts raw documents into token ids for training.

Each stage takes a SparkSession, the output of the previous stage, and the input directory. It uses
the columns of the `documents` schema and ignores any others. See each stage's operator for how it
handles null, empty and very long texts, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchfeed.llm import corpus
from merchfeed.llm.mixing import mix_sources, count_words
from merchfeed.llm.near_dedup import drop_near_duplicates
from merchfeed.llm.pii import pseudonymize_pii
from merchfeed.sources.workspace import materialize, workspace


def _conform_documents(df: DataFrame) -> DataFrame:
    return corpus.conform_to_schema(df, "documents")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in the input directory.

    Null text is scored as empty text. If there are no labels, all documents are kept.
    """
    return _conform_documents(docs).filter(
        corpus.train_quality_model(spark, sf_dir).score(F.col("text")) >= 0.5
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles.

    Each group keeps one row with its lowest id. Documents with no words or no id are always kept.
    """
    return drop_near_duplicates(_conform_documents(docs))


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogates. All rows are kept, and rows without PII are unchanged."""
    pseudonymized = pseudonymize_pii(
        _conform_documents(docs), corpus.get_surrogate_key(spark)
    )
    n_chars = F.when(F.size("surrogates") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return _conform_documents(pseudonymized.withColumn("n_chars", n_chars))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times to match the target source weights.

    Null counts as its own source, and null text has zero words. Rows are shuffled and grouped
    by shard.
    """
    mixed = mix_sources(
        _conform_documents(docs), corpus.source_weights, count_words(F.col("text"))
    ).rows
    return _conform_documents(mixed.sortWithinPartitions("shard", "position"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as `token_ids` and flag whether it round-trips. Null text has no tokens."""
    tokens = corpus.load_tokenizer().encode_checked(F.col("text"))
    encoded = _conform_documents(docs).withColumn("tokens", tokens)
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        F.col("tokens.ids").alias("token_ids"),
        F.size("tokens.ids").cast("long").alias("n_tokens"),
        F.col("tokens.intact").alias("decodes_to_text"),
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("minhash_near_dedup", remove_near_duplicates),
    ("pii_surrogates", pseudonymize),
    ("source_mixing", mix),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result as Parquet."""
    docs = corpus.read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with workspace(spark) as output_workspace:
        for _, stage in upstream_stages:
            with workspace(spark) as intermediate_workspace:
                docs = materialize(stage(spark, docs, sf_dir), intermediate_workspace)
        return materialize(final_stage(spark, docs, sf_dir), output_workspace)
