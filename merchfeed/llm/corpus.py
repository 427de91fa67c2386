"""Table readers, schemas and shared configuration for the corpus jobs."""

import logging
import os
from collections.abc import Sequence
from itertools import cycle
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from merchfeed.llm.byte_bpe import Tokenizer, read_ranks
from merchfeed.llm.mixing import Source, Weights
from merchfeed.llm.quality import QualityModel, fit_quality_model
from merchfeed.session import SETTINGS
from merchfeed.sources.tables import table_path

logger = logging.getLogger(__name__)

TABLE_SCHEMAS = {
    "documents": {
        "doc_id": "long",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "long",
    },
    "labels": {"doc_id": "long", "quality": "int"},
    "embeddings": {"vec_id": "long", "embedding": "array<double>"},
    "pages": {"page_id": "long", "url": "string", "html": "string"},
    "conversations": {
        "conv_id": "long",
        "turn": "long",
        "role": "string",
        "text": "string",
    },
}
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
SOURCE_WEIGHTS = (5, 2, 1)
SURROGATE_KEY_SETTING = "spark.merchfeed.surrogate.secret"
DEV_SURROGATE_KEY = "for trial runs only"
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from `input_dir` and apply `conform_to_schema`."""
    return conform_to_schema(spark.read.parquet(table_path(input_dir, table)), table)


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select only the columns in the table's schema and cast them to their declared types.

    Also sets the recommended Arrow batch size limit if the session has none. Spark's default suits
    narrow rows and costs each Python worker hundreds of MB on text data.
    """
    if df.sparkSession.conf.get(ARROW_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(ARROW_BATCH_SETTING, SETTINGS[ARROW_BATCH_SETTING])
    return df.select(
        [F.col(name).cast(dtype) for name, dtype in TABLE_SCHEMAS[table].items()]
    )


def is_held_out() -> Column:
    """Return whether `doc_id` is in the evaluation holdout split (one third of the documents)."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def train_quality_model(spark: SparkSession, input_dir: str) -> QualityModel:
    """Train the quality classifier on labelled documents, excluding the holdout split."""
    train_labels = read_table(spark, input_dir, "labels").filter(~is_held_out())
    return fit_quality_model(read_table(spark, input_dir, "documents"), train_labels)


def load_tokenizer(tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the multilingual tokenizer from `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return Tokenizer(
        read_ranks(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    )


def source_weights(sources: Sequence[Source]) -> Weights:
    """Assign a weight to each source in order, cycling through `SOURCE_WEIGHTS`."""
    return dict(zip(sources, cycle(SOURCE_WEIGHTS)))


def get_surrogate_key(spark: SparkSession) -> bytes:
    """Return the session's secret key for generating surrogates.

    If unset, falls back to a public development key, which lets anyone verify a guessed original
    value against its surrogate.
    """
    key = spark.conf.get(SURROGATE_KEY_SETTING, None)
    if not key:
        logger.warning(
            "%s is not set; surrogates use a public key", SURROGATE_KEY_SETTING
        )
    return (key or DEV_SURROGATE_KEY).encode()
