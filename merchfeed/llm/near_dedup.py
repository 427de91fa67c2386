"""Near-duplicate removal using one-permutation MinHash.

Each shingle is hashed once into one of `NUM_BINS` bins, and each bin keeps its minimum hash (Li,
Owen and Zhang, NIPS 2012). An empty bin copies the first non-empty bin in its own random probe
sequence (Shrivastava, "Optimal densification for fast and accurate minwise hashing", ICML 2017).
See `linking` for LSH banding, star-graph candidate generation and candidate verification.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchfeed.llm.frames import deduplicate_by_id
from merchfeed.llm.linking import SimilarityConfig, cluster_similar_texts
from merchfeed.llm.shingles import Ragged, random_bits
from merchfeed.sources.workspace import materialize

NUM_BINS = 256
# Row i holds the bin that each bin probes on its i-th attempt.
_PROBES = (
    random_bits(NUM_BINS * NUM_BINS, seed=1)
    .reshape(NUM_BINS, NUM_BINS)
    .argsort(axis=0)
    .astype(np.uint8)
)


def densified_signatures(sets: Ragged) -> np.ndarray:
    """Compute a signature of `NUM_BINS` hashes per shingle set, all zeros for an empty set."""
    flat_indices = sets.owners * NUM_BINS + (sets.values % NUM_BINS).astype(np.int64)
    min_hashes = np.full(
        len(sets.counts) * NUM_BINS, np.iinfo(np.uint64).max, np.uint64
    )
    np.minimum.at(min_hashes, flat_indices, sets.values)
    filled = np.zeros(len(min_hashes), bool)
    filled[flat_indices] = True
    min_hashes[~filled] = 0
    empty_indices = np.flatnonzero(~filled & np.repeat(sets.counts > 0, NUM_BINS))
    for probes in _PROBES:
        if not len(empty_indices):
            break
        bins = empty_indices % NUM_BINS
        probe_indices = empty_indices - bins + probes[bins]
        min_hashes[empty_indices] = min_hashes[probe_indices]
        empty_indices = empty_indices[~filled[probe_indices]]
    return min_hashes.reshape(-1, NUM_BINS)


def find_near_duplicate_groups(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each document's id, `n_shingles`, `component_id` and `kept` flag.

    `component_id` is the minimum id in a connected component of similar documents, and identifies
    the document to keep. Texts are never truncated. Null texts and texts without words match
    nothing. Rows that share an id count as one document (see `deduplicate_by_id`), rows with a null
    id are omitted, and other columns are ignored. Empty input produces an empty result.
    """
    groups = _cluster_documents(
        deduplicate_by_id(docs, id_col), config, id_col, text_col
    )
    return groups.withColumnRenamed("id", id_col)


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows kept by `find_near_duplicate_groups` plus null-id rows, with all columns."""
    docs = deduplicate_by_id(docs, id_col)
    duplicate_ids = (
        _cluster_documents(docs, config, id_col, text_col)
        .filter("NOT kept")
        .select("id")
    )
    duplicate_ids = materialize(duplicate_ids)
    return docs.join(duplicate_ids, docs[id_col] == duplicate_ids["id"], "anti")


def _cluster_documents(
    docs: DataFrame, config: SimilarityConfig, id_col: str, text_col: str
) -> DataFrame:
    texts = docs.select(id_col, text_col).toDF("id", "text")
    clusters = cluster_similar_texts(texts, densified_signatures, config)
    return clusters.withColumn("kept", F.col("id") == F.col("component_id"))
