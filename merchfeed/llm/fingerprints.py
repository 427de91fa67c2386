"""MinHash document fingerprints (Broder, 1997).

A fingerprint stores the minimum hash of a text's shingles under each of many hash functions. The
fraction of positions at which two fingerprints match estimates the Jaccard similarity of the texts.
The hash functions come from the strongly universal multiply-add-shift family
(Dietzfelbinger, 1996).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from merchfeed.llm.frames import map_chunks, deduplicate_by_id
from merchfeed.llm.linking import SimilarityConfig, cluster_similar_texts
from merchfeed.llm.shingles import Ragged, ngrams, random_bits, words
from merchfeed.session import changed_settings

_VALUE_BYTES = 4
# Each matching step is materialized, so its shuffle files can be deleted early to free disk space.
_EARLY_SHUFFLE_CLEANUP = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class MinHasher:
    """Computes and compares fingerprints. Only those with the same settings are comparable."""

    similarity: SimilarityConfig = SimilarityConfig()
    permutations: int = 128
    seed: int = 2

    def signatures(self, shingles: Ragged) -> np.ndarray:
        """Return one row of 32-bit MinHash values per text; all bits are set if it has no shingles."""
        has_shingles = shingles.counts > 0
        keys = shingles.values >> 32
        starts = shingles.starts[has_shingles]
        min_hashes = np.empty((self.permutations, len(starts)), np.uint64)
        permuted = np.empty_like(keys)
        hash_params = random_bits(2 * self.permutations, self.seed).reshape(-1, 2)
        for (multiplier, offset), min_hash_row in zip(hash_params, min_hashes):
            np.multiply(keys, multiplier, out=permuted)
            permuted += offset
            np.minimum.reduceat(permuted, starts, out=min_hash_row)
        signatures = np.full(
            (len(has_shingles), self.permutations), 0xFFFFFFFF, np.uint32
        )
        signatures[has_shingles] = min_hashes.T >> 32
        return signatures

    def fingerprint(self, text: Column) -> Column:
        """Compute a binary fingerprint of the full, untruncated text, four bytes per permutation.

        Identical texts get identical fingerprints. Null, empty and blank texts share a sentinel.
        """

        def fingerprint(texts: pa.Array) -> pa.Array:
            signatures = self.signatures(
                ngrams(words(texts), self.similarity.shingle_words)
            )
            return pa.array(
                [row.tobytes() for row in signatures.astype(">u4")], pa.binary()
            )

        return map_chunks(text, fingerprint, "binary")

    def likeness(self, left: Column, right: Column) -> Column:
        """Return the fraction of matching positions in two fingerprints; null if either is null."""
        positions = F.sequence(F.lit(0), F.lit(self.permutations - 1))

        def matches_at(position: Column) -> Column:
            start = position * _VALUE_BYTES + 1
            length = F.lit(_VALUE_BYTES)
            return (left.substr(start, length) == right.substr(start, length)).cast(
                "int"
            )

        return (
            F.aggregate(positions, F.lit(0), lambda acc, pos: acc + matches_at(pos))
            / self.permutations
        )


def match_fingerprints(
    docs: DataFrame,
    hasher: MinHasher = MinHasher(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster near-duplicate documents, returning each one's id, `n_shingles` and `class_id`.

    `class_id` is the minimum id in the cluster. Documents whose fingerprints share an LSH band are
    verified by Jaccard similarity (see `linking`), and matches are transitive. A text that is null
    or has no words matches only itself. Rows are deduplicated by id (see `deduplicate_by_id`), rows
    with a null id are dropped, and other columns are ignored. Empty input yields empty output.
    """
    texts = deduplicate_by_id(docs, id_col).select(id_col, text_col).toDF("id", "text")
    with changed_settings(docs.sparkSession, _EARLY_SHUFFLE_CLEANUP):
        clusters = cluster_similar_texts(texts, hasher.signatures, hasher.similarity)
    return clusters.toDF(id_col, "n_shingles", "class_id")
