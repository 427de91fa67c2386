"""Pseudonymize PII with realistic surrogates, using only built-in Spark functions.

Mentions are extracted once and deduplicated into entities. A candidate surrogate is derived for
each entity from a secret key, with retries on collision. The assigned surrogates are then
substituted into the texts.
"""

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from merchfeed.llm import pii_detection as detection
from merchfeed.llm import pii_surrogates as surrogates
from merchfeed.llm.pii_lexicon import GIVEN_NAMES
from merchfeed.operators.joins import join_lookup, union_all
from merchfeed.sources.workspace import materialize, workspace

MAX_ATTEMPTS = 64


def pseudonymize_pii(
    docs: DataFrame,
    key: bytes,
    text_col: str = "text",
    given_names: Mapping[object, Sequence[str]] = GIVEN_NAMES,
) -> DataFrame:
    """Replace PII in `docs`, listing each replacement's `kind` and `text` in `surrogates`.

    Covers names, email and IP addresses, phone, card, account and social security numbers, and
    access tokens. Surrogates preserve the original's kind, script and format. Given names stay
    within their `given_names` group, and surnames keep their gendered suffix. The mapping from
    entities to surrogates is one-to-one across `docs`, and except for given names, no surrogate
    equals a real entity's value. The result is deterministic for the same key and documents.
    Keep `key` secret, along with the query plans in Spark's event logs.

    Texts are scanned in full. Texts without PII, including null or empty ones, are unchanged and
    get an empty list. All rows are returned, including duplicates, and no id is required. Other
    columns pass through, but an existing `surrogates` column is overwritten. Empty input produces
    an empty result.
    """
    texts = docs.select(
        F.struct("*").alias("row"), F.sha2(text_col, 256).alias("digest")
    )
    text = F.col("row")[text_col]
    with workspace(docs.sparkSession) as parent_workspace:
        mentions = materialize(
            _extract_mentions(texts.select("digest", text.alias("text")), given_names)
        )
        entities = materialize(mentions.select("kind", "value").distinct())
        assignments = assign_surrogates(entities, key, given_names)
        edits = materialize(
            _collect_edits(join_lookup(mentions, assignments, ["kind", "value"])),
            parent_workspace,
        )

    segments = F.split(text, detection.build_mention_pattern(F.col("names")))
    parts = F.zip_with(
        segments, "edits.text", lambda segment, edit: F.concat_ws("", segment, edit)
    )
    rewritten = F.when(F.isnull("edits"), text).otherwise(F.array_join(parts, ""))
    row = F.col("row").withField(text_col, rewritten)
    row = row.withField("surrogates", F.coalesce("edits", F.array()))
    return join_lookup(texts, edits, "digest", "left").select(F.inline(F.array(row)))


def _extract_mentions(
    texts: DataFrame, given_names: Mapping[object, Sequence[str]]
) -> DataFrame:
    """Extract each distinct text's mentions with `position`, prefix (`lead`), `body` and entity."""
    names = detection.detect_person_names(F.col("text"), chain(*given_names.values()))
    matches = F.regexp_extract_all("text", detection.build_mention_pattern(names), 0)
    mentions = texts.select(
        "digest", F.posexplode(matches).alias("position", "mention")
    ).distinct()
    kind, mention = F.col("kind"), F.col("mention")
    return (
        mentions.withColumn("kind", detection.classify_mention(mention))
        .withColumn("lead", detection.extract_prefix(kind, mention))
        .withColumn("body", F.substr(mention, F.length("lead") + 1))
        .withColumn("value", detection.normalize_mention(kind, F.col("body")))
        .drop("mention")
    )


def assign_surrogates(
    entities: DataFrame,
    key: bytes,
    given_names: Mapping[object, Sequence[str]] = GIVEN_NAMES,
) -> DataFrame:
    """Assign each distinct (`kind`, `value`) a `surrogate` that is unique within its kind.

    Except for given names, surrogates also differ from all real values of that kind. When several
    entities generate the same unused candidate, the one with the lowest value gets it and the rest
    retry. Collisions are rare, so the pending set shrinks quickly.
    """
    name_mapping = surrogates.build_given_name_mapping(key, given_names.values())

    def is_given_name(column: str) -> Column:
        return (F.col("kind") == detection.NAME_KIND) & F.col(column).isin(
            *name_mapping
        )

    mapped_name = F.map_from_arrays(
        F.lit(list(name_mapping)), F.lit(list(name_mapping.values()))
    )[F.col("value")]
    assignments = [
        entities.filter(is_given_name("value")).withColumn("surrogate", mapped_name)
    ]
    pending = entities.filter(~is_given_name("value"))
    key_cols = ["kind", "surrogate"]
    for attempt in range(MAX_ATTEMPTS):
        candidates = materialize(_generate_candidates(pending, key, attempt))
        reserved = union_all(
            entities.withColumnRenamed("value", "surrogate"), *assignments
        ).select(*key_cols)
        by_surrogate = (
            union_all(candidates, reserved)
            .filter(~is_given_name("surrogate"))
            .groupBy(*key_cols)
        )
        selected_value = F.when(F.count("value") == F.count("*"), F.min("value")).alias(
            "value"
        )
        assignments.append(
            materialize(by_surrogate.agg(selected_value).filter("value IS NOT NULL"))
        )
        if assignments[-1].count() == candidates.count():
            return union_all(*assignments)
        pending = candidates.join(assignments[-1], ["kind", "value"], "anti")
    raise RuntimeError(
        "there are too many entities of one kind to give each its own surrogate"
    )


def _generate_candidates(entities: DataFrame, key: bytes, attempt: int) -> DataFrame:
    kind, value = F.col("kind"), F.col("value")
    seed = surrogates.hmac_sha256(
        key, F.concat_ws(":", F.lit(str(attempt)), kind, value)
    )
    seeded = entities.select(kind, value, seed.alias("seed"))
    candidates = seeded.withColumn(
        "draft", surrogates.generate_surrogate(kind, value, F.col("seed"), attempt)
    )
    surrogate = surrogates.with_check_digits(kind, value, F.col("draft"))
    return candidates.select(kind, value, surrogate.alias("surrogate"))


def _collect_edits(mentions: DataFrame) -> DataFrame:
    """Collect each text's ordered `edits` and the `names` needed to rebuild its mention pattern."""
    formatted = detection.restore_format(
        F.col("kind"), F.col("body"), F.col("surrogate")
    )
    edit = F.struct("kind", F.concat("lead", formatted).alias("text")).alias("edit")
    return mentions.groupBy("digest").agg(
        F.sort_array(F.collect_list(F.struct("position", edit)))["edit"].alias("edits"),
        F.collect_set(
            F.when(F.col("kind") == detection.NAME_KIND, F.col("body"))
        ).alias("names"),
    )
