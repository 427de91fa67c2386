"""End-to-end tests for the corpus pipeline and edge-case tests for each stage."""

import pytest

import corpus_pipeline
from merchfeed.llm import corpus
from merchfeed.session import create_small_dataframe
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import to_multiset

DOCUMENTS_SCHEMA = ", ".join(map(" ".join, corpus.TABLE_SCHEMAS["documents"].items()))
STAGES = dict(corpus_pipeline.STAGES)
# Synthetic email address.
EMAIL_ADDRESS = "someone@example.org"


def test_pipeline_applies_all_stages(spark, corpus_of):
    good_texts = {n: generate_text(80, n) for n in range(90)}
    junk_texts = {n: generate_text(80, n).replace(" ", "$$$ ") for n in range(100, 130)}
    texts = (
        good_texts
        | junk_texts
        | {
            200: good_texts[0],
            201: f"{good_texts[3]} more",
            0: f"{good_texts[0]} {EMAIL_ADDRESS}",
        }
    )
    corpus_dir = corpus_of(
        documents=[
            (n, text, "xx", "b" if n % 3 else "a", len(text))
            for n, text in texts.items()
        ],
        labels=[(n, int(n in good_texts)) for n in good_texts | junk_texts],
    )
    result_df = corpus_pipeline.run(spark, corpus_dir)
    decoded_text = corpus.load_tokenizer().decode(result_df.token_ids).cast("string")
    rows = result_df.withColumn("text", decoded_text).collect()

    assert all(
        row.decodes_to_text and row.n_tokens == len(row.token_ids) for row in rows
    )
    assert all(row.text == good_texts[row.doc_id] for row in rows if row.doc_id)
    (pseudonymized,) = {row.text for row in rows if row.doc_id == 0}
    assert (
        pseudonymized.startswith(good_texts[0])
        and "@" in pseudonymized
        and EMAIL_ADDRESS not in pseudonymized
    )
    assert to_multiset(result_df, "source") == {("a",): 64, ("b",): 26}


@pytest.mark.parametrize(
    "name, ids",
    [
        ("quality_classifier", [1, 1, 2, 3, 4, None]),
        ("minhash_near_dedup", [1, 2, 3, 4, None]),
        ("pii_surrogates", [1, 1, 2, 3, 4, None]),
        ("source_mixing", [1, 1, 2, 3, 4, None]),
        ("byte_bpe", [1, 1, 2, 3, 4, None]),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, corpus_of, name, ids):
    texts = [
        (1, EMAIL_ADDRESS),
        (1, EMAIL_ADDRESS),
        (2, None),
        (3, ""),
        (4, generate_text(100_000, 1)),
        (None, "x"),
    ]
    docs_df = create_small_dataframe(
        spark, DOCUMENTS_SCHEMA, [(*row, None, None, None) for row in texts]
    )
    docs_df = with_conflicting_columns(docs_df)
    corpus_dir = corpus_of()
    result_df = STAGES[name](spark, docs_df, corpus_dir)

    assert to_multiset(row[:1] for row in result_df.collect()) == to_multiset(
        (doc_id,) for doc_id in ids
    )
    assert (
        name == "byte_bpe"
        or result_df.dtypes == spark.createDataFrame([], DOCUMENTS_SCHEMA).dtypes
    )
    assert STAGES[name](spark, docs_df.filter("false"), corpus_dir).collect() == []
