"""Tests for WARC archives: lossless round trips, out-of-order or invalid segments, corrupt files."""

import gzip
from datetime import UTC, datetime
from functools import partial
from random import Random

import pytest

from merchfeed.llm import queries
from merchfeed.llm.warc import WarcLayout, read_warc, resolve_revisits, write_warc
from merchfeed.llm.warc_format import decode_chunked
from merchfeed.session import create_small_dataframe
from tests.llm.support import (
    assert_matches_reference_sql,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset

NOW = datetime(2024, 7, 1, tzinfo=UTC)
CHUNKED_RESPONSE_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"


def make_warc_record(record_id: str, block: bytes, *headers: str) -> bytes:
    header_lines = [
        "WARC/1.0",
        f"WARC-Record-ID: {record_id}",
        *headers,
        f"content-length: {len(block)}",
        "",
        "",
    ]
    return "\r\n".join(header_lines).encode() + block + b"\r\n\r\n"


def make_warc_segment(
    origin_id: str, segment_number: int, block: bytes, total: int | None = None
) -> bytes:
    headers = [f"WARC-Segment-Number: {segment_number}"]
    headers += [f"WARC-Segment-Origin-ID:\r\n {origin_id}"] * (segment_number > 1)
    headers += [f"WARC-Segment-Total-Length: {total}"] * (total is not None)
    return make_warc_record(
        origin_id if segment_number == 1 else f"{origin_id}{segment_number}",
        block,
        *headers,
    )


@pytest.mark.parametrize(
    "body, payload",
    [
        (
            b"2;name=value\r\n\r\n\r\nA\r\n0123456789\r\n0\r\nTrailer: x\r\n\r\n",
            b"\r\n0123456789",
        ),
        (b"1\na\n0\n\n", b"a"),
        (b"0\r\n\r\n", b""),
        (b"1\r\na\r\n", None),
        (b"5\r\na\r\n0\r\n\r\n", None),
        (b"-1\r\na\r\n0\r\n\r\n", None),
    ],
)
def test_decodes_chunked_transfer_encoding(body, payload):
    assert decode_chunked(body) == payload


def test_binary_payloads_round_trip_when_segmented_across_files(spark, tmp_path):
    rng, path = Random(1), str(tmp_path / "archive")
    payloads = [rng.randbytes(size) for size in (0, 1, 99, 100, 400, 20_000)]
    payloads += [make_warc_record("forged", b"0\r\n\r\n") * 9, payloads[-1], None]
    url = "http://example.org/\r\nWARC-Type: forged"
    rows = [(page_id, url, payload) for page_id, payload in enumerate(payloads)]
    pages_df = with_conflicting_columns(
        create_small_dataframe(spark, "page_id long, url string, html binary", rows)
    )
    write_warc(
        pages_df,
        path,
        NOW,
        WarcLayout(segment_bytes=300, chunk_bytes=77, file_bytes=3000),
    )
    records_df = resolve_revisits(read_warc(spark, path), "payload")

    restored_df = records_df.selectExpr(
        "int(page_id)", "coalesce(original.payload, payload)", "problem"
    )
    assert to_multiset(restored_df) == to_multiset(
        (page_id, payload or b"", None) for page_id, payload in enumerate(payloads)
    )
    assert to_multiset(records_df, "record_type") == {("response",): 8, ("revisit",): 1}
    file_contents = [
        gzip.decompress(file.read_bytes())
        for file in (tmp_path / "archive").glob("part*")
    ]
    assert sum(b"WARC-Type: continuation" in content for content in file_contents) > 5


def test_reports_unrecoverable_records(spark, tmp_path):
    # Deliberately incomplete, conflicting and corrupt records.
    first_file_records = [
        make_warc_segment("whole", 3, b"c", total=3),
        make_warc_segment("whole", 2, b"b"),
        make_warc_segment("gap", 1, b"a") + make_warc_segment("gap", 3, b"c", total=3),
        make_warc_segment("headless", 2, b"b", total=2),
        make_warc_segment("endless", 1, b"a") + make_warc_segment("endless", 2, b"b"),
        make_warc_segment("short", 1, b"a")
        + make_warc_segment("short", 2, b"b", total=3),
        make_warc_segment("torn", 1, b"a")
        + make_warc_segment("torn", 2, b"b", 2)
        + make_warc_segment("torn", 2, b"c", 2),
        make_warc_segment("huge", 1, b"a" * 600)
        + make_warc_segment("huge", 2, b"b" * 600, total=1200),
        make_warc_record("framing", CHUNKED_RESPONSE_HEADERS + b"zz\r\n"),
        make_warc_record("cut", b"0123456789")[:-9],
    ]
    second_file_bytes = make_warc_segment("whole", 2, b"b") + make_warc_segment(
        "whole", 1, b"a"
    )
    (tmp_path / "first.warc").write_bytes(b"".join(first_file_records))
    (tmp_path / "second.warc.gz").write_bytes(gzip.compress(second_file_bytes))
    (tmp_path / "third.warc.gz").write_bytes(gzip.compress(second_file_bytes)[:30])

    assert to_multiset(
        read_warc(spark, str(tmp_path), 1000), "record_id", "payload", "problem"
    ) == to_multiset(
        [
            ("whole", b"abc", None),
            *(
                (record_id, None, "missing_segment")
                for record_id in ("gap", "headless", "endless")
            ),
            ("short", None, "wrong_length"),
            ("torn", None, "conflicting_segments"),
            ("huge", None, "too_large"),
            ("framing", None, "bad_chunks"),
            *[(None, None, "damaged_file")] * 2,
        ]
    )


def test_realistic_pages_match_reference_sql(spark, medium_dir):
    result_df = queries.archive_round_trip(spark, medium_dir)
    assert_matches_reference_sql(result_df, "archive_round_trip", medium_dir)


@pytest.mark.usefixtures("nothing_is_small")
def test_edge_case_and_duplicate_pages_match_reference_sql(spark, corpus_of):
    long_text = generate_text(200_000, 1)
    bodies = [None, "", "é" * 50, "x" * 99, long_text] * 2 + [
        generate_text(50, 2)
    ] * 300
    pages = [(1000 - n, None, body) for n, body in enumerate(bodies)]
    duplicate_pages = [
        (1, "", "y" * 100),
        (2, "", generate_text(20_000, 3)),
        (1001, "", long_text),
    ] * 2
    corpus_dir = corpus_of(pages=[*pages, *duplicate_pages, (None, None, "y" * 100)])
    result_df = queries.archive_round_trip(spark, corpus_dir)

    assert_matches_reference_sql(result_df, "archive_round_trip", corpus_dir)


def test_pages_exceeding_default_reader_limit_round_trip_intact(
    spark, corpus_of, monkeypatch
):
    monkeypatch.setattr(queries, "read_warc", partial(read_warc, max_record_bytes=1000))
    long_text = generate_text(20_000, 4)
    corpus_dir = corpus_of(
        pages=[(1, "", long_text), (2, "", long_text), (3, "", "short")]
    )
    result_df = queries.archive_round_trip(spark, corpus_dir)

    assert_matches_reference_sql(result_df, "archive_round_trip", corpus_dir)


def test_round_trip_raises_on_unrecoverable_page(
    spark, corpus_of, monkeypatch, tmp_path
):
    # Synthetic archive that deliberately omits its last segment.
    (tmp_path / "cut.warc").write_bytes(make_warc_segment("endless", 1, b"a"))
    incomplete_df = read_warc(spark, str(tmp_path))
    monkeypatch.setattr(queries, "read_warc", lambda *_, **__: incomplete_df)

    with pytest.raises(ValueError, match="endless.*missing_segment"):
        queries.archive_round_trip(spark, corpus_of(pages=[(1, "", "ab")]))


def test_empty_input_returns_no_records(spark, corpus_of):
    assert queries.archive_round_trip(spark, corpus_of()).collect() == []
