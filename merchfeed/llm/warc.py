"""Read and write web archives (WARC).

A large record is written as several segments, which may end up in different files. The reader
groups them by origin id, sorts them, validates their total length and then decodes the chunked
transfer encoding. Unsegmented records are not shuffled.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from merchfeed.llm import warc_format
from merchfeed.llm.frames import CHUNK_BYTES, map_chunks
from merchfeed.operators.joins import join_lookup
from merchfeed.sources.workspace import materialize, workspace

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Maps column names to WARC header fields. The page id is an extension field.
FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "page_id": "WARC-Page-ID",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
    "content_type": "Content-Type",
}
SEGMENT_FIELDS = {
    "origin": "WARC-Segment-Origin-ID",
    "number": "WARC-Segment-Number",
    "total": "WARC-Segment-Total-Length",
}
MAX_SEGMENT_BYTES = 8 << 20


@dataclass(frozen=True)
class WarcLayout:
    """WARC writer options. `file_bytes` caps the total uncompressed block size per file."""

    segment_bytes: int = 16 << 10
    chunk_bytes: int = 4 << 10
    file_bytes: int = 128 << 20
    min_revisit_bytes: int = 100
    content_type: str = "text/html; charset=utf-8"


def write_warc(
    pages: DataFrame,
    path: str,
    captured_at: datetime,
    layout: WarcLayout = WarcLayout(),
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
) -> None:
    """Write each row as an individually gzipped WARC record to the new directory `path`.

    Payloads of at least `min_revisit_bytes` are deduplicated: the row with the lowest id (nulls
    last) becomes the response record and the rest become revisit records. Null payloads are written
    as empty, text is UTF-8 encoded, and large payloads are segmented. A missing URL defaults to
    `about:blank`. Rows with the same id, URL and payload produce duplicate records. Other columns
    are ignored, and empty input produces an archive with no records. The files are in `.warc.gz`
    format but do not have that extension.
    """
    if not 0 < layout.segment_bytes <= MAX_SEGMENT_BYTES:
        raise ValueError(f"segments hold from 1 to {MAX_SEGMENT_BYTES} bytes")

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = [
                member
                for row in batch.to_pylist()
                for member in _iter_gzip_members(row, layout)
            ]
            yield pa.record_batch([pa.array(members, pa.binary())], ["member"])

    with workspace(pages.sparkSession):
        captures = _build_captures(
            pages.select(id_col, url_col, payload_col).toDF("id", "url", "body")
        )
        with_revisits = _mark_revisits(captures, layout.min_revisit_bytes)
        is_revisit = F.col("refers_to").isNotNull()
        fields = {
            "record_type": F.when(is_revisit, "revisit").otherwise("response"),
            "date": F.lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
            "page_id": _sanitize_header_value(F.col("id").cast("string")),
            "profile": F.when(is_revisit, REVISIT_PROFILE),
            "content_type": F.lit("application/http; msgtype=response"),
            "payload": F.when(~is_revisit, F.col("payload")),
        }
        records = with_revisits.withColumns(fields).select(*FIELDS, "payload")
        # Spark's text writer preserves raw bytes, supports every file system and commits each task
        # once. It requires a line separator, which supplies each gzip member's trailing zero byte.
        lines = records.mapInArrow(serialize, "member binary").select(
            F.col("member").cast("string")
        )
        records_per_file = max(layout.file_bytes // layout.segment_bytes, 1)
        lines.write.option("maxRecordsPerFile", records_per_file).text(
            path, "none", lineSep="\0"
        )


def _sanitize_header_value(value: Column) -> Column:
    return F.regexp_replace(value, r"[\x00-\x20\x7F]", "%20")


def _build_captures(pages: DataFrame) -> DataFrame:
    """Add a payload digest and a deterministic record id that is stable across task retries."""
    payload = F.coalesce(F.col("body").cast("binary"), F.lit(b""))
    with_digest = pages.select(
        "id",
        F.coalesce(
            _sanitize_header_value(F.nullif("url", F.lit(""))), F.lit("about:blank")
        ).alias("url"),
        payload.alias("payload"),
        F.concat(F.lit("sha256:"), F.sha2(payload, 256)).alias("payload_digest"),
    )
    row_hash = F.md5(F.to_json(F.struct("id", "url", "payload_digest")))
    uuid = F.regexp_replace(
        row_hash, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    return with_digest.withColumn("record_id", uuid)


def _mark_revisits(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Add `refers_to`, the id of an earlier record with the same payload."""
    sort_key = F.struct(F.isnull("id").alias("unnamed"), "id", "record_id").alias(
        "order"
    )
    digests = materialize(
        captures.filter(F.length("payload") >= min_bytes).select(
            "payload_digest", sort_key
        )
    )
    groups = digests.groupBy("payload_digest").agg(
        F.min("order")["record_id"].alias("original"), F.count("*").alias("n")
    )
    originals = materialize(groups.filter("n > 1").drop("n"))
    joined = join_lookup(captures, originals, "payload_digest", "left", like=digests)
    return joined.withColumn("refers_to", F.nullif("original", "record_id"))


def _iter_gzip_members(row: dict, layout: WarcLayout) -> Iterator[bytes]:
    """Yield a row's gzip members minus the last byte (the size's high byte, zero below 16 MiB)."""
    block = warc_format.build_http_header(layout.content_type)
    if row["payload"] is not None:
        block += warc_format.encode_chunked(row["payload"], layout.chunk_bytes)
    fields = {field: row[column] for column, field in FIELDS.items()}
    for record in warc_format.segment_record(fields, block, layout.segment_bytes):
        if len(record) >= 1 << 24:
            raise ValueError(f"the fields of record {row['record_id']} are too long")
        yield zlib.compress(record, level=1, wbits=31)[:-1]


def read_warc(
    spark: SparkSession, path: str, max_record_bytes: float = 256 << 20
) -> DataFrame:
    """Read the plain or gzipped archives at `path`, reassembling segmented records.

    Returns `file`, the `FIELDS` columns as strings, `http_head`, `payload` and `problem`. A record
    that cannot be restored has a null payload and `problem` set to `missing_segment`,
    `conflicting_segments`, `wrong_length`, `bad_chunks`, or `too_large` if its segments exceed
    `max_record_bytes`. A truncated or corrupt file yields the records before the error, plus one
    row with `problem` set to `damaged_file`. Identical segments are deduplicated. Each file is read
    in full by a single task, so it must fit in executor memory. So must each record, if
    `max_record_bytes` is `math.inf`.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    unsegmented = _scan(files, segments=False).drop(*SEGMENT_FIELDS)
    records = unsegmented.unionByName(
        _reassemble_segments(_scan(files, segments=True), max_record_bytes)
    )

    def split_http(blocks: pa.Array) -> pa.Array:
        parts = [
            None if b is None else warc_format.split_http(b) for b in blocks.to_pylist()
        ]
        return pa.array(
            parts, pa.struct({"http_head": pa.string(), "payload": pa.binary()})
        )

    http = map_chunks(F.col("block"), split_http, "http_head string, payload binary")
    problem = F.coalesce("problem", F.when(F.isnull("http.payload"), "bad_chunks"))
    return records.withColumn("http", http).select(
        "file", *FIELDS, "http.*", problem.alias("problem")
    )


def _scan(files: DataFrame, segments: bool) -> DataFrame:
    """Read either segments or unsegmented records. Scanning twice is cheaper than materializing."""
    field_names = {
        column: field.lower() for column, field in (FIELDS | SEGMENT_FIELDS).items()
    }
    column_types = dict.fromkeys(["file", *field_names, "problem"], "string") | {
        "block": "binary"
    }
    schema = pa.schema(column_types)

    def parse_file(file: str, content: bytes) -> Iterator[dict]:
        try:
            for fields, block in warc_format.records(content):
                if (field_names["number"] in fields) == segments:
                    row = {
                        column: fields.get(name) for column, name in field_names.items()
                    }
                    yield {**row, "file": file, "block": block}
        except warc_format.CORRUPTION_ERRORS:
            if not segments:
                yield {"file": file, "problem": "damaged_file"}

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for file in (file for batch in batches for file in batch.to_pylist()):
            for row in parse_file(file["path"], file["content"]):
                rows.append(row)
                buffered_bytes += len(row.get("block", b"")) + 256
                if buffered_bytes >= 4 * CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return files.mapInArrow(
        scan_partition, ", ".join(map(" ".join, column_types.items()))
    )


def _reassemble_segments(segments: DataFrame, max_record_bytes: float) -> DataFrame:
    """Return one row per origin id, with its first segment's fields and the reassembled block."""
    segments = segments.withColumns(
        {
            "origin": F.coalesce("origin", "record_id"),
            "number": F.col("number").try_cast("long"),
            "total": F.col("total").try_cast("long"),
        }
    )
    # Use a window, which can spill to disk, to check each group's size before collecting it.
    within_limit = (
        F.sum(F.length("block") + 16).over(Window.partitionBy("origin"))
        <= max_record_bytes
    )
    size_checked = segments.withColumn(
        "piece", F.when(within_limit, F.struct("number", "block"))
    )
    groups = size_checked.groupBy("origin").agg(
        F.min(F.struct("number", "file", *FIELDS)).alias("first"),
        F.sort_array(F.collect_set("piece")).alias("pieces"),
        F.max("number").alias("last"),
        F.max("total").alias("total"),
    )
    full_block = F.array_join(F.col("pieces.block").cast("array<string>"), "").cast(
        "binary"
    )
    num_segments = F.size(F.array_distinct("pieces.number"))
    is_complete = F.col("first.number").eqNullSafe(1) & (num_segments == F.col("last"))
    problem = (
        F.when(num_segments == 0, "too_large")
        .when(~is_complete | F.isnull("total"), "missing_segment")
        .when(num_segments < F.size("pieces"), "conflicting_segments")
        .when(F.length("block") != F.col("total"), "wrong_length")
    )
    validated = groups.withColumn("block", full_block).withColumn("problem", problem)
    block = F.when(F.isnull("problem"), F.col("block")).alias("block")
    header = F.col("first").withField("record_id", F.col("origin"))
    return (
        validated.withColumn("first", header)
        .select("first.*", "problem", block)
        .drop("number")
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add `original`, a struct of `columns` from the record a revisit refers to, otherwise null.

    `records` is scanned several times, so pass a materialized DataFrame with few columns.
    """
    responses = records.filter("record_type != 'revisit'")
    originals = responses.groupBy(F.col("record_id").alias("refers_to")).agg(
        F.min(F.struct(*columns)).alias("original")
    )
    revisits = join_lookup(
        records.filter("refers_to IS NOT NULL"), originals, "refers_to", "left"
    )
    return records.filter("refers_to IS NULL").unionByName(
        revisits, allowMissingColumns=True
    )
