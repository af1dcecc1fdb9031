"""Write pages to WARC archives and read them back, reassembling segmented records.

All file I/O goes through Spark, so any Hadoop file system is supported, and failed or retried tasks leave no
partial or duplicate records.
"""

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ridgeway.functions.sql import named_exprs, first_match
from ridgeway.llm import warc_format
from ridgeway.llm.batches import SLICE_BYTES, iter_text_slices
from ridgeway.llm.bloom import split_duplicate_candidates
from ridgeway.llm.warc_format import MalformedDataError
from ridgeway.operators.combine import join_per_group_salted, union_by_name
from ridgeway.runtime.files import Folder
from ridgeway.runtime.scratch import write_snapshot

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# Maps column names to WARC header fields. The page id is an extension field.
_HEADER_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "captured_at": "warc-date",
    "content_type": "content-type",
    "page_id": "warc-page-id",
    "refers_to": "warc-refers-to",
    "declared_digest": "warc-payload-digest",
}
_SEGMENT_FIELDS = {
    "origin": "warc-segment-origin-id",
    "number": "warc-segment-number",
    "total": "warc-segment-total-length",
}


@dataclass(frozen=True)
class ArchiveLayout:
    """Storage settings for WARC archives.

    Payloads use chunked transfer encoding with chunks of `chunk_bytes`. Blocks larger than `segment_bytes` are split
    into continuation records. Each file holds at most `file_records` records, including continuations, which bounds
    its size. Identical payloads of at least `min_revisit_bytes` are deduplicated.
    """

    chunk_bytes: int = 4096
    segment_bytes: int = 8192
    file_records: int = 8192
    min_revisit_bytes: int = 1000
    compression_level: int = 1
    captured_at: str = "1970-01-01T00:00:00Z"


def write_archives(
    pages: DataFrame, output_dir: str, layout: ArchiveLayout = ArchiveLayout()
) -> None:
    """Write `pages(page_id, url, html)` as `*.warc.gz` files, one gzip member per record, to a new `output_dir`.

    Payloads that meet the size threshold are deduplicated: the page with the largest id becomes the response record
    and the others become revisit records. Only duplicate candidates are shuffled. A null `html` becomes an empty
    payload, a null `url` becomes `about:blank`, and a null id is omitted from the header and sorts lowest. Duplicate
    rows produce identical records. Other columns are ignored, and an empty table produces no records.
    """
    captures = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "make_valid_utf8(url) AS url",
        "nvl(binary(html), X'') AS payload",
    )
    candidates, unique = split_duplicate_candidates(captures, F.col("payload"))
    candidates = write_snapshot(
        candidates.selectExpr("*", "sha2(payload, 256) AS content")
    ).rows
    large_candidates = candidates.where(
        f"length(payload) >= {layout.min_revisit_bytes}"
    )
    originals = large_candidates.groupBy("content").agg(
        *named_exprs(original="max(struct(page_id, url))")
    )
    linked = union_by_name(
        [
            join_per_group_salted(
                candidates, originals, ["content"], spread_by="page_id"
            ).drop("content"),
            unique,
        ]
    )
    members = linked.mapInArrow(
        partial(_serialize_gzip_members, layout=layout), "member binary"
    ).selectExpr("string(member)")
    writer = members.write.option("maxRecordsPerFile", layout.file_records)
    writer.text(output_dir, compression="none", lineSep="\0")
    folder = Folder(pages.sparkSession, output_dir)
    for name in folder.names("part-*.txt"):
        folder.publish(name, name.removesuffix(".txt") + ".warc.gz")


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the `*.warc` and `*.warc.gz` files under `input_dir` into one row per logical record.

    Returns the header fields `record_id`, `record_type`, `url`, `captured_at`, `content_type`, `page_id` and
    `refers_to`, plus `archive` (the file where the record starts), `n_segments`, `http_status`, `payload` and `status`.
    Each file must fit in one task's memory. Segments may be spread across files, out of order or duplicated; only
    segments are shuffled. The payload is the de-chunked body for an HTTP response, null for a revisit, and the raw
    block for any other record.

    The payload is null for any `status` other than 'ok': 'missing_segment', 'conflicting_segments', 'wrong_length',
    'bad_http', 'bad_chunks', 'wrong_digest', or 'damaged_archive' (one row for the unreadable remainder of a file).
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    files = reader.load(input_dir).select("path", "content")
    string_fields = ", ".join(
        f"{name} string"
        for name in (*_HEADER_FIELDS, *_SEGMENT_FIELDS, "archive", "status")
    )
    schema = StructType.fromDDL(f"{string_fields}, block binary")
    unsegmented, segments = (
        files.mapInArrow(
            partial(_read_records, segmented=segmented, schema=to_arrow_schema(schema)),
            schema,
        )
        for segmented in (False, True)
    )
    records = union_by_name(
        [
            unsegmented.drop(*_SEGMENT_FIELDS).selectExpr("*", "1 AS n_segments"),
            _reassemble_segments(segments),
        ]
    )
    decode = F.arrow_udf(
        _decode_blocks, "http_status int, payload binary, fault string"
    )
    decoded = records.select(
        "*",
        F.inline(
            F.array(decode("record_type", "content_type", "declared_digest", "block"))
        ),
    )
    return decoded.withColumns(
        {
            "page_id": F.expr("try_cast(page_id AS bigint)"),
            "status": F.expr("coalesce(status, fault, 'ok')"),
        }
    ).drop("declared_digest", "block", "fault")


def list_pages(records: DataFrame) -> DataFrame:
    """List the pages in the output of `read_archives`, deduplicating identical records. Returns `page_id`,
    `payload_bytes`, `payload_digest` (hex SHA-1), `record_type`, `refers_to` (the response's page id), `n_segments`
    and `status`.

    Size and digest are computed from the payload that was read. A revisit inherits them from its response, or gets
    the status 'missing_response' if there is none. Unreadable records are included.
    """
    captures = records.where(
        "record_type IN ('response', 'revisit') OR status != 'ok'"
    ).selectExpr(
        *("record_id", "page_id", "record_type", "refers_to", "n_segments", "status"),
        "struct(bigint(length(payload)) AS payload_bytes, sha1(payload) AS payload_digest) AS measures",
    )
    deduped = write_snapshot(captures.distinct()).rows
    responses = deduped.where("record_type = 'response' AND status = 'ok'").selectExpr(
        "record_id AS refers_to", "struct(page_id, measures) AS response"
    )
    is_revisit = F.expr("record_type <=> 'revisit'")
    revisits = join_per_group_salted(
        deduped.where(is_revisit), responses, ["refers_to"], spread_by="record_id"
    ).selectExpr(
        *(
            "page_id",
            "response.measures.*",
            "record_type",
            "response.page_id AS refers_to",
            "n_segments",
        ),
        "IF(response IS NULL, 'missing_response', status) AS status",
    )
    non_revisits = deduped.where(~is_revisit).select(
        "page_id", "measures.*", "record_type", "n_segments", "status"
    )
    return union_by_name([revisits, non_revisits])


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Concatenate segments in order per origin record id, validating their numbering and declared total length.

    Each task deduplicates its segments before the shuffle, so a group is only as large as one copy of its record.
    """
    numbered = segments.withColumns(
        {name: F.col(name).try_cast("bigint") for name in ("number", "total")}
    )
    grouped = numbered.groupBy(*named_exprs(origin="coalesce(origin, record_id)")).agg(
        *named_exprs(
            head=f"min(IF(number = 1, struct({', '.join(_HEADER_FIELDS)}, archive), NULL))",
            parts="sort_array(array_distinct(collect_set(struct(number, block))))",
            total="max(total)",
        )
    )
    error_conditions = {
        "conflicting_segments": "size(array_distinct(parts.number)) < size(parts)",
        "missing_segment": "total IS NULL OR parts.number != sequence(1L, size(parts))",
        "wrong_length": "total != aggregate(parts, 0L, (sum, part) -> sum + length(part.block))",
    }
    validated = grouped.selectExpr("*", f"{first_match(error_conditions)} AS status")
    return validated.selectExpr(
        *(
            f"head.{name}"
            for name in (*_HEADER_FIELDS, "archive")
            if name != "record_id"
        ),
        *("origin AS record_id", "status", "size(parts) AS n_segments"),
        "IF(status IS NULL, binary(array_join(CAST(parts.block AS array<string>), '')), NULL) AS block",
    )


def _serialize_gzip_members(
    batches: Iterator[pa.RecordBatch], layout: ArchiveLayout
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_text_slices(batch["payload"]):
            records = (
                record
                for page in batch[chunk].to_pylist()
                for record in _build_page_records(layout, **page)
            )
            members = (
                warc_format.build_compressed_record(*record, layout.compression_level)
                for record in records
            )
            yield pa.record_batch(
                {"member": pa.array(map(_to_text_writer_row, members), pa.binary())}
            )


def _to_text_writer_row(member: bytes) -> bytes:
    """Strip the trailing zero byte, which Spark's text writer adds back as the line separator. Gzip members under
    16 MiB uncompressed always end in zero: the most significant byte of their size field.
    """
    if member[-1]:
        raise ValueError("a record must stay below 16 MiB: lower segment_bytes")
    return member[:-1]


def _build_page_records(
    layout: ArchiveLayout,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None,
) -> Iterator[tuple[dict, bytes]]:
    digest = warc_format.payload_digest(payload)
    record_id = _make_record_id(page_id, url, digest)
    common_fields = {
        "WARC-Date": layout.captured_at,
        "WARC-Target-URI": quote(url or "about:blank", safe=punctuation),
    }
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        **common_fields,
        "WARC-Page-ID": page_id,
    }
    fields |= {
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http;msgtype=response",
    }
    if (
        original
        and (response_id := _make_record_id(*original.values(), digest)) != record_id
    ):
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": response_id,
        }
        payload = None

    block = warc_format.build_http_response(payload, layout.chunk_bytes)
    offsets = range(0, len(block), layout.segment_bytes)
    yield fields | {"WARC-Segment-Number": 1 if len(offsets) > 1 else None}, block[
        : layout.segment_bytes
    ]
    for number, offset in enumerate(offsets[1:], 2):
        fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _make_record_id(record_id, number),
            **common_fields,
        }
        fields |= {"WARC-Segment-Origin-ID": record_id, "WARC-Segment-Number": number}
        fields |= {
            "WARC-Segment-Total-Length": len(block) if number == len(offsets) else None
        }
        yield fields, block[offset : offset + layout.segment_bytes]


def _make_record_id(*key_parts: object) -> str:
    """Build a deterministic record id, so that a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts)).urn}>"


def _read_records(
    batches: Iterator[pa.RecordBatch], segmented: bool, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            for rows in _batch_records(
                _parse_archive_rows(path, content.as_py(), segmented)
            ):
                yield pa.RecordBatch.from_pylist(rows, schema)


def _parse_archive_rows(path: str, content: bytes, segmented: bool) -> Iterator[dict]:
    try:
        for fields, block in warc_format.parse_archive(content):
            if (_SEGMENT_FIELDS["number"] in fields) == segmented:
                columns = {
                    column: fields.get(field)
                    for column, field in (_HEADER_FIELDS | _SEGMENT_FIELDS).items()
                }
                yield columns | {"archive": path, "block": block}
    except MalformedDataError as error:
        if not segmented:
            yield {"archive": path, "status": str(error)}


def _batch_records(records: Iterable[dict]) -> Iterator[list[dict]]:
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        batch_bytes += sum(len(value) for value in record.values() if value)
        if batch_bytes >= SLICE_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    yield batch


def _decode_blocks(
    record_types: pa.Array, content_types: pa.Array, digests: pa.Array, blocks: pa.Array
) -> pa.Array:
    result_type = pa.struct(
        {"http_status": pa.int32(), "payload": pa.binary(), "fault": pa.string()}
    )
    columns = (record_types, content_types, digests, blocks)
    decoded = (
        map(_decode_block, *(column[chunk].to_pylist() for column in columns))
        for chunk in iter_text_slices(blocks)
    )
    return pa.concat_arrays([pa.array(rows, result_type) for rows in decoded])


def _decode_block(
    record_type: str | None,
    content_type: str | None,
    digest: str | None,
    block: bytes | None,
) -> tuple:
    if block is None or record_type == "revisit":
        return None, None, None
    if record_type != "response" or not (content_type or "").startswith(
        "application/http"
    ):
        return None, block, None
    try:
        http_status, payload = warc_format.parse_http_response(block)
        warc_format.check_digest(payload, digest)
    except MalformedDataError as error:
        return None, None, str(error)
    return http_status, payload, None
