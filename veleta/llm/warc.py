"""Read and write web archives (WARC 1.1, ISO 28500) with one gzip member per record.

Tasks stream the files through Arrow's file systems, which support shared mounts, HDFS, S3, GCS and
Azure. A task processes one record at a time, regardless of archive size.
"""

import base64
import hashlib
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, sha2, when
from pyspark.sql.pandas.types import from_arrow_schema

from veleta.llm.frames import sanitize_text
from veleta.operators.slicing import get_target_parallelism
from veleta.sources import files
from veleta.sources.scratch import materialize

ARCHIVE_BYTES = 256 << 20
# Below this payload size, a revisit record saves no space over a full response.
MIN_REVISIT_BYTES = 100
MAX_HEADER_BYTES = 16 << 20
READ_BYTES = 1 << 16
BATCH_BYTES = 8 << 20

# The magic bytes that start a gzip member, and the zlib `wbits` value that selects gzip framing.
_GZIP_MAGIC, _GZIP_BITS = b"\x1f\x8b\x08", 31
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


class CorruptRecordError(ValueError):
    """Raised when a gzip member does not contain exactly one valid record."""


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write new `.warc.gz` files to `folder`, one record per row of `page_id`, `url` and `html`.

    Payloads of at least `min_revisit_bytes` are deduplicated: the row with the smallest `page_id`
    becomes a response and its duplicates become revisits. Rows tied for that id are all responses,
    and null ids sort last. A null `html` becomes an empty payload, and a null `url` becomes
    `about:blank`. The id is stored in the `WARC-Page-ID` header. Returns one row per new `archive`
    with its number of `records`.

    Files are staged and only renamed after Spark accepts the task attempt that wrote them, so a
    retried task leaves at most a hidden file and never duplicates a record.
    """
    folder = files.ensure_dir(pages.sparkSession, folder)
    payload = sanitize_text("html").cast("binary")
    payloads = pages.select("page_id", "url", payload.alias("payload"))
    payloads = payloads.withColumn("digest", sha2("payload", 256))
    originals = (
        payloads.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    refers_to = when(~col("original").eqNullSafe(col("page_id")), col("original"))
    records = payloads.join(materialize(originals), "digest", "left").withColumn(
        "original", refers_to
    )

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write = partial(
        _write_staged_archives, folder=folder, date=date, archive_bytes=archive_bytes
    )
    staged_archives = materialize(
        records.mapInArrow(write, "archive string, records long")
    )
    return materialize(
        staged_archives.mapInArrow(_commit_archives, staged_archives.schema)
    )


def read_archives(
    spark: SparkSession, path: str, keep_damaged: bool = False
) -> DataFrame:
    """Read the `.warc.gz` files at or under `path` into one row per record.

    `archive`, `offset` and `length` locate the record's gzip member. `headers` holds all its fields
    keyed by lowercase name, and `payload` is its block without any HTTP header. Framing and digests
    are verified. A corrupt record fails the job unless `keep_damaged` is set, in which case it
    becomes a row with an `error` and reading resumes at the next member.
    """
    listing = spark.read.format("binaryFile").load(
        path, pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    num_partitions = min(max(listing.count(), 1), 4 * get_target_parallelism(spark))
    read = partial(_read_files, keep_damaged=keep_damaged)
    paths = listing.select("path").repartitionByRange(num_partitions, "path")
    return paths.mapInArrow(read, from_arrow_schema(_RECORD_SCHEMA))


def build_page_index(records: DataFrame) -> DataFrame:
    """Return the full payload's size and SHA-256 for each page in the `read_archives` output.

    A revisit inherits both from the response it references, and its `refers_to` is that response's
    `page_id`. All three are null if the response is missing from `records`.
    """
    headers = col("headers")
    is_response = col("record_type") == "response"
    pages = materialize(
        records.where(col("record_type").isin("response", "revisit")).select(
            headers["warc-page-id"].try_cast("long").alias("page_id"),
            F.length("payload").cast("long").alias("payload_bytes"),
            sha2("payload", 256).alias("payload_digest"),
            "record_type",
            coalesce(headers["warc-refers-to"], "record_id").alias("response_id"),
            "url",
        )
    )
    responses = pages.where(is_response)
    response_lookup = responses.select(
        "response_id",
        col("page_id").alias("refers_to"),
        "payload_bytes",
        "payload_digest",
    )
    revisits = pages.where(~is_response).drop("payload_bytes", "payload_digest")
    resolved = revisits.join(response_lookup.distinct(), "response_id", "left")
    return responses.unionByName(resolved, allowMissingColumns=True).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(path, safe=":/@"))


def _staging_path(path: str) -> str:
    folder, name = posixpath.split(path)
    return f"{folder}/_{name}.open"


def _write_staged_archives(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    pages = (page.as_py() for batch in batches for page in batch.to_struct_array())
    members = (
        zlib.compress(_serialize_record(page, date), 4, _GZIP_BITS) for page in pages
    )
    for first_member in members:
        archive = f"{folder}/{uuid.uuid4().hex}.warc.gz"
        record_count = 0
        filesystem, path = _resolve_filesystem(archive)
        with filesystem.open_output_stream(
            _staging_path(path), None, BATCH_BYTES
        ) as sink:
            for member in chain([first_member], members):
                sink.write(member)
                record_count += 1
                if sink.tell() >= archive_bytes:
                    break
        yield pa.record_batch({"archive": [archive], "records": [record_count]})


def _commit_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for filesystem, path in map(_resolve_filesystem, batch["archive"].to_pylist()):
            if not filesystem.get_file_info(path).is_file:
                filesystem.move(_staging_path(path), path)
        yield batch


def _serialize_record(page: dict, date: str) -> bytes:
    def build_record_id(page_id: int | None) -> str:
        name = f"{page_id}/{page['digest']}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    is_revisit = page["original"] is not None
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page["payload"]),
    }
    block = _serialize_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else page["payload"]
    )
    url = re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page["url"] or "about:blank"
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": build_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Page-ID": page["page_id"],
        "WARC-Refers-To": build_record_id(page["original"]) if is_revisit else None,
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _serialize_header("WARC/1.1", fields) + block + _BLANK_LINE


def _serialize_header(first_line: str, fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _read_files(
    batches: Iterator[pa.RecordBatch], keep_damaged: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for archive in map(unquote, batch["path"].to_pylist()):
            filesystem, path = _resolve_filesystem(archive)
            with filesystem.open_input_file(path) as source:
                yield from _batch_records(_read_records(source, archive, keep_damaged))


def _batch_records(records: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for record in records:
        buffer.append(record)
        buffered_bytes += record["length"] + len(record.get("payload", b""))
        if buffered_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)


def _read_records(
    source: pa.NativeFile, archive: str, keep_damaged: bool
) -> Iterator[dict]:
    offset, unread = 0, b""
    while unread := unread or source.read(READ_BYTES):
        member = _GzipMember(source, unread)
        try:
            record, unread = _parse_record(member), member.finish()
        except (CorruptRecordError, zlib.error) as exc:
            if not keep_damaged:
                raise CorruptRecordError(f"{archive} at byte {offset}: {exc}") from exc
            record, unread = {"error": str(exc)}, _seek_next_member(source, offset + 1)
        end = source.tell() - len(unread)
        yield record | {"archive": archive, "offset": offset, "length": end - offset}
        offset = end


class _GzipMember:
    """Streaming reader that decompresses a single gzip member on demand."""

    def __init__(self, source: pa.NativeFile, unread: bytes):
        self._source, self._unread = source, unread
        self._inflater = zlib.decompressobj(_GZIP_BITS)
        self._inflated = bytearray()

    def header(self) -> bytes:
        while (end := self._inflated.find(_BLANK_LINE)) < 0:
            if len(self._inflated) > MAX_HEADER_BYTES or not self._inflate():
                raise CorruptRecordError("the header does not end")
        return self.take(end + len(_BLANK_LINE))[:end]

    def take(self, num_bytes: int) -> bytes:
        while len(self._inflated) < num_bytes:
            if not self._inflate():
                raise CorruptRecordError(
                    "the record is shorter than its Content-Length"
                )
        data = bytes(self._inflated[:num_bytes])
        del self._inflated[:num_bytes]
        return data

    def finish(self) -> bytes:
        """Verify that the member is fully consumed and return any bytes read past its end."""
        while not self._inflated:
            if not self._inflate():
                return self._inflater.unused_data
        raise CorruptRecordError("the gzip member holds more than one record")

    def _inflate(self) -> bool:
        if self._inflater.eof:
            return False
        compressed = self._unread or self._source.read(READ_BYTES)
        decompressed = self._inflater.decompress(compressed, READ_BYTES)
        if not (compressed or decompressed):
            raise CorruptRecordError("the file ends inside a gzip member")
        self._inflated += decompressed
        self._unread = self._inflater.unconsumed_tail
        return True


def _seek_next_member(source: pa.NativeFile, start: int) -> bytes:
    """Scan from `start` for the gzip magic bytes and return the buffered data from there on."""
    source.seek(start)
    buffer = b""
    while chunk := source.read(READ_BYTES):
        buffer = buffer[1 - len(_GZIP_MAGIC) :] + chunk
        if (magic_offset := buffer.find(_GZIP_MAGIC)) >= 0:
            return buffer[magic_offset:]
    return b""


def _parse_record(member: _GzipMember) -> dict:
    unfolded = re.sub(rb"\r\n[ \t]+", b" ", member.header())
    version, *lines = unfolded.decode(errors="replace").split("\r\n")
    fields = (line.partition(":") for line in lines)
    headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
    length = headers.get("content-length", "")
    if not version.startswith("WARC/") or not re.fullmatch("[0-9]{1,18}", length):
        raise CorruptRecordError(
            "the header lacks the WARC version or a Content-Length"
        )
    block = member.take(int(length))
    if member.take(len(_BLANK_LINE)) != _BLANK_LINE:
        raise CorruptRecordError("the record is longer than its Content-Length")

    is_http = headers.get("content-type", "").lower().startswith("application/http")
    payload = re.split(rb"\r?\n\r?\n", block, maxsplit=1)[-1] if is_http else block
    _verify_digest(headers, "warc-block-digest", block)
    # Revisit, truncated and segmented records lack the full payload needed to verify its digest.
    is_partial = headers.keys() & {"warc-truncated", "warc-segment-number"}
    if headers.get("warc-type") != "revisit" and not is_partial:
        _verify_digest(headers, "warc-payload-digest", payload)
    return {
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "url": headers.get("warc-target-uri"),
        "headers": headers,
        "payload": payload,
    }


def _verify_digest(headers: dict[str, str], field: str, content: bytes) -> None:
    if field not in headers:
        return
    algorithm, _, expected = headers[field].lower().partition(":")
    algorithm = algorithm.replace("-", "")
    if algorithm not in ("md5", "sha1", "sha224", "sha256", "sha384", "sha512"):
        raise CorruptRecordError(f"{field} uses an unknown algorithm")
    digest = hashlib.new(algorithm, content).digest()
    if expected == digest.hex():
        return
    if expected.rstrip("=") != base64.b32encode(digest).decode().lower().rstrip("="):
        raise CorruptRecordError(f"{field} does not match")
