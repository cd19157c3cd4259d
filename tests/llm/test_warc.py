import base64
import gzip
import hashlib
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_conflicting_columns,
    documents,
    generate_text,
)
from veleta.llm import warc


def pages(spark, htmls: list, ids: list | None = None, urls: list | None = None):
    df = documents(
        spark,
        htmls,
        ids,
        url=urls or [None] * len(htmls),
        **make_conflicting_columns(len(htmls)),
    )
    return df.withColumnsRenamed({"doc_id": "page_id", "text": "html"})


def make_warc_record(block: bytes, *headers: str, length: int | None = None) -> bytes:
    lines = [
        "WARC/1.0",
        "WARC-Type: resource",
        *headers,
        f"content-length: {length or len(block)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_payloads_round_trip_with_one_gzip_member_per_record(spark, tmp_path):
    # Synthetic payloads and a synthetic URL that mimic WARC record framing.
    htmls = [
        *EDGE_CASE_TEXTS,
        "a\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n",
        generate_text(1, 150_000),
    ]
    urls = ["http://example.org/é x\r\nContent-Length: 1"] * len(htmls)
    output_dir = tmp_path / "crawl 100%"
    manifest_df = warc.write_archives(
        pages(spark, htmls, urls=urls), str(output_dir), archive_bytes=900
    )
    assert sum(row.records for row in manifest_df.collect()) == len(htmls)
    assert manifest_df.count() == len(list(output_dir.iterdir())) > 3

    records = warc.read_archives(spark, str(output_dir)).collect()
    payloads = {
        int(row.headers["warc-page-id"]): row.payload.decode() for row in records
    }
    assert payloads == {page_id: html or "" for page_id, html in enumerate(htmls)}
    assert {row.url for row in records} == {
        "http://example.org/é%20x%0D%0AContent-Length:%201"
    }
    for row in records:
        member = (output_dir / Path(row.archive).name).read_bytes()[row.offset :][
            : row.length
        ]
        assert gzip.decompress(member).endswith(row.payload + b"\r\n\r\n")


def test_duplicate_payloads_of_at_least_100_bytes_become_revisits_of_min_id(
    spark, tmp_path
):
    large, small = "é" * 50, "x" * 99
    pages_df = pages(
        spark, [large] * 5 + [small, small, None, ""], [9, 3, 3, None, 4, 5, 6, 7, 8]
    )
    warc.write_archives(pages_df, str(tmp_path))
    records_df = warc.read_archives(spark, str(tmp_path))
    index = warc.build_page_index(records_df).collect()

    actual = Counter((row.page_id, row.payload_bytes, *row[3:5]) for row in index)
    revisits = [(page_id, 100, "revisit", 3) for page_id in (9, None, 4)]
    sizes = [(3, 100), (3, 100), (5, 99), (6, 99), (7, 0), (8, 0)]
    assert actual == Counter(revisits + [(*size, "response", None) for size in sizes])
    digests = {row.payload_digest for row in index if row.payload_bytes == 100}
    assert digests == {hashlib.sha256(large.encode()).hexdigest()}
    assert not any(
        row.payload for row in records_df.filter("record_type = 'revisit'").collect()
    )


def test_reports_corrupt_records_and_continues_reading(spark, tmp_path):
    sha1 = (
        "WARC-Block-Digest: sha1:"
        + base64.b32encode(hashlib.sha1(b"good").digest()).decode()
    )
    valid = gzip.compress(
        make_warc_record(b"good", sha1, "X-Note: folded\r\n  line"), mtime=0
    )
    random_member = gzip.compress(
        make_warc_record(random.Random(0).randbytes(200_000)), mtime=0
    )
    # Deliberately corrupted records, keyed by a substring of the expected error.
    corrupt = {
        "does not match": gzip.compress(make_warc_record(b"evil", sha1), mtime=0),
        "shorter than": gzip.compress(
            make_warc_record(b"short", length=10**12), mtime=0
        ),
        "longer than": gzip.compress(make_warc_record(b"too long", length=2), mtime=0),
        "more than one": gzip.compress(make_warc_record(b"twice") * 2, mtime=0),
        "lacks the WARC": gzip.compress(b"GET / HTTP/1.1\r\n\r\n", mtime=0),
        "data check": random_member[:150_000] + bytes(8) + random_member[150_008:],
        "header check": b"not gzip at all",
        "ends inside": valid[:-6],
    }
    (tmp_path / "mixed.warc.gz").write_bytes(
        b"".join(valid + member for member in corrupt.values())
    )

    rows = warc.read_archives(spark, str(tmp_path), keep_damaged=True).collect()
    intact = [(row.payload, row.headers["x-note"]) for row in rows[::2]]
    assert intact == [(b"good", "folded line")] * 8
    assert all(
        message in row.error for message, row in zip(corrupt, rows[1::2], strict=True)
    )
    with pytest.raises(
        PythonException, match=f"at byte {len(valid)}: warc-block-digest"
    ):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_empty_input_writes_no_records_and_uncommitted_files_are_ignored(
    spark, tmp_path
):
    (tmp_path / "_lost.warc.gz.open").write_bytes(
        gzip.compress(make_warc_record(b"orphan"))
    )
    assert warc.write_archives(pages(spark, []), str(tmp_path)).collect() == []
    assert (
        warc.build_page_index(warc.read_archives(spark, str(tmp_path))).collect() == []
    )
