import gzip
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tablelens.llm.warc_reader import (
    CorruptArchiveError,
    header_field,
    http_payload,
    read_warc,
)
from tablelens.llm.warc_writer import ORIGINAL_PAGE_FIELD, PAGE_ID_FIELD, write_warc
from tests.compare import assert_same_rows, collect_rows
from tests.sessions import settings

PAGES_SCHEMA = "page_id long, url string, html string, digest string, payload string"


def record(block, name="inner"):
    return (
        f"WARC/1.0\r\nName: {name}\r\ncontent-length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def collect_named_blocks(records):
    return collect_rows(records.select(header_field(F.col("headers"), "Name"), "block"))


def read_blocks_sequentially(content):
    """Yield the record blocks of a WARC archive by parsing it sequentially from the start."""
    while content:
        header, content = content.split(b"\r\n\r\n", 1)
        version, *fields = header.split(b"\r\n")
        length = int(dict(field.split(b": ", 1) for field in fields)[b"Content-Length"])
        assert version == b"WARC/1.1" and content[length : length + 4] == b"\r\n\r\n"
        yield content[:length]
        content = content[length + 4 :]


def test_round_trip_preserves_pages(spark, table, output):
    # Synthetic test data, including a page whose body embeds two WARC records.
    nested_html = "\r\n\r\n" + record(b"forged").decode() * 2
    large_html = "é" * 500
    small_html = "x" * 999
    pages = [
        (1, large_html),
        (7, large_html),
        (7, large_html),
        (None, large_html),
        (2, small_html),
        (3, small_html),
        (4, None),
        (5, ""),
    ]
    pages += [(6, nested_html), (8, "😀" * 200_000)]
    rows = [
        (page_id, None if page_id == 4 else "http://x/WARC/1.1 \r\n\r\n", html, "", "")
        for page_id, html in pages
    ]
    write_warc(table(PAGES_SCHEMA, rows), output)

    header_names = (
        PAGE_ID_FIELD,
        "WARC-Type",
        ORIGINAL_PAGE_FIELD,
        "WARC-Record-ID",
        "WARC-Refers-To",
        "WARC-Target-URI",
    )
    header_columns = [
        header_field(F.col("headers"), name).alias(name) for name in header_names
    ]
    actual = collect_rows(
        read_warc(spark, output).select(
            http_payload(F.col("block")), *header_columns, "block"
        )
    )
    revisits = [(b"", "1", "revisit", "7"), (b"", None, "revisit", "7")]
    responses = [
        ((html or "").encode(), str(page_id), "response", None)
        for page_id, html in pages
        if page_id not in (1, None)
    ]
    assert_same_rows([row[:4] for row in actual], revisits + responses)
    assert {row[5] for row in actual if row[2] == "revisit"} == {
        row[4] for row in actual if row[1] == "7"
    }
    assert {row[6] for row in actual} == {
        "about:blank",
        "http://x/WARC/1.1%20%0D%0A%0D%0A",
    }
    expected_blocks = [
        block
        for file in Path(output).glob("part-*")
        for block in read_blocks_sequentially(file.read_bytes())
    ]
    assert sorted(row[7] for row in actual) == sorted(expected_blocks)


def test_ignores_records_embedded_in_payloads_across_splits(spark, tmp_path):
    # Synthetic payloads that look like WARC records; one declares a length that ends at a real record boundary.
    blocks = {
        "plain": b"plain",
        "nested": record(b"a") * 30,
        "twin": b"\n" + record(b"plain", "plain") * 3,
        "rejoining": b"\n" + record(b"ends with its host")[:-4],
        "overlong": b"\nWARC/1.0\r\nContent-Length: 99999999999999999999\r\n\r\n",
        "binary": bytes(range(256)) * 4 + b"\xf0\nWARC/1.\xff",
        "empty": b"",
    }
    archive = b"".join(record(block, name) for name, block in blocks.items()) * 2
    (tmp_path / "one.warc").write_bytes(archive)
    (tmp_path / "two.warc.gz").write_bytes(
        b"".join(gzip.compress(record(blocks[name], name)) for name in blocks)
    )
    (tmp_path / "empty.warc").touch()
    with settings(spark, **{"spark.sql.files.maxPartitionBytes": "700"}):
        assert_same_rows(
            collect_named_blocks(read_warc(spark, str(tmp_path))),
            list(blocks.items()) * 3,
        )


def test_corrupt_data_raises_or_is_skipped(spark, tmp_path):
    # These archives are intentionally corrupt.
    (tmp_path / "cut.warc").write_bytes(
        record(b"1", "before cut") + record(b"cut off")[:-6]
    )
    (tmp_path / "junk.warc").write_bytes(
        record(b"2", "before junk") + b"junk\n" + record(b"unreachable")
    )
    (tmp_path / "other.warc").write_bytes(b"no archive\n" + record(b"unreachable"))
    with pytest.raises(
        CorruptArchiveError,
        match=f"cut.warc .* byte {len(record(b'1', 'before cut'))} on",
    ):
        read_warc(spark, str(tmp_path))
    actual = collect_named_blocks(read_warc(spark, str(tmp_path), skip_damaged=True))
    assert_same_rows(actual, [("before cut", b"1"), ("before junk", b"2")])
