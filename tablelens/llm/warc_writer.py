"""Write web pages as WARC 1.1 archives, deduplicating payloads with revisit records."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.operators.joins import with_join_hint
from tablelens.workspace import materialize

BLANK_LINE = "\r\n\r\n"
MIN_REVISIT_BYTES = 1000
# The profile URI that the WARC specification defines for revisits of an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Extension fields that link records to their source rows.
PAGE_ID_FIELD = "Page-ID"
ORIGINAL_PAGE_FIELD = "Refers-To-Page-ID"


def write_warc(
    pages: DataFrame,
    output_dir: str,
    revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
    compression: str = "none",
) -> None:
    """Write a record for each row of ``pages (page_id, url, html)`` to a new ``output_dir``, one archive per task.

    Among duplicate payloads of at least ``revisit_bytes``, the largest ``page_id`` is written as the response and the
    others as revisits, which keep only the HTTP headers. Rows tied for the largest id are all responses; null ids sort
    lowest. Null html is written as an empty payload and a null url as ``about:blank``. Spaces and line breaks in URLs
    are percent-encoded. Other columns are ignored. Pages are never truncated, and empty input produces archives with
    no records.

    Spark's text sink commits the archives, so they are named ``part-*.txt`` and task retries leave no duplicates.
    With ``compression="gzip"`` the files are smaller but not splittable.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    payloads = pages.select(
        "page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest")
    )
    originals = materialize(
        payloads.filter(F.octet_length("payload") >= revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records = payloads.join(with_join_hint(originals), "digest", "left").select(
        _record(warc_date)
    )
    records.write.text(output_dir, compression=compression, lineSep=BLANK_LINE)


def _record(warc_date: str) -> Column:
    is_revisit = F.col("original").isNotNull() & ~F.col("original").eqNullSafe(
        F.col("page_id")
    )
    http_fields = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.octet_length("payload"),
    }
    http_header = _format_header("HTTP/1.1 200 OK", http_fields)
    body = F.when(is_revisit, "").otherwise(F.col("payload"))
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": F.lit(warc_date),
        "WARC-Target-URI": _sanitize_header_value(
            F.coalesce("url", F.lit("about:blank"))
        ),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id("original")),
        PAGE_ID_FIELD: _sanitize_header_value(F.col("page_id").cast("string")),
        ORIGINAL_PAGE_FIELD: F.when(
            is_revisit, _sanitize_header_value(F.col("original").cast("string"))
        ),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header) + F.octet_length(body),
    }
    return F.concat(_format_header("WARC/1.1", warc_fields), http_header, body)


def _format_header(start_line: str, fields: dict[str, Column]) -> Column:
    """Format a header, including its terminating blank line. Null fields are omitted."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat(F.concat_ws("\r\n", F.lit(start_line), *lines), F.lit(BLANK_LINE))


def _record_id(page_id_col: str) -> Column:
    """Build a name-based UUID, so that a revisit can derive its response's id and task retries write the same id."""
    hex_digest = F.md5(F.concat_ws(":", "digest", F.col(page_id_col).cast("string")))
    return F.regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _sanitize_header_value(value: Column) -> Column:
    for character in " \t\r\n":
        value = F.replace(value, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return value
