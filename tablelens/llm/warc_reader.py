"""Parallel WARC reader that validates record boundaries.

Spark's text source splits files, of any size and on any file system, into *fragments* at each line that starts with
the version prefix. Such a line can also occur inside a payload, so a fragment is only a candidate record. Tasks use
each candidate's ``Content-Length`` to compute its successor's offset, and the valid records are those reachable along
this chain from the start of the file. Validation uses only offsets; the bytes of regular records are never shuffled.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelens.llm.warc_writer import BLANK_LINE
from tablelens.operators.joins import with_join_hint
from tablelens.workspace import materialize

VERSION_PREFIX = "WARC/1."
DELIMITER = f"\n{VERSION_PREFIX}"
SPLIT_KEY = ["file", "split"]


class CorruptArchiveError(ValueError):
    """Raised when a file's chain of records does not reach the end of the file."""


def read_warc(spark: SparkSession, path: str, skip_damaged: bool = False) -> DataFrame:
    """Return ``(file, headers, block)`` for each record in a WARC file or directory, uncompressed or ``.gz``.

    ``headers`` is the raw header text (see ``header_field``) and ``block`` is binary (see ``http_payload``).
    Empty files and directories produce no records. A truncated or malformed file raises ``CorruptArchiveError``;
    with ``skip_damaged``, the records before the corruption are returned instead.
    """
    fragments = spark.read.text(path, lineSep=DELIMITER).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        "value",
        # Input splits vary with the number of executors, so later scans identify a fragment by its content hash.
        F.unhex(F.sha2("value", 256)).alias("content"),
    )
    candidates = materialize(
        _with_successors(materialize(_with_fragment_sizes(fragments)))
    )
    verified = candidates.join(
        with_join_hint(_find_reachable_runs(candidates)), ["file", "run"], "left"
    ).withColumn(
        "record",
        F.coalesce(
            (F.col("offset") >= F.col("entry")) & F.col("successor").isNotNull(),
            F.lit(False),
        ),
    )
    irregular = materialize(
        _with_record_offsets(
            materialize(verified.filter(~(F.col("record") & F.col("whole"))))
        )
    )
    if irregular.isEmpty():
        return _parse_records(fragments)
    corrupt = (
        irregular.filter(F.col("owner").isNull() | F.col("overhang"))
        .orderBy("file", "offset")
        .first()
    )
    if corrupt and not skip_damaged:
        raise CorruptArchiveError(
            f"{corrupt.file} is not an unbroken chain of records from byte {corrupt.offset} on"
        )

    irregular_keys = with_join_hint(
        materialize(irregular.select("file", "content").distinct())
    )
    # A regular record whose exact bytes also occur inside a payload shares that hash, so it is reassembled too.
    duplicates = verified.filter(F.col("record") & F.col("whole")).join(
        irregular_keys, ["file", "content"], "left_semi"
    )
    offsets = irregular.dropna(subset="owner").unionByName(
        duplicates.withColumn("owner", F.col("offset")), True
    )
    values = (
        fragments.join(irregular_keys, ["file", "content"], "left_semi")
        .select("file", "content", "value")
        .distinct()
    )
    parts = F.array_sort(F.collect_list(F.struct("offset", "value")))["value"]
    grouped = offsets.join(values, ["file", "content"]).groupBy("file", "owner")
    regular = fragments.join(irregular_keys, ["file", "content"], "left_anti")
    return _parse_records(regular).union(
        _parse_records(grouped.agg(F.array_join(parts, DELIMITER).alias("value")))
    )


def header_field(headers: Column, name: str) -> Column:
    """Return the first value of a WARC or HTTP header field, or null if absent. ``name`` is case-insensitive."""
    return F.get(
        F.regexp_extract_all(
            headers, F.lit(rf"(?i)(?:^|\n)\Q{name}\E:[ \t]*([^\r\n]*)"), 1
        ),
        0,
    )


def http_headers(block: Column) -> Column:
    return _extract_header(block.cast("string"))


def http_payload(block: Column) -> Column:
    """Return the bytes that follow the HTTP headers in a block."""
    return F.substring(
        block,
        F.octet_length(http_headers(block)) + len(BLANK_LINE) + 1,
        F.octet_length(block),
    )


def _extract_header(message: Column) -> Column:
    """Return the text before the first blank line.

    The final line feed is not matched, because the delimiter consumes it when a block starts with the version prefix.
    """
    return F.substring_index(message, BLANK_LINE.removesuffix("\n"), 1)


def _content_length(header: Column) -> Column:
    return header_field(header, "Content-Length").try_cast("long")


def _parse_records(records: DataFrame) -> DataFrame:
    header = F.col("head")
    start = F.octet_length(header) + len(BLANK_LINE) + 1
    length = _content_length(header).cast("int")
    return records.withColumn("head", _extract_header(F.col("value"))).select(
        "file",
        F.substr(header, F.instr(header, "\n") + 1).alias("headers"),
        F.substring(F.col("value").cast("binary"), start, length).alias("block"),
    )


def _with_fragment_sizes(fragments: DataFrame) -> DataFrame:
    """Compute each fragment's size including the delimiter, and its declared size if it has a valid record header."""
    header = F.col("head")
    length = _content_length(F.col("head"))
    has_valid_header = (
        header.rlike(rf"^(\Q{VERSION_PREFIX}\E)?[0-9]\r\n")
        & (length >= 0)
        & (length < 1 << 31)
    )
    return fragments.withColumn("head", _extract_header(F.col("value"))).select(
        *SPLIT_KEY,
        "content",
        F.monotonically_increasing_id().alias("arrival"),
        (F.octet_length("value").cast("long") + len(DELIMITER)).alias("size"),
        header.startswith(VERSION_PREFIX).alias("marked"),
        F.when(
            has_valid_header, F.octet_length(header) + length + 2 * len(BLANK_LINE)
        ).alias("claimed"),
    )


def _with_successors(fragments: DataFrame) -> DataFrame:
    """Add ``offset``, ``end`` and ``successor`` to each candidate, and group the candidates of each split into runs.

    Within a run, each successor is the next fragment, so a split with only regular records is a single run. A run is
    identified by its last offset, and ``exit`` is the offset at which the chain continues after it.
    """
    file_window = Window.partitionBy("file")
    split_window = Window.partitionBy(*SPLIT_KEY)
    splits = (
        fragments.groupBy(SPLIT_KEY)
        .agg(F.sum("size").alias("size"))
        .select(
            *SPLIT_KEY,
            (F.sum("size").over(file_window.orderBy("split")) - F.col("size")).alias(
                "before"
            ),
            (F.sum("size").over(file_window) - len(DELIMITER)).alias("file_size"),
        )
    )
    start = F.col("start")
    size = F.col("size")
    file_size = F.col("file_size")
    successor = start + F.col("claimed")
    # Only the first fragment of a file retains its version prefix.
    is_valid = (F.col("marked") == (start == 0)) & (successor <= file_size)
    with_offsets = (
        fragments.join(with_join_hint(materialize(splits)), SPLIT_KEY)
        .withColumn(
            "start",
            F.col("before")
            + F.sum("size").over(split_window.orderBy("arrival"))
            - size,
        )
        .select(
            *SPLIT_KEY,
            "content",
            F.greatest(start - len(VERSION_PREFIX), F.lit(0)).alias("offset"),
            F.when(start + size > file_size, file_size)
            .otherwise(start + size - len(VERSION_PREFIX))
            .alias("end"),
            F.when(is_valid, successor).alias("successor"),
        )
        .withColumn("whole", F.col("successor").eqNullSafe(F.col("end")))
    )
    desc_window = split_window.orderBy(F.desc("offset"))
    closes_run = ~F.col("whole") | (F.row_number().over(desc_window) == 1)
    last = F.min(F.when(F.col("closes_run"), F.struct("offset", "successor"))).over(
        desc_window
    )
    return with_offsets.withColumn("closes_run", closes_run).withColumns(
        {"run": last["offset"], "exit": last["successor"]}
    )


def _find_reachable_runs(candidates: DataFrame) -> DataFrame:
    """Return ``(file, run, entry)`` for each run reachable from the start of the file, with its entry offset.

    Uses pointer jumping: each iteration follows the jumps from all runs reached so far, then doubles the jump length.
    """
    entries = candidates.select("file", "run", F.col("offset").alias("entry"))
    exits = candidates.filter("closes_run").select(
        "file", F.col("run").alias("origin"), F.col("exit").alias("entry")
    )
    reached = entries.filter(F.col("entry") == 0)
    jumps = materialize(exits.join(entries, ["file", "entry"]))
    while not jumps.isEmpty():
        next_hops = jumps.withColumnRenamed("origin", "via")
        newly_reached = reached.select("file", F.col("run").alias("via")).join(
            next_hops, ["file", "via"]
        )
        doubled = jumps.select("file", "origin", F.col("run").alias("via")).join(
            next_hops, ["file", "via"]
        )
        reached = materialize(reached.unionByName(newly_reached.drop("via")))
        jumps = materialize(doubled.drop("via"))
    return reached


def _with_record_offsets(fragments: DataFrame) -> DataFrame:
    """Add each fragment's enclosing record offset (``owner``) and whether it overruns that record (``overhang``)."""
    record_span = F.when(F.col("record"), F.struct("offset", "successor"))
    preceding_splits = (
        Window.partitionBy("file")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = (
        fragments.groupBy(SPLIT_KEY)
        .agg(F.max(record_span).alias("last"))
        .select(*SPLIT_KEY, F.max("last").over(preceding_splits).alias("carried"))
    )
    latest_record = F.coalesce(
        F.max(record_span).over(Window.partitionBy(*SPLIT_KEY).orderBy("offset")),
        "carried",
    )
    return fragments.join(carryover, SPLIT_KEY).select(
        "file",
        "content",
        "offset",
        F.when(
            F.col("offset") < latest_record["successor"], latest_record["offset"]
        ).alias("owner"),
        (F.col("end") > latest_record["successor"]).alias("overhang"),
    )
