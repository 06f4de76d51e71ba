"""Parse CSV files into records and fields, using each file's own header.

Spark's CSV reader applies one header to all files, can't number records, and reads a file with quoted
line breaks in a single task. This module reads files as *splits* ``(header, text, records_before)`` aligned
to record boundaries. A small file is a single split; large files are divided by Spark's text source.

Lines end with LF or CRLF. A field that starts with a double quote may contain commas, line breaks and
doubled quotes; all other quotes, and all backslashes, are literal. Empty lines are skipped.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelens.functions.text import concat_ordered
from tablelens.operators.joins import with_join_hint
from tablelens.sources.files import FileSource, coalesce_small_files
from tablelens.workspace import materialize

SPLIT_BYTES = 16 << 20
LINES_PER_BLOCK = 4096

_BYTE_ORDER_MARK = r"\x{FEFF}"
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}"?)?+(?:[^,\r\n]++|\r(?!\n))*+'
_UNQUOTED_LINE = r'[^"\r\n]++(?=\r?\n)'
_RECORD = rf"{_UNQUOTED_LINE}|(?=[^\r\n]|\r(?!\n)){_FIELD}(?:,{_FIELD})*+"
_CLOSED_FIELD = rf'(?:"{_QUOTED_CONTENT}"|(?!"))[^,\n]*+'
_ALL_QUOTES_CLOSED = rf"\A{_CLOSED_FIELD}(?:[,\n]{_CLOSED_FIELD})*+\z"


def files_to_splits(files: DataFrame) -> DataFrame:
    """Convert each file's ``content`` to one split, keeping other columns and dropping files without a header."""
    content = F.col("content").cast("string")
    header = _parse_fields(F.regexp_extract("text", _RECORD, 0))
    return (
        files.filter(content.rlike(rf"(?s)\A{_BYTE_ORDER_MARK}?+(?:\r?\n)*+."))
        .withColumn("text", F.regexp_replace(content, rf"\A{_BYTE_ORDER_MARK}", ""))
        .withColumns({"header": header, "records_before": F.lit(0).cast("long")})
        .drop("content")
    )


def read_splits(
    source: FileSource,
    files: DataFrame | None = None,
    piece_bytes: int = SPLIT_BYTES,
    block_lines: int = LINES_PER_BLOCK,
) -> DataFrame:
    """Read ``files`` (by default, all files in ``source``) as splits with a ``source_file`` column.

    The size parameters only affect the query plan, never the resulting records.
    """
    files, max_file_size = coalesce_small_files(
        source.files() if files is None else files
    )
    if source.is_compressed:
        # Only the text source decompresses, and the file size does not indicate the uncompressed size.
        piece_bytes = 0
    is_large = F.col("length") > piece_bytes
    splits = files_to_splits(files.filter(~is_large).select("source_file", "content"))
    if max_file_size <= piece_bytes:
        return splits
    return splits.unionByName(
        _align_blocks_to_records(
            materialize(source.blocks(files.filter(is_large), block_lines))
        )
    )


def skip_large_file_content(
    files: DataFrame, piece_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Null out ``content`` for the files that ``read_splits`` will split, so that a stream does not load them."""
    is_large = F.col("length") > piece_bytes
    return files.filter(~is_large).unionByName(
        files.filter(is_large).drop("content"), allowMissingColumns=True
    )


def records(splits: DataFrame, with_header: bool = False) -> DataFrame:
    """Return one row per record with its unquoted ``fields`` and its ``record_no`` in the file (0 for the header)."""
    raw_records = F.posexplode(F.regexp_extract_all("text", F.lit(_RECORD), 0)).alias(
        "_place", "_record"
    )
    return (
        splits.select("*", raw_records)
        .withColumn("record_no", F.col("records_before") + F.col("_place"))
        .filter(F.col("record_no") >= (0 if with_header else 1))
        # Wrap in a generator so that the fields are parsed once, however many downstream filters use them.
        .withColumn("fields", F.explode(F.array(_parse_fields(F.col("_record")))))
        .drop("text", "records_before", "_place", "_record")
    )


def _parse_fields(record: Column) -> Column:
    def unquote(field: Column) -> Column:
        quoted, rest = (
            F.regexp_extract(field, rf'(?s)\A"({_QUOTED_CONTENT})"?(.*)', group)
            for group in (1, 2)
        )
        unescaped = F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), rest)
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1
    )
    return F.when(record.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(record, ",")
    )


def _align_blocks_to_records(blocks: DataFrame) -> DataFrame:
    """Convert materialized line blocks to splits, moving each record that spans blocks into the block it starts in."""
    block_key = ["source_file", "position"]
    text = F.col("text")
    continuation_length = (
        F.length(F.regexp_extract(F.concat(F.lit('"'), text), _RECORD, 0)) - 1
    )
    resolved_blocks = (
        blocks.join(
            with_join_hint(
                materialize(_resolve_quote_states(_compute_block_stats(blocks)))
            ),
            block_key,
        )
        .withColumn(
            "text",
            F.when(
                F.col("added_line_feed"), F.left(text, F.length(text) - 1)
            ).otherwise(text),
        )
        .withColumn(
            "continued",
            F.when(F.col("starts_quoted"), continuation_length).otherwise(0),
        )
    )
    continuations = (
        resolved_blocks.filter("starts_quoted")
        .groupBy("source_file", "began_in")
        .agg(concat_ordered(F.left(text, "continued"), "position"))
    )
    splits = (
        resolved_blocks.filter(F.col("records") > 0)
        .join(
            with_join_hint(materialize(continuations.toDF(*block_key, "ending"))),
            block_key,
            "left",
        )
        .withColumn(
            "text", F.concat_ws("", F.substr(text, F.col("continued") + 1), "ending")
        )
    )
    header = _parse_fields(F.regexp_extract(text, _RECORD, 0)).alias("header")
    headers = materialize(
        splits.filter(F.col("records_before") == 0).select("source_file", header)
    )
    return splits.join(with_join_hint(headers), "source_file").select(
        "source_file", "text", "header", "records_before"
    )


def _compute_block_stats(blocks: DataFrame) -> DataFrame:
    """Compute how many records start in each block and whether it ends inside a quoted field.

    A block's initial quote state depends on all preceding blocks, so the stats are computed for both
    possible states: ``plain`` and ``quoted``.
    """

    def build_stats(text: Column, continued_records: int) -> Column:
        record_count = F.regexp_count(text, F.lit(_RECORD)) - continued_records
        return F.struct(
            (~text.rlike(_ALL_QUOTES_CLOSED)).alias("ends_quoted"),
            record_count.alias("records"),
        )

    return blocks.select(
        *("source_file", "length", "position"),
        F.octet_length("text").alias("bytes"),
        build_stats(F.col("text"), 0).alias("plain"),
        build_stats(F.concat(F.lit('"'), "text"), 1).alias("quoted"),
    )


def _resolve_quote_states(block_stats: DataFrame) -> DataFrame:
    """Resolve each block's initial quote state and record offset. The windows process only one small row per block."""
    file_window = Window.partitionBy("source_file").orderBy("position")
    # A block whose final quote state is independent of its initial state is a reset; others keep or flip the state.
    reset_count = F.count_if(
        F.col("plain.ends_quoted") == F.col("quoted.ends_quoted")
    ).over(file_window)
    flip_count = F.count_if("plain.ends_quoted").over(
        Window.partitionBy("source_file", "stretch").orderBy("position")
    )
    record_count = F.col("records")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    # Blocks omit the 3-byte BOM and gain one byte if the file has no trailing newline, so compare sizes modulo 3.
    has_extra_byte = F.pmod(
        F.sum("bytes").over(file_window) - F.col("length"), F.lit(3)
    ).eqNullSafe(1)
    return (
        block_stats.withColumn("stretch", reset_count)
        .withColumn("flips", flip_count)
        .withColumn(
            "starts_quoted",
            F.lag(F.col("flips") % 2 == 1, default=False).over(file_window),
        )
        .withColumn(
            "records",
            F.when(F.col("starts_quoted"), F.col("quoted")).otherwise(F.col("plain"))[
                "records"
            ],
        )
        .select(
            *("source_file", "position", "starts_quoted", "records"),
            F.zeroifnull(F.sum(record_count).over(preceding_window)).alias(
                "records_before"
            ),
            F.max(F.when(record_count > 0, F.col("position")))
            .over(preceding_window)
            .alias("began_in"),
            (F.lead("position").over(file_window).isNull() & has_extra_byte).alias(
                "added_line_feed"
            ),
        )
    )
