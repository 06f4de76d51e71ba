"""Shared helpers for corpus operators: identifying documents and joining results back to them.

A document's key is its ``doc_id`` plus a digest of its text, so ids may be null or non-unique. Rows with the same key
are treated as one document and get the same result. Operators that return their input preserve its other columns
regardless of name; a column is replaced only if it has the same name as a result column.
"""

from collections.abc import Callable, Iterator
from itertools import count, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.functions.columns import let
from tablelens.operators.joins import with_join_hint
from tablelens.operators.ordering import with_offset
from tablelens.workspace import materialize

WORD = r"[^\x20\x09-\x0D]+"
DOCUMENT_KEY = ["doc_id", "digest"]


def text_digest() -> Column:
    return F.xxhash64("text").alias("digest")


def stored_size_bytes() -> Column:
    """Return the text's UTF-8 byte length plus one for a terminator, so null and empty texts have a nonzero size."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def deterministic_uniform(*seeds: Column | str) -> Column:
    """Return a pseudo-random number in [0, 1) that depends only on ``seeds``, so task retries produce the same value."""
    return F.shiftrightunsigned(F.xxhash64(*seeds), 11) / float(1 << 53)


def unused_column_names(table: DataFrame, num_names: int) -> list[str]:
    """Return temporary column names that don't collide with the columns of ``table``."""
    existing_names = {name.lower() for name in table.columns}
    return list(
        islice(
            (
                name
                for suffix in count()
                if (name := f"_work{suffix}") not in existing_names
            ),
            num_names,
        )
    )


def explode_lines(documents: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Return ``(*passthrough_cols, line_no, line)`` per non-blank line. Numbering starts at 0 and includes blank lines."""
    lines = documents.select(*passthrough_cols, F.split("text", "\n").alias("lines"))
    exploded = lines.select(
        *lines.columns[:-1], F.posexplode("lines").alias("line_no", "line")
    )
    return exploded.filter(F.col("line").rlike(WORD))


def remove_lines(line_numbers: Column) -> Column:
    """Return the text with the given lines removed, or unchanged if ``line_numbers`` is null."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return F.when(line_numbers.isNull(), F.col("text")).otherwise(
        let(F.split("text", "\n"), join_remaining_lines)
    )


def join_document_attributes(
    documents: DataFrame,
    attributes: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
    digest: Column | None = None,
) -> DataFrame:
    """Left join ``attributes`` and add the columns that ``build_columns`` derives from the matched row (null if none).

    ``attributes`` must be materialized and have at most one row per ``(doc_id, digest)``.
    """
    digest_col, match_col = unused_column_names(documents, 2)
    join_condition = F.col("doc_id").eqNullSafe(F.col(match_col)["doc_id"]) & (
        F.col(digest_col) == F.col(match_col)["digest"]
    )
    return (
        documents.withColumn(digest_col, text_digest() if digest is None else digest)
        .join(
            with_join_hint(attributes).select(F.struct("*").alias(match_col)),
            join_condition,
            "left",
        )
        .withColumns(build_columns(F.col(match_col)))
        .drop(digest_col, match_col)
    )


def exclude_documents(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows whose ``(doc_id, digest)`` is not in the materialized DataFrame ``excluded``."""
    id_col, digest_col = unused_column_names(documents, 2)
    join_condition = F.col("doc_id").eqNullSafe(F.col(id_col)) & (
        text_digest() == F.col(digest_col)
    )
    return documents.join(
        with_join_hint(excluded.select(DOCUMENT_KEY)).toDF(id_col, digest_col),
        join_condition,
        "left_anti",
    )


def disambiguate_duplicates(
    rows: DataFrame, hash_col: str, duplicate_hashes: DataFrame
) -> DataFrame:
    """Assign a unique hash to each row whose ``hash_col`` is in the materialized, single-column ``duplicate_hashes``.

    Identical rows are numbered in blocks, so this scales to any number of duplicates, and the result doesn't depend on
    the input's partitioning or order.
    """
    if duplicate_hashes.isEmpty():
        return rows
    [temp_col] = unused_column_names(rows, 1)
    lookup = with_join_hint(duplicate_hashes.toDF(temp_col))
    is_duplicate = F.col(hash_col) == F.col(temp_col)
    numbering_cols = {
        "kind": F.xxhash64(F.col("row").cast("string")),
        "place": F.monotonically_increasing_id(),
    }
    duplicates = (
        rows.join(lookup, is_duplicate, "left_semi")
        .select(F.struct("*").alias("row"))
        .withColumns(numbering_cols)
    )
    numbered = with_offset(
        materialize(duplicates), "number", F.lit(1), ["kind"], "place"
    )
    rehashed = numbered.select(
        "row.*", F.xxhash64("kind", "number").alias(temp_col)
    ).withColumn(hash_col, F.col(temp_col))
    return rows.join(lookup, is_duplicate, "left_anti").union(rehashed.drop(temp_col))


def iter_text_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Yield each text as bytes, lazily to avoid holding a second copy of the batch in memory. Nulls yield empty bytes."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))
