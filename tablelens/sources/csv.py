"""Read CSV files into typed DataFrames, matching columns by name against each file's header."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from tablelens.functions.columns import nested_literal, let
from tablelens.functions.literals import (
    MISSING_TOKENS,
    infer_type,
    missing_as_null,
    parse_as,
)
from tablelens.sources.csv_records import read_splits, records
from tablelens.sources.files import FileSource
from tablelens.sources.stored import FileFormat

ROW_KEY = "row_key"

_RECORD_NO_DIGITS = 13
_DIALECT = {"header": "true", "escape": '"', "lineSep": "\n"}
# These options make writes round-trip losslessly: null is an empty field, and "" is an empty string.
CSV_FORMAT = FileFormat(
    "csv",
    write_options=_DIALECT
    | {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"},
    read_options=_DIALECT | {"multiLine": "true", "nullValue": "\0"},
)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    missing: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """Read the valid records of a CSV file or directory. If no schema is given, infer it from all records."""
    splits = read_splits(FileSource(spark, path, "csv"))
    return accepted(
        validate_records(splits, schema or infer_schema(splits, missing), missing)
    )


def validate_records(
    splits: DataFrame, schema: StructType, missing: Sequence[str] = MISSING_TOKENS
) -> DataFrame:
    """Return one row per data record with ``record_no``, the typed ``record`` and, if invalid, a ``rejection``.

    Columns missing from a file and fields missing from a short record are null. A record is rejected if it
    has more fields than its header, or otherwise for the leftmost value that fails to parse as its column's type.
    """
    headers = nested_literal(
        [field.metadata.get("header", field.name) for field in schema], "array<string>"
    )
    field_indices = F.transform(
        headers, lambda name: F.array_position("header", name).cast("int") - 1
    )
    raw_values = F.transform(
        "places", lambda index: missing_as_null(F.get("fields", index), missing)
    )

    def parse_and_validate(raw_values: Column) -> Column:
        values = [
            parse_as(raw_values[index], field.dataType).alias(field.name)
            for index, field in enumerate(schema)
        ]
        return let(
            F.struct(values),
            lambda record: F.struct(
                record, _build_rejection(record, raw_values, schema)
            ),
        )

    # Wrap in a generator so that each record is parsed once, not again for every downstream filter.
    parsed = F.inline(F.array(let(raw_values, parse_and_validate))).alias(
        "record", "rejection"
    )
    return records(splits.withColumn("places", field_indices)).select(
        *_get_file_columns(splits), "record_no", parsed
    )


def accepted(validated: DataFrame) -> DataFrame:
    """Return the valid records as ``row_key`` followed by the schema's columns.

    The key combines the source file and record number. It is unique, sorts in read order and is stable
    as new files arrive, so it can be used wherever a job requires a key.
    """
    row_key = F.concat(
        "source_file",
        F.lit("#"),
        F.lpad(F.col("record_no").cast("string"), _RECORD_NO_DIGITS, "0"),
    )
    return validated.filter(F.isnull("rejection")).select(
        row_key.alias(ROW_KEY), "record.*"
    )


def extract_source_file(row_key: Column) -> Column:
    return F.left(row_key, F.length(row_key) - _RECORD_NO_DIGITS - 1)


def rejected(validated: DataFrame) -> DataFrame:
    """Return the invalid records: file-level columns, ``record_no``, ``reason``, ``column_name`` and ``raw_value``."""
    return (
        validated.filter(F.isnotnull("rejection"))
        .select("*", "rejection.*")
        .drop("record", "rejection")
    )


def infer_schema(
    splits: DataFrame, missing: Sequence[str] = MISSING_TOKENS
) -> StructType:
    """Infer a schema with one column per distinct header name, using the narrowest type that fits all its values.

    Spark column names are case-insensitive, so a name that collides with an earlier one gets a suffix.
    The original text is kept in each field's ``header`` metadata.
    """
    is_first_occurrence = (
        F.array_position("header", F.col("column_name")) == F.col("column_no") + 1
    )
    inferred_columns = (
        _cells(splits, missing)
        .filter(is_first_occurrence)
        .groupBy("column_name")
        .agg(infer_type(F.col("value")), F.avg("column_no").alias("usual_place"))
        .orderBy("usual_place", "column_name")
        .collect()
    )
    fields: dict[str, StructField] = {}
    for header, type_name, _ in inferred_columns:
        name = header or "unnamed"
        while name.lower() in fields or name.lower() == ROW_KEY:
            name += "_"
        fields[name.lower()] = StructField(
            name, DataType.fromDDL(type_name), metadata={"header": header}
        )
    return StructType(list(fields.values()))


def infer_file_schemas(
    splits: DataFrame, missing: Sequence[str] = MISSING_TOKENS
) -> DataFrame:
    """Return the inferred ``data_type`` and the present and missing value counts per file and header field."""
    return (
        _cells(splits, missing)
        .groupBy(*_get_file_columns(splits), "column_no", "column_name")
        .agg(
            infer_type(F.col("value")).alias("data_type"),
            F.count("value").alias("present"),
            (F.count_if(F.col("record_no") > 0) - F.count("value")).alias("missing"),
        )
    )


def _cells(splits: DataFrame, missing: Sequence[str]) -> DataFrame:
    """Explode records into one row per header field, skipping records with too many fields.

    The header record is included so that columns without data are retained.
    """
    raw_value = F.when(F.col("record_no") > 0, F.get("fields", F.col("column_no")))
    return (
        records(splits, with_header=True)
        .filter(~_has_too_many_fields())
        .select("*", F.posexplode_outer("header").alias("column_no", "column_name"))
        .withColumn("value", missing_as_null(raw_value, missing))
    )


def _get_file_columns(splits: DataFrame) -> list[str]:
    return [
        name
        for name in splits.columns
        if name not in ("text", "header", "records_before")
    ]


def _has_too_many_fields() -> Column:
    return F.size("fields") > F.size("header")


def _build_rejection(record: Column, raw_values: Column, schema: StructType) -> Column:
    invalid_indices = [
        F.when(
            raw_values[index].isNotNull() & record[field.name].isNull(),
            F.col("places")[index],
        )
        for index, field in enumerate(schema)
        if not isinstance(field.dataType, StringType)
    ]
    first_invalid = F.when(
        ~_has_too_many_fields(),
        F.array_min(F.array(invalid_indices).cast("array<int>")),
    )
    reason = F.when(_has_too_many_fields(), "too_many_fields").when(
        first_invalid.isNotNull(), "bad_value"
    )
    details = F.get("header", first_invalid).alias("column_name"), F.get(
        "fields", first_invalid
    ).alias("raw_value")
    return F.when(reason.isNotNull(), F.struct(reason.alias("reason"), *details))
