"""Tests for reading, validating, loading and exporting CSV files. The malformed files are synthetic."""

import csv
import gzip
import io
import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from tablelens.plans.loading import load_csv_folder
from tablelens.plans.profiling import profile_csv_folder
from tablelens.sources.csv import (
    CSV_FORMAT,
    accepted,
    read_csv,
    rejected,
    validate_records,
)
from tablelens.sources.csv_records import (
    SPLIT_BYTES,
    read_splits,
    records,
    files_to_splits,
)
from tablelens.sources.files import FileSource, unpack_files
from tablelens.sources.stored import StoredTable
from tests import sessions
from tests.brute_force import parse_csv_records
from tests.compare import assert_same_rows, get_physical_plan, collect_rows

SYMBOLS = ["a", "é", "😀", " ", "\\", ",", ",", '"', '""', "\n", "\r\n"]


def expected_records(contents):
    parsed = {name: parse_csv_records(content) for name, content in contents.items()}
    return [
        (name, rows[0], record_no, row)
        for name, rows in parsed.items()
        for record_no, row in enumerate(rows[1:], 1)
    ]


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(SYMBOLS), max_size=30).map("".join),
        min_size=40,
        max_size=40,
    )
)
def test_parsing_matches_python_csv_reader(table, contents):
    records_df = records(
        files_to_splits(table("name long, content string", enumerate(contents)))
    )
    assert_same_rows(records_df, expected_records(dict(enumerate(contents))))


@pytest.mark.parametrize(("piece_bytes", "block_lines"), [(5, 1), (97, 7)])
def test_splitting_large_files_preserves_records(
    spark, tmp_path, piece_bytes, block_lines
):
    rng = random.Random(piece_bytes)
    contents = {
        f"in box/{i}.csv": "".join(rng.choices(SYMBOLS, k=rng.randrange(600)))
        for i in range(12)
    }
    contents["marked.CSV"] = (
        '\N{ZERO WIDTH NO-BREAK SPACE}"é",b\r\n1,"' + "long field\n" * 40 + '"\n\n\n2,3'
    )
    contents["late header.csv"] = (
        "\n" * 200 + '"two\n' + "more\n" * 50 + 'lines",b\n1,2\n'
    )
    (tmp_path / "in box").mkdir()
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content.encode())
    with sessions.settings(spark, **{"spark.sql.files.maxPartitionBytes": "400"}):
        splits_df = read_splits(
            FileSource(spark, str(tmp_path), "csv"),
            piece_bytes=piece_bytes,
            block_lines=block_lines,
        )
    assert splits_df.count() > 2 * len(contents)
    assert_same_rows(records(splits_df), expected_records(contents))


def test_single_large_file_is_read_through_hadoop_filesystem(spark, tmp_path):
    num_records = SPLIT_BYTES // 1000 + 1
    (tmp_path / "one.txt").write_text(
        "n,note\n" + f'2,"{"x" * 500}\n{"y" * 500}"\n' * num_records
    )
    spark.sparkContext._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.uploads.link./in", tmp_path.as_uri()
    )
    result_df = read_csv(
        spark, "viewfs://uploads/in/one.txt", StructType.fromDDL("n long, note string")
    )
    assert collect_rows(result_df.selectExpr("sum(n)", "min(length(note))")) == [
        (2 * num_records, 1001)
    ]


def test_long_fields_and_records_do_not_overflow_stack(table):
    content = "a,b\n" + '"' + 'x""\n' * 200_000 + '"' + ',"y"' * 50_000
    [(fields,)] = collect_rows(
        records(files_to_splits(table("content string", [(content,)]))), "fields"
    )
    assert fields == ['x"\n' * 200_000] + ["y"] * 50_000


def test_values_are_strictly_validated_against_schema(table):
    valid = [
        "+7,1.,TRUE",
        "-0,.5e-1,fAlSe",
        "NA,NaN,null",
        '"",N/A',
        "9223372036854775807",
    ]
    invalid = {
        "9223372036854775808": "n",
        "1.0,x": "n",
        " 1": "n",
        "1,1e999": "x",
        "1,1d": "x",
        "1,inf": "x",
        "1,1,yes": "b",
    }
    files_df = table(
        "source_file string, content string",
        [("a.csv", "\n".join(["n,x,b", *valid, *invalid, "1,1,true,"]))],
    )
    validated_df = validate_records(
        files_to_splits(files_df),
        StructType.fromDDL("b boolean, x double, n long, absent string"),
    )
    assert collect_rows(accepted(validated_df), "n", "x", "b") == [
        (7, 1.0, True),
        (0, 0.05, False),
        *[(None,) * 3] * 2,
        (2**63 - 1, None, None),
    ]
    expected = [
        (record_no, "bad_value", column)
        for record_no, column in enumerate(invalid.values(), len(valid) + 1)
    ]
    assert collect_rows(
        rejected(validated_df), "record_no", "reason", "column_name"
    ) == [*expected, (13, "too_many_fields", None)]


def test_read_csv_infers_schema_for_single_file(spark, tmp_path):
    (tmp_path / "one.csv").write_text(
        "n,x,b,mixed,none,day\n1,1,true,1,NA,2024-01-01\nNA,2.5,FALSE,true,,\n"
    )
    result_df = (
        read_csv(spark, str(tmp_path / "one.csv")).orderBy("row_key").drop("row_key")
    )
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "double",
        "boolean",
        "string",
        "double",
        "string",
    ]
    assert collect_rows(result_df) == [
        (1, 1.0, True, "1", None, "2024-01-01"),
        (None, 2.5, False, "true", None, None),
    ]


def test_read_csv_accepts_custom_null_values(spark, tmp_path):
    (tmp_path / "one.csv").write_text("x,country\n1.5,NA\nnan,\n")
    assert collect_rows(
        read_csv(spark, str(tmp_path), missing=["nan"]), "x", "country"
    ) == [(1.5, "NA"), (None, "")]


def test_profile_preserves_header_names_that_are_ambiguous_in_spark(
    spark, tmp_path, output
):
    (tmp_path / "one.csv").write_text(
        "Income,income,,row_key,a.b\n1,x,2,3,4\n1,2,3,4,5,6\n"
    )
    tables = profile_csv_folder(spark, str(tmp_path / "one.csv"), output)
    max_by_column = dict(
        collect_rows(tables.read("profile"), "column_name", "max_value")
    )
    assert max_by_column == {
        "Income": 1.0,
        "income": None,
        "": 2.0,
        "row_key": 3.0,
        "a.b": 4.0,
    }
    assert tables.read("categorical_values").count() == 5
    expected_row = ("one.csv#0000000000001", 1, "x", 2, 3, 4)
    assert (
        collect_rows(tables.read("head"))
        == collect_rows(tables.read("records"))
        == [expected_row]
    )


def test_exported_csv_round_trips_through_spark_and_python_readers(
    spark, table, output
):
    texts = [
        None,
        "",
        " ",
        " a ",
        "+1",
        "#x",
        "NA",
        "null",
        'say "hi"',
        '"',
        '""',
        "a,b",
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "\r",
        "\té😀\t",
    ]
    rows = [(text, i / 7, text) for i, text in enumerate(texts)] + [(None, None, None)]
    stored_df = StoredTable(spark, output, file_format=CSV_FORMAT).replace(
        table("a string, x double, b string", rows).coalesce(1)
    )
    assert collect_rows(stored_df) == rows
    [[content]] = spark.read.text(stored_df.inputFiles(), wholetext=True).collect()
    assert [row["b"] for row in csv.DictReader(io.StringIO(content, newline=""))] == [
        text or "" for *_, text in rows
    ]


@pytest.mark.parametrize("stopped_at", ["rejected", "ledger"])
def test_files_are_loaded_exactly_once_across_interruptions_and_reruns(
    spark, tmp_path, output, stop_at, stopped_at
):
    input_dir = tmp_path / "inbox"
    schema = StructType.fromDDL("n long")
    input_dir.mkdir()
    (input_dir / "a.csv").write_text("n\n1\nx\n")
    with stop_at(stopped_at):
        load_csv_folder(spark, str(input_dir), schema, output)

    (input_dir / "late.csv").write_text("n\n2\n")
    os.utime(input_dir / "late.csv", (0, 0))
    (input_dir / "header.csv").write_text("n\n")
    (input_dir / "é +.csv").touch()
    for _ in range(2):
        tables = load_csv_folder(spark, str(input_dir), schema, output)
    assert_same_rows(
        tables.read("records"),
        [("a.csv#0000000000001", 1), ("late.csv#0000000000001", 2)],
    )
    assert collect_rows(tables.read("rejected")) == [
        ("a.csv", 2, "bad_value", "n", "x")
    ]
    expected = [
        ("a.csv", 1, 1),
        ("late.csv", 1, 0),
        ("header.csv", 0, 0),
        ("é +.csv", 0, 0),
    ]
    assert_same_rows(tables.read("ledger"), expected)


def test_rerun_does_not_reopen_loaded_files(spark, tmp_path, output):
    input_dir = tmp_path / "inbox"
    schema = StructType.fromDDL("n long")
    input_dir.mkdir()
    (input_dir / "old.csv").write_text("n\n" + "1\n" * 50)
    load_csv_folder(spark, str(input_dir), schema, output)
    (input_dir / "new.csv").write_text("n\n2\n")
    # old.csv exceeds this size limit, so reopening it would fail the job.
    with sessions.settings(spark, **{"spark.sql.sources.binaryFile.maxLength": "10"}):
        assert (
            load_csv_folder(spark, str(input_dir), schema, output)
            .read("records")
            .count()
            == 51
        )


def test_unpack_files_rejects_path_traversal(table):
    with pytest.raises(Exception, match="not a path below the folder"):
        unpack_files(
            table("source_file string, content string", [("../escaped.csv", "")])
        )


@pytest.mark.parametrize("rows", [498, 499, 500])
def test_small_gzip_file_yields_same_records_as_plain_text(spark, tmp_path, rows):
    content = "n,note\r\n" + "".join(f'{i},"two\nlines"\r\n' for i in range(rows))
    (tmp_path / "one.csv.gz").write_bytes(gzip.compress(content.encode()))
    splits_df = read_splits(FileSource(spark, f"{tmp_path}/one.csv.gz", "csv"))
    assert_same_rows(records(splits_df), expected_records({"one.csv.gz": content}))


def test_large_file_content_is_not_shuffled(spark, tmp_path):
    (tmp_path / "large.csv").write_text("n\n" + "1\n" * 1000)
    source = FileSource(spark, str(tmp_path), "csv")
    for df in (
        source.blocks(source.files(), 100),
        read_splits(source, piece_bytes=10, block_lines=100),
    ):
        assert ") Exchange" not in get_physical_plan(df)


def test_ledger_records_hidden_files_once_with_null_counts(spark, tmp_path, output):
    (tmp_path / "in box/sub").mkdir(parents=True)
    for name in ("a.csv", "_b.csv", "sub/.c.CSV", "_notes.txt"):
        (tmp_path / "in box" / name).write_text("n\n1\n")
    for _ in range(2):
        tables = load_csv_folder(
            spark, f"{tmp_path}/in box", StructType.fromDDL("n long"), output
        )
    assert_same_rows(
        tables.read("ledger"),
        [("a.csv", 1, 0), ("_b.csv", None, None), ("sub/.c.CSV", None, None)],
    )


def test_ledger_records_files_in_hidden_directories(spark, tmp_path, output):
    loaded = ["a/b/c.csv", "_day=1/d.csv"]
    skipped = ["_old/e.csv", "_old/x/y/z/_f.csv", "a/.sync/g.csv"]
    for name in (*loaded, *skipped, "_old/notes.txt"):
        (path := tmp_path / "inbox" / name).parent.mkdir(parents=True, exist_ok=True)
        path.write_text("n\n1\n")
    ledger_df = load_csv_folder(
        spark, f"{tmp_path}/inbox", StructType.fromDDL("n long"), output
    ).read("ledger")
    assert_same_rows(
        ledger_df,
        [(name, 1, 0) for name in loaded] + [(name, None, None) for name in skipped],
    )
