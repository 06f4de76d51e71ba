from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tablelens import workspace
from tablelens.operators.joins import BROADCAST_CONFIG_KEY, fits_broadcast
from tablelens.plans.merging import upsert_rows
from tablelens.sources.buckets import BucketSpec
from tablelens.sources.stored import StoredTable
from tablelens.sources.tables import open_table
from tests.compare import assert_same_rows, collect_rows
from tests.sessions import settings


def test_named_batch_append_is_idempotent(spark, output):
    stored_table = StoredTable(spark, output)
    for name, start in (("a", 0), ("b", 10), ("a", 20)):
        batch_df = stored_table.append(spark.range(start, start + 1), name)
    assert collect_rows(batch_df) == [(0,)]
    assert_same_rows(stored_table.read(), [(0,), (10,)])


def test_failed_write_is_not_visible_to_readers(spark, output):
    stored_table = StoredTable(spark, output)
    stored_table.replace(spark.range(1))
    with pytest.raises(Exception, match="is not true"):
        stored_table.replace(
            spark.range(0, 100, 1, 4).filter(F.assert_true(F.col("id") < 90).isNull()),
            "next",
        )
    assert collect_rows(stored_table.read()) == [(0,)] and not stored_table.has("next")

    stored_table.replace(spark.range(5, 6), "next")
    assert collect_rows(stored_table.read()) == [(5,)]
    [superseded_path] = stored_table.superseded_folders()
    assert collect_rows(spark.read.parquet(superseded_path)) == [(0,)]


def test_direct_read_after_upsert_returns_only_current_rows(spark, table, output):
    stored_table = StoredTable(spark, output)
    for batch in (
        [("a", 1), ("a", 2), ("b", 1)],
        [("a", 3), ("c", 1)],
        [],
        [("b", 4), ("b", 5)],
    ):
        upsert_rows(table("name string, part int", batch), stored_table, ["name"])
    assert len(stored_table.superseded_folders()) == 2
    for df in (open_table(spark, output), spark.read.parquet(stored_table.folder())):
        assert_same_rows(df, [("a", 3), ("b", 4), ("b", 5), ("c", 1)])


def test_single_key_lookup_reads_one_bucket(spark, output):
    stored_table = StoredTable(spark, output)
    stored_table.append(
        spark.range(500),
        "all",
        buckets=BucketSpec.for_rows(["id"], 500, rows_each=20, paged=True),
    )
    lookup_df = stored_table.read_for(spark.range(7, 8))
    assert len(lookup_df.inputFiles()) == 1 and collect_rows(lookup_df) == [(7,)]


def test_table_paths_support_special_characters(spark, tmp_path):
    stored_table = StoredTable(spark, f"{tmp_path}/ré sumé 100%/day=1/")
    stored_table.append(spark.range(1), "a")
    assert stored_table.has("a") and collect_rows(stored_table.read()) == [(0,)]
    with pytest.raises(ValueError, match="batch name"):
        stored_table.append(spark.range(1), "../b")


def test_append_rejects_schema_mismatch(spark, output):
    stored_table = StoredTable(spark, output)
    stored_table.append(spark.range(1))
    with pytest.raises(ValueError, match="columns"):
        stored_table.append(spark.range(1).select(F.col("id").cast("string")))


def test_scratch_path_is_under_configured_checkpoint_dir(spark, tmp_path):
    fake_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": str(tmp_path)}, sparkContext=spark.sparkContext
    )
    assert Path(workspace.new_scratch_path(fake_session, "step")).is_relative_to(
        tmp_path
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_concurrent_actions_all_finish_before_a_failure_is_raised(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        workspace.run_concurrently(
            spark, [lambda: 1 / 0, lambda: finished.append(spark.range(3).count())]
        )
    assert finished == [3]


def test_broadcast_check_uses_uncompressed_size(spark):
    with settings(spark, **{BROADCAST_CONFIG_KEY: "100000"}):
        assert fits_broadcast(
            spark.range(100).select(F.repeat(F.lit("x"), 100).alias("text"))
        )
        assert not fits_broadcast(
            spark.range(100).select(F.repeat(F.lit("x"), 2000).alias("text"))
        )
