"""Pipeline that turns raw documents into shuffled training shards.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

The data folder contains the Parquet tables ``documents``, ``labels`` and ``benchmark``. Each stage reads the full
output of the previous stage, which is materialized in the cluster's shared folder. With ``--stages FOLDER``, stage
outputs are checkpointed there instead, and an interrupted run resumes by skipping the completed stages.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.llm.decontamination import drop_contaminated
from tablelens.llm.queries import (
    MIN_QUALITY_SCORE,
    NUM_SHARDS,
    rebalance_sources,
    score_quality,
)
from tablelens.llm.sharding import assign_shards
from tablelens.llm.simhash import drop_near_duplicates
from tablelens.session import start_session
from tablelens.sources.stored import OutputFolder
from tablelens.sources.tables import read_table
from tablelens.workspace import new_scratch_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the rows that the quality classifier accepts, or all rows if there are no labels.

    Null text is scored as empty. The threshold is inclusive, and duplicate rows are kept or dropped together.
    """
    scored_df = score_quality(
        _with_row_struct(docs, "n_chars"), read_table(spark, sf_dir, "labels")
    )
    return scored_df.filter(F.col("score") >= MIN_QUALITY_SCORE).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping each group's lowest-id row. Texts with no words form one group."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark item, along with their duplicates. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance sources by sampling each row zero or more times. Copies keep their id; null counts as a source.

    The copies are not shuffled here, since the next stage shuffles all rows anyway.
    """
    return rebalance_sources(_with_row_struct(docs, "source"), shuffle=False).select(
        "row.*"
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` columns to every row, overwriting existing columns with those names.

    Each duplicate row gets its own key, so that upsampled copies are spread apart.
    """
    return assign_shards(docs, NUM_SHARDS, scatter=True)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(
    spark: SparkSession, sf_dir: str, stages_folder: str | None = None
) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, skipping stages already checkpointed in ``stages_folder``.

    Every stage processes texts of any length without truncation, and returns an empty table for empty input.
    """
    docs = read_table(spark, sf_dir, "documents", spread=True)
    checkpoints = OutputFolder(
        spark, stages_folder or new_scratch_path(spark, "stages")
    )
    for name, stage in STAGES:
        checkpoint = checkpoints.table(name)
        docs = (
            checkpoint.read()
            if checkpoint.exists()
            else checkpoint.replace(stage(spark, docs, sf_dir))
        )
    return docs


def _with_row_struct(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select an operator's inputs plus a ``row`` struct that preserves the original columns from being overwritten."""
    return docs.select("doc_id", "text", *extra_cols, F.struct("*").alias("row"))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate, mix and shard a corpus."
    )
    parser.add_argument(
        "data",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder, which gets a subfolder per shard")
    parser.add_argument(
        "--stages",
        help="a shared folder for the stages' results, from which a rerun continues",
    )
    args = parser.parse_args()
    sharded_df = run(start_session(), args.data, args.stages)
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        args.output
    )


if __name__ == "__main__":
    main()
