"""Test all document-returning operators and pipeline stages with empty input and conflicting column names."""

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES
from tablelens.llm.line_dedup import dedup_lines
from tablelens.llm.line_frequency import remove_frequent_lines
from tablelens.llm.mixing import mix_sources
from tablelens.llm.secret_scan import scan_secrets
from tablelens.operators.joins import BROADCAST_CONFIG_KEY
from tests.llm.corpora import DOCUMENT_SCHEMA, EDGE_CASE_DOCUMENTS, collect_concurrently
from tests.sessions import settings

CONFLICTING_COLUMNS = """
    digest line line_no line_id host key position range rate fingerprint root row count label names first score
    copy shard secrets depleted _work0 _WORK1 _work3 a.b
""".split()
# Operator name -> (operator, conflicting columns that its output overwrites).
OPERATORS = {
    "line_frequency": (remove_frequent_lines, {"depleted"}),
    "line_dedup": (dedup_lines, set()),
    "secret_scan": (scan_secrets, {"secrets"}),
    "mixing": (lambda documents: mix_sources(documents, {"web": 1}), {"copy"}),
}
REPLACED_COLUMNS = {
    name: replaced for name, (_, replaced) in OPERATORS.items()
} | dict.fromkeys(dict(STAGES), set())
REPLACED_COLUMNS["sharding"] = {"shard"}


def apply_all_operators(spark, documents, data_dir):
    jobs = {
        name: lambda operator=operator: operator(documents)
        for name, (operator, _) in OPERATORS.items()
    }
    jobs |= {
        name: lambda stage=stage: stage(spark, documents, data_dir)
        for name, stage in STAGES
    }
    return collect_concurrently(spark, **jobs)


@pytest.fixture(scope="module")
def results(spark, table, data_dir):
    """Run all operators with broadcast joins disabled to exercise the large-table code paths."""
    documents = table(DOCUMENT_SCHEMA, EDGE_CASE_DOCUMENTS).select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS)
    )
    with settings(
        spark,
        **{BROADCAST_CONFIG_KEY: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        return apply_all_operators(spark, documents, data_dir)


@pytest.mark.parametrize("name", REPLACED_COLUMNS)
def test_preserves_edge_case_rows_and_extra_columns(results, name):
    assert results[name]
    for row in results[name]:
        assert tuple(row.values())[:5] in EDGE_CASE_DOCUMENTS
        assert {
            column for column in CONFLICTING_COLUMNS if row[column] != "mine"
        } == REPLACED_COLUMNS[name]


def test_empty_input_returns_no_rows(spark, table, data_dir):
    assert not any(
        apply_all_operators(spark, table(DOCUMENT_SCHEMA, []), data_dir).values()
    )
