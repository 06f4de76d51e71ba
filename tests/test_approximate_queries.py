"""Compare approximate and sampling queries with exact results on the provided, edge-case and empty datasets."""

from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import product

import numpy as np
import pytest

from tablelens.queries import profiling, profiling_sql, trends, vectors, vectors_sql
from tablelens.queries.lender_sql import APPLICANT_TYPES, get_applicant_columns
from tests.brute_force import has_value, to_matrix, filter_complete_records
from tests.compare import read_records, collect_rows, run_sql


@pytest.fixture(scope="module", params=["given", "odd", "empty"])
def data_dir(folders, request):
    return folders[request.param]


@pytest.fixture(scope="module")
def applicants(data_dir):
    return read_records(data_dir, "applicants")


def test_approx_cardinality_is_within_five_percent(spark, data_dir, applicants):
    exact = {
        row["column_name"]: row
        for row in run_sql(data_dir, profiling_sql.COLUMN_CARDINALITY).to_pylist()
    }
    actual = collect_rows(profiling.approx_cardinality(spark, data_dir))
    assert len(actual) == len(exact)
    for name, value_count, estimate, categorical in actual:
        assert value_count == len(applicants) - exact[name]["missing"]
        assert estimate == pytest.approx(exact[name]["distinct_count"], rel=0.05)
        assert categorical == exact[name]["categorical"]


def test_distribution_refresh_is_cumulative_by_month(spark, data_dir, applicants):
    def get_month(row):
        return "unknown" if row["submitted_on"] is None else row["submitted_on"][:7]

    actual = collect_rows(profiling.distribution_refresh(spark, data_dir))
    assert sorted(row[:2] for row in actual) == sorted(
        product(set(map(get_month, applicants)), APPLICANT_TYPES)
    )
    for batch, name, value_count, estimate, categorical, *quartiles in actual:
        values = sorted(
            row[name]
            for row in applicants
            if get_month(row) <= batch and has_value(row[name])
        )
        assert value_count == len(values) and estimate == pytest.approx(
            len(set(values)), rel=0.05
        )
        assert categorical == (
            APPLICANT_TYPES[name] == "string" or len(set(values)) < 10
        )
        if not values or name not in get_applicant_columns("bigint", "double"):
            assert quartiles == [None] * 3
            continue
        for prob, quartile in zip((0.25, 0.5, 0.75), quartiles):
            first = bisect_left(values, quartile, key=float) + 1
            last = bisect_right(values, quartile, key=float)
            assert (
                first <= last
                and first - 0.001 * value_count - 1
                <= prob * value_count
                <= last + 0.001 * value_count + 1
            )


def test_approx_quartiles_are_within_rank_error(spark, data_dir, applicants):
    actual = collect_rows(profiling.approx_quartiles(spark, data_dir))
    assert sorted(row[0] for row in actual) == sorted(
        get_applicant_columns("bigint", "double")
    )
    for name, value_count, min_value, *quartiles, max_value in actual:
        values = np.sort(
            to_matrix(filter_complete_records(applicants, [name]), [name])[:, 0]
        )
        assert value_count == len(values)
        if not value_count:
            assert {min_value, *quartiles, max_value} == {None}
            continue
        assert (min_value, max_value) == (values[0], values[-1])
        for prob, estimate in zip((0.25, 0.5, 0.75), quartiles):
            ranks = np.flatnonzero(values == estimate) + 1
            assert np.abs(ranks - prob * value_count).min() <= 0.001 * value_count + 1


def test_approx_top_values_includes_frequent_and_excludes_rare_values(
    spark, data_dir, applicants
):
    actual = collect_rows(profiling.approx_top_values(spark, data_dir))
    for name in get_applicant_columns("string"):
        counts = Counter(
            row[name] for row in filter_complete_records(applicants, [name])
        )
        reported = {
            value: (estimate, total)
            for column, value, estimate, total in actual
            if column == name
        }
        assert {
            value for value, count in counts.items() if count >= 0.01 * counts.total()
        } <= set(reported)
        for value, (estimate, total) in reported.items():
            assert total == counts.total()
            assert counts[value] >= 0.005 * total >= abs(estimate - counts[value])


def test_point_sample_matches_population_distribution(spark, data_dir, applicants):
    rows = [
        row
        for row in filter_complete_records(applicants, ["days_birth", "debt", "income"])
        if row["days_birth"] <= -3000
    ]
    points = to_matrix(rows, ["row_id", "debt", "income"])
    sample = collect_rows(trends.trend_point_sample(spark, data_dir))
    assert len(set(sample)) == len(sample) == min(2000, len(points))
    assert set(sample) <= set(map(tuple, points))
    for sampled, values in zip(np.sort(sample, axis=0).T, np.sort(points, axis=0).T):
        cdf_diff = np.searchsorted(sampled, values) / len(sampled) - np.searchsorted(
            values, values
        ) / len(values)
        assert np.abs(cdf_diff).max() < 0.06


def test_approx_knn_has_exact_distances_and_high_recall(spark, data_dir):
    exact = collect_rows(run_sql(data_dir, vectors_sql.KNN_L2))
    actual = sorted(collect_rows(vectors.knn_approx(spark, data_dir)))
    assert [row[:2] for row in actual] == sorted(row[:2] for row in exact)
    assert actual == sorted(actual, key=lambda row: (row[0], row[3], row[2]))
    query_vectors = {
        row["query_id"]: row["embedding"]
        for row in read_records(data_dir, "query_vectors")
    }
    passage_vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_records(data_dir, "passage_vectors")
    }
    for query, _, item, distance in actual:
        assert distance == pytest.approx(
            np.square(np.subtract(query_vectors[query], passage_vectors[item])).sum()
        )
    kth_distances = {query: distance for query, _, _, distance in sorted(exact)}
    assert sum(
        distance <= kth_distances[query] + 1e-12 for query, _, _, distance in actual
    ) >= 0.9 * len(exact)
