"""DuckDB reference SQL for the compound request, correlation, income cutoff and lending rule queries."""

from tablelens.queries.lender_sql import get_applicant_columns, finite_or_null_sql

_PEARSON = "CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN round(corr({x}, {y}), 9) END"

COMPOUND_ANSWERS_JOB = f"""
(
    SELECT 1 AS request_no, company AS group_1, NULL::VARCHAR AS group_2, count(*) AS row_count, sum(debt) AS figure
    FROM applicants WHERE {finite_or_null_sql("income")} >= 50000 AND owns_house = 'Y' AND isfinite(debt)
    GROUP BY company ORDER BY figure DESC, company NULLS FIRST LIMIT 10
) UNION ALL (
    SELECT 2, branch, risk_grade, count(*), quantile_cont(income, 0.5)
    FROM applicants WHERE days_birth < -3000 AND children > 0 AND isfinite(income) GROUP BY branch, risk_grade
) UNION ALL (
    SELECT 3, occupation, NULL, count(*), {_PEARSON.format(x="income", y="credit_limit")}
    FROM applicants WHERE debt > 0 AND debt <= 40000 AND isfinite(income) AND isfinite(credit_limit) GROUP BY occupation
) UNION ALL (
    SELECT 4, applicant_id::VARCHAR, NULL, count(*), max(income) AS figure
    FROM applicants WHERE approved = 0 AND family_size >= 2 AND {finite_or_null_sql("savings")} < 20000 AND isfinite(income)
    GROUP BY applicant_id ORDER BY figure DESC, applicant_id NULLS FIRST LIMIT 100
)
"""

_CORRELATION_COLUMNS = [
    name
    for name in get_applicant_columns("bigint", "double", "boolean")
    if not name.endswith("_id")
]

CORRELATION_MATRIX = f"""
WITH cells AS (
    FROM (
        SELECT row_id, unnest({_CORRELATION_COLUMNS}) AS name, unnest([{", ".join(f"{name}::DOUBLE" for name in _CORRELATION_COLUMNS)}]) AS v
        FROM applicants
    ) WHERE isfinite(v)
), pairs AS (
    SELECT x.name AS x_column, y.name AS y_column, count(*) AS n, {_PEARSON.format(x="x.v", y="y.v")} AS correlation
    FROM cells x JOIN cells y USING (row_id) GROUP BY x.name, y.name
)
SELECT x_column, y_column, coalesce(n, 0) AS row_count, correlation
FROM (SELECT x_column, unnest({_CORRELATION_COLUMNS}) AS y_column FROM (SELECT unnest({_CORRELATION_COLUMNS}) AS x_column))
LEFT JOIN pairs USING (x_column, y_column)
"""

INCOME_CUTOFFS = f"""
SELECT min_income, count(*) AS applications, avg(approved) AS approval_rate,
    sum({finite_or_null_sql("credit_limit")}) AS total_limit, quantile_cont({finite_or_null_sql("debt")}, 0.5) AS median_debt,
    count(DISTINCT company) AS companies
FROM (SELECT DISTINCT income - income % 1000 AS min_income FROM applicants WHERE isfinite(income))
JOIN applicants ON NOT isnan(income) AND income >= min_income GROUP BY min_income
"""

LENDING_RULES = f"""
WITH rules AS (
    SELECT DISTINCT bureau_grade AS grade, income - income % 5000 AS min_income, debt - debt % 5000 + 5000 AS debt_below
    FROM applicants WHERE bureau_grade IS NOT NULL AND isfinite(income) AND isfinite(debt)
)
SELECT grade AS bureau_grade, min_income, debt_below, count(row_id) AS applications, avg(approved) AS approval_rate,
    sum({finite_or_null_sql("credit_limit")}) AS total_limit, quantile_cont({finite_or_null_sql("debt")}, 0.5) AS median_debt,
    count(DISTINCT company) AS companies
FROM rules LEFT JOIN (FROM applicants WHERE NOT isnan(income))
    ON bureau_grade = grade AND income >= min_income AND debt < debt_below
GROUP BY grade, min_income, debt_below
"""
