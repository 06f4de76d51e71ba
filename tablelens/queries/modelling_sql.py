"""DuckDB reference SQL for the modelling queries that need no iterative fitting."""

from tablelens.queries.lender_sql import IS_TEST_ROW

TRAIN_TEST_SPLIT = (
    f"SELECT row_id, if({IS_TEST_ROW}, 'test', 'train') AS side FROM applicants"
)

TRAIN_TEST_SPLIT_EXACT = """
SELECT row_id,
    if(row_number() OVER (ORDER BY md5('42:' || row_id), row_id) <= ceil(count(*) OVER () / 5), 'test', 'train') AS side
FROM applicants
"""

_GRADES = "SELECT risk_grade AS actual, bureau_grade AS predicted FROM applicants WHERE actual || predicted IS NOT NULL"

CLASSIFICATION_ACCURACY = f"""
SELECT count(*) AS scored_rows, count(*) FILTER (actual = predicted) AS correct,
    avg((actual = predicted)::INT) AS accuracy
FROM ({_GRADES})
"""

CONFUSION_MATRIX = f"""
WITH grades AS ({_GRADES}), classes AS (SELECT DISTINCT unnest([actual, predicted]) AS class FROM grades)
SELECT a.class AS actual, p.class AS predicted,
    (SELECT count(*) FROM grades WHERE grades.actual = a.class AND grades.predicted = p.class) AS row_count
FROM classes a, classes p
"""

REGRESSION_MSE = """
SELECT count(*) AS scored_rows, avg((credit_limit - bureau_limit) ** 2) AS mse
FROM applicants WHERE isfinite(credit_limit) AND isfinite(bureau_limit)
"""

REGRESSION_BY_BRANCH = f"""
WITH usable AS (
    SELECT branch, income AS x, credit_limit AS y, {IS_TEST_ROW} AS test
    FROM applicants WHERE isfinite(income) AND isfinite(credit_limit)
), lines AS (
    SELECT branch, regr_slope(y, x) AS b, regr_intercept(y, x) AS a
    FROM usable WHERE NOT test GROUP BY branch HAVING count(DISTINCT x) > 1
), scored AS (
    SELECT usable.branch, a, b, count(*) FILTER (NOT test) AS fit_rows, count(*) FILTER (test) AS scored_rows,
        avg((y - a - b * x) ** 2) FILTER (test) AS mse
    FROM usable LEFT JOIN lines ON usable.branch IS NOT DISTINCT FROM lines.branch GROUP BY ALL
)
SELECT branch, fit_rows, scored_rows, if(abs(b) <= 1e-6, 0, b) AS slope, if(abs(a) <= 1e-6, 0, a) AS intercept,
    if(mse <= 1e-6, 0, mse) AS test_mse
FROM scored
"""

SILHOUETTE_BY_GROUP = """
WITH points AS (
    SELECT row_id, risk_grade, savings AS x, debt AS y FROM applicants
    WHERE isfinite(savings) AND isfinite(debt) AND risk_grade IS NOT NULL
), grades AS (
    SELECT risk_grade AS other, count(*) AS n, avg(x) AS mx, avg(y) AS my, var_pop(x) + var_pop(y) AS scatter
    FROM points GROUP BY 1
), distances AS (
    SELECT row_id, risk_grade,
        min(((x - mx) ** 2 + (y - my) ** 2 + scatter) * n / nullif(n - 1, 0)) FILTER (other = risk_grade) AS a,
        min((x - mx) ** 2 + (y - my) ** 2 + scatter) FILTER (other <> risk_grade) AS b
    FROM points, grades GROUP BY ALL
), scores AS (
    SELECT risk_grade, CASE WHEN b IS NOT NULL THEN coalesce((b - a) / nullif(greatest(a, b), 0), 0) END AS score
    FROM distances
)
SELECT risk_grade, count(*) AS size, avg(score) AS silhouette, (SELECT avg(score) FROM scores) AS overall
FROM scores GROUP BY risk_grade
"""
