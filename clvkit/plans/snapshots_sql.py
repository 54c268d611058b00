"""DuckDB statements of the extract-based jobs, over a view ``customer_snapshots``
(and ``value_scores``); the tests compare them with the Spark jobs in ``snapshots``."""

from clvkit.plans.scoring_sql import RUN_SCORES

# NaN is tested through its text form: DuckDB may fold isnan() to false from
# Parquet column statistics that do not record NaN.

FEATURES = (
    "total_purchase_amount", "avg_order_value", "total_transactions", "number_of_orders", "recency",
    "tenure", "frequency", "avg_days_between_orders", "total_orders_per_tenure", "monetary_value",
)
DOUBLE_FEATURES = tuple(f for f in FEATURES if f not in ("total_transactions", "number_of_orders"))

# Each customer's latest extract: latest as_of, then extracted_at, then greatest avg_order_value.
UPSERT_LATEST_SNAPSHOTS = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY customer_id
    ORDER BY as_of DESC, extracted_at DESC, (avg_order_value IS NOT NULL AND NOT (CAST(avg_order_value AS VARCHAR) IN ('nan', '-nan'))) DESC,
             CASE WHEN (CAST(avg_order_value AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE avg_order_value END DESC NULLS LAST) AS rn
  FROM customer_snapshots) s
WHERE rn = 1
"""

_NAN_TO_NULL = ", ".join(
    f"CASE WHEN (CAST({c} AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE {c} END AS {c}" if c in DOUBLE_FEATURES else c for c in FEATURES
)

# Latest extracts (NaN as NULL) labelled with the formula value.
CLV_LABEL_SNAPSHOTS = f"""
WITH b AS (SELECT customer_id, {_NAN_TO_NULL} FROM ({UPSERT_LATEST_SNAPSHOTS}) u),
l AS (SELECT *, CASE WHEN recency = 0 THEN 1.0 ELSE recency END AS RecencyAdjusted FROM b),
c AS (SELECT *, avg_order_value * number_of_orders * (tenure / RecencyAdjusted) AS c0 FROM l),
n AS (SELECT * EXCLUDE (c0), CASE WHEN (CAST(c0 AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE c0 END AS c1 FROM c)
SELECT * EXCLUDE (c1),
       CASE WHEN isinf(c1) THEN (SELECT quantile_cont(c1, 0.5) FROM n) ELSE c1 END AS CLV
FROM n
"""

_COLUMNS = (
    "customer_id", "as_of", *FEATURES, "source_system", "extracted_at",
)
_MISSING = " UNION ALL ".join(
    f"SELECT '{c}' AS Column, count_if({c} IS NULL"
    + (f" OR (CAST({c} AS VARCHAR) IN ('nan', '-nan'))" if c in DOUBLE_FEATURES else "")
    + f") AS Missing, count(*) AS Rows FROM customer_snapshots"
    for c in _COLUMNS
)

# Missing values per extract column.
NULL_PROFILE = _MISSING

# Latest extracts breaking sanity rules.
QUALITY_CHECKS = f"""
SELECT count(*) AS Customers,
       count_if(total_purchase_amount <= 0 AND NOT (CAST(total_purchase_amount AS VARCHAR) IN ('nan', '-nan'))) AS NonPositiveSpend,
       count_if(number_of_orders <= 0) AS NonPositiveOrders,
       count_if(recency < 0 AND NOT (CAST(recency AS VARCHAR) IN ('nan', '-nan'))) AS NegativeRecency
FROM ({UPSERT_LATEST_SNAPSHOTS}) u
"""

_LONG = " UNION ALL ".join(f"SELECT '{c}' AS Feature, {i} AS pos, CAST({c} AS DOUBLE) AS v FROM u" for i, c in enumerate(FEATURES))

# Descriptive statistics of each finite feature of the latest extracts.
DESCRIBE_FEATURES = f"""
WITH u AS ({UPSERT_LATEST_SNAPSHOTS}),
long AS ({_LONG}),
names AS (SELECT DISTINCT Feature, pos FROM long),
f AS (SELECT * FROM long WHERE v IS NOT NULL AND NOT (CAST(v AS VARCHAR) IN ('nan', '-nan')) AND NOT isinf(v)),
s AS (SELECT Feature, count(v) AS Count, avg(v) AS Mean, stddev_samp(v) AS Std, min(v) AS Min,
             quantile_cont(v, 0.25) AS P25, quantile_cont(v, 0.5) AS P50, quantile_cont(v, 0.75) AS P75,
             max(v) AS Max FROM f GROUP BY Feature)
SELECT names.Feature, coalesce(Count, 0) AS Count, Mean, Std, Min, P25, P50, P75, Max
FROM names LEFT JOIN s ON s.Feature = names.Feature ORDER BY pos
"""

_FINITE = " AND ".join(f"{c} IS NOT NULL AND NOT (CAST({c} AS VARCHAR) IN ('nan', '-nan')) AND NOT isinf({c})" for c in FEATURES)

# Population z-scores of the ten features over complete latest extracts.
STANDARDIZE_FEATURES = f"""
WITH u AS (SELECT * FROM ({UPSERT_LATEST_SNAPSHOTS}) x WHERE {_FINITE}),
st AS (SELECT {", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in FEATURES)} FROM u)
SELECT customer_id, {", ".join(f"(CAST({c} AS DOUBLE) - m_{c}) / (CASE WHEN s_{c} = 0 THEN 1.0 ELSE s_{c} END) AS {c}" for c in FEATURES)}
FROM u, st
"""

_COMPLETE = " AND ".join(f"{c} IS NOT NULL AND NOT (CAST({c} AS VARCHAR) IN ('nan', '-nan')) AND NOT isinf({c})" for c in (*FEATURES, "CLV"))

# Univariate F-score of each feature against the formula value.
FEATURE_F_SCORES = f"""
WITH r AS (SELECT * FROM ({CLV_LABEL_SNAPSHOTS}) x WHERE {_COMPLETE}),
m AS (SELECT count(*) AS n, var_pop(CLV) AS vy,
             {", ".join(f"covar_pop(CAST({c} AS DOUBLE), CLV) AS c_{c}, var_pop(CAST({c} AS DOUBLE)) AS v_{c}" for c in FEATURES)}
      FROM r),
long AS ({" UNION ALL ".join(f"SELECT '{c}' AS Feature, {i} AS pos, n, vy, c_{c} AS cxy, v_{c} AS vx FROM m" for i, c in enumerate(FEATURES))})
SELECT Feature,
       CASE WHEN n < 3 THEN NULL WHEN vx = 0 OR vy = 0 THEN 0.0
            WHEN cxy * cxy / (vx * vy) >= 1 THEN 1.7976931348623157e308
            ELSE least(cxy * cxy / (vx * vy) / (1.0 - cxy * cxy / (vx * vy)) * (n - 2), 1.7976931348623157e308) END AS Score
FROM long ORDER BY pos
"""

# Error of each run's predictions against the latest extracts' formula value.
REGRESSION_METRICS_BY_RUN = f"""
WITH p AS (
  SELECT r.run_id, r.Predicted_CLV AS pred, l.CLV AS y
  FROM ({RUN_SCORES}) r JOIN ({CLV_LABEL_SNAPSHOTS}) l ON r.CustomerID = l.customer_id
  WHERE r.Predicted_CLV IS NOT NULL AND NOT (CAST(r.Predicted_CLV AS VARCHAR) IN ('nan', '-nan')) AND NOT isinf(r.Predicted_CLV)
    AND l.CLV IS NOT NULL AND NOT (CAST(l.CLV AS VARCHAR) IN ('nan', '-nan')) AND NOT isinf(l.CLV))
SELECT run_id, count(*) AS Pairs, sqrt(avg((pred - y) * (pred - y))) AS RMSE, avg(abs(pred - y)) AS MAE,
       1.0 - avg((pred - y) * (pred - y)) / nullif(var_pop(y), 0) AS R2
FROM p GROUP BY run_id
"""
