"""DuckDB statements of the score-based jobs, over views ``value_scores``,
``segment_playbook`` and ``invoice_lines``; the tests compare them with the
Spark jobs in ``scoring``."""

from clvkit.plans.lines_sql import CLEAN_INVOICE_LINES

# One score per run and customer: latest write, then greatest prediction.
RUN_SCORES = """
SELECT run_id, customer_id AS CustomerID,
       CASE WHEN (CAST(predicted_clv AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE predicted_clv END AS Predicted_CLV, scored_at, model_name
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY run_id, customer_id
    ORDER BY scored_at DESC, (predicted_clv IS NOT NULL AND NOT (CAST(predicted_clv AS VARCHAR) IN ('nan', '-nan'))) DESC,
             CASE WHEN (CAST(predicted_clv AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE predicted_clv END DESC NULLS LAST) AS rn
  FROM value_scores) s
WHERE rn = 1
"""

# Each customer's score from the newest run.
UPSERT_CURRENT_SCORES = f"""
SELECT CustomerID, run_id, Predicted_CLV, scored_at FROM (
  SELECT *, row_number() OVER (PARTITION BY CustomerID ORDER BY run_id DESC) AS rn FROM ({RUN_SCORES}) r) x
WHERE rn = 1
"""

# Count, mean, median, minimum and maximum prediction per run.
PREDICTION_SUMMARY = f"""
SELECT run_id, count(*) AS Customers, count(Predicted_CLV) AS Scored,
       CAST(sum(CAST(Predicted_CLV AS DECIMAL(38,10))) AS DOUBLE) / count(Predicted_CLV) AS Mean,
       quantile_cont(Predicted_CLV, 0.5) AS Median, min(Predicted_CLV) AS Min, max(Predicted_CLV) AS Max
FROM ({RUN_SCORES}) r GROUP BY run_id
"""

# Exact 0.3 and 0.8 quantiles of predicted value per run.
SEGMENT_THRESHOLDS = f"""
SELECT run_id, quantile_cont(Predicted_CLV, 0.3) AS LowThreshold, quantile_cont(Predicted_CLV, 0.8) AS HighThreshold
FROM ({RUN_SCORES}) r GROUP BY run_id
"""

# Percentile tier of every scored customer of every run.
PERCENTILE_SEGMENTS = f"""
SELECT r.run_id, CustomerID, Predicted_CLV,
       CASE WHEN Predicted_CLV >= HighThreshold THEN 'High Value'
            WHEN Predicted_CLV >= LowThreshold THEN 'Medium Value' ELSE 'Low Value' END AS CLV_Segment
FROM ({RUN_SCORES}) r JOIN ({SEGMENT_THRESHOLDS}) t ON r.run_id = t.run_id
"""

_SUM = "CAST(sum(CAST(Predicted_CLV AS DECIMAL(38,10))) AS DOUBLE)"

# Count, share and mean of all three tiers per run, empty tiers included.
SEGMENT_DISTRIBUTION = f"""
WITH s AS ({PERCENTILE_SEGMENTS}),
runs AS (SELECT run_id, count(*) AS n FROM s GROUP BY run_id),
tiers AS (SELECT * FROM (VALUES ('High Value'), ('Medium Value'), ('Low Value')) t(CLV_Segment)),
c AS (SELECT run_id, CLV_Segment, count(*) AS cnt, {_SUM} / count(Predicted_CLV) AS mean FROM s GROUP BY ALL)
SELECT runs.run_id, tiers.CLV_Segment, coalesce(cnt, 0) AS Count, coalesce(cnt, 0) / n * 100.0 AS Percentage,
       mean AS Mean
FROM runs CROSS JOIN tiers LEFT JOIN c ON c.run_id = runs.run_id AND c.CLV_Segment = tiers.CLV_Segment
"""

# Per run and tier: count, mean, median, sample std, min, max and sum.
SEGMENT_STATS = f"""
SELECT run_id, CLV_Segment, count(Predicted_CLV) AS count, {_SUM} / count(Predicted_CLV) AS mean,
       quantile_cont(Predicted_CLV, 0.5) AS median, stddev_samp(Predicted_CLV) AS std,
       min(Predicted_CLV) AS min, max(Predicted_CLV) AS max, {_SUM} AS sum
FROM ({PERCENTILE_SEGMENTS}) s GROUP BY run_id, CLV_Segment
"""

# Total value per tier and its percentage of the run's total.
SEGMENT_VALUE_SHARE = f"""
WITH s AS ({PERCENTILE_SEGMENTS}),
t AS (SELECT run_id, {_SUM} AS run_total FROM s GROUP BY run_id),
p AS (SELECT run_id, CLV_Segment, coalesce({_SUM}, 0.0) AS Total FROM s GROUP BY ALL)
SELECT p.run_id, CLV_Segment, Total, Total / nullif(run_total, 0) * 100.0 AS SharePct
FROM p JOIN t ON p.run_id = t.run_id
"""

# Size, share, value statistics and contribution of each tier per run.
SEGMENT_PROFILES = f"""
WITH s AS ({PERCENTILE_SEGMENTS}),
t AS (SELECT run_id, count(*) AS n, {_SUM} AS total FROM s GROUP BY run_id),
p AS (
  SELECT run_id, CLV_Segment AS Segment, count(*) AS Customer_Count, {_SUM} / count(Predicted_CLV) AS Avg_CLV,
         quantile_cont(Predicted_CLV, 0.5) AS Median_CLV, min(Predicted_CLV) AS Min_CLV,
         max(Predicted_CLV) AS Max_CLV, {_SUM} AS Total_CLV
  FROM s GROUP BY ALL)
SELECT p.run_id, Segment, Customer_Count, Customer_Count / n * 100.0 AS Percentage_of_Total, Avg_CLV, Median_CLV,
       Min_CLV, Max_CLV, Total_CLV, Total_CLV / nullif(total, 0) * 100.0 AS CLV_Contribution
FROM p JOIN t ON p.run_id = t.run_id
"""

# Playbook description and numbered actions of every tier present per run.
SEGMENT_STRATEGIES = f"""
WITH p AS ({SEGMENT_PROFILES}),
b AS (SELECT segment AS book_segment, description AS book_description, unnest(actions) AS Action,
             generate_subscripts(actions, 1) AS ActionNo
      FROM segment_playbook)
SELECT run_id, Segment, book_description AS Description, CAST(ActionNo AS INT) AS ActionNo, Action, Customer_Count,
       Avg_CLV
FROM p JOIN b ON p.Segment = b.book_segment
"""

# Customers with an id, mean and total value per run and tier, rounded to cents.
SEGMENT_SUMMARY = f"""
SELECT run_id, CLV_Segment, count(CustomerID) AS Customers,
       round_even({_SUM} / count(Predicted_CLV) * 100.0, 0) / 100.0 AS MeanCLV,
       round_even({_SUM} * 100.0, 0) / 100.0 AS TotalCLV
FROM ({PERCENTILE_SEGMENTS}) s GROUP BY run_id, CLV_Segment
"""

# Quartiles, 1.5-IQR whiskers and outlier counts per run and tier.
SEGMENT_BOX_STATS = f"""
WITH s AS (SELECT * FROM ({PERCENTILE_SEGMENTS}) x WHERE Predicted_CLV IS NOT NULL),
q AS (SELECT run_id, CLV_Segment, quantile_cont(Predicted_CLV, 0.25) AS Q1, quantile_cont(Predicted_CLV, 0.5) AS Median,
             quantile_cont(Predicted_CLV, 0.75) AS Q3 FROM s GROUP BY ALL),
w AS (
  SELECT s.run_id, s.CLV_Segment, any_value(Q1) AS Q1, any_value(Median) AS Median, any_value(Q3) AS Q3,
         min(Predicted_CLV) FILTER (WHERE Predicted_CLV >= Q1 - 1.5 * (Q3 - Q1)) AS LowWhisker,
         max(Predicted_CLV) FILTER (WHERE Predicted_CLV <= Q3 + 1.5 * (Q3 - Q1)) AS HighWhisker
  FROM s JOIN q ON s.run_id = q.run_id AND s.CLV_Segment = q.CLV_Segment GROUP BY s.run_id, s.CLV_Segment)
SELECT w.run_id, w.CLV_Segment, Q1, Median, Q3, LowWhisker, HighWhisker,
       count_if(Predicted_CLV < LowWhisker OR Predicted_CLV > HighWhisker) AS Outliers
FROM w JOIN s ON s.run_id = w.run_id AND s.CLV_Segment = w.CLV_Segment
GROUP BY ALL
"""


def _histogram(range_keys: str, join_on: str) -> str:
    return f"""
WITH s AS (SELECT * FROM ({PERCENTILE_SEGMENTS}) x WHERE Predicted_CLV IS NOT NULL),
r0 AS (SELECT {range_keys}, min(Predicted_CLV) AS lo0, max(Predicted_CLV) AS hi0 FROM s GROUP BY ALL),
r AS (SELECT *, CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
                CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM r0),
rw AS (SELECT *, (hi - lo) / 30.0 AS w FROM r),
g AS (SELECT s.run_id, s.CLV_Segment, Predicted_CLV AS v, lo, w,
             least(greatest(CAST(floor((Predicted_CLV - lo) / w) AS INT) + 1, 1), 30) AS b0
      FROM s JOIN rw ON {join_on}),
g1 AS (SELECT *, CASE WHEN b0 > 1 AND v < lo + (b0 - 1) * w THEN b0 - 1 ELSE b0 END AS b1 FROM g),
g2 AS (SELECT *, CASE WHEN b1 < 30 AND v >= lo + b1 * w THEN b1 + 1 ELSE b1 END AS Bin FROM g1),
c AS (SELECT run_id, CLV_Segment, Bin, count(*) AS cnt FROM g2 GROUP BY ALL),
present AS (SELECT DISTINCT s.run_id, s.CLV_Segment, lo, w FROM s JOIN rw ON {join_on}),
grid AS (SELECT *, unnest(range(1, 31)) AS Bin FROM present)
SELECT grid.run_id, grid.CLV_Segment, CAST(grid.Bin AS INT) AS Bin, lo + (grid.Bin - 1) * w AS BinLow,
       lo + grid.Bin * w AS BinHigh, coalesce(cnt, 0) AS Count
FROM grid LEFT JOIN c ON c.run_id = grid.run_id AND c.CLV_Segment = grid.CLV_Segment AND c.Bin = grid.Bin
"""


# Thirty equal-width bins over each tier's own range, per run.
SEGMENT_HISTOGRAM_LOCAL = _histogram("run_id, CLV_Segment", "s.run_id = rw.run_id AND s.CLV_Segment = rw.CLV_Segment")

# Thirty equal-width bins over each run's range, counted per tier.
SEGMENT_HISTOGRAM_SHARED = _histogram("run_id", "s.run_id = rw.run_id")

# Customers moving between tiers from each run to the next, all nine pairs.
TIER_MIGRATION = f"""
WITH s AS ({PERCENTILE_SEGMENTS}),
runs AS (SELECT run_id, lag(run_id) OVER (ORDER BY run_id) AS PreviousRun FROM (SELECT DISTINCT run_id FROM s) x),
pairs AS (SELECT * FROM runs WHERE PreviousRun IS NOT NULL),
tiers AS (SELECT * FROM (VALUES ('High Value'), ('Medium Value'), ('Low Value')) t(seg)),
moves AS (
  SELECT cur.run_id, prev.CLV_Segment AS FromSegment, cur.CLV_Segment AS ToSegment, count(*) AS cnt
  FROM s cur JOIN pairs p ON cur.run_id = p.run_id
  JOIN s prev ON prev.run_id = p.PreviousRun AND prev.CustomerID = cur.CustomerID
  GROUP BY ALL)
SELECT p.run_id, p.PreviousRun, f.seg AS FromSegment, t.seg AS ToSegment, coalesce(cnt, 0) AS Count
FROM pairs p CROSS JOIN tiers f CROSS JOIN tiers t
LEFT JOIN moves m ON m.run_id = p.run_id AND m.FromSegment = f.seg AND m.ToSegment = t.seg
"""

# Actual cleaned spend of the customers in each tier of the newest run.
TIER_REVENUE_FROM_LINES = f"""
WITH s AS (SELECT * FROM ({PERCENTILE_SEGMENTS}) x WHERE run_id = (SELECT max(run_id) FROM value_scores)),
b AS (SELECT CustomerID, count(*) AS n, sum(CAST(TotalAmount AS DECIMAL(38,10))) AS rev
      FROM ({CLEAN_INVOICE_LINES}) c GROUP BY CustomerID)
SELECT CLV_Segment, count(*) AS Customers, count(b.CustomerID) AS Buyers, coalesce(sum(n), 0) AS Lines,
       coalesce(CAST(sum(rev) AS DOUBLE), 0.0) AS Revenue
FROM s LEFT JOIN b ON CAST(s.CustomerID AS VARCHAR) = b.CustomerID
GROUP BY CLV_Segment
"""

# Rounded tier summary of the newest run.
EXPORT_TIER_REPORT = f"""
WITH s AS (SELECT * FROM ({PERCENTILE_SEGMENTS}) x WHERE run_id = (SELECT max(run_id) FROM value_scores))
SELECT CLV_Segment, count(Predicted_CLV) AS count,
       round_even({_SUM} / count(Predicted_CLV) * 100.0, 0) / 100.0 AS mean,
       round_even(quantile_cont(Predicted_CLV, 0.5) * 100.0, 0) / 100.0 AS median,
       round_even(stddev_samp(Predicted_CLV) * 100.0, 0) / 100.0 AS std,
       round_even(min(Predicted_CLV) * 100.0, 0) / 100.0 AS min,
       round_even(max(Predicted_CLV) * 100.0, 0) / 100.0 AS max,
       round_even({_SUM} * 100.0, 0) / 100.0 AS sum
FROM s GROUP BY CLV_Segment
"""

# Value and tier of each customer in two consecutive runs.
CUSTOMER_VALUE_DRIFT = f"""
WITH s AS ({PERCENTILE_SEGMENTS}),
runs AS (SELECT run_id, lag(run_id) OVER (ORDER BY run_id) AS PreviousRun FROM (SELECT DISTINCT run_id FROM s) x)
SELECT s.run_id, PreviousRun, s.CustomerID, p.Predicted_CLV AS PreviousCLV, s.Predicted_CLV,
       s.Predicted_CLV - p.Predicted_CLV AS Change, p.CLV_Segment AS FromSegment, s.CLV_Segment AS ToSegment,
       coalesce(s.Predicted_CLV < p.Predicted_CLV, false) AS Falling
FROM s JOIN runs ON runs.run_id = s.run_id JOIN s p ON p.run_id = PreviousRun AND p.CustomerID = s.CustomerID
"""

# Each run's predictions against the spend until the next run.
BACKTEST_SCORING_RUNS = f"""
WITH s AS ({PERCENTILE_SEGMENTS}),
runs AS (SELECT run_id, strptime(run_id, '%Y%m%d_%H%M%S') AS a, lead(strptime(run_id, '%Y%m%d_%H%M%S')) OVER (ORDER BY run_id) AS b
         FROM (SELECT DISTINCT run_id FROM s) x),
spend AS (SELECT run_id, CustomerID, round(CAST(sum(CAST(TotalAmount AS DECIMAL(38,10))) AS DOUBLE), 2) AS Spend
          FROM ({CLEAN_INVOICE_LINES}) c JOIN runs ON InvoiceDate >= a AND (b IS NULL OR InvoiceDate < b) GROUP BY ALL),
j AS (SELECT s.run_id, CLV_Segment, Predicted_CLV, spend.Spend IS NOT NULL AS bought, coalesce(spend.Spend, 0) AS Spend
      FROM s LEFT JOIN spend ON spend.run_id = s.run_id AND spend.CustomerID = CAST(s.CustomerID AS VARCHAR)
      WHERE Predicted_CLV IS NOT NULL),
r AS (SELECT *, rank() OVER (PARTITION BY run_id ORDER BY Predicted_CLV) + count(*) OVER (PARTITION BY run_id, Predicted_CLV) / 2 AS rp,
             rank() OVER (PARTITION BY run_id ORDER BY Spend) + count(*) OVER (PARTITION BY run_id, Spend) / 2 AS rs FROM j)
SELECT run_id, count(*) AS Customers, count(*) FILTER (bought) AS Buyers,
       CAST(sum(CAST(Spend AS DECIMAL(38,10))) AS DOUBLE) AS Revenue,
       100 * sum(CASE WHEN CLV_Segment = 'High Value' THEN Spend ELSE 0 END) / nullif(sum(Spend), 0) AS HighValuePct,
       CASE WHEN min(rp) < max(rp) AND min(rs) < max(rs) THEN corr(rp, rs) END AS RankCorrelation
FROM r GROUP BY run_id
"""
