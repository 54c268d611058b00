"""DuckDB statements of the reports on customers over time."""

from clvkit.plans.lines_sql import ANNOTATED_LINES, BUILD_CUSTOMER_FEATURES, CLEAN_INVOICE_LINES, LABEL_CUSTOMERS
from clvkit.plans.scoring_sql import RUN_SCORES

# The first five customers, ids of digits first and by size.
PREVIEW_CUSTOMERS = f"""
SELECT CustomerID, round_even(TotalPurchaseAmount, 2) AS TotalPurchaseAmount, round_even(AvgOrderValue, 2) AS AvgOrderValue,
       NumberOfOrders, Recency, Tenure
FROM ({BUILD_CUSTOMER_FEATURES}) c
ORDER BY NOT regexp_full_match(CustomerID, '[0-9]+'), CASE WHEN regexp_full_match(CustomerID, '[0-9]+') THEN CAST(CustomerID AS HUGEINT) END,
         CustomerID LIMIT 5
"""

# Revenue, lines and distinct customers by country, month and tier, and every subtotal.
REVENUE_SUBTOTALS = f"""
WITH l AS ({LABEL_CUSTOMERS}),
th AS (SELECT quantile_cont(CLV, 0.3) AS lo, quantile_cont(CLV, 0.8) AS hi FROM l),
t AS (SELECT CustomerID, CASE WHEN CLV >= hi THEN 'High Value' WHEN CLV >= lo THEN 'Medium Value' ELSE 'Low Value' END AS Segment FROM l, th),
s AS (SELECT Country, CAST(date_trunc('month', InvoiceDate) AS DATE) AS "Month", Segment, CustomerID, TotalAmount
      FROM ({CLEAN_INVOICE_LINES}) c JOIN t USING (CustomerID))
SELECT concat_ws(',', CASE WHEN grouping(Country) = 0 THEN 'Country' END, CASE WHEN grouping("Month") = 0 THEN 'Month' END,
                 CASE WHEN grouping(Segment) = 0 THEN 'Segment' END) AS GroupedBy,
       Country, "Month", Segment, CAST(sum(CAST(TotalAmount AS DECIMAL(38,10))) AS DOUBLE) AS Revenue, count(*) AS Lines,
       count(DISTINCT CustomerID) AS Customers
FROM s GROUP BY CUBE (Country, "Month", Segment)
"""

# Retention and value of customers by the month of their first purchase.
COHORT_VALUE = f"""
WITH c AS (SELECT CustomerID, CAST(date_trunc('month', InvoiceDate) AS DATE) AS m, TotalAmount FROM ({CLEAN_INVOICE_LINES}) x),
f AS (SELECT CustomerID, min(m) AS cohort FROM c GROUP BY CustomerID),
a AS (SELECT cohort, date_diff('month', cohort, m) AS n, count(DISTINCT CustomerID) AS active, sum(CAST(TotalAmount AS DECIMAL(38,10))) AS revenue
      FROM c JOIN f USING (CustomerID) GROUP BY ALL),
g AS (SELECT cohort, count(*) AS customers, unnest(range(0, date_diff('month', cohort, (SELECT max(m) FROM c)) + 1)) AS n FROM f GROUP BY cohort)
SELECT cohort AS Cohort, n AS MonthNumber, customers AS Customers, coalesce(active, 0) AS Active,
       coalesce(active, 0) / customers * 100 AS RetentionPct, coalesce(CAST(revenue AS DOUBLE), 0) AS Revenue,
       CAST(sum(revenue) OVER (PARTITION BY cohort ORDER BY n) AS DOUBLE) / customers AS ValuePerCustomer
FROM g LEFT JOIN a USING (cohort, n)
"""

_KNOWN = {c: f"CASE WHEN CAST({c} AS VARCHAR) NOT IN ('nan', '-nan') THEN {c} END" for c in ("avg_order_value", "tenure", "recency")}

# Every run's score with the best extract made by the time of the score.
TRACE_SCORES_TO_FEATURES = f"""
WITH p AS (
  SELECT r.run_id, r.CustomerID, r.scored_at, r.Predicted_CLV, s.as_of, s.extracted_at, {_KNOWN["avg_order_value"]} AS aov,
         number_of_orders AS orders, {_KNOWN["tenure"]} AS tenure, {_KNOWN["recency"]} AS recency,
         row_number() OVER (PARTITION BY r.run_id, r.CustomerID
           ORDER BY s.as_of DESC NULLS LAST, s.extracted_at DESC NULLS LAST, {_KNOWN["avg_order_value"]} DESC NULLS LAST) AS rn
  FROM ({RUN_SCORES}) r LEFT JOIN customer_snapshots s ON s.customer_id = r.CustomerID AND s.extracted_at <= r.scored_at),
k AS (SELECT *, aov * orders * (tenure / CASE WHEN recency = 0 THEN 1.0 ELSE recency END) AS c FROM p WHERE rn = 1)
SELECT run_id, CustomerID, scored_at, Predicted_CLV, as_of, extracted_at,
       CASE WHEN isfinite(c) THEN c END AS KnownCLV, Predicted_CLV - CASE WHEN isfinite(c) THEN c END AS Error
FROM k
"""

# Products that share at least one in a thousand baskets.
RELATED_PRODUCTS = f"""
WITH s AS (SELECT DISTINCT Invoice, StockCode FROM ({CLEAN_INVOICE_LINES}) c WHERE Invoice IS NOT NULL),
n AS (SELECT count(DISTINCT Invoice) AS n FROM s),
k AS (SELECT StockCode, count(*) AS own FROM s WHERE StockCode IS NOT NULL GROUP BY StockCode),
p AS (SELECT a.StockCode AS x, b.StockCode AS y, count(*) AS m FROM s a JOIN s b ON a.Invoice = b.Invoice AND a.StockCode <> b.StockCode GROUP BY ALL)
SELECT x AS StockCode, y AS RelatedCode, m AS Baskets, m / k1.own AS Confidence, m / k1.own / (k2.own / n) AS Lift
FROM p, n JOIN k k1 ON k1.StockCode = x JOIN k k2 ON k2.StockCode = y WHERE m * 1000 >= n
"""

# Spend net of returns; each return takes back earlier units of its product that are still sold.
NET_CUSTOMER_VALUE = f"""
WITH a AS ({ANNOTATED_LINES}),
m AS (SELECT _cid AS c, stock_code AS s, _ts AS t, CASE WHEN _qty < 0 THEN _price END AS refund, _qty AS u, _price AS p
      FROM a WHERE Reason IS NULL OR (Reason = 'cancelled' AND _cid IS NOT NULL AND _ts IS NOT NULL AND _qty < 0 AND _price > 0)),
r AS (SELECT *, row_number() OVER (PARTITION BY c, s ORDER BY t, refund DESC NULLS FIRST) AS n FROM m),
l AS (SELECT *, sum(CASE WHEN s IS NULL AND u > 0 THEN 0 ELSE u END) OVER (PARTITION BY c, s ORDER BY n) AS level FROM r),
d AS (SELECT *, least(0, min(level) OVER (PARTITION BY c, s ORDER BY n)) AS missing FROM l),
x AS (SELECT *, coalesce(lag(missing) OVER (PARTITION BY c, s ORDER BY n), 0) - missing AS unmatched FROM d),
g AS (SELECT c, sum(CASE WHEN u > 0 THEN CAST(u * p AS DECIMAL(38,10)) END) AS gross,
             coalesce(sum(CASE WHEN u < 0 THEN CAST((-u - unmatched) * p AS DECIMAL(38,10)) END), 0) AS returned,
             coalesce(sum(CASE WHEN u < 0 THEN CAST(unmatched * p AS DECIMAL(38,10)) END), 0) AS unmatched FROM x GROUP BY c)
SELECT c AS CustomerID, CAST(round(gross, 2) AS DOUBLE) AS GrossSpend, CAST(round(returned, 2) AS DOUBLE) AS Returned,
       CAST(round(unmatched, 2) AS DOUBLE) AS Unmatched, CAST(round(gross - returned, 2) AS DOUBLE) AS NetSpend
FROM g WHERE gross IS NOT NULL
"""

# Revenue of lines that landed within seven days, per hour of sale.
HOURLY_REVENUE = f"""
SELECT date_trunc('hour', _ts) AS "Hour", count(*) AS Lines, CAST(sum(CAST(_qty * _price AS DECIMAL(38,10))) AS DOUBLE) AS Revenue
FROM ({ANNOTATED_LINES}) a WHERE Reason IS NULL AND ingested_at <= _ts + INTERVAL 7 DAY GROUP BY ALL
"""

# Customers silent for longer than their usual gap between orders.
LAPSED_CUSTOMERS = f"""
WITH t AS (SELECT CustomerID, max(InvoiceDate) AS LastPurchase FROM ({CLEAN_INVOICE_LINES}) c GROUP BY CustomerID)
SELECT CustomerID, LastPurchase, Recency AS SilentDays, AvgDaysBetweenOrders AS UsualGap, Recency / AvgDaysBetweenOrders AS Overdue,
       TotalPurchaseAmount
FROM ({BUILD_CUSTOMER_FEATURES}) f JOIN t USING (CustomerID) WHERE NumberOfOrders >= 2 AND Recency > AvgDaysBetweenOrders
"""
