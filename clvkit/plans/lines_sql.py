"""DuckDB statements of the line-based jobs, over a view ``invoice_lines``.

They restate, in plain SQL, what the Spark jobs in ``lines`` compute, and the
tests compare the two.  Day counts are floored elapsed days and money is summed
as DECIMAL(38,10), as in the jobs.
"""

# Every landed line with its parsed values and the first cleaning rule it fails.
ANNOTATED_LINES = r"""
WITH src AS (
  SELECT *, trim(invoice_date) AS _d, trim(quantity) AS _tq, trim(price) AS _tp,
         regexp_replace(trim(customer_id), '\.0$', '') AS _c0
  FROM invoice_lines
), parsed AS (
  SELECT *,
    CASE WHEN _c0 IN ('', 'NA') THEN NULL ELSE _c0 END AS _cid,
    CASE
      WHEN regexp_full_match(_d, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
        THEN CASE WHEN CAST(substr(_d, 12, 2) AS INT) < 24 AND CAST(substr(_d, 15, 2) AS INT) < 60
                       AND CAST(substr(_d, 18, 2) AS INT) < 60
                  THEN try(make_timestamp(CAST(substr(_d, 1, 4) AS BIGINT), CAST(substr(_d, 6, 2) AS BIGINT),
                                          CAST(substr(_d, 9, 2) AS BIGINT), CAST(substr(_d, 12, 2) AS BIGINT),
                                          CAST(substr(_d, 15, 2) AS BIGINT), CAST(substr(_d, 18, 2) AS DOUBLE))) END
      WHEN regexp_full_match(_d, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
        THEN CASE WHEN CAST(split_part(split_part(_d, ' ', 2), ':', 1) AS INT) < 24
                       AND CAST(split_part(split_part(_d, ' ', 2), ':', 2) AS INT) < 60
                  THEN try(make_timestamp(CAST(substr(split_part(_d, '/', 3), 1, 4) AS BIGINT),
                                          CAST(split_part(_d, '/', 1) AS BIGINT), CAST(split_part(_d, '/', 2) AS BIGINT),
                                          CAST(split_part(split_part(_d, ' ', 2), ':', 1) AS BIGINT),
                                          CAST(split_part(split_part(_d, ' ', 2), ':', 2) AS BIGINT), 0.0)) END
    END AS _ts,
    CASE WHEN regexp_full_match(_tq, '-?[0-9]+(\.[0-9]+)?') THEN CAST(_tq AS DOUBLE) END AS _qty,
    CASE WHEN regexp_full_match(_tp, '-?[0-9]+(\.[0-9]+)?') THEN CAST(_tp AS DOUBLE) END AS _price
  FROM src
)
SELECT *,
  CASE WHEN starts_with(invoice, 'C') THEN 'cancelled'
       WHEN _cid IS NULL THEN 'null_customer'
       WHEN _ts IS NULL THEN 'invalid_date'
       WHEN _qty IS NULL OR _price IS NULL THEN 'invalid_numeric'
       WHEN _qty <= 0 OR _price <= 0 THEN 'non_positive' END AS Reason
FROM parsed
"""

# Cleaned lines with their amounts.
CLEAN_INVOICE_LINES = f"""
SELECT invoice AS Invoice, stock_code AS StockCode, description AS Description, _qty AS Quantity,
       _ts AS InvoiceDate, _price AS Price, _cid AS CustomerID, country AS Country, _qty * _price AS TotalAmount
FROM ({ANNOTATED_LINES}) a WHERE Reason IS NULL
"""

# Cleaned lines with their landing columns, as ingested incrementally.
INGESTED_LINES = f"""
SELECT invoice AS Invoice, stock_code AS StockCode, description AS Description, _qty AS Quantity,
       _ts AS InvoiceDate, _price AS Price, _cid AS CustomerID, country AS Country, _qty * _price AS TotalAmount,
       source_file, ingested_at
FROM ({ANNOTATED_LINES}) a WHERE Reason IS NULL
"""

# Lines removed by cleaning, as landed, with the first rule failed.
QUARANTINE_INVALID_LINES = f"""
SELECT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country,
       source_file, ingested_at, Reason
FROM ({ANNOTATED_LINES}) a WHERE Reason IS NOT NULL
"""

# Lines removed per rule, lines kept and the retention rate.
CLEANING_AUDIT = f"""
SELECT count(*) AS InputRows,
       count_if(Reason = 'cancelled') AS Cancelled, count_if(Reason = 'null_customer') AS NullCustomer,
       count_if(Reason = 'invalid_date') AS InvalidDate, count_if(Reason = 'invalid_numeric') AS InvalidNumeric,
       count_if(Reason = 'non_positive') AS NonPositive, count_if(Reason IS NULL) AS Kept,
       count_if(Reason IS NULL) / count(*) * 100.0 AS RetentionPct
FROM ({ANNOTATED_LINES}) a
"""

# Date range, distinct counts, line count and revenue of cleaned lines.
DATASET_OVERVIEW = f"""
SELECT min(InvoiceDate) AS FirstDate, max(InvoiceDate) AS LastDate, count(DISTINCT CustomerID) AS Customers,
       count(DISTINCT Invoice) AS Invoices, count(DISTINCT StockCode) AS Products,
       count(DISTINCT Country) AS Countries, count(*) AS Lines,
       CAST(sum(CAST(TotalAmount AS DECIMAL(38,10))) AS DOUBLE) AS Revenue
FROM ({CLEAN_INVOICE_LINES}) c
"""

# One row per customer with recency, frequency and monetary features.
BUILD_CUSTOMER_FEATURES = f"""
WITH per_invoice AS (
  SELECT CustomerID, Invoice, sum(CAST(TotalAmount AS DECIMAL(38,10))) AS amount, count(*) AS n,
         min(InvoiceDate) AS first_t, max(InvoiceDate) AS last_t
  FROM ({CLEAN_INVOICE_LINES}) c GROUP BY CustomerID, Invoice
), cust AS (
  SELECT CustomerID, CAST(sum(amount) AS DOUBLE) AS spend, sum(n) AS lines, count(Invoice) AS orders,
         min(first_t) AS first_t, max(last_t) AS last_t
  FROM per_invoice GROUP BY CustomerID
), ref AS (SELECT max(last_t) AS r FROM cust)
SELECT CustomerID, spend AS TotalPurchaseAmount, spend / lines AS AvgOrderValue,
       CAST(lines AS BIGINT) AS TotalTransactions, orders AS NumberOfOrders,
       (epoch_us(r) - epoch_us(last_t)) // 86400000000 AS Recency,
       (epoch_us(last_t) - epoch_us(first_t)) // 86400000000 + 1 AS Tenure,
       orders / ((epoch_us(last_t) - epoch_us(first_t)) // 86400000000 + 1) AS Frequency,
       ((epoch_us(last_t) - epoch_us(first_t)) // 86400000000 + 1) / greatest(orders, 1) AS AvgDaysBetweenOrders,
       spend AS MonetaryValue
FROM cust, ref
"""

# Customer features with the formula value label (infinities replaced by the median).
LABEL_CUSTOMERS = f"""
WITH f AS ({BUILD_CUSTOMER_FEATURES}),
l AS (
  SELECT *, CASE WHEN Recency = 0 THEN 1 ELSE Recency END AS RecencyAdjusted FROM f
), c AS (
  SELECT *, AvgOrderValue * NumberOfOrders * (Tenure / RecencyAdjusted) AS raw_clv FROM l
)
SELECT CustomerID, TotalPurchaseAmount, AvgOrderValue, TotalTransactions, NumberOfOrders, Recency, Tenure,
       Frequency, AvgDaysBetweenOrders, MonetaryValue, RecencyAdjusted,
       CASE WHEN isinf(raw_clv) THEN (SELECT median(raw_clv) FROM c WHERE NOT (CAST(raw_clv AS VARCHAR) IN ('nan', '-nan'))) ELSE raw_clv END AS CLV
FROM c
"""

# The labelled customers with the ten-feature candidate set.
ENGINEER_CLV_FEATURES = f"""
SELECT CustomerID, TotalPurchaseAmount, AvgOrderValue, TotalTransactions, NumberOfOrders, Recency, Tenure,
       Frequency, AvgDaysBetweenOrders, NumberOfOrders / (Tenure / 365.25) AS TotalOrdersPerTenure,
       MonetaryValue, CLV
FROM ({LABEL_CUSTOMERS}) l
"""

# Customer count, mean and median spend, and mean features.
CUSTOMER_SUMMARY = f"""
SELECT count(*) AS Customers,
       CAST(sum(CAST(TotalPurchaseAmount AS DECIMAL(38,10))) AS DOUBLE) / count(*) AS MeanSpend,
       quantile_cont(TotalPurchaseAmount, 0.5) AS MedianSpend, avg(AvgOrderValue) AS MeanOrderValue,
       avg(NumberOfOrders) AS MeanOrders, avg(Recency) AS MeanRecency, avg(Tenure) AS MeanTenure,
       avg(Frequency) AS MeanFrequency
FROM ({BUILD_CUSTOMER_FEATURES}) f
"""

# Exact interpolated quartiles of spend, orders, recency and tenure.
METRIC_QUARTILES = f"""
WITH f AS ({BUILD_CUSTOMER_FEATURES}),
long AS (
  SELECT 'TotalPurchaseAmount' AS Metric, TotalPurchaseAmount::DOUBLE AS v FROM f
  UNION ALL SELECT 'NumberOfOrders', NumberOfOrders::DOUBLE FROM f
  UNION ALL SELECT 'Recency', Recency::DOUBLE FROM f
  UNION ALL SELECT 'Tenure', Tenure::DOUBLE FROM f
)
SELECT Metric, quantile_cont(v, 0.25) AS Q1, quantile_cont(v, 0.5) AS Median, quantile_cont(v, 0.75) AS Q3
FROM long GROUP BY Metric
"""

# Customers per value tier and each tier's share of value.
TIER_SHARE_FROM_LINES = f"""
WITH l AS ({LABEL_CUSTOMERS}),
th AS (SELECT quantile_cont(CLV, 0.3) AS lo, quantile_cont(CLV, 0.8) AS hi FROM l),
t AS (
  SELECT CLV, CASE WHEN CLV >= hi THEN 'High Value' WHEN CLV >= lo THEN 'Medium Value' ELSE 'Low Value' END AS Segment
  FROM l, th
), tot AS (SELECT count(*) AS n, CAST(sum(CAST(CLV AS DECIMAL(38,10))) AS DOUBLE) AS s FROM t)
SELECT Segment, count(*) AS Customer_Count, count(*) / any_value(n) * 100.0 AS Percentage_of_Total,
       CAST(sum(CAST(CLV AS DECIMAL(38,10))) AS DOUBLE) / count(CLV) AS Avg_CLV,
       CAST(sum(CAST(CLV AS DECIMAL(38,10))) AS DOUBLE) AS Total_CLV,
       CAST(sum(CAST(CLV AS DECIMAL(38,10))) AS DOUBLE) / any_value(s) * 100.0 AS CLV_Contribution
FROM t, tot GROUP BY Segment
"""

# Customer features as they stood at each quarter end of 2024.
CUSTOMER_FEATURES_AS_OF = f"""
WITH dates AS (SELECT CAST(d AS DATE) AS "AsOf", CAST(d AS DATE) + INTERVAL 1 DAY AS r
               FROM (VALUES ('2024-03-31'), ('2024-06-30'), ('2024-09-30'), ('2024-12-31')) t(d)),
cust AS (
  SELECT "AsOf", r, CustomerID, CAST(sum(CAST(TotalAmount AS DECIMAL(38,10))) AS DOUBLE) AS spend, count(*) AS lines,
         count(DISTINCT Invoice) AS orders, max(InvoiceDate) AS last_t,
         (epoch_us(max(InvoiceDate)) - epoch_us(min(InvoiceDate))) // 86400000000 + 1 AS tenure
  FROM ({CLEAN_INVOICE_LINES}) c JOIN dates ON InvoiceDate < r GROUP BY "AsOf", r, CustomerID)
SELECT "AsOf", CustomerID, spend AS TotalPurchaseAmount, spend / lines AS AvgOrderValue, lines AS TotalTransactions,
       orders AS NumberOfOrders, (epoch_us(r) - epoch_us(last_t)) // 86400000000 AS Recency, tenure AS Tenure,
       orders / tenure AS Frequency, tenure / greatest(orders, 1) AS AvgDaysBetweenOrders, spend AS MonetaryValue
FROM cust
"""
