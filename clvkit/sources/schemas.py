"""Declared schemas of the stored tables and the column names jobs bind to."""

from __future__ import annotations

from pyspark.sql import types as T

# Business columns of a landed invoice line, all kept as text.
LINE_TEXT_COLUMNS = (
    "invoice",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "price",
    "customer_id",
    "country",
)
# Landing metadata carried with every line.
LINE_META_COLUMNS = ("source_file", "ingested_at")

INVOICE_LINES = T.StructType(
    [T.StructField(c, T.StringType()) for c in LINE_TEXT_COLUMNS]
    + [
        T.StructField("source_file", T.StringType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

# Header of a raw retail CSV export, in file order, and the landed name of each.
CSV_HEADER = (
    ("Invoice", "invoice"),
    ("StockCode", "stock_code"),
    ("Description", "description"),
    ("Quantity", "quantity"),
    ("InvoiceDate", "invoice_date"),
    ("Price", "price"),
    ("Customer ID", "customer_id"),
    ("Country", "country"),
)

# The ten customer features of an extract, in candidate order.
SNAPSHOT_FEATURES = (
    "total_purchase_amount",
    "avg_order_value",
    "total_transactions",
    "number_of_orders",
    "recency",
    "tenure",
    "frequency",
    "avg_days_between_orders",
    "total_orders_per_tenure",
    "monetary_value",
)

CUSTOMER_SNAPSHOTS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("as_of", T.DateType()),
        T.StructField("total_purchase_amount", T.DoubleType()),
        T.StructField("avg_order_value", T.DoubleType()),
        T.StructField("total_transactions", T.LongType()),
        T.StructField("number_of_orders", T.LongType()),
        T.StructField("recency", T.DoubleType()),
        T.StructField("tenure", T.DoubleType()),
        T.StructField("frequency", T.DoubleType()),
        T.StructField("avg_days_between_orders", T.DoubleType()),
        T.StructField("total_orders_per_tenure", T.DoubleType()),
        T.StructField("monetary_value", T.DoubleType()),
        T.StructField("source_system", T.StringType()),
        T.StructField("extracted_at", T.TimestampNTZType()),
    ]
)

VALUE_SCORES = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("scored_at", T.TimestampNTZType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("predicted_clv", T.DoubleType()),
    ]
)

SEGMENT_PLAYBOOK = T.StructType(
    [
        T.StructField("segment", T.StringType()),
        T.StructField("priority", T.IntegerType()),
        T.StructField("description", T.StringType()),
        T.StructField("actions", T.ArrayType(T.StringType())),
    ]
)

INVOICE_CSV = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("content", T.BinaryType()),
    ]
)

TABLE_SCHEMAS = {
    "invoice_csv": INVOICE_CSV,
    "invoice_lines": INVOICE_LINES,
    "customer_snapshots": CUSTOMER_SNAPSHOTS,
    "value_scores": VALUE_SCORES,
    "segment_playbook": SEGMENT_PLAYBOOK,
}

# Customer-level feature names produced from invoice lines.
CUSTOMER_FEATURES = (
    "TotalPurchaseAmount",
    "AvgOrderValue",
    "TotalTransactions",
    "NumberOfOrders",
    "Recency",
    "Tenure",
    "Frequency",
    "AvgDaysBetweenOrders",
    "MonetaryValue",
)
# Seven candidates scored by the feature selection stage.
FS7 = (
    "TotalPurchaseAmount",
    "AvgOrderValue",
    "TotalTransactions",
    "NumberOfOrders",
    "Recency",
    "Tenure",
    "Frequency",
)
# Ten candidates of the one-run pipeline.
FS10 = FS7 + ("AvgDaysBetweenOrders", "TotalOrdersPerTenure", "MonetaryValue")
# Five fixed modelling features.
FS5 = ("TotalPurchaseAmount", "AvgOrderValue", "NumberOfOrders", "Recency", "Frequency")

# Customer-feature name -> extract column name.
FEATURE_TO_SNAPSHOT = dict(zip(FS10, SNAPSHOT_FEATURES))

TIERS = ("High Value", "Medium Value", "Low Value")
