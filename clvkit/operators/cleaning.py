"""Validation and cleaning of landed invoice lines.

Five rules run in a fixed order and every line is charged to the first rule it
fails:

1. ``cancelled``       - the invoice starts with a capital ``C`` (NULL and
   lower-case ``c`` invoices stay);
2. ``null_customer``   - the normalised customer id is missing;
3. ``invalid_date``    - the invoice time is not a real time in an accepted
   layout;
4. ``invalid_numeric`` - quantity or price is not a plain decimal;
5. ``non_positive``    - quantity or price is zero or negative.

One ``Reason`` expression drives the cleaned table, the quarantine table and the
audit counts, so the three always agree.  All of it is row-local (no shuffle)
except the audit, a single global aggregate with map-side partial counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clvkit.functions import (
    invoice_time,
    is_cancelled,
    normalise_customer_id,
    plain_decimal,
)
from clvkit.sources.schemas import LINE_META_COLUMNS, LINE_TEXT_COLUMNS
from clvkit.sources.tables import require_line_columns

REASONS = ("cancelled", "null_customer", "invalid_date", "invalid_numeric", "non_positive")
AUDIT_COLUMNS = ("Cancelled", "NullCustomer", "InvalidDate", "InvalidNumeric", "NonPositive")

CLEAN_COLUMNS = (
    "Invoice",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "Price",
    "CustomerID",
    "Country",
    "TotalAmount",
)


def annotate_lines(lines: DataFrame) -> DataFrame:
    """Add the parsed columns and ``Reason`` (NULL for a line that is kept).

    The raw columns are kept unchanged; parsed values are in ``_cid``,
    ``_ts``, ``_qty`` and ``_price``.  They pass through ``inline``, so that a
    later filter on ``Reason`` reuses them instead of parsing the text again.
    """
    require_line_columns(lines)
    parsed = lines.select(
        "*",
        F.inline(F.array(F.struct(
            normalise_customer_id(F.col("customer_id")).alias("_cid"),
            invoice_time(F.col("invoice_date")).alias("_ts"),
            plain_decimal(F.col("quantity")).alias("_qty"),
            plain_decimal(F.col("price")).alias("_price"),
        ))),
    )
    reason = (
        F.when(is_cancelled(F.col("invoice")), F.lit(REASONS[0]))
        .when(F.col("_cid").isNull(), F.lit(REASONS[1]))
        .when(F.col("_ts").isNull(), F.lit(REASONS[2]))
        .when(F.col("_qty").isNull() | F.col("_price").isNull(), F.lit(REASONS[3]))
        .when((F.col("_qty") <= 0) | (F.col("_price") <= 0), F.lit(REASONS[4]))
    )
    return parsed.withColumn("Reason", reason)


def cleaned_from_annotated(annotated: DataFrame, keep_landing: bool = False) -> DataFrame:
    """Kept lines in the cleaned layout, with ``TotalAmount = Quantity x Price``."""
    cols = [
        F.col("invoice").alias("Invoice"),
        F.col("stock_code").alias("StockCode"),
        F.col("description").alias("Description"),
        F.col("_qty").alias("Quantity"),
        F.col("_ts").alias("InvoiceDate"),
        F.col("_price").alias("Price"),
        F.col("_cid").alias("CustomerID"),
        F.col("country").alias("Country"),
        (F.col("_qty") * F.col("_price")).alias("TotalAmount"),
    ]
    if keep_landing:
        cols += [F.col(c) for c in LINE_META_COLUMNS]
    return annotated.where(F.col("Reason").isNull()).select(*cols)


def quarantined_from_annotated(annotated: DataFrame) -> DataFrame:
    """Removed lines exactly as landed, with the first rule they failed."""
    return annotated.where(F.col("Reason").isNotNull()).select(
        *LINE_TEXT_COLUMNS, *LINE_META_COLUMNS, "Reason"
    )


def clean_lines(lines: DataFrame, keep_landing: bool = False) -> DataFrame:
    """Cleaned invoice lines: one row per kept input line, repeats kept."""
    return cleaned_from_annotated(annotate_lines(lines), keep_landing)


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Every removed input line, unchanged, with ``Reason``."""
    return quarantined_from_annotated(annotate_lines(lines))


def audit_aggregates(reason_col: str = "Reason"):
    """Aggregate expressions counting lines per first-failed rule."""
    reason = F.col(reason_col)
    aggs = [F.count(F.lit(1)).alias("InputRows")]
    aggs += [F.count_if(reason == r).alias(name) for r, name in zip(REASONS, AUDIT_COLUMNS)]
    aggs.append(F.count_if(reason.isNull()).alias("Kept"))
    return aggs


def finish_audit(counts: DataFrame) -> DataFrame:
    """Add ``RetentionPct`` to a one-row frame of audit counts."""
    return counts.select(
        *[F.col(c).cast("bigint").alias(c) for c in ("InputRows", *AUDIT_COLUMNS, "Kept")],
        (F.try_divide(F.col("Kept").cast("double"), F.col("InputRows")) * F.lit(100.0)).alias(
            "RetentionPct"
        ),
    )


def cleaning_audit(lines: DataFrame) -> DataFrame:
    """One row: input lines, lines removed by each rule, lines kept, retention %."""
    return finish_audit(annotate_lines(lines).agg(*audit_aggregates()))


def rows_left_after_rules(reason_col: str = "Reason") -> dict[str, Column]:
    """Conditions for a line to be left before any rule and after each of the first four."""
    reason = F.col(reason_col)
    names = ("raw", "not_cancelled", "identified", "dated", "numeric")
    return {name: reason.isNull() | reason.isin(*REASONS[k:]) for k, name in enumerate(names)}


def require_rows(df: DataFrame, what: str = "cleaned invoice lines") -> None:
    """Fail when ``df`` is empty: nothing downstream is meaningful then."""
    if df.isEmpty():
        raise ValueError(f"no rows left in {what}")
