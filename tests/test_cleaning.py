"""Parsing rules, the cleaning audit and customer features on hand-built lines."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from clvkit.functions import invoice_time, normalise_customer_id, plain_decimal
from clvkit.operators import cleaning, features, segments
from clvkit.plans import lines
from clvkit.sources.csv_exports import parse_exports
from clvkit.sources.tables import read_invoice_csv, read_invoice_lines

# A small invoice export with every kind of defect; the values are made up for the test.
DIRTY_CSV = """Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country
1001,A1,Mug,2,2011-01-01 23:00:00,5.0,1,France
1001,B2,"Café ""noir"", tin",1,2011-01-01 23:00:00,10.0,1,France
1002,A1,Mug,6,2011-01-02 01:00:00,5.0,1,France
1003,C3,Lamp,1,2011-01-01 12:00:00,40.0,2,Spain
1004,C3,Lamp,2,2011-01-11 12:00:00,40.0,2,Spain
1005,A1,Mug,4,2011-01-06 18:00:00,5.0,3,Spain
1005,A1,Mug,4,2011-01-06 18:00:00,5.0,3,Spain
C1006,A1,Mug,-2,2011-02-01 09:00:00,5.0,,France
1007,A1,Mug,1,2011-01-03 09:00:00,5.0,,France
1008,A1,Mug,1,not a date,5.0,2,Spain
1009,A1,Mug,x,2011-01-04 09:00:00,5.0,2,Spain
1010,A1,Mug,1,2011-01-04 09:00:00,NaN,2,Spain
1011,A1,Mug,1,2011-01-05 09:00:00,0,3,Spain
1012,A1,Mug,-3,2011-01-05 09:00:00,5.0,3,Spain
"""


@pytest.fixture(scope="module")
def dirty_lines(spark):
    folder = tempfile.mkdtemp(prefix="clvkit-csv-")
    path = os.path.join(folder, "export.csv")
    with open(path, "w", encoding="iso-8859-1") as fh:
        fh.write(DIRTY_CSV)
    return read_invoice_csv(spark, path)


def test_text_parsing(spark):
    rows = spark.createDataFrame(
        [("12/1/2010 8:26", "13085.0", "1,25"), ("2024-02-30 10:00:00", "NA", "NaN"),
         (" 2011-01-01 23:00:00 ", " 42 ", " 2 "), ("2024-01-01 24:00:00", "", "-1.50"),
         ("1/1/2024 10:60", None, "1."), (None, "7.0.0", "")],
        "d string, c string, q string",
    ).select(invoice_time(F.col("d")).alias("t"), normalise_customer_id(F.col("c")).alias("c"),
             plain_decimal(F.col("q")).alias("q")).collect()
    assert rows[0]["t"] == dt.datetime(2010, 12, 1, 8, 26) and rows[0]["c"] == "13085" and rows[0]["q"] is None
    assert rows[1]["t"] is None and rows[1]["c"] is None and rows[1]["q"] is None
    assert rows[2]["t"] == dt.datetime(2011, 1, 1, 23, 0) and rows[2]["c"] == "42" and rows[2]["q"] == 2.0
    assert rows[3]["t"] is None and rows[3]["c"] is None and rows[3]["q"] == -1.5
    assert rows[4]["t"] is None and rows[4]["c"] is None and rows[4]["q"] is None
    assert rows[5]["t"] is None and rows[5]["c"] == "7.0" and rows[5]["q"] is None


def test_audit_of_dirty_export(dirty_lines):
    a = cleaning.cleaning_audit(dirty_lines).first()
    assert (a.InputRows, a.Cancelled, a.NullCustomer, a.InvalidDate, a.InvalidNumeric, a.NonPositive, a.Kept) == (
        14, 1, 1, 1, 2, 2, 7)
    assert a.RetentionPct == pytest.approx(50.0)
    quarantined = cleaning.quarantine_lines(dirty_lines).count()
    assert quarantined + cleaning.clean_lines(dirty_lines).count() == 14


def test_features_and_tiers_of_dirty_export(dirty_lines):
    clean = cleaning.clean_lines(dirty_lines)
    lab = features.label_customers(features.customer_features(clean))
    got = {r.CustomerID: r for r in lab.collect()}
    assert got["1"].TotalPurchaseAmount == pytest.approx(50) and got["1"].AvgOrderValue == pytest.approx(50 / 3)
    assert (got["1"].TotalTransactions, got["1"].NumberOfOrders, got["1"].Recency, got["1"].Tenure) == (3, 2, 9, 1)
    assert (got["2"].Recency, got["2"].Tenure, got["2"].RecencyAdjusted) == (0, 11, 1)
    assert got["2"].CLV == pytest.approx(1320) and got["3"].CLV == pytest.approx(5)
    assert (got["3"].TotalTransactions, got["3"].Recency) == (2, 4)
    th = segments.segment_thresholds(lab, [], "CLV").first()
    assert th.LowThreshold == pytest.approx(4.481481, rel=1e-6) and th.HighThreshold == pytest.approx(794)
    tiers = {r.CustomerID: r.CLV_Segment for r in segments.percentile_segments(lab, [], "CLV").collect()}
    assert tiers == {"1": "Low Value", "2": "High Value", "3": "Medium Value"}


def test_missing_column_and_empty_input(spark, dirty_lines):
    with pytest.raises(ValueError):
        cleaning.annotate_lines(dirty_lines.drop("price"))
    with pytest.raises(ValueError):
        cleaning.require_rows(cleaning.clean_lines(dirty_lines.where("false")))
    with pytest.raises(FileNotFoundError):
        read_invoice_csv(spark, "/nonexistent/clvkit/export.csv")


def test_exports_stored_whole(spark):
    """Files made up for the test: the same records in three layouts, and files without records."""
    header = ["Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", "Customer ID", "Country"]
    records = [["1", "A", 'a "b", \\ \x85\nc\xa3 ', "2", "2024-01-01 10:00:00", " 1.5", "", "France"]] * 2 + [
        ["C2", "B", "", "-1", "not a date", "x", "7", "Spain"]]

    def layout(order, quoted, end, extra=False):
        def field(v):
            return '"' + v.replace('"', '""') + '"' if quoted or any(c in v for c in ',"\n') else v
        rows = [[r[k] for k in order] + ["s"] * extra for r in [header, *records]]
        return end.join(",".join(map(field, r)) for r in rows).encode("iso-8859-1")

    received = dt.datetime(2024, 3, 31, 2, 30)
    files = {
        "plain": layout(range(8), False, "\n"),
        "quoted": layout(range(8), True, "\r\n") + b"\r\n",
        "turned": layout(range(7, -1, -1), False, "\n", extra=True),
        "header only": ",".join(header).encode(),
        "other name": ",".join(header).replace("Customer ID", "CustomerID").encode() + b"\n1,2,3,4,5,6,7,8",
        "empty": b"",
    }
    table = spark.createDataFrame([(n, received, bytearray(c)) for n, c in files.items()],
                                  "file_name string, received_at timestamp_ntz, content binary")
    got = parse_exports(table).collect()
    want = sorted([tuple(v or None for v in r) for r in records], key=str)
    for name in ("plain", "quoted", "turned"):
        rows = [r for r in got if r.source_file == name]
        assert sorted([tuple(r)[:8] for r in rows], key=str) == want
        assert all(r.ingested_at == received and r.missing_columns is None for r in rows)
    refused = {r.source_file: r.missing_columns for r in got if r.missing_columns}
    assert refused == {"other name": ["Customer ID"], "empty": header}
    assert not [r for r in got if r.source_file == "header only"]


def test_landed_exports_of_stored_table(spark, sf0001):
    landed = lines.ingest_invoice_csv(spark, sf0001)
    audit = cleaning.cleaning_audit(landed).first()
    assert audit.InputRows == landed.count() > 0 and 0 < audit.Kept < audit.InputRows


def test_cleaning_parses_each_line_once(dirty_lines):
    plan = cleaning.clean_lines(dirty_lines)._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if "Filter" in line]
    assert filters and not any("RLIKE" in line for line in filters)


def test_line_breaks_in_quotes_stay_in_their_record(spark, tmp_path):
    header = "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country"
    for k in range(3):
        text = f'{header}\n1,a{k},"two\nlines, ""quoted"" £",2,2024-01-01 10:00:00,1.5,7,UK\n2,b{k},plain,1,2024-01-01 10:00:00,1,8,UK\n'
        (tmp_path / f"{k}.csv").write_bytes(text.encode("iso-8859-1"))
    found = read_invoice_csv(spark, str(tmp_path)).collect()
    assert sorted(r["stock_code"] for r in found) == ["a0", "a1", "a2", "b0", "b1", "b2"]
    assert {r["description"] for r in found} == {'two\nlines, "quoted" £', "plain"}


def test_a_missing_table_is_named(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="none"):
        read_invoice_lines(spark, f"file://{tmp_path}/none.parquet")
