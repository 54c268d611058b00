"""Streaming jobs: stopped and resumed over landing files, they equal the batch jobs."""

import datetime as dt
import glob
import os
import tempfile
import time

import pyarrow.parquet as pq
import pytest

from clvkit.operators import cleaning, features
from clvkit.operators.scores import current_order, current_scores
from clvkit.sources.schemas import TABLE_SCHEMAS
from clvkit.sources.tables import read_invoice_lines, read_scores
from clvkit.streaming import jobs
from clvkit.streaming.sources import table_stream
from tests.compare import assert_same_rows


def _land(src: str, folder: str, parts: list[int], pieces: int) -> None:
    """Write slices ``parts`` of a table, in landing order, as separate files."""
    table = pq.read_table(src)
    step = -(-table.num_rows // pieces)
    for i in parts:
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))
        stamp = time.time() - 1000 + i
        os.utime(os.path.join(folder, f"part-{i:03d}.parquet"), (stamp, stamp))


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="clvkit-stream-")


def test_ingest_resumes_without_loss_or_repeats(spark, odd_dir, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    src = os.path.join(odd_dir, "invoice_lines.parquet")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    _land(src, landing, [0, 1], 4)
    jobs.start_line_ingest(spark, landing, out, ckpt, max_files_per_trigger=1)
    first = jobs.ingested_clean_lines(spark, out).count()
    _land(src, landing, [2, 3], 4)
    jobs.start_line_ingest(spark, landing, out, ckpt, max_files_per_trigger=1)
    jobs.start_line_ingest(spark, landing, out, ckpt, max_files_per_trigger=1)
    batch_lines = read_invoice_lines(spark, src)
    want = cleaning.clean_lines(batch_lines, keep_landing=True).collect()
    got = jobs.ingested_clean_lines(spark, out).collect()
    assert 0 < first < len(got)
    assert_same_rows([tuple(r) for r in got], [tuple(r) for r in want], "ingest")
    quarantined = jobs.ingested_quarantine(spark, out).count()
    assert quarantined + len(got) == batch_lines.count()


def test_audit_and_features_streams_equal_batch(spark, odd_dir, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    src = os.path.join(odd_dir, "invoice_lines.parquet")
    _land(src, landing, [0, 1, 2], 3)
    a_out, a_ck = os.path.join(scratch, "audit"), os.path.join(scratch, "audit_ck")
    f_out, f_ck = os.path.join(scratch, "feat"), os.path.join(scratch, "feat_ck")
    jobs.start_cleaning_audit(spark, landing, a_out, a_ck, max_files_per_trigger=1)
    jobs.start_customer_features(spark, landing, f_out, f_ck, max_files_per_trigger=1)
    jobs.start_customer_features(spark, landing, f_out, f_ck, max_files_per_trigger=1)
    lines = read_invoice_lines(spark, src)
    assert tuple(jobs.current_audit(spark, a_out).first()) == tuple(cleaning.cleaning_audit(lines).first())
    want = features.customer_features(cleaning.clean_lines(lines)).collect()
    got = jobs.stream_features(spark, f_out).collect()
    assert_same_rows([tuple(r) for r in got], [tuple(r) for r in want], "features")


def test_current_scores_stream_equals_merge(spark, odd_dir, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    src = os.path.join(odd_dir, "value_scores.parquet")
    _land(src, landing, [2, 0, 1], 3)
    out, ckpt = os.path.join(scratch, "scores"), os.path.join(scratch, "scores_ck")
    jobs.start_latest(table_stream(spark, landing, "value_scores", 1), out, ckpt, current_order())
    got = jobs.streamed_scores(spark, out).collect()
    want = current_scores(read_scores(spark, src)).collect()
    assert_same_rows([tuple(r) for r in got], [tuple(r) for r in want], "current scores")


def test_a_batch_rewrites_only_its_customers_parts(spark, scratch):
    landing, out, ckpt = (os.path.join(scratch, name) for name in ("landing", "out", "ckpt"))
    os.makedirs(landing)

    def land(name, customers, day):
        rows = [(c, "20240101_000000", dt.datetime(2024, 1, day), "m", float(c + day)) for c in customers]
        frame = spark.createDataFrame(rows, TABLE_SCHEMAS["value_scores"]).toArrow()
        pq.write_table(frame, os.path.join(landing, name))

    def run():
        before = set(glob.glob(f"{out}/v*/_part=*/*.parquet"))
        jobs.start_latest(table_stream(spark, landing, "value_scores"), out, ckpt, current_order())
        return set(glob.glob(f"{out}/v*/_part=*/*.parquet")) - before

    land("a.parquet", range(3000), 1)
    first = run()
    land("b.parquet", [5, 9], 2)
    second = run()
    assert len({os.path.dirname(f) for f in second}) <= 2 < len(first)
    assert run() == set()
    found = {r["CustomerID"]: r["Predicted_CLV"] for r in jobs.streamed_scores(spark, out).collect()}
    assert found == {c: float(c + (2 if c in (5, 9) else 1)) for c in range(3000)}


def test_a_stream_refuses_a_table_without_a_business_column(spark, odd_dir, scratch):
    table = pq.read_table(os.path.join(odd_dir, "invoice_lines.parquet")).drop_columns(["price"])
    pq.write_table(table, os.path.join(scratch, "lines.parquet"))
    with pytest.raises(ValueError, match="price"):
        table_stream(spark, os.path.join(scratch, "lines.parquet"), "invoice_lines")
    os.makedirs(os.path.join(scratch, "none-yet"))
    assert table_stream(spark, os.path.join(scratch, "none-yet"), "invoice_lines").isStreaming


def test_hours_and_lapsed_customers_do_not_depend_on_batches(spark, odd_dir, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    src = os.path.join(odd_dir, "invoice_lines.parquet")
    paths = {name: (os.path.join(scratch, name), os.path.join(scratch, f"{name}-ckpt")) for name in ("hours", "late", "customers")}
    for parts in ([0], [1, 2]):
        _land(src, landing, parts, 3)
        for _ in range(2):  # the second run finds nothing new
            jobs.start_hourly_revenue(spark, landing, *paths["hours"], max_files_per_trigger=1)
            jobs.start_late_lines(spark, landing, *paths["late"], max_files_per_trigger=1)
            jobs.start_customer_features(spark, landing, *paths["customers"], max_files_per_trigger=1)
    kept = cleaning.clean_lines(read_invoice_lines(spark, src), keep_landing=True).toPandas()
    late = kept["ingested_at"] > kept["InvoiceDate"] + dt.timedelta(days=7)
    hours = kept[~late].groupby(kept["InvoiceDate"].dt.floor("h"))["TotalAmount"].agg(["size", "sum"])
    found = jobs.hourly_revenue(spark, paths["hours"][0]).toPandas().set_index("Hour").sort_index()
    assert found["Lines"].tolist() == hours["size"].tolist() and found["Revenue"].tolist() == pytest.approx(hours["sum"].tolist())
    assert spark.read.parquet(paths["late"][0]).count() == late.sum() > 0
    table = features.customer_features(cleaning.clean_lines(read_invoice_lines(spark, src))).toPandas().set_index("CustomerID")
    silent = table[(table["NumberOfOrders"] >= 2) & (table["Recency"] > table["AvgDaysBetweenOrders"])]
    lapsed = jobs.lapsed_customers(spark, paths["customers"][0]).toPandas().set_index("CustomerID")
    assert set(lapsed.index) == set(silent.index) and (lapsed["Overdue"] > 1).all()
