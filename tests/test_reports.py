"""Reports and preparation steps against brute force and their stated laws, on small rows."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from clvkit.operators import asof, outliers, returns, selection, visits
from clvkit.operators.stage_counts import StageCounts
from clvkit.plans import common, lines, modelling, pipeline, reports
from clvkit.sources.schemas import FS7, FS10
from clvkit.sources.sinks import read_newest


def test_stage_counts_equal_separate_counts(spark, sf0001):
    found = {r["Stage"]: r for r in pipeline.stage_row_counts(spark, sf0001, {"trees": 2, "max_depth": 2}).collect()}
    audit = lines.cleaning_audit(spark, sf0001).first()
    left = [audit["InputRows"]]
    for rule in ("Cancelled", "NullCustomer", "InvalidDate", "InvalidNumeric", "NonPositive"):
        left.append(left[-1] - audit[rule])
    customers = lines.engineer_clv_features(spark, sf0001)
    split = modelling.holdout_split(spark, sf0001).groupBy("Split").count().collect()
    n = customers.count()
    assert [r["RowCount"] for r in found.values()] == [*left, n, *[dict(split)[s] for s in ("train", "test")], n]
    assert [r["ColumnCount"] for r in found.values()] == [8] * 5 + [9, len(customers.columns), 5, 5, 3]
    assert [r["Position"] for r in found.values()] == list(range(1, 11))


def test_lines_that_were_read_twice_are_counted_again(spark, sf0001):
    counts = StageCounts()
    cust = common.customers_from_clean(spark, pipeline._counted_lines(spark, sf0001, counts))
    right = counts.rows()
    counts.fixed = {name: rows + 7 for name, rows in right.items()}  # as after the loss of an executor
    pipeline._settle_line_counts(spark, sf0001, cust, counts)
    assert counts.rows() == right


def test_best_known_fact_equals_brute_force(spark):
    draw = random.Random(5)
    time = lambda: dt.datetime(2024, 1, 1) + dt.timedelta(hours=draw.randrange(200))
    who = lambda: draw.choice([1, 1, 1, *range(2, 9), None])  # one key holds a third of the rows
    events = [(k, who(), time() if draw.random() < 0.95 else None) for k in range(900)]
    facts = [(who(), time(), draw.randrange(50), str(k)) for k in range(700)]
    best = asof.join_best_known(
        spark.createDataFrame(events, "n int, who int, at timestamp_ntz"),
        spark.createDataFrame(facts * 2, "who int, made timestamp_ntz, rank int, name string"),
        "who", "at", "made", [F.col("rank")], ["rank", "made"],
    ).collect()
    assert len(best) == len(events)
    for row in best:
        known = [(rank, made) for owner, made, rank, _ in facts if row["who"] == owner and row["at"] and made <= row["at"]] if row["who"] else []
        assert row["rank"] == (max(known)[0] if known else None)


def test_returns_equal_brute_force(spark):
    draw = random.Random(8)
    moves = []
    for _ in range(1500):
        who, what = draw.choice("aaabcd"), draw.choice(["x", "x", "y", "z", None])
        at = dt.datetime(2024, 1, 1) + dt.timedelta(hours=draw.randrange(400))
        moves.append((who, what, at, draw.choice([1.5, 2.0, 3.25]), float(draw.choice([1, 2, 3, -1, -2, -3, -4]))))
    left, wanted = {}, {}
    for who, what, at, price, units in sorted(moves, key=lambda m: (m[2], m[4] < 0, -m[3])):
        if units > 0:
            left[who, what] = left.get((who, what), 0) + units
            continue
        matched = min(-units, left.get((who, what), 0)) if what else 0
        left[who, what] = left.get((who, what), 0) - matched
        asked, served = wanted.get((who, price), (0, 0))
        wanted[who, price] = asked - units, served + matched
    rows = spark.createDataFrame(moves, "CustomerID string, StockCode string, At timestamp_ntz, Price double, Units double")
    found = returns.serve_returns(rows).groupBy("CustomerID", "Price").agg(F.sum("Asked"), F.sum("Matched")).collect()
    assert {(r[0], r[1]): (r[2], r[3]) for r in found} == wanted


def test_redundant_features_are_named(spark):
    draw = np.random.default_rng(0)
    a, b, c = draw.lognormal(8, 2, 300), draw.normal(0, 1e-3, 300), draw.normal(5, 1, 300)
    table = {"a": a, "b": b, "flat": 0 * a + 3, "twice": 2 * a, "c": c, "sum": a / 1e6 + b - 7 * c, "near": c + draw.normal(0, 0.3, 300)}
    rows = spark.createDataFrame([tuple(map(float, r)) for r in zip(*table.values())], list(table))
    kept = []
    for row in selection.explained_by_earlier(rows, list(table)).orderBy("Position").collect():
        own = table[row["Feature"]]
        design = np.column_stack([np.ones(300), *[(table[k] - table[k].mean()) / table[k].std() for k in kept]])
        rest = own - design @ np.linalg.lstsq(design, own, rcond=None)[0]
        expected = 1 - rest.var() / own.var() if own.var() > 1e-20 else 1.0
        assert row["Explained"] == pytest.approx(expected, abs=1e-9)
        assert row["Redundant"] == (row["Feature"] in ("flat", "twice", "sum"))
        if not row["Redundant"]:
            kept.append(row["Feature"])


def test_model_features_leave_out_copies(spark, sf0001):
    found = {r["Feature"]: r for r in modelling.prepare_model_features(spark, sf0001).collect()}
    assert list(found) == list(FS10) and found["TotalPurchaseAmount"]["Explained"] == 0
    assert {f for f, r in found.items() if r["Redundant"]} >= {"MonetaryValue", "TotalOrdersPerTenure"}
    free = sorted((r["Score"] for r in found.values() if not r["Redundant"]), reverse=True)
    assert sorted((r["Score"] for r in found.values() if r["Selected"]), reverse=True) == free[:5]
    written = read_newest(spark, common.out_path(spark, sf0001, "model_features"))
    assert written.columns == ["CustomerID", *[f for f, r in found.items() if r["Selected"]], "CLV"]


def customers_with_an_odd_one():
    draw = np.random.default_rng(2)
    rows = [(str(k), *map(float, draw.lognormal(3, 1, 7).round(1))) for k in range(600)]
    return [*rows, ("odd", *[10 * max(r[c] for r in rows) for c in range(1, 8)]), ("twin", *rows[0][1:])]


def test_outliers_are_few_stable_and_free_of_units(spark):
    rows = customers_with_an_odd_one()
    flag = lambda df: {r["CustomerID"]: (r["Score"], r["Outlier"]) for r in outliers.flag_outliers(spark, df, "CustomerID", FS7).collect()}
    frame = spark.createDataFrame(rows, ["CustomerID", *FS7])
    found = flag(frame)
    assert found["odd"][1] and found["odd"][0] == max(score for score, _ in found.values())
    assert found["twin"] == found["0"]
    assert 0 < sum(o for _, o in found.values()) <= 0.05 * len(rows)
    assert min(s for s, o in found.values() if o) > max(s for s, o in found.values() if not o)
    assert flag(frame.repartition(5)) == found
    other = flag(frame.select("CustomerID", *[(F.col(c) * (k + 0.37)).alias(c) for k, c in enumerate(FS7)]))
    assert {k: o for k, (_, o) in other.items()} == {k: o for k, (_, o) in found.items()}
    values = np.array([r[1:] for r in rows])
    low, high = np.quantile(values, [0.25, 0.75], axis=0)
    assert not any(found[r[0]][1] for r in rows if ((low <= r[1:]) & (r[1:] <= high)).all())


def test_outliers_of_missing_values_and_few_rows(spark):
    rows = [("a", *[None] * 7), ("b", *[float("nan")] * 7), ("c", *[float("inf")] * 7), ("d", *[1.0] * 7), ("e", *[1.0] * 7)]
    frame = spark.createDataFrame(rows, "CustomerID string, " + ", ".join(f"{c} double" for c in FS7))
    for n in (0, 1, 5):
        found = outliers.flag_outliers(spark, frame.limit(n), "CustomerID", FS7).collect()
        assert len(found) == n and not any(r["Outlier"] for r in found)


def test_outlier_job_writes_both_parts(spark, sf0001):
    found = modelling.set_aside_outliers(spark, sf0001)
    aside = found.where("Outlier").count()
    review, training = (read_newest(spark, common.out_path(spark, sf0001, f"outliers/{p}")) for p in ("review", "training"))
    assert (review.count(), training.count()) == (aside, found.count() - aside)
    assert {*FS7, "CLV"} <= set(training.columns)


def test_active_customers_of_any_period(spark, sf0001):
    clean = common.clean(spark, sf0001).select("CustomerID", F.col("InvoiceDate").cast("date").alias("d")).distinct().toPandas()
    found = reports.active_customers_by_period(spark, sf0001).collect()
    months = sorted({d.replace(day=1) for d in clean["d"]})
    assert {(r["FromMonth"], r["ToMonth"]) for r in found} == {(a, b) for a in months for b in months if a <= b}

    def exact(start, end):
        now, before = (set(clean["CustomerID"][m]) for m in ((clean["d"] >= start) & (clean["d"] < end), clean["d"] < start))
        return len(now), len(now & before)

    for r in found:  # few customers, so the sketches are exact
        assert (r["Customers"], r["Returning"]) == exact(r["FromMonth"], (r["ToMonth"] + dt.timedelta(32)).replace(day=1))
    daily = read_newest(spark, common.out_path(spark, sf0001, "daily_customers"))
    assert tuple(visits.customers_between(daily, "2024-02-10", "2024-03-05").first()) == exact(dt.date(2024, 2, 10), dt.date(2024, 3, 6))
    assert tuple(visits.customers_between(daily, "1999-01-01", "1999-01-02").first()) == (0, 0)
