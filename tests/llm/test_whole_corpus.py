"""What the corpus operators must not lose, and the pipeline stage by stage, on small rows."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from clvkit.llm import decontaminate, html_text, quality, secrets
from clvkit.llm.queries import secret_ledger


def prose(seed, words=200):
    """Made-up English-looking words; no two seeds share a passage."""
    draw = random.Random(seed)
    common = ("the", "of", "and", "to")
    return " ".join(draw.choice(common) if k % 5 == 0 else "".join(draw.choices("abdeiklmnorstu", k=draw.randint(3, 8))) for k in range(words))


def test_good_texts_in_any_language_stay(spark):
    draw = random.Random(7)
    russian = " ".join("".join(draw.choices("абвгдеиклмнопрстуя", k=draw.randint(2, 9))) for _ in range(120))
    plain = prose(1).replace("the", "zhe").replace("of", "ov").replace("and", "ant").replace("to", "tu")
    rows = [(1, russian, "ru"), (2, plain, "en"), (3, plain, "pl"), (4, prose(2), "en"), (5, russian, None), (6, None, "en"), (7, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r["doc_id"] for r in quality.keep_good(docs).collect()} == {1, 3, 4, 5}
    assert {r["doc_id"] for r in quality.keep_good(docs.drop("lang")).collect()} == {1, 2, 3, 4, 5}


def test_short_benchmark_items_are_found(spark):
    texts = [f"{prose(3)} Blue whale song, today! {prose(4)}", f"{prose(5)} blue whale today song", f"{prose(6)} yes {prose(7)}", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, "blue whale song today"), (2, "Blue whale song today"), (3, "Yes."), (4, "?")], "item_id long, text string")
    found = sorted((r["doc_id"], r["item_id"], r["words"]) for r in decontaminate.leaked_items(docs, items).collect())
    assert found == [(0, 1, 4), (0, 2, 4), (2, 3, 1)]
    assert sorted(r["doc_id"] for r in decontaminate.drop_leaking(docs, items).collect()) == [1, 2, 3]
    assert decontaminate.leaked_items(docs.limit(0), items).count() == decontaminate.drop_leaking(docs.limit(0), items).count() == 0


@pytest.mark.parametrize("around", [
    '<div class="content-sidebar-wrap"><main>{}</main><aside>more to read</aside></div>',
    '<form id="aspnetForm"><nav><a href="/">Home</a></nav><div>{}</div></form>',
    '<div class="page has-sidebar"><div>{}</div><div class="sidebar"><a href="/x">x</a></div></div>',
    '<div id="post-with-comments"><div>{}</div><div class="comments"><p>First!</p></div></div>',
    '<div class="related-page"><article>{}</article><div id="comments"><article class="comment">Nice</article></div></div>',
])
def test_articles_are_found_in_any_wrapper(around):
    article = f"<h1>Title</h1><p><b>{prose(8, 90)}<br><p>{prose(9, 60)}</p><p>short end</p>"
    page = f"<html><body><nav><a href='/'>Home</a></nav>{around.format(article)}<footer>end</footer></body></html>"
    assert html_text.main_text(page) == "\n\n".join(["Title", prose(8, 90), prose(9, 60), "short end"])


def test_lasting_ledger_scans_new_texts_and_new_rules_only(spark, tmp_path, monkeypatch):
    ledger = secret_ledger(spark, str(tmp_path))
    assert ledger == secret_ledger(spark, str(tmp_path))
    docs = spark.createDataFrame([(k, f"{prose(k, 9)} token=abcdefghijkl{k}") for k in range(20)], "doc_id long, text string")  # made-up tokens
    for rows, stored in ((docs.where("doc_id < 12"), 12), (docs, 20), (docs, 20)):
        assert secrets.scan_versions(rows, ledger).where(F.size("findings") == 1).count() == rows.count()
        assert spark.read.parquet(ledger).count() == stored
    monkeypatch.setattr(secrets, "RULES", secrets.RULES[1:])
    assert secrets.scan_versions(docs, ledger).where(F.size("findings") == 1).count() == 0
    assert spark.read.parquet(ledger).count() == 40


def test_pipeline_stages(spark, tmp_path):
    item = prose(50, 30)
    texts = [prose(k) for k in range(10, 16)] + [prose(10), prose(11) + " more", "too short", None, f"{prose(16)} {item}",
                                                 f"{prose(17)} token=abcdefghijkl0"]  # a made-up token
    rows = [(k, t, "en", "s", len(t or "")) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        docs = spark.createDataFrame(kept.collect(), docs.schema)
        left.append(sorted(r["doc_id"] for r in docs.collect()))
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
    good = [*range(8), 10, 11]
    assert left == [good, [*range(6), 10, 11], [*range(6), 11], [*range(6), 11]]
    assert docs.where("text like '%[secret]'").count() == 1
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in packed} == set(left[-1]) and all(len(r["ids"]) == r["length"] for r in packed)
