"""Runs, hard negatives and near-duplicate components against brute force on small rows."""

import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from clvkit.llm import hard_negatives, minhash_dedup, repetition
from clvkit.llm.hashing import mix


def brute_runs(codes):
    """Runs of at least two periods, each with its smallest period."""
    found = {}
    for period in range(1, len(codes) // 2 + 1):
        start = 0
        while start < len(codes) - period:
            end = start
            while end < len(codes) - period and codes[end] == codes[end + period]:
                end += 1
            if end - start >= period:
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def periodic(draw, size):
    codes = [draw.randrange(draw.choice((1, 2, 3, 5))) for _ in range(size)]
    start = draw.randrange(size)
    period = draw.randint(1, size - start)
    return [codes[k] if k < start else codes[start + (k - start) % period] for k in range(size)]


def test_squares_are_caught_however_words_arrive():
    draw = random.Random(0)
    for _ in range(600):
        codes = periodic(draw, draw.randint(1, 90))
        hashes = mix(np.array(codes, np.uint64) + np.uint64(9))
        cuts = sorted(draw.randint(0, len(codes)) for _ in range(draw.randint(0, 5)))
        catcher = repetition.SquareCatcher()
        for start, end in zip([0, *cuts], [*cuts, len(codes)]):
            catcher.append(hashes[start:end], len(codes))
        assert [tuple(run) for run in catcher.runs()] == brute_runs(codes)


def test_runs_of_odd_texts(spark):
    draw = random.Random(1)
    texts = [" ".join(f"w{c}" for c in periodic(draw, draw.randint(30, 200))) for _ in range(60)]
    texts += [None, "", " \t\n", "one", "a " * 23, "a " * 24, "é x\n" * 9, "é x\x0b" * 30, "b " * 300_000, texts[0]]
    rows = [(k, t, "clash", 1) for k, t in enumerate(texts)] + [(None, "a " * 30, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, start int")
    found = {r["doc_id"]: r for r in repetition.find_runs(docs).collect()}
    assert len(found) == len(rows) and len(found[None]["runs"]) == 1
    for k, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        own = [(0, len(words), 1)] if len(words) > 1000 else brute_runs(words)
        own = [run for run in own if run[1] >= max(24, 3 * run[2])]
        dropped = {i for start, length, period in own for i in range(start + period, start + length)}
        assert [tuple(run) for run in found[k]["runs"]] == own
        assert found[k]["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in dropped)
    steepest = {r["doc_id"]: r for r in repetition.summarise_runs(repetition.find_runs(docs)).collect()}
    assert (steepest[65]["length"], steepest[65]["exponent_milli"], steepest[64]["n_runs"]) == (24, 24000, 0)
    assert repetition.find_runs(docs.limit(0)).count() == 0


@pytest.mark.parametrize("primes", [2, 4, 7])
def test_products_are_exact(primes):
    draw = np.random.default_rng(primes)
    limit = int((min(math.prod(hard_negatives.PRIMES[:primes]) / 2, 2.0**61) / 150) ** 0.5)
    left, right = (draw.integers(-limit, limit, (n, 150)).astype(float) for n in (5, 9))
    used = hard_negatives.primes_needed(150 * limit**2)
    found = hard_negatives.exact_products(*(hard_negatives.remainders(m, used) for m in (left, right)), used)
    assert found.tolist() == (left.astype(object).astype(int).astype(object) @ right.astype(int).astype(object).T).tolist()
    with pytest.raises(ValueError):
        hard_negatives.primes_needed(2.0**70)


def brute_negatives(rows):
    whole = {i: (label, np.floor(256 * np.array(v, float)).astype(int)) for i, label, v in rows}
    found = set()
    for anchor in (i for i in whole if i % 10 == 0):
        own, vector = whole[anchor]
        score = {i: int(v @ vector) for i, (_, v) in whole.items() if i != anchor}
        order = sorted(score, key=lambda i: (-score[i], i))
        for mate in [i for i in order if whole[i][0] == own][:5]:
            low, high = 80 * score[mate], 100 * score[mate]
            hard = [i for i in order if whole[i][0] != own and low <= 100 * score[i] <= high][:5]
            found |= {(anchor, mate, k, i, score[mate], score[i]) for k, i in enumerate(hard, 1)}
    return found


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    draw = np.random.default_rng(3)
    rows = [(k, int(draw.integers(3)), draw.normal(0.5, 0.4, 12).tolist()) for k in range(300)]
    rows += [(300 + k, k % 3, rows[0][2]) for k in range(60)]  # many equal vectors
    odd = [(1000, None, [1.0] * 12), (1010, 1, None), (1020, 1, [float("nan")] * 12), (1030, 2, [None] * 12),
           (1040, 2, [float("inf")] * 12), (None, 1, [1.0] * 12), rows[10], rows[11]]
    vectors = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, label int, embedding array<double>, id string")
    for name, size in (("BLOCK_ROWS", 100), ("BLOCK_ANCHORS", 10), ("TILE", (4, 16))):
        monkeypatch.setattr(hard_negatives, name, size)
    found = hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == brute_negatives(rows)
    assert hard_negatives.mine_hard_negatives(vectors.limit(0), F.lit(True)).count() == 0


def brute_components(texts):
    """Smallest index linked to each text at a Jaccard similarity of 0.85."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) for t in texts]
    sets = [{tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set() for w in words]
    first = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 85 * (len(sets[a]) + len(sets[b]) - common) and first[a] != first[b]:
                old, new = max(first[a], first[b]), min(first[a], first[b])
                first = [new if f == old else f for f in first]
    return [(len(s), f) for s, f in zip(sets, first)]


def test_near_duplicate_components_equal_brute_force(spark, monkeypatch):
    draw = random.Random(4)
    text = lambda size: [f"w{draw.randrange(10**6)}" for _ in range(size)]
    base, texts = text(150), []
    for _ in range(220):  # copies whose similarity lies around the threshold
        own = list(base)
        for _ in range(draw.choice((0, 1, 2, 3, 4))):
            own[draw.randrange(150)] = f"x{draw.randrange(10**9)}"
        texts.append(" ".join(own))
    texts += [" ".join(text(40)) for _ in range(20)]
    texts += [texts[-1].upper(), texts[-2].replace(" ", "\n\t"), None, "", " ", None, "two words", "Two  words", "two", " ".join(text(20_000))]
    rows = [(k, t, "clash", 1) for k, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[3], (None, "two words", None, None)], "doc_id long, text string, key string, root int")
    monkeypatch.setattr(minhash_dedup, "PART_SETS", 40)
    monkeypatch.setattr(minhash_dedup, "BUCKET_SETS", 50)
    monkeypatch.setattr(minhash_dedup, "PIVOTS", 2)
    found = minhash_dedup.find_near_duplicates(docs).collect()
    assert len(found) == len(rows) + 2
    named = {r["doc_id"]: r for r in found}
    assert [(named[k]["n_shingles"], named[k]["component_id"]) for k in range(len(texts))] == brute_components(texts)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)
    assert minhash_dedup.find_near_duplicates(docs.limit(0)).count() == 0
