"""Context-tree scores against a plain recursive version."""

import math
import random
from collections import Counter, defaultdict

import pytest

from clvkit.llm import context_tree

DEPTH = context_tree.DEPTH


def steps(text):
    """Every binary decision of a text: the earlier bytes, the bits already decided, the bit."""
    data = b"\xff" * DEPTH + (text or "").lower().encode() + b"\xff"
    for at in range(DEPTH, len(data)):
        bits = f"{data[at]:08b}"
        for k in range(8):
            yield data[at - DEPTH : at], bits[:k], int(bits[k])


class PlainTree:
    def __init__(self, texts):
        self.counts = defaultdict(lambda: [0, 0])
        self.longer = defaultdict(set)
        for text in texts:
            for before, bits, bit in steps(text):
                for depth in range(DEPTH + 1):
                    context = before[DEPTH - depth :]
                    self.counts[context, bits][bit] += 1
                    if depth:
                        self.longer[context[1:], bits].add(context)
        self.known = {}

    def own(self, context, bits):
        zeros, ones = self.counts[context, bits]
        return math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.log(math.pi) - math.lgamma(zeros + ones + 1)

    def split(self, context, bits):
        return sum(self.weighted(c, bits) for c in self.longer[context, bits])

    def weighted(self, context, bits):
        if (context, bits) not in self.known:
            own = self.own(context, bits)
            if len(context) < DEPTH:
                split = self.split(context, bits)
                top = max(own, split)
                own = top + math.log((math.exp(own - top) + math.exp(split - top)) / 2)
            self.known[context, bits] = own
        return self.known[context, bits]

    def chance(self, before, bits, depth=0):
        context = before[DEPTH - depth :]
        zeros, ones = self.counts[context, bits]
        own = (ones + 0.5) / (zeros + ones + 1)
        if depth == DEPTH or (before[DEPTH - depth - 1 :], bits) not in self.counts:
            return own
        gap = self.split(context, bits) - self.own(context, bits)
        stop = 1 / (1 + math.exp(min(gap, 700)))
        return stop * own + (1 - stop) * self.chance(before, bits, depth + 1)

    def score(self, text):
        chances = ((self.chance(before, bits), bit) for before, bits, bit in steps(text))
        return sum(math.log10(c if bit else 1 - c) for c, bit in chances)


@pytest.mark.parametrize("common, part", [(1 << 19, 200_000), (40, 50), (0, 200_000)])
def test_scores_equal_the_plain_version(spark, monkeypatch, common, part):
    monkeypatch.setattr(context_tree, "COMMON", common)
    monkeypatch.setattr(context_tree, "PART_GRAMS", part)
    draw = random.Random(3)
    words = ["the", "mill", "river", "\u00e9t\u00e9", "Stone", "42", "milling"]
    texts = [" ".join(draw.choices(words, k=draw.randrange(1, 40))) for _ in range(12)] + [None, "", "\u043c\u0438\u0440 zzz", "the the"]
    rows = [(i, text, i % 3 == 2) for i, text in enumerate(texts)]
    found = {r["doc_id"]: r for r in context_tree.score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).collect()}
    taught = [text for _, text, held_out in rows if not held_out]
    tree = PlainTree(taught)
    counts = Counter(t for text in taught for t in [*(text or "").lower().split(), None])
    total, kinds = sum(counts.values()), len(counts)
    assert len(found) == len(rows)
    for doc, text, _ in rows:
        tokens = [*(text or "").lower().split(), None]
        assert found[doc]["score"] == pytest.approx(tree.score(text), abs=1e-6)
        assert found[doc]["base_score"] == pytest.approx(sum(math.log10((counts[t] + 1) / (total + kinds + 1)) for t in tokens))
        assert (found[doc]["n_tokens"], found[doc]["n_known"], found[doc]["train_tokens"]) == (len(tokens), sum(t in counts for t in tokens), total)


def test_nothing_to_learn_from(spark):
    rows = spark.createDataFrame([(1, "abc", True)], "doc_id long, text string, held_out boolean")
    assert context_tree.score_texts(rows).first()["score"] == pytest.approx(4 * 8 * math.log10(0.5))
