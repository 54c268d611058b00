"""Language identification in two steps: the family first, then the language.

Texts become hashed frequencies of letter n-grams.  Linear support vector
machines, one for each pair, vote on the family; those of the pairs within that
family vote on the language.  They are fitted on a bounded sample per language.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Family of each ISO 639-1 code; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": "en de nl af sv da no nb nn is fy lb yi",
    "romance": "fr es pt it ro ca gl oc la",
    "slavic": "ru uk be pl cs sk sl hr sr bs bg mk",
    "baltic": "lt lv", "uralic": "fi et hu", "turkic": "tr az kk uz ky tk", "celtic": "ga gd cy br",
    "indic": "hi ur bn pa gu mr ne si", "semitic": "ar he mt am", "iranian": "fa ku ps tg",
}
_FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
BUCKET_BITS = 15
SAMPLE_PER_LANGUAGE = 400
UNKNOWN = "und"
_PRIMES = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)
_SPACE = np.uint32(32)


def family_of(language: str) -> str:
    return _FAMILY_OF.get(language, language)


def has_letters(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def letter_features(text: str) -> np.ndarray:
    """Unit vector of square-rooted frequencies of hashed runs of 1 to 4 letters."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where((codes < 128) & ((codes < 97) | (codes > 122)), _SPACE, codes)
    codes = np.concatenate([[_SPACE], codes, [_SPACE]]).astype(np.uint32)
    codes = codes[np.append(True, (codes[1:] != _SPACE) | (codes[:-1] != _SPACE))]
    counts, run = np.zeros(1 << BUCKET_BITS), np.zeros(len(codes), np.uint32)
    for width in range(4):
        if width >= len(codes):
            break
        run = (run[: len(codes) - width] + codes[width:]) * _PRIMES[width]
        run ^= run >> np.uint32(15)
        counts += np.bincount((run * _PRIMES[3]) >> np.uint32(32 - BUCKET_BITS), minlength=1 << BUCKET_BITS)
    vector = np.sqrt(counts)
    return (vector / np.linalg.norm(vector)).astype(np.float32)


def fit_machine(features: np.ndarray, positive: np.ndarray, cost: float = 10.0, rounds: int = 40) -> np.ndarray:
    """Weights and bias of a linear machine with squared hinge loss, by dual coordinate descent."""
    signs = np.where(positive, 1.0, -1.0)
    alike = (features @ features.T + 1.0).astype(np.float64)  # 1 is the product of the constant bias feature
    dual, margins = np.zeros(len(features)), np.zeros(len(features))
    order = np.random.default_rng(0)
    for _ in range(rounds):
        moved = 0.0
        for i in order.permutation(len(features)):
            slope = signs[i] * margins[i] - 1 + dual[i] * 0.5 / cost
            step = max(dual[i] - slope / (alike[i, i] + 0.5 / cost), 0.0) - dual[i]
            if step:
                dual[i] += step
                margins += step * signs[i] * alike[i]
                moved = max(moved, abs(step))
        if moved < 1e-3:
            break
    pull = (dual * signs).astype(np.float32)
    return np.append(pull @ features, pull.sum())


def training_sample(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> DataFrame:
    """At most ``per_language`` texts of each language, picked by a hash of the id.

    Only ids are ranked; the texts are fetched by the hash that closes the sample.
    """
    rows = labelled.where("lang is not null and text is not null").select(
        "lang", "text", F.xxhash64("doc_id", F.lit("sample")).alias("_draw")
    )
    first = Window.partitionBy("lang").orderBy("_draw")
    closing = (
        rows.select("lang", "_draw").withColumn("_rank", F.row_number().over(first))
        .where(F.col("_rank") <= per_language).groupBy("lang").agg(F.max("_draw").alias("_last"))
    )
    near = rows.join(F.broadcast(closing), "lang").where("_draw <= _last")  # one row per language is broadcast
    return near.withColumn("_rank", F.row_number().over(first)).where(F.col("_rank") <= per_language).select("lang", "text")


def fit(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> dict:
    """Fit one machine per pair of families and per pair of languages within a family.

    Each pair is a task of its own.  Only the finished weights reach the driver.
    """
    sample = training_sample(labelled, per_language).persist()
    languages = sorted(r["lang"] for r in sample.select("lang").distinct().collect())
    families: dict[str, list[str]] = {}
    for language in languages:
        families.setdefault(family_of(language), []).append(language)
    pairs = [("family", a, b) for a, b in combinations(sorted(families), 2)]
    pairs += [("language", a, b) for members in families.values() for a, b in combinations(members, 2)]
    machines = {}
    if pairs:
        spark = labelled.sparkSession
        table = spark.createDataFrame(
            [(i, lang) for i, (kind, a, b) in enumerate(pairs)
             for lang in (families[a] + families[b] if kind == "family" else (a, b))], "pair int, lang string"
        )

        def fit_pair(rows: pd.DataFrame) -> pd.DataFrame:
            kind, a, _ = pairs[int(rows["pair"].iloc[0])]
            rows = rows[rows["text"].map(has_letters)].sort_values(["lang", "text"])
            if rows.empty:
                return pd.DataFrame({"pair": [], "weights": []})
            side = rows["lang"].map(family_of) if kind == "family" else rows["lang"]
            weights = fit_machine(np.stack([letter_features(t) for t in rows["text"]]), (side == a).to_numpy())
            return pd.DataFrame({"pair": [rows["pair"].iloc[0]], "weights": [weights.tobytes()]})

        fitted = sample.join(F.broadcast(table), "lang").groupBy("pair").applyInPandas(fit_pair, "pair int, weights binary")
        machines = {pairs[r["pair"]]: np.frombuffer(r["weights"], np.float32) for r in fitted.collect()}
    sample.unpersist()
    return {"families": families, "machines": machines}


def _vote(kind: str, names: list[str], vector: np.ndarray, machines: dict) -> tuple[str, float]:
    """The name with the most pairwise wins, ties to the larger margins, and its confidence."""
    wins, trust = dict.fromkeys(names, 0.0), dict.fromkeys(names, 1.0)
    for a, b in combinations(names, 2):
        if (machine := machines.get((kind, a, b))) is None:
            continue
        share = 1 / (1 + np.exp(-4.0 * float(vector @ machine[:-1] + machine[-1])))
        wins[a] += (share >= 0.5) + share * 1e-3
        wins[b] += (share < 0.5) + (1 - share) * 1e-3
        trust[a], trust[b] = min(trust[a], share), min(trust[b], 1 - share)
    best = max(names, key=wins.__getitem__)
    return best, trust[best]


def predict_text(text: str | None, model: dict) -> tuple[str, float]:
    """Language and score of one text; ``und`` and 0 for a null text or one without letters."""
    if not has_letters(text) or not model["families"]:
        return UNKNOWN, 0.0
    vector = letter_features(text)
    family, sure = _vote("family", sorted(model["families"]), vector, model["machines"])
    language, within = _vote("language", model["families"][family], vector, model["machines"])
    return language, float(sure * within)


def predict(docs: DataFrame, model: dict) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred`` and ``score`` of every whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [predict_text(text, shared.value) for text in batch.pop("text")]
            yield batch.assign(lang_pred=[f[0] for f in found], score=[f[1] for f in found])

    return docs.select("doc_id", "held_out", "text").mapInPandas(
        run, "doc_id long, held_out boolean, lang_pred string, score double"
    )


def held_out(parts: int = 4, part: int = 2) -> Column:
    """Whether a document's id falls in the part that is kept from training."""
    remainder = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts))
    return F.coalesce(remainder == part, F.lit(False))


def identify_languages(docs: DataFrame) -> DataFrame:
    """Learn from the labelled documents that are not held out; predict all of them."""
    marked = docs.select("doc_id", "text", "lang", held_out().alias("held_out"))
    return predict(marked, fit(marked.where(~F.col("held_out"))))
