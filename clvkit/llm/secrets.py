"""Secret scans over every version of every text, driven by a ledger of blobs.

Texts are addressed by the SHA-256 of their content.  A ledger table records
which blob was scanned under which rule version and what was found, so a run
scans only pairs it has not seen and joins the findings back to every path that
holds the blob.  All steps are built-in Spark expressions.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class SecretRule(NamedTuple):
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters.

    ``hint`` matches every text in which the rule can find anything.
    """

    kind: str
    pattern: str
    group: int
    least: int
    hint: str


_ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: A private key up to its END line.  If that is missing: its header lines and the base64 text that follows, which is
#: long runs anywhere, and short ones that are padded or end a line.
_KEY = (
    r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----(?:[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z ]{0,30}PRIVATE KEY-----"
    r"|(?:\s*+(?:Proc-Type|DEK-Info):[^\n]*+)*+(?:(?:\\[nrt]|[\s\\\"'+,;>#*|])*+"
    r"(?:[A-Za-z0-9+/=]{24,}+|[A-Za-z0-9+/]++(?:=++|(?=[^\S\n]*+(?:[\n\"',;\\]|$)))))*+)"
)
#: Findings are ordered by start, then by the order of this table.
RULES = (
    SecretRule("assign", _ASSIGN, 1, 12, _ASSIGN.replace("]+)", "]{12})")),
    SecretRule("access", r"AKIA[A-Z0-9]+", 0, 18, r"AKIA[A-Z0-9]{14}"),
    SecretRule("hex", r"[0-9a-f]{16,}", 0, 16, r"[0-9a-f]{16}"),
    SecretRule("private_key", _KEY, 0, 1, r"PRIVATE KEY-----"),
    SecretRule("git_token", r"gh[pousr]_[A-Za-z0-9]{36,}", 0, 1, r"gh[pousr]_[A-Za-z0-9]{36}"),
    SecretRule("web_token", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+", 0, 1, r"eyJ[\w-]+\.eyJ"),
)
BASE_KINDS = ("assign", "access", "hex")
_SPAN = "struct<start:int,rank:int,end:int,kind:string>"


def rule_version() -> str:
    """Names the present rules; changing any of them has all texts scanned again."""
    return hashlib.sha1(repr(RULES).encode()).hexdigest()[:12]


def _rule_spans(text: Column, rule: SecretRule, rank: int) -> Column:
    """Spans of one rule, in code points, end exclusive.

    The text between matches and the matches themselves alternate, so adding up
    their lengths gives each match's place.
    """
    empty = F.array().cast(f"array<{_SPAN}>")
    parts = F.arrays_zip(
        F.split(text, rule.pattern).alias("gap"),
        F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)).alias("value"),
    )

    def step(seen: Column, part: Column) -> Column:
        start = seen["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["whole"]), F.lit(0))
        span = F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind")
        )
        keep = F.coalesce(F.length(part["value"]) >= rule.least, F.lit(False))
        return F.struct(
            end.alias("at"), F.when(keep, F.array_append(seen["spans"], span)).otherwise(seen["spans"]).alias("spans")
        )

    begin = F.struct(F.lit(0).alias("at"), empty.alias("spans"))
    found = F.aggregate(parts, begin, step, lambda seen: seen["spans"])
    return F.when(text.rlike(rule.hint), found).otherwise(empty)


def find_spans(text: Column) -> Column:
    """All findings of a text, by start and then by rule order."""
    return F.sort_array(F.concat(*[_rule_spans(text, rule, rank) for rank, rule in enumerate(RULES)]))


def scan_versions(versions: DataFrame, ledger: str, text: str = "text") -> DataFrame:
    """Add ``blob`` and ``findings`` to every row, scanning each unseen blob once.

    ``ledger`` is the folder of the ledger table; it is made on first use and
    grows with each run.  A null text counts as empty.
    """
    spark, version = versions.sparkSession, rule_version()
    columns = [F.col("blob"), F.lit(version).alias("rule_version"), find_spans(F.col("_text")).alias("findings")]
    addressed = versions.withColumn("_text", F.coalesce(F.col(text), F.lit(""))).withColumn("blob", F.sha2("_text", 256))
    texts = addressed.select("blob", "_text")
    texts.limit(0).select(*columns).write.mode("append").parquet(ledger)
    seen = spark.read.parquet(ledger).where(F.col("rule_version") == version)
    unseen = texts.dropDuplicates(["blob"]).join(seen.select("blob"), "blob", "left_anti")
    unseen.select(*columns).write.mode("append").parquet(ledger)
    known = spark.read.parquet(ledger).where(F.col("rule_version") == version)
    found = known.where(F.size("findings") > 0).dropDuplicates(["blob"]).select("blob", "findings")
    joined = addressed.drop("_text").join(found, "blob", "left")
    return joined.withColumn("findings", F.coalesce("findings", F.array().cast(f"array<{_SPAN}>")))


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def summarise(scanned: DataFrame) -> DataFrame:
    """Counts and written-out spans per document."""
    base = F.filter("findings", lambda s: s["kind"].isin(*BASE_KINDS))
    count = lambda kind: F.size(F.filter("findings", lambda s: s["kind"] == kind)).cast("long")
    return scanned.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(_written(base), 256).alias("base_sha256"), _written(F.col("findings")).alias("spans"),
    )


def mask(text: Column, findings: Column, mark: str = "[secret]") -> Column:
    """``text`` with every finding replaced by ``mark``; overlapping findings share one."""
    def step(seen: Column, span: Column) -> Column:
        fresh = span["start"] >= seen["at"]
        gap = F.substring(text, seen["at"] + 1, F.greatest(span["start"] - seen["at"], F.lit(0)))
        return F.struct(
            F.greatest(seen["at"], span["end"]).alias("at"),
            F.when(fresh, F.concat(seen["out"], gap, F.lit(mark))).otherwise(seen["out"]).alias("out"),
        )

    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    masked = F.aggregate(
        findings, begin, step, lambda seen: F.concat(seen["out"], F.substring(text, seen["at"] + 1, F.length(text)))
    )
    return F.when(F.size(findings) > 0, masked).otherwise(text)


def mask_secrets(docs: DataFrame, ledger: str, mark: str = "[secret]") -> DataFrame:
    """All documents, with every finding in ``text`` replaced by ``mark`` and ``n_chars`` to match.

    Texts without findings, null ones included, stay as they are.
    """
    rows = docs.select(F.struct("*").alias("_row"), F.col("text"))
    scanned = scan_versions(rows, ledger).select("_row.*", F.col("findings").alias("_findings"))
    found = F.size("_findings") > 0
    masked = scanned.withColumn("text", F.when(found, mask(F.col("text"), F.col("_findings"), mark)).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        size = F.when(found, F.length("text").cast(kind)).otherwise(F.col("n_chars"))
        masked = masked.withColumn("n_chars", size)
    return masked.drop("_findings")
