"""Quality rules: a table of thresholds compiled into one Spark projection.

Every statistic and every rule is a built-in Spark expression; no user function
runs and no row is shuffled.  A null or empty text has no words, so it has zero
counts and fails.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Languages whose common short words are listed below; texts in others aren't judged by them.
STOP_WORD_LANGUAGES = ("en", "de", "fr", "es")
STOP_WORDS = (
    "the of and to in a is that it was for on are as with they be at have this from by not or an but had what were "
    "der die das und ist in zu den von mit sich des auf für im nicht ein eine als auch dem es an werden aus er hat "
    "le la les de des du et un une est que qui dans pour pas au par sur il plus ne se ce avec sont aux on en "
    "el los las y en que del por con para una su al lo como más o pero sus se no es mi"
).split()

BLANK = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


class Rule(NamedTuple):
    """A named ratio that must lie between two bounds; ``None`` leaves a side open."""

    name: str
    value: str
    least: float | None
    most: float | None


#: Values are SQL over the statistics of :func:`text_statistics`.
RULES = (
    Rule("word_length", "word_chars / n_words", 2.0, 15.0),
    Rule("symbols_per_word", "n_symbols / n_words", None, 0.1),
    Rule("stop_word_share", "coalesce(n_stop_words, n_words) / n_words", 0.04, None),
    Rule("duplicate_line_share", "n_dup_lines / n_lines", None, 0.5),
)


def _repeated_words(words: Column, count: Column) -> dict[str, Column]:
    """Steps that count the words lying in three-word windows found twice or more.

    Each window becomes one number: the upper bits of its hash, then its
    position.  Sorting the numbers puts equal windows side by side; windows that
    agree in those bits are compared by their whole hashes.
    """
    span = F.expr("shiftleft(1L, cast(ceil(log2(greatest(n_words, 2))) as int))")
    window = lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
    marks = F.when(
        count >= 3,
        F.sort_array(F.transform(
            F.sequence(F.lit(0), (F.greatest(count, F.lit(3)) - 3).cast("int")),
            lambda i: window(i).bitwiseAND(-F.col("_span")).bitwiseOR(i.cast("long")),
        )),
    )
    place = lambda mark: mark.bitwiseAND(F.col("_span") - 1).cast("int")
    same = lambda a, b: F.coalesce(a.bitwiseAND(-F.col("_span")) == b.bitwiseAND(-F.col("_span")), F.lit(False)) & (
        window(place(a)) == window(place(b))
    )
    found = F.filter(
        F.col("_marks"),
        lambda x, i: same(x, F.get(F.col("_marks"), i - 1)) | same(x, F.get(F.col("_marks"), i + 1)),
    )
    places = F.sort_array(F.transform(found, lambda x: x.bitwiseAND(F.col("_span") - 1)))
    start = F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).cast("long").alias("end"))
    covered = F.aggregate(
        places, start,
        lambda seen, at: F.struct(
            (seen["total"] + at + 3 - F.greatest(seen["end"], at)).alias("total"), (at + 3).alias("end")
        ),
        lambda seen: seen["total"],
    )
    return {"_span": span, "_marks": marks, "n_repeat_words": F.coalesce(covered, F.lit(0)).cast("long")}


def _language(docs: DataFrame) -> Column:
    return (F.col("lang") if "lang" in docs.columns else F.lit(None)).cast("string")


def text_statistics(docs: DataFrame, text: str = "text", language: Column | None = None) -> DataFrame:
    """Add word, symbol, stop-word and line counts of the whole text.

    Words are runs of characters other than ASCII white space.  Adds
    ``n_words``, ``word_chars``, ``n_symbols``, ``n_stop_words``, ``n_lines``
    (lines that have a word), ``n_dup_lines`` (those equal to an earlier line)
    and ``n_repeat_words``, all long.  ``n_stop_words`` is null unless
    ``language`` (by default the column ``lang``, if there is one) names one with
    a list of stop words.
    """
    listed = (_language(docs) if language is None else language).isin(*STOP_WORD_LANGUAGES)
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    staged = docs.withColumns({"_words": F.array_remove(F.split(whole, BLANK), ""), "_lines": lines})
    staged = staged.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count(whole, F.lit(SYMBOLS)).cast("long"),
        "n_stop_words": F.when(listed, F.size(F.filter("_words", lambda w: w.isin(*STOP_WORDS)))).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
    })
    for name, step in _repeated_words(F.col("_words"), F.col("n_words")).items():
        staged = staged.withColumn(name, step)
    return staged.drop("_words", "_lines", "_span", "_marks")


def apply_rules(stats: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``base_failed``, the names of ``failed_rules`` and the verdict ``kept``."""
    base = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEAT_PERCENT)

    def broken(rule: Rule) -> Column:
        value = F.expr(f"try_divide({rule.value.replace(' / ', ', ')})")
        low = F.lit(False) if rule.least is None else value < rule.least
        high = F.lit(False) if rule.most is None else value > rule.most
        return F.when(F.coalesce(low | high, F.lit(True)), F.lit(rule.name))

    failed = F.array_compact(F.array(*[broken(rule) for rule in rules]))
    return stats.withColumns({"base_failed": base, "failed_rules": failed}).withColumn(
        "kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)
    )


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents that pass all rules, their columns unchanged; null and empty texts go.

    A filter would be pushed below the projections and repeat every statistic
    for each of its uses, so kept rows are emitted from a one-element array.
    """
    rows = docs.select(F.struct("*").alias("_row"), F.col("text"), _language(docs).alias("_lang"))
    judged = apply_rules(text_statistics(rows, language=F.col("_lang")), rules)
    return judged.select(F.explode(F.when(F.col("kept"), F.array("_row"))).alias("_row")).select("_row.*")
