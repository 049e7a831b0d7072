"""Line-first cleaning: drop lines that are not prose, then documents that lose too much.

Every rule looks at one line.  A line fails for its punctuation (mostly symbols, or
shouted: capitals and exclamation marks word after word), as navigation (many
short items between separators) or as boilerplate (stock phrases of web pages in a
short line).  Failed lines are removed.  A document is rejected if it is too short,
repeats itself too much, or lost more than a set share of its characters.

All rules are column expressions evaluated by Spark itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procura.llm.texts import SPACE, let, words_of

SYMBOLS = "#*$%&|<>"
WINDOW = 8
# Stock phrases of web pages, as a case-blind pattern.
BOILERPLATE = (r"(?i)\b(all rights reserved|terms (of use|of service|and conditions)|privacy policy|cookie (policy|settings)"
               r"|we use cookies|enable javascript|javascript is (disabled|required)|subscribe to our newsletter"
               r"|sign (in|up) to|log in to|share (this|on) (facebook|twitter)|click here to|skip to (main )?content"
               r"|back to top|lorem ipsum)\b")


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def failed_rule(line: Column, max_symbol_share: float = 0.1, max_items_words: float = 3.0,
                boilerplate_words: int = 30) -> Column:
    """The rule a line fails: ``punctuation``, ``navigation`` or ``boilerplate``; null for a good or blank line."""
    words = F.size(words_of(line))
    letters = F.length(F.regexp_replace(line, SPACE, ""))
    symbols = _count(line, r"[#*$%&|<>{}=~^\\_@]")
    shouted = _count(line, "!!+")
    items = _count(line, r"\s[|»›·•>/]\s") + 1
    return (F.when(words == 0, None)
            .when((items >= 4) & (words <= (max_items_words + 1) * items), "navigation")
            .when((symbols > max_symbol_share * letters) | (2 * shouted > words), "punctuation")
            .when((words <= boilerplate_words) & line.rlike(BOILERPLATE), "boilerplate"))


def repeated_window_words(words: Column, window: int = WINDOW) -> Column:
    """How many words lie in runs of ``window`` words that occur twice or more in the text, the first included.

    Runs are told apart by 64-bit hashes.  Only texts with a repeated run sort them.
    """
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    runs = let(hashes, lambda h: F.when(F.size(h) >= window, F.transform(
        F.sequence(F.lit(0), F.size(h) - window),
        lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(window)]))).otherwise(F.array().cast("array<bigint>")))

    def covered(run: Column) -> Column:
        placed = F.sort_array(F.transform(run, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(placed, lambda p: F.filter(p, lambda x, k: (x["h"] == F.get(p, k - 1)["h"])
                                               | (x["h"] == F.get(p, k + 1)["h"])))
        start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(F.sort_array(F.transform(twice, lambda x: x["i"])), start, lambda acc, i: F.struct(
            (acc["n"] + i + window - F.greatest(acc["end"], i)).alias("n"), (i + window).alias("end")), lambda acc: acc["n"])

    return let(runs, lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), 0).otherwise(
        F.coalesce(covered(r), F.lit(0)))).cast("long")


def judged(df: DataFrame, text_col: str = "text", min_words: int = 20, max_repeated: float = 0.3,
           max_lost: float = 0.3) -> DataFrame:
    """``row`` (the whole input row), counts, ``base_failed``, ``kept`` and ``clean_text`` for every row of ``df``.

    A document fails the base rules with fewer than ``min_words`` words or with
    more than ``max_repeated`` of them in repeated runs.  Of the others, those
    that lose more than ``max_lost`` of their characters with the failed lines are
    not kept.  ``clean_text`` is the text without failed lines; a null text has no
    words, is not kept and stays null.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = df.select(F.struct("*").alias("row"), F.col(text_col).alias("text")).withColumn("words", words_of(text))
    counted = docs.select(
        "row", "text", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        repeated_window_words(F.col("words")).alias("n_repeat_words"),
        F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.filter(F.split("text", "\n"), lambda x: failed_rule(x).isNull()).alias("good"))
    base_failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    clean = F.array_join("good", "\n")
    kept_chars = F.length(F.regexp_replace(F.coalesce("clean_text", F.lit("")), SPACE, ""))
    return (counted.select("row", "n_words", "word_chars", "n_symbols",
                           (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                           "n_repeat_words", base_failed.alias("base_failed"), clean.alias("clean_text"))
            .withColumn("kept", ~F.col("base_failed") & (kept_chars >= (1 - max_lost) * F.col("word_chars"))))


def clean_documents(df: DataFrame, text_col: str = "text", length_col: str | None = "n_chars", **limits) -> DataFrame:
    """The kept rows of ``df`` with their cleaned texts; ``length_col``, if the table has it, is brought up to date."""
    return with_clean_text(judged(df, text_col, **limits).where("kept"), df, text_col, length_col)


def with_clean_text(rows: DataFrame, like: DataFrame, text_col: str, length_col: str | None) -> DataFrame:
    """The columns of ``like`` from ``rows(row, clean_text)``, with the clean text in place of the old one."""
    new = {text_col: F.col("clean_text"), length_col: F.length("clean_text")}
    return rows.select(*[new.get(f.name, F.col("row").getField(f.name)).cast(f.dataType).alias(f.name)
                         for f in like.schema])
