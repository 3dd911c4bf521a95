"""Line-first cleaning of documents with built-in functions only.

Each line is judged by itself: too many marks for its words (punctuation), a menu of links or a
stray fragment (navigation), or a notice found on countless pages (boilerplate). Failing lines
are removed, and a document that loses too much of its text is rejected. Documents that are very
short or repeat themselves at length are rejected beforehand.

Null texts count as empty: no words, no lines, rejected. Repeated rows are judged alike, an empty
table gives an empty result, and columns of the input that clash with a new one are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edrscope.llm.expressions import BLANKS, bound, split_words, total

#: Notices that say nothing about the text they stand in.
BOILERPLATE = (
    "all rights reserved", "licensed under", "terms of use", "terms of service", "privacy policy",
    "cookie policy", "uses cookies", "enable javascript", "subscribe to our newsletter",
    "powered by", "click here", "skip to content",
)
_MARKS = r"[!#*$%&|<>=_~^{}\[\]\\]"


def repeated_words(words: Column, window: int = 8) -> Column:
    """Number of words in windows of ``window`` words that occur twice or more in the text."""
    last = F.size(words) - window + 1
    hashes = F.when(
        last > 1, F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice(words, i, F.lit(window))))
    ).otherwise(F.array().cast("array<bigint>"))

    def positions(keyed: Column) -> Column:  # of windows whose neighbour in hash order is equal
        def repeats(x: Column, i: Column) -> Column:
            same = [F.coalesce(F.get(keyed, at)["hash"] == x["hash"], F.lit(False)) for at in (i - 1, i + 1)]
            return same[0] | same[1]

        return F.sort_array(F.transform(F.filter(keyed, repeats), lambda x: x["at"]))

    def covered(at: Column) -> Column:  # a window adds the words up to the next one
        reach = F.transform(at, lambda x, i: F.least(F.lit(window), F.coalesce(F.get(at, i + 1) - x, F.lit(window))))
        return total(F.transform(reach, lambda x: x.cast("long")))

    def count(h: Column) -> Column:
        keyed = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(
            bound(bound(keyed, positions), covered)
        )

    return bound(hashes, count)


def line_fault(line: Column) -> Column:
    """``punctuation``, ``navigation``, ``boilerplate`` or null for one line with a word."""
    words = F.size(F.split(F.trim(line), rf"[{BLANKS}]+"))
    marks = F.regexp_count(line, F.lit(_MARKS))
    low = F.lower(line)
    notice = F.lit(False)
    for phrase in BOILERPLATE:
        notice = notice | low.contains(phrase)
    return (
        F.when(notice & (words <= 40), "boilerplate")
        .when((F.regexp_count(line, F.lit(r" [|>»·] ")) * 4 >= words) & (words >= 3), "navigation")
        .when((words <= 2) & ~line.rlike(r"[.!?:;,\"')…。]\s*$"), "navigation")
        .when(marks * 3 >= words, F.when(marks >= 2, "punctuation"))
    )


def clean_documents(documents: DataFrame, max_lost: float = 0.5, min_words: int = 20) -> DataFrame:
    """``documents`` (text, ...) with the cleaned text, the counts behind the verdict and ``kept``.

    Added: ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (characters of
    ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier one),
    ``n_repeat_words`` (in repeated windows of eight words), ``base_failed`` (under ``min_words``
    words, or over 30% of them repeated), ``clean_text`` (lines without a fault) and ``kept``:
    neither failed nor lost more than ``max_lost`` of the characters of its lines.
    """

    def measure(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            repeated_words(words).alias("n_repeat_words"),
        )

    def judge(lines: Column) -> Column:
        clean = F.filter(lines, lambda line: line_fault(line).isNull())
        return F.struct(
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            F.length(F.array_join(lines, "")).alias("line_chars"),
            F.array_join(clean, "\n").alias("clean_text"),
        )

    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(rf"[^{BLANKS}]"))
    facts = F.struct(bound(split_words(text), measure).alias("words"), bound(lines, judge).alias("lines"))
    n_words, repeated = F.col("_facts.words.n_words"), F.col("_facts.words.n_repeat_words")
    left = F.length(F.regexp_replace("_facts.lines.clean_text", "\n", ""))
    failed = (n_words < min_words) | (100 * repeated > 30 * n_words)
    return (
        documents.withColumn("_facts", facts)
        .withColumns(
            {
                "n_words": n_words,
                "word_chars": F.col("_facts.words.word_chars"),
                "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"),
                "n_dup_lines": F.col("_facts.lines.n_dup_lines"),
                "n_repeat_words": repeated,
                "base_failed": failed,
                "clean_text": F.col("_facts.lines.clean_text"),
                "kept": ~failed & (left >= (1 - max_lost) * F.col("_facts.lines.line_chars")),
            }
        )
        .drop("_facts")
    )
