"""Personal data in texts: fixed formats plus identifiers found by bootstrapping from their context.

E-mail and IP addresses, card and phone numbers are found by format. They seed a graph that ties
each of them, as a whole, and every identifier-like token to the lexical patterns around it (the
words beside it, its own prefix). Patterns are scored by the share of their tokens that are known, tokens by their best
pattern, for a few rounds; tokens that end up with a high score are new identifiers.

Patterns that stay trusted when the ordinary words in their place are counted too also propose
whatever else stands there: short codes, names without a digit, numbers written in groups. Those
are reported only where they stand in such a place, since elsewhere they may be ordinary words.

All of it runs as built-in functions. The rounds work on the tokens alone.
Null texts count as empty and have no spans. Repeated rows each get the same spans. An empty table
gives an empty result; extra columns are not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edrscope.llm.expressions import bound, total
from edrscope.llm.staging import staged

#: Kinds of spans in the order in which they are listed; the last is what contexts reveal.
KINDS = ("email", "ip", "card", "phone", "identifier")

_ADDRESS = "[A-Za-z0-9._%+-]"
# Possessive quantifiers and look-behinds keep the work linear on very long runs of one kind.
_FORMATS = {
    "email": rf"(?:\G|(?<!{_ADDRESS})){_ADDRESS}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_TOKEN = r"(?<![^\s\"'(])(?=[^\s0-9]*+[0-9])[^\s\"'(]\S{6,}[^\s.,;:!?)\"']"  # 8 or more characters with a digit
_CHUNK = r"[^\s\"'(]\S*(?<![.,;:!?)\"'])"
_NUMBERED = rf"(?=[^\s0-9]*+[0-9]){_CHUNK}"
#: A word, or groups with digits such as those of an account number, with short groups of capitals in between.
_UNIT = rf"(?<![^\s\"'(])(?:{_NUMBERED}(?: (?:[A-Z]{{1,6}} )?{_NUMBERED})*+|{_CHUNK})"
_NEARBY = 128  # characters searched for the word beside a token
_LONGEST_WORD = 40  # longer words beside a token are no pattern


def running_totals(values: Column) -> Column:
    """For each element of an array of long the sum up to and with it.

    Sums of blocks come first, so that long arrays take far fewer steps than their square.
    """

    def within(v: Column) -> Column:
        width = F.greatest(F.ceil(F.sqrt(F.size(v))).cast("int"), F.lit(1))
        blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(v) / width).cast("int")), lambda b: total(F.slice(v, (b * width + 1).cast("int"), width)))
        before = bound(blocks, lambda s: F.transform(s, lambda _, b: total(F.slice(s, F.lit(1), b))))

        def upto(sums: Column, i: Column) -> Column:
            block = F.floor(i / width).cast("int")
            return F.get(sums, block) + total(F.slice(v, block * width + 1, i % width + 1))

        return bound(before, lambda sums: F.transform(v, lambda _, i: upto(sums, i)))

    return bound(values, within)


def find_spans(text: Column, pattern: str) -> Column:
    """Leftmost matches that don't overlap: array of struct(start, end, value, before, after).

    ``start`` and ``end`` (exclusive) count code points; ``before`` and ``after`` are the text up
    to and with the neighbouring match.
    """

    def place(parts: Column) -> Column:
        values, gaps = parts["values"], parts["gaps"]
        steps = F.transform(values, lambda v, i: (F.length(F.get(gaps, i)) + F.length(v)).cast("long"))
        return bound(
            running_totals(steps),
            lambda ends: F.transform(
                values,
                lambda v, i: F.struct(
                    (F.get(ends, i) - F.length(v)).alias("start"),
                    F.get(ends, i).alias("end"),
                    v.alias("value"),
                    F.concat(F.coalesce(F.get(values, i - 1), F.lit("")), F.get(gaps, i)).alias("before"),
                    F.concat(F.get(gaps, i + 1), F.coalesce(F.get(values, i + 1), F.lit(""))).alias("after"),
                ),
            ),
        )

    parts = F.struct(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("values"), F.split(text, pattern, -1).alias("gaps")
    )
    return F.when(text.rlike(pattern), bound(parts, place))


def _valid(kind: str, value: Column) -> Column:
    digits = F.length(F.regexp_replace(value, "[^0-9]", ""))
    return {
        "email": F.lit(True),
        "ip": value.rlike(rf"^{_BYTE}\.{_BYTE}\.{_BYTE}\.{_BYTE}$"),
        "card": digits.between(16, 19) & F.call_function("luhn_check", F.regexp_replace(value, "[ -]", "")),
        "phone": digits.between(8, 15),
    }[kind]


def _described(s: Column) -> list[Column]:
    """Place, hash and lexical patterns of a match."""
    before = F.right(s["before"], F.lit(_NEARBY))
    left = F.regexp_extract(before, rf"(?<!\S)(\S{{1,{_LONGEST_WORD}}})\s*[^\s\"'(]*$", 1)
    right = F.regexp_extract(F.left(s["after"], F.lit(_NEARBY)), rf"^\S*\s+(\S{{1,{_LONGEST_WORD}}})(?!\S)", 1)
    glued = F.concat(F.regexp_extract(before, r"([^\s\"'(]*)$", 1), s["value"])
    prefix = F.regexp_extract(glued, r"^([^\s0-9=:]+[=:])", 1)
    patterns = F.array(F.concat(F.lower(left), F.lit(" _")), F.concat(F.lit("_ "), F.lower(right)), F.concat(prefix, F.lit("_")))
    return [
        s["start"].alias("start"),
        s["end"].alias("end"),
        F.xxhash64(s["value"]).alias("token"),
        F.filter(patterns, lambda p: ~p.isin(" _", "_ ", "_")).alias("patterns"),
    ]


def formatted_spans(text: Column) -> Column:
    """Spans of the fixed formats with the lexical patterns around them.

    Array of struct(kind, start, end, token, patterns), kind as place in ``KINDS``.
    """
    digit = text.rlike("[0-9]")
    present = {"email": F.contains(text, F.lit("@")), "ip": digit, "card": digit, "phone": F.contains(text, F.lit("+"))}
    none = F.array().cast("array<struct<kind:int,start:bigint,end:bigint,token:bigint,patterns:array<string>>>")

    def of(kind: str) -> Column:
        valid = F.filter(F.when(present[kind], find_spans(text, _FORMATS[kind])), lambda s: _valid(kind, s["value"]))
        number = F.lit(KINDS.index(kind)).alias("kind")
        return F.coalesce(F.transform(valid, lambda s: F.struct(number, *_described(s))), none)

    return F.concat(*[of(kind) for kind in _FORMATS])


def _tokens(text: Column) -> Column:
    """Identifier-like tokens with the lexical patterns they stand in."""
    return F.transform(F.when(text.rlike("[0-9]"), find_spans(text, _TOKEN)), lambda s: F.struct(*_described(s)))


def score_tokens(edges: DataFrame, others: DataFrame | None = None, rounds: int = 3, least_tokens: int = 3) -> DataFrame:
    """``(token, pattern, score, known)``: the distinct ``edges`` (token, pattern, known) with their token's score.

    A pattern's score is the mean score of its distinct tokens, with one unknown token added;
    patterns with fewer than ``least_tokens`` known tokens say nothing. A token's score is that
    of its best pattern, a known token's is 1. ``others`` (pattern, others) gives the number of other
    words in a pattern's place, which count as unknown tokens; patterns it doesn't list say nothing.
    """
    edges = staged(edges.groupBy("token", "pattern").agg(F.max(F.col("known").cast("double")).alias("known")))
    scores = edges.select("token", "pattern", F.col("known").alias("score"))
    for _ in range(rounds):
        trust = pattern_trust(scores, others, least_tokens)
        tokens = edges.join(trust, "pattern").groupBy("token").agg(F.max("trust").alias("best"))
        scores = staged(
            edges.join(tokens, "token", "left").select(
                "token", "pattern", F.greatest("known", F.coalesce("best", F.lit(0.0))).alias("score"), "known"
            )
        )
    return scores


def pattern_trust(scores: DataFrame, others: DataFrame | None = None, least_tokens: int = 3) -> DataFrame:
    """``(pattern, trust)`` of the patterns that enough known tokens back, from scores as in ``score_tokens``."""
    sums = scores.groupBy("pattern").agg(
        F.sum("score").alias("sum"), F.count("*").alias("tokens"), F.sum((F.col("score") > 0.5).cast("int")).alias("backing")
    )
    sums = sums.withColumn("others", F.lit(0)) if others is None else sums.join(others, "pattern")
    trust = F.col("sum") / (F.col("tokens") + F.col("others") + 1)
    return sums.filter(F.col("backing") >= least_tokens).select("pattern", trust.alias("trust"))


def _replaced(text: Column, spans: Column) -> Column:
    """``text`` with each of ``spans`` replaced by its kind; those that overlap an earlier one are part of it."""
    names = F.array(*[F.lit(f"<{kind}>") for kind in KINDS])

    def replaced(by_start: Column) -> Column:
        def piece(s: Column, i: Column) -> Column:
            following = F.coalesce(F.get(by_start, i + 1)["start"], F.length(text).cast("bigint"))
            kept = F.substring(text, (s["end"] + 1).cast("int"), F.greatest(following - s["end"], F.lit(0)).cast("int"))
            inside = F.coalesce(F.get(by_start, i - 1)["end"] > s["start"], F.lit(False))
            return F.concat(F.when(inside, "").otherwise(F.get(names, s["kind"])), kept)

        first = F.substring(text, F.lit(1), F.get(by_start, F.lit(0))["start"].cast("int"))
        return F.concat(first, F.array_join(F.transform(by_start, piece), ""))

    by_start = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.when(F.size(spans) > 0, bound(by_start, replaced)).otherwise(text)


def _places(documents: DataFrame, text: Column) -> DataFrame:
    """``(text_hash, pattern, word)``: every word of the texts in each pattern around it."""
    words = documents.select(F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"), F.split(text, r"\s+").alias("words"))
    pairs = words.select("text_hash", F.explode(F.arrays_zip("words", F.slice("words", F.lit(2), F.size("words")).alias("next"))).alias("p")).select(
        "text_hash", F.col("p.words").alias("word"), F.col("p.next").alias("next")
    )
    own = F.when(
        F.contains(F.col("word"), F.lit("=")) | F.contains(F.col("word"), F.lit(":")),
        F.concat(F.regexp_extract("word", r"^[\"'(]*([^\s0-9=:]+[=:])\S", 1), F.lit("_")),
    )
    places = F.array(
        F.struct(F.concat(F.lower("word"), F.lit(" _")).alias("pattern"), F.col("next").alias("word")),
        F.struct(F.concat(F.lit("_ "), F.lower("next")).alias("pattern"), F.col("word").alias("word")),
        F.struct(own.alias("pattern"), F.col("word").alias("word")),
    )
    return pairs.select("text_hash", F.explode(places).alias("p")).select("text_hash", "p.pattern", "p.word").filter(
        (F.length("pattern") <= _LONGEST_WORD + 2) & (F.col("word") != "")
    )


def _is_known(word: Column) -> Column:
    """Whether a word holds what stands for a formatted span when words are counted."""
    return F.contains(word, F.lit("<")) & word.rlike("<(?:" + "|".join(_FORMATS) + ")>")


def count_other_words(documents: DataFrame, patterns: DataFrame) -> DataFrame:
    """``(pattern, others)``: about how many distinct words, but for known data and tokens, stand in each pattern."""
    text, word = F.coalesce("text", F.lit("")), F.col("word")
    places = _places(documents, _replaced(text, formatted_spans(text))).join(patterns, "pattern")
    scored = _is_known(word) | ((F.length(word) >= 8) & word.rlike("[0-9]"))
    return places.groupBy("pattern").agg(F.approx_count_distinct(F.when(~scored, word)).alias("others"))


def propose_spans(documents: DataFrame, trusted: DataFrame) -> DataFrame:
    """``(text_hash, proposed)``: what stands in the places of ``trusted`` (pattern), as array of struct(kind, start, end)."""
    text = F.coalesce("text", F.lit(""))
    places = _places(documents, _replaced(text, formatted_spans(text))).join(trusted, "pattern")
    near = staged(places.filter(~_is_known(F.col("word"))).groupBy("text_hash").agg(F.collect_set("pattern").alias("near")))
    number = F.lit(KINDS.index("identifier")).alias("kind")
    units = F.transform(find_spans(text, _UNIT), lambda s: F.struct(*_described(s)))
    inside = F.filter(units, lambda u: F.arrays_overlap(u["patterns"], F.col("near")))
    return (
        documents.withColumn("text_hash", F.xxhash64(text))
        .select("text_hash", "text")
        .join(near, "text_hash")
        .select("text_hash", F.transform(inside, lambda u: F.struct(number, u["start"].alias("start"), u["end"].alias("end"))).alias("proposed"))
        .dropDuplicates(["text_hash"])
    )


def find_personal_data(documents: DataFrame, least_score: float = 0.5, rounds: int = 3) -> DataFrame:
    """``(doc_id, text_hash, spans)`` for each row of ``documents`` (doc_id, text).

    ``spans`` is an array of struct(kind, start, end) sorted by kind (place in ``KINDS``), then
    start, in code points with the end exclusive. ``text_hash`` is the xxhash64 of the text.
    Identifiers are reported from a score of ``least_score`` on.
    """
    text = F.coalesce("text", F.lit(""))
    facts = staged(
        documents.select("doc_id", F.xxhash64(text).alias("text_hash"), formatted_spans(text).alias("known"), _tokens(text).alias("tokens"))
    ).withColumn("spans", F.transform("known", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))))
    row = ["doc_id", "text_hash"]
    nothing = F.lit(None)
    marks = (
        facts.select(*row, F.explode("tokens").alias("t"))
        .select(*row, "t.start", "t.end", "t.token", "t.patterns", nothing.cast("bigint").alias("known_start"), nothing.cast("bigint").alias("known_end"))
        .union(
            facts.select(*row, F.explode("spans").alias("s")).select(
                *row, "s.start", "s.end", nothing.cast("bigint"), nothing.cast("array<string>"), "s.start", "s.end"
            )
        )
    )
    order = Window.partitionBy(*row).orderBy("start")
    covered = (F.max("known_end").over(order.rangeBetween(Window.unboundedPreceding, 0)) > F.col("start")) | (
        F.min("known_start").over(order.rangeBetween(0, Window.unboundedFollowing)) < F.col("end")
    )
    tokens = staged(
        marks.withColumn("covered", F.coalesce(covered, F.lit(False)))
        .filter(F.col("token").isNotNull() & ~F.col("covered"))
        .drop("covered", "known_start", "known_end")
    )
    seeds = facts.select(F.explode("known").alias("s")).select("s.token", F.explode("s.patterns").alias("pattern"), F.lit(True).alias("known"))
    edges = staged(seeds.union(tokens.select("token", F.explode("patterns").alias("pattern"), F.lit(False))).distinct())
    likely = F.col("trust") >= least_score  # counting other words only lowers a pattern's trust
    candidates = staged(pattern_trust(score_tokens(edges, rounds=rounds)).filter(likely).select("pattern"))
    others = staged(count_other_words(documents, candidates))
    edges = score_tokens(edges, others, rounds)
    trusted = staged(pattern_trust(edges, others).filter(likely).select("pattern"))
    scores = edges.groupBy("token").agg(F.max("known").alias("known"), F.max("score").alias("score")).filter("known = 0").select("token", "score")
    found = (
        tokens.join(scores.filter(F.col("score") >= least_score), "token")
        .groupBy(*row)
        .agg(F.collect_set(F.struct(F.lit(KINDS.index("identifier")).alias("kind"), "start", "end")).alias("more"))
    )
    none = F.array().cast("array<struct<kind:int,start:bigint,end:bigint>>")
    free = F.filter(
        F.coalesce("proposed", none),
        lambda p: ~F.exists("spans", lambda s: (s["start"] < p["end"]) & (p["start"] < s["end"])),
    )
    spans = F.sort_array(F.concat("spans", F.array_union(F.coalesce("more", none), free)))
    proposed = propose_spans(documents, trusted)
    found = found.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "more")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    return facts.join(found, same, "left").join(proposed, "text_hash", "left").select("doc_id", "text_hash", spans.alias("spans"))


def describe_spans(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def mask_personal_data(documents: DataFrame, **options: float) -> DataFrame:
    """``documents`` with every span of personal data in ``text`` replaced by its kind, as ``<email>``.

    Spans that overlap an earlier one are part of its replacement. Null texts stay null.
    """
    found = find_personal_data(documents, **options).filter(F.size("spans") > 0).dropDuplicates(["doc_id", "text_hash"])
    spans = found.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("spans").alias("_spans"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64(F.coalesce("text", F.lit(""))) == F.col("_hash"))
    text = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(_replaced(F.col("text"), F.col("_spans")))
    return documents.join(spans, same, "left").select(*[text.alias(c) if c == "text" else F.col(c) for c in documents.columns])
