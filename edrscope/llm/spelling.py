"""Grouping words with their spelling variants: words that differ by one letter.

All beginnings of words are nodes of a trie, all endings nodes of a trie of the reversed words, and
both are numbered. A word without its letter at some place is then a pair of integers: the node
before the place and the node after it. Words that share such a pair differ in that letter only;
a word that is such a pair in whole lacks the letter. A pair is shared by one word for each letter
at most, which bounds the groups, and neighbours are counted and compared without listing pairs.

Every word points to its most frequent neighbour if that is frequent enough; following these
links leads to the root of its group. Null texts have no words, and repeated texts count each time.
Empty tables give no rows. Extra columns are not read.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edrscope.llm.staging import staged

WORD = "[A-Za-zÀ-ÿ]+"
_HELD_WORDS = 200_000  # words that a task counts before it passes them on
_BLOCK = 20_000  # words that one call numbers, on average
_DRAWN = 8  # sampled words for each block


def word_counts(documents: DataFrame, pattern: str = WORD) -> DataFrame:
    """``(word, n)``: how often each match of ``pattern`` occurs in ``text``; A-Z become lower case."""
    find = re.compile(pattern).findall

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter[str] = Counter()
        for text in (text for batch in batches for text in batch.column(0)):
            words.update(find((text.as_py() or "").encode().lower().decode()))  # bytes: A-Z only
            if len(words) > _HELD_WORDS:
                yield _counted(words)
                words.clear()
        yield _counted(words)

    counted = documents.select("text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def _counted(words: Counter[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(words.keys(), pa.string()), pa.array(words.values(), pa.int64())], ["word", "n"])


def spelling_variants(words: DataFrame, ratio: float = 2.0) -> DataFrame:
    """The group of each word of ``words`` (word, n; each word once).

    Returns ``word``, ``n``, ``n_near`` (words that differ by one inserted, deleted or replaced
    letter), ``form`` (the most frequent of these, the first in order if several are, null if it is
    less than ``ratio`` times as frequent), ``form_n`` and ``root`` (the last word reached by
    following forms).
    """
    words = staged(words.select("word", "n"))
    splitters = _splitters(words)
    heads = _node_numbers(words.select("word", "n"), splitters("word"))
    tails = _node_numbers(words.select(F.reverse("word").alias("word"), "n"), splitters("reversed"))
    numbered = staged(heads.join(tails.select(F.reverse("word").alias("word"), F.col("nodes").alias("tails")), "word"))
    near = _neighbours(numbered)
    all_words = numbered.select("number", "word", "n").join(near, "number", "left").withColumn("n_near", F.coalesce("n_near", F.lit(0)).cast("long"))
    linked = F.col("best.n") >= ratio * F.col("n")
    all_words = staged(all_words.select("number", "word", "n", "n_near", F.when(linked, -F.col("best.order")).alias("form_number")))
    roots = _roots(all_words.filter("form_number is not null").select("number", F.col("form_number").alias("root_number")))
    named = all_words.select(F.col("number").alias("form_number"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    ends = all_words.select(F.col("number").alias("root_number"), F.col("word").alias("root"))
    found = all_words.join(named, "form_number", "left").join(roots.join(ends, "root_number"), "number", "left")
    return found.select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))


def _splitters(words: DataFrame) -> Callable[[str], list[str]]:
    """Words that cut the vocabulary, in order of the words or the reversed ones, into blocks."""
    blocks = words.count() // _BLOCK + 1
    drawn = words.orderBy(F.xxhash64("word")).limit((blocks - 1) * _DRAWN).select("word", F.reverse("word").alias("reversed"))
    sample = drawn.collect() if blocks > 1 else []
    return lambda column: sorted(row[column] for row in sample)[_DRAWN // 2 :: _DRAWN]


def _node_numbers(words: DataFrame, splitters: list[str]) -> DataFrame:
    """``words`` with ``number`` (in word order), ``nodes`` and ``run_ends``.

    ``nodes`` numbers the trie nodes from the root to the word; ``run_ends`` tells for each letter
    whether a different one follows. Nodes that lie in several blocks are beginnings of a splitter,
    as a splitter stands between the blocks; they have the splitter's numbers in all blocks.
    """
    fixed, last, path, used = [], "", [0], 1
    for word in splitters:
        path, used = _extend(path, _common(last, word), word, used)
        fixed.append(path)
        last = word
    schema = "word string, n long, number long, nodes array<long>, run_ends array<boolean>"

    def number(rows: pa.Table) -> pa.Table:
        counts = dict(zip(rows["word"].to_pylist(), rows["n"].to_pylist(), strict=True))
        block = rows["block"][0].as_py()
        sides = [(splitters[i], fixed[i]) for i in (block - 1, block) if 0 <= i < len(splitters)]
        used = first = (block + 1) << 36
        last, path, out = "", [0], []
        for i, word in enumerate(sorted(counts)):
            path, used = _extend(path, _common(last, word), word, used)
            for splitter, numbers in sides:
                shared = _common(splitter, word) + 1
                path[:shared] = numbers[:shared]
            last = word
            ends = [a != b for a, b in zip(word, word[1:], strict=False)] + [True] * bool(word)
            out.append({"word": word, "n": counts[word], "number": first + i, "nodes": path, "run_ends": ends})
        return pa.Table.from_pylist(out, _ARROW)

    @F.arrow_udf("long")
    def block(column: pa.Array) -> pa.Array:
        return pa.array([bisect_right(splitters, w) for w in column.to_pylist()], pa.int64())

    return words.withColumn("block", block("word")).groupBy("block").applyInArrow(number, schema)


_ARROW = pa.schema(
    [("word", pa.string()), ("n", pa.int64()), ("number", pa.int64()), ("nodes", pa.list_(pa.int64())), ("run_ends", pa.list_(pa.bool_()))]
)


def _common(a: str, b: str) -> int:
    """Length of the common beginning."""
    for i, (x, y) in enumerate(zip(a, b, strict=False)):
        if x != y:
            return i
    return min(len(a), len(b))


def _extend(path: list[int], shared: int, word: str, used: int) -> tuple[list[int], int]:
    """Node numbers of ``word``, which shares ``shared`` letters with the word of ``path``."""
    new = len(word) - shared
    return path[: shared + 1] + list(range(used, used + new)), used + new


def _neighbours(words: DataFrame) -> DataFrame:
    """``(number, n_near, best)`` for the words that have neighbours; best: struct(n, order).

    ``order`` is the negative number. ``best`` is only right where it has a greater n than the word.
    """
    pairs = words.select("number", "n", "nodes", "tails", "run_ends").mapInArrow(_pairs, _PAIR)
    sorted_pairs = pairs.repartition("head", "tail").sortWithinPartitions("head", "tail", F.desc("n"), "number")
    found = sorted_pairs.mapInArrow(_compare, "number long, n_near long, best_n long, best_order long")
    return found.groupBy("number").agg(F.sum("n_near").alias("n_near"), F.max(F.struct(F.col("best_n").alias("n"), F.col("best_order").alias("order"))).alias("best"))


_PAIR = "head long, tail long, kind byte, n long, number long"
_WHOLE, _LAST_OF_RUN, _IN_RUN = 0, 1, 2  # kinds of pairs; leaving out any letter of a run gives the same word


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs of each word: before and after every letter, and cut at every place."""
    for batch in batches:
        columns: list[list[np.ndarray]] = [[] for _ in range(5)]
        for number, n, nodes, tails, run_ends in zip(*batch.columns, strict=True):
            heads, tails = np.array(nodes.values), np.array(tails.values)[::-1]
            without = np.where(np.array(run_ends.values.to_numpy(zero_copy_only=False), bool), _LAST_OF_RUN, _IN_RUN)
            kind = np.concatenate([without, np.zeros(len(heads), int)]).astype("i1")
            rows = np.concatenate([heads[:-1], heads]), np.concatenate([tails[1:], tails]), kind
            for column, values in zip(columns, (*rows, np.full(len(kind), n.as_py()), np.full(len(kind), number.as_py())), strict=True):
                column.append(values)
        if columns[0]:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in columns], ["head", "tail", "kind", "n", "number"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbours among sorted pairs; the last pair's group waits for the next batch."""
    waiting = None
    for batch in batches:
        rows = [batch[c].to_numpy() for c in ("head", "tail", "kind", "n", "number")]
        rows = rows if waiting is None else [np.concatenate(x) for x in zip(waiting, rows, strict=True)]
        head, tail = rows[:2]
        if not len(head):
            continue
        starts = np.flatnonzero(np.concatenate([[True], (head[1:] != head[:-1]) | (tail[1:] != tail[:-1])]))
        waiting = [x[starts[-1] :] for x in rows]
        if len(starts) > 1:
            yield _compare_groups(starts[:-1], *[x[: starts[-1]] for x in rows[2:]])
    if waiting is not None:
        yield _compare_groups(np.zeros(1, int), *waiting[2:])


def _compare_groups(starts: np.ndarray, kind: np.ndarray, n: np.ndarray, number: np.ndarray) -> pa.RecordBatch:
    """Number of neighbours in each pair's group, and the first of them, for groups that begin at ``starts``."""
    rows, none = np.arange(len(kind)), len(kind)
    group = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, none)))

    def of_kind(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first = np.minimum.reduceat(np.where(chosen, rows, none), starts)
        return np.add.reduceat(chosen.astype(int), starts)[group], first[group]

    (shorter, first_shorter), (last, first_last), (whole, first_whole) = map(of_kind, (kind != _WHOLE, kind == _LAST_OF_RUN, kind == _WHOLE))
    near = np.select([kind == _WHOLE, kind == _LAST_OF_RUN], [last, shorter - 1 + whole], shorter - 1)
    best = np.select([kind == _WHOLE, kind == _LAST_OF_RUN], [first_last, np.minimum(first_shorter, first_whole)], first_shorter)
    has = np.flatnonzero(near > 0)
    found = number[has], near[has], n[best[has]], -number[best[has]]
    return pa.RecordBatch.from_arrays([pa.array(x.astype("i8")) for x in found], ["number", "n_near", "best_n", "best_order"])


def _roots(links: DataFrame) -> DataFrame:
    """The last word reached from each word of ``links`` (number, root_number), which has no circles.

    Every round doubles the length of all links; n grows along them, so there are few rounds.
    """
    while True:
        links = staged(links)
        further = links.select(F.col("number").alias("root_number"), F.col("root_number").alias("further"))
        longer = links.join(further, "root_number", "left")
        if longer.filter("further is not null").isEmpty():
            return links
        links = longer.select("number", F.coalesce("further", "root_number").alias("root_number"))
