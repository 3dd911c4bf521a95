import random

import pytest

from edrscope.llm import spelling


def near(a, b):
    """One letter inserted, deleted or replaced."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def by_hand(words):
    near_words = {w: [o for o in words if near(w, o)] for w in words}
    form = {}
    for w, others in near_words.items():
        best = min(others, key=lambda o: (-words[o], o), default=None)
        form[w] = best if best and words[best] >= 2 * words[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, n, len(near_words[w]), form[w], form[w] and words[form[w]], root(w)) for w, n in words.items()}


@pytest.mark.parametrize("block", [7, 20_000])
def test_same_as_comparing_all_words(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "_BLOCK", block)
    draw = random.Random(5)
    words = {"".join(draw.choices("abÿ", k=draw.randrange(1, 7))): draw.choice([1, 2, 3, 7, 20, 90]) for _ in range(300)}
    words |= {"a" * 3_000: 5, "a" * 2_999: 50, "x": 4}
    rows = spark.createDataFrame(list(words.items()), "word string, n long")
    found = spelling.spelling_variants(rows).select("word", "n", "n_near", "form", "form_n", "root").collect()
    assert len(found) == len(words)
    assert set(map(tuple, found)) == by_hand(words)


def test_odd_texts(spark, odd):
    counts = {r.word: r.n for r in spelling.word_counts(odd).collect()}
    assert counts["same"] == 3 and counts["x"] == 1 and counts["x" * 30_000] == 1 and counts["é"] == 2
    upper = spark.createDataFrame([("ÀB Àb àb",)], "text string")
    assert {tuple(r) for r in spelling.word_counts(upper).collect()} == {("Àb", 2), ("àb", 1)}
    assert spelling.spelling_variants(spelling.word_counts(odd.limit(0))).count() == 0
