import random

import numpy as np
from pyspark.sql import functions as F

from edrscope.llm.winnowing import fingerprint, likeness, rolling_hashes, window_minima, winnow


def test_minima_and_hashes_match_plain_versions():
    draw = random.Random(4)
    for size in (1, 5, 40, 79):
        text = "".join(draw.choices("ab", k=size))
        codes = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64)
        gram = min(4, size)
        hashes = rolling_hashes(codes, gram)
        grams = [text[i : i + gram] for i in range(size - gram + 1)]
        assert len(set(hashes.tolist())) == len(set(grams)) == len(set(zip(grams, hashes.tolist(), strict=True)))
        for window in (1, 3, 64):
            w = min(window, len(hashes))
            expected = {max(range(i, i + w), key=lambda j: (-int(hashes[j]), j)) for i in range(len(hashes) - w + 1)}
            assert window_minima(hashes, window).tolist() == sorted(expected)


def test_a_long_shared_passage_is_always_found():
    draw = random.Random(9)

    def make(n):
        return "".join(draw.choices("abcdefgh ", k=n))

    for _ in range(50):
        shared = make(12 + 64 - 1)
        a, b = (make(draw.randint(0, 900)) + shared + make(draw.randint(0, 900)) for _ in range(2))
        assert set(winnow(a, 12, 64)[0]) & set(winnow(b, 12, 64)[0])


def test_a_passage_is_represented_alike_in_short_and_long_texts():
    draw = random.Random(2)
    passage, rest = ("".join(draw.choices("abcdefgh ", k=n)) for n in (300, 5000))
    short, long = (dict(zip(*map(np.ndarray.tolist, winnow(t, 12, 32)[::-1]), strict=True)) for t in (passage, passage + rest))
    inside = 300 - 12 + 1 - 32  # later places depend on what follows the passage
    assert {at: h for at, h in short.items() if at < inside} == {at: h for at, h in long.items() if at < inside}


def test_odd_rows(odd):
    rows = odd.select("text", fingerprint("text").alias("f")).select("text", "f", likeness(F.col("f"), F.col("f")).alias("own")).collect()
    assert len(rows) == odd.count() and {r.own for r in rows} == {1.0}
    by_text = {}
    for r in rows:
        assert bool(r.f.hashes) == bool(r.text) and r.f.positions == sorted(r.f.positions)
        assert by_text.setdefault(r.text, r.f) == r.f
    assert odd.limit(0).select(fingerprint("text")).count() == 0
