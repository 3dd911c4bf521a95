import itertools
import random

import numpy as np

from edrscope.llm.language_id import fit_language_model, forward_backward, language

WORDS = {"aa": ["anta", "belora", "sintu", "kalama", "oru"], "bb": ["schrek", "dwolft", "knirz", "pflag", "uft"]}


def passage(draw, lang, n):
    return " ".join(draw.choices(WORDS[lang], k=n))


def test_languages_of_whole_and_mixed_texts(spark, odd):
    draw = random.Random(2)
    rows = [(i, passage(draw, lang, 40), lang) for i, lang in enumerate(["aa", "bb"] * 30)]
    model = fit_language_model(spark.createDataFrame([*rows, (99, "anta", None)], "doc_id long, text string, lang string"))
    assert model.languages == ["aa", "bb"]
    mixed = [(0, passage(draw, "aa", 30) + " " + passage(draw, "bb", 9)), (1, passage(draw, "bb", 5))]
    found = spark.createDataFrame(mixed, "doc_id long, text string").select(language("text", model).alias("f")).collect()
    assert [r.f.lang for r in found] == ["aa", "bb"]
    assert 0.7 < found[0].f.score < 0.85 and found[1].f.score > 0.95
    by_text = {r.text: r.f for r in odd.select("text", language("text", model).alias("f")).collect()}
    for text in (None, "", " \n\t ", "1 " * 9_000):
        assert (by_text[text].lang, by_text[text].score) == ("und", 0.0)
    assert by_text["one"].lang in ("aa", "bb")


def test_no_labelled_text_gives_no_language(spark, odd):
    model = fit_language_model(odd.limit(0))
    assert {r.f.lang for r in odd.select(language("text", model).alias("f")).collect()} == {"und"}


def test_forward_backward_matches_all_paths():
    draw = np.random.default_rng(1)
    lengths, switch = np.array([4, 2, 1]), draw.normal(size=(2, 2))
    scores = draw.normal(size=(7, 2))
    expected, at = [], 0
    for n in lengths:
        marginal = np.zeros((n, 2))
        for path in itertools.product((0, 1), repeat=int(n)):
            weight = np.exp(sum(scores[at + i, s] for i, s in enumerate(path)) + sum(switch[a, b] for a, b in itertools.pairwise(path)))
            for i, s in enumerate(path):
                marginal[i, s] += weight
        expected.append(marginal / marginal.sum(1, keepdims=True))
        at += n
    assert np.allclose(forward_backward(scores, lengths, switch), np.concatenate(expected))
