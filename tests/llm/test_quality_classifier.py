import random

import numpy as np

from edrscope.llm.quality_classifier import fit_quality_model, fit_trees, quality_score, text_statistics


def made_up_documents(count):
    """Prose-like lines of varied words, and junk that repeats words or shouts."""
    draw = random.Random(5)
    words = ["".join(draw.choices("aeiourstln", k=draw.randint(2, 9))) for _ in range(400)]
    rows = []
    for i in range(count):
        good = i % 3 > 0
        line = " ".join(draw.choices(words, k=60)) + "."
        junk = " ".join([draw.choice(words)] * 60) if i % 2 else line.upper().replace(" ", "!! ")
        rows.append((i, line if good else junk, int(good)))
    return rows


def test_held_out_accuracy_and_odd_rows(spark, odd):
    rows = made_up_documents(300)
    documents = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i < 200] + [(1, None), (999, 1)], "doc_id long, quality int")
    model = fit_quality_model(documents, labels)
    scores = {r.doc_id: r.s for r in documents.select("doc_id", quality_score("text", model).alias("s")).collect()}
    right = [(scores[i] >= 0.5) == bool(q) for i, _, q in rows if i >= 200]
    assert sum(right) >= 0.95 * len(right)
    found = odd.withColumn("score", quality_score("text", model)).collect()
    assert len(found) == odd.count() and all(0 <= r.score <= 1 for r in found)
    assert len({r.score for r in found if r.text == found[4].text}) == 1


def test_without_labels_scores_are_even(spark, odd):
    none = spark.createDataFrame([], "doc_id long, quality int")
    model = fit_quality_model(odd, none)
    assert {r.s for r in odd.select(quality_score("text", model).alias("s")).collect()} == {0.5}
    assert odd.limit(0).select(quality_score("text", model)).count() == 0


def test_flattened_trees_match_a_walk_per_row():
    draw = np.random.default_rng(3)
    x = draw.normal(size=(500, 3)).round(1)
    y = (x[:, 0] + x[:, 1] ** 2 > 0.5).astype(float)
    model = fit_trees(x, y, trees=10, depth=3)

    def walk(row):
        odds = model.prior
        for feature, threshold, leaf in zip(model.feature, model.threshold, model.leaf, strict=True):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if row[feature[node]] > threshold[node] else 1)
            odds += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-odds))

    assert np.allclose(model.score(x), [walk(row) for row in x])
    assert ((model.score(x) > 0.5) == y).mean() > 0.95
    assert text_statistics(None) == text_statistics(" ") == [0.0] * 14
