import re
from collections import Counter

from pyspark.sql import functions as F

from edrscope.llm.quality_rules import clean_documents, line_fault


def counts(text):
    text = text or ""
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_counts_match_a_plain_version(odd):
    rows = clean_documents(odd).collect()
    assert len(rows) == odd.count()
    for r in rows:
        expected = counts(r.text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (expected[0] < 20 or 100 * expected[4] > 30 * expected[0])
        assert isinstance(r.kept, bool) and not (r.base_failed and r.kept)
    assert clean_documents(odd.limit(0)).count() == 0


def test_lines_are_judged_one_by_one(spark):
    lines = {
        "A plain sentence of several words ends here.": None,
        "Home | News | Sport | Contact": "navigation",
        "Read more": "navigation",
        "Buy!!! now### $$$ best%%% deal***": "punctuation",
        "All rights reserved by the owners of this page.": "boilerplate",
    }
    rows = spark.createDataFrame([(x,) for x in lines], "line string").select("line", line_fault(F.col("line")).alias("fault"))
    assert {r.line: r.fault for r in rows.collect()} == lines


def test_a_document_that_loses_most_lines_is_rejected(spark):
    prose = "This sentence has quite a few different words about rivers and old bridges near town."
    more = "Later chapters turn to weather, harvests, songs and the long road across both valleys."
    menu = "Home | News | Sport | Weather | Travel | Money | Food | Music | Books | Arts | Film | Games"
    rows = spark.createDataFrame([(1, f"{prose}\n{more}\nRead more"), (2, f"{menu}\n{menu[7:]}\nOne sentence.")], "doc_id long, text string")
    kept = {r.doc_id: (r.kept, r.clean_text) for r in clean_documents(rows).collect()}
    assert kept == {1: (True, f"{prose}\n{more}"), 2: (False, "One sentence.")}
