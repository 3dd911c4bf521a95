import random
import re

import pytest

from edrscope.llm.personal_data import describe_spans, find_personal_data, mask_personal_data, score_tokens

SCHEMA = "doc_id long, text string, spans string"


def luhn(digits):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def digits(value):
    return re.sub("[^0-9]", "", value)


FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(x) < 256 for x in v.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 16 <= len(digits(v)) <= 19 and luhn(digits(v))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 8 <= len(digits(v)) <= 15),
}
#: Made-up addresses and numbers, next to things that only look like them.
TEXTS = [
    "a@b.c_d@e.f x@y a@b.cc@d.ee", "1.2.3.4.5.6.7.8 300.1.1.1 0.0.0.0 001.2.3.04", "+1 (446) 555-8962. ++12 345-678-",
    "4111 1111 1111 1111 card", "4111-1111-1111-1111 4111111111111112", "é@x.y 漢 q@w.e 😀 z@z.zz", "a@b.c " * 900, "1" * 30_000,
]


def test_formats_match_a_plain_search(spark, odd):
    rows = spark.createDataFrame([(i, t, "") for i, t in enumerate(TEXTS)], SCHEMA)
    found = {r.doc_id: r.found for r in find_personal_data(rows).select("doc_id", describe_spans("spans").alias("found")).collect()}
    for i, text in enumerate(TEXTS):
        expected = [f"{k}:{m.start()}:{m.end()}" for k, (p, ok) in FORMATS.items() for m in re.finditer(p, text) if ok(m[0])]
        assert [s for s in found[i].split(",") if s and not s.startswith("identifier")] == expected
    assert find_personal_data(odd).count() == odd.count()
    assert find_personal_data(odd.limit(0)).count() == 0


def test_contexts_of_known_data_reveal_other_identifiers(spark):
    known = [(i, f"please contact user{i}@mail.example today", "") for i in range(12)]
    rows = [*known, (50, "please contact ZX-9981-QT today", ""), (51, "model ZX-1000-AB sold out", ""), (52, None, "")]
    masked = {r.doc_id: r.text for r in mask_personal_data(spark.createDataFrame([*rows, rows[0]], SCHEMA)).collect()}
    assert masked[0] == "please contact <email> today"
    assert masked[50] == "please contact <identifier> today"
    assert masked[51] == rows[-2][1] and masked[52] is None


def test_whole_spans_of_every_format_are_known_instances(spark):
    """Addresses without digits and numbers in groups teach their contexts; all are made up for the test."""
    names = ["anna.lee", "bo.chan", "cy.dahl", "di.evans"]
    cards = ["4111 1111 1111 1111", "5500 0000 0000 0004", "3400 0000 0000 0000 00", "6011 0000 0000 0004"]
    phones = [f"+44 20 7946 095{i}" for i in range(4)]
    texts = [f"please contact {n}@corp.example today" for n in names] + [f"charge card {c} now" for c in cards]
    texts += [f"ring line {p} soon" for p in phones]
    unseen = ["please contact ZX-9981-QT today", "charge card QQ-7712-AB now", "ring line WW-5513-CD soon", "model KK-1000-AB sold"]
    rows = [(i, text, "") for i, text in enumerate([*texts, *unseen])]
    masked = {r.doc_id: r.text for r in mask_personal_data(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [masked[len(texts) + i] for i in range(4)] == [
        "please contact <identifier> today", "charge card <identifier> now", "ring line <identifier> soon", unseen[3],
    ]


def test_trusted_contexts_propose_identifiers_of_any_shape(spark):
    """All addresses and identifiers are made up for the test."""
    texts = [f"please contact user{i}@mail.example today" for i in range(12)]
    unseen = ["ZX-998", "johnsmith", "DE89 3704 0044 0532 0130 00", "GB29 NWBK 6016 1331 9268 19"]
    plain = ["model ZX-998 sold out", "please read this today or tomorrow", "contact", ""]
    rows = [(i, t, "") for i, t in enumerate([*texts, *[f"please contact {u} today" for u in unseen], *plain])]
    masked = {r.doc_id: r.text for r in mask_personal_data(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [masked[12 + i] for i in range(4)] == ["please contact <identifier> today"] * 4
    assert masked[16] == plain[0] and masked[18] == plain[2]


def test_contexts_of_ordinary_words_propose_nothing(spark):
    texts = [f"write to user{i}@mail.example soon" for i in range(4)]  # made up for the test
    words = "all them us you friends parliament newspapers music".split()
    rows = [(i, t, "") for i, t in enumerate([*texts, *[f"listen to {w} often" for w in words]])]
    masked = {r.doc_id: r.text for r in mask_personal_data(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [masked[4 + i] for i in range(len(words))] == [t for _, t, _ in rows[4:]]


def test_documents_without_an_id_are_masked(spark):
    known = [(None, f"please contact user{i}@mail.example today", "") for i in range(12)]  # made up for the test
    rows = [*known, (None, "please contact ZX-9981-QT today", ""), (None, "ZX-9981-QT is back", "")]
    masked = sorted(r.text for r in mask_personal_data(spark.createDataFrame(rows, SCHEMA)).collect())
    assert masked == ["<identifier> is back", *["please contact <email> today"] * 12, "please contact <identifier> today"]


@pytest.mark.parametrize("with_others", [False, True])
def test_scores_match_a_plain_count(spark, with_others):
    draw = random.Random(2)
    edges = {(draw.randrange(25), draw.choice("abcdef")) for _ in range(70)}
    others = {p: draw.randrange(4) for p in "abcde"} if with_others else dict.fromkeys("abcdef", 0)
    known = {t: float(t < 9) for t in range(25)}
    score = dict(known)
    for _ in range(3):
        trust = {}
        for pattern in others:
            scores = [score[t] for t, p in edges if p == pattern]
            if sum(s > 0.5 for s in scores) >= 3:
                trust[pattern] = sum(scores) / (len(scores) + others[pattern] + 1)
        score = {t: max([known[t], *[trust.get(p, 0) for u, p in edges if u == t]]) for t in known}
    rows = spark.createDataFrame([(t, p, known[t] == 1) for t, p in edges], "token long, pattern string, known boolean")
    counted = spark.createDataFrame(list(others.items()), "pattern string, others long") if with_others else None
    found = score_tokens(rows.union(rows), counted).collect()
    assert {(r.token, r.pattern): pytest.approx(r.score) for r in found} == {(t, p): score[t] for t, p in edges}


def test_dates_and_order_numbers_stay(spark):
    """Numbers beside common words stay, although most long numbers there are personal; all are made up for the test."""
    texts = [f"they saw the {known} again" for i in range(9) for known in (f"+44 20 7946 095{i}", f"user{i}@mail.example")]
    words = [w + end for w in "river house garden letter parcel window table market bridge winter".split() for end in ("", "s", "like", "side")]
    plain = [f"they saw the {w} again" for w in [*words, "2024-11-05", "12.11.2024T10", "4000123412341235", "9780306406157"]]
    rows = [(i, t, "") for i, t in enumerate([*texts, *plain])]
    masked = {r.doc_id: r.text for r in mask_personal_data(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [masked[len(texts) + i] for i in range(len(plain))] == plain
    assert masked[0] == "they saw the <phone> again" and masked[1] == "they saw the <email> again"


def test_words_beside_known_numbers_stay(spark):
    calls = [f"please call me on +44 20 7946 09{i} or write" for i in range(10, 30)]  # made up for the test
    masked = mask_personal_data(spark.createDataFrame([(i, t, "") for i, t in enumerate(calls)], SCHEMA))
    assert {r.text for r in masked.collect()} == {"please call me on <phone> or write"}
