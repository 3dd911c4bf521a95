import random

import numpy as np
import xxhash

from edrscope.llm import simhash
from edrscope.llm.components import connected_components


def plain_components(ids, near):
    label = dict.fromkeys(ids)
    for start in sorted(label):
        todo = [start] if label[start] is None else []
        while todo:
            node = todo.pop()
            if label[node] is None:
                label[node] = start
                todo += [other for other in label if near(node, other)]
    return label


def test_links_join_all_fingerprints_within_reach(spark, monkeypatch):
    draw = random.Random(6)
    prints = {draw.getrandbits(64) for _ in range(40)}
    for p in list(prints):  # chains of small changes
        for _ in range(draw.randint(0, 6)):
            p ^= sum({1 << draw.randrange(64) for _ in range(draw.randint(1, 4))})
            prints.add(p)
    ids = dict(enumerate(sorted(prints)))
    rows = spark.createDataFrame([(int(np.uint64(p).astype(np.int64)), i) for i, p in ids.items()], "fingerprint long, id long")
    expected = plain_components(ids, lambda a, b: (ids[a] ^ ids[b]).bit_count() <= 3)
    for cell in (simhash._CELL, 3):  # with 3, crowded blocks are dealt to several tasks
        monkeypatch.setattr(simhash, "_CELL", cell)
        found = {r.node: r.component for r in connected_components(simhash.near_links(rows)).collect()}
        assert {i: found.get(i, i) for i in ids} == expected


def test_fingerprint_bits_are_a_majority_vote():
    text = "The quick\tbrown fox\nÉtoile jumps THE quick brown fox"
    words = text.replace("T", "t").replace("HE", "he").split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.text_fingerprint(text, 3) % (1 << 64) == expected
    assert simhash.text_fingerprint("A b", 3) % (1 << 64) == xxhash.xxh64_intdigest("a b", 42)


def test_odd_rows(odd):
    rows = simhash.near_duplicates(odd).collect()
    assert len(rows) == odd.count()
    groups = {r.doc_id: (r.fingerprint, r.component_id) for r in rows}
    assert groups[0] == groups[1] == groups[2] == (0, 0)  # null, empty and blank
    assert groups[4] == groups[5] and groups[5][1] == 4
    assert simhash.near_duplicates(odd.limit(0)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(7, 7), (200, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert all(found[i] == 100 for i in range(101, 161)) and all(found[i] == 7 for i in range(200, 260))
