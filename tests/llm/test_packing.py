import itertools
import os
import random

import numpy as np
from tokenizers import Tokenizer

from edrscope.llm.packing import best_cuts, pack_documents
from edrscope.llm.word_tokenizer import WordTokenizer

FILE = "word_bpe_49k.json"


def test_pieces_hold_every_id_once_in_order(odd, tokenizers):
    path = os.path.join(tokenizers, FILE)
    rows = pack_documents(odd.dropDuplicates(["doc_id"]).coalesce(1), path, size=256).collect()
    plain = Tokenizer.from_file(path)
    for doc in odd.dropDuplicates(["doc_id"]).collect():
        own = sorted((r for r in rows if r.doc_id == doc.doc_id), key=lambda r: r.start)
        ids = [*plain.encode(doc.text or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(b"".join(r.tokens for r in own), "<u4").tolist() == ids
        assert [r.start for r in own] == [0, *itertools.accumulate(r.length for r in own[:-1])]
        assert {r.doc_tokens for r in own} == {len(ids)}
    sizes = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sizes.get(r.sequence_id, 0)
        sizes[r.sequence_id] = r.offset + r.length
    assert max(sizes.values()) <= 256 and sum(sizes.values()) > 0.95 * 256 * (len(sizes) - 1)
    assert pack_documents(odd.limit(0), path).count() == 0


def test_cuts_cost_as_little_as_the_best_of_all():
    draw = random.Random(8)
    for _ in range(40):
        places = [0, *itertools.accumulate(draw.randint(1, 6) for _ in range(9))]
        penalties = [0, *(draw.choice((0, 2, 5)) for _ in places[1:])]

        def cost(cuts, places=places, penalties=penalties):
            sizes = [b - a for a, b in itertools.pairwise([0, *cuts])]
            return sum(8 - s for s in sizes) + sum(penalties[places.index(c)] for c in cuts) if max(sizes) <= 8 else 10**6

        every = ([*inner, places[-1]] for n in range(9) for inner in itertools.combinations(places[1:-1], n))
        assert cost(best_cuts(places, penalties, 8)) == min(map(cost, every))


def test_word_ids_equal_those_of_the_whole_text(tokenizers):
    ours, plain = WordTokenizer(os.path.join(tokenizers, FILE)), Tokenizer.from_file(os.path.join(tokenizers, FILE))
    texts = ["<|endoftext|>. it's 'song", "é é ΣΑΣ İstanbul x\x1cy z\xa0w 漢字。 ª²", "THE!! a1.5,, $$$ ß", "\x01 a\x01b", "  a  b\n\n"]
    for text, packed in zip(texts, ours.encode(texts), strict=True):
        assert np.frombuffer(packed, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids
