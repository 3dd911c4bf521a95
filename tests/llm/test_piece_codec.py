import os

import random
import tracemalloc

import numpy as np
from sentencepiece import SentencePieceProcessor

from edrscope.llm import piece_codec
from edrscope.llm.piece_codec import _BYTE_COST, MARKER, PieceCodec, decode, encode

FILE = "piece_bpe_32k.model"


def test_best_cut_and_exact_round_trip(tokenizers):
    path = os.path.join(tokenizers, FILE)
    codec, model = PieceCodec(path), SentencePieceProcessor(model_file=path)
    ids = {model.id_to_piece(i): i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}

    def best(text):
        marked = MARKER + text.replace(" ", MARKER)
        scores = [0.0]
        for end in range(1, len(marked) + 1):
            cuts = [scores[a] + codec.scores[ids[marked[a:end]]] for a in range(max(0, end - 16), end) if marked[a:end] in ids]
            fallback = [] if marked[end - 1] in ids else [scores[-1] - _BYTE_COST * len(marked[end - 1].encode())]
            scores.append(max(cuts + fallback))
        return scores[-1]

    for text in ["a", " ", "  two  spaces ", "line\nbreak\t\x00", "漢字😀é é xyz", "▁a", "thethethe" * 40, "漢字かな" * 90 + "end", "The river, by and by."]:
        packed = codec.encode([text])[0]
        found = np.frombuffer(packed, "<u4")
        in_bytes = np.isin(found, codec.byte_ids)
        assert np.isclose(codec.scores[found[~in_bytes]].sum() - _BYTE_COST * in_bytes.sum(), best(text))
        assert codec.decode(packed) == text.replace(MARKER, " ")


def test_odd_rows(odd, tokenizers):
    path = os.path.join(tokenizers, FILE)
    rows = odd.select("text", encode("text", path).alias("ids")).select("text", decode("ids", path).alias("back")).collect()
    assert len(rows) == odd.count()
    assert all(r.back == (r.text or "").replace(MARKER, " ") for r in rows)
    assert odd.limit(0).select(encode("text", path)).count() == 0


def test_a_long_run_needs_little_memory(tokenizers):
    codec = PieceCodec(os.path.join(tokenizers, FILE))
    runs = ["".join(random.Random(3).choices("ABCabc019+/漢", k=1_000_000))]
    ordinary = [f"The river number {i}, by and by." for i in range(200)]
    tracemalloc.start()
    packed = codec.encode([*runs, *ordinary])
    assert tracemalloc.get_traced_memory()[1] < 400 << 20
    tracemalloc.stop()
    assert [codec.decode(p) for p in packed] == [*runs, *ordinary]


def test_the_same_cut_in_one_stretch_or_many(tokenizers, monkeypatch):
    codec = PieceCodec(os.path.join(tokenizers, FILE))
    text = "".join(random.Random(4).choices("the漢nrivo\n", k=3_000))
    whole = codec.encode([text])[0]
    codec.words.values.clear()
    monkeypatch.setattr(piece_codec, "_STRETCH", 50)
    assert codec.encode([text])[0] == whole
    codec.words.values.clear()
    monkeypatch.setattr(piece_codec, "_LONG", 5_000)
    assert codec.encode([text])[0] == whole
