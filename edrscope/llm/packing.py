"""Packing of documents into training sequences of a fixed length, in their given order.

Sequences are windows over the stream of tokens. Dynamic programming chooses where windows end,
at document or sentence ends, so that padding plus penalties for cut documents are least; a
monotone queue finds the best start of each window in constant time. Stretches without a
sentence end can be cut anywhere at a higher penalty.

Null texts count as empty: such a document is its end token alone. Repeated rows are packed as
often as they occur. An empty table gives no pieces. Other columns are not read.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from edrscope.llm.word_tokenizer import word_tokenizer

PIECES = "doc_id long, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long"
_BLOCK = 1 << 18  # tokens whose cuts are chosen together
_ROWS = 200  # documents encoded at once


class Run(NamedTuple):
    """Consecutive tokens of a document, from its token ``start`` on."""

    doc_id: int
    start: int
    total: int
    tokens: np.ndarray


def cut_candidates(runs: list[Run], ends_sentence: np.ndarray, costs: tuple[int, int], free: int) -> tuple[list[int], list[int]]:
    """Places where windows may end, and the penalty of each: 0 at document ends.

    ``costs``: penalty at a sentence end and elsewhere; ``free``: the distance of extra places in
    stretches without any.
    """
    tokens = np.concatenate([r.tokens for r in runs])
    price = np.zeros(len(tokens) + 1, np.int64)
    price[1:][ends_sentence[tokens]] = 1
    price[np.cumsum([len(r.tokens) for r in runs])] = 2
    places = np.flatnonzero(price)
    gaps = np.diff(places, prepend=0)
    extra = [np.arange(p - g + free, p, free) for p, g in zip(places[gaps > free], gaps[gaps > free], strict=True)]
    places = np.sort(np.concatenate([places, *extra]))
    return [0, *places.tolist()], [0, *np.array([costs[1], costs[0], 0])[price[places]].tolist()]


def best_cuts(places: list[int], penalties: list[int], size: int) -> list[int]:
    """Window ends of least total padding and penalty; windows hold at most ``size`` tokens."""
    back = [0] * len(places)
    queue = deque([(0, 0, 0)])  # (cost up to a place + the place, place, its number), both rising
    for k in range(1, len(places)):
        place = places[k]
        while queue[0][1] < place - size:
            queue.popleft()
        key = queue[0][0] + size + penalties[k]  # padding is size - (place - start)
        back[k] = queue[0][2]
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, place, k))
    cuts, k = [], len(places) - 1
    while k:
        cuts.append(places[k])
        k = back[k]
    return cuts[::-1]


def split_runs(runs: Iterable[Run], cuts: list[int]) -> Iterator[list[Run]]:
    """The runs of each window."""
    window, at, cuts = [], 0, iter(cuts)
    end = next(cuts, None)
    for run in runs:
        while len(run.tokens) and end is not None and at + len(run.tokens) >= end:
            head = end - at
            yield [*window, run._replace(tokens=run.tokens[:head])]
            run = run._replace(start=run.start + head, tokens=run.tokens[head:])
            window, at, end = [], end, next(cuts, None)
        if len(run.tokens):
            window.append(run)
            at += len(run.tokens)


def pack_documents(
    documents: DataFrame, tokenizer_file: str, size: int = 2048, end_token: int = 1,
    sentence_cost: int = 8, word_cost: int = 64,
) -> DataFrame:
    """Pieces (``PIECES``) of ``documents`` (doc_id, text), packed within each partition.

    ``tokens`` holds little-endian unsigned 32-bit ids; ``start`` counts the document's tokens
    before the piece and ``offset`` those of its sequence. Only the last sequence of a partition
    can be far from full.
    """

    def windows(runs: list[Run], ends_sentence: np.ndarray) -> list[list[Run]]:
        places, penalties = cut_candidates(runs, ends_sentence, (sentence_cost, word_cost), size // 16)
        return list(split_runs(runs, best_cuts(places, penalties, size)))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_file)
        end = np.array([end_token], "<u4").tobytes()
        number = TaskContext.get().partitionId() << 33
        runs: list[Run] = []
        held = 0

        def rows(full: list[list[Run]]) -> pa.RecordBatch:
            nonlocal number
            columns: list[list] = [[] for _ in range(7)]
            for window in full:
                offset = 0
                for r in window:
                    n = len(r.tokens)
                    for column, value in zip(columns, (r.doc_id, r.start, n, r.tokens.tobytes(), r.total, number, offset), strict=True):
                        column.append(value)
                    offset += n
                number += 1
            kinds = [pa.binary() if i == 3 else pa.int64() for i in range(7)]
            names = [field.split()[0] for field in PIECES.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

        for batch in batches:
            for i in range(0, len(batch), _ROWS):
                ids, texts = (column.to_pylist() for column in batch.slice(i, _ROWS).columns)
                for doc_id, packed in zip(ids, tokenizer.encode([text or "" for text in texts]), strict=True):
                    tokens = np.frombuffer(packed + end, "<u4")
                    runs.append(Run(doc_id, 0, len(tokens), tokens))
                    held += len(tokens)
                    if held >= _BLOCK:
                        *full, last = windows(runs, tokenizer.ends_sentence)
                        yield rows(full)
                        runs, held = last, sum(len(r.tokens) for r in last)
        if runs:
            yield rows(windows(runs, tokenizer.ends_sentence))

    return documents.select("doc_id", "text").mapInArrow(pack, PIECES)
