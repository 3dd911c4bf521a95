"""Encoding to and decoding from SentencePiece ids with a unigram model.

A text is cut into the pieces of greatest total log score (Viterbi). Pieces are found in a
double-array trie, in which a step is one addition and one comparison, so thousands of new words
are searched together with numpy. Characters without a piece fall back to the ids of their bytes.
Long runs without spaces, as in Chinese or encoded data, are cut by a loop over the pieces found in
one stretch at a time; the memory for a run is some tens of bytes for each of its characters.

Spaces are written as the marker ``▁``, one more of which stands before the text; decoding turns
markers into spaces and drops the first. Texts come back exactly, but for markers they hold
themselves, which become spaces. Null texts count as empty and have no ids.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from edrscope.llm.word_cache import WordCache

MARKER = "▁"
_BYTE_COST = 20.0  # log score lost for each byte that stands for itself
_LONG = 200  # longer words are cut one by one
_CELLS = 1 << 16  # characters that are searched together, with those that fill up short words
_STRETCH = 1 << 16  # characters of a long word that are searched together


class DoubleArrayTrie:
    """Child c of node n is ``base[n] + c`` if ``check`` there is n; ``value`` is a piece or -1.

    ``code`` numbers the characters of the pieces from 1; others have no entry.
    """

    def __init__(self, pieces: dict[str, int]):
        self.code = {c: i for i, c in enumerate(sorted({c for p in pieces for c in p}), 1)}
        children: dict[str, list[int]] = {}
        for prefix in sorted({p[:i] for p in pieces for i in range(1, len(p) + 1)}):
            children.setdefault(prefix[:-1], []).append(self.code[prefix[-1]])
        size = 4 * len(self.code) + 8 * sum(map(len, children.values()))
        base, check, value = [0] * size, [-1] * size, [-1] * size
        letters, free, nodes = dict(enumerate(self.code, 1)), 1, [("", 0)]
        check[0] = 0
        for prefix, node in nodes:  # grows while it is read
            value[node] = pieces.get(prefix, -1)
            codes = children.get(prefix)
            if not codes:
                continue
            while check[free] >= 0:
                free += 1
            first = at = max(1, free - codes[0])
            while any(check[at + c] >= 0 for c in codes):
                at += 1
            if at > first + 32:  # few gaps are left before this place
                free = at + codes[0]
            base[node] = at
            for c in codes:
                check[at + c] = node
                nodes.append((prefix + letters[c], at + c))
        self.base, self.check, self.value = (np.array(x, np.int64) for x in (base, check, value))

    def matches(self, codes: np.ndarray, step: int = 1) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places where pieces of length 1, 2, ... start, and the pieces.

        The character after place i is at ``i + step``; words end with code 0.
        """
        start = np.flatnonzero(codes)
        node, at = np.zeros(len(start), np.int64), start
        while len(start):
            child = np.minimum(self.base[node] + codes[at], len(self.check) - 1)
            found = (self.check[child] == node) & (codes[at] > 0)
            start, node, at = start[found], child[found], np.minimum(at[found] + step, len(codes) - 1)
            piece = self.value[node]
            whole = piece >= 0
            yield start[whole], piece[whole]


class PieceCodec:
    """Encoder and decoder for the pieces of a SentencePiece model file.

    Files of the BPE kind rank their pieces instead of scoring them; rank r then counts as a
    frequency proportional to 1 / (r + 1). Ids are packed as little-endian unsigned 32-bit numbers.
    """

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], "<u4")
        special = {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)}
        pieces = {model.id_to_piece(i): i for i in ids if i not in special}
        scores = np.array([model.get_score(i) for i in ids])
        ranked = all(float(s).is_integer() for s in scores)
        self.scores = -np.log1p(np.maximum(-scores, 0)) - 2 if ranked else scores
        self.trie = DoubleArrayTrie(pieces)
        self.longest = max(map(len, pieces))
        self.codes = np.zeros(0x110000, np.int32)  # of all characters
        self.codes[[ord(c) for c in self.trie.code]] = list(self.trie.code.values())
        self.text = [b"" if i in special else model.id_to_piece(i).replace(MARKER, " ").encode() for i in ids]
        for byte, i in enumerate(self.byte_ids.tolist()):
            self.text[i] = bytes([byte])
        self.words = WordCache(self._encode_words)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The packed ids of each text."""
        return self.words.pack([self._split(text) for text in texts])

    def decode(self, packed: bytes) -> str:
        """The text of packed ids; bytes that form no character are replaced."""
        raw = b"".join(map(self.text.__getitem__, np.frombuffer(packed, "<u4").tolist()))
        return raw.removeprefix(b" ").decode("utf-8", "replace")

    @staticmethod
    def _split(text: str) -> list[str]:
        """Parts that no piece crosses: words without their marker, or parts that begin with markers."""
        if not text:
            return []
        if "  " in text or text[0] == " " or text[-1] == " " or MARKER in text:
            return re.findall(f"{MARKER}+[^{MARKER}]*", MARKER + text.replace(" ", MARKER))
        return text.split(" ")

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """The best cut of each word."""
        marked = [w if w[0] == MARKER else MARKER + w for w in words]
        out: list[bytes] = [b""] * len(words)
        order = sorted(range(len(words)), key=lambda i: -len(marked[i]))
        while order and len(marked[order[0]]) > _LONG:
            out[order[0]] = self._encode_run(marked[order[0]])
            del order[0]
        while order:
            count = _CELLS // (len(marked[order[0]]) + 1)
            for i, ids in zip(order[:count], self._encode_block([marked[i] for i in order[:count]]), strict=True):
                out[i] = ids
            del order[:count]
        return out

    def _characters(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Code points of ``text`` and their codes in the trie."""
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
        return points, self.codes[points]

    def _encode_block(self, words: list[str]) -> list[bytes]:
        """The best cuts of words in descending length; all advance by one character at a time."""
        count, lengths = len(words), np.array([len(w) for w in words])
        width, longest = lengths[0] + 1, self.longest
        points = np.zeros((width, count), np.int64)  # characters by place, then word
        place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        word = np.repeat(np.arange(count), lengths)
        points[place, word], codes = self._characters("".join(words))
        table = np.zeros((width, count), np.int64)
        table[place, word] = codes
        score = np.full((width, longest, count), -np.inf)  # of the piece of each length that ends before a place
        piece = np.zeros((width, longest, count), np.int64)
        bare = np.ones((width, count), bool)
        for length, (start, found) in enumerate(self.trie.matches(table.ravel(), count), 1):
            row, column = np.divmod(start, count)
            score[row + length, length - 1, column] = self.scores[found]
            piece[row + length, length - 1, column] = found
            if length == 1:
                bare[row, column] = False
        row, column = np.nonzero(bare[:-1])
        score[row + 1, 0, column] = -_BYTE_COST * _utf8_length(points[row, column])
        piece[row + 1, 0, column] = -1 - points[row, column]
        best = np.zeros((width, count))
        back = np.zeros((width, count), np.int64)
        active = np.searchsorted(-lengths, -np.arange(width), "right")
        for end in range(1, width):
            reach, some = min(end, longest), active[end]
            total = score[end, :reach, :some] + best[end - reach : end, :some][::-1]
            back[end, :some] = total.argmax(0)
            best[end, :some] = total.max(0)
        ids, used = np.zeros((width, count), np.int64), np.zeros((width, count), bool)
        end, left = lengths.copy(), np.arange(count)
        while len(left):
            step = back[end[left], left]
            ids[end[left], left] = piece[end[left], step, left]
            used[end[left], left] = True
            end[left] -= step + 1
            left = left[end[left] > 0]
        return self._packed(ids.T[used.T], used.sum(0))

    def _encode_run(self, text: str) -> bytes:
        """The best cut of one long word, found stretch by stretch."""
        size = len(text)
        best, back, ids = [0.0] + [-np.inf] * size, bytearray(size + 1), array("q", [0]) * (size + 1)
        for first in range(0, size, _STRETCH):
            points, codes = self._characters(text[first : first + _STRETCH + self.longest])
            inside = min(_STRETCH, size - first)
            found = [(s, p, np.full(len(s), n)) for n, (s, p) in enumerate(self.trie.matches(np.append(codes, 0)), 1)]
            single = np.isin(np.arange(inside), found[0][0]) if found else np.zeros(inside, bool)
            bare = np.flatnonzero(~single)
            start, piece, length = map(np.concatenate, zip((bare, -1 - points[bare].astype(np.int64), np.ones(len(bare), int)), *found, strict=True))
            score = np.where(piece >= 0, self.scores[piece], -_BYTE_COST * _utf8_length(-1 - piece))
            order = np.argsort(start, kind="stable")
            order = order[start[order] < inside]
            for s, p, n, gain in zip((start[order] + first).tolist(), piece[order].tolist(), length[order].tolist(), score[order].tolist(), strict=True):
                total = best[s] + gain
                if total >= best[s + n]:
                    best[s + n], back[s + n], ids[s + n] = total, n, p
        cut, end = array("q"), size
        while end:
            cut.append(ids[end])
            end -= back[end]
        return self._packed(np.array(cut[::-1]), np.array([len(cut)]))[0]

    def _packed(self, ids: np.ndarray, counts: np.ndarray) -> list[bytes]:
        """Ids cut into words of ``counts`` pieces; ``-1 - c`` stands for the bytes of character c."""
        sizes = np.where(ids >= 0, 1, _utf8_length(-1 - ids))
        ends = np.cumsum(sizes)
        out = np.repeat(ids, sizes)
        for i in np.flatnonzero(ids < 0).tolist():
            out[ends[i] - sizes[i] : ends[i]] = self.byte_ids[[*chr(-1 - ids[i]).encode("utf-8", "surrogatepass")]]
        packed = out.astype("<u4").tobytes()
        stops = (4 * np.append(0, ends)[np.append(0, np.cumsum(counts))]).tolist()
        return [packed[a:b] for a, b in zip(stops, stops[1:], strict=False)]


def _utf8_length(points: np.ndarray) -> np.ndarray:
    """Bytes of each code point."""
    return 1 + (points > 0x7F).astype(int) + (points > 0x7FF) + (points > 0xFFFF)


@lru_cache(maxsize=2)
def piece_codec(path: str) -> PieceCodec:
    """The codec of ``path``, shared by the tasks that run in this process."""
    return PieceCodec(path)


def encode(text: Column | str, model_file: str) -> Column:
    """Column of packed ids (binary) for a column of whole texts."""

    @F.arrow_udf("binary")
    def ids(texts: pa.Array) -> pa.Array:
        codec, rows = piece_codec(model_file), range(0, len(texts), 200)
        return pa.array([p for i in rows for p in codec.encode([t or "" for t in texts[i : i + 200].to_pylist()])], pa.binary())

    return ids(text)


def decode(ids: Column | str, model_file: str) -> Column:
    """Column of texts for a column of packed ids; null ids give an empty text."""

    @F.arrow_udf("string")
    def texts(packed: pa.Array) -> pa.Array:
        return pa.array([piece_codec(model_file).decode(p or b"") for p in packed.to_pylist()], pa.string())

    return texts(ids)
