"""Per-process memory of what was computed for each distinct word."""

from __future__ import annotations

from collections.abc import Callable, Iterable


class WordCache:
    """Maps words to packed values, computing unseen words in bulk.

    Most words of a corpus are repeats, so work per word is done once per distinct word.
    ``limit`` bounds the memory: the cache is emptied before it would hold more words.
    """

    def __init__(self, compute: Callable[[list[str]], Iterable[bytes]], limit: int = 600_000):
        self.compute, self.limit = compute, limit
        self.values: dict[str, bytes] = {}

    def pack(self, texts: list[list[str]]) -> list[bytes]:
        """The values of each text's words, joined in order."""
        new = set().union(*texts).difference(self.values)
        if len(self.values) + len(new) > self.limit:
            self.values.clear()
            new = set().union(*texts)
        if new:
            ordered = list(new)
            self.values.update(zip(ordered, self.compute(ordered), strict=True))
        return [b"".join(map(self.values.__getitem__, words)) for words in texts]
