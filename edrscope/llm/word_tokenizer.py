"""Token ids of whole texts from a tokenizer file that never joins text across white space."""

from __future__ import annotations

import string
import unicodedata
from array import array
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from edrscope.llm.word_cache import WordCache

_WORD_END = "</w>"
_MARKS = string.punctuation.replace("'", "")


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies use for each byte: printable ones stand for themselves."""
    printable = [b for b in range(256) if chr(b).isprintable() and b not in (0x20, 0xA0, 0xAD)]
    rest = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(rest)}


class WordTokenizer:
    """Encodes texts word by word, each distinct word once; ids equal those of the whole text.

    ``path`` is a JSON file of the ``tokenizers`` library for a byte-level vocabulary that ignores
    case, splits runs of letters from runs of marks and ends words with ``</w>``. Ids come packed
    as little-endian unsigned 32-bit numbers.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_sentence = np.zeros(max(vocabulary.values()) + 1, bool)
        for piece, i in vocabulary.items():
            self.ends_sentence[i] = piece.endswith(_WORD_END) and not piece.removesuffix(_WORD_END).strip(".!?")
        self.letters = _byte_letters()
        self.words = WordCache(self._encode_words, 250_000)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The packed ids of each text."""
        return self.words.pack([text.replace("\n", " ").split(" ") for text in texts])

    def _encode_words(self, words: list[str]) -> list[bytes]:
        tokenize = self.tokenizer.model.tokenize
        parts = {"": b""}  # runs of letters or marks: the tokenizer's own units

        def part(text: str) -> bytes:
            if text not in parts:
                unit = text.encode().decode("latin-1").translate(self.letters)
                parts[text] = array("I", [t.id for t in tokenize(unit)]).tobytes()
            return parts[text]

        out = []
        for word in words:
            stem = word.rstrip(_MARKS)
            low = stem.lower()  # as the tokenizer does, but for a final sigma
            if (low.isalpha() or not low) and "Σ" not in stem and unicodedata.is_normalized("NFC", stem):
                out.append(part(low) + part(word[len(stem) :]))
            else:
                ids = self.tokenizer.encode_batch_fast([word], add_special_tokens=False)[0].ids
                out.append(array("I", ids).tobytes())
        return out


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of ``path``, shared by the tasks that run in this process."""
    return WordTokenizer(path)
