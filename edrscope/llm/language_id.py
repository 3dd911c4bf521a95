"""Language of a text from a linear-chain conditional random field over its words.

Each word is scored for every language from its affixes and character n-grams and from a
lexicon of frequent words; learned transitions say how likely a text is to switch languages
between two words. Forward-backward gives every word's probability per language, so passages
in another language are labelled as such and the text gets the language of most of its words.

Null texts and texts without a letter have no language: ``und`` with score 0. So has every
text when no labelled text was given. Repeated rows and extra columns have no influence.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edrscope.llm.word_cache import WordCache

UNKNOWN = "und"
_BUCKETS = 1 << 17  # hashed n-gram features
_ORDERS = (1, 2, 3, 4)
_PASSAGE = 32  # words of a training passage
_ROWS = 200  # texts whose words are looked up at once
_CHUNK = 20_000_000  # bytes of word scores labelled at once


def split_words(text: str) -> list[str]:
    return text.lower().replace(".", " ").replace(",", " ").split()


@dataclass
class Features:
    """Feature numbers of words, flat; ``word`` is the position of the word of each."""

    number: np.ndarray
    word: np.ndarray


def word_features(words: list[str], lexicon: dict[str, int]) -> Features:
    """Hashed n-grams of ``<word>`` (those that touch ``<`` or ``>`` are affixes) and lexicon entries."""
    text = "".join(f"<{w}>" for w in words)
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    owner = np.repeat(np.arange(len(words)), [len(w) + 2 for w in words])
    numbers, owners = [], []
    for n in _ORDERS:
        if len(codes) < n:
            break
        key = np.full(len(codes) - n + 1, n, np.uint64)
        for i in range(n):
            key = (key + codes[i : len(codes) - n + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        inside = owner[: len(key)] == owner[n - 1 :]
        numbers.append((key[inside] >> np.uint64(47)).astype(np.int64))
        owners.append(owner[: len(key)][inside])
    known = [(i, _BUCKETS + lexicon[w]) for i, w in enumerate(words) if w in lexicon]
    numbers.append(np.array([n for _, n in known], np.int64))
    owners.append(np.array([i for i, _ in known], np.int64))
    return Features(np.concatenate(numbers), np.concatenate(owners))


@dataclass
class LanguageModel:
    """``weights``: features x languages; ``switch``: log weight of language j after i."""

    languages: list[str]
    lexicon: dict[str, int] = field(default_factory=dict)
    weights: np.ndarray = field(default_factory=lambda: np.zeros((_BUCKETS, 0), np.float32))
    switch: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Score of each word for each language."""
        f = word_features(words, self.lexicon)
        columns = [np.bincount(f.word, w[f.number], len(words)) for w in self.weights.T]
        return np.stack(columns, 1).astype(np.float32)


def forward_backward(scores: np.ndarray, lengths: np.ndarray, switch: np.ndarray) -> np.ndarray:
    """Probability of each language for each word of several texts.

    ``scores`` holds the texts' words one text after the other, longest text first, so that all
    texts advance together: step t works on the texts that have a word t.
    """
    weight = np.exp(scores - scores.max(1, keepdims=True))
    starts, move = np.cumsum(lengths) - lengths, np.exp(switch).astype(weight.dtype)
    longest = int(lengths[0]) if len(lengths) else 0
    active = len(lengths) - np.searchsorted(lengths[::-1], np.arange(longest), "right")
    ahead = np.empty_like(weight)
    for t in range(longest):
        at = starts[: active[t]] + t
        now = weight[at] if t == 0 else (now[: active[t]] @ move) * weight[at]
        now /= now.sum(1, keepdims=True)
        ahead[at] = now
    behind = np.ones((len(lengths), weight.shape[1]), weight.dtype)
    for t in range(longest - 2, -1, -1):
        k = active[t + 1]
        at = starts[:k] + t + 1
        back = (weight[at] * behind[:k]) @ move.T
        behind[:k] = back / back.sum(1, keepdims=True)
        ahead[at - 1] *= behind[:k]
    return ahead / ahead.sum(1, keepdims=True)


def fit_crf(
    passages: list[tuple[str, list[str]]], max_lexicon: int = 5_000, rounds: int = 4, rate: float = 0.3,
    chain: int = 8, seed: int = 7,
) -> LanguageModel:
    """Maximise the likelihood of passages (language, words), ``chain`` of them read as one text.

    Chains mix languages at random, which is where switches between languages are learned from.
    """
    languages = sorted({language for language, _ in passages})
    if not languages:
        return LanguageModel([])
    counts = Counter(w for _, words in passages for w in words)
    frequent = sorted((w for w, n in counts.items() if n > 2), key=lambda w: (-counts[w], w))
    lexicon = {w: i for i, w in enumerate(frequent[:max_lexicon])}
    row = {w: i for i, w in enumerate(counts)}
    size = len(languages)
    model = LanguageModel(
        languages, lexicon, np.zeros((_BUCKETS + len(lexicon), size), np.float32), np.zeros((size, size))
    )
    f = word_features(list(counts), lexicon)
    number = {language: i for i, language in enumerate(languages)}
    texts = [(np.array([row[w] for w in words]), np.full(len(words), number[l])) for l, words in passages]
    seen, seen_switch = np.full(model.weights.shape, 1e-3), np.full((size, size), 1.0)
    draw = np.random.default_rng(seed)
    for _ in range(rounds):
        order = draw.permutation(len(texts))
        chains = [order[i : i + chain] for i in range(0, len(order), chain)]
        for i in range(0, len(chains), 128):
            some = [[np.concatenate([texts[p][k] for p in c]) for k in (0, 1)] for c in chains[i : i + 128]]
            some.sort(key=lambda c: -len(c[0]))
            lengths = np.array([len(c[0]) for c in some])
            words, truth = (np.concatenate([c[k] for c in some]) for k in (0, 1))
            by_word = np.stack([np.bincount(f.word, w[f.number], len(row)) for w in model.weights.T], 1)
            scores = by_word[words]
            p = forward_backward(scores, lengths, model.switch)
            missed = -p
            missed[np.arange(len(truth)), truth] += 1
            slope = np.stack([np.bincount(words, m, len(row)) for m in missed.T], 1)
            step = np.stack([np.bincount(f.number, s[f.word], len(model.weights)) for s in slope.T], 1)
            seen += step**2
            model.weights += (rate * step / np.sqrt(seen)).astype(np.float32)
            inner = np.ones(len(truth), bool)
            inner[np.cumsum(lengths) - 1] = False  # words followed by one of the same chain
            here, after = np.flatnonzero(inner), np.flatnonzero(inner) + 1
            pair = np.zeros((size, size))
            np.add.at(pair, (truth[here], truth[after]), 1.0)
            pair -= p[here].T @ p[after]
            seen_switch += pair**2
            model.switch += rate * pair / np.sqrt(seen_switch)
    return model


def fit_language_model(documents: DataFrame, max_per_language: int = 250) -> LanguageModel:
    """Learn from documents (doc_id, text, lang); rows without a lang are left out.

    Per language the whole texts of at most ``max_per_language`` documents reach the driver, those
    with the smallest hashes of doc_id. Hashes above what about twice as many documents stay below
    are left out first, so that no task orders the documents of a frequent language.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / (1 << 40)
    labelled = documents.filter(F.col("lang").isNotNull()).select("doc_id", "lang", place.alias("place"))
    share = (2 * max_per_language + 50) / F.count("*")
    shares = labelled.groupBy("lang").agg(share.alias("share"))
    by_hash = Window.partitionBy("lang").orderBy("place", "doc_id")
    chosen = (
        labelled.join(F.broadcast(shares), "lang")
        .filter(F.col("place") < F.col("share"))
        .withColumn("rank", F.row_number().over(by_hash))
        .filter(F.col("rank") <= max_per_language)
        .select(F.col("doc_id").alias("chosen_id"), F.col("lang").alias("language"))
    )
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("chosen_id"))
    texts = sorted((r["doc_id"], r["language"], r["text"] or "") for r in rows.select("doc_id", "language", "text").collect())
    passages = []
    for _, language, text in texts:
        words = split_words(text)
        passages += [(language, words[i : i + _PASSAGE]) for i in range(0, len(words), _PASSAGE)]
    return fit_crf(passages)


def label_texts(model: LanguageModel, cache: WordCache, texts: list[str | None]) -> list[tuple[str, float]]:
    """Language and score of each text: the mean probability of the language over the words."""
    out: list[tuple[str, float]] = [(UNKNOWN, 0.0)] * len(texts)

    def label(part: list[tuple[int, bytes]]) -> None:
        part.sort(key=lambda x: -len(x[1]))
        scores = np.frombuffer(b"".join(s for _, s in part), np.float32).reshape(-1, len(model.languages))
        lengths = np.array([len(s) for _, s in part]) // (4 * len(model.languages))
        p = forward_backward(scores, lengths, model.switch)
        share = np.add.reduceat(p, np.cumsum(lengths) - lengths) / lengths[:, None]
        for (i, _), best, score in zip(part, share.argmax(1), share.max(1), strict=True):
            out[i] = model.languages[best], min(1.0, float(score))

    known = [i for i, text in enumerate(texts) if model.languages and text and any(map(str.isalpha, text))]
    part, held = [], 0
    for first in range(0, len(known), _ROWS):
        some = known[first : first + _ROWS]
        for i, scores in zip(some, cache.pack([split_words(texts[i]) for i in some]), strict=True):
            part.append((i, scores))
            held += len(scores)
        if held >= _CHUNK or first + _ROWS >= len(known):
            label(part)
            part, held = [], 0
    return out


def language(text: Column | str, model: LanguageModel) -> Column:
    """Column of struct(lang, score) for a column of whole texts."""

    @F.arrow_udf("lang string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = WordCache(lambda words: [row.tobytes() for row in model.word_scores(words)], 300_000)
        for texts in batches:
            found = label_texts(model, cache, texts.to_pylist())
            yield pa.StructArray.from_arrays(
                [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                ["lang", "score"],
            )

    return predict(text)
