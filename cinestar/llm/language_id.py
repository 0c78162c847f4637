"""Language of each text by a linear-chain conditional random field over its words.

Every word gets scores from its letters (affixes and other n-grams, with the word's edges marked) and
from a lexicon of frequent words; learned transitions say how likely a text is to switch language
between two words. The forward-backward algorithm turns both into the probability of each language at
each word, so that texts which switch in between are labelled word by word, and summed up at the end.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from cinestar.llm.shingles import WordHasher

UNDETERMINED = "und"
LETTER = re.compile(r"[^\W\d_]")
#: Bytes that never belong to a word: ASCII but for letters.
OUTSIDE = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
GRAM_BITS = 18
LONGEST_GRAM = 4
LEXICON_WORDS = 20_000
#: Texts that a language is learned from at most, and stretches of words taken from each.
TEXTS_PER_LANGUAGE = 400
STRETCHES = 3
STRETCH_WORDS = 16
#: Words of a text that forward-backward labels together.
WINDOW_WORDS = 64
BLOCK_CHARS = 1_000_000
ROUNDS = 25
STEP = 0.3


class WordReader:
    """Finds the words of texts and their features."""

    def __init__(self, lexicon: np.ndarray):
        self.lexicon, self.hasher = lexicon, WordHasher()

    def read(self, texts: list[bytes]) -> None:
        data = np.frombuffer(b" " + b" ".join(texts) + b"  ", np.uint8)
        self.gap = OUTSIDE[data]
        self.data = np.where(self.gap, 32, data).astype(np.uint32)
        self.starts, self.stops, self.hashes = self.hasher.words(data, self.gap)
        ends = 1 + np.cumsum([len(t) + 1 for t in texts])
        self.text = np.searchsorted(ends, self.starts, "right")

    def features(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Numbers of features and of the words that have them, one pair of arrays per kind."""
        begins = np.zeros(len(self.data), np.int64)
        begins[self.starts] = 1
        word = np.cumsum(begins) - 1
        inner = ~self.gap
        key = np.zeros(len(self.data), np.uint32)
        whole = np.ones(len(self.data), bool)  # no gap between the first and the last letter
        for n in range(1, LONGEST_GRAM + 1):
            size = len(self.data) - n + 1
            key = key[:size] * np.uint32(16777619) + self.data[n - 1 :]
            if n > 2:
                whole = whole[:size] & inner[n - 2 : n - 2 + size]
            good = whole[:size] & (inner[:size] | inner[n - 1 :] if n < 3 else True)
            at = np.flatnonzero(good)
            number = (key[at] ^ np.uint32(n * 0x9E3779B1 & 0xFFFFFFFF)) * np.uint32(2654435761) >> np.uint32(32 - GRAM_BITS)
            yield number.astype(np.int64), word[at + self.gap[at]]
        if len(self.lexicon):
            at = np.minimum(np.searchsorted(self.lexicon, self.hashes), len(self.lexicon) - 1)
            known = np.flatnonzero(self.lexicon[at] == self.hashes)
            yield (1 << GRAM_BITS) + at[known], known

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """A row per word, a column per language."""
        total = np.zeros((len(self.starts), weights.shape[1]))
        for number, word in self.features():
            for k in range(weights.shape[1]):
                total[:, k] += np.bincount(word, weights[number, k], len(total))
        return total


def forward_backward(scores: np.ndarray, there: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each label at each word, and the expected number of each transition.

    ``scores``: sequences x words x labels; ``there``: which words exist, missing ones at the end.
    """
    emit = np.exp(scores - scores.max(2, keepdims=True))
    move = np.exp(transitions)
    ahead, behind = np.empty_like(emit), np.ones_like(emit)
    for t in range(emit.shape[1]):
        now = emit[:, t] if t == 0 else (ahead[:, t - 1] @ move) * emit[:, t]
        ahead[:, t] = now / now.sum(1, keepdims=True)
    expected = np.zeros_like(move)
    for t in range(emit.shape[1] - 2, -1, -1):
        later = emit[:, t + 1] * behind[:, t + 1]
        now = later @ move.T
        behind[:, t] = np.where(there[:, t + 1, None], now / now.sum(1, keepdims=True), 1)
        scale = there[:, t + 1] / (ahead[:, t] * now).sum(1)
        expected += move * ((ahead[:, t] * scale[:, None]).T @ later)
    found = ahead * behind
    return found / found.sum(2, keepdims=True), expected


@dataclass
class LanguageModel:
    """Learned weights; ``languages`` in order of the columns."""

    languages: list[str]
    lexicon: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def label(self, texts: list[str | None]) -> tuple[list[str], list[float], list[float]]:
        """For each text its language, that language's share of the words' probabilities, and the mean
        probability of each word's own likeliest language, which mixed texts can have high as well."""
        readable = [i for i, t in enumerate(texts) if t and LETTER.search(t)] if self.languages else []
        names, shares, certain = [UNDETERMINED] * len(texts), [0.0] * len(texts), [0.0] * len(texts)
        if readable:
            reader = WordReader(self.lexicon)
            reader.read([texts[i].lower().encode("utf-8", "replace") for i in readable])
            scores = reader.scores(self.weights)
            counts = np.bincount(reader.text, minlength=len(readable))
            windows = -(-counts // WINDOW_WORDS)
            place = np.arange(len(scores)) - np.repeat(np.cumsum(counts) - counts, counts)
            row = np.repeat(np.cumsum(windows) - windows, counts) + place // WINDOW_WORDS
            grid = np.zeros((windows.sum(), WINDOW_WORDS, len(self.languages)))
            there = np.zeros(grid.shape[:2], bool)
            grid[row, place % WINDOW_WORDS], there[row, place % WINDOW_WORDS] = scores, True
            likely = forward_backward(grid, there, self.transitions)[0][row, place % WINDOW_WORDS]
            total = np.stack([np.bincount(reader.text, likely[:, k], len(readable)) for k in range(len(self.languages))], 1)
            sure = np.bincount(reader.text, likely.max(1), len(readable))
            for i, k, share, mean in zip(readable, total.argmax(1).tolist(), *((x / np.maximum(counts, 1)).tolist() for x in (total.max(1), sure))):
                names[i], shares[i], certain[i] = self.languages[k], min(1.0, share), min(1.0, mean)
        return names, shares, certain


def learn_languages(docs: DataFrame) -> LanguageModel:
    """A model from ``text`` and ``lang`` of ``docs``; rows where either is null are left out.

    Learns from at most ``TEXTS_PER_LANGUAGE`` distinct texts of each language, chosen by a hash of the text, and
    from sequences that switch between two texts halfway. Without any labelled text the model knows
    no language.
    """
    labelled = docs.select("lang", "text", F.xxhash64("text").alias("hash")).where("lang is not null and text is not null")
    # Copies go by their hashes first, so that only the chosen texts are moved.
    place = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    chosen = labelled.select("lang", "hash").distinct().withColumn("place", place).where(F.col("place") <= TEXTS_PER_LANGUAGE)
    texts = labelled.join(F.broadcast(chosen), ["lang", "hash"]).select("lang", "place", "text").distinct()
    rows = [(r["lang"], r["text"]) for r in texts.orderBy("lang", "place", "text").toLocalIterator() if LETTER.search(r["text"])]
    languages = sorted({lang for lang, _ in rows})
    if not rows:
        return LanguageModel([], np.empty(0, np.uint64), np.zeros((1 << GRAM_BITS, 0)), np.zeros((0, 0)))
    random = np.random.default_rng(7)
    reader = WordReader(np.empty(0, np.uint64))
    pieces, labels, seen = [], [], []
    for lang, text in rows:
        raw = text.lower().encode("utf-8", "replace")
        reader.read([raw])
        n = len(reader.starts)
        seen.append(np.unique(reader.hashes))
        for first in random.integers(0, max(1, n - STRETCH_WORDS + 1), min(STRETCHES, -(-n // STRETCH_WORDS))):
            last = min(n, first + STRETCH_WORDS) - 1
            pieces.append(raw[reader.starts[first] - 1 : reader.stops[last] - 1])
            labels.append(languages.index(lang))
    words, times = np.unique(np.concatenate(seen), return_counts=True)
    lexicon = np.sort(words[np.argsort(-times, kind="stable")][: min(LEXICON_WORDS, int((times > 2).sum()))])
    reader = WordReader(lexicon)
    reader.read(pieces)
    return LanguageModel(languages, lexicon, *_fit(reader, np.array(labels), len(languages), random))


def _fit(reader: WordReader, labels: np.ndarray, k: int, random: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Weights and transitions by gradient ascent on the likelihood of the labels."""
    counts = np.bincount(reader.text, minlength=len(labels))
    first = np.cumsum(counts) - counts
    spot = np.arange(STRETCH_WORDS)
    plain = np.where(spot < counts[:, None], first[:, None] + spot, -1)
    full = np.flatnonzero(counts == STRETCH_WORDS)
    half = STRETCH_WORDS // 2
    switched = np.c_[plain[full][:, :half], plain[random.permutation(full)][:, half:]]
    words = np.r_[plain, switched]
    there = words >= 0
    truth = np.eye(k)[labels[reader.text]]
    own = truth[words] * there[:, :, None]
    wanted = np.einsum("sta,stb->ab", own[:, :-1], own[:, 1:])
    features = list(reader.features())
    weights, transitions = np.zeros(((1 << GRAM_BITS) + len(reader.lexicon), k)), np.zeros((k, k))
    past_w, past_t = np.full_like(weights, 1e-6), np.full_like(transitions, 1e-6)
    for _ in range(ROUNDS):
        likely, expected = forward_backward(reader.scores(weights)[words], there, transitions)
        missed = np.zeros((len(reader.starts), k))
        np.add.at(missed, words[there], (own - likely)[there])
        slope = -1e-3 * weights
        for number, word in features:
            for c in range(k):
                slope[:, c] += np.bincount(number, missed[word, c], len(weights))
        past_w += slope**2
        weights += STEP * slope / np.sqrt(past_w)
        slope = wanted - expected - 1e-3 * transitions
        past_t += slope**2
        transitions += STEP * slope / np.sqrt(past_t)
    return weights.astype(np.float32), transitions


def predicted_language(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """A struct of ``lang``, ``score`` and ``certainty`` (0 to 1) for the whole text.

    The score is the share of ``lang``; the certainty tells how clearly each word belongs to some
    language, whichever it is. Texts that are null or have no letter are ``und`` with 0 for both.
    """
    sent = spark.sparkContext.broadcast(model)  # its size depends on the number of languages only

    @pandas_udf("lang string, score double, certainty double")
    def label(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            names, shares, certain, block, size = [], [], [], [], 0
            for text in [*batch, ""]:
                block.append(text)
                size += len(text or "")
                if size > BLOCK_CHARS or len(names) + len(block) > len(batch):
                    for all_, new in zip((names, shares, certain), sent.value.label(block)):
                        all_ += new
                    block, size = [], 0
            yield pd.DataFrame({"lang": names[: len(batch)], "score": shares[: len(batch)], "certainty": certain[: len(batch)]})

    return label(text)
