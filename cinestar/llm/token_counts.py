"""Number of tokens a unigram tokenizer would make of each text, without making the tokens.

An Aho-Corasick automaton lists every vocabulary piece in a word; dynamic programming carries only
the best score and the piece count up to each position. Ties and unknown characters follow the
``tokenizers`` library's unigram model: of equal scores the piece that starts first wins, an unknown
character scores ten below the lowest piece, and falls back to its UTF-8 bytes or is fused with its
unknown neighbours into one token.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cinestar.llm.texts import WordCache, text_blocks

SPACE = "▁"


def ranked_vocabulary(model_file: str) -> list[tuple[str, float]]:
    """Pieces of a SentencePiece model with unigram scores by Zipf's law: the piece of rank r has a
    probability in proportion to 1 / r. Byte, control and unknown pieces are left out."""
    model = SentencePieceProcessor(model_file=model_file)
    plain = [i for i in range(model.get_piece_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    ranked = sorted(plain, key=lambda i: (-model.get_score(i), i))
    total = math.log(sum(1 / r for r in range(1, len(ranked) + 1)))
    return [(model.id_to_piece(i), -math.log(r) - total) for r, i in enumerate(ranked, 1)]


class UnigramCounter:
    """Counts the tokens of texts for ``vocabulary``, a list of (piece, score)."""

    def __init__(self, vocabulary: list[tuple[str, float]], byte_fallback: bool = True):
        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.unknown = min((s for _, s in vocabulary), default=0.0) - 10
        self.byte_fallback = byte_fallback
        self.words = WordCache(lambda words: map(self.count_word, words))

    def count_word(self, word: str) -> int:
        n = len(word)
        best, count, unknown = [-math.inf] * (n + 1), [0] * (n + 1), [False] * (n + 1)
        best[0] = 0.0
        ending: list[list[tuple[int, float]]] = [[] for _ in range(n + 1)]
        for last, found in self.pieces.iter(word):
            ending[last + 1].append(found)
        for end in range(1, n + 1):
            single = False
            for length, score in sorted(ending[end], reverse=True):  # the piece that starts first comes first
                single |= length == 1
                total = best[end - length] + score
                if total > best[end]:
                    best[end], count[end] = total, count[end - length] + 1
            if not single and best[end - 1] + self.unknown > best[end]:
                best[end], unknown[end] = best[end - 1] + self.unknown, True
                added = len(word[end - 1].encode()) if self.byte_fallback else not unknown[end - 1]
                count[end] = count[end - 1] + added
        return count[n]

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of each text; null and empty texts have none."""
        return [sum(found) for found in self.words.of([split_words(t) for t in texts])]


def split_words(text: str | None) -> list[str]:
    """A text's words, each with the mark of the space before it; the text counts as led by a space."""
    if not text:
        return []
    words = text.replace(SPACE, " ").split(" ")
    return [SPACE + w for w in (words[1:] if words[0] == "" else words)]


def token_counts(docs: DataFrame, vocabulary: list[tuple[str, float]], byte_fallback: bool = True) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every row of ``docs`` (doc_id, text). Repeated rows and null
    ids are counted like any other row. Nothing is shuffled."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = UnigramCounter(vocabulary, byte_fallback)
        for part, texts in text_blocks(batches, "text"):
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(counter.count(texts), pa.int64())], ["doc_id", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(count, "doc_id long, n_tokens long")
