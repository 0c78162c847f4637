"""SentencePiece BPE encoding and decoding by vectorised merge rounds.

All distinct words of a block lie in one flat numpy array of symbols. Each round finds the best
ranked pair of neighbours of every word, merges it wherever it occurs from the left, and compacts
the array, until no pair is left. The result equals the ``sentencepiece`` library's for BPE models
with the identity normaliser, a dummy prefix, byte fallback and no piece that spans two words.
"""

from __future__ import annotations

import codecs
import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cinestar.llm.texts import WordCache, text_blocks

SPACE = "▁"
NONE = np.iinfo(np.int64).max

#: Each byte that is no valid UTF-8 becomes a replacement character of its own.
codecs.register_error("each-byte", lambda e: ("�" * (e.end - e.start), e.end))


class PieceCodec:
    """Encodes texts to ids and decodes ids to texts for one model file."""

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        pieces = [model.id_to_piece(i) for i in range(size)]
        special = [model.is_control(i) or model.is_unknown(i) for i in range(size)]
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        plain = {p: i for i, p in enumerate(pieces) if not (special[i] or model.is_byte(i) or model.is_unused(i))}
        # Characters that only occur inside pieces are symbols too, with numbers past the vocabulary.
        self.symbols = plain | {c: size + k for k, c in enumerate(sorted(set("".join(plain)) - plain.keys()))}
        self.unknown = size + len(self.symbols)
        order = sorted(plain.values(), key=lambda i: (-model.get_score(i), i))
        rank = np.full(size, NONE)
        rank[order] = np.arange(len(order))
        pairs = {}
        contained: dict[int, int] = {}
        for piece, i in plain.items():
            for cut in range(1, len(piece)):
                a, b = self.symbols.get(piece[:cut]), self.symbols.get(piece[cut:])
                if a is not None and b is not None:
                    pairs[a << 32 | b] = i
                    for part in (a, b):
                        contained[part] = min(contained.get(part, NONE), rank[i])
        self.keys = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[k] for k in self.keys.tolist()], np.int64)
        self.rank = rank
        # Pieces whose merge can create a pair that goes before the next merge of the same piece.
        self.leads = np.array([contained.get(i, NONE) < rank[i] for i in range(size)])
        self.spelled = [bytes([int(p[1:-1], 16)]) if model.is_byte(i) else b"" if model.is_control(i) else " ⁇ ".encode() if special[i] else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        self.words = WordCache(self.encode_words)

    def _pairs(self, symbols: np.ndarray, same_word: np.ndarray) -> np.ndarray:
        """The piece that each symbol forms with its right neighbour, or -1."""
        key = symbols[:-1] << 32 | symbols[1:]
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(same_word & (self.keys[at] == key), self.merged[at], -1)

    def encode_words(self, words: list[str]) -> list[tuple[int, str]]:
        """For each word, its number of ids and the ids in decimal, joined by commas."""
        ids, ends = self.merge(words)
        text = list(map(str, ids.tolist()))
        return [(b - a, ",".join(text[a:b])) for a, b in zip([0, *ends[:-1]], ends)]

    def merge(self, words: list[str]) -> tuple[np.ndarray, list[int]]:
        """All words' ids in one array, and where each word ends."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        chars = "".join(words)
        symbols = np.fromiter((self.symbols.get(c, self.unknown) for c in chars), np.int64, len(chars))
        spots = np.arange(len(chars))  # where a symbol began, to spell unknown characters
        word = np.repeat(np.arange(len(words)), lengths)
        done: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        while len(symbols) > 1:
            made = self._pairs(symbols, word[:-1] == word[1:])
            rank = np.where(made >= 0, self.rank[made], NONE)
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            best = np.minimum.reduceat(np.r_[rank, NONE], first)
            open_ = np.repeat(best < NONE, np.diff(np.r_[first, len(word)]))
            if not open_.all():  # words without a pair are finished
                done.append((word[~open_], symbols[~open_], spots[~open_]))
                keep = np.flatnonzero(open_)
                rank, made = np.r_[rank, NONE][keep][:-1], np.r_[made, -1][keep][:-1]
                symbols, spots, word = symbols[keep], spots[keep], word[keep]
                best = best[best < NONE]
                first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]]) if len(word) else first[:0]
                if not len(word):
                    break
            hit = np.flatnonzero(rank == np.repeat(best, np.diff(np.r_[first, len(word)]))[:-1])
            # Of overlapping pairs every other one merges, counted from the left of their run.
            run = np.r_[True, np.diff(hit) != 1]
            hit = hit[(np.arange(len(hit)) - np.flatnonzero(run)[np.cumsum(run) - 1]) % 2 == 0]
            leftmost = np.r_[True, word[hit[1:]] != word[hit[:-1]]]
            hit = hit[leftmost | ~self.leads[made[hit]]]
            symbols[hit] = made[hit]
            keep = np.ones(len(symbols), bool)
            keep[hit + 1] = False
            symbols, spots, word = symbols[keep], spots[keep], word[keep]
        done.append((word, symbols, spots))
        word, symbols, spots = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word, kind="stable")
        return self._with_bytes(word[order], symbols[order], spots[order], chars, len(words))

    def _with_bytes(self, word, symbols, spots, chars, n_words) -> tuple[np.ndarray, list[int]]:
        """Replace characters outside the vocabulary by the ids of their UTF-8 bytes."""
        odd = np.flatnonzero(symbols >= len(self.spelled))
        if len(odd):
            spelled = [chars[i].encode("utf-8", "replace") for i in spots[odd].tolist()]
            times = np.ones(len(symbols), np.int64)
            times[odd] = [len(b) for b in spelled]
            at = np.repeat(symbols >= len(self.spelled), times)
            symbols, word = np.repeat(symbols, times), np.repeat(word, times)
            symbols[at] = self.byte_ids[np.frombuffer(b"".join(spelled), np.uint8)]
        return symbols, np.cumsum(np.bincount(word, minlength=n_words)).tolist()

    def encode(self, texts: list[str | None]) -> list[tuple[int, str]]:
        """For each text, its number of ids and the ids in decimal, joined by commas."""
        found = self.words.of([split_words(t) for t in texts])
        return [(sum(n for n, _ in words), ",".join([ids for _, ids in words])) for words in found]

    def decode(self, ids: Iterable[int]) -> str:
        """The text that a list of ids spells; the dummy prefix goes."""
        spelled = self.spelled
        text = b"".join([spelled[i] for i in ids]).decode("utf-8", "each-byte")
        return text[1:] if text[:1] == " " else text


def split_words(text: str | None) -> list[str]:
    """A text's words, each led by the marks of all spaces before it."""
    if not text:
        return []
    parts = (" " + text).replace(SPACE, " ").split(" ")[1:]
    words, spaces = [], SPACE
    for part in parts[:-1]:
        if part:
            words.append(spaces + part)
            spaces = SPACE
        else:
            spaces += SPACE
    words.append(spaces + parts[-1])
    return words


def encode_and_decode(docs: DataFrame, model_file: str) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with its token ids and the text they decode to.

    Columns: doc_id, n_tokens, ids (decimal, joined by commas), decoded. Null texts count as empty
    and have no ids; repeated rows stay. Nothing is shuffled.
    """

    def code(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model_file)
        for part, texts in text_blocks(batches, "text"):
            coded = codec.encode(texts)
            decoded = [codec.decode(map(int, ids.split(","))) if n else "" for n, ids in coded]
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array([n for n, _ in coded], pa.int64()), pa.array([ids for _, ids in coded], pa.string()), pa.array(decoded, pa.string())],
                ["doc_id", "n_tokens", "ids", "decoded"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(code, "doc_id long, n_tokens long, ids string, decoded string")


def digests(coded: DataFrame) -> DataFrame:
    """Checksums instead of the ids and texts of ``encode_and_decode``."""
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
