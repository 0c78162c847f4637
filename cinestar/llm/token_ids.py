"""Token ids of whole texts by the ``tokenizers`` library, encoded once per distinct word."""

from __future__ import annotations

import json
import os
import re
import struct
from functools import lru_cache
from unicodedata import category, normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from cinestar.llm.texts import BEFORE_WORD, WordCache


#: Letters of western languages, with at most a few marks that begin no contraction behind them.
PLAIN_WORD = re.compile(r" ?([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]{0,4})")


def byte_characters() -> list[str]:
    """The characters that stand for the bytes 0 to 255 in byte-level vocabularies.

    Printable bytes stand for themselves; the others for the characters from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return [chr(b if b in printable else 256 + others.index(b)) for b in range(256)]


def pack(*ids: int) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class IdEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, each text closed by ``end_id``.

    Holds for tokenizers whose split pattern starts a new part at a space between two words and
    whose added tokens hold no white space; ids then equal those of ``encode`` on the whole text.
    """

    def __init__(self, path: str, end_id: int | None):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        # Lower-casing tokenizers drop white space, so that words can skip all steps but merging.
        self.lower = self._whole("A b") == self._whole("a  B")
        self.end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()
        self.words = WordCache(self._encode)
        self.marks = lru_cache(10_000)(self._whole)
        self.spelled = str.maketrans({b: c for b, c in enumerate(byte_characters())})

    def _whole(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def _encode(self, words: list[str]) -> list[bytes]:
        merge, plain, coded = self.tokenizer.model.tokenize, PLAIN_WORD.fullmatch, []
        for word in words:
            # A plain word and the marks behind it are two parts, of which the first needs merging only.
            parts = plain(word) if self.lower else None
            if parts:
                text, marks = parts.groups()
                text = text.lower()
                if not text.isascii():
                    text = text.encode().decode("latin-1").translate(self.spelled)
                ids = pack(*[t.id for t in merge(text)])
                coded.append(ids + self.marks(marks) if marks else ids)
            else:
                coded.append(self._whole(word))
        return coded

    def encode_flat(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and how many belong to each; a null text counts as empty."""
        if self.lower:  # white space only separates
            parts = pc.split_pattern(pc.replace_substring(pa.array(texts, pa.string()).fill_null(""), "\n", " "), " ")
        else:
            parts = pa.array([BEFORE_WORD.split(t) if t else [] for t in texts], pa.list_(pa.string()))
        words = parts.flatten().dictionary_encode()
        coded = [*self.words.of([words.dictionary.to_pylist()])[0], self.end]
        flat = np.frombuffer(b"".join(coded), "<u4")
        sizes = np.fromiter(map(len, coded), np.int64, len(coded)) // 4
        # Each text is its words' places in ``coded`` and then the end's.
        stops = parts.offsets.to_numpy()[1:]
        places = np.insert(words.indices.to_numpy(), stops, len(coded) - 1)
        lengths = sizes[places]
        ends = np.cumsum(lengths)
        shift = (np.cumsum(sizes) - sizes)[places] - (ends - lengths)
        ids = flat[np.repeat(shift, lengths) + np.arange(lengths.sum())]
        return ids, np.diff(np.r_[0, ends[stops + np.arange(len(texts))]])

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as bytes."""
        ids, counts = self.encode_flat(texts)
        return [part.tobytes() for part in np.split(ids, np.cumsum(counts)[:-1])]


def vocabulary_size(path: str) -> int:
    return Tokenizer.from_file(path).get_vocab_size()


class ByteLevelEncoder:
    """The same ids as ``IdEncoder`` for a byte-level BPE whose ids follow the order of its merges.

    Its vocabulary file is read into a faster encoder, so whole texts need no cache of words.
    """

    #: How the vocabulary file splits texts before merging.
    PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

    def __init__(self, path: str, end_id: int | None):
        with open(path, encoding="utf-8") as file:
            told = json.load(file)
        added = {t["content"]: t["id"] for t in told["added_tokens"]}
        spelled = {c: b for b, c in enumerate(byte_characters())}
        ranks = {bytes(spelled[c] for c in piece): i for piece, i in told["model"]["vocab"].items() if piece not in added}
        self.encoder = tiktoken.Encoding("vocabulary", pat_str=self.PATTERN, mergeable_ranks=ranks, special_tokens=added)
        self.end = [] if end_id is None else [end_id]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as bytes; a null text counts as empty."""
        return [np.array(self.encoder.encode(t or "", allowed_special="all") + self.end, "<u4").tobytes() for t in texts]


SPACE, LETTER, NUMBER, OTHER = range(4)
#: What may follow an apostrophe to form a part with it.
CONTRACTED = ("s", "t", "re", "ve", "m", "ll", "d")


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """The kind of every character."""
    kinds = {"Z": SPACE, "L": LETTER, "N": NUMBER}
    found = np.fromiter((kinds.get(category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    found[[*range(9, 14), 0x85]] = SPACE
    return found


def spaced_parts(texts: list[str]) -> list[str]:
    """Texts in which a space follows each run of letters, single digit, contraction or run of other marks."""
    chars = np.frombuffer("".join([t + " " for t in texts]).encode("utf-32-le"), np.uint32)
    kind = character_kinds()[chars]
    apart = np.zeros(len(chars) + 3, bool)  # whether a part ends before the character
    apart[1 : len(chars)] = (kind[1:] != kind[:-1]) | (kind[1:] == NUMBER)
    # An apostrophe that does not stand behind other marks takes the letters of a contraction with it.
    mark = np.flatnonzero((chars[:-1] == ord("'")) & (kind[1:] == LETTER))
    mark = mark[(mark == 0) | (kind[mark - 1] != OTHER)]
    padded = np.r_[chars, 0, 0]
    for letters in CONTRACTED:
        fits = mark[np.logical_and.reduce([padded[mark + 1 + i] == ord(c) for i, c in enumerate(letters)])]
        apart[fits + 1] = False
        apart[fits + 1 + len(letters)] = True
    apart = apart[: len(chars)]
    apart[1:] &= (kind[1:] != SPACE) & (kind[:-1] != SPACE)
    place = np.arange(len(chars)) + np.cumsum(apart)
    made = np.full(len(chars) + int(apart.sum()), ord(" "), np.uint32)
    made[place] = np.where(kind == SPACE, ord(" "), chars)
    cuts = place[np.cumsum([len(t) + 1 for t in texts]) - 1] + 1 if texts else []
    return [made[a:b].tobytes().decode("utf-32-le") for a, b in zip([0, *cuts], cuts)]


class EndMarkedEncoder:
    """The same ids as ``IdEncoder`` for a lower-casing byte-level BPE that marks the end of every part.

    Parts are set apart by one space each, which then stands for the mark, so that a faster encoder for
    plain byte pairs can merge whole texts. Texts with an added token or a capital sigma, whose small form
    depends on its place, go to the library.
    """

    #: How such vocabularies split texts in small letters.
    SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
    MARK = "</w>"

    @classmethod
    def reads(cls, told: dict) -> bool:
        """Whether a vocabulary file is of this kind."""
        steps = (told.get("pre_tokenizer") or {}).get("pretokenizers", [])
        lower = any(n["type"] == "Lowercase" for n in (told.get("normalizer") or {}).get("normalizers", []))
        return lower and told["model"].get("end_of_word_suffix") == cls.MARK and [s.get("pattern") for s in steps][:1] == [{"Regex": cls.SPLIT}]

    def __init__(self, path: str, end_id: int | None):
        with open(path, encoding="utf-8") as file:
            told = json.load(file)
        self.library = Tokenizer.from_file(path)
        self.odd = [t["content"] for t in told["added_tokens"]] + ["\u03a3"]
        spelled = {c: b for b, c in enumerate(byte_characters())}
        ranks = {}
        for piece, i in told["model"]["vocab"].items():
            if piece not in self.odd:
                whole = piece.removesuffix(self.MARK)
                ranks[bytes(spelled[c] for c in whole) + b" " * (whole != piece)] = i
        # A space by itself never remains, but the encoder wants every byte to have a number.
        ranks.setdefault(b" ", max(ranks.values()) + 1 + len(self.odd))
        self.encoder = tiktoken.Encoding("vocabulary", pat_str=r"\S+ ", mergeable_ranks=ranks, special_tokens={})
        self.end = np.array([] if end_id is None else [end_id], "<u4")

    def encode_flat(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and how many belong to each; a null text counts as empty."""
        found = []
        for text, parts in zip(texts, spaced_parts([normalize("NFC", t or "").lower() for t in texts])):
            if text and any(o in text for o in self.odd):
                found.append(np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4"))
            else:
                found.append(self.encoder.encode_to_numpy(parts))
            found.append(self.end)
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.concatenate([self.end[:0], *found]), sizes[::2] + sizes[1::2]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as bytes."""
        ids, counts = self.encode_flat(texts)
        return [part.tobytes() for part in np.split(ids, np.cumsum(counts)[:-1])]


@lru_cache(maxsize=1)
def shared_encoder(path: str, end_id: int | None) -> IdEncoder | EndMarkedEncoder:
    """The fastest encoder for the file, kept for all tasks of a Python worker."""
    with open(path, encoding="utf-8") as file:
        kind = EndMarkedEncoder if EndMarkedEncoder.reads(json.load(file)) else IdEncoder
    return kind(path, end_id)
