"""Token operators against the libraries whose ids and counts they must equal."""

import os
import random
import zlib

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, pre_tokenizers

from cinestar.llm.piece_codec import PieceCodec, digests, encode_and_decode
from cinestar.llm.token_counts import UnigramCounter, ranked_vocabulary, token_counts
from cinestar.llm.token_files import read_token_files, write_token_files
from cinestar.llm.token_ids import ByteLevelEncoder, EndMarkedEncoder, IdEncoder

# Made-up strings of odd characters, and repeated parts that make merges overlap.
ODD = ["", " ", "  ", " a", "a ", "a" * 500, "ab" * 300, "ttthhheee" * 50, "<|endoftext|> x<|endoftext|>", " \n x \n "]
ODD += ["".join(random.Random(i).choices("ab ab  \n\t'’sé▁ñ漢字😀.,!12-_tthheeinin ́\xa0\x1c\x85", k=i % 60)) for i in range(1500)]


ODD += [word + marks for word in ("Straße", "ÉTÉ", "niño", "e\u0301t", "Öl", "ΟΔΟΣ", "İ") for marks in ("", ".", "***", "###.", "'s", "%%%%%")]


def test_pieces_equal_the_library(tokenizers):
    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    codec, library = PieceCodec(path), SentencePieceProcessor(model_file=path)
    ids = [library.encode(t) for t in ODD]
    assert codec.encode(ODD) == [(len(i), ",".join(map(str, i))) for i in ids]
    assert [codec.decode(i) for i in ids] == [library.decode(i) for i in ids]


@pytest.mark.parametrize("name, kind", [("word_bpe_49k.json", IdEncoder), ("byte_bpe_50k.json", IdEncoder), ("byte_bpe_50k.json", ByteLevelEncoder), ("word_bpe_49k.json", EndMarkedEncoder)])
def test_ids_equal_the_library(tokenizers, name, kind):
    path = os.path.join(tokenizers, name)
    library = Tokenizer.from_file(path)
    want = [library.encode(t, add_special_tokens=False).ids + [2] for t in ODD]
    assert [np.frombuffer(c, "<u4").tolist() for c in kind(path, 2).encode(ODD)] == want


@pytest.mark.parametrize("by_bytes", [False, True])
def test_counts_equal_the_library(tokenizers, by_bytes):
    vocabulary = ranked_vocabulary(os.path.join(tokenizers, "piece_bpe_32k.model"))
    spelled = [(f"<0x{b:02X}>", -50.0) for b in range(256)] if by_bytes else []
    library = Tokenizer(models.Unigram([("<unk>", 0.0), *vocabulary, *spelled], 0, by_bytes))
    library.pre_tokenizer = pre_tokenizers.Metaspace()
    texts = [t for t in ODD if "<" not in t]
    assert UnigramCounter([*vocabulary, *spelled[:1]], by_bytes).count(texts) == [len(library.encode(t).ids) for t in texts]


def test_tables_with_nulls_and_repeats(spark, tokenizers, tmp_path):
    rows = [(4, "b c", 1), (None, "a", 1), (2, None, 1), (2, "", 1), (4, "b c", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int").repartition(3)
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    files = read_token_files(spark, write_token_files(docs, str(tmp_path), path, 2)).orderBy("start").collect()
    library = Tokenizer.from_file(path)
    assert [r["doc_id"] for r in files] == [None, 2, 2, 4, 4]
    assert [r["start"] for r in files] == np.cumsum([0] + [r["n_tokens"] for r in files])[:-1].tolist()
    assert files[3]["ids_crc32"] == zlib.crc32(np.array(library.encode("b c").ids + [2], "<u4").tobytes())
    model = os.path.join(tokenizers, "piece_bpe_32k.model")
    assert digests(encode_and_decode(docs, model)).count() == token_counts(docs, ranked_vocabulary(model)).count() == 5
    empty = docs.where("false")
    assert encode_and_decode(empty, model).count() == 0
    assert read_token_files(spark, write_token_files(empty, str(tmp_path / "none"), path, 2)).count() == 0
