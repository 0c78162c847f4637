import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from cinestar.llm.packing import Island, pack_documents


@pytest.fixture(scope="module")
def vocabulary(tokenizers):
    return os.path.join(tokenizers, "byte_bpe_50k.json")


def test_every_token_has_one_place(spark, vocabulary):
    rng = np.random.default_rng(1)
    texts = [None, "", " \n", "<|endoftext|>", "word " * 700] + [" ".join(f"w{i}" for i in rng.integers(0, 999, n)) for n in rng.integers(1, 40, 300)]
    rows = [(i if i != 7 else None, t, 1) for i, t in enumerate(texts)] + [(3, texts[3], 1)]
    packed = pack_documents(spark.createDataFrame(rows, "doc_id long, text string, item int"), vocabulary, 2, 64).toPandas()
    encoder = Tokenizer.from_file(vocabulary)
    ids = {i if i != 7 else -1: encoder.encode(t or "", add_special_tokens=False).ids + [2] for i, t in enumerate(texts)}
    want = sum(map(len, ids.values())) + len(ids[3])
    assert packed["length"].sum() == want and packed["length"].between(1, 64).all()
    for row in packed.fillna({"doc_id": -1}).itertuples():
        own = ids[int(row.doc_id)][row.start : row.start + row.length]
        assert len(own) == row.length and zlib.crc32(np.array(own, "<u4").tobytes()) == row.ids_crc32
        assert row.length == 64 or row.piece == 0
    for _, rows in packed.sort_values("offset").groupby("sequence_id"):
        assert rows["offset"].tolist() == [0, *rows["length"].cumsum()[:-1]] and rows["length"].sum() <= 64
    assert packed["sequence_id"].nunique() <= 1.02 * want / 64 + 1


def test_crossover_keeps_every_document_and_never_overfills():
    lengths = np.random.default_rng(2).integers(1, 700, 500)
    island = Island(lengths, 1000, 3)
    a, b = island.fresh(0.5), island.fresh(0.9)
    for _ in range(50):
        a, b = b, island.cross(a, b)
        fill = np.bincount(b, lengths)
        assert b.min() == 0 and (fill > 0).all() and fill.max() <= 1000
    best = island.evolve([a, b], 30)
    assert island.fitness(best) >= max(island.fitness(a), island.fitness(b))


def test_empty_table(spark, vocabulary):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), vocabulary, 2).count() == 0
