import random
import re

import numpy as np
import pytest

import corpus_pipeline
from cinestar.llm import shingle_join
from cinestar.llm.shingle_join import similar_documents
from cinestar.llm.shingles import sketch


def brute_force(rows, width, percent):
    """Every pair compared; one entry per row: (doc_id, set size, smallest linked id)."""
    sets = []
    for _, text in rows:
        words = [w for w in re.split("[\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
        sets.append({tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                x, y = group[i], group[j]
                group = [x if g == y else g for g in group]
    least = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    return sorted(((d, len(s), least[g]) for (d, _), s, g in zip(rows, sets, group)), key=str)


def families(seed):
    """Made-up texts: copies, chains of small edits, short texts, a line that most texts share."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(300)]
    line = rng.choices(words, k=12)
    texts = [None, "", " \n\t", "one", "ONE", "one two", "One  two\x0b", "é É", "x " * 3000]
    for size in (6, 9, 14, 25, 60, 200):
        for _ in range(3):
            base = rng.choices(words, k=size) + (line if rng.random() < 0.7 else [])
            texts += [" ".join(base)] * 2
            for _ in range(12):
                edited = list(base)
                for _ in range(rng.randint(0, 1 + size // 40)):
                    edited[rng.randrange(len(edited))] = rng.choice(words)
                if rng.random() < 0.3:
                    edited = edited[: len(edited) - rng.randint(0, 2)]
                texts.append(" ".join(edited))
                if rng.random() < 0.5:
                    base = edited
    rng.shuffle(texts)
    return list(enumerate(texts, 100))


@pytest.mark.parametrize("width, percent, seed", [(4, 85, 1), (5, 80, 2), (1, 60, 3)])
def test_equals_comparing_all_pairs(spark, width, percent, seed):
    rows = families(seed)
    docs = spark.createDataFrame([(d, t, "clash", 7) for d, t in rows], "doc_id long, text string, sig string, n int").repartition(5)
    got = sorted(map(tuple, similar_documents(docs, width, percent).collect()), key=str)
    assert got == brute_force(rows, width, percent)


def test_long_lists_and_many_partners_are_split(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "COMPARED_AT_ONCE", 3)
    monkeypatch.setattr(shingle_join, "BROADCAST_ROWS", 0)
    rows = families(4)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(tuple, similar_documents(docs, 4, 85).collect()), key=str)
    assert got == brute_force(rows, 4, 85)


def test_repeated_rows_null_ids_and_an_empty_table(spark):
    rows = [(5, "a b c d e"), (5, "a b c d e"), (None, "A b c d e"), (3, "a b c d e"), (None, "alone here"), (7, None)]
    got = sorted(map(tuple, similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()), key=str)
    assert got == sorted([(5, 1, 3), (5, 1, 3), (None, 1, 3), (3, 1, 3), (None, 1, None), (7, 0, 7)], key=str)
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_boundaries_follow_from_cost():
    import pandas as pd

    cheap = pd.DataFrame({"n": [6, 20, 40], "sets": [10, 10, 10], "met": [0.0, 0.0, 0.0]})
    crowded = cheap.assign(met=100.0)
    assert shingle_join.light_boundary(cheap, 85) < shingle_join.light_boundary(crowded, 85) == 40


def test_long_texts_of_all_sketch_levels(spark):
    """Made-up long texts that share passages; some are edited copies just above or below the bound."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(2000)]
    passage, texts = rng.choices(words, k=400), []
    for size in (900, 1300, 5000, 6000):
        for _ in range(2):
            base = rng.choices(words, k=size) + passage
            texts.append(" ".join(base))
            for share in (0.01, 0.02, 0.03):
                edited = [rng.choice(words) if rng.random() < share else w for w in base]
                texts.append(" ".join(edited[: int(len(edited) * rng.uniform(0.95, 1))]))
    rows = list(enumerate(texts))
    got = sorted(map(tuple, similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85).collect()), key=str)
    assert got == brute_force(rows, 4, 85)
    assert 8 < len({component for _, _, component in got}) < len(rows)


def test_sketches_differ_in_no_more_bits_than_the_sets():
    rng = np.random.default_rng(6)
    for size, words in ((100, 8), (3000, 40), (30000, 168)):
        members = np.unique(rng.integers(0, 1 << 64, size, np.uint64))
        one, other = sketch(members), sketch(members[17:])
        assert len(one) == words
        for start, end in ((0, 8), (8, 40), (40, 168)):
            assert np.bitwise_count((one[start:end] ^ other[start:end]).view(np.uint64)).sum() <= 17


def test_sizes_without_a_partner_are_found():
    keys, sizes = np.array([1, 1, 1, 2, 2, 3]), np.array([100, 50, 85, 10, 8, 10])
    assert shingle_join.size_has_partner(keys, sizes, 85).tolist() == [True, False, True, False, False, False]


def test_one_of_each_text_stays_whatever_its_id(spark):
    a, b, c, d = (" ".join(f"{name}{i}" for i in range(12)) for name in "abcd")
    rows = [(1, a), (1, b), (2, a), (3, c), (3, c), (None, c), (None, d), (None, d), (None, a)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "").collect()
    assert sorted((r["text"], r["doc_id"]) for r in kept) == [(a, 1), (b, 1), (c, 3), (d, None)]
