import random

import numpy as np
from pyspark.sql import functions as F

from cinestar.llm.toxicity import FeatureReader, learn_toxicity, toxicity

# Harmless made-up words stand for the insults.
INSULTS = ["grumbolt", "snarfed", "vexly"]


def made_texts(n, seed):
    """Texts of random syllables; every fifth also holds an insult, some with an ending never seen."""
    rng = random.Random(seed)
    for i in range(n):
        words = ["".join(rng.choices(["ba", "ne", "lo", "ti", "ku"], k=rng.randint(1, 4))) for _ in range(rng.randint(5, 60))]
        if i % 5 == 0:
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS) + rng.choice(["", "a", "on", "ist"]))
        yield i, " ".join(words).capitalize() + ".", int(i % 5 == 0)


def test_held_out_texts_are_told_apart(spark):
    texts = list(made_texts(1500, 1))
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in texts], "doc_id long, text string, score string")
    known = [(i, toxic, 1) for i, _, toxic in texts if i % 3 == 0]
    model = learn_toxicity(docs.where("doc_id % 4 <> 3"), spark.createDataFrame(known, "doc_id long, toxic int, text int"))
    scored = docs.where("doc_id % 4 = 3").select("doc_id", toxicity(spark, model, F.col("text")).alias("found")).collect()
    right = [(r["found"] >= 0.5) == (r["doc_id"] % 5 == 0) for r in scored]
    assert len(right) == 375 and np.mean(right) > 0.97


def test_null_empty_and_very_long_texts(spark):
    texts = list(made_texts(600, 2))
    docs = spark.createDataFrame([(i, t) for i, t, _ in texts], "doc_id long, text string")
    model = learn_toxicity(docs, spark.createDataFrame([(i, x) for i, _, x in texts], "doc_id long, toxic int"))
    odd = [(1, None), (2, ""), (3, "ba ne " * 400_000 + "Grumbolt!"), (4, "ba ne " * 400_000), (5, "!?")]
    found = {r[0]: r[1] for r in spark.createDataFrame(odd, "id int, text string").select("id", toxicity(spark, model, F.col("text"))).collect()}
    assert found[1] == found[2] == found[5] and found[3] > found[4] and all(0 <= s <= 1 for s in found.values())


def test_without_confirmed_texts_all_score_nothing(spark):
    docs = spark.createDataFrame([(1, "ba"), (2, None)], "doc_id long, text string")
    for labels in ([], [(1, 0), (2, None)]):
        model = learn_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert [r[0] for r in docs.select(toxicity(spark, model, F.col("text"))).collect()] == [0, 0]


def test_features_are_whole_words_and_stems():
    text, found = FeatureReader().features(["Éa abc abc", "", None, "abcd"])
    assert np.bincount(text, minlength=4).tolist() == [4, 0, 0, 3]  # two words and the stem of each; a word and two stems
    known = np.sort(found[text == 3])
    again, place = FeatureReader(known).features(["abcd", "abc"])
    assert again.tolist() == [0, 0, 0, 1] and place[:3].tolist() == [0, 1, 2]
