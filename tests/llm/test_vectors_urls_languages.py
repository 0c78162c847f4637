import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cinestar.llm import url_filter
from cinestar.llm.language_id import forward_backward, learn_languages, predicted_language
from cinestar.llm.near_vectors import near_duplicates, nearest_pivots, pivots_for, spread_pivots
from cinestar.llm.nearest_vectors import nearest_vectors
from cinestar.llm.url_filter import filter_urls, mark_listed, urls_of_copies
from cinestar.llm.vectors import _lowest, sample_vectors

SHAPE = "vec_id long, embedding array<float>, vector string"


def vectors(spark):
    """Random vectors, families of near copies, equal ones, and rows that cannot be compared."""
    rng = np.random.default_rng(4)
    x = rng.normal(size=(600, 16))
    x[100:200] = x[0] + 0.15 * rng.normal(size=(100, 16))
    x[200:230] = x[1]
    rows = [(i, v.astype(np.float32).tolist(), "clash") for i, v in enumerate(x)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15]
    return spark.createDataFrame(rows + [(900 + i, v, None) for i, v in enumerate(odd)], SHAPE).repartition(4), np.float32(x).astype(float)


def test_near_duplicates_find_the_links(spark):
    table, x = vectors(spark)
    got = near_duplicates(table).toPandas().set_index("vec_id").sort_index()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(1) - 1
    assert len(got) == 605 and (got["n_links"][:600] <= links).all() and got["n_links"].sum() >= 0.9 * links.sum()
    assert (got["component_id"][200:230] == 1).all() and got["kept"][600:].all() and (got["n_links"][600:] == 0).all()
    assert near_duplicates(table.where("false")).count() == 0


def test_links_within_a_group_of_most_rows(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(6000, 64))
    x[:5400] = x[0] + 0.2 * rng.normal(size=(5400, 64))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>").repartition(4)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = int((unit @ unit.T >= 0.9).sum()) - len(x)
    assert 0.98 * links <= near_duplicates(table).agg(F.sum("n_links")).first()[0] <= links


def test_vectors_of_another_length_are_compared_among_themselves(spark):
    rows = [(i, [1.0, i / 1000, 0.0]) for i in range(20)] + [(100, [1.0, 0.0]), (101, [1.0, 0.1]), (102, [0.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_duplicates(table).collect()}
    assert found == {i: (19, 0) for i in range(20)} | {100: (1, 100), 101: (1, 100), 102: (0, 102)}
    nearest = nearest_vectors(table, table.where("vec_id = 101")).orderBy("rank").collect()
    assert [r["vec_id"] for r in nearest] == [100, 102]


def test_members_of_a_large_group_share_pivots():
    """Pivots as drawn from 500,000 vectors, a third of them near copies of one."""
    rng = np.random.default_rng(6)
    centre = rng.normal(size=64)
    drawn = rng.normal(size=(pivots_for(500_000), 64))
    drawn[::3] = centre + 0.2 * rng.normal(size=drawn[::3].shape)
    pivots = spread_pivots(drawn, 0.9)
    one, other = (nearest_pivots(centre + 0.2 * rng.normal(size=(2000, 64)), pivots) for _ in range(2))
    shared = (one[:, :, None] == other[:, None, :]).any(2).sum(1)
    assert (shared >= 2).mean() >= 0.98


def test_nearest_vectors_find_most_neighbours(spark):
    table, x = vectors(spark)
    got = nearest_vectors(table, table.where("vec_id % 20 = 0")).toPandas()
    hits = 0
    for q, rows in got.sort_values("rank").groupby("query_id"):
        far = np.sqrt(((x - x[q]) ** 2).sum(1))
        far[q] = np.inf
        assert len(rows) == 10 and np.allclose(rows["score"], far[rows["vec_id"]], atol=0, rtol=1e-12) and rows["score"].is_monotonic_increasing
        hits += len(set(rows["vec_id"]) & set(np.argsort(far, kind="stable")[:10]))
    assert got["query_id"].nunique() == 30 and hits >= 0.9 * 300
    assert nearest_vectors(table.where("false"), table).count() == 0


def test_searching_sends_no_lists_of_leaves_to_the_driver(spark):
    table, _ = vectors(spark)
    plan = nearest_vectors(table, table.where("vec_id % 20 = 0"))._jdf.queryExecution().executedPlan().toString().splitlines()
    depths = [len(line) - len(line.lstrip(" :+-")) for line in plan]
    assert any("posexplode" in line for line in plan)
    for i, line in enumerate(plan):
        if "BroadcastExchange" in line:
            below = next((j for j in range(i + 1, len(plan)) if depths[j] <= depths[i]), len(plan))
            assert not any("posexplode" in x for x in plan[i:below])


def test_sample_takes_the_lowest_hashes_of_few_rows(spark):
    table = spark.range(50_000).select(F.array(F.col("id").cast("double"), F.lit(1.0)).alias("vector"))
    ordered = table.select("vector", F.xxhash64("vector", F.lit("x")).alias("order"))
    assert 300 <= _lowest(ordered, 300, 50_000).count() <= 1200
    lowest = sorted(r["vector"] for r in ordered.orderBy("order").limit(300).collect())
    assert sample_vectors(table, 300, "x").tolist() == lowest and len(sample_vectors(table, 60_000, "x")) == 50_000


@pytest.mark.parametrize("keys_per_cascade", [300_000_000, 2000])
def test_cascade_answers_exactly(spark, monkeypatch, keys_per_cascade):
    monkeypatch.setattr(url_filter, "KEYS_PER_CASCADE", keys_per_cascade)
    keys = spark.range(5000).select(F.concat(F.lit("host"), "id").alias("host"), (F.col("id") % 7 == 0).alias("truth"))
    keys = keys.union(spark.createDataFrame([(None, False)], "host string, truth boolean"))
    marked = mark_listed(keys, "host", keys.where("truth").select(F.col("host").alias("key")))
    assert marked.where("is_listed <> truth").count() == 0 and marked.count() == 5001


def test_rules_come_before_the_list(spark):
    urls = ["http://A.Example.org/es/1", "x://bad.net?q", "http://bad.net/en", "http://org/en", "http://notexample.org/es/", "no url", None, "http://example.org/en/17#a"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    listed = spark.createDataFrame([("x://bad.net?q",), ("http://bad.net/en",), ("http://org/en",)], "key string")
    got = filter_urls(pages, {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block"}, listed).orderBy("page_id").collect()
    assert [r["rule"] for r in got] == ["example.org/es/", None, None, "org/", "org/", None, None, "example.org/en/1"]
    assert [r["verdict"] for r in got] == ["block", "block", "block", "allow", "allow", "allow", "allow", "block"]
    assert got[0]["host"] == "a.example.org" and got[1]["path"] == "" and got[6]["host"] == ""


def test_urls_that_only_repeat_other_pages(spark):
    page = "<nav>{}</nav><article>{}</article>"
    rows = [(1, "http://a/1", page.format("x", "same")), (2, "http://b/1", page.format("y", "same")), (2, "http://b/1", page.format("y", "same"))]
    rows += [(3, "http://c/1", page.format("y", "same")), (4, "http://c/1", page.format("y", "own")), (5, "http://d/" + "1" * 50_000, "plain"), (6, "http://e", "plain")]
    rows += [(7, None, "plain"), (8, "http://f", None), (9, "http://g", "")]
    pages = spark.createDataFrame([(*r, "clash", True) for r in rows], "page_id long, url string, html string, host string, is_listed boolean")
    listed = urls_of_copies(pages)
    assert {r["key"] for r in listed.collect()} == {"http://b/1", "http://e"}
    got = sorted((r["page_id"], r["verdict"]) for r in filter_urls(pages, {}, listed).collect())
    assert got == sorted((r[0], "block" if r[0] in (2, 6) else "allow") for r in rows)
    none = pages.where("false")
    assert filter_urls(none, {}, urls_of_copies(none)).count() == 0


def test_languages_on_held_out_texts(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    held_out = F.col("doc_id") % 4 == 2
    model = learn_languages(docs.where(~held_out))
    judged = docs.where(held_out).select("lang", predicted_language(spark, model, F.col("text")).alias("p"))
    assert judged.where("lang = p.lang").count() >= 0.98 * judged.where("lang is not null").count()
    odd = spark.createDataFrame([(None,), ("",), ("12 !",), ("😀",), (docs.first()["text"] * 30,)], "text string")
    found = [r["p"] for r in odd.select(predicted_language(spark, model, F.col("text")).alias("p")).collect()]
    assert [p["lang"] for p in found[:4]] == ["und"] * 4 and found[4]["lang"] == docs.first()["lang"]
    nothing = learn_languages(docs.where("false"))
    assert odd.select(predicted_language(spark, nothing, F.col("text")).alias("p")).where("p.lang <> 'und'").count() == 0


def test_mixed_and_unlabelled_texts_are_readable(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    texts = docs.where("size(split(text, ' ')) >= 40").groupBy("lang").agg(F.min("text").alias("text")).where("lang is not null").orderBy("lang").collect()
    # Made up for the test: a text with as many words of each language.
    mixed = " ".join(" ".join(r["text"].split(" ")[:40]) for r in texts)
    odd = spark.createDataFrame([(-1, mixed, None), (-2, "12 !", None), (-3, None, None)], docs.schema)
    kept = corpus_pipeline.keep_readable(spark, docs.union(odd), "")
    assert len(texts) >= 3 and [r["doc_id"] for r in kept.where("doc_id < 0").collect()] == [-1]
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string")).union(odd)
    assert corpus_pipeline.keep_readable(spark, unlabelled, "").count() == docs.where("text rlike '[a-zA-Z]'").count() + 1


def test_copies_do_not_change_what_is_learned(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("lang", "text").where("lang is not null and text is not null")
    first = docs.orderBy(F.xxhash64("text")).limit(1)
    copied = docs.union(first.crossJoin(spark.range(500)).select("lang", "text"))
    once, often = learn_languages(docs), learn_languages(copied)
    assert once.languages == often.languages and np.array_equal(once.lexicon, often.lexicon) and np.array_equal(once.weights, often.weights)


def test_forward_backward_equals_summing_all_paths():
    rng = np.random.default_rng(1)
    scores, moves = rng.normal(size=(1, 3, 2)), rng.normal(size=(2, 2))
    likely, expected = forward_backward(scores, np.ones((1, 3), bool), moves)
    paths = {(a, b, c): np.exp(scores[0, 0, a] + scores[0, 1, b] + scores[0, 2, c] + moves[a, b] + moves[b, c]) for a in (0, 1) for b in (0, 1) for c in (0, 1)}
    total = sum(paths.values())
    assert np.isclose(likely[0, 1, 1], sum(p for k, p in paths.items() if k[1] == 1) / total)
    assert np.isclose(expected[0, 1], sum(p * ((k[:2] == (0, 1)) + (k[1:] == (0, 1))) for k, p in paths.items()) / total)
