"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame, which is written as Parquet
and read again as the next stage's ``docs``. All stages but the last keep the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestar.llm import language_id, packing, personal_data, shingle_join
from cinestar.llm.jobs import END_OF_DOCUMENT, table, vocabulary
from cinestar.session import stored

#: A text is rejected if its words belong to their likeliest languages with a lower mean probability.
LEAST_CERTAINTY = 0.4


def keep_readable(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops texts without letters and those in no language that the labelled documents teach.

    Texts that mix such languages stay. If no document is labelled, all texts with letters do.
    """
    model = language_id.learn_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.predicted_language(spark, model, F.col("text"))
    judged = docs.withColumn("_found", found)
    return judged.where((F.col("_found.lang") != language_id.UNDETERMINED) & (F.col("_found.certainty") >= LEAST_CERTAINTY)).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps the first document of each group that shares 80 % of its five-word shingles.

    The first is the one with the smallest id; documents without an id come last. Rows are told apart by
    id and text together, so different texts under one id, or under none, are judged each by itself.
    """
    key = F.xxhash64("doc_id", "text")
    groups = stored(shingle_join.similar_documents(docs.select(key.alias("doc_id"), "text")), "groups")
    rows = groups.groupBy(F.col("doc_id").alias("_key")).agg(F.min("component_id").alias("_group"), F.count("*").alias("_rows"))
    ids = docs.select(key.alias("_key"), "doc_id").distinct()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_key", "_rows")).alias("first")
    kept = stored(rows.join(ids, "_key").groupBy("_group").agg(first).select("first._key", "first._rows"), "kept")
    kept = F.broadcast(kept) if kept.count() <= shingle_join.BROADCAST_ROWS else kept
    found = docs.withColumn("_key", key).join(kept, "_key")
    once = found.where("_rows = 1").select(*docs.columns)
    return once.union(found.where("_rows > 1").dropDuplicates(["_key"]).select(*docs.columns))


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replaces personal data in the texts by its kind."""
    masked = personal_data.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Packs the documents into sequences of 1024 tokens."""
    return packing.pack_documents(docs, vocabulary("byte_bpe_50k.json"), END_OF_DOCUMENT)


STAGES = [
    ("language", keep_readable),
    ("near duplicates", keep_one_of_each),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table in ``root``."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
