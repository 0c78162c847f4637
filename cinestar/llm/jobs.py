"""The operators as jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestar.llm import language_id, near_vectors, nearest_vectors, packing, personal_data, piece_codec, shingle_join, token_counts, token_files, toxicity, url_filter
from cinestar.session import run_dir

#: Rules for hosts and paths that come before the block list.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
END_OF_DOCUMENT = 2


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def vocabulary(name: str) -> str:
    """A file in the folder of vocabularies that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents of which 85 % of all four-word shingles are shared."""
    return shingle_join.similar_documents(table(spark, root, "documents"), 4, 85)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document for a unigram vocabulary."""
    return token_counts.token_counts(table(spark, root, "documents"), token_counts.ranked_vocabulary(vocabulary("piece_bpe_32k.model")))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return near_vectors.near_duplicates(table(spark, root, "embeddings"))


def nearest_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest other embeddings of every hundredth one."""
    vectors = table(spark, root, "embeddings")
    return nearest_vectors.nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"), 10)


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's url is allowed or blocked: by rules, and else if it only repeats other pages."""
    pages = table(spark, root, "pages")
    return url_filter.filter_urls(pages, URL_RULES, url_filter.urls_of_copies(pages))


def piece_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Checksums of every document's SentencePiece ids and of what they decode to."""
    return piece_codec.digests(piece_codec.encode_and_decode(table(spark, root, "documents"), vocabulary("piece_bpe_32k.model")))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = language_id.learn_languages(docs.where(~held_out))
    found = language_id.predicted_language(spark, model, F.col("text"))
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def training_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Token files of all documents, read back as a row per document."""
    manifest = token_files.write_token_files(table(spark, root, "documents"), run_dir(spark, "token-files"), vocabulary("word_bpe_49k.json"), END_OF_DOCUMENT)
    return token_files.read_token_files(spark, manifest)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return packing.pack_documents(table(spark, root, "documents"), vocabulary("byte_bpe_50k.json"), END_OF_DOCUMENT)


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds personal data."""
    return personal_data.span_report(table(spark, root, "documents"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How toxic every document is, learned from four fifths of them."""
    docs = table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = toxicity.learn_toxicity(docs.where(~held_out), table(spark, root, "labels").where(~held_out))
    score = toxicity.toxicity(spark, model, F.col("text"))
    found = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return found.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
