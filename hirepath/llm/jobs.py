"""The corpus jobs over a folder of tables; each takes (spark, tables folder) and returns a DataFrame.

Where a model is learned from the tables, part of the documents is held out by a hash of the id, and
the result says which, so the quality of the model can be measured on them.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirepath.llm import html_text, language, pseudo_likelihood, repeats, simhash, toxicity
from hirepath.llm.decontaminate import contaminated_documents
from hirepath.llm.hard_negatives import hard_negatives
from hirepath.llm.inner_products import top_inner_products
from hirepath.llm.packing import pack_documents
from hirepath.llm.token_counts import count_tokens
from hirepath.llm.vectors import steps
from hirepath.llm.whitening import whiten
from hirepath.sources.tables import table_path


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log-probability under a network trained on all documents."""
    return pseudo_likelihood.train_and_score(_read(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity; labels of a quarter of the documents are held out."""
    docs, labels = _read(spark, folder, "documents"), _read(spark, folder, "labels")
    held_out = _fold(4) == 2
    params = toxicity.train(*toxicity.training_sample(docs, labels.filter(~held_out)))
    scored = toxicity.score_toxicity(docs, params)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language; a fifth of the documents is held out from the profiles."""
    docs = _read(spark, folder, "documents")
    held_out = _fold(5) == 0
    profiles = language.learn_profiles(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.language(F.col("text"), profiles).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that contain benchmark passages, one row for each item in each of them."""
    return contaminated_documents(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated passages takes from every document."""
    docs = repeats.without_repeats(_read(spark, folder, "documents").select("doc_id", "text"))
    return docs.select("doc_id", *repeats.summary(F.col("unrepeated.kept"), F.col("unrepeated.spans")))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and group of near-duplicates."""
    return simhash.near_duplicates(_read(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document stands in training sequences of 2048 tokens."""
    return pack_documents(_read(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = _read(spark, folder, "pages")
    params = html_text.train(html_text.sample_sentences(pages))
    texts = pages.select("page_id", "url", html_text.main_text(F.col("html"), params).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The number of tokens of every document."""
    return count_tokens(_read(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def hard_negatives_of_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for one vector in fifty, over scores in whole steps of 1/256 a component.

    One vector in seven gets the next label, as if mislabelled, so that copies of an anchor turn up among
    its candidates.
    """
    vectors = _read(spark, folder, "embeddings")
    label = F.when(F.pmod("vec_id", F.lit(7)) == 0, F.pmod(F.col("label") + 1, F.lit(10))).otherwise(F.col("label"))
    rows = vectors.select("vec_id", label.alias("label"), steps(F.col("embedding"), 256).alias("embedding"))
    found = hard_negatives(rows.filter(F.pmod("vec_id", F.lit(50)) == 0), rows)
    return found.withColumns({score: F.col(score).cast("long") for score in ("positive_score", "negative_score")})


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of one vector in fifty, over scores in whole steps of 1/256 a component."""
    rows = _read(spark, folder, "embeddings").select("vec_id", steps(F.col("embedding"), 256).alias("embedding"))
    found = top_inner_products(rows.filter(F.pmod("vec_id", F.lit(50)) == 0), rows)
    return found.withColumn("score", F.col("score").cast("long"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """All vectors whitened along 16 components, over whole steps of 1/64 a component.

    The steps are moved far from zero, where only a centred fit keeps its accuracy.
    """
    moved = F.transform(steps(F.col("embedding"), 64), lambda step: step + 1_000_000)
    return whiten(_read(spark, folder, "embeddings").select("vec_id", moved.alias("embedding")))
