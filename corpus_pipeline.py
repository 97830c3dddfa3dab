"""Turn a table of raw documents into packed training sequences, in five stages.

Each stage takes (spark, docs, tables folder) and works on what the one before it kept. Its result is
written as Parquet and read again, so a lost executor never costs more than the stage that was running.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirepath.llm import language, repeats, simhash
from hirepath.llm.decontaminate import with_overlaps
from hirepath.llm.jobs import tokenizer_file
from hirepath.llm.packing import pack_documents
from hirepath.llm.stored import stored
from hirepath.sources.tables import table_path


def identify_language(spark: SparkSession, docs: DataFrame, folder: str, least_likeness: float = 0.0) -> DataFrame:
    """Drop the documents in no language: those without text or without a letter.

    With ``least_likeness``, texts less like every labelled language of the corpus go too (prose in one
    of them has 0.45 and more). That is only of use where all wanted languages are labelled.
    """
    found = docs.withColumn("__found", language.language(F.col("text"), language.learn_profiles(docs)))
    in_one = ~F.col("__found.lang_pred").eqNullSafe(language.UNDETERMINED)
    return found.filter(in_one & (F.col("__found.score") >= least_likeness)).drop("__found")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near-duplicates, that with the smallest id; null ids come last.

    Ids may repeat, so every row gets a number, which is written with it to stay the same.
    """
    rows = stored(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered-rows")
    groups = simhash.near_duplicates(rows, id_col="__row").select(F.col("doc_id").alias("__row"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "__row")
    first = rows.select("__row", "doc_id").join(groups, "__row").groupBy("component_id").agg(F.min(order).alias("first")).select("first.__row")
    others = groups.select("__row").join(first, "__row", "left_anti")
    return rows.join(others, "__row", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that occurred before; documents of which nothing else is left go.

    Characters of which a cut leaves only some bytes are cut as well, and with them any replacement
    character (U+FFFD) of a document that is cut.
    """
    cut = repeats.without_repeats(docs, "__cut")
    text = F.when(F.size("__cut.spans") > 0, F.translate(F.make_valid_utf8(F.col("__cut.kept").cast("string")), "\ufffd", "")).otherwise(F.col("text"))
    left = cut.withColumn("text", text).filter((F.size("__cut.spans") == 0) | (F.trim("text") != ""))
    return left.withColumn("n_chars", F.when(F.size("__cut.spans") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that contain a passage of the benchmark."""
    found = with_overlaps(docs, spark.read.parquet(table_path(folder, "benchmark")), "__overlaps")
    return found.filter(F.size("__overlaps") == 0).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document in training sequences of 2048 tokens, one row a piece."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("language ID", identify_language),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` in a folder."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
