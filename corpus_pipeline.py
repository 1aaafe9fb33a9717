"""Turns a table of raw documents into packed training sequences.

Every stage takes the session, the documents that its predecessor kept and the
corpus folder. Its result is written as Parquet and read again, so a lost
executor or a stopped run costs one stage at most. All stages but the last
return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.llm import languages, near_duplicates, packing, quality, repeats
from ledgerscope.llm.queries import read_table, tokenizer_file
from ledgerscope.llm.tables import stored


def identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a known language; those without any letter go."""
    filters = languages.learn_languages(docs)
    found = languages.identify_languages(docs.select(F.struct("*").alias("row"), "text"), filters, id_col="row")
    return found.where(F.col("lang_pred") != languages.UNDETERMINED).select("row.*")


def of_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    judged = quality.judge_quality(docs.select(F.struct("*").alias("row"), "text", "lang"), id_col="row")
    return judged.where("kept").select("row.*")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id.

    Rows with the same id and text are one document, and an id with several
    texts is several. Documents without an id take part, and come after those
    that have one.
    """
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    groups = near_duplicates.near_duplicates(keyed, id_col="_key").select("_key", "component_id").distinct()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_key")).alias("first")
    kept = groups.join(keyed.select("_key", "doc_id").distinct(), "_key").groupBy("component_id").agg(first).select("first._key")
    return keyed.join(kept, "_key", "left_semi").dropDuplicates(["_key"]).drop("_key")


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without passages of 50 or more words that an earlier one has."""
    read = docs.select("doc_id", "text", F.struct("*").alias("row"))
    cut = repeats.remove_repeats(read.withColumn("row", F.col("row").dropFields("text")), carry=("row",))
    columns = {name: F.col("row")[name] for name in docs.columns if name != "text"} | {"text": F.col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(columns["n_chars"]).cast(docs.schema["n_chars"].dataType)
    return cut.select(*(columns[name].alias(name) for name in docs.columns))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("language", identified),
    ("quality", of_good_quality),
    ("near duplicates", without_near_duplicates),
    ("repeated passages", without_repeats),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a corpus folder."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
