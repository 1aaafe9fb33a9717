"""The corpus operators applied to the whole tables of a corpus folder.

Each function takes the session and the folder, which holds ``documents``,
``labels``, ``pages``, ``conversations`` and ``embeddings`` as Parquet. Texts
are returned as digests, so results stay small and can be compared. Tokenizer
files are read from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import fingerprints, html, infill, languages, near_duplicates, packing, quality, repeats, tokens, top_k, toxicity


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def id_bucket(buckets: int, column: str = "doc_id") -> Column:
    """A fixed bucket for each id, to hold documents out of training."""
    return F.crc32(F.col(column).cast("string")) % buckets


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its words, the words in passages of 50 or more that an earlier document has, and a digest of the others."""
    cut = repeats.remove_repeats(read_table(spark, folder, "documents"), min_words=50)
    kept = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "), F.lit(" "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the number and digest of its tokens, and a digest of the text decoded from them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    encoded = tokens.encode_tokens(docs, tokenizer_file()).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), "ids"
    )
    decoded = tokens.decode_tokens(encoded, tokenizer_file())
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every page."""
    return html.extract_text(read_table(spark, folder, "pages"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document, learned from labelled documents of which a fifth is held out."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = toxicity.learn_toxicity(docs, labels.where(id_bucket(5) != 0))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", (id_bucket(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of every document over links of at least 80 % equal shingles of four words."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"), shingle_words=4)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from documents of which a quarter is held out."""
    docs = read_table(spark, folder, "documents")
    filters = languages.learn_languages(docs.where(id_bucket(4) != 2))
    return languages.identify_languages(docs, filters).select("doc_id", (id_bucket(4) == 2).alias("held_out"), "lang_pred", "score")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_file())


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors with the largest inner product for every twentieth vector, in steps of 1/64 per component."""
    usable = F.col("embedding").isNotNull() & ~F.exists(
        "embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    )
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    vectors = read_table(spark, folder, "embeddings").select("vec_id", F.when(usable, steps).alias("vector"))
    return top_k.top_inner_products(vectors, vectors.where("vec_id % 20 = 0"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality counts and verdict of every document."""
    return quality.judge_quality(read_table(spark, folder, "documents"))


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Half of the documents rearranged for infilling, with digests of the result and of the text restored from it."""
    made = infill.fill_in_middle(read_table(spark, folder, "documents").select("doc_id", "text"))
    restored = infill.restored(F.col("output"), F.col("form"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"),
    )


def fingerprint_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document over shingles of four words, and its group within 4 differing bits."""
    return fingerprints.fingerprint_groups(read_table(spark, folder, "documents"), shingle_words=4)
