"""The corpus operators applied to a folder of tables, one function per named job."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.decontaminate import find_contamination
from ledgerline.llm.external_shuffle import shuffled_shards
from ledgerline.llm.language_model import score_texts
from ledgerline.llm.licences import find_licences
from ledgerline.llm.mixing import mix_sources, taken_tokens
from ledgerline.llm.near_duplicates import near_duplicates
from ledgerline.llm.quality import grade_texts, grades_from_labels
from ledgerline.llm.repeated_passages import remove_repeats
from ledgerline.llm.token_counts import count_tokens
from ledgerline.llm.top_k import quantised, top_k
from ledgerline.llm.web_archive import read_archives, write_archives
from ledgerline.llm.whitening import whiten, whole_vectors
from ledgerline.session import fresh_output_dir
from ledgerline.sources.tables import read_table

SHARDS = 24
CONTEXT_TOKENS = 1024
TOKEN_CACHE_CONF = "ledgerline.token.cache.dir"


def _sha256(text: Column) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group all documents that share four fifths of their four-word shingles."""
    return near_duplicates(read_table(spark, root, "documents"), shingle=4)


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many words stand in passages of test items, and a digest of those items' ids."""
    found = find_contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), window=10)
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    ids = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        _sha256(ids).alias("items_sha256"), (hit > 0).alias("contaminated"),
    )


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector."""
    vectors = quantised(read_table(spark, root, "embeddings"))
    return top_k(vectors, vectors.where("vec_id % 50 = 0"), 5)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the words removed because 50 in a row stand in an earlier document, and what is left."""
    cut = remove_repeats(read_table(spark, root, "documents"), window=50)
    return cut.select("doc_id", "n_words", "n_removed", _sha256(F.col("text")).alias("kept_sha256"))


def training_shards(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents in random order to equal shards and list where each one went."""
    placed = shuffled_shards(read_table(spark, root, "documents"), SHARDS)
    text = F.coalesce("text", F.lit(""))
    return placed.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def text_quality(spark: SparkSession, root: str) -> DataFrame:
    """Grade all documents by a model fitted to the labelled ones; toxic and poor texts are not kept."""
    return grade_texts(read_table(spark, root, "documents"), grades_from_labels(read_table(spark, root, "labels")))


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to web archives, equal payloads once, and read the archives back."""
    path = fresh_output_dir(spark, "web-archive")
    write_archives(read_table(spark, root, "pages"), path)
    return read_archives(spark, path)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Mix all documents to the weights of their sources and tell how much of each one was taken."""
    return taken_tokens(*mix_sources(read_table(spark, root, "documents")))


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """The licence families named in the notices of every document."""
    return find_licences(read_table(spark, root, "documents"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents with a model learnt from six sevenths of them."""
    return score_texts(read_table(spark, root, "documents"), F.crc32(F.col("doc_id").cast("string")) % 7 == 2)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings on their sixteen leading principal components, each scaled to variance 1."""
    return whiten(whole_vectors(read_table(spark, root, "embeddings")), 16)


def token_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of all documents, and which ones exceed the context of a model.

    The vocabulary is read from the folder that the environment variable ``TOKENIZER_DIR`` names.  Counts
    outlive the run only if the session names a shared folder for them (``ledgerline.token.cache.dir``).
    """
    cache = spark.conf.get(TOKEN_CACHE_CONF, None) or fresh_output_dir(spark, "token-cache")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = count_tokens(read_table(spark, root, "documents"), vocabulary, cache)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
