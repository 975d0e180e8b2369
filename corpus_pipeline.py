"""From raw documents to training shards: quality, near-duplicates, test leaks, source mix, shards.

Each stage takes the documents that the one before it kept and returns those it keeps, with the columns of
``documents``; the last one returns them with their shard and slot.  ``run`` writes each stage's result to
the shared output folder and reads it back, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.decontaminate import find_contamination, remove_spans
from ledgerline.llm.external_shuffle import shuffled_shards
from ledgerline.llm.mixing import mix_sources, mixed_documents
from ledgerline.llm.near_duplicates import near_duplicates
from ledgerline.llm.quality import grade_texts, grades_from_labels
from ledgerline.llm.scratch import Scratch
from ledgerline.sources.tables import read_table

SHARDS = 24


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic and poor texts."""
    graded = grade_texts(docs, grades_from_labels(read_table(spark, sf_dir, "labels")))
    return docs.join(graded.where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    groups = near_duplicates(docs)
    return docs.join(groups.where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def remove_test_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of test items out of the texts."""
    return remove_spans(docs, find_contamination(docs, read_table(spark, sf_dir, "benchmark")))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take tokens of each source up to its target; a document taken twice comes twice."""
    pieces, _ = mix_sources(docs)
    return mixed_documents(docs, pieces)


def write_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the mix in random order to equal shards."""
    return shuffled_shards(docs, SHARDS)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", remove_test_passages),
    ("source mix", mix_to_weights),
    ("shards", write_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn, over the documents in ``sf_dir``."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, sf_dir))
    return docs
