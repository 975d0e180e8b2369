"""Token counts of texts, kept in a cache so that no content is encoded twice.

The cache is a folder of Parquet tables, one per tokenizer version, of content digests and their counts.
A run joins the digests of its texts with the cache, encodes one text for each digest that is missing,
appends those counts, and reads every document's count from the cache.
"""

from __future__ import annotations

import hashlib
import os
from importlib.metadata import version

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.scratch import Scratch
from ledgerline.llm.words import slices
from ledgerline.operators.joins import salted_join

COUNTS = "content binary, n_tokens long"
#: The library that reads a tokenizer file, by the file's extension.
LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}


def _counter(library: str, model: bytes):
    """A function from texts to token counts, without added, cut or padding tokens."""
    if library == "sentencepiece":
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_proto=model)
        return lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)]
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def _stored(spark: SparkSession, path: str) -> DataFrame:
    """One count per content of a cache table; none if nothing was written there yet."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], COUNTS)
    # Two runs at the same time may both append a content; their counts are equal.
    return spark.read.schema(COUNTS).parquet(path).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(documents: DataFrame, tokenizer: str, cache: str) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` for every row of ``documents`` (``doc_id``, ``text``).

    ``tokenizer`` is a vocabulary file that this process can read: ``.json`` for the tokenizers library,
    ``.model`` for sentencepiece.  Its content, a few megabytes for any corpus, is broadcast, and with the
    library's version it names the cache table below the folder ``cache``, which all executors must share.
    Later runs with the same folder encode new contents only.

    Whole texts are counted as they are, for letter case and white space change the count; null counts as
    empty.  Repeated rows and rows with equal or null ids each get their count.  Other columns are ignored.
    """
    spark = documents.sparkSession
    library = LIBRARIES[os.path.splitext(tokenizer)[1]]
    with open(tokenizer, "rb") as file:
        model = file.read()
    name = hashlib.sha256(f"{library} {version(library)} ".encode() + model).hexdigest()
    path = f"{cache.rstrip('/')}/tokenizer={name}"

    text = F.coalesce("text", F.lit("")).alias("text")
    content = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("content")
    digests = Scratch(spark, "token-counts").keep(
        documents.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), content)
    )
    # One document speaks for each missing content: a join on both columns spreads the copies of a
    # frequent text over all tasks, and no text is shuffled for an aggregate.
    missing = (
        digests.groupBy("content").agg(F.min("doc_id").alias("first_id"))
        .join(_stored(spark, path), "content", "left_anti").withColumnRenamed("content", "lacked")
    )
    texts = documents.select("doc_id", text, content)
    speaks = F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("content") == F.col("lacked"))
    vocabulary = spark.sparkContext.broadcast(model)

    def encode(batches):
        count = _counter(library, vocabulary.value)
        for batch in slices(batches, "text"):
            counts = pa.array(count(batch.column("text").to_pylist()), pa.int64())
            yield pa.record_batch({"content": batch.column("content"), "n_tokens": counts})

    new = texts.join(missing, speaks, "left_semi").select("text", "content").mapInArrow(encode, COUNTS)
    new.write.mode("append").parquet(path)
    return salted_join(digests, _stored(spark, path), ["content"]).select("doc_id", "n_bytes", "n_tokens")
