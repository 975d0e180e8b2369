"""Token counts against the tokenizer libraries themselves.  All texts are made up for the tests."""

from __future__ import annotations

import os

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerline.llm import token_counts
from ledgerline.llm.token_counts import count_tokens
from ledgerline.session import fresh_output_dir

TEXTS = [
    None, "", " ", "One  two\n\nthree", "one  two\n\nthree", "été 你好 🙂", "x<|endoftext|>y", "word " * 3000, "a" * 5000,
    "Same text", "Same text", "Same text",
]


@pytest.fixture(scope="module")
def vocabularies() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    return folder or pytest.skip("TOKENIZER_DIR is not set")


def counted(spark, texts, *args) -> list[tuple]:
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    return sorted(tuple(r) for r in count_tokens(docs, *args).collect())


def test_counts_are_those_of_the_libraries(spark, vocabularies):
    cache = fresh_output_dir(spark, "token-cache")
    path = f"{vocabularies}/byte_bpe_50k.json"
    plain = Tokenizer.from_file(path)
    expected = [(i, len((t or "").encode()), len(plain.encode(t or "", add_special_tokens=False))) for i, t in enumerate(TEXTS)]
    assert counted(spark, TEXTS, path, cache) == expected
    path = f"{vocabularies}/piece_bpe_32k.model"
    pieces = SentencePieceProcessor(model_file=path)
    expected = [(i, len((t or "").encode()), len(pieces.encode(t or ""))) for i, t in enumerate(TEXTS)]
    assert counted(spark, TEXTS, path, cache) == expected


def test_only_new_contents_are_encoded(spark, vocabularies):
    cache, path = fresh_output_dir(spark, "token-cache"), f"{vocabularies}/byte_bpe_50k.json"
    first = counted(spark, TEXTS[:6], path, cache)
    stored = spark.read.parquet(cache)
    assert stored.count() == 5  # null and empty texts are one content
    again = counted(spark, TEXTS, path, cache)
    assert again[:6] == first
    assert spark.read.parquet(cache).groupBy("content").count().where("count > 1").isEmpty()
    assert spark.read.parquet(cache).count() == len(set(TEXTS) - {None})


def test_repeated_rows_null_ids_and_empty_tables(spark, vocabularies):
    cache, path = fresh_output_dir(spark, "token-cache"), f"{vocabularies}/byte_bpe_50k.json"
    docs = spark.createDataFrame([(None, "one two"), (None, "one two"), (7, "three"), (7, "three")], "doc_id long, text string")
    assert sorted(r.n_tokens for r in count_tokens(docs, path, cache).collect()) == [1, 1, 2, 2]
    assert count_tokens(docs.limit(0), path, cache).isEmpty()


def test_unknown_vocabulary_files_are_refused(spark):
    with pytest.raises(KeyError):
        token_counts.count_tokens(spark.range(1), "words.txt", "unused")
