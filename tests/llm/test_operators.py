"""Corpus operators against plain definitions on small rows.  All texts are made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import decontaminate, language_model, licences, top_k, web_archive
from ledgerline.llm.components import connected_components
from ledgerline.llm.external_shuffle import shuffled_shards
from ledgerline.llm.licences import find_licences
from ledgerline.llm.mixing import mix_sources, mixed_documents, taken_tokens
from ledgerline.llm.quality import grade_texts
from ledgerline.llm.repeated_passages import remove_repeats
from ledgerline.llm.web_archive import read_archives, write_archives
from ledgerline.session import fresh_output_dir

SPACED, ALPHANUMERIC = r"[^\x20\x09-\x0D]+", r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text, pattern=SPACED, fold=True):
    text = (text or "").translate({i: i + 32 for i in range(65, 91)} if fold else {})
    return re.findall(pattern, text)


def invented(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abdeilmnorstu", k=draw.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    base = invented(1, 120).split()
    passage = invented(2, 70)
    rows = [None, "", " \n\t ", "One", "one", "two Words", "É é x", " ".join(base), " ".join(base)]
    for i in range(12):
        edited = list(base)
        for at in random.Random(i).sample(range(120), 1 + i % 4):
            edited[at] = f"edit{i}"
        rows.append(" ".join(edited))
    rows += [f"{invented(50 + i, 30 + 9 * i)}\n{passage} {invented(80 + i, 20)}" for i in range(8)]
    return rows + [invented(9, 20_000), passage]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", "extra", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, component string, slot int").repartition(4)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3), (200, 199)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}, 199: 199, 200: 199}


@pytest.mark.parametrize("most", [4_000_000, 20])
def test_contamination_equals_sliding_windows(spark, docs, texts, monkeypatch, most):
    monkeypatch.setattr(decontaminate, "MAX_WINDOWS", most)
    items = [(1, texts[-1]), (1, texts[-1]), (2, "Two-words!"), (3, None), (None, "one"), (4, "..."), (12, " ".join(texts[7].split()[20:45]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    runs: dict[tuple, set] = {}
    for item, text in items:
        w = words(text, ALPHANUMERIC)
        for i in range(max(1, len(w) - 9) if w and item is not None else 0):
            runs.setdefault(tuple(w[i : i + 10]), set()).add(item)
    found = decontaminate.find_contamination(docs, benchmark)
    for r in found.collect():
        w, hit, ids = words(texts[r.doc_id], ALPHANUMERIC), set(), set()
        for run, of in runs.items():
            for i in range(len(w) - len(run) + 1):
                if tuple(w[i : i + len(run)]) == run:
                    hit |= set(range(i, i + len(run)))
                    ids |= of
        assert (r.n_words, {i for s in r.spans for i in range(s.start, s.stop)}, sorted(r["items"])) == (len(w), hit, sorted(ids))
    cleaned = decontaminate.remove_spans(docs, found)
    assert cleaned.columns == docs.columns and cleaned.count() == len(texts)
    assert cleaned.where(F.col("doc_id") == len(texts) - 1).first().text.strip() == ""


@pytest.mark.parametrize("shard", [1 << 16, 30])
def test_top_k_equals_all_products(spark, monkeypatch, shard):
    monkeypatch.setattr(top_k, "SHARD_ROWS", shard)
    monkeypatch.setattr(top_k, "LEAF", 8)
    draw = random.Random(3)
    rows = [(i, [draw.uniform(-1, 1) for _ in range(6)]) for i in range(150)] + [(150 + i, [0.5] * 6) for i in range(9)]
    rows += [(200, None), (250, [None] * 6), (300, [math.nan] * 6), (350, [math.inf] * 6)]
    vectors = top_k.quantised(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).persist()
    whole = {r.vec_id: r.vector for r in vectors.collect() if r.vector and None not in r.vector}
    assert len(whole) == 159
    expected = set()
    for q in (i for i in whole if i % 50 == 0):
        scores = sorted((-int(sum(a * b for a, b in zip(whole[q], v))), i) for i, v in whole.items() if i != q)
        expected |= {(q, n, i, -s) for n, (s, i) in enumerate(scores[:5], 1)}
    assert {tuple(r) for r in top_k.top_k(vectors, vectors.where("vec_id % 50 = 0"), 5).collect()} == expected


def test_repeats_equal_earlier_windows(docs, texts):
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        w = words(text, fold=False)
        runs = [tuple(w[j : j + 50]) for j in range(len(w) - 49)]
        cut = {j + k for j, run in enumerate(runs) if run in seen for k in range(50)}
        seen |= set(runs)
        expected[i] = (len(w), len(cut), " ".join(x for j, x in enumerate(w) if j not in cut))
    rows = remove_repeats(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in rows} == expected
    assert sum(r.n_removed for r in rows) > 500


def test_shards_hold_every_record_once(docs, texts):
    first, again = (sorted(shuffled_shards(docs, 5).select("shard", "slot", "doc_id", "text").collect()) for _ in range(2))
    assert first == again and {r.doc_id: r.text for r in first} == dict(enumerate(texts))
    sizes = Counter(r.shard for r in first)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in first if r.shard == s) == list(range(n)) for s, n in sizes.items())
    assert [r.doc_id for r in first] != sorted(r.doc_id for r in first)


def test_quality_on_held_out_texts(spark):
    vocabulary = invented(4, 300).split()

    def made_up(i):
        text = random.Random(i).choices(vocabulary, k=60)
        if i % 3 == 0:
            text[i % 60] = ("grumblefool", "vilewort")[i % 2]
        return " ".join(text if i % 3 != 1 else [f"{w}!!" for w in text]), i % 3

    rows = [(i, *made_up(i)) for i in range(600)]
    docs = spark.createDataFrame(rows + [(900, None, None), (901, "", None)], "doc_id long, text string, grade int")
    graded = grade_texts(docs.drop("grade"), docs.where("doc_id < 400").select("doc_id", "grade"))
    held = graded.join(docs.where("grade is not null and doc_id >= 400"), "doc_id").collect()
    assert graded.count() == 602 and sum(r.kept == (r.grade == 2) for r in held) >= 0.97 * len(held)
    assert grade_texts(docs, docs.where("false").select("doc_id", "grade")).where("kept").count() == 602


@pytest.mark.parametrize("piece", [1 << 20, 7])
def test_archives_round_trip(spark, piece):
    start = "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n\r\n"
    pages = [None, "", "<p>é</p>", start, "x" + start, "<p>é</p>", start[4:], "\r\n\r\n\r\n\r\n", "y" * 5000]
    table = spark.createDataFrame([(i, "http://a.example/ü\r\n", p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    path = fresh_output_dir(spark, "archive-test")
    write_archives(table, path, piece_chars=piece, least_bytes=1)
    expected = set()
    for i, page in enumerate(pages):
        data = (page or "").encode()
        first = pages.index(page) if data else i
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        expected.add((i, len(data), digest, "response" if first == i else "revisit", None if first == i else first))
    assert {tuple(r) for r in read_archives(spark, path).collect()} == expected


def test_archive_records_leave_in_bounded_batches():
    page = {"page_id": 1, "url": None, "html": "y" * (40 << 20), "payload_digest": "D", "refers_to": None}
    batches = list(web_archive._records(1 << 20, "1970-01-01T00:00:00Z")([pa.RecordBatch.from_pylist([page])]))
    assert sum(b.num_rows for b in batches) == 40 and max(b.nbytes for b in batches) < 10 << 20


def test_mix_meets_targets(spark):
    rows = [(i, None if i % 7 == 0 else f"s{min(i % 7, 4)}", invented(i, 20 + i % 90)) for i in range(900)] + [(5000, "void", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    pieces, sized = mix_sources(docs, block=16)
    taken = taken_tokens(pieces, sized).join(docs.select("doc_id", "source"), "doc_id").collect()
    size, took, target = Counter(), Counter(), {}
    for r in taken:
        size[r.source] += r["size"]
        took[r.source] += r.taken
        target[r.source] = r.target
        assert 0 <= r.taken <= 2 * r["size"]
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    assert all(target[s] <= 2 * size[s] + 1e-6 and took[s] == pytest.approx(target[s], rel=0.05) for s in size)
    mixed = mixed_documents(docs, pieces)
    assert mixed.columns == docs.columns
    assert mixed.agg(F.sum(F.regexp_count("text", F.lit(SPACED)))).first()[0] == sum(took.values())


def test_columns_of_any_name_pass_through(spark):
    rows = [(i, invented(i, 40), f"s{i % 2}", "cut", 7, "parts", 40, "dotted") for i in range(60)] + [(99, None, None, None, None, None, None, None)]
    schema = "doc_id long, text string, source string, cut_text string, copy int, parts string, n_chars long, `a.b` string"
    docs = spark.createDataFrame(rows, schema)
    items = spark.createDataFrame([(1, rows[3][1])], "item_id long, text string")
    cleaned = {r.doc_id: r for r in decontaminate.remove_spans(docs, decontaminate.find_contamination(docs, items)).collect()}
    assert (cleaned[3].text.strip(), cleaned[3].n_chars) == ("", len(cleaned[3].text)) and len(cleaned) == 61
    assert all(tuple(cleaned[r[0]]) == r for r in rows if r[0] != 3)
    pieces, _ = mix_sources(docs, block=16)
    mixed = mixed_documents(docs, pieces)
    assert mixed.columns == docs.columns
    assert {tuple(r)[3:6] + (r["a.b"],) for r in mixed.collect()} == {("cut", 7, "parts", "dotted")}


def test_shards_of_repeated_ids_agree(spark):
    rows = [(i % 20, f"text {i % 50}") for i in range(200)]
    runs = [
        [tuple(r) for r in shuffled_shards(spark.createDataFrame(order, "doc_id long, text string").repartition(n), 3).orderBy("shard", "slot").collect()]
        for n, order in ((2, rows), (7, rows[::-1]))
    ]
    assert runs[0] == runs[1] and len(runs[0]) == 200


def test_licence_notices(spark):
    rows = [
        "Intro.\nReleased under the MIT License.\nMore.", "Licensed under the Apache License, Version 2.0.", "He lost his driving license.",
        None, "", "This work is licensed under the GNU General Public License, version 3.\nLicensed under CC BY-NC 4.0.",
    ]
    found = find_licences(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.families for r in found} == {0: ["MIT"], 1: ["Apache-2.0"], 2: [], 3: [], 4: [], 5: ["CC-BY-NC", "GPL"]}


def test_licence_wording_over_several_lines(spark):
    prose = invented(5, 3000)
    rows = {
        "/*\n * Permission is hereby granted, free of charge, to any person obtaining a copy\n * of this software and associated"
        " documentation files (the \"Software\"), to deal\n * in the Software\n */": (["MIT"], 0),
        "This code is made available under the GNU General\nPublic License. Enjoy.": (["GPL"], 0),
        "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following"
        " conditions are met:": (["BSD"], 0),
        "SPDX-License-Identifier: MIT\nSPDX-License-Identifier: Apache-2.0\nimport os": (["Apache-2.0", "MIT"], 0),
        f"{prose}\nReleased under the MIT License.\n{prose}": (["MIT"], 0),
        "Released under the Eclipse Public License 2.0.": ([], 1),
        "Distributed under the Example Widget License.": ([], 1),
        f"{prose} license {prose}": ([], 0),
        "Er fuhr mit dem Auto zur Stelle, um die License mit nach Hause zu nehmen.": ([], 0),
        "She got a license for her dog. Permission was refused at first.": ([], 0),
        " \n\n ": ([], 0),
    }
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(rows)], "doc_id long, text string, grams int, statement int")
    found = {r.doc_id: (r.families, r.unknown) for r in find_licences(docs).collect()}
    assert found == dict(enumerate(rows.values()))
    assert find_licences(docs.where("false")).count() == 0


def test_licence_notices_in_new_phrasings(spark):
    """Accuracy on phrasings that the classifier was not trained on."""
    phrasings = ["We publish all code of this project under the {}.", "Use, copying and sale are governed by the {}, see below.", "License: {}"]
    rows = [(f, p.format(name)) for f, names in licences.NAMES.items() for name in names for p in phrasings]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    found = {r.doc_id: r.families for r in find_licences(docs).collect()}
    assert sum(found[i] == [f] for i, (f, _) in enumerate(rows)) >= 0.9 * len(rows)
    assert all(found[i] in ([f], []) for i, (f, _) in enumerate(rows))


def test_every_template_holds_a_sign_of_its_licence():
    templates = [t for texts in (*licences.NAMES.values(), *licences.WORDING.values()) for t in texts]
    assert [t for t in templates if not re.search(licences.SIGNS, t)] == []


@pytest.mark.parametrize("most", [6_000_000, 40])
def test_language_model_scores(docs, texts, monkeypatch, most):
    monkeypatch.setattr(language_model, "MAX_WORDS", most)
    tokens = [[*words(t), "\n"] for t in texts]
    count = Counter(w for i, t in enumerate(tokens) if i % 4 != 1 for w in t)
    total = sum(count.values())
    rows = {r.doc_id: r for r in language_model.score_texts(docs, F.col("doc_id") % 4 == 1).collect()}
    for i, t in enumerate(tokens):
        base = sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in t)
        r = rows[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i % 4 == 1, len(t), sum(count[w] > 0 for w in t), total)
        assert r.base_score == pytest.approx(base) and r.score < 0
    repeated = [i for i in range(9, 21) if i % 4 == 1]
    assert all(rows[i].score > rows[i].base_score for i in repeated)


def test_language_model_is_as_precise_in_ranges(docs, monkeypatch):
    def scores():
        return {r.doc_id: r.score for r in language_model.score_texts(docs, F.col("doc_id") % 4 == 1).collect()}

    whole = scores()
    monkeypatch.setattr(language_model, "FILTER_BYTES", 1 << 10)
    assert scores() == pytest.approx(whole)
