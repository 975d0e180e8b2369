"""Feed framing, verdicts, row checks and outputs."""

# Every name, account, file and value built inside these tests is made up for the tests.

from __future__ import annotations

import csv
import datetime as dt
import glob
import gzip
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from ledgerline.plans import feeds as P
from ledgerline.plans.feeds import FeedTables, ingest_batch, run_feeds

RULES = "array<struct<column_index:int,column:string,required:boolean,kind:string,pattern:string,max_length:int,allowed:array<string>,min_value:double,max_value:double>>"


def _tables(spark, files: dict[str, list[str]], outcomes=()):
    """A made-up inbox: one source with ';' delimiter, name required and amount decimal."""
    inbox = spark.createDataFrame(
        [(p, "src", 1, dt.datetime(2025, 10, 3, i)) for i, p in enumerate(files)],
        "file_path string, source string, size_bytes long, modified_at timestamp",
    )
    lines = spark.createDataFrame(
        [(p, i + 1, t) for p, ls in files.items() for i, t in enumerate(ls)],
        "file_path string, line_no long, text string",
    )
    rules = [
        (1, "id", True, "integer", None, None, None, None, None),
        (2, "name", True, "string", None, None, None, None, None),
        (3, "amount", False, "decimal", None, None, None, 0.0, 100.0),
    ]
    sources = spark.createDataFrame(
        [("src", "HDR", "TRL", ";", ["id", "name", "amount"], [".txt"], True, "out/{source}/{business_date}/{file_name}.csv", rules)],
        f"source string, header_prefix string, trailer_prefix string, delimiter string, expected_columns array<string>, allowed_extensions array<string>, write_header boolean, key_template string, rules {RULES}",
    )
    out = spark.createDataFrame(list(outcomes), "file_path string, attempt int, attempted_at timestamp, outcome string, detail string")
    return FeedTables(inbox, lines, sources, out)


# The framed file example: one clean row, then a missing name, a non-number and a short row.
GOOD = ["HDR 2025276", "id;name;amount", "1;ann;10.5", "", "2;;7", "3;cy;abc", "4;di", "TRL 4"]


def test_framed_file_example(spark):
    t = _tables(spark, {"in/a.txt": GOOD}, [("in/a.txt", 1, dt.datetime(2025, 10, 4), "ok", None)])
    run = run_feeds(t)
    v = run.verdicts.collect()[0]
    assert (v.accepted, v.business_date, v.declared_count, v.data_rows, list(v.reasons)) == (
        True, dt.date(2025, 10, 3), 4, 4, [])
    errors = sorted((r.row_number, r.column_index, r.code) for r in P.FD.row_errors(run.rows).collect())
    assert errors == [(2, 2, "REQUIRED"), (3, 3, "TYPE"), (4, 0, "COLUMN_COUNT")]
    clean = P.FD.clean_rows(run.rows).collect()
    assert [(r.row_number, list(r.fields)) for r in clean] == [(1, ["1", "ann", "10.5"])]
    assert run.dispositions.collect()[0].disposition == "accepted"


@pytest.mark.parametrize(
    "lines,reasons",
    [
        ([], ["BAD_HEADER", "BAD_COLUMNS", "BAD_TRAILER"]),
        (["", "  "], ["BAD_HEADER", "BAD_COLUMNS", "BAD_TRAILER"]),
        (["HDR 2025366"] + GOOD[1:], ["BAD_HEADER"]),
        (["HDR 2024366"] + GOOD[1:], []),
        (["hdr 2025276"] + GOOD[1:], ["BAD_HEADER"]),
        (GOOD[:1] + ["id;Name;amount"] + GOOD[2:], ["BAD_COLUMNS"]),
        (GOOD[:-1] + ["TRL x"], ["BAD_TRAILER"]),
        (GOOD[:-1] + ["TRL -3"], ["BAD_TRAILER"]),
        (GOOD[:-1] + ["TRL 5"], ["COUNT_MISMATCH"]),
        (GOOD[:-1] + ["TRL 0000000000000000000004"], []),
        (GOOD[:-1] + ["TRL 40000000000000000000000"], ["COUNT_MISMATCH"]),
        (GOOD[:-1], ["BAD_TRAILER"]),
    ],
)
def test_file_faults(spark, lines, reasons):
    t = _tables(spark, {"in/a.txt": lines})
    v = run_feeds(t).verdicts.collect()[0]
    assert list(v.reasons) == reasons and v.accepted == (not reasons)


def test_disallowed_extension_is_ignored_and_failed_upload(spark, tmp_path):
    t = _tables(
        spark,
        {"in/a.txt": GOOD, "in/b.log": GOOD, "in/c.txt": GOOD[:-1] + ["TRL 9"]},
        [("in/a.txt", 1, dt.datetime(2025, 10, 4), "error", "timeout")],
    )
    out = {r.file_path: r for r in ingest_batch(t, str(tmp_path)).collect()}
    assert out["in/b.log"].disposition == "ignored"
    assert out["in/a.txt"].disposition == "failed" and out["in/a.txt"].clean_rows == 1
    assert out["in/c.txt"].disposition == "rejected" and out["in/c.txt"].data_rows is None
    # Outputs: clean CSV with header and untrimmed values, errors TSV, reject report, gzip archive.
    clean = tmp_path / "clean/out/src/2025-10-03/a.csv"
    assert clean.read_text().splitlines() == ["id,name,amount", "1,ann,10.5"]
    assert len(glob.glob(str(tmp_path / "rejects/source=src/file=in%2Fc.txt/*.json"))) == 1
    archived = glob.glob(str(tmp_path / "archive/disposition=failed/*.json.gz"))
    assert sum(len(gzip.open(f).read().splitlines()) for f in archived) == len(GOOD)
    assert not glob.glob(str(tmp_path / "archive/disposition=ignored"))


def test_long_file_numbering_crosses_chunks(spark):
    body = [f"{i};n{i};1.0" if i % 5 else "" for i in range(1, 400)]
    data = [x for x in body if x]
    lines = ["", "HDR 2025001", "id;name;amount"] + body + [f"TRL {len(data)}"]
    t = _tables(spark, {"in/a.txt": lines})
    files = P.FD.candidates(t.inbox, t.sources)
    framed = P.FD.framed_lines(t.lines, files, span=16)
    rows = {r.line_no: r for r in framed.collect()}
    nonblank = [n for n, r in sorted(rows.items()) if r.role != "blank"]
    assert [rows[n].nonblank_no for n in nonblank] == list(range(1, len(nonblank) + 1))
    assert rows[len(lines)].role == "trailer"


def _brute_verdicts(root: str) -> dict[str, tuple]:
    """Verdicts computed file by file in Python from the same tables."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    src = {r[0]: r for r in con.execute(
        f"SELECT source, header_prefix, trailer_prefix, delimiter, expected_columns, allowed_extensions FROM read_parquet('{root}/feed_sources.parquet')").fetchall()}
    inbox = con.execute(f"SELECT file_path, source FROM read_parquet('{root}/inbox_files.parquet')").fetchall()
    lines = {}
    for p, n, t in con.execute(f"SELECT file_path, line_no, text FROM read_parquet('{root}/feed_lines.parquet') ORDER BY 1, 2").fetchall():
        lines.setdefault(p, []).append(t)
    out = {}
    ws = " \t\n\r\f\v"
    for path, source in inbox:
        _, hp, tp, delim, cols, exts = src[source]
        ext = ("." + path.rsplit(".", 1)[1].lower()) if "." in path else ""
        if ext not in exts:
            continue
        nb = [t for t in lines.get(path, []) if t.strip(ws)]
        reasons, bdate, declared = [], None, None
        h = nb[0].strip(ws) if nb else ""
        if h.startswith(hp + " ") and len(h) == len(hp) + 8 and h[-7:].isdigit():
            y, d = int(h[-7:-3]), int(h[-3:])
            leap = y % 4 == 0 and (y % 100 != 0 or y % 400 == 0)
            if y >= 1 and 1 <= d <= (366 if leap else 365):
                bdate = dt.date(y, 1, 1) + dt.timedelta(days=d - 1)
        if bdate is None:
            reasons.append("BAD_HEADER")
        if not (len(nb) >= 2 and nb[1].split(delim) == list(cols)):
            reasons.append("BAD_COLUMNS")
        data = max(len(nb) - 3, 0)
        tr = nb[-1].strip(ws) if len(nb) >= 3 else ""
        if len(nb) >= 3 and tr.startswith(tp + " ") and tr[len(tp) + 1:].isdigit() and tr[len(tp) + 1:].isascii():
            declared = int(tr[len(tp) + 1:])
        if declared is None:
            reasons.append("BAD_TRAILER")
        elif declared != data:
            reasons.append("COUNT_MISMATCH")
        out[path] = (not reasons, bdate, declared, data, reasons)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_verdicts_equal_brute_force(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    got = {r.file_path: (r.accepted, r.business_date, r.declared_count, r.data_rows, list(r.reasons))
           for r in P.feed_file_verdicts(spark, root).collect()}
    assert got == _brute_verdicts(root)


def test_clean_and_error_rows_add_up(spark, sf01):
    run = run_feeds(P.feed_tables(spark, sf01))
    counts = P.FD.row_counts(run.rows)
    joined = run.verdicts.where("accepted").join(counts, "file_path", "left")
    bad = joined.where(F.coalesce("clean_rows", F.lit(0)) + F.coalesce("error_rows", F.lit(0)) != F.col("data_rows"))
    assert bad.count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_compiled_rules_equal_rules_read_per_row(spark, data_root, folder):
    t = P.feed_tables(spark, os.path.join(data_root, folder))
    files = P.FD.candidates(t.inbox, t.sources)
    framed = P.FD.framed_lines(t.lines, files)
    verdicts = P.FD.file_verdicts(framed, files)
    settings = t.sources.select("source", "delimiter", "expected_columns", "rules").collect()

    def pick(df):
        errors = P.FD.row_errors(df).select("file_path", "row_number", "column_index", "code")
        return sorted(map(tuple, errors.collect()))

    assert pick(P.FD.data_rows(framed, verdicts, settings)) == pick(P.FD.data_rows(framed, verdicts))


def test_redeliveries_match_exact_content_only(spark):
    t = _tables(spark, {
        "in/a.txt": GOOD,
        "in/b.txt": GOOD,                        # same lines, later: a re-delivery of a
        "in/c.txt": GOOD[::-1],                  # same lines, other order: not a re-delivery
        "in/d.txt": ["", " "],                   # blank files are never re-deliveries
        "in/e.txt": ["", " "],
    })
    got = [(r.file_path, r.original_file_path) for r in P.FD.redeliveries(t.inbox, t.lines).collect()]
    assert got == [("in/b.txt", "in/a.txt")]


def test_files_of_one_name_and_files_without_rows_keep_outputs_of_their_own(spark, tmp_path):
    empty = ["HDR 2025276", "id;name;amount", "TRL 0"]
    t = _tables(spark, {
        "p/a.txt": ["HDR 2025276", "id;name;amount", '7; say "hi", bo ;', "TRL 1"],
        "q/a.txt": ["HDR 2025276", "id;name;amount", "8;eve;2", "TRL 1"],
        "p/none.txt": empty,
        "p/bad.txt": empty[:-1],
        "q/bad.txt": empty[1:],
        "p/blank.txt": [],
    })
    ingest_batch(t, str(tmp_path))
    manifest = {r.file_path: r for r in spark.read.json(str(tmp_path / "manifest")).collect()}
    assert {r.object_key for r in manifest.values()} == {"out/src/2025-10-03/a.csv", "out/src/2025-10-03/none.csv"}

    def published(file):
        with open(tmp_path / "clean" / manifest[file].location, newline="") as f:
            return list(csv.reader(f))

    head = ["id", "name", "amount"]
    assert manifest["p/a.txt"].location == manifest["p/a.txt"].object_key
    assert published("p/a.txt") == [head, ["7", ' say "hi", bo ', ""]]
    assert published("q/a.txt") == [head, ["8", "eve", "2"]]
    assert published("p/none.txt") == [head]
    reports = spark.read.json(str(tmp_path / "rejects")).groupBy("file_path").agg(F.collect_set("reason").alias("r")).collect()
    assert {r.file_path: set(r.r) for r in reports} == {
        "p/bad.txt": {"BAD_TRAILER"},
        "q/bad.txt": {"BAD_HEADER", "BAD_COLUMNS", "BAD_TRAILER"},
        "p/blank.txt": {"BAD_HEADER", "BAD_COLUMNS", "BAD_TRAILER"},
    }
    listing = spark.read.json(str(tmp_path / "archive_listing")).collect()
    assert {r.file_path: r.disposition for r in listing}["p/blank.txt"] == "rejected" and len(listing) == 6


def test_jobs_write_what_they_return(spark, sf01):
    """Each job leaves its files below the output folder; the archive is also read back from it."""
    base = spark.conf.get("ledgerline.output.dir")
    for job, name, pattern in [
        (P.feed_clean_rows, "feed_clean", "clean/clean/**/*.csv"),
        (P.feed_publish_manifest, "feed_publish", "manifest/*.json"),
        (P.feed_reject_report, "feed_rejects", "source=*/file=*/*.json"),
        (P.feed_raw_archive, "feed_archive", "archive/disposition=*/*.json.gz"),
    ]:
        before = set(glob.glob(f"{base}/{name}/*"))
        assert job(spark, sf01).count() > 0
        (run,) = set(glob.glob(f"{base}/{name}/*")) - before
        assert glob.glob(f"{run}/{pattern}", recursive=True)
