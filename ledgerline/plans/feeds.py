"""Feed-ingestion jobs over the inbox listing, the files' lines, source settings and upload results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import feeds as FD
from ledgerline.operators.sequence import with_position
from ledgerline.session import checkpoint_root, fresh_output_dir, use_utc
from ledgerline.sources import sinks
from ledgerline.sources.tables import read_table

INGEST_COLUMNS = ["source", "file_path", "disposition", "business_date", "data_rows", "clean_rows", "error_rows"]


@dataclass
class FeedTables:
    inbox: DataFrame
    lines: DataFrame
    sources: DataFrame
    outcomes: DataFrame


def feed_tables(spark: SparkSession, root: str) -> FeedTables:
    use_utc(spark)
    return FeedTables(
        read_table(spark, root, "inbox_files"),
        read_table(spark, root, "feed_lines"),
        read_table(spark, root, "feed_sources"),
        read_table(spark, root, "upload_outcomes"),
    )


@dataclass
class FeedRun:
    """The stages of one ingestion run, each built once and shared by the outputs."""

    files: DataFrame
    framed: DataFrame
    verdicts: DataFrame
    rows: DataFrame
    dispositions: DataFrame


def run_feeds(t: FeedTables, materialise: bool = False) -> FeedRun:
    """Build the stages; ``materialise`` checkpoints the verdicts and checked rows, which several
    outputs read, so each is computed once."""
    files = FD.candidates(t.inbox, t.sources)
    framed = FD.framed_lines(t.lines, files)
    verdicts = FD.file_verdicts(framed, files)
    if materialise:
        checkpoint_root(t.inbox.sparkSession)
        verdicts = verdicts.checkpoint(eager=True)
    # The source table is configuration (one row per source): its rules are compiled into the plan.
    settings = t.sources.select("source", "delimiter", "expected_columns", "rules").collect()
    rows = FD.data_rows(framed, verdicts, settings)
    if materialise:
        rows = rows.checkpoint(eager=True)
    disp = FD.dispositions(verdicts, t.outcomes)
    return FeedRun(files, framed, verdicts, rows, disp)


def _run(spark: SparkSession, root: str) -> FeedRun:
    return run_feeds(feed_tables(spark, root))


def feed_framed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every candidate file with its frame role and non-blank position."""
    return _run(spark, root).framed.select("file_path", "line_no", "text", "nonblank_no", "role")


def feed_file_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Framing verdict of every candidate file, with all reasons."""
    return _run(spark, root).verdicts.select(
        "file_path", "source", "accepted", "business_date", "declared_count", "data_rows", "reasons"
    )


def feed_row_errors(spark: SparkSession, root: str) -> DataFrame:
    """Every rule violation in the data rows of valid files."""
    return FD.row_errors(_run(spark, root).rows).select("file_path", "row_number", "column_index", "code", "message")


def feed_clean_rows(spark: SparkSession, root: str) -> DataFrame:
    """Publish the data rows of valid files that break no rule as CSV, and return them split into fields."""
    run = run_feeds(feed_tables(spark, root), materialise=True)
    publish_clean(run, fresh_output_dir(spark, "feed_clean"))
    return FD.clean_rows(run.rows)


def feed_backlog_order(spark: SparkSession, root: str) -> DataFrame:
    """Candidate files oldest first, as ingestion takes them."""
    t = feed_tables(spark, root)
    files = FD.candidates(t.inbox, t.sources).select("file_path", "source", "modified_at")
    return with_position(files, ["modified_at", "file_path"])


def feed_dispositions(spark: SparkSession, root: str) -> DataFrame:
    """Final disposition and upload attempts of every candidate file."""
    return _run(spark, root).dispositions.select("file_path", "source", "disposition", "attempts")


def feed_publish_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Publish each valid file's clean output and return the manifest: its object key and tags."""
    run = run_feeds(feed_tables(spark, root), materialise=True)
    return publish_clean(run, fresh_output_dir(spark, "feed_publish")).drop("location")


def feed_reject_report(spark: SparkSession, root: str) -> DataFrame:
    """Write one report per rejected file and return every reason it failed."""
    report = FD.reject_report(_run(spark, root).verdicts)
    sinks.write_reject_reports(report, fresh_output_dir(spark, "feed_rejects"))
    return report


def feed_raw_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive every raw line of every candidate file under its file's disposition, and read it back."""
    out = fresh_output_dir(spark, "feed_archive")
    archive(_run(spark, root), out)
    stored = spark.read.schema("file_path string, line_no long, text string, disposition string").json(f"{out}/archive")
    return stored.select("disposition", "file_path", "line_no", "text")


def archive_lines(run: FeedRun) -> DataFrame:
    return run.framed.join(run.dispositions.select("file_path", "disposition"), "file_path")


def archive(run: FeedRun, out_root: str) -> None:
    """Write the raw lines and then the listing of the files they came from."""
    sinks.write_archive(archive_lines(run), f"{out_root}/archive")
    sinks.write_archive_listing(run.dispositions, f"{out_root}/archive_listing")


def publish_clean(run: FeedRun, out_root: str, published: DataFrame | None = None) -> DataFrame:
    """Publish the clean output under its object keys, then write and return the manifest of it."""
    manifest = sinks.with_locations(FD.publish_manifest(run.verdicts, FD.row_counts(run.rows)), published)
    sinks.write_clean(FD.clean_rows(run.rows), run.verdicts, manifest, f"{out_root}/clean")
    sinks.write_manifest(manifest, f"{out_root}/manifest")
    return manifest


def feed_error_summary(spark: SparkSession, root: str) -> DataFrame:
    """Row errors per source, column and code."""
    run = _run(spark, root)
    errors = FD.row_errors(run.rows)
    cols = run.verdicts.select("file_path", "expected_columns")
    with_cols = errors.join(cols, "file_path")
    column = F.when(F.col("column_index") > 0, F.get(F.col("expected_columns"), F.col("column_index") - 1))
    return (
        with_cols.groupBy("source", "column_index", "code")
        .agg(
            F.first(column, ignorenulls=True).alias("column"),
            F.count(F.lit(1)).alias("errors"),
            F.count_distinct("file_path").alias("files"),
            F.count_distinct("file_path", "row_number").alias("rows"),
        )
        .select("source", "column_index", "code", "column", "errors", "files", "rows")
    )


def _outcomes(run: FeedRun, inbox: DataFrame) -> DataFrame:
    counts = FD.row_counts(run.rows)
    per_candidate = run.dispositions.join(counts, "file_path", "left").select(
        "file_path",
        "disposition",
        "accepted",
        "business_date",
        F.when(F.col("accepted"), F.col("data_rows")).alias("data_rows"),
        F.when(F.col("accepted"), F.coalesce("clean_rows", F.lit(0))).cast("long").alias("clean_rows"),
        F.when(F.col("accepted"), F.coalesce("error_rows", F.lit(0))).cast("long").alias("error_rows"),
    )
    joined = inbox.select("file_path", "source").join(per_candidate, "file_path", "left")
    return joined.select(
        "source",
        "file_path",
        F.coalesce("disposition", F.lit("ignored")).alias("disposition"),
        "business_date",
        "data_rows",
        "clean_rows",
        "error_rows",
    )


def feed_daily_stats(spark: SparkSession, root: str) -> DataFrame:
    """Files and rows per source and business date by disposition."""
    run = _run(spark, root)
    t = feed_tables(spark, root)
    out = _outcomes(run, t.inbox).where(F.col("disposition") != "ignored")
    return out.groupBy("source", "business_date").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("disposition") == "accepted").alias("accepted"),
        F.count_if(F.col("disposition") == "rejected").alias("rejected"),
        F.count_if(F.col("disposition") == "failed").alias("failed"),
        F.coalesce(F.sum("data_rows"), F.lit(0)).cast("long").alias("data_rows"),
        F.coalesce(F.sum("clean_rows"), F.lit(0)).cast("long").alias("clean_rows"),
    )


#: The folders that an ingestion writes below its output root.
OUTPUTS = ["clean", "manifest", "errors", "rejects", "archive", "archive_listing"]


def ingest_batch(t: FeedTables, out_root: str, published: DataFrame | None = None) -> DataFrame:
    """The whole batch: validate, write clean CSV, row errors, reject reports, the publish manifest
    (after the clean output) and the raw archive (after publishing is settled); return one outcome
    row per inbox file.  ``published`` has the object keys that earlier batches have used."""
    run = run_feeds(t, materialise=True)
    publish_clean(run, out_root, published)
    sinks.write_errors(FD.row_errors(run.rows), f"{out_root}/errors")
    sinks.write_reject_reports(FD.reject_report(run.verdicts), f"{out_root}/rejects")
    archive(run, out_root)
    return _outcomes(run, t.inbox)


def feed_ingest_batch(spark: SparkSession, root: str) -> DataFrame:
    """Validate, publish, report and archive every inbox file; one outcome row per file."""
    return ingest_batch(feed_tables(spark, root), fresh_output_dir(spark, "feed_ingest"))


def feed_redeliveries(spark: SparkSession, root: str) -> DataFrame:
    """Inbox files that re-deliver an earlier file's exact content under a new name."""
    t = feed_tables(spark, root)
    return FD.redeliveries(t.inbox, t.lines)


FEED_REDELIVERIES_SQL = """
WITH d AS (SELECT file_path, count(*) AS lines, string_agg(text, chr(10) ORDER BY line_no) AS content,
                  count(*) FILTER (WHERE trim(text, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) <> '') AS nonblank
           FROM feed_lines GROUP BY file_path),
f AS (SELECT i.file_path, i.source, i.modified_at, d.lines, d.content FROM inbox_files i JOIN d USING (file_path)
      WHERE d.nonblank > 0),
o AS (SELECT content, lines, arg_min(file_path, (modified_at, file_path)) AS original_file_path,
             min(modified_at) AS original_modified_at FROM f GROUP BY content, lines)
SELECT f.file_path, f.source, f.modified_at, o.original_file_path, o.original_modified_at, f.lines
FROM f JOIN o USING (content, lines) WHERE f.file_path <> o.original_file_path
"""
