"""Ingestion of header/trailer-framed feed files.

A feed file is a list of lines: optional blank lines, a header ``<prefix> <yyyyDDD>``, a column line,
data lines, and a trailer ``<prefix> <count>``.  The work, all as DataFrame operations:

1. candidates: inbox files whose extension is allowed for their source;
2. framing: every line numbered among its file's non-blank lines (a chunked scan, so a huge file is
   never numbered by one task) and tagged header / columns / data / trailer / blank;
3. verdicts: one aggregation per file checks header, column line, trailer and row count;
4. row checks: data rows of accepted files are split on the literal delimiter and checked against
   the source's rules with higher-order functions, giving an array of errors per row;
5. dispositions: accepted (published), failed (publishing failed) or rejected (invalid).

Source settings are a configuration table (one row per source), broadcast to the tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.transforms import ASCII_WHITESPACE
from ledgerline.operators.sequence import CHUNK_SPAN, chunk_of, chunk_window, join_on_keys, prior_chunks

REASONS = ("BAD_HEADER", "BAD_COLUMNS", "BAD_TRAILER", "COUNT_MISMATCH")
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _trim(c: Column) -> Column:
    return F.btrim(c, F.lit(ASCII_WHITESPACE))


def literal_split(text: Column, delimiter: Column) -> Column:
    """Split on a literal delimiter (quoted for the regex engine), keeping empty fields."""
    return F.split(text, F.concat(F.lit("\\Q"), delimiter, F.lit("\\E")), -1)


def extension(path: Column) -> Column:
    """The lower-cased extension from the last dot of the path, with the dot; '' when there is none."""
    return F.when(path.contains("."), F.lower(F.concat(F.lit("."), F.substring_index(path, ".", -1)))).otherwise(
        F.lit("")
    )


def file_name(path: Column) -> Column:
    """The file name without folder and without its last extension."""
    base = F.substring_index(path, "/", -1)
    return F.when(base.contains("."), F.regexp_replace(base, r"\.[^.]*$", "")).otherwise(base)


def candidates(inbox: DataFrame, sources: DataFrame) -> DataFrame:
    """Inbox files whose extension is allowed for their source, with the source settings attached."""
    joined = inbox.join(F.broadcast(sources), "source")
    return joined.where(F.array_contains(F.col("allowed_extensions"), extension(F.col("file_path"))))


def framed_lines(lines: DataFrame, files: DataFrame, span: int = CHUNK_SPAN) -> DataFrame:
    """Lines of ``files`` with ``nonblank_no`` (null for blank lines), ``nonblank_total`` and ``role``.

    The running count is chunked by line number: each (file, chunk) is scanned by a window and the
    per-chunk counts are combined per file from a summary table that also yields the file's total.
    """
    own = lines.join(files.select("file_path"), "file_path", "left_semi")
    marked = own.withColumn("_nb", (_trim(F.col("text")) != "").cast("long")).withColumn(
        "_chunk", chunk_of(F.col("line_no"), span)
    )
    local = marked.withColumn(
        "_local",
        F.sum("_nb").over(chunk_window(["file_path"], "line_no").rowsBetween(Window.unboundedPreceding, 0)),
    )
    summary = (
        marked.groupBy("file_path", "_chunk")
        .agg(F.sum("_nb").alias("_n"))
        .withColumn("_before", F.coalesce(F.sum("_n").over(prior_chunks(["file_path"])), F.lit(0)))
        .withColumn("nonblank_total", F.sum("_n").over(Window.partitionBy("file_path")))
        .drop("_n")
    )
    numbered = join_on_keys(local, summary, ["file_path", "_chunk"])
    nb = F.col("_nb") == 1
    no = F.when(nb, F.col("_local") + F.col("_before")).cast("long")
    total = F.col("nonblank_total")
    role = (
        F.when(~nb, F.lit("blank"))
        .when(no == 1, F.lit("header"))
        .when(no == 2, F.lit("columns"))
        .when((no == total) & (total >= 3), F.lit("trailer"))
        .otherwise(F.lit("data"))
    )
    return numbered.select(
        "file_path", "line_no", "text", no.alias("nonblank_no"), total.cast("long").alias("nonblank_total"),
        role.alias("role"),
    )


def _business_date(header: Column, prefix: Column) -> Column:
    """The yyyyDDD day after ``<prefix> `` in the trimmed header, null if the header is not valid."""
    h = _trim(header)
    lead = F.concat(prefix, F.lit(" "))
    rest = F.substring(h, F.length(lead) + 1, F.length(h))
    ok = h.startswith(lead) & rest.rlike(r"^[0-9]{7}$")
    # try_cast and the null guard keep ANSI mode from failing on text that is not a day.
    year = F.when(ok, F.substring(rest, 1, 4).try_cast("int"))
    year = F.when(year >= 1, year)
    day = F.when(ok, F.substring(rest, 5, 3).try_cast("int"))
    last_day = F.dayofyear(F.make_date(year, F.lit(12), F.lit(31)))
    valid = year.isNotNull() & (day >= 1) & (day <= last_day)
    return F.when(valid, F.date_add(F.make_date(year, F.lit(1), F.lit(1)), day - 1))


def _declared_count(trailer: Column, prefix: Column) -> Column:
    t = _trim(trailer)
    lead = F.concat(prefix, F.lit(" "))
    rest = F.substring(t, F.length(lead) + 1, F.length(t))
    # No file holds more rows than a long can count, so a larger number is as wrong as the largest one.
    count = F.coalesce(F.regexp_replace(rest, "^0+(?=[0-9])", "").try_cast("long"), F.lit(2**63 - 1))
    return F.when(t.startswith(lead) & rest.rlike(r"^[0-9]+$"), count)


def file_verdicts(framed: DataFrame, files: DataFrame) -> DataFrame:
    """One row per candidate file: accepted, business_date, declared_count, data_rows, reasons, and
    the header, column and trailer lines with the source settings (for reports and row checks)."""
    per_file = framed.groupBy("file_path").agg(
        F.max(F.when(F.col("role") == "header", F.col("text"))).alias("header_line"),
        F.max(F.when(F.col("role") == "columns", F.col("text"))).alias("columns_line"),
        F.max(F.when(F.col("role") == "trailer", F.col("text"))).alias("trailer_line"),
        F.count_if(F.col("role") == "data").alias("_data"),
    )
    # Files are few next to lines; the per-file table is joined to the (smaller) file list.
    joined = files.join(per_file, "file_path", "left")
    business_date = _business_date(F.col("header_line"), F.col("header_prefix"))
    columns_ok = F.coalesce(
        literal_split(F.col("columns_line"), F.col("delimiter")) == F.col("expected_columns"), F.lit(False)
    )
    declared = _declared_count(F.col("trailer_line"), F.col("trailer_prefix"))
    data_rows = F.coalesce(F.col("_data"), F.lit(0)).cast("long")
    reasons = F.array_compact(
        F.array(
            F.when(business_date.isNull(), F.lit("BAD_HEADER")),
            F.when(~columns_ok, F.lit("BAD_COLUMNS")),
            F.when(declared.isNull(), F.lit("BAD_TRAILER")),
            F.when(declared.isNotNull() & (declared != data_rows), F.lit("COUNT_MISMATCH")),
        )
    )
    return joined.select(
        "file_path",
        "source",
        (F.size(reasons) == 0).alias("accepted"),
        business_date.alias("business_date"),
        declared.alias("declared_count"),
        data_rows.alias("data_rows"),
        reasons.alias("reasons"),
        "header_line",
        "columns_line",
        "trailer_line",
        *[c for c in files.columns if c not in ("file_path", "source")],
    )


def reason_detail(reason: Column) -> Column:
    """A readable explanation of one rejection reason."""
    return (
        F.when(
            reason == "BAD_HEADER",
            F.concat(
                F.lit("header "),
                F.coalesce(F.concat(F.lit("'"), F.col("header_line"), F.lit("'")), F.lit("missing")),
                F.lit(" is not '"),
                F.col("header_prefix"),
                F.lit(" yyyyDDD' with a real day"),
            ),
        )
        .when(
            reason == "BAD_COLUMNS",
            F.concat(
                F.lit("column line "),
                F.coalesce(F.concat(F.lit("'"), F.col("columns_line"), F.lit("'")), F.lit("missing")),
                F.lit(" does not list the expected columns"),
            ),
        )
        .when(
            reason == "BAD_TRAILER",
            F.concat(
                F.lit("trailer "),
                F.coalesce(F.concat(F.lit("'"), F.col("trailer_line"), F.lit("'")), F.lit("missing")),
                F.lit(" is not '"),
                F.col("trailer_prefix"),
                F.lit(" <count>'"),
            ),
        )
        .otherwise(
            F.concat(
                F.lit("trailer declares "),
                F.col("declared_count").cast("string"),
                F.lit(" data rows, the file has "),
                F.col("data_rows").cast("string"),
            )
        )
    )


def reject_report(verdicts: DataFrame) -> DataFrame:
    """One row per rejected file and reason, with a readable detail."""
    exploded = verdicts.where(~F.col("accepted")).withColumn("reason", F.explode("reasons"))
    return exploded.select("file_path", "source", "reason", reason_detail(F.col("reason")).alias("detail"))


_ERROR = "struct<column_index:int,code:string,message:string>"


def _rule_errors(fields: Column) -> Column:
    """array<error> for one row whose field count is right: every failed check of every rule."""

    def check(r: Column) -> Column:
        raw = F.get(fields, r["column_index"] - 1)
        v = _trim(raw)
        empty = F.coalesce(v == "", F.lit(True))
        kind = r["kind"]
        type_ok = (
            F.when(kind == "integer", v.rlike(INTEGER_PATTERN))
            .when(kind == "decimal", v.rlike(DECIMAL_PATTERN))
            .when(kind == "date", v.rlike(DATE_PATTERN) & F.try_to_date(v, "yyyy-MM-dd").isNotNull())
            .otherwise(F.lit(True))
        )
        number = F.when(kind.isin("integer", "decimal") & type_ok, v.try_cast("double"))
        name = F.coalesce(r["column"], r["column_index"].cast("string"))

        def err(code: str, cond: Column, message: Column) -> Column:
            return F.when(cond, F.struct(r["column_index"].alias("column_index"), F.lit(code).alias("code"), message.alias("message")))

        return F.array_compact(
            F.array(
                err("REQUIRED", F.coalesce(r["required"], F.lit(False)) & empty,
                    F.concat(F.lit("required value of "), name, F.lit(" is empty"))),
                err("TYPE", ~empty & ~type_ok,
                    F.concat(F.lit("value of "), name, F.lit(" is not a valid "), kind)),
                err("PATTERN", ~empty & r["pattern"].isNotNull() & ~F.coalesce(F.regexp_like(v, F.concat(F.lit("^(?:"), r["pattern"], F.lit(")$"))), F.lit(False)),
                    F.concat(F.lit("value of "), name, F.lit(" does not match "), F.coalesce(r["pattern"], F.lit("")))),
                err("LENGTH", ~empty & r["max_length"].isNotNull() & (F.char_length(v) > r["max_length"]),
                    F.concat(F.lit("value of "), name, F.lit(" is longer than "), r["max_length"].cast("string"))),
                err("ALLOWED", ~empty & r["allowed"].isNotNull() & ~F.coalesce(F.array_contains(r["allowed"], v), F.lit(False)),
                    F.concat(F.lit("value of "), name, F.lit(" is not an allowed value"))),
                err("RANGE", ~empty & number.isNotNull()
                    & ((r["min_value"].isNotNull() & (number < r["min_value"])) | (r["max_value"].isNotNull() & (number > r["max_value"]))),
                    F.concat(F.lit("value of "), name, F.lit(" is out of range"))),
            )
        )

    return F.flatten(F.transform(F.col("rules"), check))


def _compiled_checks(fields: Column, rules) -> Column:
    """array<error> of one source's rules, as literal expressions (code-generated, regexes compiled once)."""
    checks = []
    for r in rules or []:
        index, name, kind = r["column_index"], r["column"] or str(r["column_index"]), r["kind"]
        v = _trim(F.get(fields, F.lit(index - 1)))
        empty = F.coalesce(v == "", F.lit(True))
        present = ~empty

        def err(code: str, cond: Column, message: str) -> Column:
            return F.when(cond, F.struct(F.lit(index).alias("column_index"), F.lit(code).alias("code"), F.lit(message).alias("message")))

        if r["required"]:
            checks.append(err("REQUIRED", empty, f"required value of {name} is empty"))
        type_ok = F.lit(True)
        if kind == "integer":
            type_ok = v.rlike(INTEGER_PATTERN)
        elif kind == "decimal":
            type_ok = v.rlike(DECIMAL_PATTERN)
        elif kind == "date":
            type_ok = v.rlike(DATE_PATTERN) & F.try_to_date(v, "yyyy-MM-dd").isNotNull()
        if kind in ("integer", "decimal", "date"):
            checks.append(err("TYPE", present & ~type_ok, f"value of {name} is not a valid {kind}"))
        if r["pattern"] is not None:
            checks.append(err("PATTERN", present & ~v.rlike(f"^(?:{r['pattern']})$"), f"value of {name} does not match {r['pattern']}"))
        if r["max_length"] is not None:
            checks.append(err("LENGTH", present & (F.char_length(v) > r["max_length"]), f"value of {name} is longer than {r['max_length']}"))
        if r["allowed"] is not None:
            allowed = v.isin(*r["allowed"]) if r["allowed"] else F.lit(False)
            checks.append(err("ALLOWED", present & ~F.coalesce(allowed, F.lit(False)), f"value of {name} is not an allowed value"))
        if kind in ("integer", "decimal") and (r["min_value"] is not None or r["max_value"] is not None):
            number = F.when(type_ok, v.try_cast("double"))
            out = F.lit(False)
            if r["min_value"] is not None:
                out = out | (number < F.lit(float(r["min_value"])))
            if r["max_value"] is not None:
                out = out | (number > F.lit(float(r["max_value"])))
            checks.append(err("RANGE", present & number.isNotNull() & F.coalesce(out, F.lit(False)), f"value of {name} is out of range"))
    if not checks:
        return F.array().cast(f"array<{_ERROR}>")
    return F.array_compact(F.array(*checks)).cast(f"array<{_ERROR}>")


def data_rows(framed: DataFrame, verdicts: DataFrame, settings=None) -> DataFrame:
    """Data rows of accepted files: file_path, source, business_date, row_number, text, fields, errors.

    ``settings`` are the rows of the source table (``source, delimiter, expected_columns, rules``);
    given them, each source's split and rules are compiled into literal expressions.  Without them
    the rules are read per row from the verdicts (interpreted, slower).
    """
    accepted = verdicts.where("accepted").select(
        "file_path", "source", "business_date", "delimiter", "expected_columns", "rules"
    )
    rows = framed.where(F.col("role") == "data").join(accepted, "file_path")
    if settings:
        fields = None
        errors_by_source = None
        for st in settings:
            is_source = F.col("source") == st["source"]
            split = F.split(F.col("text"), "\\Q" + st["delimiter"] + "\\E", -1)
            fields = F.when(is_source, split) if fields is None else fields.when(is_source, split)
        fields = fields.otherwise(literal_split(F.col("text"), F.col("delimiter")))
        rows = rows.withColumn("_fields", fields)
        f = F.col("_fields")
        for st in settings:
            is_source = F.col("source") == st["source"]
            ok = F.size(f) == F.lit(len(st["expected_columns"]))
            errs = F.when(ok, _compiled_checks(f, st["rules"]))
            errors_by_source = F.when(is_source, errs) if errors_by_source is None else errors_by_source.when(is_source, errs)
        rule_errors = errors_by_source.otherwise(F.lit(None).cast(f"array<{_ERROR}>"))
        fields_col = f
    else:
        fields_col = literal_split(F.col("text"), F.col("delimiter"))
        rule_errors = F.when(
            F.size(fields_col) == F.size(F.col("expected_columns")), _rule_errors(fields_col).cast(f"array<{_ERROR}>")
        )
    count_ok = F.size(fields_col) == F.size(F.col("expected_columns"))
    count_error = F.array(
        F.struct(
            F.lit(0).alias("column_index"),
            F.lit("COLUMN_COUNT").alias("code"),
            F.concat(
                F.lit("row has "), F.size(fields_col).cast("string"), F.lit(" fields, expected "),
                F.size(F.col("expected_columns")).cast("string"),
            ).alias("message"),
        )
    ).cast(f"array<{_ERROR}>")
    errors = F.when(count_ok, F.coalesce(rule_errors, F.array().cast(f"array<{_ERROR}>"))).otherwise(count_error)
    return rows.select(
        "file_path",
        "source",
        "business_date",
        (F.col("nonblank_no") - 2).alias("row_number"),
        "text",
        fields_col.alias("fields"),
        errors.alias("errors"),
    )


def row_errors(rows: DataFrame) -> DataFrame:
    """One row per failed check."""
    return rows.select("file_path", "source", "row_number", F.inline("errors"))


def clean_rows(rows: DataFrame) -> DataFrame:
    return rows.where(F.size("errors") == 0).select("file_path", "source", "business_date", "row_number", "fields")


def row_counts(rows: DataFrame) -> DataFrame:
    """Per accepted file: clean_rows and error_rows."""
    return rows.groupBy("file_path").agg(
        F.count_if(F.size("errors") == 0).alias("clean_rows"),
        F.count_if(F.size("errors") > 0).alias("error_rows"),
    )


def dispositions(verdicts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per candidate file: disposition and upload attempts."""
    per_file = outcomes.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("attempts"), F.max((F.col("outcome") == "ok").cast("int")).alias("_ok")
    )
    joined = verdicts.join(per_file, "file_path", "left")
    disposition = (
        F.when(~F.col("accepted"), F.lit("rejected"))
        .when(F.coalesce(F.col("_ok"), F.lit(0)) == 1, F.lit("accepted"))
        .otherwise(F.lit("failed"))
    )
    return joined.withColumn("disposition", disposition).withColumn(
        "attempts", F.coalesce(F.col("attempts"), F.lit(0)).cast("long")
    ).drop("_ok")


def object_key(template: Column, source: Column, business_date: Column, name: Column) -> Column:
    """The key template with {source}, {business_date} (yyyy-MM-dd) and {file_name} filled in."""
    key = F.replace(template, F.lit("{source}"), source)
    key = F.replace(key, F.lit("{business_date}"), F.date_format(business_date, "yyyy-MM-dd"))
    return F.replace(key, F.lit("{file_name}"), name)


def publish_manifest(verdicts: DataFrame, counts: DataFrame) -> DataFrame:
    """One row per valid file: the object key and tags of its clean output."""
    valid = verdicts.where("accepted").join(counts, "file_path", "left")
    return valid.select(
        "file_path",
        "source",
        "business_date",
        object_key(F.col("key_template"), F.col("source"), F.col("business_date"), file_name(F.col("file_path"))).alias(
            "object_key"
        ),
        F.lit("clean").alias("out_type"),
        F.coalesce(F.col("clean_rows"), F.lit(0)).cast("long").alias("clean_rows"),
    )


def content_digests(lines: DataFrame) -> DataFrame:
    """Per file: ``lines`` (count), ``nonblank`` and ``digest``, a sum of 64-bit hashes of
    (line_no, text) that is equal for files with the same lines in the same order.

    The digest is an aggregate, combined map-side: no file's lines are ever gathered into one row.
    """
    return lines.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(_trim(F.col("text")) != "").alias("nonblank"),
        F.sum(F.xxhash64("line_no", "text").cast("decimal(38,0)")).alias("digest"),
    )


def redeliveries(inbox: DataFrame, lines: DataFrame) -> DataFrame:
    """Files whose content repeats an earlier file (by modified_at, then path) under another name.

    Files without a non-blank line are left out: they carry nothing to deliver twice.
    """
    digests = content_digests(lines).where(F.col("nonblank") > 0)
    files = inbox.select("file_path", "source", "modified_at").join(digests, "file_path")
    first = F.min_by(F.struct("file_path", "modified_at"), F.struct("modified_at", "file_path"))
    originals = files.groupBy("digest", "lines").agg(first.alias("_o"))
    return (
        files.join(originals, ["digest", "lines"])
        .where(F.col("_o.file_path") != F.col("file_path"))
        .select(
            "file_path",
            "source",
            "modified_at",
            F.col("_o.file_path").alias("original_file_path"),
            F.col("_o.modified_at").alias("original_modified_at"),
            "lines",
        )
    )
