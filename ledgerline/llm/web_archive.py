"""Web pages written to WARC archives and read back, in pieces of bounded size.

A page becomes rows of record identifier and piece number; each row is a WARC record of its own (a
response and, for long payloads, its continuations), so no task builds a record from a whole payload.
Digests run along over the pieces.  Pages with a payload that an earlier page has become revisits, which
name that page instead of holding the payload again.

Records are text, so Spark's own writer and reader move them to and from any file system.
"""

from __future__ import annotations

import base64
import hashlib
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PIECE_CHARS = 1 << 20
#: Characters of records that a task holds before it passes them on.
HELD_CHARS = 8 << 20
_VERSION = "WARC/1.1\r\n"
_END = "\r\n\r\n"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MEASURED = "page_id long, payload_bytes long, payload_digest string"


def _digest(state) -> str:
    return base64.b32encode(state.digest()).decode()


def _pieces(text: str, size: int):
    """Cut a payload into pieces.  Text that reads like the start of a record is cut after its first
    letter, so that the reader never takes it for one."""
    at = 0
    while True:
        to = at + size
        inner = text.find(_END + _VERSION, at, to + len(_END + _VERSION))
        if text.startswith(_VERSION, at):
            to = at + 1
        elif inner >= 0:
            to = min(to, inner + len(_END) + 1)
        yield text[at:to]
        at = to
        if at >= len(text):
            return


def _measure(batches):
    """The size and digest of each page's payload."""
    for batch in batches:
        rows = []
        for page, html in zip(batch.column("page_id").to_pylist(), batch.column("html")):
            state, size = hashlib.sha1(), 0
            for piece in _pieces(html.as_py() or "", PIECE_CHARS):
                data = piece.encode()
                state.update(data)
                size += len(data)
            rows.append((page, size, _digest(state)))
        yield _batch(rows, ["page_id", "payload_bytes", "payload_digest"], [pa.int64(), pa.int64(), pa.string()])


def _batch(rows: list[tuple], names: list[str], types: list) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[] for _ in names]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def _records(piece_chars: int, date: str):
    def made(batches):
        for batch in batches:
            for values in zip(*batch.columns):
                row = {name: value.as_py() for name, value in zip(batch.schema.names, values)}
                page, first = row["page_id"], row["refers_to"]
                head = {"WARC-Date": date, "WARC-Payload-Digest": f"sha1:{row['payload_digest']}"}
                if row["url"]:
                    head["WARC-Target-URI"] = quote(row["url"], safe=":/?#[]@!$&'()*+,;=%~")
                if first is not None:
                    head |= {"WARC-Type": "revisit", "WARC-Record-ID": f"<urn:page:{page}:1>", "WARC-Refers-To": f"<urn:page:{first}:1>", "WARC-Profile": _PROFILE}
                    yield _record(head, "")
                    continue
                html = row["html"] or ""
                pieces = _pieces(html, piece_chars)
                piece, number, following = next(pieces), 1, next(pieces, None)
                while piece is not None:
                    own = head | {"WARC-Type": "continuation" if number > 1 else "response", "WARC-Record-ID": f"<urn:page:{page}:{number}>"}
                    if number > 1 or following is not None:
                        own |= {"WARC-Segment-Number": str(number), "WARC-Segment-Origin-ID": f"<urn:page:{page}:1>"}
                    yield _record(own, piece if number > 1 else _HTTP + piece)
                    piece, number, following = following, number + 1, next(pieces, None)

    def records(batches):
        out, held = [], 0
        for record in made(batches):
            out.append(record)
            held += len(record)
            if held >= HELD_CHARS:
                yield _batch([(x,) for x in out], ["value"], [pa.string()])
                out, held = [], 0
        yield _batch([(x,) for x in out], ["value"], [pa.string()])

    return records


def _record(head: dict[str, str], block: str) -> str:
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return f"{_VERSION}{lines}Content-Type: application/http; msgtype=response\r\nContent-Length: {len(block.encode())}\r\n\r\n{block}"


def write_archives(
    pages: DataFrame, path: str, *, least_bytes: int = 0, piece_chars: int = PIECE_CHARS, date: str = "1970-01-01T00:00:00Z"
) -> None:
    """Write one response or revisit per row of ``pages(page_id, url, html)`` to gzip archives under ``path``.

    Of pages with equal payloads of at least ``least_bytes`` bytes the one with the smallest ``page_id`` is the
    response and the others revisit it.  A null page is an empty payload; other columns are ignored.
    """
    source = pages.select("page_id", "url", "html")
    measured = source.select("page_id", "html").mapInArrow(_measure, _MEASURED)
    firsts = measured.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest").agg(
        F.min("page_id").alias("first"), F.count("*").alias("n")
    ).where("n > 1")
    kinds = measured.join(firsts, "payload_digest", "left").select(
        "page_id", "payload_digest",
        F.when((F.col("payload_bytes") >= least_bytes) & (F.col("first") < F.col("page_id")), F.col("first")).alias("refers_to"),
    )
    source.join(kinds.hint("merge"), "page_id").mapInArrow(_records(piece_chars, date), "value string").write.text(
        path, compression="gzip", lineSep=_END
    )


def _read_payloads(batches):
    """Sizes and digests of payloads from records in order; a payload may run over several records."""
    page, state, size = None, None, 0
    for batch in batches:
        rows = []
        for row in zip(*(batch.column(c).to_pylist() for c in ("page_id", "number", "block"))):
            if row[0] != page:
                if page is not None:
                    rows.append((page, size, _digest(state)))
                page, state, size = row[0], hashlib.sha1(), 0
            data = (row[2] if row[1] > 1 else row[2].split("\r\n\r\n", 1)[1]).encode()
            state.update(data)
            size += len(data)
        yield _batch(rows, ["page_id", "payload_bytes", "payload_digest"], [pa.int64(), pa.int64(), pa.string()])
    if page is not None:
        yield _batch([(page, size, _digest(state))], ["page_id", "payload_bytes", "payload_digest"], [pa.int64(), pa.int64(), pa.string()])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per page in archives of :func:`write_archives`.

    ``page_id``, ``payload_bytes``, ``payload_digest`` (base32 SHA-1), ``record_type`` and ``refers_to``; size and
    digest are taken from the payload read, for a revisit from that of the page it refers to.
    """
    raw = spark.read.text(path, lineSep=_END + _VERSION).where("length(value) > 0")
    split = F.instr("value", "\r\n\r\n")
    head = F.concat(F.lit("\r\n"), F.substring("value", F.lit(1), split + 1))
    field = lambda pattern: F.nullif(F.regexp_extract(head, pattern, 1), F.lit(""))
    block = F.substring("value", split + 4, F.length("value"))
    records = raw.select(
        field(r"\r\nWARC-Type: (\w+)").alias("kind"),
        field(r"\r\nWARC-Record-ID: <urn:page:(-?\d+):").cast("long").alias("page_id"),
        field(r"\r\nWARC-Refers-To: <urn:page:(-?\d+):").cast("long").alias("refers_to"),
        F.coalesce(field(r"\r\nWARC-Segment-Number: (\d+)").cast("int"), F.lit(0)).alias("number"),
        # The last record of a file still has its end mark.
        F.when(
            F.octet_length(block) > field(r"\r\nContent-Length: (\d+)").cast("long"), F.substring(block, F.lit(1), F.length(block) - len(_END))
        ).otherwise(block).alias("block"),
    )
    held = records.where("kind <> 'revisit'").select("page_id", "number", "block")
    in_pieces = held.where("number > 0").repartition("page_id").sortWithinPartitions("page_id", "number")
    payloads = held.where("number = 0").mapInArrow(_read_payloads, _MEASURED).unionByName(in_pieces.mapInArrow(_read_payloads, _MEASURED))
    kinds = records.where("kind <> 'continuation'").select("page_id", F.col("kind").alias("record_type"), "refers_to")
    return kinds.join(
        payloads.withColumnRenamed("page_id", "held_by"), F.coalesce("refers_to", "page_id") == F.col("held_by")
    ).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
