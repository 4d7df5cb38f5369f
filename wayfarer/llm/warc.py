"""Web archives (WARC): a writer that stores equal payloads once, and a reader that salvages damaged files.

The reader checks every record: its version line, header lines, length, the
line ends that close it and, if it has one, the payload's digest. Where a check
fails it looks for the next gzip member or version line from which a whole record
can be read, goes on there, and reports the bytes in between as a gap. From a
damaged gzip member it still takes the records before the damage.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ..sources.sinks import cut_lineage

RECORDS_PER_FILE = 4000
END = "\r\n\r\n"
GZIP = b"\x1f\x8b\x08"
EMPTY_MEMBER = gzip.compress(b"", mtime=0)
_TEXT = ("file", "gap", "record_type", "record_id", "target_uri", "refers_to", "payload_digest")
ENTRY_ARROW = pa.schema([*((c, pa.string()) for c in _TEXT), *((c, pa.int64()) for c in ("position", "length", "http_length")), ("payload", pa.binary())])
ENTRY_SCHEMA = from_arrow_schema(ENTRY_ARROW)
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_NEXT = re.compile(rb"(?:^|(?<=\n))WARC/1\.[01]\r\n|\x1f\x8b\x08")


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 digest in base 32, as archives write it: four letters for every five hexadecimal digits."""
    hexadecimal = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(hexadecimal, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.upper(F.concat(*groups)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_warc(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", records_per_file: int = RECORDS_PER_FILE) -> None:
    """Writes a record per row into gzip archives in the folder ``path``, which must not exist.

    Every record is a gzip member of its own, so that damage to one leaves the others readable.

    Of rows with equal payloads that with the smallest id holds the payload
    (``response``); the others are ``revisit`` records that refer to it. A null
    page is an empty payload, a null address has no line of its own. Of rows that
    repeat the smallest id each holds the payload. Rows with a null id hold theirs, too.
    """
    spark = pages.sparkSession
    html = F.coalesce(F.col(html_col).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"), html.alias("html"), base32_sha1(html).alias("digest"))
    # a written table, so that Spark can split a payload that very many pages share
    firsts = cut_lineage(spark, rows.where("id is not null").groupBy("digest").agg(F.min("id").alias("first")), "warc-payloads")
    urn = lambda id_: F.concat(F.lit("<urn:page:"), id_.cast("string"), F.lit(">"))
    revisit = F.col("first") != F.col("id")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("html").cast("string"), F.lit(END))
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    lines = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.when(revisit, "WARC-Type: revisit").otherwise("WARC-Type: response"),
        F.concat(F.lit("WARC-Record-ID: "), F.coalesce(urn(F.col("id")), F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")))),
        F.lit("WARC-Date: 1970-01-01T00:00:00Z"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\x00-\x20\x7F]+", "%20")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.when(revisit, F.concat(F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: "), urn(F.col("first")))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("block").cast("string")),
    )
    records = rows.join(firsts, "digest", "left").withColumn("block", block).select(F.concat(lines, F.lit(END), "block", F.lit(END)).cast("binary").alias("record"))

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                members = [gzip.compress(record.as_py(), 6, mtime=0) for record in batch.column(0).slice(at, 500)]
                yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], names=["member"])

    # the text writer passes bytes on as they are, but wants a separator: a gzip member without content, which readers skip
    members = records.mapInArrow(compress, "member binary").select(F.col("member").cast("string").alias("value"))
    separated = members.write.option("encoding", "ISO-8859-1").option("lineSep", EMPTY_MEMBER.decode("latin-1"))
    separated.option("compression", "none").option("maxRecordsPerFile", records_per_file).text(path)


def _record(data: bytes, start: int) -> tuple[int, dict] | None:
    """End and content of the record at ``start``, or None if a check fails."""
    version = _VERSION.match(data, start)
    head_end = data.find(b"\r\n\r\n", start)
    if not version or head_end < 0:
        return None
    fields = {}
    for line in data[version.end() : head_end].split(b"\r\n"):
        name, colon, value = line.partition(b":")
        if not colon:
            return None
        fields[name.strip().lower().decode("latin-1")] = value.strip().decode("utf-8", "replace")
    length = fields.get("content-length", "")
    if not (length.isascii() and length.isdigit()):
        return None
    begin = head_end + 4
    end = begin + int(length)
    if data[end : end + 4] != b"\r\n\r\n":
        return None
    payload, http_length = data[begin:end], None
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        found = re.search(rb"(?im)^content-length: *(\d+)", http)
        http_length = int(found[1]) if found else None
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    kind = fields.get("warc-type")
    if digest and kind != "revisit" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        return None
    return end + 4, {
        "record_type": kind, "record_id": fields.get("warc-record-id"), "target_uri": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to"),
        "payload_digest": digest, "http_length": http_length, "payload": payload,
    }


def _member(data: bytes, start: int) -> tuple[int, bytes, bool]:
    """End, content and soundness of the gzip member at ``start``; content up to the damage if it isn't sound."""
    unpack, parts, at, step = zlib.decompressobj(31), [], start, 65536
    while not unpack.eof and at < len(data):
        before = unpack.copy()
        try:
            parts.append(unpack.decompress(data[at : at + step]))
            at += step
        except zlib.error:
            if step == 1:
                return start, b"".join(parts), False
            # an error takes all output of its step with it, so go up to it in smaller ones
            unpack, step = before, step // 16
    return min(at, len(data)) - len(unpack.unused_data), b"".join(parts), unpack.eof


def salvage(data: bytes) -> Iterator[dict]:
    """Every readable record of an archive in order, and the gaps between them.

    Records have ``position`` and ``length`` (of the gzip member, if they lie in
    one) and their content; gaps have position, length and ``gap``, the reason.
    """
    at, gap = 0, None
    while at < len(data):
        entries: list[dict] = []
        reason, end = "no record begins here", at
        if data.startswith(GZIP, at):
            end, content, sound = _member(data, at)
            if sound and not content and gap is None:
                at = end
                continue
            inner = list(salvage(content)) if b"WARC/" in content else []
            entries = [e | {"position": at, "length": end - at} for e in inner if sound or "gap" not in e]
            reason = "damaged gzip member"
            if not sound:
                # the records before the damage are whole, but where the member ends isn't known
                if gap is not None:
                    yield {"position": gap[0], "length": at - gap[0], "gap": gap[1]}
                yield from entries
                entries, gap = [], (at, reason)
        elif data.startswith(b"WARC/", at):
            reason = "damaged record"
            if found := _record(data, at):
                end = found[0]
                entries = [found[1] | {"position": at, "length": end - at}]
        if entries:
            if gap is not None:
                yield {"position": gap[0], "length": at - gap[0], "gap": gap[1]}
                gap = None
            yield from entries
            at = end
        else:
            gap = gap or (at, reason)
            following = _NEXT.search(data, at + 1)
            at = following.start() if following else len(data)
    if gap is not None:
        yield {"position": gap[0], "length": len(data) - gap[0], "gap": gap[1]}


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records and gaps of all archives below ``path``, gzip or not (see :func:`salvage`).

    A task holds one archive at a time, so archives should be much smaller than
    an executor's memory. ``gap`` is null for records. An empty archive has neither.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                name, content = batch.column(0)[i].as_py(), batch.column(1)[i].as_py()
                entries = ({"file": name} | entry for entry in salvage(content))
                while part := list(islice(entries, 500)):
                    yield pa.RecordBatch.from_pylist(part, schema=ENTRY_ARROW)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(parse, ENTRY_SCHEMA)
