"""Convert legacy ARC web archives to WARC files, and read WARC files back.

An ARC archive is a byte string: a ``filedesc:`` record that names the version, then
per capture one header line (five fields in version 1, ten in version 2, the
last being the payload's length), the payload and a line end.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentpulse.llm.exchange import map_batches
from commentpulse.session import work_dir

_FIELDS = {b"1": 5, b"2": 10}
_RECORD_END = "\r\n\r\n"


def read_arc(archive: bytes) -> Iterator[tuple[str, str, str, bytes]]:
    """(url, 14-digit date, media type, payload) of every capture; lengths are trusted, not line ends.

    Raises ValueError where a header line doesn't fit the archive's version."""
    fields, at = 5, 0
    while at < len(archive):
        end = archive.index(b"\n", at)
        parts = archive[at:end].split(b" ")
        if len(parts) != fields and not parts[0].startswith(b"filedesc:"):
            raise ValueError(f"bad ARC header at byte {at}")
        payload = archive[end + 1:end + 1 + int(parts[-1])]
        if parts[0].startswith(b"filedesc:"):
            fields = _FIELDS[payload[:1]]
        else:
            yield parts[0].decode(), parts[2].decode(), parts[3].decode(), payload
        at = end + 2 + len(payload)


def _record_id(url: str, date: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{date} {url}')}>"


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _iso(date: str) -> str:
    return f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z"


def write_warc(archives: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write every capture of the ARC ``archives`` (column ``content``) as a WARC record under ``path``.

    Of captures with equal payloads of at least ``least_bytes`` bytes, the earliest
    (then the smallest URL) is a ``response``; the others are ``revisit`` records that
    name it and hold no payload.  Identifiers derive from date and URL, so
    reruns agree.
    """

    def captures(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [(u, d, m, _digest(p), p)
                for a in batch["content"] if a.is_valid for u, d, m, p in read_arc(a.as_py())]
        kinds = [pa.string()] * 4 + [pa.binary()]
        return pa.record_batch([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], ["url", "date", "media", "digest", "payload"])

    def records(batch: pa.RecordBatch) -> pa.RecordBatch:
        made = []
        for r in batch.to_pylist():
            payload, first = r["payload"], r["first"]
            repeat = len(payload) >= least_bytes and (first["date"], first["url"]) != (r["date"], r["url"])
            head = ["WARC/1.0", f"WARC-Type: {'revisit' if repeat else 'response'}", f"WARC-Record-ID: {_record_id(r['url'], r['date'])}",
                    f"WARC-Date: {_iso(r['date'])}", f"WARC-Target-URI: {r['url']}", f"WARC-Payload-Digest: sha1:{r['digest']}",
                    f"Payload-Length: {len(payload)}", f"Content-Type: {r['media']}"]
            if repeat:
                head += ["WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest",
                         f"WARC-Refers-To: {_record_id(first['url'], first['date'])}", f"WARC-Refers-To-Date: {_iso(first['date'])}"]
            body = b"" if repeat else payload
            made.append("\r\n".join([*head, f"Content-Length: {len(body)}", "", ""]).encode() + body)
        return pa.record_batch({"value": pa.array(made, pa.binary())})

    rows = map_batches(archives.select("content"), captures, "url string, date string, media string, digest string, payload binary")
    first = rows.groupBy("digest").agg(F.min(F.struct("date", "url")).alias("first"))
    made = map_batches(rows.join(first, "digest"), records, "value binary", 8 << 20)
    # The text writer copies bytes as they are; its line end is what ends a WARC record.
    (made.select(F.col("value").cast("string")).write.option("lineSep", _RECORD_END).option("compression", "gzip")
     .option("maxRecordsPerFile", 2000).text(path))


def read_warc(spark, path: str) -> DataFrame:
    """Every record under ``path``: (headers map, payload_bytes, payload_digest, payload).

    Length and digest are those of the payload as it was read; a revisit record holds
    none, so its headers tell them."""

    def parse(batch: pa.RecordBatch) -> pa.RecordBatch:
        headers, payloads, about = [], [], []
        for content in batch["content"]:
            data, at = gzip.decompress(content.as_py()), 0
            while at < len(data):
                end = data.index(b"\r\n\r\n", at)
                fields = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
                at = end + 4 + int(fields["Content-Length"])
                headers.append(list(fields.items()))
                payloads.append(payload := data[end + 4:at])
                about.append((int(fields["Payload-Length"]), fields["WARC-Payload-Digest"].partition(":")[2]) if fields["WARC-Type"] == "revisit"
                             else (len(payload), _digest(payload)))
                at += len(_RECORD_END)
        return pa.record_batch({"headers": pa.array(headers, pa.map_(pa.string(), pa.string())), "payload_bytes": pa.array([n for n, _ in about], pa.int64()),
                                "payload_digest": pa.array([d for _, d in about], pa.string()), "payload": pa.array(payloads, pa.binary())})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    return map_batches(files, parse, "headers map<string,string>, payload_bytes long, payload_digest string, payload binary", 8 << 20)


def convert_archives(archives: DataFrame) -> DataFrame:
    """Write ``archives`` as WARC files in the shared folder and describe the records read back:
    (url, date, payload_bytes, payload_digest, record_type, refers_to_date)."""
    spark = archives.sparkSession
    path = work_dir(spark, "warc")
    write_warc(archives, path)
    field = F.col("headers").getItem
    return read_warc(spark, path).select(
        field("WARC-Target-URI").alias("url"), F.to_timestamp(field("WARC-Date")).alias("date"),
        "payload_bytes", "payload_digest",
        field("WARC-Type").alias("record_type"), F.to_timestamp(field("WARC-Refers-To-Date")).alias("refers_to_date"))
