"""WARC archives written and read as tables of record chunks.

A record whose payload is larger than a chunk is stored as standard segments: the record
itself and ``continuation`` records that follow it in the same file. The reader streams
an archive chunk by chunk and carries each record's digest from one chunk to the next, so
neither side holds a whole archive, and the reader never a whole payload. Both go through
Spark's text source, which reaches any storage that Spark does.
"""

from __future__ import annotations

from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK = 1 << 20
END = "\r\n\r\n"  # closes every WARC record
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n\r\n"
_PRINTABLE = "".join(map(chr, range(33, 127)))
_CHUNKS = pa.schema([("record_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                     ("url", pa.string()), ("chunk", pa.int32()), ("last", pa.bool_()), ("payload_bytes", pa.int64()),
                     ("payload_digest", pa.string()), ("data", pa.binary())])


def _record(kind: str, fields: dict[str, object], block: bytes) -> bytes:
    lines = ["WARC/1.1", f"WARC-Type: {kind}", *(f"{k}: {v}" for k, v in fields.items()), f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + END.encode() + block


def _records(page: dict, date: str, chunk: int) -> Iterator[bytes]:
    """One page as a revisit, a response, or a response and its continuations."""
    name = f"<urn:page:{page['id']}>"
    fields = {"WARC-Record-ID": name, "WARC-Date": date, "WARC-Target-URI": quote(page["url"] or "about:blank", safe=_PRINTABLE),
              "WARC-Payload-Digest": "sha1:" + b32encode(bytes.fromhex(page["digest"])).decode(),
              "Payload-Length": page["size"], "Content-Type": "application/http;msgtype=response"}
    if page["refers_to"] is not None:
        yield _record("revisit", fields | {
            "WARC-Refers-To": f"<urn:page:{page['refers_to']}>",
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}, _HTTP)
        return
    payload = memoryview((page["html"] or "").encode("utf-8", "surrogatepass"))
    if len(payload) <= chunk:
        yield _record("response", fields, _HTTP + payload)
        return
    start, segment = 0, 1
    while start < len(payload):
        end = min(start + chunk, len(payload))
        while end < len(payload) and payload[end] & 0xC0 == 0x80:  # no cut inside a character
            end -= 1
        final = {"WARC-Segment-Total-Length": len(payload) + len(_HTTP)} if end == len(payload) else {}
        if start == 0:
            yield _record("response", fields | {"WARC-Segment-Number": 1}, _HTTP + payload[:end])
        else:
            yield _record("continuation", {
                "WARC-Record-ID": f"<urn:page:{page['id']}:{segment}>", "WARC-Date": date,
                "WARC-Segment-Origin-ID": name, "WARC-Segment-Number": segment} | final, bytes(payload[start:end]))
        start, segment = end, segment + 1


def write_archive(pages: DataFrame, path: str, key: str = "page_id", date: str = "1970-01-01T00:00:00Z",
                  chunk: int = CHUNK) -> None:
    """Write one record per row of ``pages`` (key, url, html) to gzipped archives in a new folder.

    Of rows with equal payloads, the one with the largest key is a ``response``; the others
    are revisits that refer to it and hold no payload. A null html is an empty payload.
    Rows that repeat a key and its payload are each written, of the same kind.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    sized = pages.select(F.col(key).alias("id"), F.sha1(html.cast("binary")).alias("digest"), F.octet_length(html).alias("size"))
    newest = sized.groupBy("digest", "size").agg(F.max("id").alias("newest"), F.count("*").alias("copies")).where("copies > 1")
    revisits = sized.join(newest, ["digest", "size"]).where("id < newest").select("id", "digest", "newest").distinct()
    rows = (pages.select(F.col(key).alias("id"), F.col("url").cast("string").alias("url"), html.alias("html"),
                         F.sha1(html.cast("binary")).alias("digest"), F.octet_length(html).alias("size"))
            .join(revisits, ["id", "digest"], "left")
            .select("id", "url", F.when(F.col("newest").isNull(), F.col("html")).alias("html"), "digest", "size",
                    F.col("newest").alias("refers_to")))

    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, size = [], 0
            for i in range(batch.num_rows):
                page = {name: batch.column(k)[i].as_py() for k, name in enumerate(batch.schema.names)}
                for record in _records(page, date, chunk):
                    held.append(record)
                    size += len(record)
                    if size > 4 * CHUNK:
                        yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary()).cast(pa.string())], ["value"])
                        held, size = [], 0
            yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary()).cast(pa.string())], ["value"])

    rows.mapInArrow(lay_out, "value string").write.text(path, compression="gzip", lineSep=END)


class _Stream:
    """Bytes of an archive, pulled from its lines as they are needed."""

    def __init__(self, lines: Iterator[bytes]):
        self.lines, self.held = lines, bytearray()

    def more(self) -> bool:
        line = next(self.lines, None)
        if line is not None:
            self.held += line + END.encode()
        return line is not None

    def take(self, size: int) -> bytes:
        while len(self.held) < size:
            if not self.more():
                raise ValueError("an archive ends inside a record")
        out = bytes(self.held[:size])
        del self.held[:size]
        return out

    def header(self) -> dict[str, str] | None:
        while (at := self.held.find(END.encode())) < 0:
            if not self.more():
                return None
        lines = self.take(at + 4).decode().strip().split("\r\n")
        return dict(line.split(": ", 1) for line in lines[1:])


def _chunks(lines: Iterator[bytes]) -> Iterator[dict]:
    stream = _Stream(lines)
    current: dict = {}
    while fields := stream.header():
        block = stream.take(int(fields["Content-Length"]))
        stream.take(len(END))
        if fields["WARC-Type"] != "continuation":
            refers = fields.get("WARC-Refers-To")
            current = {"record_id": int(fields["WARC-Record-ID"][10:-1]), "record_type": fields["WARC-Type"],
                       "refers_to": int(refers[10:-1]) if refers else None, "url": fields["WARC-Target-URI"]}
            size, digest, state, done = int(fields["Payload-Length"]), fields["WARC-Payload-Digest"][5:], sha1(), 0
            block = block[block.index(END.encode()) + 4:]
        state.update(block)
        done += len(block)
        so_far = digest if current["refers_to"] is not None else b32encode(state.digest()).decode()
        last = done == size or current["refers_to"] is not None
        if last and so_far != digest:
            raise ValueError(f"payload of record {current['record_id']} does not match its digest")
        yield current | {"chunk": int(fields.get("WARC-Segment-Number", 1)), "last": last, "data": block,
                         "payload_bytes": size if last else done, "payload_digest": so_far}


def read_chunks(spark: SparkSession, path: str, data: bool = True) -> DataFrame:
    """The archives of a folder, one row per chunk.

    ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) cover the record's payload up to
    and with this chunk, so the row with ``last`` has those of the whole; revisits have those
    of the record they refer to. ``data`` is null unless asked for.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for row in _chunks(line.as_py() for batch in batches for line in batch.column(0)):
            size += len(row["data"]) + 200
            held.append(row if data else row | {"data": None})
            if size > 4 * CHUNK:
                yield pa.RecordBatch.from_pylist(held, schema=_CHUNKS)
                held, size = [], 0
        yield pa.RecordBatch.from_pylist(held, schema=_CHUNKS)

    lines = spark.read.text(path, lineSep=END).select(F.col("value").cast("binary").alias("value"))
    return lines.mapInArrow(parse, "record_id long, record_type string, refers_to long, url string, chunk int, "
                                   "last boolean, payload_bytes long, payload_digest string, data binary")
