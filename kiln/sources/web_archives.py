"""HTML pages out of WARC archives, as any crawler or archiving tool writes them."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from email.message import Message

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HTML_TYPES = {"text/html", "application/xhtml+xml"}
_BATCH = 4 << 20  # characters of text that leave a task at a time
_CHUNK_SIZE = re.compile(rb"\s*([0-9A-Fa-f]+)[^\n]*\n")


def _fields(lines: Iterator[bytes]) -> dict[str, str]:
    """Header fields by lower-case name, up to the empty line. A line that starts with white space goes on with the last field."""
    found: dict[str, str] = {}
    name = ""
    for line in lines:
        text = line.decode("utf-8", "replace").rstrip("\r\n")
        if not text:
            break
        if text[0] in " \t" and name:
            found[name] += " " + text.strip()
        elif ":" in text:
            name, value = text.split(":", 1)
            name = name.strip().lower()
            found[name] = value.strip()
    return found


def responses(content: bytes) -> Iterator[tuple[str, bytes]]:
    """Address and HTTP message of every complete response record of one archive, plain or gzipped.

    A record is as long as it says. Reading ends where the file does, or where its
    compressed data are damaged.
    """
    file = io.BytesIO(content)
    if content[:2] == b"\x1f\x8b":
        file = gzip.GzipFile(fileobj=file)
    try:
        while line := file.readline():
            if not line.startswith(b"WARC/"):  # the empty lines between records
                continue
            fields = _fields(iter(file.readline, b""))
            size = fields.get("content-length", "")
            if not size.isdecimal():
                continue
            if fields.get("warc-type", "").lower() != "response":
                file.seek(int(size), io.SEEK_CUR)
                continue
            block = file.read(int(size))
            if len(block) == int(size):
                yield fields.get("warc-target-uri"), block
    except (EOFError, gzip.BadGzipFile, zlib.error):
        return


def _join_chunks(body: bytes) -> bytes:
    """The body of a chunked message. A body that isn't chunked after all is left as it is."""
    parts, at = [], 0
    while size := _CHUNK_SIZE.match(body, at):
        length = int(size[1], 16)
        if length == 0:
            return b"".join(parts)
        parts.append(body[size.end():size.end() + length])
        at = size.end() + length
    return b"".join(parts) if parts and at >= len(body) else body


def _inflate(body: bytes, window: int) -> bytes:
    """Decompressed data, as far as they are whole."""
    out = []
    while body:
        stream = zlib.decompressobj(window)
        try:
            out.append(stream.decompress(body))
        except zlib.error:
            break
        body = stream.unused_data
    return b"".join(out)


def _decode(body: bytes, coding: str) -> bytes | None:
    if coding in ("", "identity"):
        return body
    if coding == "chunked":
        return _join_chunks(body)
    if coding in ("gzip", "x-gzip"):
        return _inflate(body, 31) if body[:2] == b"\x1f\x8b" else body
    if coding == "deflate":  # with a zlib header, or without as some servers send it
        return _inflate(body, 15) or _inflate(body, -15)
    return None


def html_text(message: bytes) -> tuple[bool, str | None]:
    """Whether an HTTP message holds an HTML page, and the page's text.

    The text is null if the page was encoded in a way that can't be undone here, such as
    Brotli. Bytes that the charset doesn't allow become replacement characters.
    """
    stream = io.BytesIO(message)
    if not stream.readline().startswith(b"HTTP/"):
        return False, None
    fields = _fields(iter(stream.readline, b""))
    kind = Message()
    kind["Content-Type"] = fields.get("content-type", "")
    if fields.get("content-type", "").split(";")[0].strip().lower() not in HTML_TYPES:
        return False, None
    body: bytes | None = stream.read()
    for header in ("transfer-encoding", "content-encoding"):
        for coding in reversed(fields.get(header, "").lower().split(",")):
            body = _decode(body, coding.strip()) if body is not None else None
    if body is None:
        return True, None
    try:
        return True, body.decode(kind.get_content_charset("utf-8"), "replace")
    except (LookupError, UnicodeError):  # no such charset
        return True, body.decode("utf-8", "replace")


def read_html_pages(archives: DataFrame, content: str = "content") -> DataFrame:
    """``url`` and ``html`` of every HTML response in a table of whole archive files.

    Files are spread over the tasks one by one. Repeated captures each give a row. Null and
    empty files, and files without a complete response, give none. Spark's ``binaryFile``
    source reads a folder of archives as such a table.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        urls: list[str | None] = []
        pages: list[bytes | None] = []
        size = 0

        def batch_of_pages() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(urls, pa.string()), pa.array(pages, pa.binary()).cast(pa.string())], ["url", "html"])

        for batch in batches:
            for file in batch.column(0):
                for url, message in responses(file.as_py()):
                    is_page, text = html_text(message)
                    if is_page:
                        urls.append(url)
                        pages.append(None if text is None else text.encode("utf-8", "replace"))
                        size += len(text or "")
                    if size > _BATCH:
                        yield batch_of_pages()
                        urls, pages, size = [], [], 0
        yield batch_of_pages()

    files = archives.select(F.col(content).alias("content")).where("content is not null")
    return files.repartition(F.xxhash64("content")).mapInArrow(parse, "url string, html string")
