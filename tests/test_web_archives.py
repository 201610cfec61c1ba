import gzip
import zlib

from kiln.sources.web_archives import read_html_pages


def record(kind: str, url: str, block: bytes, newline: bytes = b"\r\n") -> bytes:
    fields = [b"WARC/1.0", b"content-length: %d" % len(block), b"WARC-Type: " + kind.encode(), b"WARC-Target-URI: " + url.encode()]
    return newline.join(fields) + newline * 2 + block + b"\r\n\r\n"


def response(body: bytes, *fields: str, status: str = "200 OK") -> bytes:
    return "\r\n".join([f"HTTP/1.1 {status}", *fields, "", ""]).encode() + body


# Made-up captures with the text expected of each: None where there is no page, "null" where it can't be read.
HTML = "Content-Type: text/html"
QUOTE = "<pre>\r\n\r\nWARC/1.0\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc</pre>  \n"
CAPTURES = [
    (response(b"<p>plain \xc3\xa4</p>", HTML), "<p>plain ä</p>"),
    (response(b"<p>\xe4</p>", "content-TYPE: Text/HTML; Charset=\"ISO-8859-1\""), "<p>ä</p>"),
    (response(b"4;x=1\r\n<p>a\r\n5\r\nb</p>\r\n0\r\n\r\n", HTML, "Transfer-Encoding: chunked"), "<p>ab</p>"),
    (response(gzip.compress(b"packed"), HTML, "Content-Encoding: gzip"), "packed"),
    (response(zlib.compress(b"deflated"), HTML, "Content-Encoding: deflate"), "deflated"),
    (response(b"%x\r\n" % len(gzip.compress(b"both", mtime=0)) + gzip.compress(b"both", mtime=0) + b"\r\n0\r\n\r\n", HTML,
              "Transfer-Encoding: chunked", "Content-Encoding: gzip"), "both"),
    (response(QUOTE.encode(), "Content-Type: application/xhtml+xml"), QUOTE),
    (response(b"", HTML, status="302 Found"), ""),
    (response(b"<p>gone \xff</p>", HTML + "; charset=no-such", status="404 Not Found"), "<p>gone �</p>"),
    (response(b"?", HTML, "Content-Encoding: br"), "null"),
    (response(b"a {}", "Content-Type: text/css"), None),
    (response(b"untyped"), None),
    (b"not http", None),
]


def test_pages_of_plain_gzipped_and_cut_archives(spark):
    records = [record("warcinfo", "", b"software: test")]
    records += [record("response", f"http://e.example/{i}?a=b: c", block, b"\n" if i == 1 else b"\r\n") for i, (block, _) in enumerate(CAPTURES)]
    records += [record("request", "http://e.example/", response(b"x", HTML)), record("revisit", "http://e.example/", response(b"x", HTML))]
    plain, packed = b"".join(records), b"".join(map(gzip.compress, records))
    last = record("response", "http://e.example/cut", response(b"x" * 500, HTML))
    want = [(f"http://e.example/{i}?a=b: c", text) for i, (_, text) in enumerate(CAPTURES) if text is not None]
    files = [plain, packed, plain + last[:-200], packed + gzip.compress(last)[:-20], plain, b"", None]
    table = spark.createDataFrame([(f, "clash") for f in files], "content binary, html string")
    got = sorted(tuple(r) for r in read_html_pages(table).na.fill("null").collect())
    assert got == sorted(want * 5)
    assert read_html_pages(table.limit(0)).count() == 0
