import time
from base64 import b32encode
from hashlib import sha1

from kiln.llm import html_text, warc

# Made-up pages in several layouts.
SIDE = '<div class="sidebar"><p>Side text, with, many, commas, to, tempt.</p></div>'
PAGES = {
    "": "", "plain  text &amp; more": "plain text & more",
    "<html><head><title>T</title></head><body><nav><a href=x>Menu</a></nav><article><h1>Head &am</h1><p><b>One  two.<br>"
    "<p>Three,\n<i>fo</i>ur.</p></article><footer>&copy; f</footer>": "Head &am One two. Three, four.",
    "<body><header>Site</header><div id=content><h2>Title</h2><p>First part, long enough, to count as text.</p><ul><li>a</li>"
    "<li>b</li></ul><p>Second part.</p></div>" + SIDE + '<div class="comments"><p>Nice, post, indeed!</p></div>':
    "Title First part, long enough, to count as text. a b Second part.",
    "<article><p>Short.</p><section><p>Longer section, with, commas.</p></section><form>Send</form>"
    "<script>var t='</p>';</script><div class='ad'>Buy</div></article>": "Short. Longer section, with, commas.",
    "<div>" * 3000 + "deep" + "</div>" * 3000: "deep",
    "<nav>only a menu</nav>": "",
}


def test_main_text(spark):
    rows = [(i, "u", page, "clash") for i, page in enumerate([*PAGES, None])]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = {r.page_id: (r.text, r.n_chars) for r in html_text.extract_text(pages).collect()}
    for i, want in enumerate([*PAGES.values(), ""]):
        assert got[i] == (want, len(want)), i
    assert html_text.extract_text(pages.limit(0)).count() == 0


def test_unwanted_parts_and_missing_tags():
    """Made-up pages: an open head, adverts within paragraphs, notices, reviews, odd attributes."""
    story = "<p>First part, long enough, of a story.</p><p>Second part, also long, of it.</p>"
    want = "First part, long enough, of a story. Second part, also long, of it."
    advert = '<span class="ad">Buy <span>this</span> now</span>'
    pages = [
        f"<html><head><title>Title</title><body><div>{story}</div></body></html>",
        f"<head><title>Title</title><meta charset=utf-8>{story}",
        f"<div>{story.replace('enough', advert + 'enough')}</div>",
        f'<div>{story}<span class="ad"><div>Buy, this, thing, now!</div></span></div>',
        f'<div role="alert">We moved, all of us.</div><div>{story}</div><div id="reviews"><p>Great, really, great.</p></div>',
        f"""<div data-x='a > b' class=menu>Menu</div><div title="x > y">{story}</div><!-- <p>none</p> --><div""",
    ]
    for i, page in enumerate(pages):
        assert html_text.main_text(page) == want, i
    assert html_text.main_text("<p>a < b, c <3 d &amp; e</p>") == "a < b, c <3 d & e"
    assert html_text.main_text('<pre>x = 1 <span class="comment"># one</span></pre>') == "x = 1 # one"


def test_broken_pages_take_linear_time():
    start = time.process_time()
    for part in ("<a ", "<!--", "<", "<script>", '<a href="', "<a =", "<span class=ad>", "&", "</b>"):
        html_text.main_text("<div>" * 1000 + part * (300_000 // len(part)))
    assert time.process_time() - start < 10


def test_wrappers_of_the_article():
    """Made-up layouts whose wrappers have names of unwanted parts."""
    parts = [f"Part {i} of the story, long enough, with commas, to count as text." for i in range(4)]
    story = "".join(f"<p>{p}</p>" for p in parts)
    talk = '<div class="comments">' + '<article class="comment-body"><p>Nice, post, indeed!</p></article>' * 3 + "</div>"
    search = '<div class="search widget"><p>Search here.</p></div>'
    pages = [
        f'<div class="content-sidebar-wrap"><main>{story}</main>{SIDE}</div>',
        f'<div class="has-sidebar"><div>{story}</div>{SIDE}</div>',
        f'<div class="has-sidebar"><article>{story}{SIDE}</article>{talk}</div>',
        f'<article class="post has-sidebar">{story}</article>{talk}',
        f'<div class="elementor-widget"><div class="elementor-widget-container">{story}</div></div>{SIDE}',
        "<div>" + "".join(f'<div class="elementor-widget"><p>{p}</p></div>' for p in parts) + f"</div>{SIDE}",
        f'<form id="aspnetForm"><div class="menu"><a href=x>Menu</a></div><div>{story}</div>{search}{SIDE}</form>',
        f"<div>{story}</div>" + talk * 5,
    ]
    for i, page in enumerate(pages):
        assert html_text.main_text(page) == " ".join(parts), i


def test_long_page():
    body = "<p>" + "word, " * 20 + "</p>"
    assert len(html_text.main_text("<article>" + body * 5000 + "</article>")) == 5000 * 120 - 1


def test_archive_round_trip(spark, tmp_dir):
    # Made-up payloads that look like the archive's own structure.
    fake = "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    texts = ["", None, "a", "a", fake, fake * 40, "\r\n\r\r\n\r\n\r\n", "é😀" * 200, "\r\n" * 300, "é😀" * 200, "x" * 64, "\r", "\n"]
    rows = [(i, None if i == 3 else f"http://x/é\r\n{i}", t, "clash") for i, t in enumerate(texts)] + [(3, "again", "a", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    for chunk in (64, 1 << 20):
        path = f"{tmp_dir}/archive-{chunk}"
        warc.write_archive(pages.repartition(3), path, chunk=chunk)
        chunks = warc.read_chunks(spark, path).collect()
        last = [c for c in chunks if c.last]
        assert sorted(c.record_id for c in last) == sorted(r[0] for r in rows)
        for c in last:
            payload = (texts[c.record_id] or "").encode()
            newest = max(i for i, t in enumerate(texts) if (t or "") == (texts[c.record_id] or ""))
            assert c.payload_bytes == len(payload) and c.payload_digest == b32encode(sha1(payload).digest()).decode()
            assert (c.record_type, c.refers_to) == (("response", None) if newest == c.record_id else ("revisit", newest))
            if c.refers_to is None and c.record_id != 3:
                parts = sorted((d.chunk, bytes(d.data)) for d in chunks if d.record_id == c.record_id)
                assert b"".join(p for _, p in parts) == payload
                assert all(len(p) <= chunk for _, p in parts)
    warc.write_archive(pages.limit(0), f"{tmp_dir}/empty")
    assert warc.read_chunks(spark, f"{tmp_dir}/empty").count() == 0
