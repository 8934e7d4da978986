"""Archives and page texts on invented pages."""

import base64
import hashlib

from pitwall.llm.html_text import main_text, page_texts
from pitwall.llm.warc import read_archives, write_archives

PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a="</p>";</script></head><body><nav><ul><li><a href="/">Home of all</a></ul></nav>
<div class="ad">Buy this</div><article><h1>Title &amp; more</h1><p>First <b>bold</b>
 text&nbsp;here.<br><p>Second &eacute;.</article><div class="comments"><p>A reader's remark that is very long, longer than the article itself is, by far.</p></div>
<aside>Aside</aside><form><p>Log in</p></form><footer>&copy; us</footer></body></html>"""


def test_main_text_leaves_furniture_out():
    assert main_text(PAGE, None) == "Title & more\nFirst bold text here.\nSecond é."
    assert main_text(PAGE[: PAGE.index("</article>")], None).endswith("Second é.")
    assert [main_text(x, None) for x in ("", "<p>", "<nav>x</nav>", "plain text")] == ["", "", "", "plain text"]


def test_main_text_keeps_what_stands_beside_the_largest_part():
    long, menu = "a long story " * 20, "<div class='menu'>Home</div>"
    inner = f"<h1>Title</h1><p>Lead</p><div class='entry-content'><p>{long}</p></div>"
    whole = f"Title\nLead\n{long.strip()}"
    for page in (f"<article>{inner}</article>", f"<main><div>{inner}</div></main>", f"<div class='post'>{inner}<div class='share'>Share</div></div>",
                 f"<div id='page'>{menu}<div class='post'>{inner}</div><div class='box'>short</div></div>", inner):
        assert main_text(f"<body>{menu}{page}<footer>us</footer></body>", None) == whole
    sections = f"<article><section class='a'><p>{long}</p></section><section class='b'><p>second</p></section></article>"
    assert main_text(sections, None) == f"{long.strip()}\nsecond"


def test_a_lead_is_kept_on_the_one_page_of_a_host_that_has_it(spark):
    page = "<body><article>{}<div class='entry'><p>" + "a long story " * 9 + "</p></div></article></body>"
    rows = [(i, f"https://host.example/{i}", page.format("<p>Lead</p>" if i == 3 else "")) for i in range(5)]
    found = page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id for r in found if r.text.startswith("Lead\n")} == {3}


def test_pages_of_a_host_agree_on_a_path(spark):
    own = "<body><div class='story7'><p>{}</p></div><div class='box'><p>{}</p></div></body>"
    rows = [(i, f"https://Host.example/{i}", own.format("long story " * 9, "short")) for i in range(5)] + [(5, "https://host.example:80/x", own.format("brief", "a long box " * 9)),
            (6, None, None), (7, "no url", PAGE), (7, "no url", PAGE)]
    found = [(r.page_id, r.text) for r in page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()]
    assert len(found) == 9 and dict(found)[5] == "brief" and dict(found)[6] == "" and dict(found)[7].startswith("Title")


def test_archives_store_each_payload_once(spark, tmp_path):
    rows = [(4, "http://a/", "x\r\n\r\ny"), (2, "http://b b", "x\r\n\r\ny"), (3, None, None), (5, "http://c/", ""), (None, "http://d/", "x\r\n\r\ny"), (6, "http://e/", "é\n"), (6, "http://e/", "é\n")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    write_archives(pages, str(tmp_path / "all"))
    found = read_archives(spark, str(tmp_path / "all"), payloads=True).collect()
    assert sorted((r.page_id or 0, r.record_type, r.refers_to or 0) for r in found) == [
        (0, "revisit", 2), (2, "response", 0), (3, "response", 0), (4, "revisit", 2), (5, "revisit", 3), (6, "response", 0), (6, "response", 0)]
    texts = {i: (h or "").encode() for i, _, h in rows}
    for r in found:
        payload = texts[r.page_id]
        assert (bytes(r.payload), r.payload_bytes, r.payload_digest) == (payload, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
    write_archives(pages, str(tmp_path / "large"), least_bytes=1)
    assert {r.page_id: r.record_type for r in read_archives(spark, str(tmp_path / "large")).collect()}[5] == "response"


def test_inline_furniture_ends_at_its_end_tag():
    assert main_text('<article><a class="share">Share <b>now</b></a><p>story</p></article>', None) == "story"
    assert main_text('<p>see <a role="search">this</a> and <span class="ad">buy <span>a lot</span> now</span>more</p>', None) == "see and more"


def test_layout_names_on_wrappers_keep_the_article():
    page = "<body><div class='{}'><article><h1>Head</h1><p>The story is long enough.</p></article><div class='sidebar'><p>Links</p></div></div></body>"
    for name in ("content-sidebar-wrap", "has-sidebar", "no-sidebar", "comments-open", "search-results"):
        assert main_text(page.format(name), None) == "Head\nThe story is long enough."
    assert main_text(page.format("sidebar"), None) == ""
    beside = "<body><article><p>The story is long enough.</p></article><div class='comments-wrapper'><p>One remark</p></div></body>"
    assert main_text(beside, None) == "The story is long enough."


def test_very_deep_pages_keep_their_text():
    assert main_text("<div>x " * 3000, None).count("x") == 3000
