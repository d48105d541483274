import html
import random

from textmill.llm.wrappers import expression, extract_text, text_slots


def page(rng, blocks, style):
    """An invented page whose article consists of ``blocks``."""
    word = lambda: rng.choice(["Home", "About", "News &amp; more", "Contact"])
    menu = "".join(f'<li><a href="/{i}">{word()}</a>' for i in range(rng.randint(2, 9)))
    body = "".join(f"<p>{html.escape(b)}</p>" if rng.random() < 0.7 else f"<p><b>{html.escape(b)}</b>\n" for b in blocks[1:])
    notice = '<div class="cookie-notice"><p>We use cookies</p></div>' if rng.random() < 0.5 else ""
    if style == "article":
        main = f'<article><h1>{html.escape(blocks[0])}</h1>{body}<section id="comments"><p>First!</p></section></article>'
    else:
        main = f'<div class="x"><h1>{html.escape(blocks[0])}</h1>{body}</div>'
    return (
        f"<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var a='</p><p>no</p>';</script></head><body>"
        f"<nav><ul>{menu}</ul></nav><!-- <p>hidden</p> -->{notice}{main}<form><input><p>Search</p></form>"
        f"<aside>See also</aside><footer>&copy; {word()}</footer></body></html>"
    )


def test_articles_of_several_hosts(spark):
    rng = random.Random(12)
    words = ["alpha", "b < c", "R&D", "“quoted”", "5 > 4", "é", "&amp;", "omega."]
    rows, expected = [], {}
    for i in range(120):
        blocks = [" ".join(rng.choices(words, k=rng.randint(1, 40))) for _ in range(rng.randint(2, 12))]
        host, style = rng.choice([("a.example.org", "article"), ("b.example.org:80", "plain")])
        rows.append((i, f"http://{host}/{i}", page(rng, blocks, style), "own", "own"))
        expected[i] = "\n".join(blocks)
    rows += [(200, None, None, None, None), (201, "not a url", "", None, None), (202, None, "only  text\n here", None, None),
             (203, "http://c.example.org/", "<p>" + "long " * 50_000, None, None)]
    expected |= {200: "", 201: "", 202: "only text here", 203: ("long " * 50_000).strip()}
    table = spark.createDataFrame(rows, "page_id long, url string, html string, host string, wrapper string")
    found = extract_text(table.repartition(5))
    assert found.columns == [*table.columns, "text"]
    assert {r.page_id: r.text for r in found.collect()} == expected
    assert extract_text(table.limit(0)).collect() == []


def test_repeated_patterns_fold():
    slots = text_slots("<body><h1>t</h1>" + "<dl><dt>a<dd>b" * 1 + "<dt>a<dd>b" * 5 + "</dl><p>x<p>y<p>z")
    assert [(g.paths, g.repeated) for g in expression(slots)] == [
        (("body/h1",), False), (("body/dl/dt", "body/dl/dd"), True), (("body/p",), True)
    ]


def test_broken_markup():
    assert [t for _, t, _ in text_slots('a < b <p class="x>y">q</p> <b>&lt;i&gt;</b> <script>x')] == ["a < b", "q", "<i>"]


def test_layouts_that_share_a_host(spark):
    """Pages of one host with different layouts, and pages of unrelated sites without a URL."""
    layouts = [
        "<article><h1>{0}</h1><p>{1}</article>", "<main><h1>{0}</h1><p>{1}</main>", "<div><h1>{0}</h1><p>{1}</div>",
        "<div><section><article><h1>{0}</h1><p>{1}</article></section></div>",
    ]
    rows, expected = [], {}
    for i in range(40):
        title, text = f"Title {i}", f"text {i} " * (i + 1)
        body = layouts[i % 4].format(title, text)
        rows.append((i, "http://a.example.org/" if i < 20 else None, f"<html><body><nav><p>Home</nav>{body}<footer>End</footer></body></html>"))
        expected[i] = f"{title}\n{text.strip()}"
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in found.collect()} == expected


def test_markup_in_attributes_stays_out():
    page = """<p title="1 < 2">para <a data-card='<div class="x"><p>junk</p></div>' href=x">link</a><p title = "a>b" >next</p>"""
    assert [t for _, t, _ in text_slots(page)] == ["para link", "next"]
    assert [t for _, t, _ in text_slots('<p class="open>one</p><p>two')] == ["one", "two"]
    assert [t for _, t, _ in text_slots("<p>seen</p><!-- hidden <p>too</p> and this")] == ["seen"]
    assert len(text_slots("<p>a</p>" + "<a " * 100_000)) == 2


def test_a_title_just_before_the_article(spark):
    page = "<html><body><nav><p>Home</nav><main><h1>Title {0}</h1><article><p>text {0}</article><p>More</main></body></html>"
    rows = [(i, "http://a.example.org/", page.format(i)) for i in range(6)]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in found.collect()} == {i: f"Title {i}\ntext {i}" for i in range(6)}
