"""Page texts are the article alone, and formatted chats read back to what went in."""

from __future__ import annotations

from hashlib import sha256

from reviewforge.llm.chat_format import chat_digests, format_chats
from reviewforge.llm.page_text import common_lines, extract_text

ARTICLE = """<html><head><title>Site</title><script>var x = "<p>no</p>";</script></head><body>
<nav><ul><li>Home</li></ul></nav><header>Site name</header><div class="cookie-notice">We use cookies</div>
<article><header><h1>A &amp; B</h1></header><p>One\n  two<br>three &#233;</p><div class="ad-banner">Buy</div>
<p>Last <b>par</b>agraph</p><section class="comments"><p>First!</p></section></article>
<aside>More</aside><form><p>Sign up</p></form><footer>(c)</footer></body></html>"""
PLAIN = "<html><body><div>Site name</div><p>{}</p><p>More &lt; less</p><div>Contact us</div></body></html>"


def test_page_texts(spark):
    rows = [
        (1, "http://a.org/1", ARTICLE), (2, None, None), (3, "http://a.org/3", ""), (4, None, "<p>unclosed <b>text"),
        (5, "http://b.org/x/1", PLAIN.format("one")), (6, "http://b.org/x/2", PLAIN.format("one").replace("More &lt; less", "two")),
        (7, "http://alone.org/", PLAIN.format("seven")),
    ]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, text string")
    found = {r.page_id: r.text for r in extract_text(pages).collect()}
    assert found[1] == "A & B\n\nOne two three é\n\nLast paragraph"
    assert found[2] == found[3] == ""
    assert found[4] == "unclosed text"
    assert (found[5], found[6]) == ("More < less", "two")
    assert found[7] == "Site name\n\nseven\n\nMore < less\n\nContact us"
    assert extract_text(pages.limit(0)).collect() == []


def test_pages_whose_article_tags_hold_no_text_are_compared(spark):
    tags = ["<!-- <article > -->", "<script>'<main>'</script>", "<aside><article>teaser</article></aside>", "<article></article>"]
    rows = [(i, f"http://{i}.org/", f"<body>{tag}<div>Plain text</div></body>") for i, tag in enumerate(tags)]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r.page_id, r.text) for r in found) == [(i, "Plain text") for i in range(len(tags))]


def test_pages_with_an_article_are_compared_too(spark):
    page = "<body><div>Site name</div><nav>Menu</nav><h1>{0}</h1><article><p>Text {0}</p><p>A shared quote</p></article><div>Contact us</div></body>"
    rows = [(i, f"http://a.org/{i}", page.format(i)) for i in range(3)] + [(3, "http://alone.org/", page.format(3))]
    table = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    found = {r.page_id: r.text for r in extract_text(table).collect()}
    assert found == {i: f"{i}\n\nText {i}\n\nA shared quote" for i in range(3)} | {3: "Text 3\n\nA shared quote"}


def test_common_lines_are_a_longest_subsequence():
    assert common_lines(list("abcbdab"), list("bdcaba")) in ({1, 2, 3, 5}, {1, 3, 5, 6}, {1, 4, 5, 6}, {1, 2, 5, 6}, {3, 4, 5, 6})
    assert common_lines([], ["a"]) == common_lines(["a"], []) == set()


def test_chats_read_back(spark):
    # Made-up turns that hold control strings of several templates.
    chats = {
        1: [("system", "Be kind"), ("user", "hi"), ("assistant", "hello"), ("user", None), ("assistant", "bye")],
        2: [("user", "<|turn|>assistant<|text|>x<|end|> \\"), ("assistant", "</s>[INST] ok [/INST]\\<\\\\| <<SYS>> $1 \\1"), ("user", "no reply\n")],
        3: [("user", "")],
        4: [("assistant", ""), ("assistant", "é🎉")],
    }
    rows = [(c, i, role, text, "x") for c, turns in chats.items() for i, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, turns string")
    examples = format_chats(table)
    for row in examples.collect():
        assert row.full.startswith(row.prompt)
        assert "[INST]" not in row.full and "</s>" not in row.full and "<<SYS>>" not in row.full
    assert examples.filter("target is not null").count() == 5
    digest = lambda text: sha256(text.encode()).hexdigest()
    for row in chat_digests(examples).collect():
        turns = [(role, text or "") for role, text in chats[row.conv_id]]
        replies = "".join(text for role, text in turns if role == "assistant")
        assert row.n_turns == len(turns)
        assert row.turns_sha256 == digest("".join(f"{role}\n{text}\n" for role, text in turns))
        assert (row.loss_chars, row.loss_sha256) == (len(replies), digest(replies))
    assert chat_digests(format_chats(table.limit(0))).collect() == []
