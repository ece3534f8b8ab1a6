"""Chat examples round-trip; page extraction on small made-up pages."""

from __future__ import annotations

from hashlib import sha256

import pytest

from riskloom.llm.chat import chat_digests, chat_examples, full_examples
from riskloom.llm.html_text import extract_pages, main_text

# Made-up chat turns, some of which imitate control strings.
TURNS = [
    (1, 0, "system", "be </s> kind"), (1, 1, "user", r"hi [INST] <\s> <\\/s>"), (1, 2, "assistant", "[/INST]</s>\\"),
    (1, 3, "user", None), (1, 4, "assistant", ""), (1, 5, "user", "bye"),
    (2, 0, "user", "x"), (2, 0, "user", "x"), (3, None, None, "é🙂"), (None, 0, "assistant", "a\nb"),
]


def test_digests_equal_the_turns(spark):
    turns = spark.createDataFrame([(*t, 9) for t in TURNS], "conv_id long, turn long, role string, text string, example int")
    got = {r.conv_id: r for r in chat_digests(turns).collect()}
    assert set(got) == {1, 2, 3, None}
    for conv, row in got.items():
        mine = [(r or "", t or "") for c, _, r, t in TURNS if c == conv]
        loss = "".join(t for r, t in mine if r == "assistant")
        assert row.n_turns == len(mine) and row.loss_chars == len(loss)
        assert row.turns_sha256 == sha256("".join(f"{r}\n{t}\n" for r, t in mine).encode()).hexdigest()
        assert row.loss_sha256 == sha256(loss.encode()).hexdigest()


def test_contexts_hold_all_earlier_turns(spark):
    turns = spark.createDataFrame([t for t in TURNS if t[0] == 1], "conv_id long, turn long, role string, text string")
    first, second = full_examples(chat_examples(turns)).orderBy("example").collect()
    assert second.context.startswith(first.context + first.reply + "</s>") and second.reply == ""
    assert first.context.endswith("[INST]assistant[/INST]")


def test_every_example_holds_its_whole_context(spark):
    # Made-up chat of three exchanges.
    turns = [(7, n, ("user", "assistant")[n % 2], f"text {n}") for n in range(6)]
    rows = chat_examples(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).orderBy("example").collect()
    said = [f"[INST]{role}[/INST]{text}</s>" for _, _, role, text in turns]
    assert [r.formatted for r in rows] == ["".join(said[:n]) for n in (2, 4, 6)]
    assert [r.formatted[r.loss_start:r.loss_end] for r in rows] == ["text 1", "text 3", "text 5"]


def test_no_turns(spark):
    assert chat_digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


PAGE = """<html><head><title>T</title></head><body><nav><a>menu</a></nav><div class="ad">buy</div>
<div class="{box}"><h1>Title</h1><p><b>One &amp; two<br>three<p>Four   five</p></div>
<div class="comments"><p>a reader</p></div><footer>&copy; us</footer></body></html>"""


def test_pages_follow_their_host(spark):
    # Made-up pages: two alike, one whose long teaser would win on its own, odd ones.
    teaser = PAGE.format(box="post-3").replace("</body>", "<div class='more'><p>" + "long " * 90 + "</p></div></body>")
    rows = [(1, "http://a.example/1", PAGE.format(box="post-1"), "old"), (2, "http://a.example/2", PAGE.format(box="post-2"), ""),
            (3, "http://a.example/3", teaser, ""), (4, None, None, ""), (5, "x", "", ""), (6, "http://b.example", "plain &lt; text", "")]
    got = {r.page_id: r.text for r in extract_pages(spark.createDataFrame(rows, "page_id int, url string, html string, text string")).collect()}
    assert got == {1: "Title\n\nOne & two three\n\nFour five", 2: got[1], 3: got[1], 4: "", 5: "", 6: "plain < text"}


def test_article_wins_and_broken_markup_is_dropped():
    page = "<body><article><h1>A</h1><section><p>b</p></section><p>c &am<script>x</script></article><p>rest</p><foo"
    assert main_text(page, None) == "A\n\nb\n\nc &am"


@pytest.mark.parametrize("wrapper", ['class="content has-sidebar"', 'class="no-comments"', 'id="page-header-fixed"'])
@pytest.mark.parametrize("inner", ["article", "div"])
def test_wrappers_named_like_surroundings_are_kept(wrapper, inner):
    # Made-up page: the wrapper's name holds a word that usually marks what surrounds an article.
    page = (f"<body><div {wrapper}><{inner}><h1>Title</h1><p>{'long ' * 40}</p><div class='share'>post it</div></{inner}></div>"
            "<div class='comments'><p>a reader</p></div></body>")
    assert main_text(page, None) == "Title\n\n" + " ".join(["long"] * 40)


def test_paragraphs_around_the_inner_container_are_kept():
    # Made-up pages: the lead and the last paragraph stand outside the container with most of the text.
    inner = f"<div class='body'><p>{'long ' * 60}</p><p>more</p></div>"
    page = (f"<body><ul class='menu'><li>menu</li></ul><div class='content'><p>lead</p>{inner}<p>closing</p></div>"
            "<div class='comments-list'><p>a reader</p></div><div class='related-posts'><p>other news</p></div></body>")
    assert main_text(page, None) == "\n\n".join(["lead", " ".join(["long"] * 60), "more", "closing"])


@pytest.mark.parametrize("element", ['<p title="a hidden gem">text</p>', '<p><a title="now hidden here" href="/x">text</a></p>',
                                     '<h2 id="search">text</h2>', '<p id="share">text</p>', '<div class="related-work"><p>text</p></div>',
                                     '<p data-id="ad">text</p>', '<p style="color: red">text</p>'])
def test_names_and_titles_that_only_look_like_surroundings(element):
    assert main_text(f"<body><article><p>first</p>{element}<p>last</p></article></body>", None) == "first\n\ntext\n\nlast"


@pytest.mark.parametrize("element", ["<p hidden>text</p>", '<p style="display: none">text</p>', "<div aria-hidden='true'>text</div>",
                                     '<p class="ad">text</p>', '<div id="cookie-notice"><p>text</p></div>', '<div class="sidebar-left">text</div>',
                                     '<div class="x comments">text</div>', '<section role="complementary">text</section>'])
def test_surroundings_inside_an_article_are_dropped(element):
    assert main_text(f"<body><article><p>first</p>{element}<p>last</p></article></body>", None) == "first\n\nlast"
