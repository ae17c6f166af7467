from __future__ import annotations

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelgauge.llm.html_text import extract_main_text, html_to_main_text
from tests.builders import frame, collect_sorted_rows

# All pages and text below are synthetic.
FIRST_PARAGRAPH = "The river rose overnight, flooding the lower meadows, and by morning the ferry had stopped running altogether."
SECOND_PARAGRAPH = "Farmers moved their herds uphill, while the council, meeting at noon, promised sandbags for every household."
COMMENT_TEXT = (
    "What a story, honestly, I could not agree more, and I would add, if I may, that it happens yearly. "
    * 6
)
MENU = "<ul><li><a href='/'>Home</a><li><a href='/news'>All the news, local and beyond</a></ul>"
STORY = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
TITLED_STORY = f"<h1>Flood</h1>{STORY}"
COOKIE_NOTICE = "This site keeps small files on your device, as most do, and by reading on you agree that it may."
COMMENT_THREAD = f"<div><b>A reader</b><p>{COOKIE_NOTICE}</p></div>" * 4


@pytest.mark.parametrize(
    "page",
    [
        f"<nav>{MENU}</nav><div class=ad>{COMMENT_TEXT}</div><article>{STORY}</article><footer>{COMMENT_TEXT}",
        f"<div>{MENU}</div><div>{STORY}</div><div>About us</div>",
        f"<header><h1>Site</h1></header><div class='post'>{STORY}</div><div id='userComments'><p>{COMMENT_TEXT}</div>",
        f"<article><p>{FIRST_PARAGRAPH}<aside>{COMMENT_TEXT}</aside><p>{SECOND_PARAGRAPH}<form>Sign up<input></form>{MENU}</article>",
        f"<article>{STORY}<section class=comments><article><p>{COMMENT_TEXT}</article></section></article>",
        f"<div><div><p>{FIRST_PARAGRAPH}</p></div><div class='ad-slot'>Buy</div><div><p>{SECOND_PARAGRAPH}</p></div></div>",
        f"<table><tr><td>{MENU}<td>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}</table>",
        f"<form><div class='page sidebar-left'><main>{STORY}</main><div class=sidebar>Weather</div></div></form>",
        f"<div class='content has-sidebar'>{STORY}<p hidden>Secret<p style='display: none'>Secret</div>",
        f"<title>T</title><style>p {{}}</style><div><script>s = '</p><p>x'</script>{STORY}<!-- <p>old --></div>",
        f"<div><svg/><p title='a > b'>{FIRST_PARAGRAPH}<span class=share>Tweet</span><button>Like</button><p>{SECOND_PARAGRAPH}</div>",
        f"<div><p><a href=x>{COMMENT_TEXT}</a> and so on and on and on</div><div>{STORY}</div>",
    ],
)
def test_extracts_article_and_drops_boilerplate(page):
    assert html_to_main_text(page) == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"


@pytest.mark.parametrize(
    "page",
    [
        f"<div>{COOKIE_NOTICE}</div><div>{MENU}</div><div>{TITLED_STORY}</div><div>{COOKIE_NOTICE}</div>",
        f"<p>{COOKIE_NOTICE}</p><div class=c1>{TITLED_STORY}</div><div class=c2>{COMMENT_THREAD}</div>",
        f"<div>{TITLED_STORY}</div><h3>What readers say</h3><div>{COMMENT_THREAD}</div>",
        f"<article class='post comments-open'>{TITLED_STORY}</article><div id=disqus_thread><p>{COMMENT_TEXT}</div>",
        f"<header>Site</header><main><header><h1>Flood</h1></header>{STORY}</main>",
        f"<div class=post><div class=entry-header><h1>Flood</h1></div><div class=entry-content>{STORY}</div></div>",
        f"<article><h1 id=related-work><span id=Social_life>Flood</span></h1>{STORY}</article>",
        f"<div class=part><h1>Flood</h1><p>{FIRST_PARAGRAPH}</div><div class=part><p>{SECOND_PARAGRAPH}</div><div>{COOKIE_NOTICE}</div>",
        f"<section><h1>Flood</h1><p>{FIRST_PARAGRAPH}</section><section><p>{SECOND_PARAGRAPH}</section><div>{COOKIE_NOTICE}</div>",
    ],
)
def test_locates_article_by_title_when_class_and_id_hints_are_missing_or_misleading(
    page,
):
    assert html_to_main_text(page) == f"Flood\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"


def test_keeps_short_paragraph_between_article_sections():
    page = f"<p>Skip.<div class=text>{STORY}</div><p>No.<div class=text>{STORY}</div><p>Top."
    assert html_to_main_text(page).split("\n") == [
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
        "No.",
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
    ]


def test_keeps_all_article_blocks_regardless_of_length():
    page = f"""<article><header><h1>Flood &amp; ferry</h1></header><div><p><b>{FIRST_PARAGRAPH}<br><p>No.<p>No.</div>
        <h2>Next</h3><ul><li>one<li>t<i>w</i>o</ul><blockquote>  caf&eacute;\n\t&#x4e2d;&lt;p&gt; 1 < 2 </blockquote>
        <p>See <a href=x>this</a>.</article>"""
    expected_lines = [
        "Flood & ferry",
        FIRST_PARAGRAPH,
        "No.",
        "No.",
        "Next",
        "one",
        "two",
        "café 中<p> 1 < 2",
        "See this.",
    ]
    assert html_to_main_text(page).split("\n") == expected_lines


@pytest.mark.parametrize(
    "broken",
    ["<div>", "<a ", "<!--", '<p a="', "</b>", "<script>", "&#1", "<b><p>x", "<li>x"],
)
def test_parses_malformed_html_in_linear_time(broken):
    start = time.process_time()
    html_to_main_text(broken * 50_000 + "&#" + "9" * 5_000)
    assert time.process_time() - start < 10


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <a> </a> <div> </div> <h1> <li> <nav> <article> <form> x , < &".split()
        )
    )
)
def test_arbitrary_markup_yields_trimmed_non_empty_lines(fragments):
    text = html_to_main_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_returns_one_row_per_input_row(spark):
    pages = [
        None,
        "",
        f"<nav>{MENU}</nav>",
        "plain 🎬",
        "plain 🎬",
        f"<div>{STORY * 5_000}",
    ]
    rows = [
        {"page_id": None, "html": page, "text": "old", "n_chars": -1} for page in pages
    ]
    result = extract_main_text(
        frame(spark, rows, "page_id long, html string, text string, n_chars long")
    )
    long_text = "\n".join([FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 5_000)
    assert collect_sorted_rows(result) == [
        (None, text, len(text))
        for text in ["", "", "", long_text, "plain 🎬", "plain 🎬"]
    ]
