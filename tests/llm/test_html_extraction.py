import re
import time
from html import unescape

import pytest
from hypothesis import given
from hypothesis import strategies as st

from clicktide.llm import queries
from clicktide.llm.html_extraction import extract_main_text, with_main_text
from clicktide.runtime import create_small_dataframe
from tests.llm.corpus import random_text, collect_dicts, with_clashing_columns
from tests.support import assert_rows, get_physical_plan, tables_at

# Building blocks for synthetic test pages.
ONE, TWO, THREE = (
    f"{random_text(20, seed)}, {random_text(15, -seed)}." for seed in (1, 2, 3)
)
BODY = f"<h1>Title</h1><p>{ONE}</p><p>Short.</p><h2 id='related-work'>More</h2><ul><li>{TWO}<li>x</ul><p>{THREE}"
ARTICLE = f"Title {ONE} Short. More {TWO} x {THREE}"
FILLER_PARAGRAPHS = "".join(
    f"<p>{random_text(30, seed)}, {random_text(9, seed)}, too.</p>"
    for seed in range(10, 22)
)
LINKS = "".join(
    f"<li><a href='/{seed}'>{random_text(6, seed)}</a></li>" for seed in range(30, 60)
)
MARKUP_FRAGMENTS = (
    "<|>|</|/|<p>|</p>|<a href>|</a>|<li>|<td>|<h1>|<svg>|<main>|<nav>|<form>|<!--|=|'|x|"
    "<b>|</b>|<div>|</div>|<math>|</math>|</svg>|<article>|<script>|</script>|-->|<h2>Comments"
).split("|")
ADVERSARIAL_FRAGMENTS = [
    "<div>x",
    "<b>x</i>",
    "<a href='",
    "<!--",
    "<p>x, y</p>",
    "<",
    "<p class=1111",
    "<b><div>x</b>",
    "<script><!--<script></script>",
    "<div><h2>Comments</h2>",
    "&#000",
]

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><article>{BODY}</article><aside>{FILLER_PARAGRAPHS}</aside>",
    "named": f"<div id=top-menu>{LINKS}</div><div class=postBody>{BODY}</div><div class='sidebar'>{FILLER_PARAGRAPHS}</div>",
    "unnamed": f"<div><ul>{LINKS}</ul></div><div class=x7ad3>{BODY}</div><div>All rights reserved</div>",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{BODY}<tr><td>All rights reserved</table>",
    "comments": f"<main><article>{BODY}</article><section id=comments><article>{FILLER_PARAGRAPHS}</article></section></main>",
    "comments inside": f"<article>{BODY}<div class=comment-list>{FILLER_PARAGRAPHS}</div></article>",
    "nested comments": f"<article>{BODY}<section><article>{FILLER_PARAGRAPHS}<article>Me too</article></article></section>",
    "nested article": f"<article><article>{BODY}</article></article>",
    "headed comments": f"<div><div>{BODY}</div><div><h3>12 Comments</h3><div>{FILLER_PARAGRAPHS}</div></div></div>",
    "trailing comments": f"<main>{BODY}<h2>Comments (12)</h2>{FILLER_PARAGRAPHS}<h2>Leave a Reply</h2><p>Be kind.</main>",
    "open for comments": f"<article class='post comments-open'>{BODY}</article><div class=comments>{FILLER_PARAGRAPHS}</div>",
    "typed comments": f"<article>{BODY}<div itemscope itemtype='https://schema.org/Comment'>{FILLER_PARAGRAPHS}</div>",
    "labelled comments": f"<main aria-label='Social news'>{BODY}<section aria-label=Comments>{FILLER_PARAGRAPHS}</section>",
    "advert slots": f"<article>{BODY}<div aria-label=Advertisement>Buy</div><div data-ad-slot=12>Buy</div>",
    "teaser": f"<div>{BODY}</div><div><article><h3><a href=/next>The next story</a></h3><p>Read on.</article></div>",
    "link left open": f"<div><a href=/>Home <a href=/about>About</a><div>{BODY}</div></div>",
    "menu left open": f"<nav><ul>{LINKS}</ul><article>{BODY}</article><footer>All rights reserved</footer>",
    "header left open": f"<header><p>Site</p><article>{BODY}</article><aside>{FILLER_PARAGRAPHS}</aside>",
    "bold ended in the article": f"<b>Site<article>{BODY.replace('Short.', 'Sh</b>ort.')}</article>",
    "span ended in the sidebar": f"<div><span><aside></span>{FILLER_PARAGRAPHS}</aside></div><div>{BODY}</div>",
    "link ended in the article": f"<div><a href=/>Home<div></a>{BODY}</div></div>",
    "script that writes one": f"<article>{BODY}<script><!-- write('<script>a</script>'); b() //--></script>",
    "script with a slash": f"<article><script src=/code/>s = 1</script><script src='/code'/>{BODY}",
    "form around all": f"<form><div class=menu>{LINKS}</div><div>{BODY}</div></form>",
    "misnamed wrapper": f"<div class='page sidebar-left'><div>{BODY}</div><div class=sidebar>{FILLER_PARAGRAPHS}</div></div>",
    "wrapper below a logo": f"<div><h1>Site</h1></div><div class=content-sidebar-wrap><div class=entry>{BODY}</div>",
    "misnamed article": f"<article class='post share-enabled'>{BODY}</article><div id=comments>{FILLER_PARAGRAPHS}</div>",
    "form around content": f"<form><div id=content>{BODY.replace('h1>', 'h2>')}</div></form>",
    "described wrapper": f"<body class=comments-open><div class='has-sidebar tag-social'>{BODY}</div>",
    "no container": f"<div class=cookie-notice>{FILLER_PARAGRAPHS}</div>{BODY}<form><p>Sign up, please</p></form>",
    "own header": f"<article><header><h1>Title</h1><p>By me</p></header>{BODY[14:]}<footer>Tags</footer></article>",
    "siblings": f"<h1>Title</h1><div><p>{ONE}<p>Short.</div><div>{LINKS}</div><div><h2>More</h2><p>{TWO} x<p>{THREE}",
    "sections": f"<article><h1>Title</h1><section><p>{ONE}<p>Short.</section><div>More {TWO}<br>x</div>{THREE}",
    "interrupted": "<article>"
    + BODY.replace(
        "Short.",
        "Sh<span class=ad>Buy</span><b>ort</b>.<button>Like</button></p><div class=ad>Buy</div>",
    )
    + f"<div hidden>Secret</div><p style='display: none'>Secret</p><ul>{LINKS}</ul><svg><text>Icon</text></svg>",
    "code": f"<title>T</title><style>p{{}}</style><SCRIPT>s = '</p><p>{ONE}'</SCRIPT><!-- <p>{TWO} -->{BODY}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert (
        extract_main_text(
            f"<!DOCTYPE html><html><head><meta charset=utf-8></head><body>{LAYOUTS[layout]}"
        )
        == ARTICLE
    )


@pytest.mark.parametrize(
    "html, text",
    [
        (
            "<p>a &amp;lt; b &#233;&#x1F600; &copy 1 < 2 &am</p>",
            "a &lt; b é\U0001f600 © 1 < 2 &am",
        ),
        ("<p> a\n\t b<br>c&nbsp;d </p><p>e<i>f</i></p>", "a b c d ef"),
        ("<p title='1 > 0'>a</b></div><p><b>b<p>c<img src='cut off", "a b c"),
        ("<pre>x = 1 <span class=comment># one</span></pre>", "x = 1 # one"),
        (
            "<article><p>See <a href=/a>this</a> and <a href=/b>that</a>.</article>",
            "See this and that.",
        ),
        (
            "<div>a</p>b <math><mi>x</mi><mn>2</mn></math>, <ruby><rb>c</rb></ruby>d</div>",
            "a b x2, cd",
        ),
        ("just text", "just text"),
        pytest.param(
            f"<p>&#{'0' * 5000}65; &#{'1' * 5000}; &#0;",
            "A \ufffd \ufffd",
            id="long references",
        ),
        ("<script>a = '<!--'</script>b<script>c = '<script>'</script>d", "bd"),
        (f"<nav>{LINKS}</nav><footer>All rights reserved</footer>", ""),
        (f"<ul>{LINKS}</ul>", ""),
        ("<script>never closed <p>text", ""),
    ],
)
def test_decodes_entities_and_normalizes_whitespace(html, text):
    assert extract_main_text(html) == text


def test_keeps_article_section_titled_comments():
    page = f"<article><h1>Comments</h1><p>{ONE}<h2>Comments</h2><p>{TWO}<h2>Strings</h2><p>{THREE}</article>"
    assert extract_main_text(page) == f"Comments {ONE} Comments {TWO} Strings {THREE}"


def test_content_score_rewards_commas_and_penalizes_links():
    def make_page(first, second):
        return f"<div><div><p>{first}</p></div>.</div><div><div><p>{second}</p></div>.</div>"

    plain = random_text(30, 1)
    with_commas = random_text(30, 2).replace(" ", ", ")
    assert extract_main_text(make_page(plain, with_commas)) == with_commas
    assert extract_main_text(make_page(plain, plain.upper())) == plain
    assert (
        extract_main_text(make_page(f"<a href=/>{plain.upper()}</a>", plain)) == plain
    )


@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS)))
def test_arbitrary_markup_yields_normalized_text(fragments):
    text = extract_main_text("".join(fragments))
    assert text == " ".join(text.split())


@pytest.mark.parametrize("piece", ADVERSARIAL_FRAGMENTS)
def test_parses_adversarial_pages_in_linear_time(piece):
    start_time = time.process_time()
    extract_main_text(piece * 50_000)
    assert time.process_time() - start_time < 5


def test_extracts_full_text_for_every_row_without_shuffle(spark):
    long_text = random_text(300_000, "long")
    pages = [
        (1, None, None),
        (None, "u", ""),
        *[(3, "u", "<p>\U0001f600")] * 2,
        (4, "u", f"<p>{long_text}"),
    ]
    pages_df = create_small_dataframe(
        spark,
        [(*page, 0) for page in pages],
        "page_id long, url string, html string, TEXT int",
    )
    extracted_df = with_main_text(with_clashing_columns(pages_df))
    expected = [
        (1, ""),
        (None, ""),
        (3, "\U0001f600"),
        (3, "\U0001f600"),
        (4, long_text),
    ]
    assert_rows(
        extracted_df["page_id", "text", "n_chars", "row"],
        [(*row, len(row[1]), "mine") for row in expected],
    )
    assert "Exchange" not in get_physical_plan(extracted_df)
    assert collect_dicts(with_main_text(pages_df.limit(0))) == []


def test_sample_page_text_matches_article_element(spark):
    def extract_article_text(html):
        inner_html = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        return " ".join(unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    data_dir = tables_at("sf0.01")
    pages = collect_dicts(spark.read.parquet(f"{data_dir}/pages.parquet"))
    expected = [(page["page_id"], extract_article_text(page["html"])) for page in pages]
    assert_rows(
        queries.page_main_text(spark, data_dir).select("page_id", "text"), expected
    )
