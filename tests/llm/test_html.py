"""Tests for HTML main text extraction.

All sites, articles and comments are synthetic, and some are deliberately malformed.
"""

import html
import re
from itertools import compress

import pytest

from tests.llm.support import PAGE_SCHEMA, prose, table, with_conflicting_columns
from tests.support.tables import to_sorted_tuples
from turnout.llm import jobs
from turnout.llm.html_outline import Outline
from turnout.llm.html_text import extract_main_text, main_content_mask

ARTICLE_HTML = "<h1>Title</h1><p>The story goes on for a good while.</p>"
ARTICLE_TEXT = "Title The story goes on for a good while."


def extract_text(markup: str) -> str:
    outline = Outline.of(markup)
    return " ".join(compress(outline.blocks, main_content_mask(outline)))


def make_non_semantic_page(body: str) -> str:
    return f"<div>Welcome to our site</div><div><p>{body}</p></div><div><b>All</b> rights</div>"


@pytest.mark.parametrize(
    "markup, expected",
    [
        ("", ""),
        ("\ufeffplain  text, 1 < 2 &amp", "plain text, 1 < 2 &"),
        ("<p>a&nbsp;&lt;b&gt; &#233;&#x1F600; &amp;amp;</p>", "a <b> é😀 &amp;"),
        (
            "<p>un<b>brok</b>en<br>line<p>next\n\t one</p>tail",
            "unbroken line next one tail",
        ),
        ("<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>", "a b c d e"),
        (
            '<title>t</title><style>p{}</style><p>a<script>x="</p>"</script>b<!-- <p>c -->',
            "ab",
        ),
        ("<p>a<![odd[ b ]]> c</i></div> d <a href='cut", "a c d"),
        (f"<p>a &#{'9' * 5000}; b", "a \ufffd b"),
        ("<pre><span class=comment># code</span></pre>", "# code"),
        ("<nav>menu only</nav>", ""),
    ],
    ids=range(10),
)
def test_converts_markup_to_text(markup, expected):
    assert extract_text(markup) == expected


@pytest.mark.parametrize(
    "layout",
    [
        "<header>Site</header><nav>Menu</nav>{}<aside>More</aside><footer>Legal</footer>",
        "<div>Anything</div><article>{}<div class=ad>Buy</div><form>Join</form></article><p>Else",
        "<article>{}<article>A reply</article></article><div id=comments><article>Me too</article>",
        "<div class=cookieNotice>Accept</div><div role=navigation>Up</div>{}<p hidden>Unseen</p>",
        "<body class=sidebar><div class='post has-comments'>{}<span class=ad><span>B</span>uy",
        "<form><div>Outside</div><main>{}<ul><li><a href=/a>Next</a></ul></main></form>",
        "<nav>Never closed<article>{}</article>",
        "<div class=x1><a href=/>Home</a></div><div class=x2>{}</div><div class=x3><p>Nice one!",
    ],
)
def test_removes_boilerplate_around_article(layout):
    assert extract_text(layout.format(ARTICLE_HTML)) == ARTICLE_TEXT


def test_long_and_deeply_nested_pages_are_not_truncated():
    assert extract_text("<div>a" * 30_000) == " ".join("a" * 30_000)
    assert extract_text(f"<p>{prose(0, 200_000)}") == prose(0, 200_000)


def test_removes_template_subtrees_per_host(large_spark):
    rows = [
        (n, f"http://Big.test/{n}", make_non_semantic_page(prose(n))) for n in range(40)
    ]
    rows += [(40, "http://small.test/", make_non_semantic_page("Only page"))]
    rows += [(n, None, make_non_semantic_page(prose(n))) for n in range(41, 45)]
    actual = to_sorted_tuples(
        extract_main_text(
            with_conflicting_columns(table(large_spark, PAGE_SCHEMA, rows))
        )
    )
    assert [row[2:] for row in actual[:40]] == [
        (prose(n), len(prose(n)), 29) for n in range(40)
    ]
    assert [row[2] for row in actual[40:]] == [
        f"Welcome to our site {body} All rights"
        for body in ["Only page", *map(prose, range(41, 45))]
    ]


def test_removes_rotating_ad_slot_including_rare_ads(spark):
    def make_page(page_id: int) -> str:
        advert = f"<div class=k1>Offer {page_id % 9 if page_id else 'of the day'}</div>"
        return f"{advert}<div class=k2>Part {page_id}</div><p>{prose(page_id)}</p>"

    rows = [(n, "http://a.test/", make_page(n)) for n in range(40)]
    actual = extract_main_text(table(spark, PAGE_SCHEMA, rows)).select(
        "page_id", "text"
    )
    assert to_sorted_tuples(actual) == [(n, f"Part {n} {prose(n)}") for n in range(40)]


def test_duplicate_articles_and_shared_paragraphs_are_not_treated_as_template(spark):
    def make_page(page_id: int) -> tuple[str, str]:
        body = (
            [prose(0)]
            if page_id < 20
            else [prose(page_id), *["Often quoted."] * (page_id % 2)]
        )
        paragraphs = "".join(f"<p>{text}</p>" for text in [*body, "Subscribe today!"])
        return (
            f"<div class=ad>{page_id}</div><article>{paragraphs}</article>",
            " ".join(body),
        )

    rows = [(n, "http://a.test/", make_page(n)[0]) for n in range(30)]
    actual = extract_main_text(table(spark, PAGE_SCHEMA, rows)).select(
        "page_id", "text"
    )
    assert to_sorted_tuples(actual) == [(n, make_page(n)[1]) for n in range(30)]


@pytest.mark.parametrize(
    "rows", [[], [(None, None, None), *[(1, "http://a.test/", "😀")] * 9]]
)
def test_handles_empty_input_nulls_and_duplicate_rows(spark, rows):
    expected = [
        (page_id, url, text or "", len(text or ""), 0) for page_id, url, text in rows
    ]
    assert (
        to_sorted_tuples(extract_main_text(table(spark, PAGE_SCHEMA, rows))) == expected
    )


def test_job_extracts_article_text(spark, sample_corpus, sample_pages):
    def extract_article(markup: str) -> str:
        inner_html = re.sub(
            "</?b>", "", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    actual = jobs.main_text_extraction(spark, sample_corpus).select("page_id", "text")
    expected = {page["page_id"]: extract_article(page["html"]) for page in sample_pages}
    assert dict(actual.collect()) == expected
