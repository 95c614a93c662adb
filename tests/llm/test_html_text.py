"""Tests for main text extraction on synthetic HTML pages, with and without semantic markup."""

import html
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tagtide.llm import jobs
from tagtide.llm.html_text import BlockRules, extract_main_text
from tests.llm.corpus import prose, rows_of
from tests.rows import make_df

ONE, TWO, OTHER = (" ".join(prose(seed, 60).split()) for seed in (1, 2, 3))
NAV_LINKS_HTML = "<ul><li><a href=/>Home</a><li><a href=/a>About</a></ul>"
SPAM_KEYWORDS = (
    "cheap flights hotels casino bonus loans insurance phones watches shoes bags deals"
)
PAGES_SCHEMA = "page_id long, url string, html string, text int, n_chars string"

main_text = BlockRules().main_text


def test_short_blocks_without_markup_are_classified_by_context():
    page = (
        f"<div>Site name</div>{NAV_LINKS_HTML}<div>Log in</div><h2>Title</h2><div>{ONE}</div>"
        f"<div>Short one.</div><div>{TWO}</div><div>{SPAM_KEYWORDS}</div><div>Top</div>{NAV_LINKS_HTML}<p>© 2024"
    )
    assert main_text(page).split("\n") == ["Title", ONE, "Short one.", TWO]


def test_borderline_block_requires_adjacent_content_block():
    borderline_text = ONE[:120].strip()
    page = f"<div>{borderline_text}</div>{NAV_LINKS_HTML}<p>{TWO}<p>{borderline_text}"
    assert main_text(page).split("\n") == [TWO, borderline_text]


@pytest.mark.parametrize(
    "furniture",
    [
        "<nav>{}</nav>",
        "<header><p>{}</p></header>",
        "<footer><p>{}</footer>",
        "<aside><article>{}</article></aside>",
        "<div class='box sidebar-left'><div>x</div>{}</div>",
        "<div id=cookieNotice>{}</div>",
        "<p class=ad>{}",
        "<form><label>{}</label><input></form>",
        "<section id=comments><article><p>{}</p></article></section>",
        "<div role=navigation>{}</div>",
        "<div hidden>{}</div>",
        "<script>var a = '</p>{}';</script>",
        "<style>/* {} */</style>",
        "<!-- <p>{}</p> -->",
    ],
)
@pytest.mark.parametrize("wrapper", ["article", "div"])
def test_removes_boilerplate_containing_prose(furniture, wrapper):
    boilerplate = furniture.format(OTHER)
    body = f"<p>{ONE}</p>{boilerplate}<p>Yes.<p>{TWO}"
    page = f"{boilerplate}<{wrapper} class=has-sidebar>{body}</{wrapper}>{boilerplate}"
    assert main_text(page).split("\n") == [ONE, "Yes.", TWO]


def test_article_keeps_non_prose_blocks_and_drops_link_lists():
    page = (
        f"<p>{OTHER}</p><article><header><h1><a href=/>Title</a></h1>By me</header><p>{SPAM_KEYWORDS}"
        f"<p>中文 <a href=/x>link</a> and more<h3>More</h3>{NAV_LINKS_HTML}</article>"
    )
    assert main_text(page).split("\n") == ["Title", SPAM_KEYWORDS, "中文 link and more"]


@pytest.mark.parametrize(
    "wrapper", ["form", "div class=sidebar-layout", "div id=nav-and-content"]
)
@pytest.mark.parametrize("inner", ["article", "div"])
def test_full_page_wrapper_is_not_boilerplate(wrapper, inner):
    body = f"<{inner}><h1>Title</h1><p>{ONE}</p><p class=ad>{OTHER}</p><p>{TWO}</p></{inner}>"
    page = (
        f"<p>Skip to content</p><{wrapper}>{NAV_LINKS_HTML}{body}<aside>{OTHER}</aside>"
    )
    assert main_text(page).split("\n") == ["Title", ONE, TWO]


def test_short_or_missing_article_does_not_fall_back_to_boilerplate():
    assert (
        main_text(f"<div class=banner><h1>Site</h1><p>{OTHER}</div><article>Yes.")
        == "Yes."
    )
    assert main_text(f"<h1>Gone</h1><section id=comments><article><p>{OTHER}") == ""


@pytest.mark.parametrize(
    ("wrapper", "heading"),
    [("div", "Comments"), ("main", "12 Replies"), ("main", "One thought on “Title”")],
)
def test_detects_comments_without_markup_by_heading(wrapper, heading):
    comments = f"<h2>{heading}</h2><h3>Kim wrote</h3><p>{OTHER}"
    page = f"<{wrapper}><h1>Title</h1><p>{ONE}{comments}<h2>Appendix</h2><p>{TWO}"
    assert main_text(page).split("\n") == ["Title", ONE, "Appendix", TWO]


def test_removes_legal_notices_without_markup_only_outside_articles():
    notice = f"We use cookies to {OTHER[:250].strip()}"
    assert main_text(f"<div>{notice}</div><p>{ONE}<p>© 2024 {OTHER[:90]}") == ONE
    assert main_text(f"<article><h2>Comments</h2><p>{notice}") == f"Comments\n{notice}"


def test_decodes_entities_and_normalizes_whitespace():
    page = "<main><p> a&amp;b &lt;p&gt;\n\t&#233;&#x1F600;<br>c<b>d</b> <i>e</i>&amp;amp; </p><p> "
    assert main_text(page) == "a&b <p> é😀 cd e&amp;"


HTML_FRAGMENTS = [
    *"<>/&#;=\"' x",
    "<![",
    "<!--",
    "<p",
    "</",
    "<a href",
    "<main>",
    "<script>",
]
HTML_FRAGMENTS += ["&#9999999999;", ONE]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=30).map("".join))
def test_malformed_html_produces_trimmed_blocks(page):
    assert all(line == " ".join(line.split()) for line in main_text(page).split("\n"))


def test_handles_edge_case_pages(spark):
    long_page = "<div>" * 5000 + f"<p>{ONE}" * 3000 + f"<p>&#{'9' * 5000}; {ONE}"
    long_text = "\n".join([*[ONE] * 3000, f"� {ONE}"])
    cases = [
        (1, "u", None, ""),
        (2, None, "", ""),
        (None, "u", NAV_LINKS_HTML, ""),
        (3, "u", ONE, ONE),
    ]
    cases += [cases[-1], (4, "u", long_page, long_text)]
    pages_df = make_df(spark, PAGES_SCHEMA, [(*case[:3], 0, "x") for case in cases])
    expected = Counter(
        (page_id, url, text, len(text)) for page_id, url, _, text in cases
    )
    assert rows_of(extract_main_text(pages_df), "*") == expected
    assert extract_main_text(make_df(spark, PAGES_SCHEMA, [])).collect() == []


def test_job_extracts_article_from_every_page(spark, sample_dir):
    expected = Counter()
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        expected[page["page_id"], "\n".join(filter(None, blocks))] += 1
    assert rows_of(jobs.page_texts(spark, sample_dir), "page_id", "text") == expected
