"""Test main text extraction on synthetic HTML pages."""

import html
import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from counterfoil.llm import queries
from counterfoil.llm.extraction import extract_main_text
from counterfoil.llm.markup import parse_page
from tests.llm.support import make_df, generate_text

SCHEMA = "page_id long, url string, html string"

HTML_WITH_BOILERPLATE = """<html><head><title>Site</title><script>var end = "</p>";</script></head><body>
<header><h1>Site name</h1></header><nav><a href="/">Home</a></nav>
<div id="cookieNotice">We use cookies.</div>
<div class="page has-sidebar"><article>
  <header><h1>Caf&eacute; &amp; tea</h1><span>By someone</span></header>
  <p>First   <b>bold</b>ly
  said.<p>With a <a href="x">link</a>.<br>Next&#33;
  <div class="ad-slot">Buy now</div><form><label>Mail</label>Sign up</form>
  <ul><li>One<li>Two</ul><p hidden>Unseen</p><!-- remark -->
  <div><a href="1">Other story</a> <a href="2">Another</a></div>
  <section class="comments"><p>A very long remark of a reader, longer than all else.</p></section>
</article><aside>Elsewhere</aside></div><footer>Imprint</footer>"""


def test_extracts_main_text_from_standalone_pages(spark):
    cases = {
        HTML_WITH_BOILERPLATE: "Café & tea\nFirst boldly said.\nWith a link.\nNext!\nOne\nTwo",
        None: "",
        "": "",
        "just text": "just text",
        "<P title='a>b'>1 < 2<svg/> &#" + "9" * 5000 + "<!-- cut off": "1 < 2 \ufffd",
        "<nav>only a menu</nav>": "",
        "<form><div class='content'>Wrapped</div><p>Search</p></form>": "Wrapped",
        "<div>" * 5000 + "deep": "deep",
        "<article>" + "<p>long" * 50_000: "\n".join(["long"] * 50_000),
    }
    rows = [(id_, None, page) for id_, page in enumerate(cases)]
    result_df = extract_main_text(
        make_df(spark, [*rows, rows[-1], (None, "u", "x")], SCHEMA)
    )
    expected = list(cases.values())
    assert [row.text for row in result_df.orderBy("page_id").collect()] == [
        *expected,
        expected[-1],
    ]


def test_host_consensus_overrides_page_path_and_removes_boilerplate(spark):
    rng = random.Random(7)

    def make_page(page_id, article, aside):
        return (
            f"<div class='q'><div class='k item-{page_id}'><p>{article}</p>"
            f"<div class='z'>All opinions are our own.</div></div>"
            f"<div class='m'><p>{aside}</p></div></div>"
        )

    articles = [generate_text(rng, 200) for _ in range(6)] + ["A short note."]
    asides = [generate_text(rng, 30) for _ in articles]
    rows = [
        (
            id_,
            f"https://{'WWW.' * (id_ % 2)}one.example:80/{id_}",
            make_page(id_, *texts),
        )
        for id_, texts in enumerate(zip(articles, asides))
    ]
    rows.append((7, "https://lonely.example/", rows[6][2]))
    actual = (
        extract_main_text(make_df(spark, rows, SCHEMA)).orderBy("page_id").collect()
    )
    assert [row.text for row in actual] == [*articles, asides[6]]
    assert [row.by_consensus for row in actual] == [True] * 7 + [False]
    assert actual[6].path == "body>div.q>div.item-0.k"


def test_host_consensus_is_computed_per_layout(spark):
    rng = random.Random(12)
    articles = [
        generate_text(rng, n_words) for _ in range(40) for n_words in (200, 200, 200, 3)
    ]
    pages = [
        f"<div class='{'k' * (id_ // 4 + 1)}'>{article}</div><div class='m'>{generate_text(rng, 30)}</div>"
        for id_, article in enumerate(articles)
    ]
    rows = [(id_, "https://one.example/", page) for id_, page in enumerate(pages)]
    actual = extract_main_text(make_df(spark, rows, SCHEMA)).collect()
    assert sum(row.text == articles[row.page_id] for row in actual) == len(articles)
    assert [row.by_consensus for row in actual] == [True] * len(articles)


def test_removes_all_host_boilerplate_blocks(spark):
    rng = random.Random(13)
    articles = [generate_text(rng, 200) for _ in range(4)]
    boilerplate = "".join(
        f"<div class='{'z' * n}'>Standing line {n}</div>" for n in range(1, 41)
    )
    rows = [
        (
            id_,
            "https://one.example/",
            f"<article><p>{article}</p>{boilerplate}</article>",
        )
        for id_, article in enumerate(articles)
    ]
    actual = (
        extract_main_text(make_df(spark, rows, SCHEMA)).orderBy("page_id").collect()
    )
    assert actual[0].text.count("Standing line") == 0
    assert [row.text for row in actual] == articles


def test_pages_with_duplicate_ids_keep_their_own_paths(spark):
    rng = random.Random(14)
    articles = [generate_text(rng, 200) for _ in range(4)] + ["A short note.", ""]
    pages = [f"<div class='k'>{article}</div>" for article in articles]
    pages[4:] = [
        f"<div class='m'>{generate_text(rng, 30)}</div>{page}" for page in pages[4:]
    ]
    rows = [(1, "https://one.example/", page) for page in pages * 20]
    actual = extract_main_text(make_df(spark, rows, SCHEMA)).collect()
    assert sorted(row.text for row in actual) == sorted(articles * 20)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            re.findall(r"<[^>]*>|\w+", HTML_WITH_BOILERPLATE) + [*"<>![&#;", "<![x"]
        )
    )
)
def test_parses_arbitrary_markup(fragments):
    assert all(
        block.text == block.text.strip() != ""
        for block in parse_page("".join(fragments)).blocks
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(make_df(spark, [], SCHEMA)).collect() == []


def test_main_text_query_matches_reference_on_sample_data(spark, sample_dir):
    def extract_article(page):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    pages = spark.read.parquet(f"{sample_dir}/pages.parquet").collect()
    expected = [
        (row.page_id, row.url, text := extract_article(row.html), len(text))
        for row in pages
    ]
    actual = queries.main_text(spark, sample_dir).collect()
    assert sorted(row[:4] for row in actual) == sorted(expected)
