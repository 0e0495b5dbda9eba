import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kinroll.llm.html_blocks import parse_blocks
from kinroll.llm.main_text import (
    extract_main_text,
    find_candidate_repeats,
    build_suffix_array,
)
from tests.building import collect_sorted, make_df
from tests.llm.corpus import prose, add_conflicting_columns


def words(seed: int, count: int) -> str:
    return " ".join(prose(seed, count))


def extract(spark, pages, **options) -> list[str]:
    df = make_df(
        spark,
        "page_id long, url string, html string",
        ((n, *page) for n, page in enumerate(pages)),
    )
    return [
        text
        for _, text in collect_sorted(
            extract_main_text(add_conflicting_columns(df), **options), "page_id", "text"
        )
    ]


def make_non_semantic_page(page_id: int, article_id: int) -> tuple[str, str]:
    """Return the HTML of a page without semantic markup, and its expected article text."""
    title, first, second = (
        words(1000 + 3 * article_id + part, size)
        for part, size in enumerate((5, 40, 25))
    )
    html = (
        f'<div class="a">{words(1, 8)}</div><div class="b">{words(10 + page_id % 3, 12)}</div>'
        f'<div class="c"><h1>{title}</h1><p>{first}</p><div class="d">{words(2, 7)}</div><p>{second}</p></div>'
        f'<div class="e"><h3>{words(3, 2)}</h3><div class="f"><p>{words(5000 + page_id, 90)}</p></div></div>'
        f'<div class="g">{words(4, 10)} {page_id} {words(5, 6)}</div>'
    )
    return html, f"{title}\n\n{first}\n\n{second}"


@settings(max_examples=200)
@given(st.lists(st.integers(0, 2), max_size=40))
def test_suffix_array_sorts_all_suffixes(tokens):
    expected = sorted(range(len(tokens)), key=lambda start: tokens[start:])
    assert build_suffix_array(np.array(tokens, np.uint64)).tolist() == expected


@pytest.mark.parametrize("shard_bytes", [1 << 22, 60_000])
def test_extracts_article_using_only_repeats_when_a_third_of_pages_are_duplicates(
    spark, shard_bytes
):
    pages = [
        make_non_semantic_page(page_id, page_id if page_id % 3 else 0)
        for page_id in range(240)
    ]
    pages_with_urls = [
        (f"https://big.example.org/{n}", html) for n, (html, _) in enumerate(pages)
    ]
    assert extract(spark, pages_with_urls, shard_bytes=shard_bytes) == [
        text for _, text in pages
    ]


def test_templates_are_detected_per_host(spark):
    pages = [f"<p>{words(n, 30)}</p><p>{words(99, 10)}</p>" for n in range(3)]
    urls = [
        "http://one.example.org/a",
        "https://user@ONE.example.org?b",
        "http://two.example.org/a",
    ]
    assert extract(spark, zip(urls, pages)) == [
        words(0, 30),
        words(1, 30),
        f"{words(2, 30)}\n\n{words(99, 10)}",
    ]


def test_keeps_quotation_and_removes_sitewide_boilerplate_within_article(spark):
    articles = [[words(n, 30), words(77, 15)][: 1 + n % 2] for n in range(8)]
    pages = [
        "<article>"
        + "".join(f"<p>{part}" for part in [*parts, words(88, 9)])
        + "</article>"
        for parts in articles
    ]
    assert extract(spark, (("http://a.example.org/", page) for page in pages)) == [
        "\n\n".join(p) for p in articles
    ]


def test_uses_markup_for_single_page_host(spark):
    html = """<html><head><title>Tab</title><style>p{}</style><script>var t="</p>";</script></head>
    <body class="has-sidebar"><header>Site name</header><nav><a href="/">Home</a></nav>
    <div id="cookieNotice">Accept</div>
    <form><article><header><h1>A  <i>true</i>\ntitle</h1></header><!-- hidden --><p><b>Fish &amp;&#32;chips<br>today
    <p>Next <span class="ad">Buy</span>para<em>graph</em> &lt;b&gt;</p><div class="ad-slot">Buy</div><p hidden>No</p>
    <ul><li>One<li><a href="/two">Two</a></ul><form><label>Email</label></form>
    <section class="comments"><article><p>First!</p></article></section></article></form>
    <aside>More</aside><footer>&copy; Us</footer>"""
    expected = "A true title\n\nFish & chips today\n\nNext paragraph <b>\n\nOne\n\nTwo"
    assert extract(spark, [("http://alone.example.org/", html)]) == [expected]


def test_extracts_article_inside_layout_wrapper_despite_longer_comments(spark):
    article = [words(1, 4), words(2, 40), words(3, 30)]
    comments = "".join(f"<div><p>{words(10 + n, 35)}</p></div>" for n in range(6))
    html = f"""<title>{article[0]} | Us</title><form class="content-sidebar-wrap"><div>{words(4, 6)}</div>
    <div><h2>{article[0]}</h2><div class="x"><p>{article[1]}<p>{article[2]}</div></div><div>{comments}</div></form>"""
    assert extract(spark, [("http://alone.example.org/", html)]) == [
        "\n\n".join(article)
    ]


def test_handles_null_empty_and_malformed_pages(spark):
    long_text = words(1, 150_000)
    url = "http://a.example.org/"
    pages = {
        (None, "<p>no url"): "no url",
        (url, None): "",
        (url, ""): "",
        (url, "<nav>only a menu</nav>"): "",
        (url, "<div>" * 20_000 + long_text): long_text,
        ("not a url", "plain <![odd]> text <"): "plain text <",
    }
    assert extract(spark, pages) == list(pages.values())
    assert extract(spark, []) == []


def test_preserves_text_for_duplicate_rows_and_null_ids(spark):
    row = "http://a.example.org/", f"<p>{words(1, 20)}</p>"
    pages = make_df(
        spark, "page_id long, url string, html string", [(1, *row)] * 4 + [(None, *row)]
    )
    assert (
        collect_sorted(extract_main_text(pages), "page_id", "text")
        == [(None, words(1, 20))] + [(1, words(1, 20))] * 4
    )


@settings(max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <! <![ <p> </p> <li> <tr> <td> <svg> <div> </div> <a href> &# x".split()
        )
    )
)
def test_arbitrary_markup_yields_non_empty_whitespace_normalized_blocks(fragments):
    assert all(
        block.text == " ".join(block.text.split()) != ""
        for block in parse_blocks(" ".join(fragments))
    )


def test_candidates_exclude_repeats_frequent_in_few_shards_by_chance(spark):
    hosts = make_df(
        spark, "host long, n_pages long, shards long", [(1, 100_000, 500), (2, 40, 1)]
    )
    spurious_repeats = [(1, 100 + shard, 12) for shard in range(500)]
    section_repeats = [(1, 7, 200)] * 15
    shard_candidates = make_df(
        spark,
        "host long, repeat long, pages long",
        [*spurious_repeats, *section_repeats, (2, 8, 2)],
    )
    assert collect_sorted(find_candidate_repeats(shard_candidates, hosts, 0.05)) == [
        (1, 7),
        (2, 8),
    ]
