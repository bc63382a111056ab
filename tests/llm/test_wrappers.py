"""Tests for main-text extraction. All pages, including their ads and reader comments, are synthetic."""

import html
import re

import pytest

from rinkledger.llm import jobs
from rinkledger.llm.dom import TreeMatcher, parse
from rinkledger.llm.wrappers import extract_main_text
from tests.llm.corpus import (
    collect_by_id,
    generate_words,
    read_sample_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def pages(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )


def article(number):
    return [
        generate_text(5, f"title{number}"),
        *(generate_text(30, f"{number}/{i}") for i in range(1 + number % 7)),
    ]


def wrap_texts(texts, prefix="<p>", suffix="</p>"):
    return "".join(prefix + text + suffix for text in texts)


def make_comments(number):
    return [generate_text(12, f"comment{number}/{i}") for i in range(number % 4)]


def unnamed_divs(number, title, *body):
    """Build a page whose long first block can only be identified as boilerplate by comparing pages."""
    optional_banner = "<div><ul><li>Sale today</li></ul></div>" * (number % 2)
    return (
        f"<div><p>{generate_text(900, 'legal')}</p></div>{optional_banner}"
        f"<div><div><h2>{title}</h2>{wrap_texts(body)}<p>Thanks for reading.</p></div>"
        f"<div><div>{wrap_texts(make_comments(number))}</div></div></div><div>{generate_text(20, number % 2)}</div>"
    )


def semantic_tags(number, title, *body):
    return (
        "<header><h1>Site</h1></header><nav><a href=/>Home</a></nav><div class=sidebar-layout><article>"
        f"<header><h1>{title}</h1><p>Posted on day {number}</p></header>{wrap_texts(body[:1])}"
        f"<div class='ad-slot-{number}'>{generate_text(9, number)}</div>{wrap_texts(body[1:], '<section><p>', '</section>')}"
        f"<section id=comments>{wrap_texts(make_comments(number) * 9, '<article><p>', '</article>')}</section>"
        f"<form><p>Reply<button>Send</button></form></article></div><aside>{generate_text(400, -number)}</aside>"
    )


def named_divs(number, title, *body):
    return (
        f"<form><div class='page has-sidebar'><div class=cookieNotice>We use cookies {number}</div>"
        f"<div class=post-header><h1>{title}</h1></div><div class='post post-{number}'>"
        f"{wrap_texts(body, '<div class=para>', '</div>')}<div class=x1>{generate_text(8, number % 2)}</div></div>"
        f"<div class=x2>{wrap_texts(make_comments(number))}</div></div></form>"
    )


def table_layout(number, title, *body):
    links = wrap_texts(
        [generate_text(40, f"link{number}/{i}") for i in range(9)],
        "<a href=/x>",
        "</a><br>",
    )
    return f"<table><tr><td colspan=2>Welcome<tr><td>{links}<td><h1>{title}</h1>{wrap_texts(body, '<p>', '')}</table>Bye"


def numbered_divs(number, title, *body):
    texts = [
        generate_text(15, -number),
        "<br><br>".join([title, *body]),
        wrap_texts(make_comments(number)),
    ]
    return "".join(
        f"<div class=c{index}>{text}</div>" for index, text in enumerate(texts)
    )


def text_in_parts(number, title, lead, *body):
    links = wrap_texts(generate_words(3, number), "<li><a href=/x>", "</a>")
    return (
        f"<div class=story><h1>{title}</h1><div class=lead>{lead}</div><div class=part>{wrap_texts(body[:3])}</div>"
        f"<ul>{links}</ul><div class=part>{wrap_texts(body[3:])}</div></div><div class=z>{wrap_texts(make_comments(number))}</div>"
    )


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<p>a <b>b</b>c\n &amp;&nbsp;&#233;&lt;p&gt;<p>d<br>e",
            ["a bc & é<p>", "d", "e"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><STYLE>p{}</STYLE>a<!-- <p>b -->c',
            ["ac"],
        ),
        (
            "<p title='a>b'>1 < 2</i></div> <span hidden>x<span>y</span>z</span>3",
            ["1 < 2", "3"],
        ),
        ("<h1>a</h2>b<p>c<a href='x", ["a", "b", "c"]),
        ("<div>" * 5000 + "deep", ["deep"]),
    ],
    ids=["references", "scripts", "stray tags", "cut off", "deep"],
)
def test_parsed_text_blocks_match_browser_rendering(markup, blocks):
    assert [block.text for block in parse(markup)[1]] == blocks


def test_tree_matching_preserves_order_and_prefers_larger_subtree():
    left = parse("<nav></nav><div><table></table><form></form></div><footer></footer>")[
        0
    ].shape
    right = parse(
        "<footer></footer><div></div><div><form></form></div><footer></footer><nav></nav>"
    )[0].shape
    assert TreeMatcher().match(left, right) == (4, {1: 2, 2: 3})


def test_extracts_articles_from_different_layouts(spark, as_if_large):
    layouts = [
        unnamed_divs,
        semantic_tags,
        named_divs,
        table_layout,
        numbered_divs,
        text_in_parts,
    ]
    page_layouts = {n: layouts[n // 20] for n in range(20 * len(layouts))}
    rows = [
        (n, f"https://{layout.__name__}.example/{n}", layout(n, *article(n)))
        for n, layout in page_layouts.items()
    ]
    texts = collect_by_id(extract_main_text(pages(spark, rows)), "text", "page_id")
    for page_id, layout in page_layouts.items():
        assert texts[page_id].split("\n") == article(page_id), layout.__name__


def test_article_duplicated_within_host_is_not_treated_as_boilerplate(spark):
    rows = [
        (n, f"http://copies.example/{n}", semantic_tags(n, *article(3)))
        for n in range(30)
    ]
    assert set(
        collect_by_id(extract_main_text(pages(spark, rows)), "text", "page_id").values()
    ) == {"\n".join(article(3))}


def count_extraction_errors(spark, html_pages, expected_articles):
    """Count the pages whose extracted text differs from the expected article. All pages share one host."""
    rows = [
        (n, f"http://host.example/{n}", markup) for n, markup in enumerate(html_pages)
    ]
    texts = collect_by_id(extract_main_text(pages(spark, rows)), "text", "page_id")
    return sum(
        texts[n].split("\n") != lines for n, lines in enumerate(expected_articles)
    )


def make_duplicate_heavy_articles():
    """Return 900 duplicates of a two-paragraph article and 100 unique five-paragraph articles."""
    specs = [("copy", 2)] * 900 + [(n, 5) for n in range(100)]
    return [
        [
            generate_text(5, f"title{n}"),
            *(generate_text(30, f"{n}/{i}") for i in range(size)),
        ]
        for n, size in specs
    ]


@pytest.mark.parametrize(
    "advert", ["<div class=ad>{}</div>", "<div>{}</div>"], ids=["marked", "unmarked"]
)
def test_duplicates_dominating_a_host_count_as_one_article(spark, advert):
    articles = make_duplicate_heavy_articles()
    html_pages = [
        f"{advert.format(generate_text(9, n))}<article><h1>{title}</h1>{wrap_texts(body)}{'<p>Thanks.' * (n >= 900)}</article>"
        for n, (title, *body) in enumerate(articles)
    ]
    assert count_extraction_errors(spark, html_pages, articles) == 0


def test_preserves_text_of_near_duplicate_articles(spark):
    articles = [
        [*texts, generate_text(15, n)]
        for n, texts in enumerate(make_duplicate_heavy_articles())
    ]
    html_pages = [
        f"<article><h1>{title}</h1>{wrap_texts(body)}</article>"
        for title, *body in articles
    ]
    assert count_extraction_errors(spark, html_pages, articles) == 0


@pytest.mark.parametrize("n_articles", [40, 400])
def test_preserves_low_frequency_subheadings_regardless_of_crawl_size(
    spark, n_articles
):
    articles = [
        [generate_text(3, f"heading{n % 25}"), *article(n)] for n in range(n_articles)
    ]
    html_pages = [
        f"<article><h2>{heading}</h2>{wrap_texts(body)}</article>"
        for heading, *body in articles
    ]
    assert count_extraction_errors(spark, html_pages, articles) == 0


def test_preserves_unique_text_in_rotating_boilerplate_slot(spark):
    notes = [generate_text(8, n % 2 if n else "unique") for n in range(60)]
    html_pages = [
        f"<article>{wrap_texts(article(n))}<h3>{note}</h3></article>"
        for n, note in enumerate(notes)
    ]
    assert (
        count_extraction_errors(
            spark, html_pages, [[*article(0), notes[0]], *map(article, range(1, 60))]
        )
        == 0
    )


def test_extracts_text_from_edge_case_rows(spark):
    long_article = [generate_text(10, seed) for seed in range(20_000)]
    rows = [
        (None, "http://a.example", "<p>no id"),
        (1, "http://a.example/1", None),
        (2, "http://a.example/2", ""),
    ]
    rows += [
        (3, None, "<nav>menu</nav>no address"),
        *[(4, "http://B.example:80/", "twice")] * 2,
    ]
    rows += [
        (5, "", "<footer>only furniture"),
        (6, "http://c.example", wrap_texts(long_article, "<div>", "</div>")),
    ]
    assert collect_sorted_rows(
        extract_main_text(pages(spark, rows)), "page_id", "text"
    ) == [
        (None, "no id"),
        (1, ""),
        (2, ""),
        (3, "no address"),
        (4, "twice"),
        (4, "twice"),
        (5, ""),
        (6, "\n".join(long_article)),
    ]


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(pages(spark, [])).collect() == []


@pytest.mark.parametrize("tables", ["sample_dir", "large_sample_dir"])
def test_page_texts_job_extracts_article_element_text(spark, request, tables):
    def build_expected_row(page):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        return page["page_id"], page["url"], text, len(text)

    data_dir = request.getfixturevalue(tables)
    assert collect_sorted_rows(jobs.page_texts(spark, data_dir)) == sorted(
        map(build_expected_row, read_sample_rows(data_dir, "pages"))
    )
