"""Tests for main text extraction. All HTML pages, including malformed ones, are synthetic."""

import html
import re
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from subtally.llm.main_text import ParsedPage, extract_main_text
from subtally.llm.queries import page_texts
from tests.llm.support import collect_by_id, generate_text, with_conflicting_columns
from tests.support import read_tables, collect_rows, sorted_rows

MENU_HTML = (
    "<ul>" + "".join(f"<li><a href='/{n}'>Section {n}</a>" for n in range(5)) + "</ul>"
)

LAYOUTS = {
    "semantic": """<!DOCTYPE html><title>{noise}</title><header><h1>Site</h1></header>
        <nav>{menu}</nav>
        <main><article><header><h1>{title}</h1></header>{story}<aside>{noise}</aside>
        <footer>{noise}</footer></article><section id="comments"><article>{long}</article></section>
        </main><footer>{noise}""",
    "classes": """<body class="has-sidebar"><div id=cookieNotice>{noise}</div>
        <div class="wrap">{menu}
        <div class="post post-{n}"><h2>{title}</h2><div class="post-body">{story}
        <div class="ad-slot">{noise}</div></div></div><div class="sidebar">{long}</div></div>""",
    "tables": """<TABLE><TR><TD>{menu}<TD><H1>{title}</H1>{story}
        <TR><TD class=footer>{noise}</TABLE>""",
    "one_form": """<form action="/"><div role="navigation">{noise}</div><div class="text">
        <h1>{title}</h1>{story}</div><select><option>{noise}</select></form>""",
    "numbered": """<div class=c1>{noise}</div><main><div class=c2><h1>{title}</h1>{story}</div>
        <div class=c3><div><p>{noise}</div><div><p>{noise}</div></div></main>""",
    "bare": "<script>a = '</div><p>{noise}'</script><h1>{title}</h1>{story}<!-- <p>{noise} -->",
}

SNIPPETS = {
    "<p>a &amp;lt; b&nbsp;&#x1F600; &eacute;t&eacute &unknown;": "a &lt; b 😀 été &unknown;",
    "<p>  a\n b<b>c</b> <i> d<p>e<br>f</p>g": "a bc d\ne\nf\ng",
    "<p title='a > b'>1 < 2 and 3 > 2</p>": "1 < 2 and 3 > 2",
    "<article><p>same<p>same<p>x<p><a href=/>a link</a></article>": "same\nsame\nx\na link",
    "<p>shown<span hidden>not <span>this</span> either</span> too": "shown too",
    "<article><ul><li>a<li>b</ul><table><tr><td>c<td>d</table></article>": "a\nb\nc\nd",
    "<article><b><div class=ad>x</b>y</div>story</div></span> on</article>": "story\non",
    "<article><section>"
    + "long " * 99
    + "</section><section>short": "long " * 98
    + "long\nshort",
    f"<nav>{MENU_HTML}</nav><form><p>Your name</form><footer>fine print</footer>": "",
    "<div id=x><div>a long paragraph</div><div>end</div></div>ps": "a long paragraph\nend",
    "plain text": "plain text",
    "<p>cut off <a href='": "cut off",
}

TAG_SOUP_PATTERN = r"</?(div|p|a|nav|li|td|article|script|b)( class=ad)?/?>|[<>&x \"]"


def make_pages_df(spark, rows):
    return spark.createDataFrame(list(rows), "page_id long, url string, html string")


def extract_text_locally(source: str) -> str:
    page = ParsedPage(source)
    return page.text(page.best())


@pytest.mark.parametrize("source", SNIPPETS, ids=range(len(SNIPPETS)))
def test_extracts_text_blocks_and_decodes_entities(source):
    assert extract_text_locally(source) == SNIPPETS[source]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.from_regex(TAG_SOUP_PATTERN, fullmatch=True)))
def test_malformed_html_yields_normalized_lines(parts):
    text = extract_text_locally("".join(parts))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_extracts_articles_across_layouts(spark, as_if_huge):
    rng, rows, expected = Random(1), [], {}
    for page_id, layout in enumerate([*LAYOUTS] * 8):
        title, *blocks = (
            generate_text(rng, rng.randint(5, 40), "fr") + " <&>" for _ in range(4)
        )
        article_html = "".join(f"<p>{html.escape(block)}</p>\n" for block in blocks)
        boilerplate = {
            "noise": generate_text(rng, 9),
            "long": generate_text(rng, 400),
            "menu": MENU_HTML,
            "n": page_id,
        }
        source = LAYOUTS[layout].format(
            title=html.escape(title), story=article_html, **boilerplate
        )
        rows.append(
            (
                page_id,
                f"https://{layout if page_id % 2 else 'mixed'}.example.com/{page_id}",
                source,
            )
        )
        expected[page_id] = "\n".join([title, *blocks])
    result = collect_by_id(extract_main_text(make_pages_df(spark, rows)), "page_id")
    assert {page_id: row["text"] for page_id, row in result.items()} == expected
    assert all(row["n_chars"] == len(row["text"]) for row in result.values())


def test_uses_host_majority_path_when_comments_are_longer_than_article(spark):
    def render_page(page_id: int, article: str, comments: str) -> str:
        return f"<div class='a{page_id}'><p>{article}</div><div class='b{page_id}'><p>{comments}</div>"

    long_text = generate_text(Random(2), 200)
    rows = [
        (i, f"http://news.example.com/{i}", render_page(i, long_text, "First!"))
        for i in range(5)
    ]
    rows += [
        (5, "HTTPS://me@News.Example.com:8080?5", render_page(5, "Brief.", long_text))
    ]
    rows += [(6, "http://other.example.com/", render_page(6, "Brief.", long_text))]
    result = collect_by_id(extract_main_text(make_pages_df(spark, rows)), "page_id")
    assert (result[5]["text"], result[5]["path"]) == ("Brief.", "body/div.a")
    assert result[6]["text"] == long_text


def test_extracts_articles_from_sample_pages(spark, medium):
    result = collect_by_id(page_texts(spark, medium), "page_id")
    for row in read_tables(medium, "pages")["pages"]:
        article = re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        assert result[row["page_id"]]["text"] == "\n".join(filter(None, blocks))


def test_handles_edge_case_rows(spark):
    pathological_html = (
        "<div>" * 50_000 + "deep &#" + "9" * 5000 + ";" + "<a b='" * 50_000
    )
    rows = [
        (None, None, "x"),
        (1, "", None),
        (2, "?", ""),
        *[(3, "a.example", "<p>😀")] * 2,
    ]
    rows += [(4, None, pathological_html), (5, None, "<p>word " * 100_000)]
    pages = with_conflicting_columns(
        make_pages_df(spark, rows), "host text path winners n_chars"
    )
    assert sorted_rows(
        extract_main_text(pages), "page_id", "url", "text", "n_chars"
    ) == [
        (None, None, "x", 1),
        (1, "", "", 0),
        (2, "?", "", 0),
        *[(3, "a.example", "😀", 1)] * 2,
        (4, None, "deep �", 6),
        (5, None, "\n".join(["word"] * 100_000), 499_999),
    ]


def test_handles_empty_input(spark):
    assert collect_rows(extract_main_text(make_pages_df(spark, []))) == []
