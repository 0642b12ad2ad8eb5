"""Test main text extraction on synthetic sites with boilerplate detectable only by repetition."""

import html
import re

import pyarrow.parquet as pq
import pytest

from tests.compare import collect_sorted_rows
from tests.llm.made_up import generate_text
from tracecost.llm import queries
from tracecost.llm.main_text import extract_main_text, outline_pages, build_style_trees


def make_pages_df(spark, pages):
    rows = [(n, url, markup) for n, (url, markup) in enumerate(pages)]
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def extract_texts(spark, pages) -> list[str]:
    return [
        text
        for _, text in collect_sorted_rows(
            extract_main_text(make_pages_df(spark, pages)), "page_id", "text"
        )
    ]


def make_paragraphs(n: int) -> list[str]:
    return [generate_text(f"{n}-{part}", 30) for part in range(2 + n % 3)]


def make_unlabelled_page(n: int, paragraphs: list[str]) -> str:
    related_links = "".join(
        f"<li><a href='/{n + k}'>{generate_text(f'link{n}{k}', 4)}</a>"
        for k in range(3)
    )
    return f"""<div><div>The Made-Up Times</div><div>Day {n} of 2031</div></div>
        <div><div><p>{"<p>".join(paragraphs)}</div>
        <div><p>{generate_text("about us", 80)}</p><div>{generate_text(f"weather{n}", 1)}</div>
        <ul>{related_links}</ul></div></div>
        <div>All rights reserved.</div>"""


@pytest.mark.parametrize("plans", [None, "large_table_plans"])
def test_removes_unlabelled_boilerplate_but_keeps_duplicate_page_content(
    request, spark, plans
):
    if plans:
        request.getfixturevalue(plans)
    page_numbers = [*range(12), *[3] * 30]
    pages = [
        (
            f"https://{'NEWS' if n % 2 else 'news'}.example.com/{n}",
            make_unlabelled_page(n, make_paragraphs(n)),
        )
        for n in page_numbers
    ]
    assert extract_texts(spark, pages) == [
        "\n".join(make_paragraphs(n)) for n in page_numbers
    ]


def test_boilerplate_is_detected_per_host(spark):
    line = generate_text("line", 30)
    pages = [
        (f"http://a.example/{n}", f"<div>{line}</div><div>{generate_text(n, 30)}</div>")
        for n in range(4)
    ]
    standalone_pages = [
        ("http://b.example/", pages[0][1]),
        (None, pages[1][1]),
        ("no url", pages[2][1]),
    ]
    expected = [generate_text(n, 30) for n in range(4)] + [
        f"{line}\n{generate_text(n, 30)}" for n in range(3)
    ]
    assert extract_texts(spark, pages + standalone_pages) == expected


def test_preserves_text_on_site_of_near_duplicate_pages(spark):
    articles = [
        [*make_paragraphs(2) * 3, f"edition {'abcdefghijkl'[n]}"] for n in range(12)
    ]
    pages = [
        ("http://a.example/", f"<article><p>{'<p>'.join(lines)}") for lines in articles
    ]
    assert extract_texts(spark, pages) == ["\n".join(lines) for lines in articles]


def test_entropies_match_hand_computed_values(spark):
    pages = [
        (
            "http://a.example/",
            f"<div>same</div><div>{'ab'[n % 2] * 2}</div><div>{'wxyz'[n]}</div>"
            + "<p>" * (n % 2),
        )
        for n in range(4)
    ]
    trees_df = build_style_trees(outline_pages(make_pages_df(spark, pages))).filter(
        "pages = 4"
    )
    actual = collect_sorted_rows(
        trees_df, "chars", "styles", "round(presentation, 9)", "round(content, 9)"
    )
    assert actual == [(0, 2, 0.5, 1), (1, 1, 0, 1), (2, 1, 0, 0.5), (4, 1, 0, 0)]


def test_extracts_text_from_standalone_pages_with_edge_case_markup(spark):
    long_text = generate_text(0, 200_000)
    cases = {
        None: "",
        "": "",
        "<nav>only a menu</nav>": "",
        "plain\n text, 1 < 2": "plain text, 1 < 2",
        "<P>a<b>b<BR>c<p> d &amp;amp; &#233;&#x1F600;&copy e</div></p>f": "ab\nc\nd &amp; é😀© e\nf",
        "<title>t</title><script>x='</p><p>'</script><!-- <p>no -->"
        "<p title='a>b'>yes<style>p{": "yes",
        "<p hidden>no<p style='display: none'>no<p>yes<button>no</button><svg/> too": "yes too",
        "<table><tr><td>a<td>b<tr><td>c</table><ul><li>d<li>e</ul>": "a\nb\nc\nd\ne",
        "<header>site</header><div class='cookie-notice'>ok?</div><p>stray"
        "<article><header><h1>Title</h1></header><p>Body<aside>ad</aside><form>mail</form>"
        "<div id=comments><p>First!": "Title\nBody",
        "<form><div class='has-sidebar'><main>Body</main><div class=sidebar>more</div>": "Body",
        "<div>" * 5_000 + "deep": "deep",
        "&#" + "9" * 5_000 + ";": "�",
        f"<p>{long_text}": long_text,
    }
    assert extract_texts(spark, [(None, markup) for markup in cases]) == list(
        cases.values()
    )


def test_extracts_article_text_from_sample_data(spark, sample_dir):
    expected = []
    for page in (
        pq.read_table(f"{sample_dir}/pages.parquet").sort_by("page_id").to_pylist()
    ):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_rows(queries.page_texts(spark, sample_dir)) == expected
