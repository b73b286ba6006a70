"""Tests for main-text extraction from HTML. All pages are synthetic."""

import html
import re
from collections import Counter
from urllib.parse import urlsplit

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from shutterkeep.llm.html_extraction import (
    PAGES_PER_TASK,
    Slot,
    extract_main_text,
    simple_tree_match,
)
from shutterkeep.llm.page_trees import parse_page
from shutterkeep.llm.queries import page_main_text
from tests.support import collect_sorted_rows

# Maps HTML to the expected text when it is the only page on its host.
SINGLE_PAGE_CASES = {
    None: "",
    "": "",
    "bare &amp; plain": "bare & plain",
    "<title>T</title><style>p{}</style><script>a='</p>'</script><p>x<!-- c --></p>": "x",
    "<p> a\n\t<b>b</b>c<br>d&nbsp;&#233;&lt;p&gt;<p>e</b><ul><li>f<li>g</ul>h": (
        "a bc d\xa0é<p>\n\ne\n\nf\n\ng\n\nh"
    ),
    "<header><h1>Site</h1></header><nav>m</nav><p>x</p><aside>s</aside><footer>f": "x",
    "<div id=cookieNotice>n</div><p class='ad-2'>a</p><p>x</p><div role=navigation>m</div>": "x",
    "<p>x</p><form>Name<input></form><div hidden>h</div><p style='display: none'>h</p>": "x",
    "<article><header><h1>T</h1>By A</header><p>x</p><section class=comments><article>"
    "a far longer reader comment</article></section></article><div>teaser</div>": "T\n\nx",
    "<form><div class=sidebar-left><h1>Title</h1>story<div class=sidebar>s</div></div></form>": (
        "Title\n\nstory"
    ),
    "<div><a href=/>Home</a> | <a href=/b>Blog</a></div><p>See <a href=/c>this</a> page</p>": (
        "See this page"
    ),
    "<table><tr><td>a<td>b<tr><td>c</table></div></p><![odd]>d": "a\n\nb\n\nc\n\nd",
    "<div class='post has-comments'>&#" + "9" * 5000 + ";</div>": "\ufffd",
    "<div>" * 5000 + "deep": "deep",
    "<div>w</div>" * 20_000: "\n\n".join("w" * 20_000),
}


def extract_texts(spark, pages):
    rows = [(page_id, *page) for page_id, page in enumerate(pages)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return [
        text
        for _, text in collect_sorted_rows(extract_main_text(df), "page_id", "text")
    ]


def make_story(story_id):
    return [
        f"Story {story_id}",
        *(f"Passage {n} of story {story_id}." for n in range(2 + story_id % 3)),
    ]


def make_non_semantic_page(story_id, trailing_html=""):
    """Build a page with no semantic markup to distinguish the template from the article."""
    notice = "<center>Closed on Sundays</center>" * (story_id % 2)
    paragraphs = "".join(f"<p>{block}</p>" for block in make_story(story_id))
    return (
        f"<div>The Daily Example</div>{notice}<table><tr><td><div>About us</div></td>"
        f"<td id=story{story_id}>{paragraphs}{trailing_html}</td></tr></table><div>Since 1999</div>"
    )


def test_removes_only_boilerplate_from_single_pages(spark):
    pages = [(f"http://h{i}/", page) for i, page in enumerate(SINGLE_PAGE_CASES)]
    assert extract_texts(spark, pages) == list(SINGLE_PAGE_CASES.values())


def test_tree_match_preserves_order_and_prefers_larger_subtrees():
    small = "<div>a</div>"
    large = "<section><ul>b</ul><ol>c</ol></section>"
    left = Slot(parse_page(f"{small}{large}<center>d</center>"))
    right = Slot(parse_page(f"{large}{small}<center>d</center>"))
    assert simple_tree_match(left, right) == (
        5,
        [(1, 0, [(0, 0, []), (1, 1, [])]), (2, 2, [])],
    )


def test_learns_non_semantic_template_from_a_few_pages(spark):
    pages = [(f"http://Daily.example/{n}", make_non_semantic_page(n)) for n in range(4)]
    *same_host_texts, other_host_text = extract_texts(
        spark, [*pages, ("http://other.example/", make_non_semantic_page(0))]
    )
    assert same_host_texts == ["\n\n".join(make_story(n)) for n in range(4)]
    assert other_host_text == "\n\n".join(
        ["The Daily Example", "About us", *make_story(0), "Since 1999"]
    )


def test_removes_constant_lines_inside_articles_on_large_host(stressed):
    pages = [
        (f"http://h/{n}", make_non_semantic_page(n, "<p>Please donate</p>"))
        for n in range(1500)
    ]
    assert extract_texts(stressed, pages) == [
        "\n\n".join(make_story(n)) for n in range(1500)
    ]


def test_removes_template_from_rare_layouts_on_hot_host(spark):
    def make_minority_page(story_id):
        ad = f"<section>Buy product {story_id % 5}</section>"
        return ad + make_non_semantic_page(story_id, "<p>Please donate</p>")

    minority = [make_minority_page(n) for n in range(40)]
    rare = [
        f"<figure>Our gallery</figure><ol>Caption of picture {n}</ol>" for n in range(3)
    ]
    majority = [f"<center>Shop</center><div>Item {n}</div>" for n in range(6000)]
    assert extract_texts(
        spark, [("http://h/", page) for page in minority + rare + majority]
    ) == [
        *("\n\n".join(make_story(n)) for n in range(40)),
        *(f"Caption of picture {n}" for n in range(3)),
        *(f"Item {n}" for n in range(6000)),
    ]


def test_counts_ads_across_all_pages_and_layouts_of_a_host(stressed):
    def make_page(story_id):
        css_class = "".join(chr(ord("q") + int(digit)) for digit in str(story_id))
        ad = f"<section>Buy product {story_id % 400}</section>"
        return f"{ad}{make_non_semantic_page(story_id)}<ol class={css_class}>Note {story_id}</ol>"

    assert extract_texts(
        stressed, [("http://h/", make_page(n)) for n in range(1200)]
    ) == ["\n\n".join([*make_story(n), f"Note {n}"]) for n in range(1200)]


def test_partition_size_is_bounded_with_host_skew_and_null_ids(spark):
    pages = spark.range(20 * PAGES_PER_TASK).select(
        F.lit(None).alias("page_id"),
        F.concat(
            F.lit("http://h"), F.when(F.col("id") % 3 > 0, "x").otherwise(F.hex("id"))
        ),
        F.hex("id"),
    )
    result = extract_main_text(pages.toDF("page_id", "url", "html"))
    partition_sizes = dict(
        result.groupBy(F.spark_partition_id()).count().collect()
    ).values()
    assert (
        sum(partition_sizes) == pages.count()
        and max(partition_sizes) < 2 * PAGES_PER_TASK
    )


def test_duplicated_article_is_not_treated_as_template(spark):
    duplicates = [("http://a/", "<p>The same story</p>")] * 30
    dated_pages = [
        ("http://b/", f"<div>Day {n}</div><section>The same story</section>")
        for n in (1, 2)
    ]
    assert extract_texts(spark, duplicates + dated_pages) == ["The same story"] * 30 + [
        f"Day {n}\n\nThe same story" for n in (1, 2)
    ]


def test_preserves_article_shared_by_many_near_duplicates(spark):
    shared_html = "<h1>One story</h1><p>Told in the same words on every page.</p>"
    pages = [
        ("http://h/", f"<div>Hi</div><article>{shared_html}Day {n}</article>")
        for n in range(30)
    ]
    assert extract_texts(spark, pages) == [
        f"One story\n\nTold in the same words on every page.\n\nDay {n}"
        for n in range(30)
    ]


def test_removes_rotating_ads_but_keeps_recurring_article_table_cells(spark):
    def make_page(story_id):
        table = f"<table><tr><td>Grade {story_id % 3}</table>"
        return f"<section>Buy product {story_id % 5}</section>{make_non_semantic_page(story_id, table)}"

    assert extract_texts(spark, [("http://h/", make_page(n)) for n in range(40)]) == [
        "\n\n".join([*make_story(n), f"Grade {n % 3}"]) for n in range(40)
    ]


def test_preserves_article_in_repeated_regions_when_published_twice(spark):
    def make_page(story_id, edition):
        return (
            "".join(f"<div>{block}</div>" for block in make_story(story_id))
            + f"<center>{edition}"
        )

    pages = [
        ("http://h/", make_page(n, edition))
        for n in range(20)
        for edition in ("Web", "Print")
    ]
    assert extract_texts(spark, pages) == [
        "\n\n".join(make_story(n // 2)) for n in range(40)
    ]


def test_wrapper_induction_detects_sample_boilerplate_without_semantic_markup(
    spark, sample_dir
):
    pages = spark.read.parquet(f"{sample_dir('0.1')}/pages.parquet")
    generic_html = F.regexp_replace(
        F.regexp_replace("html", r"&copy; \S+", "h"), ' class="ad"', ""
    )
    for tag, replacement in {
        "nav": "center",
        "footer": "figure",
        "article": "section",
    }.items():
        generic_html = F.regexp_replace(
            generic_html, f"(</?){tag}>", f"$1{replacement}>"
        )
    single_host_pages = pages.withColumns(
        {"html": generic_html, "url": F.lit("http://h/")}
    )
    actual, expected = (
        collect_sorted_rows(extract_main_text(p), "page_id", "text")
        for p in (single_host_pages, pages)
    )
    assert all(article in text for (_, text), (_, article) in zip(actual, expected))
    assert len(set(actual) & set(expected)) > 0.9 * len(expected)


def test_handles_null_keys_column_collisions_and_empty_input(spark):
    rows = [
        (None, None, f"<div>Shared</div><p>Story 😀{n}</p>", "old", "h")
        for n in (1, 1, 2)
    ]
    pages = spark.createDataFrame(
        rows, "page_id long, url string, html string, text string, host string"
    )
    assert collect_sorted_rows(extract_main_text(pages)) == [
        (None, None, f"Shared\n\nStory 😀{n}", 16, 0) for n in (1, 1, 2)
    ]
    assert extract_main_text(pages.limit(0)).isEmpty()


def test_sample_output_matches_article_text(spark, sample_dir):
    def extract_article(page_html):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page_html, re.S)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", " ", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    pages = pq.read_table(f"{sample_dir('0.1')}/pages.parquet").to_pylist()
    expected = sorted(
        (page["page_id"], extract_article(page["html"])) for page in pages
    )
    actual = page_main_text(spark, sample_dir("0.1")).collect()
    assert sorted((page["page_id"], page["text"]) for page in actual) == expected
    pages_per_host = Counter(urlsplit(page["url"]).netloc for page in actual)
    large_host_pages = [
        page for page in actual if pages_per_host[urlsplit(page["url"]).netloc] >= 100
    ]
    assert (
        sum(page["n_template_blocks"] > 0 for page in large_host_pages)
        > len(large_host_pages) / 2
    )
