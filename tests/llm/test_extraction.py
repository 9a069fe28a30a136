import html
import random
import re
from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows_equal
from tests.llm.corpus import make_df, prose
from tickloom.llm import queries
from tickloom.llm.extraction import extract_text, infer_wrappers, main_text
from tickloom.llm.markup import read_page
from tickloom.llm.wrappers import align, from_json, to_json

HTML_FRAGMENTS = '<p> </p> <div> </div> <h2> <ul><li> </ul> <br> <b> <!-- --> < > " &amp; &# <a href= x y <td> <article>'
MARKUP_STRATEGY = st.lists(st.sampled_from(HTML_FRAGMENTS.split()), max_size=40).map(
    "".join
)


def make_pages_df(spark, rows):
    return make_df(spark, rows, "page_id long, url string, html string")


def make_non_semantic_page(seed: int) -> tuple[str, str]:
    """Return the HTML and expected article text for a page with no semantic markup."""
    rng = random.Random(seed)
    blocks = [prose(seed * 100 + i, 40) for i in range(rng.randint(2, 6))]
    menu = "".join(
        f"<li><a href='/{i}'>Section {i}</a>" for i in range(rng.randint(3, 6))
    )
    notice = "<div class=q1>We are closed on Sundays.</div>" * (seed % 3 == 0)
    comment_ids = range(40 * (seed == 7) + seed % 3)
    comments = "".join(
        f"<div><h4>Guest</h4><p>{prose(-i, 30)}</div>" for i in comment_ids
    )
    article = (
        "".join(f"<p>{block}</p>" for block in blocks)
        + "<div class=q4>Like this story? Tell a friend.</div>"
    )
    about = f"<div class=q5><p>{prose(1, 300)}</div>"
    markup = f"<ul>{menu}</ul>{notice}<div class=q2>{article}</div><div class=q3>{comments}</div>{about}"
    return markup, "\n".join(blocks)


@pytest.mark.parametrize(
    "markups, wrapper",
    [
        (["<h1>A</h1><p>same", "<h1>B</h1><p>same"], "body(h1(SLOT) p(TEXT))"),
        (
            ["<h1>A</h1><p>x", "<h1>A</h1><pre>new</pre><p>y"],
            "body(h1(TEXT) pre(TEXT)? p(SLOT))",
        ),
        (["<ul><li>a</ul>", "<ul><li>b<li>c</ul>", "<ul></ul>"], "body(ul(li(SLOT)*))"),
        (
            ["<dl><dt>Name<dd>a</dl>", "<dl><dt>Name<dd>b<dd>c<dt>Name<dd>d</dl>"],
            "body(dl((dt(TEXT) dd(SLOT)+)+))",
        ),
    ],
)
def test_align_infers_slots_optionals_and_repetitions(markups, wrapper):
    for ordered in (markups, markups[::-1]):
        assert (
            str(from_json(to_json(reduce(align, map(read_page, ordered))))) == wrapper
        )


@given(st.lists(MARKUP_STRATEGY, min_size=1, max_size=4), MARKUP_STRATEGY)
@settings(deadline=None)
def test_align_preserves_all_page_text(training_markups, markup):
    def collect_texts(node):
        return sorted(
            node.texts
            + [text for child in node.children for text in collect_texts(child)]
        )

    wrapper = from_json(to_json(reduce(align, map(read_page, training_markups))))
    assert collect_texts(align(wrapper, read_page(markup))) == collect_texts(
        read_page(markup)
    )
    assert isinstance(main_text(markup, wrapper), str)


@pytest.mark.parametrize(
    "markup, text",
    [
        ("<title>T</title><script>a='</p>'</script><!-- <p>x --><P>1 < 2", "1 < 2"),
        ("<p>a &amp;\n <B>b</B>c &#233;&lt;p><P>d", "a & bc é<p>\nd"),
        (
            "<nav>Up</nav><article><h1>T</h1><p title='a>b'>x<aside>ad</aside><p>y<br>z</article><footer>c",
            "T\nx\ny\nz",
        ),
        (
            "<article><header><h1>T</h1><p>by me</header><p>x<section id=comments><p>By far the longest text!",
            "T\nx",
        ),
        (
            "<article><p>A story<span hidden>no</span><button>Share</button><article>reply</article>",
            "A story",
        ),
        (
            "<form><div class=cookie-bar>Cookies!</div><div><h1>T</h1><p>x</p><form>Mail?</form></div></form>",
            "T\nx",
        ),
        ("<div class='ad'>Buy</div><article></article><footer>c</footer>", ""),
        ("<div>" * 5000 + "deep", "deep"),
        (f"a&#{'9' * 9000};<a href=\"never closed", "a\ufffd"),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_main_text_without_wrapper(markup, text):
    assert main_text(markup) == text


def test_wrapper_extracts_articles_from_non_semantic_markup(spark):
    pages = [make_non_semantic_page(seed) for seed in range(30)]
    assert all(main_text(markup) != text for markup, text in pages)
    rows = [
        (page_id, f"http://Site.test/{page_id}", markup)
        for page_id, (markup, _) in enumerate(pages)
    ]
    wrappers = infer_wrappers(make_pages_df(spark, rows[:20]), group_pages=4)
    result = extract_text(make_pages_df(spark, rows), wrappers)
    assert_rows_equal(
        result.drop("url"), [(page_id, text) for page_id, (_, text) in enumerate(pages)]
    )
    assert_rows_equal(
        infer_wrappers(
            make_pages_df(spark, rows[19::-1]).repartition(7), group_pages=4
        ),
        wrappers,
    )


def test_infers_wrapper_for_template_used_by_one_percent_of_host_pages(spark):
    pages = [make_non_semantic_page(seed) for seed in range(2000)]
    pages[:20] = [
        (markup.replace("class=q", "class=other-q"), text)
        for markup, text in pages[:20]
    ]
    pages_df = make_pages_df(
        spark,
        [
            (page_id, f"http://site.test/{page_id}", markup)
            for page_id, (markup, _) in enumerate(pages)
        ],
    )
    assert_rows_equal(
        extract_text(pages_df).drop("url"),
        [(page_id, text) for page_id, (_, text) in enumerate(pages)],
    )


def test_align_merges_template_counts_regardless_of_order():
    news = read_page("<div class=news>a</div>")
    blog = read_page("<div class=blog>b</div>")
    assert [
        child.seen for child in align(align(news, blog), align(blog, news)).children
    ] == [2, 2]


def test_handles_null_empty_large_and_duplicate_pages(spark):
    blocks = [f"Block {i}" for i in range(20_000)]
    rows = [
        (1, None, None),
        (2, "http://a.test", ""),
        (None, None, "plain"),
        (3, "http://b.test", "<p>".join(blocks)),
    ]
    rows += [(4, "http://c.test", "<h1>Same</h1><p>story")] * 9
    expected = [
        (1, None, ""),
        (2, "http://a.test", ""),
        (None, None, "plain"),
        (3, "http://b.test", "\n".join(blocks)),
    ]
    assert_rows_equal(
        extract_text(make_pages_df(spark, rows)),
        expected + [(4, "http://c.test", "Same\nstory")] * 9,
    )


def test_corpus_page_texts_match_article_elements(spark, small_capture):
    expected = []
    for page in queries.table(spark, small_capture, "pages").collect():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page.page_id, page.url, text, len(text)))
    assert_rows_equal(queries.page_texts(spark, small_capture), expected)


def test_handles_empty_input(spark):
    assert extract_text(make_pages_df(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "block, text",
    [
        ('<h2 id="related-work">Related work</h2>', "Related work"),
        ('<h2><span id="Social_history">Social history</span></h2>', "Social history"),
        (
            '<pre><code>x = 1 <span class="token comment"># start</span></code></pre>',
            "x = 1 # start",
        ),
        (
            '<table><thead><tr class="header"><th>Year</th></tr></thead><tr><td>1999</td></tr></table>',
            "Year\n1999",
        ),
        (
            '<div class="box has-sidebar category-social">An aside of the author</div>',
            "An aside of the author",
        ),
    ],
)
def test_keeps_article_text_with_boilerplate_like_ids_or_classes(block, text):
    boilerplate = '<p class="ad">Buy</p><h2 class="share">Share</h2><pre><span hidden>Copy</span></pre>'
    page = f"<article><h1>Title</h1><p>{prose(1)}</p>{block}{boilerplate}<div id='comments'>First!</div></article>"
    assert main_text(page) == f"Title\n{prose(1)}\n{text}"
