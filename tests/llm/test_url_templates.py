import string
from itertools import product

from tests.compare import assert_rows_equal
from tests.llm.corpus import make_df, collect_sql_rows
from tickloom.llm import queries
from tickloom.llm.url_templates import classify_urls

NAMES = ["".join(letters) for letters in product(string.ascii_lowercase[6:], repeat=2)]


def make_pages_df(spark, urls):
    return make_df(spark, enumerate(urls), "page_id long, url string")


def test_parses_urls_and_applies_matching_rules(spark):
    deep_path = "/x" * 20_000
    cases = [
        (
            "https://A.Example.ORG/es/1?x=/en/",
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/17#top",
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        ("http://notexample.org/es/1", "notexample.org", "/es/1", "org/", "allow"),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("http://shop.com:80/de/", "shop.com:80", "/de/", None, "allow"),
        ("see ftp://É.com/de/a://b\nc", "É.com", "/de/a://b\nc", "com/de/", "block"),
        (f"http://deep.net{deep_path}", "deep.net", deep_path, None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    result_df = classify_urls(
        make_pages_df(spark, [case[0] for case in cases]), queries.URL_RULES
    ).drop("template", "purity")
    assert_rows_equal(
        result_df, [(page_id, *case[1:]) for page_id, case in enumerate(cases)]
    )


def test_templates_propagate_labels_to_unseen_urls(spark):
    labels = [
        (f"http://a.test/{segment}/{i}", True)
        for segment in ("promo", "deals")
        for i in range(20)
    ]
    labels += [
        (f"http://a.test/{segment}/{i}", False)
        for segment in ("news", "blog")
        for i in range(20)
    ]
    labels += [
        (f"http://b.test/{name}/{page}", page == "links")
        for name in NAMES[:18]
        for page in ("links", "story")
    ]
    labels += [("http://c.test/only/1", True)] * 50 + [
        ("http://a.test/promo/0", False),
        ("http://a.test/blog/0", None),
    ]
    cases = [
        ("http://a.test/deals/777", "block", "/*+/{n}", 41 / 42),
        ("http://a.test/news/777", "allow", "/*-/{n}", 1 / 42),
        ("http://b.test/stranger/links", "block", "/*/links", 19 / 20),
        ("http://b.test/stranger/story", "allow", "/*/story", 1 / 20),
        ("http://c.test/only/2", "allow", "/*/*", 2 / 3),
        ("http://d.test/promo/1", "allow", "/*/*", 1 / 2),
    ]
    result_df = classify_urls(
        make_pages_df(spark, [case[0] for case in cases]),
        [],
        make_df(spark, labels, "url string, bad boolean"),
    )
    expected = [(page_id, *case[1:]) for page_id, case in enumerate(cases)]
    assert_rows_equal(
        result_df.select("page_id", "verdict", "template", "purity"), expected
    )


def test_weak_labels_are_smoothed_within_template(spark):
    urls = [
        f"http://paper.test/story/{name}" for name in [*NAMES[:20], "poker-champion"]
    ]
    urls += [
        f"http://junk.test/go/{name}"
        for name in [*(f"casino-{name}" for name in NAMES[:20]), "harmless"]
    ]
    pages_df = make_df(
        spark, [(None, url) for url in urls * 2], "page_id long, url string"
    )
    verdict_counts_df = classify_urls(pages_df, []).groupBy("host", "verdict").count()
    assert_rows_equal(
        verdict_counts_df, [("paper.test", "allow", 42), ("junk.test", "block", 42)]
    )


def test_corpus_url_rules_match_sql(spark, small_capture):
    result_df = queries.url_verdicts(spark, small_capture).select(
        "page_id", "host", "path", "rule"
    )
    assert_rows_equal(
        result_df, collect_sql_rows(queries.MATCHING_URL_RULES_SQL, small_capture)
    )


def test_handles_empty_input(spark):
    assert classify_urls(make_pages_df(spark, []), queries.URL_RULES).isEmpty()
