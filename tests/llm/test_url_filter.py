import pytest

from gridspark.llm.queries import URL_RULES, url_verdicts
from gridspark.llm.url_filter import Rule, TreeSettings, classify_urls
from tests.llm.support import conflicting_columns_preserved, with_conflicting_columns
from tests.support import assert_same_rows, create_dataframe

PAGES_SCHEMA = "url string, bad boolean"


def make_slug(number: int) -> str:
    return "".join(chr(ord("g") + int(digit)) for digit in str(number))


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "https://WWW.Example.com/en/x?a=/b#c",
            "www.example.com",
            "/en/x",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://m.example.com/en/",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com?to=http://a.net/es/", "example.com", "", None, "allow"),
        ("x://net/fr/\n1", "net", "/fr/\n1", "net/fr/", "block"),
        ("http://É.net:80/es/", "É.net:80", "/es/", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    classified_df = classify_urls(
        create_dataframe(spark, PAGES_SCHEMA, [case[:1] for case in cases]), URL_RULES
    )
    assert_same_rows(
        classified_df.select("url", "host", "path", "rule", "verdict"), cases
    )


def test_templates_propagate_labels_to_unlabelled_urls(spark, as_on_a_cluster):
    def build_site_rows(
        host: str, path_format: str, bad: bool, template: str
    ) -> list[tuple]:
        paths = (
            path_format.format(
                n=i, slug=make_slug(i) + make_slug(len(path_format)), id=f"{i:032x}"
            )
            for i in range(40)
        )
        urls = [f"http://{host}{path}" for path in paths]
        return [
            (url, bad if i % 2 else None, template, "block" if bad else "allow")
            for i, url in enumerate(urls)
        ]

    rows = [
        *build_site_rows("a.invalid", "/news/{n}.html", False, "/*/*"),
        *build_site_rows("a.invalid", "/sport/{id}", False, "/*/*"),
        *build_site_rows("a.invalid", "/culture/{slug}", False, "/*/*"),
        *build_site_rows("a.invalid", "/ads/{slug}", True, "/ads/*"),
        *build_site_rows("b.invalid", "/ads/{n}/", False, "/ads/{n}"),
        *build_site_rows("c.invalid", "/{slug}/story", False, "/*/*"),
        *build_site_rows("c.invalid", "/{slug}/photos", False, "/*/*"),
        *build_site_rows("c.invalid", "/{slug}/printout", True, "/*/printout"),
    ]
    classified_df = classify_urls(
        create_dataframe(spark, PAGES_SCHEMA, [row[:2] for row in rows])
    )
    assert_same_rows(classified_df.select("url", "bad", "template", "verdict"), rows)


@pytest.mark.parametrize("depth", [5, 300])
def test_distinguishes_bad_branch_from_siblings_at_any_depth(spark, depth):
    prefix = "/a" * depth
    branches = [
        ("story", False, "*", "allow"),
        ("photos", False, "*", "allow"),
        ("printout", True, "printout", "block"),
    ]
    rows = [
        (
            f"http://a.invalid{prefix}/{make_slug(i)}{segment}/{segment}/all",
            bad,
            f"{prefix}/*/{template_segment}/all",
            verdict,
        )
        for segment, bad, template_segment, verdict in branches
        for i in range(20)
    ]
    rows += [
        ("http://a.invalid" + "/a" * length, None, "/a" * length, "allow")
        for length in range(1, depth)
    ]
    classified_df = classify_urls(
        create_dataframe(spark, PAGES_SCHEMA, [row[:2] for row in rows])
    )
    assert_same_rows(classified_df.select("url", "bad", "template", "verdict"), rows)


def test_purity_is_smoothed_towards_parent_and_rules_take_precedence(spark):
    rows = (
        [("http://a/x", True)] * 6
        + [("http://ruled/x", True)] * 6
        + [("http://b/x", False)] * 11
    )
    rows.append(("http://c/x", True))
    classified_df = classify_urls(
        create_dataframe(spark, PAGES_SCHEMA, rows),
        [Rule("allow", "ruled", "/")],
        settings=TreeSettings(smoothing=2),
    )

    def compute_smoothed_purity(bad_count: int, labelled_count: int) -> float:
        return (bad_count + 2 * (bad_count + 2 * 13 / 24) / (labelled_count + 2)) / (
            labelled_count + 2
        )

    expected = [
        ("a", 6, 6, "block"),
        ("ruled", 6, 6, "allow"),
        ("b", 0, 11, "allow"),
        ("c", 1, 1, "allow"),
    ]
    assert_same_rows(
        classified_df.select("host", "purity", "verdict").distinct(),
        [
            (host, compute_smoothed_purity(bad_count, labelled_count), verdict)
            for host, bad_count, labelled_count, verdict in expected
        ],
    )


def test_handles_edge_case_rows(spark, nothing_is_small):
    rows = [
        (None, None),
        ("", True),
        ("http://a/" + "x/" * 100_000, False),
        ("http://a//", None),
        ("http://a//", None),
    ]
    pages = with_conflicting_columns(
        create_dataframe(spark, PAGES_SCHEMA, rows)
    ).selectExpr("*", "1 AS verdict")
    classified_df = classify_urls(pages)
    assert_same_rows(
        classified_df.select("url", "verdict"), [(url, "allow") for url, _ in rows]
    )
    assert conflicting_columns_preserved(classified_df)


def test_handles_empty_input(spark):
    assert classify_urls(create_dataframe(spark, PAGES_SCHEMA, []), URL_RULES).isEmpty()


def test_rejects_invalid_rule_action(spark):
    with pytest.raises(ValueError, match="deny"):
        classify_urls(
            create_dataframe(spark, PAGES_SCHEMA, []), [Rule("deny", "com", "/")]
        )


def test_classifies_each_sample_page_exactly_once(spark, corpus):
    pages = spark.read.parquet(f"{corpus}/pages.parquet").select("page_id")
    assert_same_rows(
        url_verdicts(spark, corpus)
        .filter("verdict IN ('allow', 'block')")
        .select("page_id"),
        pages,
    )
