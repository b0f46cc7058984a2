import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from slatewise.llm.jobs import URL_RULES, URL_RULES_SQL, url_verdicts
from slatewise.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    filter_urls,
    fit_markov_models,
    compute_log_likelihood_ratios,
)
from tests.helpers import assert_same_table, settings
from tests.llm.corpus import (
    collect_by_id,
    run_corpus_sql,
    get_physical_plan,
    generate_text,
    table,
)

PAGE_SCHEMA = "page_id bigint, url string"


def reference_log_probability(text, examples, order):
    """Return the log probability of ``text`` under a character n-gram model with Witten-Bell interpolation."""

    def extract_ngrams(string):
        padded = "\x02" * (order - 1) + string + "\x03"
        return [padded[start : start + order] for start in range(len(string) + 1)]

    train_ngrams = [ngram for example in examples for ngram in extract_ngrams(example)]
    log_prob = 0.0
    for ngram in extract_ngrams(text):
        prob = 1 / 256
        for context_length in range(order):
            next_char_counts = Counter(
                other[-1]
                for other in train_ngrams
                if other[:-1].endswith(ngram[order - 1 - context_length : -1])
            )
            if next_char_counts:
                prob = (next_char_counts[ngram[-1]] + len(next_char_counts) * prob) / (
                    next_char_counts.total() + len(next_char_counts)
                )
        log_prob += math.log(prob)
    return log_prob


@pytest.mark.parametrize("common_grams", [3, 1_000])
def test_log_likelihood_ratios_match_reference(spark, common_grams):
    allowed = ["news.example/a", "news.example/b🙂c", "wiki.example/"]
    blocked = ["bets.example/win", "win.example/🙂"]
    examples = [(text, ALLOW) for text in allowed] + [(text, BLOCK) for text in blocked]
    models = fit_markov_models(
        table(spark, examples, "text string, verdict string"), order=3
    )
    texts = ["", "news.example/win", "zzz", "🙂🙂c\nd"]
    actual = collect_by_id(
        compute_log_likelihood_ratios(
            table(spark, list(enumerate(texts)), "key int, text string"),
            models,
            common_grams,
        ),
        "key",
    )
    for key, text in enumerate(texts):
        expected = (
            reference_log_probability(text, blocked, 3)
            - reference_log_probability(text, allowed, 3)
        ) / (len(text) + 1)
        assert actual[key]["log_ratio"] == pytest.approx(expected, abs=1e-8)


def test_models_generalize_rules_to_unmatched_hosts(spark):
    def make_urls(domain, topic, seed):
        return [
            f"https://{word}.{domain}/{topic}/{i}"
            for i, word in enumerate(generate_text(seed, 80).split())
        ]

    matched_urls = make_urls("a.example", "library/articles", 1) + make_urls(
        "b.example", "casino-bonus", 2
    )
    unmatched_urls = make_urls("c.example", "library/articles", 3) + make_urls(
        "c.example", "casino-bonus", 4
    )
    rules = [UrlRule(ALLOW, "a.example"), UrlRule(BLOCK, "b.example")]
    verdicts_df = filter_urls(
        table(spark, list(enumerate(matched_urls + unmatched_urls)), PAGE_SCHEMA), rules
    )
    assert all(
        (row.verdict == BLOCK) == ("casino" in row.url) for row in verdicts_df.collect()
    )
    assert "Python" not in get_physical_plan(verdicts_df)


def test_hot_urls_do_not_skew_partitions_when_auto_broadcast_is_disabled(spark):
    hot_url = "http://example.org/es/hot"
    rare_url_expr = "concat('http://example.org/', IF(id % 2 = 0, 'es/', 'fr/'), id)"
    pages_df = spark.range(600, numPartitions=4).selectExpr(
        "id AS page_id",
        f"CASE id % 3 WHEN 0 THEN '{hot_url}' WHEN 1 THEN {rare_url_expr} END AS url",
    )
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        result = (
            filter_urls(pages_df, URL_RULES, common_keys=2)
            .withColumn("task", F.spark_partition_id())
            .toArrow()
        )
    partition_counts = Counter(
        (row["url"], row["task"])
        for row in result.to_pylist()
        if row["url"] in (hot_url, None)
    )
    assert list(partition_counts.values()) == [50] * 8
    assert_same_table(
        result.drop_columns("task"), filter_urls(pages_df, URL_RULES).toArrow()
    )


def test_parses_edge_case_urls_and_matches_rules(spark):
    cases = {
        "https://WWW.Example.ORG/en/12?x=/es/": (
            "www.example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        "http://example.org/en/2#top": ("example.org", "/en/2", "org/", ALLOW),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", ALLOW),
        "x://com/de/a://b": ("com", "/de/a://b", "com/de/", BLOCK),
        "http://É.com/fr/"
        + "long/" * 9_000: ("É.com", "/fr/" + "long/" * 9_000, "com/fr/", ALLOW),
        "http://a.org": ("a.org", "", None),
        "http://a.org:80/": ("a.org:80", "/", None),
        "http://a.com?/de/": ("a.com", "", None),
        "a.org/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    pages_df = table(spark, [(None, url) for url in cases] * 2, PAGE_SCHEMA)
    pages_df = pages_df.selectExpr("*", "1 AS host", "2 AS key", "3 AS text")
    rows = filter_urls(pages_df, URL_RULES).collect()
    assert len(rows) == 2 * len(cases)
    for row in rows:
        assert (row.host, row.path, row.rule, row.verdict)[
            : len(cases[row.url])
        ] == cases[row.url]
        assert row.verdict in (ALLOW, BLOCK) and (row.key, row.text) == (2, 3)
    assert filter_urls(pages_df.limit(0), URL_RULES).count() == 0


def test_allows_all_urls_without_rules(spark):
    row = filter_urls(table(spark, [(1, "http://a.example/")], PAGE_SCHEMA), []).first()
    assert (row.verdict, row.block_probability) == (ALLOW, 0.5)


def test_url_verdicts_matches_reference_sql(spark, medium):
    expected = run_corpus_sql(medium, URL_RULES_SQL)
    assert_same_table(
        url_verdicts(spark, medium).select(*expected.column_names).toArrow(), expected
    )
