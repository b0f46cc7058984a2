import random
import re
import string

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from slatewise.llm.jobs import CORE_LICENSE_PHRASES_SQL, license_labels
from slatewise.llm.license_rules import RULES, LicenseRule
from slatewise.llm.licenses import WORD_PATTERN, scan_licenses
from tests.helpers import assert_same_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    run_corpus_sql,
    documents,
    get_physical_plan,
)

LICENSE_NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2"],
    "This work is licensed under the GNU General Public License, version 3.": ["gpl-3"],
    "GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2-or-later"],
    "See https://creativecommons.org/licenses/by-nc-sa/4.0/": ["cc-by-nc-sa"],
    "Creative Commons Attribution-ShareAlike 4.0": ["cc-by-sa"],
    "CC BY-NC-ND 3.0": ["cc-by-nc", "cc-by-nc-nd"],
    "© 2020 Someone. Tous droits réservés.": [
        "all-rights-reserved",
        "copyright-notice",
    ],
    "Er kam mit dem Apache zur general public.": [],
    "submit licenses; acc by nc": [],
}


def generate_matching_texts(rule):
    """Generate a few texts that match the rule's pattern."""
    found = []

    @settings(
        max_examples=4,
        derandomize=True,
        phases=[Phase.generate],
        suppress_health_check=list(HealthCheck),
    )
    @given(st.from_regex(rule.pattern.replace("[^ ]+", "some"), fullmatch=True))
    def collect(text):
        found.append(text)

    collect()
    return found


def reference_scan(text):
    """Run every rule on the full text without keyword prefiltering, then resolve overlaps by comparing all pairs."""
    lowered = text.translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    normalized = f" {' '.join(re.findall(WORD_PATTERN, lowered))} "
    ranked_rules = sorted(RULES, key=lambda rule: -rule.priority)
    detections = [
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()),
            rank,
        )
        for rank, rule in enumerate(ranked_rules)
        for match in re.finditer(f" (?:{rule.pattern})(?= )", normalized)
    ]

    def contains(other, span):
        return other[0] <= span[0] and other[1] >= span[1] and other[:2] != span[:2]

    def outranks(other, span):
        return (
            other[0] < span[1]
            and span[0] < other[1]
            and other[2] < span[2]
            and not contains(span, other)
        )

    for suppresses in (contains, outranks):
        detections = [
            span
            for span in detections
            if ranked_rules[span[2]].pinned
            or not any(suppresses(other, span) for other in detections)
        ]
    return sorted(detections)


def test_detects_common_license_notices(spark):
    scanned_df = scan_licenses(documents(spark, list(LICENSE_NOTICES)))
    assert {row.text: row.licenses for row in scanned_df.collect()} == LICENSE_NOTICES


def test_keyword_prefilter_and_local_suppression_match_reference(spark):
    phrases = [text for rule in RULES for text in generate_matching_texts(rule)]
    rng = random.Random(0)
    texts = phrases + [" ".join(rng.choices(phrases, k=12)) for _ in range(60)]
    rows = collect_by_id(scan_licenses(documents(spark, texts).repartition(4)))
    for doc_id, text in enumerate(texts):
        actual = [
            (detection["start"], detection["end"], detection["rank"])
            for detection in rows[doc_id]["detections"]
        ]
        assert actual == reference_scan(text) != [], text


def test_containment_takes_precedence_over_priority(spark):
    rules = [
        LicenseRule("long", ("b",), "a b c", 10),
        LicenseRule("inner", ("b",), "b", 90),
        LicenseRule("rival", ("d",), "c d", 50),
    ]
    rows = scan_licenses(
        documents(spark, ["a b c", "a b c d", "b, c d"]), rules
    ).collect()
    expected = [(["long"], 0.1), (["rival"], 0.5), (["inner", "rival"], 0.9)]
    assert [(row.licenses, row.license_score) for row in rows] == expected


def test_handles_edge_cases(spark):
    texts = [*EDGE_CASE_TEXTS, "CC BY-NC. " * 20_000]
    docs_df = documents(
        spark,
        texts * 2,
        [None, *range(1, len(texts))] * 2,
        clashing=("licenses", "words"),
    )
    rows = (
        scan_licenses(docs_df)
        .selectExpr("n_words", "size(detections) AS n", "license_score", "words")
        .collect()
    )
    assert [row.n_words for row in rows] == [
        len(re.findall(WORD_PATTERN, (text or "").lower())) for text in texts
    ] * 2
    assert [tuple(row[1:]) for row in rows] == (
        [(0, 0.0, "extra")] * len(EDGE_CASE_TEXTS) + [(20_000, 0.9, "extra")]
    ) * 2
    assert scan_licenses(docs_df.limit(0)).count() == 0


def test_job_matches_sql_without_shuffle_or_python_udfs(spark, medium):
    labels_df = license_labels(spark, medium)
    expected = run_corpus_sql(medium, CORE_LICENSE_PHRASES_SQL)
    assert_same_table(labels_df.select(*expected.column_names).toArrow(), expected)
    assert not re.search("Python|Exchange", get_physical_plan(labels_df))
