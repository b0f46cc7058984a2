"""Rule-based license detection as a single column expression, with no Python UDFs or shuffles.

A keyword prefilter scans each text once, and only rules with a matching keyword evaluate their regex. Overlaps are
then resolved in two steps. First, a detection contained in a longer one is dropped ("general public license" within
"lesser general public license"). Remaining overlaps are resolved by highest priority, with ties broken by rule order.
"""

import json
import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatewise.llm.license_rules import RULES, LicenseRule
from slatewise.llm.tables import text_or_empty, with_struct_fields

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_RULE_SCHEMA = "label: string, keywords: array<string>, pattern: string, priority: int, pinned: boolean, rank: int"


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it inside a loop."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def _array_literal(values: list, element_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def _find_rule_matches(normalized_text: Column, rule: Column) -> Column:
    """Return a rule's matches, wrapping each in ``<...>`` markers to recover its word offsets.

    ``normalized_text`` must have a space before every word.
    """

    def extract_matches(words: Column) -> Column:
        starts = F.array_compact(
            F.transform(words, lambda word, i: F.when(word.startswith("<"), i))
        )
        ends = F.array_compact(
            F.transform(words, lambda word, i: F.when(word.endswith(">"), i + 1))
        )
        rule_fields = [
            rule[name].alias(name) for name in ("rank", "label", "priority", "pinned")
        ]
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.struct(
                start.alias("start"), end.alias("end"), *rule_fields
            ),
        )

    return _evaluate_once(
        F.split(
            F.ltrim(F.regexp_replace(normalized_text, rule["pattern"], F.lit(" <$1>"))),
            " ",
        ),
        extract_matches,
    )


def _strictly_contains(other: Column, own: Column) -> Column:
    is_longer = other["end"] - other["start"] > own["end"] - own["start"]
    return (other["start"] <= own["start"]) & (other["end"] >= own["end"]) & is_longer


def _outranks(other: Column, own: Column) -> Column:
    overlaps = (other["start"] < own["end"]) & (own["start"] < other["end"])
    return overlaps & (other["rank"] < own["rank"]) & ~_strictly_contains(own, other)


def _suppress_overlaps(
    detections: Column, suppresses: Callable[[Column, Column], Column]
) -> Column:
    """Filter sorted detections to those that are pinned or not suppressed by an overlapping detection.

    Each rule starts at most one match per word, so overlapping detections are at most
    (longest match length) * (number of matched rules) array positions apart.
    """

    def filter_matches(matches: Column) -> Column:
        def filter_within_radius(radius: Column) -> Column:
            def should_keep(own: Column, i: Column) -> Column:
                neighbor_indices = F.sequence(
                    F.greatest(i - radius, F.lit(0)),
                    F.least(i + radius, F.size(matches) - 1),
                )
                return own["pinned"] | ~F.exists(
                    neighbor_indices,
                    lambda other: suppresses(F.get(matches, other), own),
                )

            return F.filter(matches, should_keep)

        max_length = F.array_max(
            F.transform(matches, lambda match: match["end"] - match["start"])
        )
        return _evaluate_once(
            max_length * F.size(F.array_distinct(matches["rank"])), filter_within_radius
        )

    return _evaluate_once(detections, filter_matches)


def detect_licenses(words: Column, rules: Sequence[LicenseRule] = RULES) -> Column:
    """Return sorted (start, end, rank, label, priority, pinned) detections in ``words``, after resolving overlaps."""
    ranked_rules = sorted(rules, key=lambda rule: -rule.priority)
    rule_records = [
        rule._asdict() | {"pattern": f" ({rule.pattern})(?= )", "rank": rank}
        for rank, rule in enumerate(ranked_rules)
    ]
    keywords = _array_literal(
        sorted({keyword for rule in rules for keyword in rule.keywords}), "string"
    )

    def apply_prefiltered_rules(found_keywords: Column) -> Column:
        def find_matches(normalized_text: Column) -> Column:
            def is_match(rule: Column) -> Column:
                return F.arrays_overlap(rule["keywords"], found_keywords) & F.rlike(
                    normalized_text, rule["pattern"]
                )

            matching_rules = F.filter(
                F.when(
                    F.size(found_keywords) > 0,
                    _array_literal(rule_records, f"struct<{_RULE_SCHEMA}>"),
                ),
                is_match,
            )
            return F.coalesce(
                F.flatten(
                    F.transform(
                        matching_rules,
                        lambda rule: _find_rule_matches(normalized_text, rule),
                    )
                ),
                F.array(),
            )

        return _evaluate_once(
            F.when(
                F.size(found_keywords) > 0,
                F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" ")),
            ),
            find_matches,
        )

    detections = F.sort_array(
        _evaluate_once(F.array_intersect(words, keywords), apply_prefiltered_rules)
    )
    return _suppress_overlaps(
        _suppress_overlaps(detections, _strictly_contains), _outranks
    )


def scan_licenses(
    docs: DataFrame, rules: Sequence[LicenseRule] = RULES, text_col: str = "text"
) -> DataFrame:
    """Add or overwrite ``n_words``, ``detections``, ``licenses`` (sorted distinct labels) and ``license_score``.

    Detections use zero-based word offsets with exclusive ends. The score is the highest detection priority divided
    by 100, or 0 if there are no detections. Null or empty text has zero words, and duplicate rows get the same result.
    """

    def scan_words(words: Column) -> Column:
        def summarize(detections: Column) -> Column:
            return F.struct(
                F.size(words).cast("bigint").alias("n_words"),
                detections.alias("detections"),
                F.sort_array(F.array_distinct(detections["label"])).alias("licenses"),
                (F.coalesce(F.array_max(detections["priority"]), F.lit(0)) / 100).alias(
                    "license_score"
                ),
            )

        return _evaluate_once(detect_licenses(words, rules), summarize)

    lowercase_text = F.translate(
        text_or_empty(text_col), string.ascii_uppercase, string.ascii_lowercase
    )
    return with_struct_fields(
        docs,
        _evaluate_once(
            F.regexp_extract_all(lowercase_text, F.lit(WORD_PATTERN), 0), scan_words
        ),
    )
