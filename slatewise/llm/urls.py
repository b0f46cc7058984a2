"""URL filtering by rules, falling back to the likelihood ratio of two character-level language models.

One Markov model is trained on the URLs that the rules allow and another on those they block. Witten-Bell smoothing
interpolates all context lengths, so a long context is weighted by how much evidence supports it. The counts cover all
URLs and stay in DataFrames, and rows are processed with built-in Spark functions only.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatewise.functions.numeric import deterministic_uniform, sigmoid
from slatewise.llm.calibration import Calibration, fit_calibrations
from slatewise.llm.tables import text_or_empty
from slatewise.operators.frames import broadcast_if_small, lookup_table
from slatewise.sources.folders import materialize

ALLOW, BLOCK = VERDICTS = ("allow", "block")
# An n-gram or URL outside the N most frequent accounts for at most 1/N of all occurrences, so it cannot be a hot key.
MAX_FREQUENT_KEYS = 500_000

_START, _END = "\x02", "\x03"
_DEFAULT_PROBABILITY = 1 / 256
# Log ratios are summed as fixed-point integers so that scores do not depend on row order.
_UNITS_PER_NAT = 2**30


class UrlRule(NamedTuple):
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


class MarkovModels(NamedTuple):
    """Per-verdict counts: occurrences of each (context, next character), and total and distinct counts per context."""

    order: int
    followers: DataFrame
    contexts: DataFrame


def _extract_after_scheme(url: Column, pattern: str) -> Column:
    return F.regexp_extract(text_or_empty(url), f"(?s)://{pattern}", 1)


def extract_url_host(url: Column) -> Column:
    """Return the ASCII-lowercased text from the first ``://`` to the next ``/``, ``?`` or ``#``; empty if absent."""
    return F.translate(
        _extract_after_scheme(url, "([^/?#]*)"),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def extract_url_path(url: Column) -> Column:
    """Return the text from the end of the host to the next ``?`` or ``#``."""
    return _extract_after_scheme(url, "[^/?#]*([^?#]*)")


def longest_matching_rule(
    host: Column, path: Column, rules: Sequence[UrlRule]
) -> Column:
    """Return the longest matching rule as a (rule, verdict) struct, or null. Ties go to the rule listed first."""
    if any(rule.verdict not in VERDICTS for rule in rules):
        raise ValueError(f"A rule's verdict is one of {VERDICTS}")
    matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _char_ngrams(order: int) -> Column:
    """Explode ``text`` into padded n-grams of length ``order``, one per character plus one for the end marker."""
    padded = F.concat(F.lit(_START * (order - 1)), "text", F.lit(_END))
    # Consuming a character after the lookahead makes the regex advance by code points.
    return F.explode(
        F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{order}}}))."), 1)
    ).alias("gram")


def _expand_context_lengths(ngrams_df: DataFrame, order: int) -> DataFrame:
    """Explode each n-gram into one row per context length, from 0 to ``order - 1``."""
    depth = F.col("depth")
    return ngrams_df.withColumn(
        "depth", F.explode(F.sequence(F.lit(0), F.lit(order - 1)))
    ).withColumns(
        {
            "context": F.substring("gram", order - depth, depth),
            "follower": F.substring("gram", order, 1),
        }
    )


def fit_markov_models(examples_df: DataFrame, order: int) -> MarkovModels:
    """Count character n-grams of length up to ``order`` across all (text, verdict) examples."""
    ngram_counts_df = (
        examples_df.select("verdict", _char_ngrams(order))
        .groupBy("gram")
        .agg(
            *[
                F.count_if(F.col("verdict") == verdict).alias(verdict)
                for verdict in VERDICTS
            ]
        )
    )
    transition_counts_df = materialize(
        _expand_context_lengths(ngram_counts_df, order)
        .groupBy("context", "follower")
        .agg(*[F.sum(name).alias(name) for name in VERDICTS])
    )
    context_counts_df = transition_counts_df.groupBy("context").agg(
        *[F.sum(verdict).alias(f"{verdict}_total") for verdict in VERDICTS],
        *[
            F.count_if(F.col(verdict) > 0).alias(f"{verdict}_kinds")
            for verdict in VERDICTS
        ],
    )
    return MarkovModels(
        order, broadcast_if_small(transition_counts_df), lookup_table(context_counts_df)
    )


def _smoothed_probability(levels: Column, verdict: str) -> Column:
    def interpolate(lower_order_prob: Column, level: Column) -> Column:
        count = F.coalesce(level[verdict], F.lit(0))
        total = level[f"{verdict}_total"]
        n_distinct = level[f"{verdict}_kinds"]
        return F.when(
            total > 0, (count + n_distinct * lower_order_prob) / (total + n_distinct)
        ).otherwise(lower_order_prob)

    return F.aggregate(levels, F.lit(_DEFAULT_PROBABILITY), interpolate)


def _skew_aware_join(
    df: DataFrame, lookup_df: DataFrame, on: str, frequency_col: str, n_hot_keys: int
) -> DataFrame:
    """Inner-join to a materialized lookup table, broadcasting the most frequent keys so only rare ones are shuffled."""
    if lookup_df.count() <= n_hot_keys:
        return df.join(F.broadcast(lookup_df), on)
    hot_keys_df = F.broadcast(
        materialize(lookup_df.orderBy(F.desc(frequency_col), on).limit(n_hot_keys))
    )
    rare_joined_df = df.join(hot_keys_df, on, "left_anti").join(
        broadcast_if_small(lookup_df), on
    )
    return df.join(hot_keys_df, on).unionByName(rare_joined_df)


def compute_log_likelihood_ratios(
    texts_df: DataFrame, models: MarkovModels, n_hot_ngrams: int = MAX_FREQUENT_KEYS
) -> DataFrame:
    """Replace ``text`` with ``log_ratio``, the per-character mean of log P(block model) - log P(allow model).

    The remaining columns must uniquely identify each row. The ``n_hot_ngrams`` most frequent n-grams are aggregated
    per text before any shuffle. This setting affects the query plan but not the result.
    """
    key_cols = texts_df.drop("text").columns
    ngrams_df = texts_df.select(*key_cols, _char_ngrams(models.order))
    count_cols = [
        f"{verdict}{suffix}"
        for verdict in VERDICTS
        for suffix in ("", "_total", "_kinds")
    ]
    log_ratio = F.log(
        _smoothed_probability(F.col("levels"), BLOCK)
        / _smoothed_probability(F.col("levels"), ALLOW)
    )
    ngram_scores_df = materialize(
        _expand_context_lengths(
            ngrams_df.groupBy("gram").agg(F.count("*").alias("n_uses")), models.order
        )
        .join(models.followers, ["context", "follower"], "left")
        .join(models.contexts, "context", "left")
        .groupBy("gram", "n_uses")
        .agg(
            F.sort_array(F.collect_list(F.struct("depth", *count_cols))).alias("levels")
        )
        .select(
            "gram",
            "n_uses",
            F.rint(log_ratio * _UNITS_PER_NAT).cast("bigint").alias("units"),
        )
    )
    mean_log_ratio = F.sum("units") / F.count("*") / _UNITS_PER_NAT
    scored_df = _skew_aware_join(
        ngrams_df, ngram_scores_df, "gram", "n_uses", n_hot_ngrams
    )
    return scored_df.groupBy(*key_cols).agg(mean_log_ratio.alias("log_ratio"))


def filter_urls(
    pages_df: DataFrame,
    rules: Sequence[UrlRule],
    url_col: str = "url",
    order: int = 6,
    block_above: float = 0.5,
    holdout_fraction: float = 0.2,
    common_keys: int = MAX_FREQUENT_KEYS,
) -> DataFrame:
    """Add or overwrite ``host``, ``path``, ``rule``, ``verdict``, ``log_ratio`` and ``block_probability``.

    A matching rule takes precedence. Other pages are blocked if their probability, calibrated on a holdout set of the
    rule-matched URLs, exceeds ``block_above``. The models use everything after ``://`` and deduplicate URLs. A null
    URL or one without ``://`` is scored as an empty string. If the holdout set is empty, every probability is 0.5,
    which the default threshold allows. Empty input returns empty output.

    The ``common_keys`` most frequent n-grams and URLs are broadcast, so a hot URL's pages are never shuffled to a
    single task.
    """
    url = F.col(url_col)
    parsed_df = (
        pages_df.select(
            F.struct("*").alias("page"),
            extract_url_host(url).alias("host"),
            extract_url_path(url).alias("path"),
            _extract_after_scheme(url, "[^/?#]*(.*)").alias("rest"),
        )
        .withColumns(
            {
                "text": F.concat("host", "rest"),
                "ruled": longest_matching_rule(F.col("host"), F.col("path"), rules),
            }
        )
        .withColumn("key", F.unhex(F.md5("text")))
    )
    page_urls_df = parsed_df.select("key", "text", "ruled.verdict")
    urls_df = materialize(
        page_urls_df.groupBy(*page_urls_df.columns).agg(F.count("*").alias("n_pages"))
    )
    has_rule = F.col("verdict").isNotNull()
    is_holdout = deterministic_uniform(0, "key") < holdout_fraction

    url_scores_df = materialize(
        compute_log_likelihood_ratios(
            urls_df,
            fit_markov_models(urls_df.filter(has_rule & ~is_holdout), order),
            common_keys,
        )
    )
    holdout_df = url_scores_df.filter(has_rule & is_holdout)
    calibration = fit_calibrations(
        holdout_df, F.col("log_ratio"), F.col("verdict") == BLOCK, F.lit(BLOCK)
    ).get(BLOCK, Calibration())

    block_probability = sigmoid(calibration.log_odds(F.col("log_ratio")))
    added_cols = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": F.col("ruled.rule"),
        "verdict": F.coalesce(
            "ruled.verdict",
            F.when(block_probability > block_above, BLOCK).otherwise(ALLOW),
        ),
        "log_ratio": F.col("log_ratio"),
        "block_probability": block_probability,
    }
    passthrough_cols = [
        F.col("page")[name].alias(name)
        for name in pages_df.columns
        if name.lower() not in added_cols
    ]
    scored_df = _skew_aware_join(
        parsed_df, url_scores_df.drop("verdict"), "key", "n_pages", common_keys
    )
    return scored_df.select(
        *passthrough_cols, *[value.alias(name) for name, value in added_cols.items()]
    )
