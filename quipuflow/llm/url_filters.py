"""URL allow/block classification by longest matching rule, falling back to boosted trees on lexical features.

Uses only built-in Spark functions. Classification shuffles only if the suffix table is too large to broadcast.
"""

import string
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    concat,
    count_if,
    get,
    least,
    length,
    lit,
    log2,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    substring_index,
    transform,
    translate,
    try_divide,
    when,
)

from quipuflow.llm.boosted_trees import (
    MAX_BIN,
    BoostedTrees,
    BoostingConfig,
    fit_boosted_trees,
)
from quipuflow.llm.expressions import nested_literal, bind_once, total
from quipuflow.operators.joins import lookup_join
from quipuflow.staging import materialize_summary

# Counts for up to this many suffixes are inlined in the query plan. Larger tables are joined instead.
LISTED_SUFFIXES = 2_000
_URL_PARTS_PATTERN = r"(?s)://([^/?#]*)([^?#]*)(?:\?([^#]*))?"


def _parts(url_col: str) -> dict[str, Column]:
    url = coalesce(url_col, lit(""))
    host, path, query = (
        regexp_extract(url, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return {"url": url, "host": host, "path": path, "query": query}


def _host_suffix() -> Column:
    return substring_index(substring_index("host", ".", -1), ":", 1)


def _entropy(text: Column) -> Column:
    """Return the Shannon entropy of `text` in bits per character."""

    def entropy_term(char: Column) -> Column:
        return bind_once(
            1 - length(replace(text, char)) / length(text),
            lambda prob: -prob * log2(prob),
        )

    return total(
        transform(
            array_distinct(regexp_extract_all(text, lit("(?s)."), 0)), entropy_term
        )
    )


def _with_suffix_counts(urls: DataFrame, suffixes: list[dict] | DataFrame) -> DataFrame:
    """Add per-suffix `urls` and `blocked` counts to URLs parsed by `_parts`. Unseen suffixes get nulls."""
    if isinstance(suffixes, DataFrame):
        return lookup_join(
            urls.withColumn("suffix", _host_suffix()), suffixes, ["suffix"], "left"
        )
    lookup = nested_literal(
        suffixes, "array<struct<suffix: string, urls: bigint, blocked: bigint>>"
    )
    counts = get(
        lookup, array_position(lookup["suffix"], _host_suffix()).cast("int") - 1
    )
    return urls.withColumns({name: counts[name] for name in ("urls", "blocked")})


def _feature_bins(base_rate: float) -> Column:
    """Return binned lexical features for the output of `_with_suffix_counts`. Counts are binned on a log scale.

    The features are lengths, host and path depth, query parameter and hyphen counts, digit ratios, entropies, and
    the host suffix's frequency and smoothed block rate in the training data.
    """
    url, host = col("url"), col("host")
    suffix_urls, suffix_blocked = (
        coalesce(name, lit(0)) for name in ("urls", "blocked")
    )
    lengths = [length(part) for part in ("url", "host", "path")]
    separators = {"host": ".", "path": "/", "query": "&;"}
    segment_counts = [
        regexp_count(part, lit(f"[^{chars}]+")) for part, chars in separators.items()
    ]
    counts = [*lengths, *segment_counts, regexp_count(host, lit("-")), suffix_urls]
    digit_ratios = [
        try_divide(regexp_count(part, lit("[0-9]")), length(part))
        for part in (url, host)
    ]
    features = [
        *(8 * log2(1 + count) for count in counts),
        *(32 * ratio for ratio in digit_ratios),
        *(8 * _entropy(part) for part in (url, host)),
        MAX_BIN * (suffix_blocked + 20 * base_rate) / (suffix_urls + 20),
    ]
    return array(
        *(
            least(coalesce(F.round(value), lit(0)), lit(MAX_BIN)).cast("int")
            for value in features
        )
    )


@dataclass(frozen=True)
class UrlModel:
    """Fitted URL classifier: labelled and blocked counts per suffix, the overall block rate, and the trees."""

    suffixes: list[dict] | DataFrame
    usual_rate: float
    trees: BoostedTrees


def fit_url_model(
    labelled: DataFrame, boosting: BoostingConfig = BoostingConfig()
) -> UrlModel:
    """Fit a model predicting `blocked` from `url`. Null labels are ignored; with no labels, it allows every URL."""
    urls = (
        labelled.selectExpr("url", "boolean(blocked) AS label")
        .where("label IS NOT NULL")
        .withColumns(_parts("url"))
    )
    counts = F.count("*").alias("urls"), count_if("label").alias("blocked")
    suffixes = materialize_summary(
        urls.groupBy(_host_suffix().alias("suffix")).agg(*counts)
    )
    n_suffixes, n_urls, n_blocked = (
        suffixes.agg(F.count("*"), F.sum("urls"), F.sum("blocked")).fillna(0).first()
    )
    if n_suffixes <= LISTED_SUFFIXES:
        suffixes = [
            row.asDict()
            for row in sorted(
                suffixes.collect(), key=lambda row: (-row.urls, row.suffix)
            )
        ]
    base_rate = n_blocked / max(n_urls, 1)
    examples = _with_suffix_counts(urls, suffixes).select(
        _feature_bins(base_rate).alias("bins"), "label"
    )
    return UrlModel(suffixes, base_rate, fit_boosted_trees(examples, boosting))


def _longest_matching_rule(rules: Mapping[str, str]) -> Column:
    sorted_rules = [
        {
            "rule": rule,
            "verdict": rules[rule],
            "domain": f".{rule.partition('/')[0]}",
            "path": "".join(rule.partition("/")[1:]),
        }
        for rule in sorted(rules, key=lambda rule: (-len(rule), rule))
    ]

    def matches_url(rule: Column) -> Column:
        return concat(lit("."), "host").endswith(rule["domain"]) & col(
            "path"
        ).startswith(rule["path"])

    data_type = (
        "array<struct<rule: string, verdict: string, domain: string, path: string>>"
    )
    return get(F.filter(nested_literal(sorted_rules, data_type), matches_url), 0)


def classify_urls(
    pages: DataFrame, rules: Mapping[str, str], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Return each row's `page_id`, `host`, `path`, matching `rule` (if any), `verdict` and model `block_score`.

    `rules` maps a host and path prefix such as `example.org/es/` to `allow` or `block`. A rule matches that prefix
    on the host and all its subdomains. The longest rule takes precedence, with ties broken lexicographically.
    If no rule matches, URLs scoring above `threshold` are blocked. A null URL, or one without `://`, has an empty
    host and path. Duplicate rows and null ids are classified like any other row.
    """
    urls = _with_suffix_counts(
        pages.select("page_id", "url").withColumns(_parts("url")), model.suffixes
    )
    score = bind_once(_feature_bins(model.usual_rate), model.trees.probability)
    fallback = when(col("block_score") > threshold, "block").otherwise("allow")
    return urls.withColumns(
        {"ruling": _longest_matching_rule(rules), "block_score": score}
    ).select(
        "page_id",
        "host",
        "path",
        "ruling.rule",
        coalesce("ruling.verdict", fallback).alias("verdict"),
        "block_score",
    )
