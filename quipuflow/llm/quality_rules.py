"""Quality rules that check whether a document's character and word distributions are typical of its language.

Each language's reference is a pair of histograms computed from all of its documents in the corpus. Documents are
compared with the reference by Jensen-Shannon distance. Only built-in Spark functions are used.
"""

import math
from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    desc,
    explode,
    expr,
    get,
    greatest,
    inline,
    isnull,
    least,
    length,
    lit,
    log2,
    lower,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    regexp_replace,
    replace,
    row_number,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from quipuflow.llm.expressions import nested_literal, bind_once, total, drop_first
from quipuflow.llm.workspace import Store, workspace
from quipuflow.operators.joins import lookup_join
from quipuflow.staging import materialize_summary, stage

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW = 8
COMMON_WORDS = 24
# Longer words have high cardinality and are mostly rare, so they are counted by hash bucket first.
SHORT_WORD_CHARS = 5
LONG_WORD_BUCKETS = 4_096
# Maximum number of references to inline in the plan. Larger sets stay in a table, read in blocks of about this size.
REFERENCES_AT_ONCE = 256

# Character classes other than spaces, lowercase letters and the catch-all class: line breaks and tabs, uppercase
# letters, caseless letters, digits, and prose punctuation.
_RARER_CLASSES = (
    r"\s",
    r"[\p{Lu}\p{Lt}]",
    r"[\p{Lo}\p{Lm}\p{M}]",
    r"\p{N}",
    r"[\p{P}&&[^#*%&@/\\_]]",
)
_REFERENCE = "struct<lang: string, class_shares: array<double>, words: array<string>, word_shares: array<double>>"


@dataclass(frozen=True)
class LanguageReference:
    """A language's character class and top word frequencies. The last `word_shares` entry covers all other words."""

    lang: str
    class_shares: list[float]
    words: list[str]
    word_shares: list[float]


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet. Each guard is the minimum sample size for its distance check to apply."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_class_distance: float = 0.2
    max_word_distance: float = 0.25
    class_guard_chars: int = 100
    word_guard_words: int = 50


def _count_chars(text: Column, char_class: str) -> Column:
    return length(regexp_replace(text, f"[^{char_class}]+", ""))


def _rarer_characters(text: Column) -> Column:
    return regexp_replace(text, r"[a-z \p{Ll}]+", "")


def _class_counts(text: Column, rare_chars: Column) -> Column:
    """Count spaces, `_RARER_CLASSES`, lowercase letters and the rest. Only the short `rare_chars` is scanned often."""
    n_spaces = octet_length(text) - octet_length(replace(text, lit(" ")))

    def append_remaining_classes(counts: Column) -> Column:
        n_lowercase = length(text) - length(rare_chars) - counts[0]
        return concat(
            counts,
            array(n_lowercase, length(rare_chars) + counts[0] - total(counts, "int")),
        )

    return bind_once(
        array(
            n_spaces,
            *(_count_chars(rare_chars, char_class) for char_class in _RARER_CLASSES),
        ),
        append_remaining_classes,
    )


def _words(text: Column) -> Column:
    """Return all matches of `WORD`. Splitting on a literal character is twice as fast as regex matching."""
    return array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def _median_class_shares(texts: DataFrame) -> DataFrame:
    """Compute each class's median per-document share by `lang`, in thousandths. Junk text would skew a mean."""
    text = col("text")
    counts = bind_once(
        _rarer_characters(text), lambda rare_chars: _class_counts(text, rare_chars)
    )
    by_class = texts.withColumn("chars", length(text)).select(
        "lang", "chars", posexplode(counts)
    )
    levels = by_class.groupBy(
        "lang", "pos", ceil(1000.0 * col("col") / col("chars")).alias("level")
    ).count()
    class_window = Window.partitionBy("lang", "pos")
    in_upper_half = 2 * F.sum("count").over(class_window.orderBy("level")) >= F.sum(
        "count"
    ).over(class_window)
    medians = (
        levels.withColumn("level", when(in_upper_half, col("level")))
        .groupBy("lang", "pos")
        .min("level")
    )
    ordered_medians = sort_array(
        collect_list(struct("pos", col("min(level)").alias("level")))
    )
    return medians.groupBy("lang").agg(ordered_medians["level"].alias("class_levels"))


def _most_common_words(counts: DataFrame) -> DataFrame:
    """Return the top `COMMON_WORDS` alphabetic words per `lang`, in rank order and with their counts."""
    return (
        counts.where(col("word").rlike(r"\A[\p{L}\p{M}]+\z"))
        .withColumn(
            "rank",
            row_number().over(
                Window.partitionBy("lang").orderBy(desc("count"), "word")
            ),
        )
        .where(col("rank") <= COMMON_WORDS)
        .groupBy("lang")
        .agg(sort_array(collect_list(struct("rank", "word", "count"))).alias("common"))
    )


def _word_histograms(texts: DataFrame, min_words: int, store: Store) -> DataFrame:
    """Compute `n_words` and the exact `common` words, of any length, for each `lang` with at least `min_words` words.

    A bucket's count is an upper bound for each word in it. Long words are therefore counted individually, in a second
    scan, only if their bucket is at least as frequent as the last of the top short words.
    """
    word = col("word")
    bucket = when(
        length(word) > SHORT_WORD_CHARS, pmod(F.hash(word), LONG_WORD_BUCKETS)
    )
    raw_words = texts.select("lang", explode(_words(col("text"))).alias("word"))
    bucketed_words = raw_words.withColumn("word", lower(word)).withColumn(
        "bucket", bucket
    )
    counts = store(
        bucketed_words.groupBy(
            "lang", "bucket", when(isnull("bucket"), word).alias("word")
        ).count()
    )
    lang_totals = (
        counts.groupBy("lang")
        .agg(F.sum("count").alias("n_words"))
        .where(col("n_words") >= min_words)
    )
    top_short_words = store(
        lang_totals.join(_most_common_words(counts), "lang", "left")
    )

    min_count = coalesce(get("common", COMMON_WORDS - 1)["count"], lit(0))
    candidates = (
        counts.where("bucket IS NOT NULL")
        .join(top_short_words, "lang")
        .where(col("count") >= min_count)
    )
    buckets = candidates.agg(collect_set("bucket")).first()[0]
    if not buckets:
        return top_short_words
    long_counts = (
        bucketed_words.where(col("bucket").isin(buckets))
        .groupBy("lang", "word")
        .count()
    )
    return lang_totals.join(
        _most_common_words(counts.drop("bucket").unionByName(long_counts)),
        "lang",
        "left",
    )


def fit_references(
    docs: DataFrame, min_words: int = 1_000
) -> list[LanguageReference] | DataFrame:
    """Fit a reference for each `lang` with at least `min_words` words, using the full `text` of every document.

    Returns a list, or a staged DataFrame with `LanguageReference` fields if there are more than `REFERENCES_AT_ONCE`.
    """
    texts = docs.select("lang", "text").where("lang IS NOT NULL AND text != ''")
    with workspace(docs.sparkSession) as store:
        lang_stats = _word_histograms(texts, min_words, store).join(
            _median_class_shares(texts), "lang"
        )
        references = stage(_build_references(lang_stats))
    if references.count() > REFERENCES_AT_ONCE:
        return references
    return [LanguageReference(*row) for row in sorted(references.collect())]


def _build_references(lang_stats: DataFrame) -> DataFrame:
    levels = col("class_levels")
    n_words = col("n_words")
    common = coalesce("common", array())
    word_counts = array_append(
        common["count"], n_words - total(common["count"], "bigint")
    )
    return lang_stats.select(
        "lang",
        transform(levels, lambda level: level / greatest(total(levels), lit(1))).alias(
            "class_shares"
        ),
        common["word"].alias("words"),
        transform(word_counts, lambda count: count / n_words).alias("word_shares"),
    )


def jensen_shannon_distance(counts: Column, shares: Column) -> Column:
    """Return the distance between normalized `counts` and `shares`: 0 if equal, 1 if disjoint, null without counts."""

    def kl_term(p: Column, q: Column) -> Column:
        return when(p == 0, 0.0).otherwise(p * log2(2 * p / (p + q)))

    observed_shares = bind_once(
        total(counts),
        lambda size: transform(counts, lambda count: try_divide(count, size)),
    )
    return sqrt(
        F.abs(
            total(
                zip_with(
                    observed_shares, shares, lambda p, q: kl_term(p, q) + kl_term(q, p)
                )
            )
            / 2
        )
    )


def _window_hashes(items: Column, width: int = 1) -> Column:
    """Hash the `REPEAT_WINDOW` words starting at each position by recursively combining half-width windows."""
    if width >= REPEAT_WINDOW:
        return items
    step = min(width, REPEAT_WINDOW - width)
    combined_hashes = zip_with(
        items, drop_first(items, step), lambda left, right: xxhash64(left, right)
    )
    return bind_once(
        combined_hashes, lambda hashes: _window_hashes(hashes, width + step)
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by windows that occur more than once in the text."""

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return entry["hash"].isin(
                get(sorted_entries, index - 1)["hash"],
                get(sorted_entries, index + 1)["hash"],
            )

        return sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        steps = zip_with(
            starts, drop_first(starts, 1), lambda a, b: least(b - a, lit(REPEAT_WINDOW))
        )
        return total(steps, "int")

    def count_from_windows(windows: Column) -> Column:
        entries = transform(
            windows,
            lambda window, start: struct(window.alias("hash"), start.alias("start")),
        )
        all_distinct = F.size(array_distinct(windows)) == F.size(windows)
        return when(all_distinct, 0).otherwise(
            bind_once(
                bind_once(sort_array(entries), find_duplicate_starts),
                count_covered_words,
            )
        )

    n_full_windows = greatest(F.size(words) - (REPEAT_WINDOW - 1), lit(0))
    return bind_once(
        F.slice(_window_hashes(words), 1, n_full_windows), count_from_windows
    )


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return bind_once(
        lines, lambda non_blank: F.size(non_blank) - F.size(array_distinct(non_blank))
    )


def _common_word_counts(words: Column, common: Column) -> Column:
    """Return the count of each word in `common`, followed by the count of all other words."""

    def count_occurrences(line: Column, word: Column) -> Column:
        padded_word = concat(lit(" "), word, lit(" "))
        return (
            octet_length(line) - octet_length(replace(line, padded_word))
        ) / octet_length(padded_word)

    max_length = array_max(transform(common, lambda word: length(word)))
    candidates = bind_once(
        max_length,
        lambda max_chars: F.filter(words, lambda word: length(word) <= max_chars),
    )
    padded_text = lower(concat(lit(" "), array_join(candidates, "  "), lit(" ")))
    common_counts = bind_once(
        padded_text,
        lambda line: transform(common, lambda word: count_occurrences(line, word)),
    )
    return bind_once(
        common_counts,
        lambda counts: array_append(counts, F.size(words) - total(counts)),
    )


def _distance_to_limit_ratio(
    distance: Column, limit: float, shares: Column, size: Column, min_size: int
) -> Column:
    """Divide `distance` by its limit, widened by twice the divergence expected from sampling noise at this `size`."""
    sampling_noise = (F.size(shares) - 1) / (8 * math.log(2) * size)
    return when(
        size >= max(min_size, 1), distance / sqrt(limit**2 + 2 * sampling_noise)
    ).otherwise(0.0)


def _compare_to_reference(
    class_counts: Column, words: Column, reference: Column, limits: QualityThresholds
) -> Column:
    """Return a struct of both distances to a reference. `excess` comes first so results sort from best to worst."""
    class_shares = reference["class_shares"]
    word_shares = reference["word_shares"]

    def build_result(distances: Column) -> Column:
        excess = greatest(
            _distance_to_limit_ratio(
                distances[0],
                limits.max_class_distance,
                class_shares,
                total(class_counts),
                limits.class_guard_chars,
            ),
            _distance_to_limit_ratio(
                distances[1],
                limits.max_word_distance,
                word_shares,
                F.size(words),
                limits.word_guard_words,
            ),
        )
        return struct(
            excess.alias("excess"),
            distances[1].alias("word_distance"),
            distances[0].alias("class_distance"),
            reference["lang"].alias("reference_lang"),
        )

    class_distance = jensen_shannon_distance(class_counts, class_shares)
    word_distance = jensen_shannon_distance(
        _common_word_counts(words, reference["words"]), word_shares
    )
    return bind_once(array(class_distance, word_distance), build_result)


def _best_reference_match(
    class_counts: Column, words: Column, references: Column, limits: QualityThresholds
) -> Column:
    """Return the best match among `references`, or null if there are none."""
    return array_min(
        transform(
            references,
            lambda reference: _compare_to_reference(
                class_counts, words, reference, limits
            ),
        )
    )


def _needs_language_search(declared_fit: Column) -> Column:
    """Check whether all languages must be searched, because `lang` is null or the document fails its reference."""
    return col("lang").isNull() | coalesce(declared_fit["excess"] > 1, lit(False))


def _quality_metrics(compute_fit: Callable[[Column, Column], Column]) -> Column:
    """Compute the base metric columns for `text`, followed by the `fit` of its class counts and words."""
    text = coalesce("text", lit(""))

    def build_metrics(
        words: Column, rare_chars: Column, class_counts: Column
    ) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": total(drop_first(class_counts, 2), "int"),
            "n_symbols": _count_chars(rare_chars, SYMBOLS),
            "n_dup_lines": _count_duplicate_lines(text),
            "n_repeat_words": _count_repeated_words(words),
        }
        fit = compute_fit(class_counts, words)
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items()),
            fit.alias("fit"),
        )

    def measure_features(features: Column) -> Column:
        words = features["words"]
        rare_chars = features["rarer"]
        return bind_once(
            _class_counts(text, rare_chars),
            lambda class_counts: build_metrics(words, rare_chars, class_counts),
        )

    features = struct(
        _words(text).alias("words"), _rarer_characters(text).alias("rarer")
    )
    return inline(transform(array(features), measure_features))


def _measure_with_reference_list(
    docs: DataFrame, references: list[LanguageReference], limits: QualityThresholds
) -> DataFrame:
    """Return `doc_id` and `_quality_metrics`, using the declared language if it passes, otherwise the nearest."""
    all_references = nested_literal(
        [asdict(reference) for reference in references], f"array<{_REFERENCE}>"
    )
    declared_references = F.filter(
        all_references, lambda reference: reference["lang"] == col("lang")
    )

    def find_best_fit(class_counts: Column, words: Column) -> Column:
        nearest = _best_reference_match(class_counts, words, all_references, limits)
        return bind_once(
            _best_reference_match(class_counts, words, declared_references, limits),
            lambda fit: when(_needs_language_search(fit), nearest).otherwise(fit),
        )

    return docs.select("doc_id", _quality_metrics(find_best_fit))


def _measure_with_reference_table(
    docs: DataFrame, references: DataFrame, limits: QualityThresholds
) -> DataFrame:
    """Like `_measure_with_reference_list`, but join on `lang` and cross join only rows needing a language search."""
    reference = struct(*references.columns)
    references_by_lang = materialize_summary(
        references.select("lang", array(reference).alias("candidates"))
    )
    metrics = _quality_metrics(
        lambda class_counts, words: _best_reference_match(
            class_counts, words, col("candidates"), limits
        )
    )
    joined = lookup_join(
        docs.select("doc_id", "lang", "text"), references_by_lang, ["lang"], "left"
    )
    measured = joined.select("lang", "text", "doc_id", metrics)
    base_cols = measured.columns[2:-1]
    needs_search = _needs_language_search(col("fit"))
    measured = stage(
        measured.withColumns(
            {
                "text": when(needs_search, col("text")),
                "row": monotonically_increasing_id(),
            }
        )
    )

    block_id = pmod(xxhash64("lang"), references.count() // REFERENCES_AT_ONCE + 1)
    blocks = stage(
        references.groupBy(block_id)
        .agg(collect_list(reference).alias("candidates"))
        .select("candidates")
    )
    text = coalesce("text", lit(""))
    features = struct(
        _class_counts(text, _rarer_characters(text)).alias("classes"),
        _words(text).alias("words"),
    )
    fit = bind_once(
        features,
        lambda doc: _best_reference_match(
            doc["classes"], doc["words"], col("candidates"), limits
        ),
    )
    block_fits = (
        measured.where(needs_search)
        .crossJoin(blocks)
        .select("row", *base_cols, fit.alias("fit"))
    )
    nearest = block_fits.groupBy("row", *base_cols).agg(F.min("fit").alias("fit"))
    return (
        measured.where(~needs_search)
        .select(*base_cols, "fit")
        .unionByName(nearest.drop("row"))
    )


def apply_quality_rules(
    docs: DataFrame,
    references: list[LanguageReference] | DataFrame,
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Compute quality metrics and a `kept` flag from each row's full `text`. No shuffle if `references` is a list.

    `base_failed` flags texts that are too short or too repetitive; null text is treated as empty. Other rows are kept
    if both histograms are within the limits of some reference, reported as `reference_lang`, so a wrong or null
    `lang` is tolerated. If the declared language has no reference, the distances are null and only the base rules
    apply. Duplicate rows and null ids are evaluated like any other row. Ties go to the first language by name.
    """
    measure = (
        _measure_with_reference_table
        if isinstance(references, DataFrame)
        else _measure_with_reference_list
    )
    measured = measure(docs, references, limits)
    base_failed = expr(
        f"n_words < {limits.min_words} OR 100 * n_repeat_words > {limits.max_repeat_percent} * n_words"
    )
    return measured.select(
        *measured.columns[:-1],
        base_failed.alias("base_failed"),
        (~base_failed & coalesce(col("fit.excess") <= 1, lit(True))).alias("kept"),
        "fit.reference_lang",
        "fit.class_distance",
        "fit.word_distance",
    )
