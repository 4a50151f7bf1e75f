"""Rule-based document quality filtering, and rejection of hosts with high failure rates.

Each host's failure rate is shrunk towards the global rate using a beta prior fitted to the corpus.
This keeps a host with two documents from being rejected by chance, while the estimate for a host
with thousands is dominated by its own data.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.llm.texts import (
    WORD_PATTERN,
    document_key,
    let,
    null_to_empty,
    semi_join_on_key,
)
from turnout.scaling.joins import balanced_join
from turnout.sources.scratch import materialize

Rules = Mapping[str, Callable[[Column], Column]]

REPEAT_WINDOW_WORDS = 8
MAX_HOST_FAILURE_RATE = 0.5

# Each rule takes the struct from ``compute_text_metrics`` and returns true if the text fails.
BASE_RULES: Rules = {
    "too_short": lambda metrics: metrics.n_words < 20,
    "repeated_phrases": lambda metrics: 100 * metrics.n_repeat_words
    > 30 * metrics.n_words,
}
STYLE_RULES: Rules = {
    "symbols": lambda metrics: 100 * metrics.n_symbols > 25 * metrics.n_words,
    "repeated_lines": lambda metrics: 100 * metrics.n_dup_lines > 50 * metrics.n_lines,
    "shouting": lambda metrics: 100 * metrics.n_capitals > 40 * metrics.word_chars,
}

# Minimum and maximum prior strength, as an equivalent number of documents. Without the upper bound,
# a corpus of similar hosts would produce a prior that no amount of per-host data could outweigh.
_PRIOR_STRENGTH = (2.0, 1000.0)
_REPORTED_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def evaluate_documents(
    docs: DataFrame,
    host_col: str = "source",
    rules: Rules = STYLE_RULES,
    max_failure_rate: float = MAX_HOST_FAILURE_RATE,
) -> DataFrame:
    """Return each row's ``doc_id``, main text metrics, quality verdict and failure reasons.

    ``base_failed`` is true if any of ``BASE_RULES`` failed; ``failed_rules`` lists the failures from
    both ``BASE_RULES`` and ``rules``. ``host_failure_rate`` and ``host_rejected`` come from
    ``evaluate_hosts``, grouped by ``host_col``. A document is ``kept`` unless it fails a rule or its
    host is rejected.

    Null or empty text has no words and therefore fails as too short. A document with a null host is
    evaluated on its text alone. Null and duplicate ids are passed through, and every duplicate row
    counts towards its host. Other columns are ignored.
    """
    return _compute_verdicts(docs, host_col, rules, max_failure_rate).drop("key")


def filter_by_quality(
    docs: DataFrame,
    host_col: str = "source",
    rules: Rules = STYLE_RULES,
    max_failure_rate: float = MAX_HOST_FAILURE_RATE,
) -> DataFrame:
    """Return the rows that ``evaluate_documents`` marks as ``kept``, with all columns unchanged."""
    accepted_df = _compute_verdicts(docs, host_col, rules, max_failure_rate).filter(
        "kept"
    )
    return semi_join_on_key(docs, document_key("text", host_col), accepted_df)


def evaluate_hosts(
    outcomes: DataFrame, max_failure_rate: float = MAX_HOST_FAILURE_RATE
) -> DataFrame:
    """Aggregate ``host, failed`` rows into a failure rate and rejection flag per host.

    Returns ``host, n_docs, n_failed, host_failure_rate, host_rejected``. The rate is the posterior
    mean under the fitted prior. A host is rejected if its rate is strictly greater than
    ``max_failure_rate``. Rows with a null host are excluded.
    """
    host_stats = materialize(
        outcomes.filter(F.isnotnull("host"))
        .groupBy("host")
        .agg(F.count("*").alias("n_docs"), F.count_if("failed").alias("n_failed"))
    )
    alpha, beta = fit_beta_prior(host_stats)
    rate = (F.col("n_failed") + alpha) / (F.col("n_docs") + alpha + beta)
    return host_stats.withColumns(
        {"host_failure_rate": rate, "host_rejected": rate > max_failure_rate}
    )


def fit_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Fit a beta prior to per-host ``n_docs, n_failed`` counts and return ``(alpha, beta)``.

    Uses the beta-binomial method of moments (Kleinman, 1973): the more the failure rates vary
    beyond what their sample sizes explain, the weaker the prior.
    """
    size = F.col("n_docs").cast("double")
    failed = F.col("n_failed").cast("double")
    n_hosts, n_docs, n_failed, sum_sq_sizes, weighted_sum_sq_rates = host_stats.agg(
        F.count("*"),
        F.sum(size),
        F.sum(failed),
        F.sum(size * size),
        F.sum(failed * failed / size),
    ).first()
    min_strength, max_strength = _PRIOR_STRENGTH
    mean = n_failed / n_docs if n_hosts else 0.0
    strength = min_strength
    if 0 < mean < 1 and 1 < n_hosts < n_docs:
        dispersion = (weighted_sum_sq_rates - n_failed * mean) / (mean * (1 - mean))
        dof = n_hosts - 1
        correlation = (dispersion - dof) / (n_docs - sum_sq_sizes / n_docs - dof)
        strength = max(min_strength, 1 / max(correlation, 1 / (max_strength + 1)) - 1)
    return mean * strength, (1 - mean) * strength


def compute_text_metrics(text: Column | str) -> Column:
    """Return a struct of counts over the full text, splitting words on ASCII whitespace.

    ``word_chars`` counts code points in words, ``n_symbols`` the characters ``#*$%&|<>``,
    ``n_lines`` the non-blank lines and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts the words covered by any eight-word window that occurs more than once.
    """
    text = null_to_empty(text)

    def build_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        }
        return F.struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        F.array(all_words, non_blank_lines),
        lambda pair: build_metrics(pair[0], pair[1]),
    )


def failed_rules(metrics: Column, rules: Rules) -> Column:
    """Return an array of the names of the failed rules, given a ``compute_text_metrics`` struct."""
    names = [F.when(predicate(metrics), name) for name, predicate in rules.items()]
    return F.array_compact(F.array(*names))


def _compute_verdicts(
    docs: DataFrame, host_col: str, rules: Rules, max_failure_rate: float
) -> DataFrame:
    metrics_df = materialize(
        docs.select(
            document_key("text", host_col).alias("key"),
            F.col(host_col).alias("host"),
            compute_text_metrics("text").alias("measures"),
        )
    )
    failures = failed_rules(F.col("measures"), {**rules, **BASE_RULES})
    outcomes = metrics_df.withColumn("failed", F.size(failures) > 0)
    host_verdicts = evaluate_hosts(outcomes, max_failure_rate)
    is_host_rejected = F.coalesce("host_rejected", F.lit(False))
    return balanced_join(outcomes, host_verdicts, ["host"], row_id=["key"]).select(
        F.col("key.id").alias("doc_id"),
        *[f"measures.{name}" for name in _REPORTED_METRICS],
        (F.size(failed_rules(F.col("measures"), BASE_RULES)) > 0).alias("base_failed"),
        (~F.col("failed") & ~is_host_rejected).alias("kept"),
        F.array_join(F.sort_array(failures), ",").alias("failed_rules"),
        "host",
        "host_failure_rate",
        is_host_rejected.alias("host_rejected"),
        "key",
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated windows.

    Candidate windows are found cheaply by sorting hashes, then verified by sorting their text.
    """
    window_size = REPEAT_WINDOW_WORDS
    n_windows = F.size(words) - (window_size - 1)

    def get_window(items: Column, start: Column) -> list[Column]:
        return [items[start + offset] for offset in range(window_size)]

    # Structs sort slowly, so both sort keys are scalars with the window's start index as a suffix.
    def build_hash_keys(hashes: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), n_windows - 1),
            lambda start: F.shiftleft(F.xxhash64(*get_window(hashes, start)), 32)
            + start,
        )

    def build_text_key(hash_key: Column) -> Column:
        start = hash_key.bitwiseAND(2**32 - 1).cast("int")
        return F.concat_ws(
            "\t", F.concat_ws(" ", *get_window(words, start)), start.cast("string")
        )

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda pos, i: F.least(pos - F.get(starts, i - 1), F.lit(window_size)),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    hash_keys = let(F.transform(words, lambda word: F.xxhash64(word)), build_hash_keys)
    candidates = F.transform(
        _keys_with_duplicate_prefix(hash_keys, lambda key: F.shiftright(key, 32)),
        build_text_key,
    )
    duplicates = _keys_with_duplicate_prefix(
        candidates, lambda key: F.substring_index(key, "\t", 1)
    )
    starts = F.transform(
        duplicates, lambda key: F.substring_index(key, "\t", -1).cast("int")
    )
    return F.when(
        n_windows > 1, let(F.sort_array(starts), count_covered_words)
    ).otherwise(0)


def _keys_with_duplicate_prefix(
    keys: Column, get_prefix: Callable[[Column], Column]
) -> Column:
    """Return the keys that share their prefix with at least one other key."""

    def find_duplicates(sorted_keys: Column) -> Column:
        def filter_adjacent_matches(prefixes: Column) -> Column:
            return F.filter(
                sorted_keys,
                lambda _, i: prefixes[i].isin(
                    F.get(prefixes, i - 1), F.get(prefixes, i + 1)
                ),
            )

        return let(F.transform(sorted_keys, get_prefix), filter_adjacent_matches)

    return let(F.sort_array(keys), find_duplicates)
