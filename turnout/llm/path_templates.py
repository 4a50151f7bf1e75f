"""Learn a tree of path templates for each host from labelled URLs.

Paths are generalised in three steps. Numbers and IDs become ``{n}``. Segments that are rare at
their depth become ``{var}``. Finally, sibling branches whose bad-label rate does not differ
significantly from their parent's are merged into ``*``. Aggregations and joins cover all depths
and hosts at once, so deep paths need no extra passes and large hosts do not cause skew.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnout.scaling.joins import balanced_join
from turnout.sources.scratch import materialize

# Matches a hexadecimal ID or UUID with at least one digit, or any run of digits.
_IDENTIFIER_PATTERN = r"(?i)\b(?=[a-f-]{0,36}[0-9])[0-9a-f][0-9a-f-]{7,63}\b|[0-9]+"
_COUNT_COLUMNS = ("n_urls", "n_labelled", "n_bad")


@dataclass(frozen=True)
class TreeSettings:
    """Parameters for building and scoring a template tree.

    A segment must appear in at least ``min_support`` URLs to remain a literal. A branch is not
    merged if its bad-label rate is more than ``z_score`` standard errors from its parent's. A
    template's purity is smoothed towards the rate for the rest of its host, which is in turn
    smoothed towards the global rate. Both priors use a pseudo-count of ``prior_labels``.
    """

    min_support: int = 3
    z_score: float = 3.0
    prior_labels: float = 3.0


def normalize_path(path: Column | str) -> Column:
    """Replace numbers and IDs in a path with ``{n}`` and drop empty segments."""
    segments = F.split(F.regexp_replace(path, _IDENTIFIER_PATTERN, "{n}"), "/")
    return F.array_join(F.array_remove(segments, ""), "/")


def learn_templates(
    urls: DataFrame, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Return ``host, shape, template, bad_purity`` learned from ``host, shape, is_bad`` rows.

    ``is_bad`` is null for unlabelled URLs, which contribute to the tree structure but not to the
    purity scores. If there are no labels, every purity is 0.
    """
    path_counts = materialize(
        urls.groupBy("host", "shape").agg(
            F.count("*").alias("n_urls"),
            F.count("is_bad").alias("n_labelled"),
            F.count_if("is_bad").alias("n_bad"),
        )
    )
    # Key segment rows by a path hash to avoid repeating the full path for every segment.
    path_counts = path_counts.withColumn("path_id", F.unhex(F.md5("shape")))
    segments = path_counts.select(
        "host",
        "path_id",
        *_COUNT_COLUMNS,
        F.posexplode(F.split("shape", "/")).alias("depth", "segment")
    )
    segments = _merge_similar_branches(
        _generalise_rare_segments(segments, settings.min_support), settings.z_score
    )

    ordered_segments = F.sort_array(F.collect_list(F.struct("depth", "segment")))[
        "segment"
    ]
    template = F.concat(F.lit("/"), F.array_join(ordered_segments, "/")).alias(
        "template"
    )
    templates = segments.groupBy("host", "path_id").agg(template)
    path_counts = materialize(path_counts.join(templates, ["host", "path_id"]))
    purities = _compute_purities(path_counts, settings.prior_labels)
    scored_paths = balanced_join(
        path_counts, purities, ["host", "template"], row_id=["path_id"]
    )
    return scored_paths.select("host", "shape", "template", "bad_purity")


def _generalise_rare_segments(segments: DataFrame, min_support: int) -> DataFrame:
    segment_keys = ["host", "depth", "segment"]
    frequent_segments = _sum_counts(segments, segment_keys).filter(
        F.col("n_urls") >= min_support
    )
    return _replace_unmatched_segments(
        segments, frequent_segments.select(segment_keys), "{var}"
    )


def _merge_similar_branches(segments: DataFrame, z_score: float) -> DataFrame:
    path_window = Window.partitionBy("host", "path_id").orderBy("depth")
    prefix_hash = F.bit_xor(F.xxhash64("depth", "segment")).over(
        path_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    segments = materialize(
        segments.withColumn("parent", F.coalesce(prefix_hash, F.lit(0)))
    )

    branch_keys = ["host", "parent", "segment"]
    parent_keys = ["host", "parent"]
    branch_counts = materialize(_sum_counts(segments, branch_keys))
    parent_stats = branch_counts.groupBy(parent_keys).agg(
        F.count("*").alias("n_branches"),
        F.try_divide(F.sum("n_bad"), F.sum("n_labelled")).alias("rate"),
    )
    expected_bad = F.col("n_labelled") * F.col("rate")
    is_significant = F.abs(F.col("n_bad") - expected_bad) > z_score * F.sqrt(
        expected_bad * (1 - F.col("rate"))
    )
    joined = balanced_join(branch_counts, parent_stats, parent_keys, row_id=["segment"])
    retained_branches = joined.filter(is_significant | (F.col("n_branches") == 1))
    return _replace_unmatched_segments(
        segments, retained_branches.select(branch_keys), "*"
    )


def _compute_purities(path_counts: DataFrame, prior_labels: float) -> DataFrame:
    """Return ``host, template, bad_purity`` with each template's smoothed bad-label rate."""

    def smoothed_rate(n_bad: Column, n_labelled: Column, prior_rate: Column) -> Column:
        rate = F.try_divide(
            n_bad + prior_labels * prior_rate, n_labelled + prior_labels
        )
        return F.coalesce(rate, prior_rate)

    template_counts = materialize(_sum_counts(path_counts, ["host", "template"]))
    n_bad = F.col("n_bad")
    n_labelled = F.col("n_labelled")
    global_rate = (
        template_counts.agg(F.try_divide(F.sum(n_bad), F.sum(n_labelled))).first()[0]
        or 0.0
    )
    host_counts = _sum_counts(template_counts, ["host"]).select(
        "host", F.struct(n_bad, n_labelled).alias("of_host")
    )
    host_totals = F.col("of_host")
    leave_one_out_rate = smoothed_rate(
        host_totals.n_bad - n_bad,
        host_totals.n_labelled - n_labelled,
        F.lit(global_rate),
    )
    return balanced_join(
        template_counts, host_counts, ["host"], row_id=["template"]
    ).select(
        "host",
        "template",
        smoothed_rate(n_bad, n_labelled, leave_one_out_rate).alias("bad_purity"),
    )


def _sum_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in _COUNT_COLUMNS])


def _replace_unmatched_segments(
    segments: DataFrame, literal_segments: DataFrame, wildcard: str
) -> DataFrame:
    """Replace each segment that has no match in ``literal_segments`` with ``wildcard``."""
    flagged = literal_segments.withColumn("is_named", F.lit(True))
    joined = balanced_join(
        segments, flagged, literal_segments.columns, row_id=["path_id"]
    )
    segment = F.when(F.col("is_named"), F.col("segment")).otherwise(wildcard)
    return joined.withColumn("segment", segment).drop("is_named")
