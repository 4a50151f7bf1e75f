"""Allow or block URLs using explicit rules, falling back to learned path templates."""

from collections.abc import Collection, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.functions.text import ascii_lower
from turnout.llm import quality
from turnout.llm.path_templates import TreeSettings, learn_templates, normalize_path
from turnout.llm.texts import let, null_to_empty
from turnout.scaling.joins import balanced_join
from turnout.sources.scratch import materialize

MAX_BAD_PURITY = 0.6

# Keywords commonly found in the URLs of gambling, drug, adult and advertising pages.
FLAGGED_WORDS = "ads adult bets betting casino escort pills poker porn spam viagra warez xxx".split()

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_MARKUP_PATTERN = r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<[^<>]*>"


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching the path prefix ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def extract_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, ASCII-lowercased."""
    return ascii_lower(F.regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 1))


def extract_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return F.regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 2)


def filter_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[UrlRule] = (),
    max_bad_purity: float = MAX_BAD_PURITY,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict, template, bad_purity`` for every page.

    ``is_bad`` is the label column, null for unlabelled rows. The longest matching rule takes
    precedence, with ties broken by input order. If no rule matches, a URL is blocked if its
    template's purity is strictly greater than ``max_bad_purity``, and allowed otherwise.

    URLs that are null or have no ``://`` get an empty host and path, and share one template. Null
    and duplicate ids are passed through, and every duplicate row counts towards its template. Other
    columns are ignored.
    """
    urls = materialize(
        pages.select(
            "page_id",
            extract_host("url").alias("host"),
            extract_path("url").alias("path"),
            normalize_path(extract_path("url")).alias("shape"),
            is_bad.cast("boolean").alias("is_bad"),
        )
    )
    templates = learn_templates(urls, settings)
    matched_rule = _longest_matching_rule(rules, F.col("host"), F.col("path"))
    template_verdict = F.when(F.col("bad_purity") > max_bad_purity, "block").otherwise(
        "allow"
    )
    return balanced_join(
        urls, templates, ["host", "shape"], row_id=["page_id", "path"]
    ).select(
        "page_id",
        "host",
        "path",
        matched_rule[0].alias("rule"),
        F.coalesce(matched_rule[1], template_verdict).alias("verdict"),
        "template",
        "bad_purity",
    )


def weak_label(flagged_words: Collection[str] = FLAGGED_WORDS) -> Column:
    """Build a heuristic label for ``url, html`` rows that have not been manually reviewed.

    A page is labelled bad if its URL contains a flagged word or its visible text fails a quality
    rule. If ``html`` is null, the label is null unless the URL is flagged.
    """
    url_words = F.split(ascii_lower(null_to_empty("url")), "[^a-z]+")
    is_flagged = F.arrays_overlap(
        url_words, F.lit(list(flagged_words)).cast("array<string>")
    )
    text_metrics = quality.compute_text_metrics(
        F.regexp_replace("html", _MARKUP_PATTERN, "\n")
    )
    rules = {**quality.BASE_RULES, **quality.STYLE_RULES}
    is_low_quality = let(
        text_metrics, lambda metrics: F.size(quality.failed_rules(metrics, rules)) > 0
    )
    return is_flagged | F.when(F.isnotnull("html"), is_low_quality)


def _longest_matching_rule(
    rules: Sequence[UrlRule], host: Column, path: Column
) -> Column:
    """Return ``[host + path, verdict]`` for the longest matching rule, or null if none matches."""
    matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.lit([rule.host + rule.path, rule.verdict]),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return F.coalesce(*matches, F.lit(None).cast("array<string>"))
