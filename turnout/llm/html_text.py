"""Extract the main text of web pages by removing each site's boilerplate template.

Every element's subtree is hashed, Spark counts how many of a host's pages contain each hash, and
frequently recurring subtrees are removed. Layout slots that rotate through a few recurring
subtrees, such as ad slots, are removed too. Frequency counts cannot detect boilerplate that is
unique to each page, such as reader comments, or any boilerplate on a host with few pages. The
remaining content is therefore narrowed to the article using markup heuristics.
"""

from collections.abc import Collection, Iterator
from itertools import accumulate, chain, compress
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from turnout.llm.html_outline import Element, Outline, Role
from turnout.llm.texts import let
from turnout.llm.urls import extract_host
from turnout.llm.workers import (
    Batches,
    rows_to_batches,
    in_slices,
    map_batches,
    split_batch,
)
from turnout.scaling.joins import balanced_join
from turnout.sources.scratch import materialize


class RecurrenceThreshold(NamedTuple):
    """Minimum count and fraction of a host's distinct pages that a template subtree appears on."""

    pages: int
    share: float

    def is_reached(self, page_count: Column, host_page_count: Column) -> Column:
        """Return whether ``page_count`` meets both the count and the fraction threshold."""
        return (page_count >= self.pages) & (page_count >= self.share * host_page_count)


LAYOUT_RECURRENCE = RecurrenceThreshold(pages=3, share=0.2)
# Articles are often quoted or syndicated, so prose is boilerplate only if it is on most pages.
PROSE_RECURRENCE = RecurrenceThreshold(pages=5, share=0.8)
# A layout position is a slot if recurring subtrees make up at least this fraction of its uses.
SLOT_MIN_FRACTION = 0.8

_PAGE_FIELDS = {"page_id": pa.int64(), "url": pa.string()}
_ELEMENT_FIELDS = dict(
    zip(Element._fields, [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int8()])
)
_OUTLINE_SCHEMA = pa.schema(
    {
        **_PAGE_FIELDS,
        "size": pa.int64(),
        "blocks": pa.list_(pa.string()),
        "elements": pa.list_(pa.struct(_ELEMENT_FIELDS)),
        "content": pa.binary(),
    }
)
_TEXT_SCHEMA = pa.schema(
    {
        **_PAGE_FIELDS,
        "text": pa.string(),
        "n_chars": pa.int64(),
        "n_template_chars": pa.int64(),
    }
)
_PROSE_ROLES = (Role.HEADLINE, Role.PARAGRAPH)
_MAX_PAGE_BYTES_PER_BATCH = 4 << 20


def extract_main_text(
    pages: DataFrame,
    layout_threshold: RecurrenceThreshold = LAYOUT_RECURRENCE,
    prose_threshold: RecurrenceThreshold = PROSE_RECURRENCE,
) -> DataFrame:
    """Return ``page_id, url, text, n_chars, n_template_chars`` for each ``page_id, url, html`` row.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with a single space. ``n_template_chars`` counts the characters in the removed recurring
    subtrees. ``prose_threshold`` applies to a subtree that is a headline or paragraph, is inside an
    article, or contains most of the page's text; ``layout_threshold`` applies to all others. Both
    thresholds are inclusive.

    Null or empty HTML produces empty text. Pages with the same main text, including duplicate rows,
    are counted once during template detection, so duplicated content is not mistaken for
    boilerplate. A page whose URL is null or has no host is processed with markup heuristics only.
    Null and duplicate IDs are preserved. Other columns are ignored.
    """
    sanitized = pages.select(
        F.col("page_id").cast("long"),
        *[F.make_valid_utf8(name).alias(name) for name in ("url", "html")],
    )
    outlines = map_batches(sanitized, _parse_page_batches, _OUTLINE_SCHEMA)
    host = F.nullif(extract_host("url"), F.lit(""))
    outlines = materialize(outlines.withColumn("host", host), compression="zstd")
    templates = materialize(
        _detect_site_templates(outlines, layout_threshold, prose_threshold)
    )
    joined = balanced_join(outlines, templates, ["host"], row_id=["page_id", "url"])
    projected = joined.select(*_PAGE_FIELDS, "size", "blocks", "elements", "template")
    return map_batches(projected, _strip_boilerplate_batches, _TEXT_SCHEMA)


def main_content_mask(
    outline: Outline, excluded: Collection[Element] = ()
) -> list[bool]:
    """Return a mask of the blocks that are main text after removing the ``excluded`` subtrees.

    If the page has articles, use their text. Otherwise, drop link lists and use the main element or
    the whole page, narrowed to the smallest element that contains the headline and most of the
    remaining text.
    """
    mask = [
        not is_excluded
        for is_excluded in outline.inside(
            [*excluded, *outline.with_role([Role.CHROME])]
        )
    ]
    if any(
        article_mask := _and_masks(
            mask, outline.inside(outline.with_role([Role.ARTICLE]))
        )
    ):
        return article_mask
    mask = _and_masks(
        mask,
        [
            not in_link_list
            for in_link_list in outline.inside(outline.with_role([Role.LINKS]))
        ],
    )
    if any(
        main_mask := _and_masks(mask, outline.inside(outline.with_role([Role.MAIN])))
    ):
        mask = main_mask

    char_offsets = _cumulative_char_counts(outline, mask)
    headline = next(
        (e for e in outline.with_role([Role.HEADLINE]) if mask[e.first]), None
    )
    for element in outline.elements if headline else ():
        size, headline_size = (
            char_offsets[e.end] - char_offsets[e.first] for e in (element, headline)
        )
        has_most_text = size > max(headline_size, char_offsets[-1] / 2)
        if has_most_text and element.first <= headline.first < element.end:
            return _and_masks(mask, outline.inside([element]))
    return mask


def _detect_site_templates(
    outlines: DataFrame,
    layout_threshold: RecurrenceThreshold,
    prose_threshold: RecurrenceThreshold,
) -> DataFrame:
    """Return ``host, template`` with each host's recurring subtree digests and slot positions.

    Every entry must appear on a minimum fraction of the host's pages, which bounds the size of a
    template to that of a few average pages.
    """
    hash_columns = [F.col("elements")[name].alias(name) for name in ("place", "digest")]
    distinct_pages = materialize(
        outlines.filter(F.isnotnull("host"))
        .groupBy("host", "content")
        .agg(F.min(F.arrays_zip(*hash_columns)).alias("subtrees"))
    )

    def dedup_sorted(subtrees: Column) -> Column:
        return F.filter(
            subtrees, lambda subtree, i: ~F.get(subtrees, i - 1).eqNullSafe(subtree)
        )

    page_count = F.col("pages")
    host_page_count = F.col("host_pages")
    is_prose = F.isnull("place")
    frequent_digest = F.when(
        F.col("count") >= min(layout_threshold.pages, prose_threshold.pages),
        F.col("digest"),
    )
    subtree_counts = materialize(
        distinct_pages.select(
            "host", F.inline(let(F.sort_array("subtrees"), dedup_sorted))
        )
        .groupBy("host", "place", "digest")
        .count()
        .groupBy("host", "place", frequent_digest.alias("digest"))
        .agg(F.sum("count").alias("pages"))
    )
    host_counts = distinct_pages.groupBy("host").agg(F.count("*").alias("host_pages"))
    is_template = F.when(
        is_prose, prose_threshold.is_reached(page_count, host_page_count)
    ).otherwise(layout_threshold.is_reached(page_count, host_page_count))
    recurring_count = F.sum(F.when(F.isnotnull("digest"), page_count))
    is_slot = layout_threshold.is_reached(recurring_count, host_page_count) & (
        recurring_count >= SLOT_MIN_FRACTION * F.sum(page_count)
    )
    template_hashes = F.array_append(
        F.collect_list(F.when(is_template, F.col("digest"))),
        F.when(is_slot, F.col("place")),
    )
    return (
        balanced_join(subtree_counts, host_counts, ["host"], row_id=["place", "digest"])
        .groupBy("host", "place", "host_pages")
        .agg(F.explode(F.array_compact(template_hashes)).alias("hash"))
        .groupBy("host")
        .agg(F.collect_set("hash").alias("template"))
    )


def _parse_page_batches(batches: Batches) -> Batches:
    pages = chain.from_iterable(
        batch.to_pylist() for batch in in_slices(batches, "html")
    )
    return rows_to_batches(map(_parse_page, pages), _OUTLINE_SCHEMA, "html")


def _parse_page(page: dict) -> dict:
    outline = Outline.of(page["html"] or "")
    content_mask = main_content_mask(outline)
    char_offsets = _cumulative_char_counts(outline, content_mask)
    article_mask = outline.inside(outline.with_role([Role.ARTICLE]))

    def is_prose(element: Element) -> bool:
        has_most_text = (
            char_offsets[element.end] - char_offsets[element.first]
            > char_offsets[-1] / 2
        )
        return (
            has_most_text or element.role in _PROSE_ROLES or article_mask[element.first]
        )

    return page | {
        "size": len(page["html"] or ""),
        "blocks": outline.blocks,
        # Prose is not part of the layout, so clear its layout position.
        "elements": [
            e._replace(place=None) if is_prose(e) else e for e in outline.elements
        ],
        "content": xxh64_digest(
            " ".join(compress(outline.blocks, content_mask)).encode()
        ),
    }


def _strip_boilerplate_batches(batches: Batches) -> Batches:
    def iter_pages() -> Iterator[dict]:
        for batch in batches:
            for sub_batch in split_batch(
                batch, batch["size"].to_numpy(), _MAX_PAGE_BYTES_PER_BATCH
            ):
                yield from sub_batch.to_pylist()

    return rows_to_batches(map(_strip_boilerplate, iter_pages()), _TEXT_SCHEMA, "text")


def _strip_boilerplate(page: dict) -> dict:
    outline = Outline(
        page["blocks"], [Element(**element) for element in page["elements"]]
    )
    template_hashes = set(page["template"] or ())
    boilerplate = [
        e
        for e in outline.elements
        if e.digest in template_hashes or e.place in template_hashes
    ]
    text = " ".join(compress(outline.blocks, main_content_mask(outline, boilerplate)))
    n_template_chars = _cumulative_char_counts(outline, outline.inside(boilerplate))[-1]
    text_fields = {
        "text": text,
        "n_chars": len(text),
        "n_template_chars": n_template_chars,
    }
    return {name: page[name] for name in _PAGE_FIELDS} | text_fields


def _cumulative_char_counts(outline: Outline, mask: list[bool]) -> list[int]:
    """Return prefix sums of the lengths of the blocks selected by ``mask``, from 0 to the total."""
    return [
        0,
        *accumulate(
            len(block) * is_selected for block, is_selected in zip(outline.blocks, mask)
        ),
    ]


def _and_masks(left: list[bool], right: list[bool]) -> list[bool]:
    return [a and b for a, b in zip(left, right)]
