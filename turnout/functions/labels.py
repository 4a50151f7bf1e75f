"""Category and status mappings for ticket lines."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from turnout.functions.text import ascii_upper

UNMAPPED = "Unmapped"

# Known English, Dutch and French spellings of each ticket category.
CATEGORY_SPELLINGS = {
    "Adult": ("ADULT", "VOLWASSENE", "ADULTE"),
    "Youth": ("YOUTH", "JEUGD", "JEUNE"),
    "Senior": ("SENIOR", "SENIOREN"),
    "Invitation": ("INVITATION", "UITNODIGING"),
}

# Status codes used by the ticketing system.
LIVE_STATUS = 1
CANCELLED_STATUS = 2

Spellings = Mapping[str, Sequence[str]]


def normalize_label(label: Column) -> Column:
    """Normalize a label for comparison by trimming spaces and uppercasing ASCII letters."""
    return ascii_upper(F.trim(label))


def category_of(label: Column, spellings: Spellings = CATEGORY_SPELLINGS) -> Column:
    """Map a free-text label to its category, or ``Unmapped``. No fuzzy matching is applied."""
    pairs = [
        (spelling, category)
        for category, variants in spellings.items()
        for spelling in variants
    ]
    lookup = F.create_map(*[F.lit(text) for pair in pairs for text in pair])
    return F.coalesce(F.try_element_at(lookup, normalize_label(label)), F.lit(UNMAPPED))


def nearest_spelling(
    normalized_label: Column,
    max_distance: int,
    spellings: Spellings = CATEGORY_SPELLINGS,
) -> Column:
    """Return the closest known spelling by Levenshtein distance, as ``(edits, spelling, category)``.

    Ties are broken alphabetically. Returns null if no spelling is within ``max_distance``.
    """
    candidates = []
    for category, variants in spellings.items():
        for spelling in variants:
            distance = F.levenshtein(normalized_label, F.lit(spelling), max_distance)
            candidate = F.struct(
                distance.alias("edits"),
                F.lit(spelling).alias("spelling"),
                F.lit(category).alias("category"),
            )
            candidates.append(F.when(distance >= 0, candidate))
    return F.array_min(F.array(*candidates))


def status_label(status: Column) -> Column:
    """Map a status code to its label. Null is ``unclassified``: neither a sale nor a cancellation."""
    return (
        F.when(status.isNull(), "unclassified")
        .when(status == LIVE_STATUS, "live")
        .when(status == CANCELLED_STATUS, "cancelled")
        .otherwise("other")
    )
