"""Build the lapsed segment: season ticket holders who attended none of the recent fixtures.

The segment is computed with two attribution methods. The naive method attributes every scan of a
season ticket to its holder, regardless of who used it. The resolved method attributes each visit
to the actual attendee, on any ticket.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.frames import explode_records, union_all
from turnout.functions.draws import DEFAULT_SEED, random_uniform
from turnout.functions.measures import (
    cents,
    percentage,
    bit_mask,
    sum_or_zero,
    zero_flag,
)
from turnout.operators.audits import compute_defect_rate
from turnout.operators.catalogue import SEASON_TICKET, filter_rows_by_product_type
from turnout.operators.resolution import (
    aggregate_barcode_visits,
    credit_visits,
    join_ticket_lines,
    select_visits_by_role,
)
from turnout.scaling.sampling import flag_stratified_sample
from turnout.sources.scratch import materialize

CONTROL_SHARE = 0.1

# Additional barcode loss rates to simulate, per mille: zero, then 1x, 2x and 4x the baseline rate.
LOSS_RATES_PER_MILLE = (0, 62, 124, 248)

_MASK_BITS = 64


def season_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return the season ticket lines, regardless of status."""
    return filter_rows_by_product_type(lines, products, SEASON_TICKET)


def get_held_seats(season_ticket_lines: DataFrame) -> DataFrame:
    """Return season ticket lines that have a purchaser (the holder), renamed to ``fan_id``."""
    held_seats = season_ticket_lines.filter(F.isnotnull("purchaser_fan_id"))
    return held_seats.withColumnRenamed("purchaser_fan_id", "fan_id")


def naive_visits(visits: DataFrame, season_ticket_lines: DataFrame) -> DataFrame:
    """Return ``fan_id, product_id`` for scans of a holder's season ticket, not deduplicated."""
    return select_visits_by_role(
        join_ticket_lines(visits, season_ticket_lines), "purchaser_fan_id"
    )


def count_fixtures_per_holder(
    holders: DataFrame, window: Sequence[int], **visits_by_name: DataFrame
) -> DataFrame:
    """Count each holder's window fixtures in each named visits DataFrame, keeping zero counts."""
    masks = _build_window_bitmasks(holders, window, visits_by_name).filter("is_holder")
    counts = [
        _count_fixtures_in_mask(F.col(name), window).alias(name)
        for name in visits_by_name
    ]
    return masks.select("fan_id", *counts)


def compare_segments(
    holders: DataFrame, naive: DataFrame, resolved: DataFrame, window: Sequence[int]
) -> DataFrame:
    """Return each holder's window fixture count and lapsed flag under both methods."""
    counts = count_fixtures_per_holder(
        holders, window, naive_fixtures=naive, resolved_fixtures=resolved
    )
    return counts.withColumns(
        {
            "in_naive_segment": zero_flag(F.col("naive_fixtures")),
            "in_resolved_segment": zero_flag(F.col("resolved_fixtures")),
        }
    )


def segment_size_aggregates(
    is_naive_lapsed: Column, is_resolved_lapsed: Column
) -> list[Column]:
    """Return aggregates for both segment sizes and the holders missed by the naive method.

    The naive method has both false positives and false negatives, so the missed count is not the
    difference between the two sizes.
    """
    return [
        F.count_if(is_naive_lapsed).alias("naive_segment_size"),
        F.count_if(is_resolved_lapsed).alias("resolved_segment_size"),
        F.count_if(is_resolved_lapsed & ~is_naive_lapsed).alias("missed_by_naive"),
    ]


def with_missed_percentage(segment_sizes: DataFrame) -> DataFrame:
    """Add the missed holders as a percentage of the resolved segment."""
    pct_missed = percentage(
        F.col("missed_by_naive"), F.col("resolved_segment_size"), places=1
    )
    return segment_sizes.withColumn("pct_of_true_segment_missed", pct_missed)


def segment_impact(comparison: DataFrame) -> DataFrame:
    """Return one row counting lapsed holders who look active because others used their seat."""
    size_aggs = segment_size_aggregates(
        F.col("in_naive_segment") == 1, F.col("in_resolved_segment") == 1
    )
    return with_missed_percentage(comparison.agg(*size_aggs))


def count_unattributable_scans(scans: DataFrame, window: Sequence[int]) -> DataFrame:
    """Return one row counting window scans with no barcode, which neither method can attribute."""
    window_scans = scans.filter(F.col("product_id").isin(window))
    return compute_defect_rate(window_scans, F.isnull("ticket_identifier")).select(
        F.col("defects").alias("unattributable_scans_in_window"),
        F.col("rows").alias("total_scans_in_window"),
        F.col("pct").alias("pct_of_window"),
    )


def build_error_matrix(
    comparison: DataFrame, seats: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Aggregate holders, season revenue and renewals for all four segment flag combinations."""
    revenue = seats.groupBy("fan_id").agg(
        F.sum(cents(F.col("price"))).alias("season_cents")
    )
    renewal_decisions = outcomes.select(
        "fan_id", "renewed", F.lit(True).alias("is_decided")
    )

    def build_cell(naive: int, resolved: int):
        in_cell = (F.col("in_naive_segment") == naive) & (
            F.col("in_resolved_segment") == resolved
        )
        return {
            "in_naive_segment": naive,
            "in_resolved_segment": resolved,
            "holders": F.count_if(in_cell),
            "season_cents": sum_or_zero(F.when(in_cell, F.col("season_cents"))),
            "decided": F.count_if(in_cell & F.col("is_decided")),
            "renewals": F.count_if(in_cell & (F.col("renewed") == 1)),
        }

    return (
        comparison.join(revenue, "fan_id")
        .join(renewal_decisions, "fan_id", "left")
        .agg(
            explode_records(
                build_cell(naive, resolved) for naive in (0, 1) for resolved in (0, 1)
            )
        )
        .withColumn("pct_renewed", percentage(F.col("renewals"), F.col("decided")))
    )


def segment_by_master_account(
    holders: DataFrame,
    resolved_visits: DataFrame,
    accounts: DataFrame,
    window: Sequence[int],
) -> DataFrame:
    """Compute the resolved segment per master account, counting visits on any linked account."""
    attendance_mask = F.col("came")
    merged_mask = F.array(
        *[F.bit_or(attendance_mask[i]) for i in _mask_word_indices(window)]
    )
    is_lapsed = F.col("is_holder") & (
        _count_fixtures_in_mask(attendance_mask, window) == 0
    )
    return (
        _build_window_bitmasks(holders, window, {"came": resolved_visits})
        .join(accounts.select("fan_id", "master_fan_id"), "fan_id", "left")
        .groupBy(F.coalesce("master_fan_id", "fan_id").alias("master_fan_id"))
        .agg(
            F.count_if("is_holder").alias("holder_accounts"),
            F.count_if(is_lapsed).alias("lapsed_accounts"),
            _count_fixtures_in_mask(merged_mask, window).alias("merged_fixtures"),
        )
        .filter(F.col("holder_accounts") > 0)
        .withColumn("in_merged_segment", zero_flag(F.col("merged_fixtures")))
    )


def simulate_loss_sensitivity(
    holders: DataFrame,
    window_scans: DataFrame,
    lines: DataFrame,
    transfers: DataFrame,
    rates_per_mille: Sequence[int] = LOSS_RATES_PER_MILLE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Simulate how many active holders would be misclassified as lapsed at higher barcode loss.

    Each scan gets one uniform random draw and is dropped at every loss rate above that value. A
    holder therefore appears lapsed at all rates above their maximum draw, so a single attendee
    resolution pass covers every rate.
    """
    random_draw = random_uniform(seed, "barcode loss", "scan_id")
    visits = aggregate_barcode_visits(
        window_scans, F.max(random_draw).alias("draw"), F.count("*").alias("scans")
    )
    fan_scan_stats = (
        credit_visits(visits, lines, transfers)
        .select(F.col("attendee_fan_id").alias("fan_id"), *visits.columns)
        .distinct()
        .groupBy("fan_id")
        .agg(F.max("draw").alias("highest_draw"), F.sum("scans").alias("scans"))
    )

    def build_rate_metrics(per_mille: int):
        rate = per_mille / 1000
        falsely_lapsed = F.count_if(F.col("highest_draw") < rate)
        # Sum decimals rather than doubles so that the result does not depend on row order.
        prob_all_lost = F.pow(F.lit(rate), "scans").cast("decimal(38,27)")
        return {
            "loss_per_mille": per_mille,
            "resolved_segment_size": F.count_if(F.isnull("scans")) + falsely_lapsed,
            "falsely_lapsed": falsely_lapsed,
            "expected_falsely_lapsed": sum_or_zero(prob_all_lost).cast("double"),
        }

    return holders.join(fan_scan_stats, "fan_id", "left").agg(
        explode_records(map(build_rate_metrics, rates_per_mille))
    )


def build_campaign_audience(
    comparison: DataFrame,
    fans: DataFrame,
    control_share: float = CONTROL_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return lapsed holders with their email, split into ``contact`` and ``control`` arms.

    The control group is stratified by ``in_naive_segment``, with an exact share from each stratum.
    """
    lapsed_holders = materialize(
        comparison.filter(F.col("in_resolved_segment") == 1)
        .join(fans, "fan_id", "left")
        .select("fan_id", "email", "in_naive_segment")
    )
    flagged = flag_stratified_sample(
        lapsed_holders,
        "in_naive_segment",
        ["fan_id"],
        control_share,
        seed,
        "control group",
    )
    arm = F.when(F.col("is_drawn"), "control").otherwise("contact")
    return flagged.select(*lapsed_holders.columns, arm.alias("arm"))


def _build_window_bitmasks(
    holders: DataFrame, window: Sequence[int], visits_by_name: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per fan with ``is_holder`` and a bitmask for each named visits DataFrame.

    Holders and visits are unioned and aggregated instead of joined, so partial aggregation reduces
    an account with many tickets to one row per task before the shuffle. Each bitmask has one bit
    per window fixture, stored as an array of 64-bit words sized to fit the window.
    """
    fixture_index = (
        F.array_position(F.lit(list(window)).cast("array<long>"), F.col("product_id"))
        - 1
    )
    combined = union_all(
        [holders.select("fan_id", F.lit(True).alias("is_holder"))]
        + [
            df.select("fan_id", fixture_index.alias(name))
            for name, df in visits_by_name.items()
        ]
    )

    def build_mask_word(name: str, word_index: int) -> Column:
        offset = F.col(name) - word_index * _MASK_BITS
        return F.bit_or(
            F.when(offset.between(0, _MASK_BITS - 1), bit_mask(offset)).otherwise(0)
        )

    word_indices = _mask_word_indices(window)
    masks = [
        F.array(*[build_mask_word(name, i) for i in word_indices]).alias(name)
        for name in visits_by_name
    ]
    return combined.groupBy("fan_id").agg(
        F.bool_or("is_holder").alias("is_holder"), *masks
    )


def _mask_word_indices(window: Sequence[int]) -> range:
    return range(len(window) // _MASK_BITS + 1)


def _count_fixtures_in_mask(mask: Column, window: Sequence[int]) -> Column:
    return sum(F.bit_count(mask[i]).cast("long") for i in _mask_word_indices(window))
