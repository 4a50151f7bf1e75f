"""Resolve each ticket's transfer chain from its purchaser to its final holder.

Each hop follows the current holder's earliest unused transfer. A hop depends on the previous one,
so tickets are processed in parallel while each chain is traversed sequentially. The number of
transfers that a task holds for any one ticket is bounded.
"""

from collections import defaultdict, deque

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnout.frames import latest_per_key, union_all
from turnout.functions.measures import sum_or_zero
from turnout.operators.resolution import LINE_KEY, parse_transfers
from turnout.scaling.hot_keys import find_hot_keys
from turnout.scaling.joins import balanced_join
from turnout.scaling.windows import look_back
from turnout.sources.scratch import (
    release_materialized,
    materialize,
    replace_materialized,
)

# Tickets with at most this many transfers are resolved in a single array expression.
MAX_SHORT_CHAIN_LENGTH = 64
# Longer chains are processed in pages of at most this many transfers.
PAGE_ROWS = 500_000

_TRANSFER_ORDER = ["transferred_at", "to_fan_id", "from_fan_id"]
_PAGE_KEY = [*LINE_KEY, "page"]
_SENDER_KEY = [*LINE_KEY, "fan_id"]
_TURN_KEY = [*_SENDER_KEY, "turn"]
_HOP_SCHEMA = "ticket_line_id long, fan_id long, turn long, to_fan_id long, hop long"


def resolve_transfer_chains(
    lines: DataFrame,
    transfers: DataFrame,
    short_chain: int = MAX_SHORT_CHAIN_LENGTH,
    page_rows: int = PAGE_ROWS,
) -> DataFrame:
    """Return the final holder, hop count and unused transfer count for each transferred ticket."""
    whole_transfers = transfers.where(F.isnull("product_id")).dropna(
        subset=[*LINE_KEY, "from_fan_id"]
    )
    deduped_transfers = materialize(
        parse_transfers(whole_transfers).select(*LINE_KEY, *_TRANSFER_ORDER).distinct()
    )
    tickets = materialize(
        deduped_transfers.groupBy(*LINE_KEY)
        .agg(F.count("*").alias("recorded"))
        .join(lines.select(*LINE_KEY, "purchaser_fan_id"), LINE_KEY)
    )

    is_short = F.col("recorded") <= short_chain
    resolved = _resolve_short_chains(tickets.where(is_short), deduped_transfers)
    long_chain_tickets = tickets.where(~is_short)
    if not long_chain_tickets.isEmpty():
        resolved = resolved.unionByName(
            _resolve_long_chains(long_chain_tickets, deduped_transfers, page_rows)
        )
    return resolved.select(
        "ticket_line_id",
        "purchaser_fan_id",
        F.col("holder").alias("final_fan_id"),
        "hops",
        (F.col("recorded") - F.col("hops")).alias("unused_transfers"),
    )


def _resolve_short_chains(tickets: DataFrame, transfers: DataFrame) -> DataFrame:
    def make_state(holder: Column, unused: Column) -> Column:
        return F.struct(holder.alias("holder"), unused.alias("unused"))

    def apply_next_transfer(state: Column, _: Column) -> Column:
        position = F.array_position(
            state["unused"]["from_fan_id"], state["holder"]
        ).cast("int")
        transfer = F.get(state["unused"], position - 1)
        next_state = make_state(
            transfer["to_fan_id"], F.array_remove(state["unused"], transfer)
        )
        return F.when(position > 0, next_state).otherwise(state)

    chain = F.col("chain")
    return (
        balanced_join(transfers, tickets, LINE_KEY, "inner")
        .groupBy(*tickets.columns)
        .agg(F.sort_array(F.collect_list(F.struct(*_TRANSFER_ORDER))).alias("chain"))
        .withColumn(
            "end",
            F.aggregate(
                chain, make_state(F.col("purchaser_fan_id"), chain), apply_next_transfer
            ),
        )
        .withColumn("hops", F.col("recorded") - F.size("end.unused"))
        .select(*tickets.columns, "end.holder", "hops")
    )


def _resolve_long_chains(
    tickets: DataFrame, transfers: DataFrame, page_rows: int
) -> DataFrame:
    """Traverse chains iteratively, loading at most two pages of transfers per ticket at a time.

    Pages split a ticket's transfers by time and indicate which senders transfer to each other.
    Each iteration finds the page containing the holder's next transfer, loads the next few
    transfers of every sender on that page, and traverses until it needs one that was not loaded.
    Every iteration advances at least one hop; chains that are chronological, or stay among the
    same fans, take about one iteration per page. Linear segments of a chain are contracted
    beforehand, so their timestamps do not matter.
    """
    ticket_transfers = balanced_join(
        transfers, tickets.select(*LINE_KEY), LINE_KEY, "left_semi"
    )
    holders = materialize(
        tickets.select(*LINE_KEY, F.col("purchaser_fan_id").alias("fan_id"))
    )
    paged_transfers = _assign_turns_and_pages(
        _contract_relays(materialize(ticket_transfers), holders), page_rows
    )
    rows_per_sender = page_rows / F.count("*").over(Window.partitionBy(*_PAGE_KEY))
    quotas = materialize(
        paged_transfers.groupBy(*_PAGE_KEY, "fan_id")
        .count()
        .select(
            *_PAGE_KEY,
            "fan_id",
            (F.col("count") + F.floor(rows_per_sender)).alias("quota"),
        )
    )
    offsets = materialize(
        paged_transfers.where(F.col("turn") == 1).select(
            *_SENDER_KEY, F.lit(0).alias("used")
        )
    )
    next_turn = F.col("used") + 1
    last_turn = F.col("used") + F.col("quota")

    while True:
        active_pages = materialize(
            holders.join(offsets, _SENDER_KEY)
            .withColumn("turn", next_turn)
            .join(paged_transfers, _TURN_KEY)
            .select(*_PAGE_KEY, F.col("fan_id").alias("holder"))
        )
        if active_pages.isEmpty():
            break
        hops = materialize(
            quotas.join(active_pages, _PAGE_KEY)
            .join(offsets, _SENDER_KEY)
            .select(
                *_SENDER_KEY,
                "holder",
                F.explode(F.sequence(next_turn, last_turn)).alias("turn"),
            )
            .join(paged_transfers.drop("page", "length"), _TURN_KEY)
            .groupBy(*LINE_KEY)
            .applyInPandas(_make_chain_walker(), _HOP_SCHEMA)
        )
        all_offsets = offsets.unionByName(
            hops.select(*_SENDER_KEY, F.col("turn").alias("used"))
        )
        offsets = replace_materialized(
            offsets, all_offsets.groupBy(*_SENDER_KEY).agg(F.max("used").alias("used"))
        )
        all_holders = union_all(
            [holders, hops.select(*LINE_KEY, F.col("to_fan_id").alias("fan_id"), "hop")]
        )
        holders = replace_materialized(
            holders, latest_per_key(all_holders, LINE_KEY, ["hop"]).drop("hop")
        )
        release_materialized(active_pages, hops)

    total_hops = sum_or_zero(
        F.when(F.col("turn") <= F.col("used"), F.col("length"))
    ).alias("hops")
    hop_counts = (
        balanced_join(paged_transfers, offsets, _SENDER_KEY, "inner")
        .groupBy(*LINE_KEY)
        .agg(total_hops)
    )
    return tickets.join(holders.withColumnRenamed("fan_id", "holder"), LINE_KEY).join(
        hop_counts, LINE_KEY
    )


def _contract_relays(transfers: DataFrame, purchasers: DataFrame) -> DataFrame:
    """Return transfers from non-relay senders, with the fan each ``reaches`` in ``length`` hops.

    A relay is a fan who receives a ticket once, sends it once and did not purchase it, so the
    ticket can only pass straight through. Paths are contracted by pointer jumping: each iteration
    doubles the number of relays that a transfer skips.
    """
    roles = [
        transfers.select(
            *LINE_KEY, F.col("from_fan_id").alias("fan_id"), F.lit(1).alias("gives")
        ),
        transfers.select(
            *LINE_KEY, F.col("to_fan_id").alias("fan_id"), F.lit(1).alias("receives")
        ),
        purchasers.withColumn("buys", F.lit(1)),
    ]
    is_relay = (
        (F.count("gives") == 1) & (F.count("receives") == 1) & (F.count("buys") == 0)
    )
    relay_flags = materialize(
        union_all(roles).groupBy(*_SENDER_KEY).agg(is_relay.alias("is_relay"))
    )
    edges = transfers.withColumns(
        {"reaches": F.col("to_fan_id"), "length": F.lit(1).cast("long")}
    )
    for fan_col, flag_col in (("from_fan_id", "from_relay"), ("to_fan_id", "at_relay")):
        join_key = [*LINE_KEY, fan_col]
        hot_keys = find_hot_keys(transfers, [*LINE_KEY, fan_col])
        edges = balanced_join(
            edges,
            relay_flags.toDF(*join_key, flag_col),
            join_key,
            "inner",
            hot=hot_keys,
        )

    edges = materialize(edges)
    while not edges.where("at_relay AND NOT from_relay").isEmpty():
        next_edges = edges.where("from_relay").select(
            *LINE_KEY,
            F.col("from_fan_id").alias("reaches"),
            F.struct("*").alias("next"),
        )
        updates = {name: F.col("next")[name] for name in ("reaches", "at_relay")}
        updates["length"] = F.col("length") + F.col("next.length")
        extended_edges = (
            edges.where("at_relay")
            .join(next_edges, [*LINE_KEY, "reaches"])
            .withColumns(updates)
        )
        edges = replace_materialized(
            edges, edges.where("NOT at_relay").unionByName(extended_edges.drop("next"))
        )
    return edges.where("NOT from_relay").drop("from_relay", "at_relay")


def _assign_turns_and_pages(transfers: DataFrame, page_rows: int) -> DataFrame:
    """Return each transfer with its sender (``fan_id``), per-sender rank (``turn``) and ``page``."""
    ranked_by_ticket = materialize(
        look_back(transfers, LINE_KEY, _TRANSFER_ORDER, totals={"place": F.lit(1)})
    )
    ranked_by_sender = look_back(
        ranked_by_ticket,
        [*LINE_KEY, "from_fan_id"],
        ["place"],
        totals={"turn": F.lit(1)},
    )
    page = F.floor((F.col("place") - 1) / page_rows).alias("page")
    endpoints = F.col("from_fan_id").alias("fan_id"), F.col("reaches").alias(
        "to_fan_id"
    )
    return materialize(
        ranked_by_sender.select(*LINE_KEY, *endpoints, "turn", "length", page)
    )


def _make_chain_walker():
    """Return an ``applyInPandas`` function that traverses the loaded transfers of one ticket.

    As a closure it is pickled by value, so executors do not need this package installed.
    """

    def walk_chain(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("turn")
        pending_by_sender = defaultdict(deque)
        for row_index, sender in enumerate(pdf["fan_id"].tolist()):
            pending_by_sender[sender].append(row_index)
        recipients = pdf["to_fan_id"].tolist()
        holder, path = int(pdf["holder"].iloc[0]), []
        while pending_by_sender[holder]:
            path.append(pending_by_sender[holder].popleft())
            holder = recipients[path[-1]]
        return pdf.iloc[path].drop(columns="holder").assign(hop=range(len(path)))

    return walk_chain
