"""Revenue and ticket sales pace per fixture."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnout.frames import union_all
from turnout.functions.labels import LIVE_STATUS
from turnout.functions.measures import cents, sum_or_zero
from turnout.functions.times import parse_time
from turnout.operators import catalogue, spend
from turnout.operators.catalogue import MATCH, SEASON_TICKET
from turnout.operators.resolution import FAN_VISIT_KEY, LINE_KEY
from turnout.scaling.joins import balanced_join
from turnout.sources.scratch import materialize

_REVENUE_COLUMNS = ["match_cents", "season_cents", "ancillary_cents", "till_cents"]


def build_revenue_statement(
    products: DataFrame, lines: DataFrame, cashless: DataFrame, fans: DataFrame
) -> DataFrame:
    """Compute revenue per match, in cents, from live tickets, season tickets, ancillaries and tills.

    Season ticket revenue is split evenly across matches, and an ancillary is allocated to the single
    match it is named after. Unallocated revenue goes to a row with a null ``product_id``, so every
    cent is counted exactly once.
    """
    matches = catalogue.filter_products_by_type(products, MATCH).select("product_id")
    revenue_dfs = [
        *_compute_ticket_revenue(products, lines),
        _compute_till_revenue(cashless, fans, matches),
    ]
    sums = [
        sum_or_zero(name).alias(name)
        for name in [*_REVENUE_COLUMNS, "unattributed_till_cents"]
    ]
    statement = (
        union_all(revenue_dfs).groupBy(F.col("match_id").alias("product_id")).agg(*sums)
    )
    return statement.withColumn("total_cents", sum(map(F.col, _REVENUE_COLUMNS)))


def compute_sales_pace(
    products: DataFrame, lines: DataFrame, payments: DataFrame
) -> DataFrame:
    """Count each match's live tickets by ``days_before`` kick-off and compare with earlier matches.

    ``tickets_so_far`` is the running total up to and including that day, and
    ``earlier_fixtures_mean`` is the mean of that total over all earlier matches. Tickets without a
    parseable date are grouped in a separate row.
    """
    fixtures = catalogue.number_fixtures(products)
    live_lines = lines.filter(F.col("status") == LIVE_STATUS).select(
        *LINE_KEY, "transaction_id", "product_id"
    )
    payment_times = payments.select(
        "transaction_id", parse_time(F.col("payment_date")).alias("paid_at")
    )
    daily_sales = (
        balanced_join(live_lines, payment_times, ["transaction_id"], row_id=LINE_KEY)
        .join(
            fixtures.join(catalogue.get_kickoff_times(products), "product_id"),
            "product_id",
        )
        .withColumn("days_before", F.datediff("kickoff", "paid_at"))
        .groupBy("product_id", "fixture_number", "days_before")
        .agg(F.count("*").alias("tickets"))
    )

    # The data is now one row per fixture and day, regardless of sales volume. Replicate each row
    # for every later fixture so that it is included in that fixture's running total.
    fixture_number = F.col("fixture_number")
    days_before = F.col("days_before")
    is_current_fixture = F.col("viewer") == fixture_number
    replicated = daily_sales.withColumn(
        "viewer", F.explode(F.sequence(fixture_number, F.lit(fixtures.count())))
    )
    running_window = Window.partitionBy("viewer").orderBy(days_before.desc_nulls_last())
    current_total, earlier_total = (
        F.when(
            days_before.isNotNull(),
            F.sum(F.when(condition, F.col("tickets")).otherwise(0)).over(
                running_window
            ),
        )
        for condition in (is_current_fixture, ~is_current_fixture)
    )
    pace_columns = {
        "tickets_so_far": current_total,
        "earlier_fixtures_mean": F.try_divide(earlier_total, fixture_number - 1),
    }
    return (
        replicated.withColumns(pace_columns)
        .filter(is_current_fixture)
        .select("product_id", days_before, "tickets", *pace_columns)
    )


def _compute_ticket_revenue(products: DataFrame, lines: DataFrame) -> list[DataFrame]:
    product_type = F.col("product_type")
    amount = F.col("amount")
    sales = materialize(
        lines.filter(F.col("status") == LIVE_STATUS)
        .groupBy("product_id")
        .agg(F.sum(cents(F.col("price"))).alias("amount"))
        .join(products.select("product_id", product_type), "product_id", "full")
    )
    season_total, n_matches = sales.agg(
        sum_or_zero(F.when(product_type == SEASON_TICKET, amount)),
        F.count_if(product_type == MATCH),
    ).first()
    season_share = F.call_function("div", F.lit(season_total), F.lit(max(n_matches, 1)))
    unique_match_id = F.when(F.count("*") == 1, F.min("match_id")).alias("match_id")
    match_lookup = (
        catalogue.find_products_by_match_name(products)
        .groupBy("product_id")
        .agg(unique_match_id)
    )
    ancillaries = sales.filter(
        product_type.isNull() | ~product_type.isin(MATCH, SEASON_TICKET)
    )
    match_sales = sales.filter(product_type == MATCH).select(
        "product_id", amount, season_share
    )
    return [
        match_sales.toDF("match_id", "match_cents", "season_cents"),
        ancillaries.join(match_lookup, "product_id", "left").select(
            "match_id", amount.alias("ancillary_cents")
        ),
        sales.sparkSession.range(1).select(
            (season_total - season_share * n_matches).alias("season_cents")
        ),
    ]


def _compute_till_revenue(
    cashless: DataFrame, fans: DataFrame, matches: DataFrame
) -> DataFrame:
    amount = F.col("till_cents")
    return (
        spend.extract_purchases(cashless)
        .groupBy(*FAN_VISIT_KEY)
        .agg(F.sum("value_cents").alias("till_cents"))
        .join(fans.select("fan_id", F.lit(True).alias("is_known")), "fan_id", "left")
        .join(matches.withColumn("match_id", F.col("product_id")), "product_id", "left")
        .withColumn("unattributed_till_cents", F.when(F.isnull("is_known"), amount))
        .select("match_id", amount, "unattributed_till_cents")
    )
