"""Inject data quality defects at known rates to measure the impact of each.

Random values are derived from row keys, so a seed gives the same result for any partitioning.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.frames import explode_records, union_all
from turnout.functions.draws import DEFAULT_SEED, random_uniform, random_index
from turnout.functions.times import NUM_MESSY_FORMATS, format_messy_time, add_seconds
from turnout.operators import catalogue, cleaning, segments
from turnout.operators.resolution import LINE_KEY, SEAT
from turnout.scaling.hot_keys import NO_HOT_KEYS
from turnout.scaling.joins import balanced_join
from turnout.scaling.sampling import draw_stratified_sample
from turnout.scaling.windows import look_back
from turnout.sources.estate import ClubTables
from turnout.sources.schemas import PRIMARY_KEYS, SCHEMAS
from turnout.sources.scratch import materialize

# Per table: the column to set to null, and the fraction of rows affected.
NULL_RATES = {
    "access_scan": ("ticket_identifier", 0.062),
    "ticket_line": ("status", 0.045),
    "cashless_transaction": ("order_reference", 0.084),
}

# The fraction of match tickets transferred, and of season seats lent at each fixture.
TRANSFER_RATE = 0.11
SEAT_SHARE_RATE = 0.05

# The minimum and maximum number of hours before kick-off at which a ticket is transferred.
NOTICE_HOURS = (2, 72)

# Spelling variants of each category label. The trailing spaces are intentional.
LABEL_VARIANTS = {
    "Adult": ("Adult", "adult", "ADULT", "Volwassene", "Volwassene ", "Adulte"),
    "Youth": ("Youth", "Jeugd", "youth", "Jeune"),
    "Senior": ("Senior", "Senior ", "Senioren"),
    "Invitation": ("Invitation", "Uitnodiging", "INVITATION", "Invitation "),
}

# The ancillary product types sold with a match, and their id offsets from the match's product id.
ANCILLARY_OFFSETS = {"Parking": 1, "Voucher": 2}


def inject_nulls(
    df: DataFrame, column: str, key: str, rate: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Set ``column`` to null in each row with probability ``rate``."""
    keep_value = random_uniform(seed, f"blank {column}", key) >= rate
    return df.withColumn(column, F.when(keep_value, F.col(column)))


def compare_injected_nulls(estate: ClubTables, seed: int = DEFAULT_SEED) -> DataFrame:
    """Return the original and degraded value, as strings, for each row of the ``NULL_RATES`` tables."""
    comparisons = []
    for table, (column, rate) in NULL_RATES.items():
        key = PRIMARY_KEYS[table]
        string_value = F.col(column).cast("string")
        original = estate.table(table).withColumn("original_value", string_value)
        comparisons.append(
            inject_nulls(original, column, key, rate, seed).select(
                F.lit(table).alias("table_name"),
                F.col(key).alias("record_id"),
                "original_value",
                string_value.alias("degraded_value"),
            )
        )
    return union_all(comparisons)


def scramble_timestamps(df: DataFrame, column: str, key: str) -> DataFrame:
    """Add ``scrambled_date``, the timestamp formatted in an ``encoding`` that cycles with the key."""
    with_encoding = df.withColumn(
        "encoding", F.pmod(key, F.lit(NUM_MESSY_FORMATS)).cast("int")
    )
    return with_encoding.withColumn(
        "scrambled_date", format_messy_time(F.col(column), F.col("encoding"))
    )


def scramble_payment_dates(payments: DataFrame) -> DataFrame:
    """Parse each payment date into ``payment_at`` and add a mixed-format ``scrambled_date``."""
    parsed = cleaning.normalize_timestamps(payments, "payment_date", "payment_at")
    return scramble_timestamps(parsed, "payment_at", "transaction_id")


def inject_label_variants(
    lines: DataFrame,
    variants: Mapping[str, Sequence[str]] = LABEL_VARIANTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add each line's ``category`` and a random ``variant_label``, keeping unmapped labels as is."""
    variant_exprs = [
        F.when(
            F.col("category") == category,
            F.lit(list(spellings))[
                random_index(len(spellings), seed, "spelling", *LINE_KEY)
            ],
        )
        for category, spellings in variants.items()
    ]
    categorised = cleaning.canonicalize_labels(lines)
    return categorised.withColumn(
        "variant_label", F.coalesce(*variant_exprs, "category_label")
    )


def build_guest_pool(
    fans: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the fans without a season ticket as ``to_fan_id``, with a zero-based ``pool_index``."""
    seats = segments.get_held_seats(segments.season_lines(lines, products))
    guests = fans.select("fan_id").join(
        seats.select("fan_id").distinct(), "fan_id", "anti"
    )
    numbered = look_back(
        guests.toDF("to_fan_id"), [], ["to_fan_id"], totals={"place": F.lit(1)}
    )
    return materialize(
        numbered.select("to_fan_id", (F.col("place") - 1).alias("pool_index"))
    )


def inject_transfers(
    lines: DataFrame,
    products: DataFrame,
    guest_pool: DataFrame,
    rate: float = TRANSFER_RATE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate a whole-ticket transfer to a guest for each match ticket with probability ``rate``."""
    is_sampled = F.isnotnull("purchaser_fan_id") & (
        random_uniform(seed, "transfer", *LINE_KEY) < rate
    )
    sampled_lines = lines.filter(is_sampled).join(
        catalogue.get_kickoff_times(products), "product_id"
    )
    return (
        _generate_guest_transfers(sampled_lines, guest_pool, seed)
        .filter(F.col("to_fan_id") != F.col("from_fan_id"))
        .withColumn("product_id", F.lit(None).cast("long"))
    )


def inject_seat_shares(
    lines: DataFrame,
    products: DataFrame,
    guest_pool: DataFrame,
    rate: float = SEAT_SHARE_RATE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate single-fixture transfers for exactly ``rate`` of the season seats at every match."""
    seats = (
        segments.season_lines(lines, products)
        .filter(F.isnotnull("purchaser_fan_id"))
        .select(
            *LINE_KEY,
            "purchaser_fan_id",
            F.col("product_id").alias("ticket_product_id"),
        )
        .join(catalogue.map_products_to_fixtures(products), "ticket_product_id")
    )
    sampled_seats = draw_stratified_sample(
        seats, "product_id", LINE_KEY, rate, seed, "seat share"
    )
    return _generate_guest_transfers(sampled_seats, guest_pool, seed)


def merge_shared_visits(visits: DataFrame, transfers: DataFrame) -> DataFrame:
    """Simulate turnstile attendance by adding a visit for every seat lender to the true visits."""
    lenders = transfers.select(
        F.col("from_fan_id").alias("fan_id"), "product_id"
    ).dropna()
    return visits.unionByName(lenders).distinct()


def inject_ancillaries(products: DataFrame) -> DataFrame:
    """Append a parking and a voucher product, named after each match, to the catalogue."""
    ancillaries = explode_records(
        {
            "product_id": F.col("product_id") + offset,
            "product_name": F.concat(F.lit(f"{product_type} "), "product_name"),
            "product_type": product_type,
            "product_date": F.col("product_date"),
        }
        for product_type, offset in ANCILLARY_OFFSETS.items()
    )
    return products.unionByName(
        catalogue.filter_products_by_type(products, catalogue.MATCH).select(ancillaries)
    )


def build_degraded_tables(
    estate: ClubTables, seed: int = DEFAULT_SEED
) -> dict[str, DataFrame]:
    """Return the seven tables with all defects injected, each generated from the original data."""
    lines, products = estate.lines, estate.products
    guest_pool = build_guest_pool(estate.fans, lines, products)
    new_transfers = (
        inject_transfers(lines, products, guest_pool, seed=seed)
        .unionByName(inject_seat_shares(lines, products, guest_pool, seed=seed))
        .withColumn("transferred_at", F.col("transferred_at").cast("string"))
    )
    relabelled_lines = inject_label_variants(lines, seed=seed)
    scrambled_payments = scramble_payment_dates(estate.payments)
    tables = estate.tables() | {
        "product_catalogue": inject_ancillaries(products),
        "ticket_transaction": scrambled_payments.withColumn(
            "payment_date", F.col("scrambled_date")
        ),
        "ticket_line": relabelled_lines.withColumn(
            "category_label", F.col("variant_label")
        ),
        "ticket_transfer": estate.transfers.unionByName(new_transfers),
    }
    for table, (column, rate) in NULL_RATES.items():
        tables[table] = inject_nulls(
            tables[table], column, PRIMARY_KEYS[table], rate, seed
        )
    return {name: df.select(*SCHEMAS[name].names) for name, df in tables.items()}


def _generate_guest_transfers(
    seats: DataFrame, guest_pool: DataFrame, seed: int
) -> DataFrame:
    """Generate one transfer per seat, to a random guest at a random time before ``kickoff``."""
    min_hours, max_hours = NOTICE_HOURS
    notice_hours = min_hours + random_index(
        max_hours - min_hours + 1, seed, "notice", *SEAT
    )
    pool_size = F.nullif(F.lit(guest_pool.count()), F.lit(0))
    assignments = seats.select(
        *SEAT,
        F.col("purchaser_fan_id").alias("from_fan_id"),
        random_index(pool_size, seed, "guest", *SEAT).alias("pool_index"),
        add_seconds(F.col("kickoff"), notice_hours * -3600).alias("transferred_at"),
    )
    transfers = balanced_join(assignments, guest_pool, ["pool_index"], hot=NO_HOT_KEYS)
    return transfers.select(*SCHEMAS["ticket_transfer"].names)
