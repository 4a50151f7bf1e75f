"""Product catalogue lookups: fixtures, their order, and the products valid for each.

The catalogue grows with the fixture calendar rather than attendance, so it stays small however
large the other tables get. No broadcast hint is used: Spark broadcasts it based on its size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnout.functions.times import parse_time

MATCH = "Match"
SEASON_TICKET = "SeasonTicket"

# A holder has lapsed when absent from this many of the most recent fixtures.
LAPSE_WINDOW = 4


def filter_products_by_type(products: DataFrame, product_type: str) -> DataFrame:
    """Return the products whose type exactly matches ``product_type``."""
    return products.filter(F.col("product_type") == product_type)


def filter_rows_by_product_type(
    df: DataFrame, products: DataFrame, product_type: str
) -> DataFrame:
    """Return the rows whose ``product_id`` has the given type in the catalogue."""
    return df.join(
        filter_products_by_type(products, product_type).select("product_id"),
        "product_id",
        "semi",
    )


def number_fixtures(products: DataFrame) -> DataFrame:
    """Return ``product_id, fixture_number``, numbering matches from 1 by date string, then id."""
    fixture_window = Window.partitionBy("product_type").orderBy(
        "product_date", "product_id"
    )
    return filter_products_by_type(products, MATCH).select(
        "product_id", F.row_number().over(fixture_window).alias("fixture_number")
    )


def get_kickoff_times(products: DataFrame) -> DataFrame:
    """Return ``product_id, kickoff`` for every match; ``kickoff`` is null if unparseable."""
    kickoff = parse_time(F.col("product_date"))
    return filter_products_by_type(products, MATCH).select(
        "product_id", kickoff.alias("kickoff")
    )


def get_recent_fixture_ids(products: DataFrame, count: int = LAPSE_WINDOW) -> list[int]:
    """Return the ids of the last ``count`` matches, latest first.

    Filtering on a list of literals enables predicate pushdown, so Parquet scans skip the row
    groups of all other fixtures.
    """
    sorted_matches = filter_products_by_type(products, MATCH).orderBy(
        F.desc("product_date"), F.desc("product_id")
    )
    return [row.product_id for row in sorted_matches.select("product_id").take(count)]


def map_products_to_fixtures(products: DataFrame) -> DataFrame:
    """Return ``ticket_product_id, product_id, kickoff`` for each fixture a product is valid for.

    A match ticket is valid for its own match and a season ticket for all matches.
    """
    fixture = F.struct("product_id", "product_date")
    all_fixtures = (
        filter_products_by_type(products, MATCH).agg(F.collect_list(fixture)).scalar()
    )
    product_type = F.col("product_type")
    valid_fixtures = F.when(product_type == SEASON_TICKET, all_fixtures).when(
        product_type == MATCH, F.array(fixture)
    )
    pairs = products.select(
        F.col("product_id").alias("ticket_product_id"), F.inline(valid_fixtures)
    )
    return pairs.withColumn("kickoff", parse_time(F.col("product_date"))).drop(
        "product_date"
    )


def find_products_by_match_name(products: DataFrame) -> DataFrame:
    """Return ``match_id, product_id`` pairs where the product name contains the full match name.

    Product names are exploded into substrings of each match name length to allow an equi-join.
    """
    name = F.col("product_name")
    matches = filter_products_by_type(products, MATCH).select(
        F.col("product_id").alias("match_id"), name.alias("piece")
    )
    name_lengths = matches.agg(F.collect_set(F.length("piece"))).scalar()
    max_start = F.length(name) - F.col("length") + 1
    return (
        products.withColumn("length", F.explode(name_lengths))
        .filter(max_start >= 1)
        .withColumn("start", F.explode(F.sequence(F.lit(1), max_start)))
        .select(
            "product_id", name.substr(F.col("start"), F.col("length")).alias("piece")
        )
        .join(matches, "piece")
        .select("match_id", "product_id")
        .distinct()
    )
