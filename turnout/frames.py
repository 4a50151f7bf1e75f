"""DataFrame utilities shared across the library."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Return a generator expression with one row per record. Values can be columns or literals."""
    structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in record.items()])
        for record in records
    ]
    return F.inline(F.array(*structs))


def unpivot_metrics(
    df: DataFrame, *id_cols: str, value_type: str = "double"
) -> DataFrame:
    """Unpivot all columns except ``id_cols`` into ``metric, value`` rows, keeping ``id_cols``."""
    metric_cols = [name for name in df.columns if name not in id_cols]
    return df.select(
        *id_cols,
        explode_records(
            {"metric": name, "value": F.col(name).cast(value_type)}
            for name in metric_cols
        ),
    )


def sort_small_report(df: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Sort a small DataFrame in one partition. Unlike ``orderBy``, this evaluates it only once."""
    return df.repartition(1).sortWithinPartitions(*sort_cols)


def with_expensive_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that they are evaluated once, even if a later filter uses them.

    Predicate pushdown inlines a projected expression into the filter, so a parsing expression
    would run twice. Spark does not push filters on a generator's output below the generator.
    """
    columns_struct = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select("*", F.inline(F.array(columns_struct)))


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[Column | str]
) -> DataFrame:
    """Return the latest row per key, ordered by ``order_cols`` with nulls first.

    Partial aggregation drops most superseded rows before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in key_cols]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_cols)).alias("_latest")
    return (
        df.groupBy(*key_cols)
        .agg(latest)
        .select(*key_cols, "_latest.*")
        .select(*df.columns)
    )


def null_safe_anti_join(
    df: DataFrame, other_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose key is not in ``other_df``, using null-safe equality."""
    other_keys_df = other_df.select(
        *[F.col(name).alias(f"_other_{name}") for name in key_cols]
    )
    join_conditions = [
        F.col(name).eqNullSafe(F.col(f"_other_{name}")) for name in key_cols
    ]
    return df.join(other_keys_df, join_conditions, "anti")
