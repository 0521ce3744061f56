"""Lookup joins and per-group aggregates that avoid sending all of a hot key's rows to one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stintworks.operators.bloom import certain_misses, possible_matches
from stintworks.operators.salts import SALTS, SaltColumns, salt
from stintworks.operators.sizing import fits_broadcast, shuffle_partitions
from stintworks.sources.workspace import materialize


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    *,
    spread_by: SaltColumns,
    salts: int = SALTS,
) -> DataFrame:
    """Join ``facts`` to a lookup table with one or two rows per key.

    Supports inner, left, left_semi and left_anti joins. A lookup known to be small is broadcast.
    Otherwise facts are salted by their ``spread_by`` columns and each lookup row is replicated only
    for the salts its facts use, so hot keys are spread across tasks while rare keys stay cheap.
    ``spread_by`` can be empty if ``facts`` has only a few rows per key.
    """
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), list(on), how)
    if not spread_by:
        return facts.join(lookup, list(on), how)
    salted_facts = facts.withColumn("_salt", salt(spread_by, salts))
    salted_lookup = salted_facts.select(*on, "_salt").distinct().join(lookup, list(on))
    return salted_facts.join(salted_lookup, [*on, "_salt"], how).drop("_salt")


def skew_aware_join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], count_col: str
) -> DataFrame:
    """Inner join to a materialized lookup with one row per key and its fact count in ``count_col``.

    The hottest keys, up to one per shuffle partition, are broadcast so their facts avoid a shuffle.
    No remaining key can exceed one partition's share of the rows, so the rest are joined unsalted.
    """
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), list(on))
    num_partitions = shuffle_partitions(facts.sparkSession)
    # Drop low-count keys first to keep the top-k step itself within one partition's share.
    frequent_keys = lookup.filter(F.col(count_col) > num_partitions)
    hot_lookup = F.broadcast(
        frequent_keys.orderBy(F.desc(count_col), *on).limit(num_partitions)
    )
    shuffle_joined = facts.join(hot_lookup, list(on), "left_anti").join(
        lookup, list(on)
    )
    return shuffle_joined.unionByName(facts.join(hot_lookup, list(on)))


def selective_join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], *, spread_by: SaltColumns
) -> DataFrame:
    """Run an inner ``lookup_join`` where few facts match, prefiltering them before the shuffle."""
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), list(on))
    candidates = possible_matches(
        facts.withColumn("_spread", salt(spread_by)), lookup, on
    )
    return lookup_join(candidates, lookup, on, "inner", spread_by=["_spread"]).drop(
        "_spread"
    )


def semi_join_by_exclusion(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], *, spread_by: SaltColumns
) -> DataFrame:
    """Run a semi-join where nearly all facts match, avoiding a shuffle for most of them.

    If the lookup is too large to broadcast, the much smaller set of unmatched keys is found first.
    A Bloom filter on those keys accepts most facts without a shuffle, and only the rest are joined.
    """
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), list(on), "left_semi").select(
            *facts.columns
        )
    salted = facts.withColumn("_spread", salt(spread_by)).dropna(subset=list(on))
    unmatched_keys = materialize(
        salted.select(*on).distinct().join(lookup, list(on), "left_anti"), "strays"
    )
    maybe_unmatched = possible_matches(salted, unmatched_keys, on)
    matched = lookup_join(
        maybe_unmatched, unmatched_keys, on, "left_anti", spread_by=["_spread"]
    )
    return (
        certain_misses(salted, unmatched_keys, on).unionByName(matched).drop("_spread")
    )


def with_group_max(
    rows: DataFrame,
    column: str,
    name: str,
    *,
    by: Sequence[str],
    spread_by: SaltColumns,
) -> DataFrame:
    """Add the per-group maximum of ``column`` as ``name``. Null keys are grouped together."""
    return _with_group_extremum(rows, F.max, column, name, by, spread_by)


def with_group_min(
    rows: DataFrame,
    column: str,
    name: str,
    *,
    by: Sequence[str],
    spread_by: SaltColumns,
) -> DataFrame:
    """Add the per-group minimum of ``column`` as ``name``. Null keys are grouped together."""
    return _with_group_extremum(rows, F.min, column, name, by, spread_by)


def _with_group_extremum(
    rows: DataFrame,
    agg_fn: Callable[[str], Column],
    column: str,
    name: str,
    by: Sequence[str],
    spread_by: SaltColumns,
) -> DataFrame:
    """Add a group min or max using a window over per-salt partial aggregates, not over all rows."""
    salted = rows.withColumns({"_group": F.struct(*by), "_salt": salt(spread_by)})
    partial_agg = salted.groupBy("_group", "_salt").agg(agg_fn(column).alias(name))
    final_agg = partial_agg.withColumn(
        name, agg_fn(name).over(Window.partitionBy("_group"))
    )
    return salted.join(final_agg, ["_group", "_salt"], "left").drop("_group", "_salt")
