"""Shared Spark helpers for the text operators: corpus selection, joins and materialization.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Operators read only those
two columns, so other columns can have any names.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintworks.operators.bloom import certain_misses, possible_matches
from stintworks.operators.lookups import lookup_join
from stintworks.operators.sizing import shuffle_partitions
from stintworks.sources.workspace import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))


def select_valid_utf8_texts(docs: DataFrame) -> DataFrame:
    """Apply ``select_texts`` and replace malformed UTF-8 with U+FFFD, for character-level use."""
    return select_texts(docs).withColumn("text", F.make_valid_utf8("text"))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep one row per ``doc_id``, for operators whose results reference other documents.

    Among duplicates, the row with the lexicographically greatest text is kept. Rows with a null id
    cannot be referenced and are dropped. Texts are shuffled only if there are duplicate ids.
    """
    docs_with_id = docs.filter(F.col("doc_id").isNotNull())
    if docs_with_id.groupBy("doc_id").count().filter(F.col("count") > 1).isEmpty():
        return docs_with_id
    max_text_row = F.max_by(F.struct("*"), text_or_empty())
    return docs_with_id.groupBy("doc_id").agg(max_text_row.alias("row")).select("row.*")


def join_selected_ids(docs: DataFrame, selected_ids: DataFrame) -> DataFrame:
    """Join ``docs`` to a small set of ids, using a Bloom filter to reduce the text shuffled."""
    return possible_matches(docs, selected_ids, ["doc_id"]).join(
        selected_ids.hint("merge"), "doc_id"
    )


def exclude_ids(docs: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is not in ``excluded_ids``, with all columns.

    A map-side Bloom filter rules out a match for most rows, so only possible matches are shuffled.
    """
    ids = materialize_and_free_shuffles(excluded_ids.select("doc_id"), "rejected")
    candidates = possible_matches(docs, ids, ["doc_id"])
    false_positives = candidates.join(ids.hint("merge"), "doc_id", "left_anti")
    return certain_misses(docs, ids, ["doc_id"]).unionByName(false_positives)


def quote_identifier(name: str) -> str:
    """Backtick-quote a column name so Spark interprets it literally, including any dots."""
    return "`" + name.replace("`", "``") + "`"


def sample_ids(df: DataFrame, limit: int) -> DataFrame:
    """Return a deterministic, hash-based sample of at most ``limit`` distinct ids from ``df``."""
    ids = df.select(F.col("doc_id").cast("long")).dropna().distinct()
    normalized_hash = F.shiftrightunsigned(F.xxhash64("doc_id"), 1) / 2.0**63
    # Oversample to almost certainly reach the limit, while keeping the single-task top-k small.
    sample_fraction = (2 * limit + 100) / max(ids.count(), 1)
    return (
        ids.filter(normalized_hash <= sample_fraction)
        .orderBy(normalized_hash, "doc_id")
        .limit(limit)
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    by: str
) -> DataFrame:
    """Join to a lookup with unique keys, salting on ``by`` to spread hot keys across all tasks."""
    num_salts = shuffle_partitions(facts.sparkSession)
    return lookup_join(facts, lookup, on, how, spread_by=[by], salts=num_salts)


def total(df: DataFrame, column: Column) -> int | float:
    """Return the sum of ``column`` over all rows, or 0 if ``df`` is empty."""
    return df.agg(F.sum(column)).first()[0] or 0


def materialize_and_free_shuffles(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared directory and have Spark delete its upstream shuffle files.

    Those files are never read again. If cleanup were left to the garbage collector, shuffle files
    from every step of an operator would accumulate and fill the executors' disks.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
