"""Bloom filters that prune rows at scan time, so only possible key matches are shuffled."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum filter size in 64-bit words, regardless of key count: 16 MiB as a table.
# The false positive rate is about 1% at 5 million keys and rises gradually beyond that.
FILTER_WORDS = 1 << 20


def possible_matches(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return rows whose ``on`` values are in ``keys``, plus false positives for a join to drop."""
    return _apply_bloom_filter(rows, keys, on, "left_semi")


def certain_misses(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the complement of ``possible_matches``: rows guaranteed not to match ``keys``."""
    return _apply_bloom_filter(rows, keys, on, "left_anti")


def _apply_bloom_filter(
    rows: DataFrame, keys: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Build and apply a blocked Bloom filter in which each key sets three bits of one word."""
    key_schema = rows.select(*on).schema
    word_idx, mask = _word_index_and_mask(
        [F.col(name).try_cast(field.dataType) for name, field in zip(on, key_schema)]
    )
    bloom_df = keys.groupBy(word_idx.alias("word")).agg(F.bit_or(mask).alias("bits"))
    word_idx, mask = _word_index_and_mask([rows[name] for name in on])
    might_contain = (word_idx == bloom_df["word"]) & (
        mask.bitwiseAND(F.bitwise_not(bloom_df["bits"])) == 0
    )
    return rows.join(F.broadcast(bloom_df), might_contain, how)


def _word_index_and_mask(key: Sequence[Column]) -> tuple[Column, Column]:
    key_hash = F.xxhash64(*key)
    one = F.lit(1).cast("long")
    bit1, bit2, bit3 = (
        F.call_function(
            "shiftleft", one, F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        )
        for shift in (40, 46, 52)
    )
    return key_hash.bitwiseAND(FILTER_WORDS - 1), bit1.bitwiseOR(bit2).bitwiseOR(bit3)
