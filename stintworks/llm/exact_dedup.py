"""Exact deduplication using composable polynomial fingerprints, verified byte for byte.

The fingerprint of bytes ``b`` is the sum of ``b[i] * base**i`` modulo each of two primes. Since
``f(x + y) = f(x) + base**len(x) * f(y)``, the chunks of a large document can be hashed in separate
tasks, shifted by their byte offsets, and summed with a regular aggregation.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintworks.llm.arrays import to_binary_column, get_bytes_and_offsets, concat_ranges
from stintworks.llm.blocks import map_blocks
from stintworks.llm.corpus import (
    join_selected_ids,
    deduplicate_by_id,
    salted_join,
    materialize_and_free_shuffles,
    select_texts,
    exclude_ids,
)

_CHUNK_SCHEMA = "doc_id long, n_bytes long, offset long, text binary"
_TERM_SCHEMA = f"{_CHUNK_SCHEMA}, low long, high long"


@dataclass(frozen=True)
class PolynomialHash:
    """Polynomial fingerprint function. Primes under 2**31 and chunks up to 8 MiB avoid overflow."""

    primes: tuple[int, int] = (2_147_483_647, 2_147_483_629)
    base: int = 1_103_515_245
    chunk_bytes: int = 1 << 16

    def __post_init__(self):
        if max(self.primes) >= 1 << 31 or not 0 < self.chunk_bytes <= 1 << 23:
            raise ValueError(
                "primes must be under 2**31, and chunks from 1 byte to 8 MiB"
            )

    def term(self, chunk: np.ndarray, offset: int) -> list[int]:
        """Return the fingerprint contribution of a chunk starting at byte ``offset`` of a text."""
        sums = (self._powers[:, : len(chunk)] @ chunk).tolist()
        return [
            total * pow(self.base, offset, p) % p for total, p in zip(sums, self.primes)
        ]

    @cached_property
    def _powers(self) -> np.ndarray:
        primes = np.array(self.primes)[:, None]
        powers = np.ones((2, 1), np.int64)
        while (n_powers := powers.shape[1]) < self.chunk_bytes:
            shift = np.array(
                [[pow(self.base, n_powers, prime)] for prime in self.primes]
            )
            powers = np.hstack([powers, powers * shift % primes])
        return powers


def find_exact_duplicates(
    docs: DataFrame,
    *,
    fold_case: bool = True,
    polynomial: PolynomialHash = PolynomialHash(),
) -> DataFrame:
    """Group identical texts, returning ``doc_id``, ``keep_id``, ``group_size`` and ``kept``.

    Returns one row per document. Texts are compared byte for byte, after lowercasing A-Z if
    ``fold_case`` is set. The document with the largest id in each group is marked as kept.
    Fingerprint collisions never merge different texts; they only cost an extra comparison.

    Null texts are treated as empty, and texts are not truncated. Rows with the same id count as
    one document and rows with a null id are excluded, as in ``deduplicate_by_id``. Other columns
    are ignored. Empty input gives an empty result.
    """
    return _find_verified_groups(
        deduplicate_by_id(select_texts(docs)), fold_case, polynomial
    )


def drop_exact_duplicates(
    docs: DataFrame,
    *,
    fold_case: bool = True,
    polynomial: PolynomialHash = PolynomialHash(),
) -> DataFrame:
    """Keep one row per ``find_exact_duplicates`` group, preserving all columns.

    Duplicate rows are kept once. Rows with a null id are not compared and are all kept.
    """
    unique_docs = deduplicate_by_id(docs)
    duplicates = _find_verified_groups(
        select_texts(unique_docs), fold_case, polynomial
    ).filter(~F.col("kept"))
    return exclude_ids(unique_docs, duplicates).union(
        docs.filter(F.col("doc_id").isNull())
    )


def compute_fingerprints(
    corpus: DataFrame, fold_case: bool, polynomial: PolynomialHash
) -> DataFrame:
    """Compute ``n_bytes`` and the fingerprint residues ``low`` and ``high`` for each document.

    Ids in ``corpus`` must be unique. The first chunk of each text is hashed map-side, so only the
    remaining bytes of long texts are shuffled.
    """

    def hash_first_chunks(block: pa.RecordBatch) -> pa.RecordBatch:
        chunks = _split_into_chunks(block, fold_case, polynomial.chunk_bytes)
        zeros = pa.array(np.zeros(len(chunks), np.int64))
        chunks = chunks.append_column("low", zeros).append_column("high", zeros)
        return _hash_chunks(chunks, pc.equal(chunks["offset"], 0), polynomial)

    def hash_remaining_chunks(chunks: pa.RecordBatch) -> pa.RecordBatch:
        return _hash_chunks(chunks, pc.greater(chunks["offset"], 0), polynomial)

    repartitioned = map_blocks(corpus, hash_first_chunks, _TERM_SCHEMA).repartition(
        "doc_id", "offset"
    )
    low_modulus, high_modulus = polynomial.primes
    return (
        map_blocks(repartitioned, hash_remaining_chunks, _TERM_SCHEMA)
        .groupBy("doc_id", "n_bytes")
        .agg(
            (F.sum("low") % low_modulus).alias("low"),
            (F.sum("high") % high_modulus).alias("high"),
        )
    )


def _find_verified_groups(
    corpus: DataFrame, fold_case: bool, polynomial: PolynomialHash
) -> DataFrame:
    """Group by fingerprint, then split groups on their first mismatched chunk until all match."""
    split_chunks = partial(
        _split_into_chunks, fold_case=fold_case, chunk_bytes=polynomial.chunk_bytes
    )
    fingerprints = materialize_and_free_shuffles(
        compute_fingerprints(corpus, fold_case, polynomial), "fingerprints"
    )
    groups = _assign_groups(fingerprints, ["n_bytes", "low", "high"])
    while True:
        candidates = groups.filter(F.col("group_size") > 1).drop("group_size")
        chunks = map_blocks(
            join_selected_ids(corpus, candidates),
            split_chunks,
            f"{_CHUNK_SCHEMA}, keep_id long",
        )
        mismatches = materialize_and_free_shuffles(
            _find_first_mismatched_chunks(chunks), "disputes"
        )
        if mismatches.isEmpty():
            return groups.withColumn("kept", F.col("doc_id") == F.col("keep_id"))
        mismatched_chunks = salted_join(
            chunks, mismatches, ["keep_id", "offset"], by="doc_id"
        )
        split_keys = groups.join(
            mismatched_chunks.select("doc_id", "text"), "doc_id", "left"
        ).select(
            "doc_id",
            F.col("keep_id").alias("former"),
            F.coalesce("text", F.lit(b"")).alias("text"),
        )
        groups = _assign_groups(
            materialize_and_free_shuffles(split_keys, "evidence"), ["former", "text"]
        )


def _assign_groups(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Assign each document a ``keep_id`` and ``group_size`` by grouping on ``key_cols``.

    Only duplicate keys are joined back; every other document forms a singleton group.
    """
    sizes = df.groupBy(*key_cols).agg(
        F.max("doc_id").alias("largest"), F.count("*").alias("size")
    )
    duplicate_keys = materialize_and_free_shuffles(
        sizes.filter(F.col("size") > 1), "repeated"
    )
    groups = salted_join(df, duplicate_keys, key_cols, "left", by="doc_id").select(
        "doc_id",
        F.coalesce("largest", "doc_id").alias("keep_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
    )
    return materialize_and_free_shuffles(groups, "groups")


def _find_first_mismatched_chunks(chunks: DataFrame) -> DataFrame:
    """Return the first offset at which each group's chunks differ, if any.

    The min and max are equal only if all chunks are. With partial aggregation, each task emits
    two chunks per group and offset, regardless of the number of duplicates.
    """
    return (
        chunks.groupBy("keep_id", "offset")
        .agg((F.min("text") != F.max("text")).alias("unequal"))
        .filter("unequal")
        .groupBy("keep_id")
        .agg(F.min("offset").alias("offset"))
    )


def _split_into_chunks(
    block: pa.RecordBatch, fold_case: bool, chunk_bytes: int
) -> pa.RecordBatch:
    """Return one row per chunk (one for an empty text), with any extra columns appended to each."""
    data, bounds = get_bytes_and_offsets(
        pc.ascii_lower(block["text"]) if fold_case else block["text"]
    )
    lengths = np.diff(bounds)
    chunk_counts = np.maximum(1, -(-lengths // chunk_bytes))
    row_idx = np.repeat(np.arange(len(block)), chunk_counts)
    offsets = concat_ranges(0, chunk_counts) * chunk_bytes
    chunks = {
        "doc_id": block["doc_id"].take(row_idx),
        "n_bytes": lengths[row_idx],
        "offset": offsets,
        "text": to_binary_column(data, np.append(bounds[row_idx] + offsets, len(data))),
    }
    extra_cols = {
        name: block[name].take(row_idx)
        for name in block.schema.names
        if name not in chunks
    }
    return pa.record_batch(chunks | extra_cols)


def _hash_chunks(
    chunks: pa.RecordBatch, mask: pa.Array, polynomial: PolynomialHash
) -> pa.RecordBatch:
    """Compute fingerprint terms for the chunks selected by ``mask`` and clear their bytes."""
    data, bounds = get_bytes_and_offsets(chunks["text"])
    offsets = chunks["offset"].to_pylist()
    terms = np.stack([chunks["low"].to_numpy(), chunks["high"].to_numpy()])
    for row in pc.indices_nonzero(mask).to_pylist():
        terms[:, row] = polynomial.term(
            data[bounds[row] : bounds[row + 1]], offsets[row]
        )
    hashed = {
        "text": pc.if_else(mask, b"", chunks["text"]),
        "low": terms[0],
        "high": terms[1],
    }
    return pa.record_batch(
        {name: chunks[name] for name in chunks.schema.names} | hashed
    )
