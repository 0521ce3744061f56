"""Build each document's set of word shingles, sorted by ascending document frequency."""

import hashlib
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintworks.llm.arrays import (
    to_list_column,
    lengths_to_offsets,
    offsets_to_segment_ids,
    mark_run_starts,
    sort_with_indices,
)
from stintworks.llm.census import (
    assign_buckets,
    choose_num_groups,
    in_batches,
    with_corpus_counts,
)
from stintworks.llm.corpus import materialize_and_free_shuffles, total
from stintworks.llm.words import Words

BATCH_BYTES = 4 << 20
# Parity bitmap size in 64-bit words. Suffixes are partitioned into one hash bucket per bit.
PARITY_WORDS = 32

_BYTES_PER_WORD = 6
_SHINGLE_SET_SCHEMA = """doc_id long, size long, suffix array<long>, prefix_length int, parities array<long>,
    commonness double, digest binary"""


class _Shingles(NamedTuple):
    """Sorted, distinct document-shingle pairs: document ``text[i]`` contains ``keys[key[i]]``."""

    keys: np.ndarray
    counts: np.ndarray
    text: np.ndarray
    key: np.ndarray


def build_ordered_sets(corpus: DataFrame, words: int, threshold: Fraction) -> DataFrame:
    """Return a materialized DataFrame with one shingle set per distinct id in ``corpus``.

    ``size`` is the number of distinct shingles in a document, each identified by a 64-bit hash.
    Shingles unique to the document sort first and cannot match, so they are omitted; ``suffix``
    holds the rest. Its first ``prefix_length`` entries are the remainder of the filtering prefix,
    in which any document with similarity of at least ``threshold`` must share a shingle. If that
    remainder is empty, the document has no possible match and its suffix is omitted too.

    ``parities`` has one bit per hash bucket, set if the bucket holds an odd number of the suffix's
    shingles. ``commonness`` is the mean log frequency of the shingles. Documents with equal sets
    have equal ``digest`` values; the digest is null if the document has a unique shingle.
    """
    n_bytes = total(corpus, F.octet_length("text"))
    batched_df = in_batches(
        corpus, "doc_id", choose_num_groups(corpus, n_bytes, BATCH_BYTES)
    )
    count_fn = partial(_count_shingles, words=words)
    order_fn = partial(_order_by_frequency, threshold=threshold)
    sets_df = with_corpus_counts(
        batched_df, count_fn, order_fn, _SHINGLE_SET_SCHEMA, n_bytes / _BYTES_PER_WORD
    )
    return materialize_and_free_shuffles(sets_df, "sets")


def _count_shingles(batch: pa.Table, words: int) -> _Shingles:
    shingles, offsets = Words.between_spaces(pc.ascii_lower(batch["text"])).shingles(
        words
    )
    keys, key_idx = np.unique(shingles, return_inverse=True)
    pairs = np.sort(offsets_to_segment_ids(offsets) << 32 | key_idx)
    pairs = pairs[mark_run_starts(pairs)]
    key_idx = pairs & 0xFFFFFFFF
    return _Shingles(keys, np.bincount(key_idx), pairs >> 32, key_idx)


def _order_by_frequency(
    batch: pa.Table, own: _Shingles, totals: np.ndarray, threshold: Fraction
) -> pa.Table:
    num_docs, doc_freq = len(batch), totals[own.key]
    sizes = np.bincount(own.text, minlength=num_docs)
    singleton_counts = np.bincount(own.text[doc_freq == 1], minlength=num_docs)
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    prefix_lengths = np.clip(sizes - min_overlap + 1 - singleton_counts, 0, sizes)

    suffix_idx = np.flatnonzero((doc_freq > 1) & (prefix_lengths > 0)[own.text])
    suffix_idx = suffix_idx[
        sort_with_indices(own.text[suffix_idx] << 32 | doc_freq[suffix_idx])[1]
    ]
    doc_idx = own.text[suffix_idx]
    suffixes = own.keys[own.key[suffix_idx]]
    offsets = np.searchsorted(doc_idx, np.arange(num_docs + 1))

    digests = [None] * num_docs
    for row in np.flatnonzero((singleton_counts == 0) & (sizes > 0)):
        digests[row] = hashlib.sha256(
            suffixes[offsets[row] : offsets[row + 1]]
        ).digest()[:16]
    log_freq_sums = np.bincount(doc_idx, np.log(doc_freq[suffix_idx]), num_docs)
    return pa.table(
        {
            "doc_id": batch["doc_id"],
            "size": sizes,
            "suffix": to_list_column(suffixes.view(np.int64), offsets),
            "prefix_length": prefix_lengths.astype(np.int32),
            "parities": _build_parity_bitmaps(suffixes, doc_idx, prefix_lengths > 0),
            "commonness": log_freq_sums / np.maximum(sizes, 1),
            "digest": pa.array(digests, pa.binary()),
        }
    )


def _build_parity_bitmaps(
    suffixes: np.ndarray, doc_idx: np.ndarray, has_suffix: np.ndarray
) -> pa.Array:
    offsets = lengths_to_offsets(has_suffix * PARITY_WORDS)
    bucket_ids = assign_buckets(suffixes, 64 * PARITY_WORDS)
    bitmaps = np.zeros(offsets[-1], np.int64)
    np.bitwise_xor.at(
        bitmaps, offsets[doc_idx] + (bucket_ids >> 6), 1 << (bucket_ids & 63)
    )
    return to_list_column(bitmaps, offsets)
