"""Select documents that resemble a target corpus using importance resampling (Xie et al., 2023).

The target and raw corpora each get a generative model: a bag of hashed word unigrams and bigrams.
A document's importance weight is its likelihood ratio under the two models. Adding Gumbel noise to
the log weights and taking the top k samples k documents without replacement, in proportion to
their weights.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stintworks.llm.arrays import offsets_to_segment_ids
from stintworks.llm.blocks import iter_blocks, make_text_udf
from stintworks.llm.corpus import materialize_and_free_shuffles, text_or_empty
from stintworks.llm.words import Words, compute_ngram_hashes
from stintworks.operators.ordering import with_row_number
from stintworks.sources.shipping import ship_package

# A model has 2**bits buckets regardless of corpus size, so this caps the broadcast at 128 MiB.
MAX_BUCKET_BITS = 24


@dataclass(frozen=True)
class ImportanceModel:
    """Log ratio of target probability to raw probability for each n-gram hash bucket."""

    log_ratios: np.ndarray

    def log_weight(self, spark: SparkSession, text: Column) -> Column:
        """Return the log importance weight of the full text, or 0 if it is null or empty."""
        log_ratios_bc = spark.sparkContext.broadcast(self.log_ratios)

        def compute_log_weights(texts: pa.Array) -> pa.Array:
            buckets, text_idx = hash_ngrams(texts, len(log_ratios_bc.value))
            return pa.array(
                np.bincount(text_idx, log_ratios_bc.value[buckets], len(texts)),
                pa.float64(),
            )

        return make_text_udf(spark, compute_log_weights, "double")(text)


def fit_importance(
    raw: DataFrame, target: DataFrame, *, bucket_bits: int = 18, smoothing: float = 50.0
) -> ImportanceModel:
    """Fit an importance model from the n-gram counts in the ``text`` column of both corpora.

    A bucket's ratio is its target count divided by the count expected under the raw model, with
    ``smoothing`` added to both. Without smoothing, every rare n-gram missing from the target would
    lower a document's weight, penalizing long documents. If there is no text, all ratios are 1.
    """
    if not 0 < bucket_bits <= MAX_BUCKET_BITS or smoothing <= 0:
        raise ValueError(
            f"bucket_bits must be 1 to {MAX_BUCKET_BITS}, and smoothing positive"
        )
    raw_counts, target_counts = (
        count_ngrams(df, 1 << bucket_bits) for df in (raw, target)
    )
    expected_counts = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
    return ImportanceModel(
        np.log(target_counts + smoothing) - np.log(expected_counts + smoothing)
    )


def resample(
    docs: DataFrame, model: ImportanceModel, k: int, seed: int = 0
) -> DataFrame:
    """Sample ``k`` rows by importance weight, without replacement.

    Returns ``doc_id``, ``log_weight``, a 1-based ``rank`` and ``selected`` for every input row.
    The noise is a hash of the id and ``seed``, so task retries are deterministic. Duplicate rows
    and rows with a null id each get their own rank; ties go to the smaller id. Null or empty texts
    have weight 1. If there are fewer than ``k`` rows, all are selected. Other columns are ignored.
    Empty input gives an empty result.
    """
    log_weight = model.log_weight(docs.sparkSession, F.col("text"))
    weights = materialize_and_free_shuffles(
        docs.select("doc_id", log_weight.alias("log_weight")), "weights"
    )
    keyed = weights.withColumns(
        {
            "draw": F.lit(seed),
            "key": F.col("log_weight") + gumbel_noise(F.col("doc_id"), seed),
        }
    )
    ranked = with_row_number(
        keyed, "rank", by=["draw"], order=[F.desc("key"), "doc_id"]
    )
    return ranked.select(
        "doc_id", "log_weight", "rank", (F.col("rank") <= k).alias("selected")
    )


def gumbel_noise(key: Column, seed: int) -> Column:
    """Return standard Gumbel noise derived deterministically from ``key`` and ``seed``."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 12) + 0.5) / float(
        1 << 52
    )
    return -F.log(-F.log(uniform))


def count_ngrams(docs: DataFrame, buckets: int) -> np.ndarray:
    """Count n-grams per hash bucket across all texts, pre-aggregating within each partition."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for block in iter_blocks(batches):
            np.add.at(counts, hash_ngrams(block["text"], buckets)[0], 1)
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": nonzero_buckets, "n": counts[nonzero_buckets]})

    ship_package(docs.sparkSession)
    totals = (
        docs.select(F.make_valid_utf8(text_or_empty()).alias("text"))
        .mapInArrow(count_partition, "bucket long, n long")
        .groupBy("bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    return np.bincount(totals["bucket"].to_numpy(), totals["n"].to_numpy(), buckets)


def hash_ngrams(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and text index of every unigram and bigram.

    Hashing is case-sensitive and includes punctuation.
    """
    words = Words.alphanumeric(texts, with_marks=True)
    hashes = words.hashes()
    text_idx = offsets_to_segment_ids(words.text_words)
    same_text = text_idx[1:] == text_idx[:-1]
    ngrams = np.concatenate([hashes, compute_ngram_hashes(hashes, 2)[same_text]])
    return ngrams.view(np.int64) & (buckets - 1), np.concatenate(
        [text_idx, text_idx[1:][same_text]]
    )
