"""Jobs that run each text operator on a full table, given a session and a source directory.

When an operator produces texts or token ids, its job returns their digests, so that results can be
compared across runs or systems without moving the data.
"""

import hashlib
import os

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stintworks.llm.arrays import to_binary_column
from stintworks.llm.blocks import map_blocks, make_text_udf
from stintworks.llm.bpe import SharedTokenizer, Tokenizer
from stintworks.llm.corpus import sample_ids, select_texts
from stintworks.llm.decontamination import find_contamination
from stintworks.llm.exact_dedup import find_exact_duplicates
from stintworks.llm.jaccard_join import find_similar_groups
from stintworks.llm.quality import fit_importance, resample
from stintworks.llm.sharding import HashRing, assign_shards
from stintworks.llm.substring_dedup import remove_duplicate_substrings
from stintworks.llm.toxicity import fit_toxicity, score_toxicity
from stintworks.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls

# Crawl policy rules: verdict, host and path.
URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)
SHARDS = 24
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
FOLDS = 5


def read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read ``<table>.parquet`` from ``source_dir``."""
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set, which is excluded from training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0


def read_training_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the ``labels`` table, excluding the holdout set."""
    return read(spark, source_dir, "labels").filter(~held_out())


def load_multilingual_tokenizer(tokenizer_dir: str | None = None) -> Tokenizer:
    """Load ``RANK_FILE`` from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` env var."""
    return Tokenizer.load(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to the link graph."""
    return filter_urls(read(spark, source_dir, "pages"), URL_RULES)


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document's toxicity with a model fitted on the training labels."""
    docs = read(spark, source_dir, "documents")
    scores = score_toxicity(
        docs, fit_toxicity(docs, read_training_labels(spark, source_dir))
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select(
        "doc_id", held_out().alias("held_out"), "score", predicted, "abuse", "n_clauses"
    )


def token_digests(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text.

    Token ids are hashed as little-endian 32-bit integers.
    """
    tokenizer_bc = SharedTokenizer(
        spark, load_multilingual_tokenizer(tokenizer_dir)
    ).broadcast

    def compute_digests(block: pa.Array) -> pa.Array:
        ids = tokenizer_bc.value.encode(block)
        packed_ids = to_binary_column(
            ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
        )
        digests = {
            "n_tokens": ids.value_lengths().cast("int64"),
            "ids_sha256": _sha256(packed_ids),
            "decoded_sha256": _sha256(tokenizer_bc.value.decode(ids)),
        }
        return pa.record_batch(digests).to_struct_array()

    return_type = "struct<n_tokens:long,ids_sha256:string,decoded_sha256:string>"
    digests = make_text_udf(spark, compute_digests, return_type)(F.col("text")).alias(
        "digests"
    )
    docs = read(spark, source_dir, "documents")
    return docs.select("doc_id", digests).select("doc_id", "digests.*")


def duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the digest of its ASCII-lowercased text.

    Rows with the same id are all returned, each with its own digest and that document's group.
    Rows with a null id are excluded.
    """

    def compute_digests(block: pa.RecordBatch) -> pa.RecordBatch:
        digests = _sha256(pc.ascii_lower(block["text"]))
        return pa.record_batch({"doc_id": block["doc_id"], "text_sha256": digests})

    docs = read(spark, source_dir, "documents")
    digests = map_blocks(
        select_texts(docs), compute_digests, "doc_id long, text_sha256 string"
    )
    return find_exact_duplicates(docs).join(digests, "doc_id")


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove 100-byte substrings that occur earlier in the corpus.

    Returns each document's removal counts and a digest of its remaining text.
    """
    return remove_duplicate_substrings(
        read(spark, source_dir, "documents"), min_bytes=100
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and a Jaccard threshold of 0.85."""
    return find_similar_groups(
        read(spark, source_dir, "documents"), words=4, threshold=0.85
    )


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the benchmark items in each document, allowing edits to up to 20% of their words."""
    docs, benchmark = (
        read(spark, source_dir, table) for table in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark)


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each document a shard and slot on a hash ring that balances row counts.

    ``size`` is the stored record size: the text plus an 8-byte id. ``grown_shard`` is null because
    assignment also depends on shard load, so it cannot be derived from the key alone.
    """
    records = select_texts(read(spark, source_dir, "documents")).select(
        "doc_id",
        (F.octet_length("text").cast("long") + 8).alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    return assign_shards(records, HashRing(SHARDS)).withColumn(
        "grown_shard", F.lit(None).cast("int")
    )


def quality_sample(
    spark: SparkSession, source_dir: str, max_examples: int = 100_000
) -> DataFrame:
    """Return each document's importance weight and whether quality resampling selects it.

    The target model is fitted on up to ``max_examples`` training documents labelled high quality,
    and the raw model on all documents. The sampling fraction is the fraction of training labels
    that are high quality, or 1 if there are no training labels.
    """
    docs = read(spark, source_dir, "documents")
    labels = read_training_labels(spark, source_dir)
    is_high_quality = F.col("quality") == 1
    target_ids = sample_ids(labels.filter(is_high_quality), max_examples)
    model = fit_importance(
        docs, docs.join(F.broadcast(target_ids), "doc_id", "left_semi")
    )
    fraction = labels.agg(
        F.coalesce(F.avg(is_high_quality.cast("int")), F.lit(1.0))
    ).first()[0]
    return resample(docs, model, round(fraction * docs.count())).withColumn(
        "held_out", held_out()
    )


def _sha256(values: pa.Array) -> pa.Array:
    digests = [hashlib.sha256(value.as_buffer()).hexdigest() for value in values]
    return pa.array(digests, pa.string())
