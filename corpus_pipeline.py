"""Prepare a training corpus: toxicity filtering, deduplication, decontamination and tokenization.

Each stage consumes the previous stage's output. All stages except the last preserve the input
schema. Every stage treats null text as empty, processes text without truncation, passes through
extra columns regardless of their names, and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from stintworks.llm import jobs
from stintworks.llm.bpe import encode_documents
from stintworks.llm.corpus import materialize_and_free_shuffles
from stintworks.llm.decontamination import drop_contaminated
from stintworks.llm.exact_dedup import drop_exact_duplicates
from stintworks.llm.jaccard_join import drop_near_duplicates
from stintworks.llm.toxicity import drop_toxic, fit_toxicity


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the training ``labels`` and drop the rows it classifies as toxic."""
    return drop_toxic(
        docs, fit_toxicity(docs, jobs.read_training_labels(spark, sf_dir))
    )


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep the row with the largest id.

    Identical rows are reduced to one. Rows with a null id are always kept.
    """
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster by word 5-gram Jaccard similarity (threshold 0.8); keep each cluster's smallest id.

    Identical rows are reduced to one. Rows with a null id or no words are always kept.
    """
    return drop_near_duplicates(docs, words=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a ``benchmark`` item, even with up to 20% of its words edited."""
    return drop_contaminated(docs, jobs.read(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and record whether its token ids decode to the original text."""
    return encode_documents(docs, jobs.load_multilingual_tokenizer())


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = jobs.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_and_free_shuffles(stage(spark, docs, sf_dir), name)
    return docs
