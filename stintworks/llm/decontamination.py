"""Detect and remove documents that contain exact or approximate matches of benchmark items.

The benchmark is indexed by sampled CGK embeddings and broadcast. Every item-sized window of every
document is looked up in the index map-side, and each candidate is verified by exact edit distance.
As a result, there are no false positives and the corpus is not shuffled.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stintworks.llm.benchmark_index import BenchmarkIndex, SearchConfig
from stintworks.llm.blocks import make_text_udf
from stintworks.llm.corpus import materialize_and_free_shuffles, text_or_empty

# An index is about 20 times the size of the items it contains.
MAX_INDEX_BYTES = 4 << 20

_MATCHES_TYPE = "array<struct<item_id:long,edits:long,end_word:long>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: SearchConfig = SearchConfig(),
    indexed_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and ``matches`` for every row of ``docs``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Each match contains the ``item_id``,
    the minimum edit distance (``edits``) and the ``end_word`` of the first span at that distance.
    A benchmark larger than ``indexed_bytes`` is split into blocks of that size, with one pass over
    the corpus per block.

    Texts are not truncated. Null or empty texts and items never match, and duplicate items count
    once. Duplicate rows and null ids are preserved, and other columns are ignored. Empty input
    gives an empty result, and an empty benchmark flags no documents.
    """
    matches_df = _with_matches(
        docs.select("doc_id", "text"), benchmark, config, indexed_bytes
    )
    return matches_df.select(
        "row.doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.sort_array("matches").alias("matches"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: SearchConfig = SearchConfig(),
    indexed_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by ``find_contamination``, preserving all columns."""
    matches_df = _with_matches(docs, benchmark, config, indexed_bytes)
    return matches_df.filter(F.size("matches") == 0).select("row.*")


def _with_matches(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig, indexed_bytes: int
) -> DataFrame:
    """Return each document as a ``row`` struct alongside its benchmark ``matches``.

    Every pass except the last is materialized, so a worker holds only one index at a time.
    """
    rows = docs.select(
        F.struct("*").alias("row"), F.array().cast(_MATCHES_TYPE).alias("matches")
    )
    for block_num, (ids, texts) in enumerate(
        _iter_benchmark_blocks(benchmark, indexed_bytes)
    ):
        if block_num:
            rows = materialize_and_free_shuffles(rows, "searched")
        index = BenchmarkIndex(ids, pa.array(texts, pa.string()), config)
        block_matches = _find_matches(docs.sparkSession, index, F.col("row.text"))
        rows = rows.withColumn("matches", F.concat("matches", block_matches))
    return rows


def _find_matches(spark: SparkSession, index: BenchmarkIndex, text: Column) -> Column:
    index_bc = spark.sparkContext.broadcast(index)
    return make_text_udf(
        spark, lambda texts: index_bc.value.matches(texts), _MATCHES_TYPE
    )(text)


def _iter_benchmark_blocks(
    benchmark: DataFrame, max_bytes: int
) -> Iterator[tuple[list[int], list[str]]]:
    """Lazily yield the ids and texts of distinct items, in blocks of about ``max_bytes``."""
    items = benchmark.select(
        F.col("item_id").cast("long"), F.make_valid_utf8(text_or_empty())
    )
    ids, texts, block_bytes = [], [], 0
    for item_id, text in items.distinct().toLocalIterator():
        if ids and block_bytes + len(text.encode()) > max_bytes:
            yield ids, texts
            ids, texts, block_bytes = [], [], 0
        ids.append(item_id)
        texts.append(text)
        block_bytes += len(text.encode())
    if ids:
        yield ids, texts
