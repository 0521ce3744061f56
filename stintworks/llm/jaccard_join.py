"""Exact Jaccard self-join on word shingles, returning similar pairs or their connected components.

Documents are joined on their prefix shingles, ordered rarest first. Candidate pairs must pass the
length, positional and suffix filters (Xiao, Wang, Lin and Yu, 2008), and are then verified once.

Thousands of near-duplicates would produce millions of pairs, but a pair that is already connected
can't change the components. When only components are needed, each document is therefore first
compared with a single leader among the documents that share a prefix shingle with it. Only pairs
that are still in different components after that are enumerated.
"""

import itertools
import math
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stintworks.llm.components import find_connected_components
from stintworks.llm.corpus import (
    deduplicate_by_id,
    salted_join,
    materialize_and_free_shuffles,
    select_texts,
    exclude_ids,
)
from stintworks.llm.shingle_sets import PARITY_WORDS, build_ordered_sets
from stintworks.operators.bloom import possible_matches
from stintworks.operators.lookups import skew_aware_join
from stintworks.operators.salts import salt
from stintworks.operators.sizing import shuffle_partitions

# Leader rounds stop when there are at most FEW_PAIRS candidate pairs per posting, or when a round
# leaves at least the STALLED fraction of its candidate pairs unresolved.
FEW_PAIRS, STALLED = 16, 0.75
# Each shingle's self-join is partitioned into tiles of about this many postings per side.
TILE = 256

_POSTING_COLUMNS = ["shingle", "doc_id", "size", "remaining", "commonness"]


class SimilarityJoinResult(NamedTuple):
    """Full join result, with identical shingle sets grouped into equivalence classes.

    ``members`` has every document's ``doc_id``, ``n_shingles`` and ``class_id``, the smallest id in
    its class. ``pairs`` has one row per pair of similar classes: ``class_id``, the greater
    ``other_class_id``, their intersection size ``n_common`` and their Jaccard ``similarity``.
    """

    members: DataFrame
    pairs: DataFrame

    def counted(self) -> DataFrame:
        """Return ``members`` with ``n_links``, each document's degree, counting exact duplicates."""
        class_sizes = self.members.groupBy("class_id").agg(
            F.count("*").alias("n_links")
        )
        directed_edges = self.pairs.selectExpr(
            "stack(2, class_id, other_class_id, other_class_id, class_id) AS (linked, class_id)"
        )
        neighbor_sizes = salted_join(
            directed_edges, class_sizes, ["class_id"], by="linked"
        ).select("linked", "n_links")
        degrees = (
            class_sizes.union(neighbor_sizes)
            .groupBy("class_id")
            .agg((F.sum("n_links") - 1).alias("n_links"))
        )
        joined = salted_join(
            self.members,
            materialize_and_free_shuffles(degrees, "degrees"),
            ["class_id"],
            by="doc_id",
        )
        return joined.select(*self.members.columns, "n_links")


def find_similar_groups(
    docs: DataFrame, *, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the component.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. A document's shingles are its
    distinct n-grams of ``words`` words, or a single shingle of all its words if it has fewer. Two
    documents are linked if their exact Jaccard similarity is at least ``threshold``.

    Texts are not truncated. A text that is null or has no words has no shingles and no links. Rows
    are deduplicated by id and those with a null id are dropped, as in ``deduplicate_by_id``.
    Other columns are ignored, and empty input produces empty output.
    """
    components = _start_join(docs, words, threshold).run()
    return components.select(
        "doc_id", F.col("size").alias("n_shingles"), "component_id"
    )


def find_similar_pairs(
    docs: DataFrame, *, words: int = 5, threshold: float = 0.8
) -> SimilarityJoinResult:
    """Return all similar pairs, handling text and edge cases as ``find_similar_groups`` does.

    A document without shingles forms its own class. Exact duplicates add one row each, but a
    cluster of distinct near-duplicates produces a quadratic number of pairs, which
    ``find_similar_groups`` avoids enumerating.
    """
    return _start_join(docs, words, threshold).links()


def drop_near_duplicates(
    docs: DataFrame, *, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the full row with the smallest id in each component from ``find_similar_groups``.

    Duplicate rows are kept once. Rows with a null id are not compared and are all kept.
    """
    unique_docs = deduplicate_by_id(docs)
    components = find_similar_groups(unique_docs, words=words, threshold=threshold)
    duplicates = components.filter(F.col("doc_id") != F.col("component_id"))
    return exclude_ids(unique_docs, duplicates).union(
        docs.filter(F.col("doc_id").isNull())
    )


def _start_join(docs: DataFrame, words: int, threshold: float) -> "_Join":
    if words < 1 or not 0 < threshold <= 1:
        raise ValueError("words must be positive, and threshold above 0 and at most 1")
    threshold_ratio = Fraction(threshold).limit_denominator(1_000_000)
    return _Join(
        build_ordered_sets(
            deduplicate_by_id(select_texts(docs)), words, threshold_ratio
        ),
        threshold_ratio,
    )


class _Join:
    """Similarity join state: the components found so far and the pairs already verified.

    A posting is an inverted index entry for one shingle of a document's prefix. ``remaining``
    counts the document's shingles from that position onward, inclusive.
    """

    def __init__(self, sets: DataFrame, threshold: Fraction):
        self.sets, self.threshold = sets, threshold
        self.tasks = shuffle_partitions(sets.sparkSession)
        profiles = materialize_and_free_shuffles(
            _build_set_profiles(sets, self.tasks), "profiles"
        )
        is_duplicate = F.col("doc_id") != F.col("twin")
        self.profiles = profiles.filter(~is_duplicate)
        self.copies = profiles.filter(is_duplicate).select(
            "doc_id", F.col("twin").alias("component_id")
        )
        self.groups: DataFrame | None = None
        self.verified = self.copies.toDF("doc_id", "partner").limit(0)

    def run(self) -> DataFrame:
        """Return every shingle set with its final ``component_id``."""
        postings = self._postings()
        prev_pair_count = math.inf
        for iteration in itertools.count():
            shingle_stats = materialize_and_free_shuffles(
                _summarize_unresolved_postings(postings, iteration), "lists"
            )
            pairs_per_shingle = F.col("length").cast("double") * F.col("outsiders")
            posting_count, pair_count = shingle_stats.agg(
                F.sum("length"), F.sum(pairs_per_shingle)
            ).first()
            if not posting_count:
                break
            candidate_postings = materialize_and_free_shuffles(
                self._with_list(postings, shingle_stats), "postings"
            )
            if (
                iteration
                and not FEW_PAIRS * posting_count
                < pair_count
                < STALLED * prev_pair_count
            ):
                self._link(self._remaining_pairs(candidate_postings))
                break
            self._link(self._leader_pairs(candidate_postings))
            postings = self._with_component(
                candidate_postings.select(*_POSTING_COLUMNS)
            )
            # The initial leaders may all miss a cluster, so only hash-sampled rounds can stall.
            prev_pair_count = pair_count if iteration else math.inf
        return self._with_component(self.sets)

    def links(self) -> SimilarityJoinResult:
        """Return all similar pairs. Components are not merged, so each holds only identical sets."""
        postings = self._postings()
        shingle_stats = materialize_and_free_shuffles(
            _summarize_unresolved_postings(postings, 0), "lists"
        )
        candidate_postings = materialize_and_free_shuffles(
            self._with_list(postings, shingle_stats), "postings"
        )
        pairs = self._verify(
            materialize_and_free_shuffles(
                self._remaining_pairs(candidate_postings).distinct(), "pairs"
            )
        ).select(
            F.col("partner").alias("class_id"),
            F.col("doc_id").alias("other_class_id"),
            "n_common",
            (F.col("n_common") / F.col("n_either")).alias("similarity"),
        )
        members = self._with_component(self.sets).select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.col("component_id").alias("class_id"),
        )
        return SimilarityJoinResult(
            materialize_and_free_shuffles(members, "members"),
            materialize_and_free_shuffles(pairs, "links"),
        )

    def _postings(self) -> DataFrame:
        return (
            self.profiles.select("*", F.posexplode("prefix").alias("place", "shingle"))
            .withColumn("remaining", F.col("size") - F.col("unshared") - F.col("place"))
            .select(*_POSTING_COLUMNS, F.col("doc_id").alias("component_id"))
        )

    def _with_list(self, postings: DataFrame, shingle_stats: DataFrame) -> DataFrame:
        """Attach posting list stats, keeping postings that could match their list's smallest set."""
        joined = skew_aware_join(postings, shingle_stats, ["shingle"], "length")
        return joined.filter(
            self._suffices(F.col("remaining"), F.col("size"), F.col("least_size"))
        )

    def _leader_pairs(self, postings: DataFrame) -> DataFrame:
        """Pair each document with the best-ranked of its shingles' leaders that it could match."""
        is_candidate = (
            F.col("component_id") != F.col("leader_component_id")
        ) & self._may_overlap(
            F.col("size"),
            F.col("remaining"),
            F.col("leader_size"),
            F.col("leader_remaining"),
        )
        best_leader = F.min_by("leader_doc_id", "leader_rank").alias("partner")
        return postings.filter(is_candidate).groupBy("doc_id").agg(best_leader)

    def _remaining_pairs(self, postings: DataFrame) -> DataFrame:
        """Return all cross-component pairs that share a prefix shingle and pass the filters.

        At least one document in each pair is outside the shingle's largest component.
        """
        postings = postings.join(
            self.profiles.select("doc_id", "unshared", "parities"), "doc_id"
        )
        fields = F.struct(
            "doc_id", "component_id", "size", "remaining", "unshared", "parities"
        )
        n_tile_rows, n_tile_cols = (
            F.ceil(F.col(count_col) / TILE) for count_col in ("outsiders", "length")
        )

        def hash_to_tile(n_tiles: Column) -> Column:
            return F.pmod(F.xxhash64("doc_id"), n_tiles)

        def explode_tiles(n_tiles: Column) -> Column:
            return F.explode(F.sequence(F.lit(0), n_tiles - 1))

        left = postings.filter(F.col("component_id") != F.col("largest")).select(
            "shingle",
            hash_to_tile(n_tile_rows).alias("x"),
            explode_tiles(n_tile_cols).alias("y"),
            fields.alias("a"),
        )
        right = postings.select(
            "shingle",
            explode_tiles(n_tile_rows).alias("x"),
            hash_to_tile(n_tile_cols).alias("y"),
            fields.alias("b"),
        )
        a, b = F.col("a"), F.col("b")
        return (
            left.join(right, ["shingle", "x", "y"])
            .filter(a["component_id"] != b["component_id"])
            .filter(
                self._may_overlap(a["size"], a["remaining"], b["size"], b["remaining"])
            )
            .filter(self._suffixes_are_close(a, b))
            .select(
                F.greatest(a["doc_id"], b["doc_id"]).alias("doc_id"),
                F.least(a["doc_id"], b["doc_id"]).alias("partner"),
            )
        )

    def _link(self, pairs: DataFrame) -> None:
        """Verify the new candidate pairs and merge the components of those that match."""
        min_id = F.least("doc_id", "partner")
        max_id = F.greatest("doc_id", "partner")
        partner = F.min("partner")
        new_pairs = (
            pairs.withColumn("is_new", F.lit(True))
            .union(self.verified.withColumn("is_new", F.lit(False)))
            .groupBy(min_id, max_id)
            .agg(
                F.when(partner == min_id, max_id).otherwise(min_id).alias("doc_id"),
                partner.alias("partner"),
                F.bool_and("is_new").alias("is_new"),
            )
        )
        new_pairs = materialize_and_free_shuffles(
            new_pairs.filter("is_new").select("doc_id", "partner"), "pairs"
        )
        if not new_pairs.isEmpty():
            self.verified = self.verified.union(new_pairs)
            new_edges = self._verify(new_pairs).select("doc_id", "partner")
            self.groups = find_connected_components(
                (self.groups or self.copies).union(new_edges)
            )

    def _verify(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs that meet the similarity threshold.

        Each partner's pairs are salted, and its shingle set is replicated once per salt.
        """
        pair_members = pairs.select(
            "partner",
            salt(["doc_id"], self.tasks).alias("salt"),
            F.explode(F.array("doc_id", "partner")).alias("member"),
        ).withColumnRenamed("member", "doc_id")
        sets = possible_matches(
            self.sets.select("doc_id", "size", "suffix"), pair_members, ["doc_id"]
        )
        is_partner = F.col("doc_id") == F.col("partner")
        partner_set = F.first(
            F.when(is_partner, F.struct("size", "suffix")), ignorenulls=True
        )
        overlap = F.size(F.array_intersect("suffix", "other.suffix")).cast("long")
        union_size = F.col("size") + F.col("other.size") - overlap
        return (
            sets.join(pair_members.distinct().hint("merge"), "doc_id")
            .withColumn(
                "other", partner_set.over(Window.partitionBy("partner", "salt"))
            )
            .filter(
                ~is_partner
                & self._suffices(overlap, F.col("size"), F.col("other.size"))
            )
            .select(
                "doc_id",
                "partner",
                overlap.alias("n_common"),
                union_size.alias("n_either"),
            )
        )

    def _with_component(self, rows: DataFrame) -> DataFrame:
        self.groups = self.groups or find_connected_components(self.copies)
        joined = rows.join(self.groups, "doc_id", "left")
        return joined.withColumn("component_id", F.coalesce("component_id", "doc_id"))

    def _suffices(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether ``overlap`` shared shingles meet the threshold for sets of these sizes."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            overlap.cast("long") * (denominator + numerator)
            >= (size + other_size) * numerator
        )

    def _may_overlap(
        self,
        size: Column,
        remaining: Column,
        other_size: Column,
        other_remaining: Column,
    ) -> Column:
        """Apply the length and positional filters; the remaining shingles bound the overlap."""
        numerator, denominator = self.threshold.as_integer_ratio()
        passes_length_filter = (
            F.least(size, other_size) * denominator
            >= F.greatest(size, other_size) * numerator
        )
        max_overlap = F.least(remaining, other_remaining)
        return passes_length_filter & self._suffices(max_overlap, size, other_size)

    def _suffixes_are_close(self, a: Column, b: Column) -> Column:
        """Apply the suffix filter. Both suffixes are partitioned at the same pivots, so each parity
        mismatch in partition sizes implies a shingle that appears in only one suffix.
        """
        parity_mismatches = sum(
            F.bit_count(a["parities"][word_index].bitwiseXOR(b["parities"][word_index]))
            for word_index in range(PARITY_WORDS)
        )
        min_distance = a["unshared"] + b["unshared"] + parity_mismatches
        max_overlap = F.shiftright(a["size"] + b["size"] - min_distance, 1)
        return self._suffices(max_overlap, a["size"], b["size"])


def _build_set_profiles(sets: DataFrame, salts: int) -> DataFrame:
    """Compute the filter inputs for each set with a prefix, and ``twin``, an identical set's id.

    Duplicates point to the smallest id in their salt bucket, which in turn points to the smallest
    id across all buckets. Only that canonical document has ``twin`` equal to its own ``doc_id``.
    """
    salted = sets.filter(F.col("prefix_length") > 0).select(
        "doc_id",
        "size",
        "commonness",
        "parities",
        (F.col("size") - F.size("suffix")).alias("unshared"),
        F.slice("suffix", 1, F.col("prefix_length")).alias("prefix"),
        F.struct("digest", F.when(F.isnull("digest"), F.col("doc_id"))).alias(
            "content"
        ),
        salt(["doc_id"], salts).alias("salt"),
    )
    duplicate_salt = F.when(F.col("twin") != F.col("doc_id"), F.col("salt"))
    return (
        salted.withColumn(
            "twin", F.min("doc_id").over(Window.partitionBy("content", "salt"))
        )
        .withColumn(
            "twin", F.min("twin").over(Window.partitionBy("content", duplicate_salt))
        )
        .drop("content", "salt")
    )


def _summarize_unresolved_postings(postings: DataFrame, iteration: int) -> DataFrame:
    """Summarize the posting list of each shingle that appears in more than one component.

    The initial leaders are the documents with the most frequent shingles, which are the least
    modified among near-duplicates. Later leaders are sampled by hash, so they mostly come from the
    largest clusters.
    """
    rank = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(iteration)), 32)
    if not iteration:
        rank -= F.shiftleft((F.col("commonness") * (1 << 20)).cast("long"), 32)
    leader_columns = ["doc_id", "size", "remaining"]
    component_stats = postings.groupBy("shingle", "component_id").agg(
        F.count("*").alias("members"),
        F.min("size").alias("least_size"),
        F.min(rank).alias("rank"),
        *(F.min_by(name, rank).alias(name) for name in leader_columns),
    )
    shingle_stats = component_stats.groupBy("shingle").agg(
        F.sum("members").alias("length"),
        (F.sum("members") - F.max("members")).alias("outsiders"),
        F.max_by("component_id", "members").alias("largest"),
        F.min("least_size").alias("least_size"),
        F.min("rank").alias("leader_rank"),
        *(
            F.min_by(name, "rank").alias(f"leader_{name}")
            for name in [*leader_columns, "component_id"]
        ),
    )
    return shingle_stats.filter(F.col("outsiders") > 0)
