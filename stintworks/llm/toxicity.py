"""Score document toxicity using the clause grammar, fitted to labels from the corpus.

Fitting has two steps: extend the lexicon with words and stems that cover toxic examples missed by
the built-in insults, then calibrate the grammar's abuse score into a probability.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stintworks.llm.arrays import (
    to_list_column,
    offsets_to_segment_ids,
    find_run_offsets,
)
from stintworks.llm.blocks import map_blocks, make_text_udf
from stintworks.llm.corpus import (
    sample_ids,
    materialize_and_free_shuffles,
    select_valid_utf8_texts,
)
from stintworks.llm.toxicity_grammar import (
    Lexicon,
    Symbol,
    measure,
    split_words,
    term_forms,
)
from stintworks.llm.words import Words

# Default coefficients, used without labels: intercept, abuse score weight, abuse density weight.
PRIOR = (-4.0, 3.0, 3.0)
PRIOR_PRECISION = 0.2
# Density is the abuse score per this many words. It is also added to each word count for smoothing.
DENSITY_WORDS = 100

# Cap on term frequency per example, so a single document cannot add a term to the lexicon.
MAX_REPEATS = 4
# A toxic example with at least this many known insults counts as explained and adds no more gain.
EXPLAINED_THRESHOLD = 2
# Each occurrence in a clean example offsets one in a toxic example, or more if clean examples are
# scarce: a term must be at least this many times as frequent in toxic text.
MIN_LIFT = 6
# Minimum gain to select a term: its occurrences in unexplained examples minus the clean penalty.
MIN_GAIN = MAX_REPEATS + 0.5

_MEASURES_TYPE = "struct<abuse:double,n_clauses:long,n_words:long>"


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and calibration coefficients. The defaults work without labelled data."""

    lexicon: Lexicon = field(default_factory=Lexicon)
    coefficients: Sequence[float] = PRIOR

    def measures(self, spark: SparkSession, text: Column) -> Column:
        """Apply the grammar to ``text``, returning a struct of ``abuse``, ``n_clauses`` and ``n_words``."""
        return make_text_udf(
            spark, partial(measure, lexicon=self.lexicon), _MEASURES_TYPE
        )(text)

    def probability(self, measures: Column) -> Column:
        """Return the probability that a text with these measures is toxic."""
        logit = sum(
            weight * value
            for weight, value in zip(
                self.coefficients, _build_calibration_features(measures)
            )
        )
        return 1 / (1 + F.exp(-logit))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1, ``abuse`` and the abusive clause count ``n_clauses``.

    Texts are not truncated, and null or empty text is scored as having no abuse. Rows are scored
    independently, so duplicate rows and null ids are preserved. Other columns are ignored. Empty
    input produces empty output.
    """
    measures = model.measures(docs.sparkSession, F.col("text"))
    return docs.select("doc_id", measures.alias("measures")).select(
        "doc_id",
        model.probability(F.col("measures")).alias("score"),
        "measures.abuse",
        "measures.n_clauses",
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows that have no abuse or score below ``threshold``, preserving all columns."""
    measures = model.measures(docs.sparkSession, F.col("text"))
    measures_df = docs.select(F.struct("*").alias("row"), measures.alias("measures"))
    has_no_abuse = F.col("measures.abuse") == 0
    filtered_df = measures_df.filter(
        has_no_abuse | (model.probability(F.col("measures")) < threshold)
    )
    return filtered_df.select("row.*")


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 10_000,
    max_terms: int = 20_000,
) -> ToxicityModel:
    """Fit a model to ``labels``, which has the columns ``doc_id`` and ``toxic`` (0 or 1).

    Up to ``max_examples`` documents per class are sampled by hash and reweighted to the original
    class sizes. Lexicon terms are selected from the sample's ``max_terms`` highest-gain terms.
    Null labels are ignored. Returns the default model if either class has no examples.
    """
    valid_labels_df = labels.select("doc_id", F.col("toxic").cast("int")).filter(
        F.col("toxic").isin(0, 1)
    )
    clean_ids_df, toxic_ids_df = (
        sample_ids(
            valid_labels_df.filter(F.col("toxic") == label), max_examples
        ).withColumn("toxic", F.lit(label))
        for label in (0, 1)
    )
    sampled_df = select_valid_utf8_texts(docs).join(
        F.broadcast(clean_ids_df.union(toxic_ids_df)), "doc_id"
    )
    train_df = materialize_and_free_shuffles(sampled_df.distinct(), "examples")
    sample_counts = dict(train_df.groupBy("toxic").count().collect())
    if len(sample_counts) < 2:
        return ToxicityModel()

    clean_penalty = max(1.0, MIN_LIFT * sample_counts[1] / sample_counts[0])
    model = ToxicityModel(Lexicon(_learn_insults(train_df, clean_penalty, max_terms)))
    measures = model.measures(docs.sparkSession, F.col("text")).alias("measures")
    features_df = train_df.select("toxic", measures).select(
        "toxic", *_build_calibration_features(F.col("measures"))
    )
    train_data = np.array(sorted(features_df.collect()))
    class_counts = dict(valid_labels_df.groupBy("toxic").count().collect())
    sample_weights = np.where(
        train_data[:, 0],
        class_counts[1] / sample_counts[1],
        class_counts[0] / sample_counts[0],
    )
    return ToxicityModel(
        model.lexicon, _calibrate(train_data[:, 1:], train_data[:, 0], sample_weights)
    )


def _build_calibration_features(measures: Column) -> list[Column]:
    density = measures["abuse"] * DENSITY_WORDS / (measures["n_words"] + DENSITY_WORDS)
    return [F.lit(1.0), F.log1p(measures["abuse"]), F.log1p(density)]


def _calibrate(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> tuple[float, ...]:
    """Fit a logistic regression L2-regularized towards ``PRIOR``, using Newton steps clipped to norm 1."""
    coefficients = np.array(PRIOR)
    for _ in range(200):
        probabilities = 0.5 + 0.5 * np.tanh(features @ coefficients / 2)
        gradient = features.T @ (sample_weights * (probabilities - labels))
        gradient += PRIOR_PRECISION * (coefficients - PRIOR)
        hessian = (
            features.T * (sample_weights * probabilities * (1 - probabilities))
        ) @ features
        step = np.linalg.solve(hessian + PRIOR_PRECISION * np.eye(len(PRIOR)), gradient)
        coefficients -= step / max(1.0, np.linalg.norm(step))
        if np.linalg.norm(step) < 1e-9:
            break
    return tuple(coefficients.tolist())


def _learn_insults(
    train_df: DataFrame, clean_penalty: float, max_terms: int
) -> dict[str, float]:
    """Count terms per class, select high-gain terms by greedy set cover and return their weights."""
    gain = F.col("toxic") - clean_penalty * F.col("clean")
    candidates = (
        map_blocks(train_df, _count_terms, "term string, toxic long, clean long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter(gain >= MIN_GAIN)
        .orderBy(gain.desc(), F.length("term").desc(), "term")
        .take(max_terms)
    )
    find_terms = partial(
        _find_terms_in_unexplained_texts,
        terms=pa.array([c.term for c in candidates], pa.string()),
    )
    term_counts_df = map_blocks(
        train_df.filter("toxic = 1"),
        find_terms,
        "terms array<long>, repeats array<long>",
    )
    costs = np.array([clean_penalty * candidate.clean for candidate in candidates])
    selected = [
        candidates[i]
        for i in _greedy_set_cover(
            costs, [dict(zip(*row)) for row in term_counts_df.collect()]
        )
    ]
    return {c.term: c.toxic / (c.toxic + clean_penalty * c.clean + 1) for c in selected}


def _greedy_set_cover(
    costs: np.ndarray, examples: Sequence[dict[int, int]]
) -> list[int]:
    """Repeatedly select the term with the highest gain over the remaining unexplained examples.

    Terms that only co-occur with an insult have no gain once that insult is selected.
    """
    gains = -costs
    examples_by_term = defaultdict(list)
    for example_idx, term_counts in enumerate(examples):
        for term, count in term_counts.items():
            gains[term] += count
            examples_by_term[term].append(example_idx)
    matches_needed = [EXPLAINED_THRESHOLD] * len(examples)
    selected = []
    while gains.max(initial=0) >= MIN_GAIN:
        best_term = int(gains.argmax())
        selected.append(best_term)
        gains[best_term] = -np.inf
        for example_idx in examples_by_term[best_term]:
            term_counts = examples[example_idx]
            if 0 < matches_needed[example_idx] <= term_counts[best_term]:
                gains[list(term_counts)] -= list(term_counts.values())
            matches_needed[example_idx] -= term_counts[best_term]
    return selected


def _compute_term_frequencies(
    words: Words,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's vocabulary and parallel arrays of document index, term index and capped count."""
    encoded_words = words.strings().dictionary_encode()
    forms = term_forms(encoded_words.dictionary)
    terms = pa.concat_arrays(forms).dictionary_encode()
    term_idx_by_form = (
        terms.indices.fill_null(-1)
        .to_numpy()
        .reshape(len(forms), len(encoded_words.dictionary))
    )
    term_idx = term_idx_by_form[:, encoded_words.indices.to_numpy()]
    pairs = np.sort(
        (offsets_to_segment_ids(words.text_words) << 32 | term_idx)[term_idx >= 0]
    )
    run_offsets = find_run_offsets(pairs)
    doc_idx, term_idx = np.divmod(pairs[run_offsets[:-1]], 1 << 32)
    return (
        terms.dictionary,
        doc_idx,
        term_idx,
        np.minimum(np.diff(run_offsets), MAX_REPEATS),
    )


def _count_terms(block: pa.RecordBatch) -> pa.RecordBatch:
    terms, doc_idx, term_idx, counts = _compute_term_frequencies(
        split_words(block["text"])
    )
    flat_idx = block["toxic"].to_numpy()[doc_idx] * len(terms) + term_idx
    clean_counts, toxic_counts = (
        np.bincount(flat_idx, counts, 2 * len(terms)).astype(int).reshape(2, len(terms))
    )
    return pa.record_batch(
        {"term": terms, "toxic": toxic_counts, "clean": clean_counts}
    )


def _find_terms_in_unexplained_texts(
    block: pa.RecordBatch, terms: pa.Array
) -> pa.RecordBatch:
    """Return the indices and counts of ``terms`` in each text not explained by the built-in insults."""
    words = split_words(block["text"])
    insult_doc_idx = offsets_to_segment_ids(words.text_words)[
        Lexicon().read(words)[0] == Symbol.INSULT
    ]
    block_terms, doc_idx, term_idx, counts = _compute_term_frequencies(words)
    term_idx = (
        pc.index_in(block_terms, terms).fill_null(-1).to_numpy().astype(int)[term_idx]
    )
    is_match = term_idx >= 0
    offsets = np.searchsorted(doc_idx[is_match], np.arange(len(block) + 1))
    columns = {
        "terms": to_list_column(term_idx[is_match], offsets),
        "repeats": to_list_column(counts[is_match], offsets),
    }
    return pa.record_batch(columns).filter(
        np.bincount(insult_doc_idx, minlength=len(block)) < EXPLAINED_THRESHOLD
    )
