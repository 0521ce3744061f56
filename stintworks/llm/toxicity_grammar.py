"""A weighted finite-state grammar that scores the abuse in each clause of a text.

A lexicon maps words to symbols. A composition of five transducers then processes each clause:
it detects insults and threats, upweights targeted abuse, and downweights negated abuse and
reported speech. "You are an idiot" scores 2, while "you are not an idiot" scores 0.3.
"""

from collections.abc import Mapping, Sequence
from enum import IntEnum
from functools import cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stintworks.llm.arrays import find_segment_ids
from stintworks.llm.transducers import (
    Arc,
    TransitionTable,
    Transducer,
    compose,
    build_transition_table,
)
from stintworks.llm.words import Words, translate


class Symbol(IntEnum):
    """Word categories in the grammar. ``ATTACK`` and ``THREAT`` are only emitted by transducers."""

    WORD = 0
    INSULT = 1
    INTENSIFIER = 2
    VIOLENCE = 3
    INTENT = 4
    TARGET = 5
    NEGATION = 6
    REPORT = 7
    CONTRAST = 8
    ATTACK = 9
    THREAT = 10


# Cue words in English, German, French and Spanish. "t" is what remains of "n't" after tokenization.
CUE_WORDS = {
    Symbol.INSULT: """
        asshole bastard bitch cretin dumbass idiot idiots imbecile jerk loser losers moron morons
        scum scumbag stupid
        abschaum arschloch dummkopf trottel vollidiot
        abruti connard crétin imbécile salaud
        cabrón estúpido gilipollas idiota imbécil""",
    Symbol.INTENSIFIER: "absolute bloody complete fucking total utter verdammter sale maldito",
    Symbol.VIOLENCE: """
        beat destroy hurt kill murder punch shoot stab strangle
        erschieße schlage töte frapper tuer golpear matar""",
    Symbol.INTENT: "going gonna ll shall wanna will werde vais voy",
    Symbol.TARGET: "you your yours yourself dein dich dir toi tu vous eres tú usted",
    Symbol.NEGATION: "neither never no nobody nor not t kein keine nicht nie jamais pas nunca",
    Symbol.REPORT: """
        alleged called calls claimed quoted reported said says shouted wrote
        nannte sagte schrieb dit écrit traité dijo escribió llamó""",
    Symbol.CONTRAST: "but however yet aber sondern mais pero sino",
}
# These insults also have a harmless meaning, so they get a lower weight.
MILD_INSULTS = (
    "clown disgusting dumb filth fool garbage pathetic trash vermin worthless"
)
MILD_WEIGHT = 0.7

# The weights of the grammar's arcs and final states.
INTENSIFIED = 1.5
INTENDED = 1.5
UNINTENDED = 0.3
AIMED = 2.0
NEGATED = 0.15
REPORTED = 0.25
# A negation or intent cue goes out of scope after this many non-cue words.
NEGATION_WINDOW = 3

# Supported stem lengths. A term ending in an asterisk matches any word with that prefix.
STEM_LENGTHS = range(4, 9)

_ABUSE_SYMBOLS = (Symbol.ATTACK, Symbol.THREAT)
_CLAUSE_DELIMITER_TABLE = bytes(byte in b".!?;\n" for byte in range(256))


class Lexicon:
    """The built-in cue words plus optional ``insults``, a mapping of words or stems to weights."""

    def __init__(self, insults: Mapping[str, float] | None = None):
        self.insults = dict(insults or {})
        entries = {
            term: (Symbol.INSULT, weight) for term, weight in self.insults.items()
        }
        entries |= dict.fromkeys(MILD_INSULTS.split(), (Symbol.INSULT, MILD_WEIGHT))
        entries |= {
            word: (symbol, 1.0)
            for symbol, words in CUE_WORDS.items()
            for word in words.split()
        }
        self._terms = pa.array(list(entries))
        self._symbols, self._weights = map(
            np.array, zip(*entries.values(), (Symbol.WORD, 1.0))
        )

    def read(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Look up each word's symbol and weight by exact match, then by longest matching stem."""
        encoded = words.strings().dictionary_encode()
        matches = [
            pc.index_in(form, self._terms) for form in term_forms(encoded.dictionary)
        ]
        entry_ids = (
            pc.coalesce(*matches).fill_null(-1).to_numpy()[encoded.indices.to_numpy()]
        )
        return self._symbols[entry_ids], self._weights[entry_ids]


def split_words(texts: pa.Array) -> Words:
    """Tokenize texts into lowercase alphanumeric words."""
    return Words.alphanumeric(pc.utf8_lower(texts))


def term_forms(words: pa.Array) -> list[pa.Array]:
    """Return the words, then their stems, longest first. A stem is null if the word is too short."""
    lengths = pc.utf8_length(words)

    def extract_stems(length: int) -> pa.Array:
        prefixes = pc.utf8_replace_slice(words, length, 1 << 31, "*")
        return pc.if_else(pc.greater_equal(lengths, length), prefixes, None)

    return [words, *map(extract_stems, reversed(STEM_LENGTHS))]


def measure(texts: pa.Array, lexicon: Lexicon) -> pa.StructArray:
    """Compute ``abuse`` (total clause score), ``n_clauses`` (abusive clauses) and ``n_words`` per text.

    Clauses with no insult or violence word always score 0, so they are skipped.
    """
    words = split_words(texts)
    symbols, weights = lexicon.read(words)
    clause_ends = np.searchsorted(
        words.starts, np.flatnonzero(translate(words.data, _CLAUSE_DELIMITER_TABLE))
    )
    offsets = np.sort(np.concatenate([clause_ends, words.text_words]))
    trigger_indices = np.flatnonzero(
        (symbols == Symbol.INSULT) | (symbols == Symbol.VIOLENCE)
    )
    clause_ids = np.unique(find_segment_ids(offsets, trigger_indices))
    scores = np.array(
        [
            score_clause(symbols[start:end].tolist(), weights[start:end].tolist())
            for start, end in zip(
                offsets[clause_ids].tolist(), offsets[clause_ids + 1].tolist()
            )
        ]
    )
    text_ids = find_segment_ids(words.text_words, offsets[clause_ids])
    metrics = {
        "abuse": np.bincount(text_ids, scores, len(texts)).astype(float),
        "n_clauses": np.bincount(text_ids[scores > 0], minlength=len(texts)),
        "n_words": np.diff(words.text_words),
    }
    return pa.record_batch(metrics).to_struct_array()


def score_clause(symbols: Sequence[int], weights: Sequence[float]) -> float:
    """Return the weighted sum over arcs that emit abuse, scaled by the final state's weight."""
    arcs, final_weights = grammar()
    state, score = 0, 0.0
    for symbol, word_weight in zip(symbols, weights):
        state, output, arc_weight = arcs[state][symbol]
        if output in _ABUSE_SYMBOLS:
            score += word_weight * arc_weight
    return score * final_weights[state]


@cache
def grammar() -> TransitionTable:
    """Compose the five transducers into a single transition table."""
    cascade = [
        Transducer(False, _insult_transition),
        Transducer((0, 0), _threat_transition),
        Transducer(False, _target_transition, lambda aimed: AIMED if aimed else 1.0),
        Transducer(0, _negation_transition),
        Transducer(False, _reported_speech_transition),
    ]
    return build_transition_table(
        reduce(compose, cascade), [s for s in Symbol if s not in _ABUSE_SYMBOLS]
    )


def _insult_transition(intensified: bool, symbol: Symbol) -> Arc:
    """Emit ``ATTACK`` for an insult, upweighted if it directly follows an intensifier."""
    if symbol == Symbol.INSULT:
        return Arc(False, Symbol.ATTACK, INTENSIFIED if intensified else 1.0)
    return Arc(symbol == Symbol.INTENSIFIER, symbol)


def _threat_transition(state: tuple[int, float], symbol: Symbol) -> Arc:
    """Emit ``THREAT`` when a target directly follows a violence word, upweighted after an intent cue."""
    intent_window, pending_weight = state
    if symbol == Symbol.INTENT:
        return Arc((NEGATION_WINDOW, 0), symbol)
    if symbol == Symbol.VIOLENCE:
        return Arc((0, INTENDED if intent_window else UNINTENDED), symbol)
    if symbol == Symbol.TARGET and pending_weight:
        return Arc((0, 0), Symbol.THREAT, pending_weight)
    return Arc((max(intent_window - (symbol == Symbol.WORD), 0), 0), symbol)


def _target_transition(aimed: bool, symbol: Symbol) -> Arc:
    """Track whether the clause addresses someone at any point, which raises its final weight."""
    return Arc(aimed or symbol in (Symbol.TARGET, Symbol.THREAT), symbol)


def _negation_transition(reach: int, symbol: Symbol) -> Arc:
    """Downweight abuse within the negation window. A contrast word closes the window."""
    if symbol in (Symbol.NEGATION, Symbol.CONTRAST):
        return Arc(NEGATION_WINDOW if symbol == Symbol.NEGATION else 0, symbol)
    weight = NEGATED if reach and symbol in _ABUSE_SYMBOLS else 1.0
    return Arc(max(reach - (symbol == Symbol.WORD), 0), symbol, weight)


def _reported_speech_transition(reporting: bool, symbol: Symbol) -> Arc:
    """Downweight abuse after a reporting verb, until a contrast word or the end of the clause."""
    if symbol in (Symbol.REPORT, Symbol.CONTRAST):
        return Arc(symbol == Symbol.REPORT, symbol)
    return Arc(
        reporting, symbol, REPORTED if reporting and symbol in _ABUSE_SYMBOLS else 1.0
    )
