"""Byte-pair merges as a lazily determinised finite-state transducer from bytes to tokens.

A token sequence is the BPE encoding of its bytes if and only if the same holds for every adjacent
pair (Berglund and van der Merwe, 2023). This defines a nondeterministic transducer: consume a
token's bytes and end it wherever it can validly follow the previous token. The subset construction
makes it deterministic. A state is the set of active candidates, each with its pending output
tokens; the prefix common to all candidates is emitted and dropped from the state. The output delay
is bounded by the vocabulary, not by the input length.
"""

import marshal
from collections.abc import Mapping
from functools import lru_cache
from math import inf

Tokens = tuple[int, ...]
# A candidate tokenization: its pending tokens and the bytes of its current partial token.
Guess = tuple[Tokens, bytes]


class MergeTransducer:
    """Encode bytes using the merge priorities in ``ranks``, building states lazily.

    All cached states are cleared after ``max_arcs`` arcs (about 300 bytes each). This bounds memory
    usage without affecting results.
    """

    def __init__(self, ranks: Mapping[bytes, int], max_arcs: int = 250_000):
        self._ranks = ranks
        self._bytes = {rank: token for token, rank in ranks.items()}
        self._unfinished = {
            token[:end] for token in ranks for end in range(1, len(token))
        }
        self._max_arcs = max_arcs
        self._is_encoding = lru_cache(max_arcs // 8)(self._merges_back)
        # A state's id is its index times 256, so adding a byte to the id gives an arc key.
        self._arcs: dict[int, tuple[int, Tokens]] = {}
        self._forget()

    def encode(self, piece: bytes) -> list[int]:
        """Return the token ids of one piece. A piece in the vocabulary maps directly to its id."""
        if piece in self._ranks:
            return [self._ranks[piece]]
        get_cached_arc = self._arcs.get
        state = 0
        tokens = []
        for byte in piece:
            state, emitted = get_cached_arc(state + byte) or self._add_arc(state, byte)
            tokens += emitted
        tokens += self._endings[state >> 8]
        return tokens

    def _forget(self) -> None:
        self._arcs.clear()
        self._states: list[bytes] = []
        self._numbers: dict[bytes, int] = {}
        self._endings: list[Tokens] = []
        self._outputs: dict[Tokens, Tokens] = {}
        self._number([((), b"")])

    def _add_arc(self, state: int, byte: int) -> tuple[int, Tokens]:
        symbol = bytes((byte,))
        extended = [
            (pending, partial + symbol)
            for pending, partial in marshal.loads(self._states[state >> 8])
        ]
        final_output = self._ending(extended)
        active = [
            candidate for candidate in extended if candidate[1] in self._unfinished
        ]
        prefix_len = len(final_output)
        for pending, _ in active:
            while pending[:prefix_len] != final_output[:prefix_len]:
                prefix_len -= 1
        candidates = [
            (pending[prefix_len:], partial)
            for pending, partial in [*active, (final_output, b"")]
        ]
        emitted = final_output[:prefix_len]

        if len(self._arcs) >= self._max_arcs:
            self._forget()
            return self._number(candidates), emitted
        arc = self._number(candidates), self._outputs.setdefault(emitted, emitted)
        self._arcs[state + byte] = arc
        return arc

    def _number(self, candidates: list[Guess]) -> int:
        """Get or create the state id for ``candidates``. The last must be at a token boundary."""
        # Serialized states use a fifth of the memory. Marshal version 2 encodes equal values
        # identically.
        serialized = marshal.dumps(candidates, 2)
        next_id = len(self._states) << 8
        state_id = self._numbers.setdefault(serialized, next_id)
        if state_id == next_id:
            self._states.append(serialized)
            self._endings.append(candidates[-1][0])
        return state_id

    def _ending(self, candidates: list[Guess]) -> Tokens:
        """Return the output if a token ends at this position. Exactly one candidate is valid."""
        *others, last = [
            (*pending, self._ranks[s]) for pending, s in candidates if s in self._ranks
        ]
        for tokens in others:
            if self._is_encoding(tokens[-2:]):
                return tokens
        return last

    def _merges_back(self, tokens: Tokens) -> bool:
        """Check if merging the bytes of one or two tokens, lowest rank first, reproduces them."""
        expected = [self._bytes[token] for token in tokens]
        text = b"".join(expected)
        get_rank = self._ranks.get
        parts = [text[i : i + 1] for i in range(len(text))]
        pair_ranks = [get_rank(text[i : i + 2], inf) for i in range(len(text) - 1)]
        while pair_ranks and (min_rank := min(pair_ranks)) < inf:
            i = pair_ranks.index(min_rank)
            parts[i] += parts.pop(i + 1)
            del pair_ranks[i]
            if i:
                pair_ranks[i - 1] = get_rank(parts[i - 1] + parts[i], inf)
            if i < len(pair_ranks):
                pair_ranks[i] = get_rank(parts[i] + parts[i + 1], inf)
        return parts == expected
