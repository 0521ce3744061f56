"""Locality-sensitive hashing and exact computation of edit distance between word sequences.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence.
Each step emits the current word, and a random bit determined by the step and the word decides
whether to advance. Walks over two sequences diverge at an edit and soon realign, so a small edit
distance gives a small Hamming distance between embeddings. An LSH key samples a few positions of
the embedding.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np

from stintworks.llm.arrays import GOLDEN_GAMMA, mix64

_TRIALS = 512
_WALK_BATCH_SIZE = 8
_MAX_WALKS = 4096


@dataclass(frozen=True)
class Walks:
    """Independent CGK walks: walk ``w`` hashes with ``coins[:, w]`` and samples ``steps[:, w]``."""

    coins: np.ndarray
    steps: np.ndarray

    @classmethod
    def draw(
        cls, rng: np.random.Generator, num_walks: int, length: int, samples: int
    ) -> "Walks":
        """Generate random walks for ``length`` words, which take ``2 * length`` steps on average.

        Sampling is stratified over equal ranges of steps, so samples rarely hit the same word.
        """
        multipliers = rng.integers(
            0, 1 << 64, (2 * length, num_walks), np.uint64
        ) | np.uint64(1)
        fractions = (
            np.arange(samples)[:, None] + rng.random((samples, num_walks))
        ) / samples
        return cls(multipliers, (fractions * 2 * length).astype(int))

    def embed(self, windows: np.ndarray) -> np.ndarray:
        """Embed each row of word hashes, returning an array indexed by step, walk and row.

        A 0 sentinel follows the last word. A walk never advances past it, so it pads the embedding.
        """
        num_windows, length = windows.shape
        words = np.pad(windows, ((0, 0), (0, 1))).ravel()
        positions = np.tile(
            np.arange(num_windows) * (length + 1), (self.coins.shape[1], 1)
        )
        embeddings = np.empty((len(self.coins), *positions.shape), np.uint64)
        for current, multipliers in zip(embeddings, self.coins):
            words.take(positions, out=current, mode="clip")
            positions += (current * multipliers[:, None]).view(np.int64) < 0
        return embeddings

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return an LSH key per walk and window by hashing the walk and its sampled words."""
        keys = self.coins[0][:, None]
        for sampled in self.embed(windows)[self.steps, np.arange(self.coins.shape[1])]:
            keys = keys * GOLDEN_GAMMA + sampled
        return mix64(keys)


@cache
def walks_for_recall(
    length: int, edits: int, recall: float, samples: int, seed: int
) -> Walks:
    """Generate enough walks to reach the target ``recall`` on window copies with ``edits`` edits.

    The embedding's distortion has no useful closed form, so walks are added until that fraction of
    randomly edited windows share a key with their original. Recall is higher for copies with fewer
    edits, and exact copies always match.
    """
    rng = np.random.default_rng([seed, length, edits])
    originals = rng.integers(1, 1 << 64, (_TRIALS, length + edits), np.uint64)
    copies = np.stack(
        [_apply_random_edits(rng, words, length, edits) for words in originals]
    )
    originals, batches = originals[:, :length], []
    while len(originals) > (1 - recall) * _TRIALS:
        if len(batches) * _WALK_BATCH_SIZE >= _MAX_WALKS:
            raise ValueError(
                f"recall {recall} is out of reach at {edits} edits in {length} words"
            )
        batches.append(Walks.draw(rng, _WALK_BATCH_SIZE, length, samples))
        unmatched = (batches[-1].keys(originals) != batches[-1].keys(copies)).all(
            axis=0
        )
        originals, copies = originals[unmatched], copies[unmatched]
    return Walks(
        np.hstack([w.coins for w in batches]), np.hstack([w.steps for w in batches])
    )


def find_best_substring_match(
    pattern: Sequence[int], text: Sequence[int]
) -> tuple[int, int]:
    """Return the minimum edit distance from ``pattern`` to a substring of ``text``, and the end
    offset of the first such match. Uses Myers's bit-parallel algorithm (1999) on unbounded ints.
    """
    match_masks = defaultdict(int)
    for position, word in enumerate(pattern):
        match_masks[word] |= 1 << position
    mask = (1 << len(pattern)) - 1
    high_bit = 1 << (len(pattern) - 1)
    v_pos, v_neg, distance = mask, 0, len(pattern)
    best = distance, 0
    for end, word in enumerate(text, 1):
        match_mask = match_masks.get(word, 0)
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += bool(h_pos & high_bit) - bool(h_neg & high_bit)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & mask
        v_neg = h_pos << 1 & diag_zero & mask
        if distance < best[0]:
            best = distance, end
    return best


def _apply_random_edits(
    rng: np.random.Generator, words: np.ndarray, length: int, edits: int
) -> np.ndarray:
    """Apply ``edits`` random insertions, deletions or substitutions and truncate to ``length``."""
    edited = words.tolist()
    positions = np.sort(rng.permutation(length)[:edits])[::-1].tolist()
    for pos, new_word in zip(positions, rng.integers(1, 1 << 63, edits).tolist()):
        edited[pos : pos + 1] = ([new_word, edited[pos]], [], [new_word])[new_word % 3]
    return np.array(edited[:length], np.uint64)
