"""Small synthetic corpora and reference implementations for testing the text operators."""

import random
import re
from fractions import Fraction
from itertools import combinations

import pyarrow as pa

SYLLABLES = ["ka", "lo", "mi", "ne", "su", "ta", "vö", "ré", "zu", "pi", "do", "ga"]


def make_documents(spark, rows, **extra_columns):
    """Create a DataFrame from ``(doc_id, text)`` pairs, with optional constant columns."""
    ids, texts = zip(*rows) if rows else ((), ())
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    columns |= {
        name: pa.repeat(value, len(ids)) for name, value in extra_columns.items()
    }
    return spark.createDataFrame(pa.table(columns))


def collect_by_id(rows):
    """Collect rows into a dict keyed by ``doc_id``, asserting that the ids are unique."""
    collected = rows.collect()
    result = {row.doc_id: row for row in collected}
    assert len(result) == len(collected)
    return result


def random_words(rng: random.Random, count: int) -> list[str]:
    """Generate synthetic words. A given short word is far more frequent than a given long one."""
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 5))) for _ in range(count)]


def random_text(rng: random.Random, count: int) -> str:
    """Generate a text of ``count`` space-separated synthetic words."""
    return " ".join(random_words(rng, count))


def apply_random_edits(
    rng: random.Random, original: list[str], num_edits: int
) -> list[str]:
    """Copy ``original`` and apply ``num_edits`` random insertions, deletions or substitutions."""
    edited = list(original)
    for _ in range(num_edits):
        index = rng.randrange(len(edited))
        new_word = f"x{rng.randrange(10**6)}"
        edited[index : index + 1] = rng.choice(
            [[new_word], [], [new_word, edited[index]]]
        )
    return edited


def shingle_set(text: str | None, size: int) -> set[tuple[bytes, ...]]:
    """Return the distinct ``size``-word shingles. A shorter, non-blank text is a single shingle."""
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(tokens[i : i + size])
        for i in range(max(len(tokens) - size + 1, bool(tokens)))
    }


def reference_components(nodes, edges) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted([find_root(src), find_root(dst)])
        parent[high] = low
    return {node: find_root(node) for node in parent}


def jaccard_groups(rows, size: int, threshold: str) -> dict[int, tuple[int, int]]:
    """Return each document's shingle count and component id, using all-pairs Jaccard similarity."""
    shingles = {doc_id: shingle_set(text, size) for doc_id, text in rows}
    min_similarity = Fraction(threshold)

    def is_similar(left, right):
        overlap = len(left & right)
        return overlap and overlap >= min_similarity * (
            len(left) + len(right) - overlap
        )

    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if is_similar(shingles[a], shingles[b])
    ]
    return {
        doc_id: (len(shingles[doc_id]), component)
        for doc_id, component in reference_components(shingles, edges).items()
    }


def reference_substring_dedup(
    rows, width: int
) -> dict[int, tuple[list[tuple[int, int]], bytes]]:
    """Remove previously seen ``width``-byte windows; return removed spans and kept bytes by id."""
    seen, result = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for offset in range(len(data) - width + 1):
            if data[offset : offset + width] in seen:
                removal_mask[offset : offset + width] = b"\1" * width
            seen.add(data[offset : offset + width])
        spans = [
            (run.start(), len(run.group())) for run in re.finditer(b"\1+", removal_mask)
        ]
        result[doc_id] = spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
    return result


def substring_edit_distance(pattern, text) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best match of ``pattern`` in ``text``."""
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (token != pattern_token),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row), row.index(min(row))
