"""Normalize chat records from different JSON layouts to one schema, using only Spark built-ins.

A record's layout is detected by a fingerprint: the hash of its sorted nested field paths, such as
``messages[].role``. Each layout declares the paths of its turns, which determine both its matching
fingerprints and its conversion expression.
"""

import hashlib
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Turn:
    """A fixed-role turn read from ``path``. Text at ``extra`` is appended after a blank line."""

    role: str
    path: str
    extra: str | None = None
    optional: bool = False

    def paths(self) -> tuple[set[str], set[str]]:
        """Return the required and optional field paths."""
        extras = {self.extra} - {None}
        return (set(), {self.path} | extras) if self.optional else ({self.path}, extras)

    def read(self, record: Column) -> Column:
        """Return an array containing the turn, or an empty array for an empty optional turn."""
        text = _get_string_or_empty(record, self.path)
        if self.extra:
            text = F.concat_ws(
                "\n\n",
                text,
                F.nullif(_get_string_or_empty(record, self.extra), F.lit("")),
            )
        turns = F.array(_make_turn_struct(F.lit(self.role), text))
        return (
            F.filter(turns, lambda turn: turn["text"] != "") if self.optional else turns
        )


@dataclass(frozen=True)
class TurnList:
    """An array of turns at ``path``, each with a role field optionally mapped by ``aliases``."""

    path: str
    role: str
    text: str
    aliases: Mapping[str, str] | None = None

    def paths(self) -> tuple[set[str], set[str]]:
        """Return the required and optional field paths."""
        return {f"{self.path}[].{self.role}", f"{self.path}[].{self.text}"}, set()

    def read(self, record: Column) -> Column:
        """Return an array with one turn per JSON object."""

        def parse_turn(item: Column) -> Column:
            role = _get_string_or_empty(item, self.role)
            if self.aliases:
                alias_map = F.create_map(
                    *map(F.lit, chain.from_iterable(self.aliases.items()))
                )
                role = F.coalesce(F.try_element_at(alias_map, role), role)
            return _make_turn_struct(role, _get_string_or_empty(item, self.text))

        return F.transform(
            F.try_variant_get(record, f"$.{self.path}", "array<variant>"), parse_turn
        )


Layouts = Mapping[str, Sequence[Turn | TurnList]]

_SYSTEM_TURN = Turn("system", "system", optional=True)

# Common layouts of public instruction and chat datasets.
LAYOUTS: Layouts = {
    "messages": [_SYSTEM_TURN, TurnList("messages", "role", "content")],
    "authored_messages": [
        _SYSTEM_TURN,
        TurnList("messages", "author.role", "content.text"),
    ],
    "speakers": [
        _SYSTEM_TURN,
        TurnList(
            "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
        ),
    ],
    "instruction": [
        _SYSTEM_TURN,
        Turn("user", "instruction", "input"),
        Turn("assistant", "output"),
    ],
    "instruction_response": [
        _SYSTEM_TURN,
        Turn("user", "instruction", "context"),
        Turn("assistant", "response"),
    ],
    "completion": [
        _SYSTEM_TURN,
        Turn("user", "prompt"),
        Turn("assistant", "completion"),
    ],
    "prompt_response": [
        _SYSTEM_TURN,
        Turn("user", "prompt"),
        Turn("assistant", "response"),
    ],
    "question_answer": [
        _SYSTEM_TURN,
        Turn("user", "question"),
        Turn("assistant", "answer"),
    ],
}


def normalize_turns(records: DataFrame, layouts: Layouts = LAYOUTS) -> DataFrame:
    """Parse each JSON ``record``, returning ``conv_id``, ``fingerprint``, ``layout`` and ``turns``.

    The fingerprint ignores field order and fields that no layout reads, such as ids and metadata.
    Null roles and texts become empty strings. Records that are null, are invalid JSON, have no
    turns or match no layout are kept with null ``layout`` and ``turns``. Rows are converted
    independently, so duplicates and null ids are preserved. Other columns are ignored.
    """
    registry = _build_layout_registry(layouts)
    known_paths = sorted(set().union(*registry))
    depth = 1 + max(path.count(".") for path in known_paths)
    layout_by_fingerprint = F.create_map(
        *(
            F.lit(entry)
            for paths, name in registry.items()
            for entry in (_fingerprint_paths(paths), name)
        )
    )

    def normalize_record(record: Column) -> Column:
        present_paths = F.array_intersect(
            F.lit(known_paths), extract_field_paths(record, depth)
        )
        return bind(
            F.md5(F.array_join(present_paths, "\n")),
            lambda digest: apply_layout(record, digest),
        )

    def apply_layout(record: Column, fingerprint: Column) -> Column:
        layout = F.try_element_at(layout_by_fingerprint, fingerprint)
        turns = F.coalesce(
            *(
                F.when(layout == name, F.concat(*(part.read(record) for part in parts)))
                for name, parts in layouts.items()
            )
        )
        return F.struct(
            fingerprint.alias("fingerprint"),
            layout.alias("layout"),
            turns.alias("turns"),
        )

    parsed = F.array(F.try_parse_json(F.col("record").cast("string")))
    return records.select("conv_id", F.inline(F.transform(parsed, normalize_record)))


def extract_field_paths(value: Column, depth: int) -> Column:
    """Return a variant's distinct field paths up to ``depth`` levels, including within arrays."""

    def expand_field(name: Column, field: Column) -> Column:
        items = F.coalesce(field.try_cast("array<variant>"), F.array())
        item_paths = F.flatten(
            F.transform(items, lambda item: extract_field_paths(item, depth - 1))
        )
        return F.concat(
            F.array(name),
            F.transform(
                extract_field_paths(field, depth - 1),
                lambda p: F.concat(name, F.lit("."), p),
            ),
            F.transform(
                F.array_distinct(item_paths), lambda p: F.concat(name, F.lit("[]."), p)
            ),
        )

    fields = value.try_cast("map<string,variant>")
    if depth == 1:
        return F.coalesce(F.map_keys(fields), F.array())
    return F.coalesce(
        F.flatten(F.map_values(F.transform_values(fields, expand_field))), F.array()
    )


def collect_turns(df: DataFrame) -> DataFrame:
    """Aggregate rows of ``turn``, ``role`` and ``text`` into ordered ``turns`` per ``conv_id``.

    Null turn numbers sort last, ties are broken by role and text, and duplicates are preserved.
    Null roles and texts become empty strings, and rows with a null id form one conversation.
    Each conversation is one training example, so it must fit in a single row.
    """
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    sortable_turn = F.struct(
        F.isnull("turn"), F.col("turn"), _make_turn_struct(role, text).alias("content")
    )
    sorted_turns = F.sort_array(F.collect_list(sortable_turn))
    return df.groupBy("conv_id").agg(sorted_turns["content"].alias("turns"))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if it is used inside a lambda."""
    return F.transform(F.array(value), func)[0]


def _build_layout_registry(layouts: Layouts) -> dict[frozenset[str], str]:
    """Map each accepted set of field paths to its layout name."""
    registry: dict[frozenset[str], str] = {}
    for name, parts in layouts.items():
        required, optional = (
            set().union(*sets) for sets in zip(*(p.paths() for p in parts))
        )
        for size in range(len(optional) + 1):
            for subset in combinations(sorted(optional), size):
                paths = frozenset(
                    chain.from_iterable(
                        map(_expand_parent_paths, required.union(subset))
                    )
                )
                if registry.setdefault(paths, name) != name:
                    raise ValueError(
                        f"layouts {registry[paths]} and {name} have the same fields"
                    )
    return registry


def _expand_parent_paths(path: str) -> list[str]:
    segments = path.split(".")
    return [
        ".".join(segments[: end + 1]).removesuffix("[]") for end in range(len(segments))
    ]


def _fingerprint_paths(paths: Iterable[str]) -> str:
    return hashlib.md5(
        "\n".join(sorted(paths)).encode(), usedforsecurity=False
    ).hexdigest()


def _get_string_or_empty(value: Column, path: str) -> Column:
    return F.coalesce(F.try_variant_get(value, f"$.{path}", "string"), F.lit(""))


def _make_turn_struct(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))
