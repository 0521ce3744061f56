"""Render conversations as ChatML with a loss mask and parse them back, without Python UDFs.

A turn is ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline. Within the text,
``<|`` is escaped by inserting a backslash between the two characters, even if backslashes already
separate them. This prevents marker injection, leaves other text unchanged and is fully reversible.
Roles are percent-encoded, which does not affect ordinary role names.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintworks.llm.chat_layouts import LAYOUTS, Layouts, bind, normalize_turns

START, END = "<|im_start|>", "<|im_end|>"
_FOOTER = f"{END}\n"


def format_chats(
    records: DataFrame,
    layouts: Layouts = LAYOUTS,
    *,
    trained_roles: Collection[str] = ("assistant",),
    train_on_end_marker: bool = False,
) -> DataFrame:
    """Format each JSON ``record`` into ``conv_id``, ``layout``, ``formatted`` and ``loss_spans``.

    The loss mask has one span per turn of a trained role, covering its text and optionally its end
    marker. Each span has a zero-based ``start`` and a ``length``, measured in UTF-8 bytes of
    ``formatted`` to match byte-level tokenizers. Null or empty text gives an empty span, and texts
    are never truncated. Records that ``normalize_turns`` cannot convert are kept with null outputs.
    Duplicate rows and null ids are preserved, and other columns are ignored.
    """
    turns = normalize_turns(records, layouts)
    return turns.select(
        "conv_id", "layout", F.transform("turns", _escape_turn).alias("parts")
    ).select(
        "conv_id",
        "layout",
        F.array_join(F.transform("parts", _render_turn), "").alias("formatted"),
        _compute_loss_spans(F.col("parts"), trained_roles, train_on_end_marker).alias(
            "loss_spans"
        ),
    )


def escape(text: Column) -> Column:
    """Escape ``text`` so that it cannot contain a ChatML control marker."""
    return F.regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*+\|)", r"<$1")


def parse_turns(formatted: Column) -> Column:
    """Parse a ChatML conversation into an array of turns with ``role`` and ``text`` fields."""

    def parse_turn(segment: Column) -> Column:
        role = F.substring_index(segment, "\n", 1)
        text = F.substring_index(F.substr(segment, F.length(role) + 2), END, 1)
        return F.struct(F.url_decode(role).alias("role"), unescape(text).alias("text"))

    segments = F.split(formatted, rf"\Q{START}\E")
    return F.transform(F.filter(segments, lambda segment: segment != ""), parse_turn)


def extract_masked_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text covered by each span of the loss mask."""

    def extract_span(data: Column, span: Column) -> Column:
        return unescape(
            F.substr(data, span["start"] + 1, span["length"]).cast("string")
        )

    return bind(
        formatted.cast("binary"),
        lambda data: F.transform(loss_spans, lambda s: extract_span(data, s)),
    )


def _escape_turn(turn: Column) -> Column:
    header = F.concat(F.lit(START), F.url_encode(turn["role"]), F.lit("\n"))
    return F.struct(
        turn["role"].alias("role"),
        header.alias("header"),
        escape(turn["text"]).alias("body"),
    )


def _render_turn(part: Column) -> Column:
    return F.concat(part["header"], part["body"], F.lit(_FOOTER))


def _compute_loss_spans(
    parts: Column, trained_roles: Collection[str], include_end_marker: bool
) -> Column:
    def build_span(part: Column, turn_end: Column) -> Column:
        body_size = F.octet_length(part["body"])
        start = turn_end - len(_FOOTER) - body_size
        length = body_size + (len(END) if include_end_marker else 0)
        is_trained_role = part["role"].isin(*trained_roles)
        return F.when(
            is_trained_role, F.struct(start.alias("start"), length.alias("length"))
        )

    turn_sizes = F.transform(parts, lambda part: F.octet_length(_render_turn(part)))
    return F.array_compact(
        F.zip_with(parts, bind(turn_sizes, _prefix_sums), build_span)
    )


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums with a doubling stride, to avoid copying the array for every element."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc, lambda x, i: x + F.ifnull(F.get(acc, i - stride), F.lit(0))
        )

    last_step = F.log2(F.size(numbers) + 1).cast("int")
    return F.aggregate(
        F.sequence(F.lit(0), last_step), numbers.cast("array<int>"), scan_step
    )
