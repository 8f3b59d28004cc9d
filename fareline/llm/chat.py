"""Chat formatting for supervised fine-tuning, using only DataFrame operations.

A `ChatTemplate` defines the control tokens, the roles to train on, and a finite-state machine over roles. A single
shuffle groups the turns by conversation. Each turn is then validated against the state machine and rendered as
segments with loss flags. Control tokens in the text are escaped, so message content cannot inject another turn.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.llm.columns import evaluate_once, text_or_empty
from fareline.operators.joins import Lookup, look_up
from fareline.operators.ordering import Ordering
from fareline.sources.scratch import Materialized

TURNS_PER_PART = 10_000

_TURN_ORDER = ("unnumbered", "turn", "role", "text")


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as `turn_start`, the role, `text_start`, the text and `turn_end`.

    The state is the previous turn's role. A conversation may start with one of `first_roles`, follows the transitions
    in `next_roles`, and is complete if it ends in one of `last_roles`. Text from `learned_roles` is included in the
    loss, as is its `turn_end` if `learn_turn_end` is set. `reserved` lists additional control tokens to escape.
    """

    turn_start: str = "<s>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: Sequence[str] = ("[INST]", "[/INST]")
    first_roles: Sequence[str] = ("system", "user")
    next_roles: Mapping[str, Sequence[str]] = field(
        default_factory=lambda: {
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user", "tool"),
            "tool": ("assistant", "tool"),
        }
    )
    last_roles: Sequence[str] = ("assistant",)
    learned_roles: Sequence[str] = ("assistant",)
    learn_turn_end: bool = False

    def __post_init__(self) -> None:
        if any(
            re.search(r"[&;]|^(amp|am|mp|[amp]|\d*)$", token) for token in self.controls
        ):
            raise ValueError(
                "a control string must not be empty, hold '&' or ';', or be part of an escape"
            )
        for (i, left), (j, right) in product(enumerate(self.controls), repeat=2):
            if (i != j and left in right) or any(
                right.startswith(left[offset:]) for offset in range(1, len(left))
            ):
                raise ValueError(
                    f"the control strings {left!r} and {right!r} can overlap"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.turn_start, self.text_start, self.turn_end, *self.reserved)

    @property
    def _escapes(self) -> list[tuple[str, str]]:
        return [
            ("&", "&amp;"),
            *((token, f"&{index};") for index, token in enumerate(self.controls)),
        ]

    def escape(self, text: Column) -> Column:
        """Escape '&' as '&amp;' and the n-th control token as '&n;'."""
        for plain, escaped in self._escapes:
            text = F.replace(text, F.lit(plain), F.lit(escaped))
        return text

    def unescape(self, text: Column) -> Column:
        """Reverse `escape`, restoring the exact original text."""
        for plain, escaped in reversed(self._escapes):
            text = F.replace(text, F.lit(escaped), F.lit(plain))
        return text

    def allows(self, state: Column, role: Column) -> Column:
        """Return whether the transition from `state` to `role` is valid. The initial state is null."""
        allowed = F.when(F.isnull(state), role.isin(*self.first_roles))
        for from_role, to_roles in self.next_roles.items():
            allowed = allowed.when(state == from_role, role.isin(*to_roles))
        return allowed.otherwise(False)

    def emit(self, role: Column, text: Column) -> Column:
        """Render one turn as an array of segments, each with its `text` and a `loss` flag."""
        is_learned_role = role.isin(*self.learned_roles)
        segments = (
            (
                F.concat(
                    F.lit(self.turn_start), self.escape(role), F.lit(self.text_start)
                ),
                F.lit(False),
            ),
            (self.escape(text), is_learned_role),
            (F.lit(self.turn_end), is_learned_role & F.lit(self.learn_turn_end)),
        )
        return F.array(
            *(
                F.struct(content.alias("text"), loss.alias("loss"))
                for content, loss in segments
            )
        )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Apply the chat template to rows of `conv_id`, `turn`, `role` and `text`, returning one row per conversation.

    The output has `conv_id`; the `segments` and their concatenation `text`; `misplaced`, the zero-based positions of
    turns with an invalid role transition; and `complete`, whether it ends in an accepting state. Invalid turns are
    kept, and validation continues from their role. A conversation of more than `part_turns` turns is split into
    several rows, `part` 0 to `parts` - 1, with the state carried over between parts.

    Turns are ordered by number (nulls last), then role and text; duplicate rows count as separate turns. A null role or
    text is treated as empty, and rows with a null `conv_id` form one conversation. Empty input returns no rows.
    """
    if part_turns < 1:
        raise ValueError("part_turns must be positive")
    cleaned = turns.select(
        F.struct("conv_id").alias("conversation"),
        F.isnull("turn").alias("unnumbered"),
        "turn",
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        text_or_empty().alias("text"),
    )
    grouped = _split_into_parts(cleaned, part_turns).groupBy(
        "conversation", "part", "parts"
    )
    parts = grouped.agg(
        F.sort_array(F.collect_list(F.struct(*_TURN_ORDER))).alias("turns"),
        F.max("entry_state").alias("entry_state"),
    )

    def render_turn(turn: Column, index: Column) -> Column:
        state = F.when(index == 0, F.col("entry_state")).otherwise(
            F.get("turns", index - 1)["role"]
        )
        invalid_position = F.when(
            ~template.allows(state, turn["role"]), F.col("part") * part_turns + index
        )
        return F.struct(
            template.emit(turn["role"], turn["text"]).alias("segments"),
            invalid_position.alias("fault"),
        )

    is_last_part = F.col("part") == F.col("parts") - 1
    rendered = parts.withColumn("steps", F.transform("turns", render_turn)).withColumn(
        "segments", F.flatten("steps.segments")
    )
    return rendered.select(
        *("conversation.conv_id", "part", "parts", "segments"),
        F.array_join("segments.text", "").alias("text"),
        F.array_compact("steps.fault").alias("misplaced"),
        (
            is_last_part & F.element_at("turns", -1)["role"].isin(*template.last_roles)
        ).alias("complete"),
    )


def _split_into_parts(turns: DataFrame, part_turns: int) -> DataFrame:
    """Add `part`, `parts` and `entry_state`: the previous role, set on the first turn of each part after the first."""
    single_part_columns = {
        "parts": F.expr("1L"),
        "part": F.expr("0L"),
        "entry_state": F.lit(None).cast("string"),
    }
    part_counts = turns.groupBy("conversation").agg(
        F.ceil(F.count("*") / part_turns).alias("parts")
    )
    oversized = Materialized(part_counts.filter(F.col("parts") > 1))
    if oversized.count == 0:
        return turns.withColumns(single_part_columns)

    single_part = look_up(
        turns,
        Lookup(oversized.rows, "conversation", "left_anti"),
        spread_by=_TURN_ORDER,
    )
    multi_part = look_up(
        turns, Lookup(oversized.rows, "conversation"), spread_by=_TURN_ORDER
    ).select("*", "conversation.*")
    ordering = Ordering(multi_part, by=_TURN_ORDER, group=["conv_id"])
    numbered = Materialized(ordering.numbered(multi_part, "position", first=0)).rows
    position = F.col("position")
    with_previous_role = Ordering(
        numbered, by=["position"], group=["conv_id"]
    ).with_previous(numbered, "role")
    entry_state = F.when(position % part_turns == 0, F.col("previous_role"))
    chunked = with_previous_role.withColumns(
        {"part": F.floor(position / part_turns), "entry_state": entry_state}
    )
    return single_part.withColumns(single_part_columns).unionByName(
        chunked.drop("conv_id", "position", "previous_role")
    )


def parse_turns(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse a formatted conversation back into the `role` and `text` of each turn."""

    def split(value: Column, delimiter: str) -> Column:
        return F.split(
            value, "".join(f"\\x{{{ord(character):x}}}" for character in delimiter)
        )

    def parse_turn(fields: Column) -> Column:
        return F.struct(
            template.unescape(fields[0]).alias("role"),
            template.unescape(fields[1]).alias("text"),
        )

    turns = F.filter(
        split(F.replace(text, F.lit(template.turn_end)), template.turn_start),
        lambda _, index: index > 0,
    )
    return F.transform(
        turns, lambda turn: evaluate_once(split(turn, template.text_start), parse_turn)
    )


def extract_loss_text(
    segments: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Concatenate the segments included in the loss, in order and with no separator, and unescape the result."""
    return template.unescape(
        F.array_join(F.filter(segments, lambda segment: segment["loss"])["text"], "")
    )
