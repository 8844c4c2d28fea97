"""Convert conversations to and from loss-masked training text, using only Spark expressions."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    flatten,
    floor,
    get,
    greatest,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
    zip_with,
)

from farehouse.llm.frames import evaluate_once, join_skewed, text_or_empty
from farehouse.operators.ordering import assign_surrogate_keys
from farehouse.runtime import broadcast_if_small

TURNS_PER_PART = 4096

_CONTROL_STRING = re.compile(r"\[[\w/|]+\]|<[\w/|]+>")


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings of a chat format. Each is a name in square or angle brackets.

    A conversation starts with ``begin``. Consecutive turns with the same role are merged into one
    block, separated by ``joiner`` and wrapped in the role's ``markers``. Roles without markers use
    ``other_role``: its first two strings enclose the role name, and the third closes the block.
    """

    begin: str = "<s>"
    markers: Mapping[str, tuple[str, str]] = field(
        default_factory=lambda: {
            "system": ("[SYS]", "[/SYS]"),
            "user": ("[INST]", "[/INST]"),
            "assistant": ("[REPLY]", "</s>"),
        }
    )
    other_role: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")
    joiner: str = "[MORE]"
    trained_role: str = "assistant"

    def __post_init__(self):
        if not all(map(_CONTROL_STRING.fullmatch, self.control_strings)):
            raise ValueError(
                "a control string must be a name in square or angle brackets"
            )
        delimiters = [*self.openers, self.joiner]
        if any(self.control_strings.count(delimiter) > 1 for delimiter in delimiters):
            raise ValueError(
                "the joiner and each opening marker must serve one purpose only"
            )

    @property
    def openers(self) -> list[str]:
        return [opener for opener, _ in self.markers.values()] + [self.other_role[0]]

    @property
    def control_strings(self) -> list[str]:
        role_markers = [marker for pair in self.markers.values() for marker in pair]
        return [self.begin, *role_markers, *self.other_role, self.joiner]

    def escape(self, text: Column) -> Column:
        r"""Escape control strings with a backslash after the bracket: ``</s>`` becomes ``<\/s>``.

        Already escaped control strings get one more backslash. All other text is unchanged.
        """
        return regexp_replace(text, rf"(?=[\[<])(?={self._look_alike})(.)", r"$1\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, rf"(?=[\[<])(?={self._look_alike})(.)\\", "$1")

    @property
    def _look_alike(self) -> str:
        """Regex for any control string with zero or more backslashes after its opening bracket."""
        return "|".join(
            rf"\{control[0]}\\*+\Q{control[1:]}\E" for control in self.control_strings
        )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int | None = TURNS_PER_PART,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training examples.

    Each example has ``conv_id``, ``part``, ``section``, the formatted ``text``, and the same text
    split into ``segments`` (structs of ``text`` and ``loss``). Loss applies only to the trained
    role's messages, never to control strings. Tokenize each segment separately to keep the mask
    aligned with token boundaries.

    A new part starts every ``turns_per_part`` turn numbers, which distributes a very long
    conversation across tasks without dropping data. A part can still exceed that many rows if its
    turn numbers are duplicated, negative or null; it is then split in order into sections of that
    size, numbered from 0. If ``turns_per_part`` is None, each conversation must fit in one row.

    Null texts and roles are treated as empty strings. Within part 0, negative turn numbers sort
    first and nulls last. Ties are broken by role and text. Duplicate rows are kept, and text is
    never truncated. Rows with a null ``conv_id`` form one conversation. Other columns are ignored,
    and empty input returns no rows.
    """
    turn_num = col("turn")
    part = (
        floor(greatest(turn_num, lit(0)) / turns_per_part) if turns_per_part else lit(0)
    )
    turn = struct(
        turn_num.isNull().alias("unnumbered"),
        turn_num,
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    )
    key = struct("conv_id", part.cast("long").alias("part"))
    keyed_turns = turns.select(key, lit(0).cast("long"), turn).toDF(
        "key", "section", "turn"
    )
    if turns_per_part:
        keyed_turns = _split_oversized_parts(keyed_turns, turns_per_part)
    group_cols = ["conv_id", "part", "section"]
    segments = evaluate_once(
        sort_array("turns"), lambda ordered: _build_segments(ordered, template)
    )
    return (
        keyed_turns.select("key.*", "section", "turn")
        .groupBy(group_cols)
        .agg(collect_list("turn").alias("turns"))
        .select(*group_cols, segments.alias("segments"))
        .select(*group_cols, array_join("segments.text", "").alias("text"), "segments")
    )


def parse_turns(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse formatted text back into an array of turns, as structs of ``role`` and ``text``."""
    other_opener, role_sep, other_closer = template.other_role

    def parse_block(block: Column) -> Column:
        def split_turns(role: Column, start: Column, closer: str) -> Column:
            body = substring(block, start + 1, length(block) - start - len(closer))
            return transform(
                split(body, _regex_alternation([template.joiner])),
                lambda msg: struct(
                    role.alias("role"), template.unescape(msg).alias("text")
                ),
            )

        header = substring_index(block, role_sep, 1)
        role_name = template.unescape(substr(header, lit(len(other_opener) + 1)))
        cases = (
            when(
                block.startswith(opener),
                split_turns(lit(role), lit(len(opener)), closer),
            )
            for role, (opener, closer) in template.markers.items()
        )
        return coalesce(
            *cases, split_turns(role_name, length(header) + len(role_sep), other_closer)
        )

    blocks = split(text, f"(?={_regex_alternation(template.openers)})")
    return flatten(transform(F.filter(blocks, lambda _, index: index > 0), parse_block))


def extract_training_text(
    segments: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Concatenate the unescaped text of all segments with ``loss`` set, without a separator."""
    loss_segments = F.filter(segments, lambda seg: seg["loss"])
    return array_join(
        transform(loss_segments, lambda seg: template.unescape(seg["text"])), ""
    )


def _split_oversized_parts(df: DataFrame, max_turns: int) -> DataFrame:
    """Assign a new ``section`` after every ``max_turns`` turns within each ``key``.

    Only rows in oversized parts are numbered, using a sort that distributes ties across tasks.
    """
    oversized = broadcast_if_small(
        df.groupBy("key").count().filter(col("count") > max_turns)
    )
    numbered = assign_surrogate_keys(
        df.join(oversized, "key", "semi"), "serial", ["key", "turn"]
    )
    stats = numbered.groupBy("key").agg(
        F.min("serial").alias("first"), count("*").alias("size")
    )
    sectioned = join_skewed(numbered, stats, ["key"], "size").select(
        "key",
        floor((col("serial") - col("first")) / max_turns).alias("section"),
        "turn",
    )
    return df.join(oversized, "key", "anti").unionByName(sectioned)


def _build_segments(turns: Column, template: ChatTemplate) -> Column:
    blocks = transform(
        _merge_same_role(turns), lambda block: _render_block(block, template)
    )
    return array_prepend(flatten(blocks), _segment(lit(template.begin)))


def _merge_same_role(turns: Column) -> Column:
    """Merge consecutive turns with the same role into blocks of ``role`` and ``texts``."""

    def mark_run_start(turn: Column, index: Column) -> Column:
        return when(~turn["role"].eqNullSafe(get(turns, index - 1)["role"]), index)

    def build_block(start: Column, end: Column) -> Column:
        texts = F.slice(turns, start + 1, coalesce(end, size(turns)) - start)["text"]
        return struct(get(turns, start)["role"].alias("role"), texts.alias("texts"))

    def build_blocks(starts: Column) -> Column:
        return zip_with(starts, F.slice(starts, 2, size(starts)), build_block)

    return evaluate_once(array_compact(transform(turns, mark_run_start)), build_blocks)


def _render_block(block: Column, template: ChatTemplate) -> Column:
    role = block["role"]
    other_opener, role_sep, other_closer = map(lit, template.other_role)

    def get_marker(pair_index: int, default: Column) -> Column:
        cases = (
            when(role == name, pair[pair_index])
            for name, pair in template.markers.items()
        )
        return coalesce(*cases, default)

    def render_turn(text: Column, index: Column) -> Column:
        opener = get_marker(0, concat(other_opener, template.escape(role), role_sep))
        prefix = _segment(when(index == 0, opener).otherwise(template.joiner))
        return array(
            prefix, _segment(template.escape(text), role == template.trained_role)
        )

    body = flatten(transform(block["texts"], render_turn))
    return array_append(body, _segment(get_marker(1, other_closer)))


def _segment(text: Column, loss: Column | bool = False) -> Column:
    return struct(text.alias("text"), lit(loss).alias("loss"))


def _regex_alternation(strings: list[str]) -> str:
    return "|".join(rf"\Q{string}\E" for string in strings)
