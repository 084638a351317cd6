"""Format conversations as training text using a state machine defined by a chat template.

The state is the previous turn's role. Each turn is validated against the allowed transitions,
advances the state, and emits its markers and text as segments with a loss mask. Formatting uses
only built-in expressions, and long conversations are split across tasks in chunks of turns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TURNS_PER_STRETCH = 1_024
_DIGESTS_PER_BATCH = 4_096
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


@dataclass(frozen=True)
class Role:
    """A role's turn markers, allowed next roles and loss mask settings."""

    opening: str
    closing: str
    followed_by: tuple[str, ...]
    loss_on_text: bool = False
    loss_on_closing: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """The markers and role transitions of a chat format.

    ``begin`` starts a conversation. ``unknown`` delimits the name and text of an undeclared role.

    Text is escaped by inserting a backslash after every backslash and after the first character of
    every marker, so it cannot be mistaken for a marker. Removing those backslashes restores it.
    """

    begin: str
    first_roles: tuple[str, ...]
    roles: Mapping[str, Role]
    unknown: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")

    def __post_init__(self) -> None:
        if any(len(marker) < 2 or "\\" in marker for marker in self.markers):
            raise ValueError("A marker needs two characters or more, and no backslash")
        if len({role.opening for role in self.roles.values()}) < len(self.roles):
            raise ValueError("Each role needs an opening marker of its own")

    @property
    def markers(self) -> list[str]:
        role_markers = [
            marker for r in self.roles.values() for marker in (r.opening, r.closing)
        ]
        return sorted({self.begin, *self.unknown, *role_markers})

    def escape(self, text: Column) -> Column:
        starts = [
            f"{re.escape(marker[0])}(?={re.escape(marker[1:])})"
            for marker in self.markers
        ]
        first_characters = re.escape(
            "".join(sorted({marker[0] for marker in self.markers}))
        )
        pattern = rf"(?=[\\{first_characters}])(?:\\|{'|'.join(starts)})"
        return F.regexp_replace(F.coalesce(text, F.lit("")), pattern, r"$0\\")

    @staticmethod
    def unescape(text: str) -> str:
        return _ESCAPED.sub(r"\1", text)

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a formatted conversation, or consecutive turns of one, into (role, text) pairs."""
        turns, names = [], [*self.roles]
        offset = len(self.begin) if formatted.startswith(self.begin) else 0
        while offset < len(formatted):
            turn = self._turn_pattern.match(formatted, offset)
            if turn is None:
                raise ValueError(f"No turn starts at character {offset}")
            is_declared = turn.lastindex <= len(names)
            role = (
                names[turn.lastindex - 1]
                if is_declared
                else self.unescape(turn[len(names) + 1])
            )
            turns.append((role, self.unescape(turn[turn.lastindex])))
            offset = turn.end()
        return turns

    @cached_property
    def _turn_pattern(self) -> re.Pattern:
        markers = [
            *((role.opening, role.closing) for role in self.roles.values()),
            self.unknown,
        ]
        return re.compile(
            "|".join("(.*?)".join(map(re.escape, m)) for m in markers), re.DOTALL
        )


INSTRUCT = ChatTemplate(
    begin="<s>",
    first_roles=("system", "user"),
    roles={
        "system": Role("[SYSTEM]", "[/SYSTEM]", ("user",)),
        "user": Role("[INST]", "[/INST]", ("assistant",)),
        "assistant": Role("[REPLY]", "</s>", ("user", "tool"), loss_on_text=True),
        "tool": Role("[TOOL]", "[/TOOL]", ("assistant", "tool")),
    },
)


def format_turns(turns: DataFrame, template: ChatTemplate = INSTRUCT) -> DataFrame:
    """Apply the chat template to each row of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns one row per turn with ``conv_id``, zero-based ``position``, ``role``, ``in_order`` and
    ``segments``, an array of (``text``, ``loss``) structs. A turn with an invalid role transition
    is still formatted, with ``in_order`` set to false. The same applies to a turn with a null or
    undeclared role, and to the turn after it.

    Turns are ordered by ``turn``, ``role`` and ``text``, with nulls last. A null text or role is
    rendered as an empty string. Duplicate rows are kept as separate turns, and rows with a null
    ``conv_id`` form one conversation. Text is never truncated, other columns are ignored, and
    empty input produces empty output.
    """
    with_state = _with_turn_state(turns)
    role = F.col("role")
    is_first = F.col("position") == 0

    is_allowed = F.when(is_first, role.isin(*template.first_roles))
    for name, spec in template.roles.items():
        is_allowed = is_allowed.when(
            F.col("state") == name, role.isin(*spec.followed_by)
        )

    def get_role_field(field: str, default: Column) -> Column:
        pairs = [
            (name, getattr(value, field)) for name, value in template.roles.items()
        ]
        lookup = F.create_map(*[F.lit(item) for pair in pairs for item in pair])
        return F.coalesce(F.try_element_at(lookup, role), default)

    def make_segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    name_opening, name_closing, closing = map(F.lit, template.unknown)
    opening = get_role_field(
        "opening", F.concat(name_opening, template.escape(role), name_closing)
    )
    begin = F.when(is_first, template.begin).otherwise("")
    no_loss = F.lit(False)
    segments = F.array(
        make_segment(F.concat(begin, opening), no_loss),
        make_segment(
            template.escape(F.col("text")), get_role_field("loss_on_text", no_loss)
        ),
        make_segment(
            get_role_field("closing", closing),
            get_role_field("loss_on_closing", no_loss),
        ),
    )
    in_order = F.coalesce(is_allowed, F.lit(False)).alias("in_order")
    return with_state.select(
        "conv_id", "position", "role", in_order, segments.alias("segments")
    )


def assemble_examples(formatted: DataFrame, max_turns: int = 512) -> DataFrame:
    """Concatenate :func:`format_turns` rows into examples with ``text`` and ``segments``.

    Conversations longer than ``max_turns`` turns are split into multiple examples, numbered by
    ``part``. ``in_order`` is true if every turn in the example is in order.
    """
    part = F.floor(F.col("position") / max_turns).alias("part")
    turns = F.sort_array(F.collect_list(F.struct("position", "segments")))
    examples = formatted.groupBy("conv_id", part).agg(
        F.bool_and("in_order").alias("in_order"),
        F.flatten(turns["segments"]).alias("segments"),
    )
    return examples.withColumn("text", F.array_join("segments.text", ""))


def digest_conversations(
    formatted: DataFrame, template: ChatTemplate = INSTRUCT
) -> DataFrame:
    """Parse the output of :func:`format_turns` and return counts and digests per conversation.

    ``turns_sha256`` hashes each parsed role and text, both newline-terminated. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text included in the loss. Hashing is sequential, so each
    conversation is streamed through a single task, but is never fully loaded into memory.
    """
    schema = StructType.fromDDL(
        "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
        "loss_sha256 string, formatted_chars bigint, in_order boolean"
    )
    arrow_schema = to_arrow_schema(schema)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        digests = (
            _digest_conversation(*group, template)
            for group in groupby(rows, itemgetter("conv_id"))
        )
        while digest_batch := list(islice(digests, _DIGESTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(digest_batch, arrow_schema)

    ordered = formatted.repartition("conv_id").sortWithinPartitions(
        "conv_id", "position"
    )
    return ordered.select("conv_id", "in_order", "segments").mapInArrow(
        digest_partition, schema
    )


def _with_turn_state(turns: DataFrame) -> DataFrame:
    """Add each turn's ``position`` and ``state`` (the previous turn's role).

    Each chunk of turns (``stretch``) gets its starting position and state from one-row summaries
    of the preceding chunks. The summaries exclude the text.
    """
    conv_id = F.col("conv_id").cast("bigint").alias("conv_id")
    chunk_key = F.struct(
        conv_id, F.floor(F.col("turn") / TURNS_PER_STRETCH).alias("number")
    )
    turns = turns.select(conv_id, "turn", "role", "text", chunk_key.alias("stretch"))

    sort_key = F.struct(F.isnull("turn"), "turn", F.isnull("role"), "role")
    summaries = turns.groupBy("stretch").agg(
        F.count("*").alias("n_turns"), F.max(sort_key)["role"].alias("last_role")
    )
    conv_window = Window.partitionBy("stretch.conv_id").orderBy(
        F.asc_nulls_last("stretch.number")
    )
    initial_states = summaries.select(
        "stretch",
        (F.sum("n_turns").over(conv_window) - F.col("n_turns")).alias("n_before"),
        F.lag("last_role").over(conv_window).alias("state_before"),
    ).where("n_before > 0")

    chunk_window = Window.partitionBy("stretch").orderBy(
        *map(F.asc_nulls_last, ("turn", "role", "text"))
    )
    index = F.row_number().over(chunk_window) - 1
    state = F.when(index == 0, F.col("state_before")).otherwise(
        F.lag("role").over(chunk_window)
    )
    return turns.join(initial_states, "stretch", "left").withColumns(
        {"position": F.zeroifnull("n_before") + index, "state": state}
    )


def _digest_conversation(
    conv_id: int | None, rows: Iterator[dict], template: ChatTemplate
) -> dict:
    turns_hash, loss_hash = sha256(), sha256()
    counts = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
    in_order = True
    for row in rows:
        formatted = "".join(segment["text"] for segment in row["segments"])
        loss_text = "".join(
            template.unescape(s["text"]) for s in row["segments"] if s["loss"]
        )
        for role, text in template.parse(formatted):
            turns_hash.update(f"{role}\n{text}\n".encode())
            counts["n_turns"] += 1
        loss_hash.update(loss_text.encode())
        counts["loss_chars"] += len(loss_text)
        counts["formatted_chars"] += len(formatted)
        in_order &= row["in_order"]
    digests = {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    return {"conv_id": conv_id, "in_order": in_order, **counts, **digests}
