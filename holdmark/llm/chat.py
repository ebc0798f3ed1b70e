"""Formatting conversations for chat training, from a declarative template.

A template names the marks around the turns of each role and which role may follow which.
Going through a conversation's turns is a finite-state machine whose state is the role
before: it emits the turn's segments, each with a flag whether the model learns to write
it, and tells whether the turn is in order.  One that isn't is formatted all the same, so
no text is lost and the caller decides what to do with the conversation.

Marks inside a text are escaped by one more backslash after their first character, and
so are marks that already have backslashes there.  All other text stays as it is, and
parsing gives back every role and text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Set
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


@dataclass(frozen=True)
class Marks:
    """What stands before and after a turn's text, and whether the model learns the text."""

    before: str
    after: str
    learned: bool = False


@dataclass(frozen=True)
class Template:
    """roles has the marks of each role; turns of any other role have the role between other.before and says.

    follows has the roles that may come after each role, and after None those that may come first.
    """

    roles: Mapping[str, Marks]
    other: Marks
    says: str
    follows: Mapping[str | None, Set[str]]

    def __post_init__(self) -> None:
        if len(self.marks) < 2 * len(self.roles) + 3:
            raise ValueError("every mark must be another one")
        for mark in self.marks:
            others = [other[:k] for other in self.marks for k in range(1, len(other) + 1)]
            if len(mark) < 2 or "\\" in mark or any(mark.endswith(start) for start in others if start != mark):
                raise ValueError(f"the mark {mark!r} is too short, has a backslash or ends as one begins")

    @cached_property
    def marks(self) -> frozenset[str]:
        return frozenset({m for marks in (*self.roles.values(), self.other) for m in (marks.before, marks.after)} | {self.says})

    def _begun(self, then: str) -> re.Pattern:
        """The first character of every mark in a text, followed by ``then`` and any number of backslashes before the rest."""
        rests: dict[str, list[str]] = {}
        for mark in sorted(self.marks):
            rests.setdefault(mark[0], []).append(re.escape(mark[1:]))
        return re.compile("|".join(rf"{re.escape(first)}{then}(?=\\*(?:{'|'.join(rest)}))" for first, rest in rests.items()))

    @cached_property
    def _plain(self) -> re.Pattern:
        return self._begun("")

    @cached_property
    def _escaped(self) -> re.Pattern:
        return self._begun(r"\\")

    @cached_property
    def _mark(self) -> re.Pattern:
        return re.compile("(" + "|".join(re.escape(m) for m in sorted(self.marks)) + ")")

    def escape(self, text: str) -> str:
        return self._plain.sub(lambda first: first[0] + "\\", text)

    def unescape(self, text: str) -> str:
        return self._escaped.sub(lambda first: first[0][:-1], text)

    def turn(self, role: str, text: str) -> list[tuple[str, bool]]:
        """The segments of one turn, each with its loss flag."""
        marks = self.roles.get(role)
        if marks is None:
            return [(self.other.before + self.escape(role) + self.says + self.escape(text) + self.other.after, False)]
        return [(marks.before, False), (self.escape(text), marks.learned), (marks.after, False)]

    def allows(self, before: str | None, role: str) -> bool:
        return role in self.follows.get(before, ())

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """The role and text of every turn of a formatted conversation."""
        role_of = {marks.before: role for role, marks in self.roles.items()}
        parts = iter(self._mark.split(formatted)[1:])
        for mark, text in zip(parts, parts):
            if mark == self.other.before:
                role, (_, text) = self.unescape(text), (next(parts), next(parts))
            elif mark in role_of:
                role = role_of[mark]
            else:
                continue  # the end of a turn
            yield role, self.unescape(text)


#: Instructions in brackets and an end mark after each answer.  A system message may come first, then users and assistants take turns.
INSTRUCTIONS = Template(
    roles={
        "system": Marks("[SYSTEM]", "[/SYSTEM]"),
        "user": Marks("[INST]", "[/INST]"),
        "assistant": Marks("<s>", "</s>", learned=True),
    },
    other=Marks("[TURN]", "[/TURN]"),
    says="[SAYS]",
    follows={None: {"system", "user"}, "system": {"user"}, "user": {"assistant"}, "assistant": {"user"}},
)

SEGMENTS = T.ArrayType(T.StructType().add("text", T.StringType()).add("learned", T.BooleanType()))


def format_conversations(
    conversations: DataFrame,
    template: Template = INSTRUCTIONS,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """The formatted turns of all conversations, each conversation's one after the other in the order of turn_col.

    Turns with equal numbers go by role and text.  NULL roles and texts count as empty; rows
    without an id are one conversation, and repeated rows are turns of their own.  An empty
    table gives no rows.  Turns are streamed, so a conversation may be longer than a task's memory.

    Returns id_col, place (from 0), segments (text, learned) and in_order: whether the template
    allows all turns of the conversation up to this one.  Its formatted text is that of all
    segments by place; the rows of a partition already come in that order.
    """
    schema = (
        T.StructType()
        .add(id_col, conversations.schema[id_col].dataType)
        .add("place", T.LongType())
        .add("segments", SEGMENTS)
        .add("in_order", T.BooleanType())
    )
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        talk, before, place, in_order = object(), None, 0, True
        for batch in batches:
            rows = []
            for ident, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if ident != talk:
                    talk, before, place, in_order = ident, None, 0, True
                in_order = in_order and template.allows(before, role)
                rows.append((place, [dict(zip(("text", "learned"), s)) for s in template.turn(role, text)], in_order))
                before, place = role, place + 1
            columns = zip(*rows) if rows else ([], [], [])
            made = [pa.array(c, f.type) for c, f in zip(columns, [*arrow][1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), *made], schema=arrow)

    turns = conversations.select(
        F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), _filled(role_col).alias("role"), _filled(text_col).alias("text")
    )
    together = turns.repartition("id").sortWithinPartitions("id", "turn", "role", "text")
    return together.select("id", "role", "text").mapInArrow(run, schema)


def _filled(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(""))
