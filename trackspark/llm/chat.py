"""Rendering conversations as training text that provably parses back into the same turns.

A message that quotes the template's own markers could forge a turn. So every rendered turn is
parsed again and compared with its source, and while they differ it is escaped more strongly.
Ordinary messages stay untouched. Everything is built-in expressions.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    least,
    length,
    lit,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from trackspark.llm.expressions import let, running, extract_span_texts
from trackspark.operators.joins import null_safe_join, broadcast_if_small
from trackspark.operators.ordered import with_range_slice, with_running_aggregates
from trackspark.sources.scratch import materialize

# The strengths of escaping: none, breaking up whole markers, and every character of any marker.
VERBATIM, MARKERS, CHARACTERS = range(3)
TURNS_PER_PART = 256


@dataclass(frozen=True)
class Template:
    """A turn is ``turn_start``, the role, ``role_end``, the text, ``turn_end`` and ``separator``.

    Within a role or text, ``escape`` makes the next character stand for itself. An unescaped marker
    there is a syntax error, except that a text may hold ``role_end``.
    """

    turn_start: str = "### "
    role_end: str = ": "
    turn_end: str = "</turn>"
    separator: str = "\n"
    escape: str = "\\"

    def __post_init__(self) -> None:
        markers = self.role_markers
        if len(self.escape) != 1 or not all(markers) or self.escape in "".join(markers):
            raise ValueError(
                "markers must not be empty, and the escape is one character of none"
            )

    @property
    def text_markers(self) -> tuple[str, ...]:
        return self.turn_start, self.turn_end

    @property
    def role_markers(self) -> tuple[str, ...]:
        return (*self.text_markers, self.role_end)

    def parse(self, rendered: Column) -> Column:
        """The turns of a rendered text, as ``role`` and ``text``; null if it breaks the grammar."""
        role = self._field(self.role_markers)
        text = self._field(self.text_markers)
        head = f"{_escape_regex(self.turn_start)}({role}){_escape_regex(self.role_end)}"
        turn = f"{head}({text}){_escape_regex(self.turn_end + self.separator)}"
        next_turn = lit(rf"(?s)\G{turn}")
        fields = (regexp_extract_all(rendered, next_turn, group) for group in (1, 2))
        turns = zip_with(
            *fields, lambda a, b: _turn_struct(self.unescape(a), self.unescape(b))
        )
        return when(rendered.rlike(rf"(?s)\A(?:{turn})*+\z"), turns)

    def unescape(self, field: Column) -> Column:
        return regexp_replace(field, f"(?s){_escape_regex(self.escape)}(.)", "$1")

    def render(self, fields: Column) -> Column:
        """The rendered turn for a struct of an escaped ``role`` and ``text``."""
        head = concat(lit(self.turn_start), fields.role, lit(self.role_end))
        return concat(head, fields.text, lit(self.turn_end + self.separator))

    def settle(self, role: Column, text: Column) -> Column:
        """The ``role`` and ``text`` under the weakest ``escaping`` that survives a round trip."""

        def if_identical(fields: Column) -> Column:
            recovered = let(self.render(fields), self.parse)
            return when(recovered == array(_turn_struct(role, text)), fields)

        def attempt(strength: int) -> Column:
            escaped_role = self._escaped(role, self.role_markers, strength)
            fields = _turn_struct(
                escaped_role, self._escaped(text, self.text_markers, strength)
            )
            return let(fields.withField("escaping", lit(strength)), if_identical)

        failure = raise_error("the chat template cannot represent a turn")
        return coalesce(*map(attempt, (VERBATIM, MARKERS, CHARACTERS)), failure)

    def _field(self, markers: Sequence[str]) -> str:
        """The grammar of a role or text. It never backtracks, so texts may be of any length."""
        escape = _escape_regex(self.escape)
        firsts = _escape_regex(marker[0] for marker in markers)
        return f"(?:[^{escape}{firsts}]++|{escape}.|(?!{_regex_alternation(markers)})[{firsts}])*+"

    def _escaped(self, field: Column, markers: Sequence[str], strength: int) -> Column:
        if strength == VERBATIM:
            return field
        special = self.escape + ("".join(markers) if strength == CHARACTERS else "")
        inserted = "\\" + self.escape
        escaped = regexp_replace(field, f"[{_escape_regex(special)}]", f"{inserted}$0")
        if strength == CHARACTERS:
            return escaped
        # An escape after its first character also hides a marker from a tokenizer.
        return regexp_replace(
            escaped, f"(?s)(?={_regex_alternation(markers)}).", f"$0{inserted}"
        )


def format_conversations(
    turns: DataFrame,
    template: Template = Template(),
    trained_roles: Sequence[str] = ("assistant",),
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as one row per conversation.

    The result has ``conv_id``, ``whole``, ``part``, ``formatted``, ``loss_spans`` (``start`` and
    ``end`` of each text of a trained role, in code points of ``formatted``) and ``escaped_turns``.
    Other columns are ignored.

    A null role or text is empty. Null turn numbers come first, ties go by role and then text as
    rendered, and repeated rows all stay. Rows without a ``conv_id`` form one conversation, and no
    rows give no rows.

    No row holds more than ``part_turns`` turns, however they are numbered. A longer conversation is
    not ``whole``: it becomes several rows, which add up to it in the order of ``part``, from 0.
    """
    if part_turns < 1:
        raise ValueError("a part needs at least one turn")
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    turn = struct(
        "turn",
        template.settle(role, text).alias("fields"),
        role.isin(*trained_roles).alias("loss"),
    )
    turns = turns.select("conv_id", "turn", "role", "text")
    too_long = turns.groupBy("conv_id").count().filter(col("count") > part_turns)
    too_long = broadcast_if_small(materialize(too_long.select("conv_id")))

    def settled(how: str) -> DataFrame:
        return null_safe_join(turns, too_long, ["conv_id"], how).select(
            "conv_id", turn.alias("turn")
        )

    gathered = _collect_whole_conversations(settled("anti"))
    if not too_long.isEmpty():
        gathered = gathered.unionByName(
            _collect_conversation_parts(settled("semi"), part_turns)
        )
    rendered = _render_turns(col("turns"), template)
    return gathered.select("conv_id", "whole", "part", inline(array(rendered)))


def parse_conversations(
    formatted: DataFrame, template: Template = Template()
) -> DataFrame:
    """Add the ``turns`` that ``formatted`` parses into, and the ``loss_texts`` under its spans."""
    rendered = col("formatted")
    masked = extract_span_texts(rendered, col("loss_spans"))
    loss_texts = transform(masked, lambda field: template.unescape(field))
    return formatted.withColumns(
        {"turns": template.parse(rendered), "loss_texts": loss_texts}
    )


def _collect_whole_conversations(settled: DataFrame) -> DataFrame:
    gathered = settled.groupBy("conv_id").agg(
        sort_array(collect_list("turn")).alias("turns")
    )
    return gathered.withColumns({"whole": lit(True), "part": lit(0).cast("long")})


def _collect_conversation_parts(settled: DataFrame, part_turns: int) -> DataFrame:
    """Count off the turns across tasks. Repeated rows travel as one, with their number."""
    distinct = with_range_slice(
        settled.groupBy("conv_id", "turn").count(), ["conv_id", "turn"]
    )
    placed = with_running_aggregates(
        distinct.withColumn("conversation", struct("conv_id")),
        keys=["conversation"],
        order=["turn"],
        slice_of=col("slice"),
        first=("sum", col("count")),
    )
    first = col("first")
    stop = col("first") + col("count")
    parts = sequence(floor(first / part_turns), floor((stop - 1) / part_turns))
    opening = col("part") * part_turns
    copies = least(stop, opening + part_turns) - greatest(first, opening)
    runs = sort_array(collect_list(struct("turn", copies.cast("int").alias("copies"))))
    turns = flatten(transform(runs, lambda run: array_repeat(run.turn, run.copies)))
    by_part = placed.withColumn("part", explode(parts)).groupBy("conv_id", "part")
    return by_part.agg(turns.alias("turns")).withColumn("whole", lit(False))


def _render_turns(turns: Column, template: Template) -> Column:
    tail = len(template.turn_end + template.separator)

    def loss_span(turn: Column, stop: Column) -> Column:
        start = stop - tail - length(turn.fields.text)
        end = stop - tail
        return when(turn.loss, struct(start.alias("start"), end.alias("end")))

    def summary(rendered: Column) -> Column:
        stops = running(transform(rendered, lambda piece: length(piece)))
        escaped = F.filter(turns, lambda turn: turn.fields.escaping != VERBATIM)
        return struct(
            concat_ws("", rendered).alias("formatted"),
            array_compact(zip_with(turns, stops, loss_span)).alias("loss_spans"),
            size(escaped).alias("escaped_turns"),
        )

    return let(transform(turns, lambda turn: template.render(turn.fields)), summary)


def _turn_struct(role: Column, text: Column) -> Column:
    return struct(role.alias("role"), text.alias("text"))


def _escape_regex(characters: Iterable[str]) -> str:
    """The characters as a Java regular expression, fit for use within a class too."""
    return "".join(rf"\x{{{ord(character):x}}}" for character in characters)


def _regex_alternation(markers: Sequence[str]) -> str:
    return "|".join(map(_escape_regex, markers))
