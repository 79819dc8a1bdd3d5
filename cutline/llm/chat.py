"""Reconstruct conversations from event logs and render them for training.

A log has one row per event: ``conv_id``, ``turn`` (the message's position in the conversation),
``seq`` (the event sequence number), ``kind``, ``role`` and ``text``.

==============  ==========================================================
``message``     sets the turn's text
``delta``       appends a streamed chunk to it
``edit``        replaces it
``regenerate``  resets it to the event's text, or to empty if there is none
==============  ==========================================================

This module uses only column expressions. Conversations are split into parts with a fixed number of
turns, so no conversation has to fit in one task or row. Compaction and rendering share one shuffle.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cutline.llm.columns import null_to_empty

MESSAGE, DELTA, EDIT, REGENERATE = KINDS = "message", "delta", "edit", "regenerate"

TURNS_PER_PART = 256


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as ``opening``, role, ``separator``, text and ``closing``.

    If a delimiter or ``reserved`` string occurs in a role or text, its first character is escaped
    as a numeric character reference such as ``&#60;``, so message content cannot inject a turn.
    """

    opening: str = "<s>"
    separator: str = "<|says|>"
    closing: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")

    def __post_init__(self):
        first_chars = {control[:1] for control in self._controls}
        suffixes = "".join(control[1:] for control in self._controls)
        if first_chars & {"", *"&#;0123456789", *suffixes} or "&" in suffixes:
            raise ValueError(
                "A control string needs an initial that occurs inside none, and no &"
            )

    def escape(self, text: Column) -> Column:
        """Escape all control strings in ``text``."""
        return _replace_all(text, self._escapes)

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape` to recover the original text."""
        return _replace_all(
            text, [(escaped, raw) for raw, escaped in reversed(self._escapes)]
        )

    def parse(self, formatted: Column) -> Column:
        """Parse rendered text into an array with the ``role`` and ``text`` of each turn."""

        def parse_turn(turn: Column) -> Column:
            header, text = (
                F.substring_index(turn, self.separator, side) for side in (1, -1)
            )
            role = F.substr(header, F.lit(len(self.opening) + 1))
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(formatted, rf"\Q{self.closing}\E"), ""), parse_turn
        )

    def loss_text(self, formatted: Column, loss_spans: Column) -> Column:
        """Extract and unescape the text in ``loss_spans``, concatenated without a separator."""

        def extract_span(span: Column) -> Column:
            return self.unescape(F.substr(formatted, span.start + 1, span.length))

        return F.array_join(F.transform(loss_spans, extract_span), "")

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.opening, self.separator, self.closing, *self.reserved

    @property
    def _escapes(self) -> list[tuple[str, str]]:
        return [(raw, f"&#{ord(raw[0])};{raw[1:]}") for raw in ("&#", *self._controls)]


def compact_events(
    events: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Compact a log into final messages: ``conv_id``, ``part``, ``turn``, ``role`` and ``text``.

    Each turn takes its latest non-null role, or an empty string. Null text is treated as empty.
    Events are deduplicated, and those with a null or unknown kind are dropped. A null ``seq`` sorts
    first; ties are broken by placing deltas last, then by kind, role and text. A null ``conv_id``
    or ``turn`` forms its own group, and a null turn gets a null part. Other columns are ignored.
    """
    kind, turn = F.col("kind"), F.col("turn")
    event = F.struct("seq", (kind == DELTA).alias("appends"), "kind", "role", "text")
    valid_events = events.where(kind.isin(*KINDS)).select(
        "conv_id",
        F.floor(turn / turns_per_part).alias("part"),
        "turn",
        event.alias("event"),
    )
    window = Window.partitionBy("conv_id", "part").orderBy("turn", F.desc("event"))
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    turn_key = F.struct("turn")
    event_key = F.struct("turn", "event")
    last_reset_turn = F.last(
        F.when(~F.col("event.appends"), turn_key), ignorenulls=True
    ).over(preceding)
    is_duplicate = F.lag(event_key).over(window).eqNullSafe(event_key)
    active_events = F.sort_array(
        F.collect_list(F.when(F.col("stands"), F.col("event")))
    )
    latest_role = F.max(
        F.when(F.isnotnull("event.role"), F.struct("event.seq", "event.role"))
    ).role
    return (
        valid_events.withColumn(
            "stands", ~is_duplicate & ~last_reset_turn.eqNullSafe(turn_key)
        )
        .groupBy("conv_id", "part", "turn")
        .agg(
            F.coalesce(latest_role, F.lit("")).alias("role"),
            F.array_join(active_events.text, "").alias("text"),
        )
    )


def render(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
) -> DataFrame:
    """Render the output of :func:`compact_events` as one row per ``conv_id`` and ``part``.

    Each row has ``n_turns``, the ``formatted`` text and ``loss_spans``, which holds the zero-based
    ``start`` and the ``length``, in code points, of each message from ``trained_role``. To rebuild
    a full conversation, concatenate its parts in order with the null part last.
    """
    role = template.escape(null_to_empty("role"))
    text = template.escape(null_to_empty("text"))
    header = F.concat(F.lit(template.opening), role, F.lit(template.separator))
    window = Window.partitionBy("conv_id", "part").orderBy("turn", "marked")
    end = F.sum(F.length("marked")).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    start = F.col("end") - len(template.closing) - F.col("length")
    span = F.when(
        F.col("trained"), F.struct(start.cast("int").alias("start"), "length")
    )
    turns = F.sort_array(F.collect_list(F.struct("end", "marked")))
    return (
        messages.select(
            "conv_id",
            "part",
            "turn",
            F.concat(header, text, F.lit(template.closing)).alias("marked"),
            F.length(text).alias("length"),
            (F.col("role") == trained_role).alias("trained"),
        )
        .withColumn("end", end)
        .groupBy("conv_id", "part")
        .agg(
            F.count("*").alias("n_turns"),
            F.array_join(turns.marked, "").alias("formatted"),
            F.sort_array(F.collect_list(span)).alias("loss_spans"),
        )
    )


def format_conversations(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Compact an event log into its final messages and :func:`render` them."""
    return render(compact_events(events, turns_per_part), template)


def _replace_all(text: Column, replacements: list[tuple[str, str]]) -> Column:
    return reduce(
        lambda acc, pair: F.replace(acc, *map(F.lit, pair)), replacements, text
    )
