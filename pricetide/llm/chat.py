"""Format conversations as training text with a loss mask, using only Spark SQL expressions."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame

from pricetide.functions import aliased_columns, quoted
from pricetide.operators.joins import union_tables

TURNS_PER_PART = 1024


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a message as ``begin`` role ``body`` text ``end``, with merged turns separated by ``more``.

    Text must not be mistaken for these markers or for the tokenizer special tokens in ``reserved``. Occurrences are
    escaped by inserting a backslash after their first character, even if there are already backslashes there.
    """

    begin: str = "<|begin|>"
    body: str = "<|body|>"
    more: str = "<|more|>"
    end: str = "<|end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]")

    def __post_init__(self):
        first_chars = {token[:1] for token in self._controls}
        for token in self._controls:
            is_ambiguous = sum(other.startswith(token) for other in self._controls) > 1
            if (
                len(token) < 2
                or "\\" in token
                or first_chars & set(token[1:])
                or is_ambiguous
            ):
                raise ValueError(
                    f"{token!r} is too short, has a backslash, or can overlap another control string"
                )

    def header(self, role: str) -> str:
        """Return the SQL expression for the role header that starts a message."""
        return f"concat({quoted(self.begin)}, {self.escape(role)}, {quoted(self.body)})"

    def escape(self, text: str) -> str:
        """Return a SQL expression that escapes all control tokens in ``text``."""
        pattern = "|".join(rf"{first}(?=\\*+{rest})" for first, rest in self._patterns)
        replacement = quoted(r"$0\\")
        return f"regexp_replace({text}, {quoted(pattern)}, {replacement})"

    def unescape(self, text: str) -> str:
        """Return a SQL expression that reverses ``escape``."""
        lookarounds = "|".join(
            rf"(?<={first}\\)(?=\\*+{rest})" for first, rest in self._patterns
        )
        pattern = quoted(rf"\\(?:{lookarounds})")
        return f"regexp_replace({text}, {pattern}, '')"

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.begin, self.body, self.more, self.end, *self.reserved

    @property
    def _patterns(self) -> list[tuple[str, str]]:
        return [(re.escape(token[0]), re.escape(token[1:])) for token in self._controls]


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Return ``conv_id``, ``part``, ``formatted``, ``loss_spans`` and ``open_role`` for every conversation.

    ``turns_df`` has ``conv_id``, ``turn``, ``role`` and ``text``. Consecutive turns with the same role are merged into
    one message. ``loss_spans`` holds the ``start`` and ``end`` code point offsets in ``formatted`` of each text from
    ``trained_role``.

    Conversations are split into one row per ``turns_per_part`` turn numbers, so that very long ones are spread across
    tasks; typical ones fit in part 0. Concatenating the parts gives the same text regardless of the split points.
    ``open_role`` is the role of the message that a part continues, or null if the part starts a new message.

    Null roles and texts are treated as empty, and long texts are not truncated. Null turn numbers sort first. Turns
    with duplicate numbers are all kept, ordered by role and text. Rows with a null ``conv_id`` form one conversation.
    Extra columns are ignored, and empty input produces an empty result.
    """
    turn_expr = "struct(turn, coalesce(role, '') AS role, coalesce(text, '') AS text)"
    parts_df = turns_df.select(
        "conv_id",
        *aliased_columns(
            part=f"greatest(turn, 0) DIV {turns_per_part:d}", turn=turn_expr
        ),
    )
    agg_columns = aliased_columns(
        turns="sort_array(collect_list(turn))",
        resumes="any(resumes)",
        goes_on="any(goes_on)",
    )
    grouped_df = (
        union_tables(parts_df, _find_part_continuations(parts_df))
        .groupBy("conv_id", "part")
        .agg(*agg_columns)
    )
    merged_df = grouped_df.selectExpr("*", f"{_merge_adjacent('turns')} AS messages")
    merged_df = merged_df.selectExpr(
        "*", "IF(resumes, turns[0].role, NULL) AS open_role"
    )
    segments_df = merged_df.select(
        "conv_id",
        "part",
        "open_role",
        *aliased_columns(pieces=_build_segments("messages", template, trained_role)),
    )
    formatted_expr = "array_join(transform(pieces, piece -> concat(piece.before, piece.text, piece.after)), '')"
    return segments_df.select(
        "conv_id",
        "part",
        *aliased_columns(formatted=formatted_expr, loss_spans=_loss_spans("pieces")),
        "open_role",
    )


def parse_conversations(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Add the parsed ``turns`` (``role``, ``text``) and ``loss_text``, the concatenated text of the loss spans."""
    header_pattern = _marker_pattern(template.begin, template.body)
    more_pattern = _marker_pattern(template.more)
    end_pattern = _marker_pattern(template.end)
    with_header_expr = f"concat({template.header('open_role')}, substring(formatted, {len(template.more) + 1}))"
    full_text_expr = f"IF(open_role IS NULL, formatted, {with_header_expr})"
    messages_expr = f"transform(array_remove(split({full_text_expr}, {end_pattern}), ''), message -> split(message, {header_pattern}))"
    turn_expr = f"struct({template.unescape('fields[1]')} AS role, {template.unescape('said')} AS text)"
    span_text_expr = template.unescape(
        "substring(formatted, span.start + 1, span.end - span.start)"
    )
    return formatted_df.select(
        "*",
        *aliased_columns(
            turns=f"flatten(transform({messages_expr}, fields -> transform(split(fields[2], {more_pattern}), said -> {turn_expr})))",
            loss_text=f"array_join(transform(loss_spans, span -> {span_text_expr}), '')",
        ),
    )


def _marker_pattern(*markers: str) -> str:
    return quoted("|".join(map(re.escape, markers)))


def _find_part_continuations(parts_df: DataFrame) -> DataFrame:
    """Find parts with a message that continues from the previous part (``resumes``) or into the next (``goes_on``).

    No text is read, and the task running a conversation's window receives only the first and last role of each part.
    """
    sort_key = "struct(turn.turn, turn.role)"
    boundary_roles_df = parts_df.groupBy("conv_id", "part").agg(
        *aliased_columns(opener=f"min({sort_key}).role", closer=f"max({sort_key}).role")
    )
    window = "OVER (PARTITION BY conv_id ORDER BY part)"
    continuation_flags = aliased_columns(
        resumes=f"opener = lag(closer) {window}",
        goes_on=f"closer = lead(opener) {window}",
    )
    return boundary_roles_df.select("conv_id", "part", *continuation_flags).filter(
        "resumes OR goes_on"
    )


def _merge_adjacent(turns_expr: str) -> str:
    """Return a SQL expression that merges consecutive same-role turns into messages of ``role`` and ``texts``."""
    return f"""
        aggregate({turns_expr}, CAST(array() AS ARRAY<STRUCT<role: STRING, texts: ARRAY<STRING>>>), (done, next) -> IF(
            try_element_at(done, -1).role <=> next.role,
            array_append(
                slice(done, 1, size(done) - 1),
                struct(next.role AS role, array_append(element_at(done, -1).texts, next.text) AS texts)),
            array_append(done, struct(next.role AS role, array(next.text) AS texts))))"""


def _build_segments(
    messages_expr: str, template: ChatTemplate, trained_role: str
) -> str:
    """Return a SQL expression that pairs each escaped text with its ``before`` and ``after`` markers.

    A message that spans parts gets no header or end marker at the part boundary.
    """
    is_message_start = "place = 0 AND (number > 0 OR resumes IS NOT TRUE)"
    is_message_end = f"place = size(message.texts) - 1 AND (number < size({messages_expr}) - 1 OR goes_on IS NOT TRUE)"
    return f"""
        flatten(transform({messages_expr}, (message, number) -> transform(message.texts, (said, place) -> struct(
            IF({is_message_start}, {template.header("message.role")}, {quoted(template.more)}) AS before,
            {template.escape("said")} AS text,
            IF({is_message_end}, {quoted(template.end)}, '') AS after,
            message.role = {quoted(trained_role)} AS trained))))"""


def _loss_spans(segments_expr: str) -> str:
    start = "so_far.written + length(piece.before)"
    end = f"{start} + length(piece.text)"
    return f"""
        aggregate(
            {segments_expr},
            struct(0 AS written, CAST(array() AS ARRAY<STRUCT<start: INT, end: INT>>) AS spans),
            (so_far, piece) -> struct(
                {end} + length(piece.after) AS written,
                IF(piece.trained, array_append(so_far.spans, struct({start} AS start, {end} AS end)), so_far.spans)
                    AS spans),
            so_far -> so_far.spans)"""
