"""Reconstruct conversations from an event log and render them with a loss mask.

The log has one row per event, with these columns:

``conv_id``, ``turn``, ``message_id``
    The conversation ID, the turn number, and an ID that distinguishes messages within a turn.
``seq``
    The sequence number that orders a message's events.
``kind``
    ``message``, ``edit`` and ``regenerate`` reset the message to the event's text, ``delta``
    appends its text, and ``delete`` removes the message unless a later event resets it.
``role``, ``text``
    The event payload. A message takes the latest non-null role among its events.

The log is shuffled once, by conversation and turn range, so even a skewed conversation with a third
of all events is spread over many tasks. Only built-in Spark functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.operators.grouping import aggregate

_MESSAGE_KEY = ("conv_id", "part", "turn", "message_id")


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``turn_start``, role, ``role_end``, text and ``turn_end``.

    Any of the ``control_strings`` in a role or text is escaped by replacing its first character with
    a numeric character reference such as ``&#60;``. The ``&`` of a literal ``&#`` is also escaped.
    """

    turn_start: str = "<|"
    role_end: str = "|>\n"
    turn_end: str = "</s>\n"
    control_strings: tuple[str, ...] = (
        *("<|", "|>", "<s>", "</s>", "<unk>"),
        *("[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"),
    )

    def __post_init__(self) -> None:
        reserved = (*self.control_strings, self.role_end)
        if not all(reserved) or any(
            set(text) & set("&#;") or text.isdigit() for text in reserved
        ):
            raise ValueError("control strings must differ from numeric references")
        for marker in (self.turn_start, self.turn_end):
            if not marker.startswith(self.control_strings):
                raise ValueError(f"{marker!r} must begin with a control string")

    def escape(self, text: Column, *extra_strings: str) -> Column:
        """Make a text free of the control strings, and of ``more`` strings."""
        for reserved in ("&#", *self.control_strings, *extra_strings):
            first_char = _escape_regex(reserved[0])
            rest = _escape_regex(reserved[1:])
            text = F.regexp_replace(
                text, f"{first_char}(?={rest})", _to_character_reference(reserved[0])
            )
        return text

    def unescape(self, text: Column) -> Column:
        first_chars = dict.fromkeys(
            reserved[0] for reserved in (*self.control_strings, self.role_end)
        )
        for char in (*first_chars, "&"):
            text = F.replace(text, F.lit(_to_character_reference(char)), F.lit(char))
        return text

    def turns(self, formatted: Column) -> Column:
        """Parse formatted text into an array of ``role`` and ``text`` structs."""

        def parse_turn(turn: Column) -> Column:
            body = F.substr(turn, F.lit(len(self.turn_start) + 1))
            fields = F.split(body, _escape_regex(self.role_end), 2)
            role, text = (self.unescape(F.get(fields, index)) for index in (0, 1))
            return F.struct(role.alias("role"), text.alias("text"))

        return F.transform(
            F.array_remove(F.split(formatted, _escape_regex(self.turn_end)), ""),
            parse_turn,
        )

    def masked(self, formatted: Column, loss_spans: Column) -> Column:
        """Return an array with the unescaped text of each loss span."""
        return F.transform(
            loss_spans,
            lambda span: self.unescape(
                F.substr(formatted, span.start + 1, span.end - span.start)
            ),
        )


def resolve_final_messages(events: DataFrame, turns_per_part: int = 1024) -> DataFrame:
    """Reduce an event log to the final state of each message.

    Returns ``conv_id``, ``part``, ``turn``, ``message_id``, ``role`` and ``text``, where ``part``
    indexes the ranges of ``turns_per_part`` turns. See :func:`format_conversations`.
    """
    if turns_per_part < 1:
        raise ValueError("a part holds at least one turn")
    event_log = events.filter(
        "kind IN ('message', 'edit', 'regenerate', 'delta', 'delete')"
    ).selectExpr(
        "conv_id",
        f"floor(turn / {turns_per_part}) AS part",
        "turn",
        "message_id",
        "named_struct('seq', seq, 'appends', kind = 'delta', 'kind', kind,"
        " 'text', make_valid_utf8(nvl(string(text), '')), 'role', string(role)) AS event",
    )
    message_window = f"OVER (PARTITION BY {', '.join(_MESSAGE_KEY)})"
    event_log = event_log.repartition("conv_id", "part").distinct()
    event_log = event_log.selectExpr(
        "*", f"max(if(event.appends, NULL, event)) {message_window} AS restart"
    )
    messages = aggregate(
        event_log.filter("restart.kind IS DISTINCT FROM 'delete'"),
        _MESSAGE_KEY,
        named="max(struct(event.seq, event.role)) FILTER (WHERE event.role IS NOT NULL)",
        live="collect_list(event) FILTER (WHERE restart IS NULL OR event >= restart)",
    )
    return messages.selectExpr(
        *_MESSAGE_KEY,
        "nvl(named.role, '') AS role",
        "concat_ws('', sort_array(live).text) AS text",
    )


def format_conversations(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    turns_per_part: int = 1024,
    trained_role: str = "assistant",
) -> DataFrame:
    """Render the final messages of each conversation in turn order.

    Returns ``conv_id``, ``part``, ``n_turns``, ``formatted`` and ``loss_spans``. The spans cover the
    texts of ``trained_role`` as zero-based, end-exclusive code point offsets. A conversation has one
    row per range of ``turns_per_part`` turns; concatenate them in ``part`` order for the full text.

    A null role or text is treated as empty, and text length is unlimited. A null ``seq`` or turn
    sorts first, a null turn gets a null part, and a null ID is treated as a regular key. Duplicate
    events are deduplicated, and events with a null or unknown kind are ignored. Ties on ``seq`` put
    deltas last and are then broken by kind and text; messages within a turn are ordered by role and
    text. An empty log gives an empty result, and other columns are ignored.
    """
    role = template.escape(F.col("role"), template.role_end)
    turns = resolve_final_messages(events, turns_per_part).withColumns(
        {
            "head": F.concat(
                F.lit(template.turn_start), role, F.lit(template.role_end)
            ),
            "body": template.escape(F.col("text")),
            "tail": F.lit(template.turn_end),
        }
    )
    running_window = "OVER (PARTITION BY conv_id, part ORDER BY turn, role, text ROWS UNBOUNDED PRECEDING)"
    body_end = f"sum(length(head) + length(body) + length(tail)) {running_window} - length(tail)"
    span = "named_struct('start', body_end - length(body), 'end', body_end)"
    rendered_turn = "struct(body_end, head || body || tail AS text)"
    turns_with_offsets = turns.select(
        "*",
        F.expr(f"{body_end} AS body_end"),
        (F.col("role") == trained_role).alias("is_trained"),
    )
    return aggregate(
        turns_with_offsets,
        ["conv_id", "part"],
        n_turns="count(1)",
        formatted=f"concat_ws('', sort_array(collect_list({rendered_turn})).text)",
        loss_spans=f"sort_array(collect_list({span}) FILTER (WHERE is_trained))",
    )


def _to_character_reference(character: str) -> str:
    return f"&#{ord(character)};"


def _escape_regex(text: str) -> str:
    """Return a regular expression that matches ``text`` literally."""
    return "".join(f"\\x{{{ord(character):X}}}" for character in text)
