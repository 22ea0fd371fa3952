"""Format conversations for training, with round-trip validation. Uses only built-in Spark functions.

The grammar is::

    conversation = turn*
    turn         = opening(role) text closing(role)
                 | opening(other) role newline text closing(other)

Each conversation is rendered without escaping, parsed, and compared with its source. If the turns
differ because a text contains a marker or an escape sequence, it is rendered again at higher escape
levels until they match. Escapes are numeric character references such as ``&#60;``, so the literal
marker no longer appears in the text and no tokenizer can mistake it for a control token.
"""

import dataclasses
import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limnotrend.cluster import materialise
from limnotrend.functions.expressions import let, quote_column_name
from limnotrend.llm.corpus import id_as_long, text_or_empty
from limnotrend.operators.joins import join_on

# Escape levels: nothing, the first character of each marker or escape, or every character that could start one.
AS_IS, CONFLICTS, ALL = range(3)


@dataclasses.dataclass(frozen=True)
class ChatTemplate:
    """Opening and closing markers for each known role, with fallback markers for any ``other`` role."""

    roles: Mapping[str, tuple[str, str]]
    other: tuple[str, str]

    def __post_init__(self):
        openings = [opening for opening, _ in [*self.roles.values(), self.other]]
        is_nested = any(
            marker in other
            for marker in self._markers
            for other in self._markers
            if marker != other
        )
        if (
            len(set(openings)) < len(openings)
            or is_nested
            or any(char in "&#;0123456789" for char in self._initials)
        ):
            raise ValueError(
                "Openings must differ, and no marker may hold another or start like part of an escape."
            )

    @property
    def _markers(self) -> list[str]:
        return sorted(
            {marker for pair in [*self.roles.values(), self.other] for marker in pair}
        )

    @property
    def _initials(self) -> list[str]:
        return sorted({marker[:1] for marker in self._markers})

    @property
    def _escapes(self) -> dict[str, str]:
        """Map characters to escape sequences. ``&`` comes last so that unescaping it cannot create a new one."""
        return {char: f"&#{ord(char)};" for char in [*self._initials, "\n", "&"]}

    def escape(self, text: Column, level: int) -> Column:
        """Escape ``text`` at the given escape level."""
        if level == AS_IS:
            return text
        conflicts_by_char = {
            "&": self._escapes.values(),
            **{char: self._markers for char in self._initials},
        }
        for char, conflicts in conflicts_by_char.items():
            lookahead = (
                f"(?={'|'.join(map(re.escape, conflicts))})"
                if level == CONFLICTS
                else ""
            )
            text = F.regexp_replace(
                text, lookahead + re.escape(char), self._escapes[char]
            )
        return text

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape`` for any escape level."""
        for char, escape_sequence in self._escapes.items():
            text = F.replace(text, F.lit(escape_sequence), F.lit(char))
        return text

    def render(self, turns: Column, level: int, trained_role: str) -> Column:
        """Render each turn as three ``(text, loss)`` segments: opening marker, text and closing marker."""

        def render_turn(turn: Column) -> Column:
            role = F.replace(
                self.escape(turn["role"], level),
                F.lit("\n"),
                F.lit(self._escapes["\n"]),
            )
            opening = F.concat(F.lit(self.other[0]), role, F.lit("\n"))
            closing = F.lit(self.other[1])
            for name, markers in self.roles.items():
                opening = F.when(turn["role"] == name, markers[0]).otherwise(opening)
                closing = F.when(turn["role"] == name, markers[1]).otherwise(closing)
            text = _segment_struct(
                self.escape(turn["text"], level), turn["role"] == trained_role
            )
            return F.array(
                _segment_struct(opening, F.lit(False)),
                text,
                _segment_struct(closing, F.lit(False)),
            )

        return F.flatten(F.transform(turns, render_turn))

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into ``(role, text)`` turns, or return null if it does not match the grammar.

        The text is split before every marker. The parts must then alternate between an opening marker
        with its content and the matching closing marker alone. The parser does not backtrack.
        """

        def parse_turns(parts: Column) -> Column:
            indices = F.sequence(F.lit(0), F.size(parts) - 1, F.lit(2))
            return F.transform(
                indices, lambda i: self._parse_turn(parts[i], F.get(parts, i + 1))
            )

        parsed = let(
            F.split(formatted, f"(?={'|'.join(map(re.escape, self._markers))})"),
            parse_turns,
        )
        return let(parsed, lambda turns: F.when(F.forall(turns, F.isnotnull), turns))

    def _parse_turn(self, open_part: Column, close_part: Column) -> Column:
        def match_markers(opening: str, closing: str) -> tuple[Column, Column]:
            return open_part.startswith(opening) & (close_part == closing), F.substr(
                open_part, F.lit(len(opening) + 1)
            )

        candidates = []
        for role, markers in self.roles.items():
            is_match, content = match_markers(*markers)
            candidates.append(
                F.when(is_match, _turn_struct(F.lit(role), self.unescape(content)))
            )
        is_match, content = match_markers(*self.other)
        role, text = (
            self.unescape(F.get(F.split(content, "\n", 2), i)) for i in (0, 1)
        )
        return F.coalesce(
            *candidates,
            F.when(is_match & content.contains("\n"), _turn_struct(role, text)),
        )


INSTRUCT_TEMPLATE = ChatTemplate(
    {
        "system": ("<<SYS>>", "<</SYS>>"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("<s>", "</s>"),
    },
    other=("[ROLE]", "[/ROLE]"),
)


def format_conversations(
    df: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    trained_role: str = "assistant",
    turns_per_part: int | None = 1024,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per ``conv_id`` and ``part``, with ``formatted``, ``segments`` and ``escape_level``.

    Segments are the formatted text split at the boundaries of the loss mask, which covers the texts of
    ``trained_role``. A typical conversation has only part 0. Longer ones are split every
    ``turns_per_part`` turn numbers and formatted across tasks; the parts are valid both individually and
    concatenated. Turns with a null number go to the null part. Pass None to disable splitting.

    Turns are ordered by number (nulls last), then by role and text. Duplicate rows are kept as repeated
    turns. A null role or text is treated as empty. Rows with a null ID form one conversation. Empty
    input produces empty output.
    """
    turn_no = F.col(quote_column_name(turn_col))
    part = (
        F.floor(turn_no / turns_per_part) if turns_per_part else F.lit(0).cast("long")
    )
    turn = _turn_struct(text_or_empty(role_col), text_or_empty(text_col))
    sortable_turn = F.struct(
        turn_no.isNull().alias("unnumbered"),
        turn_no.alias("number"),
        turn.alias("turn"),
    )
    turns = df.select(
        id_as_long(id_col).alias("conv_id"),
        part.alias("part"),
        sortable_turn.alias("placed"),
    )
    conversations = turns.groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_list("placed"))["turn"].alias("turns")
    )

    def try_render(level: int) -> Column:
        def verify_round_trip(segments: Column) -> Column:
            formatted = F.array_join(segments["text"], "")
            fields = (
                formatted.alias("formatted"),
                segments.alias("segments"),
                F.lit(level).alias("escape_level"),
            )
            return F.when(
                template.parse(formatted) == F.col("turns"), F.struct(*fields)
            )

        return let(
            template.render(F.col("turns"), level, trained_role), verify_round_trip
        )

    error = F.raise_error(
        F.format_string("The template cannot represent conversation %s.", "conv_id")
    )
    verified = F.coalesce(*map(try_render, (AS_IS, CONFLICTS, ALL)), error)
    return conversations.withColumn("verified", verified).select(
        "conv_id", "part", "verified.*"
    )


def audit_formatted_conversations(
    formatted: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Compute audit counts and checksums for each conversation from only its formatted text and loss mask.

    ``turns_sha256`` hashes the role and text of every parsed turn, each followed by a newline.
    ``loss_chars`` and ``loss_sha256`` cover all text in the loss mask, unescaped and concatenated.
    Parts are parsed without a shuffle. Digests cannot be merged, so the final step collects all parts
    of a long conversation into one row, which caps an audited conversation at Spark's 2 GB limit.
    """
    loss_segments = F.filter("segments", lambda seg: seg["loss"])
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    parsed = formatted.withColumn("turns", template.parse(F.col("formatted"))).select(
        "conv_id",
        "part",
        F.array_join(lines, "").alias("lines"),
        F.array_join(
            F.transform(loss_segments, lambda seg: template.unescape(seg["text"])), ""
        ).alias("trained"),
        F.size("turns").cast("long").alias("n_turns"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "escape_level",
    )
    return _merge_conversation_parts(parsed).select(
        "conv_id",
        "n_turns",
        F.sha2("lines", 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
        "escape_level",
    )


def _merge_conversation_parts(parts: DataFrame) -> DataFrame:
    """Merge parts into one row per conversation. Only conversations that were split are shuffled again."""
    split_ids = materialise(
        parts.filter("part IS DISTINCT FROM 0").select("conv_id").distinct(),
        "long-conversations",
    )
    if split_ids.isEmpty():
        return parts
    sortable_part = F.struct(
        F.isnull("part").alias("is_last"), "part", "lines", "trained"
    )
    sorted_parts = F.sort_array(F.collect_list(sortable_part))
    aggregates = [
        F.array_join(sorted_parts[name], "").alias(name)
        for name in ("lines", "trained")
    ]
    aggregates += [F.sum(name).alias(name) for name in ("n_turns", "formatted_chars")]
    split_groups = join_on(parts, split_ids, ["conv_id"], "semi").groupBy("conv_id")
    unsplit = join_on(parts, split_ids, ["conv_id"], "anti").drop("part")
    return unsplit.unionByName(
        split_groups.agg(*aggregates, F.max("escape_level").alias("escape_level"))
    )


def _turn_struct(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


def _segment_struct(text: Column, loss: Column) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"))
