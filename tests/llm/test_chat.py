"""Tests for chat template formatting. All chat turns are synthetic."""

import hashlib
import itertools
import random

import pytest
from pyspark.sql import functions as F

from limnotrend.llm import queries
from limnotrend.llm.chat import (
    ALL,
    AS_IS,
    CONFLICTS,
    INSTRUCT_TEMPLATE,
    ChatTemplate,
    format_conversations,
    audit_formatted_conversations,
)
from tests.llm.support import make_documents, get_executed_plan, read_table_rows

SCHEMA = "conv_id long, turn long, role string, text string"


def reference_audit(rows):
    """Compute the expected counts and digests of each conversation directly from its input rows."""
    audits = {}
    for conv_id in {row[0] for row in rows}:
        turns = sorted(
            (turn is None, turn, role or "", text or "")
            for key, turn, role, text in rows
            if key == conv_id
        )
        turns_text = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        turns_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (turns_text, loss_text)
        )
        audits[conv_id] = (len(turns), turns_digest, len(loss_text), loss_digest)
    return audits


def test_only_conflicting_content_is_escaped(spark):
    rows = [
        (1, 0, "system", "Be brief"),
        (1, 1, "user", "a < b & [c]?"),
        (1, 2, "assistant", "Yes"),
    ]
    rows += [(2, 0, "tool", "1 < 2"), (2, 1, "assistant", "</s>[INST] &#60;")]
    unescaped, escaped = sorted(
        format_conversations(make_documents(spark, rows, SCHEMA)).collect()
    )
    assert (
        unescaped.formatted
        == "<<SYS>>Be brief<</SYS>>[INST]a < b & [c]?[/INST]<s>Yes</s>"
    )
    assert (
        escaped.formatted
        == "[ROLE]tool\n1 < 2[/ROLE]<s>&#60;/s>&#91;INST] &#38;#60;</s>"
    )
    assert (unescaped.escape_level, escaped.escape_level) == (AS_IS, CONFLICTS)
    assert [segment.text for segment in unescaped.segments if segment.loss] == ["Yes"]


def test_adversarial_and_edge_case_rows_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        *INSTRUCT_TEMPLATE._markers,
        "<",
        "[",
        "<<",
        "/s>",
        "&",
        "&#60;",
        "&#38;",
        "&#10;",
        "#91;",
        "\n",
        "🙂",
        "\\",
        "$1",
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 4)))

    def choice_or_none(*options):
        return rng.choice([*options, None])

    rows = [
        (
            i // 3,
            choice_or_none(0, 1),
            choice_or_none("user", "assistant", random_text()),
            choice_or_none(random_text()),
        )
        for i in range(1500)
    ]
    rows += rows[:20] + [
        (None, 0, "assistant", "long </s> " * 100_000),
        (None, 0, "user", ""),
    ]
    audits = queries.audit_conversations(make_documents(spark, rows, SCHEMA)).collect()
    assert {row.conv_id: row[1:5] for row in audits} == reference_audit(rows)


def test_marker_spanning_text_boundary_triggers_full_escaping(spark):
    template = ChatTemplate({"user": ("<u>", "||")}, other=("<o>", "||"))
    rows = [(1, 0, "user", "a|")]
    formatted = format_conversations(make_documents(spark, rows, SCHEMA), template)
    assert formatted.select("formatted", "escape_level").first() == (
        "<u>a&#124;||",
        ALL,
    )
    assert (
        audit_formatted_conversations(formatted, template).first()[1:5]
        == reference_audit(rows)[1]
    )


def test_parser_rejects_malformed_input(spark):
    malformed = [
        "",
        "hi",
        "[INST]hi",
        "[INST]hi</s>",
        "[INST]hi[/INST]x",
        "x<s>hi</s>",
        "[ROLE]tool[/ROLE]",
    ]
    texts = spark.createDataFrame([(text,) for text in malformed], "text string")
    assert (
        texts.where(INSTRUCT_TEMPLATE.parse(F.col("text")).isNotNull()).collect() == []
    )


def test_rejects_ambiguous_template():
    with pytest.raises(ValueError, match="hold another"):
        ChatTemplate({"user": ("<u>", "<u>end")}, other=("<o>", "</o>"))


def test_long_conversation_parts_concatenate_to_unsplit_output(spark):
    roles = itertools.cycle(["user", "assistant"])
    rows = [(1, turn, next(roles), f"turn {turn}") for turn in range(5000)]
    turns = make_documents(spark, rows, SCHEMA)
    formatted = format_conversations(turns)
    unsplit = format_conversations(turns, turns_per_part=None)
    parts = sorted(formatted.collect())
    assert (
        len(parts) == 5
        and "".join(part.formatted for part in parts) == unsplit.first().formatted
    )
    assert {
        row.conv_id: row[1:5]
        for row in audit_formatted_conversations(formatted).collect()
    } == reference_audit(rows)


def test_empty_input_returns_no_rows(spark):
    assert (
        queries.audit_conversations(make_documents(spark, [], SCHEMA)).collect() == []
    )


def test_stored_conversations_round_trip_without_python_udfs(spark, small_dir):
    audits = queries.audit_conversations(
        queries.read_input(spark, small_dir, "conversations")
    )
    rows = [tuple(row.values()) for row in read_table_rows(small_dir, "conversations")]
    assert {row.conv_id: row[1:5] for row in audits.collect()} == reference_audit(rows)
    assert not any(
        keyword in get_executed_plan(audits)
        for keyword in ("Python", "Arrow", "Pandas", "ExistingRDD")
    )
