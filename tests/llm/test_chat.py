"""Test prefix-target expansion of conversations. All chat turns are synthetic."""

from itertools import product

from pyspark.sql import functions as F

from kerbline.llm.chat import expand_conversations, parse_turns, trainable_text
from tests.llm.corpora import (
    assert_no_python_or_cross_join,
    generate_text,
    with_clashing_columns,
)

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def round_trip(spark, rows, **options):
    turns_df = with_clashing_columns(
        spark.createDataFrame(rows, TURNS_SCHEMA)
    ).withColumn("stop", F.lit(1))
    examples_df = expand_conversations(turns_df, **options).orderBy(
        "conv_id", "example"
    )
    parsed_df = examples_df.select(
        "conv_id", parse_turns(F.col("text")), trainable_text()
    )
    return [
        (conv_id, [*map(tuple, turns)], target)
        for conv_id, turns, target in parsed_df.collect()
    ]


def test_emits_one_example_per_reply_with_loss_on_that_reply_only(spark):
    rows = [(1, 3, "assistant", "Bye"), (1, 0, "user", "Hi"), (1, 1, "assistant", "Yo")]
    examples_df = expand_conversations(
        spark.createDataFrame([*rows, (1, 2, "user", "Ok")], TURNS_SCHEMA)
    )
    first = "### user: Hi</turn>\n### assistant: Yo</turn>\n"
    second = f"{first}### user: Ok</turn>\n### assistant: Bye</turn>\n"
    assert sorted(examples_df.collect()) == [
        (1, 0, False, first, 35, 2),
        (1, 1, True, second, 80, 3),
    ]
    assert_no_python_or_cross_join(examples_df)


def test_round_trip_preserves_delimiters_and_escape_sequences(spark):
    parts = ("\\", "\\b", "\\h", "#", "### ", "</turn>", "\n", ": ", "😀", "t")
    texts = ["".join(triple) for triple in product(parts, repeat=3)]
    rows = [(n, 0, text, text) for n, text in enumerate(texts)]
    rows += [(n, 1, "assistant", text) for n, text in enumerate(texts)]
    expected = [
        (n, [(text, text), ("assistant", text)], text) for n, text in enumerate(texts)
    ]
    assert round_trip(spark, rows) == expected


def test_expands_long_conversation_in_chunks(spark):
    turns = [
        ("assistant" if n % 2 else "user", generate_text(n, 5)) for n in range(101)
    ]
    rows = [(1, n, *turn) for n, turn in enumerate(turns)]
    assert round_trip(spark, rows) == [
        (1, turns[: n + 1], turns[n][1]) for n in range(1, 101, 2)
    ]


def test_handles_nulls_ties_duplicates_and_unanswered_turns(spark):
    long_text = generate_text(1, 50_000)
    rows = [
        (None, 0, "assistant", None),
        (1, None, "user", "last"),
        (1, 0, None, long_text),
        (1, 1, "assistant", "b"),
        (1, 1, "assistant", "a"),
        (2, 0, "user", ""),
        (2, 0, "user", ""),
    ]
    turns = [("", long_text), ("assistant", "a"), ("assistant", "b"), ("user", "last")]
    answered = [
        (None, [("assistant", "")], ""),
        (1, turns[:2], "a"),
        (1, turns[:3], "b"),
    ]
    assert round_trip(spark, rows) == answered
    unanswered = [(1, turns, ""), (2, [("user", ""), ("user", "")], "")]
    assert round_trip(spark, rows, keep_unanswered=True) == answered + unanswered


def test_empty_input(spark):
    assert round_trip(spark, [], keep_unanswered=True) == []
