"""Prefix-target expansion of conversations into training examples, without Python UDFs.

Each assistant turn becomes one example: all preceding turns are context, and the loss mask covers
only that turn's text. A turn is formatted as ``### role: text</turn>`` followed by a newline.
Template delimiters in a role or text are escaped, so content cannot inject or terminate a turn.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions import named
from kerbline.llm.columns import null_to_empty
from kerbline.session import get_shuffle_partitions

TURN_START, ROLE_END, TURN_END = "### ", ": ", "</turn>\n"
# Escape backslashes first so that every backslash in the output starts an escape sequence.
TEXT_ESCAPES = (("\\", "\\b"), ("###", "\\h"), ("</turn>", "\\t"))
ROLE_ESCAPES = (*TEXT_ESCAPES, (":", "\\c"))
EXAMPLES_PER_CHUNK = 16

Escapes = tuple[tuple[str, str], ...]


def escape(text: Column, escapes: Escapes = TEXT_ESCAPES) -> Column:
    """Replace chat template delimiters in ``text`` with escape sequences."""
    return reduce(lambda acc, pair: F.replace(acc, *map(F.lit, pair)), escapes, text)


def unescape(text: Column, escapes: Escapes = TEXT_ESCAPES) -> Column:
    """Restore the original text. This is the exact inverse of :func:`escape`."""
    return escape(text, tuple((escaped, raw) for raw, escaped in reversed(escapes)))


def expand_conversations(
    turns: DataFrame, trainable_role: str = "assistant", keep_unanswered: bool = False
) -> DataFrame:
    """Build one example per reply from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, a zero-based ``example`` index, ``is_last``, the formatted ``text`` through
    the end of the reply, and the loss mask as ``loss_start`` (zero-based code point offset) and
    ``loss_length``. Turns after the last reply are dropped unless ``keep_unanswered`` is set, which
    includes them in a final example with an empty loss mask.

    Turns are ordered by ``turn`` with nulls last, then by role and text. Duplicate rows are kept as
    separate turns, a null role or text is treated as an empty string, and rows with a null
    ``conv_id`` form one conversation.

    Each example contains the full conversation prefix, so a conversation must fit in one column
    value. Its examples need not fit in one task: for long conversations they are split into chunks
    and repartitioned.
    """
    conversations = _format_conversations(turns, trainable_role)
    if keep_unanswered:
        text_length = "bigint(length(text))"
        empty_target = f"named_struct('stop', {text_length}, 'loss_start', {text_length}, 'loss_length', 0L)"
        ends_with_reply = f"try_element_at(targets, -1).stop <=> {text_length}"
        conversations = conversations.withColumn(
            "targets",
            F.expr(
                f"IF({ends_with_reply}, targets, array_append(targets, {empty_target}))"
            ),
        )
    with_targets_df = conversations.withColumn("examples", F.size("targets")).filter(
        "examples > 0"
    )
    single_chunk_df = with_targets_df.filter(
        f"examples <= {EXAMPLES_PER_CHUNK}"
    ).withColumn("done", F.lit(0))
    multi_chunk_df = (
        with_targets_df.filter(f"examples > {EXAMPLES_PER_CHUNK}")
        .withColumn(
            "done", F.expr(f"explode(sequence(0, examples - 1, {EXAMPLES_PER_CHUNK}))")
        )
        .withColumn(
            "targets", F.expr(f"slice(targets, done + 1, {EXAMPLES_PER_CHUNK})")
        )
        .withColumn("text", F.expr("left(text, element_at(targets, -1).stop)"))
        .repartition(get_shuffle_partitions(turns.sparkSession), "conv_id", "done")
    )
    return (
        single_chunk_df.unionByName(multi_chunk_df)
        .selectExpr("*", "posexplode(targets) AS (place, target)")
        .selectExpr(
            "conv_id",
            "done + place AS example",
            "done + place = examples - 1 AS is_last",
            "left(text, target.stop) AS text",
            "target.loss_start",
            "target.loss_length",
        )
    )


def parse_turns(formatted_text: Column) -> Column:
    """Parse an example into an array of structs with each turn's original ``role`` and ``text``."""

    def parse_turn(turn: Column) -> Column:
        parts = F.split(F.substr(turn, F.lit(len(TURN_START) + 1)), ROLE_END, 2)
        return F.struct(
            *named(role=unescape(parts[0], ROLE_ESCAPES), text=unescape(parts[1]))
        )

    return F.transform(
        F.array_remove(F.split(formatted_text, TURN_END), ""), parse_turn
    )


def trainable_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return unescape(F.expr("substr(text, loss_start + 1, loss_length)"))


def _format_conversations(turns: DataFrame, trainable_role: str) -> DataFrame:
    """Format each conversation as ``text``, with the offsets of its replies in ``targets``."""
    escaped_df = turns.select(
        "conv_id",
        "turn",
        *named(
            trainable=F.col("role") == trainable_role,
            role=escape(null_to_empty("role"), ROLE_ESCAPES),
            text=escape(null_to_empty("text")),
        ),
    )
    formatted_turn = F.concat(
        F.lit(TURN_START), "role", F.lit(ROLE_END), "text", F.lit(TURN_END)
    )
    cumulative_window = (
        Window.partitionBy("conv_id")
        .orderBy(F.asc_nulls_last("turn"), "role", "text")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    loss_mask_cols = named(
        loss_start=f"stop - {len(TURN_END)} - length(text)",
        loss_length="bigint(length(text))",
    )
    return (
        escaped_df.withColumn(
            "stop", F.sum(F.length(formatted_turn)).over(cumulative_window)
        )
        .groupBy("conv_id")
        .agg(
            F.collect_list(F.struct("stop", formatted_turn.alias("written"))).alias(
                "turns"
            ),
            F.collect_list(
                F.when(F.col("trainable"), F.struct("stop", *loss_mask_cols))
            ).alias("targets"),
        )
        .selectExpr(
            "conv_id",
            "array_join(sort_array(turns).written, '') AS text",
            "sort_array(targets) AS targets",
        )
    )
