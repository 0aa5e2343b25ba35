"""Format conversations as training text with a loss mask, using only built-in Spark functions."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_remove,
    array_size,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    decode,
    encode,
    get,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    log2,
    regexp_replace,
    sequence,
    sha2,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
    zip_with,
)

from guildhall.llm.chat_layouts import LAYOUTS, Layout, parse_canonical_turns

_FIXED_WIDTH, _CHARACTER_BYTES = "UTF-32", 4


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as ``opening``, role, ``separator``, text and ``closing``.

    Roles and texts are escaped so they cannot inject these delimiters or the ``reserved`` strings: a
    backslash is inserted after the first character of each control string, and after every backslash.
    """

    opening: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    closing: str = "<|im_end|>"
    reserved: Sequence[str] = (
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<|startoftext|>",
        "<|endoftext|>",
    )
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        first_chars = {control[0] for control in self._controls if control} | {"\\"}
        if any(
            len(control) < 2 or control[0] == "\\" or first_chars & set(control[1:])
            for control in self._controls
        ):
            raise ValueError(
                "a control string needs two characters, no backslash, and no other's start inside it"
            )

    @property
    def _controls(self) -> list[str]:
        return [self.opening, self.separator, self.closing, *self.reserved]

    def escape(self, text: Column) -> Column:
        """A text in which no control string is left."""
        patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self._controls
        )
        return regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape`` to restore the original text."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def write(self, conversations_df: DataFrame) -> DataFrame:
        """Replace ``turns`` with the ``formatted`` text and its ``loss_spans``.

        Each span is the ``start:end`` code point range of a ``trained_role`` text, excluding delimiters.
        """

        def render_turn(turn: Column) -> Column:
            header = concat(
                lit(self.opening), self.escape(turn["role"]), lit(self.separator)
            )
            is_trained = turn["role"] == self.trained_role
            return struct(
                header.alias("head"),
                self.escape(turn["text"]).alias("body"),
                is_trained.alias("trained"),
            )

        def get_loss_span(turn: Column, turn_end: Column) -> Column:
            end = turn_end - len(self.closing)
            return when(
                turn["trained"],
                struct((end - length(turn["body"])).alias("start"), end.alias("end")),
            )

        texts = transform(
            "turns", lambda turn: concat(turn["head"], turn["body"], lit(self.closing))
        )
        lengths = transform(
            "turns",
            lambda turn: length(turn["head"])
            + length(turn["body"])
            + len(self.closing),
        )
        spans = array_compact(
            zip_with("turns", _prefix_sums(lengths, array_size("turns")), get_loss_span)
        )
        columns = {"formatted": array_join(texts, ""), "loss_spans": spans}
        return (
            conversations_df.withColumn("turns", transform("turns", render_turn))
            .withColumns(columns)
            .drop("turns")
        )

    def read(self, formatted: Column) -> Column:
        """Parse formatted text back into its turns."""

        def parse_turn(rendered_turn: Column) -> Column:
            role = substring_index(rendered_turn, self.separator, 1)
            text = substring_index(
                substring_index(rendered_turn, self.separator, -1), self.closing, 1
            )
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            array_remove(split(formatted, re.escape(self.opening)), ""), parse_turn
        )

    def masked_text(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the concatenated, unescaped text of all loss spans."""

        def extract(encoded: Column, span: Column) -> Column:
            # Decode the character before the span too, otherwise a leading byte order mark would be lost.
            offset = (span["start"] - 1) * _CHARACTER_BYTES
            size = (span["end"] - span["start"] + 1) * _CHARACTER_BYTES
            return substr(
                decode(encoded.substr(offset + 1, size), _FIXED_WIDTH), lit(2)
            )

        # Use a fixed-width encoding: UTF-8 would require scanning from the start of the text for each span.
        encoded_once = array(encode(formatted, _FIXED_WIDTH))
        texts = transform(
            encoded_once,
            lambda data: transform(loss_spans, lambda span: extract(data, span)),
        )[0]
        return self.unescape(array_join(texts, ""))


def collect_turns(turns_df: DataFrame) -> DataFrame:
    """Aggregate one row per ``turn`` into one row per ``conv_id`` with an ordered ``turns`` array.

    Null roles and texts become empty strings. Null turn numbers sort last, ties are broken by role
    and then text, and duplicates are kept. Rows with a null ``conv_id`` are dropped. A conversation
    becomes one training example, so it must fit in one row.
    """
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    sorted_turns = sort_array(collect_list(struct(isnull("turn"), "turn", role, text)))
    turns = transform(
        sorted_turns,
        lambda turn: struct(turn["role"].alias("role"), turn["text"].alias("text")),
    )
    return (
        turns_df.where(isnotnull("conv_id"))
        .groupBy("conv_id")
        .agg(turns.alias("turns"))
    )


def format_chats(
    records_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    layouts: Sequence[Layout] = LAYOUTS,
) -> DataFrame:
    """Format JSON records in any supported layout; see ``parse_canonical_turns`` and ``ChatTemplate.write``.

    Records with an unrecognised layout are kept, with a null text and loss mask.
    """
    return template.write(parse_canonical_turns(records_df, layouts))


def audit_formatting(
    chats_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute sizes and SHA-256 digests of the turns and loss span text parsed back from formatted chats."""
    formatted = col("formatted")
    parsed_df = chats_df.select(
        "conv_id",
        "layout",
        template.read(formatted).alias("turns"),
        template.masked_text(formatted, col("loss_spans")).alias("masked"),
        length(formatted).cast("long").alias("formatted_chars"),
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
    )
    return parsed_df.select(
        "conv_id",
        array_size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("masked").cast("long").alias("loss_chars"),
        sha2("masked", 256).alias("loss_sha256"),
        "formatted_chars",
        "layout",
    )


def _prefix_sums(values: Column, size: Column) -> Column:
    """Compute inclusive prefix sums of ``size`` values. Doubling the stride avoids an array copy per element."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            acc, lambda total, index: total + coalesce(get(acc, index - stride), lit(0))
        )

    return aggregate(
        sequence(lit(0), log2(greatest(size, lit(1))).cast("int")), values, scan_step
    )
