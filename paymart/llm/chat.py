"""Format conversations for training, with turn delimiters, escaped text and a loss mask over assistant messages."""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paymart.llm.copies import with_group_row_numbers
from paymart.llm.template_compiler import compile_template
from paymart.operators.skew import skew_join
from paymart.sources.workspace import short_lived_shuffles, written

CHATML_TEMPLATE = r"""
{%- for message in messages -%}
    {{- turn_start ~ message.role ~ '\n' -}}
    {%- if message.role == 'assistant' -%}
        {%- generation -%} {{- message.content -}} {%- endgeneration -%}
    {%- else -%}
        {{- message.content -}}
    {%- endif -%}
    {{- turn_end ~ '\n' -}}
{%- endfor -%}
{%- if add_generation_prompt -%} {{- turn_start ~ 'assistant\n' -}} {%- endif -%}
"""
CHATML_CONSTANTS = {
    "turn_start": "<|im_start|>",
    "turn_end": "<|im_end|>",
    "add_generation_prompt": False,
}

_CHATML_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)
_PARTS_SCHEMA = """conv_id bigint, first_turn bigint, is_whole boolean, text string,
    loss_spans array<struct<start: bigint, end: bigint>>"""
_PARTS_PER_BATCH = 256
_TURN_ORDER = ("turn", "role", "text")


@dataclass(frozen=True)
class ChatFormat:
    """A chat template, its constants, and the prefixes (`openers`, two or more characters) of all its control tokens.

    Escaping doubles each backslash and inserts one after the first character of each prefix. This prevents control
    token injection, and removing the escape backslashes restores the original text.
    """

    template: str = CHATML_TEMPLATE
    constants: Mapping[str, Any] = field(default_factory=CHATML_CONSTANTS.copy)
    openers: tuple[str, ...] = ("<|",)

    def __post_init__(self):
        if any(
            len(prefix) < 2 or "\\" in prefix or prefix[1] == "n"
            for prefix in self.openers
        ):
            raise ValueError(
                "an opener has two or more characters, no backslash, and no 'n' in second place"
            )

    def escape(self, text: str) -> str:
        """Escape `text` so that it contains no control tokens."""
        text = text.replace("\\", "\\\\")
        for prefix in self.openers:
            while prefix in text:
                text = text.replace(prefix, f"{prefix[0]}\\{prefix[1:]}")
        return text

    def message(self, role: str, text: str) -> dict[str, str]:
        """Build the escaped message passed to the template. Newlines in the role are escaped too."""
        return {
            "role": self.escape(role).replace("\n", "\\n"),
            "content": self.escape(text),
        }


def unescape(text: str) -> str:
    """Restore an escaped text or role to its original value."""
    return re.sub(
        r"(?s)\\(.)", lambda match: "\n" if match[1] == "n" else match[1], text
    )


def parse_chatml_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse text in the default ChatML format into one (role, text) tuple per turn."""
    return [
        (unescape(role), unescape(text))
        for role, text in _CHATML_TURN.findall(formatted)
    ]


def _get_long_conversation_spans(turns: DataFrame, max_turns: int) -> DataFrame:
    """Return the spans that exceed `max_turns` or belong to a multi-span conversation.

    Each row has the span's turn `count`, its `first_turn` offset, and the conversation's `total` turn count.
    """
    conv_window = Window.partitionBy("span.conv_id")
    turn_offset = F.sum("count").over(conv_window.orderBy("span.number")) - F.col(
        "count"
    )
    spans_df = turns.groupBy("span").count()
    spans_df = spans_df.withColumns(
        {"first_turn": turn_offset, "total": F.sum("count").over(conv_window)}
    )
    with short_lived_shuffles(turns.sparkSession):
        return written(
            spans_df.where(
                (F.col("count") < F.col("total")) | (F.col("count") > max_turns)
            )
        )


def _parts(turns: DataFrame, part_turns: int) -> DataFrame:
    """Split conversations into parts with a bounded number of turns, each with its offset in the conversation.

    A part covers a span of `part_turns` turn numbers; the span at zero covers both negative and positive numbers.
    Spans that are oversized because of duplicate turn numbers are split further by row number.
    """
    turn = F.coalesce(F.col("turn").cast("bigint"), F.lit(2**63 - 1)).alias("turn")
    message_cols = (
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    )
    span = F.struct(
        "conv_id", F.expr(f"turn div {part_turns:d}").alias("number")
    ).alias("span")
    turns = turns.select(F.col("conv_id").cast("bigint"), turn, *message_cols).select(
        span, *_TURN_ORDER
    )
    long_spans_df = _get_long_conversation_spans(turns, 2 * part_turns)
    sorted_turns = F.sort_array(F.collect_list(F.struct(*_TURN_ORDER))).alias("turns")

    def aggregate_by_span(df: DataFrame) -> DataFrame:
        parts_df = (
            df.groupBy("span").agg(sorted_turns).join(long_spans_df, "span", "left")
        )
        position_cols = F.zeroifnull("first_turn").alias("first_turn"), F.coalesce(
            "total", F.size("turns")
        ).alias("total")
        return parts_df.select("span.conv_id", *position_cols, "turns")

    oversized_df = long_spans_df.where(F.col("count") > 2 * part_turns).drop("count")
    if oversized_df.isEmpty():
        return aggregate_by_span(turns)
    oversized_df = written(oversized_df)
    numbered_df = with_group_row_numbers(
        skew_join(turns, oversized_df, ["span"], "inner", "text"), "span", _TURN_ORDER
    )
    first_turn = F.expr(f"first_turn + place - place % {part_turns:d}").alias(
        "first_turn"
    )
    split_parts_df = numbered_df.groupBy("span.conv_id", first_turn, "total").agg(
        sorted_turns
    )
    return aggregate_by_span(
        skew_join(turns, oversized_df, ["span"], "left_anti", "text")
    ).unionByName(split_parts_df)


def format_conversations(
    turns: DataFrame, chat_format: ChatFormat = ChatFormat(), part_turns: int = 256
) -> DataFrame:
    """Render conversations, given as rows of `conv_id`, `turn`, `role` and `text`, with a compiled template.

    Each conversation produces one row per `part_turns` turn numbers, or more if many turns share a number, so no row
    exceeds `2 * part_turns` turns. Most conversations fit in one row, flagged `is_whole`, while very long ones are
    spread across tasks. Concatenating `text` in `first_turn` order gives the full conversation. `loss_spans` holds
    the zero-based, end-exclusive code point ranges of the row's text that fall within generation markers.

    A null text or role is treated as empty, and long text is not truncated. Null turn numbers sort last; turns with
    the same number are all rendered, ordered by role and text. Rows with a null `conv_id` form one conversation. Other
    columns are ignored, and empty input produces empty output. An invalid template is rejected before any job starts.
    """
    render = compile_template(chat_format.template, chat_format.constants)
    arrow_schema = to_arrow_schema(StructType.fromDDL(_PARTS_SCHEMA))

    def format_part(part: dict) -> dict:
        messages = [
            chat_format.message(turn["role"], turn["text"]) for turn in part["turns"]
        ]
        rendered = render(messages, part["first_turn"], part["total"])
        is_whole = len(messages) == part["total"]
        return part | {
            "is_whole": is_whole,
            "text": rendered.text,
            "loss_spans": rendered.generated,
        }

    def format_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _PARTS_PER_BATCH):
                parts = batch.slice(start, _PARTS_PER_BATCH).to_pylist()
                yield pa.RecordBatch.from_pylist(
                    list(map(format_part, parts)), arrow_schema
                )

    return _parts(turns, part_turns).mapInArrow(format_batches, _PARTS_SCHEMA)
