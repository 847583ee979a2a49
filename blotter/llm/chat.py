"""Format conversations for fine-tuning and parse them back, using only native Spark expressions."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.expressions import text_or_empty

TURNS_PER_PART = 1024


@dataclass(frozen=True)
class ChatTemplate:
    """Renders consecutive same-role turns as a block: `opening`, role, `body`, texts joined by `joint`, `closing`.

    These four delimiters and the `reserved` strings are control tokens. A control token in the input is escaped by
    inserting a backslash after its first character, even if backslashes are already there, so escaping is reversible.
    """

    opening: str = "<|role|>"
    body: str = "<|text|>"
    joint: str = "<|more|>"
    closing: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]")

    def __post_init__(self):
        first_chars = {token[:1] for token in self.controls}
        suffixes = [token[1:] for token in self.controls]
        has_overlap = sum(
            token in other for token in self.controls for other in self.controls
        ) > len(self.controls)
        if (
            has_overlap
            or not all(suffixes)
            or "\\" in "".join(self.controls)
            or first_chars & set("".join(suffixes))
        ):
            raise ValueError(
                "Control strings need first characters of their own, no backslash and no overlap."
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.opening, self.body, self.joint, self.closing, *self.reserved

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._control_start(), r"$1\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._control_start() + r"\\", "$1")

    def _control_start(self) -> str:
        return f"({'|'.join(rf'{re.escape(token[0])}(?=\\*+{re.escape(token[1:])})' for token in self.controls)})"


def turn_part_index(turns_per_part: int = TURNS_PER_PART) -> Column:
    """Return the index of the conversation part that a row belongs to, or 0 for a null turn."""
    return F.coalesce(F.floor(F.col("turn") / turns_per_part), F.lit(0))


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    target_role: str = "assistant",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Aggregate (`conv_id`, `turn`, `role`, `text`) rows into (`conv_id`, `part`, `formatted`, `loss_spans`).

    Long conversations are split into parts of `turns_per_part` turn numbers, so no task has to collect one in full.
    Loss spans are the half-open character ranges of the texts from `target_role`.

    A null text or role is treated as empty. Rows are ordered by turn, role and text; null turns sort last in part 0.
    Duplicate rows are kept, and rows with a null `conv_id` form one conversation. Other columns are ignored.
    """
    turn = F.struct(
        F.isnull("turn").alias("is_unnumbered"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    keyed_turns = turns.select(
        "conv_id", turn_part_index(turns_per_part).alias("part"), turn.alias("turn")
    )
    parts = keyed_turns.groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_list("turn")).alias("turns")
    )
    merged = parts.select(
        "conv_id",
        "part",
        _merge_adjacent_turns(F.col("turns"), template).alias("blocks"),
    )

    def render_block(block: Column) -> Column:
        texts = F.array_join(block["texts"], template.joint)
        return F.concat(
            F.lit(template.opening),
            block["role"],
            F.lit(template.body),
            texts,
            F.lit(template.closing),
        )

    formatted = F.array_join(F.transform("blocks", render_block), "").alias("formatted")
    loss_spans = _loss_spans(F.col("blocks"), template, target_role).alias("loss_spans")
    return merged.select("conv_id", "part", formatted, loss_spans)


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse a formatted conversation into its original (`role`, `text`) turns, reversing merging and escaping."""

    def parse_block(block: Column) -> Column:
        role = F.substr(
            F.substring_index(block, template.body, 1), F.lit(len(template.opening) + 1)
        )
        texts = F.split(
            F.substring_index(block, template.body, -1), re.escape(template.joint)
        )
        return F.transform(
            texts,
            lambda text: F.struct(
                template.unescape(role).alias("role"),
                template.unescape(text).alias("text"),
            ),
        )

    return F.flatten(
        F.transform(
            F.array_remove(F.split(formatted, re.escape(template.closing)), ""),
            parse_block,
        )
    )


def extract_loss_text(
    formatted: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the text of all loss spans, unescaped and concatenated without a separator."""
    texts = F.transform(
        loss_spans,
        lambda span: F.substr(
            formatted, span["start"] + 1, span["end"] - span["start"]
        ),
    )
    return F.array_join(F.transform(texts, template.unescape), "")


def _merge_adjacent_turns(turns: Column, template: ChatTemplate) -> Column:
    """Merge consecutive turns with the same role into one escaped (`role`, `texts`) block."""

    def merge_turn(blocks: Column, turn: Column) -> Column:
        last_block = F.get(blocks, F.size(blocks) - 1)
        merged_block = last_block.withField(
            "texts", F.concat(last_block["texts"], turn["texts"])
        )
        updated_blocks = F.array_append(
            F.slice(blocks, 1, F.size(blocks) - 1), merged_block
        )
        return F.when(last_block["role"] == turn["role"], updated_blocks).otherwise(
            F.array_append(blocks, turn)
        )

    def escape_turn(turn: Column) -> Column:
        role = template.escape(turn["role"])
        text = template.escape(turn["text"])
        return F.struct(role.alias("role"), F.array(text).alias("texts"))

    initial_blocks = F.array().cast("array<struct<role: string, texts: array<string>>>")
    return F.aggregate(F.transform(turns, escape_turn), initial_blocks, merge_turn)


def _loss_spans(blocks: Column, template: ChatTemplate, target_role: str) -> Column:
    def advance(state: Column, n_chars: Column | int) -> Column:
        return state.withField("offset", state["offset"] + n_chars)

    def scan_block(acc: Column, block: Column) -> Column:
        def scan_text(state: Column, text: Column) -> Column:
            span = F.struct(
                state["offset"].alias("start"),
                (state["offset"] + F.length(text)).alias("end"),
            )
            state_with_span = state.withField(
                "spans", F.array_append(state["spans"], span)
            )
            state = F.when(block["role"] == target_role, state_with_span).otherwise(
                state
            )
            return advance(state, F.length(text) + len(template.joint))

        state_after_header = advance(
            acc, len(template.opening) + F.length(block["role"]) + len(template.body)
        )
        excess_chars = len(template.joint) - len(template.closing)
        return F.aggregate(
            block["texts"],
            state_after_header,
            scan_text,
            lambda state: advance(state, -excess_chars),
        )

    initial = F.struct(
        F.lit(0).alias("offset"),
        F.array().cast("array<struct<start: int, end: int>>").alias("spans"),
    )
    return F.aggregate(blocks, initial, scan_block, lambda state: state["spans"])
