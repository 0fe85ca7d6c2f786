"""Format pairs of chosen and rejected conversations for preference training.

The common prefix of turns is rendered once, as the prompt. The remaining turns on each side form its
completion, with a loss mask that marks the assistant's tokens.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_join,
    array_position,
    col,
    collect_set,
    concat,
    expr,
    greatest,
    lit,
    nvl,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from ringwright.llm import arrays
from ringwright.llm.tokens import BytePairEncoder, read_byte_pair_tokenizer
from ringwright.operators.ordering import number_rows
from ringwright.operators.skew import balanced_join, hot_keys_from_counts
from ringwright.sources.scratch import materialize

_SECTIONS = ("prompt", "chosen", "rejected")
_TOKENS_SCHEMA = (
    "prompt_ids array<int>, chosen_ids array<int>, chosen_mask array<boolean>, "
    "rejected_ids array<int>, rejected_mask array<boolean>"
)


@dataclass(frozen=True)
class ChatTemplate:
    """ChatML-style template that renders a turn as ``start``, role, newline, text, ``end`` and newline.

    The two markers are special tokens whose ids follow the tokenizer's vocabulary. A marker inside a
    turn's text is encoded as plain text, so it cannot inject a turn.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_role: str = "assistant"

    def render(self, turns: Column | str) -> Column:
        """Render an array of turns as a single string."""
        start = lit(self.start)
        newline = lit("\n")
        end = lit(self.end + "\n")
        return array_join(
            transform(
                turns, lambda turn: concat(start, turn.role, newline, turn.text, end)
            ),
            "",
        )

    def tokenize(
        self, encoder: BytePairEncoder, turn_lists: pa.ListArray
    ) -> tuple[pa.ListArray, pa.ListArray]:
        """Return token ids for each array of turns, and a mask marking the trained role's text and end marker."""
        turns = turn_lists.flatten()
        newline_ids = encoder.encode(pa.array(["\n"]))[0].as_py()
        role = turns.field("role")
        text = turns.field("text")
        parts = [
            pa.repeat(pa.scalar([encoder.n_ids], pa.list_(pa.int32())), len(turns)),
            encoder.encode(pc.binary_join_element_wise(role, "", "\n")),
            encoder.encode(text),
            pa.repeat(pa.scalar([encoder.n_ids + 1], pa.list_(pa.int32())), len(turns)),
            pa.repeat(pa.scalar(newline_ids, pa.list_(pa.int32())), len(turns)),
        ]
        interleaved = pa.concat_arrays(parts).take(
            np.arange(len(parts) * len(turns)).reshape(len(parts), -1).T.ravel()
        )
        is_trained = pc.equal(role, self.trained_role).to_numpy(zero_copy_only=False)
        lengths = interleaved.value_lengths().to_numpy()
        mask = np.repeat(
            np.outer(is_trained, [False, False, True, True, False]).ravel(), lengths
        )
        counts = np.diff(
            arrays.counts_to_offsets(lengths)[
                len(parts) * arrays.counts_to_offsets(turn_lists.value_lengths())
            ]
        )
        return arrays.list_array(interleaved.flatten(), counts), arrays.list_array(
            mask, counts
        )


def _tokenize(
    template: ChatTemplate, tokenizer: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in batches:
        encoder = encoder or BytePairEncoder(tokenizer, plain_text=True)
        sizes = sum(
            pc.binary_length(batch[section]).to_numpy() for section in _SECTIONS
        )
        for row_slice in arrays.slices(sizes, arrays.SLICE_BYTES):
            pairs = batch[row_slice]
            for section in _SECTIONS:
                ids, mask = template.tokenize(encoder, pairs[f"{section}_turns"])
                pairs = pairs.drop_columns(f"{section}_turns").append_column(
                    f"{section}_ids", ids
                )
                pairs = (
                    pairs
                    if section == "prompt"
                    else pairs.append_column(f"{section}_mask", mask)
                )
            yield pairs


def _turns(conversations: DataFrame, is_chosen: bool) -> DataFrame:
    coalesced_cols = (nvl(name, lit("")).alias(name) for name in ("role", "text"))
    turns = conversations.select(
        "conv_id", "turn", *coalesced_cols, lit(is_chosen).alias("is_chosen")
    )
    return turns.filter("conv_id IS NOT NULL")


def _pair_turns(turns: DataFrame) -> DataFrame:
    """Collect chosen and rejected turns per ``conv_id`` and ``part``, with their common prefix length as ``shared``."""

    def collect_sorted_turns(condition: Column) -> Column:
        sorted_turns = sort_array(
            collect_set(when(condition, struct("turn", "role", "text")))
        )
        return transform(sorted_turns, lambda turn: turn.dropFields("turn"))

    turn_aggs = collect_sorted_turns(col("is_chosen")).alias(
        "chosen"
    ), collect_sorted_turns(~col("is_chosen")).alias("rejected")
    matches = zip_with(
        "chosen", "rejected", lambda chosen, rejected: chosen.eqNullSafe(rejected)
    )
    prefix_length = array_position(array_append(matches, False), False).cast("int") - 1
    return (
        turns.groupBy("conv_id", "part")
        .agg(*turn_aggs)
        .withColumn("shared", prefix_length)
    )


def _divergent_part() -> Column:
    """Return ``part`` if its chosen and rejected turns differ, otherwise null."""
    return when(col("shared") < greatest(size("chosen"), size("rejected")), col("part"))


def _pair_single_part(turns: DataFrame) -> DataFrame:
    """Apply ``_pair_turns`` to conversations that fit in one part."""
    pairs = _pair_turns(turns.withColumn("part", lit(0)))
    return pairs.withColumns(
        {
            "fork_part": _divergent_part(),
            "total_shared_turns": col("shared").cast("bigint"),
        }
    )


def _pair_multipart(turns: DataFrame, part_turns: int) -> DataFrame:
    """Apply ``_pair_turns`` to long conversations in parts. No turns are shared after the first divergent part."""
    numbered = number_rows(
        materialize(turns.distinct(), "turns"),
        ["conv_id", "is_chosen"],
        ["turn", "role", "text"],
    )
    parts = materialize(
        _pair_turns(
            numbered.withColumn("part", expr(f"int((row_no - 1) div {part_turns})"))
        ),
        "parts",
    )
    prefix_length = F.min(_divergent_part().cast("bigint") * part_turns + col("shared"))
    divergence_points = parts.groupBy("conv_id").agg(
        F.min(_divergent_part()).alias("fork_part"),
        nvl(prefix_length, F.sum("shared")).alias("total_shared_turns"),
    )
    return balanced_join(parts, divergence_points, ["conv_id"]).withColumn(
        "shared", expr("if(part > fork_part, 0, shared)")
    )


def build_preference_pairs(
    chosen: DataFrame,
    rejected: DataFrame,
    tokenizer_path: Path | str,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 2_000,
) -> DataFrame:
    """Build a training example per ``conv_id`` from two DataFrames of ``turn``, ``role`` and ``text``.

    Leading turns are shared while role and text match, regardless of turn number. Each example has
    ``n_shared_turns``, the ``prompt``, ``chosen`` and ``rejected`` texts, their ``_ids``, and a ``_mask`` per
    completion. ``is_trainable`` requires both masks to mark a token, which excludes identical and one-sided
    conversations. Conversations longer than ``part_turns`` turns span several rows, indexed by ``part`` from 0.

    Every row has its conversation's ``total_shared_turns`` and ``fork_part``, the first part in which the
    sides diverge, or null. Continuation rows lack the start of the prompt, so they are never trainable on
    their own: concatenate the texts, ids and masks of all parts in order to get the full example.

    Null roles and texts are treated as empty, rows with a null ``conv_id`` are dropped, and rows are
    deduplicated. A null ``turn`` sorts first, and ties are broken by role and text. Other
    columns are ignored, and empty inputs give an empty result.
    """
    turns = _turns(chosen, True).union(_turns(rejected, False))
    long_convs = materialize(
        turns.groupBy("conv_id").count().filter(col("count") > part_turns),
        "long-conversations",
    )
    if long_convs.isEmpty():
        pairs = _pair_single_part(turns)
    else:
        join_long_convs = partial(
            balanced_join,
            turns,
            long_convs,
            ["conv_id"],
            hot=hot_keys_from_counts(long_convs, ["conv_id"], "count"),
        )
        pairs = _pair_single_part(join_long_convs("anti"))
        pairs = pairs.unionByName(_pair_multipart(join_long_convs("semi"), part_turns))

    sections = {
        f"{side}_turns": F.slice(side, col("shared") + 1, size(side))
        for side in ("chosen", "rejected")
    }
    sections["prompt_turns"] = F.slice("chosen", 1, "shared")
    text_cols = (
        template.render(f"{section}_turns").alias(section) for section in _SECTIONS
    )
    prefix_cols = (
        col("shared").alias("n_shared_turns"),
        "fork_part",
        "total_shared_turns",
    )
    rendered = pairs.withColumns(sections).select(
        "conv_id", "part", *prefix_cols, *text_cols, *sections
    )
    passthrough_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in rendered.drop(*sections).dtypes
    )
    tokenize = partial(_tokenize, template, read_byte_pair_tokenizer(tokenizer_path))
    has_replies = array_contains("chosen_mask", True) & array_contains(
        "rejected_mask", True
    )
    is_trainable = has_replies & (col("part") == 0)
    return rendered.mapInArrow(
        tokenize, f"{passthrough_schema}, {_TOKENS_SCHEMA}"
    ).withColumn("is_trainable", is_trainable)
