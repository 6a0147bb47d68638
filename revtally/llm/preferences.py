"""Format preference pairs for training as a shared prompt and two completions with loss masks."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_position,
    bit_count,
    bit_or,
    col,
    collect_set,
    expr,
    floor,
    format_string,
    greatest,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    when,
    zip_with,
)

from revtally.llm.arrays import counts_to_offsets, make_struct_array
from revtally.llm.frames import (
    make_batched_udf,
    quoted_col,
    text_of,
    with_struct_fields,
)
from revtally.operators.hot_keys import join_skewed, split_by_candidate_keys

# ChatML turn markers. They take the first two token ids after the tokenizer's vocabulary.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_SECTIONS = ("prompt", "chosen", "rejected")
_TOKENS_SCHEMA = (
    "prompt_ids array<int>, chosen_ids array<int>, chosen_mask array<boolean>, "
    "rejected_ids array<int>, rejected_mask array<boolean>"
)


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    tokenizer: tiktoken.Encoding,
    id_col: str = "conv_id",
    trained_role: str = "assistant",
    turns_per_row: int = 1024,
) -> DataFrame:
    """Pair conversations by id. Both inputs need ``turn``, ``role`` and ``text`` columns.

    The ``prompt`` is the longest common prefix of turns, compared by role and text; the remaining
    turns form ``chosen`` and ``rejected``. Each section is returned as ChatML text, with its token
    ``_ids`` and ``_turns`` count. A completion's ``_mask`` is true for tokens included in the loss:
    the text and end marker of each ``trained_role`` turn. Markers inside a text are tokenized as
    ordinary text. A pair is ``trainable`` if both masks include at least one token, which is never
    the case for identical conversations or pairs missing a side.

    Turns are sorted by number (nulls last), then by role and text, and duplicate rows are dropped.
    A null role or text is treated as empty, null is a valid id, and other columns are ignored.

    A pair normally produces one row with ``part`` 0. To bound row size, each additional range of
    ``turns_per_row`` turn numbers goes into another part, whose sections continue the previous
    part's. Both sides of a multi-part pair must use the same numbers for their shared turns.
    """
    turns = _turns(chosen, "chosen", id_col, turns_per_row)
    sections = _split_into_sections(
        turns.union(_turns(rejected, "rejected", id_col, turns_per_row))
    )
    broadcast_tokenizer = chosen.sparkSession.sparkContext.broadcast(tokenizer)
    tokenize = make_batched_udf(
        partial(_tokenize_sections, broadcast_tokenizer, trained_role), _TOKENS_SCHEMA
    )
    trainable = array_contains("chosen_mask", True) & array_contains(
        "rejected_mask", True
    )
    return (
        with_struct_fields(sections, tokenize(*_SECTIONS))
        .withColumns({f"{name}_turns": size(name) for name in _SECTIONS})
        .withColumns({name: _render_turns(col(name)) for name in _SECTIONS})
        .withColumns({"pair": col("pair.id"), "trainable": trainable})
        .withColumnRenamed("pair", id_col)
    )


def _turns(df: DataFrame, side: str, id_col: str, turns_per_row: int) -> DataFrame:
    """Project one side's rows to ``pair``, ``part``, ``side`` and a sortable ``turn`` struct."""
    turn_number = col("turn").cast("long")
    message = struct(text_of("role").alias("role"), text_of("text").alias("text"))
    return df.select(
        struct(quoted_col(id_col).alias("id")).alias("pair"),
        greatest(floor(turn_number / turns_per_row), lit(0)).alias("part"),
        lit(side).alias("side"),
        struct(turn_number.isNull(), turn_number, message.alias("message")).alias(
            "turn"
        ),
    )


def _group_turns_by_part(turns: DataFrame) -> DataFrame:
    """Collect each side's deduplicated, sorted turns per ``pair`` and ``part``."""

    def collect_sorted_turns(side: str) -> Column:
        side_turns = collect_set(when(col("side") == side, col("turn")))
        return sort_array(side_turns)["message"].alias(side)

    return turns.groupBy("pair", "part").agg(
        collect_sorted_turns("chosen"), collect_sorted_turns("rejected")
    )


def _find_divergent_parts(turns: DataFrame) -> DataFrame:
    """Find each pair's first part with a turn present on only one side, comparing turns by hash."""
    return (
        turns.groupBy("pair", "part", unhex(sha2(to_json("turn"), 256)))
        .agg(bit_or(when(col("side") == "chosen", 1).otherwise(2)).alias("sides"))
        .filter(bit_count("sides") == 1)
        .groupBy("pair")
        .agg(F.min("part").alias("fork_part"))
    )


def _split_into_sections(turns: DataFrame) -> DataFrame:
    """Move each pair's common prefix of turns into ``prompt``.

    Part 0 can be split on its own. Only later parts need to know whether the pair diverged in an
    earlier part, so turns are hashed only for multi-part pairs.
    """
    first_parts, later_parts = (
        _group_turns_by_part(turns.filter(predicate))
        for predicate in ("part = 0", "part > 0")
    )
    multipart_turns, _ = split_by_candidate_keys(
        turns, turns.filter("part > 0").select("pair").distinct(), "pair"
    )
    later_parts = join_skewed(
        later_parts, _find_divergent_parts(multipart_turns), "pair", "part", "left"
    )
    turn_matches = zip_with(
        "chosen", "rejected", lambda left, right: left.eqNullSafe(right)
    )
    prefix_length_sql = "CASE WHEN part > fork_part THEN 0 WHEN fork > 0 THEN fork - 1 ELSE size(chosen) END"
    return (
        first_parts.unionByName(later_parts, allowMissingColumns=True)
        .withColumn("fork", array_position(turn_matches, False).cast("int"))
        .withColumn("shared", expr(prefix_length_sql))
        .selectExpr(
            "pair",
            "part",
            "slice(chosen, 1, shared) AS prompt",
            "slice(chosen, shared + 1, size(chosen)) AS chosen",
            "slice(rejected, shared + 1, size(rejected)) AS rejected",
        )
    )


def _render_turns(turns: Column) -> Column:
    template = f"{TURN_START}%s\n%s{TURN_END}\n"
    rendered = transform(
        turns, lambda turn: format_string(template, turn["role"], turn["text"])
    )
    return array_join(rendered, "")


def _tokenize_sections(
    tokenizer: Broadcast, trained_role: str, *sections: pa.Array
) -> pa.Array:
    fields = {}
    for name, section in zip(_SECTIONS, sections, strict=True):
        ids, mask = _tokenize_section(tokenizer.value, trained_role, section)
        fields[f"{name}_ids"] = ids
        if name != "prompt":
            fields[f"{name}_mask"] = mask
    return make_struct_array(**fields)


def _tokenize_section(
    tokenizer: tiktoken.Encoding, trained_role: str, section: pa.Array
) -> tuple[pa.Array, pa.Array]:
    """Return each row's token ids and loss mask.

    Each turn has four segments: header, text, end marker and newline.
    """
    encode = partial(tokenizer.encode_to_numpy, disallowed_special=())
    roles, texts = section.flatten().flatten()
    start_marker, end_marker = np.array(
        [[tokenizer.n_vocab], [tokenizer.n_vocab + 1]], np.uint32
    )
    newline, segments = encode("\n"), []
    headers = {
        role: np.concatenate([start_marker, encode(role), newline])
        for role in roles.unique().to_pylist()
    }
    for role, text in zip(roles.to_pylist(), texts.to_pylist(), strict=True):
        segments += headers[role], encode(text), end_marker, newline
    lengths = np.fromiter(map(len, segments), np.int64)
    segment_mask = np.outer(pc.equal(roles, trained_role), [False, True, True, False])
    offsets = counts_to_offsets(lengths)[
        4 * counts_to_offsets(section.value_lengths().to_numpy())
    ]
    ids = np.concatenate(segments or [[]]).astype(np.int32)
    mask = np.repeat(segment_mask.ravel(), lengths)
    return pa.ListArray.from_arrays(offsets, ids), pa.ListArray.from_arrays(
        offsets, mask
    )
