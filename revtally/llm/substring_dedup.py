"""Substring deduplication using relative Lempel-Ziv (RLZ) parsing.

Documents are split into overlapping blocks, and each block is a reference for all later documents.

1. ``window_index`` links each block to earlier blocks that together contain all of its duplicate
   windows. Parsing against any other block would find no additional matches.
2. Each block is factorized against those references (``rlz``), comparing words rather than hashes.
3. The matched spans are removed from the texts.

A hash collision therefore never removes a word. It can cause an isolated duplicate window to be
missed, with a probability of the number of windows divided by 2 ** 64.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, pmod, posexplode, struct

from revtally.llm.arrays import (
    TokenizedBatch,
    as_binary,
    merge_spans,
    make_struct_array,
)
from revtally.llm.frames import (
    make_batched_udf,
    build_keyed_texts,
    text_of,
    join_results,
)
from revtally.llm.rlz import ReferenceBlock
from revtally.llm.window_index import BlockLayout, find_block_links
from revtally.operators.hot_keys import split_by_candidate_keys
from revtally.sources.workspace import materialize, scratch

# A reference is linked only to blocks in its own batch and to one document per other batch, so a
# few salts are enough to handle skew, even for a passage that appears in every document.
_NUM_SALTS = 64

_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_RESULT_SCHEMA = (
    "kept_text string, n_words long, n_removed long, "
    "duplicate_spans array<struct<start: long, end: long>>"
)


def remove_duplicate_passages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window_words: int = 13,
    block_windows: int = 256,
) -> DataFrame:
    """Remove every run of ``window_words`` consecutive words that occurs in an earlier document.

    Words are split on ASCII whitespace, and "earlier" means a smaller integer id. Rows with a null
    id are left unchanged and do not affect other rows. Rows with the same id, such as duplicate
    rows, are not deduplicated against each other, and repetition within a single text is
    preserved. ``block_windows`` sets the block size and has no effect on the result.

    Adds ``kept_text``, which preserves the whitespace after each remaining word, ``n_words``,
    ``n_removed`` and ``duplicate_spans`` (zero-based word offsets, end exclusive). A null or empty
    text has no words and an empty ``kept_text``.
    """
    if window_words < 1 or block_windows < 1:
        raise ValueError("a window needs a word, and a block a window")
    layout = BlockLayout(window_words, block_windows)
    spark = docs.sparkSession
    doc_id = col("key.id").cast("long")
    texts = (
        build_keyed_texts(docs, id_col, text_col)
        .withColumn("doc", doc_id)
        .filter("doc IS NOT NULL")
    )
    with scratch(spark) as checkpoint, _eager_shuffle_cleanup(spark):
        spans = materialize(
            _find_duplicate_spans(
                texts, checkpoint(find_block_links(texts, layout)), layout
            )
        )
    remove_spans_udf = make_batched_udf(_remove_spans, _RESULT_SCHEMA)
    return join_results(
        docs,
        spans,
        id_col,
        text_col,
        lambda found: remove_spans_udf(text_of(text_col), found["spans"]),
    )


def _find_duplicate_spans(
    texts: DataFrame, links: DataFrame, layout: BlockLayout
) -> DataFrame:
    """Return, for each ``key``, the word ``spans`` that also occur in its reference blocks."""
    links = links.withColumn("salt", pmod(F.hash("doc"), lit(_NUM_SALTS)))
    group_key = struct("source_doc", "source_block", "salt").alias("group")
    targets = links.select("doc", "block", group_key, lit(True).alias("is_target"))
    sources = links.select(
        "source_doc", "source_block", group_key, lit(False)
    ).distinct()
    blocks = texts.withColumn(
        "blocks", make_batched_udf(layout.blocks, "array<binary>")("text")
    )
    blocks = blocks.select("key", "doc", posexplode("blocks").alias("block", "words"))
    block_roles = targets.union(sources)
    candidate_blocks, _ = split_by_candidate_keys(
        blocks.withColumn("block", col("block").cast("long")),
        block_roles,
        "doc",
        "block",
    )
    span_schema = (
        f"key {texts.schema['key'].dataType.simpleString()}, start long, end long"
    )
    return (
        candidate_blocks.join(block_roles, ["doc", "block"])
        .select("group", "is_target", "key", "block", "words")
        .repartition("group")
        .sortWithinPartitions("group", "is_target")
        .mapInArrow(partial(_parse_blocks, layout), span_schema)
        .groupBy("key")
        .agg(collect_set(struct("start", "end")).alias("spans"))
    )


def _parse_blocks(
    layout: BlockLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Index each group's reference block, which sorts first, and parse its targets against it."""
    current_group, references = None, {}
    for batch in batches:
        matches = []
        columns = (
            batch[name].to_pylist() for name in ("group", "is_target", "block", "words")
        )
        for row, (group, is_target, block, words) in enumerate(
            zip(*columns, strict=True)
        ):
            if group != current_group:
                current_group, references = group, {}
            if not is_target:
                # A group has multiple references only if rows share an id but differ in text.
                references[words] = ReferenceBlock(words)
                continue
            offset = block * layout.block_windows
            for reference in references.values():
                spans = reference.duplicate_spans(words, layout.window_words)
                matches += [(row, offset + start, offset + end) for start, end in spans]
        rows, starts, ends = np.array(matches, np.int64).reshape(-1, 3).T
        yield pa.record_batch(
            {"key": batch["key"].take(rows), "start": starts, "end": ends}
        )


def _remove_spans(texts: pa.Array, found: pa.Array) -> pa.Array:
    words = TokenizedBatch.of(texts)
    kept_texts = as_binary(texts).to_pylist()
    spans = [
        merge_spans((s["start"], s["end"]) for s in row or ())
        for row in found.to_pylist()
    ]
    for row, row_spans in enumerate(spans):
        if row_spans:
            word_starts = (
                words.starts[words.first[row] : words.first[row + 1]]
                - words.text_starts[row]
            )
            text = kept_texts[row]
            bounds = [
                0,
                *np.append(word_starts, len(text))[np.ravel(row_spans)].tolist(),
                len(text),
            ]
            kept_texts[row] = b"".join(
                text[a:b] for a, b in zip(bounds[::2], bounds[1::2], strict=True)
            )
    return make_struct_array(
        kept_text=pa.array(kept_texts, pa.binary()).view(pa.string()),
        n_words=words.counts,
        n_removed=pa.array(
            [sum(end - start for start, end in row) for row in spans], pa.int64()
        ),
        duplicate_spans=pa.array(spans, _SPANS_TYPE),
    )


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete each step's shuffle files once its table is written, rather than on GC."""
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)
