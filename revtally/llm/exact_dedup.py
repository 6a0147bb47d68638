"""Exact deduplication by composable polynomial fingerprints.

Texts are duplicates if they are identical after removing ASCII whitespace. The fingerprint of the
remaining bytes is ``H(s) = sum(s[i] * base ** i) mod p``, so ``H(a + b) = H(a) + base ** len(a) *
H(b)``. This lets the chunks of a large document be hashed in separate tasks, shifted by their byte
offsets, and summed in Spark.

Fingerprints only identify candidate groups. Each member is then compared chunk by chunk with the
group's leader (the record to keep), and mismatches are regrouped, so a hash collision never merges
two different texts.
"""

from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    first,
    lit,
    min_by,
    octet_length,
    posexplode,
    struct,
)

from revtally.llm.arrays import WHITESPACE, as_binary, make_struct_array
from revtally.llm.frames import (
    MIB,
    make_batched_udf,
    build_keyed_texts,
    filter_kept_rows,
    join_dedup_decisions,
)
from revtally.operators.hot_keys import (
    add_salt,
    collect_salts,
    split_by_candidate_keys,
    with_group_totals,
)
from revtally.sources.workspace import materialize, scratch

_IGNORED_BYTES = WHITESPACE.encode()


@dataclass(frozen=True)
class PolynomialHash:
    """Polynomial hash parameters and the chunk size used for hashing and comparison."""

    base: int = 1_181_783_497_276_652_981
    modulus: int = 2**61 - 1
    chunk_bytes: int = 64 * 1024

    def __post_init__(self) -> None:
        # These bounds keep a chunk's dot product with either half of the powers within 64 bits.
        if not (0 < self.chunk_bytes <= 8 * MIB and 0 < self.modulus < 2**63):
            raise ValueError(
                "chunks hold 1 byte to 8 MiB, and the modulus has at most 63 bits"
            )

    def chunks(self, text: Column) -> Column:
        """Remove whitespace and split the text into one or more byte chunks."""
        return make_batched_udf(self._cut, "array<binary>")(text)

    def term(self, chunk: Column, chunk_index: Column) -> Column:
        """Return the chunk's contribution to the ``length`` and ``hash`` of its text."""
        steps = range(self.chunk_bytes - 1)
        powers = accumulate(
            steps, lambda power, _: power * self.base % self.modulus, initial=1
        )
        power_halves = np.stack(np.divmod(np.fromiter(powers, np.int64), 2**32))
        term_udf = make_batched_udf(
            partial(self._terms, power_halves), "length long, hash long"
        )
        return term_udf(chunk, chunk_index)

    def _cut(self, texts: pa.Array) -> pa.Array:
        size = self.chunk_bytes
        stripped = (
            text.translate(None, _IGNORED_BYTES)
            for text in as_binary(texts).to_pylist()
        )
        chunks = [
            [text[i : i + size] for i in range(0, len(text) or 1, size)]
            for text in stripped
        ]
        return pa.array(chunks, pa.list_(pa.binary()))

    def _terms(
        self, power_halves: np.ndarray, chunks: pa.Array, indices: pa.Array
    ) -> pa.Array:
        lengths, hashes = [], []
        for chunk, chunk_index in zip(
            chunks.to_pylist(), indices.to_pylist(), strict=True
        ):
            values = np.frombuffer(chunk.translate(None, _IGNORED_BYTES), np.uint8)
            high, low = (power_halves[:, : len(values)] @ values).tolist()
            shift = pow(self.base, chunk_index * self.chunk_bytes, self.modulus)
            lengths.append(len(values))
            hashes.append(((high << 32) + low) * shift % self.modulus)
        return make_struct_array(
            length=pa.array(lengths, pa.int64()), hash=pa.array(hashes, pa.int64())
        )


def mark_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    polynomial: PolynomialHash = PolynomialHash(),
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to every row.

    Each duplicate group keeps the row with the most characters, breaking ties by smallest id with
    nulls last. Null, empty and whitespace-only texts are treated as equal. Repeated rows all count
    towards ``group_size``, and exactly one row per group is marked ``kept``.
    """
    decisions = _compute_dedup_decisions(
        build_keyed_texts(docs, id_col, text_col), polynomial
    )
    return join_dedup_decisions(docs, decisions, id_col, text_col)


def drop_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    polynomial: PolynomialHash = PolynomialHash(),
) -> DataFrame:
    """Return only the rows that ``mark_exact_duplicates`` marks as kept."""
    decisions = _compute_dedup_decisions(
        build_keyed_texts(docs, id_col, text_col), polynomial
    )
    return filter_kept_rows(docs, decisions, id_col, text_col)


def compute_fingerprints(texts: DataFrame, polynomial: PolynomialHash) -> DataFrame:
    """Compute ``fingerprint``, ``characters`` and ``repeats`` for each ``key``.

    ``texts`` is the output of ``build_keyed_texts``.
    """
    text = col("text")
    texts = texts.withColumn("characters", F.length(text))
    is_large = octet_length(text) > polynomial.chunk_bytes
    small_texts = texts.filter(~is_large).select(
        "key", "characters", lit(0), text.cast("binary")
    )
    large_text_chunks = (
        texts.filter(is_large)
        .withColumn("chunks", polynomial.chunks(text))
        .select("key", "characters", posexplode("chunks").alias("number", "chunk"))
        .repartition("key", "number")
    )
    combined_hash = F.sum(col("term.hash").cast("decimal(28,0)")) % polynomial.modulus
    length = F.sum("term.length").alias("length")
    fingerprint = struct(length, combined_hash.cast("long").alias("hash"))
    return (
        large_text_chunks.union(small_texts)
        .withColumn("term", polynomial.term(col("chunk"), col("number")))
        .groupBy("key", "characters", "number", "term")
        .count()
        .groupBy("key", "characters")
        .agg(fingerprint.alias("fingerprint"), F.max("count").alias("repeats"))
    )


def _compute_dedup_decisions(texts: DataFrame, polynomial: PolynomialHash) -> DataFrame:
    leader = min_by("key", struct(-col("characters"), "key")).alias("leader")
    group_size = F.sum("repeats").alias("group_size")
    with scratch(texts.sparkSession) as checkpoint:
        pending, verified = checkpoint(compute_fingerprints(texts, polynomial)), []
        while True:
            assignments = checkpoint(
                with_group_totals(pending, "fingerprint", "key", leader)
            )
            collisions = checkpoint(
                _find_hash_collisions(texts, assignments, polynomial)
            )
            verified.append(assignments.join(collisions, "key", "left_anti"))
            if collisions.isEmpty():
                break
            pending = assignments.join(collisions, "key", "left_semi").drop("leader")
        groups = with_group_totals(
            reduce(DataFrame.union, verified), "leader", "key", group_size
        )
        decision_exprs = ("leader.id AS keep_id", "group_size", "key = leader AS kept")
        return materialize(groups.selectExpr("key", "repeats", *decision_exprs))


def _find_hash_collisions(
    texts: DataFrame, assignments: DataFrame, polynomial: PolynomialHash
) -> DataFrame:
    """Return keys with a chunk that differs from the leader's. Lengths are already known to match.

    Non-leader members are salted, and each leader chunk is replicated once per salt for comparison,
    so no window partition has to hold an entire group or an entire large document.
    """
    members = add_salt(assignments.filter("key != leader"), "key")
    leaders = members.groupBy("leader").agg(collect_salts())
    salted_keys = leaders.selectExpr("leader AS key", "leader", "salts").union(
        members.select("key", "leader", array("salt"))
    )
    candidates, _ = split_by_candidate_keys(texts, salted_keys, "key")
    leader_first_window = (
        Window.partitionBy("leader", "salt", "number")
        .orderBy(col("key") != col("leader"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        candidates.join(salted_keys, "key")
        .withColumn("chunks", polynomial.chunks(col("text")))
        .select("key", "leader", "salts", posexplode("chunks").alias("number", "chunk"))
        .withColumn("salt", explode("salts"))
        .withColumn("differs", col("chunk") != first("chunk").over(leader_first_window))
        .filter("differs")
        .select("key")
    )
