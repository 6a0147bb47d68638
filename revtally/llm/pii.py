"""PII detection by bootstrapped contextual extraction, using only built-in DataFrame functions.

Seeds are e-mail addresses, IP addresses, card numbers and phone numbers that pass validation, plus
values that follow a cue keyword such as "password". The words around each mention form context
patterns, and patterns and distinct values form a bipartite graph. Each iteration scores patterns by
the values they match and propagates confidence from trusted patterns to their other values, which
may in turn make more patterns trusted. See Agichtein and Gravano, "Snowball: Extracting Relations
from Large Plain-Text Collections" (2000).
"""

from codecs import BOM_UTF32_BE
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    decode,
    element_at,
    encode,
    explode,
    floor,
    format_string,
    get,
    greatest,
    lit,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    when,
)

from revtally.llm.frames import build_keyed_texts, join_results
from revtally.llm.pii_formats import CANDIDATE, find_mentions
from revtally.operators.hot_keys import join_skewed, with_group_totals
from revtally.sources.workspace import CheckpointFn, materialize, scratch

# Generic kind for values discovered by a pattern that matches several kinds.
IDENTIFIER = "identifier"

# Keywords that precede identifiers with no format validator, mapped to the identifier's kind.
CUE_KEYWORDS = {
    "access key": "secret",
    "api key": "secret",
    "password": "secret",
    "secret key": "secret",
    "token": "secret",
    "account number": "account",
    "iban": "account",
    "passport number": "national_id",
    "ssn": "national_id",
}

# Decimal sums are exact, so row order cannot affect whether a pattern reaches the threshold.
_CONFIDENCE_TYPE = "decimal(7,6)"


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings that control how far confidence propagates from the seeds.

    A pattern's confidence is ``known / (known + unknown_weight * unknown + 1)``, where ``known`` is
    the sum of its distinct values' confidences and ``unknown`` is the sum of their complements. A
    pattern is trusted at or above ``min_confidence``. ``iterations`` caps the number of pattern
    hops between a seed and a discovered value, which limits semantic drift.

    ``cues`` maps one- or two-word lowercase phrases to a kind. A candidate identifier that directly
    follows a cue becomes a seed of that kind.
    """

    iterations: int = 3
    min_confidence: float = 0.75
    unknown_weight: float = 0.1
    cues: Mapping[str, str] = field(default_factory=CUE_KEYWORDS.copy)


def detect_pii(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Add ``pii_spans``: structs of ``start``, ``end``, ``kind``, ``confidence`` and ``checked``.

    Spans are sorted by start and use zero-based, end-exclusive character offsets. ``checked`` spans
    passed format validation; the rest are mentions of seeds or discovered values. ``seeds`` can
    supply known identifiers as ``kind`` and ``value`` rows; rows containing a null are ignored.

    Texts without PII, including null and empty ones, get an empty array. Confidence is based on
    distinct values, so duplicate texts and rows do not affect it. Ids may be null or duplicated.
    """
    with scratch(docs.sparkSession) as checkpoint:
        mentions = checkpoint(find_mentions(build_keyed_texts(docs, id_col, text_col)))
        is_validated = col("kind") != CANDIDATE
        mentions = mentions.withColumn(
            "vote", when(is_validated, _make_vote(lit(1), col("kind")))
        )
        seed_votes = mentions.filter(is_validated).select("value", "vote")
        seed_votes = seed_votes.union(
            _find_cued_values(mentions.filter(~is_validated), bootstrap.cues)
        )
        if seeds is not None:
            user_seeds = seeds.select("value", "kind").dropna()
            seed_votes = seed_votes.union(
                user_seeds.select("value", _make_vote(lit(1), col("kind")))
            )
        accepted = _accepted_values(mentions, seed_votes, bootstrap, checkpoint)
        discovered = join_skewed(
            mentions.filter(~is_validated).drop("vote"), accepted, "value", "key"
        )
        confidence = col("vote.confidence").cast("double").alias("confidence")
        span = struct(
            "start", "end", "vote.kind", confidence, is_validated.alias("checked")
        )
        spans = materialize(
            mentions.filter(is_validated)
            .unionByName(discovered)
            .groupBy("key")
            .agg(sort_array(collect_list(span)).alias("spans"))
        )

    def build_output(result: Column) -> Column:
        return struct(coalesce(result["spans"], array()).alias("pii_spans"))

    return join_results(docs, spans, id_col, text_col, build_output)


def redact(text: Column, spans: Column) -> Column:
    """Replace each span in ``pii_spans`` with a placeholder for its kind, such as ``<email>``.

    Overlapping spans are merged and take the first span's kind. Null text stays null. Runtime is
    linear in the text length regardless of the span count: the text is sliced as UTF-32, which
    allows constant-time indexing, and concatenated once.
    """
    # With end offsets sorted independently of start offsets, a span begins a new group of
    # overlapping spans if and only if it starts at or after the preceding entry in the sorted ends.
    ends = array_prepend(sort_array(spans["end"]), 0)
    precomputed = struct(encode(text, "UTF-32").alias("wide"), ends.alias("ends"))

    def build_redacted_text(inputs: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            encoded = substring(inputs["wide"], 4 * start + 1, 4 * (end - start))
            # The decoder strips one leading BOM, so prepend one to preserve any BOM in the text.
            return decode(concat(lit(BOM_UTF32_BE), encoded), "UTF-32")

        def render_segment(span: Column, index: Column) -> Column:
            cursor = get(inputs["ends"], index)
            placeholder = format_string("<%s>", span["kind"])
            return when(
                span["start"] >= cursor,
                concat(slice_text(cursor, span["start"]), placeholder),
            )

        suffix = substr(text, element_at(inputs["ends"], -1) + 1)
        return concat(array_join(transform(spans, render_segment), ""), suffix)

    return get(transform(array(precomputed), build_redacted_text), 0)


def _find_cued_values(candidates: DataFrame, cues: Mapping[str, str]) -> DataFrame:
    """Return the ``value`` of each candidate that follows a cue, with a full-confidence ``vote``."""
    kinds = (
        when(array_contains("patterns", f"{cue} _"), kind) for cue, kind in cues.items()
    )
    kind = coalesce(*kinds, lit(None).cast("string"))
    return candidates.filter(kind.isNotNull()).select("value", _make_vote(lit(1), kind))


def _make_vote(confidence: Column, kind: Column) -> Column:
    """Build a vote struct. Confidence comes first so that ``max`` picks the most confident vote."""
    return struct(
        confidence.cast(_CONFIDENCE_TYPE).alias("confidence"), kind.alias("kind")
    )


def _accepted_values(
    mentions: DataFrame,
    seed_votes: DataFrame,
    bootstrap: BootstrapConfig,
    checkpoint: CheckpointFn,
) -> DataFrame:
    """Return the best ``vote`` for each ``value`` that is a seed or matches a trusted pattern."""
    best_vote = F.max("vote").alias("vote")
    edges = checkpoint(
        mentions.select("value", "vote", explode("patterns").alias("pattern"))
        .unionByName(seed_votes, allowMissingColumns=True)
        .groupBy("value", "pattern")
        .agg(best_vote)
    )
    for _ in range(bootstrap.iterations):
        edges = checkpoint(_propagate_votes(edges, bootstrap))
    votes = edges.select("value", "vote").union(seed_votes)
    return votes.filter("vote IS NOT NULL").groupBy("value").agg(best_vote)


def _propagate_votes(edges: DataFrame, bootstrap: BootstrapConfig) -> DataFrame:
    """Run one iteration: propagate votes from values to patterns, then back from trusted patterns."""
    edges = with_group_totals(edges, "value", "pattern", F.max("vote").alias("best"))
    known = coalesce(F.sum("best.confidence").cast("double"), lit(0.0))
    confidence = known / (known + bootstrap.unknown_weight * (count("*") - known) + 1)
    has_single_kind = F.min("best.kind") == F.max("best.kind")
    kind = when(has_single_kind, F.min("best.kind")).otherwise(IDENTIFIER)
    # Round down so that a pattern's confidence always stays below a seed's confidence of 1.
    pattern_vote = when(
        confidence >= bootstrap.min_confidence, _make_vote(floor(confidence, 6), kind)
    )
    edges = edges.filter("pattern IS NOT NULL")
    edges = with_group_totals(edges, "pattern", "value", pattern_vote.alias("offer"))
    return edges.select("value", "pattern", greatest("best", "offer").alias("vote"))
