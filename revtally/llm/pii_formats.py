"""Regex-based extraction of potential PII mentions, with their offsets and context words."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    arrays_zip,
    coalesce,
    col,
    concat,
    desc,
    forall,
    get,
    inline,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

CANDIDATE = "candidate"

_CONTEXT_CHARACTERS = 48
_EMAIL_LOCAL_CHARS = "[A-Za-z0-9._%+-]"
_TOKEN_CHARS = "[A-Za-z0-9._@/+-]"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    checksum = aggregate(terms, lit(0), lambda total, term: total + term)
    return length(_extract_digits(value)).between(13, 19) & (checksum % 10 == 0)


def _is_phone_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


def _is_candidate_identifier(value: Column) -> Column:
    return (length(value) >= 6) & (
        value.contains("@") | (length(_extract_digits(value)) >= 4)
    )


class _PiiFormat(NamedTuple):
    pattern: str
    is_valid: Callable[[Column], Column]


# The possessive quantifiers and lookbehinds do not change what matches. They keep matching linear
# and non-recursive on arbitrarily long runs of letters or digits.
_PII_FORMATS = {
    "email": _PiiFormat(
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHARS})){_EMAIL_LOCAL_CHARS}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    "ip": _PiiFormat(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip_address),
    "card": _PiiFormat(r"[0-9](?:[ -]?[0-9]){12,}+", _is_card_number),
    "phone": _PiiFormat(r"\+[0-9][ ().0-9-]+[0-9]", _is_phone_number),
    # Digit groups separated by spaces or hyphens, or any token containing a digit or "@".
    CANDIDATE: _PiiFormat(
        rf"(?<!{_TOKEN_CHARS})(?:\(?[0-9]{{2,4}}\)?(?:[ -][0-9]{{2,4}}){{1,5}}(?!{_TOKEN_CHARS}?[A-Za-z0-9])"
        rf"|(?=[A-Za-z._/+-]*+[0-9@]){_TOKEN_CHARS}*[A-Za-z0-9])",
        _is_candidate_identifier,
    ),
}

VALIDATED_KINDS = tuple(kind for kind in _PII_FORMATS if kind != CANDIDATE)


def find_mentions(texts: DataFrame) -> DataFrame:
    """Extract one row per mention from the output of ``build_keyed_texts``.

    The columns are ``key``, ``kind``, ``start``, ``end``, ``value`` and ``patterns``. Matches are
    leftmost and non-overlapping within a kind; a match that fails validation is dropped without a
    retry. A ``candidate`` is a potential identifier that overlaps no other mention. ``patterns``
    holds the mention's context patterns, such as ``"call me _"``.
    """
    text = col("text")
    kind = col("kind")
    value = col("value")
    matches_by_kind = [
        when(
            text.rlike(pattern),
            struct(
                lit(name).alias("kind"),
                regexp_extract_all(text, lit(pattern), 0).alias("value"),
                split(text, pattern).alias("before"),
            ),
        )
        for name, (pattern, _) in _PII_FORMATS.items()
    ]
    is_valid = coalesce(
        *(
            when(kind == name, validate(value))
            for name, (_, validate) in _PII_FORMATS.items()
        )
    )
    match_window = Window.partitionBy("key", "kind").orderBy("number")
    mentions = (
        texts.filter(text.rlike("[0-9@]"))
        .select("key", inline(array(*matches_by_kind)))
        .withColumn("after", F.slice("before", 2, size("value")))
        .select("key", "kind", posexplode(arrays_zip("value", "before", "after")))
        .filter("col.value IS NOT NULL")
        .selectExpr(
            "key",
            "kind",
            "pos AS number",
            "col.value",
            "length(col.before) + length(col.value) AS advance",
            f"right(col.before, {_CONTEXT_CHARACTERS}) AS before",
            f"left(col.after, {_CONTEXT_CHARACTERS}) AS after",
        )
        .distinct()
        .repartition("key")
        .withColumn("end", F.sum("advance").over(match_window))
        .withColumn("start", col("end") - length(value))
        .filter(is_valid)
    )
    return _drop_overlapping_candidates(mentions).select(
        "key", "kind", "start", "end", "value", _context_patterns().alias("patterns")
    )


def _drop_overlapping_candidates(mentions: DataFrame) -> DataFrame:
    is_validated = col("kind") != CANDIDATE
    text_window = Window.partitionBy("key")
    max_prev_end = F.max(when(is_validated, col("end"))).over(
        text_window.orderBy("start")
    )
    next_start = F.min(when(is_validated, col("start"))).over(
        text_window.orderBy(desc("start"))
    )
    overlaps = coalesce(
        (max_prev_end > col("start")) | (next_start < col("end")), lit(False)
    )
    return mentions.withColumn("stays", is_validated | ~overlaps).filter("stays")


def _context_patterns() -> Column:
    """Build patterns from the previous word, previous two words and next word, where present."""
    words_before, words_after = (
        regexp_extract_all(lower(side), lit(r"\p{L}+"), 0)
        for side in ("before", "after")
    )
    last, second_last = (try_element_at(words_before, lit(index)) for index in (-1, -2))
    return array_compact(
        array(
            concat(last, lit(" _")),
            concat(second_last, lit(" "), last, lit(" _")),
            concat(lit("_ "), get(words_after, 0)),
        )
    )
