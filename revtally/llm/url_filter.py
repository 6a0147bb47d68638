"""URL filtering against rules and a blocklist, using a Bloom filter cascade.

An entry matches its host and all subdomains, provided its path is a prefix of the URL's path. Each
URL therefore has a few candidate keys, combining host suffixes with path prefixes, and an entry
matches if it equals one of them. The cascade is built over the keys of all URLs, so classification
is exact and needs no join.
"""

import json
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    left,
    length,
    lit,
    regexp_extract,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from revtally.llm.bloom_cascade import MAX_CASCADE_BYTES, with_matching_keys
from revtally.llm.frames import temp_column_name, text_of, with_struct_fields

ALLOW, BLOCK = "allow", "block"

# Maximum number of distinct (list, host label count, path length) combinations across entries.
MAX_KEY_SHAPES = 10_000

_LISTED = "listed"
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame,
    url_col: str = "url",
    max_bytes: int = MAX_CASCADE_BYTES,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``listed_as`` to every row.

    ``rules`` has ``host``, ``path`` and a ``verdict`` of allow or block; ``blocklist`` has ``host``
    and ``path``. The longest matching ``rule`` applies, and block wins ties. If no rule matches, a
    URL is blocked if it matches a blocklist entry (``listed_as``) and allowed otherwise.

    The host extends from the first ``://`` to ``/``, ``?`` or ``#`` and is ASCII-lowercased; the
    path extends from there to ``?`` or ``#``. A URL that is null or lacks ``://`` has neither and
    is allowed. A null entry path is treated as empty and matches every path. Entries with no host
    or an unknown verdict are ignored. Duplicate entries and pages do not affect classification.

    Each broadcast cascade is limited to ``max_bytes``. By default, one holds 16 million entries.
    """
    classified, result_col = _apply_url_rules(
        pages, rules, blocklist, url_col, max_bytes
    )
    return with_struct_fields(classified, col(result_col)).drop(result_col)


def drop_blocked(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame,
    url_col: str = "url",
    max_bytes: int = MAX_CASCADE_BYTES,
) -> DataFrame:
    """Return only the rows that ``classify_urls`` allows."""
    classified, result_col = _apply_url_rules(
        pages, rules, blocklist, url_col, max_bytes
    )
    return classified.filter(col(result_col)["verdict"] == ALLOW).drop(result_col)


def _apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame,
    url_col: str,
    max_bytes: int,
) -> tuple[DataFrame, str]:
    """Return the pages with a temporary struct column of results, and that column's name."""
    entries = (
        rules.filter(col("verdict").isin(ALLOW, BLOCK))
        .select(col("verdict").alias("list"), "host", "path")
        .union(blocklist.select(lit(_LISTED), "host", "path"))
        .withColumns({"host": _ascii_lower(col("host")), "path": text_of("path")})
        .filter("host != ''")
    )
    result_col = temp_column_name()
    matches_col = temp_column_name()
    host, path = (
        regexp_extract(text_of(url_col), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    pages = pages.withColumn(
        result_col, struct(_ascii_lower(host).alias("host"), path.alias("path"))
    )
    entry_keys = entries.select(
        _build_lookup_key(col("list"), col("host"), col("path")).alias("key")
    )
    pages = with_matching_keys(
        pages,
        matches_col,
        _build_candidate_keys(col(result_col), _collect_key_shapes(entries)),
        entry_keys,
        max_bytes,
    )
    rule_match = _longest_match(col(matches_col), ALLOW, BLOCK)
    blocklist_match = _longest_match(col(matches_col), _LISTED)
    verdict = coalesce(
        rule_match["list"], when(blocklist_match.isNull(), ALLOW).otherwise(BLOCK)
    )
    result = (
        col(result_col)
        .withField("rule", rule_match["entry"])
        .withField("verdict", verdict)
        .withField("listed_as", blocklist_match["entry"])
    )
    return pages.withColumn(result_col, result).drop(matches_col), result_col


def _ascii_lower(host: Column) -> Column:
    return translate(host, ascii_uppercase, ascii_lowercase)


def _build_lookup_key(list_name: Column, host: Column, path: Column) -> Column:
    """Concatenate the parts with ``#``, a delimiter that never occurs in a URL's host or path."""
    return concat_ws("#", list_name, host, path)


def _collect_key_shapes(entries: DataFrame) -> Column:
    """Collect the distinct (list, host label count, path length) tuples as an array literal."""
    label_count = size(split("host", "[.]")).alias("labels")
    shapes = entries.select("list", label_count, length("path").alias("size"))
    distinct_shapes = shapes.distinct().limit(MAX_KEY_SHAPES + 1).toArrow().to_pylist()
    if len(distinct_shapes) > MAX_KEY_SHAPES:
        raise ValueError(
            f"the entries have more than {MAX_KEY_SHAPES} combinations of lengths"
        )
    return from_json(
        lit(json.dumps(distinct_shapes)), f"array<{shapes.schema.simpleString()}>"
    )


def _build_candidate_keys(url: Column, shapes: Column) -> Column:
    def build_key(shape: Column) -> Column:
        host_suffix = call_function(
            "substring_index", url["host"], lit("."), -shape["labels"]
        )
        return _build_lookup_key(
            shape["list"], host_suffix, left(url["path"], shape["size"])
        )

    return array_distinct(transform(shapes, build_key))


def _longest_match(keys: Column, *list_names: str) -> Column:
    """Return the longest matching ``entry`` from the given lists, with its ``list``, or null."""

    def parse_key(key: Column) -> Column:
        parts = split(key, "#")
        entry = concat(parts[1], parts[2])
        return struct(length(entry), parts[0].alias("list"), entry.alias("entry"))

    return array_max(
        F.filter(
            transform(keys, parse_key), lambda match: match["list"].isin(*list_names)
        )
    )
