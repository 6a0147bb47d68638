"""Strict CSV parsing against a declared schema, with a reason for every rejected line.

Spark's CSV reader repairs stray quotes, rounds amounts with excess precision and does not enforce
primary keys. Revenue data must not be altered silently, so the grammar is defined explicitly here.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)
from pyspark.sql.types import DateType, DecimalType, IntegralType, StringType

from revtally.operators.constraints import (
    PRIMARY_KEY,
    Rule,
    get_conflicting_keys,
    first_violation,
    deduplicate_by_key,
    mark_rejected_keys,
    build_row_rules,
)
from revtally.operators.hot_keys import join_salted, add_salt, split_by_candidate_keys
from revtally.schemas import Field, TableSpec

HEADER = "header"
MALFORMED = "malformed"

_LINE_ID_COLUMNS = ("file_name", "line_no")

# An RFC 4180 field: either quoted with inner quotes doubled, or free of quotes and commas.
# Possessive quantifiers keep matching linear and avoid stack overflows on very long lines.
_FIELD_PATTERN = '"(?:[^"]++|"")*+"|[^",]*+'

# Captures a field without its outer quotes. Assumes the line is correctly quoted.
_FIELD_CONTENT_PATTERN = '"?+((?<=")(?:[^"]++|"")*+|[^",]*+)"?,'


def parse_lines(lines_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse ``file_name, line_no, raw_line`` into the typed columns of ``spec``, by position.

    Every line is retained and salted. ``reason`` is null for a valid line, and otherwise 'header',
    'malformed' or the first violated rule.
    """
    source_columns = (*_LINE_ID_COLUMNS, "raw_line")
    # Use a generator (explode) so each line is split only once. Catalyst would inline a projected
    # expression into every predicate of a downstream filter.
    split_df = lines_df.select(
        *source_columns, explode(array(_fields())).alias("fields")
    )
    raw_fields_df = split_df.selectExpr(
        *source_columns,
        f"NOT size(fields) <=> {len(spec.fields)} AS is_malformed",
        *(f"get(fields, {index}) AS {name}" for index, name in enumerate(spec.columns)),
    )
    rules = build_row_rules(spec.fields) + _build_format_rules(spec)
    reason = (
        when(col("line_no") == 1, HEADER)
        .when(col("is_malformed"), MALFORMED)
        .otherwise(first_violation(rules))
    )
    typed_df = raw_fields_df.withColumn("reason", reason).selectExpr(
        *source_columns,
        "reason",
        *(f"try_cast({f.name} AS {f.sql_type}) AS {f.name}" for f in spec.fields),
    )
    return add_salt(typed_df, *_LINE_ID_COLUMNS)


def build_parse_results(lines_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Run ``parse_lines``, keeping ``raw_line`` only for malformed and invalid lines.

    Persist the result to avoid parsing the input more than once.
    """
    rejected_text = when(col("reason") != HEADER, col("raw_line"))
    return parse_lines(lines_df, spec).withColumn("raw_line", rejected_text)


def deduplicate_valid_lines(parsed_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Apply ``deduplicate_by_key`` to the valid lines."""
    return deduplicate_by_key(parsed_df.filter(col("reason").isNull()), spec)


def get_conflicting_lines(
    parsed_df: DataFrame, deduplicated_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return ``file_name, line_no, reason`` for valid lines with a primary key conflict."""
    valid_df = parsed_df.filter(col("reason").isNull()).select(
        *_LINE_ID_COLUMNS, spec.key, "salt"
    )
    conflicts_df = join_salted(
        valid_df, get_conflicting_keys(deduplicated_df, spec), spec.key
    )
    return conflicts_df.select(*_LINE_ID_COLUMNS, col("key_reason").alias("reason"))


def get_rejected_lines(
    lines_df: DataFrame, parsed_df: DataFrame, conflicts_df: DataFrame
) -> DataFrame:
    """Return malformed, invalid and conflicting lines with their location and rejection reason.

    ``conflicts_df`` is the output of ``get_conflicting_lines``. Its raw text is looked up in
    ``lines_df``, which is prefiltered before the join.
    """
    columns = (*_LINE_ID_COLUMNS, "raw_line", "reason")
    candidates_df, _ = split_by_candidate_keys(
        lines_df, conflicts_df, *_LINE_ID_COLUMNS
    )
    conflicting_lines_df = candidates_df.join(conflicts_df, list(_LINE_ID_COLUMNS))
    return (
        parsed_df.filter(col("reason") != HEADER)
        .select(*columns)
        .union(conflicting_lines_df[columns])
    )


def audit_lines(parsed_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Count each file's lines by load outcome. Every line has exactly one outcome."""
    classified_df = mark_rejected_keys(
        parsed_df,
        get_conflicting_keys(deduplicate_valid_lines(parsed_df, spec), spec),
        spec,
    )
    reason = col("reason")
    in_conflict = reason.endswith(PRIMARY_KEY)
    return classified_df.groupBy("file_name").agg(
        count("*").alias("total_lines"),
        count_if(reason == HEADER).alias("header_lines"),
        count_if(reason == MALFORMED).alias("malformed_lines"),
        count_if(~reason.isin(HEADER, MALFORMED) & ~in_conflict).alias("invalid_lines"),
        count_if(in_conflict).alias("conflict_lines"),
        count_if(reason.isNull()).alias("accepted_lines"),
    )


def _fields() -> Column:
    """Split ``raw_line`` into fields, nulling empty ones. Return null if the quoting is invalid."""
    line = col("raw_line")
    has_valid_quoting = line.rlike(
        rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"
    )
    unquoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(_FIELD_CONTENT_PATTERN), 1
    )
    fields = when(~line.contains('"'), split(line, ",")).when(
        has_valid_quoting, unquoted_fields
    )
    # Applying this step per column would make the generated code too large to JIT-compile.
    return transform(
        fields, lambda text: when(text != "", replace(text, lit('""'), lit('"')))
    )


def _build_format_rules(spec: TableSpec) -> list[Rule]:
    return [
        Rule(
            field.name,
            "format",
            rf"{field.name} IS NOT NULL AND ({field.name} NOT RLIKE r'\A{_get_format_pattern(field)}\z'"
            f" OR try_cast({field.name} AS {field.sql_type}) IS NULL)",
        )
        for field in spec.fields
        if not isinstance(field.data_type, StringType)
    ]


def _get_format_pattern(field: Field) -> str:
    """Return the regex that a field's values must match. A cast alone would be too permissive."""
    match field.data_type:
        case DecimalType(precision=precision, scale=scale):
            return f"-?[0-9]{{1,{precision - scale}}}(?:[.][0-9]{{1,{scale}}})?"
        case IntegralType():
            return "-?[0-9]+"
        case DateType():
            return "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    raise TypeError(f"no CSV spelling is defined for {field.name} {field.data_type}")
