"""Validation of declared table constraints, which Spark's readers and writers don't enforce."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    inline,
    lit,
    struct,
)

from revtally.operators.hot_keys import join_salted, collect_salts
from revtally.schemas import Field, TableSpec

NOT_NULL = "not_null"
MAX_LENGTH = "max_length"
PRIMARY_KEY = "primary_key"


class ConstraintError(ValueError):
    """Raised when a strict load finds constraint violations. No data is written."""


class Rule(NamedTuple):
    """A single-column constraint. ``broken`` is a SQL predicate that matches violating rows."""

    column: str
    name: str
    broken: str

    @property
    def reason(self) -> str:
        return f"{self.column}: {self.name}"


def build_row_rules(fields: Iterable[Field]) -> list[Rule]:
    """Build the row-level not-null and max-length rules for ``fields``."""
    rules = []
    for field in fields:
        if field.required:
            rules.append(Rule(field.name, NOT_NULL, f"{field.name} IS NULL"))
        if field.max_length is not None:
            rules.append(
                Rule(
                    field.name, MAX_LENGTH, f"length({field.name}) > {field.max_length}"
                )
            )
    return rules


def first_violation(rules: Iterable[Rule]) -> Column:
    """Return the first rule a row violates as 'column: rule', or null if the row is valid."""
    when_clauses = " ".join(
        f"WHEN {rule.broken} THEN '{rule.reason}'" for rule in rules
    )
    return expr(f"CASE {when_clauses} END")


def count_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return ``column_name, rule, violations`` for each violated rule of ``spec``.

    A row counts toward every rule it violates. Primary key violations are the number of rows
    beyond the first for each key.
    """
    count_exprs = ", ".join(
        f"named_struct('column_name', '{rule.column}', 'rule', '{rule.name}',"
        f" 'violations', count_if({rule.broken}))"
        for rule in build_row_rules(spec.fields)
    )
    row_violations_df = df.agg(expr(f"array({count_exprs}) AS counts")).select(
        inline("counts")
    )
    key_violations_df = df.agg(
        lit(spec.key).alias("column_name"),
        lit(PRIMARY_KEY).alias("rule"),
        (count(spec.key) - count_distinct(spec.key)).alias("violations"),
    )
    return row_violations_df.unionByName(key_violations_df).filter(
        col("violations") > 0
    )


def deduplicate_by_key(valid_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Deduplicate salted rows by primary key and flag keys whose rows differ.

    Returns the key, the non-key columns as the ``rest`` struct, ``in_conflict`` and ``salts``. A
    key's rows are identical if and only if their min equals their max, so partial aggregation
    collapses any number of duplicates before the shuffle.
    """
    payload = struct(*(name for name in spec.columns if name != spec.key))
    return valid_df.groupBy(spec.key).agg(
        F.min(payload).alias("rest"),
        (F.min(payload) != F.max(payload)).alias("in_conflict"),
        collect_salts(),
    )


def get_non_conflicting_rows(deduplicated_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the non-conflicting rows from ``deduplicate_by_key``, in the table's schema."""
    return (
        deduplicated_df.filter(~col("in_conflict"))
        .select(spec.key, "rest.*")
        .select(*spec.columns)
    )


def get_conflicting_keys(deduplicated_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the conflicting keys from ``deduplicate_by_key``, for ``mark_rejected_keys``."""
    reason = lit(f"{spec.key}: {PRIMARY_KEY}")
    return deduplicated_df.filter("in_conflict").select(
        spec.key, "salts", reason.alias("key_reason")
    )


def mark_rejected_keys(
    salted_df: DataFrame, rejected_keys_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Fill each salted row's null ``reason`` with the ``key_reason`` of its key, if any."""
    joined_df = join_salted(salted_df, rejected_keys_df, spec.key, "left")
    return joined_df.withColumn("reason", coalesce("reason", "key_reason")).drop(
        "key_reason"
    )


def require_no_violations(violations_df: DataFrame, message: str) -> None:
    """Raise ``ConstraintError`` with an example row if ``violations_df`` is not empty."""
    example = violations_df.first()
    if example is not None:
        raise ConstraintError(f"{message}, for example {example.asDict()}")
