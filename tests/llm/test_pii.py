"""Tests for PII detection. All addresses, numbers, accounts and credentials are synthetic."""

import re
from random import Random

from pyspark.sql.functions import col

from revtally.llm.pii import BootstrapConfig, detect_pii, redact
from revtally.sources.inputs import create_small_dataframe
from tests.llm.building import (
    EDGE_CASE_DOCUMENTS,
    collect_and_check_columns,
    make_corpus,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        checksum = sum(digits[-1::-2]) + sum(
            sum(divmod(2 * d, 10)) for d in digits[-2::-2]
        )
        return 13 <= len(digits) <= 19 and checksum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def find_validated_spans(text: str | None) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]


def collect_unvalidated_pii(df) -> set[tuple[str, str]]:
    return {
        (span["kind"], row["text"][span["start"] : span["end"]])
        for row in collect_and_check_columns(df)
        for span in row["pii_spans"]
        if not span["checked"]
    }


def test_validated_spans_match_reference_regexes(spark):
    rng = Random(2)
    fragments = [
        "a@b.example",
        "@",
        ".",
        "-",
        " ",
        "+",
        "_x",
        "😀",
        "10.0.0.1",
        "256",
        "007",
        "(",
        "\n",
    ]
    fragments += [
        "4111 1111 1111 1111",
        "4111-1111-1111-1112",
        "+1 (202) 555-0100",
        "4222222222222",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(0, 14)))) for n in range(1500)
    ]
    result_rows = collect_and_check_columns(
        detect_pii(make_corpus(spark, rows), bootstrap=BootstrapConfig(iterations=1))
    )
    for row in result_rows:
        spans = [
            (s["kind"], s["start"], s["end"]) for s in row["pii_spans"] if s["checked"]
        ]
        assert sorted(spans) == sorted(find_validated_spans(row["text"])), row["text"]
    assert {span["kind"] for row in result_rows for span in row["pii_spans"]} >= set(
        PATTERNS
    )


def test_handles_edge_cases_and_long_repetitive_texts(spark):
    repetitive_texts = [
        "7" * 200_000,
        "1 " * 100_000,
        "a" * 200_000 + "@",
        "a@b" + ".c" * 100_000,
    ]
    duplicate_rows = [(doc_id, "to a@b.example") for doc_id in (5, 5, None)] + [
        (5, "x a@b.example")
    ]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *enumerate(repetitive_texts),
        *duplicate_rows,
        (6, "10.0.0.1, " * 20_000),
    ]
    result_rows = collect_and_check_columns(detect_pii(make_corpus(spark, rows)))
    assert len(result_rows) == len(rows)
    summary = [
        (len(s), s[-1]["start"], s[-1]["end"])
        for row in result_rows
        if (s := row["pii_spans"])
    ]
    expected_emails = [(1, 0, 200_003), (1, 2, 13), *[(1, 3, 14)] * 3]
    assert sorted(summary) == [*expected_emails, (20_000, 199_990, 199_998)]


def test_bootstrap_learns_one_more_pattern_per_iteration_and_ignores_ordinary_numbers(
    spark,
):
    local_numbers = [f"202-555-01{n:02d}" for n in range(6)]
    texts = [f"Ring +1 202 555 01{n}" for n in range(10, 30)]
    texts += [f"ring {number}" for number in local_numbers]
    texts += [f"mobile: {number}" for number in [*local_numbers, "555 0199"]]
    texts += [f"invoice {n}" for n in range(100_000, 100_060)] + [
        "invoice +1 202 555 0110"
    ] * 50
    docs_df = make_corpus(spark, enumerate(texts))
    first_iteration_pii = {("phone", number) for number in local_numbers}
    assert (
        collect_unvalidated_pii(
            detect_pii(docs_df, bootstrap=BootstrapConfig(iterations=1))
        )
        == first_iteration_pii
    )
    assert collect_unvalidated_pii(detect_pii(docs_df)) == first_iteration_pii | {
        ("phone", "555 0199")
    }


def test_custom_seeds_bootstrap_new_pii_kind(spark):
    accounts = [f"AC-{n}-X" for n in range(5000, 5010)]
    seed_rows = [
        *(("account", value) for value in accounts[:5]),
        (None, "PO-1234"),
        ("order", None),
    ]
    seeds_df = create_small_dataframe(spark, seed_rows, "kind string, value string")
    docs_df = make_corpus(
        spark, enumerate([*(f"member {value}." for value in accounts), "see PO-1234"])
    )
    result_df = detect_pii(
        docs_df, seeds=seeds_df, bootstrap=BootstrapConfig(iterations=1)
    )
    assert collect_unvalidated_pii(result_df) == {
        ("account", value) for value in accounts
    }


def test_redacts_overlapping_spans_once_without_python_udfs(spark, capsys):
    texts = ["é a@b.example, +4222222222222!", "clean", None]
    detected_df = detect_pii(
        make_corpus(spark, enumerate(texts)), bootstrap=BootstrapConfig(iterations=0)
    )
    redacted_df = detected_df.orderBy("doc_id").select(
        redact(col("text"), col("pii_spans"))
    )
    assert [text for (text,) in redacted_df.collect()] == [
        "é <email>, <phone>!",
        "clean",
        None,
    ]
    redacted_df.explain()
    assert not re.findall("Python|Arrow|Pandas", capsys.readouterr().out)


def test_values_after_cue_words_seed_new_patterns(spark):
    keys = [f"k{n}z" for n in range(7000, 7008)]
    texts = [f'API_KEY = "{key}"' for key in keys[:6]] + [
        f"Bearer {key}" for key in keys
    ]
    docs_df = make_corpus(
        spark, enumerate([*texts, "a token gesture in 2024", "order 123456"])
    )
    detected_df = detect_pii(docs_df, bootstrap=BootstrapConfig(iterations=1))
    assert collect_unvalidated_pii(detected_df) == {("secret", key) for key in keys}
    assert not collect_unvalidated_pii(
        detect_pii(docs_df, bootstrap=BootstrapConfig(iterations=1, cues={}))
    )


def redact_sequentially(text: str, spans: list[tuple[int, int, str]]) -> str:
    pieces, cursor = [], 0
    for start, end, kind in spans:
        if start >= cursor:
            pieces.append(f"{text[cursor:start]}<{kind}>")
        cursor = max(cursor, end)
    return "".join(pieces) + text[cursor:]


def test_redact_handles_nested_adjacent_and_many_spans(spark):
    rng = Random(3)
    many_spans = [(9 * n + 3, 9 * n + 8, "x") for n in range(200_000)]
    cases = [("", []), ("é😀 12345 " * len(many_spans), many_spans)]
    for _ in range(300):
        starts = sorted(rng.choices(range(20), k=rng.randint(0, 6)))
        spans = [
            (start, start + rng.randint(1, 8), f"k{n}")
            for n, start in enumerate(starts)
        ]
        cases.append(("".join(rng.choices("a é😀\0\ufeff", k=28)), spans))
    schema = "text string, spans array<struct<start: long, end: long, kind: string>>, wanted string"
    cases_df = create_small_dataframe(
        spark, [(*case, redact_sequentially(*case)) for case in cases], schema
    )
    matches_expected = redact(col("text"), col("spans")).eqNullSafe(col("wanted"))
    assert cases_df.where(~matches_expected).count() == 0


def test_empty_corpus_returns_no_rows(spark):
    assert collect_and_check_columns(detect_pii(make_corpus(spark, []))) == []
