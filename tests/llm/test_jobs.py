"""Check the jobs on sample data against reference SQL, reference Python or held-out labels."""

import hashlib
import zlib

import pandas as pd
import pytest

from revtally.llm import cli, jobs
from revtally.llm.definitions import load_sql_definition
from tests.comparing import connect_duckdb
from tests.llm.test_pii import PATTERNS, find_validated_spans
from tests.llm.test_simhash import fingerprint, find_near_duplicate_clusters


@pytest.fixture(scope="module")
def with_documents(spark, medium_data):
    documents = pd.read_parquet(f"{medium_data}/documents.parquet")

    def run_job(job) -> pd.DataFrame:
        result = job(spark, medium_data).toArrow().to_pandas()
        assert sorted(result["doc_id"]) == sorted(documents["doc_id"])
        return result.merge(documents, on="doc_id")

    return run_job


def assign_folds(result: pd.DataFrame, num_folds: int) -> pd.Series:
    return result["doc_id"].map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % num_folds
    )


@pytest.mark.parametrize(
    "job", [jobs.substring_dedup, jobs.decontamination, jobs.exact_dedup]
)
def test_job_matches_reference_sql(spark, medium_data, job):
    with connect_duckdb(medium_data) as connection:
        expected = (
            connection.sql(load_sql_definition(job.__name__))
            .to_arrow_table()
            .sort_by("doc_id")
        )
    actual = job(spark, medium_data).toArrow().sort_by("doc_id")
    assert actual.schema.types == expected.schema.types
    assert actual.to_pylist() == expected.to_pylist()


def test_personal_data_reports_validated_spans_and_ignores_plain_prose(with_documents):
    for row in with_documents(jobs.personal_data).to_dict("records"):
        spans = find_validated_spans(row["text"])
        labels = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"] == hashlib.sha256(",".join(labels).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in PATTERNS
        )
        assert [label for label in row["spans"].split(",") if label in labels] == labels
        assert any(map(str.isdigit, row["text"])) or row["spans"] == ""


def test_simhash_dedup_matches_brute_force(with_documents):
    result = with_documents(jobs.simhash_dedup)
    fingerprints = [fingerprint(text) for text in result["text"]]
    clusters = find_near_duplicate_clusters(set(fingerprints), 4)
    min_doc_ids = result.groupby([min(clusters[value]) for value in fingerprints])[
        "doc_id"
    ].transform("min")
    assert list(result["fingerprint"]) == [
        f"{value % 2**64:016x}" for value in fingerprints
    ]
    assert list(result["component_id"]) == list(min_doc_ids)


def test_language_id_is_accurate_on_held_out_documents(with_documents):
    result = with_documents(jobs.language_id)
    assert result["held_out"].equals(assign_folds(result, 5) == 0)
    assert result.query("held_out").eval("lang_pred == lang").mean() > 0.98


def test_quality_scores_predict_held_out_labels(with_documents, medium_data):
    result = with_documents(jobs.quality_scores)
    assert result["held_out"].equals(assign_folds(result, 3) == 1)
    test_set = result.query("held_out").merge(
        pd.read_parquet(f"{medium_data}/labels.parquet")
    )
    assert (
        test_set.eval("predicted == quality").groupby(test_set["quality"]).mean().min()
        > 0.9
    )


def test_segmentations_round_trip_for_every_document(with_documents):
    assert with_documents(jobs.sampled_segmentations)["round_trip"].all()


def test_cli_writes_result_to_parquet(spark, small_data, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    cli.main(["decontamination", "--data", small_data, "--out", str(tmp_path / "out")])
    assert "contaminated" in pd.read_parquet(tmp_path / "out")
