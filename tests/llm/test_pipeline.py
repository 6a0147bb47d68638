from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

import corpus_pipeline
from tests.llm.building import (
    EDGE_CASE_DOCUMENTS,
    to_sorted_tuples,
    collect_and_check_columns,
    make_corpus,
    generate_text,
    with_conflicting_columns,
)

QUESTION = generate_text(50, 30)
RESULT_COLUMNS = (
    "score",
    "lang_pred",
    "kept",
    "keep_id",
    "fingerprint",
    "contaminated",
    "n_words",
)

# IDs of the edge-case documents that each stage should retain.
EXPECTED_EDGE_CASE_IDS = {
    "language_id": [-906, 904, 904, 905, 905, 907, 908, 909, None],
    "exact_dedup": [-906, 903, 904, 905, 905, 907, 908, 909],
    "simhash_dedup": [-906, 901, 904, 905, 905, 907, 909],
    "decontamination": [doc_id for doc_id, _ in EDGE_CASE_DOCUMENTS],
    "sentencepiece": [doc_id for doc_id, _ in EDGE_CASE_DOCUMENTS],
}


@pytest.fixture
def data(tmp_path) -> str:
    texts = {
        1: generate_text(1, 2000),
        2: generate_text(1, 2000) + " edited",
        3: generate_text(3, 100),
        4: generate_text(3, 100) + "\n",
        5: f"{generate_text(5, 100)} {QUESTION.upper()}",
        6: f"{generate_text(6, 2000)} {QUESTION}",
        7: "1234 5678",
        8: generate_text(8, 300, "αβγδεζηθ"),
        9: "Kalo.",
    }
    languages = [None if doc_id == 8 else "ka" for doc_id in texts]
    documents = {"doc_id": list(texts), "text": list(texts.values()), "lang": languages}
    pq.write_table(pa.table(documents), tmp_path / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [0], "text": [QUESTION]}), tmp_path / "benchmark.parquet"
    )
    return str(tmp_path)


def test_pipeline_applies_all_stages_and_cleans_up_intermediate_tables(spark, data):
    result_df = corpus_pipeline.run(spark, data)
    assert result_df.columns == ["doc_id", "lang", "segmentations", "round_trip"]
    assert sorted(row.doc_id for row in result_df.filter("round_trip").collect()) == [
        1,
        4,
        6,
        9,
    ]
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("scratch-*"))


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_conflicting_columns_and_empty_input(
    spark, data, name, stage
):
    docs_df = with_conflicting_columns(
        make_corpus(spark, EDGE_CASE_DOCUMENTS), *RESULT_COLUMNS
    )
    docs_df = docs_df.withColumn("lang", when(col("doc_id") > 0, "ka"))
    result_df = stage(spark, docs_df, data)
    rows = collect_and_check_columns(result_df)
    assert sorted((row["doc_id"] for row in rows), key=str) == sorted(
        EXPECTED_EDGE_CASE_IDS[name], key=str
    )
    assert set(to_sorted_tuples(rows, *RESULT_COLUMNS)) == {
        ("own",) * len(RESULT_COLUMNS)
    }
    assert stage is corpus_pipeline.encode or result_df.dtypes == docs_df.dtypes
    empty_result_df = stage(spark, docs_df.limit(0), data)
    assert empty_result_df.dtypes == result_df.dtypes and empty_result_df.isEmpty()
