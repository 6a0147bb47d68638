"""Tests for quality scoring. The low-quality examples are deliberately corrupted texts."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from revtally.llm.quality import (
    STATISTIC_NAMES,
    compute_document_statistics,
    fit_quality_model,
    score_quality,
)
from revtally.sources.inputs import create_small_dataframe
from tests.llm.building import (
    EDGE_CASE_DOCUMENTS,
    collect_and_check_columns,
    make_corpus,
    generate_text,
    with_conflicting_columns,
)

TEXT_CORRUPTIONS = (
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " | "),
    lambda text: f"{text.split()[0]} " * 80,
)


def make_labelled_texts(seeds: range) -> list[tuple[str, int]]:
    clean_texts = [generate_text(seed, 20 + 7 * seed % 200) for seed in seeds]
    corrupted_texts = [
        TEXT_CORRUPTIONS[n % 3](text) for n, text in enumerate(clean_texts)
    ]
    return [(text, 1) for text in clean_texts] + [(text, 0) for text in corrupted_texts]


def fitted(spark, rows: list):
    labelled_df = with_conflicting_columns(
        create_small_dataframe(spark, rows, "text string, quality int")
    )
    return fit_quality_model(
        labelled_df.withColumn("statistics", compute_document_statistics(col("text")))
    )


def test_computes_statistics_for_short_text(spark):
    (values,) = (
        spark.range(1)
        .select(compute_document_statistics(lit("Ab ab ab, 12 #\nab ab")))
        .first()
    )
    stats_by_name = dict(zip(STATISTIC_NAMES, values, strict=True))
    assert math.exp(stats_by_name.pop("words")) == pytest.approx(7 + 20)
    assert math.exp(stats_by_name.pop("word_length")) == pytest.approx((14 + 100) / 27)
    ratios = [math.sin(value) ** 2 for value in stats_by_name.values()]
    assert ratios[:4] == pytest.approx([1 / 114, 2 / 114, 1 / 114, 1 / 114])
    assert ratios[4:] == pytest.approx([1 / 28, 2 / 27, 1 / 27, 3 / 27])


def test_scores_match_regularized_gaussian_posterior(spark):
    rng = np.random.default_rng(0)
    labels = np.arange(90) % 3 > 0
    points = (
        rng.normal(size=(90, len(STATISTIC_NAMES))) * np.where(labels, 1, 1.5)[:, None]
    )
    rows = [
        (point.tolist(), int(label))
        for point, label in zip(points, labels, strict=True)
    ]
    invalid_rows = [(rows[0][0], None), (rows[0][0], 7), (None, 1)]
    schema = "statistics array<double>, quality int"
    model = fit_quality_model(
        create_small_dataframe(spark, rows + invalid_rows, schema),
        pooling=0.3,
        shrinkage=0.2,
    )

    points_by_class = [points[~labels], points[labels]]
    pooled_covariance = sum(
        len(class_points) * np.cov(class_points.T, bias=True)
        for class_points in points_by_class
    ) / len(points)
    densities = []
    for class_points in points_by_class:
        covariance = 0.8 * (
            0.7 * np.cov(class_points.T, bias=True) + 0.3 * pooled_covariance
        )
        covariance += 0.2 * np.diag(pooled_covariance.diagonal())
        centered = points - class_points.mean(0)
        squared_distances = (centered @ np.linalg.inv(covariance) * centered).sum(1)
        densities.append(
            (len(class_points) + 1)
            * np.exp(-squared_distances / 2)
            / np.linalg.det(covariance) ** 0.5
        )
    scores = (
        create_small_dataframe(spark, rows, schema)
        .select(model.score(col("statistics")))
        .collect()
    )
    assert [score for (score,) in scores] == pytest.approx(
        densities[1] / sum(densities)
    )


def test_classifies_held_out_texts_and_scores_edge_cases(spark):
    model = fitted(spark, make_labelled_texts(range(60)))
    held_out = dict(make_labelled_texts(range(60, 90)))
    docs_df = with_conflicting_columns(
        make_corpus(spark, [*enumerate(held_out), *EDGE_CASE_DOCUMENTS]), "score"
    )
    rows = collect_and_check_columns(score_quality(docs_df, model))
    assert len(rows) == len(held_out) + len(EDGE_CASE_DOCUMENTS)
    assert all(0 <= row["score"] <= 1 for row in rows)
    scores = {row["text"]: row["score"] for row in rows}
    assert scores[None] == scores[""]
    assert {text: int(scores[text] >= 0.5) for text in held_out} == held_out


@pytest.mark.parametrize(("rows", "score"), [([], 0.5), ([("a", 1), ("b c", 1)], 0.75)])
def test_score_falls_back_to_prior_when_a_class_is_missing(spark, rows, score):
    model = fitted(spark, rows)
    (row,) = collect_and_check_columns(
        score_quality(make_corpus(spark, [(1, "any text")]), model)
    )
    assert row["score"] == pytest.approx(score)
    assert collect_and_check_columns(score_quality(make_corpus(spark, []), model)) == []
