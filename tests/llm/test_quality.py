"""Tests for document quality ranking, covering held-out accuracy and small hand-built cases."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import queries
from marketlens.llm.quality import QualityRanking, find_best_cutoff, fit_bradley_terry
from marketlens.llm.text_features import describe
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    low_quality_text,
    edge_case_documents,
    prose,
    read_parquet_rows,
    table,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"
MIXED_QUALITY_DOCS = [
    (doc_id, prose(doc_id) if doc_id % 4 else low_quality_text(doc_id), "a")
    for doc_id in range(100, 180)
]
LABEL_ROWS = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(100, 150)]


def test_bradley_terry_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(1)
    true_weights = np.array([1.5, -0.02, 0.0])
    differences = rng.normal(size=(40_000, 3)) * [1, 50, 0]
    first_wins = rng.random(len(differences)) < 1 / (
        1 + np.exp(-differences @ true_weights)
    )
    fitted_weights = fit_bradley_terry(
        np.where(first_wins[:, None], differences, -differences), penalty=1e-6
    )
    assert fitted_weights == pytest.approx(true_weights, rel=0.05)


def test_cutoff_minimizes_errors_and_breaks_ties_by_widest_gap():
    strengths = np.array([-9, -8, -7, 3, 4, 5])
    assert (
        find_best_cutoff(
            strengths,
            good=np.array([0, 0, 0, 0, 2, 3]),
            bad=np.array([2, 0, 0, 0, 0, 1]),
        )
        == 3
    )
    assert find_best_cutoff(strengths, good=np.zeros(6, int), bad=np.ones(6, int)) == 0


def test_empty_text_has_all_zero_features():
    assert set(describe(b"")) == {0.0}


def test_held_out_accuracy_is_at_least_90_percent_per_class(spark, medium_shop):
    labels = dict(read_parquet_rows(medium_shop, "labels", "doc_id", "quality"))
    scored = queries.quality_scores(spark, medium_shop).collect()
    assert len(scored) == len(read_parquet_rows(medium_shop, "documents", "doc_id"))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in scored
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean(is_correct) >= 0.9


def test_held_out_labels_do_not_leak_into_scores(spark, small_shop, tmp_path):
    queries.read_table(spark, small_shop, "documents").repartition(5).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped = F.expr("if(crc32(string(doc_id)) % 3 = 1, 1 - quality, quality)")
    labels = queries.read_table(spark, small_shop, "labels").withColumn(
        "quality", flipped
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    assert collect_sorted_rows(
        queries.quality_scores(spark, str(tmp_path))
    ) == collect_sorted_rows(queries.quality_scores(spark, small_shop))


def test_handles_edge_case_rows_and_labels(spark):
    docs = with_conflicting_columns(
        table(spark, MIXED_QUALITY_DOCS + edge_case_documents())
    )
    labels = table(
        spark,
        [
            *LABEL_ROWS,
            *LABEL_ROWS[:9],
            (None, 0),
            (150, None),
            (151, 7),
            (999, 0),
            (100, 1),
        ],
        LABEL_SCHEMA,
    )
    ranking = QualityRanking(docs, labels=labels, max_pairs=200)
    scores = ranking.scores().collect()
    kept_df = ranking.survivors()
    assert len(scores) == docs.count() and all(0 <= row.score <= 1 for row in scores)
    assert kept_df.columns == docs.columns
    kept_ids = [doc_id for (doc_id,) in collect_sorted_rows(kept_df, "doc_id")]
    assert len(kept_ids) == sum(row.kept for row in scores) and kept_ids.count(1) == 2
    assert [doc_id for doc_id in kept_ids if doc_id and doc_id >= 100] == [
        row[0] for row in MIXED_QUALITY_DOCS if row[0] % 4
    ]


def test_preference_ranking_keeps_ties_at_quantile_cutoff(spark):
    docs = table(spark, [(doc_id, "x" * min(doc_id, 7), None) for doc_id in range(10)])
    preferences = table(
        spark, [(5, 1), (4, 3), (7, 2), (99, 1), (None, 2)], "winner long, loser long"
    )

    def get_kept_ids(reject_share: float) -> list[int]:
        ranking = QualityRanking(
            docs,
            preferences=preferences,
            reject_share=reject_share,
            features=lambda t: F.array(F.length(t)),
        )
        return [
            doc_id for (doc_id,) in collect_sorted_rows(ranking.survivors(), "doc_id")
        ]

    assert get_kept_ids(0.3) == [3, 4, 5, 6, 7, 8, 9]
    assert get_kept_ids(0.9) == [7, 8, 9]


@pytest.mark.parametrize(
    ("docs", "marks"),
    [([], LABEL_ROWS), (MIXED_QUALITY_DOCS, []), (MIXED_QUALITY_DOCS, [(100, 0)])],
)
def test_keeps_all_documents_without_training_pairs(spark, docs, marks):
    ranking = QualityRanking(
        table(spark, docs), labels=table(spark, marks, LABEL_SCHEMA)
    )
    assert (
        ranking.survivors().count()
        == ranking.scores().filter("score >= 0.5").count()
        == len(docs)
    )
