"""The ordinal regression model recovers known parameters and generalizes to held-out documents."""

import numpy as np
from pyspark.sql.functions import avg, col

from civiclake.llm.jobs import (
    CLEAN,
    JUNK,
    TOXIC,
    labels_to_grades,
    quality_grades,
    read_table,
)
from civiclake.llm.ordinal import (
    SparseFeatures,
    OrdinalModel,
    fit_cumulative_link,
    fit_with_validation,
)
from civiclake.llm.quality import grade_documents, train_grader
from tests.llm.support import collect_by_doc_id, documents, generate_text
from tests.support import create_df, read_source_rows


def test_fit_recovers_true_weights_and_thresholds(tmp_path):
    rng = np.random.default_rng(1)
    weights = np.array([2.0, -1.5, 1.0])
    thresholds = np.array([-2.0, 0.5, 1.0, 3.0])
    values = rng.normal(size=(20_000, 3))
    ratings = 1.0 + np.searchsorted(
        thresholds, values @ weights + rng.logistic(size=len(values))
    )
    features = SparseFeatures(
        np.arange(len(values) + 1) * 3,
        np.tile(np.arange(3), len(values)),
        values.ravel(),
    )

    fit_cumulative_link([features], ratings, 3).save(tmp_path / "model.npz")
    model = OrdinalModel.load(tmp_path / "model.npz")
    assert list(model.grades) == [1, 2, 3, 4, 5]
    assert np.allclose(model.weights, weights, atol=0.1) and np.allclose(
        model.thresholds, thresholds, atol=0.1
    )
    assert (np.diff(model.tails(features), axis=1) <= 0).all()


def test_fit_maximizes_dense_likelihood_and_feature_limit_is_optional():
    rng = np.random.default_rng(3)
    values = rng.normal(size=(400, 4))
    ratings = np.digitize(values @ [1, -1, 0.5, 2] + rng.logistic(size=400), [-1, 1])
    features = SparseFeatures(
        np.arange(401) * 4, np.tile(np.arange(4), 400), values.ravel()
    )

    def log_likelihood(params: np.ndarray) -> float:
        cumulative_probs = 1 / (
            1 + np.exp((values @ params[:4])[:, None] - [-np.inf, *params[4:], np.inf])
        )
        return np.log(np.diff(cumulative_probs)[np.arange(400), ratings]).sum()

    model = fit_cumulative_link([features], ratings, 4, penalty=0, max_features=None)
    fitted_params = np.concatenate((model.weights, model.thresholds))
    assert all(
        log_likelihood(fitted_params + perturbation) < log_likelihood(fitted_params)
        for perturbation in rng.normal(size=(200, 6)) / 10
    )
    assert (
        np.count_nonzero(
            fit_cumulative_link([features], ratings, 4, max_features=2).weights
        )
        == 2
    )


def test_validation_selects_stronger_regularization_for_noisy_ratings():
    rng = np.random.default_rng(2)
    values = rng.normal(size=(5, 100, 60)) / 100
    batches = [
        SparseFeatures(
            np.arange(101) * 60, np.tile(np.arange(60), 100), batch_values.ravel()
        )
        for batch_values in values
    ]
    consistent_ratings = np.digitize(values[..., 0].ravel(), [-0.005, 0.005])
    noisy_ratings = rng.integers(3, size=500)
    for ratings, penalty in ((consistent_ratings, 1e-4), (noisy_ratings, 1.0)):
        best_model = fit_with_validation(batches, ratings, 60, penalties=(1e-4, 1.0))
        assert np.array_equal(
            best_model.weights,
            fit_cumulative_link(batches, ratings, 60, penalty).weights,
        )


def test_toxic_label_overrides_quality_flag(spark):
    flag_pairs = [
        (1, 0),
        (0, 0),
        (1, 1),
        (0, 1),
        (None, 1),
        (0, None),
        (1, None),
        (None, 0),
    ]
    labels_df = create_df(
        spark,
        "doc_id bigint, quality int, toxic int",
        [(doc_id, *flags) for doc_id, flags in enumerate(flag_pairs)],
    )
    assert collect_by_doc_id(labels_to_grades(labels_df), "grade") == [
        CLEAN,
        JUNK,
        TOXIC,
        TOXIC,
        TOXIC,
        JUNK,
        None,
        None,
    ]


def test_held_out_documents_are_graded_accurately(spark, large_dir):
    docs = read_table(spark, large_dir, "documents")
    ratings_df = labels_to_grades(read_table(spark, large_dir, "labels"))
    model = train_grader(docs, ratings_df.filter("doc_id % 4 != 0"))
    graded_df = grade_documents(
        docs.join(ratings_df.filter("doc_id % 4 = 0"), "doc_id"), model, CLEAN
    )
    means_df = (
        graded_df.groupBy("grade")
        .agg(avg(col("kept").cast("int")), avg("expected_grade"))
        .orderBy("grade")
    )
    _, keep_rates, mean_grades = zip(*means_df.collect())
    assert (
        keep_rates[CLEAN] > 0.99
        and keep_rates[JUNK] < 0.02
        and keep_rates[TOXIC] < 0.05
    )
    assert mean_grades[TOXIC] < 0.5 < mean_grades[JUNK] < 1.5 < mean_grades[CLEAN]


def test_training_respects_size_limits_and_handles_empty_ratings(spark):
    docs = documents(spark, [generate_text(seed, 20) for seed in range(40)])
    ratings_df = create_df(
        spark, "doc_id bigint, grade int", [(doc_id, doc_id) for doc_id in range(40)]
    )
    assert len(train_grader(docs, ratings_df, max_examples=5).grades) == 5
    assert len(train_grader(docs, ratings_df, max_entries=70).grades) == 3
    untrained_model = train_grader(docs, ratings_df.limit(0), default_grade=3)
    assert set(
        collect_by_doc_id(
            grade_documents(docs, untrained_model, min_grade=3), "tail_probability"
        )
    ) == {1}
    assert set(
        collect_by_doc_id(
            grade_documents(docs, untrained_model, min_grade=4), "tail_probability"
        )
    ) == {0}
    assert set(
        collect_by_doc_id(
            grade_documents(docs, untrained_model, min_grade=3, min_probability=1),
            "kept",
        )
    ) == {True}


def test_job_grades_every_document_deterministically(spark, tiny_dir):
    graded = collect_by_doc_id(quality_grades(spark, tiny_dir))
    assert len(graded) == len(read_source_rows(tiny_dir, "documents"))
    assert graded == collect_by_doc_id(quality_grades(spark, tiny_dir))
