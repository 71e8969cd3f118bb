"""Tests that approximate counts stay within their error bounds and models are accurate on held-out data."""

import math

import numpy as np
import pandas as pd
import pytest
from civiclake.models.development import (
    PEER_CENTRES,
    PEER_SCALING,
    cluster_municipalities,
    estimate_idhm,
)
from civiclake.models.works import predict_stalled_works
from civiclake.plans.amendments import approx_amendment_reach
from tests.support import (
    assert_same_rows,
    collect_dicts,
    run_sql,
    read_source_rows,
    collect_tuples,
)


@pytest.mark.parametrize("folder", ["large_dir", "rough_dir"])
def test_approx_distinct_counts_are_within_five_percent(spark, request, folder):
    folder = request.getfixturevalue(folder)
    query = """
        SELECT grouping(ano_loa, codigo_uf, tipo_emenda), ano_loa, codigo_uf, tipo_emenda, count(*),
            count(DISTINCT beneficiario_cnpj), count(DISTINCT codigo_ibge), count(DISTINCT id_parlamentar)
        FROM emendas GROUP BY CUBE (ano_loa, codigo_uf, tipo_emenda)"""
    exact = {
        row[:5]: row[5:]
        for row in (tuple(row.values()) for row in run_sql(query, folder))
    }
    estimated = {
        row[:5]: row[5:]
        for row in collect_tuples(approx_amendment_reach(spark, folder))
    }
    assert estimated.keys() == exact.keys()
    for group, counts in exact.items():
        assert all(
            abs(estimate - count) <= (count and max(3, 0.05 * count))
            for estimate, count in zip(estimated[group], counts)
        )


def area_under_roc(predictions: pd.DataFrame) -> float:
    labels = predictions.iloc[:, 0].astype(bool)
    ranks = predictions.iloc[:, 1].rank()
    return (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_stalled_works_model_meets_minimum_auc(spark, large_dir):
    predictions = (
        predict_stalled_works(spark, large_dir).select("paralisada", "risco").toPandas()
    )
    assert len(predictions) >= 1000
    assert area_under_roc(predictions) >= 0.65


def test_idhm_model_halves_mean_baseline_error(spark, data_dir):
    predictions_df = estimate_idhm(spark, data_dir).where("idhm BETWEEN 0 AND 1")
    actual, predicted = np.array(
        collect_tuples(predictions_df, "double(idhm)", "idhm_estimado")
    ).T
    (baseline,) = run_sql(
        "SELECT avg(idhm) AS mean FROM demografia WHERE idhm BETWEEN 0 AND 1 AND ano_referencia < 2022",
        data_dir,
    )
    assert len(actual) >= 300
    assert np.linalg.norm(actual - predicted) <= 0.5 * np.linalg.norm(
        actual - baseline["mean"]
    )


def hide_index(rows):
    return [
        {**row, "idhm": None} if row["ano_referencia"] >= 2022 else row for row in rows
    ]


def mask_outcomes(rows):
    null_outcomes = {"situacao_turno": None, "situacao_candidatura": None}
    return [
        {**row, **null_outcomes} if row["ano_eleicao"] >= 2024 else row for row in rows
    ]


def hide_statuses(rows):
    train_keys = {
        (row["id_obra_externo"], row["codigo_ibge"])
        for row in rows
        if row["data_referencia"].year < 2023
    }
    return [
        (
            row
            if (row["id_obra_externo"], row["codigo_ibge"]) in train_keys
            else {**row, "status": None}
        )
        for row in rows
    ]


@pytest.mark.parametrize(
    "job, table, label, hide",
    [
        (estimate_idhm, "demografia", "idhm", hide_index),
        (predict_stalled_works, "obras", "paralisada", hide_statuses),
    ],
)
def test_predictions_are_in_range_and_free_of_label_leakage(
    spark, rough_dir, make_inputs, job, table, label, hide
):
    predictions = collect_dicts(job(spark, rough_dir).drop(label))
    assert predictions and all(0 <= list(row.values())[-1] <= 1 for row in predictions)
    masked_dir = make_inputs(**{table: hide(read_source_rows(rough_dir, table))})
    assert_same_rows(collect_dicts(job(spark, masked_dir).drop(label)), predictions)


def test_peer_clusters_are_compact_deterministic_and_persisted(
    spark, data_dir, warehouse, configure
):
    query = """
        SELECT DISTINCT ON (codigo_ibge) ln(populacao_total), idhm::DOUBLE, gini::DOUBLE, pct_pobreza::DOUBLE
        FROM demografia JOIN municipios USING (codigo_ibge)
        WHERE fonte_dado = 'Censo' AND populacao_total > 0 AND idhm BETWEEN 0 AND 1 AND gini BETWEEN 0 AND 1
            AND pct_pobreza IS NOT NULL
        ORDER BY codigo_ibge, ano_referencia DESC, id DESC"""
    raw_features = np.array([list(row.values()) for row in run_sql(query, data_dir)])
    features = (raw_features - raw_features.mean(axis=0)) / raw_features.std(axis=0)
    result = collect_tuples(cluster_municipalities(spark, data_dir, warehouse.root))
    clusters = np.array([row[2] for row in result])
    distances = np.array([row[3] for row in result])

    assert set(clusters) == set(range(6))
    assert distances == pytest.approx(
        [
            math.dist(x, features[clusters == cluster].mean(axis=0))
            for x, cluster in zip(features, clusters)
        ]
    )
    assert (distances**2).mean() <= 1.8
    assert (warehouse[PEER_SCALING].count(), warehouse[PEER_CENTRES].count()) == (4, 6)

    configure(
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"}
    )
    assert [
        row[2] for row in collect_tuples(cluster_municipalities(spark, data_dir))
    ] == list(clusters)
