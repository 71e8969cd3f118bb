"""Tests that vote aggregation task sizes stay bounded, regardless of the input's compression ratio."""

from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from civiclake import staging
from civiclake.scratch import spill
from tests.support import collect_tuples


def test_vote_aggregation_scales_task_count_instead_of_task_size(spark, monkeypatch):
    monkeypatch.setattr(staging, "VOTES_PER_TASK", 400, raising=False)
    election_exprs = (
        "2024 AS ano_eleicao",
        "'Ordinária' AS tipo_eleicao",
        "1 AS turno",
        "11 AS codigo_cargo",
    )
    # Each candidate has two zones, each with an initial result and a later correction.
    result_exprs = (
        "id div 4 AS id_parlamentar",
        "'a' AS codigo_ibge",
        "id % 2 AS zona_eleitoral",
        "id % 4 AS votos",
    )
    votes_df, _ = spill(
        spark.range(12_000, numPartitions=1).selectExpr(
            "id", *election_exprs, *result_exprs
        )
    )
    totals_df = staging.votes_by_municipality(votes_df)
    partition_stats = collect_tuples(
        totals_df.groupBy(spark_partition_id()).agg(count("*"), F.sum("votos"))
    )
    assert max(row_count for _, row_count, _ in partition_stats) < 150
    assert sum(row_count for _, row_count, _ in partition_stats) == 3000
    assert all(votes == 5 * row_count for _, row_count, votes in partition_stats)
