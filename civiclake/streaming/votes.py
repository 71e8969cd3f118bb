"""Running vote totals, where a correction or a municipality-level total retracts previously counted votes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from civiclake.functions.numbers import sum_columns
from civiclake.operators.joins import is_key_non_null
from civiclake.staging import (
    BALLOT_KEY,
    CANDIDATE_KEY,
    CANDIDATE_MUNICIPALITY_KEY,
    CANDIDATE_ZONE_KEY,
    PERSON_KEY,
    total_or_zones_expr,
)
from civiclake.streaming.feeds import Feed
from civiclake.streaming.sink import batch_time, merge_into_partitions, start
from civiclake.warehouse.store import Transaction, Warehouse

TALLY_TABLE = "live/vote_tally"


def _compute_tally_deltas(reports_df: DataFrame) -> DataFrame:
    """Compute the change in vote and municipality counts for each candidate and municipality updated by a batch."""
    zone_votes_df = reports_df.groupBy(*CANDIDATE_ZONE_KEY).agg(
        expr("max_by(votos, id) AS votos"),
        expr("max_by(votos, id) FILTER (WHERE earlier) AS votos_antes"),
    )
    municipality_votes_df = zone_votes_df.groupBy(*CANDIDATE_MUNICIPALITY_KEY).agg(
        expr(f"{total_or_zones_expr('sum(votos)', 'votos >= 0')} AS depois"),
        expr(f"{total_or_zones_expr('sum(votos_antes)', 'votos_antes >= 0')} AS antes"),
    )
    return municipality_votes_df.selectExpr(
        *CANDIDATE_KEY,
        "coalesce(depois, 0) - coalesce(antes, 0) AS votos",
        "bigint(depois IS NOT NULL) - bigint(antes IS NOT NULL) AS municipios",
    )


def _aggregate_tally(df: DataFrame) -> DataFrame:
    return df.groupBy(*BALLOT_KEY, *PERSON_KEY).agg(*sum_columns("votos", "municipios"))


def follow_votes(warehouse: Warehouse, feed: Feed) -> StreamingQuery:
    """Start a query that applies each batch's deltas to `TALLY_TABLE`, recomputing only the affected municipalities.

    The state holds the zone reports and their corrections per candidate and municipality. Each batch totals a
    municipality both with and without its own reports, so it can retract votes added by an earlier batch.
    """

    def apply_deltas(existing_df: DataFrame, deltas_df: DataFrame) -> DataFrame:
        return _aggregate_tally(existing_df.unionByName(deltas_df)).filter(
            "municipios > 0"
        )

    def write_batch(txn: Transaction, batch_df: DataFrame) -> None:
        merge_into_partitions(
            txn,
            _aggregate_tally(_compute_tally_deltas(batch_df)),
            TALLY_TABLE,
            "ano_eleicao",
            apply_deltas,
        )

    reports_df = (
        feed.read(warehouse.spark, "votacao")
        .filter(is_key_non_null(CANDIDATE_MUNICIPALITY_KEY))
        .withColumn("seen", batch_time())
        .groupBy(*CANDIDATE_MUNICIPALITY_KEY)
        .agg(expr("collect_set(struct(zona_eleitoral, id, votos, seen)) AS reports"))
        .selectExpr(*CANDIDATE_MUNICIPALITY_KEY, "inline(reports)")
        .withColumn("earlier", col("seen") != batch_time())
    )
    return start(reports_df, warehouse, feed, "votes", write_batch)


def stream_vote_tally(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Stream the election results and return each candidate's total votes and municipality count."""
    warehouse = Warehouse(spark, warehouse_dir)
    follow_votes(
        warehouse, Feed.of_table(data_dir, "votacao", files_per_batch)
    ).awaitTermination()
    return warehouse[TALLY_TABLE]
