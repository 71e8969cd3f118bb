"""Tests that streaming results match batch results regardless of arrival order or restarts."""

import os
import random
from itertools import count
from pathlib import Path

import pytest

from civiclake.jobs import equivalent_sql
from civiclake.streaming import amendments, files, monitor, votes, works
from civiclake.streaming.feeds import Feed
from tests.support import collect_tuples, write_table

STREAMS = {
    "stream_amendment_summary": (
        "emendas",
        amendments.follow_amendments,
        amendments.SUMMARY_TABLE,
    ),
    "stream_file_ingest": ("arquivos", files.follow_files, files.RAW_FILES_TABLE),
    "stream_load_monitor": (
        "controle_carga",
        monitor.follow_load_log,
        monitor.WINDOWS_TABLE,
    ),
    "stream_vote_tally": ("votacao", votes.follow_votes, votes.TALLY_TABLE),
    "stream_work_status": ("obras", works.follow_works, works.WORK_STATUS_TABLE),
}


@pytest.fixture
def deliver(spark, tmp_path):
    file_numbers = count()

    def write_feed_file(table, rows):
        write_table(tmp_path / "feed" / f"{next(file_numbers)}.parquet", table, rows)
        return Feed(str(tmp_path / "feed"))

    return write_feed_file


def test_totals_and_corrections_retract_previous_votes(warehouse, deliver):
    def ingest_and_get_tally(*results):
        key_fields = {"id_parlamentar": 1, "codigo_ibge": "1"}
        rows = [
            {**key_fields, "id": row_id, "zona_eleitoral": zone, "votos": n_votes}
            for row_id, zone, n_votes in results
        ]
        votes.follow_votes(warehouse, deliver("votacao", rows)).awaitTermination()
        return collect_tuples(warehouse[votes.TALLY_TABLE], "votos", "municipios")

    assert ingest_and_get_tally((2, 1, 10), (3, 2, 20)) == [(30, 1)]
    assert ingest_and_get_tally((4, None, 25), (1, 1, 999)) == [(25, 1)]
    assert ingest_and_get_tally((5, None, None), (3, 2, 20)) == [(30, 1)]
    assert ingest_and_get_tally((6, 1, -1), (7, 2, None)) == []


def test_stream_with_trigger_interval_stays_active(warehouse, deliver):
    feed = deliver("emendas", [{"codigo_ibge": "1", "id_parlamentar": 1}])
    query = amendments.follow_amendments(
        warehouse, Feed(feed.path, interval="0 seconds", max_files_per_batch=1)
    )
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert collect_tuples(
        warehouse[amendments.SUMMARY_TABLE], "total_emendas", "total_parlamentares"
    ) == [(1, 1)]


@pytest.mark.parametrize("files_per_batch", [1, 3])
def test_deduplication_keeps_lowest_id_per_name_for_any_file_order_and_batch_size(
    spark, tmp_path, files_per_batch
):
    records_by_file = {
        "a [1]+%": [(3, "x"), (4, "y")],
        "b": [(2, "x"), (5, "z")],
        "c": [(1, "x"), (6, "y")],
    }
    for mtime_offset, (file_name, records) in enumerate(records_by_file.items()):
        rows = [
            {"id": row_id, "nome_arquivo": name, "conteudo": b"." * row_id}
            for row_id, name in records
        ]
        write_table(tmp_path / "arquivos.parquet" / file_name, "arquivos", rows)
        os.utime(tmp_path / "arquivos.parquet" / file_name, (1000 + mtime_offset,) * 2)
    ingested_df = files.stream_file_ingest(
        spark, str(tmp_path), files_per_batch=files_per_batch
    )
    assert collect_tuples(ingested_df, "id", "nome_arquivo", "tamanho") == [
        (1, "x", 1),
        (4, "y", 4),
        (5, "z", 5),
    ]


def test_micro_batch_updates_only_affected_state_and_reads_only_its_year_partition(
    warehouse, deliver
):
    ids = count()

    def run_batch(year, *municipality_codes):
        rows = [
            {"id": next(ids), "ano_loa": year, "codigo_ibge": code, "id_parlamentar": 1}
            for code in municipality_codes
        ]
        query = amendments.follow_amendments(warehouse, deliver("emendas", rows))
        query.awaitTermination()
        return query.lastProgress.stateOperators[0]

    run_batch(2023, *map(str, range(200)))
    other_year_files = list(Path(warehouse.root, "live").rglob("*.parquet"))
    for file in other_year_files:
        # Deliberately corrupted for the test: reading one of these files would fail.
        file.write_bytes(b"unreadable")
    run_batch(2024, "mine")
    state_metrics = run_batch(2024, "mine")
    assert (
        other_year_files
        and state_metrics.numRowsUpdated == 3
        and state_metrics.numRowsTotal > 600
    )
    summary_df = warehouse[amendments.SUMMARY_TABLE].filter("ano_loa = 2024")
    assert collect_tuples(summary_df, "total_emendas", "total_parlamentares") == [
        (2, 1)
    ]


def test_late_ids_and_partially_published_batches_are_counted_once(
    spark, tmp_path, warehouse
):
    def ingest_and_get_total(file_name, *ids):
        write_table(
            tmp_path / "emendas.parquet" / file_name,
            "emendas",
            [{"id": n, "codigo_ibge": "1"} for n in ids],
        )
        return (
            amendments.stream_amendment_summary(spark, str(tmp_path), warehouse.root)
            .first()
            .total_emendas
        )

    assert ingest_and_get_total("first.parquet", 1, 3) == 2
    assert ingest_and_get_total("late.parquet", 2) == 3
    assert ingest_and_get_total("part-1-of-2.parquet", 8, 9) == 5
    assert ingest_and_get_total("sent-again.parquet", 6, 7, 8, 9) == 7
