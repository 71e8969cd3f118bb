"""Tests for parallel reads of multiline CSV exports. All files, including malformed ones, are synthetic."""

import csv
import io
import random

import pytest
from pyspark.sql.types import StructType

from civiclake.cli import main
from civiclake.loads.audit import RUN_LOG
from civiclake.loads.exports import import_csv
from civiclake.loads.runner import quarantine_table_name
from civiclake.sources.csv_files import Dialect
from civiclake.sources.inputs import SOURCE_SCHEMAS
from civiclake.sources.large_files import read_csv_pages
from tests.support import collect_tuples

WORKS, PAGE = "delivered/obras", 500


@pytest.fixture
def export(spark, tmp_path):
    """Return a function that writes works to a CSV file in the `export` directory, excluding the `omitted` column."""
    columns = StructType.fromDDL(SOURCE_SCHEMAS["obras"]).names

    def write_csv(
        name: str,
        rows: list[dict],
        tail: bytes = b"",
        omitted: str = "",
        encoding: str = "UTF-8",
    ) -> str:
        buffer = io.StringIO()
        writer = csv.DictWriter(
            buffer, [column for column in columns if column != omitted], delimiter=";"
        )
        writer.writeheader()
        writer.writerows(rows)
        path = tmp_path / "export" / name
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(buffer.getvalue().encode(encoding) + tail)
        return str(path)

    return write_csv


def generate_multiline_works(count: int) -> list[dict]:
    rng = random.Random(count)
    fragments = ["\n", "\r\n", '"', ";", "aço", '\n7;"x";\n']
    return [
        {"id": work_id, "descricao": "".join(rng.choices(fragments, k=12))}
        for work_id in range(count)
    ]


def test_reads_each_record_exactly_once_from_large_and_small_files(
    spark, warehouse, export, tmp_path
):
    works = generate_multiline_works(300)
    export_dir = str(tmp_path / "export")
    encoding = "ISO-8859-1"
    export(
        "todo o pais.csv", works[:290], tail=b'1000;"cut\nshort"\n', encoding=encoding
    )
    export(
        "resto.csv",
        [*works[290:], {"id": 1001, "valor_total": "muito"}],
        encoding=encoding,
    )
    export("nada.csv", [])

    pages_df = read_csv_pages(spark, export_dir, Dialect(), encoding, PAGE).filter(
        "endswith(arquivo, 'todo o pais.csv')"
    )
    page_sizes, partition_ids = zip(
        *collect_tuples(pages_df, "length(conteudo)", "spark_partition_id()")
    )
    assert max(page_sizes) < 2 * PAGE and len(set(partition_ids)) > 1

    report = import_csv(
        warehouse, "obras", export_dir, encoding, multiline=True, page_bytes=PAGE
    )
    assert (report.registros_brutos, report.registros_erros) == (302, 2)
    assert collect_tuples(warehouse[WORKS], "id", "descricao") == [
        tuple(work.values()) for work in works
    ]
    quarantined = collect_tuples(
        warehouse[quarantine_table_name(WORKS)],
        "motivo",
        "texto",
        "substring_index(arquivo, '/', -1)",
    )
    assert quarantined == [
        ("campos", '1000;"cut\nshort"', "todo o pais.csv"),
        ("valor_total", None, "resto.csv"),
    ]


def test_single_line_and_multiline_readers_share_target_and_quarantine_tables(
    warehouse, export
):
    for index, options in enumerate(([], ["--multiline"])):
        path = export(
            f"{index}.csv",
            [{"id": index, "valor_total": "1.000,5"}, {"status": "sem id"}],
        )
        assert (
            main(["import", "obras", path, "--warehouse", warehouse.root, *options])
            == 0
        )
    assert collect_tuples(warehouse[WORKS], "id", "valor_total") == [
        (0, 1000.5),
        (1, 1000.5),
    ]
    assert collect_tuples(
        warehouse[quarantine_table_name(WORKS)], "right(arquivo, 5)", "motivo"
    ) == [("0.csv", "id"), ("1.csv", "id")]


@pytest.mark.parametrize("count", [2, 300])
@pytest.mark.parametrize(
    "fault, error",
    [({"tail": b"\xff\n"}, "bytes inválidos"), ({"omitted": "eixo"}, "sem eixo")],
)
def test_malformed_file_fails_load_regardless_of_size(
    warehouse, export, count, fault, error
):
    path = export("ruim.csv", generate_multiline_works(count), **fault)
    with pytest.raises(Exception, match=f"ruim.csv: .*{error}"):
        import_csv(warehouse, "obras", path, multiline=True, page_bytes=PAGE)
    assert WORKS not in warehouse and collect_tuples(warehouse[RUN_LOG], "status") == [
        ("Falha",)
    ]
