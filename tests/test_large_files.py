"""Tests that paged reads match whole-file reads. All files, including malformed ones, are synthetic."""

import hashlib
import json
import random

import pytest

from civiclake.cli import main
from civiclake.loads.audit import LOAD_LOG
from civiclake.loads.large import LARGE_FILES_PREFIX, load_large_file
from civiclake.loads.runner import quarantine_table_name
from civiclake.sources.csv_files import CsvLayout, parse_csv_records
from civiclake.sources.large_files import LargeFile, merge_single_file_pages
from tests.support import create_df, collect_tuples

CSV = CsvLayout({"a": "string", "b": "int"}, required="a")
FIELDS = {"a": ("$.a", "string"), "b": ("$.b", "int")}
LOAD_LOG_COLUMNS = (
    "registros_brutos",
    "registros_erros",
    "status",
    "hash_arquivo",
    "id_fonte",
)


@pytest.fixture
def written(spark, tmp_path):
    def write_file(content: bytes, name: str = "um arquivo", **options) -> LargeFile:
        (tmp_path / name).write_bytes(content)
        return LargeFile.at(spark, tmp_path / name, **options)

    return write_file


def create_landed_df(spark, content: bytes, encoding: str = "UTF-8"):
    return create_df(
        spark, "conteudo binary, codificacao string", [(content, encoding)]
    )


@pytest.mark.parametrize(
    "encoding, page_bytes", [("UTF-8", 1), ("UTF-8", 37), ("ISO-8859-1", 500)]
)
def test_csv_parsing_is_independent_of_page_boundaries(
    spark, written, encoding, page_bytes
):
    fragments = [
        '"',
        '"',
        '""',
        ";",
        ";",
        "\n",
        "\r\n",
        "\r",
        " ",
        "ação",
        "7",
        '\n"x;\n""y";8\n',
    ]
    text = '\r\n  \n"a";b\n' + "".join(
        random.Random(page_bytes).choices(fragments, k=1500)
    )
    content = b"\xef\xbb\xbf" + text.encode(encoding)
    pages_df = written(content, encoding=encoding, page_bytes=page_bytes).csv_pages(
        CSV.dialect
    )
    expected = collect_tuples(
        parse_csv_records(create_landed_df(spark, content, encoding), CSV)
    )
    assert (
        collect_tuples(
            merge_single_file_pages(parse_csv_records(pages_df, CSV), "linha")
        )
        == expected
        and len(expected) > 200
    )
    page_stats = collect_tuples(pages_df, "length(conteudo)", "spark_partition_id()")
    assert (
        page_stats[-1][0] < len(content) / 4
        and len({partition_id for _, partition_id in page_stats}) > 1
    )


def test_load_writes_quarantines_and_audits_and_reload_adds_no_duplicates(
    warehouse, written, tmp_path
):
    records = [
        "id_obra_externo;descricao;valor_total",
        '1;"ponte;\nde aço";1.000,5',
        "2;x",
        "3;y;muito",
    ]
    content = "\r\n".join(records).encode("latin-1")
    load_large_file(
        warehouse, {}, written(content, encoding="ISO-8859-1"), "obras", 2**40
    )
    options = [
        "--warehouse",
        warehouse.root,
        "--source-id",
        str(2**40),
        "--encoding",
        "ISO-8859-1",
    ]
    assert main(["load", "obras", str(tmp_path / "um arquivo"), *options]) == 0

    table = f"{LARGE_FILES_PREFIX}obras"
    assert collect_tuples(warehouse[table], "linha", "descricao", "valor_total") == [
        (1, "ponte;\nde aço", 1000.5)
    ]
    quarantined = collect_tuples(
        warehouse[quarantine_table_name(table)], "linha", "motivo", "texto"
    )
    assert set(quarantined) == {(2, "campos", "2;x"), (3, "tipo", "3;y;muito")}
    assert (
        collect_tuples(warehouse[LOAD_LOG], *LOAD_LOG_COLUMNS)
        == [(3, 2, "Parcial", hashlib.sha256(content).hexdigest(), 2**40)] * 2
    )


@pytest.mark.parametrize("tail", [b"\xff\n", b'"never closed' + b"\nx" * 500])
def test_invalid_byte_or_oversized_record_fails_entire_file(warehouse, written, tail):
    content = b"id_obra_externo\n" + b"fine\n" * 50 + tail
    load_large_file(warehouse, {}, written(content, max_record_bytes=100), "obras")
    assert warehouse[f"{LARGE_FILES_PREFIX}obras"].isEmpty()
    assert collect_tuples(
        warehouse[quarantine_table_name(f"{LARGE_FILES_PREFIX}obras")],
        "linha",
        "motivo",
    ) == [(None, "arquivo")]
    assert collect_tuples(warehouse[LOAD_LOG], *LOAD_LOG_COLUMNS) == [
        (0, 0, "Falha", hashlib.sha256(content).hexdigest(), -1)
    ]
