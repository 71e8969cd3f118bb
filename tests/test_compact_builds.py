"""Data that a build stages before running its rules is compact and is written without an extra shuffle."""

import pyarrow.parquet as pq
import pytest

from civiclake.loads.landed import FileLoadSpec
from civiclake.sources.inputs import Inputs
from tests.support import collect_tuples


def test_validated_records_are_staged_without_extra_shuffle(
    spark, make_inputs, warehouse, planned_steps
):
    def validate(files_df, _):
        validation_exprs = (
            "string(NULL) AS falha",
            "if(id_arquivo = 2, 'ano', NULL) AS motivo",
        )
        return files_df.drop("conteudo").selectExpr(
            "*", "1 AS linha", "int(2020 + id_arquivo) AS ano", *validation_exprs
        )

    load_spec = FileLoadSpec(
        "emendas",
        validate,
        "linha",
        "staging/linhas",
        "linhas",
        "linhas",
        partition_by=["ano"],
    )
    tables = Inputs(
        spark,
        make_inputs(arquivos=[{"conjunto": "emendas", "conteudo": b"made up"}] * 3),
    )
    load_spec.restage(warehouse, tables, load_spec.files(tables["arquivos"]))
    assert collect_tuples(warehouse[load_spec.staged], "id_arquivo", "ano") == [
        (1, 2021),
        (3, 2023),
    ]
    assert not any(
        "hashpartitioning(write_id" in node.toString() for node in planned_steps
    )
