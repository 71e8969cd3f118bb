"""Test loads that bypass the landing zone: CSV imports and direct merges into the star schema. All data is synthetic."""

from datetime import datetime
from decimal import Decimal

import pytest

from civiclake.cli import main
from civiclake.loads.exports import import_csv
from civiclake.loads.runner import quarantine_table_name
from tests.support import collect_tuples, write_table

RESULTS_HEADER = (
    "id;codigo_ibge;ano;ideb_anos_iniciais;ideb_anos_finais;taxa_aprovacao;taxa_abandono;taxa_distorcao_idade;"
    "id_fonte;data_carga"
)


def test_csv_import_is_idempotent_and_quarantines_invalid_records(
    warehouse, tmp_path, capsys
):
    row_prefixes = [
        "1;1100001;2021;5,4",
        "2;1100001;2023;",
        "3;1100001;2021;alto",
        "4;1100001;;5",
        ";1100001;2021;5",
        "6",
    ]
    csv_path = tmp_path / "results.csv"
    csv_path.write_text(
        "\n".join(
            [
                RESULTS_HEADER,
                *(f"{prefix};;;;;7;2024-05-01 10:00:00" for prefix in row_prefixes),
            ]
        )
    )

    assert (
        main(["import", "avaliacoes", str(csv_path), "--warehouse", warehouse.root])
        == 0
    )
    assert "6 read, 2 new, 4 quarantined" in capsys.readouterr().out
    quarantined_df = warehouse[quarantine_table_name("delivered/avaliacoes")].filter(
        "endswith(arquivo, 'results.csv')"
    )
    assert collect_tuples(quarantined_df, "motivo") == [
        ("ano",),
        ("campos",),
        ("id",),
        ("ideb_anos_iniciais",),
    ]

    assert import_csv(warehouse, "avaliacoes", str(csv_path)).registros_inseridos == 0
    loaded_at = datetime(2024, 5, 1, 10)
    assert collect_tuples(
        warehouse["delivered/avaliacoes"],
        "id",
        "ano",
        "ideb_anos_iniciais",
        "data_carga",
    ) == [
        (1, 2021, Decimal("5.4"), loaded_at),
        (2, 2023, None, loaded_at),
    ]
