"""Tests that the school census and published results merge into the education fact table in either order."""

from decimal import Decimal

import pytest

from civiclake.loads.runner import quarantine_table_name
from civiclake.loads.schools import (
    EDUCATION_FACT,
    PUBLISHED,
    load_school_results,
    merge_census,
    merge_results,
)
from civiclake.sources.inputs import Inputs
from tests.support import collect_tuples


@pytest.mark.parametrize(
    "first, second", [(merge_census, merge_results), (merge_results, merge_census)]
)
def test_each_source_updates_only_its_own_columns_and_preserves_ids(
    spark, make_inputs, warehouse, first, second
):
    school = {
        "tema": "escola",
        "escola": {
            "matriculas_creche": 2**31 - 1,
            "matriculas_eja": 1,
            "total_docentes": 3,
        },
    }
    input_dir = make_inputs(
        municipios=[{"codigo_ibge": "1100001"}],
        setoriais=[school | {"ano": 2020}, school | {"ano": 2021}],
        avaliacoes=[
            {
                "ano": 2021,
                "ideb_anos_iniciais": Decimal(5),
                "taxa_abandono": Decimal(2),
            },
            {"ano": 2021, "ideb_anos_iniciais": Decimal(55)},
            {"ano": 2023, "ideb_anos_iniciais": Decimal(10)},
            {"codigo_ibge": "9"},
        ],
    )
    reports = {first: first(warehouse, Inputs(spark, input_dir)).report}
    initial_ids = set(collect_tuples(warehouse[EDUCATION_FACT], "ano", "id"))
    reports[second] = second(warehouse, Inputs(spark, input_dir)).report
    assert (
        reports[second].registros_inseridos,
        reports[second].registros_atualizados,
    ) == (1, 1)
    assert (
        reports[merge_results].registros_brutos,
        reports[merge_results].registros_erros,
    ) == (4, 1)
    assert collect_tuples(
        warehouse[quarantine_table_name(PUBLISHED)], "codigo_ibge", "motivo"
    ) == [("9", "municipio")]

    rerun_df = load_school_results(spark, input_dir, warehouse.root)
    assert collect_tuples(
        rerun_df,
        "ano",
        "matriculas_total",
        "ideb_anos_iniciais",
        "taxa_abandono",
        "ideb_fora_da_faixa",
    ) == [
        (2020, 2**31, None, None, False),
        (2021, 2**31, 55, None, True),
        (2023, None, 10, None, False),
    ]
    final_ids = collect_tuples(warehouse[EDUCATION_FACT], "ano", "id")
    assert initial_ids < set(final_ids) and sorted(
        row_id for _, row_id in final_ids
    ) == [1, 2, 3]
