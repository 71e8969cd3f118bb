"""Tests for analyses and reconciliations on small inputs with hand-computed expected results."""

from datetime import date

from civiclake.plans.amendments import federal_money_per_capita
from civiclake.plans.monitoring import filing_gaps
from civiclake.quality import reconciliation
from tests.support import collect_tuples

MUNICIPALITY_CODE = "1100001"


def rows(columns: str, *values: tuple, **common_fields) -> list[dict]:
    return [
        dict(zip(columns.split(), row, strict=True)) | common_fields for row in values
    ]


def test_per_capita_totals_sum_amendments_and_works_without_join_fanout(
    spark, make_inputs
):
    work_fields = {"codigo_ibge": MUNICIPALITY_CODE, "data_inicio": date(2022, 5, 1)}
    input_dir = make_inputs(
        emendas=rows(
            "ano_loa valor_pago",
            (2022, 100),
            (2022, 50),
            (2022, None),
            (2019, 7),
            codigo_ibge=MUNICIPALITY_CODE,
        ),
        obras=rows(
            "id_obra_externo valor_total",
            ("a", 999),
            ("a", 200),
            ("b", 50),
            **work_fields
        ),
        demografia=rows(
            "ano_referencia populacao_total", (2020, 80), (2021, 0), (2023, 5)
        ),
    )
    assert collect_tuples(federal_money_per_capita(spark, input_dir)) == [
        (MUNICIPALITY_CODE, 2019, 7, 0, None, None),
        (MUNICIPALITY_CODE, 2022, 150, 250, 80, 5),
    ]


def test_filing_gaps_reports_missing_years_filed_by_any_other_municipality(
    spark, make_inputs
):
    input_dir = make_inputs(
        municipios=rows("codigo_ibge", (MUNICIPALITY_CODE,), ("b",)),
        financas=rows(
            "codigo_ibge ano",
            (MUNICIPALITY_CODE, 2020),
            (MUNICIPALITY_CODE, 2020),
            ("unknown", 2021),
        ),
        setoriais=[{"tema": "saude", "ano": 2019}],
    )
    assert collect_tuples(filing_gaps(spark, input_dir)) == [
        (MUNICIPALITY_CODE, "financas", [2021], 1, 2020),
        ("b", "financas", [2020, 2021], 0, None),
        ("b", "saude", [2019], 0, None),
    ]


def test_totals_are_reconciled_against_latest_detail_records(spark, make_inputs):
    vote_results = (
        (1, None, 30),
        (1, 1, 10),
        (1, 2, 20),
        (1, 2, 15),
        (2, None, 5),
        (2, 1, 5),
        (3, None, 9),
    )
    reports = (None, {"roubos": 5, "furtos": 4}), (1, {"roubos": 9}), (1, {"roubos": 2})
    reports += ((2, {"roubos": 3, "furtos": 1}),)
    input_dir = make_inputs(
        votacao=rows(
            "id_parlamentar zona_eleitoral votos",
            *vote_results,
            codigo_ibge=MUNICIPALITY_CODE
        ),
        setoriais=rows("mes seguranca", *reports, tema="seguranca"),
    )
    assert [
        row[4:]
        for row in collect_tuples(
            reconciliation.reconcile_vote_totals(spark, input_dir)
        )
    ] == [(1, MUNICIPALITY_CODE, 30, 25, 2, 5)]
    assert [
        row[4:]
        for row in collect_tuples(
            reconciliation.reconcile_annual_reports(spark, input_dir)
        )
    ] == [("furtos", 4, 1, 1)]


def test_duplicate_amendment_detection_ignores_only_lineage_columns(spark, make_inputs):
    input_dir = make_inputs(
        emendas=rows("valor_pago id_fonte", (10, 1), (10, 2), (11, 1), (10, None))
    )
    assert collect_tuples(reconciliation.resent_amendments(spark, input_dir)) == [
        (1, 4, 2024, None, None, 2, None, 20)
    ]


def test_membership_periods_may_be_adjacent_but_not_overlapping_or_inverted(
    spark, make_inputs
):
    year_ranges = (2000, 2010), (2010, None), (2012, 2013), (1999, 1990)
    periods = rows(
        "data_filiacao data_desfiliacao",
        *([year and date(year, 1, 1) for year in span] for span in year_ranges)
    )
    violations_df = reconciliation.check_membership_periods(
        spark, make_inputs(pessoas=[{"filiacoes": periods}])
    )
    assert collect_tuples(violations_df, "posicao", "problema") == [
        (3, "sobreposto"),
        (4, "invertido"),
    ]
