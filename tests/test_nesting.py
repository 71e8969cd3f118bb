"""Tests that nested arrays are complete and ordered, and that skewed keys are sorted across multiple tasks."""

from collections import defaultdict

from pyspark.sql.functions import spark_partition_id

from civiclake.operators.nesting import nest_children, sorted_chunks
from civiclake.plans.dossiers import (
    municipality_sectors,
    person_dossier,
    person_dossier_pages,
)
from civiclake.plans.territory import territory_tree
from tests.support import collect_dicts, get_plan_nodes, collect_tuples


def test_children_of_skewed_parent_are_sorted_across_multiple_tasks(
    spark, spread, monkeypatch
):
    monkeypatch.setattr("civiclake.operators.nesting.HOT_CHILDREN", 500)
    children_df = spark.range(-1500, 1500).selectExpr(
        "if(id % 3 = 0, 0, abs(id) % 50 + 1) AS k", "id * 20011 AS n"
    )
    chunks_df = (
        sorted_chunks(children_df, "k")
        .withColumn("task", spark_partition_id())
        .filter("k = 0")
    )
    ((task_count, max_chunk_size),) = collect_tuples(
        chunks_df, "count(DISTINCT task)", "max(size(elements))"
    )
    assert task_count > 4 and max_chunk_size < 50
    nested_df = nest_children(spark.range(60).toDF("k"), "k", {"list": children_df})
    assert collect_tuples(nested_df.filter("k IN (0, 59)"), "list.n") == [
        ([],),
        ([n * 20011 for n in range(-1500, 1500, 3)],),
    ]
    assert collect_tuples(
        nested_df, "sum(size(list))", "bool_and(list = sort_array(list))"
    ) == [(3000, True)]


def test_dossier_pages_repartition_votes_before_aggregating(
    spark, make_inputs, monkeypatch
):
    plan_nodes, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: plan_nodes.extend(get_plan_nodes(df)) or original_checkpoint(df),
    )
    votes = [
        {"id_parlamentar": 1, "codigo_ibge": code, "votos": count}
        for code, count in zip("aab", (1, 2, 4))
    ]
    pages_df = person_dossier_pages(spark, make_inputs(pessoas=[{}], votacao=votes))
    assert collect_tuples(pages_df, "lista", "votacoes.votos") == [("votacoes", [6])]
    aggregate_plans = [
        node.toString() for node in plan_nodes if node.nodeName().endswith("Aggregate")
    ]
    assert aggregate_plans and all(
        "REPARTITION_BY_NUM" in plan for plan in aggregate_plans
    )


def test_chunked_sort_is_skipped_without_skew(spark, monkeypatch):
    monkeypatch.delattr("civiclake.operators.nesting.sorted_chunks")
    children_df = spark.range(4).selectExpr("id % 2 AS k", "-id AS n")
    nested_df = nest_children(
        spark.range(3).toDF("k"),
        "k",
        {"every": children_df, "odd": children_df.filter("k = 1")},
    )
    assert collect_tuples(nested_df, "k", "every.n", "odd.n") == [
        (0, [-2, 0], []),
        (1, [-3, -1], [-3, -1]),
        (2, [], []),
    ]


def test_concatenated_pages_match_full_dossier(spark, rough_dir):
    concatenated = defaultdict(list)
    for page in collect_dicts(
        person_dossier_pages(spark, rough_dir, page_size=7).orderBy("pagina")
    ):
        assert 0 < len(page[page["lista"]]) <= 7
        concatenated[page["id_parlamentar"], page["lista"]] += page[page["lista"]]
    array_columns = ("candidaturas", "votacoes", "emendas")
    dossiers = collect_dicts(person_dossier(spark, rough_dir))
    assert concatenated == {
        (row["id_parlamentar"], name): row[name]
        for row in dossiers
        for name in array_columns
        if row[name]
    }


def test_sector_series_are_ordered_by_year(spark, make_inputs):
    reports = [
        {"ano": year, "saude": {"leitos_sus": year - 2000}} for year in (2023, 2021)
    ]
    reports.append({"tema": "seguranca", "seguranca": {"roubos": 4}})
    input_dir = make_inputs(
        setoriais=reports, municipios=[{"codigo_ibge": "1100001"}, {"codigo_ibge": "2"}]
    )
    columns = ("codigo_ibge", "saude.leitos_sus", "seguranca.roubos", "emprego")
    assert collect_tuples(municipality_sectors(spark, input_dir), *columns) == [
        ("1100001", [21, 23], [4], []),
        ("2", [], [], []),
    ]


def test_territory_tree_lists_seeded_nodes_with_municipality_counts(spark, make_inputs):
    regions = [{"tabela": "regiao", "codigo": code} for code in (1, 2)]
    states = [(9, "AA", 1), (11, "BB", 1), (12, "AA", 1), (13, "CC", 7)]
    municipalities = [("b", 11), ("a", 11), ("c", 9), ("d", 12), ("e", 13)]
    input_dir = make_inputs(
        dimensoes=regions
        + [dict(zip(("codigo", "sigla", "codigo_regiao"), state)) for state in states],
        municipios=[
            {"codigo_ibge": code, "codigo_uf": state} for code, state in municipalities
        ],
    )
    tree_df = territory_tree(spark, input_dir)
    assert tree_df.columns == [
        "nivel",
        "codigo",
        "sigla",
        "nome",
        "codigo_pai",
        "municipios",
        "filhos",
    ]
    assert collect_tuples(
        tree_df, "nivel", "codigo", "codigo_pai", "municipios", "filhos.codigo"
    ) == [
        ("regiao", 1, None, 3, ["11", "9"]),
        ("regiao", 2, None, 0, []),
        ("uf", 9, 1, 1, ["c"]),
        ("uf", 11, 1, 2, ["a", "b"]),
        ("uf", 13, 7, 1, ["e"]),
    ]
