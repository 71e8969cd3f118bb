"""Tests that dossier pagination never broadcasts a table with one row per person. All rows are synthetic."""

from civiclake.operators import ordered
from civiclake.plans.dossiers import person_dossier_pages
from civiclake.scratch import materialize
from tests.support import get_broadcast_sides, get_plan_nodes, collect_tuples


def test_dossier_pages_join_to_people_without_broadcast(
    spark, make_inputs, monkeypatch
):
    plan_nodes = []
    monkeypatch.setattr(
        ordered,
        "materialize",
        lambda df: plan_nodes.extend(get_plan_nodes(df)) or materialize(df),
    )
    amendments = [{"id_parlamentar": person_id} for person_id in (2, 1, 2, None, 2, 9)]
    input_dir = make_inputs(
        pessoas=[{"id_parlamentar": 2}, {"id_parlamentar": 3}], emendas=amendments
    )
    pages_df = person_dossier_pages(spark, input_dir, page_size=2)
    assert collect_tuples(
        pages_df, "id_parlamentar", "pagina", "paginas", "emendas.id"
    ) == [(2, 1, 2, [1, 3]), (2, 2, 2, [5])]
    assert not get_broadcast_sides(plan_nodes + get_plan_nodes(pages_df))
