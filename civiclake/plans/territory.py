"""The region, state and municipality hierarchy, used for navigation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from civiclake.operators.joins import lookup
from civiclake.operators.nesting import nest_children
from civiclake.sources.inputs import Inputs
from civiclake.warehouse.setup import admitted_entries


def territory_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per seeded region and state, with its direct children nested and its municipality count.

    Orphans, whose parent is unknown, do not appear in any list of children.
    """
    tables = Inputs(spark, data_dir)
    territories = admitted_entries(
        tables["dimensoes"].filter("tabela IN ('regiao', 'uf')")
    ).selectExpr(
        "tabela AS nivel",
        "codigo",
        "sigla",
        "nome",
        "if(tabela = 'uf', int(codigo_regiao), NULL) AS codigo_pai",
    )
    regions, states = (
        territories.filter(col("nivel") == level) for level in ("regiao", "uf")
    )
    municipalities = tables["municipios"].selectExpr(
        "int(codigo_uf) AS codigo_pai",
        "codigo_ibge AS codigo",
        "nome",
        "1 AS municipios",
    )

    def with_municipality_count(parents: DataFrame, children: DataFrame) -> DataFrame:
        counts = children.groupBy(col("codigo_pai").alias("codigo")).agg(
            F.sum("municipios").alias("municipios")
        )
        return lookup(parents, counts, ["codigo"]).fillna({"municipios": 0})

    def with_children(parents: DataFrame, children: DataFrame) -> DataFrame:
        child_rows = children.selectExpr(
            "codigo_pai AS pai", "string(codigo) AS codigo", "nome"
        )
        return nest_children(
            parents.withColumn("pai", col("codigo")), "pai", {"filhos": child_rows}
        ).drop("pai")

    state_counts = with_municipality_count(states, municipalities)
    return with_children(with_municipality_count(regions, state_counts), states).union(
        with_children(state_counts, municipalities)
    )
