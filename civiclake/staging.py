"""Staging views that deduplicate and filter source rows and resolve dimension keys, shared to keep jobs consistent."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from civiclake.operators.joins import is_key_non_null, lookup
from civiclake.operators.latest import latest_per_key, top_per_key
from civiclake.operators.temporal import join_as_of, join_valid_version
from civiclake.sources.inputs import Tables, select_dimension

MUNICIPALITY_KEY = ("codigo_ibge",)
PERSON_KEY = ("id_parlamentar",)
MUNICIPALITY_YEAR_KEY = ("codigo_ibge", "ano")
PARTY_VALIDITY_COLUMNS = ("vigencia_inicio", "vigencia_fim")
FILE_NAME_KEY = ("id_fonte", "nome_arquivo")

WORK_KEY = ("id_obra_externo", "codigo_ibge")
WORK_RECENCY = ("data_referencia", "id")
STALLED_FILTER = "status = 'Paralisada'"

ELECTION_KEY = ("ano_eleicao", "tipo_eleicao")
BALLOT_KEY = (*ELECTION_KEY, "turno", "codigo_cargo")
# Keys start with their highest-cardinality column, so most sort comparisons are decided by the first column alone.
CANDIDATE_KEY = ("id_parlamentar", *BALLOT_KEY)
CANDIDATE_MUNICIPALITY_KEY = (*CANDIDATE_KEY, "codigo_ibge")
CANDIDATE_ZONE_KEY = (*CANDIDATE_MUNICIPALITY_KEY, "zona_eleitoral")
ORDINARY_ELECTION_FILTER = "tipo_eleicao = 'Ordinária'"
VALID_VOTE_FILTER = (
    "id_parlamentar IS NOT NULL AND codigo_ibge IS NOT NULL AND votos >= 0"
)
# Nearly every vote row is its own group, so a task's aggregation memory grows with its input row count.
VOTES_PER_TASK = 250_000

# The electoral court's office codes.
SENATOR = 5
FEDERAL_DEPUTY = 6
MAYOR = 11
DEPUTY_MAYOR = 12
COUNCILLOR = 13

# Source precedence within a year: census, then estimate, then household survey (PNAD), then any other source.
DEMOGRAPHY_RECENCY = (
    "ano_referencia",
    "CASE fonte_dado WHEN 'Censo' THEN 3 WHEN 'Estimativa' THEN 2 WHEN 'PNAD' THEN 1 ELSE 0 END",
    "id",
)


def get_latest_filings(financas: DataFrame) -> DataFrame:
    """Return the latest finance filing per municipality and year."""
    return latest_per_key(financas, MUNICIPALITY_YEAR_KEY)


def get_latest_demography(demografia: DataFrame) -> DataFrame:
    """Return the latest demographic record per municipality, year and data source."""
    return latest_per_key(demografia, ["codigo_ibge", "ano_referencia", "fonte_dado"])


def get_latest_idhm(tables: Tables) -> DataFrame:
    """Return each known municipality's latest valid human development index (between 0 and 1) and its year."""
    latest_df = latest_per_key(
        tables["demografia"].filter("idhm BETWEEN 0 AND 1"),
        MUNICIPALITY_KEY,
        DEMOGRAPHY_RECENCY,
    )
    return latest_df.join(tables["municipios"], "codigo_ibge", "left_semi").select(
        "codigo_ibge", "idhm", "ano_referencia"
    )


def with_population(rows: DataFrame, demografia: DataFrame) -> DataFrame:
    """Add `populacao` and `ano_populacao` from the latest positive population as of each row's `ano`."""
    columns = ["populacao_total AS populacao", "ano_referencia AS ano_populacao"]
    return join_as_of(
        rows,
        demografia.filter("populacao_total > 0"),
        MUNICIPALITY_KEY,
        "ano",
        DEMOGRAPHY_RECENCY,
        columns,
    )


def get_theme_reports(setoriais: DataFrame, theme: str) -> DataFrame:
    """Return all sector reports for a theme, with the theme's struct flattened into columns."""
    return setoriais.filter(col("tema") == theme).selectExpr(
        "id",
        "codigo_ibge",
        "ano",
        "mes",
        "unidade",
        f"{theme}.*",
        "id_fonte",
        "data_carga",
    )


def get_latest_reports(setoriais: DataFrame, theme: str) -> DataFrame:
    """Return a theme's latest report per municipality, year, month and unit."""
    return latest_per_key(
        get_theme_reports(setoriais, theme), [*MUNICIPALITY_YEAR_KEY, "mes", "unidade"]
    )


def get_annual_reports(setoriais: DataFrame, theme: str) -> DataFrame:
    """Return the latest version of each full-year report (null `mes`) for a theme."""
    return get_latest_reports(setoriais.filter("mes IS NULL"), theme)


def get_latest_works(obras: DataFrame) -> DataFrame:
    """Return the latest snapshot of each public work, dropping rows with a null key column."""
    return latest_per_key(
        obras.filter(is_key_non_null(WORK_KEY)), WORK_KEY, WORK_RECENCY
    )


def select_deduplicated_dimension(
    tables: Tables, kind: str, *columns: str
) -> DataFrame:
    """Select from a small dimension, deduplicated on `codigo` by keeping the first entry."""
    return top_per_key(
        select_dimension(tables, kind, "*"), ["codigo"], "id", 1, "_listing"
    ).selectExpr(*columns)


def get_elections(tables: Tables) -> DataFrame:
    """Return each election's `id_eleicao` and `data_eleicao`, keeping the first entry among duplicates."""
    columns = (
        "ano AS ano_eleicao",
        "tipo AS tipo_eleicao",
        "id AS id_eleicao",
        "data_1turno AS data_eleicao",
    )
    elections_df = select_dimension(tables, "eleicao", *columns)
    return top_per_key(elections_df, ELECTION_KEY, "id_eleicao", 1, "_listing").drop(
        "_listing"
    )


def with_party_version(rows: DataFrame, tables: Tables, date_column: str) -> DataFrame:
    """Add `id_partido`: the version of each row's `sigla_partido` that was valid as of `date_column`."""
    versions_df = select_dimension(
        tables,
        "partido",
        "sigla AS sigla_partido",
        "id AS id_partido",
        *PARTY_VALIDITY_COLUMNS,
    )
    dated_versions_df = versions_df.filter("vigencia_inicio IS NOT NULL")
    return join_valid_version(
        rows,
        dated_versions_df,
        ["sigla_partido"],
        date_column,
        PARTY_VALIDITY_COLUMNS,
        tie_break="id_partido",
    )


def with_ballot_ids(rows: DataFrame, tables: Tables) -> DataFrame:
    """Add the ids of each row's election, office (with its `esfera`) and party version as of the election date."""
    with_election_df = lookup(rows, get_elections(tables), ELECTION_KEY)
    offices_df = select_deduplicated_dimension(
        tables, "cargo", "codigo AS codigo_cargo", "id AS id_cargo", "esfera"
    )
    return lookup(
        with_party_version(with_election_df, tables, "data_eleicao"),
        offices_df,
        ["codigo_cargo"],
    )


def get_latest_candidacies(candidaturas: DataFrame) -> DataFrame:
    """Return the latest candidacy per election, office and person, dropping rows with a null person id."""
    return latest_per_key(
        candidaturas.filter(is_key_non_null(PERSON_KEY)),
        [*ELECTION_KEY, "codigo_cargo", *PERSON_KEY],
    )


def num_tasks_for_votes(votacao: DataFrame) -> int:
    """Return the number of tasks to use for aggregating these votes, based on their row count."""
    return max(
        votacao.sparkSession.sparkContext.defaultParallelism,
        votacao.count() // VOTES_PER_TASK + 1,
    )


def get_latest_zone_results(votacao: DataFrame) -> DataFrame:
    """Return the latest result per candidate and electoral zone.

    Votes are the largest table, so this uses an aggregation instead of a window: it needs no sort unless a string
    column is selected, and unused columns are pruned. Votes compress too well to size partitions by bytes, so the row
    count is used. Partitioning by candidate and municipality also avoids a shuffle in `aggregate_zone_results`.
    """
    repartitioned_df = votacao.repartition(
        num_tasks_for_votes(votacao), *CANDIDATE_MUNICIPALITY_KEY
    )
    value_columns = [
        column
        for column in votacao.columns
        if column not in (*CANDIDATE_ZONE_KEY, "id")
    ]
    latest_exprs = [f"max_by({column}, id) AS {column}" for column in value_columns]
    return repartitioned_df.groupBy(*CANDIDATE_ZONE_KEY).agg(
        *map(expr, ["max(id) AS id", *latest_exprs])
    )


def get_effective_votes(votacao: DataFrame) -> DataFrame:
    """Return the latest valid results, dropping zone rows where a candidate has a municipality total (null zone).

    Window partitions stay small: after deduplication, a candidate has at most one row per zone of a municipality.
    """
    has_total_expr = f"bool_or(zona_eleitoral IS NULL) OVER (PARTITION BY {', '.join(CANDIDATE_MUNICIPALITY_KEY)})"
    results_df = (
        get_latest_zone_results(votacao)
        .filter(VALID_VOTE_FILTER)
        .withColumn("_has_total", expr(has_total_expr))
    )
    return results_df.filter("zona_eleitoral IS NULL OR NOT _has_total").drop(
        "_has_total"
    )


def total_or_zones_expr(aggregate_expr: str, condition: str = "true") -> str:
    """Build SQL that applies `aggregate_expr` to a candidate's municipality total row if present, else to the zones."""
    total_filter = f"zona_eleitoral IS NULL AND {condition}"
    return f"if(bool_or({total_filter}), {aggregate_expr} FILTER (WHERE {total_filter}), {aggregate_expr} FILTER (WHERE {condition}))"


def aggregate_zone_results(
    results_df: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Sum valid `get_latest_zone_results` rows per candidate and municipality, not double-counting zones and totals.

    `zonas` counts the zones used. Each of `extra_columns` takes its latest non-null value among the rows used.
    """
    measures = {"votos": "sum(votos)", "zonas": "count(zona_eleitoral)"}
    measures |= {
        column: f"max_by({column}, if({column} IS NULL, NULL, id))"
        for column in extra_columns
    }
    aggregations = (
        expr(f"{total_or_zones_expr(aggregate_expr)} AS {name}")
        for name, aggregate_expr in measures.items()
    )
    return results_df.groupBy(*CANDIDATE_MUNICIPALITY_KEY).agg(*aggregations)


def votes_by_municipality(
    votacao: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return each candidate's valid vote total per municipality; see `aggregate_zone_results`."""
    return aggregate_zone_results(
        get_latest_zone_results(votacao).filter(VALID_VOTE_FILTER), extra_columns
    )
