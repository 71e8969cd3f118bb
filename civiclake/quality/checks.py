"""Data quality checks that validate the source tables before a load runs.

In the results, `linhas` is the number of source rows behind each violation, including replayed duplicates.
"""

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from civiclake.functions.identifiers import (
    MUNICIPALITY_CODE_RANGE,
    is_municipality_code,
    split_municipality_code,
)
from civiclake.operators.constraints import find_duplicate_keys, find_orphan_keys
from civiclake.operators.joins import union_all, with_exists_flag
from civiclake.quality import catalogue
from civiclake.quality.rules import (
    WARN,
    AcceptedRange,
    AcceptedValues,
    NotNull,
    Relationship,
    Rule,
    Unique,
    raise_on_errors,
    report,
)
from civiclake.scratch import materialize
from civiclake.session import run_concurrently
from civiclake.sources.inputs import Inputs, select_dimension

_TRANSFER_FILTER = "tema = 'transferencia'"
_MUNICIPALITY_FACT_TABLES = (
    "candidaturas",
    "votacao",
    "emendas",
    "obras",
    "financas",
    "demografia",
    "setoriais",
)
_ROW_ID_COLUMNS = {"municipios": "codigo_ibge", "pessoas": "id_parlamentar"}

NOT_NULL_RULES = (
    NotNull("pessoas", "nome_completo"),
    NotNull("candidaturas", "id_parlamentar"),
    NotNull("votacao", "codigo_ibge"),
    NotNull("votacao", "votos"),
    NotNull("emendas", "tipo_emenda"),
    NotNull("obras", "codigo_ibge"),
    NotNull("setoriais", "transferencia.tipo_transferencia", where=_TRANSFER_FILTER),
    NotNull("setoriais", "transferencia.valor", where=_TRANSFER_FILTER),
)
UNIQUE_RULES = (
    *(Unique(table, column) for table, column in _ROW_ID_COLUMNS.items()),
    *(Unique(table, "id") for table in (*_MUNICIPALITY_FACT_TABLES, "controle_carga")),
    Unique("uf", "sigla"),
    Unique("fonte", "sigla"),
)
FOREIGN_KEY_RULES = (
    *(
        Relationship(table, "codigo_ibge", "municipios", "codigo_ibge")
        for table in _MUNICIPALITY_FACT_TABLES
    ),
    *(
        Relationship(table, "id_parlamentar", "pessoas", "id_parlamentar")
        for table in ("candidaturas", "votacao", "emendas")
    ),
    *(
        Relationship(table, "codigo_cargo", "cargo", "codigo")
        for table in ("candidaturas", "votacao")
    ),
    Relationship("emendas", "codigo_funcao", "funcao", "codigo"),
)
ACCEPTED_VALUES_RULES = (
    AcceptedValues("pessoas", "genero", catalogue.GENDERS, severity=WARN),
    AcceptedValues("emendas", "tipo_emenda", catalogue.AMENDMENT_TYPES, severity=WARN),
    AcceptedValues("obras", "status", catalogue.WORK_STATUSES, severity=WARN),
    AcceptedValues("financas", "capag", catalogue.CREDIT_GRADES, severity=WARN),
    AcceptedValues("controle_carga", "status", catalogue.LOAD_STATUSES),
    AcceptedValues("dimensoes", "situacao", catalogue.PARTY_STATUSES),
    AcceptedValues("dimensoes", "esfera", catalogue.SPHERES),
    AcceptedValues("dimensoes", "abrangencia", catalogue.CONSTITUENCIES),
    AcceptedValues("mandatos", "situacao", catalogue.TERM_STATUSES),
)
RANGE_RULES = (
    AcceptedRange("municipios", "area_km2", *catalogue.AREA_RANGE),
    AcceptedRange("obras", "pct_execucao_fisica", 0, 100),
    AcceptedRange("demografia", "idhm", 0, 1),
    AcceptedRange("demografia", "gini", 0, 1),
    AcceptedRange("dimensoes", "ano", *catalogue.ELECTION_YEARS),
    AcceptedRange("votacao", "votos", 0),
    AcceptedRange("emendas", "valor_empenhado", 0),
    AcceptedRange("emendas", "valor_pago", 0),
    AcceptedRange("setoriais", "transferencia.valor", 0, where=_TRANSFER_FILTER),
)

# The rules that determine whether the source tables can be loaded.
QUALITY_GATE_RULES = (
    NotNull("municipios", "nome"),
    *(
        rule
        for rule in NOT_NULL_RULES + RANGE_RULES
        if rule.table not in ("setoriais", "dimensoes")
    ),
    *(
        rule
        for rule in UNIQUE_RULES
        if rule.table in ("municipios", "votacao", "emendas", "obras")
    ),
    Relationship("candidaturas", "id_parlamentar", "pessoas", "id_parlamentar"),
    *(
        rule
        for rule in FOREIGN_KEY_RULES
        if rule.parent == "municipios" and rule.table not in ("emendas", "setoriais")
    ),
    *(
        rule
        for rule in ACCEPTED_VALUES_RULES
        if rule.table in ("pessoas", "financas", "controle_carga")
    ),
)

# The warehouse's composite unique keys, as (source table, row filter, key columns).
COMPOSITE_KEYS = {
    "financas": ("financas", "true", ("codigo_ibge", "ano")),
    "demografia": (
        "demografia",
        "true",
        ("codigo_ibge", "ano_referencia", "fonte_dado"),
    ),
    "gestao": ("setoriais", "tema = 'gestao'", ("codigo_ibge", "ano")),
    "eleicao": ("dimensoes", "tabela = 'eleicao'", ("ano", "tipo")),
    "partido": ("dimensoes", "tabela = 'partido'", ("sigla", "vigencia_inicio")),
}


class _CheckedTables(Inputs):
    """The source tables, plus derived views that rules can reference by table name."""

    def __getitem__(self, name: str) -> DataFrame:
        if name in ("uf", "fonte", "cargo", "funcao"):
            return select_dimension(self, name, "*")
        if name == "mandatos":
            return (
                self["pessoas"]
                .selectExpr("explode(mandatos) AS mandato")
                .select("mandato.*")
            )
        return super().__getitem__(name)


def _listing(
    spark: SparkSession,
    data_dir: str,
    rules: Iterable[Rule],
    build_exprs: Callable[[Rule, str], list[str]],
) -> DataFrame:
    """Union the rules' failures. `build_exprs` maps a rule and its table's id column to SQL select expressions."""
    tables = _CheckedTables(spark, data_dir)
    return union_all(
        _listed(rule, rule.failures(tables), build_exprs) for rule in rules
    )


def _listed(
    rule: Rule, failures: DataFrame, build_exprs: Callable[[Rule, str], list[str]]
) -> DataFrame:
    label_exprs = (f"'{rule.table}' AS tabela", f"'{rule.bare_column}' AS coluna")
    return failures.selectExpr(
        *label_exprs, *build_exprs(rule, _ROW_ID_COLUMNS.get(rule.table, "id"))
    )


def _count_occurrences(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(expr("count(*) AS linhas"))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows with a null in a required column. Empty strings do not count as null."""
    return _count_occurrences(
        _listing(
            spark, data_dir, NOT_NULL_RULES, lambda _, id_column: [f"{id_column} AS id"]
        )
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate values in columns declared unique."""
    return _listing(
        spark, data_dir, UNIQUE_RULES, lambda *_: ["string(valor) AS valor", "linhas"]
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows with an orphan foreign key. The few orphan keys are found first to avoid shuffling fact tables."""
    tables = _CheckedTables(spark, data_dir)

    def find_orphans(rule: Relationship) -> DataFrame:
        child_df = tables[rule.table]
        parent_keys = tables[rule.parent].selectExpr(
            f"{rule.parent_column} AS {rule.column}"
        )
        failures = child_df.join(
            find_orphan_keys(child_df, parent_keys), rule.column, "left_semi"
        )
        return _listed(
            rule,
            failures,
            lambda _, id_column: [id_column, f"string({rule.column}) AS valor"],
        )

    return _count_occurrences(
        union_all(
            run_concurrently(
                spark, (partial(find_orphans, rule) for rule in FOREIGN_KEY_RULES)
            )
        )
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values that are not among a column's accepted values, with the rule's severity."""
    return _listing(
        spark,
        data_dir,
        ACCEPTED_VALUES_RULES,
        lambda rule, _: ["valor", f"'{rule.severity}' AS severidade", "linhas"],
    )


def check_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows with a value outside its accepted range."""

    def build_exprs(rule: Rule, id_column: str) -> list[str]:
        return [
            f"string({id_column}) AS chave",
            f"cast({rule.column} AS decimal(19,4)) AS valor",
        ]

    return _count_occurrences(_listing(spark, data_dir, RANGE_RULES, build_exprs))


def check_composite_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate composite keys, with the lowest and highest row id of each."""
    tables = Inputs(spark, data_dir)
    return union_all(
        find_duplicate_keys(
            tables[table].filter(row_filter),
            key_columns,
            "min(id) AS primeiro_id",
            "max(id) AS ultimo_id",
        ).selectExpr(
            f"'{name}' AS regra",
            f"array({', '.join(f'string({column})' for column in key_columns)}) AS chave",
            "linhas",
            "primeiro_id",
            "ultimo_id",
        )
        for name, (table, row_filter, key_columns) in COMPOSITE_KEYS.items()
    )


def check_municipality_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each municipality code and check its format, its range, and that its state matches and exists."""
    tables = Inputs(spark, data_dir)
    state_prefix, local_code = split_municipality_code("codigo_ibge")
    states = select_dimension(tables, "uf", "codigo AS codigo_uf").distinct()
    return with_exists_flag(tables["municipios"], states, "uf_existe").select(
        "codigo_ibge",
        "codigo_uf",
        is_municipality_code("codigo_ibge").alias("bem_formado"),
        state_prefix.alias("prefixo_uf"),
        local_code.alias("codigo_local"),
        (state_prefix == col("codigo_uf")).alias("uf_confere"),
        col("codigo_ibge").between(*MUNICIPALITY_CODE_RANGE).alias("na_faixa"),
        "uf_existe",
    )


def quality_report(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Run the quality gate rules and report each rule's failures and status.

    All rules always run. With `strict`, `QualityError` is then raised if any has status 'error'; warnings do not raise.
    """
    results = report(Inputs(spark, data_dir), QUALITY_GATE_RULES)
    if strict:
        results = materialize(results)
        raise_on_errors(results)
    return results
