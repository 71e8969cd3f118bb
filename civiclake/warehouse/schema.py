"""Star schema definition: ten dimensions, fourteen fact tables, two history tables and the load audit log.

Parquet does not enforce these constraints. `civiclake.operators.constraints` validates them on write.
"""

from collections.abc import Collection
from dataclasses import dataclass, replace

from civiclake.functions.geometry import MULTIPOLYGON, POINT
from civiclake.sources.inputs import MONEY_TYPE

# Sentinel for columns that default to the load timestamp.
LOAD_TIME = "load time"


@dataclass(frozen=True)
class Field:
    """A column definition.

    `default` is the value, as a string, used when the column is omitted. `parent` is the table a foreign key references.
    """

    name: str
    type: str
    required: bool = False
    max_length: int | None = None
    default: str | None = None
    parent: str | None = None
    generated: bool = False


@dataclass(frozen=True)
class Table:
    """A table definition. The first field is the primary key.

    `natural_key` matches rows across loads, using null-safe equality. If `repeated` is set, duplicates are allowed and
    the natural key is not unique.
    """

    name: str
    fields: tuple[Field, ...]
    unique: tuple[tuple[str, ...], ...] = ()
    partition_by: tuple[str, ...] = ()
    natural_key: tuple[str, ...] = ()
    repeated: bool = False

    @property
    def primary_key(self) -> str:
        return self.fields[0].name

    @property
    def unique_keys(self) -> tuple[tuple[str, ...], ...]:
        return ((self.primary_key,), *self.unique)

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def too_long(self, columns: Collection[str]) -> str:
        """Return a SQL predicate that is true when any of `columns` exceeds its max length."""
        bounded_fields = (
            field for field in self.fields if field.max_length and field.name in columns
        )
        return " OR ".join(
            f"length({field.name}) > {field.max_length}" for field in bounded_fields
        )


# Registry of all tables in dependency order (parents before children).
TABLES: dict[str, Table] = {}


def _register_table(
    name: str,
    *field_groups: list[Field],
    unique: str = "",
    partition_by: str = "",
    grain: str = "",
    repeated: bool = False,
) -> None:
    """Add a table to `TABLES`. A fact table's natural key is its `grain`, falling back to its `unique` key."""
    pk_field, *other_fields = (field for group in field_groups for field in group)
    unique_keys = (tuple(unique.split()),) if unique else ()
    natural_key = (
        tuple((grain or unique).split()) if pk_field.name == "id" else (pk_field.name,)
    )
    fields = (replace(pk_field, required=True), *other_fields)
    TABLES[name] = Table(
        name, fields, unique_keys, tuple(partition_by.split()), natural_key, repeated
    )


def _typed_fields(data_type: str, names: str, **field_options) -> list[Field]:
    return [Field(name, data_type, **field_options) for name in names.split()]


def _string_fields(max_length: int | None, names: str, **field_options) -> list[Field]:
    return _typed_fields("string", names, max_length=max_length, **field_options)


def _foreign_key(
    parent: str, required: bool = False, name: str | None = None
) -> list[Field]:
    parent_pk = TABLES[parent].fields[0]
    return [
        Field(
            name or parent_pk.name,
            parent_pk.type,
            required,
            parent_pk.max_length,
            parent=parent,
        )
    ]


def _timestamp_fields(names: str) -> list[Field]:
    return _typed_fields("timestamp_ntz", names, default=LOAD_TIME)


_PERCENT, _INDEX = "decimal(5,2)", "decimal(5,4)"

_register_table(
    "dim_regiao",
    _typed_fields("smallint", "codigo_regiao"),
    _string_fields(20, "nome", required=True),
)
_register_table(
    "dim_uf",
    _typed_fields("smallint", "codigo_uf"),
    _string_fields(2, "sigla", required=True),
    _string_fields(50, "nome", required=True),
    _foreign_key("dim_regiao", required=True),
    _typed_fields(MULTIPOLYGON, "geom"),
    unique="sigla",
)

# Max name length for each level at which municipalities are grouped within a state.
GROUPING_NAME_LENGTHS = {
    "mesorregiao": 120,
    "microrregiao": 120,
    "regiao_imediata": 150,
    "regiao_intermediaria": 150,
}

_register_table(
    "dim_municipio",
    _string_fields(7, "codigo_ibge"),
    _string_fields(120, "nome nome_normalizado", required=True),
    _foreign_key("dim_uf", required=True),
    *(
        _typed_fields("int", f"codigo_{level}")
        + _string_fields(length, f"nome_{level}")
        for level, length in GROUPING_NAME_LENGTHS.items()
    ),
    _typed_fields("boolean", "capital", default="false"),
    _typed_fields("decimal(12,3)", "area_km2"),
    _typed_fields(MULTIPOLYGON, "geom"),
    _typed_fields(POINT, "centroide"),
    _timestamp_fields("created_at updated_at"),
)
_register_table(
    "dim_partido",
    _typed_fields("int", "id_partido", generated=True),
    _string_fields(25, "sigla", required=True),
    _string_fields(200, "nome", required=True),
    _typed_fields("smallint", "numero", required=True),
    _typed_fields("date", "data_criacao"),
    _string_fields(30, "situacao", default="Ativo"),
    _typed_fields("date", "vigencia_inicio", required=True, default="1900-01-01"),
    _typed_fields("date", "vigencia_fim"),
    unique="sigla vigencia_inicio",
)
_register_table(
    "dim_parlamentar",
    _typed_fields("int", "id_parlamentar", generated=True),
    _string_fields(64, "cpf_hash"),
    _string_fields(20, "titulo_eleitor"),
    _string_fields(200, "nome_completo", required=True),
    _string_fields(100, "nome_urna"),
    _string_fields(200, "nome_social"),
    _typed_fields("date", "data_nascimento"),
    _string_fields(20, "genero"),
    _string_fields(30, "raca_cor"),
    _string_fields(50, "grau_instrucao"),
    _foreign_key("dim_municipio", name="naturalidade_ibge"),
    _string_fields(200, "email"),
    _foreign_key("dim_partido", name="partido_atual_id"),
    _string_fields(None, "foto_url"),
    _timestamp_fields("created_at updated_at"),
)
_register_table(
    "dim_cargo",
    _typed_fields("int", "id_cargo", generated=True),
    _typed_fields("smallint", "codigo_tse"),
    _string_fields(50, "nome", required=True),
    _string_fields(20, "esfera abrangencia", required=True),
    unique="codigo_tse",
)
_register_table(
    "dim_eleicao",
    _typed_fields("int", "id_eleicao", generated=True),
    _typed_fields("smallint", "ano", required=True),
    _string_fields(30, "tipo", required=True),
    _string_fields(100, "descricao"),
    _typed_fields("date", "data_1turno data_2turno"),
    unique="ano tipo",
)
_register_table(
    "dim_funcao_orcamentaria",
    _string_fields(5, "codigo_funcao"),
    _string_fields(100, "nome_funcao", required=True),
    _string_fields(5, "codigo_subfuncao"),
    _string_fields(100, "nome_subfuncao"),
)
_register_table(
    "dim_tempo",
    _typed_fields("date", "data"),
    _typed_fields("smallint", "ano mes trimestre semestre dia_semana", required=True),
    _string_fields(15, "nome_mes", required=True),
    _string_fields(7, "ano_mes", required=True),
)
_register_table(
    "dim_fonte",
    _typed_fields("int", "id_fonte", generated=True),
    _string_fields(10, "codigo", required=True),
    _string_fields(100, "nome", required=True),
    _string_fields(100, "orgao"),
    _string_fields(None, "url"),
    _string_fields(50, "formato"),
    _string_fields(30, "frequencia"),
    unique="codigo",
)

_ID_FIELDS = _typed_fields("bigint", "id", generated=True)
_YEARLY_FIELDS = (
    _ID_FIELDS
    + _foreign_key("dim_municipio", required=True)
    + _typed_fields("smallint", "ano", required=True)
)
_MONTHLY_FIELDS = _YEARLY_FIELDS + _typed_fields("smallint", "mes")
_LINEAGE_FIELDS = _foreign_key("dim_fonte") + _timestamp_fields("data_carga created_at")

_register_table(
    "fato_candidatura",
    _ID_FIELDS,
    *(
        _foreign_key(parent, required=True)
        for parent in ("dim_eleicao", "dim_parlamentar", "dim_cargo", "dim_partido")
    ),
    _typed_fields("int", "numero_candidato"),
    _foreign_key("dim_municipio"),
    _foreign_key("dim_uf"),
    _string_fields(300, "coligacao"),
    _string_fields(30, "situacao_candidatura situacao_turno"),
    _string_fields(100, "nome_urna"),
    _typed_fields(MONEY_TYPE, "despesa_campanha bens_declarados"),
    _foreign_key("dim_fonte"),
    _timestamp_fields("created_at"),
    partition_by="id_eleicao",
    grain="id_parlamentar codigo_ibge id_eleicao id_cargo",
)
_register_table(
    "fato_votacao",
    _ID_FIELDS,
    _foreign_key("dim_eleicao", required=True),
    _typed_fields("smallint", "turno", required=True, default="1"),
    *(
        _foreign_key(parent, required=True)
        for parent in ("dim_cargo", "dim_parlamentar", "dim_partido", "dim_municipio")
    ),
    _typed_fields("smallint", "zona_eleitoral"),
    _typed_fields("int", "votos", required=True, default="0"),
    _typed_fields("decimal(6,4)", "percentual_votos"),
    _string_fields(30, "situacao"),
    _foreign_key("dim_fonte"),
    _timestamp_fields("created_at"),
    partition_by="id_eleicao",
    grain="id_parlamentar codigo_ibge id_eleicao turno id_cargo zona_eleitoral",
)
_register_table(
    "fato_emenda",
    _ID_FIELDS,
    _typed_fields("smallint", "ano_loa", required=True),
    _string_fields(30, "numero_emenda"),
    _string_fields(40, "tipo_emenda", required=True),
    _foreign_key("dim_parlamentar"),
    _string_fields(200, "nome_autor"),
    *(
        _foreign_key(parent)
        for parent in ("dim_municipio", "dim_uf", "dim_funcao_orcamentaria")
    ),
    _string_fields(200, "programa acao"),
    _typed_fields(
        MONEY_TYPE,
        "valor_empenhado valor_liquidado valor_pago valor_resto_pagar",
        default="0",
    ),
    _string_fields(50, "situacao"),
    _string_fields(20, "beneficiario_cnpj"),
    _string_fields(200, "beneficiario_nome"),
    _LINEAGE_FIELDS,
    partition_by="ano_loa",
    grain="numero_emenda codigo_ibge ano_loa id_fonte tipo_emenda nome_autor beneficiario_cnpj situacao"
    " codigo_funcao valor_empenhado valor_pago",
    repeated=True,
)
_register_table(
    "fato_obra_pac",
    _ID_FIELDS,
    _string_fields(50, "id_obra_externo"),
    _foreign_key("dim_municipio", required=True),
    _string_fields(500, "nome_obra"),
    _string_fields(None, "descricao"),
    _string_fields(80, "eixo"),
    _string_fields(120, "subeixo"),
    _string_fields(200, "programa executor"),
    _typed_fields(MONEY_TYPE, "valor_total valor_executado"),
    _typed_fields(_PERCENT, "pct_execucao_fisica pct_execucao_financeira"),
    _string_fields(40, "status"),
    _typed_fields("date", "data_inicio data_previsao_fim data_conclusao"),
    _typed_fields("decimal(10,7)", "latitude longitude"),
    _LINEAGE_FIELDS,
    grain="id_obra_externo codigo_ibge",
)
_register_table(
    "fato_financas",
    _YEARLY_FIELDS,
    _typed_fields("int", "populacao_ref"),
    _typed_fields(
        MONEY_TYPE,
        "receita_total receita_corrente receita_tributaria receita_iss receita_iptu receita_itbi",
    ),
    _typed_fields(
        MONEY_TYPE,
        "receita_transferencias receita_fpm receita_icms receita_fundeb receita_capital",
    ),
    _typed_fields(
        MONEY_TYPE,
        "despesa_total despesa_corrente despesa_pessoal despesa_custeio despesa_capital despesa_investimento",
    ),
    _typed_fields(
        MONEY_TYPE,
        "despesa_saude despesa_educacao despesa_assistencia despesa_urbanismo despesa_seguranca",
    ),
    _typed_fields(MONEY_TYPE, "despesa_saneamento"),
    _typed_fields(_PERCENT, "pct_pessoal_rcl pct_saude pct_educacao"),
    _typed_fields(MONEY_TYPE, "superavit_primario divida_consolidada"),
    _string_fields(1, "capag"),
    _LINEAGE_FIELDS,
    unique="codigo_ibge ano",
    partition_by="ano",
)
_register_table(
    "fato_demografia",
    _ID_FIELDS,
    _foreign_key("dim_municipio", required=True),
    _typed_fields("smallint", "ano_referencia", required=True),
    _string_fields(30, "fonte_dado"),
    _typed_fields(
        "int",
        "populacao_total populacao_urbana populacao_rural populacao_masculina populacao_feminina",
    ),
    _typed_fields("decimal(10,2)", "densidade_demografica"),
    _typed_fields(_PERCENT, "taxa_urbanizacao"),
    _typed_fields(MONEY_TYPE, "pib_total"),
    _typed_fields("decimal(12,2)", "pib_per_capita"),
    _typed_fields(
        MONEY_TYPE, "pib_agropecuaria pib_industria pib_servicos pib_administracao"
    ),
    _typed_fields(_INDEX, "idhm idhm_educacao idhm_renda idhm_longevidade gini"),
    _typed_fields("decimal(10,2)", "salario_medio_mensal renda_per_capita"),
    _typed_fields(_PERCENT, "pct_pobreza pct_extrema_pobreza taxa_ocupacao"),
    _typed_fields("int", "empregos_formais"),
    _typed_fields("decimal(6,2)", "taxa_mortalidade_infantil"),
    _typed_fields("decimal(4,1)", "esperanca_vida"),
    _typed_fields(_PERCENT, "taxa_analfabetismo"),
    _LINEAGE_FIELDS,
    unique="codigo_ibge ano_referencia fonte_dado",
    partition_by="ano_referencia",
)
_register_table(
    "fato_transferencia",
    _MONTHLY_FIELDS,
    _string_fields(60, "tipo_transferencia", required=True),
    _string_fields(200, "programa"),
    _typed_fields(MONEY_TYPE, "valor", required=True),
    _LINEAGE_FIELDS,
    partition_by="ano",
    grain="codigo_ibge ano mes tipo_transferencia",
)
_register_table(
    "fato_saude",
    _YEARLY_FIELDS,
    _typed_fields(_PERCENT, "cobertura_esf cobertura_acs"),
    _typed_fields("int", "equipes_esf total_estabelecimentos leitos_sus leitos_uti"),
    _typed_fields("int", "internacoes_sus obitos_geral nascidos_vivos"),
    _typed_fields("decimal(6,2)", "mortalidade_infantil"),
    _typed_fields(_PERCENT, "cobertura_vacinal"),
    _typed_fields(MONEY_TYPE, "repasse_fns_total repasse_pab repasse_mac"),
    _LINEAGE_FIELDS,
    unique="codigo_ibge ano",
    partition_by="ano",
)
_register_table(
    "fato_educacao",
    _YEARLY_FIELDS,
    _typed_fields("int", "total_escolas"),
    _typed_fields(
        "int", "escolas_municipais escolas_estaduais escolas_federais escolas_privadas"
    ),
    _typed_fields(
        "int",
        "matriculas_total matriculas_creche matriculas_pre_escola matriculas_fundamental matriculas_medio",
    ),
    _typed_fields("int", "matriculas_eja"),
    _typed_fields("int", "total_docentes docentes_superior"),
    _typed_fields("decimal(3,1)", "ideb_anos_iniciais ideb_anos_finais"),
    _typed_fields(_PERCENT, "taxa_aprovacao taxa_abandono taxa_distorcao_idade"),
    _typed_fields(MONEY_TYPE, "repasse_fnde_total repasse_pnae repasse_pdde"),
    _LINEAGE_FIELDS,
    unique="codigo_ibge ano",
    partition_by="ano",
)
_register_table(
    "fato_emprego",
    _MONTHLY_FIELDS,
    _string_fields(20, "fonte_dado"),
    _typed_fields("int", "admissoes desligamentos saldo_emprego estoque_empregos"),
    _typed_fields(MONEY_TYPE, "massa_salarial"),
    _typed_fields("decimal(10,2)", "salario_medio"),
    _typed_fields("int", "total_estabelecimentos familias_cadastro_unico"),
    _typed_fields("int", "beneficiarios_bolsa_familia"),
    _typed_fields(MONEY_TYPE, "valor_bolsa_familia"),
    _typed_fields("int", "beneficiarios_bpc"),
    _typed_fields(MONEY_TYPE, "valor_bpc"),
    _LINEAGE_FIELDS,
    partition_by="ano",
    grain="codigo_ibge ano mes",
)
_register_table(
    "fato_infraestrutura",
    _YEARLY_FIELDS,
    _typed_fields(
        _PERCENT,
        "cobertura_agua cobertura_esgoto tratamento_esgoto perdas_agua cobertura_coleta_lixo",
    ),
    _typed_fields("int", "consumidores_energia"),
    _typed_fields("decimal(12,2)", "consumo_energia_mwh geracao_distribuida_kw"),
    _typed_fields("int", "acessos_banda_larga acessos_movel"),
    _typed_fields("boolean", "cobertura_4g cobertura_5g"),
    _LINEAGE_FIELDS,
    unique="codigo_ibge ano",
    partition_by="ano",
)
_register_table(
    "fato_seguranca",
    _MONTHLY_FIELDS,
    _typed_fields("int", "homicidios latrocinios roubos furtos trafico_drogas"),
    _typed_fields("decimal(6,2)", "taxa_homicidios_100k"),
    _LINEAGE_FIELDS,
    partition_by="ano",
    grain="codigo_ibge ano mes",
)
_register_table(
    "fato_meio_ambiente",
    _YEARLY_FIELDS,
    _typed_fields("decimal(10,3)", "desmatamento_km2"),
    _typed_fields("decimal(12,3)", "desmatamento_acumulado"),
    _typed_fields("decimal(10,3)", "area_protegida_km2"),
    _typed_fields(_PERCENT, "pct_area_protegida"),
    _typed_fields("int", "focos_incendio"),
    _string_fields(30, "bioma_predominante"),
    _LINEAGE_FIELDS,
    partition_by="ano",
    grain="codigo_ibge ano",
)
_register_table(
    "fato_gestao_municipal",
    _YEARLY_FIELDS,
    _string_fields(200, "nome_prefeito"),
    _string_fields(25, "partido_prefeito"),
    _string_fields(200, "vice_prefeito"),
    _typed_fields(
        "boolean",
        "tem_plano_diretor tem_conselho_saude tem_conselho_educacao tem_conselho_meio_ambiente",
    ),
    _typed_fields("boolean", "tem_guarda_municipal"),
    _typed_fields(
        "int", "total_servidores servidores_estatutarios servidores_comissionados"
    ),
    _typed_fields("smallint", "total_vereadores"),
    _LINEAGE_FIELDS,
    unique="codigo_ibge ano",
    partition_by="ano",
)
_register_table(
    "hist_filiacao_partidaria",
    _ID_FIELDS,
    _foreign_key("dim_parlamentar", required=True),
    _foreign_key("dim_partido", required=True),
    _typed_fields("date", "data_filiacao data_desfiliacao"),
    _string_fields(100, "motivo"),
    grain="id_parlamentar data_filiacao data_desfiliacao motivo id_partido",
    repeated=True,
)
_register_table(
    "hist_mandato",
    _ID_FIELDS,
    *(
        _foreign_key(parent, required=True)
        for parent in ("dim_parlamentar", "dim_cargo", "dim_eleicao")
    ),
    *(_foreign_key(parent) for parent in ("dim_municipio", "dim_uf", "dim_partido")),
    _typed_fields("date", "inicio_mandato fim_mandato"),
    _string_fields(30, "situacao", default="Exercício"),
    grain="id_parlamentar id_cargo codigo_ibge codigo_uf inicio_mandato fim_mandato situacao",
    repeated=True,
)
_register_table(
    "controle_carga",
    _ID_FIELDS,
    # The audit log records every run, so this must hold source IDs that overflow the dimension's int key.
    _typed_fields("bigint", "id_fonte", required=True, parent="dim_fonte"),
    _string_fields(60, "tabela_destino", required=True),
    _typed_fields("date", "data_referencia"),
    _typed_fields(
        "int",
        "registros_brutos registros_inseridos registros_atualizados registros_erros",
    ),
    _string_fields(None, "arquivo_origem"),
    _string_fields(64, "hash_arquivo"),
    _typed_fields("int", "duracao_segundos"),
    _string_fields(20, "status", default="Sucesso"),
    _string_fields(None, "erro_mensagem"),
    _timestamp_fields("executado_em"),
)
