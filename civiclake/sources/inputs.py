"""Source tables, each stored as a Parquet file or directory named `<table>.parquet` and read with an explicit schema.

In every fact table, `id` increases in arrival order. A correction reuses a natural key with a higher `id`, and a
replay is an exact duplicate of a row.
"""

from collections.abc import Iterator, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from civiclake.functions.geometry import MULTIPOLYGON
from civiclake.sources.literals import create_literal_df

Tables = Mapping[str, DataFrame]

MONEY_TYPE = "decimal(15,2)"
_LINEAGE_SCHEMA = "id_fonte bigint, data_carga timestamp_ntz"

SOURCE_SCHEMAS = {
    "dimensoes": """
        id bigint, tabela string, codigo int, nome string, sigla string, codigo_regiao smallint,
        esfera string, abrangencia string, ano smallint, tipo string, data_1turno date, data_2turno date,
        numero smallint, situacao string, vigencia_inicio date, vigencia_fim date, id_sucessor bigint,
        orgao string, url string, formato string, frequencia string""",
    "municipios": f"""
        codigo_ibge string, nome string, codigo_uf smallint,
        codigo_mesorregiao int, nome_mesorregiao string, codigo_microrregiao int, nome_microrregiao string,
        codigo_regiao_imediata int, nome_regiao_imediata string,
        codigo_regiao_intermediaria int, nome_regiao_intermediaria string,
        capital boolean, area_km2 decimal(12,3), geom {MULTIPOLYGON},
        created_at timestamp_ntz, updated_at timestamp_ntz""",
    "pessoas": """
        id_parlamentar bigint, cpf string, titulo_eleitor string, nome_completo string, data_nascimento date,
        genero string, grau_instrucao string, naturalidade_ibge string,
        filiacoes array<struct<sigla_partido:string, data_filiacao:date, data_desfiliacao:date, motivo:string>>,
        mandatos array<struct<codigo_cargo:smallint, codigo_ibge:string, codigo_uf:smallint,
            sigla_partido:string, inicio_mandato:date, fim_mandato:date, situacao:string>>,
        id_fonte bigint""",
    "candidaturas": f"""
        id bigint, ano_eleicao smallint, tipo_eleicao string, codigo_cargo smallint, id_parlamentar bigint,
        sigla_partido string, codigo_ibge string, codigo_uf smallint, coligacao string,
        situacao_candidatura string, situacao_turno string, despesa_campanha {MONEY_TYPE}, bens_declarados {MONEY_TYPE},
        {_LINEAGE_SCHEMA}""",
    "votacao": f"""
        id bigint, ano_eleicao smallint, tipo_eleicao string, turno smallint, codigo_cargo smallint,
        id_parlamentar bigint, sigla_partido string, codigo_ibge string, zona_eleitoral smallint, votos int,
        {_LINEAGE_SCHEMA}""",
    "emendas": f"""
        id bigint, ano_loa smallint, numero_emenda string, tipo_emenda string, id_parlamentar bigint,
        nome_autor string, codigo_ibge string, nome_municipio string, codigo_uf smallint,
        codigo_funcao smallint, valor_empenhado {MONEY_TYPE}, valor_pago {MONEY_TYPE}, situacao string,
        beneficiario_cnpj string, {_LINEAGE_SCHEMA}""",
    "obras": f"""
        id bigint, id_obra_externo string, codigo_ibge string, nome_obra string, descricao string, eixo string,
        executor string, valor_total {MONEY_TYPE}, valor_executado {MONEY_TYPE}, pct_execucao_fisica decimal(5,2),
        status string, data_inicio date, data_previsao_fim date, data_conclusao date,
        latitude decimal(10,7), longitude decimal(10,7), data_referencia date, {_LINEAGE_SCHEMA}""",
    "financas": f"""
        id bigint, codigo_ibge string, ano smallint, populacao_ref int, receita_total {MONEY_TYPE},
        receita_corrente_liquida {MONEY_TYPE}, receita_tributaria {MONEY_TYPE}, receita_transferencias {MONEY_TYPE},
        despesa_total {MONEY_TYPE}, despesa_pessoal {MONEY_TYPE}, despesa_investimento {MONEY_TYPE}, despesa_saude {MONEY_TYPE},
        despesa_educacao {MONEY_TYPE}, divida_consolidada {MONEY_TYPE}, capag string, {_LINEAGE_SCHEMA}""",
    "demografia": f"""
        id bigint, codigo_ibge string, ano_referencia smallint, fonte_dado string, populacao_total int,
        populacao_urbana int, pib_total {MONEY_TYPE}, idhm decimal(5,4), gini decimal(5,4),
        renda_per_capita decimal(10,2), pct_pobreza decimal(5,2), taxa_analfabetismo decimal(5,2),
        esperanca_vida decimal(4,1), {_LINEAGE_SCHEMA}""",
    "setoriais": f"""
        id bigint, tema string, codigo_ibge string, ano smallint, mes smallint, unidade string,
        transferencia struct<tipo_transferencia:string, valor:{MONEY_TYPE}>,
        saude struct<leitos_sus:int, leitos_uti:int, equipes_esf:int>,
        vitais struct<nascidos_vivos:int, obitos_geral:int, obitos_infantis:int>,
        escola struct<dependencia:string, matriculas_creche:int, matriculas_pre_escola:int,
            matriculas_fundamental:int, matriculas_medio:int, matriculas_eja:int, total_docentes:int>,
        emprego struct<admissoes:int, desligamentos:int, estoque_empregos:int, massa_salarial:{MONEY_TYPE}>,
        saneamento struct<populacao_area:int, atendidos_agua:int, atendidos_esgoto:int>,
        energia struct<consumidores_energia:int, consumo_energia_mwh:decimal(12,2)>,
        telecom struct<acessos_banda_larga:int, acessos_movel:int, cobertura_4g:boolean, cobertura_5g:boolean>,
        seguranca struct<homicidios:int, roubos:int, furtos:int>,
        ambiente struct<bioma:string, area_km2:decimal(10,3), desmatamento_km2:decimal(10,3),
            area_protegida_km2:decimal(10,3), focos_incendio:int>,
        gestao struct<nome_prefeito:string, partido_prefeito:string, total_vereadores:smallint,
            tem_plano_diretor:boolean, tem_conselho_saude:boolean, tem_guarda_municipal:boolean,
            total_servidores:int>,
        {_LINEAGE_SCHEMA}""",
    "avaliacoes": f"""
        id bigint, codigo_ibge string, ano smallint, ideb_anos_iniciais decimal(3,1), ideb_anos_finais decimal(3,1),
        taxa_aprovacao decimal(5,2), taxa_abandono decimal(5,2), taxa_distorcao_idade decimal(5,2), {_LINEAGE_SCHEMA}""",
    "arquivos": """
        id bigint, id_fonte bigint, conjunto string, nome_arquivo string, codificacao string,
        recebido_em timestamp_ntz, conteudo binary""",
    "controle_carga": """
        id bigint, id_fonte bigint, tabela_destino string, data_referencia date, registros_brutos int,
        registros_inseridos int, registros_atualizados int, registros_erros int, arquivo_origem string,
        hash_arquivo string, duracao_segundos int, status string, erro_mensagem string,
        executado_em timestamp_ntz""",
}

# Files too large for one `arquivos` row, split into pages at record boundaries. Created when the first one lands.
PAGES_TABLE = "paginas"
SCHEMAS = SOURCE_SCHEMAS | {
    PAGES_TABLE: f"{SOURCE_SCHEMAS['arquivos']}, pagina bigint, tamanho bigint, hash_arquivo string"
}


class Inputs(Tables):
    """A mapping from table name to DataFrame for the source tables in a directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")

    def __getitem__(self, name: str) -> DataFrame:
        if name == PAGES_TABLE and not self._has_pages():
            raise KeyError(name)
        return self._read(name)

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS if self._has_pages() else SOURCE_SCHEMAS)

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def path(self, name: str) -> str:
        """Return the storage path of a source table."""
        return f"{self.data_dir}/{name}.parquet"

    def or_empty(self, name: str) -> DataFrame:
        """Read a source table, or return an empty DataFrame with its schema if it does not exist yet."""
        try:
            return self._read(name)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return create_literal_df(self.spark, [], SCHEMAS[name])

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def _has_pages(self) -> bool:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(PAGES_TABLE))
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path)


def select_dimension(tables: Tables, dimension: str, *columns: str) -> DataFrame:
    """Select SQL expressions from one small dimension, such as 'uf' or 'partido'."""
    return tables["dimensoes"].filter(col("tabela") == dimension).selectExpr(*columns)
