"""Brazil's regions, states, elected offices and main public data sources, for seeding a new warehouse."""

from pyspark.sql import DataFrame, SparkSession

from civiclake.sources.inputs import SOURCE_SCHEMAS
from civiclake.sources.literals import create_literal_df

# Region codes from IBGE, the national statistics institute.
REGIONS = {1: "Norte", 2: "Nordeste", 3: "Sudeste", 4: "Sul", 5: "Centro-Oeste"}

# IBGE state codes, with abbreviation and name. The first digit is the region code.
STATES = {
    11: ("RO", "Rondônia"),
    12: ("AC", "Acre"),
    13: ("AM", "Amazonas"),
    14: ("RR", "Roraima"),
    15: ("PA", "Pará"),
    16: ("AP", "Amapá"),
    17: ("TO", "Tocantins"),
    21: ("MA", "Maranhão"),
    22: ("PI", "Piauí"),
    23: ("CE", "Ceará"),
    24: ("RN", "Rio Grande do Norte"),
    25: ("PB", "Paraíba"),
    26: ("PE", "Pernambuco"),
    27: ("AL", "Alagoas"),
    28: ("SE", "Sergipe"),
    29: ("BA", "Bahia"),
    31: ("MG", "Minas Gerais"),
    32: ("ES", "Espírito Santo"),
    33: ("RJ", "Rio de Janeiro"),
    35: ("SP", "São Paulo"),
    41: ("PR", "Paraná"),
    42: ("SC", "Santa Catarina"),
    43: ("RS", "Rio Grande do Sul"),
    50: ("MS", "Mato Grosso do Sul"),
    51: ("MT", "Mato Grosso"),
    52: ("GO", "Goiás"),
    53: ("DF", "Distrito Federal"),
}

# Office codes from TSE, the electoral court, with name, level of government and constituency.
OFFICES = {
    1: ("Presidente", "Federal", "Nacional"),
    2: ("Vice-Presidente", "Federal", "Nacional"),
    3: ("Governador", "Estadual", "Estado"),
    4: ("Vice-Governador", "Estadual", "Estado"),
    5: ("Senador", "Federal", "Estado"),
    6: ("Deputado Federal", "Federal", "Estado"),
    7: ("Deputado Estadual", "Estadual", "Estado"),
    8: ("Deputado Distrital", "Estadual", "Estado"),
    11: ("Prefeito", "Municipal", "Município"),
    12: ("Vice-Prefeito", "Municipal", "Município"),
    13: ("Vereador", "Municipal", "Município"),
}

# Public data sources by catalogue code, with name, publisher, URL, format and update frequency.
SOURCES = {
    "G01": (
        "IBGE Cidades",
        "IBGE",
        "https://cidades.ibge.gov.br/",
        "API / JSON",
        "Anual",
    ),
    "G02": (
        "SIDRA / Agregados",
        "IBGE",
        "https://sidra.ibge.gov.br/",
        "API REST",
        "Variável",
    ),
    "G03": (
        "API de Localidades",
        "IBGE",
        "https://servicodados.ibge.gov.br/api/v1/localidades/",
        "API REST",
        "Eventual",
    ),
    "G04": (
        "Censo 2022",
        "IBGE",
        "https://censo2022.ibge.gov.br/",
        "CSV / API",
        "Decenal",
    ),
    "G05": (
        "Malhas Territoriais",
        "IBGE",
        "https://www.ibge.gov.br/geociencias/malhas-territoriais.html",
        "GeoJSON",
        "Eventual",
    ),
    "E01": (
        "Repositório Eleitoral",
        "TSE",
        "https://dadosabertos.tse.jus.br/dataset/",
        "CSV",
        "Pós-eleição",
    ),
    "E03": (
        "CEPESP Data",
        "FGV/CEPESP",
        "https://cepesp.io/",
        "API / CSV",
        "Pós-eleição",
    ),
    "P04": (
        "Portal Transparência - Emendas",
        "CGU",
        "https://portaldatransparencia.gov.br/emendas",
        "API / CSV",
        "Diária",
    ),
    "I01": (
        "Obras.gov.br",
        "Min. Gestão",
        "https://obras.gov.br/",
        "API / CSV",
        "Mensal",
    ),
    "F01": (
        "SICONFI / Finbra",
        "Tesouro Nacional",
        "https://siconfi.tesouro.gov.br/",
        "API / CSV",
        "Anual",
    ),
}


def build_official_dimensions(spark: SparkSession) -> DataFrame:
    """Return the reference data above as a DataFrame with the schema of the `dimensoes` source table."""
    sources_by_id = {
        source_id: (code, *source)
        for source_id, (code, source) in enumerate(SOURCES.items(), start=1)
    }
    dimensions = [
        (
            "fonte",
            ("sigla", "nome", "orgao", "url", "formato", "frequencia"),
            sources_by_id,
        ),
        ("regiao", ("nome",), {code: (name,) for code, name in REGIONS.items()}),
        (
            "uf",
            ("sigla", "nome", "codigo_regiao"),
            {code: (*state, code // 10) for code, state in STATES.items()},
        ),
        ("cargo", ("nome", "esfera", "abrangencia"), OFFICES),
    ]
    records = [
        {"tabela": dimension, "codigo": code, **dict(zip(columns, values))}
        for dimension, columns, values_by_code in dimensions
        for code, values in values_by_code.items()
    ]
    rows = ({"id": row_id, **record} for row_id, record in enumerate(records, start=1))
    return create_literal_df(spark, rows, SOURCE_SCHEMAS["dimensoes"])
