from hashlib import sha256

import pytest
from civiclake.loads.files import pending_files
from tests import plain
from tests.support import read_source_rows, collect_tuples

MAX_LENGTHS = {
    "numero_emenda": 30,
    "tipo_emenda": 40,
    "nome_autor": 200,
    "codigo_ibge": 7,
}
AMOUNT_COLUMNS = ("valor_empenhado", "valor_pago")
NULL_VALUES = dict.fromkeys(("ano_loa", *MAX_LENGTHS, *AMOUNT_COLUMNS))


def small_integer(text):
    if not -(2**15) <= int(text) < 2**15:
        raise ValueError(text)
    return int(text)


def validate_record(record, municipality_codes):
    if record is None:
        return "campos", NULL_VALUES
    values = {
        name: record.get(name, "0" if name in AMOUNT_COLUMNS else "").strip(" ") or None
        for name in NULL_VALUES
    }
    try:
        for name, parse in {
            "ano_loa": small_integer,
            **dict.fromkeys(AMOUNT_COLUMNS, plain.parse_number),
        }.items():
            values[name] = values[name] and parse(values[name])
    except ValueError:
        return "tipo", NULL_VALUES
    if values["ano_loa"] is None or values["tipo_emenda"] is None:
        return "nulo", NULL_VALUES
    if any(
        len(values[name] or "") > max_length for name, max_length in MAX_LENGTHS.items()
    ):
        return "tamanho", NULL_VALUES
    return (
        (None, values)
        if values["codigo_ibge"] in {None, *municipality_codes}
        else ("municipio", NULL_VALUES)
    )


def validate_amendment_files(data_dir):
    """Return the amendment files, oldest first, each with its hash, validation results and accepted records."""
    municipality_codes = {
        row["codigo_ibge"] for row in read_source_rows(data_dir, "municipios")
    }
    files = [
        file
        for file in read_source_rows(data_dir, "arquivos")
        if file["conjunto"] == "emendas"
    ]
    for file in files:
        records = plain.csv_records(file, "ano_loa")
        file["readable"], file["hash"] = (
            records is not None,
            sha256(file["conteudo"]).hexdigest(),
        )
        file["checked"] = [
            validate_record(record, municipality_codes) for record in records or []
        ]
        file["accepted"] = [
            values for reason, values in file["checked"] if reason is None
        ]
    return sorted(files, key=lambda file: file["id"])


def total(rows, column):
    values = [row[column] for row in rows if row[column] is not None]
    return sum(values) if values else None


def test_force_includes_already_loaded_files(spark, make_inputs):
    successful_run = {
        "arquivo_origem": "a",
        "hash_arquivo": sha256(b"").hexdigest(),
        "status": "Sucesso",
    }
    data_dir = make_inputs(
        arquivos=[{"nome_arquivo": "a"}, {"nome_arquivo": "b"}],
        controle_carga=[successful_run],
    )
    assert collect_tuples(pending_files(spark, data_dir), "id", "motivo") == [
        (2, "novo")
    ]
    assert collect_tuples(
        pending_files(spark, data_dir, force=True), "id", "motivo"
    ) == [(1, "forcado"), (2, "novo")]
