"""Parse typed CSV records from landed files or directly from a file system."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    concat,
    expr,
    get,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    translate,
    try_to_date,
    when,
    year,
)

from civiclake.sources.landing import file_metadata_columns, decoded_text


@dataclass(frozen=True)
class Dialect:
    """CSV format options. The defaults parse semicolon-delimited values such as `1.234,56` and `31/12/2024`."""

    separator: str = ";"
    quote: str = '"'
    thousands_mark: str = "."
    decimal_mark: str = ","
    date_pattern: str = "dd/MM/yyyy"
    trim: bool = False

    def clean(self, text: Column) -> Column:
        """Trim the field if `trim` is set, and convert empty strings to null."""
        return nullif(F.trim(text) if self.trim else text, lit(""))

    def parse(self, text: Column, data_type: str) -> Column:
        """Cast text to `data_type`, returning null if it is malformed or out of range. Extra decimals are rounded."""
        if data_type.startswith("decimal"):
            thousands_pattern = (
                rf"[0-9]{{1,3}}(?:{re.escape(self.thousands_mark)}[0-9]{{3}})++"
            )
            number_pattern = rf"\A-?(?:{thousands_pattern}|[0-9]++)(?:{re.escape(self.decimal_mark)}[0-9]++)?\z"
            normalized = translate(text, self.decimal_mark + self.thousands_mark, ".")
            return when(text.rlike(number_pattern), normalized.try_cast(data_type))
        if data_type.endswith("int"):
            return when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast(data_type))
        if data_type == "date":
            parsed_date = try_to_date(text, self.date_pattern)
            return when(year(parsed_date).between(1, 9999), parsed_date)
        return text.try_cast(data_type)


@dataclass(frozen=True)
class CsvLayout:
    """The expected schema of a CSV file. `columns` maps names to types and is matched to the header in any order.

    A file is rejected if its header lacks the `required` column, or any column when `full_header` is set. `defaults`
    supplies raw values for columns missing from the header; empty fields stay null.
    """

    columns: Mapping[str, str]
    required: str
    dialect: Dialect = Dialect()
    defaults: Mapping[str, str] = field(default_factory=dict)
    full_header: bool = False


def parse_csv_records(files_df: DataFrame, layout: CsvLayout) -> DataFrame:
    """Parse landed files into typed records, using each file's own encoding and header.

    Each record has the file metadata, the layout's columns, `linha` (1-based record number), `texto` (raw text) and
    `erros`: the columns that failed to parse, or just 'campos' if the field count differs from the header's. A file
    with no records yields one row with a null `linha`; if the file was unreadable, `falha` holds the reason.
    """
    separator = re.escape(layout.dialect.separator)
    quote = re.escape(layout.dialect.quote)
    # Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
    quoted_pattern = f"{quote}((?:[^{quote}]++|{quote}{quote})*+){quote}?+"
    field_pattern = rf"(?:{quoted_pattern})?+[^{separator}\r\n]*+"
    record_pattern = rf"(?<![^\r\n])(?![ ]*+(?:[\r\n]|\z)){field_pattern}(?:{separator}{field_pattern})*+"

    def split_fields(record: Column) -> Column:
        terminated = concat(record, lit(layout.dialect.separator))
        return regexp_extract_all(
            terminated, lit(rf"\G({field_pattern}){separator}"), 1
        )

    def unquote(text: Column) -> Column:
        quote_char = layout.dialect.quote
        unescaped = replace(
            regexp_replace(text, rf"\A{quoted_pattern}", "$1"),
            lit(quote_char * 2),
            lit(quote_char),
        )
        return when(text.startswith(quote_char), unescaped).otherwise(text)

    metadata_columns = file_metadata_columns(files_df)
    header = transform(
        split_fields(get("_records", 0)), lambda name: F.trim(unquote(name))
    )
    required_columns = layout.columns if layout.full_header else [layout.required]
    missing_column_cases = " ".join(
        f"WHEN NOT array_contains(_header, '{name}') THEN 'cabeçalho sem {name}'"
        for name in required_columns
    )
    failure_expr = f"""CASE
        WHEN _records IS NULL THEN 'bytes inválidos na codificação declarada'
        WHEN size(_records) = 0 THEN 'arquivo vazio'
        {missing_column_cases}
    END"""
    records_df = (
        files_df.select(
            *metadata_columns,
            regexp_extract_all(decoded_text(), lit(record_pattern), 0).alias(
                "_records"
            ),
        )
        .withColumn("_header", header)
        .withColumn("falha", expr(failure_expr))
        .selectExpr(
            *metadata_columns,
            "falha",
            "_header",
            "posexplode_outer(if(falha IS NULL, slice(_records, 2, size(_records)), NULL)) AS (_index, texto)",
        )
        # File sizes are skewed, so rebalance the records before the expensive field parsing.
        .hint("rebalance")
        .withColumn("_fields", split_fields(col("texto")))
        .selectExpr(
            "*",
            "_index + 1 AS linha",
            "texto IS NOT NULL AND size(_fields) != size(_header) AS _ragged",
        )
    )

    def extract_field(name: str) -> Column:
        raw_value = unquote(
            expr(f"get(_fields, int(array_position(_header, '{name}')) - 1)")
        )
        return when(array_contains("_header", name), raw_value).otherwise(
            layout.defaults.get(name)
        )

    raw_df = records_df.withColumns(
        {name: extract_field(name) for name in layout.columns}
    )
    return _cast_columns(raw_df, layout, [*metadata_columns, "falha", "linha", "texto"])


def read_csv(
    spark: SparkSession,
    path: str,
    layout: CsvLayout,
    encoding: str = "UTF-8",
    multiline: bool = False,
) -> DataFrame:
    """Read CSV files too large to land as single rows. Every file must have the layout's columns, in order.

    Spark splits each file across tasks unless its fields span lines (`multiline`). Records have the typed
    columns and `erros`, as in `parse_csv_records`; `texto` is populated for those with the wrong field count.
    """
    dialect = layout.dialect
    raw_df = spark.read.csv(
        path,
        schema=", ".join(f"{name} string" for name in [*layout.columns, "texto"]),
        sep=dialect.separator,
        quote=dialect.quote,
        escape=dialect.quote,
        encoding=encoding,
        header=True,
        enforceSchema=False,
        multiLine=multiline,
        columnNameOfCorruptRecord="texto",
    )
    return _cast_columns(
        raw_df.withColumn("_ragged", col("texto").isNotNull()), layout, ["texto"]
    )


def _cast_columns(
    raw_df: DataFrame, layout: CsvLayout, passthrough_columns: list[str]
) -> DataFrame:
    dialect = layout.dialect
    is_well_formed = expr("NOT _ragged")
    cleaned_columns = {
        f"_given_{name}": when(is_well_formed, dialect.clean(col(name)))
        for name in layout.columns
    }
    typed_columns = {
        name: dialect.parse(col(f"_given_{name}"), data_type)
        for name, data_type in layout.columns.items()
    }
    parse_checks = ", ".join(
        f"if(_given_{name} IS NOT NULL AND {name} IS NULL, '{name}', '')"
        for name in sorted(typed_columns)
    )
    errors_expr = f"if(_ragged, array('campos'), array_remove(array({parse_checks}), '')) AS erros"
    return (
        raw_df.withColumns(cleaned_columns)
        .withColumns(typed_columns)
        .selectExpr(*passthrough_columns, *typed_columns, errors_expr)
    )
