"""Calendar attributes and timestamp literals."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import element_at, expr, lit, month

MONTH_NAMES = {
    "pt": "Janeiro Fevereiro Março Abril Maio Junho Julho Agosto Setembro Outubro Novembro Dezembro".split(),
    "en": "January February March April May June July August September October November December".split(),
}


def calendar_attributes(date_col: str, locale: str = "pt") -> dict[str, Column]:
    """Return a date's year, month, quarter, half-year, day of week (Sunday is 0), month name and year-month label."""
    if locale not in MONTH_NAMES:
        raise ValueError(
            f"No month names for locale {locale!r}; choose from {sorted(MONTH_NAMES)}"
        )
    return {
        "ano": expr(f"smallint(year({date_col}))"),
        "mes": expr(f"smallint(month({date_col}))"),
        "trimestre": expr(f"smallint(quarter({date_col}))"),
        "semestre": expr(f"smallint((quarter({date_col}) + 1) div 2)"),
        "dia_semana": expr(f"smallint(dayofweek({date_col}) - 1)"),
        "nome_mes": element_at(lit(MONTH_NAMES[locale]), month(date_col)),
        "ano_mes": expr(
            f"format_string('%04d-%02d', year({date_col}), month({date_col}))"
        ),
    }


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how the warehouse stores timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_ntz_literal(value: datetime | str) -> Column:
    """Return a `timestamp_ntz` literal that is independent of the session and system time zones."""
    return lit(str(value)).cast("timestamp_ntz")
