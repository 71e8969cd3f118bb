"""Column expressions for personal tax IDs, municipality codes and file fingerprints."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    length,
    lit,
    lpad,
    regexp_replace,
    sha2,
    substring,
    when,
)

TAX_ID_DIGITS = 11

# A municipality code is a two-digit state code plus five local digits. The range spans the lowest to highest issued.
MUNICIPALITY_CODE_PATTERN = r"\A[0-9]{7}\z"
MUNICIPALITY_CODE_RANGE = ("1100015", "5300108")


def normalize_tax_id(column: str) -> Column:
    """Strip non-digits from a tax ID and left-pad it with zeros. Returns null if it has no digits or too many."""
    digits = regexp_replace(column, "[^0-9]+", "")
    return when(
        length(digits).between(1, TAX_ID_DIGITS), lpad(digits, TAX_ID_DIGITS, "0")
    )


def hash_tax_id(column: str, salt: str = "") -> Column:
    """Return the SHA-256 hex digest of a tax ID after applying `normalize_tax_id`.

    An unsalted hash of eleven digits can be reversed by brute force, so pass a secret `salt` whenever
    the hashes are shared outside the team.
    """
    return sha2(concat(lit(salt), normalize_tax_id(column)), 256)


def is_municipality_code(column: str) -> Column:
    """Check whether a string is exactly seven digits. Returns false for null."""
    return coalesce(col(column).rlike(MUNICIPALITY_CODE_PATTERN), lit(False))


def split_municipality_code(column: str) -> tuple[Column, Column]:
    """Split a municipality code into its state code and local digits. Both are null if the code is malformed."""
    code = when(is_municipality_code(column), col(column))
    return substring(code, 1, 2).cast("smallint"), substring(code, 3, 5)


def fingerprint(content: str) -> Column:
    """Return the lowercase SHA-256 hex digest of a file's bytes."""
    return sha2(content, 256)
