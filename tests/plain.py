"""Naive pure-Python reference implementations used to verify the library's results."""

import csv
import io
import json
import re
import unicodedata
from collections import defaultdict
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal


def fold(text: str) -> str:
    decomposed = unicodedata.normalize("NFD", text.lower())
    return "".join(
        character
        for character in decomposed
        if not unicodedata.category(character).startswith("M")
    )


def trigrams(name: str) -> set[str]:
    padded_words = [f"  {word} " for word in re.findall(r"[^\W_]+", fold(name))]
    return {
        word[start : start + 3]
        for word in padded_words
        for start in range(len(word) - 2)
    }


def similarity(left: set, right: set) -> float:
    return len(left & right) / max(len(left | right), 1)


def normalize_cpf(cpf: str | None) -> str | None:
    digits = re.sub("[^0-9]", "", cpf or "")
    return digits.zfill(11) if 1 <= len(digits) <= 11 else None


def insert_sequentially(keys_by_id: dict[int, list]) -> dict[int, int | None]:
    """Simulate inserting rows in id order under unique key constraints.

    Map each row id to the lowest inserted id it conflicts with, or to None if the row is inserted.
    """
    row_id_by_key, conflicts = {}, {}
    for row_id, keys in sorted(keys_by_id.items()):
        indexed_keys = [
            indexed_key for indexed_key in enumerate(keys) if indexed_key[1] is not None
        ]
        conflicts[row_id] = min(
            (
                row_id_by_key[indexed_key]
                for indexed_key in indexed_keys
                if indexed_key in row_id_by_key
            ),
            default=None,
        )
        if conflicts[row_id] is None:
            row_id_by_key.update(dict.fromkeys(indexed_keys, row_id))
    return conflicts


def components(edges: list[tuple]) -> set[frozenset]:
    component_by_node = defaultdict(set)
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst] | {src, dst}
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(map(frozenset, component_by_node.values()))


def to_decimal(value: Decimal | int, precision: int, scale: int) -> Decimal:
    rounded = Decimal(value).quantize(Decimal(1).scaleb(-scale), ROUND_HALF_UP)
    if abs(rounded) >= 10 ** (precision - scale):
        raise ValueError(value)
    return rounded


def parse_number(text: str, precision: int = 15, scale: int = 2) -> Decimal:
    if not re.fullmatch(r"-?(\d+|\d{1,3}(\.\d{3})+)(,\d+)?", text):
        raise ValueError(text)
    return to_decimal(
        Decimal(text.replace(".", "").replace(",", ".")), precision, scale
    )


def parse_date(text: str):
    return datetime.strptime(text, "%d/%m/%Y").date()


def csv_records(file: dict, required_column: str) -> list[dict | None] | None:
    """Parse a CSV file into dicts keyed by column name, with None for each record with the wrong field count.

    Return None if the file cannot be decoded or has no header containing `required_column`.
    """
    try:
        text = file["conteudo"].decode(file["codificacao"]).removeprefix("\ufeff")
    except UnicodeDecodeError:
        return None
    lines = [
        line
        for line in csv.reader(io.StringIO(text, newline=""), delimiter=";")
        if line
    ]
    if not lines or required_column not in lines[0]:
        return None
    return [
        dict(zip(lines[0], line)) if len(line) == len(lines[0]) else None
        for line in lines[1:]
    ]


def json_records(files: list[dict], layout: str, key: str | None = None):
    """Yield (file id, position, record) for each record in a layout's parseable JSON files, oldest file first."""
    for file in sorted(files, key=lambda file: file["id"]):
        if file["conjunto"] == layout:
            try:
                document = json.loads(file["conteudo"], parse_float=Decimal)
            except ValueError:
                continue
            for position, record in enumerate(
                document[key] if key else document, start=1
            ):
                yield file["id"], position, record


def get_nested(record: dict | None, *keys: str):
    for key in keys:
        record = (record or {}).get(key)
    return record


def ring_contains_point(ring: list, x: float, y: float) -> bool:
    crossings = sum(
        (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1)
        for (x1, y1), (x2, y2) in zip(ring, ring[1:])
    )
    return crossings % 2 == 1


def segments(geom: list) -> list[frozenset]:
    rings = [ring for polygon in geom for ring in polygon]
    return [
        frozenset({tuple(a), tuple(b)})
        for ring in rings
        for a, b in zip(ring, ring[1:])
        if a != b
    ]
