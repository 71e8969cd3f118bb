"""Find the record boundaries in one byte range of a CSV or JSON file, without reading the preceding ranges.

Whether a line break or a comma ends a record depends on the parser state at the start of the range: the quote state and
the nesting depth. Each range is therefore scanned for both quote states, and chaining the results in order resolves the
actual state. All delimiters are ASCII, so any ASCII-compatible encoding can be scanned as bytes.

This code runs on executors. The module is pickled by value, so they need numpy and pyarrow but not this package.
"""

import hashlib
import json
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import suppress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The content of a page: literal bytes and (start, end) byte ranges of the file.
Page = Sequence[bytes | tuple[int, int]]

_LOOK_AROUND, _HASH_BLOCK = 4096, 1 << 22
_DEPTH_DELTAS = np.array([(byte in b"[{") - (byte in b"]}") for byte in range(256)])


class ListDelimiters(NamedTuple):
    """File offsets of the delimiters in one JSON byte range, at the record array's depth. At most two per field."""

    # The last bracket that opens an array at that depth under the requested key.
    opening: list[int]
    # The first closing bracket, and the first after `opening`.
    closing: list[int]
    first_comma: list[int]


def open_file(uri: str) -> pa.NativeFile:
    filesystem, path = FileSystem.from_uri(uri)
    return filesystem.open_input_file(path)


def read(file: pa.NativeFile, start: int, end: int) -> bytes:
    return file.read_at(end - start, start)


def call_on_file(function: Callable, uri: str, arguments: Iterable[tuple]) -> list:
    with open_file(uri) as file:
        return [function(file, *args) for args in arguments]


def read_pages(
    uri: str, pages: Sequence[Page], blank: bytes, numbers: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one record batch per page number in `numbers`, appending `blank` to any whitespace-only part."""
    with open_file(uri) as file:
        for page_number in (
            number for batch in numbers for number in batch["id"].to_pylist()
        ):
            parts = (
                part if isinstance(part, bytes) else read(file, *part)
                for part in pages[page_number]
            )
            content = b"".join(part if part.strip() else part + blank for part in parts)
            yield pa.record_batch({"pagina": [page_number], "conteudo": [content]})


def sha256(file: pa.NativeFile) -> str:
    digest = hashlib.sha256()
    while block := file.read(_HASH_BLOCK):
        digest.update(block)
    return digest.hexdigest()


def skip_bytes(file: pa.NativeFile, position: int, chars: bytes) -> int:
    """Return the first offset at or after `position` whose byte is not in `chars`."""
    while (block := file.read_at(_LOOK_AROUND, position)) and not block.lstrip(chars):
        position += len(block)
    return position + len(block) - len(block.lstrip(chars))


def find_content_start(file: pa.NativeFile) -> int:
    """Return the offset of the first non-blank line, after any byte-order mark."""
    start = 3 * (file.read_at(3, 0) == b"\xef\xbb\xbf")
    return start + len(
        read(file, start, skip_bytes(file, start, b" \r\n")).rstrip(b" ")
    )


def survey_csv(
    file: pa.NativeFile,
    start: int,
    end: int,
    origin: int,
    separator: bytes,
    quote: bytes,
) -> list[tuple[bool, list[int]]]:
    """Scan a CSV byte range for both initial states: outside quotes, then inside quotes.

    For each, return whether the range ends inside quotes and the offset of its first unquoted line break, if any.

    Only odd-length runs of quotes change the state. Such a run closes an open quoted field, but opens one only at the
    start of a field. A stray quote within an unquoted field, which would break a simple parity count, is thus ignored.
    """
    start, end = (
        _adjust_range_boundary(file, boundary, quote) for boundary in (start, end)
    )
    data = np.frombuffer(
        (b"\n" if start == origin else file.read_at(1, start - 1))
        + read(file, start, end),
        np.uint8,
    )
    run_starts, _ = _find_odd_length_runs(data[1:], quote)
    is_toggle = _byte_mask(data[run_starts], separator + b"\r\n")
    line_breaks = np.flatnonzero(_byte_mask(data[1:], b"\r\n"))
    results = []
    for starts_in_quotes in (0, 1):
        toggle_counts = np.cumsum(np.append(starts_in_quotes, is_toggle))
        in_quotes = (
            toggle_counts
            - np.maximum.accumulate(
                np.where(np.append(True, is_toggle), 0, toggle_counts)
            )
        ) % 2
        results.append(
            (
                bool(in_quotes[-1]),
                (
                    start
                    + line_breaks[in_quotes[run_starts.searchsorted(line_breaks)] == 0][
                        :1
                    ]
                ).tolist(),
            )
        )
    return results


def survey_json(file: pa.NativeFile, start: int, end: int) -> list[tuple[bool, int]]:
    """Scan a JSON byte range for both initial states: outside a string, then inside a string.

    For each, return whether the range ends inside a string and its net change in nesting depth.
    """
    _, delimiters, quote_parity, end_parity = _scan_json_delimiters(file, start, end)
    return [
        (
            end_parity != in_string,
            int(_DEPTH_DELTAS[delimiters[quote_parity == in_string]].sum()),
        )
        for in_string in (False, True)
    ]


def find_list(
    file: pa.NativeFile,
    start: int,
    end: int,
    in_string: bool,
    depth: int,
    key: str | None,
) -> ListDelimiters:
    """Find the delimiters of the array under a top-level `key`, or of the root array if no key is given.

    `in_string` and `depth` are the parser state at the start of the range.
    """
    offsets, delimiters, quote_parity, _ = _scan_json_delimiters(file, start, end)
    offsets = offsets[quote_parity == in_string]
    delimiters = delimiters[quote_parity == in_string]
    relative_depth = depth + np.cumsum(_DEPTH_DELTAS[delimiters]) - (2 if key else 1)
    array_starts = offsets[(delimiters == ord("[")) & (relative_depth == 0)].tolist()
    opening = [
        offset
        for offset in array_starts
        if not key or _find_preceding_key(file, offset) == key
    ][-1:]
    closing = offsets[(_DEPTH_DELTAS[delimiters] < 0) & (relative_depth == -1)]
    closing = [
        *closing[:1].tolist(),
        *closing[closing > max(opening, default=-1)][:1].tolist(),
    ]
    return ListDelimiters(
        opening,
        closing,
        offsets[(delimiters == ord(",")) & (relative_depth == 0)][:1].tolist(),
    )


def _scan_json_delimiters(
    file: pa.NativeFile, start: int, end: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, bool]:
    """Return the offsets and bytes of brackets and commas, and the quote parity at each one and at the range's end.

    The parity is true after an odd number of unescaped quotes.
    """
    start, end = (
        _adjust_range_boundary(file, boundary, b"\\") for boundary in (start, end)
    )
    data = np.frombuffer(read(file, start, end), np.uint8)
    quotes = np.setdiff1d(
        np.flatnonzero(data == ord('"')),
        _find_odd_length_runs(data, b"\\")[1],
        assume_unique=True,
    )
    indices = np.flatnonzero(_byte_mask(data, b"[]{},"))
    return (
        start + indices,
        data[indices],
        quotes.searchsorted(indices) % 2 == 1,
        len(quotes) % 2 == 1,
    )


def _find_preceding_key(file: pa.NativeFile, value_offset: int) -> str | None:
    end = _skip_whitespace_backward(
        file, max(_skip_whitespace_backward(file, value_offset) - 1, 0)
    )
    prefix, _, raw_key = read(file, max(end - _LOOK_AROUND, 0), end)[:-1].rpartition(
        b'"'
    )
    with suppress(ValueError):
        return None if prefix.endswith(b"\\") else json.loads(b'"' + raw_key + b'"')
    return None


def _skip_whitespace_backward(file: pa.NativeFile, position: int) -> int:
    while (
        block := read(file, max(position - _LOOK_AROUND, 0), position)
    ) and block.isspace():
        position -= len(block)
    return position - len(block) + len(block.rstrip())


def _adjust_range_boundary(
    file: pa.NativeFile, boundary: int, escape_char: bytes
) -> int:
    """Advance a range boundary so that it does not follow `escape_char`, whose meaning depends on the next byte."""
    return boundary and min(
        skip_bytes(file, boundary - 1, escape_char) + 1, file.size()
    )


def _find_odd_length_runs(data: np.ndarray, char: bytes) -> np.ndarray:
    """Return the start and exclusive end indices of the odd-length runs of `char`."""
    runs = np.flatnonzero(
        np.diff(data == ord(char), prepend=False, append=False)
    ).reshape(-1, 2)
    return runs[(runs[:, 1] - runs[:, 0]) % 2 == 1].T


def _byte_mask(data: np.ndarray, chars: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(chars))[data]
