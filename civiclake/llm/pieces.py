"""SentencePiece BPE encoding with seeded BPE-dropout, and the matching lossless decoder.

BPE keeps a priority queue (agenda) of mergeable adjacent symbols and always applies the highest-scoring, leftmost
candidate. Dropout skips some candidates as they are popped, so a model sees many segmentations of a word (Provilkov,
Emelianenko and Voita, "BPE-Dropout", 2020). Here dropout is driven by a hash of the seed, document, position and piece
rather than a random generator, so the output is deterministic across task retries and repartitioning.
"""

import heapq
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, make_valid_utf8, xxhash64

from civiclake.llm.arrays import (
    GOLDEN_RATIO_64,
    binary_array,
    ragged_arange,
    decoded,
    binary_buffers,
    list_array,
    mix64,
    mix64_scalar,
    lengths_to_offsets,
)
from civiclake.llm.documents import SLICE_BYTES, text_bytes, with_kernel_columns

# Words are bucketed by these maximum lengths for vectorised merging. Longer words fall back to a per-word heap.
AGENDA_WIDTHS = (2, 4, 6, 8, 12, 16, 32, 64)
_OFFSET_BITS = 6
_NO_CANDIDATE = np.iinfo(np.int32).max
_MERGED_AWAY = -1
_MAX_SEARCH_LENGTH = 100


def encode_pieces(
    documents: DataFrame, model_file: str, dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """Add a `piece_ids` column, skipping each candidate merge with probability `dropout`. Use one `seed` per epoch.

    `model_file` must be a BPE model with byte fallback and no text normalisation. Without dropout the ids match the
    `sentencepiece` library, except that a literal "▁" is encoded as bytes so that it does not decode as a space.

    Null and empty texts produce no pieces. Rows with the same id and text get the same pieces; duplicate texts with
    different ids get independent dropout. Texts are never truncated. Ties between merge scores go to the leftmost
    merge. Null ids are preserved, an existing `piece_ids` column is overwritten, and empty input gives empty output.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must lie between 0 and 1")
    encode = partial(encode_texts, Vocabulary(model_file), dropout)
    dropout_key = xxhash64(lit(seed).cast("bigint"), col("doc_id").cast("bigint"))
    return with_kernel_columns(
        documents, "piece_ids array<int>", lambda: encode, text_bytes(), dropout_key
    )


def decode_pieces(df: DataFrame, model_file: str) -> DataFrame:
    """Decode each row's `piece_ids` into a `decoded` text column, overwriting any existing column of that name.

    A null or empty list decodes to an empty string, and control pieces are skipped. Null ids, unknown ids and invalid
    UTF-8 decode to U+FFFD. Lists are never truncated, duplicate rows are decoded independently, and empty input gives
    empty output.
    """
    decode = partial(_decode, Vocabulary(model_file))
    decoded_df = with_kernel_columns(
        df, "decoded binary", lambda: decode, coalesce("piece_ids", array())
    )
    return decoded_df.withColumn(
        "decoded", make_valid_utf8(col("decoded").cast("string"))
    )


class Vocabulary:
    """Lookup tables for the pieces and merges of a SentencePiece model."""

    def __init__(self, model_file: str) -> None:
        model = sentencepiece.SentencePieceProcessor(
            model_proto=Path(model_file).read_bytes()
        )
        self.size = model.get_piece_size()
        self.unknown = model.unk_id()
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        if self.unknown in self.byte_ids or model.normalize("Ａ  b\n") != "▁Ａ▁▁b\n":
            raise ValueError(
                "Lossless encoding needs a model with byte fallback, a dummy prefix and no normalisation"
            )
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        normal_ids = [
            piece
            for piece in range(self.size)
            if not any(is_special(piece) for is_special in special_checks)
        ]
        ids = {
            model.id_to_piece(piece).replace("▁", " "): piece for piece in normal_ids
        }

        piece_bytes = {piece: text.encode() for text, piece in ids.items()}
        piece_bytes |= {
            piece: bytes([byte]) for byte, piece in enumerate(self.byte_ids.tolist())
        }
        piece_bytes[self.unknown] = "�".encode()
        self.spellings = pa.array(
            [piece_bytes.get(piece, b"") for piece in range(self.size)]
        )

        char_to_id = {ord(text): piece for text, piece in ids.items() if len(text) == 1}
        self.character_ids = np.full(max(char_to_id) + 2, self.unknown, np.int32)
        self.character_ids[list(char_to_id)] = list(char_to_id.values())

        # Include every character pair that is adjacent within some piece, even if the pair itself is not a merge.
        merges = {
            (ids[left], ids[right]): _MERGED_AWAY
            for text in ids
            for left, right in zip(text, text[1:])
            if left in ids and right in ids
        }
        for text, piece in ids.items():
            splits = ((text[:i], text[i:]) for i in range(1, len(text)))
            merges |= {
                (ids[left], ids[right]): piece
                for left, right in splits
                if left in ids and right in ids
            }
        _, ranks = np.unique(
            [-model.get_score(piece) for piece in range(self.size)], return_inverse=True
        )
        self.pairs = pd.Index(
            [left * self.size + right for left, right in merges], dtype=np.int64
        )
        self.merged = np.array([*merges.values(), _MERGED_AWAY], np.int32)
        self.priority = np.where(
            self.merged < 0, _NO_CANDIDATE, ranks[self.merged] << _OFFSET_BITS
        ).astype(np.int32)
        self.candidates = {
            pair: (int(ranks[piece]), piece)
            for pair, piece in merges.items()
            if piece != _MERGED_AWAY
        }

    def symbols_of(self, code_points: np.ndarray) -> np.ndarray:
        return self.character_ids.take(code_points, mode="clip")

    def find_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each symbol pair's index in `merged` and `priority`, or -1 (their sentinel entry) if not found."""
        return self.pairs.get_indexer(left.astype(np.int64) * self.size + right)


class _Segmentation:
    """BPE merge state for a batch of texts, with each symbol stored at the position of its first character.

    No piece can span two characters that are never adjacent in the vocabulary, so the segments between such boundaries
    (roughly words) can be merged independently.
    """

    def __init__(
        self,
        vocabulary: Vocabulary,
        code_points: np.ndarray,
        offsets: np.ndarray,
        keys: np.ndarray,
        dropout: float,
    ) -> None:
        self.vocabulary = vocabulary
        self.cutoff = int(dropout * (1 << 63))
        self.symbols = vocabulary.symbols_of(code_points)
        lengths = np.diff(offsets)
        self.salts = (
            np.repeat(keys, lengths)
            + ragged_arange(lengths).view(np.uint64) * GOLDEN_RATIO_64
        )
        self.following = np.arange(1, len(code_points) + 2)
        self.preceding = self.following - 2
        self.pairs = vocabulary.find_pairs(self.symbols, np.roll(self.symbols, -1))
        self.opens_word = np.concatenate(([True], self.pairs < 0))
        self.opens_word[offsets] = True

    def merge_all(self) -> np.ndarray:
        boundaries = np.flatnonzero(self.opens_word)
        starts = boundaries[:-1]
        lengths = np.diff(boundaries)
        min_length = 2
        for width in AGENDA_WIDTHS:
            in_bucket = (min_length <= lengths) & (lengths <= width)
            self._merge_side_by_side(starts[in_bucket], lengths[in_bucket], width)
            min_length = width + 1
        for word in np.flatnonzero(lengths >= min_length):
            self._merge_with_heap(int(boundaries[word]), int(boundaries[word + 1]))
        return self.symbols

    def _merge_side_by_side(
        self, starts: np.ndarray, lengths: np.ndarray, width: int
    ) -> None:
        """Run vectorised merges on an offset-by-word priority matrix, popping each column's minimum at every step."""
        priority = self.vocabulary.priority
        offsets = np.arange(width, dtype=np.int32)[:, None]
        entries = priority[self.pairs.take(starts + offsets, mode="clip")] | offsets
        agenda = np.where(offsets < lengths - 1, entries, _NO_CANDIDATE)

        def push_candidates(
            words: np.ndarray, left: np.ndarray, right: np.ndarray
        ) -> None:
            self.pairs[left] = pairs = self.vocabulary.find_pairs(
                self.symbols[left], self.symbols[right]
            )
            offset = left - starts[words]
            agenda[offset, words] = priority[pairs] | offset

        while len(
            words := np.flatnonzero((best := agenda.min(axis=0)) < _NO_CANDIDATE)
        ):
            offset = best[words] & ((1 << _OFFSET_BITS) - 1)
            agenda[offset, words] = _NO_CANDIDATE
            left = starts[words] + offset
            pieces = self.vocabulary.merged[self.pairs[left]]
            accepted = np.flatnonzero(
                mix64(self.salts[left] + pieces.astype(np.uint64)) >> 1 >= self.cutoff
            )
            words, left = words[accepted], left[accepted]
            right = self.following[left]
            successor = self.following[right]
            agenda[right - starts[words], words] = _NO_CANDIDATE
            self.symbols[left], self.symbols[right] = pieces[accepted], _MERGED_AWAY
            self.following[left], self.preceding[successor] = successor, left
            in_word = np.flatnonzero(~self.opens_word[successor])
            push_candidates(words[in_word], left[in_word], successor[in_word])
            in_word = np.flatnonzero(~self.opens_word[left])
            push_candidates(
                words[in_word], self.preceding[left[in_word]], left[in_word]
            )

    def _merge_with_heap(self, start: int, end: int) -> None:
        symbols = self.symbols[start:end].tolist()
        salts = self.salts[start:end].tolist()
        next_index = list(range(1, len(symbols) + 1))
        prev_index = list(range(-1, len(symbols)))
        candidates, heap = self.vocabulary.candidates, []

        def push_candidate(left: int, right: int) -> None:
            if candidate := candidates.get((symbols[left], symbols[right])):
                heapq.heappush(heap, (candidate[0], left, right, candidate))

        for position in range(len(symbols) - 1):
            push_candidate(position, position + 1)
        while heap:
            _, left, right, candidate = heapq.heappop(heap)
            is_valid = candidates.get((symbols[left], symbols[right])) is candidate
            if (
                is_valid
                and mix64_scalar(salts[left] + candidate[1]) >> 1 >= self.cutoff
            ):
                symbols[left], symbols[right], successor = (
                    candidate[1],
                    _MERGED_AWAY,
                    next_index[right],
                )
                next_index[left], prev_index[successor] = successor, left
                if successor < len(symbols):
                    push_candidate(left, successor)
                if left > 0:
                    push_candidate(prev_index[left], left)
        self.symbols[start:end] = symbols


def encode_texts(
    vocabulary: Vocabulary, dropout: float, texts: pa.Array, keys: pa.Array
) -> list[pa.Array]:
    """Encode a batch of texts into the `piece_ids` column, seeding each text's dropout with its key."""
    prefixed_texts = [text and f" {text}" for text in decoded(texts)]
    offsets = lengths_to_offsets(list(map(len, prefixed_texts)))
    keys = keys.to_numpy().view(np.uint64)
    code_points = np.frombuffer("".join(prefixed_texts).encode("utf-32-le"), "<i4")
    id_chunks, id_offsets = [], np.zeros_like(offsets)
    for start, end in _split_at_safe_boundaries(vocabulary, code_points):
        chunk_offsets = np.clip(offsets, start, end) - start
        chunk_keys = (
            keys + np.maximum(start - offsets[:-1], 0).view(np.uint64) * GOLDEN_RATIO_64
        )
        symbols = _Segmentation(
            vocabulary, code_points[start:end], chunk_offsets, chunk_keys, dropout
        ).merge_all()
        pieces, counts = _with_byte_fallback(
            vocabulary, symbols, code_points[start:end]
        )
        id_chunks.append(pieces)
        id_offsets += lengths_to_offsets(counts)[chunk_offsets]
    return [list_array(np.concatenate(id_chunks), id_offsets)]


def _split_at_safe_boundaries(
    vocabulary: Vocabulary, code_points: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Yield (start, end) chunks of about `SLICE_BYTES` characters, split only where no piece can span the boundary."""
    start = 0
    for search_start in range(SLICE_BYTES, len(code_points), SLICE_BYTES):
        symbols = vocabulary.symbols_of(
            code_points[search_start : search_start + _MAX_SEARCH_LENGTH]
        )
        for boundary in np.flatnonzero(
            vocabulary.find_pairs(symbols[:-1], symbols[1:]) < 0
        )[:1]:
            yield start, (start := search_start + int(boundary) + 1)
    yield start, len(code_points)


def _with_byte_fallback(
    vocabulary: Vocabulary, symbols: np.ndarray, code_points: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the piece ids, with unknown characters expanded to UTF-8 byte pieces, and the id count per position."""
    is_unknown = symbols == vocabulary.unknown
    counts = (symbols != _MERGED_AWAY).astype(np.int64)
    counts[is_unknown] += np.searchsorted(
        [0x80, 0x800, 0x10000], code_points[is_unknown], "right"
    )
    ids = np.repeat(symbols, counts)
    utf8_bytes = code_points[is_unknown].tobytes().decode("utf-32-le").encode()
    ids[ids == vocabulary.unknown] = vocabulary.byte_ids[
        np.frombuffer(utf8_bytes, np.uint8)
    ]
    return ids, counts


def _decode(vocabulary: Vocabulary, lists: pa.Array) -> list[pa.Array]:
    ids = lists.flatten().fill_null(-1).to_numpy()
    valid_ids = np.where((0 <= ids) & (ids < vocabulary.size), ids, vocabulary.unknown)
    data, piece_offsets = binary_buffers(vocabulary.spellings.take(valid_ids))
    offsets = piece_offsets[lengths_to_offsets(lists.value_lengths().to_numpy())]
    has_prefix = np.diff(offsets) > 0
    has_prefix[has_prefix] = data[offsets[:-1][has_prefix]] == ord(" ")
    return [
        binary_array(
            np.delete(data, offsets[:-1][has_prefix]),
            offsets - lengths_to_offsets(has_prefix),
        )
    ]
