"""Compute exact token counts for texts of any length by resynchronising overlapping chunks.

A tokenizer needs hundreds of bytes of memory per character, so long texts are encoded in overlapping chunks. Chunks are
split at arbitrary offsets, so their first and last tokens can be wrong. However, tokenizers split text into words from
left to right with no lookbehind. Once two consecutive chunks start a word at the same offset they are synchronised, and
their counts can be spliced at that boundary.
"""

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from civiclake.llm.arrays import decoded
from civiclake.llm.documents import Kernel, text_bytes, with_kernel_columns
from civiclake.llm.encoders import Encoder, encoder_factory


class TokenCount(NamedTuple):
    n_tokens: int
    n_splices: int
    n_widenings: int


class _Chunk(NamedTuple):
    start: int
    end: int
    tokens_before: dict[int, int]
    n_tokens: int


def count_tokens(
    documents: DataFrame,
    tokenizer_file: str,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
) -> DataFrame:
    """Add an `n_tokens` column matching the tokenizer library's count for the full text, excluding BOS and EOS tokens.

    `tokenizer_file` is a `tokenizers` .json file or a `sentencepiece` .model file. Special tokens in the text follow
    that library's default handling. Also adds `n_splices`, the number of splices between chunks, and `n_widenings`, the
    number of times an overlap had to be doubled. The chunk and overlap sizes do not affect the count.

    Null and empty texts have zero tokens. Duplicate rows are counted independently. Null ids are preserved, existing
    columns with the output names are overwritten, and empty input gives empty output.
    """
    if not 0 < overlap_chars < chunk_chars:
        raise ValueError("overlap_chars must be positive and less than chunk_chars")
    make_encoder = encoder_factory(tokenizer_file)

    def make_kernel() -> Kernel:
        encoder = make_encoder()

        def count_batch(texts: pa.Array) -> list:
            return list(
                zip(
                    *(
                        count_tokens_in_chunks(
                            encoder, text, chunk_chars, overlap_chars
                        )
                        for text in decoded(texts)
                    )
                )
            )

        return count_batch

    return with_kernel_columns(
        documents,
        "n_tokens bigint, n_splices int, n_widenings int",
        make_kernel,
        text_bytes(),
    )


def count_tokens_in_chunks(
    encoder: Encoder, text: str, chunk_chars: int, overlap_chars: int
) -> TokenCount:
    """Count the tokens in one text using overlapping chunks.

    If an overlap has no stable boundary, it is doubled. In the worst case it extends back to the start of the previous
    chunk, so the new chunk is an extension of that one and is synchronised by construction.
    """
    if len(text) <= chunk_chars:
        return TokenCount(encoder.count(text), 0, 0)

    def encode_chunk(start: int, end: int) -> _Chunk:
        return _Chunk(start, min(end, len(text)), *encoder.word_starts(text[start:end]))

    # From `last_splice` onwards, adding `shift` converts a token index in the left chunk to its index in the full text.
    left = encode_chunk(0, chunk_chars)
    last_splice = 0
    shift = 0
    n_splices = 0
    n_widenings = 0
    overlap = overlap_chars
    while left.end < len(text):
        right = encode_chunk(
            max(left.end - overlap, left.start), left.end + max(chunk_chars, overlap)
        )
        if right.start == left.start:
            left, overlap = right, overlap_chars
        elif (
            boundary := _find_stable_boundary(
                left, right, last_splice, encoder.lookahead
            )
        ) is None:
            overlap = 2 * overlap
            n_widenings = n_widenings + 1
        else:
            shift += (
                left.tokens_before[boundary - left.start]
                - right.tokens_before[boundary - right.start]
            )
            left = right
            last_splice = boundary
            n_splices = n_splices + 1
            overlap = overlap_chars
    return TokenCount(shift + left.n_tokens, n_splices, n_widenings)


def _find_stable_boundary(
    left: _Chunk, right: _Chunk, last_splice: int, lookahead: int
) -> int | None:
    """Return an offset after `last_splice` at which the two chunks can be spliced, or None if there is none.

    The offset lies between two complete words with the same token counts in both chunks, and is at least `lookahead`
    characters from either end of the overlap.
    """
    overlap = range(max(last_splice, right.start + lookahead), left.end - lookahead)
    shifts = []
    for offset in overlap:
        left_count = left.tokens_before.get(offset - left.start)
        right_count = right.tokens_before.get(offset - right.start)
        if left_count is not None and right_count is not None:
            shifts.append((offset, left_count - right_count))
            if len(shifts) >= 3 and len({shift for _, shift in shifts[-3:]}) == 1:
                return shifts[-2][0]
        elif left_count is not None or right_count is not None:
            shifts.clear()
    return None
