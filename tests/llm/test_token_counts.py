"""Chunked token counts match the reference tokenizer's count for the full text."""

from functools import cache

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from civiclake.llm.encoders import ByteLevelEncoder, encoder_factory, tokenizer_path
from civiclake.llm.jobs import COUNTING_TOKENIZER, PIECE_MODEL, token_counts
from civiclake.llm.token_counts import count_tokens_in_chunks
from tests.llm.support import collect_by_doc_id, generate_text
from tests.support import read_source_rows

FRAGMENTS = [
    *(
        "<|endoftext|>",
        "<|endof",
        "<s>",
        "'ll",
        "'",
        "l",
        "s",
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        "\x1c",
        "\x85",
        "\xa0",
    ),
    *(
        "the",
        " the",
        " don't",
        "12345",
        "é",
        "é",
        "日本語",
        "😀",
        "𝔘",
        "▁",
        "!?",
        "a" * 50,
        " " * 40,
        generate_text(1, 9),
    ),
]


@cache
def encoder_and_library(name: str):
    path = tokenizer_path(name)
    if name.endswith(".model"):
        return (
            encoder_factory(path)(),
            sentencepiece.SentencePieceProcessor(model_file=path).encode,
        )
    tokenizer = Tokenizer.from_file(path)
    return (
        encoder_factory(path)(),
        lambda text: tokenizer.encode(text, add_special_tokens=False).ids,
    )


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, "word_bpe_49k.json", PIECE_MODEL])
@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.sampled_from(FRAGMENTS), min_size=60, max_size=200),
    st.integers(20, 300),
    st.integers(1, 19),
)
def test_count_matches_reference_tokenizer_for_any_chunking(
    name, fragments, chunk_chars, overlap_chars
):
    encoder, reference_encode = encoder_and_library(name)
    text = "".join(fragments)
    assert count_tokens_in_chunks(
        encoder, text, chunk_chars, overlap_chars
    ).n_tokens == len(reference_encode(text))
    assert [encoder.count(part) for part in text.split("<|endof")] == list(
        map(len, map(reference_encode, text.split("<|endof")))
    )


def test_overlap_widens_only_without_stable_token_boundary():
    encoder, reference_encode = encoder_and_library(COUNTING_TOKENIZER)
    plain_text = generate_text("plain", 1000)
    assert count_tokens_in_chunks(encoder, plain_text, 1000, 100) == (
        len(reference_encode(plain_text)),
        len(plain_text) // 1000,
        0,
    )
    long_word_text = f"{plain_text} {'ab' * 5000} {plain_text}"
    result = count_tokens_in_chunks(encoder, long_word_text, 1000, 100)
    assert result.n_tokens == len(reference_encode(long_word_text))
    assert result.n_widenings > 0


def test_fast_encoder_matches_reference_on_all_supported_characters():
    encoder, reference_encode = encoder_and_library(COUNTING_TOKENIZER)
    assert isinstance(encoder, ByteLevelEncoder)
    characters = (
        chr(code_point)
        for code_point in range(0x20000)
        if not 0xD800 <= code_point < 0xE000
    )
    text = "".join(
        f"a{char}'s {char}  {char}1"
        for char in characters
        if not encoder.unsettled.match(char)
    )
    assert encoder.quick.encode_ordinary(text) == reference_encode(text)


def test_job_matches_reference_tokenizer(spark, tiny_dir):
    _, reference_encode = encoder_and_library(COUNTING_TOKENIZER)
    texts = {
        row["doc_id"]: row["text"] or ""
        for row in read_source_rows(tiny_dir, "documents")
    }
    expected = [
        (
            doc_id,
            len(text.encode()),
            n_tokens := len(reference_encode(text)),
            n_tokens > 1024,
        )
        for doc_id, text in sorted(texts.items())
    ]
    assert [
        tuple(row.values())[:4]
        for row in collect_by_doc_id(token_counts(spark, tiny_dir))
    ] == expected
