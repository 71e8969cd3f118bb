"""Every document operator returns each input row once, despite nulls, empty or long texts, duplicates and column name collisions."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

from civiclake.llm.boilerplate import drop_boilerplate_lines
from civiclake.llm.contamination import find_contamination
from civiclake.llm.encoders import tokenizer_path
from civiclake.llm.jobs import COUNTING_TOKENIZER, PIECE_MODEL
from civiclake.llm.licenses import scan_licenses
from civiclake.llm.near_duplicates import mark_near_duplicates
from civiclake.llm.pieces import decode_pieces, encode_pieces
from civiclake.llm.quality import grade_documents, train_grader
from civiclake.llm.repeats import remove_repeated_spans
from civiclake.llm.token_counts import count_tokens
from civiclake.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.support import generate_text
from tests.support import create_df

TWICE = generate_text("twice", 100)
NAMELESS = generate_text("nameless", 100)
SAME_ID = generate_text("same", 100)
LONG = generate_text("long", 50_000)
ROWS = [
    (1, None, "a"),
    (2, "", "a"),
    (3, " \n\t", None),
    (4, TWICE, "a"),
    (4, TWICE, "a"),
    (4, SAME_ID, "a"),
    (None, NAMELESS, None),
    (None, None, None),
    (5, f"{LONG} {NAMELESS}\nAll rights reserved.", "b"),
    (6, "\0 𝔘 ▁ 日本語 <|endoftext|>", "b"),
]
INTERNAL_COLUMN_NAMES = "text_hash found document member hash bucket start host line lines position count wanted a.b".split()


def _run_contamination_check(docs):
    benchmark_items = [(None, NAMELESS), (None, NAMELESS), (1, None), (2, "")]
    return find_contamination(
        docs,
        create_df(docs.sparkSession, "item_id bigint, text string", benchmark_items),
    )


def _run_grader(docs):
    ratings = [(4, 1), (4, 1), (6, 0), (1, 0), (None, 1), (5, None), (99, 1)]
    return grade_documents(
        docs,
        train_grader(
            docs, create_df(docs.sparkSession, "doc_id bigint, grade int", ratings)
        ),
        1,
    )


def _run_toxicity_scorer(docs):
    label_rows = [(5, 1), (5, 1), (1, 0), (None, 1), (6, None), (99, 1)]
    labels_df = create_df(docs.sparkSession, "doc_id bigint, toxic int", label_rows)
    return score_toxicity(docs, train_toxicity(docs, labels_df, min_evidence=None))


def _round_trip(docs):
    return decode_pieces(
        encode_pieces(docs, tokenizer_path(PIECE_MODEL)), tokenizer_path(PIECE_MODEL)
    )


# Each case is (operator, expected values for a null text, expected values for selected other texts).
CASES = {
    "repeats": (
        remove_repeated_spans,
        {"n_bytes": 0, "n_removed": 0, "removed_spans": [], "kept_bytes": b""},
        {
            TWICE: {"kept_bytes": b""},
            SAME_ID: {"n_removed": 0},
            NAMELESS: {"kept_bytes": b""},
        },
    ),
    "tokens": (
        lambda docs: count_tokens(docs, tokenizer_path(COUNTING_TOKENIZER)),
        {"n_tokens": 0, "n_splices": 0, "n_widenings": 0},
        {"": {"n_tokens": 0}},
    ),
    "licenses": (
        scan_licenses,
        {"licenses": [], "license": None, "category": None, "modified": False},
        {ROWS[8][1]: {"category": "proprietary"}},
    ),
    "grades": (
        _run_grader,
        {"expected_grade": 0, "tail_probability": 0, "kept": False},
        {TWICE: {"kept": True}, " \n\t": {"kept": False}},
    ),
    "pieces": (
        _round_trip,
        {"piece_ids": [], "decoded": ""},
        {text: {"decoded": text} for _, text, _ in ROWS if text},
    ),
    "leaks": (
        _run_contamination_check,
        {"leaks": [], "contaminated": False},
        {
            NAMELESS: {"contaminated": True},
            ROWS[8][1]: {"contaminated": True},
            TWICE: {"contaminated": False},
        },
    ),
    "near duplicates": (
        mark_near_duplicates,
        {"n_shingles": 0, "component_id": 1, "kept": True, "n_rows": 1},
        {
            TWICE: {"kept": True, "n_rows": 2},
            SAME_ID: {"kept": True},
            NAMELESS: {"component_id": None, "kept": True},
        },
    ),
    "boilerplate": (
        drop_boilerplate_lines,
        {"n_lines": 0, "n_dropped_lines": 0},
        {"": {"n_lines": 1}},
    ),
    "toxicity": (
        _run_toxicity_scorer,
        {"score": 1 / 3, "vote": 0, "evidence": []},
        {ROWS[8][1]: {"vote": pytest.approx(0.5)}},
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_handles_edge_case_rows_column_collisions_and_empty_input(spark, name):
    operator, expected_for_null, expected_by_text = CASES[name]
    colliding_columns = [
        lit("mine").alias(column)
        for column in (*INTERNAL_COLUMN_NAMES, *expected_for_null)
    ]
    docs = create_df(spark, "doc_id bigint, text string, source string", ROWS).select(
        "*", *colliding_columns
    )
    result = operator(docs).toArrow()
    rows = result.to_pylist()

    assert sorted(result.column_names) == sorted(docs.columns)
    assert Counter(
        (row["doc_id"], row["text"], row["source"]) for row in rows
    ) == Counter(ROWS)
    for row in rows:
        assert {row[column] for column in INTERNAL_COLUMN_NAMES} == {"mine"}
        expected = (
            expected_for_null
            if row["doc_id"] == 1
            else expected_by_text.get(row["text"], {})
        )
        assert {column: row[column] for column in expected} == expected

    empty_result = operator(docs.limit(0)).toArrow()
    assert (empty_result.num_rows, empty_result.column_names) == (
        0,
        result.column_names,
    )
