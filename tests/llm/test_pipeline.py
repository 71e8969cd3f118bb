"""Each pipeline stage applies its filter and preserves clean documents. The test corpus is synthetic."""

import pytest
import sentencepiece

import corpus_pipeline
from civiclake.llm.encoders import tokenizer_path
from civiclake.llm.jobs import PIECE_MODEL
from civiclake.scratch import spill
from tests.llm.support import replace_random_words, generate_text
from tests.support import get_broadcast_sides, collect_dicts, create_df

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
CLEAN_DOCS = {doc_id: generate_text(doc_id, 200) for doc_id in range(30)} | {
    30: generate_text("long", 50_000),
    None: generate_text("nameless", 200),
}
JUNK_DOCS = {
    doc_id: generate_text(doc_id, 200).upper().replace(" ", "!! ")
    for doc_id in range(100, 110)
}
TOXIC_DOCS = {
    doc_id: f"{generate_text(doc_id, 200)} you dolt, you dolt, you dolt"
    for doc_id in range(110, 120)
}
BLANK_DOCS = {120: None, 121: ""}
DUPLICATE_DOCS = {200: CLEAN_DOCS[0], 201: replace_random_words(CLEAN_DOCS[1], 1, 2)}
BENCHMARK_ITEM = generate_text("item", 30)
CONTAMINATED_DOCS = {
    300: f"{generate_text(300, 100)} {BENCHMARK_ITEM} {generate_text(301, 100)}"
}


@pytest.fixture
def corpus_dir(spark, tmp_path) -> str:
    texts = [
        *(
            CLEAN_DOCS
            | JUNK_DOCS
            | TOXIC_DOCS
            | BLANK_DOCS
            | DUPLICATE_DOCS
            | CONTAMINATED_DOCS
        ).items(),
        (2, CLEAN_DOCS[2]),
    ]
    rows = [
        (
            doc_id,
            text and f"{text}\nfollow us",
            None,
            "a" if doc_id and doc_id % 2 else None,
            None,
        )
        for doc_id, text in texts
    ]
    labels = [
        (doc_id, int(doc_id not in JUNK_DOCS), int(doc_id in TOXIC_DOCS))
        for doc_id in (*range(20), *range(102, 118))
    ]
    tables = {
        "documents": create_df(spark, SCHEMA, rows).selectExpr(
            "*", "false AS kept", "true AS contaminated", "0 AS n_rows"
        ),
        "labels": create_df(
            spark,
            "doc_id bigint, quality int, toxic int",
            [*labels, (20, None, 0), (21, 1, None)],
        ),
        "benchmark": create_df(
            spark, "item_id bigint, text string", [(1, BENCHMARK_ITEM)]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_each_stage_removes_expected_content(spark, corpus_dir, monkeypatch):
    stage_outputs = []
    monkeypatch.setattr(
        corpus_pipeline,
        "spill",
        lambda df: stage_outputs.append(spill(df)) or stage_outputs[-1],
    )
    encoded = collect_dicts(corpus_pipeline.run(spark, corpus_dir))

    graded, stripped, deduplicated, decontaminated = (
        collect_dicts(df) for df, _ in stage_outputs[:4]
    )
    assert all(
        df.columns == corpus_pipeline.DOCUMENT_COLUMNS for df, _ in stage_outputs[:4]
    )
    assert {row["doc_id"] for row in graded} == {
        *CLEAN_DOCS,
        *DUPLICATE_DOCS,
        *CONTAMINATED_DOCS,
    }
    assert {
        row["doc_id"]: row["text"] for row in stripped
    } == CLEAN_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS
    assert all(row["n_chars"] == len(row["text"]) for row in stripped)
    assert {row["doc_id"] for row in deduplicated} == {*CLEAN_DOCS, *CONTAMINATED_DOCS}
    assert len(decontaminated) == len(encoded) == len(CLEAN_DOCS)
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=tokenizer_path(PIECE_MODEL)
    )
    assert {
        row["doc_id"]: tokenizer.decode(row["piece_ids"]) for row in encoded
    } == CLEAN_DOCS


def test_shared_lines_are_stripped_only_when_near_duplicates_concentrate_in_one_source(
    spark,
):
    def make_near_duplicates(name: str, doc_ids: range, n_sources: int) -> list[tuple]:
        body = "\n".join(generate_text((name, line), 40) for line in range(10))
        texts = {
            doc_id: f"{body}\n{generate_text(doc_id, 6)}" for doc_id in doc_ids
        } | {doc_ids[0]: body}
        return [
            (doc_id, text, None, f"{name}{doc_id % n_sources}", None)
            for doc_id, text in texts.items()
        ]

    single_source_rows = make_near_duplicates("crowded", range(40), 1)
    multi_source_rows = make_near_duplicates("scattered", range(100, 140), 10)
    stripped_df, _ = spill(
        corpus_pipeline.strip_boilerplate(
            spark, create_df(spark, SCHEMA, single_source_rows + multi_source_rows), ""
        )
    )
    deduplicated = {
        row["doc_id"]: row["text"]
        for row in collect_dicts(
            corpus_pipeline.keep_one_of_each_group(spark, stripped_df, "")
        )
    }
    assert deduplicated == {
        doc_id: generate_text(doc_id, 6) for doc_id in range(1, 40)
    } | {100: multi_source_rows[0][1]}


def test_deduplication_does_not_broadcast_sketches(spark, planned_steps):
    docs = create_df(
        spark,
        SCHEMA,
        [(doc_id, generate_text(doc_id, 200), None, None, None) for doc_id in range(5)],
    )
    docs = docs.union(
        create_df(
            spark,
            SCHEMA,
            [
                (doc_id, text, None, None, None)
                for doc_id, text in DUPLICATE_DOCS.items()
            ],
        )
    )
    deduplicated = collect_dicts(
        corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    )
    assert sorted(row["doc_id"] for row in deduplicated) == list(range(5))
    assert not [
        side.schema().simpleString()
        for side in get_broadcast_sides(planned_steps)
        if "sketch#" in side.toString()
    ]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_blank_text_and_empty_input(spark, corpus_dir, name, stage):
    docs = create_df(
        spark, SCHEMA, [(None,) * 5, (1, "", None, None, None)]
    ).selectExpr("*", "1 AS kept", "1 AS leaks")
    assert stage(spark, docs, corpus_dir).count() == (
        0 if name == "quality_classifier" else 2
    )
    assert stage(spark, docs.limit(0), corpus_dir).count() == 0
