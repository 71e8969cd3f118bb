"""From raw documents to training tokens: grade, strip boilerplate, deduplicate, decontaminate and encode.

Every stage takes `(spark, docs, sf_dir)` and processes all of `docs`; `sf_dir` contains the `documents`, `labels` and
`benchmark` tables. All stages but the last return `DOCUMENT_COLUMNS`. Extra input columns are dropped regardless of
name. Null IDs, languages, sources and lengths pass through, text is never truncated, and empty input gives empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from civiclake.llm.boilerplate import drop_boilerplate_lines
from civiclake.llm.contamination import find_contamination
from civiclake.llm.encoders import tokenizer_path
from civiclake.llm.jobs import CLEAN, PIECE_MODEL, train_grader_from_labels, read_table
from civiclake.llm.near_duplicates import drop_near_duplicates
from civiclake.llm.pieces import encode_pieces
from civiclake.llm.quality import grade_documents
from civiclake.scratch import spill
from civiclake.session import build_session

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no text or are more likely junk or toxic than clean. Does not deduplicate."""
    graded_df = grade_documents(
        docs.select(DOCUMENT_COLUMNS), train_grader_from_labels(spark, sf_dir), CLEAN
    )
    return graded_df.filter("kept").select(DOCUMENT_COLUMNS)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines and recompute `n_chars`. Drop only documents that are all boilerplate."""
    stripped_df = drop_boilerplate_lines(docs.select(DOCUMENT_COLUMNS))
    filtered_df = stripped_df.filter(
        (col("n_dropped_lines") == 0) | col("text").rlike(r"\S")
    )
    return filtered_df.withColumn("n_chars", length("text").cast("bigint")).select(
        DOCUMENT_COLUMNS
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the least id among near duplicates, and one of each repeated row. Texts without words are no duplicates."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null texts, empty texts and uncontaminated duplicates are kept."""
    flagged_df = find_contamination(
        docs.select(DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter(~col("contaminated")).select(DOCUMENT_COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize `text` losslessly, replacing it with `piece_ids` and `n_pieces`. Null text produces no tokens."""
    encoded_df = encode_pieces(
        docs.select(DOCUMENT_COLUMNS), tokenizer_path(PIECE_MODEL)
    )
    return encoded_df.drop("text").withColumn("n_pieces", size("piece_ids"))


STAGES = [
    ("quality_classifier", keep_clean),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared scratch directory for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs, _ = spill(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
