"""Jobs that run each operator with production parameters on its input table in a data directory."""

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, size

from civiclake.llm.boilerplate import drop_boilerplate_lines
from civiclake.llm.chat import format_conversations, text_parts
from civiclake.llm.clustering import cluster_vectors, with_cluster_summaries
from civiclake.llm.contamination import find_contamination
from civiclake.llm.documents import DOC_KEY, text_bytes
from civiclake.llm.encoders import tokenizer_path
from civiclake.llm.lexical import build_lexical_index, rank_documents
from civiclake.llm.licenses import scan_licenses
from civiclake.llm.near_duplicates import mark_near_duplicates
from civiclake.llm.neighbours import build_index, search
from civiclake.llm.ordinal import OrdinalModel
from civiclake.llm.passages import find_docs_with_shared_passages
from civiclake.llm.pieces import decode_pieces, encode_pieces
from civiclake.llm.quality import grade_documents, train_grader
from civiclake.llm.repeats import remove_repeated_spans
from civiclake.llm.token_counts import count_tokens
from civiclake.llm.toxicity import score_toxicity, train_toxicity
from civiclake.operators.joins import null_safe_join

COUNTING_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"

TOXIC, JUNK, CLEAN = range(3)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def equivalent_sql(job_name: str) -> str:
    """Return the brute-force DuckDB reference query for a job. Only jobs expressible in SQL have one."""
    return (resources.files("civiclake.llm") / "sql" / f"{job_name}.sql").read_text(
        encoding="utf-8"
    )


def labels_to_grades(labels: DataFrame) -> DataFrame:
    """Combine the `quality` and `toxic` flags into one `grade`: toxic, junk or clean, or null if undetermined."""
    grade_expr = f"CASE WHEN toxic = 1 THEN {TOXIC} WHEN quality = 0 THEN {JUNK} WHEN quality > toxic THEN {CLEAN} END"
    return labels.selectExpr("doc_id", f"{grade_expr} AS grade")


def train_grader_from_labels(spark: SparkSession, data_dir: str) -> OrdinalModel:
    """Train a quality grader on the `labels` table. If there are no labels, every text is graded as clean."""
    grades = labels_to_grades(read_table(spark, data_dir, "labels"))
    return train_grader(
        read_table(spark, data_dir, "documents"), grades, default_grade=CLEAN
    )


def repeated_spans(
    spark: SparkSession, data_dir: str, min_bytes: int = 400, min_words: int = 51
) -> DataFrame:
    """Report how much of each document is in long duplicate spans, with a checksum of the remaining text.

    A duplicate passage of `min_words` short words can be under `min_bytes`. It is not removed, but
    `has_duplicate_passage` still flags it.
    """
    documents = read_table(spark, data_dir, "documents")
    span_stats = remove_repeated_spans(documents, min_bytes).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
        "xxhash64(text) AS text_hash",
    )
    flagged = find_docs_with_shared_passages(documents, min_words).withColumn(
        "has_duplicate_passage", lit(True)
    )
    return (
        null_safe_join(span_stats, flagged, DOC_KEY, "left")
        .fillna(False)
        .drop("text_hash")
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 1024,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed a context length of `limit` tokens."""
    counted = count_tokens(
        read_table(spark, data_dir, "documents"),
        tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir),
    )
    return counted.select(
        "doc_id",
        length(text_bytes()).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > limit).alias("over_limit"),
        "n_splices",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.select("doc_id", "license", "category", "modified", "licenses")


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, its probability of being clean, and whether to keep it."""
    graded = grade_documents(
        read_table(spark, data_dir, "documents"),
        train_grader_from_labels(spark, data_dir),
        CLEAN,
    )
    return graded.select("doc_id", "expected_grade", "tail_probability", "kept")


def format_text_turns(turns: DataFrame) -> DataFrame:
    """Format conversation turns that have a plain `text` column instead of content parts."""
    return format_conversations(
        turns.select("conv_id", "turn", "role", text_parts(col("text")).alias("parts"))
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as training text with loss masks."""
    return format_text_turns(read_table(spark, data_dir, "conversations"))


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines, which repeat across many pages of the same source, from each document."""
    cleaned = drop_boilerplate_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "source", "text", "n_lines", "n_dropped_lines")


def piece_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Encode each document with BPE-dropout and check that the pieces decode back to the original text."""
    model_path = tokenizer_path(PIECE_MODEL, tokenizer_dir)
    return decode_pieces(
        encode_pieces(read_table(spark, data_dir, "documents"), model_path, seed=seed),
        model_path,
    ).selectExpr(
        "doc_id",
        "piece_ids",
        "size(piece_ids) AS n_pieces",
        "decoded = coalesce(text, '') AS lossless",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and list the leaked items."""
    checked = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return checked.select(
        "doc_id", "contaminated", size("leaks").alias("n_leaks"), "leaks"
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Each document's group of near duplicates, and whether it is the one to keep."""
    marked = mark_near_duplicates(read_table(spark, data_dir, "documents"), threshold)
    return marked.select("doc_id", "n_shingles", "component_id", "kept")


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the `k` nearest neighbours by inner product for each embedding whose id is a multiple of `query_every`."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return search(
        build_index(embeddings, k),
        embeddings.filter(col("vec_id") % query_every == 0),
        k,
    )


def benchmark_search_results(
    spark: SparkSession, data_dir: str, k: int = 20
) -> DataFrame:
    """Return the top `k` documents by BM25 score for each benchmark item."""
    queries = read_table(spark, data_dir, "benchmark").select(
        col("item_id").alias("query_id"), "text"
    )
    ranked = rank_documents(
        build_lexical_index(read_table(spark, data_dir, "documents")), queries, k
    )
    return ranked.withColumnRenamed("query_id", "item_id")


def toxicity_scores(
    spark: SparkSession, data_dir: str, hold_out_every: int = 5
) -> DataFrame:
    """Predict each document's probability of being toxic, excluding the labels of `held_out` rows from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % hold_out_every == 0
    model = train_toxicity(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= 0.5).cast("int")
    return score_toxicity(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "evidence",
    )


def embedding_clusters(
    spark: SparkSession, data_dir: str, dimensions: int = 64
) -> DataFrame:
    """Return each embedding's cluster and squared distance, along with the inertias and a centroid checksum."""
    return with_cluster_summaries(
        cluster_vectors(read_table(spark, data_dir, "embeddings"), dimensions)
    )
