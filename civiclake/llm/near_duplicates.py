"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

1. Sketch every text, and pick one representative for each distinct shingle set.
2. Build chosen-path trees over the sketches to generate candidate clusters. Most documents are in no cluster.
3. Fetch the texts of the candidates only, and verify candidate pairs against their full shingle sets.
"""

from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    monotonically_increasing_id,
    struct,
)

from civiclake.llm.chosen_path import candidate_clusters, plan_forest
from civiclake.llm.confirmation import SimilarityVerifier, find_verified_components
from civiclake.llm.documents import (
    DOC_KEY,
    join_on_doc_key,
    select_keyed_texts,
    with_kernel_columns,
)
from civiclake.llm.shingles import SKETCH_SCHEMA, sketch_texts
from civiclake.operators.joins import lookup, with_group_aggregates
from civiclake.operators.latest import top_per_key
from civiclake.scratch import spill

_ADDED_COLUMNS = ("n_shingles", "component_id", "kept", "n_rows")


def mark_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.9999,
    leaf_size: int = 64,
    node_size: int = 16_384,
    block_size: int = 768,
) -> DataFrame:
    """Label near-duplicate documents by adding `n_shingles`, `component_id`, `kept` and `n_rows`.

    Two documents are linked when the Jaccard similarity of their shingle sets is greater than or equal to `threshold`.
    Each such pair is found with probability at least `recall`, and there are no false positives. `component_id` is the
    smallest `doc_id` in the connected component, and `kept` flags that document. Tree nodes of up to `leaf_size`
    sketches are compared exhaustively. A task holds up to `node_size` sketches or twice `block_size` texts.

    Null, empty and blank texts have no shingles, are never linked and are always kept. Rows with the same id and text
    are one document, and `n_rows` counts them; different texts that share an id are separate documents. Null ids sort
    last. Texts are never truncated. Input columns with the same names as the added ones are overwritten, and empty
    input produces empty output.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie between 0 and 1")
    sketch_kernel = partial(sketch_texts, width=shingle_words)
    sketched_df = with_kernel_columns(
        select_keyed_texts(documents), SKETCH_SCHEMA, lambda: sketch_kernel, col("text")
    ).drop("text")
    # Materialise the generated ids immediately so that a task retry cannot change an id that is already in use.
    members_df, _ = spill(
        sketched_df.withColumn("member", monotonically_increasing_id())
    )
    deduplicated_df = top_per_key(
        members_df.filter("n_shingles > 0"),
        ["fingerprint"],
        "doc_id NULLS LAST, text_hash",
        1,
        "place",
    )
    shingle_sets_df, _ = spill(deduplicated_df.drop("place"))

    clusters = candidate_clusters(
        shingle_sets_df, plan_forest(threshold, recall), leaf_size, node_size
    )
    verifier = SimilarityVerifier(
        Fraction(threshold).limit_denominator(), shingle_words
    )
    components_df = find_verified_components(
        clusters, shingle_sets_df, documents, verifier, block_size
    )
    return join_on_doc_key(
        documents,
        _build_dedup_decisions(members_df, shingle_sets_df, components_df),
        "inner",
    )


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Keep one row per group found by `mark_near_duplicates`, removing exact duplicate rows as well.

    Input columns with the same names as those added by `mark_near_duplicates` are dropped.
    """
    kept_df = mark_near_duplicates(documents, **options).filter("kept")
    return (
        kept_df.filter("n_rows = 1")
        .union(kept_df.filter("n_rows > 1").dropDuplicates(["doc_id", "text"]))
        .drop(*_ADDED_COLUMNS)
    )


def _build_dedup_decisions(
    members_df: DataFrame, shingle_sets_df: DataFrame, components_df: DataFrame
) -> DataFrame:
    """Return one row per `DOC_KEY` with the columns that `mark_near_duplicates` adds."""
    sort_key = struct(isnull("doc_id").alias("unnamed"), *DOC_KEY)
    labelled_df = lookup(
        shingle_sets_df.select("member", "fingerprint", sort_key.alias("rank")),
        components_df,
        ["member"],
    )
    with_canonical_df = with_group_aggregates(
        labelled_df.withColumn("component", coalesce("component", "member")),
        ["component"],
        F.min("rank").alias("first"),
    )
    distinct_docs_df = members_df.groupBy(*DOC_KEY, "n_shingles", "fingerprint").agg(
        count("*").alias("n_rows")
    )
    canonical_key = coalesce("first", sort_key)
    decisions_df = lookup(
        distinct_docs_df,
        with_canonical_df.select("fingerprint", "first"),
        ["fingerprint"],
    ).select(
        *DOC_KEY,
        "n_shingles",
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key == sort_key).alias("kept"),
        "n_rows",
    )
    return spill(decisions_df)[0]
