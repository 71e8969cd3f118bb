"""Grade documents with an ordinal cumulative-link model on hashed text features."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    size,
    xxhash64,
)

from civiclake.llm.arrays import (
    GOLDEN_RATIO_64,
    decoded,
    list_array,
    mix64,
    lengths_to_offsets,
    is_run_start,
)
from civiclake.llm.documents import (
    Kernel,
    bounded_sample,
    text_bytes,
    with_kernel_columns,
)
from civiclake.llm.ordinal import (
    MAX_FEATURES,
    SparseFeatures,
    OrdinalModel,
    fit_with_validation,
)
from civiclake.llm.words import WordSplitter
from civiclake.scratch import spill

FEATURE_BITS = 20
_MAX_WORD_LENGTH = 30
_NUM_BATCHES = 20


def train_grader(
    documents: DataFrame,
    ratings: DataFrame,
    max_examples: int = 20_000,
    default_grade: float = 0,
    max_entries: int = 8_000_000,
    max_features: int | None = MAX_FEATURES,
) -> OrdinalModel:
    """Train a model on the documents labelled in `ratings` (`doc_id`, numeric `grade`; higher is better).

    The training set is a deterministic random sample bounded by both `max_examples` and `max_entries`. Features are
    extracted from the full texts in Spark. Only the features, at most `max_entries` entries, are collected, so driver
    memory does not grow with text length. A 20% validation split is first used to tune the regularisation strength.
    Only the `max_features` most informative features get a weight; None keeps all of them.

    Ratings with a null or unmatched id or without a finite grade are ignored, and duplicate ratings count separately.
    If there are no usable ratings, the model predicts `default_grade` for every text.
    """
    labels_df = (
        ratings.select("doc_id", col("grade").cast("double"))
        .dropna()
        .filter(F.abs("grade") < np.inf)
    )
    sample_df = bounded_sample(labels_df, "doc_id", max_examples, labels_df.count())
    texts_df = documents.select("doc_id", "text").join(broadcast(sample_df), "doc_id")
    examples_df = with_kernel_columns(
        texts_df,
        "columns array<int>, values array<float>",
        _make_featurizer,
        text_bytes(),
    )
    table = _collect_bounded_sample(examples_df.drop("text"), max_examples, max_entries)
    if not table.num_rows:
        return OrdinalModel(
            np.array([float(default_grade)]),
            np.zeros(0),
            np.zeros(1 << FEATURE_BITS, np.float32),
        )

    batch_offsets = np.ceil(np.linspace(0, table.num_rows, _NUM_BATCHES + 1)).astype(
        int
    )
    batches = [
        _batch_to_features(table[start:end]) for start, end in pairwise(batch_offsets)
    ]
    return fit_with_validation(
        batches, table["grade"].to_numpy(), 1 << FEATURE_BITS, max_features=max_features
    )


def _collect_bounded_sample(
    examples_df: DataFrame, max_rows: int, max_entries: int
) -> pa.RecordBatch:
    """Collect examples in a deterministic random order up to both limits, checking sizes before fetching features."""
    spilled_df, _ = spill(
        examples_df.withColumns(
            {"draw": xxhash64("doc_id"), "row": monotonically_increasing_id()}
        )
    )
    sort_cols = ["draw", "grade", "row"]
    sizes = (
        spilled_df.select(*sort_cols, size("columns").alias("size"))
        .orderBy(sort_cols)
        .limit(max_rows)
        .toArrow()
    )
    selected_rows = sizes[
        : np.cumsum(sizes["size"].to_numpy()).searchsorted(max_entries, "right")
    ].select(["row"])
    table = spilled_df.join(
        broadcast(examples_df.sparkSession.createDataFrame(selected_rows)), "row"
    ).toArrow()
    sorted_table = table.sort_by(
        [(name, "ascending") for name in sort_cols]
    ).combine_chunks()
    return next(
        iter(sorted_table.to_batches()),
        pa.RecordBatch.from_pylist([], sorted_table.schema),
    )


def _batch_to_features(batch: pa.RecordBatch) -> SparseFeatures:
    columns = batch["columns"]
    values = batch["values"]
    return SparseFeatures(
        lengths_to_offsets(columns.value_lengths()),
        columns.flatten().to_numpy(),
        values.flatten().to_numpy(),
    )


def grade_documents(
    documents: DataFrame,
    model: OrdinalModel,
    min_grade: float,
    min_probability: float = 0.5,
) -> DataFrame:
    """Score each document, adding `expected_grade`, `tail_probability` and `kept` columns.

    `tail_probability` is P(grade >= `min_grade`), and `kept` is true when it is at least `min_probability`. A null,
    empty or blank text gets the lowest grade with probability 1. Texts are never truncated, and identical texts get
    identical scores. Null ids are preserved, existing columns with the output names are overwritten, and empty input
    gives empty output.
    """
    grade_deltas = np.diff(model.grades, prepend=0)
    min_grade_index = np.flatnonzero(model.grades >= min_grade)[:1]

    def make_kernel() -> Kernel:
        splitter = WordSplitter()

        def grade_batch(texts: pa.Array) -> tuple:
            features = extract_hashed_features(splitter, decoded(texts))
            tail_probs = model.tails(features)
            tail_probs[np.diff(features.offsets) == 0, 1:] = 0
            min_grade_prob = tail_probs[:, min_grade_index].sum(axis=1)
            return (
                (tail_probs * grade_deltas).sum(axis=1),
                min_grade_prob,
                min_grade_prob >= min_probability,
            )

        return grade_batch

    schema = "expected_grade double, tail_probability double, kept boolean"
    return with_kernel_columns(documents, schema, make_kernel, text_bytes())


def extract_hashed_features(splitter: WordSplitter, texts: list[str]) -> SparseFeatures:
    """Extract hashed token and token-shape frequency features.

    A shape encodes the token's kind and whether it ends in upper case, is too long, or repeats one of the previous two
    tokens. Shapes are coarse so that they can be learned from few ratings. Each value is the square root of the
    feature's relative frequency, so long and short texts have the same scale.
    """
    tokens = splitter.split(texts)
    is_repeat = np.zeros(len(tokens.row), bool)
    for lag in (1, 2):
        is_repeat[lag:] |= (tokens.hash[lag:] == tokens.hash[:-lag]) & (
            tokens.row[lag:] == tokens.row[:-lag]
        )
    shapes = tokens.kind.astype(np.uint64)
    for flag in (
        tokens.ends_upper,
        tokens.end - tokens.start > _MAX_WORD_LENGTH,
        is_repeat,
    ):
        shapes = shapes << 1 | flag
    hashes = np.stack((tokens.hash * GOLDEN_RATIO_64, mix64(shapes)))
    flat_indices = np.sort(
        tokens.row << FEATURE_BITS | (hashes >> (64 - FEATURE_BITS)).view(np.int64),
        axis=None,
    )
    run_starts = np.flatnonzero(is_run_start(flat_indices))
    rows, columns = np.divmod(flat_indices[run_starts], 1 << FEATURE_BITS)
    frequencies = (
        np.diff(run_starts, append=len(flat_indices)) / np.bincount(tokens.row)[rows]
    )
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    return SparseFeatures(
        offsets, columns.astype(np.int32), np.sqrt(frequencies, dtype=np.float32)
    )


def _make_featurizer() -> Kernel:
    splitter = WordSplitter()

    def featurize(texts: pa.Array) -> tuple:
        offsets, columns, values = extract_hashed_features(splitter, decoded(texts))
        return list_array(columns, offsets), list_array(values, offsets)

    return featurize
