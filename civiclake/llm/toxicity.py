"""Score toxicity with a k-nearest-neighbour classifier over labelled examples, using exact TF-IDF cosine similarity.

Toxicity depends on a few words, and similarity over the full vocabulary would match on language and topic instead.
Texts are therefore compared only on terms associated with the toxic label (Yang and Pedersen, "A comparative study on
feature selection in text categorization", 1997). Other words add to the vector norm but never match, so one insult in
a long text has little weight. Non-toxic examples that contain the selected terms are also indexed and vote.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    ln,
    pmod,
    when,
)

from civiclake.llm.arrays import decoded, list_array, is_run_start
from civiclake.llm.block_max import BlockMaxIndex, Sparse
from civiclake.llm.documents import (
    DOC_KEY,
    Kernel,
    bounded_sample,
    select_keyed_texts,
    text_bytes,
    slice_text_batches,
    with_kernel_columns,
)
from civiclake.llm.words import SYMBOL, WordSplitter
from civiclake.scratch import spill

NUM_FOLDS = 5
# Weight of a prior vote for the non-toxic class. It dominates when all neighbours have low similarity.
VOTE_SMOOTHING = 1.0
# A term is selected only if it multiplies the odds of toxicity by more than this factor.
_MIN_LIFT = 2

_SCORES_SCHEMA = "score double, vote double, evidence array<struct<doc_id: bigint, toxic: double, similarity: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN index of examples over a vocabulary of term hashes. `curve` maps votes to calibrated probabilities."""

    terms: np.ndarray
    idf: np.ndarray
    index: BlockMaxIndex
    example_ids: np.ndarray
    example_labels: np.ndarray
    k: int
    curve: tuple = ((0, 1), (0, 1))

    def vote(self, counts: Sparse, lengths: np.ndarray) -> tuple[np.ndarray, Sparse]:
        """Return each text's toxic vote share and nearest neighbours. Votes are weighted by squared cosine."""
        neighbours = self.index.nearest(
            tfidf_unit_vectors(counts, lengths, self.idf), self.k
        )
        weights = np.square(neighbours.values)
        toxic_weight = np.bincount(
            neighbours.rows,
            weights * self.example_labels[neighbours.columns],
            len(lengths),
        )
        return (
            toxic_weight
            / (np.bincount(neighbours.rows, weights, len(lengths)) + VOTE_SMOOTHING),
            neighbours,
        )


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    k: int = 15,
    min_evidence: float | None = 5.0,
    max_examples: int = 20_000,
    max_postings: int = 1_000_000,
) -> ToxicityModel:
    """Index the documents that have `labels` (`doc_id`, `toxic` 0 or 1) and calibrate the model's votes.

    The examples are a deterministic random sample of whole texts, capped by `max_examples` and `max_postings` (index
    entries). These limits bound the data collected to the driver and sent to tasks. Document frequencies are computed
    over all `documents`. A term is selected if the log-likelihood ratio of its association with toxicity is at least
    `min_evidence`; None selects all terms. Calibration uses out-of-fold votes from `NUM_FOLDS`-fold cross-validation.

    Identical texts are deduplicated into one example with their mean label and lowest id. Labels other than 0 and 1,
    and labels with a null or unknown id, are ignored. With no labels, every text scores 0. Other columns are ignored.
    """
    examples = _sample_examples(documents, labels, max_examples)
    sample, counts, fold_masks = _collect_bounded_examples(
        examples, _select_informative_terms(examples, min_evidence), max_postings
    )
    ids, toxic, folds, lengths = (
        sample[name].to_numpy() for name in ("doc_id", "toxic", "fold", "n_words")
    )
    terms, first_indices, columns = np.unique(
        counts.columns, return_index=True, return_inverse=True
    )
    counts, idf = counts._replace(columns=columns), _compute_idf(documents, terms)

    def fit_excluding_fold(fold: int) -> ToxicityModel:
        weights = idf * (fold_masks[first_indices] >> fold & 1)
        train_counts = counts.take(folds[counts.rows] != fold)
        vectors, order = _reorder_by_top_term(
            tfidf_unit_vectors(train_counts, lengths, weights)
        )
        return ToxicityModel(
            terms,
            weights,
            BlockMaxIndex.of(vectors, len(terms)),
            ids[order],
            toxic[order],
            k,
        )

    votes = sum(
        fit_excluding_fold(fold).vote(counts.take(folds[counts.rows] == fold), lengths)[
            0
        ]
        for fold in range(NUM_FOLDS)
    )
    return replace(
        fit_excluding_fold(NUM_FOLDS), curve=fit_isotonic_curve(votes, toxic)
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score` (probability of toxicity), `vote` (uncalibrated vote share) and `evidence` (nearest neighbours).

    Neighbours are listed nearest first, with `doc_id`, `toxic` and `similarity`. Ties are broken by index order, which
    depends only on the example texts. A text that shares no term with any example, such as a null or empty one, gets
    no evidence and the score for a vote of 0. Texts are never truncated, and identical texts get identical scores. Null
    ids are passed through, input columns named like the output columns are replaced, and empty input stays empty.
    """

    def make_kernel() -> Kernel:
        splitter = WordSplitter()
        vocabulary = pd.Index(model.terms)

        def score_batch(texts: pa.Array) -> tuple:
            votes, (rows, neighbours, similarities) = model.vote(
                *term_counts(splitter, decoded(texts), vocabulary)
            )
            evidence_fields = [
                model.example_ids[neighbours],
                model.example_labels[neighbours],
                np.minimum(similarities, 1),
            ]
            evidence = pa.StructArray.from_arrays(
                evidence_fields, ["doc_id", "toxic", "similarity"]
            )
            offsets = rows.searchsorted(np.arange(len(texts) + 1))
            return np.interp(votes, *model.curve), votes, list_array(evidence, offsets)

        return score_batch

    return with_kernel_columns(documents, _SCORES_SCHEMA, make_kernel, text_bytes())


def term_counts(
    splitter: WordSplitter, texts: list[str], vocabulary: pd.Index | None = None
) -> tuple[Sparse, np.ndarray]:
    """Return each text's term frequencies and word count. Columns are `vocabulary` indices if given, else hashes."""
    tokens = splitter.split(texts)
    rows = tokens.row[tokens.kind != SYMBOL]
    hashes = tokens.hash[tokens.kind != SYMBOL].view(np.int64)
    if vocabulary is None:
        columns, term_ids = pd.factorize(hashes)
    else:
        columns = vocabulary.get_indexer(hashes)
        term_ids = np.arange(len(vocabulary))
    packed_keys, counts = np.unique(
        (rows << 32 | columns)[columns >= 0], return_counts=True
    )
    return Sparse(
        packed_keys >> 32, term_ids[packed_keys & 0xFFFFFFFF], counts
    ), np.bincount(rows, minlength=len(texts))


def tfidf_unit_vectors(counts: Sparse, lengths: np.ndarray, idf: np.ndarray) -> Sparse:
    """Weight terms with a positive idf by (1 + ln tf) * idf and all other words by 1, then L2-normalize each text."""
    rows, columns, counts = counts.take(idf[counts.columns] > 0)
    weights = (1 + np.log(counts)) * idf[columns]
    squared_norms = lengths + np.bincount(
        rows, np.square(weights) - counts, len(lengths)
    )
    return Sparse(rows, columns, weights / np.sqrt(squared_norms[rows]))


def fit_isotonic_curve(
    votes: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression and return each pool's mean vote and label. A pseudo-observation anchors each end."""
    unique_votes, vote_indices = np.unique(
        np.append(votes, [0, 1]), return_inverse=True
    )
    sizes, pools = np.bincount(vote_indices), []
    for pool in np.column_stack(
        (
            unique_votes * sizes,
            np.bincount(vote_indices, np.append(labels, [0, 1])),
            sizes,
        )
    ):
        while pools and pools[-1][1] / pools[-1][2] >= pool[1] / pool[2]:
            pool = pool + pools.pop()
        pools.append(pool)
    vote_sums, label_sums, sizes = np.transpose(pools)
    return vote_sums / sizes, label_sums / sizes


def _sample_examples(documents: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample up to `limit` distinct labelled texts, with `DOC_KEY`, `toxic`, `fold`, `n_words`, `terms`, `counts`."""

    def count_terms(splitter: WordSplitter, texts: pa.Array) -> tuple:
        (rows, hashes, counts), lengths = term_counts(splitter, decoded(texts))
        offsets = rows.searchsorted(np.arange(len(texts) + 1))
        return (
            list_array(hashes, offsets),
            list_array(counts.astype(np.int32), offsets),
            lengths,
        )

    valid_labels = labels.select(
        col("doc_id").cast("bigint"), col("toxic").cast("double")
    ).where("toxic IN (0, 1)")
    labels_by_text = (
        select_keyed_texts(documents)
        .drop("text")
        .join(valid_labels, "doc_id")
        .groupBy("text_hash")
    )
    candidates, total = spill(
        labels_by_text.agg(F.min("doc_id").alias("doc_id"), avg("toxic").alias("toxic"))
    )
    texts = select_keyed_texts(documents).join(
        broadcast(bounded_sample(candidates, "text_hash", limit, total)), list(DOC_KEY)
    )
    deduplicated = texts.dropDuplicates(["text_hash"]).withColumn(
        "fold", pmod("text_hash", lit(NUM_FOLDS))
    )
    schema = "terms array<bigint>, counts array<int>, n_words bigint"
    with_counts = with_kernel_columns(
        deduplicated, schema, lambda: partial(count_terms, WordSplitter()), col("text")
    )
    return spill(with_counts.drop("text"))[0]


def _select_informative_terms(
    examples: DataFrame, min_evidence: float | None
) -> DataFrame:
    """Select terms. Bit f of `telling` means selected with fold f held out; bit `NUM_FOLDS`, selected on all folds."""
    example_terms = examples.selectExpr("explode(terms) AS term", "toxic", "fold")
    if min_evidence is None:
        return example_terms.selectExpr("term", "-1 AS telling").distinct()
    n_examples, n_toxic = examples.agg(
        count("*"), coalesce(F.sum("toxic"), lit(0))
    ).first()
    min_odds = _MIN_LIFT * (n_toxic + 1) / (n_examples - n_toxic + 1)
    min_rate = min_odds / (1 + min_odds)
    agg_exprs = []
    fold_bits = []
    for fold in range(NUM_FOLDS + 1):
        doc_count, toxic_count = col(f"holders_{fold}"), col(f"toxic_{fold}")
        agg_exprs += [
            f"count_if(fold != {fold}) AS holders_{fold}",
            f"sum(if(fold != {fold}, toxic, 0)) AS toxic_{fold}",
        ]
        outcomes = ((toxic_count, min_rate), (doc_count - toxic_count, 1 - min_rate))
        llr = sum(
            when(
                observed > 0, observed * ln(observed / doc_count / expected_rate)
            ).otherwise(0)
            for observed, expected_rate in outcomes
        )
        fold_bits.append(
            when(
                (toxic_count > min_rate * doc_count) & (llr >= min_evidence), 1 << fold
            ).otherwise(0)
        )
    return (
        example_terms.groupBy("term")
        .agg(*map(expr, agg_exprs))
        .select("term", sum(fold_bits).alias("telling"))
        .where("telling != 0")
    )


def _collect_bounded_examples(
    examples: DataFrame, terms: DataFrame, max_postings: int
) -> tuple[pa.Table, Sparse, np.ndarray]:
    """Collect examples in hash order up to `max_postings`, skipping any example that exceeds the limit on its own.

    Also return their frequencies of `terms`, keyed by term hash, and each posting's `telling` fold bitmask.
    """
    term_freqs = examples.selectExpr(
        "text_hash", "inline(arrays_zip(terms, counts)) AS (term, tf)"
    )
    postings, _ = spill(term_freqs.join(spill(terms)[0], "term"))
    with_posting_counts = examples.drop("terms", "counts").join(
        postings.groupBy("text_hash").count(), "text_hash", "left"
    )
    sample = (
        with_posting_counts.fillna({"count": 0})
        .where(col("count") <= max_postings)
        .toArrow()
        .sort_by("text_hash")
    )
    sample = sample[
        : np.cumsum(sample["count"].to_numpy()).searchsorted(max_postings, "right")
    ]
    keys = examples.sparkSession.createDataFrame(sample.select(["text_hash"]))
    entries = postings.join(broadcast(keys), "text_hash").toArrow()
    entries = entries.sort_by([("text_hash", "ascending"), ("term", "ascending")])
    text_hashes, term_hashes, counts, fold_masks = (
        entries[name].to_numpy() for name in ("text_hash", "term", "tf", "telling")
    )
    return (
        sample,
        Sparse(
            sample["text_hash"].to_numpy().searchsorted(text_hashes),
            term_hashes,
            counts,
        ),
        fold_masks,
    )


def _compute_idf(documents: DataFrame, terms: np.ndarray) -> np.ndarray:
    """Compute the smoothed IDF, 1 + ln((N + 1) / (df + 1)), for each of `terms` over all N documents."""
    texts = documents.select(text_bytes().alias("text"))
    partial_counts = texts.mapInArrow(
        partial(_count_document_frequencies, terms=terms),
        "position bigint, holders bigint",
    )
    totals = partial_counts.groupBy("position").sum("holders").toArrow()
    doc_freqs = np.zeros(len(terms) + 1)
    doc_freqs[totals[0].to_numpy()] = totals[1].to_numpy()
    return 1 + np.log((doc_freqs[-1] + 1) / (doc_freqs[:-1] + 1))


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch], terms: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Count the texts that contain each term. Position `len(terms)` holds the total number of texts."""
    splitter = WordSplitter()
    vocabulary = pd.Index(terms)
    doc_freqs = np.zeros(len(terms) + 1, np.int64)
    for batch in slice_text_batches(batches):
        np.add.at(
            doc_freqs,
            term_counts(splitter, decoded(batch["text"]), vocabulary)[0].columns,
            1,
        )
        doc_freqs[-1] += len(batch)
    yield pa.record_batch(
        {"position": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
    )


def _reorder_by_top_term(vectors: Sparse) -> tuple[Sparse, np.ndarray]:
    """Renumber non-empty rows by their highest-weighted term and its weight. Also return the original row indices."""
    by_weight = vectors.take(np.lexsort((-vectors.values, vectors.rows)))
    top_terms = by_weight.take(is_run_start(by_weight.rows))
    order = np.lexsort((-top_terms.values, top_terms.columns))
    renumbered = vectors._replace(
        rows=np.argsort(order)[top_terms.rows.searchsorted(vectors.rows)]
    )
    return (
        renumbered.take(np.argsort(renumbered.rows, kind="stable")),
        top_terms.rows[order],
    )
