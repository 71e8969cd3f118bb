"""Exact trigram search and similarity joins.

The join never compares all pairs. Spark assigns names to buckets using the prefix filter (Chaudhuri et al., 2006),
`name_buckets` splits oversized buckets on additional trigrams, and a bitmap bound (Sandes et al., 2017) prunes the
remaining pairs. None of these steps can drop a qualifying pair. Trigrams are compared by 55-bit hashes, which is wide
enough to make collisions negligible for any alphabet.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bit_or,
    ceil,
    col,
    count_if,
    expr,
    greatest,
    inline,
    lit,
    struct,
)

from civiclake.functions.text import name_words, set_similarity, trigrams
from civiclake.operators.joins import lookup, union_all
from civiclake.operators.latest import top_per_key
from civiclake.operators.name_buckets import FLOAT_TOLERANCE, candidate_pairs
from civiclake.scratch import materialize, materialize_with_count, spill

# Trigram frequencies are counted in this many hash slots, so the table sent to every task has a fixed size.
FREQUENCY_SLOTS = 1 << 14
NAMES_PER_TASK = 100_000
# A bucket with more names than this on either side is split into tiles, which bounds memory use per task.
TILE_NAMES = 100_000
# Descending thresholds tried when searching for a name's best match, before the caller's own threshold.
THRESHOLD_STEPS = (0.75, 0.5)


def search(
    df: DataFrame,
    name_col: str,
    terms: Sequence[str],
    threshold: float,
    limit: int,
    key: str,
) -> DataFrame:
    """Find each term's `limit` most similar rows in one scan, breaking ties by the lowest `key`.

    Adds `busca` (the term), `similaridade` and `posicao`.
    """
    queries = array(
        *(
            struct(term, trigrams(name_words(term)))
            for term in map(lit, sorted(set(terms)))
        )
    )
    scored_df = (
        df.filter(f"{name_col} IS NOT NULL")
        .withColumn("_offered", trigrams(name_words(name_col)))
        .select(
            "*",
            inline(queries.cast("array<struct<busca:string, _wanted:array<string>>>")),
        )
        .withColumn("similaridade", set_similarity("_offered", "_wanted"))
        .filter(col("similaridade") >= threshold)
        .drop("_offered", "_wanted")
    )
    return top_per_key(
        scored_df, ["busca"], f"similaridade DESC, {key}", limit, "posicao"
    )


def find_similar_names(
    left: DataFrame,
    right: DataFrame | None,
    threshold: float,
    blocking_cols: Sequence[str] = (),
    comparisons: Accumulator | None = None,
) -> DataFrame:
    """Find every pair of distinct `words` values (see `name_words`) with at least `threshold` similarity.

    Returns the `blocking_cols`, which must match on both sides (null-safe), the left `words`, the right
    `other_words` and `similaridade`. If `right` is None, `left` is self-joined and each pair of different values is
    returned once. Values are deduplicated first, so a very frequent name costs no more than any other. `comparisons`
    accumulates the number of pairs compared, including those compared only by sketch.
    """
    index = _Index.of([left] if right is None else [left, right], blocking_cols)
    probe_df = index.side(0).withColumn("floor", lit(float(threshold)))
    pairs_df = index.pairs(
        probe_df, index.side(int(right is not None)), threshold, comparisons=comparisons
    )
    unique_pairs_df = pairs_df.filter("id < other_id") if right is None else pairs_df
    return unique_pairs_df.filter(col("similaridade") >= threshold).drop(
        "id", "other_id"
    )


def find_closest_names(
    left: DataFrame,
    right: DataFrame,
    threshold: float,
    blocking_cols: Sequence[str] = (),
) -> DataFrame:
    """Like `find_similar_names`, but keep only each left value's best matches, including ties.

    A low threshold prunes few pairs, so the search steps down through `THRESHOLD_STEPS`, retrying only the values
    that are still unmatched. Each value's threshold is also raised to its best similarity so far, even from a near miss.
    """
    index = _Index.of([left, right], blocking_cols)
    pair_dfs = []
    unmatched_df = index.side(0).withColumn("best", lit(0.0))
    for step in (*(step for step in THRESHOLD_STEPS if step > threshold), threshold):
        probe_df = unmatched_df.withColumn("floor", greatest("best", lit(step)))
        pair_dfs.append(
            spill(
                index.pairs(probe_df, index.side(1), step, near_misses=step > threshold)
            )[0]
        )
        scored_df = lookup(
            unmatched_df,
            pair_dfs[-1].groupBy("id").agg(F.max("similaridade").alias("seen")),
            ["id"],
        )
        unmatched_df = (
            scored_df.withColumn("best", greatest("best", "seen"))
            .drop("seen")
            .filter(col("best") < step)
        )
    pairs_df = union_all(pair_dfs).filter(col("similaridade") >= threshold)
    best_matches_df = top_per_key(
        pairs_df, ["id"], "similaridade DESC", 1, "_rank", keep_ties=True
    )
    return best_matches_df.distinct().drop("id", "other_id", "_rank")


@dataclass(frozen=True)
class _Index:
    """Index of distinct names, each with an `id`, a 128-bit sketch and its trigrams as `tokens`, sorted rarest first.

    A token packs the trigram's log-scaled frequency into its high bits and the trigram's hash into its low bits.
    """

    names: DataFrame
    scope: Sequence[str]
    count: int
    tasks: int

    @classmethod
    def of(cls, dfs: Sequence[DataFrame], blocking_cols: Sequence[str]) -> "_Index":
        tagged_df = union_all(
            df.selectExpr(*blocking_cols, "words", f"{1 << bit} AS sides")
            for bit, df in enumerate(dfs)
        )
        names_df, name_count = materialize_with_count(
            tagged_df.filter("words != ''")
            .groupBy("words", *blocking_cols)
            .agg(bit_or("sides").alias("sides"))
        )
        # Names are short but expand into many signatures, so size partitions by row count rather than by bytes.
        num_tasks = max(
            names_df.sparkSession.sparkContext.defaultParallelism,
            name_count // NAMES_PER_TASK,
        )
        names_df = names_df.repartition(num_tasks, "words").withColumn(
            "trigrams", trigrams("words")
        )

        slot_sql = f"pmod(hash(t), {FREQUENCY_SLOTS})"
        frequencies = dict(
            names_df.selectExpr("explode_outer(trigrams) AS t")
            .groupBy(expr(slot_sql))
            .count()
            .collect()
        )
        log_frequencies = [
            round(5 * math.log2(frequencies.get(slot, 1)))
            for slot in range(FREQUENCY_SLOTS)
        ]
        log_frequency_sql = (
            f"from_json('{log_frequencies}', 'array<bigint>')[{slot_sql}]"
        )
        token_sql = (
            f"shiftleft({log_frequency_sql}, 55) | shiftrightunsigned(xxhash64(t), 9)"
        )
        sketch_template = "aggregate(tokens, 0L, (bits, t) -> bits | if(t & 256 = {}, shiftleft(1L, int(t div 4 % 64)), 0))"
        indexed_df = names_df.withColumn(
            "tokens", expr(f"sort_array(transform(trigrams, t -> {token_sql}))")
        ).selectExpr(
            "monotonically_increasing_id() AS id",
            *blocking_cols,
            "words",
            "sides",
            "tokens",
            "size(tokens) AS size",
            f"{sketch_template.format(0)} AS low_bits",
            f"{sketch_template.format(256)} AS high_bits",
        )
        return cls(materialize(indexed_df), blocking_cols, name_count, num_tasks)

    def side(self, side_index: int) -> DataFrame:
        """Return the names that came from the input DataFrame at `side_index`."""
        return self.names.filter(f"sides & {1 << side_index} != 0")

    def pairs(
        self,
        probe_df: DataFrame,
        target_df: DataFrame,
        threshold: float,
        near_misses: bool = False,
        comparisons: Accumulator | None = None,
    ) -> DataFrame:
        """Return scored candidate pairs, including all that reach the probe name's `floor` (at least `threshold`)."""
        if not 0 < threshold <= 1:
            raise ValueError("The similarity threshold must be above 0 and at most 1")
        members_df = self._members(probe_df, 0).union(
            self._members(target_df.withColumn("floor", lit(threshold)), 1)
        )
        find_candidates = partial(
            candidate_pairs, near_misses=near_misses, comparisons=comparisons
        )
        buckets_df = (
            self._tiled(members_df)
            .repartition(self.tasks, "bucket")
            .sortWithinPartitions("bucket")
        )
        candidates_df = buckets_df.mapInArrow(
            find_candidates, "id bigint, other_id bigint"
        ).distinct()

        index_cols = ["id", "words", "tokens", *self.scope]
        similarity = set_similarity("tokens", "other_tokens")
        return (
            candidates_df.join(self.names.select(*index_cols), "id")
            .join(
                target_df.selectExpr(
                    *(f"{column} AS other_{column}" for column in index_cols)
                ),
                "other_id",
            )
            .filter(
                " AND ".join(
                    ["true", *(f"{column} <=> other_{column}" for column in self.scope)]
                )
            )
            .select(
                "id",
                "other_id",
                *self.scope,
                "words",
                "other_words",
                similarity.alias("similaridade"),
            )
        )

    def _members(self, names_df: DataFrame, side: int) -> DataFrame:
        """Apply the prefix filter: assign each name to one bucket per prefix token, with the later tokens as `rest`."""
        blocking_key = (
            [f"to_json(struct({', '.join(self.scope)}))"] if self.scope else []
        )
        prefix_sql = f"slice(tokens, 1, size - int(ceil(size * (floor - {FLOAT_TOLERANCE}D))) + 1)"
        return names_df.selectExpr(
            "*", f"posexplode({prefix_sql}) AS (at, token)"
        ).selectExpr(
            f"xxhash64({', '.join([*blocking_key, 'token'])}) AS bucket",
            f"{side} AS side",
            *("id", "size", "floor", "low_bits", "high_bits"),
            "slice(tokens, at + 2, size) AS rest",
        )

    def _tiled(self, members_df: DataFrame) -> DataFrame:
        """Salt both sides of each skewed bucket, so that every combination of salts gets its own bucket (a tile)."""
        if self.count <= TILE_NAMES:
            return members_df
        salt_counts = array(
            *(ceil(count_if(col("side") == side) / TILE_NAMES) for side in (0, 1))
        )
        skewed_df, _ = spill(
            members_df.groupBy("bucket")
            .agg(salt_counts.alias("parts"))
            .filter(array_max("parts") > 1)
        )
        salted_df = members_df.join(skewed_df, "bucket", "left").selectExpr(
            "*",
            "pmod(hash(id), coalesce(parts[side], 1)) AS own",
            "explode(sequence(0, greatest(parts[1 - side], 1) - 1)) AS other",
        )
        tile_sql = (
            "xxhash64(bucket, if(side = 0, array(own, other), array(other, own)))"
        )
        return salted_df.withColumn("bucket", expr(tile_sql)).select(
            *members_df.columns
        )
