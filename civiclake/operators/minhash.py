"""Approximate self-join of names using MinHash LSH, for cases where missing a few pairs is acceptable.

Only candidate generation is approximate: every returned pair has its exact trigram similarity.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id, xxhash64

from civiclake.functions.text import set_similarity, trigrams
from civiclake.operators.joins import tiled_skew_join
from civiclake.operators.name_buckets import FLOAT_TOLERANCE
from civiclake.scratch import spill

# Two names collide in a band if all of its MinHashes match. Names that only share a surname almost never collide.
HASHES_PER_BAND = 8
NAMES_PER_TASK = 50_000


def find_lsh_candidates(
    names_df: DataFrame, threshold: float, recall: float, num_tasks: int | None = None
) -> DataFrame:
    """Return one (`id`, `other_id`) row per band in which two names in `names_df` (`id`, `trigrams`) collide.

    `at_most` is an upper bound on their similarity. If the input is partitioned by `id`, signatures are computed
    without a shuffle.
    """
    collision_prob = threshold**HASHES_PER_BAND
    num_bands = (
        math.ceil(math.log(1 - recall) / math.log(1 - collision_prob))
        if collision_prob < 1
        else 1
    )
    minhashes_sql = ", ".join(
        f"min(xxhash64(draw, {seed}))" for seed in range(HASHES_PER_BAND)
    )
    # Each trigram flips one bit, so the Hamming distance of two sketches is at most the number of differing trigrams.
    sketch_sql = "bit_xor(shiftleft(1L, int(trigram & 63))) AS sketch"
    signatures_df, _ = spill(
        names_df.selectExpr("id", "explode(trigrams) AS trigram")
        .selectExpr("id", "xxhash64(trigram) AS trigram")
        .selectExpr("id", "trigram", f"explode(sequence(1, {num_bands})) AS band")
        .withColumn("draw", xxhash64("trigram", "band"))
        .groupBy("id", "band")
        .agg(
            expr(f"xxhash64({minhashes_sql}) AS signature"),
            expr("count(*) AS size"),
            expr(sketch_sql),
        )
        .drop("band")
    )
    size_sum = "a.size + b.size"
    hamming_dist = "bit_count(a.sketch ^ b.sketch)"
    return tiled_skew_join(
        signatures_df, signatures_df, "signature", "a.id < b.id", tasks=num_tasks
    ).selectExpr(
        "a.id",
        "b.id AS other_id",
        f"({size_sum} - {hamming_dist}) / ({size_sum} + {hamming_dist}) AS at_most",
    )


def find_near_duplicate_names(
    df: DataFrame, threshold: float, recall: float = 0.995
) -> DataFrame:
    """Return unique pairs of similar `words` values (see `name_words`) as `words`, `other_words` and `similaridade`.

    A pair exactly at `threshold` is found with probability `recall`; more similar pairs have a higher probability.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError(
            "The similarity threshold and the recall must lie between 0 and 1"
        )
    distinct_df = df.filter("words != ''").select("words").distinct()
    names_df, name_count = spill(
        distinct_df.withColumn("id", monotonically_increasing_id())
    )
    num_tasks = max(
        df.sparkSession.sparkContext.defaultParallelism, name_count // NAMES_PER_TASK
    )
    trigrams_df = names_df.repartition(num_tasks, "id").withColumn(
        "trigrams", trigrams("words")
    )
    similarity = set_similarity(trigrams("words"), trigrams("other_words"))
    # False positives grow faster than the input, so filter them in the task that generates them, before the shuffle.
    return (
        find_lsh_candidates(trigrams_df, threshold, recall, num_tasks)
        .filter(col("at_most") >= threshold - FLOAT_TOLERANCE)
        .select("id", "other_id")
        .distinct()
        .join(names_df, "id")
        .join(
            names_df.toDF(*(f"other_{column}" for column in names_df.columns)),
            "other_id",
        )
        .select("words", "other_words", similarity.alias("similaridade"))
        .filter(col("similaridade") >= threshold)
    )
