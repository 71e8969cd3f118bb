"""Helpers for building small test corpora. All generated text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

_SYLLABLES = "ba ce di fo gu la me ni po qu ra se ti vo wu ção ñe".split()


def generate_text(seed: object, n_words: int) -> str:
    """Generate `n_words` synthetic words. Texts with different seeds share no phrases."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: object, n_edits: int) -> str:
    """Return `text` with `n_edits` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.getrandbits(30)}"
    return " ".join(words)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a multi-partition DataFrame of `texts` with sequential IDs starting at 0."""
    return create_df(spark, "doc_id bigint, text string", enumerate(texts)).repartition(
        3
    )


def collect_by_doc_id(df: DataFrame, column: str | None = None) -> list:
    """Collect the rows, or the values of one column, sorted by `doc_id`."""
    sorted_table = df.toArrow().sort_by("doc_id")
    return (sorted_table[column] if column else sorted_table).to_pylist()
