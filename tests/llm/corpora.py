"""Helpers for building small test corpora. All words and texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfcast.sources.schemas import create_small_df

EDGE_CASE_TEXTS = [None, "", " \t\n ", "x", "Ünï cödé 茶 🙂", "\0"]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "id mark copy count label draw score size part ticket leaks repeats repeats_id content group".split()


def generate_text(seed: int, words: int) -> str:
    """Generate random text. In practice, texts with different seeds share no word 5-grams."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeioué"
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(words)
    )


def replace_words(text: str, positions: Iterable[int], tag: object = "") -> str:
    """Return ``text`` with the words at ``positions`` replaced by placeholders."""
    words = text.split()
    for position in positions:
        words[position] = f"edit{tag}n{position}"
    return " ".join(words)


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    """Create a multi-partition DataFrame of ``texts`` with all conflicting columns. ``ids`` default to 0, 1, 2, ..."""
    df = create_small_df(
        spark,
        zip(range(len(texts)) if ids is None else ids, texts),
        "doc_id long, text string",
    )
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("own")))
