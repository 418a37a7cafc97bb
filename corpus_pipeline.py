"""Pipeline that turns raw documents into packed training sequences.

Quality filtering runs first to reduce the input to the joins. Near-duplicate documents are dropped before repeated
passages are removed, since otherwise both copies would lose their text. Each stage reads the previous stage's output
from a Parquet table on shared storage.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.llm.corpus import read_table
from shelfcast.llm.decontamination import drop_leaks
from shelfcast.llm.jaccard import drop_near_duplicates
from shelfcast.llm.packing import pack_documents
from shelfcast.llm.quality import QualityClassifier
from shelfcast.llm.repeats import remove_repeats
from shelfcast.sources.scratch import resolve_output_location

# Low enough to catch any shared 50-word passage, but high enough to ignore stock phrases and licence lines.
MIN_REPEAT_BYTES = 200


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on ``docs`` and the `labels` table."""
    return QualityClassifier.train(docs, read_table(spark, sf_dir, "labels")).keep_good(
        docs
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each group of near-duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every passage that occurs more than once, and drop documents that end up empty."""
    return remove_repeats(docs, MIN_REPEAT_BYTES)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 2048 tokens."""
    return pack_documents(docs)


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_documents),
    ("ngram_jaccard_join", keep_one_of_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table, saving each output under the stage name, and return the sequences."""
    df = read_table(spark, sf_dir, "documents")
    output_location = resolve_output_location(spark, output_dir)
    for name, stage in PIPELINE_STAGES:
        df = (output_location / name).write_table(stage(spark, df, sf_dir))
    return df
