"""Select labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, crc32, xxhash64


def is_in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo ``num_folds``, is ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sample_labelled_examples(
    documents: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return `draw`, `label` and `text` for up to ``max_examples`` documents with a 0 or 1 in ``labels[label_col]``.

    `draw` is a hash of the id, and the smallest hashes are sampled. Null ids and ids with conflicting labels are
    excluded. Documents sharing an id are deduplicated by keeping the lexicographically smallest text. Only the sampled
    texts are shuffled.
    """
    label_value = col(label_col).cast("int")
    mean_labels = (
        labels.filter(label_value.isin(0, 1))
        .groupBy("doc_id")
        .agg(avg(label_value).alias("label"))
    )
    valid_labels = mean_labels.filter(col("label").isin(0, 1)).join(
        documents.select("doc_id").distinct(), "doc_id"
    )
    sampled_labels = (
        valid_labels.withColumn("draw", xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_examples)
    )
    sampled_texts = documents.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    return sampled_texts.groupBy("draw", "label").agg(F.min("text").alias("text"))
