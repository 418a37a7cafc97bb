"""Queries that run each operator on a full table in a data directory and return a result small enough to audit."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_max,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
)

from shelfcast.llm import warc
from shelfcast.llm.corpus import read_table, utf8_bytes
from shelfcast.llm.decontamination import mark_leaks
from shelfcast.llm.examples import is_in_fold
from shelfcast.llm.extraction import extract_main_text
from shelfcast.llm.jaccard import cluster_near_duplicates
from shelfcast.llm.neighbours import find_nearest_neighbours
from shelfcast.llm.packing import explode_pieces, pack_documents
from shelfcast.llm.quality import QUALITY_THRESHOLD, QualityClassifier
from shelfcast.llm.repeats import non_repeated_bytes, mark_repeats
from shelfcast.llm.sharding import Topology, assign_shards, shard_for_key
from shelfcast.llm.toxicity import TOXICITY_THRESHOLD, ToxicityClassifier
from shelfcast.sources.scratch import Workspace, materialize, resolve_output_location


def shard_manifest(
    spark: SparkSession, data_dir: str, num_shards: int = 8
) -> DataFrame:
    """Return each document's shard, slot, size and checksum, plus its shard after scaling out by one shard.

    A `law` of 'key' means that placement depends only on the document id and the number of shards.
    """
    topology = Topology.regular(num_shards)
    text_bytes = utf8_bytes("text")
    summaries = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    sharded = assign_shards(
        materialize(summaries).withColumn("law", lit("key")), topology
    )
    return sharded.withColumn(
        "grown_shard", shard_for_key(col("doc_id"), topology.grown())
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed 2048-token sequences, with a token id checksum."""
    return explode_pieces(pack_documents(read_table(spark, data_dir, "documents")))


def embedding_neighbours(
    spark: SparkSession, data_dir: str, query_every: int = 20
) -> DataFrame:
    """Return the top 20 neighbours by inner product for each embedding whose id is a multiple of ``query_every``."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % query_every == 0)
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, min_bytes: int = 400
) -> DataFrame:
    """Return each document's repeated byte and span counts, and the SHA-256 of its remaining bytes."""
    marked = mark_repeats(read_table(spark, data_dir, "documents"), min_bytes)
    removed_bytes = aggregate(
        "repeats",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return marked.select(
        "doc_id",
        length(utf8_bytes("text")).cast("long").alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        size("repeats").cast("long").alias("n_spans"),
        sha2(non_repeated_bytes(), 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in characters."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and predicted label. A third of the labels are held out from training."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = is_in_fold(3, 1)
    classifier = ToxicityClassifier.train(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return _apply_threshold(
        classifier.score(documents), is_held_out, TOXICITY_THRESHOLD
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label. A fifth of the labels are held out from training."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = is_in_fold(5, 0)
    classifier = QualityClassifier.train(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return _apply_threshold(classifier.score(documents), is_held_out, QUALITY_THRESHOLD)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark items and highest similarity to any of them."""
    marked = mark_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return marked.select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").alias("n_items"),
        col("leaks.item_id").alias("item_ids"),
        coalesce(array_max("leaks.similarity"), lit(0.0)).alias("similarity"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files in `archives`, deduplicating payloads, then read back and list the captures."""
    archive_dir = (resolve_output_location(spark, output_dir) / "archives").path
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    with Workspace(spark) as workspace:
        records = warc.read_records(spark, archive_dir, payloads=False).select(
            "record_id",
            "record_type",
            "concurrent_to",
            "refers_to",
            "headers",
            "payload_bytes",
            "payload_digest",
        )
        captures = workspace.keep(warc.assemble_captures(workspace.save(records)))

    def get_page_id(metadata_column: str) -> Column:
        return warc.get_metadata_field(col(metadata_column), "page-id").try_cast("long")

    stored_response = coalesce("original.response", "response")
    return warc.resolve_revisits(captures).select(
        get_page_id("metadata").alias("page_id"),
        stored_response["payload_bytes"].alias("payload_bytes"),
        stored_response["payload_digest"].alias("payload_digest"),
        col("response.record_type").alias("record_type"),
        get_page_id("original.metadata").alias("refers_to"),
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Return each document's five-word shingle count and the minimum id in its transitive near-duplicate cluster."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"), threshold)


def _apply_threshold(
    scored: DataFrame, is_held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
