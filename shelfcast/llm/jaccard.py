"""Cluster near-duplicate documents using an exact Jaccard self-join with vertical partitioning (Rong et al., 2017).

Shingles are sorted in a global order, which is partitioned into fragments. The overlap of two sets is computed per
fragment, one row each, and the partial overlaps are summed per pair.

Two similar sets must share a shingle in their prefixes, so only sets with a common prefix shingle (a candidate *group*)
are compared. A group can hold a third of the corpus, so its pairs are never fully enumerated. Each member is first
compared only with the group's most central member. Members outside the group's largest component are then compared with
the rest in batches of increasing size. A pair is skipped only if it is already connected or cannot reach the threshold,
so the connected components are exact.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_xor,
    coalesce,
    col,
    count,
    count_if,
    floor,
    isnull,
    least,
    posexplode,
    row_number,
    shiftrightunsigned,
    size,
    struct,
)

from shelfcast.llm.components import connected_components, with_component
from shelfcast.llm.corpus import document_key, unique_column_name
from shelfcast.llm.shingle_sets import build_ordered_sets
from shelfcast.operators.skew import skew_aware_join
from shelfcast.sources.scratch import Workspace

# `rest` is the suffix length: the number of shingles in the set from the group's shingle onwards.
_MEMBER_COLUMNS = ["set_id", "size", "rest"]
_QUOTA_GROWTH_FACTOR = 16


def cluster_near_duplicates(
    documents: DataFrame, threshold: float = 0.8, words: int = 5
) -> DataFrame:
    """Return one row per document with `doc_id`, `n_shingles` and `component_id`, the smallest id in its cluster.

    Text is split on ASCII whitespace and A to Z are lowercased. Each document is represented by its set of distinct
    shingles of ``words`` words; a shorter text forms a single shingle. Two documents are connected if their sets have
    a Jaccard similarity of at least ``threshold``. Shingles and sets are compared by hash.

    Null, empty or blank texts have an empty set and match nothing. Rows are compared by text only, so rows with a null
    or duplicate id each get an output row. `component_id` is null if all ids in the cluster are null.
    """
    clustered = _assign_clusters(documents, threshold, words)
    return clustered.select(
        "doc_id",
        col("size").alias("n_shingles"),
        col("first.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, threshold: float = 0.8, words: int = 5
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each cluster found by ``cluster_near_duplicates``."""
    key_columns = {
        unique_column_name(documents, name): value
        for name, value in document_key().items()
    }
    representative_keys = (
        _assign_clusters(documents, threshold, words)
        .select("first.id", "first.mark")
        .toDF(*key_columns)
        .distinct()
    )
    matched = documents.withColumns(key_columns).join(
        representative_keys, [*key_columns], "left_semi"
    )
    row_number_column = unique_column_name(documents, "copy")
    numbered = matched.withColumn(
        row_number_column,
        row_number().over(Window.partitionBy(*key_columns).orderBy(*key_columns)),
    )
    return numbered.filter(col(row_number_column) == 1).drop(
        *key_columns, row_number_column
    )


def _assign_clusters(documents: DataFrame, threshold: float, words: int) -> DataFrame:
    """Return each document's `doc_id` and `size`, with the id and key of its cluster representative in `first`."""
    min_similarity = Fraction(threshold).limit_denominator(10_000)
    if not 0 < min_similarity <= 1 or words < 1:
        raise ValueError(
            "threshold must lie above 0 and be at most 1, and words must be positive."
        )
    key_columns = [value.alias(name) for name, value in document_key().items()]
    texts = documents.select(col("doc_id").cast("long"), *key_columns, "text")

    with Workspace(documents.sparkSession) as workspace:
        members, segments = build_ordered_sets(texts, words, min_similarity, workspace)
        members = with_component(
            members, _find_set_components(segments, min_similarity, workspace), "set_id"
        )
        sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "id", "mark")
        representatives = (
            members.filter(col("size") > 0)
            .groupBy("component")
            .agg(F.min(sort_key).alias("first"))
        )
        clustered = skew_aware_join(members, representatives, ["component"], "left")
        return workspace.keep(
            clustered.select(
                "doc_id", "size", coalesce("first", sort_key).alias("first")
            )
        )


def _find_set_components(
    segments: DataFrame, threshold: Fraction, workspace: Workspace
) -> DataFrame:
    """Compute the connected components of the similarity graph over shingle sets."""
    members = workspace.save(_build_candidate_groups(segments, threshold))
    members = members.filter(col("set_id") != col("pivot.set_id"))
    components = connected_components(
        _similar_pairs(members, segments, threshold), workspace
    )

    quota, pending = _QUOTA_GROWTH_FACTOR, True
    while pending:
        flagged = _choose_pivots(
            with_component(
                members.select("group", *_MEMBER_COLUMNS), components, "set_id"
            ),
            quota,
        )
        metrics = array(
            count_if("is_pivot"), count_if(col("is_outsider") & ~col("is_pivot"))
        )
        members, (pivot_count, pending) = workspace.measure(flagged, metrics)
        if pivot_count:
            segments = workspace.save(
                segments.join(
                    members.select("set_id").distinct(), "set_id", "left_semi"
                )
            )
            pivots = members.filter("is_pivot").select(
                "group", struct(*_MEMBER_COLUMNS, "component").alias("pivot")
            )
            candidates = skew_aware_join(members, pivots, ["group"]).filter(
                col("component") != col("pivot.component")
            )
            is_canonical_pair = ~col("is_pivot") | (col("pivot.set_id") < col("set_id"))
            new_edges, edge_count = workspace.measure(
                _similar_pairs(
                    candidates.filter(is_canonical_pair), segments, threshold
                ),
                count("*"),
            )
            if edge_count:
                components = connected_components(
                    new_edges.union(components.select("node", "component")), workspace
                )
        members = members.filter(~col("is_pivot"))
        quota = quota * _QUOTA_GROWTH_FACTOR
    return components


def _meets_jaccard_threshold(
    overlap: Column, size_sum: Column, threshold: Fraction
) -> Column:
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= size_sum * threshold.numerator
    )


def _build_candidate_groups(segments: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per `group` and member, with the group's most central member as `pivot`.

    Prefix filtering assigns a set to the group of each shingle whose suffix is long enough to reach the threshold.
    Groups with identical members are deduplicated, keeping the first in the global order.
    """
    max_prefix_offset = floor(
        col("size")
        * (threshold.denominator - threshold.numerator)
        / threshold.denominator
    )
    prefix = F.slice("ranks", 1, (max_prefix_offset - col("before") + 1).cast("int"))
    postings = segments.filter(col("before") <= max_prefix_offset).select(
        "*", posexplode(prefix).alias("place", "group")
    )
    postings = postings.withColumn(
        "rest", col("size") - col("before") - col("place")
    ).select("group", *_MEMBER_COLUMNS)

    centrality_key = struct(
        (col("rest") / col("size")).alias("share"), *_MEMBER_COLUMNS
    )
    groups = postings.groupBy("group").agg(
        count("*").alias("members"),
        bit_xor("set_id").alias("membership"),
        F.max(centrality_key).alias("pivot"),
        F.min("size").alias("least_size"),
    )
    by_membership = groups.filter(col("members") > 1).groupBy("members", "membership")
    distinct_groups = by_membership.agg(
        F.min(struct("group", "pivot", "least_size")).alias("first")
    ).select("first.*")
    can_meet_threshold = _meets_jaccard_threshold(
        col("rest"), col("size") + col("least_size"), threshold
    )
    return (
        skew_aware_join(postings, distinct_groups, ["group"])
        .filter(can_meet_threshold)
        .drop("least_size")
    )


def _choose_pivots(members: DataFrame, quota: int) -> DataFrame:
    """Keep groups that span multiple components, and sample about ``quota`` pivots outside each one's largest."""
    component_sizes = members.groupBy("group", "component").count().groupBy("group")
    largest_component = F.max(struct("count", "component"))["component"]
    outsider_count = F.sum("count") - F.max("count")
    split_groups = component_sizes.agg(
        largest_component.alias("largest"), outsider_count.alias("outsiders")
    ).filter(col("outsiders") > 0)
    is_outsider = col("component") != col("largest")
    uniform_hash = shiftrightunsigned("set_id", 11) / float(1 << 53)
    flags = {
        "is_outsider": is_outsider,
        "is_pivot": is_outsider & (uniform_hash * col("outsiders") < quota),
    }
    return (
        skew_aware_join(members, split_groups, ["group"])
        .withColumns(flags)
        .drop("largest", "outsiders")
    )


def _similar_pairs(
    meetings: DataFrame, segments: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the candidate pivot-member pairs (`a`, `b`) whose overlap, summed over fragments, meets the threshold."""
    can_meet_threshold = _meets_jaccard_threshold(
        least("rest", "pivot.rest"), col("size") + col("pivot.size"), threshold
    )
    pairs = (
        meetings.filter(can_meet_threshold)
        .select(col("pivot.set_id").alias("a"), col("set_id").alias("b"))
        .distinct()
    )

    def alias_segments(side: str) -> DataFrame:
        return segments.select("set_id", "fragment", "size", "ranks").toDF(
            side, "fragment", f"size_{side}", f"ranks_{side}"
        )

    fragments = skew_aware_join(
        skew_aware_join(pairs, alias_segments("a"), ["a"]),
        alias_segments("b"),
        ["b", "fragment"],
    )
    by_pair = fragments.groupBy(
        "a", "b", (col("size_a") + col("size_b")).alias("both_sizes")
    )
    overlaps = by_pair.agg(
        F.sum(size(array_intersect("ranks_a", "ranks_b"))).alias("overlap")
    )
    return overlaps.filter(
        _meets_jaccard_threshold(col("overlap"), col("both_sizes"), threshold)
    ).select("a", "b")
