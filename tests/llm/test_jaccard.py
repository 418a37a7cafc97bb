import random
from unittest import mock

import pytest

from shelfcast.llm import jaccard
from shelfcast.llm.components import connected_components
from shelfcast.llm.jaccard import drop_near_duplicates, cluster_near_duplicates
from shelfcast.sources.schemas import create_small_df
from shelfcast.sources.scratch import Workspace
from tests.llm.brute_force import cluster_by_jaccard, least_reachable, shingle_set
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, replace_words, generate_text
from tests.support import assert_same_rows


@pytest.mark.parametrize(("percent", "width"), [(80, 5), (50, 2)])
def test_clusters_match_brute_force(spark, percent, width):
    rng = random.Random(percent)
    chain_words = generate_text(1, 200).split()
    boundary_words = generate_text(2, 15).split()
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(
            "One two",
            "one\tTWO ",
            "one two two",
            "É",
            "é",
            "a b",
            "a b",
            "a a a a a a",
            "a a a a a",
        ),
        *(" ".join(boundary_words[:count]) for count in (14, 12)),
        *(" ".join(chain_words[start : start + 50]) for start in range(0, 150, 4)),
        *(
            replace_words(
                generate_text(3, 70),
                rng.sample(range(0, 70, 6), rng.randint(2, 4)),
                n % 2,
            )
            for n in range(150)
        ),
        *(
            f"{generate_text(4, 40)} {generate_text(seed, seed % 12)}"
            for seed in range(100, 140)
        ),
        *(
            generate_text(5, 30_000),
            replace_words(generate_text(5, 30_000), range(0, 30_000, 50)),
        ),
    ]
    shingle_counts = [len(shingle_set(text, width)) for text in texts]
    clusters = cluster_near_duplicates(documents(spark, texts), percent / 100, width)
    assert_same_rows(
        clusters,
        zip(
            range(len(texts)), shingle_counts, cluster_by_jaccard(texts, percent, width)
        ),
    )


def test_large_cluster_needs_few_comparisons_per_document(spark):
    texts = [replace_words(generate_text(1, 120), [n % 120], n) for n in range(1000)]
    comparison_counts = []
    original_similar_pairs = jaccard._similar_pairs

    def spy_similar_pairs(candidates, *args):
        comparison_counts.append(
            candidates.select("set_id", "pivot.set_id").distinct().count()
        )
        return original_similar_pairs(candidates, *args)

    with mock.patch.object(jaccard, "_similar_pairs", spy_similar_pairs):
        clusters = cluster_near_duplicates(documents(spark, texts + texts[:1] * 500))
    assert (
        clusters.filter("component_id = 0").count() == 1500
        and sum(comparison_counts) < 10 * 1000
    )


def test_keeps_one_row_per_cluster_with_null_and_duplicate_ids(spark):
    first, second, third = (generate_text(seed, 60) for seed in range(3))
    texts = [
        first,
        replace_words(first, [0]),
        first,
        first,
        second,
        third,
        third,
        None,
        None,
    ]
    df = documents(spark, texts, [None, 5, 3, 3, 3, None, None, 8, 9])
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.dtypes == df.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [(3, first), (3, second), (None, third), (8, None), (9, None)],
    )


def test_empty_input_returns_empty_output(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_connected_components_contracts_graph_too_large_for_one_task(spark):
    rng = random.Random(0)
    edges = [
        *((node, node + 1) for node in range(60)),
        *((70, node) for node in range(71, 110)),
        (111, 111),
    ]
    edges += [(rng.randrange(120, 200), rng.randrange(120, 200)) for _ in range(50)]
    with Workspace(spark) as workspace:
        component_by_node = dict(
            connected_components(
                create_small_df(spark, edges, "a long, b long"), workspace, 70
            ).collect()
        )
    labels = [component_by_node.get(node, node) for node in range(200)]
    assert [labels.index(label) for label in labels] == least_reachable(200, edges)
