import math

import numpy as np
import pytest

from shelfcast.llm.corpus import read_table
from shelfcast.llm.decontamination import LeakSettings, drop_leaks, mark_leaks
from shelfcast.llm.queries import benchmark_leaks
from shelfcast.llm.simhash import HammingIndex, window_fingerprints
from shelfcast.sources.schemas import create_small_df
from tests.llm.brute_force import shingle_set
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, replace_words, generate_text
from tests.support import assert_same_rows

BENCHMARK_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize("sizes", [[1, 13], [5, 301]])
def test_window_fingerprints_match_bitwise_majority(sizes):
    word_hashes = np.random.default_rng(0).integers(0, 2**64, 17_000, np.uint64)
    prefix_sums = np.pad(
        np.unpackbits(word_hashes.view(np.uint8))
        .reshape(-1, 64)
        .cumsum(axis=0, dtype=int),
        [(1, 0), (0, 0)],
    )
    chunks = list(window_fingerprints(word_hashes, sizes))
    for size in sizes:
        expected = np.packbits(
            2 * (prefix_sums[size:] - prefix_sums[:-size]) > size
        ).view(np.uint64)
        assert np.array_equal(
            np.concatenate(
                [
                    fingerprints
                    for window_size, _, fingerprints in chunks
                    if window_size == size
                ]
            ),
            expected,
        )


@pytest.mark.parametrize("radius", [0, 3, 7, 10])
def test_hamming_index_matches_brute_force_radius_search(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 200, np.uint64)
    probes = rng.choice(fingerprints, 3000) ^ np.packbits(
        rng.random((3000, 64)) < (radius + 1) / 64
    ).view(np.uint64)
    expected = np.argwhere(np.bitwise_count(probes[:, None] ^ fingerprints) <= radius)
    assert len(expected) > 500 and np.array_equal(
        HammingIndex(fingerprints, radius).search(probes), expected
    )


@pytest.mark.parametrize("block_words", [1 << 20, 200])
def test_detects_copies_at_any_offset_and_ignores_partial_overlaps(spark, block_words):
    item = generate_text(1, 44)
    short_item = generate_text(2, 5)
    long_item = generate_text(3, 300)
    template = generate_text(4, 44)
    templated_items = [f"{template} {generate_text(seed, 6)}" for seed in (5, 6, 7)]
    items = [
        (1, item),
        (1, item),
        (2, short_item),
        (3, long_item),
        (4, templated_items[0]),
        (5, templated_items[1]),
        (6, "x"),
        (None, None),
    ]
    cases = {
        **dict.fromkeys(
            [
                *EDGE_CASE_TEXTS,
                generate_text(8, 500),
                item[: len(item) // 2],
                replace_words(item, range(0, 44, 6)),
            ],
            [],
        ),
        "x": [(6, 1.0, 0)],
        item: [(1, 1.0, 0)],
        f"{generate_text(9, 20_000)} “{item.upper().replace(' ', ', ')}”\n{short_item}": [
            (1, 1.0, 20_000),
            (2, 1.0, 20_044),
        ],
        item.split(" ", 6)[-1]: [(1, 34 / 40, 0)],
        f"ba {replace_words(long_item, [150])}": [(3, 291 / 301, 1)],
        templated_items[0]: [(4, 1.0, 0)],
        templated_items[2]: [],
        templated_items[1].rsplit(" ", 2)[0]: [
            (5, (40 / (1 + math.log(2)) + 4) / (40 / (1 + math.log(2)) + 6), 0)
        ],
    }
    df = documents(spark, list(cases))
    settings = LeakSettings(block_words=block_words)
    marked_df = mark_leaks(
        df, create_small_df(spark, items, BENCHMARK_SCHEMA), settings
    )
    assert marked_df.columns == df.columns
    assert_same_rows(marked_df.select("doc_id", "leaks"), enumerate(cases.values()))


def test_similarity_of_shortened_or_lengthened_copy_ignores_surrounding_text(spark):
    items = [generate_text(size, size) for size in (20, 59, 130, 700)]
    copies = []
    for item_id, words in enumerate(map(str.split, items)):
        num_trimmed = (len(words) - 4) // 5
        copies += [
            (item_id, words[start : len(words) - num_trimmed + start])
            for start in range(num_trimmed + 1)
        ]
    long_words = items[-1].split()
    copies += [
        (3, long_words[:350] + long_words[353:]),
        (3, [*long_words[:350], "one", "two", "three", *long_words[350:]]),
    ]

    texts, expected = [], []
    for item_id, words in copies:
        copy_shingles = shingle_set(" ".join(words))
        item_shingles = shingle_set(items[item_id])
        texts.append(" ".join(["before"] * 300 + words + ["after"] * 300))
        expected.append(
            [
                (
                    item_id,
                    len(copy_shingles & item_shingles)
                    / len(copy_shingles | item_shingles),
                    300,
                )
            ]
        )
    texts.append(" ".join([items[1]] * 3))
    expected.append([(1, 1.0, 0)])
    marked_df = mark_leaks(
        documents(spark, texts),
        create_small_df(spark, enumerate(items), BENCHMARK_SCHEMA),
    )
    assert_same_rows(marked_df.select("doc_id", "leaks"), enumerate(expected))


@pytest.mark.parametrize("block_words", [1 << 20, 4])
def test_items_shorter_than_a_shingle_require_exact_match(spark, block_words):
    items = [
        (1, "one"),
        (2, "red fox"),
        (2, "red fox"),
        (3, "Red, fox!"),
        (4, "a b c"),
        (5, "a b c d"),
        (6, "?!"),
    ]
    cases = {
        **dict.fromkeys(
            [*EDGE_CASE_TEXTS, "?!", "someone", "fox red", "red", "fox", "a b x c d"],
            [],
        ),
        "one": [(1, 1.0, 0)],
        "a b c": [(4, 1.0, 0)],
        "so A, B, C, D": [(4, 1.0, 1), (5, 1.0, 1)],
        f"{generate_text(1, 300)} red fox one red fox": [
            (1, 1.0, 302),
            (2, 1.0, 300),
            (3, 1.0, 300),
        ],
    }
    df = documents(spark, list(cases)).coalesce(1)
    benchmark = create_small_df(spark, items, BENCHMARK_SCHEMA)
    marked_df = mark_leaks(df, benchmark, LeakSettings(block_words=block_words))
    assert_same_rows(marked_df.select("doc_id", "leaks"), enumerate(cases.values()))
    assert drop_leaks(df, benchmark).count() == list(cases.values()).count([])


def test_detects_item_embedded_in_cjk_text(spark):
    # The question and its surrounding text are synthetic.
    item = "小明有三个苹果，吃了一个，还剩几个"
    texts = [
        item,
        f"请问{item}呢？",
        f"题目：{item.replace('，', ', ')}。",
        "小明有三个朋友。",
    ]
    marked_df = mark_leaks(
        documents(spark, texts), create_small_df(spark, [(1, item)], BENCHMARK_SCHEMA)
    )
    assert_same_rows(
        marked_df.select("doc_id", "leaks"),
        enumerate([[(1, 1.0, 0)], [(1, 1.0, 2)], [(1, 1.0, 2)], []]),
    )


def test_drop_leaks_filters_by_text_regardless_of_ids(spark):
    item = generate_text(1, 20)
    empty_benchmark = create_small_df(spark, [], BENCHMARK_SCHEMA)
    df = documents(spark, [item, "a", "a", item], [1, 1, 1, None])
    benchmark = create_small_df(spark, [(None, item)], BENCHMARK_SCHEMA)
    assert_same_rows(drop_leaks(df, benchmark), df.filter("text = 'a'"))
    assert_same_rows(drop_leaks(df, empty_benchmark), df)
    assert drop_leaks(documents(spark, []), benchmark).isEmpty()


def test_detects_exactly_the_injected_leaks_in_sample_data(spark, larger_sample_dir):
    items = (
        read_table(spark, larger_sample_dir, "benchmark").orderBy("item_id").collect()
    )
    docs = read_table(spark, larger_sample_dir, "documents").collect()
    expected = [
        (row.doc_id, [item.item_id for item in items if item.text in row.text])
        for row in docs
    ]
    assert_same_rows(
        benchmark_leaks(spark, larger_sample_dir).select("doc_id", "item_ids"), expected
    )
