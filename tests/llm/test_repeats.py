import hashlib
import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm.corpus import read_table
from shelfcast.llm.queries import repeated_passages
from shelfcast.llm.repeats import mark_repeats, remove_repeats
from shelfcast.llm.suffix_arrays import build_lcp_array, build_suffix_array
from tests.llm.brute_force import outside, find_repeated_spans
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, replace_words, generate_text
from tests.support import assert_same_rows


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 9, b"\0" * 7]), max_size=30
    ).map(b"".join)
)
def test_suffix_and_lcp_arrays_match_naive_sort(content):
    data = np.frombuffer(content, np.uint8)
    expected = sorted(range(len(content)), key=lambda start: content[start:])
    suffixes = [content[start:] for start in expected]
    assert build_suffix_array(data).tolist() == expected
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]
    assert build_lcp_array(data, build_suffix_array(data)).tolist() == expected_lcp


@pytest.mark.parametrize(
    ("min_bytes", "shard_bytes"), [(1, 1 << 18), (13, 1), (40, 2000)]
)
def test_spans_match_brute_force_for_any_shard_size(spark, min_bytes, shard_bytes):
    rng = random.Random(4)
    passage = generate_text(1, 12)
    long_text = generate_text(2, 26_000 if min_bytes == 40 else 300)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            long_text,
            long_text[63_000:66_000],
            long_text[-500:],
            "ab" * 90,
            "z" * 41,
            "y" * 40,
            "0123456789" * 5,
        ),
        *(
            f"{generate_text(seed, 6)} {passage} {generate_text(-seed, 2)}"
            for seed in range(100, 250)
        ),
        *(
            replace_words(generate_text(3, 60), [position])
            for position in range(0, 60, 7)
        ),
        *("".join(rng.choices("AB", k=150)) for _ in range(8)),
    ]
    docs_df = documents(spark, texts)
    marked_df = mark_repeats(docs_df, min_bytes, shard_bytes=shard_bytes).orderBy(
        "doc_id"
    )
    assert marked_df.columns == docs_df.columns
    assert [row.repeats for row in marked_df.collect()] == find_repeated_spans(
        texts, min_bytes
    )


def test_removal_respects_character_boundaries_and_handles_null_or_duplicate_ids(spark):
    shared = "the same twenty-nine bytes,  "
    duplicate_text = generate_text(5, 20)
    texts = [
        f"one é{shared}é one",
        f"two ©{shared}è two",
        duplicate_text,
        duplicate_text,
        shared[:15],
        shared[15:],
        None,
        "",
    ]
    docs_df = documents(spark, texts, [None, None, 1, 1, 1, 2, 3, 4]).selectExpr(
        "*", "-1L AS n_chars"
    )
    deduplicated_df = remove_repeats(docs_df, 20)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [
        (None, "one  one", 8),
        (None, "two  two", 8),
        *((*row, -1) for row in enumerate(texts[4:], 1)),
    ]
    assert_same_rows(deduplicated_df.select("doc_id", "text", "n_chars"), expected)


def test_empty_input_returns_empty_result(spark):
    assert remove_repeats(documents(spark, [])).isEmpty()


def test_repeated_passages_match_brute_force_on_sample_data(spark, sample_dir):
    rows = read_table(spark, sample_dir, "documents").collect()
    expected = []
    for row, spans in zip(rows, find_repeated_spans([row.text for row in rows], 400)):
        size = len(row.text.encode())
        remaining = b"".join(outside(row.text, spans))
        expected.append(
            (
                row.doc_id,
                size,
                size - len(remaining),
                len(spans),
                hashlib.sha256(remaining).hexdigest(),
            )
        )
    assert_same_rows(repeated_passages(spark, sample_dir), expected)
