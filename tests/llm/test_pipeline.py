import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from shelfcast.llm.corpus import read_table
from shelfcast.llm.tokenizing import TOKEN_DTYPE, read_tokenizer
from tests.llm.brute_force import cluster_by_jaccard, outside, find_repeated_spans


def test_each_stage_processes_output_of_previous_stage(
    spark, larger_sample_dir, tmp_path
):
    sequences = corpus_pipeline.run(spark, larger_sample_dir, str(tmp_path)).collect()
    stage_outputs = [
        spark.read.parquet(str(tmp_path / name))
        for name, _ in corpus_pipeline.PIPELINE_STAGES[:-1]
    ]
    assert all(
        df.dtypes == read_table(spark, larger_sample_dir, "documents").dtypes
        for df in stage_outputs
    )
    filtered, deduplicated, trimmed, decontaminated = (
        dict(sorted(df.select("doc_id", "text").collect())) for df in stage_outputs
    )

    labels = read_table(spark, larger_sample_dir, "labels").collect()
    assert np.mean([(row.doc_id in filtered) == row.quality for row in labels]) > 0.98

    assert list(deduplicated) == [
        list(filtered)[index]
        for index in sorted(set(cluster_by_jaccard(list(filtered.values()))))
    ]

    segments_by_doc = map(
        outside,
        deduplicated.values(),
        find_repeated_spans(
            list(deduplicated.values()), corpus_pipeline.MIN_REPEAT_BYTES
        ),
    )
    remaining_texts = [
        "".join(segment.decode(errors="ignore") for segment in segments)
        for segments in segments_by_doc
    ]
    assert (
        trimmed
        == {doc_id: text for doc_id, text in zip(deduplicated, remaining_texts) if text}
        != deduplicated
    )

    items = [
        item.text
        for item in read_table(spark, larger_sample_dir, "benchmark").collect()
    ]
    assert (
        decontaminated
        == {
            doc_id: text
            for doc_id, text in trimmed.items()
            if not any(item in text for item in items)
        }
        != trimmed
    )

    tokens_by_doc = {
        piece.doc_id: np.zeros(piece.doc_tokens, int)
        for row in sequences
        for piece in row.pieces
    }
    for row in sequences:
        for doc_id, start, length, _, offset in row.pieces:
            tokens_by_doc[doc_id][start : start + length] += np.frombuffer(
                row.tokens, TOKEN_DTYPE
            )[offset : offset + length]
    tokenizer = Tokenizer.from_str(read_tokenizer())
    assert {
        doc_id: tokenizer.decode(ids[:-1].tolist())
        for doc_id, ids in tokens_by_doc.items()
    } == decontaminated
