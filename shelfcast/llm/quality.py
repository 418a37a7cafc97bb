"""Document quality scoring with pooled random-indexing word vectors and a small calibrated neural network."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from shelfcast.llm.arrays import pack_binary, unpack_binary
from shelfcast.llm.corpus import unique_column_name
from shelfcast.llm.examples import sample_labelled_examples
from shelfcast.llm.network import Network
from shelfcast.llm.random_indexing import (
    pool_word_vectors,
    pooled_dimension,
    train_word_vectors,
)

QUALITY_THRESHOLD = 0.3


@dataclass(frozen=True)
class QualityClassifier:
    """Document quality classifier. Model size is independent of corpus size, so it is safe to broadcast."""

    vectors: np.ndarray
    network: Network

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        label_column: str = "quality",
        max_examples: int = 20_000,
    ) -> Self:
        """Train the word vectors on all ``documents`` and the network on at most ``max_examples`` labelled ones.

        Features come from `text` only. See ``sample_labelled_examples`` for how null and duplicate ids and labels are
        handled. Unless both classes are present, every text gets the same score (0.5 if there are no examples).
        """
        vectors = train_word_vectors(documents)
        broadcast_vectors = documents.sparkSession.sparkContext.broadcast(vectors)

        def extract_features(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                features = pool_word_vectors(batch["text"], broadcast_vectors.value)
                packed_features = pack_binary(
                    features.ravel(), np.arange(len(batch) + 1) * features.shape[1]
                )
                yield batch.drop_columns("text").append_column(
                    "features", packed_features
                )

        examples = sample_labelled_examples(
            documents, labels, label_column, max_examples
        )
        sample = (
            examples.mapInArrow(
                extract_features, "draw long, label double, features binary"
            )
            .toArrow()
            .sort_by("draw")
        )
        features = unpack_binary(sample["features"], np.float64)[0].reshape(
            len(sample), pooled_dimension(vectors)
        )
        return cls(vectors, Network.fit(features, sample["label"].to_numpy()))

    def score(self, documents: DataFrame, output_column: str = "score") -> DataFrame:
        """Add or replace ``output_column`` with the probability that the full `text` is high quality.

        Null text is scored as an empty string, and identical texts get identical scores. Requires no shuffle.
        """
        broadcast_vectors = documents.sparkSession.sparkContext.broadcast(self.vectors)
        network = self.network

        def predict_probabilities(texts: pa.Array) -> pa.Array:
            return pa.array(
                network.probabilities(
                    pool_word_vectors(texts, broadcast_vectors.value)
                ).round(12)
            )

        return documents.withColumn(
            output_column, arrow_udf(predict_probabilities, "double")("text")
        )

    def keep_good(
        self, documents: DataFrame, threshold: float = QUALITY_THRESHOLD
    ) -> DataFrame:
        """Filter ``documents`` to rows with a quality score of at least ``threshold``."""
        score_column = unique_column_name(documents, "score")
        return (
            self.score(documents, score_column)
            .filter(col(score_column) >= threshold)
            .drop(score_column)
        )
