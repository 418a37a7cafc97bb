"""The insults and their obfuscated spellings in this module are synthetic test data."""

import zlib
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm import deobfuscation
from shelfcast.llm.corpus import read_table
from shelfcast.llm.deobfuscation import Decoder, train_character_model
from shelfcast.llm.queries import toxicity_scores
from shelfcast.llm.toxicity import TOXICITY_THRESHOLD, ToxicityClassifier
from shelfcast.sources.schemas import create_small_df
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text

INSULTS = ["idiot", "stupid", "loser"]
OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "$TUP!D": "stupid",
    "1o5er": "loser",
    "i d i o t": "idiot",
    "s.t.u.p.1.d": "stupid",
    "looooserrr": "loser",
    "stu-pid!": "stupid!",
    "i  d  i  o  t": "idiot",
    "L - 0 - S - E - R": "loser",
    "s/t/u/p/i/d": "stupid",
    "iiddiioott": "idiot",
    "id\u200bi\u00adot": "idiot",
}


@pytest.fixture(scope="module")
def classifier(spark) -> ToxicityClassifier:
    texts = [
        f"{generate_text(seed, 20)} {INSULTS[seed % 3] if seed % 4 == 0 else 'friend'}."
        for seed in range(600)
    ]
    labels = [
        *((seed, int(seed % 4 == 0)) for seed in range(500)),
        (None, 1),
        (1, None),
        (2, 1),
        (3, 0),
        (9999, 1),
    ]
    return ToxicityClassifier.train(
        documents(spark, texts),
        create_small_df(spark, labels, "doc_id long, toxic int"),
    )


def test_restores_obfuscated_words_and_preserves_plain_text(spark, classifier):
    plain = "a bé costs $5, or 1000 in 2017!! wow$$$ 茶"
    texts = [
        plain,
        None,
        *(f"You {obfuscated}, go" for obfuscated in OBFUSCATED_INSULTS),
    ]
    restored = [
        row.restored for row in classifier.restore(documents(spark, texts)).collect()
    ]
    assert restored == [
        plain,
        "",
        *(f"you {decoded}, go" for decoded in OBFUSCATED_INSULTS.values()),
    ]


def test_insults_with_repeated_accented_letters_are_restored_and_flagged(spark):
    obfuscations = {
        "blöööd": "blöd",
        "bbllöödd": "blöd",
        "DÉÉÉÉBILE": "débile",
        "estúúúpido": "estúpido",
        "đầầần": "đần",
    }
    insults = list(obfuscations.values())
    texts = [
        f"{generate_text(seed, 20)} {insults[seed % 5] if seed % 4 == 0 else 'friend'}"
        for seed in range(600)
    ]
    labels_df = create_small_df(
        spark,
        [(seed, int(seed % 4 == 0)) for seed in range(600)],
        "doc_id long, toxic int",
    )
    model = ToxicityClassifier.train(documents(spark, texts), labels_df)
    obfuscated_df = documents(
        spark, [f"茶 🙂 {word}, go" for word in [*obfuscations, "créée"]]
    )
    rows = model.score(model.restore(obfuscated_df)).collect()
    assert [row.restored for row in rows] == [
        f"茶 🙂 {word}, go" for word in [*insults, "créée"]
    ]
    assert [row.score >= TOXICITY_THRESHOLD for row in rows] == [True] * len(
        insults
    ) + [False]


def test_restores_elongated_words_in_non_latin_corpus(spark):
    plain = "ты просто дурак и всё"
    decoder = Decoder(train_character_model(documents(spark, [plain] * 100)))
    assert decoder.restore(
        pa.array([plain, "ты прооосто дуууурак и всё"])
    ).to_pylist() == [plain, plain]


@pytest.mark.parametrize("written", ["1d10t", "a l 0 5 e r", "t@aa||.1"])
def test_viterbi_finds_minimum_cost_path(written):
    costs = np.random.default_rng(0).uniform(0, 3, 1 << 20)

    def path_cost(path):
        total, context = 0.0, 0
        for _, symbol, penalty in path:
            total += penalty
            if symbol or (symbol == 0 and context):
                total = total + costs[context * 32 + symbol]
                context = symbol and (context * 32 + symbol) % 32**3
        return total

    best_path = min(product(*deobfuscation._build_lattice(written)), key=path_cost)
    assert Decoder(costs).likeliest(written) == "".join(
        decoded for decoded, _, _ in best_path
    )


def test_long_obfuscated_span_is_decoded_without_truncation(classifier):
    assert (
        Decoder(classifier.costs)
        .restore(pa.array(["1d10t." * 2000]))[0]
        .as_py()
        .count("idiot")
        == 2000
    )


def test_single_obfuscated_insult_at_any_position_flags_text_as_toxic(
    spark, classifier
):
    clean_texts = [*EDGE_CASE_TEXTS, generate_text(700, 30), generate_text(701, 60_000)]
    texts = [
        *clean_texts,
        f"{clean_texts[-1]} 1d10t",
        *(
            f"{generate_text(702, 10)} {obfuscated} friend"
            for obfuscated in OBFUSCATED_INSULTS
        ),
    ]
    scores = np.array(
        [
            row.score
            for row in classifier.score(
                documents(spark, texts, [None] * len(texts))
            ).collect()
        ]
    )
    assert list(scores >= TOXICITY_THRESHOLD) == [
        text not in clean_texts for text in texts
    ]
    assert scores[0] == scores[1] == scores.min() > 0


def test_detects_subsets_of_insults_that_always_cooccur_in_training(spark):
    insults = [*INSULTS, "pathetic", "worthless", "disgusting"]
    texts = [
        f"{generate_text(seed, 20)} {' '.join(insults) if seed % 4 == 0 else 'friend'}"
        for seed in range(400)
    ]
    labels_df = create_small_df(
        spark,
        [(seed, int(seed % 4 == 0)) for seed in range(400)],
        "doc_id long, toxic int",
    )
    model = ToxicityClassifier.train(documents(spark, texts), labels_df)
    pair_texts = [
        f"{generate_text(500, 20)} {first} {second}"
        for first, second in combinations(insults, 2)
    ]
    scored_rows = model.score(
        documents(spark, [*pair_texts, generate_text(501, 20)])
    ).collect()
    assert [
        row.text for row in scored_rows if row.score >= TOXICITY_THRESHOLD
    ] == pair_texts


def test_empty_training_set_gives_neutral_scores(spark):
    untrained_model = ToxicityClassifier.train(
        documents(spark, []), create_small_df(spark, [], "doc_id long, toxic int")
    )
    assert [
        row.score
        for row in untrained_model.score(documents(spark, ["1d10t", None])).collect()
    ] == [0.5, 0.5]
    assert untrained_model.score(documents(spark, [])).isEmpty()


def test_held_out_accuracy_and_precision_on_sample_data(spark, larger_sample_dir):
    scores_pdf = toxicity_scores(spark, larger_sample_dir).toPandas()
    assert list(scores_pdf.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in scores_pdf.doc_id
    ]
    held_out_pdf = scores_pdf[scores_pdf.held_out].merge(
        read_table(spark, larger_sample_dir, "labels").toPandas()
    )
    assert (
        held_out_pdf.predicted == held_out_pdf.toxic
    ).mean() > 0.92 and held_out_pdf.toxic[held_out_pdf.predicted == 1].mean() > 0.9
