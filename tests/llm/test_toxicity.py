"""Tests for text deobfuscation and toxicity scoring. The insults and their obfuscated spellings are synthetic test data."""

import itertools
import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from regionlift.llm import queries
from regionlift.llm.character_model import SYMBOLS
from regionlift.llm.deobfuscation import Deobfuscator, build_lattice
from regionlift.llm.toxicity import THRESHOLD, fit_toxicity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_words,
    table,
    values,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ["idiot", "stupid", "loser", "fool", "worthless"]
OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "$tup!d": "stupid",
    "1o5er": "loser",
    "s t u p i d": "stupid",
    "l.o.s.e.r": "loser",
    "id\u200biot": "idiot",
    "stuuuuupid": "stupid",
    "fooooool": "fool",
    "stuupid": "stupid",
    "w0rthle$$": "worthless",
    "id*ot": "idiot",
    "w o r t h l e s s": "worthless",
    "1 d 1 0 t": "idiot",
    "ｌｏｓｅｒ": "loser",
    "lоsеr": "loser",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(11)
    texts = [
        " ".join(
            generate_words(i, 60)
            + (rng.sample(INSULTS, 1 + i % 2) if i % 5 == 0 else [])
        )
        for i in range(1000)
    ]
    # Duplicating one long toxic text makes hundreds of benign words spuriously correlate with the label.
    texts += [" ".join([*generate_words(-1, 1500), "idiot"])] * 100
    labels = [(i, int(i % 5 == 0 or i >= 1000)) for i in range(len(texts))]
    return fit_toxicity(
        make_documents(spark, texts), table(spark, labels, LABELS_SCHEMA)
    )


def test_character_model_probabilities_sum_to_one(model):
    assert np.exp(model.characters.value).reshape(-1, SYMBOLS).sum(
        axis=1
    ) == pytest.approx(1, abs=1e-4)


def test_deobfuscates_and_flags_insults(spark, model):
    docs_df = make_documents(
        spark, [f"Bade {obfuscated} kilo." for obfuscated in OBFUSCATED_INSULTS]
    )
    assert values(docs_df, model.restored("text")) == [
        f"bade {word} kilo." for word in OBFUSCATED_INSULTS.values()
    ]
    assert min(values(docs_df, model.score("text"))) >= THRESHOLD


def test_clean_text_is_unchanged_and_not_flagged(spark, model):
    texts = [
        "in 2024, 15 of 30 cost $5!",
        "kilo!!! muna$$$ | peri",
        *(" ".join(generate_words(-i, 300)) for i in range(2, 60)),
    ]
    docs_df = make_documents(spark, texts)
    assert values(docs_df, model.restored("text")) == texts
    assert max(values(docs_df, model.score("text"))) < THRESHOLD


@pytest.mark.parametrize("stretch", ["1d!0t", "s t u p", "f*ooo1", "4-a$$", "x"])
def test_viterbi_matches_exhaustive_search(model, stretch):
    deobfuscator = Deobfuscator(model.characters.value)

    def score_path(path):
        context, total = 0, 0.0
        for candidate, cost in [*path, (" ", 0.0)]:
            context, log_prob = deobfuscator.advance(context, candidate)
            total += log_prob - cost
        return total

    best_path = max(itertools.product(*build_lattice(stretch)), key=score_path)
    assert deobfuscator.decode(stretch) == "".join(
        candidate for candidate, _ in best_path
    )


def test_detects_insults_at_end_of_long_text(spark, model):
    filler = " ".join(generate_words(-2, 60) * 1000)
    clean_score, toxic_score = values(
        make_documents(spark, [filler, f"{filler} stupid 1d10t"]), model.score("text")
    )
    assert clean_score < THRESHOLD <= toxic_score


def test_detects_single_insults_without_overfitting_to_near_duplicates(spark):
    rng = random.Random(12)
    texts = [
        " ".join(generate_words(i, 60) + (rng.sample(INSULTS, 2) if i % 5 == 0 else []))
        for i in range(1000)
    ]
    texts += [
        " ".join([*generate_words(5000, 1000), "fool", *generate_words(5001 + i, 20)])
        for i in range(100)
    ]
    labels_df = table(
        spark,
        [(i, int(i % 5 == 0 or i >= 1000)) for i in range(len(texts))],
        LABELS_SCHEMA,
    )
    toxic_texts = [
        " ".join([*generate_words(2000 + i, 60), insult])
        for i, insult in enumerate(INSULTS)
    ]
    clean_texts = [" ".join(generate_words(3000 + i, 300)) for i in range(50)]
    scores = values(
        make_documents(spark, toxic_texts + clean_texts),
        fit_toxicity(make_documents(spark, texts), labels_df).score("text"),
    )
    assert (
        max(scores[len(toxic_texts) :]) < THRESHOLD <= min(scores[: len(toxic_texts)])
    )


def test_precision_and_recall_on_held_out_labels(spark, large_sample_dir):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in pq.read_table(f"{large_sample_dir}/labels.parquet").to_pylist()
    }
    rows = queries.toxicity_scores(spark, large_sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    pairs = [
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    tp, fn, fp = map(pairs.count, [(1, 1), (1, 0), (0, 1)])
    assert tp / (tp + fn) >= 0.9 and tp / (tp + fp) >= 0.93, (tp, fn, fp)


def test_handles_edge_case_rows_and_labels(spark):
    docs_df = with_clashing_columns(
        make_documents(spark, EDGE_CASE_TEXTS), "id", "toxic", "features", "size"
    )
    labels_df = table(
        spark, [(0, 0), (1, None), (None, 1), (6, 0), (6, 1), (99, 1)], LABELS_SCHEMA
    )
    scores = values(
        docs_df,
        fit_toxicity(docs_df.union(docs_df), labels_df, max_examples=3).score("text"),
    )
    assert (
        all(0 < score < 1 for score in scores)
        and scores[0] == scores[1]
        and scores[6] == scores[7]
    )


def test_model_without_training_data_flags_nothing(spark):
    untrained_model = fit_toxicity(
        make_documents(spark, []), table(spark, [], LABELS_SCHEMA)
    )
    assert (
        max(
            values(
                make_documents(spark, ["idiot", None]), untrained_model.score("text")
            )
        )
        < THRESHOLD
    )
    assert values(make_documents(spark, []), untrained_model.score("text")) == []
