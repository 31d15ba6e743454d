"""Quality and toxicity scores: accuracy on held-out labels, odd rows and missing labels."""

from __future__ import annotations

import os

import numpy as np
import pytest
from compare import data_root
from pyspark.sql import functions as F

from paysieve.llm import toxicity
from paysieve.llm.linear import fit
from paysieve.llm.quality import quality_scores
from paysieve.llm.text_hash import slices
from paysieve.llm.toxicity import CharacterModel, character_runs, features, restore, runs_of, toxicity_scores


def area_under_curve(score: np.ndarray, label: np.ndarray) -> float:
    """Share of (positive, negative) pairs in the right order; ties count half."""
    above = score[label == 1][:, None] - score[label == 0][None, :]
    return float(((above > 0) + 0.5 * (above == 0)).mean())


@pytest.mark.parametrize(("label", "score"), [("quality", quality_scores), ("toxic", toxicity_scores)])
def test_held_out_labels_are_predicted(spark, label, score):
    documents, labels = (spark.read.parquet(os.path.join(data_root(), "sf0.1", f"{t}.parquet")) for t in ("documents", "labels"))
    known = labels.where(F.col(label).isNotNull()).select("doc_id", F.col(label).alias("label"))
    got = score(documents.join(known, "doc_id", "left_semi"), labels).where("held_out").join(known, "doc_id").select("score", "label").toPandas()
    assert area_under_curve(got["score"].to_numpy(), got["label"].to_numpy()) > 0.9


@pytest.mark.parametrize("score", [quality_scores, toxicity_scores])
def test_odd_rows_are_scored(spark, score):
    rows = [(i, "good words here" if i % 2 else "bad bad ###", "x") for i in range(40)]
    rows += [(100, None, None), (101, "", "x"), (102, "word " * 300_000, "x"), (None, "no id", "x"), (1, "good words here", "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, i % 2, 1 - i % 2) for i in range(40)], "doc_id long, quality int, toxic int")
    got = score(documents, labels, ("doc_id", "text", "score")).collect()
    assert sorted(map(str, (tuple(r.row) for r in got))) == sorted(map(str, rows))
    assert all(0 <= r.score <= 1 and r.held_out is not None and r.predicted is not None for r in got)
    assert {r.score for r in score(documents, labels.limit(0)).where("doc_id < 40").collect()} == {0.5}
    assert score(documents.limit(0), labels).count() == 0


def test_disguised_words_are_restored():
    # Made-up words in made-up disguises.
    model = CharacterModel(runs_of(["garden window teapot"] * 50))
    assert [restore(w, model) for w in ("g4rd3n", "w.i.n.d.o.w", "teeeapot")] == ["garden", "window", "teapot"]


def test_slight_disguises_and_spaced_letters_are_restored():
    # Made-up words in made-up disguises.
    model = CharacterModel(runs_of(["a garden by a window has a good teapot"] * 50))
    words = {"gar-den": "garden", "win_dow": "window", "teapoot": "teapot", "good": "good", "good-window": "good window", "a g a r d e n": "a garden"}
    assert {w: restore(w, model) for w in words} == words
    for text, plain in (("my gar-den", b"garden"), ("Gardden", b"garden"), ("see a g a r d e n now", b"garden")):
        owner, found, _ = features([b"x", text.encode()], lambda w: restore(w, model))
        assert set(features([plain], str)[1]) <= set(found[owner == 1]), text


def test_letters_of_all_documents_are_counted(spark):
    rows = [(i, t) for i, t in enumerate(["garden", "Gärten", None, "", "сад"] * 20)]
    runs = character_runs(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert (runs == runs_of([t or "" for _, t in rows])).all()
    assert runs.sum() == 20 * (7 + 7 + 4)


def test_words_outside_the_training_sample_are_restored(spark, monkeypatch):
    # Made-up texts: no labelled one has the disguised word's plain form.
    rows = [(i, "plain text") for i in range(30)] + [(i, "teapot") for i in range(100, 200)]
    seen = []
    monkeypatch.setattr(toxicity, "fit", lambda rows, extract, how: seen.append(extract) or fit(rows, extract, how))
    toxicity_scores(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(i, i % 2) for i in range(30)], "doc_id long, toxic int"))
    assert set(features([b"teapot"], str)[1]) <= set(seen[0]([b"t3ap0t"])[1])


def test_slices_hold_all_texts():
    import pyarrow as pa

    texts = ["é" * 10, None, "", "long " * 100, "x", None]
    for column in (pa.array(texts, pa.string()), pa.array(["cut", *texts], pa.large_string())[1:]):
        found = list(slices(column, 30))
        assert [t for _, part in found for t in part] == [(t or "").encode() for t in texts]
        assert [at for at, _ in found] == [0, 3, 4]
