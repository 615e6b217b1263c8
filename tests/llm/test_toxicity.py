"""The toxicity classifier: held-out accuracy, and texts without anything to learn from."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from payrisk.llm import jobs, toxicity
from payrisk.llm.quality import fold

#: Invented words of abuse and of small talk, made up for the test.
RUDE = ["grumbleface", "snotbrain", "mudhead", "wormlord"]
CALM = [f"word{i}" for i in range(300)]


def texts(seed, count=1200):
    """Texts, every fifth one rude, with random small talk around."""
    rng, rows = random.Random(seed), []
    for i in range(count):
        words = rng.choices(CALM, k=rng.randrange(5, 60))
        if i % 5 == 0:
            words[2:2] = rng.sample(RUDE, 2)
        rows.append((i, " ".join(words).upper() + ".", int(i % 5 == 0)))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    rows = texts(1)
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, x) for i, _, x in rows if i % 3], "doc_id long, toxic int")
    return toxicity.fit_toxicity(docs, labels)


def test_finds_toxic_texts_it_has_not_seen(model):
    rows = texts(2)
    said = model.scores([t.encode() for _, t, _ in rows]) >= 0.5
    truth = np.array([x for _, _, x in rows], bool)
    assert said[truth].mean() > 0.95 and said[~truth].mean() < 0.01


def test_every_text_has_a_score(spark, docs, model):
    found = toxicity.toxicity_score(docs, model)
    assert found.columns == [*docs.columns, "toxicity"]
    rows = found.select("doc_id", "text", "toxicity").collect()
    assert len(rows) == docs.count() and all(0 <= r.toxicity <= 1 for r in rows)
    assert len({r.toxicity for r in rows if not r.text}) == 1
    assert toxicity.toxicity_score(docs.limit(0), model).count() == 0


def test_without_examples_every_text_scores_the_prior(spark, docs, no_docs):
    no_labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert np.isclose(toxicity.fit_toxicity(docs, no_labels, prior=0.2).scores([b"any", b""]), 0.2).all()
    assert toxicity.fit_toxicity(no_docs, no_labels).scores([b"any"])[0] < 0.01


def test_job_learns_from_the_other_folds_only(spark, data_dir):
    tables = f"{data_dir}/sf0.1"
    found = jobs.toxicity_scores(spark, tables).cache()
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    assert found.filter(F.col("held_out") != (fold(F.col("doc_id")) == 0)).isEmpty()
    assert found.filter(F.col("predicted") != (F.col("score") >= 0.5).cast("int")).isEmpty()
    held = found.filter("held_out").join(labels, "doc_id").groupBy("toxic").agg(F.avg("predicted"))
    share = dict(held.filter("toxic IS NOT NULL").collect())
    assert share[1] > 0.8 and share[0] < 0.01
