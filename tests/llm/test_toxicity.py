"""The toxicity classifier on held-out sentences, with insults made up for the test."""

import random

import pytest

from clickstar.llm import toxicity

INSULTS = ["blockhead", "nitwit", "dunderpate"]
SCHEMA = "doc_id long, text string, score string, toxic string"


def sentence(rng, insult=None):
    words = ["".join(rng.choice(["ka", "lo", "mi", "re", "su", "ton", "ver"]) for _ in range(rng.randint(1, 4)))
             for _ in range(rng.randint(3, 60))]
    return " ".join([*words[:2], insult, *words[2:]] if insult else words)


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(8)
    texts = {i: (sentence(rng, rng.choice(INSULTS) if i % 4 == 0 else None), int(i % 4 == 0)) for i in range(900)}
    docs = [(i, t, "clash", None) for i, (t, _) in texts.items()] + [(900, None, None, None), (901, "", None, None), (5, "again", None, None)]
    labels = [(i, y) for i, (_, y) in texts.items()] + [(900, None), (1, None), (4000, 1)]
    return spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(labels, "doc_id long, toxic int"), texts


def test_held_out_sentences_and_altered_insults(spark, tables):
    docs, labels, texts = tables
    rng = random.Random(9)
    altered = [(10_000 + i, sentence(rng, w[:4] + "*" + w[4:]), None, None) for i, w in enumerate(INSULTS)]
    got = toxicity.classify_toxicity(docs.union(spark.createDataFrame(altered, SCHEMA)), labels).collect()
    assert len(got) == 906 and all(0 <= r["score"] <= 1 for r in got)
    held = [r for r in got if r["held_out"] and r["doc_id"] in texts]
    assert len(held) > 100 and sum(r["predicted"] == texts[r["doc_id"]][1] for r in held) >= 0.97 * len(held)
    assert all(r["predicted"] for r in got if r["doc_id"] >= 10_000)
    assert not any(r["predicted"] for r in got if r["doc_id"] in (900, 901))


def test_long_texts_are_read_to_the_end(tables, monkeypatch):
    texts = tables[2].values()
    machine = toxicity.SubsequenceMachine.fit([t for t, _ in texts], [y for _, y in texts])
    long = sentence(random.Random(1)) + " lo mi" * 4000 + " nitwit"
    whole = machine.worst(long)
    monkeypatch.setattr(toxicity, "CHUNK_CHARS", 100)
    assert machine.worst(long) == pytest.approx(whole, abs=1e-3) and machine.scores([long])[0] > 0.5


def test_without_labels_of_both_kinds(spark, tables):
    docs, labels, _ = tables
    assert {r["score"] for r in toxicity.classify_toxicity(docs, labels.filter("toxic = 0")).collect()} == {0.0}
    assert toxicity.classify_toxicity(docs.limit(0), labels).count() == 0
