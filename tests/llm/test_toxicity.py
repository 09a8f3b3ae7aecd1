"""Toxicity: folding, exception phrases, and accuracy on documents held out from learning."""

import random

from strandworks.llm import toxicity as t


def test_folding():
    assert t.fold("1d10t ІDIОT Ｉｄｉｏｔ ídïöt l0$er!") == ["idiot"] * 4 + ["loser"]
    assert t.fold(None) == t.fold(" 98 .") == []


def test_exceptions_and_longest_weight():
    lexicon = t.Lexicon({"trash": 4.0, "trash ": 5.0, "scum ": 3.0}, {"trash can"})
    assert lexicon.features("Trash. The trash can, trashy scum scummy") == (5.0 + 4.0 + 3.0, 7)
    assert t.Lexicon({}).features("anything at all") == (0, 3)


def made_up(rng, i):
    """An invented document: random syllables, with two invented insults if it is toxic."""
    words = ["".join(rng.choice(["ba", "ko", "ri", "tu", "sen", "mol"]) for _ in range(rng.randint(1, 4))) for _ in range(rng.choice([8, 60, 400]))]
    toxic = i % 8 == 0
    for _ in range(2 * toxic):
        words.insert(rng.randrange(len(words)), rng.choice(["grumpf", "Blarg!", "zonk" + rng.choice(["er", "ish", "ol", "um"])]))
    if i % 8 == 1:
        words[3:3] = ["blarg", "festival"]
    return i, " ".join(words), int(toxic)


def test_held_out_accuracy(spark):
    rng = random.Random(2)
    rows = [made_up(rng, i) for i in range(3000)]
    odd = [(9001, None, 0), (9002, "", 1), (9003, "gr​umpf bl4rg", None), (9004, "x " * 100_000, None)]
    docs = spark.createDataFrame([r[:2] for r in rows + odd], "doc_id long, text string").withColumn("toxic", t.F.lit("other"))
    labels = spark.createDataFrame([(i, y) for i, _, y in rows + odd], "doc_id long, toxic int")
    got = {r.doc_id: r for r in t.judge_toxicity(docs, labels).collect()}
    assert len(got) == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in got.values())
    held = [(got[i].predicted, y) for i, _, y in rows if got[i].held_out]
    assert len(held) > 400 and sum(p == y for p, y in held) / len(held) > 0.99
    assert [got[i].predicted for i in (9001, 9002, 9003, 9004)] == [0, 0, 1, 0]


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.predicted for r in t.judge_toxicity(docs, labels).collect()] == [0, 0]
    assert t.judge_toxicity(docs.limit(0), labels).collect() == []
