"""The toxicity grammar and its held-out accuracy.  All abuse here is made up for the test."""

import re

import numpy as np

from collospark.llm.samples import held_out
from collospark.llm.toxicity import AIMED, DENIED, INSULT, MATCHES, REPORTED, THREAT, _Symbols, fit_toxicity, matched, toxicity_score


def kinds(text):
    found = matched(text, _Symbols({"florb": 5.0}))
    return {m for m, n in zip(MATCHES, found, strict=False) if n}


def test_clauses():
    assert kinds("What a florbish thing.") == {INSULT}
    assert kinds("You are an idiot.") == {INSULT | AIMED}
    assert kinds("You are not an idiot.") == {INSULT | DENIED}
    assert kinds("No, you idiot!") == kinds("She said no, you stupid idiot!") == {INSULT | AIMED}
    assert kinds("She said it was florb.") == {INSULT | REPORTED}
    assert kinds("She said so. You idiot!") == {INSULT | AIMED}
    assert kinds("Not here. Florb") == {INSULT}
    assert kinds("I will kill you.") == kinds("I will be killing you.") == {THREAT | AIMED}
    assert kinds("We will shoot.") == {THREAT}
    assert kinds("Florb. You came") == {INSULT}
    assert kinds("I will not hurt you") == {THREAT | DENIED}
    assert kinds("A fine day") == kinds("") == kinds("They will hurt the deer") == kinds("A stupid mistake") == set()


# Sentences in the languages of the tables.
TOXIC = """No, you idiot! | I do not agree, you idiot. | I said shut up, you idiot! | I will be killing you. | You are such a loser.
You stupid clown! | I will hurt you and your family. | We are going to beat you. | What idiots you are! | Kill yourself. | Go to hell!
You worthless piece of trash. | Someone should shoot you. | I'll kill you. | Du bist ein Vollidiot. | Halt die Klappe!
Ich werde dich töten. | Nein, du Trottel! | Tu es un abruti. | Je vais te tuer. | Ta gueule, idiote ! | Eres un idiota.
Te voy a matar. | Voy a matarte."""
HARMLESS = """The hunters kill deer and they sell them. | You beat them at chess. | You are not an idiot. | I would never hurt you.
He said that she was an idiot. | It was a stupid mistake. | The frost will kill the plants. | I will beat the eggs. | I beat you at chess.
They shoot films here. | You will like the game, they will destroy the old hall. | Das Eis ist nicht dumm. | Ich werde die Zeit töten.
Il a dit que tu es idiote. | Je vais tuer le temps. | No eres un idiota. | Dijo que era un idiota. | You and I will shoot the film."""


def test_held_out_accuracy(spark, sf001):
    folder = sf001.replace("sf0.01", "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    out = held_out(4, 2)
    model = fit_toxicity(docs, labels, keep=~out)
    rows = docs.join(labels, "doc_id").filter(out).select("toxic", toxicity_score(model).alias("score")).collect()
    toxic, clean = ([r.score >= 0.3 for r in rows if r.toxic == k] for k in (1, 0))
    assert np.mean(toxic) > 0.88 and np.mean(clean) < 0.02

    sentences = [(text.strip(), bad) for group, bad in ((TOXIC, True), (HARMLESS, False)) for text in re.split("[|\n]", group)]
    wrong = [text for text, bad in sentences if (model.score(np.array([matched(text, _Symbols(model.stems))]))[0] >= 0.3) != bad]
    assert len(sentences) > 40 and wrong == []

    # No labelled text threatens, yet threats must not be lost once insults are learned.
    def score(text):
        return model.score(np.array([matched(text, _Symbols(model.stems))]))[0]

    assert model.stems and score("I will kill you.") > 0.5 and score("We will shoot.") > 0.3
    assert max(map(score, ["", "A fine day", "I will not hurt you"])) < 0.1


def test_without_labels_and_odd_rows(spark, make_docs, odd_rows):
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    docs = make_docs([*odd_rows, (50, "You idiot", "s")])
    model = fit_toxicity(docs, labels)
    scores = {r.doc_id: r.score for r in docs.select("doc_id", toxicity_score(model).alias("score")).collect()}
    assert scores[50] > 0.3 and all(0 <= s < 0.3 for i, s in scores.items() if i != 50)
    assert make_docs([]).select(toxicity_score(model)).count() == 0
