"""Toxicity by a weighted finite-state grammar over clauses.

Words are first rewritten to symbols, such as an insult, a harmful verb, a negation or a verb of speech.  Transducers
then find what the words add up to: who is addressed, whether somebody announces to harm the reader, and whether an
insult or threat is denied or only reported.  Those that look ahead read the clause backwards; all that read in the same
direction are composed into one machine.  Which word stems insult is learned from labelled texts, in any language, next
to a short list of known words; so are the weights of the marked matches.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from collospark import runtime
from collospark.llm.samples import labelled_sample
from collospark.llm.windows import window_hashes, word_codes

SAMPLE = 8_000
OTHER, INSULT, THREAT, YOU, NEGATION, SPEECH, END, PAUSE, MEAN, HARM, LATE_HARM, PERSON, PLAN, OBJECT = range(14)
KINDS = 16
DENIED, REPORTED, AIMED, TO_FACE = 16, 32, 64, 128
SYMBOLS = 256
SCOPE = 3  # words after a negation that it denies
NEAR = 4  # words from somebody addressed to an insult aimed at them

# MEAN words insult only if aimed at somebody or if there are several.  Harm threatens only if a PERSON plans it; LATE_HARM follows its object.
KNOWN = {
    INSULT: "idiot idiots moron morons loser losers scum scumbag imbecile imbeciles dumbass bastard bastards shut_up go_to_hell "
    "drop_dead piece_of_trash piece_of_garbage idiote vollidiot trottel dummkopf halt_die_klappe crétin imbécile abruti "
    "ta_gueule idiota idiotas imbécil cállate",
    THREAT: "kill_yourself you_will_die you_re_dead matarte golpearte",
    MEAN: "stupid trash pathetic worthless disgusting clown dumm erbärmlich stupide minable estúpido estúpida patético",
    HARM: "kill killing murder hurt hurting destroy beat beating stab shoot shooting",
    LATE_HARM: "töten umbringen schlagen erschießen tuer frapper matar golpear",
    YOU: "you your yours yourself tu toi vous du ihr sie usted ustedes",
    OBJECT: "dich dir euch te os",
    PERSON: "i we someone somebody ich wir jemand je nous quelqu yo nosotros alguien",
    PLAN: "will ll shall gonna going should werde werden vais allons voy vamos",
    NEGATION: "not no never neither nor t isn aren wasn don won nicht kein keine keiner nie ne pas jamais nunca jamás",
    SPEECH: "said says say wrote writes called claimed quoted sagte schrieb dit écrit dijo escribió",
}
PHRASES = {tuple(w.split("_")): w for words in KNOWN.values() for w in words.split() if "_" in w}
STARTERS = {words[0] for words in PHRASES}
TOKENS = re.compile(r"[^\W\d_]+|[.!?;:,\n]")
STEM_CHARS = range(3, 9)


class Kind(int):
    """A symbol's kind as the output of a transducer."""


def _transducer(states: int, step) -> tuple[np.ndarray, np.ndarray]:
    """Next-state and output tables of ``step(state, kind) -> (state, new)``; flags set earlier pass through.

    ``new`` is a flag to add, or a ``Kind`` that replaces the symbol's own.
    """
    following, output = np.zeros((states, SYMBOLS), int), np.zeros((states, SYMBOLS), int)
    for state in range(states):
        for symbol in range(SYMBOLS):
            kind = symbol % KINDS
            following[state, symbol], new = step(state, kind)
            output[state, symbol] = symbol - kind + new if isinstance(new, Kind) else symbol | new
    return following, output


def _compose(first: tuple[np.ndarray, np.ndarray], second: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The transducer that feeds the output of ``first`` to ``second``; its states are pairs of theirs."""
    (next1, out1), (next2, out2) = first, second
    following = next1[:, None, :] * len(next2) + next2[:, out1].transpose(1, 0, 2)
    return following.reshape(-1, SYMBOLS), out2[:, out1].transpose(1, 0, 2).reshape(-1, SYMBOLS)


def _objects(state: int, kind: int) -> tuple[int, int]:
    """Read backwards: what "you" follows is aimed (1), and harm to anything else (2) is no threat."""
    if kind in (HARM, INSULT, MEAN) and state == 1:
        return 2, AIMED
    if kind == HARM and state == 2:
        return 2, Kind(OTHER)
    return (0 if kind in (END, PAUSE) else 1 if kind in (YOU, OBJECT) else 2), 0


def _threats(state: int, kind: int) -> tuple[int, int]:
    """Harm becomes a threat once a person (1) plans it (2); late harm also needs its object (3), which may come first (4)."""
    if kind in (END, PAUSE):
        return 0, 0
    if kind == HARM and state in (2, 3) or kind == LATE_HARM and state == 3:
        return state, Kind(THREAT)
    moves = {PERSON: {0: 1}, PLAN: {1: 2, 4: 3}, OBJECT: {0: 4, 1: 4, 2: 3}}
    return moves.get(kind, {}).get(state, state), 0


def _countdown(openers: tuple[int, ...], length: int, flag: int):
    """Mark what follows an opener within ``length`` words of the same clause."""

    def step(state: int, kind: int) -> tuple[int, int]:
        flags = flag if state and kind in (INSULT, MEAN, THREAT) else 0
        return (length if kind in openers else 0 if kind in (END, PAUSE) else max(state - 1, 0)), flags

    return _transducer(length + 1, step)


def _reports(state: int, kind: int) -> tuple[int, int]:
    """What follows a verb of speech is reported up to the end of the sentence."""
    return int(kind != END and (state or kind == SPEECH)), REPORTED if state and kind in (INSULT, MEAN, THREAT) else 0


def _faces(state: int, kind: int) -> tuple[int, int]:
    """Insults right after "you" are said to somebody's face, whatever else was denied or reported."""
    return int(kind == YOU or state and kind == MEAN), TO_FACE if state and kind in (INSULT, MEAN) else 0


BACKWARDS = _transducer(3, _objects)
GRAMMAR = reduce(
    _compose,
    [
        _transducer(5, _threats),
        _countdown((YOU, OBJECT), NEAR, AIMED),
        _countdown((NEGATION,), SCOPE, DENIED),
        _transducer(2, _reports),
        _transducer(2, _faces),
    ],
)
MATCHES = [kind | flags for kind in (INSULT, THREAT) for flags in (0, AIMED, DENIED, REPORTED)]
# Weights of the matches, the heaviest insult, the summed weights and the constant, before any text is seen.
PRIOR = np.array([3.5, 4.5, 0.2, 0.5, 3.5, 4.5, 0.2, 0.5, 0.0, 0.0, -3.0])


class _Symbols(dict):
    """The symbol and insult weight of each word, worked out when first met."""

    def __init__(self, stems: dict[str, float]):
        super().__init__()
        self.stems, self.known = stems, {w: kind for kind, words in KNOWN.items() for w in words.split()}
        self.most = max([0.0, *stems.values()])

    def __missing__(self, word: str) -> tuple[int, float]:
        if len(self) > 300_000:
            self.clear()
        weight = max((self.stems.get(word[:n], 0.0) for n in STEM_CHARS if n <= len(word)), default=0.0)
        kind = self.known.get(word, PAUSE if word == "," else END if len(word) == 1 and not word.isalpha() else OTHER)
        if kind in (INSULT, MEAN):
            weight = max(weight, self.most, 1.0)
        self[word] = found = (INSULT if weight and kind == OTHER else kind, weight)
        return found


def _joined(words: list[str]) -> list[str]:
    """Known phrases as one word each."""
    out, i = [], 0
    while i < len(words):
        found = next((p for p in PHRASES if words[i] == p[0] and tuple(words[i : i + len(p)]) == p), None) if words[i] in STARTERS else None
        out.append(PHRASES[found] if found else words[i])
        i += len(found or "x")
    return out


def _read(machine: tuple[np.ndarray, np.ndarray], tape: list[int]) -> list[int]:
    following, output, state, out = *(table.tolist() for table in machine), 0, []
    for symbol in tape:
        out.append(output[state][symbol])
        state = following[state][symbol]
    return out


MATCHING = {INSULT, THREAT, MEAN, HARM, LATE_HARM}


def matched(text: str, symbols: _Symbols) -> list[float]:
    """What the grammar finds: matches of each kind (log scale), the heaviest insult and the summed weights."""
    words = TOKENS.findall(text.lower())
    if not STARTERS.isdisjoint(words):
        words = _joined(words)
    tape = [symbols[word] for word in words]
    counts, weights, scorn = Counter(), [0.0], []
    if any(kind in MATCHING for kind, _ in tape):
        marks = _read(BACKWARDS, [kind for kind, _ in reversed(tape)])
        for (_, weight), mark in zip(tape, _read(GRAMMAR, marks[::-1]), strict=True):
            kind = mark % KINDS
            if kind not in (INSULT, THREAT, MEAN):
                continue
            # A denied or reported match counts as that alone, unless it is said to somebody's face.
            flag = AIMED if mark & TO_FACE else next((f for f in (DENIED, REPORTED, AIMED) if mark & f), 0)
            if kind == MEAN and flag != AIMED:
                scorn += [weight] if not flag else []
                continue
            counts[(INSULT if kind == MEAN else kind) | flag] += 1
            weights.append(weight if flag in (0, AIMED) else 0.0)
    if len(scorn) > 1:  # one scornful word about a thing is an opinion, several are abuse
        counts[INSULT] += len(scorn)
        weights += scorn
    return [*(float(np.log1p(counts[m])) for m in MATCHES), max(weights), float(np.log1p(sum(weights)))]


class ToxicityModel:
    """Insulting stems and the weights of the grammar's matches."""

    def __init__(self, stems: dict[str, float], weights: np.ndarray):
        self.stems, self.weights = stems, weights

    def score(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(rows @ self.weights[:-1] + self.weights[-1], -30, 30)))


def _insulting_stems(sample: DataFrame, toxic: int, clean: int) -> dict[str, float]:
    """Word beginnings that stand in toxic texts far more often than chance, with their log odds."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[int, Counter] = {0: Counter(), 1: Counter()}
            for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist(), strict=True):
                words = {w for w in TOKENS.findall(text.lower()) if len(w) >= STEM_CHARS[0]}
                seen[int(label > 0)].update({w[:n] for w in words for n in STEM_CHARS if n <= len(w)})
            stems = list(seen[0] | seen[1])
            columns = [stems, [seen[1][s] for s in stems], [seen[0][s] for s in stems]]
            kinds = [pa.string(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["stem", "toxic", "clean"]
            )

    found = sample.mapInArrow(count, "stem string, toxic bigint, clean bigint")
    found = found.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    # Twice the log likelihood of the toxic texts against the base rate: over 20 is hardly ever chance.
    share = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    base = toxic / max(toxic + clean, 1)
    evidence = 2 * F.col("toxic") * F.log(share / base) + 2 * F.col("clean") * F.log(F.greatest(1 - share, F.lit(1e-9)) / (1 - base))
    chosen = found.filter(F.col("toxic") >= 4).withColumn("odds", odds).filter((F.col("odds") >= 2.5) & (evidence >= 20))
    found = {r.stem: r for r in chosen.orderBy(F.desc("toxic"), "stem").limit(20_000).collect()}
    # A beginning that nearly always goes on the same way says no more than the longer one and fits more words.
    longer = {s[:-1] for s, r in found.items() if s[:-1] in found and r.toxic >= 0.9 * found[s[:-1]].toxic}
    return {s: r.odds for s, r in found.items() if s not in longer}


def _fit_weights(rows: np.ndarray, labels: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton steps, shrunk towards ``PRIOR``; the last weight is the constant.

    For plain and aimed matches, the sum of weight and constant is shrunk: a text with one match of a kind that has no
    examples scores as it did before the fit, whatever constant the other texts ask for.
    """
    rows = np.column_stack([rows, np.ones(len(rows))])
    weights, pull = PRIOR, np.eye(rows.shape[1])
    pull[-1, -1] = np.sqrt(1e-3 / penalty)
    pull[[i for i, m in enumerate(MATCHES) if not m & (DENIED | REPORTED)], -1] = 1 / np.log(2)
    ridge = penalty * pull.T @ pull
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (labels - p) - ridge @ (weights - PRIOR)
        weights = weights + np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + ridge, slope)
    return weights


def fit_toxicity(docs: DataFrame, labels: DataFrame, keep: Column | None = None, sample: int = SAMPLE) -> ToxicityModel:
    """Fit on at most ``sample`` documents whose ``toxic`` label (0 or 1) passes ``keep``.

    Near copies in the sample count once, by the smallest hash of their five-word windows, so that the words of a much
    copied text don't pass for insults.  Without toxic examples the known words alone decide.
    """

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [word_codes(t.encode().split()) for t in batch["text"].to_pylist()]
            marks = [int(window_hashes(c, min(5, len(c))).min().view(np.int64)) if len(c) else 0 for c in codes]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(marks, pa.int64())], ["text", "label", "mark"])

    rows = labelled_sample(docs, labels, "toxic", sample, keep).withColumnRenamed("value", "text")
    rows = rows.mapInArrow(mark, "text string, label int, mark bigint")
    rows = runtime.cut_lineage(rows.groupBy("mark").agg(F.min(F.struct("label", "text")).alias("x")).select("x.*"))
    sizes = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    stems = _insulting_stems(rows, toxic, clean) if toxic and clean else {}
    if not stems:
        return ToxicityModel({}, PRIOR)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols = _Symbols(stems)
        for batch in batches:
            found = [matched(t, symbols) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array(found, pa.list_(pa.float64()))], ["label", "found"])

    pairs = sorted((r.label, r.found) for r in rows.mapInArrow(match, "label int, found array<double>").collect())
    return ToxicityModel(stems, _fit_weights(np.array([f for _, f in pairs]), np.array([y for y, _ in pairs], float)))


def toxicity_score(model: ToxicityModel, text: str = "text") -> Column:
    """The score (0 to 1, higher is more toxic) of every whole text in a column; a null text counts as empty."""

    @F.arrow_udf(DoubleType())
    def score(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        symbols = _Symbols(model.stems)
        for texts in parts:
            rows = np.array([matched(t or "", symbols) for t in texts.to_pylist()], float)
            yield pa.array(model.score(rows.reshape(-1, len(MATCHES) + 2)))

    return score(F.col(text).cast("string"))
