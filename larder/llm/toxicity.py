"""Toxicity scores from a bidirectional gated recurrent network with attention pooling.

The network reads a text word by word. A word comes as the mean of its characters' vectors, which are
trained together with the network and see capitals, accents and punctuation, and with two inputs
learnt from labelled texts: how much the word itself, and how much its most telling run of
characters, speaks for the toxic label. All overlapping windows of a text are scored; the highest
score is the text's. Everything is trained in numpy.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_BITS, GRAM_BITS, GRAM = 22, 22, 5
WINDOW, STRIDE, HIDDEN = 64, 32, 8
# Inputs per word: from labels, and from its characters.
EVIDENCE, LETTERS = 2, 4
INPUTS = EVIDENCE + LETTERS
# Texts are read in groups of about this many bytes, which bounds memory.
GROUP = 1 << 21

_LETTER = np.array([48 <= b < 58 or 97 <= b < 123 or b > 127 for b in range(256)])
_PLACES = np.random.default_rng(1).integers(1, 1 << 32, 32, dtype=np.uint32) | 1


def _hash(values: np.ndarray, bits: int) -> np.ndarray:
    return ((values.astype(np.uint32) * np.uint32(2654435761)) >> np.uint32(32 - bits)).astype(np.int32)


@dataclass
class Words:
    """Words (runs of letters, digits and other scripts) of some texts, and the characters from each
    word to the next, punctuation included."""

    words: np.ndarray  # a number per word, whatever its case
    grams: np.ndarray  # a number per character run
    characters: np.ndarray  # bytes, 0 for white space
    starts: np.ndarray  # where each word starts in `grams` and `characters`
    ends: np.ndarray  # where its characters end
    counts: np.ndarray  # words per text


def read_words(texts: list[str]) -> Words:
    parts = [t.encode() + b" " for t in texts]
    data = np.frombuffer(b"".join(parts) + b" " * GRAM, np.uint8)
    characters, data = np.where(data > 32, data, 0).astype(np.uint8), np.frombuffer(data.tobytes().lower(), np.uint8)
    letter = _LETTER[data]
    data = np.where(letter, data, 32).astype(np.uint32)
    starts = np.flatnonzero(letter & ~np.concatenate([[False], letter[:-1]]))
    ends = np.cumsum([len(p) for p in parts])
    counts = np.diff(np.searchsorted(starts, np.concatenate([[0], ends])))
    if not len(starts):
        return Words(np.zeros(0, np.int32), np.zeros(0, np.int32), characters, starts, starts, counts)
    first = starts[0]
    grams = np.zeros(len(data) - GRAM - first, np.uint32)
    for k in range(GRAM):
        grams = grams * np.uint32(16777619) ^ data[first + k : first + k + len(grams)]
    place = np.arange(first, len(data) - GRAM) - np.repeat(starts, np.diff(np.append(starts, len(data) - GRAM)))
    sums = np.where(letter[first : len(letter) - GRAM], data[first : len(data) - GRAM] * _PLACES[place & 31], 0).astype(np.uint32)
    ends = np.minimum(np.repeat(ends, counts), np.append(starts[1:], len(data)))
    return Words(_hash(np.add.reduceat(sums, starts - first), WORD_BITS), _hash(grams, GRAM_BITS), characters[first:], starts - first, ends - first, counts)


def _per_word(values: np.ndarray, words: Words) -> np.ndarray:
    """Sums of a value per character over the characters of each word."""
    return np.add.reduceat(values, np.column_stack([words.starts, words.ends]).reshape(-1))[::2]


def letter_shares(words: Words, first: int, last: int) -> np.ndarray:
    """How much of each word from `first` to before `last`, all of one text, every byte makes up."""
    sizes = words.ends[first:last] - words.starts[first:last]
    at = np.repeat(np.arange(last - first) * 256, sizes) + words.characters[words.starts[first] : words.ends[last - 1]]
    counts = np.bincount(at, minlength=(last - first) * 256).reshape(-1, 256)
    counts[:, 0] = 0
    return counts / counts.sum(1, keepdims=True)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """Two gated recurrent layers (one per direction), attention pooling and one output."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.weights = {f"{name}{way}": value for way in "fb" for name, value in (("w", draw(INPUTS, 3 * HIDDEN)), ("u", draw(HIDDEN, 3 * HIDDEN)), ("c", np.zeros(3 * HIDDEN, np.float32)))}
        self.weights["letters"] = draw(256, LETTERS) * np.float32(4)
        self.weights |= {"attend": draw(2 * HIDDEN), "out": draw(2 * HIDDEN), "bias": np.zeros(1, np.float32)}

    def _layer(self, x: np.ndarray, way: str, steps: list | None) -> np.ndarray:
        w, u, c = (self.weights[n + way] for n in "wuc")
        order = range(len(x)) if way == "f" else range(len(x) - 1, -1, -1)
        state, states = np.zeros((x.shape[1], HIDDEN), x.dtype), np.empty((*x.shape[:2], HIDDEN), x.dtype)
        for t in order:
            given, kept = x[t] @ w + c, state @ u
            gates = _sigmoid(given[:, : 2 * HIDDEN] + kept[:, : 2 * HIDDEN])
            keep, reset, inner = gates[:, :HIDDEN], gates[:, HIDDEN:], kept[:, 2 * HIDDEN :]
            new = np.tanh(given[:, 2 * HIDDEN :] + reset * inner)
            if steps is not None:
                steps.append((t, state, keep, reset, inner, new))
            state = states[t] = new + keep * (state - new)
        return states

    def forward(self, x: np.ndarray, there: np.ndarray, steps: dict | None = None) -> tuple:
        """Probabilities for windows x (words, windows, inputs); `there` marks words, not padding."""
        states = np.concatenate([self._layer(x, way, None if steps is None else steps.setdefault(way, [])) for way in "fb"], axis=2)
        focus = np.where(there, states @ self.weights["attend"], -1e9)
        focus = np.exp(focus - focus.max(0))
        focus /= focus.sum(0)
        pooled = np.einsum("tb,tbh->bh", focus, states)
        return _sigmoid(pooled @ self.weights["out"] + self.weights["bias"][0]), states, focus, pooled

    def best_windows(self, evidence: np.ndarray, read: Words) -> tuple[np.ndarray, np.ndarray]:
        """Each text's highest score of a window, and that window's first word."""
        best, at = np.zeros(len(read.counts)), np.zeros(len(read.counts), np.int64)
        if not len(evidence):
            return best, at
        sizes = _per_word((read.characters > 0).astype(np.float32), read)
        letters = self.weights["letters"] * (np.arange(256) > 0)[:, None]
        values = np.column_stack([evidence, *(_per_word(part[read.characters], read) / sizes for part in letters.T)])
        starts, owners, ends = windows(read.counts)
        for cut in range(0, len(starts), 4096):
            part = slice(cut, cut + 4096)
            scores = self.forward(*gather(values, starts[part], ends[part]))[0]
            order = np.argsort(scores, kind="stable")  # of several windows of a text, the best is set last
            order = order[scores[order] > best[owners[part][order]]]
            best[owners[part][order]], at[owners[part][order]] = scores[order], starts[part][order]
        return best, at

    def embed(self, evidence: np.ndarray, shares: np.ndarray) -> np.ndarray:
        """The inputs of words, from their evidence and their letters' shares."""
        return np.concatenate([evidence, shares @ self.weights["letters"]], axis=-1)

    def gradients(self, evidence: np.ndarray, shares: np.ndarray, there: np.ndarray, wanted: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy, by backpropagation through time."""
        steps: dict = {}
        x = self.embed(evidence, shares)
        inputs = np.zeros_like(x)
        given, states, focus, pooled = self.forward(x, there, steps)
        error = (given - wanted) / len(wanted)
        found = {"out": pooled.T @ error, "bias": error.sum(keepdims=True)}
        back = error[:, None] * self.weights["out"]
        share = np.einsum("bh,tbh->tb", back, states)
        share = focus * (share - (focus * share).sum(0))
        found["attend"] = np.einsum("tb,tbh->h", share, states)
        all_states = focus[:, :, None] * back + share[:, :, None] * self.weights["attend"]
        for way, part in (("f", slice(0, HIDDEN)), ("b", slice(HIDDEN, None))):
            u = self.weights["u" + way]
            dw, du, dc = (np.zeros_like(self.weights[n + way]) for n in "wuc")
            flow = np.zeros((x.shape[1], HIDDEN), x.dtype)
            for t, before, keep, reset, inner, new in reversed(steps[way]):
                flow = flow + all_states[t][:, part]
                d_new = flow * (1 - keep) * (1 - new**2)
                d_keep = flow * (before - new) * keep * (1 - keep)
                d_reset = d_new * inner * reset * (1 - reset)
                d_given = np.concatenate([d_keep, d_reset, d_new], axis=1)
                d_kept = np.concatenate([d_keep, d_reset, d_new * reset], axis=1)
                dw += x[t].T @ d_given
                du += before.T @ d_kept
                dc += d_given.sum(0)
                inputs[t] += d_given @ self.weights["w" + way].T
                flow = flow * keep + d_kept @ u.T
            found |= {"w" + way: dw, "u" + way: du, "c" + way: dc}
        found["letters"] = shares.reshape(-1, 256).T @ inputs[..., EVIDENCE:].reshape(-1, LETTERS)
        return found

    def train(self, evidence: np.ndarray, shares: np.ndarray, there: np.ndarray, wanted: np.ndarray, steps: int = 150, batch: int = 256, rate: float = 0.01, seed: int = 0) -> None:
        """Adam over random batches with as many toxic as other windows."""
        rng = np.random.default_rng(seed)
        sides = [np.flatnonzero(wanted == y) for y in (0, 1)]
        first, second = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for step in range(1, steps + 1):
            rows = np.concatenate([rng.choice(s, batch // 2) for s in sides])
            for name, slope in self.gradients(evidence[:, rows], shares[:, rows].astype(np.float32), there[:, rows], wanted[rows]).items():
                first[name] += 0.1 * (slope - first[name])
                second[name] += 0.001 * (slope**2 - second[name])
                self.weights[name] -= rate * (first[name] / (1 - 0.9**step)) / (np.sqrt(second[name] / (1 - 0.999**step)) + 1e-8)


@dataclass
class Model:
    words: np.ndarray
    grams: np.ndarray
    network: Network

    def evidence(self, read: Words) -> np.ndarray:
        """How much each word, and its most telling run of characters, speaks for the toxic label."""
        if not len(read.words):
            return np.zeros((0, EVIDENCE), np.float32)
        return np.column_stack([self.words[read.words], np.maximum.reduceat(self.grams[read.grams], read.starts)])

    def scores(self, texts: list[str]) -> np.ndarray:
        """The highest score of each text's windows; 0 for a text without words."""
        found, at = [], 0
        while at < len(texts):
            size, end = len(texts[at]), at + 1
            while end < len(texts) and size + len(texts[end]) < GROUP:
                size += len(texts[end])
                end += 1
            read = read_words(texts[at:end])
            found.append(self.network.best_windows(self.evidence(read), read)[0])
            at = end
        return np.concatenate(found) if found else np.zeros(0)


def windows(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, text and end of text for every window; each starts half a window after the
    last, until one reaches the end of its text."""
    number = np.where(counts > 0, np.maximum(0, -(-(counts - WINDOW) // STRIDE)) + 1, 0)
    owners = np.repeat(np.arange(len(counts)), number)
    place = np.arange(len(owners)) - np.repeat(np.cumsum(number) - number, number)
    ends = np.cumsum(counts)
    return (ends - counts)[owners] + place * STRIDE, owners, ends[owners]


def gather(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows as (words, windows, inputs), and where they hold words."""
    at = starts + np.arange(WINDOW)[:, None]
    there = at < ends
    return np.where(there[:, :, None], values[np.minimum(at, len(values) - 1)], 0).astype(np.float32), there


def _evidence(held: list[np.ndarray], toxic: np.ndarray, size: int, prior: float = 4.0) -> np.ndarray:
    """How far each number's texts are more toxic than all texts, as a difference of log odds.
    A few imagined texts per number keep rare ones near zero."""
    counts = [np.zeros(size, np.float32) for _ in range(2)]
    for numbers, y in zip(held, toxic, strict=True):
        counts[y][numbers] += 1
    rate = float(toxic.sum() + 1) / (len(toxic) + 2)
    return (np.log((counts[1] + prior * rate) / (counts[0] + prior * (1 - rate))) - math.log(rate / (1 - rate))) / 4


def _most_evidence(evidence: np.ndarray) -> int:
    """The first word of a text's window with the most evidence."""
    starts, _, ends = windows(np.array([len(evidence)]))
    return starts[gather(evidence, starts, ends)[0].sum(2).max(0).argmax()]


def fit(texts: list[str], toxic: list[int], share: float, folds: int = 4, rounds: int = 2, seed: int = 0) -> Model | None:
    """Learn from labelled texts; None unless both labels occur. `share` is how many of all texts
    are toxic, between 0 and 1; the given ones may hold either label more often.

    The network trains on inputs from evidence of other texts, as it will meet them in new ones.
    One window stands for a text, whatever its label: at first the one with the most evidence, then
    in each further round the one that the network finds most toxic."""
    wanted = np.asarray(toxic, np.int64)
    if not 0 < wanted.sum() < len(wanted):
        return None
    read = [read_words([t]) for t in texts]
    words, grams = ([np.unique(getattr(r, of)) for r in read] for of in ("words", "grams"))
    fold = np.random.default_rng(seed).permutation(len(texts)) % folds
    network = Network(seed)
    learn = lambda rows: Model(*(_evidence([h[i] for i in rows], wanted[rows], 1 << bits) for h, bits in ((words, WORD_BITS), (grams, GRAM_BITS))), network)
    evidence = [np.zeros((0, EVIDENCE), np.float32)] * len(texts)
    for k in range(folds):
        others = learn(np.flatnonzero(fold != k))
        for i in np.flatnonzero(fold == k):
            evidence[i] = others.evidence(read[i])
    rows = [i for i, r in enumerate(read) if len(r.words)]
    if len(set(wanted[rows])) == 2:
        labels = wanted[rows].astype(np.float32)
        chosen = np.array([_most_evidence(evidence[i]) for i in rows])
        for number in range(rounds):
            given, shares, there = np.zeros((WINDOW, len(rows), EVIDENCE), np.float32), np.zeros((WINDOW, len(rows), 256), np.float16), np.zeros((WINDOW, len(rows)), bool)
            for at in range(0, len(rows) if number else 0, 250):
                part = rows[at : at + 250]
                before = np.cumsum([0] + [len(evidence[i]) for i in part[:-1]])
                chosen[at : at + 250] = network.best_windows(np.concatenate([evidence[i] for i in part]), read_words([texts[i] for i in part]))[1] - before
            for n, (i, first) in enumerate(zip(rows, chosen, strict=True)):
                last = min(first + WINDOW, len(evidence[i]))
                given[: last - first, n], shares[: last - first, n], there[: last - first, n] = evidence[i][first:last], letter_shares(read[i], first, last), True
            network.train(given, shares, there, labels, seed=number)
        # training saw both labels equally often; texts do not
        network.weights["bias"] += np.float32(math.log(share / (1 - share)))
    return learn(np.arange(len(texts)))


def learn(texts: DataFrame, labels: DataFrame, key: str, text: str, label: str, per_label: int = 2500, longest: int = 20_000) -> Model | None:
    """Fit on the texts of about `per_label` rows of each label (0 and 1) in `labels`, chosen by a
    hash of their key; None unless both labels occur. Scores follow the toxic share of all rows in
    `labels`, however many are chosen.

    Only this sample, without texts of over `longest` characters, reaches the driver, and no
    other text is moved."""
    rows = labels.filter(F.col(label).isin(0, 1) & F.col(key).isNotNull()).select(F.col(key).cast("long").alias("key"), F.col(label).cast("long").alias("label"))
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(counts) < 2:
        return None
    places = 1_000_000
    share = F.create_map(*[F.lit(x) for y, n in counts.items() for x in (y, min(places, -(-places * per_label // n)))])
    chosen = rows.filter(F.pmod(F.xxhash64(F.lit("sample"), "key"), F.lit(places)) < share[F.col("label")]).collect()
    # a local table of known, bounded size
    table = pa.table({"key": pa.array([r["key"] for r in chosen], pa.int64()), "label": pa.array([r["label"] for r in chosen], pa.int64())})
    given = texts.filter(F.char_length(text) <= longest).select(F.col(key).alias("key"), F.col(text).alias("text"))
    sample = sorted((r["text"], r["label"]) for r in given.join(texts.sparkSession.createDataFrame(table), "key").collect())
    return fit([t for t, _ in sample], [y for _, y in sample], counts[1] / (counts[0] + counts[1]))


def score(texts: DataFrame, key: str, text: str, model: Model | None) -> DataFrame:
    """(key, score) of every row, from 0 to 1: higher means that the toxic label is likelier.

    Null texts, texts without words, and all texts if there is no model score 0. Equal texts
    score the same but for rounding; an empty table gives an empty result, and other columns are
    ignored."""
    shared = texts.sparkSession.sparkContext.broadcast(model)  # two tables of fixed size

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            given = [t or "" for t in batch.column(1).to_pylist()]
            scores = shared.value.scores(given) if shared.value else np.zeros(len(given))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=["key", "score"])

    kind = texts.schema[key].dataType.simpleString()
    rows = texts.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(batches, f"key {kind}, score double").withColumnRenamed("key", key)
