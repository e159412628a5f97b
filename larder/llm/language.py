"""Language identification with a string kernel.

Two texts are as alike as the character n-grams (of every length up to 3) that both hold: a
blended spectrum kernel on n-gram presence. A bounded sample of labelled texts serves as Nystrom
landmarks, and kernel ridge regression learns one score per language against the rest. Since the
kernel is an inner product of presence vectors, landmarks and regression fold into one weight per
n-gram and language, and texts are scored in batches, by one matrix product each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
# Characters fall into 64 classes: a-z, everything that is no letter, and the others by code.
CLASSES = 64
SPACE = CLASSES**3 + CLASSES**2 + CLASSES
# A text is read in windows of about this many characters, so long texts look like short ones.
WINDOW = 1000
# So many windows are scored by one matrix product.
PRODUCT = 256


def _letter_classes() -> np.ndarray:
    """The class of every character of the basic plane, with capitals as small letters."""
    classes = np.zeros(1 << 16, np.int32)
    for code in range(1 << 16):
        if chr(code).isalpha():
            low = ord(chr(code).lower()[0])
            classes[code] = low - 96 if 97 <= low <= 122 else 27 + low % (CLASSES - 27)
    return classes


_CLASSES = _letter_classes()


def ngrams(text: str) -> list[np.ndarray]:
    """For each window of a text, the distinct n-grams (as numbers below SPACE) that it holds."""
    units = np.frombuffer(text.encode("utf-16-le", "surrogatepass"), "<u2")
    codes = _CLASSES[units]
    # runs of characters that are no letters count once
    codes = codes[np.concatenate([[True], (codes[1:] > 0) | (codes[:-1] > 0)])] if len(codes) else codes
    seen, found = np.zeros(SPACE, bool), []
    for at in range(0, max(len(codes), 1), WINDOW):
        one = codes[at : at + WINDOW]
        two = one[:-1] * CLASSES + one[1:]
        three = two[:-1] * CLASSES + one[2:]
        seen[one] = seen[two + CLASSES] = seen[three + CLASSES + CLASSES**2] = True
        held = np.flatnonzero(seen)
        seen[held] = False
        found.append(held)
    return found


@dataclass(frozen=True)
class Model:
    languages: tuple[str, ...]
    weights: np.ndarray  # SPACE x languages

    def scores(self, texts: list[str]) -> np.ndarray:
        """For each text with a letter, the mean over its windows of each language's regression value
        (about 1 for its own)."""
        parts = []
        # so much text at a time that its n-grams stay small
        for _, part in groupby(zip(np.cumsum([len(t) for t in texts]) // (PRODUCT * WINDOW), texts, strict=True), lambda p: p[0]):
            windows = [ngrams(text) for _, text in part]
            counts = np.array([len(w) for w in windows])
            flat = [w for of_text in windows for w in of_text]
            values = np.concatenate([self._product(flat[i : i + PRODUCT]) for i in range(0, len(flat), PRODUCT)])
            parts.append(np.add.reduceat(values, np.cumsum(counts) - counts) / counts[:, None])
        return np.concatenate(parts)

    def _product(self, windows: list[np.ndarray]) -> np.ndarray:
        """Presence vectors of unit length (a row per window) times the weights."""
        sizes, grams = np.array([len(w) for w in windows]), np.concatenate(windows)
        # columns for the n-grams that occur
        column = np.zeros(SPACE, np.int32)
        column[grams] = 1
        held = np.flatnonzero(column)
        column[held] = np.arange(len(held))
        present = np.zeros((len(windows), len(held)), np.float32)
        present[np.repeat(np.arange(len(windows)), sizes), column[grams]] = np.repeat(1 / np.sqrt(sizes), sizes)
        return present @ self.weights[held]


def _some(windows: list[np.ndarray], most: int, rng: np.random.Generator) -> list[np.ndarray]:
    return windows if len(windows) <= most else [windows[i] for i in rng.choice(len(windows), most, replace=False)]


def fit(texts: list[str], languages: list[str], landmarks: int = 400, ridge: float = 1e-2, seed: int = 0) -> Model:
    """Kernel ridge regression on Nystrom features, one language against the rest."""
    names, rng = tuple(sorted(set(languages))), np.random.default_rng(seed)
    # at most four windows of a text, from anywhere in it
    windows = [(w, names.index(lang)) for text, lang in zip(texts, languages, strict=True) for w in _some(ngrams(text), 4, rng) if len(w) > 3]
    if not windows:
        return Model(names, np.zeros((SPACE, len(names)), np.float32))
    order = rng.permutation(len(windows))
    marks = [windows[i][0] for i in order[:landmarks]]
    # only n-grams of the landmarks count, so the matrices need no columns for others
    held = np.unique(np.concatenate(marks))
    column = np.full(SPACE, -1)
    column[held] = np.arange(len(held))
    present = np.zeros((len(marks), len(held)), np.float32)
    for row, grams in enumerate(marks):
        present[row, column[grams]] = 1 / np.sqrt(len(grams))
    kernel = np.stack([present[:, c[c >= 0]].sum(1) / np.sqrt(len(c)) for c in (column[w] for w, _ in windows)]).astype(float)
    own = (present @ present.T).astype(float)
    values, vectors = np.linalg.eigh(own)
    kept = values > 1e-6 * values.max()
    whiten = vectors[:, kept] / np.sqrt(values[kept])
    features = kernel @ whiten
    wanted = np.eye(len(names))[[lang for _, lang in windows]]
    # every language weighs the same, however many of the windows it has
    weight = 1 / wanted.sum(0)[[lang for _, lang in windows]]
    gram = features.T @ (features * weight[:, None])
    solved = np.linalg.solve(gram + ridge * np.trace(gram) / len(gram) * np.eye(len(gram)), features.T @ (wanted * weight[:, None]))
    weights = np.zeros((SPACE, len(names)), np.float32)
    weights[held] = present.T @ (whiten @ solved)
    return Model(names, weights)


def learn(labelled: DataFrame, key: str, text: str, language: str, per_language: int = 300, longest: int = 100_000) -> Model | None:
    """Fit on about `per_language` rows of each language, chosen by a hash of their key.

    Only this sample, without texts of over `longest` characters, reaches the driver. None if no
    row has text and language."""
    rows = labelled.filter((F.char_length(text) <= longest) & F.col(language).isNotNull())
    counts = {r["language"]: r["count"] for r in rows.groupBy(F.col(language).alias("language")).count().collect()}
    if not counts:
        return None
    places = 1_000_000
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(places, -(-places * per_language // n)))])
    chosen = rows.filter(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(places)) < share[F.col(language)])
    sample = chosen.select(F.col(text).alias("text"), F.col(language).alias("language")).collect()
    sample = sorted((r["language"], r["text"]) for r in sample)
    return fit([t for _, t in sample], [lang for lang, _ in sample])


def predicted(text: Column, model: Model | None) -> Column:
    """A struct of lang_pred and score: the language of a whole text, with a score from 0 to 1.

    Null texts and texts without a letter are `und` with score 0, as is every text if there is
    no model. Equal texts get equal results."""
    shared = SparkContext.getOrCreate().broadcast(model)  # SPACE weights per language

    @F.pandas_udf("lang_pred string, score double")
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = shared.value
        for texts in batches:
            found = pd.DataFrame({"lang_pred": UNKNOWN, "score": 0.0}, index=range(len(texts)))
            known = [i for i, text in enumerate(texts) if own and text and any(map(str.isalpha, text))]
            if known:
                scores = own.scores([texts.iloc[i] for i in known])
                found.loc[known, "lang_pred"] = np.array(own.languages, object)[scores.argmax(1)]
                found.loc[known, "score"] = scores.max(1).clip(0, 1).astype(float)
            yield found

    # else a filter on the result would score every text a second time
    return of_texts.asNondeterministic()(text)


def predict(texts: DataFrame, key: str, text: str, model: Model | None) -> DataFrame:
    """(key, lang_pred, score) of every row; see `predicted`.

    An empty table gives an empty result, and other columns are ignored."""
    found = texts.select(F.col(key).alias("key"), predicted(F.col(text), model).alias("found"))
    return found.select(F.col("key").alias(key), "found.*")


def held_out(key: str) -> Column:
    """A fixed quarter of the rows, which no model learns from."""
    return F.crc32(F.col(key).cast("string")) % 4 == 2
