"""Language identification by a string kernel over characters."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopaudit.llm.text import pieces, small_batches

#: Texts held as one dense presence matrix.
ROWS = 128


@dataclass(frozen=True)
class LanguageParams:
    """``landmarks`` and ``max_train`` bound the texts that a fit gathers, over all languages together."""

    longest: int = 3
    slots: int = 1 << 16
    landmarks: int = 160
    max_train: int = 3000
    ridge: float = 1e-3
    undetermined: str = "und"


@dataclass(frozen=True)
class LanguageModel:
    """``grams``: the slots of the landmarks' n-grams; ``spectra`` (slots x landmarks): which landmark has which."""

    params: LanguageParams
    languages: list[str]
    grams: np.ndarray
    spectra: np.ndarray
    weights: np.ndarray


def presence(text: str, params: LanguageParams) -> np.ndarray:
    """Which character n-grams of length 1 to ``longest`` a lower-cased text has, hashed into slots."""
    seen = np.zeros(params.slots, np.bool_)
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    rolled = np.zeros(len(codes), np.uint64)
    for n in range(1, min(params.longest, len(codes)) + 1):
        rolled = (rolled[:len(codes) - n + 1] + codes[n - 1:] + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)
        seen[(rolled >> np.uint64(40)) % np.uint64(params.slots)] = True
    return seen


def has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


def _kernel(seen: np.ndarray, grams: np.ndarray, spectra: np.ndarray) -> np.ndarray:
    """Shared n-grams of each text with each landmark, over the root of the product of their numbers."""
    shared = seen[:, grams].astype(np.float32) @ spectra
    return shared / np.sqrt(np.maximum(1, seen.sum(axis=1, dtype=np.float32))[:, None] * np.maximum(1, spectra.sum(axis=0))[None, :])


def fit_language_model(labelled: DataFrame, params: LanguageParams = LanguageParams()) -> LanguageModel:
    """Learn from ``labelled`` (text, lang); rows without a lang or without letters are left out.

    At most about ``max_train`` texts are gathered, an equal share for each language, picked by a hash of the
    text. They are whole texts, each as the bit map of its n-grams, so the size gathered is bounded too.
    Kernel values to the landmarks, whitened by the landmarks' own kernel (Nyström), are the features of a
    ridge regression for each language against the rest. Without any row, no language is ever predicted.
    """
    @F.arrow_udf("binary")
    def bitmaps(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in pieces(texts):
            yield pa.array([np.packbits(presence(x, params)).tobytes() if has_letter(x) else None for x in part.to_pylist()], pa.binary())

    rows = labelled.filter("lang is not null and text is not null").select("text", "lang", F.xxhash64("text").alias("pick"))
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    nothing = LanguageModel(params, [], np.zeros(0, np.int64), np.zeros((0, 0), np.float32), np.zeros((0, 0), np.float32))
    if not counts:
        return nothing
    share = params.max_train // len(counts)
    keep = F.lit(False)
    for lang, n in counts.items():
        keep |= (F.col("lang") == lang) & (F.pmod("pick", F.lit(1 << 30)) < int((1 << 30) * min(1.0, share / n)))
    taken = rows.filter(keep).select("lang", "pick", bitmaps("text").alias("bits")).filter("bits is not null").collect()
    if not taken:
        return nothing
    taken.sort(key=lambda r: (r["pick"], r["lang"], r["bits"]))
    languages = sorted({r["lang"] for r in taken})
    seen = np.unpackbits(np.array([np.frombuffer(r["bits"], np.uint8) for r in taken]).reshape(len(taken), -1), axis=1).astype(np.bool_)
    target = np.array([[r["lang"] == x for x in languages] for r in taken], np.float64).reshape(len(taken), len(languages))
    marks = [i for x in range(len(languages)) for i in np.flatnonzero(target[:, x])[:max(1, params.landmarks // len(languages))]]
    grams = np.flatnonzero(seen[marks].any(axis=0))
    spectra = np.ascontiguousarray(seen[marks][:, grams].T.astype(np.float32))
    values, vectors = np.linalg.eigh(_kernel(seen[marks], grams, spectra).astype(np.float64))
    whiten = vectors / np.sqrt(np.maximum(values, 1e-6)) @ vectors.T
    features = _kernel(seen, grams, spectra) @ whiten
    balance = np.sqrt(1 / np.maximum(1, target.sum(axis=0)) @ target.T)[:, None]
    left = (features * balance).T @ (features * balance) + params.ridge * np.eye(len(marks))
    weights = whiten @ np.linalg.solve(left, (features * balance).T @ (target * balance))
    return LanguageModel(params, languages, grams, spectra, weights.astype(np.float32))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to ``docs``, read from the whole ``text`` alone.

    They replace input columns of those names. A null text or one without letters is ``undetermined`` with
    score 0, as is every text if the model knows no language; of equal scores, the first language by name wins.
    """
    small_batches(docs.sparkSession)
    params = model.params
    shared = docs.sparkSession.sparkContext.broadcast(model)
    result = pa.struct([("lang", pa.string()), ("score", pa.float64())])

    @F.arrow_udf("struct<lang: string, score: double>")
    def languages(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = shared.value
        for part in pieces(texts):
            for start in range(0, len(part), ROWS):
                rows = part.slice(start, ROWS).to_pylist()
                out = [{"lang": params.undetermined, "score": 0.0} for _ in rows]
                if known.languages and (told := [i for i, x in enumerate(rows) if has_letter(x)]):
                    seen = np.array([presence(rows[i], params) for i in told])
                    scores = np.clip(_kernel(seen, known.grams, known.spectra) @ known.weights, 0, 1)
                    for i, best, score in zip(told, scores.argmax(axis=1), scores.max(axis=1)):
                        out[i] = {"lang": known.languages[best], "score": float(score)}
                yield pa.array(out, result)

    rows = docs.select(F.struct("*").alias("doc")).select("doc", languages("doc.text").alias("found"))
    return rows.select(*[F.col(f"doc.`{c}`") for c in docs.columns if c not in ("lang_pred", "score")],
                       F.col("found.lang").alias("lang_pred"), "found.score")
