"""Document quality: base rules on words and repeats, and a line labeller that tells content from boilerplate."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopaudit.llm.text import UPPER, pieces, small_batches, utf8

SYMBOLS = b"#*$%&|<>"
WHITE = b" \t\n\x0b\x0c\r"
LETTERS = UPPER.encode() + UPPER.lower().encode() + bytes(range(128, 256))
#: Upper ends of the steps of each line feature, in the order of ``line_features``.
STEPS = ((2, 5, 12, 40), (0.0, 0.02, 0.08, 0.2), (0.02, 0.1, 0.3, 0.6), (0.5, 0.7, 0.8), (0.01, 0.1, 0.3), (3.0, 5.0, 8.0, 12.0))
N_FEATURES = sum(len(x) + 1 for x in STEPS) + 2


@dataclass(frozen=True)
class QualityParams:
    """``max_train`` documents of at most ``max_train_lines`` lines each bound what a fit gathers."""

    min_words: int = 20
    window: int = 8
    max_repeat_percent: int = 30
    min_content: float = 0.5
    max_train: int = 2000
    max_train_lines: int = 60
    common_docs: int = 10
    copied: float = 0.8
    rounds: int = 100


@dataclass(frozen=True)
class LineModel:
    """A linear chain over lines with labels 0 (boilerplate) and 1 (content)."""

    emit: np.ndarray
    move: np.ndarray


def line_features(line: bytes, again: bool) -> list[int]:
    """Indices of the features that a line has: a step for each measure, whether it repeats, a closing mark."""
    n, words = max(1, len(line)), line.split()
    letters = n - len(line.translate(None, LETTERS))
    measures = (len(words), (len(line) - len(line.translate(None, SYMBOLS))) / n, (len(line) - len(line.translate(None, UPPER.encode()))) / max(1, letters),
                letters / n, line.count(b"!") / n, letters / max(1, len(words)))
    found, base = [], 0
    for value, steps in zip(measures, STEPS):
        found.append(base + sum(value > x for x in steps))
        base += len(steps) + 1
    if again:
        found.append(base)
    if line.rstrip(WHITE)[-1:] in (b".", b"?", b":", b'"'):
        found.append(base + 1)
    return found


def document_lines(text: bytes) -> tuple[list[bytes], list[bool]]:
    """The lines that have a word, and whether each equals an earlier one."""
    seen, lines, again = set(), [], []
    for line in text.split(b"\n"):
        if line.strip(WHITE):
            lines.append(line)
            again.append(line in seen)
            seen.add(line)
    return lines, again


def repeated_words(words: list[bytes], window: int) -> int:
    """Number of words that lie in a window of ``window`` words found at least twice in the text."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    ids: dict[bytes, int] = {}
    rows = np.lib.stride_tricks.sliding_window_view(np.array([ids.setdefault(w, len(ids)) for w in words], np.int64), window)
    hashes = np.zeros(n, np.uint64)
    for i in range(window):
        hashes = (hashes ^ rows[:, i].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    order = np.argsort(hashes, kind="stable")
    same = hashes[order[1:]] == hashes[order[:-1]]
    if not same.any():
        return 0
    if (rows[order[1:][same]] != rows[order[:-1][same]]).any():  # two windows share a hash
        counts = Counter(map(bytes, rows.copy()))
        repeated = np.array([counts[bytes(x)] > 1 for x in rows.copy()])
    else:
        repeated = np.zeros(n, np.bool_)
        repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:n] += repeated
    edges[window:window + n] -= repeated
    return int((np.cumsum(edges)[:-1] > 0).sum())


def content_share(text: bytes, model: LineModel) -> float:
    """Share of a text's bytes in lines that the best label sequence (Viterbi) marks as content; 1 without lines."""
    lines, again = document_lines(text)
    if not lines:
        return 1.0
    emit, ((bb, bc), (cb, cc)) = model.emit.tolist(), model.move.tolist()
    back, b, c = [], 0.0, 0.0
    for i, (line, repeat) in enumerate(zip(lines, again)):
        gain = sum(emit[f] for f in line_features(line, repeat))
        if i:
            from_b, from_c = b + bb >= c + cb, b + bc > c + cc
            back.append((0 if from_b else 1, 0 if from_c else 1))
            b, c = max(b + bb, c + cb), max(b + bc, c + cc)
        c += gain
    label, content = int(c >= b), 0
    for i in range(len(lines) - 1, -1, -1):
        content += label * len(lines[i])
        label = back[i - 1][label] if i else label
    return content / sum(map(len, lines))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def train_lines(documents: list[list[list[int]]], labels: list[list[int]], rounds: int) -> LineModel:
    """Fit the chain by gradient ascent on the likelihood.

    ``documents`` holds the features of each line and ``labels`` its label; all documents advance line by line together.
    """
    size, longest = len(documents), max(map(len, documents))
    lengths = np.array(list(map(len, documents)))
    lines = np.full((longest, size, len(STEPS) + 2), N_FEATURES)  # the last weight stays 0 and fills up the rows
    y = np.zeros((longest, size), np.int64)
    for d, document in enumerate(documents):
        y[:len(document), d] = labels[d]
        for t, line in enumerate(document):
            lines[t, d, :len(line)] = line

    def summed(weights: np.ndarray) -> np.ndarray:
        return np.bincount(lines.ravel(), np.repeat(weights.ravel(), lines.shape[2]), N_FEATURES + 1)[:N_FEATURES]

    here = np.arange(longest)[:, None] < lengths
    emit, move = np.zeros(N_FEATURES), np.zeros((2, 2))
    first, second, goal_emit = np.zeros(N_FEATURES + 4), np.zeros(N_FEATURES + 4), summed(y.astype(float))
    goal_move = np.bincount((2 * y[:-1] + y[1:])[here[1:]], minlength=4).reshape(2, 2).astype(float)
    for step in range(1, rounds + 1):
        gain = np.stack([np.zeros((longest, size)), np.append(emit, 0)[lines].sum(axis=2)], axis=2)
        ahead, behind = [gain[0]], [np.zeros((size, 2))]
        for t in range(1, longest):
            ahead.append(np.where(here[t][:, None], _log_sum(ahead[-1][:, :, None] + move, 1) + gain[t], ahead[-1]))
            back = _log_sum((gain[longest - t] + behind[-1])[:, None, :] + move, 2)
            behind.append(np.where(here[longest - t][:, None], back, behind[-1]))
        behind.reverse()
        total = _log_sum(ahead[-1], 1)
        mark = np.exp(np.stack(ahead) + np.stack(behind) - total[None, :, None]) * here[:, :, None]
        expected = np.zeros((2, 2))
        for t in range(1, longest):
            pair = ahead[t - 1][:, :, None] + move + (gain[t] + behind[t])[:, None, :] - total[:, None, None]
            expected += (np.exp(pair) * here[t][:, None, None]).sum(axis=0)
        slope = np.concatenate([goal_emit - summed(mark[:, :, 1]) - emit, (goal_move - expected - move).ravel()]) / size
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        change = 0.1 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
        emit, move = emit + change[:N_FEATURES], move + change[N_FEATURES:].reshape(2, 2)
    return LineModel(emit, move)


def fit_line_model(docs: DataFrame, labels: DataFrame, params: QualityParams = QualityParams()) -> LineModel:
    """Learn the line labeller from documents (doc_id, text) with a ``quality`` of 0 or 1 in ``labels``.

    A line is content if its document is good and fewer than ``common_docs`` of all documents have that line; menus and notices that
    many share are boilerplate in good documents too. A good document that shares over ``copied`` of its text is a copy, and
    all content. About ``max_train`` labelled documents are gathered, picked by a hash of doc_id, those over ``max_train_lines`` left out; only line features and hashes leave the tasks. With one kind of line or none,
    the model marks every line as content.
    """
    known = labels.filter("quality in (0, 1) and doc_id is not null").select(F.col("doc_id").alias("id"), "quality").distinct()
    share = min(1.0, params.max_train / max(1, known.count()))
    picked = known.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    line = pa.struct([("steps", pa.list_(pa.int32())), ("key", pa.int64()), ("size", pa.int32())])

    def keys(lines: list[bytes]) -> np.ndarray:
        return np.array([xxhash.xxh3_64_intdigest(x.strip(WHITE)) for x in lines], np.uint64).view(np.int64)

    @F.arrow_udf("array<struct<steps: array<int>, key: bigint, size: int>>")
    def features(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in pieces(texts):
            found = [document_lines(x) for x in utf8(part)]
            yield pa.array([[{"steps": line_features(*x), "key": k, "size": len(x[0])} for *x, k in zip(lines, again, keys(lines).tolist())] if 0 < len(lines) <= params.max_train_lines else None
                            for lines, again in found], pa.list_(line))

    rows = (docs.select("doc_id", "text").join(F.broadcast(picked), F.col("doc_id") == F.col("id"))
            .select("doc_id", "quality", features("text").alias("lines")).filter("lines is not null").collect())
    wanted = docs.sparkSession.sparkContext.broadcast(np.unique(np.array([x["key"] for r in rows if r["quality"] for x in r["lines"]], np.int64)))

    @F.arrow_udf("array<bigint>")
    def met(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = wanted.value
        for part in pieces(texts):
            found = [np.unique(keys(list(set(x.split(b"\n"))))) for x in utf8(part)]
            yield pa.array([x[known[np.searchsorted(known, x).clip(max=len(known) - 1)] == x] if len(known) else [] for x in found], pa.list_(pa.int64()))

    common = {r["key"] for r in docs.select(F.explode(met("text")).alias("key")).groupBy("key").count().filter(F.col("count") >= params.common_docs).collect()}
    rows.sort(key=lambda r: (r["doc_id"], r["quality"], [x["key"] for x in r["lines"]]))
    told = []
    for r in rows:
        shared = [x["key"] in common for x in r["lines"]]
        copied = sum(x["size"] for x, s in zip(r["lines"], shared) if s) > params.copied * sum(x["size"] for x in r["lines"])
        told.append([int(r["quality"] == 1 and (copied or not s)) for s in shared])
    if len({x for y in told for x in y}) < 2:
        return LineModel(np.ones(N_FEATURES), np.zeros((2, 2)))
    return train_lines([[x["steps"] for x in r["lines"]] for r in rows], told, params.rounds)


def judge_quality(docs: DataFrame, model: LineModel, params: QualityParams = QualityParams()) -> DataFrame:
    """Add the quality measures and verdict of each whole ``text`` to ``docs``.

    Words are cut at ASCII white space. Added, in place of input columns of those names: n_words,
    word_chars, n_symbols, n_dup_lines (lines with a word that equal an earlier line), n_repeat_words
    (words in windows found at least twice), content_share, base_failed (too few words or too much repeated)
    and kept (passes the base rules, and content holds at least ``min_content`` of the text). A null text
    counts as empty, has no words and fails.
    """
    small_batches(docs.sparkSession)
    kind = pa.struct([(x, pa.int64()) for x in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] + [("content_share", pa.float64())])

    @F.arrow_udf("struct<n_words: bigint, word_chars: bigint, n_symbols: bigint, n_dup_lines: bigint, n_repeat_words: bigint, content_share: double>")
    def measure(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in pieces(texts):
            out = []
            for text in utf8(part):
                words = text.split()
                out.append({"n_words": len(words), "word_chars": len(text.translate(None, WHITE).decode()),
                            "n_symbols": len(text) - len(text.translate(None, SYMBOLS)), "n_dup_lines": sum(document_lines(text)[1]),
                            "n_repeat_words": repeated_words(words, params.window), "content_share": content_share(text, model)})
            yield pa.array(out, kind)

    added = [f.name for f in kind] + ["base_failed", "kept"]
    rows = docs.select(F.struct("*").alias("doc")).select("doc", measure.asNondeterministic()("doc.text").alias("found"))
    failed = (F.col("found.n_words") < params.min_words) | (100 * F.col("found.n_repeat_words") > params.max_repeat_percent * F.col("found.n_words"))
    return rows.select(*[F.col(f"doc.`{c}`") for c in docs.columns if c not in added], "found.*", failed.alias("base_failed"),
                       (~failed & (F.col("found.content_share") >= params.min_content)).alias("kept"))
