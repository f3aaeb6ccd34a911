"""A quality classifier of two views that teach each other.

One model sees the text's content, the other only what is known of the page around it: source, language,
length and layout. Over several rounds each labels the unlabelled documents it is surest of, and the other
learns from them. Both are then calibrated on labelled documents that neither has seen, and their evidence
is added up to score every document.
"""

from __future__ import annotations

import operator
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from fraudmart.llm.tables import lookup, stored, with_columns
from fraudmart.llm.text import SLICE_BYTES, mixed, word_slices
from fraudmart.session import ship_by_value

CONTENT_FEATURES = 384
SHAPE_FEATURES = 8
PAGE_FEATURES = 72


def content_features(text: bytes | None) -> np.ndarray:
    """Shares of hashed three-byte runs, of signs, capitals and digits, and of repeated words, over the whole text."""
    counts = np.zeros(CONTENT_FEATURES + SHAPE_FEATURES)
    data = np.frombuffer(text or b"", np.uint8)
    for at in range(0, len(data), SLICE_BYTES):
        part = data[at:at + SLICE_BYTES + 2]
        if len(part) > 2:
            runs = (part[:-2].astype(np.uint64) << np.uint64(16)) | (part[1:-1].astype(np.uint64) << np.uint64(8)) | part[2:]
            counts[:CONTENT_FEATURES] += np.bincount((mixed(runs) >> np.uint64(40)) % np.uint64(CONTENT_FEATURES), minlength=CONTENT_FEATURES)
        kinds = np.bincount(data[at:at + SLICE_BYTES], minlength=256)
        counts[CONTENT_FEATURES:-2] += (kinds[65:91].sum(), kinds[97:123].sum(), kinds[48:58].sum(), kinds[32],
                                        kinds[33:48].sum() + kinds[58:65].sum() + kinds[91:97].sum() + kinds[123:127].sum(), kinds[128:].sum())
    total, again, new = 0, 0, 0
    for words in word_slices(text or b""):
        total += len(words)
        again += sum(map(operator.eq, words, words[1:]))
        new += len(set(words))
    counts = np.sqrt(counts / max(1, len(data)))
    counts[-2:] = again / max(1, total), new / max(1, total)
    return counts


def page_features(text: bytes | None, lang: str | None, source: str | None) -> np.ndarray:
    """Source, language, length, and how lines and words are laid out."""
    out = np.zeros(PAGE_FEATURES)
    text = text or b""
    lines = text.split(b"\n")
    count, letters, squares, single = 0, 0, 0, 0
    for words in word_slices(text):
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        count, letters, squares, single = count + len(words), letters + int(sizes.sum()), squares + int(sizes @ sizes), single + int((sizes == 1).sum())
    mean = letters / max(1, count)
    spread = max(0.0, squares / max(1, count) - mean * mean) ** 0.5
    out[:8] = (np.log1p(len(text)) / 10, np.log1p(len(lines)) / 5, np.log1p(len(text) / len(lines)) / 8,
               1 - len(set(lines)) / len(lines), mean / 10, spread / 10, single / max(1, count), float(not count))
    for start, size, value in ((8, 16, lang), (24, 48, source)):
        out[start + xxhash.xxh64_intdigest((value or "").encode()) % size] = 1
    return out


@dataclass
class Linear:
    """Logistic regression on standardised features, with a calibrated slope and offset."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def evidence(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of good quality."""
        return ((x - self.mean) / self.scale @ self.weights[1:] + self.weights[0]) * self.slope + self.offset


Problem = Callable[[np.ndarray, np.ndarray, np.ndarray], list[tuple[np.ndarray, np.ndarray]]]


def summed(rows: DataFrame, measure: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of what `measure` makes of the features, labels and calibration marks of a few thousand rows at a time."""
    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                some = batch.slice(at, 4096)
                x = np.frombuffer(b"".join(some.column(0).to_pylist()), np.float16).reshape(some.num_rows, -1).astype(np.float32)
                new = measure(x, some.column(1).to_numpy(zero_copy_only=False).astype(np.float64), some.column(2).to_numpy(zero_copy_only=False))
                total = new if total is None else total + new
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.astype(np.float64).tobytes()])], ["total"])

    return rows.mapInArrow(part, "total binary").rdd.map(lambda r: np.frombuffer(r.total)).treeReduce(np.add)


def fit(rows: DataFrame, problem: Problem, starts: list[np.ndarray], penalty: float) -> list[np.ndarray]:
    """Weights of logistic regressions over all rows, by Newton's method; the first column is constant and bears no penalty.

    `problem` gives the columns and labels of each regression for some rows.
    """
    now, before = [w.copy() for w in starts], [(np.inf, w) for w in starts]
    ridges = [np.append(1e-6, np.full(len(w) - 1, penalty)) for w in starts]
    done = [False] * len(now)
    for _ in range(20):
        def measure(x: np.ndarray, label: np.ndarray, apart: np.ndarray) -> np.ndarray:
            out = []
            for (columns, y), w, over in zip(problem(x, label, apart), now, done):
                if over:
                    continue
                z = columns @ w
                p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
                curve = (columns * (p * (1 - p) + 1e-6).astype(columns.dtype)[:, None]).T @ columns
                out += [[np.logaddexp(0, z).sum() - y @ z], columns.T @ (y - p), curve.ravel()]
            return np.concatenate(out)

        total, at = summed(rows, measure), 0
        for i, (w, ridge) in enumerate(zip(now, ridges)):
            if done[i]:
                continue
            n = len(w)
            loss, slope, curve = total[at] + (ridge * w * w).sum() / 2, total[at + 1:at + 1 + n], total[at + 1 + n:at + 1 + n + n * n].reshape(n, n)
            at += 1 + n + n * n
            last, best = before[i]
            if loss > last:  # too far
                now[i] = (w + best) / 2
                done[i] = bool(np.abs(w - best).max() < 1e-6)
                continue
            done[i] = bool(last - loss < 1e-3 * last)
            before[i] = loss, w
            if not done[i]:
                now[i] = w + np.linalg.solve(curve + np.diag(ridge), slope - ridge * w)
        if all(done):
            break
    return [w for _, w in before]


def co_train(rows: DataFrame, cut: int, rounds: int = 3, share: float = 0.1, sure: float = 0.95) -> tuple[Linear, Linear, float]:
    """The two calibrated models and the log-odds of good quality overall, learnt from all rows.

    `rows` holds features (the first `cut` are the first view's), label (null if there is none) and whether a
    labelled row is kept apart for calibration. In each round a view passes on up to `share` of the unlabelled
    rows, those it is surest of. What was passed on follows from the models of earlier rounds.
    """
    views = (slice(0, cut), slice(cut, None))

    def sizes(x: np.ndarray, label: np.ndarray, apart: np.ndarray) -> np.ndarray:
        known, x = ~np.isnan(label), x.astype(np.float64)
        return np.concatenate([[len(x), (~known).sum(), (known & apart).sum(), (label[known & apart]).sum(), (known & ~apart).sum(),
                                label[known & ~apart].sum()], x.sum(0), (x * x).sum(0)])

    total = summed(rows, sizes)
    (count, free, held, held_good, learnt, good), moments = total[:6], total[6:].reshape(2, -1) / total[0]
    scale = np.sqrt(np.maximum(0, moments[1] - moments[0] ** 2)) + 1e-3
    models = [Linear(moments[0][v], scale[v], np.zeros(len(scale[v]) + 1)) for v in views]
    if not 0 < good < learnt:
        ratio = (good + held_good) / (learnt + held) if learnt + held else 0.5
        return *models, float(np.log((ratio + 1e-3) / (1 - ratio + 1e-3)))
    taught_by: list[tuple[list[Linear], list[float]]] = []

    def taught(x: np.ndarray, label: np.ndarray, apart: np.ndarray) -> list[np.ndarray]:
        out = [np.where(apart, np.nan, label) for _ in views]
        for teachers, least in taught_by:
            for me, other in ((0, 1), (1, 0)):
                z = teachers[me].evidence(x[:, views[me]])
                new = np.isnan(label) & np.isnan(out[other]) & (np.abs(z) >= least[me])
                out[other][new] = z[new] > 0
        return out

    def lessons(x: np.ndarray, label: np.ndarray, apart: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        return [(np.column_stack([np.ones((~np.isnan(t)).sum()), (x[~np.isnan(t)][:, v] - m.mean) / m.scale]).astype(np.float32), t[~np.isnan(t)])
                for t, v, m in zip(taught(x, label, apart), views, models)]

    edges = np.append(np.geomspace(np.log(sure / (1 - sure)), 1e3, 2000), np.inf)

    def certain(x: np.ndarray, label: np.ndarray, apart: np.ndarray) -> np.ndarray:
        known = taught(x, label, apart)
        return np.concatenate([np.histogram(np.abs(models[me].evidence(x[:, views[me]]))[np.isnan(label) & np.isnan(known[other])], edges)[0]
                               for me, other in ((0, 1), (1, 0))])

    for turn in range(rounds + 1):
        for model, w in zip(models, fit(rows, lessons, [m.weights for m in models], 3.0)):
            model.weights = w
        if turn == rounds or not free:
            break
        above = summed(rows, certain).reshape(2, -1)[:, ::-1].cumsum(1)[:, ::-1]
        least = [float(edges[np.count_nonzero(n > share * free + 1)]) for n in above]
        taught_by.append(([replace(m) for m in models], least))
    if 0 < held_good < held:
        def unseen(x: np.ndarray, label: np.ndarray, apart: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
            kept = apart & ~np.isnan(label)
            return [(np.column_stack([np.ones(kept.sum()), m.evidence(x[kept][:, v])]), label[kept]) for m, v in zip(models, views)]

        for model, (offset, slope) in zip(models, fit(rows, unseen, [np.zeros(2), np.zeros(2)], 1.0)):
            model.offset, model.slope = offset, slope
    ratio = held_good / held if held else good / learnt
    return *models, float(np.log((ratio + 1e-3) / (1 - ratio + 1e-3)))


def score_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  label_column: str = "quality") -> DataFrame:
    """Every document with `quality_score`, the probability of good quality.

    Models learn from all documents, labelled or not. A quarter of the labelled ones, picked by a hash of the
    id, serves calibration. Null texts count as empty; missing lang or source columns count as null. Without labels of both kinds every document gets the share of good labels, or a half.
    """
    text = docs[f"`{text_column}`"].cast("string").cast("binary").alias("text")
    about = [docs[c].cast("string").alias(c) if c in docs.columns else F.lit(None).cast("string").alias(c) for c in ("lang", "source")]
    known = (labels.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("double").alias("label"))
             .where("id is not null and label in (0, 1)").dropDuplicates(["id"]))
    all_docs = docs.select(docs[f"`{id_column}`"].cast("long").alias("id"), text, *about)

    @F.pandas_udf("binary")
    def features(text: pd.Series, lang: pd.Series, source: pd.Series) -> pd.Series:
        return pd.Series([np.concatenate([content_features(t), page_features(t, a, b)]).astype(np.float16).tobytes()
                          for t, a, b in zip(text, lang, source)])

    rows = stored(all_docs.join(lookup(stored(known, "labels")), "id", "left")
                  .select(features("text", "lang", "source").alias("x"), "label",
                          F.coalesce(F.col("label").isNotNull() & (F.pmod(F.xxhash64("id", F.lit(3)), F.lit(4)) == 0), F.lit(False)).alias("apart")), "features")
    if rows.isEmpty():
        return with_columns(docs, quality_score=F.lit(0.5))
    content, page, prior = co_train(rows, CONTENT_FEATURES + SHAPE_FEATURES)

    @F.pandas_udf("double")
    def score(text: pd.Series, lang: pd.Series, source: pd.Series) -> pd.Series:
        out = []
        for t, a, b in zip(text, lang, source):
            # The views are taken as independent, so what both know beforehand counts once.
            z = content.evidence(content_features(t)) + page.evidence(page_features(t, a, b)) - prior
            out.append(1 / (1 + np.exp(-np.clip(z, -30, 30))))
        return pd.Series(out, dtype="float64")

    return with_columns(docs, quality_score=score(text, *about))


ship_by_value(sys.modules[__name__])
