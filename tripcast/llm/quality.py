"""Document quality from a linear-chain conditional random field over lines.

Every line is described by what it and its neighbours consist of, and labelled good or
bad; the chain learns how labels follow each other.  A document's score is the mean of
its lines' marginal probabilities, weighted by their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.llm.common import free_name, text_bytes
from tripcast.llm.word_repeats import Words

TRAINING_DOCUMENTS = 3_000  # labelled documents that the model is fitted on, at most
TRAINING_LINES = 100  # of a document, from its middle; more would blow up the table that the model is fitted on
STEPS, RATE, PENALTY = 150, 0.05, 1e-3
TEXTS_AT_ONCE = 256

_byte = np.arange(256)
_upper = (_byte >= 65) & (_byte <= 90)
_lower = (_byte >= 97) & (_byte <= 122)
_digit = (_byte >= 48) & (_byte <= 57)
_mark = np.isin(_byte, list(b".,;:'-\"()?"))
_symbol = (_byte > 32) & (_byte < 127) & ~_upper & ~_lower & ~_digit & ~_mark
KINDS = np.stack([_upper, _digit, _mark, _symbol]).astype(np.int32)
OWN = 4 + 6  # shares of byte kinds, and what words say
FEATURES = 1 + 3 * OWN  # constant, own line, line before, line after


class Model(NamedTuple):
    weights: np.ndarray  # for label good
    follow: np.ndarray  # [label before, label]
    centre: np.ndarray
    scale: np.ndarray


def line_features(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features and byte lengths of the lines that hold a word."""
    ends = np.append(np.flatnonzero(text == 10), len(text))
    starts = np.concatenate([[0], ends[:-1] + 1])
    words = Words(text)
    last = np.searchsorted(words.start, ends)
    first = np.concatenate([[0], last[:-1]])
    full = last > first
    starts, ends, first, last = starts[full], ends[full], first[full], last[full]
    if not len(starts):
        return np.zeros((0, FEATURES)), np.zeros(0)
    size, count = (ends - starts).astype(float), (last - first).astype(float)

    def per_line(flags: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags)])
        return total[b] - total[a]

    kinds = [per_line(kind[text], starts, ends) / size for kind in KINDS]
    length = (words.end - words.start).astype(float)
    hashes = words.sums().grams(1)
    again = np.concatenate([[False], hashes[1:] == hashes[:-1]])
    odd_end = KINDS[3][text[words.end - 1]]
    alone = (length == 1) & (odd_end == 1)
    own = np.stack([*kinds, np.log1p(count) / 5, np.log1p(size / count) / 3, per_line(again, first, last) / count,
                    per_line(odd_end, first, last) / count, per_line(alone, first, last) / count,
                    per_line(length <= 3, first, last) / count], axis=1)
    none = np.zeros((1, OWN))
    return np.hstack([np.ones((len(own), 1)), own, np.vstack([none, own[:-1]]), np.vstack([own[1:], none])]), size


def marginals(score: np.ndarray, follow: np.ndarray, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over chains that are sorted from the longest to the shortest.

    ``score`` [chain, line] speaks for label good against bad; ``lines`` holds the length
    of each chain.  Returns the probability of good, and of each pair of neighbouring
    labels; both mean nothing beyond a chain's length.
    """
    chains, longest = score.shape
    emit = np.stack([np.zeros_like(score), score], axis=2)
    emit = np.exp(emit - emit.max(2, keepdims=True))
    step = np.exp(follow - follow.max())
    ahead, back = np.full((chains, longest, 2), 0.5), np.ones((chains, longest, 2))
    ahead[:, 0] = emit[:, 0] / emit[:, 0].sum(1, keepdims=True)
    alive = np.searchsorted(-lines, -np.arange(longest)).tolist()  # chains longer than t
    for t in range(1, longest):
        now = (ahead[:alive[t], t - 1] @ step) * emit[:alive[t], t]
        ahead[:alive[t], t] = now / now.sum(1, keepdims=True)
    for t in range(longest - 1, 0, -1):
        now = (back[:alive[t], t] * emit[:alive[t], t]) @ step.T
        back[:alive[t], t - 1] = now / now.sum(1, keepdims=True)
    good = ahead * back
    good /= good.sum(2, keepdims=True)
    pair = ahead[:, :-1, :, None] * step * (emit * back)[:, 1:, None, :]
    return good[:, :, 1], pair / pair.sum((2, 3), keepdims=True)


def fit(documents: list[np.ndarray], labels: np.ndarray) -> Model:
    """Gradient ascent on the likelihood of the documents' labels, given to all their lines."""
    order = np.argsort([-len(d) for d in documents], kind="stable")
    documents, labels = [documents[k] for k in order], labels[order]
    stacked = np.vstack(documents) if documents else np.zeros((1, FEATURES))
    centre, scale = stacked.mean(0), stacked.std(0)
    centre[0], scale[0] = 0, 1
    scale[scale < 1e-6] = 1
    weights, follow = np.zeros(FEATURES), np.zeros((2, 2))
    if not documents:
        return Model(weights, follow, centre, scale)
    longest = max(map(len, documents))
    lines = np.array(list(map(len, documents)))
    features = np.zeros((len(documents), longest, FEATURES), np.float32)
    real = np.zeros((len(documents), longest), bool)
    for k, rows in enumerate(documents):
        features[k, :len(rows)], real[k, :len(rows)] = (rows - centre) / scale, True
    truth = labels[:, None] * real
    flat, total = features.reshape(-1, FEATURES), real.sum()
    # Lines of long documents count less, so that every document has the same say.
    share = (real / real.sum(1, keepdims=True)) * (total / len(documents))
    pairs, same = share[:, 1:, None, None], np.zeros((2, 2))
    for label in (0, 1):
        same[label, label] = share[labels == label, 1:].sum()
    mean = [np.zeros(FEATURES + 4), np.zeros(FEATURES + 4)]
    for step in range(1, STEPS + 1):
        good, pair = marginals((flat @ weights.astype(np.float32)).reshape(real.shape).astype(float), follow, lines)
        gradient = np.concatenate([flat.T @ ((truth - good) * share).ravel().astype(np.float32) / total - PENALTY * weights,
                                   ((same - (pair * pairs).sum((0, 1))) / total - PENALTY * follow).ravel()])
        mean[0] = 0.9 * mean[0] + 0.1 * gradient
        mean[1] = 0.99 * mean[1] + 0.01 * gradient**2
        move = RATE * (mean[0] / (1 - 0.9**step)) / (np.sqrt(mean[1] / (1 - 0.99**step)) + 1e-8)
        weights, follow = weights + move[:FEATURES], follow + move[FEATURES:].reshape(2, 2)
    return Model(weights, follow, centre, scale)


def document_scores(model: Model, texts: list[np.ndarray]) -> np.ndarray:
    """Length-weighted mean probability of good lines; a text without words scores 0."""
    described = [line_features(t) for t in texts]
    lines = np.array([len(size) for _, size in described])
    order = np.argsort(-lines, kind="stable")
    long = [[k] for k in order if lines[k] > TRAINING_LINES]  # these would blow up a shared table
    out = np.zeros(len(texts))
    for group in [*long, order[(lines[order] > 0) & (lines[order] <= TRAINING_LINES)]]:
        if not len(group):
            continue
        score, weight = np.zeros((2, len(group), lines[group[0]]))
        for row, k in enumerate(group):
            features, size = described[k]
            score[row, :len(size)] = ((features - model.centre) / model.scale) @ model.weights
            weight[row, :len(size)] = size / size.sum()
        out[group] = (marginals(score, model.follow, lines[group])[0] * weight).sum(1)
    return np.clip(out, 0, 1)


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality", documents: int = TRAINING_DOCUMENTS) -> Model:
    """Fit the model on at most ``documents`` labelled documents, chosen by a hash of the id.

    Rows without an id, text or 0/1 label are left out.  Without any labelled document all
    lines count as even.
    """
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [r[max(0, len(r) - TRAINING_LINES) // 2:][:TRAINING_LINES] for r in (line_features(t)[0] for t in text_bytes(batch.column(1)))]
            kept = [len(r) > 0 for r in rows]
            yield pa.RecordBatch.from_arrays(
                [pa.array([v for v, k in zip(batch.column(0).to_pylist(), kept) if k], pa.int32()),
                 pa.array([r.astype("<f4").tobytes() for r, k in zip(rows, kept) if k], pa.binary())], names=["label", "lines"])

    labelled = (labels.where(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).cast("long").alias("id"))
                .agg(F.max(label_col).cast("int").alias("label")).where("id is not null"))
    chosen = labelled.orderBy(F.xxhash64("id"), "id").limit(documents)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    rows = (texts.join(F.broadcast(chosen), "id").select("label", "text")  # at most ``documents`` rows
            .mapInArrow(features, "label int, lines binary").limit(documents).collect())
    return fit([np.frombuffer(r.lines, "<f4").reshape(-1, FEATURES).astype(float) for r in rows],
               np.array([r.label for r in rows]))


def score(docs: DataFrame, model: Model, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """All rows of ``docs`` with a score from 0 to 1, higher for better texts.

    Null, empty and blank texts score 0.  The whole text counts, whatever its length.
    All columns stay; if ``score_col`` is one of them, the new one gets an underscore added.
    """
    names, score_col = docs.columns, free_name(docs.columns, score_col)
    at = names.index(text_col)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(begin, TEXTS_AT_ONCE)
                scores = document_scores(model, text_bytes(part.column(at)))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores, pa.float64())], names=[*names, score_col])

    return docs.mapInArrow(of_batches, docs.withColumn(score_col, F.lit(0.0)).schema)
