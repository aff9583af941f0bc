"""Document quality from a linear-chain conditional random field over lines.

Every line is labelled good or bad. Its features describe the line and both
neighbours, and transition weights let a label carry over to the next line. A
document's score is the mean probability of "good" over its lines, weighted by
their length.

All lines of a batch are handled at once: prefix and suffix products of the
2 x 2 transition matrices come from a doubling scan, so a text of a million
lines takes twenty vector steps instead of a million.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.shared import holdout, table
from tarmac.llm.text_arrays import text_slices, words

#: Labelled documents that the model is fitted on, at most.
TRAINING_DOCUMENTS = 2000
#: Longer ones, in bytes, are not learned from, so that all fit on the driver. They are scored like any others.
TRAINING_BYTES = 1 << 20

#: A document counts as good from this score on.
GOOD_FROM = 0.7

#: Byte classes whose share in a line is a feature.
_CLASSES = {
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "stop": b".,;:'\"()-",
    "symbol": b"!?#$%&*+/<=>@[\\]^_`{|}~",
}
_MASKS = np.zeros((len(_CLASSES), 256), bool)
for _k, _members in enumerate(_CLASSES.values()):
    _MASKS[_k, np.frombuffer(_members, np.uint8)] = True


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and byte lengths of all lines, and the texts' offsets among them.

    A text without a line break, an empty one too, is one line.
    """
    n = len(data)
    breaks = np.flatnonzero(data == 10) + 1
    starts = np.sort(np.concatenate([offsets[:-1], breaks]), kind="stable")
    # A break that ends a text would begin a line in the next one.
    first = np.arange(len(offsets) - 1) + np.searchsorted(breaks, offsets[:-1], "left")
    ends = np.append(starts[1:], n)
    length = ends - starts
    at = np.append(first, len(starts))

    def per_line(flags: np.ndarray) -> np.ndarray:
        total = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=total[1:])
        return total

    counts = []
    for mask in _MASKS:
        total = per_line(mask[data])
        counts.append(total[ends] - total[starts])
    hashes, where = words(data, starts if len(starts) else offsets)
    where = np.append(where, len(hashes))[: len(starts) + 1]
    again = np.zeros(len(hashes), bool)
    again[1:] = hashes[1:] == hashes[:-1]
    total = per_line(again)
    n_words = np.diff(where)
    repeated = total[where[1:]] - total[where[:-1]]
    size = np.maximum(length, 1)
    own = np.stack(
        [c / size for c in counts]
        + [
            repeated / np.maximum(n_words, 1),
            np.minimum(counts[4] / np.maximum(n_words, 1), 2),
            np.log1p(length) / 8,
            np.minimum(length / np.maximum(n_words, 1), 40) / 20,
            (n_words <= 2).astype(float),
        ],
        axis=1,
    )
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[at[:-1]] = 0
    after[at[1:] - 1] = 0
    return np.concatenate([np.ones((len(own), 1)), own, before, after], axis=1), length + 1, at


def _scan(steps: np.ndarray, since: np.ndarray) -> np.ndarray:
    """Products of ``steps[k] @ ... @ steps[i]`` for each i, k its segment's start.

    ``since`` counts the steps from the segment's start; products are scaled.
    """
    done, reach = steps.copy(), 1
    longest = int(since.max(initial=0))
    while reach <= longest:
        i = np.flatnonzero(since >= reach)
        one, other = done[i - reach], done[i]
        joined = one[:, :, :1] * other[:, :1, :] + one[:, :, 1:] * other[:, 1:, :]
        done[i] = joined / joined.max(axis=(1, 2), keepdims=True)
        reach *= 2
    return done


def marginals(
    features: np.ndarray, at: np.ndarray, weights: np.ndarray, moves: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Probability of "good" for each line, and of each pair of labels with the line before.

    ``weights`` score a line as good, ``moves[i, j]`` a step from label i to j.
    """
    n = len(features)
    score = np.clip(features @ weights, -30, 30)
    line = np.stack([np.ones(n), np.exp(score)], axis=1)
    line /= line.max(axis=1, keepdims=True)
    steps = np.exp(moves)[None] * line[:, None, :]
    since = np.arange(n) - np.repeat(at[:-1], np.diff(at))
    left = np.repeat(at[1:], np.diff(at)) - 1 - np.arange(n)
    begin = since == 0
    steps[begin] = line[begin][:, None, :]
    forward = _scan(steps, since)[:, 0, :]
    # Suffix products run over the reversed, transposed steps that follow each line.
    follow = np.broadcast_to(np.eye(2), (n, 2, 2)).copy()
    follow[:-1][left[:-1] > 0] = steps[1:][left[:-1] > 0]
    backward = _scan(follow[::-1].transpose(0, 2, 1), left[::-1])[::-1].transpose(0, 2, 1).sum(axis=2)
    both = forward * backward
    good = both[:, 1] / both.sum(axis=1)
    pairs = np.zeros((n, 2, 2))
    inner = np.flatnonzero(~begin)
    joint = forward[inner - 1][:, :, None] * steps[inner] * backward[inner][:, None, :]
    pairs[inner] = joint / joint.sum(axis=(1, 2), keepdims=True)
    return good, pairs


def fit(
    features: np.ndarray, at: np.ndarray, quality: np.ndarray, rounds: int = 120, decay: float = 1e-3
) -> tuple[np.ndarray, np.ndarray]:
    """Weights that maximise the likelihood of the lines' labels.

    ``quality`` has one label per document, which all its lines take. Each
    document counts once, however long it is. The ascent is Adam's.
    """
    lines = np.diff(at)
    share = np.repeat(1 / lines, lines) / len(lines)
    label = np.repeat(quality, lines).astype(int)
    truth = np.zeros((len(features), 2, 2))
    inner = np.arange(len(features)) != np.repeat(at[:-1], lines)
    truth[inner, label[inner], label[inner]] = 1
    theta = np.zeros(features.shape[1] + 4)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for k in range(1, rounds + 1):
        good, pairs = marginals(features, at, theta[:-4], theta[-4:].reshape(2, 2))
        slope = np.concatenate([
            features.T @ (share * (label - good)), ((truth - pairs) * share[:, None, None]).sum(axis=0).ravel()
        ]) - decay * theta
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        theta += 0.1 * (mean / (1 - 0.9**k)) / (np.sqrt(square / (1 - 0.99**k)) + 1e-8)
    return theta[:-4], theta[-4:].reshape(2, 2)


def _featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row = 0
        for first, last, data, offsets in text_slices(batch["text"]):
            features, _, at = line_features(data, offsets)
            cells = [features[at[i]:at[i + 1]].astype(np.float32).tobytes() for i in range(last - first)]
            yield pa.RecordBatch.from_arrays(
                [batch["quality"].slice(row, last - first), pa.array(cells, pa.binary())], names=["quality", "features"]
            )
            row += last - first


def train(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> tuple[np.ndarray, np.ndarray]:
    """Fit the model on at most ``documents`` labelled documents, chosen by a hash of their id.

    The held-out quarter of the documents is never among them, nor are texts of
    more than ``TRAINING_BYTES``. Without any
    labelled document all weights are 0, and every score is one half.
    """
    known = labels.where(F.col("quality").isin(0, 1) & ~holdout()).select("doc_id", "quality").distinct()
    # Bounded by the parameter, so it may be broadcast.
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(documents)
    rows = (
        docs.where(F.octet_length(F.coalesce("text", F.lit(""))) <= TRAINING_BYTES)
        .select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality")
        .mapInArrow(_featurize, "quality int, features binary").toArrow()
    )
    width = 1 + 3 * (len(_CLASSES) + 5)
    texts = sorted(zip(rows["features"].to_pylist(), rows["quality"].to_pylist(), strict=True))
    if not texts:
        return np.zeros(width), np.zeros((2, 2))
    lines = [np.frombuffer(f, np.float32).reshape(-1, width) for f, _ in texts]
    at = np.concatenate([[0], np.cumsum([len(x) for x in lines])])
    return fit(np.concatenate(lines).astype(float), at, np.array([q for _, q in texts]))


def _scores(texts: pa.Array, weights: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Score, number of lines and number of bad lines of each text, in three rows."""
    parts = [np.zeros((3, 0))]
    for _, _, data, offsets in text_slices(texts):
        features, length, at = line_features(data, offsets)
        good, _ = marginals(features, at, weights, moves)
        start = at[:-1]
        score = np.add.reduceat(good * length, start) / np.add.reduceat(length, start)
        parts.append(np.stack([np.clip(score, 0, 1), np.diff(at), np.add.reduceat(good < 0.5, start, dtype=float)]))
    return np.concatenate(parts, axis=1)


def _scorer(weights: np.ndarray, moves: np.ndarray) -> Callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score, lines, bad = _scores(batch["text"], weights, moves)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(score), pa.array(lines.astype(np.int64)), pa.array(bad.astype(np.int64))],
                names=["doc_id", "score", "n_lines", "n_bad_lines"],
            )

    return score


def _sieve(weights: np.ndarray, moves: np.ndarray, good_from: float) -> Callable:
    def sieve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(batch["text"], weights, moves)[0] >= good_from))

    return sieve


def score_quality(docs: DataFrame, labels: DataFrame, good_from: float = GOOD_FROM) -> DataFrame:
    """Score every whole text between 0 and 1; higher is better.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; other rows are
    ignored). Returns one row per input row: ``doc_id``, ``held_out`` (the
    model could not learn from it), ``score``, ``predicted`` (1 from
    ``good_from`` on), ``n_lines`` and ``n_bad_lines``. A null text counts as
    empty, and an empty text is one empty line. Nothing but the text goes into
    a score.
    """
    weights, moves = train(docs, labels)
    scored = docs.select("doc_id", "text").mapInArrow(
        _scorer(weights, moves), "doc_id bigint, score double, n_lines bigint, n_bad_lines bigint"
    )
    held: Column = F.coalesce(holdout(), F.lit(False))
    return scored.select(
        "doc_id", held.alias("held_out"), "score", (F.col("score") >= good_from).cast("int").alias("predicted"),
        "n_lines", "n_bad_lines",
    )


def keep_good(docs: DataFrame, labels: DataFrame, good_from: float = GOOD_FROM) -> DataFrame:
    """``docs``, with all columns, without the documents that score below ``good_from``."""
    return docs.mapInArrow(_sieve(*train(docs, labels), good_from), docs.schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of the whole ``documents`` table, learned from ``labels``."""
    return score_quality(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
