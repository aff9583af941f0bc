"""Language of a text from a string kernel.

The blended-spectrum presence kernel of two texts is the number of character
n-grams, of one to three bytes, that occur in both, divided by the geometric
mean of their numbers of n-grams. Nyström landmarks stand in for the training
set, and kernel ridge regression gives one scoring function per language,
fitted against the rest. A text's scores are its kernel values with the landmarks
times the coefficients. As the kernel is a product itself, landmarks and
coefficients are multiplied beforehand, and a batch of texts takes one matrix
product over all n-grams of the landmarks, however many there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tarmac.llm.shared import holdout, table
from tarmac.llm.text_arrays import text_slices

#: Documents per language that the model is fitted on, at most.
TRAINING_DOCUMENTS = 400
#: Landmarks over all languages, and for each if that is more.
LANDMARKS, LANDMARKS_PER_LANGUAGE = 256, 16

#: Parts in which a language's training documents are first chosen.
PARTS = 64

#: Entries of a presence matrix that are held at once, of 4 bytes each.
ENTRIES_AT_ONCE = 1 << 23

#: A language that no text can be told to be in.
UNDETERMINED = "und"

#: Letters: a-z in either case, each byte of a longer UTF-8 character, and one
#: code, 0, for all that separates words.
_CODES = np.zeros(256, np.int32)
_CODES[97:123] = _CODES[65:91] = np.arange(1, 27)
_CODES[128:] = np.arange(27, 155)
_RADIX = 155


def _grams(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Text and number of every n-gram of letters and word edges, for n of 1 to 3."""
    codes = _CODES[data]
    rows = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))
    yield rows, codes
    number = codes
    for n in (2, 3):
        number = number[:-1] * _RADIX + codes[n - 1:]
        whole = rows[: len(number)] == rows[n - 1:]
        # Leading zeros would make an n-gram look like a shorter one.
        yield rows[: len(number)][whole], number[whole] + (_RADIX if n == 2 else _RADIX + _RADIX**2)


def presence(data: np.ndarray, offsets: np.ndarray, places: np.ndarray, width: int) -> np.ndarray:
    """A row per text with 1 for each n-gram that it has among ``width`` ones.

    ``places`` gives the column of each n-gram, or ``width`` if it has none.
    """
    out = np.zeros((len(offsets) - 1, width + 1), np.float32)
    flat = out.reshape(-1)
    for rows, number in _grams(data, offsets):
        flat[rows * np.int64(width + 1) + places[number]] = 1
    return out[:, :width]


@dataclass(frozen=True)
class LanguageModel:
    """``places`` has each n-gram's row in ``weights``, which has a column per language."""

    languages: list[str]
    places: np.ndarray
    weights: np.ndarray

    def scores(self, column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
        """First row, last row + 1, scores by language, and the texts' bytes and offsets."""
        for first, last, data, offsets, rows in _presences(column, self.places, len(self.weights)):
            yield first, last, rows @ self.weights / _norm(rows)[:, None], data, offsets


def _norm(rows: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(rows.sum(axis=1), 1))


def _presences(column: pa.Array, places: np.ndarray, width: int) -> Iterator[tuple]:
    for first, last, data, offsets in text_slices(column, rows=max(1, ENTRIES_AT_ONCE // (width + 1))):
        yield first, last, data, offsets, presence(data, offsets, places, width)


def _gram_sets(column: pa.Array) -> list[np.ndarray]:
    """The different n-grams of each text."""
    width, found = _RADIX + _RADIX**2 + _RADIX**3, []
    for first, last, data, offsets in text_slices(column):
        cells = np.unique(np.concatenate([rows * np.int64(width) + number for rows, number in _grams(data, offsets)]))
        found += np.split(cells % width, np.searchsorted(cells, np.arange(1, last - first) * width))
    return found


def fit(texts: list[str], langs: list[str], landmarks: int = LANDMARKS, ridge: float = 1e-3) -> LanguageModel:
    """Fit one scoring function per language; a deterministic choice of landmarks."""
    names = sorted(set(langs))
    # Every k-th text of each language in turn, so that all languages have landmarks.
    order = np.argsort(np.array(langs), kind="stable")
    landmarks = min(max(landmarks, LANDMARKS_PER_LANGUAGE * len(names)), len(order))
    chosen = np.unique(order[np.linspace(0, len(order) - 1, landmarks).astype(int)])
    sets = _gram_sets(pa.array([texts[i] for i in chosen], pa.large_string()))
    known = np.unique(np.concatenate(sets))
    places = np.full(_RADIX + _RADIX**2 + _RADIX**3, len(known), np.int32)
    places[known] = np.arange(len(known))
    marks = np.zeros((len(known), len(chosen)), np.float32)
    for k, grams in enumerate(sets):
        marks[places[grams], k] = 1
    marks /= np.sqrt(np.maximum(marks.sum(axis=0), 1))

    to_marks = np.concatenate([
        rows @ marks / _norm(rows)[:, None] for *_, rows in _presences(pa.array(texts, pa.large_string()), places, len(known))
    ]).astype(float)
    truth = np.where(np.array(langs)[:, None] == np.array(names)[None], 1.0, -1.0)
    left = to_marks.T @ to_marks + ridge * len(texts) * to_marks[chosen] + 1e-6 * np.eye(len(chosen))
    return LanguageModel(names, places, (marks @ np.linalg.solve(left, to_marks.T @ truth)).astype(np.float32))


def train(docs: DataFrame, per_language: int = TRAINING_DOCUMENTS) -> LanguageModel | None:
    """Fit on at most ``per_language`` documents of each language, chosen by a hash of their id.

    Only ``text`` and non-null ``lang`` of documents outside the held-out
    quarter are used. Returns nothing if there is no such document. All
    languages' documents are chosen in one scan and fetched in another.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~holdout()).select(
        "doc_id", "lang", "text", F.xxhash64("doc_id").alias("_order")
    )
    ids = known.select("doc_id", "lang", "_order")
    # In parts first, as every task sends its own first documents of each language.
    for part in ([F.pmod("_order", F.lit(PARTS))], []):
        by_hash = Window.partitionBy("lang", *part).orderBy("_order", "doc_id")
        ids = ids.withColumn("_rank", F.row_number().over(by_hash)).where(F.col("_rank") <= per_language)
    # Bounded by the parameter and the number of languages, so it may be broadcast.
    few = known.join(F.broadcast(ids.select("doc_id", "lang")), ["doc_id", "lang"], "left_semi").select("lang", "text")
    found = sorted(tuple(r) for r in few.collect())
    return fit([text for _, text in found], [lang for lang, _ in found]) if found else None


def _has_letter(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether each text has a letter of any script."""
    plain = np.concatenate([[0], np.cumsum((_CODES[data] > 0) & (data < 128))])
    found = plain[offsets[1:]] > plain[offsets[:-1]]
    for i in np.flatnonzero(~found):
        text = data[offsets[i]:offsets[i + 1]].tobytes().decode("utf-8", "replace")
        found[i] = any(c.isalpha() for c in text)
    return found


def _predictor(model: LanguageModel | None) -> Callable:
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.full(batch.num_rows, UNDETERMINED, object)
            sure = np.zeros(batch.num_rows)
            for first, last, scores, data, offsets in model.scores(batch["text"]) if model else ():
                letters = _has_letter(data, offsets)
                best = np.array(model.languages, object)[scores.argmax(axis=1)]
                langs[first:last] = np.where(letters, best, UNDETERMINED)
                sure[first:last] = np.where(letters, np.clip((scores.max(axis=1) + 1) / 2, 0, 1), 0)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(langs, pa.string()), pa.array(sure)], names=["doc_id", "lang_pred", "score"]
            )

    return predict


def identify_languages(docs: DataFrame, per_language: int = TRAINING_DOCUMENTS) -> DataFrame:
    """Predict the language of every whole text.

    ``docs`` has ``doc_id``, ``text`` and ``lang``, from which the model
    learns. Returns one row per input row: ``doc_id``, ``held_out`` (the model
    could not learn from it), ``lang_pred`` (one of the learned values, or
    ``und`` if the text is null or has no letter) and ``score`` from 0 to 1.
    Without any row to learn from, every text is ``und``. Nothing but the text
    goes into a prediction.
    """
    model = train(docs, per_language)
    return docs.select("doc_id", "text").mapInArrow(
        _predictor(model), "doc_id bigint, lang_pred string, score double"
    ).select("doc_id", F.coalesce(holdout(), F.lit(False)).alias("held_out"), "lang_pred", "score")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of the whole ``documents`` table."""
    return identify_languages(table(spark, tables_dir, "documents"))
