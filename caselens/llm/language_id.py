"""Language identification from averaged subword embeddings.

A text's subwords -- runs of two to four bytes that start and end inside a word
or at its edge -- are hashed to rows of an embedding table. The mean of the rows
goes through a linear softmax layer. Both are trained by stochastic gradient
descent on a bounded sample of labelled texts; a held-back part of the sample
sets the temperature of the probabilities and the level below which a text is
rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from caselens.llm.arrays import blocks, text_bytes
from caselens.llm.storage import documents

SAMPLE_ROWS = 4000  # labelled texts to learn from, shared evenly by the languages
BUCKETS = 1 << 14
WIDTH = 16
EPOCHS = 6
UNKNOWN = "und"
REJECTED_SHARE = 0.001  # share of right predictions that may be rejected

# Bytes that can belong to a word: ASCII letters and all bytes of non-ASCII characters.
LETTERS = np.zeros(256, dtype=bool)
LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
HAS_LETTER = r"\p{L}"


def subwords(data: np.ndarray) -> Iterator[np.ndarray]:
    """For lengths 2, 3 and 4, the bucket of the subword at each byte; ``BUCKETS`` where none starts."""
    edge = ~LETTERS[data]
    codes = np.where(edge, np.uint8(32), data).astype(np.uint32)
    run = codes
    inner = np.zeros(len(data), dtype=bool)
    for length in (2, 3, 4):
        size = max(0, len(data) - length + 1)
        run = run[:size] | codes[length - 1 :] << np.uint32(8 * (length - 1))
        inner = inner[:size] | edge[length - 2 : length - 2 + size] if length > 2 else edge[:size] & edge[1:]
        hashed = (run + np.uint32(length)) * np.uint32(2654435761) >> np.uint32(32 - 14)
        yield np.where(inner, np.uint32(BUCKETS), hashed)


@dataclass
class LanguageModel:
    """Class scores for each subword bucket, with the calibration of the probabilities."""

    languages: list[str]
    scores: np.ndarray  # (BUCKETS + 1, languages + 1); the last column counts subwords
    bias: np.ndarray
    temperature: float = 1.0
    least: float = 0.0

    def probabilities(self, column: pa.Array) -> np.ndarray:
        data, offsets = text_bytes(pc.utf8_lower(column))
        # Two spaces after each text keep its subwords apart from the next one's.
        room = np.full(len(data) + 2 * len(column), 32, dtype=np.uint8)
        row = np.repeat(np.arange(len(column)), np.diff(offsets))
        room[np.arange(len(data)) + 2 * row] = data
        starts = offsets[:-1] + 2 * np.arange(len(column))
        total = np.zeros((len(column), self.scores.shape[1]))
        for found in subwords(np.append(room, np.full(2, 32, dtype=np.uint8))):
            total += np.add.reduceat(self.scores.take(found[: len(room)], axis=0), starts, axis=0)
        logits = total[:, :-1] / np.maximum(total[:, -1:], 1) + self.bias
        return softmax(logits / self.temperature)


def softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def subword_shares(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of the text's subwords, and the share of each."""
    data = np.frombuffer(f"{text.lower()}  ".encode(), dtype=np.uint8)
    counts = sum(np.bincount(found, minlength=BUCKETS + 1) for found in subwords(data))[:BUCKETS]
    used = np.flatnonzero(counts)
    return used.astype(np.uint16), (counts[used] / max(1, counts.sum())).astype(np.float32)


def fit(texts: list[str], labels: list[str], seed: int = 1) -> LanguageModel:
    """Train on four fifths of the texts and calibrate on the rest."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS + 1, 1), dtype=np.float32), np.zeros(0))
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(texts))
    target = np.eye(len(languages), dtype=np.float32)[[languages.index(label) for label in labels]]
    embeddings = rng.normal(0, 0.1, (BUCKETS, WIDTH)).astype(np.float32)
    layer = np.zeros((WIDTH, len(languages)), dtype=np.float32)
    bias = np.zeros(len(languages), dtype=np.float32)
    training = order[len(order) // 5 :]
    features = {i: subword_shares(texts[i]) for i in training}
    for epoch in range(EPOCHS):
        for batch in np.array_split(rng.permutation(training), max(1, len(training) // 32)):
            shares = np.zeros((len(batch), BUCKETS), dtype=np.float32)
            for row, i in zip(shares, batch):
                row[features[i][0]] = features[i][1]
            mean = shares @ embeddings
            error = (softmax(mean @ layer + bias) - target[batch]) / len(batch)
            rate = 10.0 * (1 - epoch / EPOCHS)
            step = error @ layer.T
            layer -= rate * mean.T @ error
            bias -= 0.1 * rate * error.sum(axis=0)
            embeddings -= 30 * rate * shares.T @ step
    scores = np.zeros((BUCKETS + 1, len(languages) + 1), dtype=np.float32)
    scores[:BUCKETS, :-1] = embeddings @ layer
    scores[:BUCKETS, -1] = 1
    model = LanguageModel(languages, scores, bias)
    calibrate(model, [texts[i] for i in order[: len(order) // 5]], target[order[: len(order) // 5]])
    return model


def calibrate(model: LanguageModel, texts: list[str], target: np.ndarray) -> None:
    """Set the temperature with the least log loss on short cuts of the texts, where errors happen.

    The level for rejection is one that almost all right predictions for whole texts reach.
    """
    if not texts:
        return
    cuts = []
    for i, words in enumerate(text.split() for text in texts):
        start = i * 7919 % max(1, len(words))
        cuts.append(" ".join(words[start : start + 1 + i % 8]))
    logits = np.log(model.probabilities(pa.array(cuts)) + 1e-30)
    loss = {t: -np.log((softmax(logits / t) * target).sum(axis=1) + 1e-12).mean() for t in np.geomspace(0.05, 20, 60)}
    model.temperature = float(min(loss, key=loss.get))
    sure = model.probabilities(pa.array(texts))
    right = sure.argmax(axis=1) == target.argmax(axis=1)
    if right.any():
        model.least = float(min(0.5, np.quantile(sure.max(axis=1)[right], REJECTED_SHARE)))


def labelled_sample(labelled: DataFrame, key: Column, rows: int = SAMPLE_ROWS) -> list:
    """About ``rows`` rows of (text, lang), evenly by language and fixed by the hash of ``key``.

    With more than ``rows`` languages, the most frequent ones are learned.
    """
    counts = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(rows).collect()
    if not counts:
        return []
    shares = F.create_map(*(F.lit(x) for r in counts for x in (r.lang, rows / len(counts) / r["count"])))
    draw = F.shiftrightunsigned(F.xxhash64(key), 11) / F.lit(2.0**53)
    chosen = labelled.withColumn("_draw", draw).where(F.col("_draw") < shares[F.col("lang")])
    return chosen.orderBy("_draw").select("text", "lang").limit(2 * rows).collect()


RESULT = [StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("accepted", BooleanType())]


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``accepted`` to rows with a ``text``; columns of these names are replaced.

    A text that is null or has no letter is ``und`` with score 0 and not
    accepted. Others get their likeliest language, accepted if its probability
    reaches the calibrated level. Without any labelled text all are ``und``.
    """
    docs = docs.drop(*(f.name for f in RESULT)).withColumn("_letters", F.coalesce(F.col("text").rlike(HAS_LETTER), F.lit(False)))
    names = [c for c in docs.columns if c != "_letters"]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in blocks(batches):
            known = batch.column("_letters").to_numpy(zero_copy_only=False) & bool(model.languages)
            best, score = np.zeros(len(known), dtype=np.int64), np.zeros(len(known))
            if known.any():
                sure = model.probabilities(batch.column("text"))
                best, score = sure.argmax(axis=1), np.where(known, sure.max(axis=1), 0.0)
            found = pa.array(np.where(known, best, len(model.languages))).cast(pa.int32())
            lang = pa.DictionaryArray.from_arrays(found, pa.array([*model.languages, UNKNOWN])).cast(pa.string())
            columns = [*(batch.column(c) for c in names), lang, pa.array(score), pa.array(known & (score >= model.least))]
            yield pa.RecordBatch.from_arrays(columns, names=[*names, "lang_pred", "score", "accepted"])

    schema = StructType([*(docs.schema[c] for c in names), *RESULT])
    return docs.mapInArrow(predict, schema)


def held_out(remainder: int) -> Column:
    """True for the fifth of documents whose checksum of doc_id leaves ``remainder``; a null doc_id is in none."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == remainder, F.lit(False))


def learned_model(docs: DataFrame) -> LanguageModel:
    """A model learned from the labelled documents that are not held out."""
    labelled = docs.where(~held_out(0) & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang")
    rows = labelled_sample(labelled, F.col("doc_id"))
    return fit([r.text for r in rows], [r.lang for r in rows])


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model that never saw the held-out fifth."""
    docs = documents(spark, tables_dir)
    found = identify_languages(docs.select("doc_id", "text"), learned_model(docs))
    return found.select("doc_id", held_out(0).alias("held_out"), "lang_pred", "score", "accepted")
