"""Scoring texts with a language model that mixes bit predictions of hashed contexts.

Every byte is coded as a few binary decisions. For each, contexts of several
lengths look up how often either way was taken after them in the training texts.
A logistic mixer adds up their predictions with weights chosen by how sure the
longer contexts are. For each text the result is refined as the text goes on:
flatter and sharper versions compete, weighted by how well they did so far.

The bit predictors keep their counts in tables of fixed size, which hold what texts
have in common. What sets texts apart grows with the corpus: a Spark table counts
every phrase of the training texts, and each phrase of a text is predicted by both,
in shares that again compete while the text is read. A training text is not
predicted by its own phrases, only by those of others.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caselens.llm.arrays import LOWER, RangeHashes, blocks, text_bytes, word_spans
from caselens.llm.language_id import held_out
from caselens.llm.storage import documents, written

ORDERS = (1, 2, 3, 5)  # lengths of the contexts, in bytes
TABLE_BITS = 20
PART = 1 << 16
PRIOR = 0.4
BLOCK = 1 << 17  # bytes of text coded at a time
STEPS = 16  # table steps for each unit of log odds
FIT_STEPS = 200  # of the mixer's weights
SHARPNESS = (0.8, 1.0, 1.2)
PHRASE_WORDS = 16  # words in a phrase, on average
SHARES = (0.0, 0.02, 0.3, 0.9)  # of the phrase counts in a prediction
FREQUENT_WORDS = 1 << 17  # words whose counts are sent to every executor
STOP, PAD = 256, 257
SPREAD = np.uint32(2654435761)
TEXT_END = np.uint64(0x5851F42D4C957F2D)  # sets a text's last phrase apart from others with its letters


class Code:
    """A binary decision tree over bytes and the end of a text; frequent ones need few decisions."""

    def __init__(self, counts: np.ndarray):
        heap = [(int(n) + 1, i, i) for i, n in enumerate(counts)]
        heapq.heapify(heap)
        paths: list[list[tuple[int, int]]] = [[] for _ in counts]
        members = {i: [i] for i in range(len(counts))}
        for node in range(len(counts), 2 * len(counts) - 1):
            (a, _, left), (b, _, right) = heapq.heappop(heap), heapq.heappop(heap)
            for bit, side in enumerate((left, right)):
                for symbol in members[side]:
                    paths[symbol].append((node, bit))
            members[node] = members.pop(left) + members.pop(right)
            heapq.heappush(heap, (a + b, node, node))
        self.length = np.array([len(p) for p in paths], dtype=np.int16)
        # A key for each decision: random bits for the node, then the way taken.
        keys = np.random.default_rng(3).permutation(1 << TABLE_BITS)[: 2 * len(counts)] << 1
        self.key = np.zeros((self.length.max(), len(paths)), dtype=np.int64)
        for symbol, path in enumerate(paths):
            for depth, (node, bit) in enumerate(reversed(path)):
                self.key[depth, symbol] = keys[node] + bit


def symbols(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased bytes of the texts, each after padding and before a stop, and the row of each place."""
    data, offsets = text_bytes(column)
    room = ORDERS[-1] + 1
    rows = np.repeat(np.arange(len(column)), np.diff(offsets) + room)
    out = np.full(len(rows), PAD, dtype=np.uint32)
    out[np.arange(len(data)) + np.repeat(np.arange(len(column)), np.diff(offsets)) * room + room - 1] = LOWER[data]
    out[offsets[1:] + (np.arange(len(column)) + 1) * room - 1] = STOP
    return out, rows


def look_up(table: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """``table[slots]`` for slots known to be in range, which need no check one by one."""
    return table.take(slots, mode="clip")


def coded_places(code: Code, coded: np.ndarray) -> np.ndarray:
    """The places of all bytes and stops, those with the most decisions first."""
    places = np.flatnonzero(coded != PAD)
    return places[np.argsort(-code.length[coded[places]], kind="stable")]


def decisions(code: Code, coded: np.ndarray, places: np.ndarray) -> Iterator[list[np.ndarray]]:
    """For each depth of the tree, the table slot of every context.

    A slot stands for a context, a node and the way taken there; the other way's
    slot differs in the last bit. Only the first places go on to the next depth.
    """
    hashed, contexts = np.zeros(len(places), dtype=np.uint32), []
    for back in range(1, ORDERS[-1] + 1):
        hashed = (hashed + coded[places - back] + np.uint32(1)) * SPREAD
        hashed ^= hashed >> np.uint32(15)
        if back in ORDERS:
            contexts.append((hashed * SPREAD >> np.uint32(32 - TABLE_BITS)).astype(np.int64) << 1)
    own = coded[places].astype(np.int64)
    going = len(own) - np.cumsum(np.bincount(code.length[own], minlength=len(code.key) + 1))
    for key, size in zip(code.key, going):
        keys = look_up(key, own[:size])
        yield [context[:size] ^ keys for context in contexts]


def add_counts(tables: np.ndarray, code: Code, column: pa.Array) -> np.ndarray:
    """Add to ``tables``, one row for each context length, how often each way was taken."""
    coded, _ = symbols(column)
    for slots in decisions(code, coded, coded_places(code, coded)):
        for table, slot in zip(tables, slots):
            np.add.at(table, slot, 1)
    return tables


def empty_tables() -> np.ndarray:
    return np.zeros((len(ORDERS), 2 << TABLE_BITS), dtype=np.int64)


def log_odds(counts: np.ndarray, own: int = 0) -> np.ndarray:
    """For each slot, the log odds of its way against the other one, in steps.

    ``own`` is left out of the count of its way.
    """
    ways = counts.reshape(len(counts), -1, 2)
    odds = np.log(np.maximum(ways - own, 0) + PRIOR) - np.log(ways[:, :, ::-1] + PRIOR)
    odds = np.clip(np.rint(odds * STEPS), -127, 127)
    return odds.astype(np.int8).reshape(counts.shape)


def certainty_pairs(longer: np.ndarray, longest: np.ndarray) -> np.ndarray:
    """One index for the log odds of the two longest contexts."""
    return (longer.view(np.uint8).astype(np.int64) << 8) | longest.view(np.uint8)


# The signed values behind each such index, and the set of weights to use:
# four levels of certainty for each of the two contexts.
LONGER, LONGEST = (a.astype(np.int64).ravel() for a in np.meshgrid(*[np.arange(256).astype(np.int8)] * 2, indexing="ij"))
GATES = np.digitize(np.abs(LONGER), [1, 16, 48]) * 4 + np.digitize(np.abs(LONGEST), [1, 16, 48])

# Bands of log odds, in steps, which part the levels of certainty too, and the middle of each.
BANDS = np.array([1, 8, 16, 32, 48, 72, 104])
LEVELS = np.array([-116, -88, -60, -40, -24, -12, -4, 0, 4, 12, 24, 40, 60, 88, 116])


def bands_of(odds: np.ndarray) -> np.ndarray:
    """The band of each log odds, as its place in ``LEVELS``."""
    return (np.sign(odds) * np.digitize(np.abs(odds), BANDS) + len(BANDS)).astype(np.uint8)


@dataclass
class ByteModel:
    code: Code
    odds: np.ndarray  # (contexts, slots), in steps
    weights: np.ndarray  # (gates, contexts)

    def fit_mixer(self, kinds: np.ndarray, n: np.ndarray) -> None:
        """Weigh the contexts so that ``n`` decisions of each kind become as likely as they can.

        Each step is bounded by the steepest curve that the loss can have, so none leads
        too far. A slight pull to the first weights settles what no decision tells.
        """
        bands = np.stack([kinds >> 4 * k & 15 for k in reversed(range(len(ORDERS)))])
        values = LEVELS[bands]
        gates = GATES[certainty_pairs(values[-2].astype(np.int8), values[-1].astype(np.int8))]
        for gate in np.unique(gates):
            x, weight = values[:, gates == gate] / STEPS, n[gates == gate]
            first = self.weights[gate].copy()
            curve = (x * weight) @ x.T / 4 + np.eye(len(ORDERS))
            for _ in range(FIT_STEPS):
                error = weight / (1 + np.exp(self.weights[gate] @ x))
                self.weights[gate] += np.linalg.solve(curve, x @ error - (self.weights[gate] - first))

    def log_probabilities(self, column: pa.Array, ends: np.ndarray) -> np.ndarray:
        """The log probability of each phrase, given by its last place, after the text before it."""
        coded, rows = symbols(column)
        places = coded_places(self.code, coded)
        weights = (self.weights / STEPS * 128).astype(np.float32)
        most = int(np.abs(weights).sum(axis=1).max() * 128) + 2  # no mix of inputs lies further from 0
        levels = np.arange(-most, most + 1) / 128
        costs = [np.logaddexp(0, -s * levels).astype(np.float32) for s in SHARPNESS]
        spent = np.zeros((len(SHARPNESS), len(places)), dtype=np.float32)
        longest_two = (weights[GATES, -2] * LONGER + weights[GATES, -1] * LONGEST + (most + 0.5)).astype(np.float32)
        others = [np.ascontiguousarray(w) for w in weights.T[:-2]]
        for slots in decisions(self.code, coded, places):
            inputs = [look_up(odds, s) for odds, s in zip(self.odds, slots)]
            pair = certainty_pairs(inputs[-2], inputs[-1])
            mixed, sets = look_up(longest_two, pair), look_up(GATES, pair)
            for weight, value in zip(others, inputs):
                mixed += look_up(weight, sets) * value
            level = mixed.astype(np.int64)
            for total, cost in zip(spent, costs):
                total[: len(level)] += look_up(cost, level)
        phrase = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=-1))[places]
        totals = np.stack([-np.bincount(phrase, total, minlength=len(ends)) for total in spent])
        # Each version counts by its probability for the text so far.
        first = np.searchsorted(rows[ends], rows[ends])
        sums = np.cumsum(totals, axis=1)
        so_far = sums - (sums - totals)[:, first]
        best = so_far.max(axis=0)
        so_far = best + np.log(np.exp(so_far - best).mean(axis=0))
        before = np.where(first == np.arange(len(ends)), 0.0, np.append(0.0, so_far[:-1]))
        return so_far - before


def learned_model(texts: DataFrame) -> ByteModel:
    """A model of all rows of ``texts`` (doc_id, text)."""
    spark = texts.sparkSession

    def byte_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(257, dtype=np.int64)
        for batch in blocks(batches):
            total[:256] += np.bincount(LOWER[text_bytes(batch.column("text"))[0]], minlength=256)
            total[STOP] += batch.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(257)), pa.array(total)], names=["symbol", "n"])

    seen = texts.select("text").mapInArrow(byte_counts, "symbol long, n long").groupBy("symbol").agg(F.sum("n").alias("n"))
    totals = np.zeros(257, dtype=np.int64)
    for row in seen.collect():
        totals[row.symbol] = row.n
    code = Code(totals)
    shared = spark.sparkContext.broadcast(code)

    def message(part: int, values: np.ndarray) -> pa.RecordBatch:
        small = values.astype(np.min_scalar_type(values.max()))  # most counts fit one or two bytes
        return pa.RecordBatch.from_arrays([pa.array([part]), pa.array([small.tobytes()])], names=["part", "counts"])

    def received(counts: bytes) -> np.ndarray:
        return np.frombuffer(counts, dtype=f"u{len(counts) // PART}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = empty_tables()
        for batch in blocks(batches, size=BLOCK):
            add_counts(tables, shared.value, batch.column("text"))
        for part, values in enumerate(tables.reshape(-1, PART)):
            if values.any():
                yield message(part, values)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts")):
                total = sums.setdefault(part, np.zeros(PART, dtype=np.int64))
                total += received(counts.as_py()).astype(np.int64)
        for part, values in sums.items():
            yield message(part, values)

    schema = "part long, counts binary"
    counts = empty_tables()
    for row in texts.select("text").mapInArrow(count, schema).repartition("part").mapInArrow(add_up, schema).toLocalIterator():
        counts.reshape(-1, PART)[row.part] = received(row.counts)
    model = ByteModel(code, log_odds(counts), np.full((16, len(ORDERS)), 1.2 / len(ORDERS)))
    # The mixer learns from every decision as if it were new: without its own count.
    bands = spark.sparkContext.broadcast(bands_of(log_odds(counts, own=1)))

    def count_kinds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How many decisions there are of each kind: four bits for the band of each context's log odds."""
        total = np.zeros(1 << 4 * len(ORDERS), dtype=np.int64)
        for batch in blocks(batches, size=BLOCK):
            coded, _ = symbols(batch.column("text"))
            for slots in decisions(shared.value, coded, coded_places(shared.value, coded)):
                kind = np.zeros(len(slots[0]), dtype=np.uint16)
                for table, slot in zip(bands.value, slots):
                    kind = kind << 4 | look_up(table, slot)
                total += np.bincount(kind, minlength=len(total))
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(total[met])], names=["kind", "n"])

    kinds = texts.select("text").mapInArrow(count_kinds, "kind long, n long").groupBy("kind").agg(F.sum("n").alias("n")).toArrow()
    model.fit_mixer(kinds.column("kind").to_numpy(), kinds.column("n").to_numpy())
    return model


@dataclass
class Terms:
    """The lower-cased words and phrases of some texts: a hash for each, and its row.

    A phrase ends with the text, or with the space after one of the words that the
    hash picks. That depends on nothing after it, so the probabilities of all
    phrases that can come next add up to one.
    """

    words: np.ndarray
    word_rows: np.ndarray
    phrases: np.ndarray
    phrase_rows: np.ndarray
    places: np.ndarray  # the last place of each phrase among the symbols


def terms_of(column: pa.Array) -> Terms:
    data, offsets = text_bytes(column)
    data = LOWER[data]
    starts, ends, rows = word_spans(data, offsets)
    hashes = RangeHashes(data)
    words = hashes(starts, ends)
    closing = (words % np.uint64(PHRASE_WORDS) == 0) & (ends < offsets[rows + 1])
    owner = np.append(rows[closing], np.arange(len(column)))
    stops = np.append(ends[closing] + 1, offsets[1:])
    final = np.arange(len(owner)) >= closing.sum()
    order = np.lexsort((final, stops, owner))
    owner, stops, final = owner[order], stops[order], final[order]
    phrases = hashes(np.append(0, stops[:-1]), stops) ^ np.where(final, TEXT_END, np.uint64(0))
    places = stops - ~final + owner * (ORDERS[-1] + 1) + ORDERS[-1]
    return Terms(words.view(np.int64), rows, phrases.view(np.int64), owner, places)


def term_counts(texts: DataFrame) -> DataFrame:
    """``term`` (the hash of a word or phrase), ``is_phrase`` and ``n`` over all rows of ``texts``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            terms = terms_of(batch.column("text"))
            for is_phrase, hashes in ((False, terms.words), (True, terms.phrases)):
                values, counts = np.unique(hashes, return_counts=True)
                kinds = pa.array(np.full(len(values), is_phrase))
                yield pa.RecordBatch.from_arrays([pa.array(values), kinds, pa.array(counts)], names=["term", "is_phrase", "n"])

    counted = texts.select("text").mapInArrow(count, "term long, is_phrase boolean, n long")
    return counted.groupBy("term", "is_phrase").agg(F.sum("n").alias("n"))


TERMS = "array<struct<term: bigint, is_phrase: boolean, own: int, cost: float>>"
SCORES = f"n_tokens long, n_known long, base double, score double, terms {TERMS}"


def text_terms(rare: np.ndarray, rare_rows: np.ndarray, phrases: np.ndarray, rows: np.ndarray, costs: np.ndarray, size: int) -> pa.Array:
    """For each text its rarer words and its phrases, these with their number in the text and log probability."""
    order = np.lexsort((phrases, rows))
    new = np.append(True, (np.diff(phrases[order]) != 0) | (np.diff(rows[order]) != 0))
    own = np.empty(len(rows), dtype=np.int32)
    own[order] = np.diff(np.append(np.flatnonzero(new), len(new)))[np.cumsum(new) - 1]
    owner = np.append(rare_rows, rows)
    by_text = np.argsort(owner, kind="stable")
    words = len(rare)
    fields = {
        "term": np.append(rare, phrases),
        "is_phrase": np.arange(len(owner)) >= words,
        "own": np.append(np.zeros(words, dtype=np.int32), own),
        "cost": np.append(np.zeros(words), costs).astype(np.float32),
    }
    structs = pa.StructArray.from_arrays([pa.array(v[by_text]) for v in fields.values()], names=list(fields))
    ends = np.cumsum(np.bincount(owner, minlength=size))
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), structs)


def score_texts(docs: DataFrame) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text, learned) by models of the rows where ``learned`` is true.

    Adds ``n_tokens`` (words and one end), ``n_known`` (those seen in training),
    ``train_tokens``, ``base_score`` (log10 probability by smoothed word
    frequencies) and ``score`` (log10 probability by the mixed model). Null counts
    as an empty text. Without training texts all words are unknown and every
    decision is even.
    """
    spark = docs.sparkSession
    training = docs.where("learned")
    counts = written(term_counts(training), "term-counts")
    ends = training.count()
    word_counts = counts.where("NOT is_phrase")
    words, distinct = word_counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, distinct = words + ends, distinct + (ends > 0)
    n_phrases = counts.where("is_phrase").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    frequent = word_counts.orderBy(F.desc("n"), "term").limit(FREQUENT_WORDS).toArrow()
    order = np.argsort(frequent.column("term").to_numpy())
    known = frequent.column("term").to_numpy()[order], frequent.column("n").to_numpy()[order]
    shared = spark.sparkContext.broadcast((learned_model(training), known))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, (words, seen) = shared.value
        for batch in blocks(batches, size=BLOCK):
            size, texts = batch.num_rows, batch.column("text")
            terms = terms_of(texts)
            found, rows = terms.words, terms.word_rows
            at = np.minimum(np.searchsorted(words, found), len(words) - 1) if len(words) else np.zeros(len(found), dtype=np.int64)
            hit = words[at] == found if len(words) else np.zeros(len(found), dtype=bool)
            known = np.bincount(rows[hit], minlength=size)
            base = np.bincount(rows[hit], np.log10(seen[at[hit]] + 0.5), minlength=size) if len(words) else np.zeros(size)
            costs = model.log_probabilities(texts, terms.places)
            scores = np.bincount(terms.phrase_rows, costs, minlength=size)
            columns = [pa.array(c) for c in (np.bincount(rows, minlength=size) + 1, known, base, scores)]
            columns.append(text_terms(found[~hit], rows[~hit], terms.phrases, terms.phrase_rows, costs, size))
            names = ["n_tokens", "n_known", "base", "score", "terms"]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("learned"), *columns], names=["doc_id", "learned", *names])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", "learned", "text").mapInArrow(score, f"doc_id {kind}, learned boolean, {SCORES}")
    scored = written(scored.withColumn("row_id", F.monotonically_increasing_id()), "text-scores")
    # The counts of rarer words and of phrases meet their texts in a join.
    terms = scored.select("row_id", "learned", F.inline("terms")).join(counts.hint("merge"), ["term", "is_phrase"], "left")
    others = F.coalesce("n", F.lit(0)) - F.when(F.col("learned"), F.col("own")).otherwise(0)
    gain = F.ln(others / F.lit(float(max(1, n_phrases)))) - F.col("cost")  # null where no other text has the phrase

    def mixed(share: float) -> Column:
        """What a phrase gains in log probability when its count has this share in the prediction."""
        if not share:
            return F.lit(0.0)
        bytewise, counted = F.lit(math.log(1 - share)), gain + math.log(share)
        return F.when(others > 0, F.greatest(bytewise, counted) + F.log1p(F.exp(-F.abs(bytewise - counted)))).otherwise(bytewise)

    is_word = ~F.col("is_phrase")
    met = terms.groupBy("row_id").agg(
        F.sum(F.when(is_word, F.log10(F.coalesce("n", F.lit(0)) + 0.5))).alias("more"),
        F.count(F.when(is_word, F.col("n"))).alias("found"),
        F.array(*[F.sum(F.when(F.col("is_phrase"), mixed(s)).otherwise(0.0)) for s in SHARES]).alias("gains"),
    )
    best = F.array_max("gains")
    weights = F.aggregate("gains", F.lit(0.0), lambda total, g: total + F.exp(g - best))
    share = float(np.log10(total + 0.5 * (distinct + 1)))
    end = float(np.log10(ends + 0.5))
    return scored.join(met, "row_id").select(
        "doc_id",
        "learned",
        "n_tokens",
        (F.col("n_known") + F.col("found") + int(ends > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more", F.lit(0.0)) + end - F.col("n_tokens") * share).alias("base_score"),
        ((F.col("score") + best + F.ln(weights / len(SHARES))) / math.log(10)).alias("score"),
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every document by models that never saw the held-out fifth."""
    docs = documents(spark, tables_dir).select("doc_id", "text", (~held_out(1)).alias("learned"))
    return score_texts(docs).select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
