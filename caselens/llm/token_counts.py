"""Token counts of texts under a byte-level BPE vocabulary, by a compiled transducer.

The last token of a BPE encoding is settled by the bytes before it alone, and two
tokens may stand side by side exactly if merging their joined bytes gives them
back. So reading a piece of text byte by byte needs only a small state: for each
start from which a token could still go on, the token that ends there and the
number of tokens so far. Each transition carries the change in that number.
Transitions are compiled when a text first needs them.

A block of texts is cut into chunks that are read side by side. Each chunk maps the
state before it to a state after it and a count. A chunk in which a piece starts
forgets the state before, so joining the maps settles almost all chunks at once.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from caselens.llm.arrays import blocks, text_bytes
from caselens.llm.storage import documents

VOCABULARY_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
CHUNK = 256  # bytes read one after another; chunks are read side by side
MOST_STATES = 250_000  # beyond these, compiling starts afresh, to bound memory
LETTER, NUMBER, OTHER, BLANK, SPACE, END = range(6)


def byte_letters() -> dict[str, int]:
    """The printable characters that byte-level vocabularies write for bytes."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Tokens as bytes, the order of the merges, and the special strings of a tokenizer file."""

    def __init__(self, path: str):
        self.path = path
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        letters = byte_letters()
        spell = lambda token: bytes(letters[c] for c in token)
        self.special = [t["content"] for t in content["added_tokens"]]
        merges = [m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"]]
        self.ranks = {(spell(a), spell(b)): rank for rank, (a, b) in enumerate(merges)}
        self.tokens = {bytes([b]) for b in range(256)} | {a + b for a, b in self.ranks}
        self.starts = {t[:n] for t in self.tokens for n in range(len(t))}

    def merged(self, data: bytes) -> list[bytes]:
        """Tokens of a short byte string: the earliest merge first, from the left."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(pair, len(self.ranks)), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts


class Transducer:
    """States and transitions, compiled on demand.

    A state lists (prefix, last token before it, tokens before it relative to
    now) for every start from which a token may go on; state 0 begins a piece.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.states = [((b"", b"", 0),)]
        self.numbers = {self.states[0]: 0}
        self.apart: dict[tuple[bytes, bytes], bool] = {}
        self.used = 0
        self.resize(1 << 18)

    def resize(self, size: int) -> None:
        """Keep the transitions in a hash table of ``size`` slots, by state * 256 + byte."""
        old = (self.keys, self.targets, self.changes) if self.used else None
        self.keys, self.targets = np.full(size, -1, dtype=np.int64), np.zeros(size, dtype=np.int32)
        self.changes = np.zeros(size, dtype=np.int8)
        if old:
            held = np.flatnonzero(old[0] >= 0)
            for key, target, change in zip(*(column[held].tolist() for column in old)):
                self.place(key, target, change)

    def first_slot(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(65 - len(self.keys).bit_length())).astype(np.int64)

    def place(self, key: int, target: int, change: int) -> None:
        slot = (key * 0x9E3779B97F4A7C15 & (1 << 64) - 1) >> (65 - len(self.keys).bit_length())
        while self.keys[slot] >= 0:
            slot = (slot + 1) % len(self.keys)
        self.keys[slot], self.targets[slot], self.changes[slot] = key, target, change

    def step(self, states: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Next states and changes in the number of tokens, compiling what is missing."""
        keys = states.astype(np.int64) * 256 + data
        while True:
            slots = self.first_slot(keys)
            missing, todo = [], np.flatnonzero(self.keys[slots] != keys)
            while len(todo):
                absent = self.keys[slots[todo]] < 0
                missing.append(keys[todo[absent]])
                todo = todo[~absent]
                slots[todo] = (slots[todo] + 1) % len(self.keys)
                todo = todo[self.keys[slots[todo]] != keys[todo]]
            new = np.unique(np.concatenate(missing)) if missing else []
            if not len(new):
                return self.targets[slots], self.changes[slots]
            while 2 * (self.used + len(new)) > len(self.keys):
                self.resize(2 * len(self.keys))
            for key in new.tolist():
                self.place(key, *self.compile(key >> 8, key & 255))
            self.used += len(new)

    def stay_apart(self, left: bytes, right: bytes) -> bool:
        if (left, right) not in self.apart:
            self.apart[left, right] = not left or self.vocabulary.merged(left + right) == [left, right]
        return self.apart[left, right]

    def compile(self, state: int, byte: int) -> tuple[int, int]:
        """The next state, and the change in the number of tokens."""
        grown = [(prefix + bytes([byte]), last, count) for prefix, last, count in self.states[state]]
        token, count = next((p, c + 1) for p, last, c in grown if p in self.vocabulary.tokens and self.stay_apart(last, p))
        going = tuple((p, last, c - count) for p, last, c in grown if p in self.vocabulary.starts) + ((b"", token, 0),)
        if going not in self.numbers:
            self.numbers[going] = len(self.states)
            self.states.append(going)
        return self.numbers[going], count

    def changes_of(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Change in the number of tokens at every byte; pieces begin where ``starts`` is true."""
        size = -(-len(data) // CHUNK)
        lanes, begins = np.zeros(size * CHUNK, dtype=np.uint8), np.ones(size * CHUNK, dtype=bool)
        lanes[: len(data)], begins[: len(data)] = data, starts
        lanes, begins = lanes.reshape(size, CHUNK), begins.reshape(size, CHUNK)
        changes = np.zeros((CHUNK, size), dtype=np.int8)
        known = begins.any(axis=1)
        head = np.where(known, begins.argmax(axis=1), CHUNK)
        after = np.zeros(size, dtype=np.int32)

        def read(chunks: np.ndarray, states: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            for place in range(int(low.min(initial=CHUNK)), int(high.max(initial=0))):
                now = np.flatnonzero((low <= place) & (place < high))
                entry = np.where(begins[chunks[now], place], 0, states[now])
                states[now], changes[place, chunks[now]] = self.step(entry, lanes[chunks[now], place])
            return states

        # From the first piece that starts in a chunk, the state before it does not matter.
        settled = np.flatnonzero(known)
        after[settled] = read(settled, after[settled], head[settled], np.full(len(settled), CHUNK))
        # What comes before it continues from the chunk before, once that one is settled.
        waiting = np.flatnonzero(head > 0)
        while len(waiting):
            ready = waiting[known[waiting - 1]]
            states = read(ready, after[ready - 1], np.zeros(len(ready), dtype=np.int64), head[ready])
            passed = head[ready] == CHUNK
            after[ready[passed]] = states[passed]
            known[ready] = True
            waiting = np.setdiff1d(waiting, ready)
        return changes.T.reshape(-1)[: len(data)]


@cache
def character_classes() -> np.ndarray:
    """Class of every code point: letter, number, blank, other white space, or other."""
    initials = {"L": LETTER, "N": NUMBER}
    classes = np.array([initials.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], dtype=np.uint8)
    # White space in Unicode, apart from the blank.
    classes[[*range(0x09, 0x0E), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = SPACE
    classes[0x20] = BLANK
    return classes


def piece_starts(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where the pieces start that are encoded one by one; ``first`` marks the start of each text.

    Pieces are runs of letters, of numbers or of other characters, each with a
    blank before it; white space, but for that blank; and the endings 's 't 're
    've 'm 'll 'd.
    """
    own = character_classes()[codes]
    before, after = np.roll(own, 1), np.roll(own, -1)
    before[first] = END
    after[np.roll(first, -1)] = END
    white = (own == BLANK) | (own == SPACE)
    white_before = (before == BLANK) | (before == SPACE)
    starts = first | np.where(white, ~white_before | (after < BLANK), (before != own) & (before != BLANK))
    quotes = np.flatnonzero(starts & (codes == ord("'")))
    padded, ends = np.append(codes, [0, 0]), np.append(first, [True, True, True])
    one, two = padded[quotes + 1], padded[quotes + 2]
    short = np.isin(one, [ord(c) for c in "sdmt"]) & ~ends[quotes + 1]
    pair = one.astype(np.int64) << 32 | two
    long = np.isin(pair, [ord(a) << 32 | ord(b) for a, b in ("ll", "ve", "re")]) & ~ends[quotes + 1] & ~ends[quotes + 2]
    starts[quotes[short | long] + 1] = False
    next_ = np.concatenate([quotes[short] + 2, quotes[long] + 3])
    starts[next_[next_ < len(starts)]] = True
    return starts


def token_numbers(column: pa.Array, transducer: Transducer) -> np.ndarray:
    """Number of tokens of each text; special strings count as one token wherever they stand."""
    data, offsets = text_bytes(column)
    totals = np.zeros(len(data) + 1, dtype=np.int64)
    if len(data):
        text = data.tobytes()
        places = np.flatnonzero((data & 0xC0) != 0x80)
        first = np.zeros(len(data) + 1, dtype=bool)
        first[offsets[:-1]] = True
        whole = []
        for special in map(str.encode, transducer.vocabulary.special):
            at = text.find(special)
            while at >= 0:
                end = at + len(special)
                if not first[at + 1 : end].any():
                    first[[at, end]] = True
                    whole.append((at, end))
                at = text.find(special, end)
        starts = np.zeros(len(data), dtype=bool)
        codes = np.frombuffer(text.decode().encode("utf-32-le"), dtype=np.uint32)
        starts[places] = piece_starts(codes, first[places])
        changes = transducer.changes_of(data, starts)
        for at, end in whole:
            changes[at:end] = 0
            changes[at] = 1
        np.cumsum(changes, out=totals[1:])
    return totals[offsets[1:]] - totals[offsets[:-1]]


COMPILED: dict[str, Transducer] = {}


def compiled(vocabulary: Vocabulary) -> Transducer:
    """This process's transducer for a vocabulary, kept from task to task."""
    kept = COMPILED.get(vocabulary.path)
    if kept is None or len(kept.states) > MOST_STATES:
        kept = COMPILED[vocabulary.path] = Transducer(vocabulary)
    return kept


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_tokens`` to rows with a ``text``; a null or empty text has none.

    A column of that name is replaced. The vocabulary is a file of fixed size and
    is sent to every executor.
    """
    docs = docs.drop("n_tokens")
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            numbers = token_numbers(batch.column("text"), compiled(shared.value))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(numbers)], names=[*batch.schema.names, "n_tokens"])

    return docs.mapInArrow(count, StructType([*docs.schema, StructField("n_tokens", LongType())]))


def document_tokens(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the token limit.

    ``tokenizers`` is the folder of the vocabulary file, by default the one that
    the environment variable TOKENIZER_DIR names.
    """
    vocabulary = Vocabulary(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    counted = count_tokens(documents(spark, tables_dir).select("doc_id", "text"), vocabulary)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return counted.select("doc_id", size.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
