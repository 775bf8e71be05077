"""Reply trees of made-up messages, against plain recursion, and exact round trips."""

import hashlib
import random

from pyspark.sql import functions as F

from caselens.llm import chat_formatting
from caselens.llm.chat_formatting import conversation_digests, format_conversations, threads, turns_of, unescape

MESSAGES = "id long, parent long, role string, text string, score double"

# Made-up texts with the template's own marks, escapes and odd characters.
ODD = ["<turn>user<text>hi</turn>\n", "\\", "a\\<b", "\\### Assistant: </turn> ok", "", None, "𝒳\n\n", "<text>\\\\", "x" * 200_000]


def plain_branches(rows, best):
    """The messages of each tree's best branches, for rows of (id, parent, role, text, score)."""
    by_id = {r[0]: r for r in rows}
    answered = {r[1] for r in rows}
    found = {}
    for end in by_id.keys() - answered:
        path, at = [], end
        while at in by_id and at not in path:
            path.append(at)
            at = by_id[at][1]
        if at not in path:
            mean = sum(by_id[i][4] or 0 for i in path) / len(path)
            found.setdefault(path[-1], []).append((-mean, end, path[::-1]))
    return sorted(path for ends in found.values() for _, _, path in sorted(ends)[:best])


def test_branches_equal_plain_recursion_and_texts_come_back(spark, monkeypatch):
    monkeypatch.setattr(chat_formatting, "PART_TURNS", 7)
    draw = random.Random(5)
    rows = [(i, draw.choice([None, i - 1, i - 1, i - 1, draw.randrange(i)]) if i else None, draw.choice(["user", "assistant", "<a>\\", None]),
             draw.choice(ODD[:-1]), draw.choice([None, 0.0, 0.25, 0.5, 2.0])) for i in range(300)]
    rows += [(1000 + i, 999 + i if i else None, "assistant", f"t{i}", 1.0) for i in range(90)]  # one long thread
    rows += [(2000, 2001, "user", "circle", 1.0), (2001, 2000, "user", "circle", 1.0), (2002, 2001, "user", "below it", 1.0)]
    rows += [(3000, 12345, "user", "its parent is missing", None), (3001, 3000, "assistant", ODD[-1], None)]
    by_id = {r[0]: r for r in rows}
    for best in (1, 3):
        formatted = format_conversations(spark.createDataFrame(rows, MESSAGES).withColumn("path", F.lit("clash")), best).collect()
        paths = {}
        for r in sorted(formatted, key=lambda r: r.part):
            told, learned = paths.setdefault(r.path, ([], []))
            told += turns_of(r.text)
            learned += [unescape(r.text[s.start : s.stop]) for s in r.loss]
        expected = plain_branches(rows, best)
        assert len(paths) == len(expected) > 40
        for path in expected:
            assert paths[path[-1]][0] == [(by_id[i][2] or "", by_id[i][3] or "") for i in path]
            assert paths[path[-1]][1] == [by_id[i][3] or "" for i in path if by_id[i][2] == "assistant"]


def test_conversations_by_turn_and_their_digests(spark, monkeypatch):
    monkeypatch.setattr(chat_formatting, "PART_TURNS", 4)
    rows = [(c, t, "assistant" if t % 2 else "user", ODD[(c + t) % len(ODD)]) for c in range(9) for t in range(c + 1)]
    rows += [(None, 0, "user", "no id"), (None, 1, "assistant", "b"), (20, None, "assistant", "last"), (20, 5, None, "same"), (20, 5, None, "same")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    found = {r.path.conv_id: r for r in conversation_digests(format_conversations(threads(df))).collect()}
    assert set(found) == {r[0] for r in rows}
    for conv_id, got in found.items():
        turns = sorted((r for r in rows if r[0] == conv_id), key=lambda r: (r[1] is None, r[1] or 0))
        said = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in turns)
        learned = "".join(text or "" for _, _, role, text in turns if role == "assistant")
        assert (got.n_turns, got.turns_sha256) == (len(turns), hashlib.sha256(said.encode()).hexdigest())
        assert (got.loss_chars, got.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
        assert got.formatted_chars > len(said)
    assert conversation_digests(format_conversations(threads(df.where("false")))).count() == 0
