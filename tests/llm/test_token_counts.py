"""Token counts against the public tokenizer library, on invented and random texts."""

import os
import random

from helpers import documents
from tokenizers import Tokenizer

from caselens.llm.token_counts import VOCABULARY_FILE, document_tokens

PARTS = ["the", " ", "  ", "\n", "\t", "'", "'s", "'ll", "'re", "don't", "''ve", "É", "über", "日本", " ", " ", "12", "٣", "...", "-->"]
PARTS += ["<|endoftext|>", "<|endof", "text|>", "International", "aaaaaaaa", "🙂", "\r\n", "x1y2", "_", "²", "\x1c", "é"]


def test_counts_equal_the_library(spark, tmp_path):
    rng = random.Random(8)
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 40))) for _ in range(3000)]
    texts += ["".join(chr(rng.choice([rng.randint(1, 126), rng.randint(161, 0x2FF)])) for _ in range(60)) for _ in range(500)]
    texts += [None, "", "ab" * 20_000, " " * 3000, "word " * 50_000, "=" * 1000, "'s", "it's", "x<|endoftext|>"]
    folder = documents(spark, [(i, t, None, None) for i, t in enumerate(texts)], tmp_path)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    expected = [len(e.ids) for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    result = {r.doc_id: r for r in document_tokens(spark, folder).collect()}
    wrong = [(texts[i], n, result[i].n_tokens) for i, n in enumerate(expected) if result[i].n_tokens != n]
    assert not wrong, wrong[:5]
    assert all(r.n_bytes == len((texts[i] or "").encode()) and r.over_limit == (expected[i] > 512) for i, r in result.items())


def test_empty_table(spark, tmp_path):
    assert document_tokens(spark, documents(spark, [], tmp_path)).count() == 0
