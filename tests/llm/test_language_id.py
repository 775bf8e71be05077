"""Language identification on invented languages."""

import random

import pytest
from helpers import documents
from pyspark.sql import functions as F

from caselens.llm.language_id import document_languages, identify_languages, learned_model


def invented_text(rng, lang, words):
    syllables = {"aa": "ka to mi ré", "bb": "sch und ver ung", "cc": "ing the sh ea"}[lang].split()
    return " ".join("".join(rng.choice(syllables) for _ in range(rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(1)
    rows = [(i, invented_text(rng, lang := "aabbcc"[i % 3 * 2 :][:2], rng.randint(5, 200)), lang, None) for i in range(600)]
    rows += [(1000, None, "aa", None), (1001, "", "bb", None), (1002, "12 %% 3", "cc", None), (None, "schung und verung", None, None)]
    rows += [(1003, invented_text(rng, "aa", 200_000), None, None)] * 2
    return documents(spark, rows, tmp_path_factory.mktemp("languages"))


def test_held_out_texts_get_their_language(spark, folder):
    rows = {r.doc_id: r for r in document_languages(spark, folder).collect()}
    assert len(rows) == 605
    tested = [r for r in rows.values() if r.held_out and r.doc_id < 600]
    assert len(tested) > 80
    assert sum(r.lang_pred == "aabbcc"[r.doc_id % 3 * 2 :][:2] for r in tested) >= 0.97 * len(tested)
    assert all(0 <= r.score <= 1 for r in rows.values())
    assert sum(r.accepted for r in rows.values() if r.doc_id is not None and r.doc_id < 600) >= 595
    assert [(rows[i].lang_pred, rows[i].score, rows[i].accepted) for i in (1000, 1001, 1002)] == [("und", 0.0, False)] * 3
    assert rows[None].lang_pred == "bb" and rows[1003].lang_pred == "aa"


def test_clashing_columns_unlabelled_and_empty_tables(spark, folder, tmp_path):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(20)
    clash = docs.withColumns({"score": F.lit("old"), "lang_pred": F.lit(3), "other": F.lit(1)})
    unlabelled = learned_model(docs.withColumn("lang", F.lit(None).cast("string")))
    out = identify_languages(clash, unlabelled)
    assert {r.lang_pred for r in out.collect()} == {"und"} and "other" in out.columns
    assert document_languages(spark, documents(spark, [], tmp_path)).count() == 0

