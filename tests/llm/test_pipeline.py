"""The stages from raw documents to packed sequences, on documents that are made up for the test."""

import collections
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, id bigint, row string, score double, kept string"
PASSAGE = " ".join(f"shared{k}" for k in range(60))


def prose(rng, n=40):
    return " ".join(rng.choice(["river", "stone", "cloud", "lamp", "door"]) + str(rng.randrange(5000)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """By id: 0-199 clean, 200-299 toxic (a made-up word marks them), then copies, near copies, a shared passage, odd rows."""
    rng = random.Random(8)
    found = {k: prose(rng) for k in range(200)}
    found |= {k: prose(rng) + " vileword vileword" for k in range(200, 300)}
    found |= {300: found[5], 301: found[5].upper(), 302: found[6].replace(" ", "  "), 303: f"{prose(rng)} {PASSAGE}", 304: f"{PASSAGE} {prose(rng)}"}
    return found | {305: None, 306: "", 307: "word " * 30_000}


@pytest.fixture(scope="module")
def tables(spark, texts, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    row = lambda k, text: (k, text, "en", None if k is None or k % 3 else "web", None if text is None else len(text), 1, "r", 0.5, "k")
    rows = [row(k, text) for k, text in texts.items()] + [row(7, texts[7]), row(None, prose(random.Random(9)))]
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.parquet(f"{folder}/documents.parquet")
    labels = [(k, 1, int(k >= 200)) for k in range(300) if k % 4]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture(scope="module")
def docs(spark, tables):
    return spark.read.parquet(f"{tables}/documents.parquet")


def ids(found):
    return collections.Counter(r.doc_id for r in found.select("doc_id").collect())


def test_toxic_documents_go_and_clean_ones_stay(spark, docs, tables, texts):
    left = pipeline.drop_toxic(spark, docs, tables)
    assert left.columns == docs.columns
    assert ids(left) == ids(docs.where("doc_id is null or doc_id not between 200 and 299"))


def test_one_document_of_each_text_stays(spark, docs, tables):
    left = pipeline.drop_copies(spark, docs, tables)
    assert left.columns == docs.columns
    gone = ids(docs) - ids(left)
    assert gone == {5: 1, 300: 1, 305: 1, 7: 1}


def test_one_document_of_each_near_copy_stays(spark, docs, tables):
    left = pipeline.drop_near_copies(spark, docs, tables)
    assert left.columns == docs.columns
    assert ids(docs) - ids(left) == {300: 1, 301: 1, 302: 1, 306: 1}


def test_later_copies_of_passages_are_cut(spark, docs, tables, texts):
    cut = {r.doc_id: r for r in pipeline.cut_passages(spark, docs.where("doc_id >= 303"), tables).collect()}
    assert cut[304].text == texts[304][len(PASSAGE) + 1 :] and cut[304].n_chars == len(cut[304].text)
    assert all(cut[k].text == texts[k] for k in (303, 305, 306, 307))


@pytest.mark.parametrize("stage", [stage for name, stage in pipeline.STAGES if name != "toxicity"])
def test_stages_take_empty_tables(spark, docs, tables, stage):
    assert stage(spark, docs.limit(0), tables).count() == 0


def test_all_stages_pack_what_is_left(spark, tables):
    packed = pipeline.run(spark, tables)
    left = set(packed.select("doc_id").distinct().toPandas().doc_id.dropna().astype(int))
    assert left == {*range(200), 301, 303, 304, 306, 307} - {5}
    assert packed.groupBy("sequence").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0
