"""The stages of the corpus pipeline, one by one and together.  All texts are made up for the tests."""

import os
import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tripcast.session import shared_dir

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b for a in ("st", "r", "cl", "gr", "m", "p", "tr", "sh") for b in ("one", "ain", "oud", "ass", "ill", "ear", "ide", "ore")]
ITEM = "which of these seven rivers runs through more than four capital cities of the old continent today"


def table(spark, texts):
    rows = [(i, t, "en", None, None if t is None else len(t)) for i, t in texts.items()]
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


def kept(docs):
    return {r.doc_id: r.text for r in docs.collect()}


@pytest.fixture(scope="module")
def prose():
    rng = random.Random(6)
    return ["\n".join(" ".join(rng.choices(WORDS, k=12)).capitalize() + "." for _ in range(4)) for _ in range(80)]


@pytest.fixture(scope="module")
def folder(spark, prose, tmp_path_factory):
    """Sound texts with even ids and junk with odd ones, then a repeated line, a copy in one line and a leak."""
    path = str(tmp_path_factory.mktemp("corpus"))
    texts = {2 * k: t for k, t in enumerate(prose[:70])} | {2 * k + 1: t.upper().replace(" ", "$$ ") for k, t in enumerate(prose[:70])}
    labels = [(i, int(i % 2 == 0), 0) for i in texts]
    texts |= {200: f"{prose[70]}\n{prose[0].splitlines()[2]}", 202: prose[71], 204: prose[71].replace("\n", " "),
              206: f"{prose[72]}\n{ITEM.capitalize()}?\n{prose[73]}"}
    table(spark, texts).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_junk_goes_and_sound_texts_stay(spark, folder, prose):
    docs = table(spark, {1: prose[75], 2: prose[76].upper().replace(" ", "$$ "), 3: prose[77]})
    found = corpus_pipeline.keep_good_texts(spark, docs, folder)
    assert found.columns == docs.columns and kept(found) == {1: prose[75], 3: prose[77]}


def test_lines_of_earlier_texts_go(spark, folder, prose):
    again = prose[1].splitlines()[1]
    docs = table(spark, {1: prose[1], 2: f"{prose[2]}\n{again}", 3: None, 4: ""})
    found = corpus_pipeline.drop_repeated_lines(spark, docs, folder)
    assert found.columns == docs.columns and kept(found) == {1: prose[1], 2: prose[2], 3: None, 4: ""}
    assert {r.doc_id: r.n_chars for r in found.collect()} == {1: len(prose[1]), 2: len(prose[2]), 3: None, 4: 0}


def test_one_of_each_group_of_near_copies_stays(spark, folder, prose):
    docs = table(spark, {5: prose[3], 1: prose[3].upper(), 7: prose[3].replace(" ", "  "), 8: prose[4]})
    found = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    assert found.columns == docs.columns and kept(found) == {1: prose[3].upper(), 8: prose[4]}


def test_texts_with_benchmark_passages_go(spark, folder, prose):
    docs = table(spark, {1: f"{prose[5]} {ITEM} {prose[6]}", 2: prose[5], 3: ITEM.replace("seven", "many"), 4: None})
    found = corpus_pipeline.drop_benchmark_leaks(spark, docs, folder)
    assert found.columns == docs.columns and kept(found) == {2: prose[5], 4: None}


def test_tokens_are_those_of_the_vocabulary(spark, folder, prose):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = corpus_pipeline.encode_tokens(spark, table(spark, {1: prose[7], 2: None}), folder).collect()
    assert {r.doc_id: list(r.ids) for r in found} == {1: library.encode(prose[7], add_special_tokens=False).ids, 2: []}


def test_all_stages_together(spark, folder, prose):
    before = set(os.listdir(shared_dir(spark)))
    found = corpus_pipeline.run(spark, folder)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = {r.doc_id: library.decode(list(r.ids)) for r in found.collect()}
    assert texts == {2 * k: t for k, t in enumerate(prose[:70])} | {200: prose[70], 202: prose[71]}
    assert len(set(os.listdir(shared_dir(spark))) - before) == len(corpus_pipeline.STAGES)
