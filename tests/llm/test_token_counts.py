"""Token counts against the tokenizers library.  All texts are made up for the tests."""

import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tripcast.llm.bpe import read_vocabulary
from tripcast.llm.token_counts import TokenCounts, count_tokens

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="needs the folder of public tokenizers")
ODD = ["", " ", "\n\n  a", "it's we'LL 's't", "<|endoftext|>", "a<|endoftext|><|endoftext|> b", "<|endoftext", "é̂漢字カナ한글🙂🏽",
       "x" * 5000, "ab " * 3000, "\x1c\x85  |", "0123456789" * 50, "\t\t\tdef f():\r\n"]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(PATH)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


def test_counts_of_a_table(spark, library):
    rng = random.Random(1)
    texts = [*ODD, *("".join(rng.choices("aeinst  .,'\n1é漢", k=rng.randint(1, 400))) for _ in range(60)), None, ODD[3]]
    rows = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int").repartition(3)
    got = count_tokens(rows, read_vocabulary(PATH))
    assert got.columns == ["doc_id", "text", "n_tokens", "n_tokens_"]  # the table's own column stays
    assert {r.doc_id: r.n_tokens_ for r in got.collect()} == {i: library(t or "") for i, t in enumerate(texts)}
    assert count_tokens(rows.limit(0), read_vocabulary(PATH)).count() == 0


def test_any_text(library):
    counts = TokenCounts(read_vocabulary(PATH))

    @settings(max_examples=300, deadline=None)
    @given(st.text(st.characters(exclude_categories=["Cs"]), max_size=60))
    def check(text):
        assert counts.of_text(text) == library(text)

    check()


def test_long_texts_and_a_full_memory(library, monkeypatch):
    monkeypatch.setattr("tripcast.llm.token_counts.LONG_TEXT", 50)
    monkeypatch.setattr("tripcast.llm.token_counts.REMEMBERED_PIECES", 5)
    counts = TokenCounts(read_vocabulary(PATH))
    text = "Each of these words fills the small memory anew, <|endoftext|> and again. " * 5
    assert counts.of_text(text) == library(text) and len(counts) <= 5


def test_other_kinds_of_vocabulary_are_refused():
    with pytest.raises(ValueError):
        TokenCounts({"model": {"type": "WordPiece", "vocab": {}, "merges": []}})
