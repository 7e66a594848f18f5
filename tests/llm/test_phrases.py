"""Collocations against a count of every phrase.  All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from tripcast.llm import phrases

SCHEMA = "doc_id long, text string, lang string, w1 string, f int"  # the last two only clash


def counted(rows, min_count, best, absorbed=80):
    """Every phrase of every text, and the same rules applied in plain Python."""
    f, n = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for k in range(1, 5):
                f[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, count in f.items():
        found = {p: a for p, a in count.items() if len(p) > 1 and a >= min_count}
        rows = []
        for p, a in found.items():
            if any(100 * b >= absorbed * a and len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))
                   for q, b in found.items()):
                continue
            cuts = [(2_000_000 * a // (count[p[:k]] + count[p[k:]]), k, count[p[:k]], count[p[k:]]) for k in range(1, len(p))]
            score, _, left, right = min(cuts)
            rows.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i, p.decode(), -a, left, right, n[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(rows)[:best], 1)]
    return sorted(out)


def texts(seed):
    rng = random.Random(seed)
    words = ["The", "the", "of", "é", "É", "new", "york", "a-b", "x1", "日本", *(f"rare{i}" for i in range(40))]
    odd = [(0, None, "en"), (1, "", None), (2, " \t \n,,", "en"), (3, "New  York\tnew york. New, york", None),
           (4, "New York " * 400, "en"), (5, "same same same same same same", "und")]
    made = [(i, rng.choice([" ", "  "]).join(
        rng.choices(words, weights=[9] * 10 + [1] * 40, k=rng.randint(1, 60))) + rng.choice(["", ".", "\r\n"]),
        rng.choice(["en", "en", "de", None])) for i in range(10, 130)]
    rows = odd + made + [made[0], made[0]]
    return [(*r, "taken", 1) for r in rows]


@pytest.mark.parametrize("seed", range(3))
def test_collocations(spark, seed):
    rows, least = texts(seed), 4
    got = phrases.collocations(spark.createDataFrame(rows, SCHEMA).repartition(3), min_count=least, best=50)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    want = counted(rows, least, 50)
    assert len(want) > 60 and sorted(map(tuple, got.collect())) == want


def test_a_small_field_changes_no_result(spark, monkeypatch):
    monkeypatch.setattr(phrases, "FIELD_BITS", 6)  # so small that most rare grams look frequent
    rows = texts(5)
    got = phrases.collocations(spark.createDataFrame(rows, SCHEMA), min_count=5, best=30)
    assert sorted(map(tuple, got.collect())) == counted(rows, 5, 30)


def test_long_texts_are_read_in_parts(monkeypatch):
    rows = texts(1)
    batch = pa.RecordBatch.from_arrays([pa.array([r[2] or "und" for r in rows]), pa.array([r[1] for r in rows])], names=["lang", "text"])

    def read():
        parts = list(phrases.word_batches(iter([batch])))
        return len(parts), [(names[lang], words.known[code].as_py(), bool(more)) for names, words in parts
                            for code, lang, more in zip(words.code, words.language, words.followed)]

    whole = read()
    monkeypatch.setattr(phrases, "PART_BYTES", 100)
    parts = read()
    assert whole[0] == 1 and parts[0] > 20 and parts[1] == whole[1]


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
