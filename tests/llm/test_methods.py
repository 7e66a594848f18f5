"""Parts of the corpus operators against brute force.  All texts are made up for the tests."""

import random
from itertools import product

import numpy as np
import pytest

from tripcast.llm import decontaminate, line_repeats, quality, word_repeats


def test_marginals_are_sums_over_all_labellings():
    rng = np.random.default_rng(4)
    for _ in range(20):
        lines = np.sort(rng.integers(1, 6, 4))[::-1]
        score, follow = rng.normal(size=(4, lines[0])) * 2, rng.normal(size=(2, 2))
        good, pair = quality.marginals(score, follow, lines)
        for chain, n in enumerate(lines):
            weight = {labels: np.exp(sum(score[chain, t] for t in range(n) if labels[t]) + sum(follow[a, b] for a, b in zip(labels, labels[1:])))
                      for labels in product((0, 1), repeat=int(n))}
            total = sum(weight.values())
            for t in range(n):
                assert good[chain, t] == pytest.approx(sum(w for labels, w in weight.items() if labels[t]) / total)
            for t, a, b in product(range(n - 1), (0, 1), (0, 1)):
                assert pair[chain, t, a, b] == pytest.approx(sum(w for labels, w in weight.items() if labels[t:t + 2] == (a, b)) / total)


def aligned(item, text):
    """The best local alignment, cell by cell."""
    table = [[0] * (len(text) + 1) for _ in range(len(item) + 1)]
    for i, a in enumerate(item, 1):
        for j, b in enumerate(text, 1):
            table[i][j] = max(0, table[i - 1][j - 1] + (1 if a == b else -1), table[i - 1][j] - 1, table[i][j - 1] - 1)
    return max(map(max, table))


@pytest.mark.parametrize("seed", range(3))
def test_leaks_are_all_passages_that_align(spark, seed):
    rng = random.Random(seed)
    words = [f"w{k}" for k in range(300)]
    items = [rng.sample(words, rng.choice([4, 8, 20, 30])) for _ in range(12)]
    texts = []
    for k in range(60):
        copy = list(rng.choice(items))
        for _ in range(rng.choice([0, 1, 3, 6])):  # replace, drop or add a word
            at = rng.randrange(len(copy))
            copy[at:at + rng.choice([0, 1, 1])] = rng.sample(words, rng.choice([0, 1, 1]))
            copy = copy or ["w1"]
        texts.append([*rng.choices(words, k=rng.randint(0, 40)), *copy, *rng.choices(words, k=rng.randint(0, 40))])

    def grams(row):
        return {tuple(row[i:i + 5]) for i in range(len(row) - 4)}

    want = {(i, j): aligned(item, text) / len(item) for i, text in enumerate(texts) for j, item in enumerate(items) if grams(item) & grams(text)}
    docs = spark.createDataFrame([(i, " ".join(t).upper() + ".") for i, t in enumerate(texts)], "doc_id long, text string")
    bench = spark.createDataFrame([(j, ", ".join(t)) for j, t in enumerate(items)], "item_id long, text string")
    got = {(r.id, r.item): r.score for r in decontaminate.find_leaks(docs, bench).collect()}
    assert got == pytest.approx({k: v for k, v in want.items() if v >= decontaminate.MIN_SCORE}) and len(got) > 20


def within_one_word(a, b):
    return a == b or any(a[:k] + a[k + 1:] in (b, b[:k] + b[k + 1:]) for k in range(len(a))) or any(b[:k] + b[k + 1:] == a for k in range(len(b)))


@pytest.mark.parametrize("seed", range(3))
def test_lines_within_one_word_of_an_earlier_one_go(spark, seed):
    rng = random.Random(seed)
    lines = [[rng.choice("abcdefgh") * 3 for _ in range(rng.randint(5, 9))] for _ in range(25)]
    docs = []
    for _ in range(40):
        chosen = [list(rng.choice(lines)) for _ in range(3)]
        for line in chosen:
            if rng.random() < 0.5:
                at = rng.randrange(len(line))
                line[at:at + rng.choice([0, 1])] = [rng.choice("xyz") * 2] * rng.choice([0, 1])
        docs.append(chosen)
    earlier, want = [], []
    for doc in docs:
        kept = []
        for line in doc:
            if len(line) < 5 and line not in earlier or not any(within_one_word(line, e) for e in earlier):
                kept.append(line)
            earlier.append(line)
        want.append("\n".join(" ".join(line) for line in kept))
    rows = spark.createDataFrame([(i, "\n".join(" ".join(line) for line in d)) for i, d in enumerate(docs)], "doc_id long, text string")
    got = [r.text for r in line_repeats.remove_repeated_lines(rows).orderBy("doc_id").collect()]
    assert got == want


def test_equal_hashes_of_different_passages(spark):
    """The hashes of these two long patterns of two words are equal; only their texts tell them apart."""
    odd = [bin(k).count("1") % 2 for k in range(2048)]
    one, other = (" ".join(pair[k] for k in odd) for pair in (("yes", "no"), ("no", "yes")))
    sums = [word_repeats.Words(np.frombuffer(t.encode(), np.uint8)).sums() for t in (one, other)]
    whole = np.array([0]), np.array([2048])
    assert sums[0].between(*whole) == sums[1].between(*whole)
    texts = [one, other, f"so {one}", other.replace(" ", "\n"), "yes no", f"{one} , {other} , {one}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = word_repeats.remove_repeated_words(docs, window=2048, gram=2048).orderBy("id").collect()
    assert [r.kept for r in got] == [one, other, "so", "", "yes no", ", ,"]
