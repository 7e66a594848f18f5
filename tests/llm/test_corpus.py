"""Corpus operators against brute force, over small tables with odd rows.

All texts here are made up for the tests.
"""

import os
import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripcast.llm import (
    bpe,
    byte_repeats,
    components,
    decontaminate,
    golay,
    line_repeats,
    main_text,
    mtree,
    quality,
    quotations,
    simhash,
    suffixes,
    word_repeats,
)

SCHEMA = "doc_id long, text string, id string, path string, known int"  # the last three only clash


def table(spark, texts, first=0):
    rows = [(i, t, "x", None, 1) for i, t in enumerate(texts, first)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def corpus(seed, docs=40, vocabulary=12, longest=60):
    """Texts with shared passages, copies, blanks, nulls and one long text."""
    rng = random.Random(seed)
    words = [f"w{k}" if k % 3 else f"é{k}" for k in range(vocabulary)]
    texts = []
    for _ in range(docs):
        own = rng.choices(words, k=rng.randint(0, longest))
        if texts and rng.random() < 0.5:
            other = (rng.choice(texts) or "").split(" ")
            at = rng.randrange(len(other))
            own[len(own) // 2:len(own) // 2] = other[at:at + rng.randint(1, 40)]
        texts.append(rng.choice([" ", " ", " ", "\n"]).join(own))
    return [*texts, texts[3], texts[3], None, "", "  \n ", " ".join(rng.choices(words, k=5000))]


@pytest.mark.parametrize("seed", range(3))
def test_repeated_words(spark, seed):
    texts, window = corpus(seed), 6
    first, want = {}, []
    for i, text in enumerate(texts):
        words = (text or "").split()
        gone = set()
        for s in range(len(words) - window + 1):
            if first.setdefault(tuple(words[s:s + window]), (i, s)) != (i, s):
                gone.update(range(s, s + window))
        want.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    got = word_repeats.remove_repeated_words(table(spark, texts), window=window, gram=3)
    assert sorted(map(tuple, got.collect())) == want


def check_repeated_bytes(spark, texts, window):
    data, count, want = [(t or "").encode() for t in texts], {}, []
    for text in data:
        for s in range(len(text) - window + 1):
            count[text[s:s + window]] = count.get(text[s:s + window], 0) + 1
    for i, text in enumerate(data):
        gone = np.zeros(len(text) + 1, bool)
        for s in range(len(text) - window + 1):
            if count[text[s:s + window]] > 1:
                gone[s:s + window] = True
        spans = int((gone[1:] < gone[:-1]).sum())
        want.append((i, len(text), int(gone.sum()), spans, bytes(b for b, g in zip(text, gone) if not g)))
    got = byte_repeats.remove_repeated_bytes(table(spark, texts), window=window)
    assert sorted((*r[:4], bytes(r[4])) for r in got.collect()) == want


@pytest.mark.parametrize("seed", range(3))
def test_repeated_bytes(spark, seed):
    check_repeated_bytes(spark, corpus(seed), 50)


def test_a_common_passage_does_not_crowd_one_suffix_array(spark, monkeypatch):
    settle, limit = byte_repeats._repeated_starts, 300

    def bounded(rows, cut):
        assert sum(len(before) + len(after) + 2 for *_, before, after in rows) <= 2 * limit
        return settle(rows, cut)

    monkeypatch.setattr(byte_repeats, "SYMBOLS_AT_ONCE", limit)
    monkeypatch.setattr(byte_repeats, "_repeated_starts", bounded)
    rng = random.Random(4)
    passage = "".join(rng.choices("abcdefgh", k=205))
    around = lambda: "".join(rng.choices("xy", k=30))
    texts = [around() + passage[rng.randrange(4):] + around() for _ in range(150)]
    check_repeated_bytes(spark, [*texts, texts[0], *corpus(0)], 200)


def test_suffix_array():
    rng = random.Random(5)
    for _ in range(2000):
        symbols = [rng.randint(1, rng.choice([1, 2, 4])) for _ in range(rng.randint(0, 14))] + [0]
        assert suffixes.suffix_array(symbols) == sorted(range(len(symbols)), key=lambda i: symbols[i:])
    assert suffixes.suffix_array([]) == []


def test_repeated_lines(spark):
    line = "one two three four five six seven eight nine ten eleven"
    edits = [line.replace("four", "4"), line.replace("five ", ""), line + " twelve", line.replace("one", "1").replace("ten", "10")]
    texts = [f"Title\n{line}\nshort line", f"{line}\nshort line", *edits, f"a b c d e\n\na  b c d e", None, "", "a b c d e"]
    got = {r.doc_id: (r.text, r.n_removed) for r in line_repeats.remove_repeated_lines(table(spark, texts)).collect()}
    assert got[0] == (texts[0], 0) and got[1] == ("", 2)
    assert [got[k] for k in (2, 3, 4)] == [("", 1)] * 3  # one word apart
    assert got[5] == (edits[3], 0)  # two words apart
    assert got[6] == ("a b c d e\n", 1) and got[7] == (None, 0) and got[8] == ("", 0) and got[9] == ("", 1)


def test_short_repeated_lines(spark):
    earlier = ["All rights reserved.", "版权所有", "Read", "the river runs past it", "four words of text", "one two three four five six seven eight nine"]
    later = ["All rights  reserved.", "版权所有", "Read", "the river ran past it", "four words of plain text", earlier[5] + " ten"]
    other = ["All rights waived.", "版权没有", "Write", "the river ran past them", "four words of prose", " "]
    docs = table(spark, ["\n".join(lines) for lines in (earlier, later, other)])
    got = {r.doc_id: (r.text, r.n_removed) for r in line_repeats.remove_repeated_lines(docs).collect()}
    assert got[0] == ("\n".join(earlier), 0) and got[1] == ("", 6)
    assert got[2] == ("\n".join([*other[:3], *other[4:]]), 1)  # one word apart from a line that has gone itself


@pytest.mark.parametrize("text", ["It's 12 o'clock,\n\n  naïve  café 東京 🙂🙂 don't", "<|endoftext|> a<|endoftext|><|endof", "ab" * 3000, " ", "\x1c\x85　x"])
def test_tokens_equal_the_library(text):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, own = Tokenizer.from_file(path), bpe.BytePairs(bpe.read_vocabulary(path))
    ids = library.encode(text, add_special_tokens=False).ids
    assert own.encode(text).tolist() == ids
    assert own.decode(np.array(ids)) == library.decode(ids, skip_special_tokens=False) == text


def test_token_round_trip(spark):
    vocabulary = bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = corpus(1)
    back = bpe.decode(bpe.encode(table(spark, texts), vocabulary), vocabulary)
    assert {r.doc_id: r.text for r in back.collect()} == {i: t or "" for i, t in enumerate(texts)}


def test_close_words_share_a_codeword():
    rng = np.random.default_rng(0)
    words = rng.integers(0, 1 << 23, 500)
    keys = lambda w: [set(golay.codeword_keys(w)[1][golay.codeword_keys(w)[0] == k]) for k in range(len(w))]
    own = keys(words)
    for flips in ([3], [0, 22], [7, 8]):
        assert all(a & b for a, b in zip(own, keys(words ^ sum(1 << f for f in flips))))


def test_near_duplicates(spark):
    rng = random.Random(2)
    base = [rng.getrandbits(64) for _ in range(30)]
    prints = {b ^ sum(1 << k for k in rng.sample(range(64), n)) for b in base for n in (0, 0, 1, 2, 3, 3, 4, 5)}
    signed = [p - (p >> 63 << 64) for p in prints]
    pairs = simhash.close_fingerprints(spark.createDataFrame([(p,) for p in signed], "fingerprint long")).collect()
    want = {tuple(sorted(x)) for x in combinations(signed, 2) if ((x[0] ^ x[1]) & (1 << 64) - 1).bit_count() <= 3}
    assert {tuple(r) for r in pairs} == want
    text = "A b c d"
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in (b"a b c", b"b c d")]
    assert simhash.fingerprint(text.encode()) & (1 << 64) - 1 == hashes[0] & hashes[1]
    docs = table(spark, ["x y z", None, "X  y\nz", "", "other words here"], 5)
    got = {r.id: r.component for r in simhash.near_duplicates(docs).collect()}
    assert got == {5: 5, 6: 6, 7: 5, 8: 6, 9: 9}
    assert sorted(r.doc_id for r in simhash.first_of_each_group(docs.union(docs)).collect()) == [5, 6, 9]
    rows = [(None, "x y z"), (1, "x y z"), (None, "only here"), (None, "only here"), (2, "X y z"), (1, "a second text")]
    kept = simhash.first_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert set(map(tuple, kept)) == {(1, "x y z"), (None, "only here"), (1, "a second text")} and len(kept) == 3


def test_components_of_a_path_and_a_star(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7)]
    got = components.connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert {tuple(r) for r in got} == {(k, 0) for k in range(41)} | {(k, 100) for k in range(100, 130)}


def test_benchmark_leaks(spark):
    item = "which of these seven rivers runs through more than four capital cities of the old continent today"
    edited = item.replace("seven", "many").replace("capital ", "").upper().replace(" ", ", ")
    docs = table(spark, [f"intro text here {item} and more", f"So: {edited}!", "which of these is a capital city today", None, "", item[:20]])
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "too short"), (4, "")], "item_id long, text string")
    assert {(r.id, r.item) for r in decontaminate.find_leaks(docs, benchmark).collect()} == {(0, 1), (1, 1)}
    assert decontaminate.find_leaks(docs, benchmark.limit(0)).count() == 0
    unnamed = docs.withColumn("doc_id", F.lit(None).cast("long"))
    clean = decontaminate.without_leaks(unnamed, benchmark)
    assert clean.columns == docs.columns
    assert {r.text for r in clean.collect()} == {"which of these is a capital city today", None, "", item[:20]}
    assert decontaminate.without_leaks(docs, benchmark.limit(0)).count() == 6


def test_edited_benchmark_copies_beside_an_exact_one(spark):
    words = [f"word{k}" for k in range(20)]
    edited = ["other" if k in (5, 12) else w for k, w in enumerate(words)]
    longer = [*words[:8], *["more"] * 4, *words[8:]]
    benchmark = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    docs = table(spark, [" ".join(["before", *w, "after"]) for w in (words, edited, longer, words[:9])])
    got = {r.id: (r.score, r.first_word, r.last_word) for r in decontaminate.find_leaks(docs, benchmark).collect()}
    assert got == {0: (1.0, 1, 20), 1: (0.8, 1, 20), 2: (0.8, 1, 24)}
    assert [r.doc_id for r in decontaminate.without_leaks(docs, benchmark).collect()] == [3]


def test_every_block_of_benchmark_items_counts(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_ITEMS", 1)
    items = [" ".join(f"{word}{k}" for k in range(12)) for word in ("river", "stone", "cloud", "grass")]
    docs = table(spark, [*items, "none of these words"])
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    assert sorted((r.id, r.item) for r in decontaminate.find_leaks(docs, benchmark).collect()) == [(k, k) for k in range(4)]
    assert [r.doc_id for r in decontaminate.without_leaks(docs, benchmark).collect()] == [4]


def test_new_columns_leave_columns_of_the_same_name_alone(spark):
    docs = table(spark, ["a b c d e"])
    for name in ("score", "N_lines", "n_removed", "key", "digest", "ids"):
        docs = docs.withColumn(name, F.lit(7))
    vocabulary = bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    scored = quality.score(docs, quality.fit([], np.empty(0)))
    lines = line_repeats.remove_repeated_lines(docs)
    encoded = bpe.encode(docs, vocabulary)
    assert scored.columns == [*docs.columns, "score_"]
    assert lines.columns == [*docs.columns, "n_lines_", "n_removed_"] and lines.first().n_lines_ == 1
    assert simhash.first_of_each_group(docs).columns == docs.columns
    assert bpe.decode(encoded, vocabulary, "ids_").first().text == "a b c d e"
    for frame in (scored, lines, encoded, simhash.first_of_each_group(docs)):
        assert (frame.first().ids, frame.first().score) == (7, 7)


def test_main_text():
    article = "It was the best of times and it was the worst of times for all of us who were in the city."
    page = f"""<html><head><title>T</title><style>p{{}}</style></head><body><header>Site</header><nav><a href=/>Home</a></nav>
    <div class="cookie-notice">We use cookies to make this site the best it can be for all of you and for us.</div>
    <article><h1>Short &amp; sweet</h1><p>{article}<p>So <b>be</b>&nbsp;it.<br>Yes</p><form>Your name and the name of your town</form>
    <div id="comments"><p>{article}</p></div></article><aside>{article}</aside><footer>&copy; 2024</footer><script>var a="<p>";</script>"""
    assert main_text.main_text(page) == f"Short & sweet\n{article}\nSo be it. Yes"
    assert main_text.main_text("") == main_text.main_text("<nav><a>x</a></nav>") == ""


TALE = "It was the best of times and it was the worst of times for all of us who were in the city."
REMARK = "This is what I have to say about it, and it is more than you would like to hear from me."


@pytest.mark.parametrize("page", [
    f"<html><head><title>T</title><meta charset=utf-8><body><p>{TALE}</p></body></html>",
    f"<head><title>T</title><script>x</script><p>{TALE}",
    f"<head><noscript><link href=x><body><p>{TALE}",
    f"<body><div class='content has-sidebar no-comments'><p>{TALE}</p><div class=sidebar><p>{REMARK}</p></div></div>",
    f"<div class=widget><div id=comments><article><p>{TALE}</p></article></div></div><div class=comments><article class=comment>{REMARK}</article></div>",
    f"<form><nav>{REMARK}</nav><main><p>{TALE}</p><form>{REMARK}</form></main></form>",
    f"<form id=page><div><p>{TALE}</p></div></form>",
    f"<div class=widget><h1></h1><p>{TALE}</p></div><div class=comments>{REMARK}</div>",
    f"<main><p>{TALE}</p><div id=comments><article class=comment><p>{REMARK}</p></article></div></main>",
])
def test_main_text_inside_wrappers(page):
    assert main_text.main_text(page) == TALE


@pytest.mark.parametrize("page, text", [
    (f"<article><p>{TALE}</p><ul><li><a href=/map>The map of the town</a></li></ul><p>© signs stand on old maps.</p>"
     f"<div class='social-history'><p>How people lived</p></div></article><div class='comment-list'><p>{REMARK}</p></div>",
     f"{TALE}\nThe map of the town\n© signs stand on old maps.\nHow people lived"),
    ("<nav><a href=/>Главная</a></nav><h1>Старый город</h1><p>" + "Старый город стоит на высоком берегу реки, и каждое лето сюда приезжают гости. " * 2
     + "</p><p>Приезжайте.</p><ul><li><a href=/a>Другие города и страны</a></li></ul>",
     "Старый город\n" + ("Старый город стоит на высоком берегу реки, и каждое лето сюда приезжают гости. " * 2).strip() + "\nПриезжайте."),
    ("<div><a href=/>ホーム</a></div><p>" + "古い町は川の高い岸に立ち、夏になると多くの旅人が訪れます。" * 3 + "</p>", "古い町は川の高い岸に立ち、夏になると多くの旅人が訪れます。" * 3),
])
def test_main_text_is_whole(page, text):
    assert main_text.main_text(page) == text


def test_top_k_with_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(rng.integers(-2, 3, (300, 4)) / 64)]
    odd = [(300, None), (301, [1.0, None, 1.0, 1.0]), (302, [float("nan")] * 4), (303, [float("inf")] * 4)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").repartition(3)
    got = mtree.top_k(vectors, vectors.where("vec_id % 20 = 0"), 7).collect()
    whole = np.floor(64 * np.array([r[1] for r in rows])).astype(int)
    want = [(q, k + 1, i, -s) for q in range(0, 300, 20)
            for k, (s, i) in enumerate(sorted((-int(whole[q] @ whole[i]), i) for i in range(300) if i != q)[:7])]
    assert sorted(map(tuple, got)) == want


def test_top_k_skips_far_subtrees(spark, monkeypatch):
    monkeypatch.setattr(mtree, "SUBTREE_VECTORS", 60)
    rng, reached = np.random.default_rng(2), mtree.in_reach
    centres = np.eye(12)[rng.integers(0, 12, 900)] * 300
    whole = (centres + rng.integers(-9, 10, (900, 12))).astype(int)
    vectors = spark.createDataFrame([(i, [float(x) / 64 for x in v]) for i, v in enumerate(whole)], "vec_id long, embedding array<double>")
    got = mtree.top_k(vectors, vectors.where("vec_id % 20 = 0"), 7).collect()
    want = [(q, k + 1, i, -s) for q in range(0, 900, 20)
            for k, (s, i) in enumerate(sorted((-int(whole[q] @ whole[i]), i) for i in range(900) if i != q)[:7])]
    assert sorted(map(tuple, got)) == want
    routing = np.eye(12) * 300.0
    radius = np.array([np.sqrt(((whole[centres[:, c] > 0] - routing[c]) ** 2).sum(1)).max() for c in range(12)])
    least = np.array([-sorted(-(whole @ q))[7] for q in whole[::20]], float)
    assert reached(whole[::20].astype(float), least, routing, radius).sum() < 2 * len(least)  # of 12 regions each


def test_quality_separates_lines_of_symbols(spark):
    rng = random.Random(3)
    words = ["some", "words", "that", "people", "write", "in", "lines", "and", "more"]
    good = ["\n".join(" ".join(rng.choices(words, k=9)) + "." for _ in range(4)) for _ in range(60)]
    docs = table(spark, [*good, *(g.replace(" ", "$$ ").upper() for g in good), None, "", " \n"])
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(0, 120, 2)] + [(500, 1), (None, 1), (3, None)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality.score(docs, quality.train(docs, labels)).collect()}
    assert min(scores[i] for i in range(60)) > 0.7 and max(scores[i] for i in range(60, 123)) < 0.3


def test_quotations(spark):
    first, second = "How do I open the old gate?", "Lift the handle and push it firmly."
    rows = [(1, 0, "user", first), (1, 1, "assistant", f"> {first}\n{second}"), (1, 2, "user", f">> {first}\n> {second.upper()}\n\nIt works!"),
            (1, 3, "user", "A new question"), (1, 4, "user", None), (None, 5, "user", "> lost\nhere"), (2, 1, "user", f"> {first}\nelsewhere")]
    got = quotations.linked_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = {(r.conversation, r.place): (r.root, r.parent, r.depth, r.text, r.n_quoted) for r in got.collect()}
    assert found == {(1, 0): (0, None, 0, first, 0), (1, 1): (0, 0, 1, second, 1), (1, 2): (0, 1, 2, "It works!", 2),
                     (1, 3): (3, None, 0, "A new question", 0), (1, 4): (4, None, 0, "", 0), (None, 5): (5, None, 0, "> lost\nhere", 0),
                     (2, 1): (1, None, 0, f"> {first}\nelsewhere", 0)}


def test_only_what_was_said_before_is_a_quotation(spark):
    rows = [(1, 0, "user", "Is it open?\nI have to know today."), (1, 1, "assistant", ">is  it OPEN?\n> \nYes."),
            (1, 2, "user", "How do I print?"), (1, 3, "assistant", "> How do I print?\n>>> print('hello world')\n\n> not said before"),
            (1, 4, "user", "> Yes.\n> I have to know today.\nGood."), (1, 5, "user", ">> Is it open?\n> How do I print?\nBoth.")]
    got = quotations.linked_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {r.place: (r.parent, r.text, r.n_quoted) for r in got.collect()} == {
        0: (None, rows[0][3], 0), 1: (0, "Yes.", 2), 2: (None, rows[2][3], 0),
        3: (2, ">>> print('hello world')\n\n> not said before", 1), 4: (0, "Good.", 2), 5: (2, "Both.", 2)}


def test_quotations_wrapped_anew(spark):
    said = "The gate is old. It opens to the left, if you lift the handle\nfirst. Mind the step!\n\n- a lamp\n- a rope"
    wrapped = "> The gate is\n> old. It opens to the left, if\n> you lift the handle first. Mind the step!"
    rows = [(1, 0, "user", said), (1, 1, "user", f"{wrapped}\nThanks."), (1, 2, "user", "> - a rope\nHow long?"),
            (1, 3, "user", "> It opens to\n> the left, if you lift the handle first. Does it?\nIt does."),
            (1, 4, "user", ">> The gate is old.  It opens to the left, if you lift\n>> the handle first.\n> thanks.\nWelcome."),
            (1, 5, "user", "\n".join(["> Mind the", "> step!"] * 2000))]
    got = quotations.linked_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {r.place: (r.parent, r.text, r.n_quoted) for r in got.collect()} == {
        0: (None, said, 0), 1: (0, "Thanks.", 3), 2: (0, "How long?", 1), 3: (0, rows[3][3], 0), 4: (1, "Welcome.", 3), 5: (0, "", 4000)}


def test_long_words_of_two_letters_are_told_apart(spark):
    letters = "".join("ab"[k.bit_count() % 2] for k in range(2048))
    other = letters.translate(str.maketrans("ab", "ba"))
    lines = [" ".join([word, *(f"w{k}" for k in range(24))]) for word in (letters, other)]
    docs = table(spark, lines)
    assert [r.n_removed for r in word_repeats.remove_repeated_words(docs, window=25).collect()] == [0, 0]
    assert [r.n_removed for r in line_repeats.remove_repeated_lines(table(spark, [letters, other])).collect()] == [0, 0]


@pytest.mark.parametrize("apply", [
    word_repeats.remove_repeated_words, byte_repeats.remove_repeated_bytes, line_repeats.remove_repeated_lines,
    simhash.near_duplicates, simhash.first_of_each_group, lambda d: quality.score(d, quality.fit([], np.empty(0))),
    lambda d: main_text.extract(d.withColumnRenamed("text", "html")),
    lambda d: mtree.top_k(*[d.select("doc_id", F.array(F.lit(1.0)).alias("v"))] * 2, 3, "doc_id", "v"),
])
def test_empty_tables(spark, apply):
    assert apply(table(spark, ["x"]).where("doc_id < 0")).count() == 0
