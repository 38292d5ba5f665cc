"""Languages, fill-in-middle texts and importance draws against plain versions. All texts are made up for the tests."""

import hashlib
import itertools
import math
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tallyframe.llm import fill_in_middle, importance, language_crf, language_model, toxicity

ODD_TEXTS = [None, "", " ", "7 . 8", "one", "<P> stays", "é1ü日本 \n\n x\x00y", "ab" * 3000, "A a  a\tÀ a"]


def docs_of(spark, texts, first=0):
    """The texts with ids, one row twice, one null id, and extra columns named like the operators' own."""
    rows = [(i + first, t, "en", 1, 0) for i, t in enumerate(texts)]
    rows += [rows[-1], (None, texts[-1], None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, form string, n int, score int").repartition(3)


def digits(seed, doc_id):
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]


def plain_fill_in_middle(doc_id, text):
    h1, h2, h3, h4 = digits(1, doc_id)
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return len(units), "plain", None, None, text
    if h4 % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_rearranged_texts_and_their_restoration(spark):
    docs = docs_of(spark, ODD_TEXTS + [f"word {i}, é <{i}> P> <" for i in range(60)])
    made = fill_in_middle.fill_in_middle(docs)
    rows = made.withColumn("back", fill_in_middle.restored_text(made.output, made.form)).collect()
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    assert len(rows) == docs.count() and {r["form"] for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        assert tuple(r)[1:6] == plain_fill_in_middle(r["doc_id"], texts[r["doc_id"]]) and r["back"] == texts[r["doc_id"]]
    assert fill_in_middle.fill_in_middle(docs.where("false")).count() == 0


def test_every_cut_is_restored():
    text = "a<P é<".encode()
    cuts = [i for i in range(len(text) + 1) if i == len(text) or (text[i] & 0xC0) != 0x80]
    for (a, b), form in itertools.product(itertools.combinations_with_replacement(cuts, 2), ("psm", "spm")):
        assert fill_in_middle.restore(fill_in_middle.rearrange(text, a, b, form), form) == text


def buckets_of(text):
    words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [zlib.crc32(f.encode()) % 10_000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


@pytest.mark.parametrize("head_words", [0, 3, 1024])
def test_draws_equal_a_plain_version_whatever_the_head(spark, monkeypatch, head_words):
    rng = random.Random(2)
    texts = ODD_TEXTS + [" ".join(rng.choice(["The", "été", "cat", "sat", "x1", f"rare{rng.random()}"]) for _ in range(rng.randrange(40))) for _ in range(80)]
    docs, target = docs_of(spark, texts), spark.createDataFrame([("the cat sat",), (None,)], "text string")
    words = importance.frequent_words
    monkeypatch.setattr(importance, "frequent_words", lambda t: words(t, head_words) if head_words else [])
    got = importance.importance_sample(docs, target).collect()
    rows = [(r["doc_id"], *buckets_of(r["text"])) for r in docs.collect()]
    source, aim = Counter(b for r in rows for b in r[2]), Counter(buckets_of("the cat sat")[1])
    s, t = source.total() + 10_000, aim.total() + 10_000
    want = []
    for doc_id, n, found in rows:
        weight = sum(math.floor(1000 * math.log((aim[b] + 1) * s / ((source[b] + 1) * t))) for b in found) // max(len(found), 1)
        noise = math.floor(-1000 * math.log(-math.log((digits(7, doc_id)[0] + .5) / 4294967296)))
        want.append((n < 20, -(weight + noise), doc_id is None, doc_id or 0, len(found), weight))
    want.sort()
    quota = 25 * sum(not w[0] for w in want) // 100
    expected = Counter((None if w[2] else w[3], w[4], w[5], -w[1], i + 1 if i < quota else None) for i, w in enumerate(want))
    assert Counter((r["doc_id"], r["n_features"], r["weight"], r["score"], r["rank"]) for r in got) == expected and quota > 5
    assert importance.importance_sample(docs.where("false"), target).count() == 0


def test_chain_probabilities_equal_a_sum_over_all_labellings():
    rng = np.random.default_rng(1)
    scores, moves, fresh = rng.normal(size=(7, 3)), rng.normal(size=(3, 3)), np.array([1, 0, 0, 0, 1, 0, 0], dtype=bool)
    want = np.zeros((7, 3))
    for path in itertools.product(range(3), repeat=7):
        weight = math.exp(sum(scores[i, k] for i, k in enumerate(path))
                          + sum(moves[a, b] for i, (a, b) in enumerate(zip(path, path[1:]), 1) if not fresh[i]))
        want[range(7), path] += weight
    got = language_crf.word_probabilities(scores, fresh, moves)
    assert np.allclose(got, want / want.sum(axis=1, keepdims=True))


# Two made-up languages with their own endings and short words.
TONGUES = {"aa": (["lo", "ka"], ["oma", "ila", "ora"]), "bb": (["de", "ut"], ["sch", "ung", "ert"])}


def spoken(lang, n, seed):
    rng, (short, ends) = random.Random(f"{lang}{seed}"), TONGUES[lang]
    return " ".join(rng.choice(short) if rng.random() < .4 else rng.choice("bdgmnprst") + rng.choice("aeiou") + rng.choice(ends) for _ in range(n))


def test_languages_of_held_out_and_mixed_texts(spark):
    rows = [(spoken(lang, 30, i), lang) for lang in TONGUES for i in range(60)] + [(None, "aa"), ("", "bb"), ("words", None)]
    model = language_crf.train(spark.createDataFrame(rows, "text string, lang string"))
    assert model.languages == ["aa", "bb"]
    mixed = spoken("aa", 12, "x") + ". " + spoken("bb", 20, "y")
    texts = [None, "", "12 - 3", "÷ 5", spoken("aa", 3, "z"), spoken("bb", 4000, "z"), mixed]
    got = {r["doc_id"]: r for r in language_crf.identify_languages(docs_of(spark, texts), model).collect()}
    assert [got[i]["lang_pred"] for i in range(7)] == ["und"] * 4 + ["aa", "bb", "bb"]
    assert all(0 <= r["score"] <= 1 for r in got.values()) and got[0]["score"] == 0 and got[5]["score"] > .9
    assert [tuple(r) for r in got[6]["runs"]] == [("aa", 0, 12), ("bb", 12, 20)] and sum(r["n_words"] for r in got[5]["runs"]) == 4000


def test_without_labels_every_text_is_undetermined(spark):
    docs = spark.createDataFrame([(1, "some words", None)], "doc_id long, text string, lang string")
    assert language_crf.train(docs) is None
    assert [tuple(r)[:3] for r in language_crf.identify_languages(docs, None).collect()] == [(1, "und", 0.0)]


def test_scoring_many_texts_takes_little_memory():
    model = toxicity.ToxicityModel(np.ones(toxicity.BUCKETS, np.float32), np.ones(toxicity.BUCKETS, np.float32), 0.0)
    texts = pd.Series([f"made up words number {i} " * 40 for i in range(1000)])
    tracemalloc.start()
    scores = model.scores(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(scores) == 1000 and peak < 64 << 20


def test_packed_numbers_come_back_in_fewer_bytes():
    rows = np.random.default_rng(1).integers(0, 9000, 50_000).astype(np.uint32)
    codes = np.array([0, 5, 1 << 63 | 77], np.uint64)
    for values in (rows, codes, rows[:0]):
        assert (language_model.unpacked(language_model.packed(values), len(values), values.dtype.type) == values).all()
    assert len(language_model.packed(rows)) < len(pa.compress(rows.tobytes(), "zstd", asbytes=True))
