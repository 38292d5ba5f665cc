"""The corpus operators against plain versions, on small made-up rows with odd cases among them."""

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyframe.llm import (decontamination, encoding, language_model, lattice_neighbours, packing, personal_data, sharding,
                            token_counts, token_files, toxicity, weighted_minhash)

BYTES, WORDS = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "word_bpe_49k.json"))
RNG = random.Random(3)
VOCABULARY = ["".join(RNG.choice("abcdeilmnorstu") for _ in range(RNG.randint(2, 11))) for _ in range(900)]
ODD_TEXTS = [None, "", " ", "one", "a  b\t c\n\n d\x1c e  f　", "<|endoftext|> don't <|endoftext|>", "café ́x 日本  9 ", "x" * 3000]


def prose(n: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(VOCABULARY) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Prose, odd texts, a repeated row, a null id, and extra columns named like the operators' own."""
    texts = ODD_TEXTS + [prose(n, n) for n in (3, 40, 400, 2500)]
    rows = [(i, t, "extra", 0) for i, t in enumerate(texts)] + [(9, texts[9], "extra", 0), (None, texts[10], "extra", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, shard int").repartition(3)


def ids_of(path: str, text: str | None) -> list[int]:
    return encoding.load_tokenizer(path).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("path", [BYTES, WORDS])
def test_pieces_encode_like_whole_texts(path):
    texts = [t or "" for t in ODD_TEXTS] + [prose(50, 1)]
    ids, bounds = encoding.ColumnEncoder(path, kept=5).encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [ids_of(path, t) for t in texts]


def test_token_counts_of_short_and_spliced_texts(docs):
    # Small chunks, so that most texts are spliced; the run of x has no boundary and needs wider ones.
    got = token_counts.count_tokens(docs, BYTES, chunk_chars=200, overlap_chars=30)
    want = sorted((r["doc_id"] or -1, len((r["text"] or "").encode()), len(ids_of(BYTES, r["text"]))) for r in docs.collect())
    assert sorted((r["doc_id"] or -1, r["n_bytes"], r["n_tokens"]) for r in got.collect()) == want
    assert token_counts.count_tokens(docs.where("false"), BYTES).count() == 0


def test_addressable_ids_give_any_token():
    ids = np.array([0, 255, 256, 70_000, 2 ** 32 - 1, *np.random.default_rng(0).integers(0, 50_000, 3000)], dtype=np.uint32)
    stored = token_files.AddressableIds(token_files.AddressableIds.store(ids))
    assert [stored[i] for i in range(len(ids))] == ids.tolist() == stored.all().tolist()
    assert len(token_files.AddressableIds(token_files.AddressableIds.store(ids[:0]))) == 0


def test_token_files_round_trip(spark, docs, tmp_path):
    token_files.write_token_files(docs, str(tmp_path / "files"), BYTES)
    got = token_files.document_ids(token_files.read_token_files(spark, str(tmp_path / "files"))).orderBy("start").collect()
    assert [r["doc_id"] for r in got] == sorted((r["doc_id"] for r in docs.collect()), key=lambda i: (i is not None, i or 0))
    texts, at = {r["doc_id"]: r["text"] for r in docs.collect()}, 0
    for r in got:
        assert r["start"] == at and np.frombuffer(r["ids"], "<u4").tolist() == ids_of(BYTES, texts[r["doc_id"]]) + [0]
        at += r["n_tokens"]


def test_packing_holds_every_id_once_without_padding(docs):
    pieces = packing.pack_documents(docs, WORDS, end_id=2, window=64).toPandas()
    lengths = pieces.groupby("sequence_id")["length"].sum()
    assert lengths.max() <= 64 and all(n & (n - 1) == 0 for n in lengths)
    assert sorted(np.frombuffer(b"".join(pieces["ids"]), "<u4")) == sorted(i for r in docs.collect() for i in [*ids_of(WORDS, r["text"]), 2])
    in_order = pieces.sort_values(["sequence_id", "offset"])
    assert (in_order.groupby("sequence_id")["length"].cumsum() - in_order["length"] == in_order["offset"]).all()


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(40, 16))
    x = np.concatenate([base, base[:20] + rng.normal(scale=0.08, size=(20, 16)), np.repeat(base[:1], 30, 0)])
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(x)]
    rows += [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, base[0].tolist(), None), (904, [None] * 16, 0)]
    got = {r["vec_id"]: r for r in lattice_neighbours.near_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    same = np.arange(len(x)) % 2
    linked = (unit @ unit.T >= 0.93) & (same[:, None] == same)
    assert [got[i]["n_links"] for i in range(len(x))] == (linked.sum(1) - 1).tolist()
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(900, 905))
    assert got[62]["component_id"] == got[60]["component_id"] == 0


def test_toxicity_learns_and_knows_misspellings():
    clean, toxic = [prose(60, s) for s in range(300)], [f"{prose(30, s)} grumblewort {prose(30, s + 1)}" for s in range(300, 400)]
    model = toxicity.fit([toxicity.feature_counts(t) for t in clean + toxic], np.array([0] * 300 + [1] * 100))
    scores = model.scores(pd.Series([prose(60, 999), prose(30, 998) + " grumblewortt " + prose(30, 997), "", None]))
    assert scores[0] < 0.5 < scores[1] and all(0 <= s <= 1 for s in scores)


@pytest.mark.parametrize("insults, each, clean", [(1, 12, 1188), (12, 8, 900)])
def test_toxicity_learns_from_few_toxic_documents(insults, each, clean):
    # One text in a hundred is toxic, or each insult is in fewer than one in a hundred. The insults are made up.
    rng = random.Random(2)
    words = ["".join(rng.choice("fghjkpqvwxyz") for _ in range(9)) for _ in range(insults)]
    texts = [prose(60, s) for s in range(clean)] + [
        f"{prose(30, 2000 + i)} {words[i % insults]} {prose(30, 4000 + i)}" for i in range(insults * each)]
    model = toxicity.fit([toxicity.feature_counts(t) for t in texts], np.array([0] * clean + [1] * insults * each))
    toxic = model.scores(pd.Series([f"{prose(30, 5000 + i)} {w}s {prose(30, 6000 + i)}" for i, w in enumerate(words)]))
    assert toxic.min() > model.scores(pd.Series([prose(60, s) for s in range(7000, 7050)])).max() and toxic.min() > 0.5


def test_toxicity_sample_takes_long_and_repeated_texts_once(spark):
    rows = [(i, prose(40, i) + " grumblewort" * (i % 3 == 0)) for i in range(60)] + [(60, prose(12_000, 60)), (61, None), (None, "x")]
    docs = spark.createDataFrame(rows + rows[:5], "doc_id long, text string").repartition(3)
    labels = spark.createDataFrame([(i, int(i % 3 == 0), 1) for i in range(70)] + [(5, None, 1), (6, 7, 1)], "doc_id long, toxic int, quality int")
    documents, toxic = toxicity._sample(docs, labels, 1000)
    want = sorted((toxicity.feature_counts(t)[1].sum(), int(i % 3 == 0)) for i, t in rows[:61])
    assert sorted(zip((counts.sum() for _, counts in documents), toxic)) == want
    assert len(toxicity._sample(docs, labels, 7)[0]) == 7
    model = toxicity.train(docs, labels)
    assert np.allclose(model.logits([toxicity.feature_counts(rows[0][1])]), np.log(1 / (1 / model.scores(pd.Series([rows[0][1]])) - 1)), atol=1e-3)
    assert toxicity.train(docs, labels.where("false")).scores(pd.Series(["any"])) == pytest.approx(0.5)


def test_contamination_is_found_wherever_it_lies(spark):
    items = [(i, prose(n, 50 + i)) for i, n in enumerate((6, 14, 30, 60))] + [(9, None), (10, "too short")]
    rows = [(10 * i + k, f"{prose(k, 7)} {t.upper()}. {prose(20, 8)}") for i, t in items[:4] for k in range(1, 9)]
    clean = [(900, prose(300, 77)), (901, None), (902, "")]
    got = decontamination.find_contamination(spark.createDataFrame(rows + clean + rows[:1], "doc_id long, text string"),
                                             spark.createDataFrame(items, "item_id long, text string"))
    found = {(r["doc_id"], r["item_id"], r["start_word"]) for r in got.collect()}
    assert found == {(10 * i + k, i, k) for i in range(4) for k in range(1, 9)}


def test_contamination_survives_changed_words_at_every_place(spark):
    items = {n: prose(n, 70 + n).split() for n in (11, 24, 31, 47, 61)}
    rows, want = [], set()
    for n, words in items.items():
        spots = [(i,) for i in range(n)] + [(i, j) for i in range(0, n, 3) for j in range(i + 1, n, 4)]
        for changed in spots:
            copy = ["changed" if i in changed else w for i, w in enumerate(words)]
            a, b = ({" ".join(x[i:i + 5]) for i in range(n - 4)} for x in (words, copy))
            if 2 * sum(map(len, a & b)) >= 0.8 * (sum(map(len, a)) + sum(map(len, b))):
                want.add((len(rows), n))
            rows.append((len(rows), f"{prose(len(rows) % 9 + 1, 7)} {' '.join(copy)} {prose(20, 8)}"))
    got = decontamination.find_contamination(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(
        [(n, " ".join(words)) for n, words in items.items()], "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in got.collect()} == want and len(want) > 150


def test_personal_data_spans():
    # All invented for the test.
    text = "ann.b@mail.example.com 10.0.0.256 10.1.2.3 card 4539 1488 0343 6467 +1 (202) 555-0143 account: ZX-449-12 https://ex.org/a?b."
    found = [(kind, text[start:end]) for start, kind, end in personal_data.find_spans(text)]
    assert found == [("email", "ann.b@mail.example.com"), ("ip", "10.1.2.3"), ("card", "4539 1488 0343 6467"),
                     ("phone", "+1 (202) 555-0143"), ("account", "ZX-449-12"), ("url", "https://ex.org/a?b")]
    assert personal_data.mask_text("to a@b.cd now") == "to <EMAIL> now" and personal_data.find_spans("") == []


def test_base_spans_equal_the_patterns_on_odd_mixes():
    # Random runs of the characters that addresses are made of.
    address, rng = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), random.Random(8)
    texts = ["".join(rng.choice("ab.@ -é") for _ in range(rng.randrange(60))) for _ in range(3000)]
    for text in texts:
        found = [(start, end) for start, kind, end in personal_data.find_spans(text) if kind == "email"]
        assert found == [m.span() for m in address.finditer(text)]
    assert personal_data.find_spans("a" * 300_000 + " " + "b" * 200_000 + "@mail.example") == [(300_001, "email", 500_014)]


@pytest.mark.parametrize("text, account", [
    # All invented for the test, or the usual example of a bank account.
    ("IBAN: DE89 3704 0044 0532 0130 00 BIC X", "DE89 3704 0044 0532 0130 00"), ("iban DE89370400440532013000.", "DE89370400440532013000"),
    ("my account number 12345678, thanks", "12345678"), ("Account no. 1234 5678 90", "1234 5678 90"), ("passport AB1234567", "AB1234567"),
    ("account: ZX-449-12", "ZX-449-12"), ("on account of 12345678 people", None), ("account 12 days", None), ("the token economy", None)])
def test_accounts_in_groups_and_after_a_blank(text, account):
    assert [text[start:end] for start, kind, end in personal_data.find_spans(text) if kind == "account"] == [account] * (account is not None)


def test_appending_a_shard_moves_rows_into_it_only(docs):
    rows = sharding.shard_documents(docs, 4).collect()
    assert len(rows) == docs.count() and all(r["grown_shard"] in (r["shard"], 4) for r in rows)
    for shard in {r["shard"] for r in rows}:
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    counts = np.bincount(sharding.jump_shards(np.random.default_rng(1).integers(-2 ** 63, 2 ** 63, 40_000), 10))
    assert counts.min() > 3700 and counts.max() < 4300


def test_the_id_alone_decides_the_shard(spark):
    # Column names are those the operator itself might use.
    rows = [(i % 50 or None, f"text {i}", i, i, i, i) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _block int, block int, doc int, slot int")
    got = sharding.shard_documents(docs.repartition(5), 7).toPandas()
    assert sorted(got["block"]) == list(range(400)) and (got["block"] == got["doc"]).all()
    assert (got.groupby("doc_id", dropna=False)[["shard", "grown_shard"]].nunique() == 1).all(axis=None)
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in got.groupby("shard")["slot"])
    assert sharding.shard_documents(docs.where("false"), 7).count() == 0


def test_near_duplicates_match_brute_force(spark):
    base = [prose(120, s) for s in range(6)]
    edited = [t.replace(t.split()[60], "changed", 1) for t in base]
    texts = base + edited + [base[0]] * 5 + ["", None, "", "...", "two words", "Two  words!"]
    got = weighted_minhash.duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    groups = {r["doc_id"]: r["group_id"] for r in got}
    assert [groups[i] for i in range(23)] == [*range(6), *range(6), *[0] * 5, 17, 18, 19, 20, 21, 21]
    assert all(r["kept"] == (r["doc_id"] == r["group_id"]) for r in got)


def test_language_model_scores(spark):
    texts = [prose(80, s) for s in range(60)] + [None, "", "Never seenword"]
    learn = F.crc32(F.col("doc_id").cast("string")) % 5 != 1
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in language_model.score_texts(docs, learn).collect()}
    tokens = {i: (t or "").lower().split() + [0] for i, t in enumerate(texts)}
    training = [w for i, ws in tokens.items() if zlib.crc32(str(i).encode()) % 5 != 1 for w in ws]
    counts = {w: training.count(w) for w in set(training)}
    whole = len(training) + 0.5 * (len(counts) + 1)
    for i, ws in tokens.items():
        assert got[i]["n_tokens"] == len(ws) and got[i]["n_known"] == sum(w in counts for w in ws)
        assert math.isclose(got[i]["base_score"], sum(math.log10((counts.get(w, 0) + 0.5) / whole) for w in ws))
        assert got[i]["score"] < 0
    assert len(got) == len(texts) and got[0]["train_tokens"] == len(training)
    assert language_model.score_texts(docs.where("false"), learn).count() == 0


def interpolated_scores(texts: dict[int, str], training: set[int], aside: set[int]) -> dict[int, float]:
    """The same model in plain Python: shares of pairs and words, mixed by weights learnt on the texts set aside."""
    def count(ids):
        words, pairs = Counter(), Counter()
        for i in ids:
            tokens = [*texts[i].split(), ""]
            words.update(tokens)
            pairs.update(zip(["", *tokens], tokens))
        return words, pairs

    (words, pairs), (kept, kept_pairs), (rest, rest_pairs) = count(training), count(training - aside), count(aside)
    new = (sum(n for w, n in rest.items() if not kept[w]) + 0.5) / (rest.total() + 1)
    seen = [(int(math.log2(kept[b] + 1)), kept_pairs[b, w] / kept[b] / (kept[w] * (1 - new) / kept.total() if kept[w] else new), n)
            for (b, w), n in rest_pairs.items() if kept[b]]
    weight = [0.5] * 64
    for _ in range(50):
        mass, mine = [1.0] * 64, [0.5] * 64
        for bucket, ratio, n in seen:
            mass[bucket] += n
            mine[bucket] += n * weight[bucket] * ratio / (weight[bucket] * ratio + 1 - weight[bucket])
        weight = [a / b for a, b in zip(mine, mass)]

    def term(b, w):
        share = weight[int(math.log2(words[b] + 1))] if words[b] else 0
        by_word = words[w] * (1 - new) / words.total() if words[w] else new
        return math.log10((share * pairs[b, w] / words[b] if words[b] else 0) + (1 - share) * by_word)

    return {i: sum(term(b, w) for b, w in zip(["", *t.split()], [*t.split(), ""])) for i, t in texts.items()}


@pytest.mark.parametrize("common_share", [0, 0.002, 0.01, 2])
def test_language_model_equals_plain_python(spark, monkeypatch, common_share):
    # Whether words and pairs are sent to every executor, meet in buckets or are joined must not matter.
    monkeypatch.setattr(language_model, "COMMON_SHARE", common_share)
    monkeypatch.setattr(language_model, "BUCKET_TOKENS", 1500)
    monkeypatch.setattr(language_model, "RATIO_STEPS", 1 << 20)
    rng = random.Random(5)
    texts = {i: " ".join(VOCABULARY[int(900 * rng.random() ** 3)] for _ in range(rng.randrange(80))) + f" only{i} {'only' * (i % 3)}" for i in range(150)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    aside = {r[0] for r in docs.where("doc_id % 5 > 0 and pmod(xxhash64(text), 10) = 0").select("doc_id").collect()}
    want = interpolated_scores(texts, {i for i in texts if i % 5}, aside)
    got = {r["doc_id"]: r["score"] for r in language_model.score_texts(docs, F.col("doc_id") % 5 > 0).collect()}
    assert aside and got == pytest.approx(want, rel=1e-5)


@pytest.mark.parametrize("common_share", [0, 0.01, 2])
def test_language_model_knows_pairs_of_rare_words(spark, monkeypatch, common_share):
    # Every word is rarer than one in 512, and each is always followed by the same one. Counts come from joins, too.
    monkeypatch.setattr(language_model, "COMMON_SHARE", common_share)
    rng, words = random.Random(1), [f"w{i}" for i in range(1200)]
    texts = [" ".join(words[(start + i) % 1200] for i in range(60)) for start in (rng.randrange(1200) for _ in range(400))]
    shuffled = texts[0].split()
    rng.shuffle(shuffled)
    docs = spark.createDataFrame(list(enumerate([*texts, " ".join(shuffled)])), "doc_id long, text string")
    got = {r["doc_id"]: r["score"] for r in language_model.score_texts(docs, F.col("doc_id").between(1, 399)).collect()}
    assert got[0] / 61 > -0.5 and got[400] / 61 < -3


def test_links_across_groups_match_brute_force(spark, monkeypatch):
    # Copies with up to 20 changed words each: many pairs lie just above or just below the least similarity.
    monkeypatch.setattr(weighted_minhash, "BLOCK", 20_000)
    rng, words = random.Random(4), prose(200, 1).split()
    texts = [" ".join(f"new{i}x{k}" if k in changed else w for k, w in enumerate(words))
             for i in range(120) for changed in [set(rng.sample(range(200), rng.randint(1, 20)))]]
    sets = [{tuple(t.split()[i:i + 5]) for i in range(196)} for t in texts]
    near = np.array([[len(a & b) >= 0.8 * len(a | b) for b in sets] for a in sets])
    group = np.arange(len(texts))
    for _ in texts:
        group = np.where(near, group, len(texts)).min(axis=1)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["group_id"] for r in weighted_minhash.duplicate_groups(docs).collect()}
    assert [got[i] for i in range(len(texts))] == group.tolist() and 1 < len(set(group)) < len(texts)
    keyed = docs.select(weighted_minhash.text_key().alias("key"), "text")
    apart = keyed.selectExpr("1L as band", "key", "196L as size", "key as component")
    links = weighted_minhash._links_across(apart, keyed, 0.8).count()
    assert links == np.triu(near, 1).sum()


def test_empty_tables_and_clashing_columns(spark):
    rows = [(1, "a b c d e f g h i j k l m n", 5, 5), (None, None, 1, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, at int, size int")
    items = docs.selectExpr("doc_id as item_id", "text")
    leaks = [decontamination.find_contamination(d, i).count() for d, i in
             ((docs, items.where("false")), (docs.where("false"), items), (docs, items))]
    assert leaks == [0, 0, 1]
    assert [weighted_minhash.duplicate_groups(d).count() for d in (docs.where("false"), docs)] == [0, 2]


def test_words_are_kept_once_whatever_their_case_and_the_mark_behind_them():
    encoder = encoding.ColumnEncoder(WORDS)
    texts = ["a word, Word. WORD! word", "H̱ J̌ É İ <|ENDOFTEXT|> A<|endoftext|>B. C's IT'S Öl \nAb.\n\nC", ".,A.B,c!D?e;f:G 9.A (Ab)"]
    encoder.encode(pa.array(texts[:1]))
    assert set(encoder.ids) == {b"a", b" word", b",", b".", b"!"}
    for path in (BYTES, WORDS):
        ids, bounds = encoding.ColumnEncoder(path).encode(pa.array(texts))
        assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [ids_of(path, t) for t in texts]


def test_texts_without_a_near_copy_are_not_written(spark, monkeypatch):
    docs = spark.createDataFrame([(i, prose(30, 1000 + i)) for i in range(60)] + [(60, prose(30, 1000))], "doc_id long, text string")
    written, checkpoint = [], type(docs).checkpoint

    def counted(df, *args, **kwargs):
        kept = checkpoint(df, *args, **kwargs)
        written.append(kept.count())
        return kept
    monkeypatch.setattr(type(docs), "checkpoint", counted)
    assert weighted_minhash.near_duplicates(docs).count() == 0 and sum(written) < 60
