"""Each stage of the corpus pipeline on a few texts. All texts are made up for the tests."""

import random

import pytest

import corpus_pipeline

RNG = random.Random(8)
VOCABULARY = ["".join(RNG.choice("aeioulmnrst") for _ in range(7)) for _ in range(800)]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(n, seed):
    rng = random.Random(seed)
    return " ".join(rng.choice(VOCABULARY) for _ in range(n))


def docs_of(spark, rows):
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], SCHEMA).repartition(3)


@pytest.fixture
def folder(spark, tmp_path):
    """The tables that stages read beside the documents: labels and benchmark."""
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, prose(40, "item"))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def left(df):
    return sorted(((r["doc_id"], r["text"]) for r in df.collect()), key=str)


def test_toxic_documents_go_and_odd_ones_stay(spark, folder):
    rows = [(i, prose(30, i) + " grumblewort" * (i % 4 == 0)) for i in range(420)] + [(500, None), (501, ""), (None, prose(30, 9999))]
    kept = dict(left(corpus_pipeline.reject_toxic(spark, docs_of(spark, rows), folder)))
    assert not [i for i, t in kept.items() if t and "grumblewort" in t]
    assert len(kept) >= 310 and {500, 501} <= set(kept)


def test_one_of_each_group_of_copies_stays(spark, folder):
    text, other = prose(120, 1), prose(120, 2)
    edited = text.replace(text.split()[60], "changed")
    rows = [(7, text), (3, text), (3, text), (9, edited), (4, other), (None, other), (None, prose(50, 3)), (None, prose(50, 3)),
            (20, None), (20, None), (21, ""), (22, " - "), (23, " - ")]
    got = corpus_pipeline.drop_near_duplicates(spark, docs_of(spark, rows), folder)
    assert got.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert left(got) == sorted([(3, text), (4, other), (None, prose(50, 3)), *rows[8:]], key=str)


def test_benchmark_passages_go_and_personal_data_is_masked(spark, folder):
    leak, clean = f"{prose(20, 4)} {prose(40, 'item')} {prose(20, 5)}", prose(80, 6)
    rows = [(1, leak), (2, clean), (3, None), (4, "write to ana@example.com now")]
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs_of(spark, rows), folder)
    assert left(kept) == sorted(rows[1:], key=str)
    masked = {r["doc_id"]: r for r in corpus_pipeline.mask_personal_data(spark, kept, folder).collect()}
    assert masked[2]["text"] == clean and "ana@example.com" not in masked[4]["text"]
    assert masked[4]["n_chars"] == len(masked[4]["text"])


def test_packing_ends_the_pipeline(spark, folder):
    rows = [(i, prose(30, i)) for i in range(5)] + [(9, None)]
    pieces = corpus_pipeline.pack_sequences(spark, docs_of(spark, rows), folder).toPandas()
    assert set(pieces.doc_id) == {0, 1, 2, 3, 4, 9} and (pieces.groupby("doc_id")["length"].sum() == pieces.groupby("doc_id")["doc_tokens"].first()).all()
