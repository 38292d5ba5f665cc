"""Link regions, title mentions and phone histories against plain-Python versions. All rows are made up for the tests."""

import datetime
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tallyframe.operators import mentions, regions
from tallyframe.streaming import jobs


def regions_by_closure(links):
    """Every page's reach by following all paths, then the definitions as they stand."""
    nodes = {n for link in links for n in link}
    reach = {}
    for start in nodes:
        seen, todo = {start}, [start]
        while todo:
            page = todo.pop()
            for a, b in links:
                if a == page and b not in seen:
                    seen.add(b)
                    todo.append(b)
        reach[start] = seen
    group = {n: sorted(m for m in reach[n] if n in reach[m]) for n in nodes}
    core = min(group.values(), key=lambda g: (-len(g), g[0]), default=[])

    def region(n):
        return "core" if n in core else "in" if core[0] in reach[n] else "out" if n in reach[core[0]] else "apart"
    return {n: (group[n][0], len(group[n]), region(n)) for n in nodes}


RNG = random.Random(7)
GRAPHS = {
    "worked case": [("a", "b"), ("b", "c"), ("c", "b"), ("c", "d"), ("e", "d")],
    "long chain": [(f"{i:02}", f"{i + 1:02}") for i in range(14)],
    "two circles of one size": [("x", "y"), ("y", "x"), ("b", "c"), ("c", "b"), ("c", "x"), ("s", "s")],
    "random": [(f"n{RNG.randrange(60)}", f"n{RNG.randrange(60)}") for _ in range(75)],
}


@pytest.mark.parametrize("name", GRAPHS)
def test_link_regions_equal_a_search_of_all_paths(spark, name):
    links = GRAPHS[name]
    rows = regions.link_regions(spark.createDataFrame(links + links[:2], "src string, dst string")).collect()
    assert {r["node"]: (r["component"], r["size"], r["region"]) for r in rows} == regions_by_closure(links) and len(rows) == len({n for p in links for n in p})


def test_one_draw_finds_a_core_among_many_dead_ends(spark, monkeypatch):
    draws, least_labels = [], regions._least_labels
    monkeypatch.setattr(regions, "_least_labels", lambda edges, seed: draws.append(seed) or least_labels(edges, seed))
    links = [("a", "b"), ("b", "a")] + [(f"in{i}", "a") for i in range(100)] + [("b", f"out{i}") for i in range(100)]
    rows = regions.link_regions(spark.createDataFrame(links, "src string, dst string")).collect()
    assert {r["node"]: (r["component"], r["size"], r["region"]) for r in rows} == regions_by_closure(links)
    assert len(draws) == 1


def test_no_links_no_regions(spark):
    assert regions.link_regions(spark.createDataFrame([], "src string, dst string")).count() == 0


def opinions_by_search(lines, titles, classes):
    split = lambda t: re.findall("[a-z0-9_]+", (t or "").lower())
    found = defaultdict(lambda: [0, set(), 0, 0])
    for title in {t for t in titles if split(t)}:
        phrase = split(title)
        for file, text in lines:
            words = split(text)
            for at in range(len(words)):
                if words[at:at + len(phrase)] == phrase:
                    rest = Counter(classes.get(w) for w in words[:at] + words[at + len(phrase):])
                    row = found[title]
                    row[0] += 1
                    row[1].add(file)
                    row[2] += rest[0]
                    row[3] += rest[1]
    return {t: (n, len(files), p, m, (p - m) / (p + m) if p + m else None) for t, (n, files, p, m) in found.items()}


def test_title_opinions_equal_a_search_of_all_places(spark):
    rng, words = random.Random(3), ["good", "bad", "red", "fox", "the", "a"]
    lines = [("w1", "The good Red Fox, red fox"), ("w1", ""), ("w2", None), ("w2", "red"), ("w2", "good good good")]
    lines += [(f"w{rng.randrange(4)}", " ".join(rng.choice(words) for _ in range(rng.randrange(12)))) for _ in range(60)]
    lines += lines[:9]
    titles = ["Red Fox", "red, fox!", "Red Fox", "Good", "good good", "The Bad Red Fox", "?!", "", None, "unheard of", "a a a", "fox the"]
    classes = {"good": 0, "bad": 1, "fox": 1}
    got = mentions.title_opinions(spark.createDataFrame(lines, "file string, text string").repartition(3), spark.createDataFrame([(t,) for t in titles], "title string"),
                                  spark.createDataFrame(list(classes.items()), "word string, class_id int")).collect()
    want = opinions_by_search(lines, titles, classes)
    assert {r["title"]: tuple(r)[1:] for r in got} == want and len(got) == len(want)


def activation(seconds, account, device, model):
    parts = [f"<{tag}>{value}</{tag}>" for tag, value in (("account-number", account), ("device-id", device), ("model", model)) if value is not None]
    return f'<activation timestamp="{seconds}" type="phone">{"".join(parts)}</activation>'


@pytest.mark.parametrize("order", [(0, 1, 2, 3), (3, 2, 1, 0)])
def test_phone_history_in_any_order_of_files(spark, tmp_path, order):
    files = [[(100, "0123", "d1", "m"), (100, "123", "d9", None)], [(300, "0123", "d2", "m"), (100, "0123", "d0", "z")],
             [(200, "0123", "d3", None), (200, "0123", "d3", "a"), ("", "5", "d", "m"), (5, "", "d", "m"), (5, "6", None, "m")]]
    files.append(files[0])  # delivered again under another name
    paths = jobs.StreamPaths(str(tmp_path / "in" / "*"), str(tmp_path / "table"), str(tmp_path / "checkpoint"))
    for i in order:
        content = f"<activations>{''.join(activation(*a) for a in files[i])}</activations>"
        spark.createDataFrame([(f"f{i}", content)], "file string, content string").coalesce(1).write.parquet(str(tmp_path / "in" / str(i)))
        got = jobs.account_phones_stream(spark, paths, merge_every=2)
    seconds = [F.unix_seconds(c).alias(c) for c in ("valid_from", "valid_to")]
    rows = sorted(tuple(r) for r in got.select("account_number", *seconds, "device_id", "model").collect())
    assert rows == [("0123", 100, 200, "d1", "m"), ("0123", 200, 300, "d3", "a"), ("0123", 300, None, "d2", "m"), ("123", 100, None, "d9", None)]
    assert jobs.incomplete_activations(spark, paths).count() == 3
