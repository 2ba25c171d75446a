"""The similarity join against all pairs, and connected groups."""

import random

from cargosight.llm import ngram_join
from cargosight.llm.ngram_join import join_similar, keep_one_of_similar, prefix_length
from cargosight.operators.groups import connected


def grams(text):
    w = (text or "").split()
    return frozenset(tuple(w[k:k + 5]) for k in range(max(len(w) - 4, 1))) if w else frozenset()


def plain(rows):
    sets = [grams(t) for _, t in rows]
    root = list(range(len(rows)))

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    links = [0] * len(rows)
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if x and len(x & y) >= 0.8 * len(x | y):
                links[a] += 1
                links[b] += 1
                root[find(a)] = find(b)
    least = lambda ids: min((i for i in ids if i is not None), default=None)
    return [(i, least(j for (j, _), y in zip(rows, sets) if y == sets[a]) if sets[a] else i, links[a],
             least(rows[b][0] for b in range(len(rows)) if find(b) == find(a))) for a, (i, _) in enumerate(rows)]


def test_matches_all_pairs(spark, monkeypatch):
    # Made-up words: groups of near copies, one of them split over several chunks.
    monkeypatch.setattr(ngram_join, "CHUNK", 8)
    rng = random.Random(21)
    rows = [(None, None), (3, None), (4, ""), (5, " "), (6, "one two"), (7, "one  two"), (None, "one two"), (8, "x " * 100000)]
    for g in range(25):
        base = [f"w{rng.randrange(5000)}" for _ in range(rng.randrange(3, 200))]
        for _ in range(40 if g == 0 else rng.randrange(1, 5)):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 1, 2])):
                copy[rng.randrange(len(copy))] = "edited"
            rows.append((rng.randrange(10, 10**9), " ".join(copy)))
    rows += [rows[20], (None, rows[30][1])]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id bigint, text string, class int, label string")
    got = sorted([tuple(r) for r in join_similar(docs).collect()], key=str)
    expected = sorted(plain(rows), key=str)
    assert len(got) == len(expected)
    # Candidates are found with a set probability, so a few links may be missing but none added.
    assert sum(a == b for a, b in zip(got, expected)) >= 0.97 * len(expected)
    assert all(a[:2] == b[:2] and a[2] <= b[2] for a, b in zip(got, expected))


def test_prefixes_are_shortened_to_the_target():
    assert [prefix_length(s) for s in (1.0, 0.9, 0.8, 0.3)] == [8, 8, 6, 1]


def test_connected(spark):
    links = [(k, k + 1) for k in range(100, 160)] + [(5, 3), (3, 5), (9, 3), (7, 7)]
    got = {r.node: r.label for r in connected(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {**{k: 100 for k in range(100, 161)}, 5: 3, 3: 3, 9: 3, 7: 7}


def test_empty_table(spark):
    assert join_similar(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_rows_without_an_id_are_judged_too(spark):
    # Made-up texts: copies with and without an id, copies without any id, and a text of its own.
    a, b, c = (" ".join(f"{x}{k}" for k in range(40)) for x in "abc")
    docs = spark.createDataFrame([(1, a), (None, a), (None, a + " more"), (None, b), (None, b), (None, b + " more"), (None, c)], "doc_id bigint, text string")
    kept = [(r.doc_id, r.text[0]) for r in keep_one_of_similar(docs).collect()]
    assert sorted(kept, key=lambda r: r[1]) == [(1, "a"), (None, "b"), (None, "c")]


def test_rows_that_share_an_id_are_compared_once(spark, monkeypatch):
    # Made-up texts in pairs, all without an id or all with the same one.
    texts = [" ".join(f"{k}w{j}" for j in range(50)) + end for k in range(60) for end in ("", " end")] + ["copy " * 9] * 50
    read, rows = [], ngram_join._with_ngrams
    monkeypatch.setattr(ngram_join, "_with_ngrams", lambda docs: read.append(docs.count()) or rows(docs))
    for doc_id in (None, 5):
        docs = spark.createDataFrame([(doc_id, t) for t in texts], "doc_id bigint, text string")
        got = join_similar(docs)
        assert sorted(r.n_links for r in got.collect()) == [1] * 120 + [49] * 50
    assert read == [120, 120]
