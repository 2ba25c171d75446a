"""Benchmark leaks: recall on edited copies, exact edit distances and odd rows."""

import random

import numpy as np
import pyarrow as pa

from cargosight.llm import benchmark_leaks
from cargosight.llm.benchmark_leaks import best_match, find_leaks, remove_leaking


def plain_match(item, text):
    row = [0] * (len(text) + 1)
    for word in item:
        new = [row[0] + 1]
        for k, other in enumerate(text):
            new.append(min(row[k] + (word != other), row[k + 1] + 1, new[-1] + 1))
        row = new
    return min(row)


def edits(a, b):
    return plain_match([-1, *a, -2], [-1, *b, -2]) if len(b) else len(a)


def test_best_match_is_the_exact_distance():
    rng = random.Random(11)
    for _ in range(500):
        item, text = ([rng.randrange(4) for _ in range(rng.randrange(1, 9))] for _ in range(2))
        cost, start, end = best_match(np.array(item, np.uint64), np.array(text, np.uint64))
        assert cost == plain_match(item, text)
        assert cost == edits(item, text[start:end]) or start == end


def test_recall_and_clean_texts(spark):
    # Made-up words; each document holds one item with up to a fifth of its words edited.
    rng = random.Random(12)
    word = lambda: "".join(rng.choices("abcdefghij", k=rng.randrange(2, 8)))
    items = [[word() for _ in range(rng.randrange(15, 55))] for _ in range(60)]
    rows, planted = [], set()
    for i in range(900):
        text = [word() for _ in range(rng.randrange(200))]
        if i % 3:
            k = rng.randrange(len(items))
            leak = list(items[k])
            for _ in range(rng.randrange(len(leak) // 5 + 1)):
                at = rng.randrange(len(leak))
                leak[at:at + rng.randrange(2)] = [word()] if rng.random() < 0.7 else []
            at = rng.randrange(len(text) + 1)
            text[at:at] = leak
            planted.add((i, k))
        rows.append((i, rng.choice([" ", "\n", ", "]).join(text).upper() if i % 2 else " ".join(text)))
    rows += [(None, " ".join(items[0])), (2000, None), (2001, ""), (2002, "x " * 500000)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, text string, item_id int")
    bench = spark.createDataFrame([(k, " ".join(x)) for k, x in enumerate(items)] + [(90, None), (91, ""), (92, "of the"), (None, "a b c d e f g h i")], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(docs, bench).collect()}
    assert (None, 0) in found
    found.remove((None, 0))
    assert not found - planted
    assert len(found) >= 0.95 * len(planted)
    left = {r.doc_id for r in remove_leaking(docs, bench).collect()}
    assert left == {r[0] for r in rows} - {i for i, _ in found} - {None}
    assert find_leaks(docs, bench.limit(0)).count() == 0 and find_leaks(docs.limit(0), bench).count() == 0


def test_edited_items_beside_other_items(spark):
    # Made-up words; items with a tenth of their words replaced stand right beside whole and half items.
    rng = random.Random(13)
    word = lambda: "".join(rng.choices("abcdefghij", k=rng.randrange(4, 9)))
    items = [[word() for _ in range(50)] for _ in range(30)]
    rows, planted = [], set()
    for i in range(60):
        edited, whole, half = rng.sample(range(len(items)), 3)
        leak = list(items[edited])
        for at in rng.sample(range(50), 5):
            leak[at] = word()
        parts = [leak, items[whole] if i % 2 else items[whole][:25], items[half][25:]]
        planted |= {(i, edited)} | ({(i, whole)} if i % 2 else set())
        rows.append((i, " ".join(sum(parts if i % 4 < 2 else parts[::-1], []))))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    bench = spark.createDataFrame([(k, " ".join(x)) for k, x in enumerate(items)], "item_id bigint, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, bench).collect()} == planted


def test_parts_of_a_long_text_give_the_same_matches(monkeypatch):
    # Made-up words from a small vocabulary, so that many items hold each group.
    rng = random.Random(14)
    items = [" ".join(rng.choices("abcd", k=rng.randrange(8, 30))) for _ in range(40)]
    texts = [" ".join(rng.choices("abcd", k=n)) + " " + rng.choice(items) for n in (0, 3, 400, 900)]
    block = benchmark_leaks._words(pa.record_batch([pa.array(texts)], ["text"]))

    def best():
        found = {}
        for doc, item, similarity, *_ in benchmark_leaks._Items(list(range(len(items))), items, 0.8).find(*block):
            found[doc, item] = max(found.get((doc, item), 0), similarity)
        return found

    whole = best()
    monkeypatch.setattr(benchmark_leaks, "PAIRS", 50)
    cut = best()
    assert whole.keys() & cut.keys() and len(whole.keys() ^ cut.keys()) <= 0.02 * len(whole)
