"""Suffix arrays, and repeated byte strings, against a plain reading of the rule."""

import random
from collections import Counter

import numpy as np

from cargosight.llm.suffix_array import common_prefixes, suffix_array
from cargosight.llm.suffix_dedup import remove_repeated_strings


def test_suffix_array_and_common_prefixes():
    rng = random.Random(3)
    for text in [b"", b"a", b"banana", b"a" * 300, bytes(rng.choices(b"ab\x00", k=2000)), b"abcdefghij" * 40 + b"x" + b"abcdefghij" * 40]:
        data = np.frombuffer(text, np.uint8)
        order = suffix_array(data)
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        common = common_prefixes(data, order)
        for k in range(1, len(text)):
            a, b = text[order[k - 1]:], text[order[k]:]
            n = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
            assert common[k] == n


def plain(rows, size):
    texts = [(t or "").encode() for _, t in rows]
    times = Counter(t[k:k + size] for t in texts for k in range(len(t) - size + 1))
    out = []
    for (i, _), t in zip(rows, texts):
        gone = np.zeros(len(t) + 1, bool)
        for k in range(len(t) - size + 1):
            if times[t[k:k + size]] > 1:
                gone[k:k + size] = True
        runs = int(np.sum(gone[:-1] & ~np.r_[False, gone[:-2]])) if t else 0
        out.append((i, len(t), bytes(b for b, g in zip(t, gone) if not g), int(gone.sum()), runs))
    return sorted(out, key=str)


def test_matches_plain_reading(spark):
    # Made-up text with repeats inside, across and at the edges of rows.
    rng = random.Random(9)
    passages = ["".join(rng.choices("abcdeé \n", k=n)) for n in (20, 21, 40, 90, 200)]
    rows = [(None, None), (1, ""), (1, "short"), (2, "z" * 70), (2, passages[4]), (2, passages[4])]
    for i in range(80):
        text = "".join(rng.choice(passages)[rng.randrange(5):] if rng.random() < 0.5 else "".join(rng.choices("abcdefgh", k=rng.randrange(60))) for _ in range(rng.randrange(5)))
        rows.append((rng.randrange(50), text))
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, text string, block int")
    got = [(r.doc_id, r.n_bytes, bytes(r.kept), sum(s.length for s in r.spans), len(r.spans)) for r in remove_repeated_strings(docs, 20).collect()]
    assert sorted(got, key=str) == plain(rows, 20)


def test_empty_table(spark):
    assert remove_repeated_strings(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
