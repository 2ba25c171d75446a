"""Repeated passages against a plain reading of the rule."""

import random
import re

from cargosight.llm.substring_dedup import remove_repeated_passages


def plain(rows, size):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in rows]
    first = {}
    for (i, _), w in zip(rows, words):
        for k in range(len(w) - size + 1):
            if i is not None:
                key = tuple(w[k:k + size])
                first[key] = min(first.get(key, i), i)
    out = []
    for (i, _), w in zip(rows, words):
        gone = set()
        for k in range(len(w) - size + 1):
            if first.get(tuple(w[k:k + size]), 1 << 62) < (1 << 62 if i is None else i):
                gone.update(range(k, k + size))
        out.append((i, len(w), " ".join(x for k, x in enumerate(w) if k not in gone), len(gone)))
    return sorted(out, key=str)


def test_matches_plain_reading(spark):
    # Made-up words; passages repeat across and within rows, and some rows are odd.
    rng = random.Random(5)
    words = ["ab", "é", "c d", "x,", "日本", "end."]
    passages = [[rng.choice(words) for _ in range(n)] for n in (8, 9, 12, 30)]
    rows = [(None, None), (3, None), (4, ""), (5, " \t\n"), (5, "a b"), (5, " ".join(passages[3])), (6, "x" * 5000)]
    for i in range(60):
        w = []
        for _ in range(rng.randrange(5)):
            w += rng.choice(passages) if rng.random() < 0.6 else [f"w{rng.randrange(10**6)}"] * rng.randrange(9)
        rows.append((rng.randrange(40), rng.choice([" ", "\n", "  \x0b"]).join(w)))
    rows.append((None, rows[-1][1]))
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id bigint, text string, block string, bucket int")
    got = [(r.doc_id, r.n_words, r.kept_text, sum(s.length for s in r.spans)) for r in remove_repeated_passages(docs, 8).collect()]
    assert sorted(got, key=str) == plain(rows, 8)


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
