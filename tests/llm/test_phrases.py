"""Phrases against a plain count of all word runs."""

import random
import re
from collections import Counter

from cargosight.llm.phrases import SIEVED, _sieve, _spell, mine_phrases


def plain(rows, least, top):
    counts, n = {}, Counter()
    for text, lang in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for k in range(1, 6):
                for i in range(len(words) - k + 1):
                    counts.setdefault(lang, Counter())[tuple(words[i:i + k])] += 1
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p in found for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and found[p] >= f[p[i:j]]}
        scored = []
        for p, a in found.items():
            score, k = min((1000 * a * n[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            if p not in inside:
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def test_matches_plain_count(spark):
    # Made-up words; lines repeat within and across texts.
    rng = random.Random(11)
    words = ["The", "of", "é", "ÀB", "x-y", "日本", "new", "york", "a", "b"]
    lines = [" ".join(rng.choices(words, k=rng.randrange(1, 40))) for _ in range(12)]
    rows = [(None, "en"), ("", None), (" \t\n", "en"), ("a " * 3000, "en"), ("new york " * 500, None), (".,;", "fr")]
    for _ in range(300):
        body = [rng.choice(lines) if rng.random() < 0.5 else " ".join(rng.choices(words, k=rng.randrange(12))) for _ in range(rng.randrange(9))]
        rows.append((rng.choice([". ", "\n", "  ", " , "]).join(body), rng.choice(["en", "en", "de", None])))
    rows += rows[-40:]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, times int, phrase string").repartition(3)
    for least, top in ((7, 60), (3, 10**6)):
        assert sorted(map(tuple, mine_phrases(docs, least, top).collect())) == plain(rows, least, top)


def test_products_beyond_64_bits(spark):
    row = spark.sql("SELECT (cast(1000 as decimal(38,0)) * 4000000000 * 9000000000000) div (cast(5000000001 as decimal(38,0)) * 4000000007) s").first()
    assert row.s == 1000 * 4000000000 * 9000000000000 // (5000000001 * 4000000007)


def test_empty_table(spark):
    assert mine_phrases(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_few_rare_phrases_are_spelled_out(spark):
    # Made-up words. All pairs are frequent, but hardly any triple is.
    rng = random.Random(5)
    docs = spark.createDataFrame([(" ".join(rng.choices("abcdefghijkl", k=400)), "en", 400, 1) for _ in range(20)], "chunk string, lang string, own bigint, times bigint")
    sieves = []
    for size in range(1, SIEVED + 1):
        sieves = [*sieves, _sieve(docs, size, 20, sieves)]
    used = docs.mapInArrow(lambda batches: _spell(batches, sieves), "lang string, phrase string, times bigint")
    counts = Counter()
    for row in used.collect():
        counts[row.phrase] += row.times
    assert len(counts) < 200 and sum(len(phrase.split()) == 2 for phrase in counts) == 144
