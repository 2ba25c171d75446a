"""Fingerprints: likeness against exact shingle sets, and neighbours by descending id."""

import hashlib
import random

import pyarrow as pa

from cargosight.llm.document_sketch import containment, fingerprint_with_neighbours, half_replaced, likeness, merged, sketches


def shingles(text):
    w = text.split()
    return {tuple(w[k:k + 5]) for k in range(max(len(w) - 4, 1))} if w else set()


def test_likeness_is_near_the_exact_one():
    rng = random.Random(1)
    for share in (0, 0.3, 0.8, 1):
        a = [f"w{rng.randrange(10**6)}" for _ in range(20000)]
        b = a[:int(20000 * share)] + [f"v{rng.randrange(10**6)}" for _ in range(20000 - int(20000 * share))]
        one, two = sketches(pa.array([" ".join(a), " ".join(b)]))
        x, y = shingles(" ".join(a)), shingles(" ".join(b))
        assert abs(likeness(one, two) - len(x & y) / len(x | y)) < 0.05


def test_odd_texts():
    made = sketches(pa.array([None, "", " \n", "one", "one", "two words", "a b c d e", "a b c d e a b c d e"]))
    assert [len(x) for x in made[:3]] == [0, 0, 0]
    assert made[3].tolist() == made[4].tolist() != made[5].tolist()
    assert all(len(x) for x in made[3:])


def test_neighbours(spark):
    rng = random.Random(2)
    rows = [(i, "".join(rng.choices("ab é日\n", k=rng.randrange(60)))) for i in rng.sample(range(-500, 500), 300)]
    rows += [(2000, None), (2001, "")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, text string, place int")
    got = {r.doc_id: r for r in fingerprint_with_neighbours(docs).collect()}
    assert len(got) == len(rows)
    ordered = sorted(rows, reverse=True)
    for (i, text), (_, after) in zip(ordered, ordered[1:] + ordered[:1]):
        edited = half_replaced(text or "", after or "")
        assert got[i].n_chars == len(text or "")
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        a, b, c = sketches(pa.array([text, edited, after], pa.string()))
        assert (got[i].near_edited, got[i].near_next) == (likeness(a, b), likeness(a, c))


def test_repeated_and_missing_ids_and_empty_table(spark):
    rows = [(1, "a b"), (1, "a b"), (None, "c"), (None, None)]
    assert fingerprint_with_neighbours(spark.createDataFrame(rows, "doc_id bigint, text string")).count() == 4
    assert fingerprint_with_neighbours(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_a_short_text_inside_a_long_one():
    rng = random.Random(3)
    words = [f"w{rng.randrange(10**6)}" for _ in range(50000)]
    inside, half = words[900:1300], words[900:1700] + [f"v{k}" for k in range(800)]
    long, short, mixed, other, tiny = sketches(pa.array([" ".join(x) for x in (words, inside, half, [f"u{k}" for k in range(400)], ["a"])]))
    assert likeness(short, long) < 0.02 and containment(short, long) == 1
    assert abs(containment(mixed, long) - 0.5) < 0.12 and containment(other, long) == 0
    assert containment(tiny, tiny) == 1 and containment(long[:0], long) is None


def test_merging_gives_the_sketch_of_both_texts():
    one, two, few = ([f"{x}{k}" for k in range(n)] for x, n in (("a", 300), ("b", 500), ("c", 5)))
    made = sketches(pa.array([" ".join(x) for x in (one, two, few)]))
    assert merged(made[0], made[1]).tolist() == sorted({*made[0].tolist(), *made[1].tolist()})
    assert merged(made[2], made[2]).tolist() == made[2].tolist() and merged(made[2], made[2][:0]).tolist() == made[2].tolist()
