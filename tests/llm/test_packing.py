"""Packed sequences: the tokenizer's own ids, no gaps, and close to the fewest sequences."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from cargosight.llm.packing import OpenSequences, pack_documents


@pytest.fixture(scope="module")
def tokenizer() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def test_pieces_are_whole_documents(spark, tokenizer):
    # Made-up texts; some are odd on purpose.
    rng = random.Random(3)
    words = ["Hello", "world's", "ΑΣ", "日本語", "x1y2", "é", "<|endoftext|>", "don", "'t", "…", "\x1c", " b"]
    rows = [(None, None), (1, None), (2, ""), (2, " \t\n"), (3, "a" * 3000), (4, "a b\x0bc\rd")]
    rows += [(i, rng.choice([" ", "\n", "  "]).join(rng.choices(words, k=rng.choice([1, 5, 20, 90])))) for i in range(5, 200)]
    docs = spark.createDataFrame([(*r, 7, "x") for r in rows], "doc_id bigint, text string, length int, ids string").repartition(5)
    size = 64
    packed = pack_documents(docs, tokenizer, size).collect()

    plain = Tokenizer.from_str(tokenizer)
    expected = sorted(str((i, plain.encode(t or "", add_special_tokens=False).ids + [1])) for i, t in rows)
    by_doc = defaultdict(dict)
    for r in packed:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length and r.start == r.piece * size
        by_doc[r.doc_id].setdefault(r.piece, []).append(ids)
    single = sorted(str((i, sum((p[k][0] for k in sorted(p)), []))) for i, p in by_doc.items() if all(len(x) == 1 for x in p.values()))
    assert len(single) > 150 and set(single) <= set(expected)
    assert sum(r.length for r in packed) == sum(len(plain.encode(t or "", add_special_tokens=False).ids) + 1 for _, t in rows)

    sequences = defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= size
    fewest = -(-sum(r.length for r in packed) // size)
    assert len(sequences) <= 1.1 * fewest


def test_fullest_sequence_closes_first():
    open_ = OpenSequences(10, most=2)
    assert [open_.place(n) for n in (7, 6, 5)] == [(0, 0), (1, 0), (2, 0)]  # the third closes sequence 0
    assert open_.place(3) == (1, 6)
    assert open_.place(3) == (2, 5)
    assert open_.place(10) == (3, 0)


def test_empty_table(spark, tokenizer):
    assert pack_documents(spark.createDataFrame([], "doc_id bigint, text string"), tokenizer).count() == 0
