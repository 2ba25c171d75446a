"""SentencePiece encoding: the library's own best-score segmentation, exact round trips, giant texts."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from cargosight.llm.pieces import PieceModel, Segmenter, decode, decode_texts, encode_texts
from cargosight.llm.textblocks import text_bytes


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model(path):
    return PieceModel.read(path)


TEXTS = ["", " ", "  two  spaces ", "Hello world", "naïve café\n\tcode {x: 1}", "日本語 🙂 ▁ low bar", "\x00\x7f", "aaaaaaaaaaaaaaaaaaaaaaaa", "ünïcödé" * 30]


def test_pieces_have_the_best_score(model):
    segmenter = Segmenter(model)
    names = {bytes(model.data[a:b]): i for i, (a, b) in enumerate(zip(model.offsets, model.offsets[1:])) if model.usable[i]}

    def best(data):
        score = [0.0] + [-np.inf] * len(data)
        for end in range(1, len(data) + 1):
            for start in range(max(end - 48, 0), end):
                piece = data[start:end]
                if piece in names:
                    score[end] = max(score[end], score[start] + model.scores[names[piece]])
                elif start == 0 or score[start] > -np.inf:
                    try:
                        if len(piece.decode()) == 1:
                            score[end] = max(score[end], score[start] + segmenter.unknown)
                    except UnicodeDecodeError:
                        pass
        return score[-1]

    ids, first = segmenter.encode(*text_bytes(pa.array(TEXTS)))
    for k, text in enumerate(TEXTS):
        own, total, left = ids[first[k]:first[k + 1]], 0.0, 0
        for i in own:
            if model.usable[i]:
                total += model.scores[i]
            else:  # the first byte of a character stands for all of it
                total += segmenter.unknown if model.data[model.offsets[i]] & 0xC0 != 0x80 else 0
        assert total == pytest.approx(best(b" " + text.encode()) if text else 0), text


def test_same_as_the_library_for_a_score_model(path, model, tmp_path):
    # The same pieces read as a best-score (unigram) model: field 3 of the trainer settings is its type.
    data = open(path, "rb").read()
    at = data.rfind(b"\x18\x02")
    library = None
    while at > 0 and library is None:
        changed = tmp_path / "unigram.model"
        changed.write_bytes(data[:at] + b"\x18\x01" + data[at + 2:])
        try:
            library = sentencepiece.SentencePieceProcessor(model_file=str(changed))
            if library.encode("unbelievable words") == sentencepiece.SentencePieceProcessor(model_file=path).encode("unbelievable words"):
                library = None
        except Exception:
            library = None
        at = data.rfind(b"\x18\x02", 0, at)
    if library is None:
        pytest.skip("the model's type can't be changed in place")
    texts = ["unbelievable words", "The quick brown fox", "Guten Morgen", "x = [1, 2, 3]", "日本語", "été"]
    ids, first = Segmenter(model).encode(*text_bytes(pa.array(texts)))
    assert [ids[a:b].tolist() for a, b in zip(first, first[1:])] == library.encode(texts)


def test_round_trip(spark, sf_dir, model):
    rng = random.Random(31)
    # Made-up giant texts, one without any space.
    giants = ["".join(rng.choices("abc déf日\n", k=60000)), "".join(rng.choices("etaoin", k=90000))]
    rows = [(k, t) for k, t in enumerate([*TEXTS, None, *giants, giants[0]])] + [(1, "again"), (None, "no id")]
    docs = spark.createDataFrame([(*r, 5) for r in rows], "doc_id bigint, text string, pieces int")
    got = decode_texts(encode_texts(docs, model), model).collect()
    assert len(got) == len(rows)
    assert all(r.text == r.decoded and (r.pieces is None) == (r.text is None) for r in got)
    whole, first = Segmenter(model).encode(*text_bytes(pa.array(giants)))
    score = lambda ids: sum(model.scores[i] if model.usable[i] else 0 for i in ids)
    for k, text in enumerate(giants):
        cut = next(r.pieces for r in got if r.text == text)
        assert score(cut) == pytest.approx(score(whole[first[k]:first[k + 1]]))
        assert decode(model, np.array(cut), np.array([0, len(cut)]))[0].as_py() == text
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    assert decode_texts(encode_texts(docs, model), model).filter("not text <=> decoded").count() == 0
    assert encode_texts(docs.limit(0), model).count() == 0
    checked = encode_texts(docs, model, check=True)
    assert checked.filter("not round_trip").count() == 0
    assert checked.drop("round_trip").exceptAll(encode_texts(docs, model)).count() == 0
