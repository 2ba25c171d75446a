"""Personal data: base kinds against their patterns, weak supervision, masking and odd rows."""

import random
import re

from cargosight.llm.personal_data import _candidates, base_spans, find_personal_data, learn_credentials

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain(text):
    out = []
    for order, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m[0] if "0" <= c <= "9"]
            luhn = sum(d if k % 2 == 0 else 2 * d - 9 * (d > 4) for k, d in enumerate(digits[::-1])) % 10 == 0
            if kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")) or kind == "card" and 12 <= len(digits) <= 19 and luhn or kind == "phone" and 9 <= len(digits) <= 15:
                out.append((m.start(), order, m.end(), kind))
    return [(a, b, kind) for a, _, b, kind in sorted(out)]


def test_base_kinds_match_their_patterns():
    # Random strings and made-up addresses and numbers.
    rng = random.Random(7)
    pieces = ["a@b.c", "@", ".", "x_", "+1 (555) 010-9999", "4111 1111 1111 1111", "10.0.0.256", "1.2.3.4", "5", "00", "-", " ", "é", "+", "(", "b-c.d", "%"]
    for _ in range(4000):
        text = "".join(rng.choices(pieces, k=rng.randrange(12)))
        assert base_spans(text) == plain(text)


def test_long_runs_take_linear_time():
    for unit in ("a", "1", "1.", "+1 ", "@", "a.", "-", "+"):
        base_spans(unit * 300000 + "@")
    assert [c[:2] for c in _candidates("x" * 2_000_000 + " a1", [])] == [(2_000_001, 2_000_003)]


def test_learned_spans_and_masking(spark):
    # Made-up credentials among plain numbers.
    rng = random.Random(8)
    rows = [(i, f"In 2019 we saw {rng.randrange(900)} birds. password={rng.getrandbits(64):x}9a1b and page {i} of 300.") for i in range(60)]
    rows += [(100, "mail x@y.org, call +1 (555) 010-9999"), (101, None), (102, ""), (102, "no digits"), (None, "7" * 200000)]
    docs = spark.createDataFrame([(*r, "s") for r in rows], "doc_id bigint, text string, spans string")
    got = find_personal_data(docs, learn_credentials(docs), mask=True).collect()
    assert [[s.kind for s in r.spans] for r in got[:60]] == [["credential"]] * 60
    assert all("password" not in r.text and "<credential> and page" in r.text for r in got[:60])
    assert got[60].text == "mail <email>, call <phone>"
    assert [(r.text, r.spans) for r in got[61:]] == [(None, []), ("", []), ("no digits", []), ("7" * 200000, [])]
    assert find_personal_data(docs.limit(0), learn_credentials(docs.limit(0))).count() == 0
