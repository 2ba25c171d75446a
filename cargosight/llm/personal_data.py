"""Personal data in texts: fixed patterns, and further spans by weak supervision.

E-mail and IP addresses, card and phone numbers are found by their patterns. Other tokens with a
digit, such as account keys, are candidates for a fifth kind, ``credential``. Four labelers vote on
each: its shape, a gazetteer of names like ``password``, the word before it, and how often letters
and digits alternate. No votes are known to be right. Expectation-maximisation estimates how
reliable each labeler is from the votes on all candidates of the corpus, and the probabilities that
follow train the classifier that decides on spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargosight.llm.textblocks import slices, text_bytes

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "credential")

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TOKEN = re.compile(r"(?<!\S)[^\s0-9]*+[0-9]\S*")  # tried once per token, so long ones take linear time
_ENDS = ".,;:!?()[]{}\"'"

_NAMES = re.compile(r"(?i)(password|passwd|pwd|secret|token|api_?key|access_?key|pin|ssn|iban|passport|account|login)\W?")
_COUNTED = re.compile(r"(?i)(page|chapter|section|version|figure|table|volume|copyright|year|no)\W?")
_KEY = re.compile(r"[A-Za-z0-9_=:/+-]{12,}")
_NUMBER = re.compile(r"[0-9]+([.,:/-][0-9]+)*%?")

Span = tuple[int, int, str]


def _emails(text: str) -> Iterator[Span]:
    """Each at sign is read outwards, which takes linear time on texts without spaces too."""
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL_PART:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            last = domain.end()
            yield start, last, "email"
        at = text.find("@", max(at + 1, last))


def _ips(text: str) -> Iterator[Span]:
    for run in _DOTTED.finditer(text):
        parts = run[0].split(".")
        at = run.start()
        for k in range(0, len(parts) - 3, 4):
            own = parts[k : k + 4]
            end = at + sum(map(len, own)) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in own):
                yield at, end, "ip"
            at = end + 1


def _luhn(digits: str) -> bool:
    return sum(int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def _cards(text: str) -> Iterator[Span]:
    for run in _CARD.finditer(text):
        digits = run[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and _luhn(digits):
            yield *run.span(), "card"


def _phones(text: str) -> Iterator[Span]:
    for run in _PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in run[0]) <= 15:
            yield *run.span(), "phone"


def base_spans(text: str) -> list[Span]:
    """E-mail and IP addresses, card and phone numbers, by start and then kind."""
    found = [*_emails(text), *_ips(text), *_cards(text), *_phones(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def _candidates(text: str, taken: list[Span]) -> Iterator[tuple[int, int, int, int]]:
    """Start, end, votes and features of tokens with a digit that touch no span so far."""
    k = 0
    taken = sorted(taken)
    for token in _TOKEN.finditer(text):
        word = token[0].strip(_ENDS)
        start = token.start() + token[0].index(word) if word else token.end()
        end = start + len(word)
        while k < len(taken) and taken[k][1] <= start:
            k += 1
        if word and not (k < len(taken) and taken[k][0] < end):
            before = text[max(start - 40, 0) : start].split()[-1:]
            yield start, end, *_describe(word, before[0] if before else "")


def _describe(word: str, before: str) -> tuple[int, int]:
    """The labelers' votes (0 no, 1 none, 2 yes; base 3) and the classifier's features (bits)."""
    number, digits = _NUMBER.fullmatch(word), sum(c.isdigit() for c in word)
    turns = sum(a.isdigit() != b.isdigit() for a, b in zip(word, word[1:], strict=False))
    named = _NAMES.match(word)
    votes = (
        2 if _KEY.fullmatch(word) and digits < len(word) else 0 if number or len(word) < 8 else 1,
        2 if named and named.end() < len(word) else 0 if number and len(word) < 12 else 1,
        2 if _NAMES.fullmatch(before) else 0 if _COUNTED.fullmatch(before) else 1,
        2 if turns >= 4 else 0 if turns < 2 else 1,
    )
    features = (len(word) >= 8, len(word) >= 12, len(word) >= 20, bool(number), turns >= 2, turns >= 4, "=" in word or ":" in word, bool(named), bool(_NAMES.fullmatch(before)))
    return sum(v * 3**k for k, v in enumerate(votes)), sum(int(f) << k for k, f in enumerate(features))


_LABELERS, _FEATURES = 4, 9


@dataclass(frozen=True)
class CredentialModel:
    #: The probability of a credential for each combination of features.
    chance: np.ndarray
    #: For each labeler, the chances of the votes no, none and yes on other tokens and on credentials.
    reliability: np.ndarray


def _estimate(votes: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over distinct combinations of votes: probabilities and reliabilities."""
    each = votes[:, None] // 3 ** np.arange(_LABELERS) % 3
    chance = 1 / (1 + np.exp(-1.5 * (each - 1).sum(axis=1)))
    reliability = np.zeros((_LABELERS, 2, 3))
    for _ in range(50):
        weight = np.stack([1 - chance, chance]) * times
        for vote in range(3):
            reliability[:, :, vote] = (weight @ (each == vote)).T
        # A labeler starts out as right more often than not, which also keeps rare votes from certainty.
        reliability += np.array([[3, 2, 1], [1, 2, 3]])
        reliability /= reliability.sum(axis=2, keepdims=True)
        share = (weight.sum(axis=1) + 1) / (times.sum() + 2)
        likely = np.log(share)[:, None] + sum(np.log(reliability[k][:, each[:, k]]) for k in range(_LABELERS))
        chance = 1 / (1 + np.exp(np.clip(likely[0] - likely[1], -50, 50)))
    return chance, reliability


def _fit(features: np.ndarray, target: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Logistic regression on weighted combinations of features, by Newton's method."""
    bits = lambda x: np.column_stack([np.ones(len(x)), x[:, None] >> np.arange(_FEATURES) & 1])
    x, weights = bits(features), np.zeros(_FEATURES + 1)
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (times * (target - chance)) - weights
        weights += np.linalg.solve((x * (times * chance * (1 - chance))[:, None]).T @ x + np.eye(len(weights)), slope)
    return 1 / (1 + np.exp(-np.clip(bits(np.arange(1 << _FEATURES)) @ weights, -30, 30)))


def _interesting(part: pa.RecordBatch) -> list[int]:
    """Rows whose text has a digit or an at sign; no other can hold a span."""
    data, offsets = text_bytes(part.column("text"))
    marks = np.r_[0, np.cumsum(((data >= 48) & (data < 58)) | (data == 64))][offsets]
    return np.flatnonzero(np.diff(marks)).tolist()


def learn_credentials(docs: DataFrame) -> CredentialModel:
    """Learn from the candidates in all texts of ``docs``.

    Tasks count equal combinations of votes and features. Their number is fixed, at most
    3**4 * 2**9, so what comes to the driver doesn't grow with the corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = [0]
            for k in _interesting(part):
                text = part.column("text")[k].as_py()
                found += [votes << _FEATURES | features for *_, votes, features in _candidates(text, base_spans(text))]
            kinds, times = np.unique(np.array(found[1:], np.int64), return_counts=True)
            yield pa.record_batch([pa.array(kinds), pa.array(times.astype(np.int64))], ["kind", "times"])

    sums = docs.select("text").mapInArrow(count, "kind bigint, times bigint").groupBy("kind").agg(F.sum("times").alias("times")).toPandas()
    kind, times = sums["kind"].to_numpy(np.int64), sums["times"].to_numpy(np.float64)
    chance, reliability = _estimate(kind >> _FEATURES, times)
    return CredentialModel(_fit(kind & (1 << _FEATURES) - 1, chance, times) if len(kind) else np.zeros(1 << _FEATURES), reliability)


def text_spans(text: str, model: CredentialModel) -> list[Span]:
    """All spans of a text by start and then kind."""
    found = base_spans(text)
    more = [(start, end, "credential") for start, end, _, features in _candidates(text, found) if model.chance[features] >= 0.5]
    return sorted(found + more, key=lambda s: (s[0], KINDS.index(s[2])))


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def find_personal_data(docs: DataFrame, model: CredentialModel, mask: bool = False) -> DataFrame:
    """``docs`` with a column ``spans``: kind, start and end (exclusive) in characters, by start.

    With ``mask`` the spans in ``text`` are replaced by their kind in angle brackets; ``spans`` still
    tells where they stood. Only ``text`` is read. A null or empty text has no spans, and null stays null.
    """
    docs = docs.drop("spans")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            spans: list[list] = [[]] * len(part)
            changed: dict[int, str] = {}
            for k in _interesting(part):
                text = part.column("text")[k].as_py()
                found = text_spans(text, model)
                spans[k] = [{"kind": kind, "start": start, "end": end} for start, end, kind in found]
                if mask and found:
                    changed[k] = masked(text, found)
            if changed:
                texts = part.column("text").to_pylist()
                for k, text in changed.items():
                    texts[k] = text
                part = part.set_column(part.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))
            yield part.append_column("spans", pa.array(spans, _SPANS))

    columns = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema)
    return docs.mapInArrow(find, columns + "spans array<struct<kind:string,start:bigint,end:bigint>>")


def masked(text: str, spans: list[Span]) -> str:
    """``text`` with each span replaced by its kind; of spans that overlap, the first names them all."""
    out, at = [], 0
    for start, end, kind in spans:
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])
