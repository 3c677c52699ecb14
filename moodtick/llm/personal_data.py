"""Find personal data in texts: fixed patterns, and spans that weak labelers agree on.

Emails, IP addresses, card and phone numbers in their usual form are always
found.  Other number and key spans are candidates.  Four kinds of labelers (form,
check digits, gazetteer, context) vote on each; expectation-maximisation over the
vote counts of the whole corpus estimates how reliable each labeler is; and the
resulting probabilities train a classifier on the shape and surroundings of a
span, which decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtick.llm.logistic import fit_logistic
from moodtick.llm.words import text_bytes

KINDS = ("email", "ip", "card", "phone", "secret")
SPANS = "array<struct<kind: string, start: long, end: long, base: boolean>>"
ROUNDS = 100
ACCEPT_FROM = 0.5
REACH = 40

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Candidates beyond the fixed patterns: long numbers, numbers in phone-like groups, long keys.
CANDIDATES = {
    "card": re.compile(r"(?<![0-9A-Za-z.+-])[0-9](?:[ -]?[0-9]){12,18}+(?![0-9A-Za-z-])"),
    "phone": re.compile(r"(?<![0-9A-Za-z.+-])(?:\([0-9]{2,4}\)|[0-9]{2,4})[ .-][0-9]{3,4}[ .-][0-9]{3,4}(?![0-9A-Za-z-])"),
    "secret": re.compile(r"(?<![0-9A-Za-z_-])(?=[A-Za-z_-]{0,60}[0-9])[0-9A-Za-z_-]{20,}+"),
}
FORM = {
    "card": re.compile(r"[0-9]{16}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}"),
    "phone": re.compile(r"\([0-9]{3}\) [0-9]{3}-[0-9]{4}|[0-9]{3}([-.])[0-9]{3}\1[0-9]{4}"),
    "secret": re.compile(r"[0-9a-f]+|[0-9A-F]+"),
}
# First digits of common card issuers; lengths of hexadecimal digests and keys.
ISSUERS = ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "65")
KEY_LENGTHS = {32, 40, 64, 128}
# Words before a span that speak for its kind.
CUES = {
    "card": re.compile(r"\b(card|visa|credit|debit|karte|carte|tarjeta)\b", re.IGNORECASE),
    "phone": re.compile(r"\b(phone|call|tel|mobile|fax|telefon|anruf|appel|llame)\b", re.IGNORECASE),
    "secret": re.compile(r"\b(token|secret|password|passwd|key|apikey|auth)\b", re.IGNORECASE),
}
LABELERS = 4
FEATURES = 9


def luhn(digits: str) -> bool:
    """Whether a digit string passes the check-digit rule of card numbers."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Each @ with the longest local part before it and a dotted domain after it."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = at - len(before) + len(before.rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1)
        free = at + 1
        if start < at and domain:
            free = domain.end()
            yield start, free
        at = text.find("@", free)


def fixed_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the fixed patterns, by kind and then by place.

    Matches are taken from left to right without overlap within a kind; one that
    fails its kind's test (parts up to 255; 16 to 19 digits and check digit; 8 to
    15 digits) is dropped, and no shorter match is tried in its place.
    """
    found = [("email", *span) for span in _emails(text)]
    found += [("ip", *m.span()) for m in IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for match in CARD.finditer(text):
        if match.end() - match.start() >= 16 and 16 <= len(digits := _digits(match[0])) <= 19 and luhn(digits):
            found.append(("card", *match.span()))
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


def candidates(text: str, fixed: list[tuple[str, int, int]]) -> Iterator[tuple[str, int, int, int, int]]:
    """Spans outside the fixed ones: kind, start, end, packed votes and packed features.

    A labeler votes 0 (against), 1 (for) or 2 (no opinion).
    """
    taken = sorted((start, end) for _, start, end in fixed)
    for number, (kind, pattern) in enumerate(CANDIDATES.items()):
        for match in pattern.finditer(text):
            start, end = match.span()
            if any(a < end and start < b for a, b in taken):
                continue
            span, digits = match[0], _digits(match[0])
            form = bool(FORM[kind].fullmatch(span))
            cue = bool(CUES[kind].search(text, max(0, start - REACH), start))
            near = any(a - REACH < end and start < b + REACH for a, b in taken)
            listed = {"card": span.startswith(ISSUERS), "phone": 9 <= len(digits) <= 11,
                      "secret": len(span) in KEY_LENGTHS}[kind]
            checked = int(luhn(digits)) if kind == "card" else 2
            votes = (int(form), checked, int(listed), 1 if cue else 0 if kind == "secret" else 2)
            features = [number == 0, number == 1, number == 2, form, cue, near, len(digits) * 2 > len(span),
                        text[max(0, start - 1):start] in ("\"", "'"), any(c in " -.(" for c in span)]
            yield (kind, start, end, sum(v * 3 ** i for i, v in enumerate(votes)),
                   sum(bool(f) << i for i, f in enumerate(features)))


def _texts_with_numbers(column: pa.Array) -> Iterator[tuple[int, str]]:
    """Row and text of the values with a digit or an @; no others hold a span."""
    raw, offsets = text_bytes(column)
    places = np.flatnonzero(((raw >= 48) & (raw <= 57)) | (raw == 64))
    for row in np.unique(np.searchsorted(offsets, places, side="right") - 1):
        yield row, column[int(row)].as_py()


def labeler_reliability(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The probability that each row of votes is about a real span.

    Expectation-maximisation for labelers that err independently, started from the
    share of votes in favour; votes of 2 are ignored.
    """
    given = votes != 2
    chance = np.clip((votes == 1).sum(axis=1) / np.maximum(given.sum(axis=1), 1), 0.1, 0.9)
    for _ in range(ROUNDS):
        odds = np.zeros(len(votes))
        for sign, share in ((1, chance * counts), (-1, (1 - chance) * counts)):
            right = (share @ (votes == 1) + 1) / (share @ given + 2)
            odds += sign * (np.log(share.sum() + 1) + np.where(votes == 1, np.log(right), np.log(1 - right))
                            .sum(axis=1, where=given))
        chance = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return chance


def _unpack(codes: np.ndarray, base: int, width: int) -> np.ndarray:
    return codes[:, None] // base ** np.arange(width) % base


class SpanModel:
    """Accepts candidates by their features; build it with ``train_span_model``."""

    def __init__(self, weights: np.ndarray):
        scores = _unpack(np.arange(2 ** FEATURES), 2, FEATURES) @ weights[:-1] + weights[-1]
        self.accepted = 1 / (1 + np.exp(-np.clip(scores, -30, 30))) >= ACCEPT_FROM

    def spans(self, text: str) -> list[tuple[str, int, int, bool]]:
        """All spans by kind and place, and whether a fixed pattern found them."""
        fixed = fixed_spans(text)
        more = [c[:3] for c in candidates(text, fixed) if self.accepted[c[4]]]
        every = [(*s, True) for s in fixed] + [(*s, False) for s in more]
        return sorted(every, key=lambda s: (KINDS.index(s[0]), s[1], s[2]))


def train_span_model(docs: DataFrame, text_col: str = "text") -> SpanModel:
    """Learn from the candidates of all texts; the driver gets one count for each
    combination of votes and features.  Without candidates none is accepted."""

    @F.arrow_udf("array<struct<votes: int, features: int>>")
    def described(column: pa.Array) -> pa.Array:
        found = [[]] * len(column)
        for row, text in _texts_with_numbers(column):
            found[row] = [{"votes": c[3], "features": c[4]} for c in candidates(text, fixed_spans(text))]
        return pa.array(found, pa.list_(pa.struct([("votes", pa.int32()), ("features", pa.int32())])))

    rows = docs.select(F.inline(described(F.col(text_col)))).groupBy("votes", "features").count()
    votes, features, counts = np.array(sorted(map(tuple, rows.collect())), np.int64).reshape(-1, 3).T
    if not len(counts):
        return SpanModel(np.append(np.zeros(FEATURES), -1.0))
    chance = labeler_reliability(_unpack(votes, 3, LABELERS), counts)
    return SpanModel(fit_logistic(_unpack(features, 2, FEATURES).astype(float), chance, 1.0, counts=counts))


def find_personal_data(text: Column, model: SpanModel) -> Column:
    """All spans of a text, in code points with exclusive ends, ordered by kind
    (email, ip, card, phone, secret) and place; null and empty texts have none."""

    @F.arrow_udf(SPANS)
    def find(column: pa.Array) -> pa.Array:
        found = [[]] * len(column)
        for row, text in _texts_with_numbers(column):
            found[row] = [dict(zip(("kind", "start", "end", "base"), s)) for s in model.spans(text)]
        return pa.array(found, pa.list_(pa.struct(
            [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("base", pa.bool_())])))

    return find(text)


def mask_personal_data(text: Column, model: SpanModel) -> Column:
    """The text with every span replaced by its kind in capitals and brackets; of
    overlapping spans the first gives the name.  Null stays null."""

    @F.arrow_udf("string")
    def mask(column: pa.Array) -> pa.Array:
        masked = {}
        for row, text in _texts_with_numbers(column):
            pieces, done = [], 0
            for kind, start, end, _ in sorted(model.spans(text), key=lambda s: s[1:3]):
                if start >= done:
                    pieces += [text[done:start], f"[{kind.upper()}]"]
                done = max(done, end)
            masked[row] = "".join([*pieces, text[done:]])
        if not masked:
            return column
        return pa.array([masked.get(i, t) for i, t in enumerate(column.to_pylist())], pa.string())

    return mask(text)
