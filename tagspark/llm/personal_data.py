"""Finding personal data: patterns of known kinds, and a conditional random field over word shapes.

The patterns find well-formed e-mail addresses, IP addresses, card and phone numbers. The
linear-chain conditional random field (CRF) adds what only looks like them, such as a phone
number without its plus sign. It sees a word's shape (which kinds of characters, how many
digits) and its neighbours' shapes, learns from a small labelled table, and is decoded by the
Viterbi algorithm for many stretches of words at once. Words without a digit, ``@`` or ``+``
carry no personal data by definition, so stretches between them are decoded apart.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tagspark.llm import textbytes as tb

KINDS = ("email", "ip", "card", "phone")
LABELS = ("none", *KINDS)

_AT = re.compile("@")
_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]*")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Possessive repeats, which these patterns never need to give back, keep long digit runs linear.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: The labelled table: made-up sentences with personal data in braces, by kind.
EXAMPLES = (
    "Write to {email:ann.lee@post.example} for the 12 forms.",
    "mail {email:j.doe77@mail3.example.org} or {email:x_y@host} soon",
    "Contact: {email:info@shop.example}, open 9-17, room 204.",
    "follow @handle and @news24 on the site",
    "Call {phone:+1 (212) 555-0147} before 5 pm",
    "phone {phone:(212) 555-0199} or {phone:212-555-0123} today",
    "Tel. {phone:030 5550 1234} in Berlin since 1999",
    "reach me at {phone:555-010-7788}, gate 12.",
    "fax {phone:+49 30 5550123} and ask for 3 copies",
    "ring {phone:(646) 555-0100} at night",
    "The server {ip:10.20.30.40} answered in 35 ms",
    "from {ip:192.0.2.17} to {ip:198.51.100.7} at 10:45",
    "ping {ip:203.0.113.9}:8080 now",
    "Card {card:4111 1111 1111 1111} expires 12/29",
    "pay with {card:5500-0000-0000-0004} or cash, 25.50 in all",
    "number {card:4012888888881881} was charged 300 times",
    "In 2019 about 3,500 people paid 12.99 for 4 tickets.",
    "Version 2.10.3 came out on 2021-04-17 with 14 fixes",
    "the 3rd of 10 lines has 1,000,000 words and 50% spaces",
    "See pages 110-125, section 4.2, figure 7.",
    "order 20230417 weighs 12 kg, 3x4 m, room B12",
    "from 1939 to 1945 and 10 20 30 40 50 in a row",
    "C++ and a+b = 7 are sums; 2+2 too",
    "at 12:30 on 01.02.2020 the score was 3:1",
    "isbn 978-3-16-148410-0 costs 1299 or 1,299.00",
    "a1 b2 c3 d4 e5 |12| x=15; y=20; id 48213375",
)

_BITS = {1: b"abcdefghijklmnopqrstuvwxyz", 2: b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", 4: b"@", 8: b".", 16: b"+", 32: b"-", 64: b"()", 128: b",:;/%=|#$*_"}
_DIGIT_STEPS = np.array([1, 3, 4, 5, 8, 11, 15])
SHAPES = 256 * 8


def _tables() -> tuple[np.ndarray, np.ndarray]:
    kind, digit = np.zeros(256, np.uint8), np.zeros(256, np.uint8)
    for bit, members in _BITS.items():
        kind[list(members)] = bit
    kind[128:] = 1
    digit[48:58] = 1
    return kind, digit


_KIND, _DIGIT = _tables()


def _shape_features() -> np.ndarray:
    """What each shape consists of: its character kinds, its digit count, and pairs of these."""
    shape = np.arange(SHAPES)
    kinds = (shape[:, None] >> np.arange(8)) & 1
    digits = np.eye(8, dtype=int)[shape >> 8]
    return np.concatenate([kinds, digits, (kinds[:, :, None] * digits[:, None]).reshape(SHAPES, -1)], 1).astype(float)


_FEATURES = _shape_features()


def _shapes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Shape number of each word; white space has no character kind."""
    if not len(starts):
        return np.zeros(0, np.int64)
    sums = np.concatenate([[0], np.cumsum(_DIGIT[data], dtype=np.int64)])
    kinds = np.bitwise_or.reduceat(_KIND[data], starts)
    return kinds | np.searchsorted(_DIGIT_STEPS, sums[ends] - sums[starts], "right") << 8


@dataclass
class RandomField:
    """Scores by label: of a word's own shape, the shapes before and after, and label pairs."""

    own: np.ndarray
    before: np.ndarray
    after: np.ndarray
    moves: np.ndarray

    def states(self, shape: np.ndarray, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        return self.own[shape] + self.before[before] + self.after[after]


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def _parse(example: str) -> tuple[np.ndarray, np.ndarray]:
    """Word shapes and labels of a labelled sentence."""
    plain, spans = "", []
    for piece in re.split(r"(\{\w+:[^}]*\})", example):
        if piece.startswith("{"):
            kind, piece = piece[1:-1].split(":", 1)
            spans.append((len(plain), len(plain) + len(piece), LABELS.index(kind)))
        plain += piece
    block = next(tb.blocks(pa.array([plain])))
    starts, ends, _ = tb.word_bounds(block)
    labels = [next((k for a, b, k in spans if a < end and start < b), 0) for start, end in zip(starts, ends)]
    return _shapes(block.data, starts, ends), np.array(labels)


def train(examples: tuple[str, ...] = EXAMPLES, steps: int = 150, rate: float = 0.3, decay: float = 0.002) -> RandomField:
    """Fit by gradient ascent on the log-likelihood of labelled sentences (see ``EXAMPLES``)."""
    n = len(LABELS)
    sentences = [_parse(e) for e in examples]
    w = [np.zeros((_FEATURES.shape[1], n)) for _ in range(3)] + [np.zeros((n, n))]
    seen = [np.full_like(x, 1e-6) for x in w]
    for _ in range(steps):
        grads = [-decay * x * len(sentences) for x in w]
        for shape, label in sentences:
            views = [_FEATURES[shape], _FEATURES[np.append(0, shape[:-1])], _FEATURES[np.append(shape[1:], 0)]]
            state = sum(v @ x for v, x in zip(views, w))
            forward, backward = state.copy(), np.zeros_like(state)
            for t in range(1, len(state)):
                forward[t] += _log_sum(forward[t - 1][:, None] + w[3], 0)
            for t in reversed(range(len(state) - 1)):
                backward[t] = _log_sum(w[3] + state[t + 1] + backward[t + 1], 1)
            total = _log_sum(forward[-1], 0)
            error = np.eye(n)[label] - np.exp(forward + backward - total)
            for k in range(3):
                grads[k] += views[k].T @ error
            np.add.at(grads[3], (label[:-1], label[1:]), 1)
            grads[3] -= np.exp(forward[:-1, :, None] + w[3] + (state + backward)[1:, None] - total).sum(0)
        for x, g, s in zip(w, grads, seen):
            s += g * g
            x += rate * g / np.sqrt(s)
    return RandomField(*[_FEATURES @ x for x in w[:3]], w[3])


def decode(field: RandomField, states: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Best labels of many stretches (one after the other in ``states``) that stand between
    words without a label."""
    begins = np.cumsum(lengths) - lengths
    back = np.zeros(states.shape, np.int8)
    labels = np.zeros(len(states), np.int64)
    order = np.argsort(-lengths, kind="stable")
    begins, lengths = begins[order], lengths[order]
    best = np.zeros((len(lengths), len(LABELS)))
    for t in range(int(lengths.max(initial=0))):
        live = int(np.searchsorted(-lengths, -t, "left"))
        at = begins[:live] + t
        if t == 0:
            best[:live] = field.moves[0] + states[at]
            continue
        via = best[:live, :, None] + field.moves
        back[at] = via.argmax(1)
        best[:live] = via.max(1) + states[at]
    last = (best + field.moves[:, 0]).argmax(1)
    for t in reversed(range(int(lengths.max(initial=0)))):
        live = int(np.searchsorted(-lengths, -t, "left"))
        at = begins[:live] + t
        labels[at] = last[:live]
        last[:live] = back[at, last[:live]]
    return labels


def _luhn(digits: str) -> bool:
    return sum(int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of well-formed data, kind by kind, leftmost and without overlaps."""
    found, done, before = [], 0, 0
    for at in _AT.finditer(text):
        at = at.start()
        # No local part reaches back over another sign, so each stretch is looked at once.
        local = _LOCAL_PART.match(text[max(done, before) : at][::-1]).end() if at > done else 0
        before = at + 1
        domain = _DOMAIN.match(text, at + 1)
        if local and domain:
            done = domain.end()
            found.append((0, at - local, done))
    found += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text) if len(text) > 15 else ():
        if m.end() - m.start() > 15 and 16 <= len(digits := re.sub("[ -]", "", m[0])) <= 19 and _luhn(digits):
            found.append((2, *m.span()))
    if "+" in text:
        found += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= sum(map(m[0].count, "0123456789")) <= 15]
    return found


def _plausible(kind: int, found: str) -> bool:
    """Whether a string can be of the kind that its shape suggests."""
    digits = re.sub("[^0-9]", "", found)
    if KINDS[kind] == "ip":
        return bool(_IP.fullmatch(found)) and all(int(p) <= 255 for p in found.split("."))
    if KINDS[kind] == "card":
        return 13 <= len(digits) <= 19 and _luhn(digits)
    return "@" in found[1:] if KINDS[kind] == "email" else 7 <= len(digits) <= 15


def _field_spans(field: RandomField, block: tb.Block) -> list[tuple[int, int, int, int]]:
    """(row, kind, start, end) of what the field labels, in code points of the row."""
    starts, ends, row = tb.word_bounds(block)
    shape = _shapes(block.data, starts, ends)
    at = np.flatnonzero((shape >> 8 > 0) | (shape & (4 | 16) > 0))
    if not len(at):
        return []
    neighbour = lambda k: np.where((k >= 0) & (k < len(row)) & (row[np.clip(k, 0, len(row) - 1)] == row[at]), shape[np.clip(k, 0, len(row) - 1)], 0)
    cut = np.append(True, (at[1:] != at[:-1] + 1) | (row[at[1:]] != row[at[:-1]]))
    label = decode(field, field.states(shape[at], neighbour(at - 1), neighbour(at + 1)), np.diff(np.append(np.flatnonzero(cut), len(at))))
    first = label > 0
    first &= np.append(True, (label[1:] != label[:-1]) | cut[1:])
    last = label > 0
    last &= np.append((label[1:] != label[:-1]) | cut[1:], True)
    begin, end = starts[at[first]], ends[at[last]]
    base = block.starts[row[at[first]]]
    points = tb.code_points(block)
    out = []
    for r, k, a, b, c in zip(row[at[first]].tolist(), label[first].tolist(), begin.tolist(), end.tolist(), points[base].tolist()):
        word = block.data[a:b].tobytes()
        a, b = a + len(word) - len(word.lstrip(b"\"'<[{,;:")), b - len(word) + len(word.rstrip(b"\"'>]},;:.!?"))
        if a < b and _plausible(k - 1, block.data[a:b].tobytes().decode(errors="replace")):
            out.append((r, k - 1, int(points[a]) - c, int(points[b]) - c))
    return out


def personal_data(text: str, field: RandomField) -> Column:
    """A column ``struct<base, spans, merged>`` of each row's whole text.

    ``base``: what the patterns find, as (kind, start, end) by kind and start, in code points,
    end exclusive, ``kind`` counting in ``KINDS``; ``spans``: with what the field adds outside of
    them; ``merged``: the stretches covered by any, in order. A null text has none."""

    def find(text: pa.Array) -> pa.Array:
        base, spans, merged = [], [], []
        for block in tb.blocks(text):
            added: dict[int, list[tuple[int, int, int]]] = {}
            for row, *span in _field_spans(field, block):
                added.setdefault(row, []).append(tuple(span))
            for k, value in enumerate(text.slice(block.first_row, len(block)).to_pylist()):
                own = pattern_spans(value) if value else []
                order = sorted((a, b) for _, a, b in own)
                reach = 0
                for span in sorted(added.get(k, ()), key=lambda s: s[1]):
                    while reach < len(order) and order[reach][1] <= span[1]:
                        reach += 1
                    if reach == len(order) or order[reach][0] >= span[2]:
                        own = own + [span]
                count = len(order)
                runs: list[list[int]] = []
                for a, b in sorted((a, b) for _, a, b in own):
                    if runs and a < runs[-1][1]:
                        runs[-1][1] = max(runs[-1][1], b)
                    else:
                        runs.append([a, b])
                base.append(own[:count])
                spans.append(sorted(own))
                merged.append(runs)
        return pa.StructArray.from_arrays([_structs(base, 3), _structs(spans, 3), _structs(merged, 2)], ["base", "spans", "merged"])

    kind = "array<struct<kind:int,start:int,end:int>>"
    return F.arrow_udf(find, f"base {kind}, spans {kind}, merged array<struct<start:int,end:int>>")(F.col(text))


def _structs(rows: list, width: int) -> pa.Array:
    flat = np.array([x for row in rows for x in row], np.int32).reshape(-1, width)
    offsets = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int32)
    names = ["kind", "start", "end"][-width:]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays([pa.array(flat[:, k]) for k in range(width)], names))
