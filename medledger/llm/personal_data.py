"""Personal data in texts: patterns, and a skip-chain conditional random field that makes labels consistent.

Patterns find e-mail and network addresses, payment card and phone numbers.
Around them, tokens that hold a digit or an at sign form a chain: each has
potentials from its shape, neighbouring tokens share potentials, and distant
tokens that are equal or similar (the same digits or letters in another
writing) are joined by skip edges that share potentials too.  A number written
with blanks is one token of the chain, and so is its other writing elsewhere,
which may lack the country or area code.  Loopy message
passing over chain and skip edges spreads what the patterns are sure of, so
another writing of a number or address found elsewhere in the document is
labelled alike.  What the patterns find always stays.

The field's weights are learned from texts themselves: pattern findings are the
labels of a bounded sample, fitted by pseudo-likelihood in numpy.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medledger.llm.samples import smallest_hashes

KINDS = ("email", "ip", "card", "phone")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_HINT = re.compile(r"[0-9@]")
_TOKEN = re.compile(r"\S+")
_EDGES = ".,;:!?\"'()[]{}<>|"
_NUMBER = re.compile(r"[(+]*[0-9][0-9().+-]*")
#: Last digits in which two writings of a number agree: a phone number without its country and area code.
_TAIL = 7

Span = tuple[int, int, int]  # start, end, index of the kind


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum((0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(c)] for c in digits[-2::-2])
    return total % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Leftmost non-overlapping matches of each kind that pass its test, by start, then kind.  Linear in the text."""
    if not _HINT.search(text):
        return []
    found, floor = [], 0
    at = text.find("@")
    while at >= 0:
        local = text[floor:at]
        size = len(local) - len(local.rstrip(_LOCAL))
        match = _DOMAIN.match(text, at) if size else None
        if match:
            found.append((at - size, match.end(), 0))
        floor = match.end() if match else at + 1
        at = text.find("@", floor)
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in match[0].split(".")):
            found.append((*match.span(), 1))
    for match in _CARD.finditer(text):
        digits = _digits(match[0])
        if 14 <= len(digits) <= 19 and _luhn(digits):
            found.append((*match.span(), 2))
    for match in _PHONE.finditer(text):
        if 10 <= len(_digits(match[0])) <= 15:
            found.append((*match.span(), 3))
    return sorted(found, key=lambda x: (x[0], x[2]))


# -- the field ---------------------------------------------------------------------------------------------------

_LABELS = len(KINDS) + 1  # 0: no personal data; k + 1: KINDS[k]
_FEATURES = 16


def _shape(token: str) -> np.ndarray:
    digits = _digits(token)
    letters = sum(c.isalpha() for c in token)
    return np.array([
        1, "@" in token, token.count(".") == 3, "." in token, token.startswith("+"), "-" in token, letters == 0,
        letters > len(digits), 0 < len(digits) < 4, 4 <= len(digits) < 10, 10 <= len(digits) < 14,
        14 <= len(digits) < 20, len(digits) >= 20, 14 <= len(digits) < 20 and letters == 0 and _luhn(digits),
        bool(re.search(r"@.*\w\.\w", token)), "=" in token or '"' in token,
    ], np.float64)


def _alike(token: str) -> str | None:
    """What equal or similar tokens have in common: their digits if many, else their letters and digits around an at sign."""
    digits = _digits(token)
    if "@" in token:
        return re.sub(r"[\W_]+", "", token).lower()
    return digits if len(digits) >= 8 and sum(c.isalpha() for c in token) == 0 else None


def _significant(text: str) -> str:
    """Digits of a number without the zero that is only dialled within a country."""
    return _digits(text.replace("(0)", ""))


def _writings(text: str, tokens: list[re.Match], spans: list[Span]) -> dict[int, tuple[int, str]]:
    """Numbers that several tokens may write: first token -> (token after the last, digits of the number found by a pattern).

    They are the card and phone numbers among ``spans``, and stretches of number tokens that end in the same digits
    as one of them and hold no others.
    """
    found, known, k = {}, {}, 0
    for start, end, kind in spans:
        if KINDS[kind] in ("card", "phone"):
            while k < len(tokens) and tokens[k].end() <= start:
                k += 1
            first = k
            while k < len(tokens) and tokens[k].start() < end:
                k += 1
            number = _significant(text[start:end])
            if first < k:
                found[first] = (k, number)
            known.setdefault(number[-_TAIL:], {})[number] = None
    if not known:
        return found
    covered = {k for first, (after, _) in found.items() for k in range(first, after)}
    run: list[tuple[int, str]] = []  # number tokens that follow each other, and their digits
    for k, match in enumerate(tokens):
        token = match[0].rstrip(".,;:!?\"']}>|")
        if k in covered or not _NUMBER.fullmatch(token.lstrip("\"'[{<|")):
            run = []
            continue
        run = [*run[-19:], (k, _significant(token))]
        digits, best = "", None
        for first, own in reversed(run):
            digits = own + digits
            if len(digits) > 24:
                break
            if len(digits.lstrip("0")) >= _TAIL:
                same = [n for n in known.get(digits[-_TAIL:], ()) if n.endswith(digits.lstrip("0"))]
                if not same:
                    break
                best = (first, same[0])
        if best:
            found[best[0]] = (k + 1, best[1])
            run = []
        elif token != match[0]:  # a stop or comma ends a number
            run = []
    return found


class _Graph:
    """Tokens with a digit or an at sign of one text, their shapes, and the edges between them."""

    def __init__(self, text: str, spans: list[Span]):
        self.places, starts, order, same = [], [], [], []
        tokens = list(_TOKEN.finditer(text))
        numbers, number = _writings(text, tokens, spans), 0
        while number < len(tokens):
            after, digits = numbers.get(number, (number + 1, None))
            whole = text[tokens[number].start():tokens[after - 1].end()]
            core = whole.strip(_EDGES) if _HINT.search(whole) else ""
            if core:
                start = tokens[number].start() + whole.find(core)
                if ")" in core and "(" not in core and text[start - 1:start] == "(":  # the area code's
                    start, core = start - 1, f"({core}"
                self.places.append((start, start + len(core)))
                starts.append(core)
                order.append((number, after))
                same.append(digits or _alike(core))
            number = after
        n = len(self.places)
        self.shape = np.array([_shape(x) for x in starts]).reshape(n, _FEATURES)
        self.label, k = np.zeros(n, np.int64), 0
        for start, end, kind in spans:
            while k and self.places[k - 1][1] > start:
                k -= 1
            while k < n and self.places[k][1] <= start:
                k += 1
            while k < n and self.places[k][0] < end:
                self.label[k] = self.label[k] or kind + 1
                k += 1
        chain = [(i, i + 1) for i in range(n - 1) if order[i + 1][0] == order[i][1]]
        last, skip = {}, []
        for i, key in enumerate(same):  # each joins the one before it, so a repeated token makes a chain, not a clique
            if key:
                if key in last:
                    skip.append((last[key], i))
                last[key] = i
        self.edges = np.array(chain + skip, np.int64).reshape(-1, 2)
        self.skips = np.arange(len(self.edges)) >= len(chain)


def fit_field(texts: list[str], rounds: int = 300, rate: float = 0.5) -> tuple[np.ndarray, np.ndarray]:
    """Weights of shapes (features x labels) and of edges (chain or skip, label, label), by pseudo-likelihood."""
    shapes, sides, wanted = [], [], []
    for text in texts:
        spans = pattern_spans(text)
        graph = _Graph(text, spans)
        side = np.zeros((len(graph.places), 2, _LABELS))
        for (i, j), skip in zip(graph.edges, graph.skips, strict=True):
            side[i, int(skip), graph.label[j]] += 1
            side[j, int(skip), graph.label[i]] += 1
        # What the patterns missed beside a like token that they found may be personal data: no example of either.
        sure = (graph.label > 0) | (side[:, 1, 1:].sum(axis=1) == 0)
        shapes.append(graph.shape[sure])
        sides.append(side.reshape(-1, 2 * _LABELS)[sure])
        wanted.append(graph.label[sure])
    x = np.concatenate([np.empty((0, _FEATURES + 2 * _LABELS)), *map(np.hstack, zip(shapes, sides, strict=True))])
    y = np.eye(_LABELS)[np.concatenate([np.empty(0, np.int64), *wanted])]
    weights = np.zeros((_FEATURES + 2 * _LABELS, _LABELS))
    for _ in range(rounds if len(x) else 0):
        odds = x @ weights
        share = np.exp(odds - odds.max(axis=1, keepdims=True))
        share /= share.sum(axis=1, keepdims=True)
        weights -= rate * (x.T @ (share - y) / len(x) + 1e-4 * weights)
    edges = weights[_FEATURES:].reshape(2, _LABELS, _LABELS)
    edges = (edges + edges.transpose(0, 2, 1)) / 2
    # Unlike tokens agree in so many characters once in 10**_TAIL times.  The sample cannot tell: its labels come from
    # patterns, so it holds no other writing with a label.
    edges[1] += _TAIL * np.log(10) * np.eye(_LABELS)
    return weights[:_FEATURES], edges


def beliefs(graph: _Graph, field: tuple[np.ndarray, np.ndarray], rounds: int = 10) -> np.ndarray:
    """Probability of each label per token, by loopy message passing; tokens that a pattern covers are held to its kind."""
    shape, edge = field
    own = graph.shape @ shape
    own = np.exp(own - own.max(axis=1, keepdims=True)) + 1e-9
    sure = graph.label > 0
    own[sure] = np.eye(_LABELS)[graph.label[sure]] + 1e-9
    if len(graph.edges):
        start = np.concatenate([graph.edges[:, 0], graph.edges[:, 1]])
        end = np.concatenate([graph.edges[:, 1], graph.edges[:, 0]])
        back = np.roll(np.arange(len(start)), len(graph.edges))
        pair = np.exp(edge)[np.concatenate([graph.skips, graph.skips]).astype(int)]
        message = np.full((len(start), _LABELS), 1 / _LABELS)
        for _ in range(rounds):
            total = np.log(own)
            np.add.at(total, end, np.log(message))
            source = total[start] - np.log(message[back])
            source = np.exp(source - source.max(axis=1, keepdims=True))
            fresh = np.einsum("el,elk->ek", source, pair)
            fresh /= fresh.sum(axis=1, keepdims=True)
            message = np.maximum((message + fresh) / 2, 1e-12)
        total = np.log(own)
        np.add.at(total, end, np.log(message))
        own = np.exp(total - total.max(axis=1, keepdims=True))
    return own / own.sum(axis=1, keepdims=True)


def find_personal_data(text: str | None, field: tuple[np.ndarray, np.ndarray],
                       certain: float = 0.9) -> tuple[list[Span], list[Span]]:
    """Pattern spans, and all spans: with tokens joined by a skip edge whose belief in a kind is at least ``certain``."""
    text = text or ""
    base = pattern_spans(text)
    if not base:
        return base, base
    graph = _Graph(text, base)
    joined = np.unique(graph.edges[graph.skips])
    if not len(joined) or (graph.label[joined] > 0).all():
        return base, base
    belief, more = beliefs(graph, field), []
    for at in joined:
        kind = int(belief[at].argmax())
        if kind and not graph.label[at] and belief[at, kind] >= certain:
            more.append((*graph.places[at], kind - 1))
    return base, sorted(base + more, key=lambda x: (x[0], x[2]))


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, end, kind in spans)


def masked(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in brackets; spans that overlap are replaced as one."""
    parts, at = [], 0
    for start, end, kind in spans:
        if start >= at:
            parts += [text[at:start], f"[{KINDS[kind].upper()}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def _scan(field):
    def scan(texts: pd.Series) -> pd.DataFrame:
        found = [find_personal_data(text, field) for text in texts]
        return pd.DataFrame({
            **{f"n_{kind}": [sum(s[2] == k for s in base) for base, _ in found] for k, kind in enumerate(KINDS)},
            "base_sha256": [hashlib.sha256(_written(base).encode()).hexdigest() for base, _ in found],
            "spans": [_written(spans) for _, spans in found],
            "masked": [masked(text or "", spans) if spans else text for text, (_, spans) in zip(texts, found, strict=True)]})
    return scan


def learn_field(docs: DataFrame, text_column: str = "text", sample_rows: int = 2000,
                sample_chars: int = 32_768) -> tuple[np.ndarray, np.ndarray]:
    """Fit the field on at most ``sample_rows`` texts with a digit or at sign, of at most ``sample_chars`` characters."""
    text = F.col(text_column)
    sample = docs.select(text.alias("text")).where(
        (F.length("text") <= sample_chars) & F.col("text").rlike("[0-9@]"))
    return fit_field([row["text"] for row in smallest_hashes(sample, F.col("text"), sample_rows).collect()])


def scan_personal_data(docs: DataFrame, field: tuple[np.ndarray, np.ndarray], keep: list[str] | None = None,
                       text_column: str = "text") -> DataFrame:
    """Personal data of every whole text.

    Returns the columns ``keep`` (``doc_id``), ``n_email, n_ip, n_card, n_phone`` (what the patterns find),
    ``base_sha256`` (digest of those spans), ``spans`` (all spans as ``kind:start:end`` in code points) and
    ``masked`` (the text with every span replaced by its kind; a text without spans is unchanged, null stays null).
    Null and empty texts have no spans.  Every row of ``docs`` gives one row.
    """
    counts = ", ".join(f"n_{kind} long" for kind in KINDS)
    scan = F.pandas_udf(_scan(field), f"struct<{counts}, base_sha256 string, spans string, masked string>")
    return docs.select(*(keep or ["doc_id"]), scan(text_column).alias("_found")).select(*(keep or ["doc_id"]), "_found.*")
