"""Secrets in texts: single patterns, and credentials whose parts stand near each other.

Some strings are secrets by their form alone (a key assigned to a name, an access key id, a
long hexadecimal run). Weaker ones, such as an account name, a random-looking word or a
service's address, say nothing on their own. They count where their parts complement each
other: an interval join finds the weak candidates that lie within the scope of a part of
another kind. An address needs a secret or an access key id in its scope; an account name
beside it gives nothing away.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.llm.texts import by_position, map_texts

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
# Equal to dropping shorter runs afterwards, as runs are taken whole.
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ["assign", "access", "hex", "account", "key", "endpoint"]

# Weak candidates: an account or client named by an assignment, a random-looking word, and
# the address of a service.
ACCOUNT = re.compile(r"""\b(?:user(?:name)?|login|account|client_?id|access_?key_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@_.+-]{3,}""", re.A | re.I)
KEY = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{20,}={0,2}(?![A-Za-z0-9+/_=-])", re.A)
HOST = re.compile(r"""\b(?:host|endpoint|server)["']?\x20*[:=]\x20*["']?[A-Za-z0-9.:/_-]{4,}""", re.A | re.I)
ADDRESS = re.compile(r"""://[^\s"'<>|]+""", re.A)
SCHEME = frozenset(string.ascii_letters + string.digits + "+.-")

# Code points between two parts of one credential.
REACH = 200
# For each weak kind, the kinds that complement it. In this order, so that only keys that are
# linked themselves complement an endpoint.
PARTS = {"account": ("assign", "hex", "key"), "key": ("access", "account"), "endpoint": ("assign", "access", "hex", "key")}


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the strings that are secrets by form, in code points."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    return found + [("hex", *m.span()) for m in HEX.finditer(text)]


def endpoints(text: str) -> list[tuple[int, int]]:
    """Named hosts, and addresses with a scheme, left to right and not overlapping. A scheme is
    read leftwards from its colon, so that long words cost no more than their length."""
    found = [m.span() for m in HOST.finditer(text)]
    for match in ADDRESS.finditer(text):
        colon = start = match.start()
        while start and text[start - 1] in SCHEME:
            start -= 1
        while start < colon and text[start] not in string.ascii_letters:
            start += 1
        if start < colon:
            found.append((start, match.end()))
    apart, last = [], 0
    for start, end in sorted(found):
        if start >= last:
            apart.append((start, end))
            last = end
    return apart


def within_scope(starts: np.ndarray, ends: np.ndarray, other_starts: np.ndarray, other_ends: np.ndarray, reach: int) -> np.ndarray:
    """Which intervals lie within `reach` of any other interval: of those that end after the
    scope begins, one has to start before it ends. Linear in the sorted intervals."""
    order = np.argsort(other_ends, kind="stable")
    first = np.searchsorted(other_ends[order], starts - reach)
    earliest = np.append(np.minimum.accumulate(other_starts[order][::-1])[::-1], np.iinfo(np.int64).max)
    return earliest[first] <= ends + reach


def linked_spans(text: str, base: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Weak candidates that a complementary part of a credential stands near. Candidates
    that overlap a stronger span are part of that span."""
    weak = [(kind, *m.span()) for kind, pattern in (("account", ACCOUNT), ("key", KEY)) for m in pattern.finditer(text)]
    weak += [("endpoint", *span) for span in endpoints(text)]
    if not weak:
        return []
    at = {kind: np.array([(s, e) for k, s, e in [*base, *weak] if k == kind], np.int64).reshape(-1, 2) for kind in KINDS}
    strong = np.array([(s, e) for _, s, e in base], np.int64).reshape(-1, 2)
    for kind in PARTS:
        if len(at[kind]) and len(strong):
            at[kind] = at[kind][~within_scope(*at[kind].T, strong[:, 0], strong[:, 1], -1)]
    found = []
    for kind, complements in PARTS.items():
        others = np.concatenate([at[c] for c in complements])
        at[kind] = at[kind][within_scope(*at[kind].T, *others.T, REACH)]
        found += [(kind, s, e) for s, e in at[kind].tolist()]
    return found


def _per_text(find: Callable[[str], object]) -> Callable[[], Callable[[pa.Array], list]]:
    return lambda: lambda texts: [[find(t) for t in texts.fill_null("").to_pylist()]]


def _spans(text: str) -> list[dict]:
    base = base_spans(text)
    return [{"kind": k, "start": s, "end": e} for k, s, e in sorted([*base, *linked_spans(text, base)], key=lambda x: (x[1], KINDS.index(x[0])))]


def find_secrets(docs: DataFrame) -> DataFrame:
    """doc_id and `spans`, a list of (kind, start, end) in code points, of every document in
    `docs` (doc_id, text). Ordered by start, then by kind as in KINDS. Null or empty texts
    have no spans; repeated rows give repeated results, an empty table an empty one."""
    return map_texts(docs.select("doc_id", "text"), _per_text(_spans), "spans array<struct<kind: string, start: long, end: long>>")


def mask(text: str) -> str:
    """The text with every secret replaced by the name of its kind in brackets."""
    parts, at = [], 0
    for span in _spans(text):
        if span["end"] > at:
            if span["start"] >= at:
                parts += [text[at : span["start"]], f"[{span['kind']}]"]
            at = span["end"]
    return "".join([*parts, text[at:]])


def mask_secrets(docs: DataFrame) -> DataFrame:
    """`docs` with the secrets in `text` masked and all other columns as they are; a null
    text stays null."""
    rows = by_position(docs)
    masked = map_texts(rows, lambda: lambda texts: [[t if t is None else mask(t) for t in texts.to_pylist()]], "masked string")
    return masked.select(*["masked" if c == "text" else c for c in rows.columns]).toDF(*docs.columns)


def secret_summary(docs: DataFrame) -> DataFrame:
    """Per document: counts of the three base kinds, a digest of their spans, and all spans
    as kind:start:end joined by commas."""

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    return find_secrets(docs).select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans")
    )
