"""Secret scanning with multipart credential linking.

Self-evident secrets (assigned passwords and tokens, cloud access ids, long
hex strings) are reported wherever they stand.  Weaker parts of a credential
(a user name, a random-looking value, an endpoint) are common in clean text,
so they are reported only if complementary parts stand near each other.
"""

from __future__ import annotations

import re
from bisect import bisect_left

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.llm.text import map_batches, strings

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "identifier", "weak_secret", "endpoint")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")

IDENTIFIER = re.compile(
    r"""\b(?:user(?:_?name)?|login|account|client_id|access_key_id)["']?\x20*[:=]\x20*["']?([\w.@+-]{3,})""",
    re.IGNORECASE | re.ASCII)
WEAK_ASSIGN = re.compile(
    r"""\b(?:pass|pwd|key|auth|credentials?|signature)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]{6,})""",
    re.IGNORECASE | re.ASCII)
RANDOM_VALUE = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
ENDPOINT = re.compile(r"""\b[a-z][a-z0-9+.-]{1,15}://[^\s"'<>]+""")
SCOPE_END = re.compile(r"\n[\x20\t\r]*\n")

SPANS = "array<struct<kind:string,start:int,end:int>>"


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of every self-evident secret, in code points."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def looks_random(value: str) -> bool:
    return (any(c.isdigit() for c in value) and any(c.islower() for c in value)
            and any(c.isupper() for c in value))


def weak_parts(text: str) -> list[tuple[int, int, int]]:
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), 3, m.end()) for m in IDENTIFIER.finditer(text)]
        found += [(m.start(), 4, m.end()) for m in WEAK_ASSIGN.finditer(text)]
    found += [(m.start(), 4, m.end()) for m in RANDOM_VALUE.finditer(text) if looks_random(m[0])]
    if "://" in text:
        found += [(m.start(), 5, m.end()) for m in ENDPOINT.finditer(text)]
    return sorted(found)


def disjoint(parts: list, taken: list) -> list:
    """The parts that overlap neither a taken span nor an earlier kept part."""
    starts, kept, last = [s for s, _, _ in taken], [], -1
    reach = []  # furthest end among the taken spans up to each position
    for _, _, end in taken:
        reach.append(max(end, reach[-1] if reach else 0))
    for start, kind, end in parts:
        i = bisect_left(starts, end)
        if start >= last and (i == 0 or reach[i - 1] <= start):
            kept.append((start, kind, end))
            last = end
    return kept


def near(part: tuple, others: list, distance: int, bounds: list[int]) -> bool:
    """Whether one of the sorted, disjoint others lies within the distance and scope."""
    start, _, end = part
    scope = bisect_left(bounds, start + 1)
    i = bisect_left(others, (start,))
    return any(0 <= j < len(others) and others[j][0] - end <= distance and start - others[j][2] <= distance
               and bisect_left(bounds, others[j][0] + 1) == scope for j in (i - 1, i, i + 1))


def merged(parts: list) -> list:
    """Sorted parts with overlapping ones joined."""
    found: list = []
    for start, kind, end in parts:
        if found and start < found[-1][2]:
            found[-1] = (*found[-1][:2], max(end, found[-1][2]))
        else:
            found.append((start, kind, end))
    return found


def linked(text: str, base: list, distance: int) -> list[tuple[int, int, int]]:
    """The weak parts that complete a credential.

    Interval join of the three roles within paragraphs: a weak secret needs an
    identifier or an endpoint nearby, an identifier or an endpoint needs a
    secret.  The sorted intervals are merged, so cost grows with their number.
    """
    weak = disjoint(weak_parts(text), base)
    if not weak:
        return []
    bounds = [m.end() for m in SCOPE_END.finditer(text)]
    secrets = merged(sorted([p for p in weak if p[1] == 4] + [p for p in base if p[1] != 1]))
    names = merged(sorted([p for p in weak if p[1] != 4] + [p for p in base if p[1] == 1]))
    return [p for p in weak if near(p, names if p[1] == 4 else secrets, distance, bounds)]


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 distance: int = 200) -> DataFrame:
    """One row per document: doc_id and its secret spans, by start, then kind.

    Offsets count code points, end exclusive.  NULL and empty texts, and texts
    without secrets, give an empty array; repeated rows give repeated results;
    other columns are ignored.  There is no shuffle: each text is scanned whole
    where it is read.
    """
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))

    def scan(batches):
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            spans = []
            for t in strings(batch, "text"):
                base = base_spans(t)
                spans.append([{"kind": KINDS[k], "start": s, "end": e}
                              for s, k, e in sorted(base + linked(t, base, distance))])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)],
                                             names=["doc_id", "spans"])

    return map_batches(source, scan, f"doc_id {source.schema[0].dataType.simpleString()}, spans {SPANS}")


def joined(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def secret_digest(found: DataFrame) -> DataFrame:
    """Counts and a digest of the self-evident spans, and all spans as text."""
    def number(kind):
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s.kind.isin(*BASE_KINDS))
    return found.select("doc_id", *map(number, BASE_KINDS),
                        F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))
