"""Find credentials in texts, linking the parts that belong together."""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, bisect_right

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cragweave.llm.common import read

REACH = 200
KINDS = ["assign", "access", "hex", "user", "weak", "endpoint"]

_VALUE = r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)" + _VALUE, re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
USER = re.compile(r"\b(?:user(?:name)?|login|client_?id|account)" + _VALUE, re.I | re.A)
ENDPOINT = re.compile(r"\b[a-z][a-z0-9+]{1,15}(?::[a-z0-9]+)?://[^\s\"'<>]+", re.I | re.A)
LOOSE = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])[A-Za-z0-9+/_-]{20,}")
BLANK_LINE = re.compile(r"\n[ \t\r]*\n")

Span = tuple[int, int]


def _near(spans: list[Span], others: list[Span], breaks: list[int]) -> list[Span]:
    """Interval join: the ``spans`` up to ``REACH`` characters from one of
    ``others`` in the same paragraph.  Both are in order and do not overlap among themselves."""
    starts, ends = [s for s, _ in others], [e for _, e in others]
    found = []
    for start, end in spans:
        k = bisect_left(breaks, start)
        low = max(start - REACH, breaks[k - 1] if k else 0)
        high = min(end + REACH, breaks[k] if k < len(breaks) else end + REACH)
        if bisect_left(starts, high) > bisect_right(ends, low):
            found.append((start, end))
    return found


def find_credentials(text: str) -> dict[str, list[Span]]:
    """Spans by kind.

    Strong finds stand alone: ``assign`` (a named secret of 12 characters or
    more), ``access`` (key identifiers) and ``hex`` (long hexadecimal runs).
    Weak ones (``user``: account names; ``weak``: short named secrets and loose
    random-looking tokens; ``endpoint``: addresses) are reported only with
    their complement near by in the same paragraph: an account with a secret,
    a weak secret with an account or access key, an endpoint with such a pair.
    """
    named = [(m.span(), len(m[2]) >= 12) for m in ASSIGN.finditer(text)] if ":" in text or "=" in text else []
    found = {"assign": [s for s, strong in named if strong],
             "access": [m.span() for m in ACCESS.finditer(text)] if "AKIA" in text else [],
             "hex": [m.span() for m in HEX.finditer(text)]}
    users = [m.span() for m in USER.finditer(text)] if ":" in text or "=" in text else []
    accounts = sorted(users + found["access"])
    if not accounts:
        return found
    breaks = [m.start() for m in BLANK_LINE.finditer(text)]
    taken = sorted(found["assign"] + found["access"] + found["hex"] + users)
    loose = [s for s in (m.span() for m in LOOSE.finditer(text)) if not _overlaps(s, taken)]
    weak = _near(sorted([s for s, strong in named if not strong] + loose), accounts, breaks)
    secrets = sorted(found["assign"] + found["hex"] + weak)
    paired = _near(accounts, secrets, breaks)
    found["user"] = [s for s in users if s in set(paired)] if paired else []
    found["weak"] = weak
    found["endpoint"] = _near([m.span() for m in ENDPOINT.finditer(text)], paired, breaks) if paired else []
    return found


def _overlaps(span: Span, others: list[Span]) -> bool:
    k = bisect_left(others, (span[1], 0))
    return any(e > span[0] for _, e in others[max(0, k - 4):k])


def _listed(found: dict[str, list[Span]], kinds: list[str]) -> str:
    spans = sorted((s, k, e) for k, kind in enumerate(kinds) for s, e in found.get(kind, ()))
    return ",".join(f"{kinds[k]}:{s}:{e}" for s, k, e in spans)


def scan_credentials(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_assign, n_access, n_hex, base_sha256, spans)`` per row of ``docs``.

    ``spans`` lists all finds as kind:start:end by start, ``base_sha256`` is
    the digest of that list for the strong kinds.  Positions count code
    points.  Null texts count as empty; repeated rows are scanned each.  All
    parts of a document are in its row, so the linking needs no shuffle.
    """
    fields = [("n_assign", pa.int64()), ("n_access", pa.int64()), ("n_hex", pa.int64()),
              ("base_sha256", pa.string()), ("spans", pa.string())]

    @F.arrow_udf("struct<n_assign:long,n_access:long,n_hex:long,base_sha256:string,spans:string>")
    def scan(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts:
            found = find_credentials(text.as_py() or "")
            base = _listed(found, KINDS[:3])
            out.append({**{f"n_{k}": len(found[k]) for k in KINDS[:3]},
                        "base_sha256": hashlib.sha256(base.encode()).hexdigest(), "spans": _listed(found, KINDS)})
        return pa.array(out, pa.struct(fields))

    return docs.select("doc_id", scan("text").alias("s")).select("doc_id", "s.*")


def document_credentials(spark: SparkSession, base_dir: str) -> DataFrame:
    """The credentials in every document."""
    return scan_credentials(read(spark, base_dir, "documents"))
