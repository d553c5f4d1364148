"""Credentials in texts: known shapes, and strings that are too random to be words."""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import documents_of, slices

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ASSIGN_HINTS = ("passw", "secret", "token", "api")
ACCESS = re.compile("AKIA[A-Z0-9]{16,}")
HEX = re.compile("[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "entropy")

#: Unbroken strings of 20 characters or more. Keys of the other shapes lie within them too.
CANDIDATE = re.compile("(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
WINDOW = 20
#: Character classes, from narrow to wide, with the bits a character from which a window of 20
#: counts as random. 20 random hexadecimal digits have 3.4 on average, 20 base64 ones 4.1.
CLASSES = ((re.compile("[0-9a-fA-F-]+"), 3.0), (re.compile("[A-Za-z0-9+/_=-]+"), 3.7))
#: Candidates that are known to be harmless: words, numbers, UUIDs, and paths or names of words.
ALLOWED = (r"[A-Za-z]+", r"[0-9]+", r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
           r"[/_=+-]*([A-Za-z]+|[0-9]{1,8})([/_=+-]+([A-Za-z]+|[0-9]{1,8}))*[/_=+-]*")
TERMS = [0.0] + [n * log2(n) for n in range(1, WINDOW + 1)]


def random_runs(text: str, least: float) -> list[tuple[int, int]]:
    """The stretches of ``text`` covered by windows with ``least`` or more bits a character.

    The entropy follows the window by the counts of the character that enters and the one that
    leaves.
    """
    counts: dict[str, int] = {}
    total, runs = 0.0, []
    for i, c in enumerate(text):
        n = counts.get(c, 0)
        total += TERMS[n + 1] - TERMS[n]
        counts[c] = n + 1
        if i + 1 < WINDOW:
            continue
        if log2(WINDOW) - total / WINDOW >= least:
            if runs and runs[-1][1] > i - WINDOW:
                runs[-1] = (runs[-1][0], i + 1)
            else:
                runs.append((i + 1 - WINDOW, i + 1))
        old = text[i + 1 - WINDOW]
        n = counts[old]
        total += TERMS[n - 1] - TERMS[n]
        counts[old] = n - 1
    return runs


def left_over(run: tuple[int, int], spans: list[tuple[int, int, str]]) -> list[tuple[int, int]]:
    """The parts of ``run`` outside all ``spans`` that are long enough to be a secret."""
    at, stop = run
    parts = []
    for a, b, _ in spans:
        if a < stop and at < b:
            parts.append((at, a))
            at = b
    return [(a, b) for a, b in [*parts, (at, stop)] if b - a >= WINDOW]


def find_secrets(text: str, allowed: re.Pattern) -> list[tuple[int, int, str]]:
    """(start, stop, kind) of every secret, in order of start, then kind."""
    found = []
    lower = text.lower()
    if any(x in lower for x in ASSIGN_HINTS):
        found += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    random = []
    for m in CANDIDATE.finditer(text):
        a, own = m.start(), m[0]
        found += [(a + x.start(), a + x.end(), "access") for x in ACCESS.finditer(own)]
        found += [(a + x.start(), a + x.end(), "hex") for x in HEX.finditer(own)]
        if not allowed.fullmatch(own):
            least = next(bits for kind, bits in CLASSES if kind.fullmatch(own))
            random += [(a + x, a + y) for x, y in random_runs(own, least)]
    if random:
        found.sort()
        found += [(a, b, "entropy") for parts in [left_over(r, found) for r in random] for a, b in parts]
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2]), x[1]))


def scan_secrets(docs: DataFrame, allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """Find the secrets of every document.

    Kinds: ``assign`` (a credential's name, a sign and a value), ``access`` (cloud access keys),
    ``hex`` (24 or more hexadecimal digits) and ``entropy`` (other strings whose characters are
    as mixed as random ones, unless a pattern of ``allowed`` fits them). The last kind only adds
    what the others don't cover. Returns ``doc_id`` and ``secrets``, an array of ``start``,
    ``stop`` (code points, end exclusive) and ``kind``. Null and empty texts have none.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fine = re.compile("|".join(f"(?:{x})" for x in allowed) or "(?!)")
        kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("kind", pa.string())]))
        for batch in slices(batches):
            found = [[dict(zip(("start", "stop", "kind"), x)) for x in find_secrets(t, fine)]
                     for t in batch["text"].to_pylist()]
            yield pa.record_batch({"doc_id": batch["doc_id"], "secrets": pa.array(found, kind)})

    return documents_of(docs).mapInArrow(
        scan, "doc_id long, secrets array<struct<start:int,stop:int,kind:string>>")


def redact(docs: DataFrame, allowed: tuple[str, ...] = ALLOWED, mask: str = "[secret]") -> DataFrame:
    """Replace every secret in the column ``text`` by ``mask``; all other columns stay.

    Secrets that overlap are replaced as one. Null texts stay null.
    """

    @F.pandas_udf("string")
    def masked(texts):
        fine = re.compile("|".join(f"(?:{x})" for x in allowed) or "(?!)")

        def one(text: str) -> str:
            out, at = [], 0
            for a, b, _ in find_secrets(text, fine):
                if a >= at:
                    out += [text[at:a], mask]
                at = max(at, b)
            return "".join([*out, text[at:]])

        return texts.map(one, na_action="ignore")

    return docs.withColumn("text", masked(F.col("text").cast("string")))
