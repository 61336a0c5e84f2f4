"""Find credentials in texts: by their form, and by decoding candidates and checking their structure.

Forms alone find assignments, access key ids and long hexadecimal strings. Longer encoded strings are
only reported when what they decode to holds together: a key whose nested lengths add up, a
signed token whose header names its algorithm, or text that itself holds a credential.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.sources.tables import table_path

# Forms that are reported as they stand: pattern, group that must be long enough, least length.
ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
LEAST_ASSIGNED = 8
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "api")

# Encoded candidates: PEM blocks, signed tokens, and plain runs of base64 or hexadecimal digits.
PEM = re.compile(r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY-----([A-Za-z0-9+/=\s\\]+)-----END [A-Z0-9 ]*PRIVATE KEY-----")
SIGNED = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.([A-Za-z0-9_-]*)")
ENCODED = re.compile(r"[A-Za-z0-9+/_-]{24,}={0,2}")
# How a private key begins in base64, as a DER sequence with its length. What follows may be wrapped over lines.
KEY_START = re.compile(r"(?<![A-Za-z0-9])M(?:I[E-L]|[A-H][0-9A-Za-z]C)")
NOT_TEXT = re.compile(rb"[\x00-\x08\x0e-\x1f\x7f]")
MOST_KEY_BYTES = 1 << 16

KINDS = ("assign", "access", "hex", "key", "signed", "encoded")
SPANS = "array<struct<kind:string,start:int,end:int>>"


def decode(candidate: str) -> bytes | None:
    """The bytes of a hexadecimal or base64 string (either alphabet, padding optional), or None."""
    try:
        if re.fullmatch(r"(?:[0-9a-fA-F]{2})+", candidate):
            return bytes.fromhex(candidate)
        digits = candidate.rstrip("=").replace("-", "+").replace("_", "/")
        return base64.b64decode(digits + "=" * (-len(digits) % 4), validate=True)
    except (binascii.Error, ValueError):
        return None


def _elements(data: bytes) -> list[tuple[int, bytes]] | None:
    """Split a DER value into (tag, content) parts; None unless their lengths fill it exactly."""
    parts, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size & 0x80:
            digits = size & 0x7F
            size, at = int.from_bytes(data[at:at + digits]), at + digits
            if not 1 <= digits <= 4:
                return None
        if at + size > len(data):
            return None
        parts.append((tag, data[at:at + size]))
        at += size
    return parts


def is_private_key(data: bytes) -> bool:
    """Whether the bytes are a private key: a DER sequence that starts with its version, or an OpenSSH key."""
    magic = b"openssh-key-v1\0"
    if data.startswith(magic):      # then cipher, key derivation and its options, each after its length
        at = len(magic)
        for _ in range(3):
            at += 4 + int.from_bytes(data[at:at + 4])
        return at + 4 <= len(data)
    if data[:1] != b"\x30":
        return False
    outer = _elements(data)
    inner = _elements(outer[0][1]) if outer and len(outer) == 1 else None
    return bool(inner) and len(inner) >= 3 and inner[0] in ((2, b"\0"), (2, b"\1")) and inner[1][0] in (0x02, 0x04, 0x30)


def find_keys(text: str) -> Iterator[tuple[int, int]]:
    """Spans of base64 private keys, which may be wrapped over lines, follow a separator or be followed by other text.

    The first bytes tell how long a DER key is, so just as many digits are decoded.
    """
    for m in KEY_START.finditer(text):
        size = _der_size(text[m.start():m.start() + 8])
        digits = -(-size * 8 // 6)
        places = [k for k, c in enumerate(text[m.start():m.start() + 2 * digits], m.start()) if not c.isspace()][:digits]
        if size and len(places) == digits and is_private_key((decode("".join(text[k] for k in places)) or b"")[:size]):
            padding = re.compile("={0,2}").match(text, places[-1] + 1)
            yield m.start(), padding.end()


def _der_size(digits: str) -> int:
    """How many bytes the DER value has that begins with these eight base64 digits; 0 if none does."""
    head = decode(digits) or b""
    if len(head) < 6 or head[0] != 0x30:
        return 0
    more = head[1] & 0x7F if head[1] & 0x80 else 0
    size = int.from_bytes(head[2:2 + more]) if more else head[1]
    return 2 + more + size if more <= 2 and size < MOST_KEY_BYTES else 0


def is_signed_token(header: str) -> bool:
    """Whether a token's first part is a JSON object that names a signature algorithm."""
    try:
        parsed = json.loads(decode(header) or b"")
    except ValueError:
        return False
    return isinstance(parsed, dict) and isinstance(parsed.get("alg"), str)


def _hidden_text(run: str) -> int | None:
    """Where encoded text with a credential begins in a run of digits: at its start, or after a separator such as ``/`` or ``-``.

    Starts that are a multiple of four apart decode alike, so four attempts cover them all.
    """
    starts = [0, *(m.end() for m in re.finditer(r"[/_-]", run))]
    for own in ([k for k in starts if k % 4 == shift] for shift in range(4)):
        data = decode(run[own[0]:]) if own else None
        spans = _by_form(data.decode("latin-1")) if data else None
        if spans:       # the text reaches back to the last byte that is none
            begin = max((m.end() for m in NOT_TEXT.finditer(data[:spans[0][0]])), default=0)
            return next((k for k in own if 3 * (k - own[0]) >= 4 * begin), own[-1])
    return None


def _by_form(text: str) -> list[tuple[int, int, int]]:
    found, lower = [], text.lower()
    if any(word in lower for word in ASSIGN_WORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= LEAST_ASSIGNED]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    return found + [(m.start(), 2, m.end()) for m in HEX.finditer(text)]


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every credential, by start and then kind; ends are exclusive."""
    found = _by_form(text)
    if "PRIVATE KEY" in text:
        found += [(m.start(), 3, m.end()) for m in PEM.finditer(text)
                  if is_private_key(decode(re.sub(r"\\n|\s|\\", "", m[1])) or b"")]
    if "eyJ" in text:
        found += [(m.start(), 4, m.end()) for m in SIGNED.finditer(text) if is_signed_token(m[1])]
    found += [(start, 3, end) for start, end in find_keys(text)]
    for m in ENCODED.finditer(text):
        data = decode(m[0])
        if data and is_private_key(data):
            found.append((m.start(), 3, m.end()))
        elif (start := _hidden_text(m[0])) is not None:
            found.append((m.start() + start, 5, m.end()))
    return [(KINDS[kind], start, end) for start, kind, end in sorted(set(found))]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        spans = [[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(text.as_py() or "")] for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], names=["id", "spans"])


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its integer id and ``spans``, an array of (kind, start, end) in code points.

    Null and empty texts have no spans; repeated rows and rows without an id are scanned like any other.
    """
    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(_scan, f"id long, spans {SPANS}").withColumnRenamed("id", id_col))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds credentials, with counts of the three plain forms."""
    found = scan_secrets(spark.read.parquet(table_path(data_dir, "documents")))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    plain = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
                        F.sha2(_listed(plain), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
