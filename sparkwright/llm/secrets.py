"""Find secrets in texts, and confirm encoded ones by their structure.

Three patterns need no confirmation: a named secret being assigned (``assign``),
cloud access keys (``access``) and long runs of lower-case hexadecimal digits
(``hex``).  Other candidates are reported only if decoding shows what they are:

* ``jwt``: a signed token, whose header is JSON that names an algorithm and whose
  payload is a JSON object;
* ``der``: base64 or hexadecimal data that is a private key in DER, with every
  nested length exact;
* ``openssh``: base64 data of an OpenSSH private key, whose length fields fit.

Armour lines around a key aren't needed.  Line breaks within base64 are skipped,
also written ones (``\\n``) and the indentation after them.  A key's span ends with
the key, as told by its lengths.  Spans count code points, with an exclusive end.  A null text counts as
empty and has no spans; null and repeated ids keep their rows.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import json
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.llm.tables import documents
from sparkwright.session import ship_package

KINDS = ("assign", "access", "hex", "jwt", "der", "openssh")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
TOKEN = re.compile(r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
#: DER keys and OpenSSH keys begin with these characters in base64; line breaks, real or written, may follow anywhere.
KEY_START = re.compile(r"M[A-Z]|b3BlbnNzaC1rZXkt")
BREAK = re.compile(r"(?:[\r\n]|\\+[rn])[\x20\t]*")
BASE64 = re.compile(rf"(?:{KEY_START.pattern})(?:[A-Za-z0-9+/]++|{BREAK.pattern})*+={{0,2}}")
SHORTEST = 42
HEX_DER = re.compile(r"(?<![0-9A-Fa-f])30[0-9A-Fa-f]{60,}")


def der_items(data: bytes) -> list[tuple[int, bytes]] | None:
    """The (tag, content) items that fill ``data`` exactly, or None if their lengths don't fit."""
    items, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, n = data[at], data[at + 1]
        at += 2
        if n & 0x80:
            more = n & 0x7F
            if not 1 <= more <= 4 or at + more > len(data):
                return None
            n, at = int.from_bytes(data[at:at + more]), at + more
        if at + n > len(data):
            return None
        items.append((tag, data[at:at + n]))
        at += n
    return items


def is_private_key(data: bytes) -> bool:
    """Whether DER data is a private key: PKCS #1, PKCS #8 (plain or encrypted) or an elliptic-curve key."""
    outer = der_items(data)
    if not outer or len(outer) != 1 or outer[0][0] != 0x30:
        return False
    inner = der_items(outer[0][1])
    if not inner:
        return False
    tags = [tag for tag, _ in inner]
    if tags[0] == 0x02 and len(inner[0][1]) == 1:
        if len(tags) >= 9 and set(tags[:9]) == {0x02}:  # version and eight integers: RSA
            return True
        if tags[1:3] == [0x30, 0x04]:  # version, algorithm, key: PKCS #8
            algorithm = der_items(inner[1][1])
            return bool(algorithm) and algorithm[0][0] == 0x06
        if len(tags) == 6 and set(tags) == {0x02}:  # DSA
            return True
        return tags[1:2] == [0x04] and len(inner[1][1]) >= 20 and set(tags[2:]) <= {0xA0, 0xA1}
    if tags == [0x30, 0x04]:  # encrypted PKCS #8
        algorithm = der_items(inner[0][1])
        return bool(algorithm) and algorithm[0][0] == 0x06 and len(inner[1][1]) >= 16
    return False


def openssh_size(data: bytes) -> int:
    """The length of the OpenSSH private key that data begins with, or 0: magic, then length-prefixed fields."""
    magic = b"openssh-key-v1\0"
    at = len(magic)
    if not data.startswith(magic):
        return 0
    for _ in range(3):  # cipher, key derivation, its options
        n = int.from_bytes(data[at:at + 4])
        at += 4 + n
        if at + 4 > len(data):
            return 0
    keys = int.from_bytes(data[at:at + 4])
    at += 4
    for _ in range(keys + 1 if keys else 0):  # public keys, then all private ones
        if at + 4 > len(data):  # the text ends within the key
            return len(data)
        at += 4 + int.from_bytes(data[at:at + 4])
    return min(at, len(data)) if keys else 0


def _decoded(text: str) -> bytes:
    text = text.rstrip("=")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except binascii.Error:
        return b""


def is_signed_token(token: str) -> bool:
    """Whether a dotted token has a JSON header that names its algorithm, and a JSON object as payload."""
    head, payload, _ = token.split(".")
    try:
        parts = [json.loads(_decoded(p.replace("-", "+").replace("_", "/"))) for p in (head, payload)]
    except (ValueError, RecursionError):
        return False
    return all(isinstance(p, dict) for p in parts) and isinstance(parts[0].get("alg"), str)


def _sized(data: bytes, at: int = 0) -> bytes:
    """The outer DER item at a place of the data, without what follows: base64 of a key may run on into other letters."""
    head = data[at:at + 6]
    if len(head) < 6 or head[0] != 0x30:
        return b""
    more = head[1] & 0x7F if head[1] & 0x80 else 0
    return data[at:at + 2 + more + (int.from_bytes(head[2:2 + more]) if more else head[1])] if more <= 4 else b""


def _encoded_keys(run: str) -> list[tuple[str, int, int]]:
    """The (kind, start, end) spans of all private keys within a run of base64 and line breaks."""
    body = run.rstrip("=")
    letters = BREAK.sub("", body)
    # A key may begin at any letter, so up to four decodings differ.
    shifted: dict[int, bytes] = {}
    found, free = [], 0
    for m in KEY_START.finditer(letters):
        first, shift = m.start(), m.start() % 4
        if first < free:
            continue
        if shift not in shifted:
            rest = len(letters) - shift
            shifted[shift] = _decoded(letters[shift:len(letters) - (rest % 4 == 1)])
        at = first // 4 * 3
        if m[0][0] == "M":
            data = _sized(shifted[shift], at)
            kind, size = "der", len(data) if is_private_key(data) else 0
        else:
            kind, size = "openssh", openssh_size(shifted[shift][at:])
        if size:
            free = first + (size * 4 + 2) // 3
            end = len(run) if free >= len(letters) and len(run) > len(body) else _place(body, free - 1) + 1
            found.append((kind, _place(body, first), end))
    return found


def _place(body: str, letter: int) -> int:
    """Where a letter, counted without line breaks, stands in a run."""
    for m in BREAK.finditer(body):
        if m.start() > letter:
            break
        letter += len(m[0])
    return letter


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """All (kind, start, end) spans of a text by start, then by kind as listed in ``KINDS``."""
    spans = [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    spans += [("access", m.start(), m.end()) for m in ACCESS.finditer(text)]
    spans += [("hex", m.start(), m.end()) for m in HEX.finditer(text)]
    if "eyJ" in text:
        spans += [("jwt", m.start(), m.end()) for m in TOKEN.finditer(text) if is_signed_token(m[0])]
    for m in BASE64.finditer(text):
        if m.end() - m.start() >= SHORTEST:
            spans += [(kind, m.start() + a, m.start() + b) for kind, a, b in _encoded_keys(m[0])]
    for m in HEX_DER.finditer(text):
        if is_private_key(_sized(bytes.fromhex(m[0][:len(m[0]) & ~1]))):
            spans.append(("der", m.start(), m.end()))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (doc_id, spans) of all documents; spans is an array of (kind, start, end)."""
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches):
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t.as_py() or "")] for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, span)], ["doc_id", "spans"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"doc_id {kind}, spans array<struct<kind:string,start:long,end:long>>")


def redact_secrets(docs: DataFrame, mark: str = "[secret]", text_col: str = "text") -> DataFrame:
    """The documents with every secret replaced by ``mark``; overlapping spans become one mark.  Nulls stay null."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("string")
    def redacted(texts):
        return texts.map(lambda t: t if t is None else _redacted(t, mark))

    return docs.withColumn(text_col, redacted(text_col))


def _redacted(text: str, mark: str) -> str:
    out, at = [], 0
    for _, start, end in find_secrets(text):
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, spans and a digest of the unconfirmed kinds' spans for every document."""
    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*KINDS[:3]))
    return scan_secrets(documents(spark, data_dir)).select(
        "doc_id", *map(count, KINDS[:3]), F.sha2(listed(base), 256).alias("base_sha256"), listed("spans").alias("spans"))
