"""Secrets in texts: plain patterns, and encoded keys confirmed by their structure.

Assignments, access keys and long hexadecimal runs are found by pattern. Base64 and hexadecimal
candidates are also decoded and parsed: a private key counts only if its nested lengths fill the
decoded bytes exactly, a signed token only if its header is a JSON object naming an algorithm.
"""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencekit.llm.texts import read_corpus
from audiencekit.session import ship_package_code

ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
#: Line ends and slashes as string literals in JSON or source code write them.
ESCAPED = re.compile(r"\\+(?:[nrt]|(/))")
ARMOR = re.compile(
    r"-----BEGIN ([A-Z0-9 ]*PRIVATE KEY)-----((?:[A-Za-z0-9+/=\s]|\\+[nrt/])++)-----END \1-----"
)
#: A DER sequence starts with byte 0x30, which is M in base64 and 30 in hexadecimal.
KEY_BASE64 = re.compile(r"(?:(?<![A-Za-z0-9+/])|(?<=\\[nrt]))M[A-Za-z0-9+/]{39,}={0,2}")
KEY_HEX = re.compile(r"(?<![0-9A-Fa-f])30[0-9A-Fa-f]{78,}")
SIGNED_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.[A-Za-z0-9_-]+")

#: Object identifiers of password-based encryption start with one of these (PKCS 5 and PKCS 12).
PASSWORD_BASED = (b"\x2a\x86\x48\x86\xf7\x0d\x01\x05", b"\x2a\x86\x48\x86\xf7\x0d\x01\x0c\x01")

KINDS = ("assign", "access", "hex", "armored_key", "encoded_key", "signed_token")
MASK = "[secret]"
SPANS = "array<struct<kind:string,start:int,end:int>>"


def _decoded(text: str) -> bytes:
    """Base64 (either alphabet, padding optional) as bytes; empty if it is none."""
    body = re.sub(r"\s+", "", text).rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(body + "=" * (-len(body) % 4), validate=True)
    except ValueError:
        return b""


def _elements(data: bytes) -> list[tuple[int, bytes]] | None:
    """The tagged values that fill ``data`` exactly, or None if the lengths do not add up."""
    out, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, length, at = data[at], data[at + 1], at + 2
        if length & 0x80:
            width = length & 0x7F
            if not 1 <= width <= 4 or at + width > len(data):
                return None
            length, at = int.from_bytes(data[at : at + width], "big"), at + width
        if at + length > len(data):
            return None
        out.append((tag, data[at : at + length]))
        at += length
    return out


def is_private_key(data: bytes) -> bool:
    """Whether bytes are a DER private key or an OpenSSH key file, by their nested lengths."""
    if data.startswith(b"openssh-key-v1\0"):
        at = 15
        for _ in range(3):  # cipher, key derivation and its options, each with its length before it
            at += 4 + int.from_bytes(data[at : at + 4], "big")
        return at + 4 <= len(data)
    outer = _elements(data)
    if not outer or len(outer) != 1 or outer[0][0] != 0x30:
        return False
    inner = _elements(outer[0][1])
    if inner and [tag for tag, _ in inner] == [0x30, 4]:  # encrypted PKCS 8: an algorithm and the encrypted key
        algorithm = _elements(inner[0][1])
        return bool(algorithm) and algorithm[0][0] == 6 and algorithm[0][1].startswith(PASSWORD_BASED)
    # A version number, then key numbers (RSA), an algorithm sequence (PKCS 8) or key bytes (EC).
    return (
        bool(inner)
        and len(inner) >= 3
        and inner[0] in ((2, b"\0"), (2, b"\1"))
        and (inner[1][0] in (2, 4) or inner[1][0] == 0x30 and inner[2][0] == 4)
    )


def is_token_header(text: str) -> bool:
    """Whether a token's first part decodes to a JSON object that names its algorithm."""
    try:
        header = json.loads(_decoded(text))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    """All secrets of one text as (kind, start, end) in code points, by start, then kind."""
    text = text or ""
    spans = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 8]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    if "-----BEGIN " in text:
        spans += [("armored_key", *m.span()) for m in ARMOR.finditer(text) if is_private_key(_decoded(ESCAPED.sub(r"\1", m[2])))]
    spans += [("encoded_key", *m.span()) for m in KEY_BASE64.finditer(text) if is_private_key(_decoded(m[0]))]
    spans += [
        ("encoded_key", *m.span())
        for m in KEY_HEX.finditer(text)
        if len(m[0]) % 2 == 0 and is_private_key(bytes.fromhex(m[0]))
    ]
    spans += [("signed_token", *m.span()) for m in SIGNED_TOKEN.finditer(text) if is_token_header(m[1])]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def masked(text: str | None) -> str | None:
    """The text with each stretch of secrets replaced by a mark; unchanged without secrets."""
    parts, done = [], 0
    for _, start, end in secret_spans(text):
        if start >= done:
            parts += [text[done:start], MASK]
        done = max(done, end)
    return "".join([*parts, text[done:]]) if parts else text


def find_secrets(documents: DataFrame) -> DataFrame:
    """Secrets of every whole text: ``doc_id`` and ``found``, an array of (kind, start, end).

    Offsets count code points; the end is exclusive. A NULL or empty text has no secrets. Repeated
    rows give repeated results; columns other than ``doc_id`` and ``text`` are ignored.
    """
    ship_package_code()

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [[{"kind": k, "start": a, "end": b} for k, a, b in secret_spans(t)] for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "found": pd.Series(found, dtype=object)})

    rows = documents.select("doc_id", "text")
    return rows.mapInPandas(scan, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, found {SPANS}")


def mask_secrets(documents: DataFrame) -> DataFrame:
    """The documents with every secret in ``text`` replaced by a mark; no document is dropped."""
    ship_package_code()

    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        return texts.map(masked, na_action="ignore")

    return documents.withColumn("text", mask("text"))


def document_secrets(spark: SparkSession, location: str) -> DataFrame:
    """Secret counts, all spans, and a digest of the spans found by pattern, for every document."""
    ship_package_code()
    base = F.filter("found", lambda s: s["kind"].isin("assign", "access", "hex"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    return find_secrets(read_corpus(spark, location, "documents")).select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"),
        joined(F.col("found")).alias("spans"),
    )
