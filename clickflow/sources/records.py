"""Codec for length-prefixed, checksummed ``Example`` records.

A record is a little-endian uint64 payload length, the masked CRC-32C of those
8 bytes, the payload, and the masked CRC-32C of the payload.  The payload is an
``Example`` protocol-buffer message: ``Example{1: Features{1: map<string,
Feature>}}`` where ``Feature`` holds one of ``1: bytes_list``, ``2: float_list``
(packed float32) or ``3: int64_list`` (packed varints).

Checksums are computed for many records at once with NumPy so the per-record
Python work stays small.  Compatibility with other readers of this format is
not tested here.
"""

from __future__ import annotations

import io
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MASK_DELTA = 0xA282EAD8
CHUNK_BYTES = 4 << 20  # of a file that are read and checked together
MEMO_ENTRIES = 200_000  # decoded features that a reader remembers
_POLY = 0x82F63B78  # CRC-32C (Castagnoli), reflected


def _table() -> np.ndarray:
    t = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        t = np.where(t & 1, (t >> 1) ^ np.uint32(_POLY), t >> 1).astype(np.uint32)
    return t


CRC_TABLE = _table()


def crc32c_many(bufs: list[bytes]) -> np.ndarray:
    """CRC-32C of each buffer, processed column-wise across all buffers."""
    n = len(bufs)
    if n == 0:
        return np.zeros(0, dtype=np.uint32)
    lens = np.fromiter((len(b) for b in bufs), dtype=np.int64, count=n)
    order = np.argsort(-lens, kind="stable")
    lens_sorted = lens[order]
    width = int(lens_sorted[0])
    flat = np.frombuffer(b"".join(bufs[i] for i in order), dtype=np.uint8)
    at = np.cumsum(lens_sorted) - lens_sorted
    crc = np.full(n, 0xFFFFFFFF, dtype=np.uint32)
    # Number of buffers still active at each byte position (lengths sorted descending).
    active = np.searchsorted(-lens_sorted, -np.arange(width), side="left") if width else []
    for i in range(width):
        k = int(active[i])
        c = crc[:k]
        crc[:k] = CRC_TABLE[(c ^ flat[at[:k] + i]) & 0xFF] ^ (c >> 8)
    out = np.empty(n, dtype=np.uint32)
    out[order] = crc ^ np.uint32(0xFFFFFFFF)
    return out


def mask(crc: np.ndarray) -> np.ndarray:
    crc = crc.astype(np.uint64)
    return ((((crc >> 15) | (crc << 17)) & 0xFFFFFFFF) + MASK_DELTA).astype(np.uint64) & 0xFFFFFFFF


def frame(payloads: list[bytes]) -> bytes:
    """Frame payloads as records with length and payload checksums."""
    if not payloads:
        return b""
    heads = [struct.pack("<Q", len(p)) for p in payloads]
    hcrc = mask(crc32c_many(heads))
    pcrc = mask(crc32c_many(payloads))
    parts = []
    for h, hc, p, pc in zip(heads, hcrc, payloads, pcrc):
        parts += [h, struct.pack("<I", int(hc)), p, struct.pack("<I", int(pc))]
    return b"".join(parts)


def read_payloads(file, verify: bool = True, size: int = CHUNK_BYTES) -> Iterator[list[bytes]]:
    """Payloads of a stream of framed records, about ``size`` bytes at a time; raise ``ValueError`` on truncation or a bad checksum."""
    data, missing = b"", 0
    while more := file.read(max(size, missing)):
        data += more
        heads, payloads, sums, pos, missing = [], [], [], 0, 0
        while pos + 12 <= len(data):
            head = data[pos:pos + 8]
            end = pos + 12 + struct.unpack("<Q", head)[0]
            if end + 4 > len(data):
                if verify and mask(crc32c_many([head]))[0] != struct.unpack("<I", data[pos + 8:pos + 12])[0]:
                    raise ValueError("record length checksum mismatch")
                missing = end + 4 - len(data)
                break
            heads.append(head)
            payloads.append(data[pos + 12:end])
            sums.append(struct.unpack("<I", data[pos + 8:pos + 12]) + struct.unpack("<I", data[end:end + 4]))
            pos = end + 4
        if verify and payloads:
            for what, parts, found in zip(("length", "payload"), (heads, payloads), np.array(sums, dtype=np.uint64).T):
                if np.any(mask(crc32c_many(parts)) != found):
                    raise ValueError(f"record {what} checksum mismatch")
        data = data[pos:]
        if payloads:
            yield payloads
    if data:
        raise ValueError("truncated record payload" if len(data) >= 12 else "truncated record header")


def unframe(data: bytes, verify: bool = True) -> list[bytes]:
    """Split framed records; raise ``ValueError`` on truncation or a bad checksum."""
    return [p for payloads in read_payloads(io.BytesIO(data), verify) for p in payloads]


def _varint(v: int) -> bytes:
    v &= 0xFFFFFFFFFFFFFFFF
    out = bytearray()
    while True:
        b = v & 0x7F
        v >>= 7
        if v:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def _len_field(tag: int, body: bytes) -> bytes:
    return bytes([tag]) + _varint(len(body)) + body


def encode_feature(kind: str, values) -> bytes:
    """One ``Feature`` message; ``kind`` is ``bytes``, ``float`` or ``int64``."""
    if kind == "bytes":
        inner = b"".join(_len_field(0x0A, v if isinstance(v, bytes) else str(v).encode("utf-8")) for v in values)
        return _len_field(0x0A, inner)
    if kind == "float":
        packed = struct.pack(f"<{len(values)}f", *values)
        return _len_field(0x12, _len_field(0x0A, packed))
    packed = b"".join(_varint(int(v)) for v in values)
    return _len_field(0x1A, _len_field(0x0A, packed))


def _entry(name: str, feature: bytes) -> bytes:
    return _len_field(0x0A, _len_field(0x0A, name.encode("utf-8")) + _len_field(0x12, feature))


def encode_example(features: list[tuple[str, str, list]]) -> bytes:
    """``Example`` payload from ``(name, kind, values)``; fields with ``None`` values are omitted."""
    return _len_field(0x0A, b"".join(_entry(name, encode_feature(kind, values)) for name, kind, values in features if values is not None))


def _each_different(values: pa.Array, encode) -> pa.Array:
    """``encode(value)`` of each value, computed once for equal ones; ``None`` gives null."""
    coded = values.dictionary_encode()
    return pa.array([encode(v) for v in coded.dictionary.to_pylist()], pa.binary()).take(coded.indices)


def encode_column(name: str, kind: str, column: pa.Array) -> pa.Array:
    """Each row's entry for one feature, as ``encode_example`` writes it; null where the value is."""
    if pa.types.is_string(column.type):
        values = column.cast(pa.binary())
        # All that stands before a text follows from its length.
        prefix = _each_different(pc.binary_length(values), lambda n: _entry(name, encode_feature(kind, [bytes(n)]))[:-n or None])
        return pc.binary_join_element_wise(prefix, values, b"")
    encode = lambda v: None if v is None else _entry(name, encode_feature(kind, v if isinstance(v, list) else [v]))
    if pa.types.is_integer(column.type):
        return _each_different(column, encode)
    if pa.types.is_float32(column.type):  # by their bits, which tell 0.0 from -0.0
        return _each_different(column.view(pa.int32()), lambda v: encode(struct.unpack("<f", struct.pack("<i", v))[0]))
    return pa.array([encode(v) for v in column.to_pylist()], pa.binary())


def encode_examples(columns: list[tuple[str, str, pa.Array]]) -> list[bytes]:
    """``Example`` payloads of many rows from ``(name, kind, column)``; null values are omitted."""
    entries = pc.binary_join_element_wise(*[encode_column(*c) for c in columns], b"", null_handling="replace", null_replacement=b"")
    return pc.binary_join_element_wise(_each_different(pc.binary_length(entries), lambda n: b"\x0a" + _varint(n)), entries, b"").to_pylist()


def _read_varint(buf: bytes, pos: int) -> tuple[int, int]:
    shift = result = 0
    while True:
        b = buf[pos]
        pos += 1
        result |= (b & 0x7F) << shift
        if not b & 0x80:
            return result, pos
        shift += 7


def _fields(buf: bytes):
    """Yield ``(field_number, wire_type, value)``; length-delimited values as bytes."""
    pos, n = 0, len(buf)
    while pos < n:
        key, pos = (buf[pos], pos + 1) if buf[pos] < 0x80 else _read_varint(buf, pos)
        num, wt = key >> 3, key & 7
        if wt == 2:
            ln, pos = (buf[pos], pos + 1) if pos < n and buf[pos] < 0x80 else _read_varint(buf, pos)
            yield num, wt, buf[pos:pos + ln]
            pos += ln
        elif wt == 0:
            v, pos = _read_varint(buf, pos)
            yield num, wt, v
        elif wt == 5:
            yield num, wt, buf[pos:pos + 4]
            pos += 4
        elif wt == 1:
            yield num, wt, buf[pos:pos + 8]
            pos += 8
        else:
            raise ValueError(f"unsupported wire type {wt}")


def _signed64(v: int) -> int:
    return v - (1 << 64) if v >= (1 << 63) else v


def decode_feature(body: bytes):
    """``(kind, values)`` of a ``Feature`` message."""
    for num, _, inner in _fields(body):
        if num == 1:
            return "bytes", [v for n2, _, v in _fields(inner) if n2 == 1]
        if num == 2:
            vals = []
            for n2, wt, v in _fields(inner):
                if n2 != 1:
                    continue
                if wt == 2:
                    vals.extend(struct.unpack(f"<{len(v) // 4}f", v))
                else:
                    vals.append(struct.unpack("<f", v)[0])
            return "float", vals
        if num == 3:
            vals = []
            for n2, wt, v in _fields(inner):
                if n2 != 1:
                    continue
                if wt == 2:
                    p = 0
                    while p < len(v):
                        x, p = _read_varint(v, p)
                        vals.append(_signed64(x))
                else:
                    vals.append(_signed64(v))
            return "int64", vals
    return None, []


def decode_example(payload: bytes, wanted: set[str] | None = None, memo: dict | None = None) -> dict[str, tuple[str, list]]:
    """Feature name to ``(kind, values)``; ``wanted`` skips decoding of other fields.

    ``memo`` remembers decoded features between calls with the same ``wanted``.
    """
    out, memo = {}, {} if memo is None else memo
    for num, _, features in _fields(payload):
        if num != 1:
            continue
        for n2, _, entry in _fields(features):
            if n2 != 1:
                continue
            if entry not in memo:
                if len(memo) >= MEMO_ENTRIES:
                    memo.clear()
                memo[entry] = _decode_entry(entry, wanted)
            key, feature = memo[entry]
            if feature is not None:
                out[key] = feature
    return out


def _decode_entry(entry: bytes, wanted: set[str] | None):
    key, value = None, b""
    for number, _, v in _fields(entry):
        if number == 1:
            key = v.decode("utf-8")
        elif number == 2:
            value = v
    return key, None if key is None or (wanted is not None and key not in wanted) else decode_feature(value)
