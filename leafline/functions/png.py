"""Minimal PNG codec for leaf images, used inside Spark tasks.

Spark's image source only reads files, while the archive keeps image bytes in
a table column, so executors decode them here with ``zlib`` and NumPy.
Supported: 8-bit grey, grey+alpha, RGB, RGBA and palette images, without
interlacing.  Anything else -- truncated streams, bad CRCs, wrong sizes --
raises ``PngError`` and the row is routed to quarantine by the caller.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"
_CHANNELS = {0: 1, 2: 3, 3: 3, 4: 2, 6: 4}


class PngError(ValueError):
    """The bytes are not a decodable PNG image."""


def _paeth_row(raw: np.ndarray, prev: np.ndarray, bpp: int) -> np.ndarray:
    out = np.zeros_like(raw, dtype=np.int32)
    raw_i = raw.astype(np.int32)
    prev_i = prev.astype(np.int32)
    for i in range(0, raw.shape[0], bpp):
        b = prev_i[i:i + bpp]
        if i >= bpp:
            a = out[i - bpp:i]
            c = prev_i[i - bpp:i]
        else:
            a = np.zeros(bpp, dtype=np.int32)
            c = a
        p = a + b - c
        pa, pb, pc = np.abs(p - a), np.abs(p - b), np.abs(p - c)
        pred = np.where((pa <= pb) & (pa <= pc), a, np.where(pb <= pc, b, c))
        out[i:i + bpp] = (raw_i[i:i + bpp] + pred) & 0xFF
    return out.astype(np.uint8)


def _average_row(raw: np.ndarray, prev: np.ndarray, bpp: int) -> np.ndarray:
    out = np.zeros(raw.shape[0], dtype=np.int32)
    raw_i = raw.astype(np.int32)
    prev_i = prev.astype(np.int32)
    for i in range(0, raw.shape[0], bpp):
        left = out[i - bpp:i] if i >= bpp else 0
        out[i:i + bpp] = (raw_i[i:i + bpp] + ((left + prev_i[i:i + bpp]) >> 1)) & 0xFF
    return out.astype(np.uint8)


def _unfilter(data: bytes, height: int, stride: int, bpp: int) -> np.ndarray:
    buf = np.frombuffer(data, dtype=np.uint8).reshape(height, stride + 1)
    out = np.empty((height, stride), dtype=np.uint8)
    prev = np.zeros(stride, dtype=np.uint8)
    for y in range(height):
        kind = buf[y, 0]
        raw = buf[y, 1:]
        if kind == 0:
            row = raw.copy()
        elif kind == 1:
            px = raw.reshape(-1, bpp).astype(np.int64)
            row = (np.cumsum(px, axis=0) & 0xFF).astype(np.uint8).reshape(-1)
        elif kind == 2:
            row = ((raw.astype(np.int32) + prev) & 0xFF).astype(np.uint8)
        elif kind == 3:
            row = _average_row(raw, prev, bpp)
        elif kind == 4:
            row = _paeth_row(raw, prev, bpp)
        else:
            raise PngError(f"bad filter type {kind}")
        out[y] = row
        prev = row
    return out


def decode_png(data: bytes) -> tuple[np.ndarray, int]:
    """Decode PNG bytes to an (H, W, 3) RGB ``uint8`` array.

    Returns the array and the stored channel count (1 grey, 2 grey+alpha,
    3 colour, 4 colour+alpha).  Grey is copied to all three channels and
    alpha is dropped without blending.
    """
    if data is None or len(data) < 8 or bytes(data[:8]) != SIGNATURE:
        raise PngError("not a PNG signature")
    pos, header, palette, idat, ended = 8, None, None, [], False
    n = len(data)
    while pos + 8 <= n:
        length, kind = struct.unpack(">I4s", data[pos:pos + 8])
        end = pos + 12 + length
        if end > n:
            raise PngError("truncated chunk")
        body = bytes(data[pos + 8:pos + 8 + length])
        crc = struct.unpack(">I", data[pos + 8 + length:end])[0]
        if zlib.crc32(kind + body) & 0xFFFFFFFF != crc:
            raise PngError("bad chunk checksum")
        if (kind == b"IHDR" and length != 13) or (kind == b"PLTE" and length % 3):
            raise PngError("malformed header or palette")
        if kind == b"IHDR":
            header = struct.unpack(">IIBBBBB", body)
        elif kind == b"PLTE":
            palette = np.frombuffer(body, dtype=np.uint8).reshape(-1, 3)
        elif kind == b"IDAT":
            idat.append(body)
        elif kind == b"IEND":
            ended = True
            break
        pos = end
    if header is None or not idat or not ended:
        raise PngError("missing IHDR, IDAT or IEND")
    width, height, depth, colour, _, _, interlace = header
    if depth != 8 or colour not in _CHANNELS or interlace != 0 or width == 0 or height == 0:
        raise PngError("unsupported PNG layout")
    stored = _CHANNELS[colour]
    bpp = 1 if colour == 3 else stored
    stride = width * bpp
    inflater = zlib.decompressobj()
    try:
        raw = inflater.decompress(b"".join(idat))
    except zlib.error as exc:
        raise PngError(str(exc)) from exc
    if not inflater.eof or len(raw) != height * (stride + 1):
        raise PngError("image data has the wrong size")
    px = _unfilter(raw, height, stride, bpp).reshape(height, width, bpp)
    if colour == 3:
        if palette is None or int(px.max()) >= palette.shape[0]:
            raise PngError("bad palette index")
        return palette[px[:, :, 0]], 3
    if colour in (0, 4):
        return np.repeat(px[:, :, :1], 3, axis=2), stored
    return np.ascontiguousarray(px[:, :, :3]), stored


def encode_png(rgb: np.ndarray) -> bytes:
    """Encode an (H, W, 3) or (H, W) ``uint8`` array as a PNG without filtering."""
    arr = np.ascontiguousarray(rgb, dtype=np.uint8)
    colour = 2 if arr.ndim == 3 else 0
    height, width = arr.shape[:2]
    rows = arr.reshape(height, -1)
    raw = b"".join(b"\x00" + rows[y].tobytes() for y in range(height))

    def chunk(kind: bytes, body: bytes) -> bytes:
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)

    ihdr = struct.pack(">IIBBBBB", width, height, 8, colour, 0, 0, 0)
    return SIGNATURE + chunk(b"IHDR", ihdr) + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b"")
