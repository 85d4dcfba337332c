"""Baseline JPEG decoding for photos held in table columns, used inside Spark tasks.

Eight-bit grey and three-channel images with Huffman coding in one scan are
read, with or without colour subsampling and restart marks.  Anything else, and
files of which any part is missing, raises ``JpegError``.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

SIGNATURE = b"\xff\xd8"


class JpegError(ValueError):
    """The bytes are no complete baseline JPEG image."""


# Places of the 64 coefficients in the order in which they are stored: diagonals of the block, in turns up and down.
_STORED = np.array(sorted(range(64), key=lambda p: (sum(divmod(p, 8)), p // 8 if sum(divmod(p, 8)) % 2 else p % 8)))
_WAVES = np.cos(np.outer(np.arange(8), 2 * np.arange(8) + 1) * np.pi / 16) / 2
_WAVES[0] /= np.sqrt(2)


@lru_cache(maxsize=64)
def _codes(counts: bytes, symbols: bytes) -> tuple[list[int], list[int]]:
    """Length and symbol of the code that any 16 bits begin with; length 0 where there is none."""
    lengths, values, at, code = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int64), 0, 0
    for size, count in enumerate(counts, 1):
        for _ in range(count):
            low, high = code << (16 - size), (code + 1) << (16 - size)
            lengths[low:high], values[low:high] = size, symbols[at]
            at, code = at + 1, code + 1
        code <<= 1
    return lengths.tolist(), values.tolist()


def _signed(bits: int, size: int) -> int:
    """A stored number: those that begin with 0 are negative."""
    return bits if size == 0 or bits >> (size - 1) else bits - (1 << size) + 1


class _Bits:
    """A bit position in one stretch of coded data."""

    def __init__(self, data: bytes):
        raw = np.frombuffer(data.replace(b"\xff\x00", b"\xff") + b"\xff" * 8, np.uint8).astype(np.int64)
        self.words = (raw[:-3] << 24 | raw[1:-2] << 16 | raw[2:-1] << 8 | raw[3:]).tolist()
        self.at, self.end = 0, 8 * (len(raw) - 8)

    def symbol(self, codes: tuple[list[int], list[int]]) -> int:
        if self.at >= self.end:
            raise JpegError("image data ends early")
        ahead = self.words[self.at >> 3] >> (16 - (self.at & 7)) & 0xFFFF
        if not codes[0][ahead]:
            raise JpegError("unknown code in image data")
        self.at += codes[0][ahead]
        return codes[1][ahead]

    def number(self, size: int) -> int:
        bits = self.words[self.at >> 3] >> (32 - size - (self.at & 7)) & ((1 << size) - 1)
        self.at += size
        return _signed(bits, size)


def _block(bits: _Bits, dc: tuple, ac: tuple, before: int, out: np.ndarray) -> int:
    """Read one block's coefficients; returns its mean value, from which the next block's is counted."""
    out[0] = before + bits.number(bits.symbol(dc))
    k = 1
    while k < 64:
        run, size = divmod(bits.symbol(ac), 16)
        if not size and run < 15:
            break
        k += run
        if k > 63:
            raise JpegError("block holds too many values")
        if size:
            out[k] = bits.number(size)
        k += 1
    return int(out[0])


def _sections(data: bytes):
    """(mark, content, end) of each section up to the image data."""
    at = 2
    while True:
        if at + 4 > len(data) or data[at] != 0xFF:
            raise JpegError("broken section")
        if data[at + 1] == 0xFF:  # filling
            at += 1
            continue
        size = int.from_bytes(data[at + 2:at + 4], "big")
        if at + 2 + size > len(data):
            raise JpegError("section ends early")
        yield data[at + 1], data[at + 4:at + 2 + size], at + 2 + size
        at += 2 + size


def decode_jpeg(data: bytes) -> tuple[np.ndarray, int]:
    """Pixels as a (height, width, 3) array of red, green and blue, and the number of stored channels."""
    try:
        return _decode(data)
    except (KeyError, IndexError) as error:  # a table or a part of a section that the file does not hold
        raise JpegError("broken section") from error


def _decode(data: bytes) -> tuple[np.ndarray, int]:
    if not data.startswith(SIGNATURE):
        raise JpegError("no JPEG file")
    steps, codes, frame, restart, is_rgb = {}, {}, None, 0, False
    for mark, body, end in _sections(data):
        if mark == 0xDB:
            while body:
                wide = body[0] >> 4
                steps[body[0] & 15] = np.frombuffer(body[1:65 + 64 * wide], ">u2" if wide else np.uint8).astype(np.int64)
                body = body[65 + 64 * wide:]
        elif mark == 0xC4:
            while body:
                size = sum(body[1:17])
                codes[body[0]] = _codes(body[1:17], body[17:17 + size])
                body = body[17 + size:]
        elif mark in (0xC0, 0xC1):
            frame = body
        elif 0xC2 <= mark <= 0xCF and mark != 0xC8:
            raise JpegError("unsupported JPEG layout")
        elif mark == 0xDD:
            restart = int.from_bytes(body[:2], "big")
        elif mark == 0xEE and body[:5] == b"Adobe":
            is_rgb = body[11] == 0
        elif mark == 0xDA:
            break
    if frame is None or frame[0] != 8 or frame[5] not in (1, 3) or body[0] != frame[5]:
        raise JpegError("unsupported JPEG layout")
    last = data.rfind(b"\xff\xd9")
    if last < end:
        raise JpegError("end of image is missing")

    height, width, channels = int.from_bytes(frame[1:3], "big"), int.from_bytes(frame[3:5], "big"), frame[5]
    if not height or not width:
        raise JpegError("image without pixels")
    parts = [(frame[7 + 3 * i] >> 4, frame[7 + 3 * i] & 15, steps[frame[8 + 3 * i]], codes[body[2 + 2 * i] >> 4], codes[16 + (body[2 + 2 * i] & 15)])
             for i in range(channels)]
    if channels == 1:
        parts = [(1, 1, *parts[0][2:])]
    across, down = max(p[0] for p in parts), max(p[1] for p in parts)
    columns, rows = -(-width // (8 * across)), -(-height // (8 * down))
    planes = [np.zeros((rows * v, columns * h, 64), np.int64) for h, v, *_ in parts]

    coded, stretches, begin = data[end:last], [], 0
    for i in range(len(coded) - 1):
        if restart and coded[i] == 0xFF and 0xD0 <= coded[i + 1] <= 0xD7:
            stretches.append(coded[begin:i])
            begin = i + 2
    stretches.append(coded[begin:])
    units = rows * columns
    if len(stretches) != (-(-units // restart) if restart else 1):
        raise JpegError("part of the image data is missing")
    for number, stretch in enumerate(stretches):
        bits, before = _Bits(stretch), [0] * channels
        for unit in range(number * restart, min(units, (number + 1) * restart) if restart else units):
            row, column = divmod(unit, columns)
            for c, (h, v, _, dc, ac) in enumerate(parts):
                for y in range(row * v, (row + 1) * v):
                    for x in range(column * h, (column + 1) * h):
                        before[c] = _block(bits, dc, ac, before[c], planes[c][y, x])
        if bits.at > bits.end:
            raise JpegError("image data ends early")

    channels_out = []
    for (h, v, step, _, _), plane in zip(parts, planes):
        blocks = np.zeros(plane.shape)
        blocks[:, :, _STORED] = plane * step
        shaped = _WAVES.T @ blocks.reshape(*plane.shape[:2], 8, 8) @ _WAVES + 128
        picture = shaped.transpose(0, 2, 1, 3).reshape(plane.shape[0] * 8, plane.shape[1] * 8)
        channels_out.append(picture.repeat(down // v, 0).repeat(across // h, 1)[:height, :width])
    if channels == 1:
        out = np.stack(channels_out * 3, axis=2)
    elif is_rgb:
        out = np.stack(channels_out, axis=2)
    else:
        light, blue, red = channels_out[0], channels_out[1] - 128, channels_out[2] - 128
        out = np.stack([light + 1.402 * red, light - 0.344136 * blue - 0.714136 * red, light + 1.772 * blue], axis=2)
    return np.clip(np.rint(out), 0, 255).astype(np.uint8), channels
