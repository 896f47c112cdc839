"""Decode PNG images into NumPy arrays (per-file helper for Spark tasks).

All colour kinds, depths and both row orders become 8-bit samples; a palette becomes RGB.
A truncated or corrupt file decodes to ``None``, so the caller can drop it without failing.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

_SIGNATURE = b"\x89PNG\r\n\x1a\n"
_PALETTE = 3
# Samples per pixel and allowed bit depths of each colour kind.
_KINDS = {0: (1, (1, 2, 4, 8, 16)), 2: (3, (8, 16)), 3: (1, (1, 2, 4, 8)), 4: (2, (8, 16)), 6: (4, (8, 16))}
# Passes of an interlaced image: first column, first row, column step, row step.
_PASSES = [(0, 0, 8, 8), (4, 0, 8, 8), (0, 4, 4, 8), (2, 0, 4, 4), (0, 2, 2, 4), (1, 0, 2, 2), (0, 1, 1, 2)]


def _predicted_row(kind: int, line: bytes, above: bytes, bpp: int) -> bytearray:
    """Undo the average (3) or Paeth (4) filter, whose values build on the pixel before."""
    row = bytearray(bpp) + bytearray(line)
    above = bytes(bpp) + above
    for x in range(bpp, len(row)):
        left, up = row[x - bpp], above[x]
        if kind == 3:
            guess = (left + up) >> 1
        else:
            corner = above[x - bpp]
            guess = min((left, up, corner), key=lambda v: abs(left + up - corner - v))
        row[x] = (row[x] + guess) & 255
    return row[bpp:]


def _unfilter(raw: np.ndarray, height: int, stride: int, bpp: int) -> np.ndarray:
    rows = raw.reshape(height, stride + 1)
    out = np.zeros((height, stride), dtype=np.uint8)
    above = np.zeros(stride, dtype=np.uint8)
    for y in range(height):
        kind, line = rows[y, 0], rows[y, 1:]
        if kind == 0:
            out[y] = line
        elif kind == 1:
            out[y] = np.cumsum(line.reshape(-1, bpp), axis=0, dtype=np.uint8).ravel()
        elif kind == 2:
            out[y] = line + above
        elif kind in (3, 4):
            out[y] = np.frombuffer(_predicted_row(kind, line.tobytes(), above.tobytes(), bpp), dtype=np.uint8)
        else:
            raise ValueError("bad filter")
        above = out[y]
    return out


def _samples(rows: np.ndarray, width: int, channels: int, depth: int) -> np.ndarray:
    """Packed rows as one byte per sample; 16-bit samples keep their high byte."""
    if depth == 16:
        rows = rows[:, ::2]
    elif depth < 8:
        bits = np.unpackbits(rows, axis=1).reshape(len(rows), -1, depth)
        rows = np.packbits(bits, axis=2)[:, : width * channels, 0] >> (8 - depth)
    return rows.reshape(len(rows), width, channels)


def decode_png(data: bytes | None) -> np.ndarray | None:
    """``(height, width, channels)`` uint8 array, or None when unreadable."""
    try:
        if not data or data[:8] != _SIGNATURE:
            return None
        pos, idat, header, palette = 8, [], None, None
        while pos + 8 <= len(data):
            length, ctype = struct.unpack(">I4s", data[pos : pos + 8])
            chunk = data[pos + 8 : pos + 8 + length]
            if len(chunk) != length:
                return None
            if ctype == b"IHDR":
                header = struct.unpack(">IIBBBBB", chunk)
            elif ctype == b"PLTE":
                palette = np.frombuffer(chunk, dtype=np.uint8).reshape(-1, 3)
            elif ctype == b"IDAT":
                idat.append(chunk)
            elif ctype == b"IEND":
                break
            pos += 12 + length
        width, height, depth, color, _, _, interlaced = header
        channels, depths = _KINDS[color]
        if depth not in depths or not width or not height:
            return None
        raw = np.frombuffer(zlib.decompress(b"".join(idat)), dtype=np.uint8)
        img = np.zeros((height, width, channels), dtype=np.uint8)
        for x0, y0, dx, dy in _PASSES if interlaced else [(0, 0, 1, 1)]:
            h, w = img[y0::dy, x0::dx].shape[:2]
            if h and w:
                stride = (w * channels * depth + 7) // 8
                part, raw = np.split(raw, [h * (stride + 1)])
                rows = _unfilter(part, h, stride, max(1, channels * depth // 8))
                img[y0::dy, x0::dx] = _samples(rows, w, channels, depth)
        if raw.size:
            return None
        if color == _PALETTE:
            return palette[img[:, :, 0]]
        return img * (255 // (2**depth - 1)) if depth < 8 else img
    except Exception:
        return None


def to_gray(img: np.ndarray) -> np.ndarray:
    """Gray levels: used as they are for gray images, else 0.299 R + 0.587 G + 0.114 B rounded."""
    if img.shape[2] <= 2:
        return img[:, :, 0].astype(np.float64)
    rgb = img[:, :, :3].astype(np.float64)
    return np.rint(rgb[:, :, 0] * 0.299 + rgb[:, :, 1] * 0.587 + rgb[:, :, 2] * 0.114)


def resize_bilinear(gray: np.ndarray, size: int) -> np.ndarray:
    """Bilinear resize to ``size`` x ``size`` with pixel-center alignment."""
    h, w = gray.shape
    if (h, w) == (size, size):
        return gray

    def axis(n_in: int):
        pos = (np.arange(size) + 0.5) * (n_in / size) - 0.5
        pos = np.clip(pos, 0, n_in - 1)
        lo = np.floor(pos).astype(int)
        hi = np.minimum(lo + 1, n_in - 1)
        return lo, hi, pos - lo

    y0, y1, fy = axis(h)
    x0, x1, fx = axis(w)
    top = gray[y0][:, x0] * (1 - fx) + gray[y0][:, x1] * fx
    bottom = gray[y1][:, x0] * (1 - fx) + gray[y1][:, x1] * fx
    return top * (1 - fy[:, None]) + bottom * fy[:, None]


def crop_box(width: int, height: int, size: int = 150) -> tuple[int, int, int, int]:
    """Central ``size`` square: (x0, y0, x1, y1), end exclusive."""
    x0 = int(np.floor(width / 2 - size / 2))
    y0 = int(np.floor(height / 2 - size / 2))
    return x0, y0, x0 + size, y0 + size


def features(img: np.ndarray, size: int = 28) -> list[float]:
    """Row-major gray values at ``size`` x ``size`` scaled to [0, 1]."""
    return (resize_bilinear(to_gray(img), size) / 255.0).ravel().tolist()
