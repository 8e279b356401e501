"""Golomb-Rice coding of sorted distinct integers, vectorised.

Sorted values of even spread have small gaps. A gap's quotient by 2**k is
written in unary and its remainder in k bits, which is close to the fewest bits
such a set can take.
"""

from __future__ import annotations

import numpy as np


def encode(values: np.ndarray, universe: int) -> bytes:
    """Code sorted distinct integers from 0 to ``universe`` - 1."""
    n = len(values)
    if not n:
        return b""
    gaps = np.diff(values.astype(np.int64), prepend=-1) - 1
    k = max(0, int(np.log2(max(1, universe // n))))
    ones = np.cumsum((gaps >> k) + 1) - 1
    unary = np.zeros(ones[-1] + 1, np.uint8)
    unary[ones] = 1
    rest = (gaps[:, None] >> np.arange(k)) & 1
    head = np.array([n, k, len(unary)], "<u4").tobytes()
    return head + np.packbits(unary).tobytes() + np.packbits(rest.astype(np.uint8).ravel()).tobytes()


def decode(code: bytes) -> np.ndarray:
    """The integers that ``encode`` was given."""
    if not code:
        return np.zeros(0, np.int64)
    n, k, width = (int(x) for x in np.frombuffer(code, "<u4", 3))
    body = np.frombuffer(code, np.uint8, offset=12)
    unary = np.unpackbits(body[: -(-width // 8)], count=width)
    rest = np.unpackbits(body[-(-width // 8) :], count=n * k).reshape(n, k)
    quotients = np.diff(np.flatnonzero(unary), prepend=-1) - 1
    gaps = (quotients << k) + (rest.astype(np.int64) << np.arange(k)).sum(axis=1)
    return np.cumsum(gaps + 1) - 1
