"""Texts as arrays of lower-cased letters, for operators on character n-grams."""

from __future__ import annotations

from functools import cache

import numpy as np

SPACE = 32


@cache
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def letters(text: bytes) -> np.ndarray:
    """Code points of a UTF-8 text in lower case; each run of other characters becomes one space.

    The result starts and ends with a space, so a text without letters gives one or two.
    """
    points = np.frombuffer((" " + text.decode("utf-8", "replace").lower() + " ").encode("utf-32-le"), np.uint32)
    points = np.where(_is_letter()[points], points, np.uint32(SPACE))
    keep = points != SPACE
    keep[1:] |= points[:-1] != SPACE
    keep[0] = True
    return points[keep]
