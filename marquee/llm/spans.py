"""Numbered spans of text with lists of token ids, kept in flat arrays."""

from __future__ import annotations

import numpy as np


class Spans(dict):
    """Numbers spans of text as they are first met."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, span: str) -> int:
        self.new.append(span)
        self[span] = number = len(self)
        return number


def gather(values: np.ndarray, start: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """values[start[c]:start[c + 1]] of every code c in a row, and the offsets of the codes."""
    lengths = start[codes + 1] - start[codes]
    ends = np.concatenate(([0], np.cumsum(lengths)))
    return values[np.repeat(start[codes] - ends[:-1], lengths) + np.arange(ends[-1])], ends
