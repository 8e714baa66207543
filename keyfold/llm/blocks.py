"""Cutting a batch of texts into blocks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator


def blocks(texts: list[bytes | None], most_bytes: int) -> Iterator[slice]:
    """Slices of a list of texts that end once they hold ``most_bytes``; a longer text stays whole."""
    start, size = 0, 0
    for end, text in enumerate(texts, 1):
        size += len(text or b"")
        if size >= most_bytes or end == len(texts):
            yield slice(start, end)
            start, size = end, 0
