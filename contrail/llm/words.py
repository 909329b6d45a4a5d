"""Long texts in pieces."""

from __future__ import annotations

from collections.abc import Iterator

PIECE = 1 << 20


def pieces(text: bytes) -> Iterator[bytes]:
    """Consecutive parts of a text of about ``PIECE`` bytes, cut at spaces only, so that memory stays bounded."""
    at = 0
    while at < len(text):
        end = text.find(b" ", at + PIECE)
        end = len(text) if end < 0 else end
        yield text[at:end]
        at = end
