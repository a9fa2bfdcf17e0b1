"""Words of whole texts as bytes, a piece at a time, so that a very long text needs no long list."""

from __future__ import annotations

from collections.abc import Iterator

#: Text bytes whose words are listed at once.
PIECE_BYTES = 1 << 20


def folding(separators: bytes) -> bytes:
    """A translation table that turns the separators into spaces and A-Z into a-z.

    ASCII white space has to be among the separators.
    """
    table = bytearray(bytes(range(256)).lower())
    for b in separators:
        table[b] = 0x20
    return bytes(table)


def word_pieces(text: str | None, table: bytes) -> Iterator[list[bytes]]:
    """The UTF-8 words of a text in order, in lists; null has none."""
    data = (text or "").encode().translate(table)
    start = 0
    while start < len(data):
        end = data.find(b" ", start + PIECE_BYTES)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end
