"""Words of a text as the operators on single terms take them.

A term is a longest run of ASCII letters, digits and characters outside ASCII; only
ASCII letters are put in lower case.
"""

from __future__ import annotations

from collections.abc import Iterator

# Bytes of text split at once.
_AT_ONCE = 8_000_000

_FOLDED = bytes(
    b if b > 127 or chr(b).isalnum() and not chr(b).isupper() else b + 32 if chr(b).isupper() else 32
    for b in range(256)
)


def term_slices(text: str | None) -> Iterator[list[bytes]]:
    """All terms of a whole text in order, a bounded number at a time."""
    data = (text or "").encode().translate(_FOLDED)
    start = 0
    while start < len(data):
        end = data.find(b" ", start + _AT_ONCE)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end
