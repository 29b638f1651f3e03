"""The pieces of text that a worker has encoded, within a bound of memory."""

from __future__ import annotations

from collections.abc import Collection

#: Bytes of pieces and ids that a worker keeps before it starts anew.
MOST_BYTES = 250_000_000
#: Longer pieces, such as paragraphs of a script without spaces, hardly repeat.
LONGEST = 64
#: Bytes of an entry besides its text and ids, which take four for a character at most.
ENTRY_BYTES = 200


class KnownPieces(dict):
    """Ids of each piece as bytes."""

    def __init__(self) -> None:
        super().__init__()
        self.held = 0

    def settle(self, new: Collection[str]) -> None:
        """After a batch: drop its long pieces and count the others."""
        for piece in [p for p in new if len(p) > LONGEST]:
            self.pop(piece, None)
        self.held += ENTRY_BYTES * len(new) + 4 * sum(map(len, new))
        if self.held > MOST_BYTES:
            self.clear()
            self.held = 0
