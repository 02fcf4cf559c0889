"""Turn texts into token ids by way of their distinct pieces.

A tokenizer that never lets a token reach over white space gives a text the ids of its
white-space separated pieces, one after another.  Natural text repeats its pieces, so a
task encodes each distinct piece once and joins the remembered ids.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

#: Code points with the Unicode property White_Space.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0  -     　"
_blank = re.compile(f"[{WHITE_SPACE}]+")
#: ``str.split`` also splits at these, which are not white space to a tokenizer.
_separators = re.compile("[\x1c-\x1f]")


def split_pieces(text: str) -> list[str]:
    if _separators.search(text):
        return [piece for piece in _blank.split(text) if piece]
    return text.split()


#: About what a remembered piece takes besides its characters and ids.
PIECE_BYTES = 200


class PieceEncoder:
    """Encode texts with ``encode_pieces``, which gives the encoding of each of a list of
    pieces as bytes.  ``encode_pieces`` must encode ``"word,"`` as ``"word"`` and ``","``, and
    ASCII pieces like their lower-case forms.  Pieces that hold a ``special`` token in any case are
    left as they are, because such tokens count only as written.

    The pieces kept take about ``most_bytes``, which bounds the memory of a task."""

    def __init__(self, encode_pieces: Callable[[list[str]], list[bytes]], special: Iterable[str], most_bytes: int = 200 << 20):
        self.encode_pieces = encode_pieces
        self.special = re.compile("|".join(map(re.escape, special)) or "(?!)", re.IGNORECASE)
        self.most_bytes = most_bytes
        self.bytes = 0
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The encodings of all texts; NULL is an empty text."""
        pieces = [split_pieces(text) if text else [] for text in texts]
        if self.bytes > self.most_bytes:
            self.known.clear()
            self.bytes = 0
        new = set().union(*pieces).difference(self.known)
        if new:
            self._learn(new)
        known = self.known
        return [b"".join([known[piece] for piece in own]) for own in pieces]

    def _learn(self, new: set[str]) -> None:
        known, before = self.known, len(self.known)
        ending = [p for p in new if p[-1] in ",.;:" and p[:-1].isascii() and p[:-1].isalpha()]
        stems = {p: p[:-1].lower() for p in ending}
        plain = {p: p.lower() if p.isascii() and not self.special.search(p) else p for p in new.difference(ending)}
        needed = list({*stems.values(), *plain.values(), *",.;:"}.difference(known))
        known.update(zip(needed, self.encode_pieces(needed)))
        known.update({p: known[key] for p, key in plain.items()})
        known.update({p: known[stem] + known[p[-1]] for p, stem in stems.items()})
        self.bytes += PIECE_BYTES * (len(known) - before) + sum(len(p) + len(known[p]) for p in new)
