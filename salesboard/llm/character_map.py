"""Text normalisation that remembers where each character came from.

SentencePiece models carry a compiled map from character sequences to their
normal forms: a double-array trie of UTF-8 keys, then the replacements, each
ended by a zero byte. At every position the longest key wins.
"""

from __future__ import annotations

import numpy as np

SPACE = "▁"


class CharacterMap:
    """Longest-prefix lookup in a compiled character map."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4:4 + size], "<u4").tolist()
        self.replacements = compiled[4 + size:]

    @staticmethod
    def _children(unit: int) -> int:
        """Offset of a node's children: 21 bits, in steps of 256 if bit 9 is set."""
        return unit >> 10 << (8 if unit & 512 else 0)

    def longest(self, data: bytes, start: int) -> tuple[int, str] | None:
        """Length of the longest key that ``data`` has at ``start``, and what
        replaces it; None if there is no such key."""
        units, found = self.units, None
        node = self._children(units[0])
        for position in range(start, len(data)):
            node ^= data[position]
            if node >= len(units) or units[node] & 0x800000FF != data[position]:
                break
            is_key = units[node] & 256
            node ^= self._children(units[node])
            if is_key:
                found = position + 1 - start, units[node] & 0x7FFFFFFF
        if found is None:
            return None
        length, at = found
        return length, self.replacements[at:self.replacements.index(b"\0", at)].decode()


class Normaliser:
    """The normal form that a SentencePiece model encodes, with its alignment."""

    def __init__(self, compiled: bytes, add_prefix: bool, squeeze_spaces: bool):
        self.map = CharacterMap(compiled) if compiled else None
        self.add_prefix, self.squeeze_spaces = add_prefix, squeeze_spaces

    def __call__(self, text: str) -> tuple[str, np.ndarray]:
        """The normal form and, for the start of each of its characters and for
        its end, the byte offset in the UTF-8 form of ``text``.

        Spaces become U+2581, and one is put before the text if the model wants
        it. A replacement's characters all start where the replaced ones did. An
        empty text stays empty.
        """
        if self.map is None and not self.squeeze_spaces:
            if not text:
                return "", np.zeros(1, np.int32)
            data = np.frombuffer(text.encode(), np.uint8)
            starts = np.flatnonzero(data & 0xC0 != 0x80) if len(data) > len(text) else np.arange(len(data))
            before = np.zeros(int(self.add_prefix), np.int64)
            return (SPACE * self.add_prefix + text.replace(" ", SPACE),
                    np.concatenate([before, starts, [len(data)]]).astype(np.int32))
        return self._mapped(text.encode())

    def _mapped(self, data: bytes) -> tuple[str, np.ndarray]:
        out: list[str] = []
        starts: list[int] = []
        position = text_start = 0
        while position < len(data):
            found = self.map.longest(data, position) if self.map else None
            if found is None:
                lead = data[position]
                length = 1 if lead < 0xC0 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
                found = length, data[position:position + length].decode()
            for character in found[1].replace(" ", SPACE):
                if not (self.squeeze_spaces and character == SPACE and (not out or out[-1] == SPACE)):
                    out.append(character)
                    starts.append(position)
            if self.squeeze_spaces and text_start == position and found[1] == " ":
                text_start += found[0]
            position += found[0]
        end = position
        while self.squeeze_spaces and out and out[-1] == SPACE:
            out.pop()
            end = starts.pop()
        if out and self.add_prefix:
            out.insert(0, SPACE)
            starts.insert(0, text_start)
        return "".join(out), np.array([*starts, end], np.int32)
