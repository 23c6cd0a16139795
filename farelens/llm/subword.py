"""Token ids of whole texts, encoding each distinct piece of text once per process.

Both kinds of vocabulary in use (byte-level, and words with white space dropped) never
join a letter, a digit and a punctuation mark, nor characters across a space that a visible
character follows.  So a text can be cut there, and the ids of its pieces are the ids of the
text.  Words without their marks are far fewer than words with them.
"""

from __future__ import annotations

import re
from functools import cache
from itertools import chain, compress, repeat

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

# Latin letters that no vocabulary splits before it merges them, by far the most common piece.
_LATIN = re.compile(r" ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0132-\u024f]+")
# Kinds of characters.  An apostrophe joins letters ("it's"), so it is no mark but another
# character.  White space that is rare or not known to every vocabulary is never cut at.
_OTHER, _LETTER, _DIGIT, _MARK, _RARE_SPACE, _BREAK, _SPACE = range(7)
_RARE_SPACES = [0x0B, 0x0C, *range(0x1C, 0x20), 0x85, 0xA0, 0x1680, 0x180E, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


def _kind(char: str) -> int:
    if char in " \n\r\t":
        return _SPACE if char == " " else _BREAK
    if ord(char) in _RARE_SPACES:
        return _RARE_SPACE
    if _LATIN.fullmatch(char):
        return _LETTER
    if "0" <= char <= "9":
        return _DIGIT
    return _MARK if "!" <= char <= "~" and char != "'" else _OTHER


# Kinds of all characters of one or two bytes up to U+027F.
_KINDS = np.array([_kind(chr(k)) for k in range(0x280)], np.uint8)
_BYTE_KINDS = np.where(np.arange(256) < 128, _KINDS[:256], _OTHER).astype(np.uint8).tobytes()
# Whether a piece starts between two kinds, where white space is kept and where it is dropped.
_PARTS = np.zeros((16, 16), dtype=bool)
_PARTS[_LETTER : _MARK + 1, _LETTER : _MARK + 1] = ~np.eye(3, dtype=bool)
_PARTS[: _MARK + 1, _BREAK:] = _PARTS[_BREAK, : _MARK + 1] = True
_PARTS_WITHOUT_SPACE = _PARTS.copy()
_PARTS_WITHOUT_SPACE[_BREAK:] = True
# Vocabularies write each byte as a visible character: itself if it has one in Latin-1,
# else the next unused one from U+0100 on.
_VISIBLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_LETTERS = dict(zip([*_VISIBLE, *(b for b in range(256) if b not in _VISIBLE)], map(chr, [*_VISIBLE, *range(0x100, 0x144)])))
# A process drops the rarer ones of its pieces when it knows this many (about 200 bytes each).
MAX_PIECES = 150_000
# It forgets the ids of words that it met with capitals sooner, as pieces hold them too.
MAX_WORDS = 1 << 16


def _char_kinds(data: np.ndarray) -> np.ndarray:
    """The kind of the character that each byte of UTF-8 belongs to."""
    kinds = np.frombuffer(bytearray(data.tobytes().translate(_BYTE_KINDS)), np.uint8)
    at = np.flatnonzero((data >= 0xC2) & (data <= 0xC9))
    kinds[at] = kinds[at + 1] = _KINDS[(data[at] & 31).astype(np.int64) << 6 | data[at + 1] & 63]
    at = np.flatnonzero((data >= 0xE1) & (data <= 0xE3))
    chars = (data[at] & 15).astype(np.int64) << 12 | (data[at + 1] & 63).astype(np.int64) << 6 | data[at + 2] & 63
    at = at[np.isin(chars, _RARE_SPACES)]
    kinds[at] = kinds[at + 1] = kinds[at + 2] = _RARE_SPACE
    return kinds


def _cut(texts: list[str], keep_space: bool) -> tuple[pa.StringArray, np.ndarray]:
    """Pieces of all texts, and the position of each text's first piece (and of the end)."""
    joined = pa.array(texts, pa.large_string())
    bounds = np.frombuffer(joined.buffers()[1], np.int64)[: len(texts) + 1]
    data = np.frombuffer(joined.buffers()[2] or b"", np.uint8)[: bounds[-1]]
    kinds = _char_kinds(data)
    first = np.zeros(len(data) + 1, dtype=bool)
    parts = (_PARTS if keep_space else _PARTS_WITHOUT_SPACE).tobytes()
    first[1:-1] = np.frombuffer((kinds[:-1] << 4 | kinds[1:]).tobytes().translate(parts), bool)
    if keep_space:
        # The last white space before a visible character stands apart from any before it.
        seen = np.append(kinds <= _MARK, False)
        seen[bounds] = False
        first[:-1] |= (kinds >= _BREAK) & seen[1:]
    first[bounds] = True
    first = first[:-1]
    if not keep_space:
        kept = kinds < _BREAK
        bounds = np.concatenate([[0], np.cumsum(kept)])[bounds]
        data, first = data[kept], first[kept]
        first[bounds[bounds < len(data)]] = True
    starts = np.flatnonzero(first)
    offsets = np.append(starts, len(data)).astype(np.int32)
    pieces = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data)))
    return pieces, np.searchsorted(starts, bounds)


class PieceEncoder:
    """Encodes lists of texts; reserved token strings inside a text are ordinary text."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._keeps_space = self._tokenizer.normalizer is None
        self.forget()

    def forget(self) -> None:
        """Drop all pieces learned so far, and with them most of the memory in use."""
        self._pieces: dict[str, int] = {}
        self._words: dict[str, list[int]] = {}
        self._ids, self._ends = np.zeros(1 << 16, np.uint32), np.zeros(1 << 14, np.int64)
        # How many lists of texts held each piece since pieces were last dropped.
        self._uses = np.zeros_like(self._ends)

    def _forget_rare(self) -> None:
        """Keep the pieces that most lists of texts held, at most half of all."""
        known = len(self._pieces)
        uses = self._uses[1 : known + 1]
        kept = uses > max(1, np.median(uses))
        sizes = np.diff(self._ends[: known + 1])
        ids = self._ids[: self._ends[known]][np.repeat(kept, sizes)]
        pieces = list(compress(self._pieces, kept.tolist()))
        self.forget()
        self._add(pieces, ids, sizes[kept])

    def _add(self, pieces: list[str], ids: np.ndarray, sizes: np.ndarray) -> None:
        """Number new pieces from the last known one on and keep their ids."""
        known = len(self._pieces)
        self._pieces.update(zip(pieces, range(known + 1, known + 1 + len(pieces))))
        used = int(self._ends[known])
        while used + len(ids) > len(self._ids):
            self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
        while known + len(pieces) >= len(self._ends):
            self._ends = np.concatenate([self._ends, np.zeros_like(self._ends)])
            self._uses = np.concatenate([self._uses, np.zeros_like(self._uses)])
        self._ids[used : used + len(ids)] = ids
        self._ends[known + 1 : known + 1 + len(pieces)] = used + np.cumsum(sizes)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _merge(self, word: str) -> list[int]:
        """Ids of a word of Latin letters, by the model's own merges."""
        visible = word.replace(" ", _BYTE_LETTERS[32]) if word.isascii() else "".join(map(_BYTE_LETTERS.__getitem__, word.encode()))
        return [t.id for t in self._tokenizer.model.tokenize(visible)]

    def _word(self, word: str) -> list[int]:
        if self._keeps_space or word == (lower := word.lower()):
            return self._merge(word)
        if lower not in self._words:
            if len(self._words) >= MAX_WORDS:
                self._words.clear()
            self._words[lower] = self._merge(lower)
        return self._words[lower]

    def _learn(self, pieces: list[str]) -> None:
        """Find the ids of new pieces and keep them."""
        ids = [self._word(p) if _LATIN.fullmatch(p) else None for p in pieces]
        others = [k for k, i in enumerate(ids) if i is None]
        for k, found in zip(others, self._encode([pieces[k] for k in others])):
            ids[k] = found
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        self._add(pieces, np.fromiter(chain.from_iterable(ids), np.uint32, int(sizes.sum())), sizes)

    def encode(self, texts: list[str | None], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each followed by ``end_id``, and where each text starts."""
        if len(self._pieces) > MAX_PIECES:
            self._forget_rare()
        pieces, firsts = _cut([t or "" for t in texts], self._keeps_space)
        pieces = pieces.dictionary_encode()
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        numbers = np.fromiter(map(self._pieces.get, distinct, repeat(0)), np.int64, len(distinct))
        unknown = np.flatnonzero(numbers == 0)
        numbers[unknown] = len(self._pieces) + 1 + np.arange(len(unknown))
        self._learn([distinct[k] for k in unknown.tolist()])
        self._uses[numbers] += 1
        piece = numbers[np.asarray(pieces.indices)]
        sizes = self._ends[piece] - self._ends[piece - 1]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self._ids[np.repeat(self._ends[piece - 1] - ends[:-1], sizes) + np.arange(ends[-1])]
        bounds = ends[firsts]
        return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))


@cache
def encoder(path: str) -> PieceEncoder:
    """The encoder of this process for a vocabulary file."""
    return PieceEncoder(path)
