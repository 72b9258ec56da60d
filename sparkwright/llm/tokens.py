"""Fast token ids from a ``tokenizers`` file with byte-level pieces.

Byte-level BPE never merges across a single space between two other
characters.  Texts are therefore cut at those spaces, each distinct word is
encoded once by the ``tokenizers`` library and remembered, and a document's
ids are the joined ids of its words: the same ids as from encoding the whole
text, several times faster.
"""

from __future__ import annotations

import re

import numpy as np

#: Words remembered by one Python worker before it starts afresh.
MAX_WORDS = 400_000
#: Longer texts are worked through in parts of about this many characters.
PART_CHARS = 1 << 20
_CUT = re.compile(r"(?<=\S) (?=\S)")
#: Letters, then punctuation: one piece each.  A line break before them is a piece of its own.
_LETTERS = re.compile(r"(\n?)([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")


def _byte_letters() -> str:
    """Byte-level BPE's printable letter for each byte: its own where it prints, else the next from U+0100."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return "".join(chr(b if b in own else next(others)) for b in range(256))


class _Words(dict):
    """Ids of `` word`` by word, found when first asked for."""

    def __init__(self, tokenizer):
        super().__init__()
        self.whole = lambda text: np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        self._pieces = tokenizer.model.tokenize
        self._letters = _byte_letters()
        self._ends: dict[str, bytes] = {}
        self._break = self.whole("\n")

    def __missing__(self, word: str) -> bytes:
        if len(self) >= MAX_WORDS:
            self.clear()
        if found := _LETTERS.fullmatch(word):  # a single piece, for which the model alone will do
            line, letters, end = found.groups()
            if not word.isascii():
                letters = letters.encode().decode("latin-1").translate(self._letters)
            ids = b"".join([p.id.to_bytes(4, "little") for p in self._pieces(letters if line else "Ġ" + letters)])
            if line:
                ids = self._break + ids
            if end:
                ids += self._ends.get(end) or self._ends.setdefault(end, self.whole(end))
        elif word[:1] == "\n" and word[1:2].strip() and not word[-1].isspace():
            ids = self._break + self.whole(word[1:])
        elif word and not word[0].isspace() and not word[-1].isspace():
            ids = self.whole(" " + word)
        else:
            raise _Gap
        self[word] = ids
        return ids


class _Gap(Exception):
    """White space touches a cut, so the text has to be cut with more care."""


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, word by word."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(definition)
        # Tokens such as an end mark are found before words are, also within them.
        added = [re.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values()]
        self._added = re.compile(f"({'|'.join(sorted(added, key=len, reverse=True))})") if added else None
        self.wide = tokenizer.get_vocab_size() > 1 << 16
        self._words = _Words(tokenizer)
        self.whole = self._words.whole

    def encode(self, text: str) -> bytes:
        """The text's ids as the bytes of unsigned 32-bit little-endian numbers."""
        if self._added and self._added.search(text):
            # Every other piece is such a token.
            return b"".join(self.whole(piece) if i % 2 else self._words_of(piece) for i, piece in enumerate(self._added.split(text)) if piece)
        return self._words_of(text)

    def _words_of(self, text: str) -> bytes:
        if len(text) <= PART_CHARS:
            return self._part(text)
        parts, at = [], 0
        while at < len(text):  # each later part begins with the space of its cut
            cut = _CUT.search(text, at + PART_CHARS)
            end = cut.start() if cut else len(text)
            parts.append(self._part(text[at:end]))
            at = end
        return b"".join(parts)

    def _part(self, text: str) -> bytes:
        head, *rest = text.replace("\n", " \n").split(" ")  # a line's first word keeps its break, in place of a space
        try:
            if head != head.strip():
                raise _Gap
            return (self.whole(head) if head else b"") + b"".join(map(self._words.__getitem__, rest))
        except _Gap:
            head, *rest = _CUT.split(text)
            return self.whole(head) + b"".join([self.whole(" " + w) for w in rest])


_encoders: dict[int, WordEncoder] = {}


def encoder(definition: str) -> WordEncoder:
    """The worker's encoder for a tokenizer definition, kept between tasks."""
    key = hash(definition)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(definition)
    return _encoders[key]


def read_definition(path: str) -> str:
    """The text of a tokenizer file; tasks get it from the caller, not from a local path."""
    with open(path, encoding="utf-8") as f:
        return f.read()
