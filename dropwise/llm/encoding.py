"""Token ids of whole texts, from the word-by-word use of a tokenizer."""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np

# Pieces of a text that a tokenizer can take one by one: blanks and the word
# after them, without the comma or full stop that may follow. Pre-tokenizers
# never join letters or digits to blanks or such signs behind them.
PIECE = re.compile(r"[ \t-\r]*[^\W_]+(?=[ \t-\r,.!])|[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")
# A rare blank before a common one, where such a cut would split a run of blanks.
RARE_BLANK = re.compile(r"[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000][ \t-\r]")
# Blanks that a cut before each blank and line end would split in a wrong
# place: three or more in a row, or two at the end.
LONG_BLANK = re.compile(r"\s\s(?:\s|\Z)")
# A word of Latin letters and signs behind it, which are merged apart.
LATIN = re.compile(r"( ?[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u02af]+)([^\w\s]*)")
# Words remembered by each Python worker, some 200 bytes each, and those
# encoded at a time.
REMEMBERED = 1_000_000
ENCODED = 4096


def pieces(text: str) -> list[str]:
    """Cut a text so that its pieces' tokens are the text's tokens."""
    return [text] if RARE_BLANK.search(text) else PIECE.findall(text)


def words(text: str) -> list[str]:
    """Pieces of a text, each without the blank it begins with, or else with a zero character before it.

    Most texts can be cut before every blank and line end, which takes half
    the time of ``pieces``.
    """
    if "\0" in text:
        return ["\0" + text]
    if LONG_BLANK.search(text):
        return [p[1:] if p[0] == " " else "\0" + p for p in pieces(text)]
    return ("\0" + text.replace("\n", " \0\n")).split(" ")


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    order, are the characters from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


LETTER_OF = {byte: letter for letter, byte in byte_letters().items()}


class Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: str | None) -> int:
        self[word] = n = len(self)
        return n


class Encoder:
    """Encodes texts with the tokenizers library, each distinct word once."""

    def __init__(self, path: str):
        # A Spark task has one core; the library would start a thread per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # A special token that can stand between words without changing theirs.
        added = self.tokenizer.get_added_tokens_decoder().items()
        self.divider = next(((t.content, i) for i, t in added if t.special and not (t.lstrip or t.rstrip or t.single_word or t.normalized)), None)
        # Whether words of letters go to the merges as they are, byte by byte.
        self.bytewise = self.tokenizer.normalizer is None and isinstance(self.tokenizer.pre_tokenizer, ByteLevel)
        self.forget()

    def forget(self) -> None:
        """Start with one word, which stands for the end of a text and has one id."""
        self.number = Numbers({None: 0})
        self.signs: dict[str, list[int]] = {}
        self.ids, self.ends = np.zeros(1, "<u4"), np.array([0, 1])

    def encode(self, texts: list[str | None], end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids end; a null text is an empty one.

        With ``end_id``, each text's ids end with it.
        """
        if len(self.number) > REMEMBERED:
            self.forget()
        every: list[str | None] = []
        counts = []
        for text in texts:
            every += words(text) if text else ()
            if end_id is not None:
                every.append(None)
            counts.append(len(every))
        number = np.fromiter(map(self.number.__getitem__, every), np.int64, len(every))
        self.learn(list(self.number)[len(self.ends) - 1 :])
        starts = self.ends[number]
        sizes = self.ends[number + 1] - starts
        total = np.append(0, np.cumsum(sizes))
        ids = self.ids[np.arange(total[-1]) + np.repeat(starts - total[:-1], sizes)]
        ends = total[np.array(counts, np.int64)]
        if end_id is not None:
            ids[ends - 1] = end_id
        return ids, ends

    def learn(self, new: list[str]) -> None:
        """Encode words for the first time."""
        some = [w[1:] if w[:1] == "\0" else " " + w for w in new]
        found = [self.merged(w) for w in some] if self.bytewise else [None] * len(some)
        rest = [i for i, ids in enumerate(found) if ids is None]
        for i in range(0, len(rest), ENCODED):
            part = rest[i : i + ENCODED]
            for at, ids in zip(part, self.split([some[at] for at in part])):
                found[at] = ids
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(found), "<u4"))
        self.ends = np.append(self.ends, self.ends[-1] + np.cumsum(np.fromiter(map(len, found), np.int64, len(found))))

    def merged(self, word: str) -> list[int] | None:
        """The ids of Latin letters and the signs behind them, straight from the merges; null for other words."""
        found = LATIN.fullmatch(word)
        if not found:
            return None
        letters, signs = found.groups()
        ids = [t.id for t in self.tokenizer.model.tokenize(letters.encode().decode("latin-1").translate(LETTER_OF))]
        if signs:
            if signs not in self.signs:
                self.signs[signs] = self.tokenizer.encode(signs, add_special_tokens=False).ids
            ids += self.signs[signs]
        return ids

    def split(self, some: list[str]) -> list[list[int]]:
        """The ids of words by the whole tokenizer: as one text, which is faster, if a token can stand between them."""
        if self.divider is None or any(self.divider[0] in w for w in some):
            return [e.ids for e in self.tokenizer.encode_batch_fast(some, add_special_tokens=False)]
        text, divider = self.divider
        ids = self.tokenizer.encode_batch_fast([text.join(some)], add_special_tokens=False)[0].ids
        edges = [-1, *np.flatnonzero(np.array(ids) == divider).tolist(), len(ids)]
        return [ids[a + 1 : b] for a, b in zip(edges, edges[1:])]


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file, kept between tasks."""
    return Encoder(path)


def batches(texts: list[str | None], chars: int = 4 << 20):
    """Slices of ``texts`` of about so many characters."""
    first, size = 0, 0
    for n, t in enumerate(texts, 1):
        size += len(t or "")
        if size >= chars or n == len(texts):
            yield texts[first:n]
            first, size = n, 0


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer file's path, in ``folder`` or else where TOKENIZER_DIR says."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
