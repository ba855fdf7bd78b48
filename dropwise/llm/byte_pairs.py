"""Byte-level BPE: texts to token ids and back.

Texts are first split into words, numbers, signs and blanks, as GPT-2 does,
but without a regular expression: each character's class is a function from
what the current piece is to what it becomes, and since joining such functions
is associative, a scan over arrays finds where every piece begins. The pair
merges of each distinct piece are computed once.
"""

from __future__ import annotations

import base64
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dropwise.llm.common import read_table
from dropwise.llm.encoding import tokenizer_file

RANKS = "byte_bpe_50k.tiktoken"
# Characters encoded at a time, and pieces remembered by each Python worker.
CHARS = 1 << 20
REMEMBERED = 500_000

# Classes of characters. A blank before a word joins it; other blanks stay among
# themselves, the last one before a word alone. An apostrophe that begins a
# contraction takes one or two letters. END separates texts.
LETTER, NUMBER, SIGN, JOINING, BLANK, LONE, TAKES_1, TAKES_2, END = range(9)
# What a piece is after a character: a run that goes on, or one to be followed
# by anything (ANY), a new piece (DONE), or one or two letters more.
IN_LETTERS, IN_NUMBERS, IN_SIGNS, IN_BLANKS, ANY, DONE, ONE_MORE, TWO_MORE = range(8)
RUN_OF = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, SIGN: IN_SIGNS, BLANK: IN_BLANKS}
BEGINS = {JOINING: ANY, LONE: DONE, TAKES_1: ONE_MORE, TAKES_2: TWO_MORE, END: DONE}
CONTRACTIONS = ("s", "t", "m", "d"), ("re", "ve", "ll")


def step(state: int, kind: int) -> tuple[int, bool]:
    """The state after a character of class ``kind``, and whether a piece begins with it."""
    if kind == LETTER and state in (ONE_MORE, TWO_MORE):
        return (DONE if state == ONE_MORE else ONE_MORE), False
    if kind in (TAKES_1, TAKES_2) and state in (ANY, IN_SIGNS):
        return IN_SIGNS, False
    if kind in RUN_OF:
        return RUN_OF[kind], state not in (ANY, RUN_OF[kind])
    return BEGINS[kind], True


def functions() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All functions on states that sequences of characters make.

    Returns them as rows, the number of each class's own function, and the
    table of compositions: ``then[a * n + b]`` is ``b`` after ``a``.
    """
    own = [tuple(step(s, kind)[0] for s in range(8)) for kind in range(9)]
    known = dict.fromkeys(own)
    todo = list(known)
    while todo:
        f = todo.pop()
        for g in own:
            both = tuple(g[s] for s in f)
            if both not in known:
                known[both] = None
                todo.append(both)
    number = dict(zip(known, count()))
    then = [number[tuple(b[s] for s in a)] for a in number for b in number]
    return np.array(list(number), np.uint8), np.array([number[f] for f in own], np.uint16), np.array(then, np.uint16)


FUNCTIONS, OWN, THEN = functions()
STARTS = np.array([step(s, kind)[1] for s in range(8) for kind in range(9)])


def scan(steps: np.ndarray) -> np.ndarray:
    """Each function composed with all before it, in twice as many compositions as there are functions."""
    if len(steps) < 2:
        return steps
    out = np.empty_like(steps)
    out[0] = steps[0]
    n = np.uint16(len(FUNCTIONS))
    upto = scan(THEN[steps[:-1:2] * n + steps[1::2]])
    out[1::2] = upto
    out[2::2] = THEN[upto[: len(out[2::2])] * n + steps[2::2]]
    return out


class BytePairs:
    """Encodes and decodes with the ranks of a ``.tiktoken`` file."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        # Every piece is one match: the library only merges its pairs.
        self.merges = tiktoken.Encoding("pieces", pat_str="(?s:.+)", mergeable_ranks=ranks, special_tokens={})
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self.sizes[rank] = len(token)
        self.data = np.frombuffer(b"".join(sorted(ranks, key=ranks.get)), np.uint8)
        self.places = np.cumsum(self.sizes) - self.sizes
        self.kinds = character_classes()
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.upto = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def classes(self, points: np.ndarray) -> np.ndarray:
        """The class of each character of texts that are each followed by a line end, not yet marked END."""
        kinds = self.kinds[points]
        blank = kinds == BLANK
        last = np.flatnonzero(blank[:-1] & ~blank[1:])
        kinds[last] = np.where(points[last] == ord(" "), JOINING, LONE)
        quotes = np.flatnonzero(points == ord("'"))
        after = points[np.minimum(quotes[:, None] + [1, 2], len(points) - 1)]
        short, long = ([[ord(c) for c in end] for end in ends] for ends in CONTRACTIONS)
        kinds[quotes[np.isin(after[:, 0], short)]] = TAKES_1
        kinds[quotes[(after[:, None] == long).all(axis=2).any(axis=1)]] = TAKES_2
        return kinds

    def starts(self, text: str, ends: np.ndarray) -> np.ndarray:
        """Where the pieces of the joined texts begin; ``ends`` are the places of the line ends between them."""
        kinds = self.classes(np.frombuffer(text.encode("utf-32-le"), np.uint32))
        kinds[ends] = END
        state = FUNCTIONS[scan(OWN[kinds]), DONE]
        before = np.append(np.uint8(DONE), state[:-1])
        return np.flatnonzero(STARTS[before * np.uint8(9) + kinds])

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the number of ids of each text."""
        texts = [t or "" for t in texts]
        whole = "\n".join(texts) + "\n"
        ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1) - 1
        starts = self.starts(whole, ends)
        at = starts.tolist()
        pieces = [whole[a:b] for a, b in zip(at, at[1:])]
        # The line ends between texts are pieces of their own.
        dividers = np.searchsorted(starts, ends)
        self.learn(set(pieces) | {"\n"})
        number = np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))
        sizes = np.diff(self.upto)[number]
        sizes[dividers[:-1]] = 0
        total = np.cumsum(sizes)
        ids = self.ids[np.arange(total[-1] if len(total) else 0) + np.repeat(self.upto[number] - total + sizes, sizes)]
        until = np.append(0, total)[dividers]
        return ids, np.diff(until, prepend=0)

    def learn(self, wanted: set[str]) -> None:
        """Merge the pairs of pieces not seen before."""
        if len(self.known) + len(wanted) > REMEMBERED:
            self.forget()
        new = [p for p in wanted if p not in self.known]
        ids = [self.merges.encode_ordinary(p) for p in new]
        self.known.update(zip(new, count(len(self.known))))
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        self.upto = np.append(self.upto, self.upto[-1] + np.cumsum(sizes))
        self.ids = np.append(self.ids, np.fromiter((i for some in ids for i in some), np.int32, int(sizes.sum())))

    def decode(self, ids: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Bytes in which each token stands at its place."""
        sizes = self.sizes[ids]
        inside = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        data = np.zeros(len(inside), np.uint8)
        data[np.repeat(places, sizes) + inside] = self.data[np.repeat(self.places[ids], sizes) + inside]
        return data


def character_classes() -> np.ndarray:
    """The class of every character, by the Unicode tables of the tokenizer library."""
    import tiktoken

    every = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    kinds = np.full(0x110000, SIGN, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (BLANK, r"\s+")):
        single = tiktoken.Encoding("class", pat_str=pattern, mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
        kinds[np.frombuffer(bytes(single.encode_ordinary(every)).decode().encode("utf-32-le"), np.uint32)] = kind
    return kinds


@lru_cache(maxsize=2)
def byte_pairs(path: str) -> BytePairs:
    """The worker's encoder for a rank file, kept between tasks."""
    return BytePairs(path)


def lists(values: list[np.ndarray], sizes: list[np.ndarray]) -> pa.ListArray:
    """Arrow lists of these sizes over the values in a row."""
    ends = np.cumsum(np.concatenate([[0], *sizes]))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int32), *values]), pa.int32()))


def parts(sizes: np.ndarray, limit: int = CHARS) -> list[tuple[int, int]]:
    """Cut rows of these sizes into ranges of about ``limit`` in all."""
    total = np.cumsum(sizes)
    cuts = np.flatnonzero(np.diff(total // limit, prepend=0)) + 1
    edges = np.unique([0, *cuts, len(sizes)]).tolist()
    return list(zip(edges, edges[1:]))


def texts_of(pairs: BytePairs, ids: np.ndarray, offsets: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """The bytes of rows of tokens; ``sizes`` has the number of tokens of each row."""
    ends = np.append(0, np.cumsum(pairs.sizes[ids]))
    rows = np.append(0, np.cumsum(sizes))
    # Rows follow each other; the first token of each is its byte 0.
    shift = ends[rows[:-1]] - np.append(offsets, 0)[rows[:-1]]
    data = pairs.decode(ids, offsets + np.repeat(shift, sizes)).tobytes()
    edges = ends[rows].tolist()
    return [data[x:y] for x, y in zip(edges, edges[1:])]


def encoded(text: Column, path: str, fields: tuple[str, ...] = ("ids", "offsets")) -> Column:
    """A text's tokens as a struct of ``fields``.

    ``ids`` are the token ids, ``offsets`` the byte at which each token
    begins, and ``decoded`` the bytes that both give back: a check of the
    round trip without sending the tokens to Python again.

    ``path`` names a file of ranks. Null and empty texts have no tokens.
    Strings of special tokens are ordinary text.
    """
    types = {"ids": "array<int>", "offsets": "array<int>", "decoded": "binary"}

    def of(texts: pa.Array) -> pa.Array:
        pairs, found, offsets, counts, back = byte_pairs(path), [], [], [], []
        for a, b in parts(pa.compute.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False)):
            ids, sizes = pairs.encode(texts[a:b].to_pylist())
            ends = np.append(0, np.cumsum(pairs.sizes[ids]))
            starts = ends[np.cumsum(sizes) - sizes]
            found.append(ids)
            counts.append(sizes)
            offsets.append((ends[:-1] - np.repeat(starts, sizes)).astype(np.int32))
            if "decoded" in fields:
                back += texts_of(pairs, ids, offsets[-1], sizes)
        made = {"ids": lambda: lists(found, counts), "offsets": lambda: lists(offsets, counts), "decoded": lambda: pa.array(back, pa.binary())}
        return pa.StructArray.from_arrays([made[f]() for f in fields], names=list(fields))

    return F.arrow_udf(of, ", ".join(f"{f} {types[f]}" for f in fields))(text)


def decoded(ids: Column, offsets: Column, path: str) -> Column:
    """The bytes of tokens that stood next to each other in a text; any slice of both arrays will do."""

    def of(ids: pa.Array, offsets: pa.Array) -> pa.Array:
        pairs, out = byte_pairs(path), []
        counts = pa.compute.list_value_length(ids).fill_null(0).to_numpy(zero_copy_only=False)
        for a, b in parts(counts, CHARS // 4):
            out += texts_of(pairs, ids[a:b].flatten().to_numpy(), offsets[a:b].flatten().to_numpy(), counts[a:b])
        return pa.array(out, pa.binary())

    return F.arrow_udf(of, "binary")(ids, offsets)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the bytes decoded from them."""
    path = tokenizer_file(RANKS)
    tokens = read_table(spark, folder, "documents").select("doc_id", encoded(F.col("text"), path, ("ids", "decoded")).alias("t"))
    return tokens.select(
        "doc_id",
        F.size("t.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("t.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("t.decoded", 256).alias("decoded_sha256"),
    )
