"""Token ids of whole texts, by a ``tokenizers`` file.

Texts repeat their words, so each distinct piece of text is encoded once per
Python worker.  A text is cut at a single space between two non-space characters
and between a letter and a sign: byte-level and word-level splitters always start
a new token there, so the joined ids equal those of the whole text.  The cuts are found on the bytes
of a whole batch, Arrow numbers the different pieces, and their ids are gathered
as arrays, so no Python code runs per word.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

# White space outside ASCII, as UTF-8: the first bytes and the range of the last one.
WIDE_SPACES = [("c2", 0x85, 0x85), ("c2", 0xA0, 0xA0), ("e19a", 0x80, 0x80), ("e280", 0x80, 0x8A), ("e280", 0xA8, 0xA9),
               ("e280", 0xAF, 0xAF), ("e281", 0x9F, 0x9F), ("e380", 0x80, 0x80)]
# Latin letters without a decomposed form to compose, and signs that never join a letter in one token.
LETTERS = "".join(c for c in map(chr, range(256)) if c.isalpha())
SIGNS = "!#$%&()*+,-./:;<=>?@[]^_{|}~"
BYTES = np.arange(256)
IS_SIGN = np.isin(BYTES, list(SIGNS.encode()))
IS_LETTER = ((BYTES | 32) >= 97) & ((BYTES | 32) <= 122)


def cut_texts(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """The pieces of all ``texts`` in order, and how many each text has."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2] or pa.py_buffer(b"")
    first, last = int(offsets[0]), int(offsets[-1])
    text = np.frombuffer(data, np.uint8)[first:last]
    space = (text == 32) | ((text >= 9) & (text <= 13)) | ((text >= 28) & (text <= 31))
    high = np.flatnonzero(text >= 0xC2)
    for lead, low, top in WIDE_SPACES:
        width = len(lead) // 2
        at = high[(text[high] == int(lead[:2], 16)) & (high + width < len(text))]
        if width == 2:
            at = at[text[at + 1] == int(lead[2:], 16)]
        at = at[(text[at + width] >= low) & (text[at + width] <= top)]
        for i in range(width + 1):
            space[at + i] = True
    cut = np.zeros(len(text), bool)
    cut[1:-1] = (text[1:-1] == 32) & ~space[:-2] & ~space[2:]
    letter, sign = IS_LETTER[text], IS_SIGN[text]
    cut[1:] |= (letter[:-1] & sign[1:]) | (sign[:-1] & letter[1:])
    cut = np.flatnonzero(cut)
    starts = offsets[:-1] - first
    # A space that ends or begins a text is no cut, whatever the next text begins with.
    cut = cut[~(np.isin(cut, starts) | (np.isin(cut + 1, starts) & (text[cut] == 32)))]
    bounds = np.sort(np.concatenate([starts, cut]), kind="stable").astype(np.int32)
    counts = 1 + np.diff(np.searchsorted(cut, np.append(starts, len(text)), "left"))
    pieces = pa.Array.from_buffers(
        pa.string(), len(bounds), [None, pa.py_buffer(np.append(bounds, np.int32(len(text)))), pa.py_buffer(text)])
    return pieces, counts


class PieceEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids.

    ``remembered`` bounds the pieces kept between batches (memory, not results).
    """

    def __init__(self, tokenizer_json: str, remembered: int = 600_000):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        # Marker strings inside a text are ordinary text.
        self.tokenizer.encode_special_tokens = True
        self.merge = self.tokenizer.model.tokenize
        self.spelling = {ord(c): self._spell(c) for c in LETTERS}
        self.space = self._spell(" a").removesuffix(self._spell("a"))
        self.remembered = remembered
        self.forget()

    def forget(self) -> None:
        """Give the memory of the known pieces back."""
        self.slots: dict[str, int] = {}
        self.ids, self.sizes = np.empty(0, "<u4"), np.empty(0, np.int64)

    def _learn(self, pieces: Iterable[str]) -> None:
        """Add the ids of new ``pieces``.  Most are a word of plain letters: the
        tokenizer would always split these alike, so they go to its merging model
        directly, which is several times faster."""
        words, others, ids, sizes = [], [], [], []
        for piece in pieces:
            word = piece[1:] if piece[:1] == " " else piece
            if not word or word.strip(LETTERS):
                others.append(piece)
                continue
            code = self.merge((self.space if word is not piece else "") + word.translate(self.spelling))
            words.append(piece)
            ids += [t.id for t in code]
            sizes.append(len(code))
        for code in self.tokenizer.encode_batch_fast(others, add_special_tokens=False):
            ids += code.ids
            sizes.append(len(code.ids))
        self.slots.update(zip(words + others, range(len(self.sizes), len(self.sizes) + len(sizes))))
        self.ids = np.concatenate([self.ids, np.array(ids, "<u4")])
        self.sizes = np.concatenate([self.sizes, np.array(sizes, np.int64)])

    def _spell(self, text: str) -> str:
        """How the merging model gets to see ``text``."""
        plain = self.tokenizer.normalizer.normalize_str(text) if self.tokenizer.normalizer else text
        return "".join(part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(plain))

    def encode(self, texts: pa.StringArray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts`` one after another, each closed by ``end_id``,
        and how many each text has."""
        pieces, counts = cut_texts(texts)
        coded = pieces.dictionary_encode()
        different = coded.dictionary.to_pylist()
        if len(self.slots) > self.remembered:
            self.forget()
        self._learn([p for p in different if p not in self.slots])
        slots = np.fromiter(map(self.slots.__getitem__, different), np.int64, len(different))
        # The end id is one more piece, which follows the last piece of every text.
        known, sizes = np.append(self.ids, np.uint32(end_id)), np.append(self.sizes, 1)
        run = np.insert(slots[coded.indices.to_numpy()], np.cumsum(counts), len(self.sizes))
        first, size = (np.cumsum(sizes) - sizes)[run], sizes[run]
        ends = np.cumsum(size)
        ids = known[np.repeat(first - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)]
        per_text = np.diff(np.append(0, ends[np.cumsum(counts + 1) - 1]))
        return ids, per_text


def as_binary(ids: np.ndarray, counts: np.ndarray) -> pa.BinaryArray:
    """One value per text: its ids as little-endian unsigned 32-bit integers."""
    offsets = np.append(0, np.cumsum(counts) * 4).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(ids, "<u4"))])


@functools.lru_cache(maxsize=2)
def encoder(tokenizer_json: str) -> PieceEncoder:
    """One encoder per worker process and tokenizer, kept between tasks."""
    return PieceEncoder(tokenizer_json)


def read_tokenizer(path: str) -> str:
    """The tokenizer file's text, read where the job is planned and sent to the
    tasks, so workers need no copy of the file."""
    with open(path, encoding="utf-8") as f:
        return f.read()
