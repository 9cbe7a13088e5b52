"""Cutting a batch of texts into words where byte-level BPE always cuts, without a loop.

A byte-level BPE tokenizer of the usual kind never joins a non-blank character to the
white space after it. So a text may be cut before every blank that follows a non-blank,
each piece encoded alone, and the ids put together again. A piece is a word with the
white space before it. Corpora repeat their words, so a batch has far fewer distinct
pieces than pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts: `distinct[codes[starts[i]:starts[i + 1]]]` is text i."""

    distinct: pa.Array
    codes: np.ndarray
    starts: np.ndarray


def _kinds(data: np.ndarray) -> np.ndarray:
    """1 for bytes of letters, 2 for digits, 3 for other signs of ASCII, 0 where that is not told."""
    table = np.zeros(256, np.uint8)
    table[33:127] = [1 if chr(i).isalpha() else 2 if chr(i).isdigit() else 3 for i in range(33, 127)]
    kinds = table[data]
    # 0xC3 leads the letters U+00C0 to U+00FF, among them only two signs.
    lead = np.flatnonzero(data == 0xC3)
    lead = lead[(data[lead + 1] != 0x97) & (data[lead + 1] != 0xB7)]
    kinds[lead] = kinds[lead + 1] = 1
    return kinds


#: White space outside ASCII's blanks.
_WIDE_BLANKS = frozenset(
    chr(c).encode() for c in (*range(0x1C, 0x20), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
)
#: Characters of three bytes that are words of their own: first and last of each range.
_SINGLE = np.array([
    (0x0E00, 0x0FFF),  # Thai, Lao, Tibetan
    (0x1000, 0x109F),  # Burmese
    (0x1680, 0x1680),
    (0x1780, 0x17FF),  # Khmer
    (0x2000, 0x200A),
    (0x2028, 0x2029),
    (0x202F, 0x202F),
    (0x205F, 0x205F),
    (0x3000, 0x312F),  # signs, Hiragana, Katakana, Bopomofo
    (0x31A0, 0x9FFF),  # Chinese characters
    (0xF900, 0xFAFF),
    (0xFF00, 0xFF9F),  # full-width signs, half-width Katakana
])


def _bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and where each text starts (and the last one ends)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    first, last = (int(offsets[0]), int(offsets[-1])) if len(texts) else (0, 0)
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8)[first:last], offsets - first


def _blanks(data: np.ndarray) -> np.ndarray:
    return (data == 32) | ((data >= 9) & (data <= 13))


def _single_characters(data: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """Where characters that are pieces of their own start, by their length in bytes."""
    yield np.flatnonzero((data >= 0x1C) & (data < 0x20)), 1
    lead = np.flatnonzero(data[:-1] == 0xC2)
    yield lead[(data[lead + 1] == 0x85) | (data[lead + 1] == 0xA0)], 2
    lead = np.flatnonzero(data[:-2] >> 4 == 0xE)
    high, middle, low = (data[lead + k].astype(np.int64) for k in range(3))
    code = ((high & 15) << 12) + ((middle & 63) << 6) + (low & 63)
    place = np.searchsorted(_SINGLE[:, 0], code, side="right") - 1
    yield lead[(place >= 0) & (code <= _SINGLE[place, 1])], 3
    lead = np.flatnonzero(data[:-3] == 0xF0)
    yield lead[data[lead + 1] >= 0xA0], 4  # rarer Chinese characters


def _cut(data: np.ndarray, offsets: np.ndarray, cut: np.ndarray) -> Words:
    """The pieces between the marked places; every text starts one."""
    filled = offsets[:-1][np.diff(offsets) > 0]
    cut[filled] = True
    at = np.flatnonzero(cut)
    pieces = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(at), [None, pa.py_buffer(np.append(at, len(data))), pa.py_buffer(data)]
    ).dictionary_encode()
    return Words(pieces.dictionary, pieces.indices.to_numpy(), np.searchsorted(at, offsets))


def split_words(texts: pa.Array | pa.ChunkedArray, by_kind: bool = False) -> Words:
    """Cut every text of the batch into words. NULL and empty texts have none.

    Blanks after characters of three or more bytes, or after the few two-byte ones that
    may be white space themselves, are no cuts; such words are only longer. `by_kind` also
    cuts between letters, digits and other signs, where such tokenizers cut as well; an
    apostrophe stays with what follows, as it may open a short form such as `'s`.
    """
    data, offsets = _bytes(texts)
    blank = _blanks(data)
    after_word = np.zeros(len(data), bool)
    after_word[1:] = (data[:-1] < 128) & ~blank[:-1]
    # 0xC3 to 0xDF lead the two-byte characters from U+00C0 on, none of which is white space.
    after_word[2:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    cut = blank & after_word
    if by_kind:
        kinds = _kinds(data)
        cut[1:] |= (kinds[1:] != kinds[:-1]) & (kinds[1:] > 0) & (kinds[:-1] > 0) & (data[:-1] != ord("'"))
    return _cut(data, offsets, cut)


def split_at_spaces(texts: pa.Array | pa.ChunkedArray) -> Words:
    """Cut every text of the batch into the words that a reader sees, in any script.

    White space of every kind parts words. Scripts that put none between words, such as
    Chinese, Japanese or Thai, give a word for each character. A word may have ASCII blanks
    before it, and white space can be a piece of its own (see `bare_word`).
    """
    data, offsets = _bytes(texts)
    blank = _blanks(data)
    cut = blank.copy()
    cut[1:] &= ~blank[:-1]
    for at, length in _single_characters(data):
        cut[at] = True
        cut[(at + length)[at + length < len(data)]] = True
    return _cut(data, offsets, cut)


def bare_word(piece: bytes) -> bytes:
    """A piece of `split_at_spaces` without white space."""
    piece = piece.strip()
    return b"" if piece in _WIDE_BLANKS else piece


def spread(parts: np.ndarray, part_starts: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace each code by its slice of `parts`; also the end of each slice in the result.

    The slice of code c is `parts[part_starts[c]:part_starts[c + 1]]`.
    """
    lengths = np.diff(part_starts)[codes]
    ends = np.cumsum(lengths)
    index = np.arange(ends[-1] if len(ends) else 0) + np.repeat(part_starts[codes] - (ends - lengths), lengths)
    return parts[index], ends


#: Bytes of text taken at once where every word needs several arrays.
SMALL_SLICE = 4 << 20


def slices(batch: pa.RecordBatch, text_col: str, limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch where its texts pass `limit` bytes, so that memory stays bounded.

    A longer text is a slice of its own.
    """
    ends = np.cumsum(pc.binary_length(batch[text_col]).fill_null(0).to_numpy().astype(np.int64))
    start = 0
    while start < len(batch):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def pack(values: pa.Array) -> bytes:
    """A compressed form of an array of strings of bytes."""
    values = values.cast(pa.large_binary())
    bounds = np.frombuffer(values.buffers()[1], np.int64)[values.offset : values.offset + len(values) + 1]
    lengths = np.diff(bounds).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()
    data = lengths + bytes(memoryview(values.buffers()[2] or b"")[bounds[0] : bounds[-1]])
    return np.array([len(values), len(data)], "<u8").tobytes() + pa.compress(data, "zstd", asbytes=True)


def unpack(packed: bytes) -> tuple[np.ndarray, bytes]:
    """Where each string of a packed array starts (and the last one ends), and their bytes."""
    count, size = np.frombuffer(packed[:16], "<u8").tolist()
    data = pa.decompress(packed[16:], size, "zstd", asbytes=True)
    planes = np.frombuffer(data[: 4 * count], np.uint8).reshape(4, count)
    lengths = np.ascontiguousarray(planes.T).view("<u4").reshape(count)
    return np.append(0, np.cumsum(lengths, dtype=np.int64)), data[4 * count :]
