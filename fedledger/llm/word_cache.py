"""Encode texts piece by piece, each distinct piece once.

Byte-level BPE splits a text by a pattern before it merges anything, and matches
of its usual pattern always start at some places:

* at a space that is followed by a non-space character;
* after a Latin letter or an ASCII digit, where another kind of ASCII character follows;
* after a single line feed between two non-space characters.

A text can therefore be cut there and the pieces encoded on their own, with the
same ids as for the whole text.  Under other patterns only the first kind of place
is used.  Pieces repeat, so most are found in a cache and
only new ones reach the encoder.  Arrow and NumPy cut the texts, find the distinct
pieces and join the ids; only distinct pieces become Python objects.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Pieces kept per Python worker, about 200 MB.
CACHE_PIECES = 800_000
#: Characters of text encoded between two deliveries to the output array.
CHUNK_CHARS = 8_000_000

# What two neighbouring bytes can be.  The last two kinds complete the two before
# them, two bits lower, when they stand one byte earlier.
_LETTER_END, _DIGIT_END, _SPACE_SOLID, _LATIN_END, _FEED_SOLID, _LATIN, _SOLID_FEED = (1 << i for i in range(7))


def _pair_tables() -> tuple[bytes, bytes]:
    """For each byte, the kinds of pair it can begin, and those it can end."""
    begins, ends = bytearray(256), bytearray(256)
    for byte in range(256):
        char = chr(byte) if byte < 128 else ""
        # UTF-8 characters with these first bytes may be white space
        solid = byte > 32 and byte not in b"\xc2\xe1\xe2\xe3"
        latin = 0x80 <= byte < 0xC0 and byte not in b"\x97\xb7"  # with C3 before it: all but the signs × and ÷
        begins[byte] = (
            _LETTER_END * char.isalpha() | _DIGIT_END * char.isdigit() | _SPACE_SOLID * (char == " ")
            | _LATIN_END * latin | _FEED_SOLID * (char == "\n") | _LATIN * (byte == 0xC3) | _SOLID_FEED * (solid and byte < 128)
        )
        ends[byte] = (
            (_LETTER_END | _LATIN_END) * (char != "" and not char.isalpha()) | _DIGIT_END * (char != "" and not char.isdigit())
            | (_SPACE_SOLID | _FEED_SOLID) * solid | _LATIN * latin | _SOLID_FEED * (char == "\n")
        )
    return bytes(begins), bytes(ends)


_BEGINS, _ENDS = _pair_tables()


def cut(texts: pa.StringArray, usual_pattern: bool) -> tuple[pa.BinaryArray, np.ndarray]:
    """The pieces of some texts without nulls, and how many of them come before
    each text and in all."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = (texts.buffers()[2] or pa.py_buffer(b"")).slice(offsets[0], offsets[-1] - offsets[0])
    content, offsets = data.to_pybytes(), offsets - offsets[0]
    pairs = np.frombuffer(content.translate(_BEGINS), np.uint8)[:-1] & np.frombuffer(content.translate(_ENDS), np.uint8)[1:]
    if not usual_pattern:
        pairs = pairs & _SPACE_SOLID
    after = pairs & (_LETTER_END | _DIGIT_END)
    after[1:] |= pairs[1:] & (pairs[:-1] >> 2) & (_LATIN_END | _FEED_SOLID)
    starts = np.zeros(len(content) + 1, dtype=np.uint8)
    starts[: len(pairs)] = pairs & _SPACE_SOLID
    starts[1 : len(pairs) + 1] |= after
    starts[offsets] = 1
    places = np.flatnonzero(starts).astype(np.int32)
    pieces = pa.Array.from_buffers(pa.binary(), len(places) - 1, [None, pa.py_buffer(places), data])
    return pieces, np.searchsorted(places, offsets)


class PieceCache:
    """Token ids of pieces, as little-endian 32-bit bytes."""

    def __init__(self, encode_new: Callable[[list[str]], Iterable[bytes]], usual_pattern: bool):
        """``encode_new`` gives the ids of some distinct pieces in order;
        ``usual_pattern`` tells whether it splits them by the usual pattern."""
        self._encode_new, self._usual_pattern = encode_new, usual_pattern
        self._known: dict[bytes, bytes] = {}

    def _ids(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of distinct pieces.  A full cache keeps those of them that it knows."""
        ids = list(map(self._known.get, pieces))
        new = [p for p, known in zip(pieces, ids) if known is None]
        if len(self._known) + len(new) > CACHE_PIECES:
            self._known = {p: known for p, known in zip(pieces, ids) if known is not None}
        learnt = dict(zip(new, self._encode_new([p.decode("utf-8") for p in new])))
        self._known.update(learnt)
        return [learnt[p] if known is None else known for p, known in zip(pieces, ids)]

    def _encode(self, texts: pa.StringArray, end: bytes) -> pa.ListArray:
        pieces, before = cut(texts, self._usual_pattern)
        coded = pieces.dictionary_encode()
        ids = self._ids(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
        order = np.insert(coded.indices.to_numpy(), before[1:], len(ids))  # ``end`` after each text
        found = _lists([*ids, end]).take(pa.array(order))
        ends = found.offsets.to_numpy()[before + np.arange(len(before))]
        return pa.ListArray.from_arrays(pa.array(ends), found.values)

    def encode_array(self, texts: pa.Array, end: bytes = b"") -> pa.ListArray:
        """The ids of each text, followed by ``end``; a null text is empty."""
        sizes = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        done, parts = 0, [_lists([])]
        while done < len(texts):
            limit = CHUNK_CHARS + (sizes[done - 1] if done else 0)
            stop = max(done + 1, int(np.searchsorted(sizes, limit, side="right")))
            parts.append(self._encode(texts.slice(done, stop - done).fill_null("").cast(pa.string()), end))
            done = stop
        return pa.concat_arrays(parts)


def _lists(ids: list[bytes]) -> pa.ListArray:
    """Arrow lists of ids given as bytes."""
    ends = np.cumsum([0, *map(len, ids)], dtype=np.int64) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), dtype="<i4"), pa.int32()))


def text_chunks(texts: pa.Array) -> Iterable[list[str]]:
    """The texts in order, in lists of bounded length; nulls become empty."""
    chunk, chars = [], 0
    for value in texts:
        text = value.as_py() or ""
        chunk.append(text)
        chars += len(text)
        if chars >= CHUNK_CHARS:
            yield chunk
            chunk, chars = [], 0
    if chunk:
        yield chunk
