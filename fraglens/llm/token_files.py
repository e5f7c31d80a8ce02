"""Token ids of a corpus in binary files with Simple-8b word-aligned coding.

Each 64-bit word has a 4-bit selector and as many ids as fit at the selector's width.
Ids of more than 60 bits are escaped: they stand beside the words with their position.
Words are grouped in blocks of ``BLOCK`` ids whose offsets stand in the header, so a
block is found and decoded with a few numpy operations.

File: magic, counts (documents, ids, blocks, words, escapes) as uint64, then the arrays
doc_id int64, ids per document uint64, words before each block uint64, the words
uint64, and position and value of the escapes uint64; all little-endian.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fraglens.llm.tables import stored
from fraglens.llm.words import mix, portions, utf8
from fraglens.sources.workspace import new_run_dir

MAGIC = b"S8BIDS01"
BLOCK = 1 << 16
#: Bytes of text in one file.
FILE_BYTES = 24 << 20
END = 0

#: Ids in a word and bits of each, by selector.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = 60 // COUNTS


def _word_starts(following: np.ndarray) -> np.ndarray:
    """Places reached from 0 on, where ``following`` has the next place of each and ends with its own last index."""
    # Places 2, 4, 8, 16 and 32 words on: few single steps, and the words between them are filled in together.
    jumps = [following]
    for _ in range(5):
        jumps.append(jumps[-1][jumps[-1]])
    at, starts = 0, []
    while at < len(following) - 1:
        starts.append(at)
        at = int(jumps[-1][at])
    starts = np.array(starts, np.int64)
    for jump in reversed(jumps[:-1]):
        starts = np.column_stack((starts, jump[starts])).ravel()
    return starts[starts < len(following) - 1]


def _pack_block(ids: np.ndarray) -> np.ndarray:
    n = len(ids)
    # The exponent of an id as a float is its number of bits.
    exponents = ids.astype(np.float64).view(np.int64) >> 52
    widest = np.zeros(n + 60, np.uint8)
    widest[:n] = np.clip(exponents - 1022, 0, 60)
    choice, reach = np.zeros(n, np.uint8), 1
    # The widest id of the next ``count`` ids, from those of the next smaller count; where one is too wide for a
    # selector, it is for all selectors before it.
    for selector in range(len(COUNTS) - 2, -1, -1):
        more = int(COUNTS[selector]) - reach
        widest = np.maximum(widest[:-more], widest[more:])
        choice += widest[:n] > WIDTHS[selector]
        reach += more
    place = np.arange(n + 1)
    starts = _word_starts(np.minimum(place + np.append(COUNTS[choice], 0), n))
    chosen, held = choice[starts], np.diff(starts, append=n)
    shifts = (place[:n] - np.repeat(starts, held)) * np.repeat(WIDTHS[chosen], held)
    return np.bitwise_or.reduceat(ids << shifts.astype(np.uint64), starts) | chosen.astype(np.uint64) << np.uint64(60)


def _unpack_block(words: np.ndarray, n: int) -> np.ndarray:
    chosen = (words >> np.uint64(60)).astype(np.int64)
    ends = np.cumsum(COUNTS[chosen])
    out = np.zeros(n + 60, np.uint64)
    for s in np.unique(chosen):
        own = np.flatnonzero(chosen == s)
        shifts = (np.arange(COUNTS[s]) * WIDTHS[s]).astype(np.uint64)
        values = (words[own][:, None] >> shifts) & np.uint64((1 << int(WIDTHS[s])) - 1)
        out[(ends[own] - COUNTS[s])[:, None] + np.arange(COUNTS[s])] = values
    return out[:n]


def encode(doc_ids: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> bytes:
    """One file's bytes for documents with ``sizes`` ids each, joined in ``ids``."""
    (escaped,) = np.nonzero(ids.astype(np.uint64, copy=False) >> np.uint64(60)) if ids.itemsize == 8 else ([],)
    values = ids[escaped] if len(escaped) else []
    blocks = []
    for at in range(0, len(ids), BLOCK):
        block = ids[at : at + BLOCK].astype(np.uint64)
        if len(escaped):
            block[block >> np.uint64(60) > 0] = 0
        blocks.append(_pack_block(block))
    before = np.cumsum([0, *map(len, blocks)])
    counts = [len(doc_ids), len(ids), len(blocks), before[-1], len(escaped)]
    arrays = [np.array(counts), doc_ids, sizes, before[:-1], *blocks, escaped, values]
    return MAGIC + b"".join(np.asarray(a).astype("<u8").tobytes() for a in arrays)


def decode(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Inverse of :func:`encode`."""
    if data[:8] != MAGIC:
        raise ValueError("not a token file")
    body = np.frombuffer(data, "<u8", offset=8)
    docs, n, blocks, words, escapes = body[:5].tolist()
    doc_ids, sizes, before, packed, places, values = np.split(body[5:], np.cumsum([docs, docs, blocks, words, escapes]))
    ends = [*before[1:].tolist(), words]
    ids = np.zeros(n, np.uint64)
    for k, (lo, hi) in enumerate(zip(before, ends)):
        own = ids[k * BLOCK : (k + 1) * BLOCK]
        own[:] = _unpack_block(packed[int(lo) : hi], len(own))
    ids[places.astype(np.int64)] = values
    return doc_ids.astype(np.int64), sizes.astype(np.int64), ids


# White space as byte-level tokenizers see it; it never joins a word to what follows, but one space starts the next word.
_BLANKS = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
_BLANK = np.array([chr(b) in _BLANKS[:6] for b in range(256)])
_PLAIN = np.array([b < 128 and chr(b).isalnum() for b in range(256)])
# After a letter or digit of ASCII, these start a piece of their own.
_MARK = np.array([33 <= b < 127 and not chr(b).isalnum() and chr(b) not in "'_" for b in range(256)])
# Blanks of two and three bytes as little-endian numbers, and the bytes they start with.
_WIDE = {n: np.array([int.from_bytes(c.encode(), "little") for c in _BLANKS if len(c.encode()) == n], np.uint64) for n in (2, 3)}
_LEAD = np.isin(np.arange(256), [c.encode()[0] for c in _BLANKS[6:]])
#: Keeps the first 0 to 8 bytes of a little-endian number.
_FIRST = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def _piece_starts(data: np.ndarray, numbers: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the pieces of texts start that a tokenizer never merges with their neighbours, and which bytes are blank.

    ``numbers`` has the eight bytes from each place on as one number.
    """
    blank = _BLANK[data]
    (lead,) = np.nonzero(_LEAD[data])
    wide = [(n, lead[np.isin(numbers[lead] & _FIRST[n], known)]) for n, known in _WIDE.items()]
    for n, own in wide:
        for k in range(n):
            blank[own + k] = True
    filled = bounds[:-1] < bounds[1:]
    # The last blank before a word stands alone, or is the space that starts the word.
    starts = blank.copy()
    starts[:-1] &= ~blank[1:]
    starts[bounds[1:][filled] - 1] = False
    for n, own in wide:
        own = own[starts[own + n - 1]]
        starts[own + n - 1] = False
        starts[own] = True
    starts[1:] |= (blank[1:] != blank[:-1]) & (blank[1:] | (data[:-1] != 0x20))
    starts[1:] |= _MARK[data[1:]] & _PLAIN[data[:-1]]
    starts[bounds[:-1][filled]] = True
    return np.flatnonzero(starts), blank


def _with_room(array: np.ndarray, size: int) -> np.ndarray:
    """The array with at least ``size`` places; room doubles, so that values are seldom copied."""
    if size <= len(array):
        return array
    larger = np.zeros(max(size, 2 * len(array)), array.dtype)
    larger[: len(array)] = array
    return larger


class _Pieces:
    """Numbers distinct pieces of text from 1 on, many at a time.

    A piece is known by its length and its first 16 bytes, read as two numbers; a longer one
    by its length and its number in a dictionary. Its own number stands in the slot that a
    hash names or, where other pieces have that, in the next free one.
    """

    KNOWN = np.dtype([("first", "u8"), ("second", "u8"), ("start", "i8"), ("size", "i4"), ("length", "i4")])

    def __init__(self, slot_bits: int) -> None:
        self.slots = np.zeros(1 << slot_bits, np.int32)
        # Number 0 marks free slots.
        self.known, self.count = np.zeros(1, self.KNOWN), 1
        self.longer: dict[bytes, int] = {}

    def __len__(self) -> int:
        return self.count

    def _hashed(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return (mix(first + mix(second)) & np.uint64(len(self.slots) - 1)).astype(np.int64)

    def _grow(self) -> None:
        self.slots = np.zeros(4 * len(self.slots), np.int32)
        own = self.known[1 : self.count]
        left, slot = np.arange(1, self.count), self._hashed(own["first"], own["second"])
        while len(left):
            free = self.slots[slot] == 0
            self.slots[slot[free]] = left[free]
            rest = self.slots[slot] != left
            left, slot = left[rest], (slot[rest] + 1) % len(self.slots)

    def numbers(self, raw: bytes, eights: np.ndarray, at: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of every piece, and which pieces got a new one, in the order of these numbers.

        ``eights`` has the eight bytes of ``raw`` from each place on as one number.
        """
        first = eights[at] & _FIRST[np.minimum(lengths, 8)]
        second = eights[at + 8] & _FIRST[np.clip(lengths - 8, 0, 8)]
        for k in np.flatnonzero(lengths > 16).tolist():
            first[k], second[k] = self.longer.setdefault(raw[at[k] : at[k] + lengths[k]], len(self.longer)), 0
        found, new = np.zeros(len(at), np.int32), [np.zeros(0, np.int64)]
        left, slot = np.arange(len(at)), self._hashed(first, second)
        while len(left):
            (free,) = np.nonzero(self.slots[slot] == 0)
            if len(free):
                # Of all pieces that meet in a free slot, one gets it.
                self.slots[slot[free]] = free
                free = free[self.slots[slot[free]] == free]
                own, before = left[free], self.count
                self.count += len(own)
                self.slots[slot[free]] = np.arange(before, self.count)
                self.known = _with_room(self.known, self.count)
                for name, values in (("first", first), ("second", second), ("length", lengths)):
                    self.known[name][before : self.count] = values[own]
                new.append(own)
            found[left] = self.slots[slot]
            there = self.known.take(found[left])
            (other,) = np.nonzero((there["first"] != first[left]) | (there["second"] != second[left]) | (there["length"] != lengths[left]))
            left, slot = left[other], (slot[other] + 1) % len(self.slots)
            if 2 * self.count > len(self.slots):
                self._grow()
                slot = self._hashed(first[left], second[left])
        return found, np.concatenate(new)


class _Encoder:
    """Ids of texts; each distinct piece is encoded once while it stays in the cache."""

    CACHED = 1_500_000
    CACHED_BYTES = 32 << 20
    SLOT_BITS = 22

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # Byte-level tokens are spelled with one character a byte.
        vocabulary = self.tokenizer.get_vocab()
        self.bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def _forget(self) -> None:
        self.codes, self.held = _Pieces(self.SLOT_BITS), 0
        self.ids, self.filled = np.zeros(1, np.uint32), 0

    def _learn(self, pieces: list[bytes], alone: np.ndarray) -> None:
        """Encode the newest pieces: those ``alone`` as texts of their own, all others as one text.

        A piece that no space starts follows a line break there, so none merges with its neighbours.
        """
        joined = [piece if piece[0] == 0x20 else b"\n" + piece for piece in compress(pieces, ~alone)]
        texts = [b"".join(joined).decode(), *(piece.decode() for piece in compress(pieces, alone))]
        found = [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        own = self.codes.known[len(self.codes) - len(pieces) : len(self.codes)]
        ends = np.cumsum(np.fromiter(map(len, joined), np.int64, len(joined)))
        bounds = np.stack((ends - own["length"][~alone], ends))
        reached = np.cumsum(np.append(0, self.bytes[found[0]]))
        cuts = np.searchsorted(reached, bounds)
        if (reached.take(cuts, mode="clip") != bounds).any():
            raise ValueError("the tokenizer does not work on bytes, or merges words across spaces")
        ends = np.cumsum([len(x) for x in found])
        own["start"][~alone], own["size"][~alone] = self.filled + cuts[0], cuts[1] - cuts[0]
        own["start"][alone], own["size"][alone] = self.filled + ends[:-1], np.diff(ends)
        self.ids = _with_room(self.ids, self.filled + int(ends[-1]))
        self.ids[self.filled : self.filled + int(ends[-1])] = np.concatenate(found)
        self.filled += int(ends[-1])

    def texts(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each with the end id after it, and how many each text has."""
        if len(self.codes) > self.CACHED or self.held > self.CACHED_BYTES:
            self._forget()
        data, bounds = utf8(column)
        raw = data.tobytes() + bytes(16)
        eights = np.ndarray(len(data) + 9, "<u8", raw, strides=(1,))
        at, blank = _piece_starts(data, eights, bounds)
        whole = np.zeros(len(bounds), bool)
        for special in self.special:
            # Texts with special tokens are one piece each.
            place = raw.find(special.encode())
            while place >= 0:
                text = int(np.searchsorted(bounds, place, "right")) - 1
                whole[text] = True
                place = raw.find(special.encode(), int(bounds[text + 1]))
        if whole.any():
            text = np.searchsorted(bounds, at, "right") - 1
            at = at[~whole[text] | (at == bounds[text])]
        lengths = np.diff(at, append=len(data))
        codes, new = self.codes.numbers(raw, eights, at, lengths)
        if len(new):
            begin, end = at[new], at[new] + lengths[new]
            self.held += int(lengths[new].sum())
            # The first byte after a leading space; runs of blanks have none of a word.
            inner = begin + (data[begin] == 0x20)
            alone = (inner == end) | blank.take(inner, mode="clip") | whole[np.searchsorted(bounds, begin, "right") - 1]
            self._learn([raw[a:b] for a, b in zip(begin.tolist(), end.tolist())], alone)
        known = self.codes.known.take(codes)
        sizes = known["size"].astype(np.int64)
        ends = np.cumsum(sizes)
        ids = self.ids[np.arange(sizes.sum()) + np.repeat(known["start"] - (ends - sizes), sizes)]
        cuts = np.concatenate(([0], ends))[np.searchsorted(at, bounds)]
        return np.insert(ids, cuts[1:], END), np.diff(cuts) + 1


_ENCODERS: dict[str, _Encoder] = {}


def _write(folder: str, tokenizer: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _ENCODERS.setdefault(tokenizer, None) or _Encoder(tokenizer)
        _ENCODERS[tokenizer] = encoder
        doc_ids, sizes, ids = [], [], []
        for batch in portions(batches):
            found, own = encoder.texts(batch["text"])
            ids.append(found)
            sizes += own.tolist()
            doc_ids += batch["doc_id"].to_pylist()
        if doc_ids:
            # A repeated attempt writes a file of its own; the table of files names one of them.
            store, root = fs.FileSystem.from_uri(folder)
            store.create_dir(root)
            name = f"{uuid.uuid4().hex}.ids"
            with store.open_output_stream(f"{root}/{name}") as out:
                out.write(encode(np.array(doc_ids), np.array(sizes), np.concatenate(ids)))
            yield pa.RecordBatch.from_pydict({"file": [f"{folder}/{name}"], "first_id": [doc_ids[0]], "n_tokens": [sum(sizes)]})

    return run


def write_token_files(docs: DataFrame, tokenizer: str, folder: str) -> DataFrame:
    """Encode all texts of ``docs`` into files below ``folder``, in ascending order of ``doc_id``.

    ``tokenizer`` is a file of the tokenizers library; id 0 ends every document. Null
    counts as empty. Returns the table of files: ``file``, ``first_id``, ``n_tokens`` and
    ``start``, the ids in all earlier files.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ordered = docs.select("doc_id", "text").repartitionByRange(max(1, -(-size // FILE_BYTES)), "doc_id").sortWithinPartitions("doc_id")
    files = stored(ordered.mapInArrow(_write(folder, tokenizer), "file string, first_id long, n_tokens long"), "token-file-table")
    earlier = Window.orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # Workers that wrote files before still hold the words they learnt.
    _ENCODERS.clear()
    for batch in batches:
        for file, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist()):
            store, path = fs.FileSystem.from_uri(file)
            with store.open_input_stream(path) as data:
                doc_ids, sizes, ids = decode(data.read())
            cuts = np.cumsum(sizes)
            ids = ids.astype("<u4")
            sums = [zlib.crc32(ids[end - n : end]) for n, end in zip(sizes.tolist(), cuts.tolist())]
            yield pa.RecordBatch.from_pydict({"doc_id": doc_ids, "start": start + cuts - sizes, "n_tokens": sizes, "ids_crc32": pa.array(sums, pa.int64())})


def token_file_index(files: DataFrame) -> DataFrame:
    """Read the files back: position, length and CRC-32 (of uint32 ids) of every document."""
    n = max(1, files.count())
    return files.select("file", "start").repartition(n).mapInArrow(_read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenize_corpus(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Write ``docs`` to token files in the session's shared folder and index them from there."""
    return token_file_index(write_token_files(docs, tokenizer, new_run_dir(docs.sparkSession, "token-files")))
