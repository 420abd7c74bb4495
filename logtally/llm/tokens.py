"""Token ids in bit-plane files.

Texts are encoded, ordered by document id and written to files as one stream of
ids. The stream is cut into chunks of ``CHUNK`` ids; inside a chunk the n-th
byte (or bit) of all ids stands together as a plane, and each plane is
compressed with Zstandard. High planes are nearly constant and all but vanish.

A file is ``MAGIC``, the planes of all chunks, the ids and lengths of its
documents, and a footer: a JSON object with an index of the chunks, its length
as 4 little-endian bytes, and ``MAGIC`` again.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally.llm.common import settled
from logtally.llm.files import create, open_file, spread
from logtally.session import scratch_path

MAGIC = b"IDPLANE1"
CHUNK = 1 << 16  # ids in a chunk
END = 0  # id that closes each document
FILE_DOCUMENTS = 100_000  # whose ids go into a file; fewer if there would be too few files to use all cores

PORTION = 1 << 21  # bytes of text that are encoded together; a longer text is not cut

GAP = "\0"

# Unicode white space. A token never reaches from other characters into white space that follows.
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

# Nor does it reach from these letters and digits into these marks.
LETTERS, MARKS = "0-9A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u024f", ".,;:!?$#%&*"


def ends_with(characters: str) -> np.ndarray:
    """For every two bytes, whether UTF-8 text that ends with them can end with one of the ``characters``."""
    found = np.zeros((256, 256), bool)
    for character in re.findall(f"[{characters}]", "".join(map(chr, range(0x3001)))):
        *before, last = character.encode()
        found[before[-1] if before else slice(None), last] = True
    return found


class Encoder:
    """Encodes texts piece by piece and remembers pieces.

    A piece begins with each text, with the white space that follows other
    characters and with each mark that follows a letter or digit. Byte-level
    tokenizers split there in any case, so the ids are those of the whole text.
    Only the different pieces of many texts are looked up. New ones are encoded
    together, with ``GAP`` between them, which no token of the vocabulary joins
    to anything else. Most are plain words; nothing inside those can be split,
    so they go to the vocabulary's merges at once.
    A text that holds one of the tokenizer's added tokens is encoded as a whole,
    because those are looked for before anything is split.
    """

    def __init__(self, path: str, limit: int = 600_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the tasks already use all cores
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}
        self.limit = limit
        (self.gap,) = self.ids(self.tokenizer, GAP)
        shown = self.tokenizer.id_to_token(self.gap)
        if any(shown in token for token in self.tokenizer.get_vocab() if token != shown):
            raise ValueError(f"{path} has tokens that hold the character {GAP!r}")
        self.is_white, self.is_mark = np.zeros((2, 256), bool)
        self.is_white[list(b"\t\n\v\f\r ")] = self.is_mark[list(MARKS.encode())] = True
        self.after_white, self.after_letter = ends_with(WHITE), ends_with(LETTERS)
        self.is_word = re.compile(f" ?[{LETTERS.removeprefix('0-9')}]+").fullmatch
        self.merges = Tokenizer(self.tokenizer.model)
        self.merges.pre_tokenizer = pre_tokenizers.Split(shown, "merged_with_previous")
        # How the vocabulary writes each byte of a plain word.
        written = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.written = np.zeros(256, "<u2")
        for character in map(chr, range(0x250)):
            self.written[list(character.encode())] = list(map(ord, written(character)[0][0]))

    @staticmethod
    def ids(tokenizer, text: str) -> np.ndarray:
        return np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def learn(self, pieces: list[str]) -> None:
        words = list(filter(self.is_word, pieces))
        joined = np.frombuffer(GAP.join(words).encode(), np.uint8)
        self.learn_together(words, self.merges, self.written[joined].tobytes().decode("utf-16-le"))
        # Trailing white space, a leading apostrophe ('tis) and the gap itself would be split differently next to a gap.
        others = set(pieces).difference(words)
        alone = {p for p in others if GAP in p or p[0] == "'" or p[-1].isspace()}
        for piece in alone:
            self.known[piece] = self.ids(self.tokenizer, piece).tobytes()
        others = list(others - alone)
        self.learn_together(others, self.tokenizer, GAP.join(others))

    def learn_together(self, pieces: list[str], tokenizer, joined: str) -> None:
        if pieces:
            ids = self.ids(tokenizer, joined)
            ends, data = 4 * np.append(np.flatnonzero(ids == self.gap), len(ids)), ids.tobytes()
            since = 0
            for piece, end in zip(pieces, ends.tolist(), strict=True):
                self.known[piece] = data[since:end]
                since = end + 4

    def edges(self, data: np.ndarray, texts: np.ndarray) -> np.ndarray:
        """Where the pieces of the UTF-8 ``data`` begin, and its end; ``texts`` has the same for the texts."""
        white, mark = self.is_white[data], self.is_mark[data]
        at = np.flatnonzero((white | mark)[1:] & ~white[:-1]) + 1
        before = data[at - 2], data[at - 1]
        edge = np.zeros(len(data) + 1, bool)
        edge[at] = np.where(mark[at], self.after_letter[before], ~self.after_white[before])
        edge[texts] = True
        return np.flatnonzero(edge)

    def encode(self, texts: pa.Array | list[str]) -> list[np.ndarray]:
        """The ids of each text; a null has none."""
        texts = (texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())).cast(pa.large_string()).fill_null("")
        if not len(texts):
            return []
        whole = np.zeros(len(texts), bool)
        for token in self.added:
            whole |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        cut = pc.if_else(pa.array(whole), "", texts) if whole.any() else texts
        _, offsets, data = cut.buffers()
        starts = np.frombuffer(offsets, np.int64)[cut.offset : cut.offset + len(cut) + 1]
        data = np.frombuffer(data or b"", np.uint8)[starts[0] : starts[-1]]
        starts = starts - starts[0]
        edges = self.edges(data, starts)
        pieces = pa.LargeStringArray.from_buffers(len(edges) - 1, pa.py_buffer(edges), pa.py_buffer(data)).dictionary_encode()

        if len(self.known) > self.limit:
            self.known.clear()
        different = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        self.learn([piece for piece in different if piece not in self.known])
        found = [self.known[piece] for piece in different]
        ids, lengths = np.frombuffer(b"".join(found), "<u4"), np.fromiter(map(len, found), np.int64, len(found)) // 4

        # Put the ids of all pieces in a row: each id's place among those of the different pieces.
        which = pieces.indices.to_numpy()
        ends = np.append(0, np.cumsum(lengths[which]))
        shift = (np.cumsum(lengths) - lengths)[which] - ends[:-1]
        ids = ids[np.arange(ends[-1]) + np.repeat(shift, lengths[which])]
        out = np.split(ids, ends[np.searchsorted(edges, starts[1:-1])])
        for i in np.flatnonzero(whole).tolist():
            out[i] = self.ids(self.tokenizer, texts[i].as_py())
        return out


def portions(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Runs (first, one past the last) of neighbouring texts, of about ``PORTION`` bytes each or a longer text."""
    reached = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64) // PORTION
    return pairwise([0, *(np.flatnonzero(np.diff(reached)) + 1).tolist(), len(texts)])


@cache
def encoder_for(path: str) -> Encoder:
    """One encoder for each worker process, so that tasks share what it remembers."""
    return Encoder(path)


def to_planes(ids: np.ndarray, bits: int) -> list[bytes]:
    """The byte planes (``bits`` 8) or bit planes (``bits`` 1) of 32-bit ids, lowest first."""
    table = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if bits == 1:
        table = np.unpackbits(table, axis=1, bitorder="little")
        return [np.packbits(plane).tobytes() for plane in table.T]
    return [plane.tobytes() for plane in table.T]


def from_planes(planes: list[bytes], n: int, bits: int) -> np.ndarray:
    """The ``n`` ids whose planes these are."""
    table = np.stack([np.frombuffer(plane, np.uint8) for plane in planes])
    if bits == 1:
        table = np.packbits(np.unpackbits(table, axis=1, count=n).T, axis=1, bitorder="little")
    else:
        table = table.T
    return np.ascontiguousarray(table).view("<u4").ravel()


class Writer:
    """Writes one file; holds no more than a chunk of ids and the lengths of the documents."""

    def __init__(self, file: pa.NativeFile, bits: int, level: int = 3):
        self.file, self.bits = file, bits
        self.pack = zstandard.ZstdCompressor(level=level).compress
        self.waiting: list[np.ndarray] = []
        self.n_waiting = 0
        self.chunks: list[list] = []
        self.documents: list[tuple[int, int, int]] = []
        file.write(MAGIC)

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.documents.append((doc_id or 0, doc_id is not None, len(ids)))
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        if self.n_waiting >= CHUNK:
            ready = np.concatenate(self.waiting)
            whole = len(ready) - len(ready) % CHUNK
            for i in range(0, whole, CHUNK):
                self.write_chunk(ready[i : i + CHUNK])
            self.waiting, self.n_waiting = [ready[whole:]], len(ready) - whole

    def write_chunk(self, ids: np.ndarray) -> None:
        planes = [self.pack(plane) for plane in to_planes(ids, self.bits)]
        self.chunks.append([self.file.tell(), len(ids), [len(p) for p in planes]])
        self.file.write(b"".join(planes))

    def close(self) -> None:
        if self.n_waiting:
            self.write_chunk(np.concatenate(self.waiting))
        documents = self.pack(np.array(self.documents, "<i8").tobytes())
        footer = {"bits": self.bits, "chunks": self.chunks, "documents": [self.file.tell(), len(documents)]}
        self.file.write(documents)
        packed = json.dumps(footer).encode()
        self.file.write(packed + len(packed).to_bytes(4, "little") + MAGIC)
        self.file.close()


class Reader:
    """Reads one file: its ``documents`` (id, has an id, length) and any chunk of its ids."""

    def __init__(self, file: pa.NativeFile):
        self.file = file
        self.unpack = zstandard.ZstdDecompressor().decompress
        end = file.size() - len(MAGIC) - 4
        length = int.from_bytes(self.at(end, 4), "little")
        footer = json.loads(self.at(end - length, length))
        self.bits, self.chunks = footer["bits"], footer["chunks"]
        self.documents = np.frombuffer(self.unpack(self.at(*footer["documents"])), "<i8").reshape(-1, 3)

    def at(self, position: int, length: int) -> bytes:
        self.file.seek(position)
        return self.file.read(length)

    def chunk(self, i: int) -> np.ndarray:
        position, n, lengths = self.chunks[i]
        data, ends = self.at(position, sum(lengths)), np.cumsum([0, *lengths]).tolist()
        return from_planes([self.unpack(data[a:b]) for a, b in zip(ends, ends[1:], strict=False)], n, self.bits)

    def by_document(self) -> Iterator[tuple[int | None, list[np.ndarray]]]:
        """Each document's id and ids; those of a long document come in several arrays."""
        chunks = map(self.chunk, range(len(self.chunks)))
        rest = np.empty(0, "<u4")
        for doc_id, has_id, length in self.documents.tolist():
            parts = []
            while length > len(rest):
                parts.append(rest)
                length -= len(rest)
                rest = next(chunks)
            parts.append(rest[:length])
            rest = rest[length:]
            yield (doc_id if has_id else None), parts


def write_tokens(docs: DataFrame, tokenizer: str, folder: str | None = None, plane_bits: int = 8) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``) and write the ids, documents in ascending order of their id.

    Returns one row for each file: its ``path``, the position ``start`` of its
    first id in the whole stream and ``n_tokens``. Every document ends with the
    id ``END``; a null text has no other. Documents without an id come first,
    and rows that share an id stand side by side. ``tokenizer`` is the path of
    a byte-level tokenizer file, read by every task. An empty table gives no files.
    """
    folder = folder or scratch_path(docs.sparkSession, "tokens")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = path = None
        n_tokens = first = 0
        for batch in batches:
            for since, end in portions(batch.column(1)):
                some = batch.slice(since, end - since)
                for doc_id, ids in zip(some.column(0).to_pylist(), encoder_for(tokenizer).encode(some.column(1)), strict=True):
                    if writer is None:
                        path, file = create(folder, ".ids")
                        writer, first = Writer(file, plane_bits), doc_id
                    writer.add(doc_id, np.append(ids, np.uint32(END)))
                    n_tokens += len(ids) + 1
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "first": pa.array([first], pa.int64()), "n_tokens": [n_tokens]})

    parts = max(2 * docs.sparkSession.sparkContext.defaultParallelism, -(-docs.count() // FILE_DOCUMENTS))
    ordered = docs.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    files = settled(ordered.mapInArrow(write, "path string, first bigint, n_tokens bigint"))
    earlier = Window.orderBy(F.col("first").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    return files.select("path", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("start"), "n_tokens")


def read_tokens(files: DataFrame) -> DataFrame:
    """Read the files of :func:`write_tokens`: for each document its ``start`` in the whole stream, ``n_tokens`` and ``ids_crc32``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                rows = []
                with open_file(path) as file:
                    for doc_id, parts in Reader(file).by_document():
                        n, crc = sum(map(len, parts)), 0
                        for part in parts:
                            crc = zlib.crc32(np.ascontiguousarray(part), crc)
                        rows.append((doc_id, start, n, crc))
                        start += n
                columns = [pa.array(column, pa.int64()) for column in zip(*rows, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    return spread(files.select("path", "start")).mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
