"""Token-id files in patched frame-of-reference blocks.

``write_tokens`` encodes every text, appends an end id, and writes the ids in
ascending document order as binary files; ``read_documents`` reads them back.

A file holds blocks of 512 ids, then its index, then a fixed footer:

* block: the ids less the block's smallest, packed at the width that a chosen
  percentile of them needs; positions (uint16) and values (uint32) of the rest
  follow as exceptions;
* index: byte offset, smallest id, width and exception count of every block,
  then id, null flag and token count of every document;
* footer: documents, blocks, tokens, offset of the index, and a magic number.

A reader fetches any token range through the block index. All integers are
little-endian.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronolake.llm.storage import stored
from chronolake.llm.words import text_slices, texts_as_binary
from chronolake.session import new_table_dir

BLOCK = 512
MAGIC = 0x3146_4F46_5031  # ends every file
FOOTER = np.dtype([("docs", "<u8"), ("blocks", "<u8"), ("tokens", "<u8"), ("index", "<u8"),
                   ("magic", "<u8")])
BLOCK_INDEX = np.dtype([("offset", "<u8"), ("low", "<u4"), ("width", "u1"), ("exceptions", "<u2")])
DOC_INDEX = np.dtype([("doc_id", "<i8"), ("is_null", "u1"), ("tokens", "<u8")])
READ_TOKENS = 1 << 20
CACHED_PIECES = 1_000_000
MARKS = "!#$%&*+,-./:;=?@"      # without those that letters may follow as one token


def pack(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of BLOCK integers below ``2**width`` as rows of packed 64-bit words."""
    lanes = np.ascontiguousarray(values.reshape(-1, 64).T.astype(np.uint64))
    out = np.zeros((width, lanes.shape[1]), np.uint64)
    for i in range(64):
        word, shift = divmod(i * width, 64)
        if width:
            out[word] |= lanes[i] << np.uint64(shift)
        if shift + width > 64:
            out[word + 1] |= lanes[i] >> np.uint64(64 - shift)
    return np.ascontiguousarray(out.T).reshape(len(values), -1)


def unpack(words: np.ndarray, width: int) -> np.ndarray:
    """The inverse of ``pack``."""
    if not width:
        return np.zeros((len(words), BLOCK), np.uint32)
    lanes = np.ascontiguousarray(words.reshape(-1, width).T)
    out, mask = np.empty((64, lanes.shape[1]), np.uint32), np.uint64((1 << width) - 1)
    for i in range(64):
        word, shift = divmod(i * width, 64)
        value = lanes[word] >> np.uint64(shift)
        if shift + width > 64:
            value |= lanes[word + 1] << np.uint64(64 - shift)
        out[i] = value & mask
    return np.ascontiguousarray(out.T).reshape(len(words), BLOCK)


def encode_blocks(ids: np.ndarray, percentile: float) -> tuple[bytes, np.ndarray]:
    """Blocks of ``ids`` (a multiple of BLOCK) as bytes, and their index entries."""
    rows = ids.reshape(-1, BLOCK)
    index = np.zeros(len(rows), BLOCK_INDEX)
    index["low"] = rows.min(axis=1)
    rest = rows - index["low"][:, None]
    bits = np.frexp(rest.astype(np.float64))[1].astype(np.uint8)
    at = min(int(BLOCK * percentile), BLOCK - 1)
    index["width"] = np.partition(bits, at, axis=1)[:, at]
    odd = bits > index["width"][:, None]
    index["exceptions"] = odd.sum(axis=1)
    parts: list = [b""] * len(rows)
    for width in np.unique(index["width"]):
        chosen = np.flatnonzero(index["width"] == width)
        inside = np.where(odd[chosen], 0, rest[chosen])
        for i, words in zip(chosen.tolist(), pack(inside, int(width))):
            parts[i] = words.tobytes()
    for i in np.flatnonzero(index["exceptions"]).tolist():
        places = np.flatnonzero(odd[i])
        parts[i] += places.astype("<u2").tobytes() + rest[i, places].astype("<u4").tobytes()
    sizes = np.array([len(p) for p in parts], np.uint64)
    index["offset"] = np.cumsum(sizes) - sizes
    return b"".join(parts), index


def decode_blocks(data: bytes, index: np.ndarray) -> np.ndarray:
    """Ids of consecutive blocks whose bytes start at the first block's offset."""
    out = np.empty((len(index), BLOCK), np.uint32)
    offsets = (index["offset"] - index["offset"][0]).astype(np.int64)
    for width in np.unique(index["width"]):
        chosen, size = np.flatnonzero(index["width"] == width), int(width) * BLOCK // 8
        words = np.frombuffer(b"".join(data[o:o + size] for o in offsets[chosen].tolist()), "<u8")
        out[chosen] = unpack(words.reshape(len(chosen), -1), int(width))
    for i in np.flatnonzero(index["exceptions"]).tolist():
        count, at = int(index["exceptions"][i]), int(offsets[i]) + int(index["width"][i]) * BLOCK // 8
        places = np.frombuffer(data, "<u2", count, at)
        out[i, places] = np.frombuffer(data, "<u4", count, at + 2 * count)
    return (out + index["low"][:, None]).reshape(-1)


class Pieces(dict):
    """Ids (as bytes) of text pieces that follow a single blank, or start with their line break.

    Byte-level tokenizers never join characters across a lone blank or line
    break between words, nor letters and marks. So each distinct word and row
    of marks is encoded once and looked up afterwards.
    """

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        # Strings that stand for one id wherever they occur, also within words.
        self.special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]

    def encode(self, text: str) -> bytes:
        # For a word's few ids an array is several times faster to make than one of numpy.
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, piece: str) -> bytes:
        if piece.isalnum():
            ids = self[piece] = self.encode(" " + piece)
            return ids
        line, _, rest = piece.rpartition("\n")
        word = piece.rstrip(MARKS)
        if line and rest[:1].isalnum() and (line[-1].isalnum() or line[-1] in MARKS):
            ids = self[line] + self["\n" + rest]
        elif word != piece and word.removeprefix("\n").isalpha():
            ids = self[word] + self[" " + piece[len(word):]]
        elif piece[:1] in ("\n", " "):
            ids = self.encode(piece.removeprefix(" "))      # marks after a word have no blank before them
        else:
            ids = self.encode(" " + piece)
        self[piece] = ids
        return ids


_PIECES: dict[str, Pieces] = {}  # by vocabulary file; Spark reuses its Python workers
_BLANK_RUN = re.compile(r"\s\s")
_LONE_BLANK = re.compile(r"(?<=\S) (?=\S)")


def encode_text(text: str, pieces: Pieces) -> bytes:
    """Token ids of a whole text, exactly as the tokenizer gives them."""
    if any(token in text for token in pieces.special):
        return pieces.encode(text)
    first, *rest = _LONE_BLANK.split(text) if _BLANK_RUN.search(text) else text.split(" ")
    return pieces.encode(first) + b"".join(map(pieces.__getitem__, rest))


def _pieces(vocabulary: str) -> Pieces:
    if vocabulary not in _PIECES:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs the tasks in parallel
        from tokenizers import Tokenizer
        _PIECES[vocabulary] = Pieces(Tokenizer.from_file(vocabulary))
    return _PIECES[vocabulary]


def _filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def write_tokens(docs: DataFrame, vocabulary: str, end_id: int, percentile: float = 0.95) -> DataFrame:
    """Write the ids of all texts and return one row per file.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null
    text counts as empty and gives the end id alone; a null ``doc_id`` comes
    first; rows with one id stay separate, ordered by text. Returns ``part``
    (files ascend with it), ``path``, ``n_docs`` and ``n_tokens``; an empty
    table gives no file. Only files that the returned table names are part of
    the result: a repeated task writes a new file and the old one is ignored.
    """
    folder = new_table_dir(docs.sparkSession, "tokens")

    def save(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, end = _pieces(vocabulary), np.array([end_id], np.uint32).tobytes()
        part, out, written, left = TaskContext.get().partitionId(), None, 0, b""
        blocks: list[np.ndarray] = []
        entries: list[np.ndarray] = []
        for batch in batches:
            for low, high, data, edges in text_slices(batch["text"]):
                if out is None:
                    files, root = _filesystem(folder)
                    files.create_dir(root)
                    name = f"part-{part:06d}-{uuid.uuid4().hex[:12]}.ids"
                    out = files.open_output_stream(f"{root}/{name}")
                if len(pieces) > CACHED_PIECES:
                    pieces.clear()
                raw, cuts = data.tobytes(), edges.tolist()
                coded = [encode_text(raw[a:b].decode("utf-8", "replace"), pieces) + end
                         for a, b in zip(cuts, cuts[1:])]
                rows, ids = np.zeros(high - low, DOC_INDEX), batch["doc_id"].slice(low, high - low)
                rows["is_null"] = ids.is_null().to_numpy(zero_copy_only=False)
                rows["doc_id"] = ids.fill_null(0).to_numpy()
                rows["tokens"] = [len(c) // 4 for c in coded]
                entries.append(rows)
                left += b"".join(coded)
                whole = len(left) // (4 * BLOCK) * 4 * BLOCK
                if whole:
                    payload, index = encode_blocks(np.frombuffer(left[:whole], np.uint32), percentile)
                    index["offset"] += written
                    written += out.write(payload)
                    blocks.append(index)
                    left = left[whole:]
        if out is None:
            return
        if left:
            last = np.frombuffer(left, np.uint32)
            payload, index = encode_blocks(np.pad(last, (0, BLOCK - len(last)), "edge"), percentile)
            index["offset"] += written
            written += out.write(payload)
            blocks.append(index)
        index, rows = np.concatenate(blocks), np.concatenate(entries)
        out.write(index.tobytes())
        out.write(rows.tobytes())
        tokens = int(rows["tokens"].sum())
        out.write(np.array([(len(rows), len(index), tokens, written, MAGIC)], FOOTER).tobytes())
        out.close()
        yield pa.RecordBatch.from_pydict({"part": [part], "path": [f"{folder}/{name}"],
                                          "n_docs": [len(rows)], "n_tokens": [tokens]})

    placed = (docs.select(F.col("doc_id").cast("long"), F.expr(texts_as_binary()).alias("text"))
              .repartitionByRange("doc_id", F.crc32("text")).sortWithinPartitions("doc_id", "text"))
    return stored(placed.mapInArrow(save, "part long, path string, n_docs long, n_tokens long"),
                  "token_files")


def read_index(path: str) -> tuple[np.ndarray, np.ndarray]:
    """Block and document index of one file."""
    files, name = _filesystem(path)
    with files.open_input_file(name) as source:
        size = source.size()
        foot = np.frombuffer(source.read_at(FOOTER.itemsize, size - FOOTER.itemsize), FOOTER)[0]
        if foot["magic"] != MAGIC:
            raise ValueError(f"{path} is not a complete token file")
        at = int(foot["index"])
        raw = source.read_at(size - FOOTER.itemsize - at, at)
    blocks = np.frombuffer(raw, BLOCK_INDEX, int(foot["blocks"]))
    return blocks, np.frombuffer(raw, DOC_INDEX, int(foot["docs"]), blocks.nbytes)


def read_range(path: str, blocks: np.ndarray, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a file, reading only the blocks that hold them."""
    if stop <= start:
        return np.zeros(0, np.uint32)
    first, last = start // BLOCK, (stop - 1) // BLOCK + 1
    chosen = blocks[first:last]
    low, tail = int(chosen["offset"][0]), chosen[-1]
    end = int(tail["offset"]) + int(tail["width"]) * BLOCK // 8 + 6 * int(tail["exceptions"])
    files, name = _filesystem(path)
    with files.open_input_file(name) as source:
        data = source.read_at(end - low, low)
    return decode_blocks(data, chosen)[start - first * BLOCK:stop - first * BLOCK]


def read_documents(files: DataFrame) -> DataFrame:
    """One row per document of the files that ``write_tokens`` returned.

    ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, and
    ``ids_crc32`` over its ids as little-endian unsigned 32-bit integers.
    """
    # One row per written file: a list that grows with files, not documents.
    listed = files.orderBy("part").collect()
    starts, total = [], 0
    for row in listed:
        starts.append((row["path"], total))
        total += row["n_tokens"]

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                blocks, docs = read_index(path)
                ends = np.cumsum(docs["tokens"]).astype(np.int64)
                begins = ends - docs["tokens"].astype(np.int64)
                low = 0
                while low < len(docs):
                    high = max(int(np.searchsorted(ends, begins[low] + READ_TOKENS)), low + 1)
                    ids = read_range(path, blocks, int(begins[low]), int(ends[high - 1]))
                    view = memoryview(ids.astype("<u4").tobytes())
                    spots = ((ends[low:high] - begins[low]) * 4).tolist()
                    crcs = [zlib.crc32(view[a:b]) for a, b in zip([0, *spots], spots)]
                    rows = docs[low:high]
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(rows["doc_id"], mask=rows["is_null"].astype(bool)),
                        "start": begins[low:high] + start,
                        "n_tokens": rows["tokens"].astype(np.int64),
                        "ids_crc32": np.array(crcs, np.int64)})
                    low = high

    spread = (files.sparkSession.createDataFrame(starts, "path string, start long")
              .repartition(max(len(starts), 1)))
    return spread.mapInArrow(load, "doc_id long, start long, n_tokens long, ids_crc32 long")
