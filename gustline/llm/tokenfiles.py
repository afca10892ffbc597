"""Token ids in bit-packed binary files, in document order.

``write`` sorts the documents by id, encodes them with a public tokenizer and
writes each sorted slice as files of about ``FILE_IDS`` ids, so a task's memory
doesn't grow with the corpus. An id takes the fewest bits that hold every id of
the vocabulary. ``read`` returns every document's ids again, with the
count of ids before it in the whole corpus; ``read_span`` unpacks any range of
ids of one file without touching the rest.

File layout, little-endian: 4 bytes ``TOKB``; uint32 bits per id; uint64 number
of documents; uint64 number of ids; int64 document ids; uint64 first id of each
document, then the total; uint64 byte offset of each block of ``BLOCK`` ids;
the packed ids.

Edge cases: a null or empty text holds only the end id. Documents with equal
ids are stored each, ordered by text; null document ids come first and read
back as null. An empty table gives no file and reads back as an empty table.
"""

from __future__ import annotations

import functools
import json
import os
import re
import struct
import uuid
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MAGIC = b"TOKB"
#: Ids per block; a multiple of 8, so that each block starts at a whole byte.
BLOCK = 8192
#: A file ends with the document that brings it to so many ids.
FILE_IDS = 4_000_000
#: Stands for a null document id in a file.
NO_ID = -(2**63)
#: Words whose ids a worker remembers, besides those of one text.
REMEMBERED = 600_000
#: Texts, and words among them, encoded in one call.
TEXTS, JOINED = 200, 1000

#: A comma or full stop beside another symbol, which would encode together.
#: U+001C to U+001F are white space to Python, but symbols to the tokenizer.
SYMBOL_RUN = re.compile(r"[,.](?:(?=\S|[\x1c-\x1f])|(?<=[^\w\s].)|(?<=[_\x1c-\x1f].))")
HEADER = struct.Struct("<4sIQQ")

FILES = "part int, file int, path string, documents long, tokens long"
DOCUMENTS = "doc_id long, start long, n_tokens long, token_ids binary"


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids of ``bits`` bits each, one after the other."""
    if bits % 8 == 0:
        return ids.astype("<u4", copy=False).view(np.uint8).reshape(-1, 4)[:, : bits // 8].tobytes()
    out = []
    for at in range(0, len(ids), BLOCK * 16):
        some = ids[at : at + BLOCK * 16].astype("<u4")
        flags = np.unpackbits(some.view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :bits]
        out.append(np.packbits(flags.reshape(-1), bitorder="little").tobytes())
    return b"".join(out)


def unpack(packed: np.ndarray, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of packed bytes, as uint32."""
    if bits % 8 == 0:
        whole = np.zeros((count, 4), np.uint8)
        whole[:, : bits // 8] = packed[: count * bits // 8].reshape(count, bits // 8)
        return whole.view("<u4").reshape(-1)
    flags = np.unpackbits(packed, count=count * bits, bitorder="little").reshape(count, bits)
    whole = np.zeros((count, 32), np.uint8)
    whole[:, :bits] = flags
    return np.packbits(whole, axis=1, bitorder="little").view("<u4").reshape(-1)


class TokenFile:
    """One file, opened for random access."""

    def __init__(self, path: str):
        store, name = fs.FileSystem.from_uri(path)
        self.file = store.open_input_file(name)
        magic, self.bits, documents, self.tokens = HEADER.unpack(self.file.read(HEADER.size))
        if magic != MAGIC:
            raise ValueError(f"not a token file: {path}")
        table = np.frombuffer(self.file.read(8 * (2 * documents + 1)), "<i8")
        self.doc_ids, self.starts = table[:documents], table[documents:]
        self.blocks = np.frombuffer(self.file.read(8 * -(-self.tokens // BLOCK)), "<u8")

    def ids(self, first: int, end: int) -> np.ndarray:
        """Ids ``first`` to ``end`` (excluded), read from their blocks alone."""
        if first >= end:
            return np.empty(0, "<u4")
        block = first // BLOCK
        self.file.seek(int(self.blocks[block]))
        count = end - block * BLOCK
        packed = np.frombuffer(self.file.read(-(-count * self.bits // 8)), np.uint8)
        return unpack(packed, self.bits, count)[first - block * BLOCK :]


def read_span(path: str, first: int, end: int) -> np.ndarray:
    """Ids ``first`` to ``end`` (excluded) of one file."""
    return TokenFile(path).ids(first, end)


class WordEncoder:
    """A tokenizer of the tokenizers library that remembers words.

    Only for tokenizers that drop white space: then the words between spaces
    and line ends encode independently.
    """

    def __init__(self, spec: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task keeps to its own core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, bytes] = {}
        suffix, vocabulary = json.loads(spec)["model"].get("end_of_word_suffix"), self.tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)  # whether an id ends a word
        self.closes[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True

    def encode_words(self, words: list[str]) -> dict[str, bytes]:
        """The ids of each word. Words of letters are encoded many at a time and
        told apart by the ids that end a word, which costs a third; the others,
        and any that turn out to be several words, one by one."""
        found, single = {}, [w for w in words if not w.isalpha()]
        letters = [w for w in words if w.isalpha()]
        for at in range(0, len(letters), JOINED):
            some = letters[at : at + JOINED]
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, "<u4")
            ends = 4 * (np.flatnonzero(self.closes[ids]) + 1)
            if len(ends) == len(some):
                whole, starts = ids.tobytes(), [0, *ends.tolist()]
                found |= {w: whole[a:b] for w, a, b in zip(some, starts, starts[1:], strict=False)}
            else:
                single += some
        encoded = self.tokenizer.encode_batch_fast(single, add_special_tokens=False)
        return found | {w: array("I", e.ids).tobytes() for w, e in zip(single, encoded, strict=True)}

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as little-endian uint32."""
        return self.encode_texts([text])[0]

    def encode_texts(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text (null: none). Words new to any of them are encoded together."""
        words = [_words(text) for text in texts]
        known = self.known
        if len(known) > REMEMBERED:  # common words soon return
            known.clear()
        known |= self.encode_words(list(set().union(*words).difference(known)))
        return [b"".join(map(known.__getitem__, some)) for some in words]


def _words(text: str | None) -> list[str]:
    """Parts of a text that encode independently."""
    text = (text or "").replace("\n", " ")
    if not SYMBOL_RUN.search(text):  # then these marks encode alone, and more words are known
        text = text.replace(",", " ,").replace(".", " .")
    return text.split(" ")


@functools.lru_cache(2)
def _encoder(spec: str) -> WordEncoder:
    return WordEncoder(spec)


def _encoded(frames: Iterator[pd.DataFrame], encoder: WordEncoder, end_id: int) -> Iterator[tuple[list[int], list[int], np.ndarray]]:
    """The document ids, sizes and token ids of one file after the other."""
    end = struct.pack("<I", end_id)
    doc_ids, sizes, parts, held = [], [], [], 0
    for frame in frames:
        for at in range(0, len(frame), TEXTS):
            some = frame.iloc[at : at + TEXTS]
            for doc_id, ids in zip(some["doc_id"].tolist(), encoder.encode_texts(some["text"].tolist()), strict=True):
                doc_ids.append(doc_id)
                sizes.append(len(ids) // 4 + 1)
                parts += ids, end
                held += sizes[-1]
                if held >= FILE_IDS:
                    yield doc_ids, sizes, np.frombuffer(b"".join(parts), "<u4")
                    doc_ids, sizes, parts, held = [], [], [], 0
    if doc_ids:
        yield doc_ids, sizes, np.frombuffer(b"".join(parts), "<u4")


def _store(folder: str, part: int, doc_ids: list[int], sizes: list[int], ids: np.ndarray, bits: int) -> str:
    """Write a file under a name of its own, so that a task that runs twice
    never disturbs the other copy."""
    path = f"{folder}/{part:06d}-{uuid.uuid4().hex}.tok"
    store, name = fs.FileSystem.from_uri(path)
    packed = pack(ids, bits)
    blocks = -(-len(ids) // BLOCK)
    head = HEADER.size + 8 * (2 * len(doc_ids) + 1 + blocks)
    with store.open_output_stream(name) as out:
        out.write(HEADER.pack(MAGIC, bits, len(doc_ids), len(ids)))
        out.write(np.asarray(doc_ids, "<i8").tobytes())
        out.write(np.cumsum([0, *sizes]).astype("<i8").tobytes())
        out.write((head + np.arange(blocks) * (BLOCK * bits // 8)).astype("<u8").tobytes())
        out.write(packed)
    return path


def write(docs: DataFrame, folder: str, spec: str, vocabulary: int, end_id: int) -> DataFrame:
    """Write the token files of all documents and return the table of files.

    ``folder`` is a URI on storage that all executors share, ``spec`` the JSON
    text of a tokenizer that drops white space, ``vocabulary`` its number of
    ids. ``end_id`` closes every document. The table of files is itself stored
    in the folder, so the files are written once.
    """
    spark = docs.sparkSession
    bits = max(1, (max(vocabulary, end_id + 1) - 1).bit_length())
    store, name = fs.FileSystem.from_uri(f"{folder}/files")
    store.create_dir(name, recursive=True)

    def save(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = TaskContext.get().partitionId()
        for file, (doc_ids, sizes, ids) in enumerate(_encoded(frames, _encoder(spec), end_id)):
            path = _store(f"{folder}/files", part, doc_ids, sizes, ids, bits)
            yield pd.DataFrame({"part": [part], "file": [file], "path": [path], "documents": [len(doc_ids)], "tokens": [len(ids)]})

    rows = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "text")
    rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInPandas(save, FILES).write.parquet(f"{folder}/index")
    return spark.read.schema(FILES).parquet(f"{folder}/index")


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a folder that ``write`` filled: doc_id, start (ids of
    all documents before it), n_tokens, token_ids (uint32, little-endian)."""
    files = spark.read.schema(FILES).parquet(f"{folder}/index")
    # One row per file: the running sum over them is small.
    files = files.withColumn("base", F.sum("tokens").over(Window.orderBy("part", "file").rowsBetween(Window.unboundedPreceding, -1)))

    def load(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for path, base in zip(frame["path"], frame["base"].fillna(0).astype("int64"), strict=True):
                yield from _documents(TokenFile(path), int(base))

    return files.repartition(max(spark.sparkContext.defaultParallelism, 1), "path").mapInPandas(load, DOCUMENTS)


def _documents(file: TokenFile, base: int) -> Iterator[pd.DataFrame]:
    """The documents of a file, about a million ids at a time."""
    starts, at = file.starts, 0
    while at < len(file.doc_ids):
        end = max(at + 1, int(np.searchsorted(starts, starts[at] + 1_000_000, "right")) - 1)
        first = int(starts[at])
        ids = file.ids(first, int(starts[end]))
        yield pd.DataFrame({
            "doc_id": pd.array([None if i == NO_ID else i for i in file.doc_ids[at:end].tolist()], "Int64"),
            "start": base + starts[at:end],
            "n_tokens": np.diff(starts[at : end + 1]),
            "token_ids": [ids[a - first : b - first].tobytes() for a, b in zip(starts[at:end], starts[at + 1 : end + 1], strict=True)],
        })
        at = end
