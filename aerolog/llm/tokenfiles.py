"""Token ids in seekable, compressed files.

A file holds whole documents in id order. Their ids, as little-endian unsigned
32-bit integers, lie in independent Zstandard frames of about
``FRAME_BYTES``; a document is never split. One more frame holds the file's
directory, and a skippable frame at the end the seek table: each frame's
compressed and plain size and a checksum, in the layout of the Zstandard
seekable format. Any Zstandard tool can so unpack the whole file, and a reader
that wants one document reads the table, the directory and one frame.

The manifest (Parquet) names the files that count, with their range of ids and
the number of tokens in all files before; files of lost tasks are not in it.

Defined cases: a null or empty text has the end token alone; repeated ids are
stored one after the other; null ids come first.
"""

from __future__ import annotations

import os
import re
import struct
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aerolog.llm.flattext import binary_column, slices
from aerolog.llm.pieces import PieceTable
from aerolog.llm.rows import ID, TEXT, TEXT_KEY, identified
from aerolog.llm.sharedfiles import create, new_name, open_at

FRAME_BYTES = 256 << 10
# Parts of words that the tokenizer takes at once; it needs about 1 KB for each.
PARTS_AT_ONCE = 5_000
# A Latin letter, ASCII punctuation and a space or the end. The apostrophe can
# begin a token with letters. The Turkish capital I with a dot is left out: its
# dot is a mark of its own once it is small, which joins the punctuation.
END_OF_WORD = "([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f])([!-&(-/:-@\\[-`{-~]+)( |$)"
# Small letters of Latin script.
LATIN = re.compile("[a-z\u00df-\u00f6\u00f8-\u024f]+")
# Tokens after which a task begins a new file.
FILE_TOKENS = 1 << 28
TABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
# The table's footer: number of frames, a flag for checksums, magic number.
FOOTER, ENTRY = "<IBI", "<III"
FOOTER_BYTES, ENTRY_BYTES = struct.calcsize(FOOTER), struct.calcsize(ENTRY)
HAS_CHECKSUMS = 0x80
DIRECTORY = np.dtype([("key", "<i8"), ("frame", "<u4"), ("tokens", "<u4")])


class TokenFileWriter:
    """Writes documents' ids to one file, in the order given."""

    def __init__(self, path: str):
        self.path, self.tokens = path, 0
        self.out, self.compressor = create(path), zstandard.ZstdCompressor(level=3)
        self.frames: list[tuple[int, int, int]] = []
        self.waiting: list[bytes] = []
        self.size = 0
        self.directory: list[tuple[int, int, int]] = []

    def add(self, key: int, ids: bytes) -> None:
        self.directory.append((key, len(self.frames), len(ids) // 4))
        self.tokens += len(ids) // 4
        self.waiting.append(ids)
        self.size += len(ids)
        if self.size >= FRAME_BYTES:
            self._frame(b"".join(self.waiting))
            self.waiting, self.size = [], 0

    def _frame(self, plain: bytes) -> None:
        packed = self.compressor.compress(plain)
        self.out.write(packed)
        self.frames.append((len(packed), len(plain), xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF))

    def close(self) -> None:
        if self.waiting:
            self._frame(b"".join(self.waiting))
        self._frame(np.array(self.directory, DIRECTORY).tobytes())
        table = b"".join(struct.pack(ENTRY, *frame) for frame in self.frames)
        self.out.write(struct.pack("<II", TABLE_MAGIC, len(table) + FOOTER_BYTES))
        self.out.write(table + struct.pack(FOOTER, len(self.frames), HAS_CHECKSUMS, SEEKABLE_MAGIC))
        self.out.close()


class TokenFileReader:
    """Reads single documents of a file, unpacking only the frames that hold them."""

    def __init__(self, path: str):
        self.file = open_at(path)
        size = self.file.size()
        self.file.seek(size - FOOTER_BYTES)
        count, flags, magic = struct.unpack(FOOTER, self.file.read(FOOTER_BYTES))
        if magic != SEEKABLE_MAGIC or not flags & HAS_CHECKSUMS:
            raise ValueError(f"{path} has no seek table")
        self.file.seek(size - FOOTER_BYTES - count * ENTRY_BYTES)
        self.table = np.frombuffer(self.file.read(count * ENTRY_BYTES), "<u4").reshape(count, 3)
        self.places = np.cumsum(self.table[:, 0].astype(np.int64)) - self.table[:, 0]
        self.directory = np.frombuffer(self.frame(count - 1), DIRECTORY)

    def frame(self, number: int) -> bytes:
        packed, size, checksum = map(int, self.table[number])
        self.file.seek(int(self.places[number]))
        plain = zstandard.ZstdDecompressor().decompress(self.file.read(packed), max_output_size=size)
        if len(plain) != size or xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {number} is damaged")
        return plain

    def documents(self, wanted: np.ndarray | None = None):
        """(key, ids as bytes) of the documents whose keys are wanted, by default of all."""
        rows = np.arange(len(self.directory)) if wanted is None else np.flatnonzero(np.isin(self.directory["key"], wanted))
        frames, sizes = self.directory["frame"], self.directory["tokens"].astype(np.int64) * 4
        ends = np.cumsum(sizes)
        current, plain, base = -1, b"", 0
        for row in rows:
            if frames[row] != current:
                current = int(frames[row])
                plain = self.frame(current)
                first = int(np.searchsorted(frames, current))
                base = ends[first] - sizes[first]
            yield int(self.directory["key"][row]), plain[ends[row] - sizes[row] - base : ends[row] - base]


def word_encoder(tokenizer_json: str):
    """Encodes parts of words with a tokenizer that drops white space, so that a text's ids are its parts' in a row."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text

    # A word of Latin letters needs no splitting: in small letters and spelt in
    # the characters that stand for its bytes, it goes to the tokenizer's model
    # directly, which takes a third of the time.
    model, split = tokenizer.model, tokenizer.pre_tokenizer.pre_tokenize_str
    letters = [chr(c) for c in range(0x41, 0x250) if LATIN.fullmatch(chr(c).lower())]
    if tokenizer.normalizer.normalize_str(" ".join(letters)) != " ".join(letters).lower() or len(split("".join(letters))) > 1:
        raise ValueError("the tokenizer splits words of plain letters, or tells capitals from small letters")
    spell = {ord(c): split(c)[0][0] for c in letters}

    def spelt(word):
        """The word in the characters that the model knows, or None if it is not of Latin letters only."""
        if word.isascii():
            return word
        return word.translate(spell) if LATIN.fullmatch(word) else None

    def encode_some(parts):
        letters = [part.isalpha() for part in parts]
        small = map(spelt, " ".join(compress(parts, letters)).lower().split(" "))
        words = [next(small) if letter else None for letter in letters]
        others = iter(tokenizer.encode_batch_fast([part for part, word in zip(parts, words) if word is None], add_special_tokens=False))
        return [next(others).ids if word is None else [token.id for token in model.tokenize(word)] for word in words]

    def encode_parts(parts):
        found, counts = [], []
        for low in range(0, len(parts), PARTS_AT_ONCE):
            lists = encode_some(parts[low : low + PARTS_AT_ONCE])
            counts += map(len, lists)
            found.append(np.fromiter(chain.from_iterable(lists), np.uint32))
        return np.concatenate(found), np.array(counts, np.int64)

    return encode_parts


def spaced_parts(texts: pa.Array) -> pa.Array:
    """The texts with a space wherever no token can span: for newlines, and before punctuation that ends a word."""
    return pc.replace_substring_regex(pc.replace_substring(texts, "\n", " "), END_OF_WORD, r"\1 \2\3")


def encode_documents(docs: DataFrame, tokenizer_file: str, end_token: int) -> DataFrame:
    """(id, ids) for rows of (id, text), in their order: each text's ids and the end token, in one binary value."""
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()

    def run(batches):
        table = PieceTable(word_encoder(tokenizer_json))
        for batch in slices(batches, TEXT):
            ids, counts = table.ids_of_words(spaced_parts(batch.column(TEXT)))
            ends = np.cumsum(counts)
            ids = np.insert(ids.astype("<u4"), ends, end_token)
            yield pa.record_batch([batch.column(ID), binary_column(ids, np.append(0, ends + np.arange(1, len(ends) + 1)) * 4)], names=[ID, "ids"])

    return docs.select(ID, TEXT).mapInArrow(run, f"{ID} long, ids binary")


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, end_token: int, id_col: str = "doc_id", text_col: str = "text", files: int | None = None
) -> DataFrame:
    """Writes all documents' ids in id order and returns the manifest: path, part, number, documents, tokens, start, low, high.

    ``files`` is the number of files, by default the number of shuffle
    partitions, and more where they would be too large. ``start`` is the number of tokens in the files before. The
    texts are put in order first and encoded on the way into the files, so
    they are encoded once.
    """
    spark = docs.sparkSession
    rows = identified(docs, id_col, text_col).withColumn(ID, F.col(ID).cast("long"))
    files = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(files, ID, TEXT_KEY).sortWithinPartitions(ID, TEXT_KEY)

    def write(batches):
        writer, number = None, 0

        def finished():
            writer.close()
            keys, tokens = [key for key, _, _ in writer.directory], sum(n for _, _, n in writer.directory)
            row = {"path": writer.path, "number": number, "documents": len(keys), "tokens": tokens, "low": keys[0], "high": keys[-1]}
            return pa.RecordBatch.from_pylist([row])

        for batch in batches:
            for key, ids in zip(batch.column(ID).to_pylist(), batch.column("ids").to_pylist()):
                writer = writer or TokenFileWriter(new_name(folder, ".tokens.zst"))
                writer.add(NO_KEY if key is None else key, ids)
                if writer.tokens >= FILE_TOKENS:
                    yield finished()
                    writer, number = None, number + 1
        if writer:
            yield finished()

    written = encode_documents(ordered, tokenizer_file, end_token).mapInArrow(write, "path string, number long, documents long, tokens long, low long, high long")
    written.withColumn("part", F.spark_partition_id()).write.parquet(f"{folder}/written")
    # One row for each file: the running sum is over the files, not the documents.
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    manifest = spark.read.parquet(f"{folder}/written").withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    manifest.write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


# Stands for a null id in a file's directory.
NO_KEY = -(2**63)


def read_documents(spark: SparkSession, folder: str, wanted: list[int] | None = None) -> DataFrame:
    """(id, start, ids) of the wanted documents, by default of all; ``start`` counts the tokens before.

    Only files whose range holds a wanted id are opened, and only the frames
    that hold one are unpacked.
    """
    manifest = spark.read.parquet(f"{folder}/manifest")
    if wanted is not None:
        manifest = manifest.where(F.exists(F.lit(wanted), lambda w: w.between(F.col("low"), F.col("high"))))
    keys = None if wanted is None else np.array(wanted, np.int64)

    def read(batches):
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                reader = TokenFileReader(path)
                starts = start + np.cumsum(reader.directory["tokens"].astype(np.int64)) - reader.directory["tokens"]
                rows = range(len(starts)) if keys is None else np.flatnonzero(np.isin(reader.directory["key"], keys))
                found, size = [], 0
                for row, (key, ids) in zip(rows, reader.documents(keys)):
                    found.append((None if key == NO_KEY else key, int(starts[row]), ids))
                    size += len(ids)
                    if size >= FRAME_BYTES * 8:
                        yield _batch(found)
                        found, size = [], 0
                yield _batch(found)

    files = manifest.select("path", "start").repartition(max(1, manifest.count()), "path")
    return files.mapInArrow(read, f"{ID} long, start long, ids binary")


def _batch(rows):
    keys, starts, ids = zip(*rows) if rows else ((), (), ())
    return pa.record_batch([pa.array(keys, pa.int64()), pa.array(starts, pa.int64()), pa.array(ids, pa.binary())], names=[ID, "start", "ids"])
