"""Token ids in seekable files of independent zstandard frames.

A file holds, in ascending document order:

* data frames, each with whole documents: their count (u32), ids (i64 each),
  lengths in tokens (u32 each), then all their token ids (u32 each);
* a skippable frame with, per data frame, its first document id (i64) and
  its number of tokens (u64);
* the seek table of the zstandard seekable format: compressed size,
  uncompressed size and a checksum per frame, then the number of frames.

Numbers are little-endian. Any zstandard tool can decompress the file; a reader
that wants some documents finds their frames in the two tables at the end.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterable, Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

INDEX_MAGIC, SEEK_MAGIC, FOOTER_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
ENTRY, FOOTER = "<III", "<IBI"
HAS_CHECKSUMS = 0x80
FRAME_TOKENS = 1 << 16
FILE_BYTES = 8 << 20
#: Longer and later words are rare and are encoded anew each time.
KEPT_WORD_LETTERS, KEPT_WORDS = 40, 150_000


class WordEncoder:
    """Encodes texts word by word, remembering the ids of words already seen.

    For lower-casing tokenizers that cut letters from punctuation, whose tokens
    never span ASCII white space and mark the end of a word: a text's ids are then
    its words' ids in a row.
    """

    #: Closing punctuation, told apart from an ASCII letter or digit before it.
    CLOSING = r"([a-z0-9])([!-&(-/:-@\[-`{-~]+)([\x20\x09-\x0D]|$)"

    def __init__(self, path: str):
        # Spark runs a task per core already; the library's threads would only hold memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.whole = Tokenizer.from_file(path)
        vocabulary = self.whole.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[number for token, number in vocabulary.items() if token.endswith("</w>")]] = True
        #: The same model for many words at once, if normalisation and splitting leave them alone.
        self.ascii, self.letters = Tokenizer(self.whole.model), Tokenizer(self.whole.model)
        self.ascii.pre_tokenizer = WhitespaceSplit()
        self.letters.pre_tokenizer = Sequence(
            [WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        self.known: dict[str, bytes] = {"": b""}

    def new_ids(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        plain = [x for x in words if x.isalpha() and x == x.lower() and is_normalized("NFC", x)]
        for tokenizer, is_ascii in ((self.ascii, True), (self.letters, False)):
            own = [x for x in plain if x.isascii() is is_ascii]
            parts = [own[i:i + 200] for i in range(0, len(own), 200)]
            for part, found in zip(parts, tokenizer.encode_batch_fast([" ".join(x) for x in parts],
                                                                      add_special_tokens=False)):
                ids = np.array(found.ids, "<u4")
                ends = np.flatnonzero(self.ends[ids]) + 1
                if len(ends) != len(part):
                    raise ValueError("the tokenizer does not mark the end of each word")
                packed, ends = ids.tobytes(), (4 * ends).tolist()
                yield from zip(part, [packed[a:b] for a, b in zip([0, *ends], ends)])
        other = list(set(words).difference(plain))
        for word, found in zip(other, self.whole.encode_batch_fast(other, add_special_tokens=False)):
            yield word, np.array(found.ids, "<u4").tobytes()

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text as packed 32-bit integers; NULL is an empty text."""
        texts = pc.fill_null(texts, "")
        lower = pc.replace_substring_regex(pc.ascii_lower(texts), self.CLOSING, r"\1 \2\3")
        # A special token is matched as written.
        split = pc.ascii_split_whitespace(pc.if_else(pc.match_substring(texts, "<|"), texts, lower))
        coded = split.flatten().dictionary_encode()
        words, places = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy()
        new = dict(self.new_ids([word for word in words if word not in self.known]))
        ids = [self.known[word] if word in self.known else new[word] for word in words]
        # Frequent words turn up early, so what comes after the limit is rare.
        self.known.update((word, new[word]) for word in list(new)[:max(0, KEPT_WORDS - len(self.known))]
                          if len(word) <= KEPT_WORD_LETTERS)
        lengths = np.array([len(x) // 4 for x in ids], np.int64)
        table = pa.LargeListArray.from_arrays(np.concatenate([[0], np.cumsum(lengths)]),
                                              np.frombuffer(b"".join(ids), "<u4"))
        flat = table.take(coded.indices).flatten().to_numpy()
        ends = np.concatenate([[0], np.cumsum(lengths[places])])[split.offsets.to_numpy() - split.offsets[0].as_py()]
        return [flat[a:b].tobytes() for a, b in zip(ends, ends[1:])]


class FileBuilder:
    """Collects documents into frames and frames into one file's bytes."""

    def __init__(self) -> None:
        self.compressor = zstandard.ZstdCompressor(level=3, write_checksum=True)
        self.frames, self.entries, self.index, self.size = [], [], [], 0
        self.docs: list[tuple[int, bytes]] = []
        self.waiting = 0

    def add(self, doc_id: int, ids: bytes) -> None:
        self.docs.append((doc_id, ids))
        self.waiting += len(ids) // 4
        if self.waiting >= FRAME_TOKENS:
            self.close_frame()

    def close_frame(self) -> None:
        if not self.docs:
            return
        names, ids = zip(*self.docs)
        payload = b"".join([struct.pack("<I", len(names)), np.array(names, "<i8").tobytes(),
                            np.array([len(x) // 4 for x in ids], "<u4").tobytes(), *ids])
        frame = self.compressor.compress(payload)
        self.frames.append(frame)
        self.entries.append((len(frame), len(payload), xxhash.xxh64_intdigest(payload) & 0xFFFFFFFF))
        self.index.append((names[0], self.waiting))
        self.size += len(frame)
        self.docs, self.waiting = [], 0

    def close(self) -> bytes:
        self.close_frame()
        body = b"".join(struct.pack("<qQ", *x) for x in self.index)
        index = struct.pack("<II", INDEX_MAGIC, len(body)) + body
        entries = [*self.entries, (len(index), 0, xxhash.xxh64_intdigest(b"") & 0xFFFFFFFF)]
        table = b"".join(struct.pack(ENTRY, *x) for x in entries)
        table += struct.pack(FOOTER, len(entries), HAS_CHECKSUMS, FOOTER_MAGIC)
        return b"".join([*self.frames, index, struct.pack("<II", SEEK_MAGIC, len(table)), table])


def read_tables(content: bytes) -> tuple[list[tuple[int, int, int]], list[tuple[int, int]]]:
    """A file's seek entries of data frames, and each one's first document id and tokens."""
    tail = struct.calcsize(FOOTER)
    count, flags, magic = struct.unpack(FOOTER, content[-tail:])
    if magic != FOOTER_MAGIC or flags != HAS_CHECKSUMS:
        raise ValueError("not a token file: the seek table is missing")
    table = content[-tail - count * struct.calcsize(ENTRY):-tail]
    entries = list(struct.iter_unpack(ENTRY, table))
    end = len(content) - len(table) - tail - 8
    return entries[:-1], list(struct.iter_unpack("<qQ", content[end - entries[-1][0] + 8:end]))


def read_documents(content: bytes, wanted: Iterable[int] | None = None) -> Iterator[tuple[int, int, np.ndarray]]:
    """``(doc_id, tokens before it in the file, token ids)`` of the wanted documents, or all.

    Only frames that can hold a wanted document are decompressed, and their
    checksums are verified.
    """
    entries, index = read_tables(content)
    firsts = np.array([first for first, _ in index], np.int64)
    wanted = None if wanted is None else set(wanted)
    # A repeated id may run on from one frame into the next.
    frames = None if wanted is None else {
        frame for x in wanted for frame in range(max(0, int(np.searchsorted(firsts, x, "left")) - 1),
                                                 int(np.searchsorted(firsts, x, "right")))}
    at = before = 0
    for frame, ((packed, size, checksum), (_, tokens)) in enumerate(zip(entries, index)):
        if frames is None or frame in frames:
            payload = zstandard.ZstdDecompressor().decompress(content[at:at + packed], max_output_size=size)
            if xxhash.xxh64_intdigest(payload) & 0xFFFFFFFF != checksum:
                raise ValueError(f"frame {frame} is damaged: its checksum differs")
            count = struct.unpack_from("<I", payload)[0]
            names = np.frombuffer(payload, "<i8", count, 4)
            lengths = np.frombuffer(payload, "<u4", count, 4 + 8 * count).astype(np.int64)
            ids = np.frombuffer(payload, "<u4", -1, 4 + 12 * count)
            ends = np.cumsum(lengths)
            for name, length, end in zip(names.tolist(), lengths.tolist(), ends.tolist()):
                if wanted is None or name in wanted:
                    yield name, before + end - length, ids[end - length:end]
        at += packed
        before += tokens


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text and write token files to the new folder ``path``.

    ``vocabulary`` is a tokenizer file that every executor can open; its tokens
    must not span white space. ``end_id`` closes each document, so an empty or
    NULL text has that one token. Documents are dealt out in id ranges, so files
    hold disjoint ranges in ascending order; repeated ids stay side by side, and
    no documents give no data files.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end, file = WordEncoder(vocabulary), struct.pack("<I", end_id), FileBuilder()
        done = lambda: pa.RecordBatch.from_arrays([pa.array([file.close()[:-4]], pa.binary())], ["value"])
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                for name, ids in zip(part.column(0).to_pylist(), encoder.encode(part.column(1))):
                    file.add(name, ids + end)
                    if file.size >= FILE_BYTES:
                        yield done()
                        file = FileBuilder()
        if file.frames or file.docs:
            yield done()

    texts = (docs.select(F.col(id_col).cast("long").alias("doc_id"),
                         F.col(text_col).alias("text"))
             .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    # Spark's text writer puts a row's bytes as they are and a separator after each row. With one
    # row to a file, the separator is the file's last four bytes, the seek table's closing number.
    (texts.mapInArrow(encoded, "value binary").select(F.col("value").cast("string"))
     .write.option("maxRecordsPerFile", 1).option("encoding", "ISO-8859-1")
     .option("lineSep", struct.pack("<I", FOOTER_MAGIC).decode("latin-1")).text(path))


def token_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read token files back: ``(doc_id, start, n_tokens, ids_crc32)`` per document.

    ``start`` counts the tokens of all documents before it in all files;
    ``ids_crc32`` is the CRC-32 of its ids as little-endian 32-bit integers.
    """

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                index = read_tables(content.as_py())[1]
                yield pa.RecordBatch.from_pydict(
                    {"path": [name], "first_id": [index[0][0]], "tokens": [sum(n for _, n in index)]})

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows = [(doc, at, len(ids), zlib.crc32(ids.tobytes()))
                        for doc, at, ids in read_documents(content.as_py())]
                columns = [pa.array(x, pa.int64()) for x in zip(*rows)]
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(rows)), *columns],
                                                 ["path", "doc_id", "at", "n_tokens", "ids_crc32"])

    files = spark.read.format("binaryFile").load(path).where("length > 0").select("path", "content")
    # One row a file. Ranges are disjoint; a repeated id that fills several files ties, and the path decides.
    order = Window.orderBy("first_id", "path").rowsBetween(Window.unboundedPreceding, -1)
    before = (files.mapInArrow(totals, "path string, first_id long, tokens long")
              .select("path", F.coalesce(F.sum("tokens").over(order), F.lit(0)).alias("before")))
    docs = files.mapInArrow(decoded, "path string, doc_id long, at long, n_tokens long, ids_crc32 long")
    return docs.join(before, "path").select("doc_id", (F.col("before") + F.col("at")).alias("start"),
                                            "n_tokens", "ids_crc32")
