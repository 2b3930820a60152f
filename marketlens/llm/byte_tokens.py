"""Byte-level BPE ids of whole texts and back, encoding content that texts share once."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType
from tokenizers import Tokenizer

#: A chunk ends where a hash of the last 16 bytes has its first 8 bits clear: about every 256 bytes.
HASH_STEPS, CHUNK_BITS = (1, 2, 4, 8), 8
GEAR = np.random.default_rng(7).integers(0, 1 << 32, 256, np.uint32)
#: Bytes of text that are encoded together, and the words whose ids a worker remembers.
GROUP_BYTES, KEPT_WORDS, KEPT_WORD_BYTES = 4 << 20, 1_000_000, 40
#: New words go to the tokenizer in texts of about so many bytes, a few texts at once.
PIECE_BYTES, PIECES_AT_ONCE = 4096, 64


def chunk_cuts(data: np.ndarray) -> np.ndarray:
    """Content-defined places: they depend on the bytes just before them only."""
    rolling = GEAR[data]
    for step in HASH_STEPS:
        rolling[step:] = rolling[step:] + (rolling[:-step] << step)
    return np.flatnonzero(rolling >> (32 - CHUNK_BITS) == 0)


def sure_bounds(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Places that no token spans, whatever stands around them, and the ends of the given parts.

    Byte-level BPE splits texts so that white space only ever starts a token's word.
    So a space, tab or line break after a letter or other visible character is one.
    After characters of three bytes or more, which may be spaces too, none is assumed.
    """
    space = (data == 32) | ((data >= 9) & (data <= 13) & (data != 11) & (data != 12))
    visible = (data > 32) & (data < 127)
    visible[1:] |= (data[1:] >= 128) & (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
    bounds = np.zeros(len(data) + 1, bool)
    bounds[1:-1] = space[1:] & visible[:-1]
    bounds[ends] = True
    return np.flatnonzero(bounds)


def binary(data: pa.Buffer, bounds: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int32)), data])


def joined(values: pa.Array) -> tuple[pa.Buffer, np.ndarray]:
    """The bytes of all values in a row, and where each begins and the last ends."""
    packed = pa.concat_arrays([pa.array([], pa.binary()), values])
    bounds = np.frombuffer(packed.buffers()[1], np.int32, len(packed) + 1, 4 * packed.offset).astype(np.int64)
    data = packed.buffers()[2] or pa.py_buffer(b"")
    return data.slice(int(bounds[0]), int(bounds[-1] - bounds[0])), bounds - bounds[0]


class ByteEncoder:
    """Encodes groups of texts to exactly the ids that the tokenizer gives each whole text.

    Texts are cut into chunks by a rolling hash, so texts that share a passage share
    its chunks. Equal chunks are encoded once. A cut can fall inside a word, so the
    join of two chunks is repaired: from the last sure bound before the cut to the
    first one after it, the text is encoded anew. However far apart these are, what
    lies beyond them is encoded as in the whole text, so both sides agree exactly.
    """

    def __init__(self, path: str):
        # Spark runs a task per core already; the library's threads would only hold memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.token_sizes = pc.binary_length(token_bytes(self.tokenizer)).to_numpy()
        self.known, self.known_ids, self.known_counts = pa.array([], pa.binary()), np.zeros(0, "<u4"), np.zeros(0, np.int64)

    def ids_of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the texts in a row, and how many each text has."""
        flat, counts = [np.zeros(0, "<u4")], []
        # What the tokenizer returns takes far more memory than the ids, so it is asked for little at once.
        for start in range(0, len(texts), PIECES_AT_ONCE):
            part = [text.decode() for text in texts.slice(start, PIECES_AT_ONCE).to_pylist()]
            found = [np.array(x.ids, "<u4") for x in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)]
            flat += found
            counts += map(len, found)
        return np.concatenate(flat), np.array(counts, np.int64)

    def new_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words in a row, and how many each has.

        Words between which no token can span are encoded as one text, since a call for
        each costs more than its ids. The tokens' sizes then tell where each word ends.
        """
        data, bounds = joined(words)
        apart = ~np.isin(bounds, sure_bounds(np.frombuffer(data, np.uint8), bounds[:0]), assume_unique=True)
        apart[1:] |= np.diff(bounds // PIECE_BYTES) > 0
        flat, _ = self.ids_of(binary(data, bounds[apart]))
        ends = np.concatenate([[0], np.cumsum(self.token_sizes[flat], dtype=np.int64)])
        at = np.searchsorted(ends, bounds)
        if np.array_equal(ends.take(at, mode="clip"), bounds):
            return flat, np.diff(at)
        return self.ids_of(words)  # the vocabulary lacks some bytes, so sizes tell nothing

    def word_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of distinct words in a row, and how many each has."""
        places = pc.index_in(words, value_set=self.known)
        is_new = places.is_null()
        new = words.filter(is_new)
        ids, counts = self.new_ids(new)
        places = places.fill_null(0).to_numpy().astype(np.int64)
        places[is_new.to_numpy(zero_copy_only=False)] = len(self.known) + np.arange(len(new))
        all_ids, all_counts = np.concatenate([self.known_ids, ids]), np.concatenate([self.known_counts, counts])
        # Frequent words turn up early, so what comes after the limit is rare.
        short = np.flatnonzero(pc.binary_length(new).to_numpy() <= KEPT_WORD_BYTES)[:KEPT_WORDS - len(self.known)]
        if len(short):
            self.known_ids = np.concatenate([self.known_ids, picked(ids, counts, short)[0]])
            self.known_counts = np.concatenate([self.known_counts, counts[short]])
            self.known = pa.concat_arrays([self.known, new.take(pa.array(short))])
        return picked(all_ids, all_counts, places)[0], all_counts[places]

    def distinct_ids(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of distinct chunks in a row, and where each chunk's begin."""
        data, bounds = joined(chunks)
        words_at = sure_bounds(np.frombuffer(data, np.uint8), bounds)
        coded = binary(data, words_at).dictionary_encode()
        flat, ends = picked(*self.word_ids(coded.dictionary), coded.indices.to_numpy())
        return flat, ends[np.searchsorted(words_at, bounds)]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text as packed little-endian 32-bit integers; NULL is an empty text."""
        data, bounds = joined(texts.fill_null(b""))
        raw = np.frombuffer(data, np.uint8)
        if not len(raw):
            return [b""] * len(texts)
        sure = sure_bounds(raw, bounds)
        joins = np.searchsorted(sure, chunk_cuts(raw), "right") - 1
        starts = np.zeros(len(raw) + 1, bool)
        starts[np.concatenate([bounds, sure[joins], sure[joins + 1]])] = True
        starts = np.flatnonzero(starts)
        coded = binary(data, starts).dictionary_encode()
        flat, ends = self.distinct_ids(coded.dictionary)
        flat, ends = picked(flat, np.diff(ends), coded.indices.to_numpy())
        ends = ends[np.searchsorted(starts, bounds)]
        return [flat[a:b].tobytes() for a, b in zip(ends, ends[1:])]


@lru_cache(maxsize=1)
def worker_encoder(path: str) -> ByteEncoder:
    """The encoder that the tasks of one Python worker share, with the words it has learnt so far."""
    return ByteEncoder(path)


def picked(flat: np.ndarray, lengths: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``flat`` with these lengths, taken in the order of ``places``, and where each begins."""
    runs = pa.LargeListArray.from_arrays(np.concatenate([[0], np.cumsum(lengths)]), flat)
    return runs.take(pa.array(places)).flatten().to_numpy(), np.concatenate([[0], np.cumsum(lengths[places])])


def groups(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """The rows in tables of about GROUP_BYTES of text, so that memory stays bounded."""
    waiting, size = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            part = batch.slice(start, 256)
            waiting.append(part)
            size += part.column(column).nbytes
            if size >= GROUP_BYTES:
                yield pa.Table.from_batches(waiting)
                waiting, size = [], 0
    if waiting:
        yield pa.Table.from_batches(waiting)


def encode_texts(docs: DataFrame, vocabulary: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` in place of the text: its ids as packed little-endian 32-bit integers.

    ``vocabulary`` is the file of a byte-level BPE tokenizer that every executor can
    open. Its special tokens count wherever a text spells them out, and none are
    added. NULL and empty texts have no ids. A column named ``token_ids`` is
    replaced; repeated rows stay repeated; no rows give no rows.
    """
    rows = docs.select(*[c for c in docs.columns if c not in (text_col, "token_ids")],
                       F.col(text_col).cast("binary").alias("token_ids"))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(vocabulary)
        for group in groups(batches, "token_ids"):
            ids = pa.array(encoder.encode(group.column("token_ids").combine_chunks()), pa.binary())
            yield from group.set_column(group.num_columns - 1, "token_ids", ids).to_batches(max_chunksize=1000)

    return rows.mapInArrow(encoded, StructType([*rows.schema.fields[:-1], StructField("token_ids", BinaryType())]))


def token_bytes(tokenizer: Tokenizer) -> pa.Array:
    """The bytes that each token id stands for.

    Byte-level vocabularies write visible Latin-1 characters as themselves and the
    other bytes, in order, as the characters from 256 on.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [x for x in range(256) if x not in visible]
    byte_of = {chr(x): x for x in visible} | {chr(256 + i): x for i, x in enumerate(hidden)}
    vocabulary = tokenizer.get_vocab(with_added_tokens=True)
    found = [b""] * (max(vocabulary.values()) + 1)
    for token, number in vocabulary.items():
        found[number] = bytes(byte_of[x] for x in token) if all(x in byte_of for x in token) else token.encode()
    return pa.array(found, pa.binary())


def decode_ids(rows: DataFrame, vocabulary: str, ids_col: str = "token_ids", text_col: str = "text") -> DataFrame:
    """``rows`` with the text that packed ids stand for in place of them.

    Special tokens are spelled out. Bytes that are no valid UTF-8 become replacement
    characters. NULL ids give an empty text; ids outside the vocabulary stop the job.
    """
    rows = rows.select(*[c for c in rows.columns if c not in (ids_col, text_col)], F.col(ids_col).alias(text_col))
    # The table is small, so tasks get it from here and need no tokenizer of their own.
    table = token_bytes(Tokenizer.from_file(vocabulary))

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = joined(batch.column(text_col).fill_null(b""))
            content, ends = joined(table.take(pa.array(np.frombuffer(data, "<u4"))))
            texts = [x.as_py().decode(errors="replace") for x in binary(content, ends[bounds // 4])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], batch.schema.names)

    return rows.mapInArrow(decoded, StructType([*rows.schema.fields[:-1], StructField(text_col, StringType())]))
