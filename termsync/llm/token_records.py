"""Write tokenized documents as length-delimited binary records and read them back.

A record file is a sequence of records, each one framed as

    length of the data      8 bytes, little-endian unsigned
    checksum of the length  4 bytes
    data
    checksum of the data    4 bytes

where the data is a byte that is 1 if the document has an id, the id (8 bytes, signed) and
the token ids (2 or 4 bytes each, as the vocabulary needs).  Checksums are CRC-32, masked:
rotated right by 15 bits plus a constant, so that data which holds checksums itself stays
well protected.  Files are ordered: the ids of a file are not below those of the file before.

The offset index is a separate Parquet table with a row per record.  Whoever trains on the
data can shuffle the index and read single records by their offset.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from termsync.llm.text_pieces import PieceEncoder
from termsync.llm.words import slices
from termsync.sources.workspace import new_work_dir

INDEX_SCHEMA = "doc_id long, part int, path string, offset long, length long, n_tokens long"
#: A byte that tells whether there is an id, and the id.
KEY = "<?q"
KEY_BYTES = 9


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(data: bytes) -> bytes:
    length = struct.pack("<Q", len(data))
    return b"".join(
        [length, masked_checksum(length).to_bytes(4, "little"), data, masked_checksum(data).to_bytes(4, "little")]
    )


def read_record(file: BinaryIO) -> bytes | None:
    """The data of the record at the file's position, or None at its end.  Raises
    ValueError if the record is damaged."""
    head = file.read(12)
    if not head:
        return None
    if len(head) < 12 or masked_checksum(head[:8]) != int.from_bytes(head[8:], "little"):
        raise ValueError("damaged record length")
    length = int.from_bytes(head[:8], "little")
    body = file.read(length + 4)
    if len(body) < length + 4 or masked_checksum(body[:length]) != int.from_bytes(body[length:], "little"):
        raise ValueError("damaged record data")
    return body[:length]


_encoders: dict[str, PieceEncoder] = {}


def _library_encoder(specification: str) -> PieceEncoder:
    """Encoder of this worker process that asks the tokenizers library for new pieces."""
    if specification not in _encoders:
        tokenizer = Tokenizer.from_str(specification)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def encode_singly(pieces: list[str]) -> list[bytes]:
            encodings = tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
            return [np.array(encoding.ids, "<u4").tobytes() for encoding in encodings]

        def encode_pieces(pieces: list[str]) -> list[bytes]:
            # plain words are one word to the tokenizer too, so many go into one text
            plain = [piece for piece in pieces if piece.isascii() and piece.isalpha()]
            known = {}
            for begin in range(0, len(plain), 1000):
                words = plain[begin : begin + 1000]
                encoding = tokenizer.encode(" ".join(words), add_special_tokens=False)
                counts = np.bincount(encoding.word_ids)
                if len(counts) == len(words):
                    ids, ends = np.array(encoding.ids, "<u4").tobytes(), (4 * np.cumsum(counts)).tolist()
                    known.update(zip(words, [ids[a:b] for a, b in zip([0, *ends], ends)]))
            others = [piece for piece in pieces if piece not in known]
            known.update(zip(others, encode_singly(others)))
            return [known[piece] for piece in pieces]

        _encoders.clear()
        _encoders[specification] = PieceEncoder(encode_pieces, [token.content for token in tokenizer.get_added_tokens_decoder().values()])
    return _encoders[specification]


def _token_type(tokenizer_path: str) -> str:
    return "<u2" if Tokenizer.from_file(tokenizer_path).get_vocab_size() <= 1 << 16 else "<u4"


def write_token_records(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    files: int | None = None,
) -> DataFrame:
    """Tokenize every text with the tokenizers library, append ``end_id``, and write the
    records in ascending id order to ``files`` files in ``folder`` (default: the number of
    shuffle partitions).  Returns the offset index, which is written to ``folder/index``.

    The tokenizer must drop white space.  A NULL or empty text is a record of ``end_id``
    alone.  Rows without an id come first; rows that repeat an id are all written, and may
    be spread over several files.  An empty table gives an empty index.

    Each attempt of a task writes a file of its own, and only the attempt whose index rows
    Spark commits is part of the result, so lost executors do no harm.
    """
    spark = docs.sparkSession
    files = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    with open(tokenizer_path, encoding="utf-8") as file:
        specification = spark.sparkContext.broadcast(file.read())
    kind = _token_type(tokenizer_path)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _library_encoder(specification.value)
        part = TaskContext.get().partitionId()
        store, root = fs.FileSystem.from_uri(folder)
        path, out, offset = f"part-{part:06d}-{uuid.uuid4().hex}.records", None, 0
        end = end_id.to_bytes(4, "little")
        for batch in slices(batches, "text"):
            if out is None:
                store.create_dir(root, recursive=True)
                out = store.open_output_stream(f"{root}/{path}")
            ids, offsets, lengths, counts = batch.column("id").to_pylist(), [], [], []
            for key, encoded in zip(ids, encoder.encode(batch.column("text").to_pylist())):
                tokens = np.frombuffer(encoded + end, "<u4")
                record = frame(struct.pack(KEY, key is not None, key or 0) + tokens.astype(kind).tobytes())
                out.write(record)
                offsets.append(offset)
                lengths.append(len(record))
                counts.append(len(tokens))
                offset += len(record)
            n = len(ids)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(ids, pa.int64()),
                    pa.array([part] * n, pa.int32()),
                    pa.array([path] * n, pa.string()),
                    *(pa.array(x, pa.int64()) for x in (offsets, lengths, counts)),
                ],
                ["doc_id", "part", "path", "offset", "length", "n_tokens"],
            )
        if out is not None:
            out.close()

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    # the hash spreads rows that repeat one id over several files
    spread = F.xxhash64("text")
    ordered = rows.repartitionByRange(files, "id", spread).sortWithinPartitions("id", spread)
    ordered.mapInArrow(write, INDEX_SCHEMA).write.parquet(f"{folder}/index")
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def read_token_records(spark: SparkSession, folder: str, tokenizer_path: str) -> DataFrame:
    """Read all files of ``folder`` in full, checking every record: ``doc_id``, ``start``
    (how many token ids come before the record in all files), ``n_tokens``, and ``ids`` as
    little-endian unsigned 32-bit integers in one binary value."""
    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")
    # one row per file: as many as the writer had partitions
    totals = index.groupBy("part", "path").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect()
    starts = np.cumsum([0] + [row["n"] for row in totals]).tolist()
    kind = np.dtype(_token_type(tokenizer_path))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                with store.open_input_stream(f"{root}/{path}", buffer_size=1 << 20) as file:
                    rows, size = [], 0
                    while (data := read_record(file)) is not None:
                        has_id, key = struct.unpack_from(KEY, data)
                        tokens = np.frombuffer(data, kind, offset=KEY_BYTES).astype("<u4")
                        rows.append((key if has_id else None, start, len(tokens), tokens.tobytes()))
                        start += len(tokens)
                        size += 4 * len(tokens)
                        if size > 1 << 22:
                            yield _records(rows)
                            rows, size = [], 0
                    yield _records(rows)

    paths = spark.createDataFrame(
        [(row["path"], start) for row, start in zip(totals, starts)], "path string, start long"
    )
    return paths.repartition(max(1, len(totals))).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids binary"
    )


def _records(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    columns = list(zip(*rows)) or [[]] * 4
    return pa.RecordBatch.from_arrays(
        [pa.array(values, kind) for values, kind in zip(columns, kinds)], ["doc_id", "start", "n_tokens", "ids"]
    )


def new_records_folder(spark: SparkSession) -> str:
    """A fresh folder for record files below the session's shared folder."""
    return new_work_dir(spark, "token_records")
