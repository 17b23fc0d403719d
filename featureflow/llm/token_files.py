"""Token ids as length-delimited binary records with an offset index.

A record file is a row of frames, each

    length of the payload        unsigned 64 bit
    masked CRC-32 of the length  unsigned 32 bit
    payload                      doc_id (signed 64 bit), bytes per id (one byte), then the ids
    masked CRC-32 of the payload unsigned 32 bit

all little-endian. Ids take two bytes each where all of a document's fit, else four. A mask turns the checksum by 15 bits and adds a constant, so that data
which itself holds checksums is still checked well. The index, a Parquet table, says in which
file and at which byte each document's frame starts, so sequences can be read in any order.

Files lie in ascending doc_id order, ``part`` by ``part``. Only files named in the index
count: what a lost or repeated task left behind has another name and is never read.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureflow.llm.running import running_total
from featureflow.llm.tokens import encoder, tokenizer_text
from featureflow.session import work_path

TOKENIZER = "byte_bpe_50k.json"
END_ID = 0
#: Neighbouring frames are read together up to this size.
READ_BYTES = 4 << 20
_MASK = 0xA282EAD8


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + _MASK) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    size = len(payload).to_bytes(8, "little")
    return b"".join([size, struct.pack("<I", masked_crc(size)), payload, struct.pack("<I", masked_crc(payload))])


def unframe(data: bytes) -> bytes:
    """The payload of one frame; raises ValueError if a checksum or the length is wrong."""
    size, crc = struct.unpack_from("<QI", data)
    payload = data[12:-4]
    if crc != masked_crc(data[:8]) or size != len(payload):
        raise ValueError("damaged record length")
    if int.from_bytes(data[-4:], "little") != masked_crc(payload):
        raise ValueError("damaged record")
    return payload


def packed(doc_id: int, ids: bytes) -> bytes:
    """The payload for a document's ids, given as unsigned 32-bit integers."""
    wide = np.frombuffer(ids, "<u4")
    width = 2 if wide.max(initial=0) < 1 << 16 else 4
    data = wide.astype("<u2").tobytes() if width == 2 else ids
    return struct.pack("<qB", doc_id, width) + data


def unpacked(payload: bytes) -> tuple[int, bytes]:
    """The document's id and its ids as unsigned 32-bit integers."""
    doc_id, width = struct.unpack_from("<qB", payload)
    data = payload[9:]
    return doc_id, np.frombuffer(data, "<u2").astype("<u4").tobytes() if width == 2 else data


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """Writes every document's ids, each closed by ``end_id``, and returns the index.

    ``docs`` has doc_id and text (null: empty). Rows without a doc_id are left out: nothing
    could name their record. ``folder`` must be new and reachable by all
    executors. The index (part, file, doc_id, offset, bytes, n_tokens) lies in its subfolder
    ``index``.
    """
    end = end_id.to_bytes(4, "little")

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        store, path = fs.FileSystem.from_uri(folder)
        name, part, at = f"records-{uuid.uuid4().hex}", TaskContext.get().partitionId(), 0
        store.create_dir(path, recursive=True)
        with store.open_output_stream(f"{path}/{name}") as file:
            for batch in batches:
                doc_ids, rows = batch.column(0).to_pylist(), []
                ids_of = encode(text.as_py() for text in batch.column(1))
                for doc_id, ids in zip(doc_ids, ids_of, strict=True):
                    data = frame(packed(doc_id, ids + end))
                    file.write(data)
                    rows.append((at, len(data), len(ids) // 4 + 1))
                    at += len(data)
                offsets, sizes, counts = zip(*rows, strict=True) if rows else ((), (), ())
                yield pa.RecordBatch.from_pydict(
                    {
                        "part": pa.array([part] * len(rows), pa.int32()),
                        "file": pa.array([name] * len(rows), pa.string()),
                        "doc_id": batch.column(0),
                        "offset": pa.array(offsets, pa.int64()),
                        "bytes": pa.array(sizes, pa.int64()),
                        "n_tokens": pa.array(counts, pa.int64()),
                    }
                )

    schema = "part int, file string, doc_id long, offset long, bytes long, n_tokens long"
    (
        docs.where("doc_id is not null")
        .select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(written, schema)
        .write.parquet(f"{folder}/index")
    )
    return docs.sparkSession.read.parquet(f"{folder}/index")


def read_token_files(index: DataFrame, folder: str) -> DataFrame:
    """The sequences that the rows of ``index`` name, in the order in which they come.

    Adds to each row ``ids``: little-endian unsigned 32-bit integers, read from the files
    with both checksums verified. Shuffle or filter the index to read in another order.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        name, file = None, None
        for batch in batches:
            rows = batch.select(["file", "offset", "bytes", "doc_id"]).to_pylist()
            done = 0
            while done < len(rows):
                first, until = rows[done], done + 1
                end = first["offset"] + first["bytes"]
                while (
                    until < len(rows)
                    and (rows[until]["file"], rows[until]["offset"]) == (first["file"], end)
                    and end - first["offset"] < READ_BYTES
                ):
                    end += rows[until]["bytes"]
                    until += 1
                if first["file"] != name:
                    name, file = first["file"], store.open_input_file(f"{path}/{first['file']}")
                data, ids = file.read_at(end - first["offset"], first["offset"]), []
                for row in rows[done:until]:
                    at = row["offset"] - first["offset"]
                    doc_id, found = unpacked(unframe(data[at : at + row["bytes"]]))
                    if doc_id != row["doc_id"]:
                        raise ValueError("index and records differ")
                    ids.append(found)
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(done, until - done).columns, pa.array(ids, pa.binary())],
                    names=[*batch.schema.names, "ids"],
                )
                done = until

    schema = ", ".join(f"`{name}` {kind}" for name, kind in index.dtypes)
    return index.mapInArrow(read, f"{schema}, ids binary")


def token_file_digest(spark: SparkSession, tables: str) -> DataFrame:
    """Writes all documents as record files, reads them back and sums up each sequence."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    folder = work_path(spark, "token_files")
    index = write_token_files(docs, folder, tokenizer_text(TOKENIZER))
    found = read_token_files(index, folder).select(
        F.lit(0).alias("all"),
        "part",
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    ).checkpoint()  # the sums below need it twice; the files are read once
    return running_total(found, "all", F.col("part"), ["doc_id"], "n_tokens", "start").select(
        "doc_id", "start", "n_tokens", "ids_crc32"
    )
