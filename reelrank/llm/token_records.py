"""Token ids of documents as length-delimited binary records with an offset index.

A shard is two files.  ``<name>.records`` holds one frame a document, in ascending doc_id::

    length of the payload   unsigned 64-bit
    masked crc32 of those eight bytes, unsigned 32-bit
    payload                 token ids, each of the shard's ``width`` bytes
    masked crc32 of the payload, unsigned 32-bit

``<name>.index`` holds one fixed-size entry a record: doc_id, the frame's offset, and the
number of ids.  All numbers are little-endian.  A mask keeps checksums of data that holds
checksums well behaved.  With the index any record is one read away, so records can be
visited in any order.

A task writes its shard under a name of its own and reports it in the manifest, which
Spark commits; files of tasks that failed or ran twice are in no manifest.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reelrank.llm.storage import documents, stored
from reelrank.llm.token_cache import default_tokenizer, token_cache
from reelrank.session import work_path

HEAD, CHECK = struct.Struct("<Q"), struct.Struct("<I")
ENTRY = np.dtype([("doc_id", "<i8"), ("offset", "<i8"), ("n_tokens", "<i8")])
MANIFEST = pa.schema([("shard", pa.string()), ("width", pa.int32()), ("first_doc_id", pa.int64()),
                      ("n_documents", pa.int64()), ("n_tokens", pa.int64())])
#: Bytes of a frame besides its payload.
AROUND = HEAD.size + 2 * CHECK.size
NO_ID = np.iinfo(np.int64).min


def masked(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    head = HEAD.pack(len(payload))
    return b"".join([head, CHECK.pack(masked(head)), payload, CHECK.pack(masked(payload))])


def unframe(data: bytes) -> bytes:
    """The payload of one frame; raises ValueError if a length or checksum is wrong."""
    head, payload = data[: HEAD.size], data[HEAD.size + CHECK.size : -CHECK.size]
    if HEAD.unpack(head)[0] != len(payload) or CHECK.unpack(data[HEAD.size :][: CHECK.size])[0] != masked(head) \
            or CHECK.unpack(data[-CHECK.size :])[0] != masked(payload):
        raise ValueError("damaged record")
    return payload


def _store(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path within it; Spark writes local paths as file:/x."""
    return fs.FileSystem.from_uri(path.removeprefix("file:") if path.startswith("file:/") else path)


@lru_cache(maxsize=8)
def _opened(path: str):
    store, name = _store(path)
    return store.open_input_file(name)


def write_records(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0) -> DataFrame:
    """Encode each whole text, append ``end_id`` and write the records; returns the manifest.

    A null text counts as empty and gives the end id alone.  Rows without doc_id come
    first; repeated rows give repeated records.  No rows give no shards.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, name, entries, at = token_cache(tokenizer), f"{folder}/{uuid.uuid4().hex}", [], 0
        width = 2 if max(cache.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        end, out = end_id.to_bytes(width, "little"), None
        store, path = _store(folder)
        for batch in batches:
            if out is None:
                store.create_dir(path)
                out = store.open_output_stream(f"{path}/{name.rpartition('/')[2]}.records")
            for doc_id, ids in zip(batch["doc_id"].fill_null(NO_ID).to_pylist(), cache.encode(text.as_py() for text in batch["text"])):
                ids = ids.astype(f"<u{width}").tobytes() + end
                entries.append((doc_id, at, len(ids) // width))
                at += out.write(frame(ids))
        if out is not None:
            out.close()
            index = np.array(entries, dtype=ENTRY)
            with store.open_output_stream(f"{path}/{name.rpartition('/')[2]}.index") as listed:
                listed.write(index.tobytes())
            yield pa.RecordBatch.from_pylist([{
                "shard": name, "width": width, "first_doc_id": index["doc_id"][0].item(), "n_documents": len(index),
                "n_tokens": index["n_tokens"].sum().item()}], MANIFEST)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(write, from_arrow_schema(MANIFEST)), "record-manifest")


def record_index(manifest: DataFrame) -> DataFrame:
    """(shard, width, doc_id, offset, n_tokens, start): where each record lies.

    ``start`` counts the ids of all documents before it in doc_id order.
    """

    def entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch.itertuples():
                store, path = _store(f"{shard.shard}.index")
                with store.open_input_stream(path) as listed:
                    index = np.frombuffer(listed.read(), dtype=ENTRY)
                rows = pd.DataFrame({name: index[name] for name in ENTRY.names})
                rows["doc_id"] = rows.doc_id.astype("Int64").mask(rows.doc_id == NO_ID)
                yield rows.assign(shard=shard.shard, width=shard.width,
                                  start=shard.before + rows.n_tokens.cumsum() - rows.n_tokens)

    earlier = Window.orderBy("first_doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = manifest.withColumn("before", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))
    return placed.repartition(max(1, manifest.count())).mapInPandas(
        entries, "shard string, width int, doc_id bigint, offset bigint, n_tokens bigint, start bigint")


def read_records(index: DataFrame) -> DataFrame:
    """(doc_id, start, tokens): the records that ``index`` lists, in its order, checksums verified.

    ``tokens`` are unsigned 32-bit integers as bytes.  Any part or order of the index will
    do: ``read_records(record_index(manifest).orderBy(F.rand(1)))`` is a shuffled pass.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1_000):
                rows = batch.iloc[at : at + 1_000]
                frames = (_opened(f"{r.shard}.records").read_at(AROUND + r.width * r.n_tokens, r.offset)
                          for r in rows.itertuples())
                ids = [np.frombuffer(unframe(data), dtype=f"<u{width}").astype("<u4").tobytes()
                       for data, width in zip(frames, rows.width)]
                yield pd.DataFrame({"doc_id": rows.doc_id, "start": rows.start, "tokens": ids})

    return index.mapInPandas(read, "doc_id bigint, start bigint, tokens binary")


def token_summary(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write records of ``docs`` to the shared work folder and describe what is read back.

    (doc_id, start, n_tokens, ids_crc32) a document, the end id 0 included.
    """
    folder = work_path(docs.sparkSession, "token-records")
    manifest = write_records(docs, folder, tokenizer or default_tokenizer())
    return read_records(record_index(manifest)).select(
        "doc_id", "start", (F.octet_length("tokens") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("tokens").alias("ids_crc32"))


def document_token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Token records of all documents, described as read back from their files."""
    return token_summary(documents(spark, folder))
