"""Token ids as compressed files with short access to single documents.

A store is a folder with three parts:

* ``blobs/``: the documents' ids, in ascending order of doc_id over and within
  the files, each document compressed by itself with zstandard;
* ``index/``: a Parquet table with each document's file, place, number of ids
  and ids before it in its file;
* ``dictionary/``: the zstandard dictionary that all documents share, trained on
  serialized id arrays, and its hash, which every index row repeats.

Tasks write blobs under names of their own, and only the index names the blobs
that count. A task that is lost and run again leaves a file nobody refers to.

Defined cases: a null text is empty and has the end id only; repeated rows are
documents of their own, next to each other; an empty table gives an empty
store; other columns of the input are ignored.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.llm.files import file_at
from changeflow.llm.tokens import encoder, slices

#: The dictionary is trained on this many documents, spread by a hash of their
#: id, and on no more than SAMPLE_BYTES of each.
SAMPLE_DOCS = 2000
SAMPLE_BYTES = 16 << 10
DICTIONARY_BYTES = 64 << 10

_INDEX = "doc_id long, file string, place long, bytes long, n_tokens long, before long, dictionary string"


def _serialized(ids: bytes) -> bytes:
    """Ids byte by byte: all lowest bytes, then all second ones, and so on."""
    return np.frombuffer(ids, dtype=np.uint8).reshape(-1, 4).T.tobytes()


def _restored(data: bytes) -> bytes:
    return np.frombuffer(data, dtype=np.uint8).reshape(4, -1).T.tobytes()


def _ids(texts: list[str | None], tokenizer: str, end: bytes) -> list[bytes]:
    return [x + end for x in encoder(tokenizer).ids([t or "" for t in texts])]


def _train(docs: DataFrame, tokenizer: str, end: bytes) -> DataFrame:
    """One row: the dictionary's hash and content, trained in one task."""

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample = [
            _serialized(x[: SAMPLE_BYTES // 4 * 4])
            for batch in batches
            for x in _ids(batch["text"].to_pylist(), tokenizer, end)
        ]
        try:
            data = zstandard.train_dictionary(DICTIONARY_BYTES, sample).as_bytes()
        except zstandard.ZstdError:  # too few or too short texts to learn from
            data = b""
        yield pa.RecordBatch.from_pydict({"hash": [hashlib.sha256(data).hexdigest()], "data": [data]})

    sample = docs.orderBy(F.xxhash64("doc_id")).limit(SAMPLE_DOCS)
    start = F.substring(F.coalesce("text", F.lit("")), 1, SAMPLE_BYTES).alias("text")
    return sample.select(start).coalesce(1).mapInArrow(train, "hash string, data binary")


def _dictionary(spark: SparkSession, path: str) -> tuple[str, bytes]:
    """The store's dictionary, its hash first; both are empty without documents."""
    row = spark.read.parquet(f"{path}/dictionary").first()
    return (row["hash"], bytes(row["data"])) if row else ("", b"")


def write_tokens(spark: SparkSession, docs: DataFrame, path: str, tokenizer: str, end_id: int = 1) -> None:
    """Encode every whole text of ``docs`` (doc_id, text), append ``end_id``, and
    write the store to the new folder ``path``."""
    end = np.array([end_id], dtype="<u4").tobytes()
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    _train(docs, tokenizer, end).write.parquet(f"{path}/dictionary")
    name, data = _dictionary(spark, path)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(data) if data else None)
        file = f"{path}/blobs/{uuid.uuid4().hex}.ids"
        store, local = file_at(file)
        place = before = 0
        out = None
        for batch in batches:
            texts, doc_ids = batch["text"].to_pylist(), batch["doc_id"].to_pylist()
            for part in slices([len(t or "") for t in texts]):
                rows = []
                for doc, ids in zip(doc_ids[part], _ids(texts[part], tokenizer, end), strict=True):
                    packed = coder.compress(_serialized(ids))
                    if out is None:
                        store.create_dir(local.rpartition("/")[0], recursive=True)
                        out = store.open_output_stream(local, compression=None)
                    out.write(packed)
                    rows.append((doc, file, place, len(packed), len(ids) // 4, before, name))
                    place += len(packed)
                    before += len(ids) // 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in zip(*rows, strict=True)], names=[x.split()[0] for x in _INDEX.split(", ")]
                )
        if out is not None:
            out.close()

    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, _INDEX).write.parquet(f"{path}/index")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Per document: doc_id, ``start`` (ids of all documents before it),
    n_tokens and ``ids`` (little-endian unsigned 32-bit)."""
    name, data = _dictionary(spark, path)
    index = spark.read.parquet(f"{path}/index")
    # One row per file: where it begins in the whole corpus.
    files = index.groupBy("file").agg(F.min("doc_id").alias("first"), F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("first", "file").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("t_start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data) if data else None)
        opened, source = None, None
        for batch in batches:
            cols = {n: batch[n].to_pylist() for n in ("doc_id", "file", "place", "bytes", "n_tokens", "start", "dictionary")}
            for part in slices([4 * n for n in cols["n_tokens"]], 16 << 20):
                found = []
                for file, place, size, own in zip(*(cols[n][part] for n in ("file", "place", "bytes", "dictionary")), strict=True):
                    if own != name:
                        raise ValueError(f"{file} was written with dictionary {own}, the store has {name}")
                    if file != opened:
                        fs_, local = file_at(file)
                        opened, source = file, fs_.open_input_file(local)
                    found.append(_restored(coder.decompress(source.read_at(size, place))))
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(cols[n][part], pa.int64()) for n in ("doc_id", "start", "n_tokens")), pa.array(found, pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

    placed = index.join(starts, "file").withColumn("start", F.col("t_start") + F.col("before"))
    return placed.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def read_document(spark: SparkSession, path: str, doc_id: int) -> np.ndarray:
    """The ids of one document, reading only its own bytes."""
    _, data = _dictionary(spark, path)
    at = spark.read.parquet(f"{path}/index").where(F.col("doc_id") == doc_id).first()
    if at is None:
        raise KeyError(doc_id)
    coder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data) if data else None)
    store, local = file_at(at["file"])
    with store.open_input_file(local) as source:
        return np.frombuffer(_restored(coder.decompress(source.read_at(at["bytes"], at["place"]))), dtype="<u4")
