"""Jobs over the text tables, each taking (spark, folder of the tables)."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.chat import read_turns
from changeflow.llm.decontaminate import find_leaks
from changeflow.llm.filter_audit import audit_orders, failed_filters
from changeflow.llm.html_text import extract_text
from changeflow.llm.language_model import score_documents
from changeflow.llm.mixing import measured, plan_mix, with_copies
from changeflow.llm.packing import cut_documents, pack
from changeflow.llm.quality import judge_quality
from changeflow.llm.similar import link_similar
from changeflow.llm.storage import stored
from changeflow.llm.token_store import read_tokens, write_tokens
from changeflow.llm.tokens import tokenizer_file
from changeflow.llm.url_filter import Rule, judge_urls
from changeflow.llm.warc import read_archives, write_archives
from changeflow.session import run_folder

#: Which sites and language sections the corpus may take pages from.
URL_RULES = [
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
]


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge every page's url by URL_RULES."""
    return judge_urls(spark, spark.read.parquet(f"{sf_dir}/pages.parquet"), URL_RULES)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Statistics and verdict of every document."""
    judged = judge_quality(spark, spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return judged.drop("distance")


def chat_digests(formatted: DataFrame) -> DataFrame:
    """Lengths and digests of what formatted conversations give back: all turns,
    and the text that a model would learn from."""
    read = read_turns(formatted)
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document goes in training sequences of 2048 tokens."""
    return pack_documents(spark, spark.read.parquet(f"{sf_dir}/documents.parquet"))


def pack_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Places and digests of the pieces of ``docs``."""
    pieces = cut_documents(docs, tokenizer_file("byte_bpe_50k.json")).withColumn("ids_crc32", F.crc32("ids"))
    return pack(spark, stored(spark, pieces.drop("ids"), "packing-pieces")).drop("copy")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every page as WARC records and list what the archives hold."""
    path = run_folder(spark, "warc")
    write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), path)
    return read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def stored_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every document's token ids to a token store and digest what it gives back."""
    path = run_folder(spark, "tokens")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    write_tokens(spark, docs, path, tokenizer_file("word_bpe_49k.json"))
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return link_similar(spark, spark.read.parquet(f"{sf_dir}/documents.parquet"))


def leaked_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that contain benchmark items, and how much of each."""
    tables = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return find_leaks(spark, *tables)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The visible text of every page."""
    return extract_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language-model scores of every document."""
    return score_documents(spark, spark.read.parquet(f"{sf_dir}/documents.parquet"))


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words the training mix takes of each document: one and a half
    times the corpus, sources in turn weighing 3, 1 and 2, none taken more than twice."""
    weight = F.element_at(F.array(F.lit(3), F.lit(1), F.lit(2)), (F.col("source_rank") % 3 + 1).cast("int"))
    sized = stored(spark, measured(spark.read.parquet(f"{sf_dir}/documents.parquet")), "mix-documents")
    taken = with_copies(sized, plan_mix(spark, sized, weight))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each of five filters removes per language, in every order of them."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "labels"))
    return audit_orders(spark, stored(spark, failed_filters(spark, docs, labels), "audit-counts"))


def trie_digests(nodes: DataFrame, ends: DataFrame) -> DataFrame:
    """Nodes of a prefix trie, each with a digest of the conversations that end there."""
    return nodes.join(id_digests(ends), "sequence", "left").withColumn(
        "ends_sha256", F.coalesce("sha256", F.sha2(F.lit(""), 256))
    ).drop("sequence", "sha256")


def id_digests(ends: DataFrame) -> DataFrame:
    """Per ``sequence`` the SHA-256 of its conv_ids in ascending order, joined by commas.

    Ids are first joined where their range lies, so that the task which digests
    a sequence of very many gets them as a few long texts."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(c.to_pylist() for c in batch.columns), strict=True)
            runs = [(key, [i for _, i in ids]) for key, ids in groupby(rows, key=lambda r: r[0])]
            yield pa.RecordBatch.from_pydict({
                "sequence": pa.array([key for key, _ in runs], pa.binary()), "first": pa.array([ids[0] for _, ids in runs], pa.int64()),
                "ids": [",".join(map(str, ids)) for _, ids in runs],
            })

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, sha = None, None
        for batch in batches:
            done = []
            for sequence, ids in zip(batch["sequence"].to_pylist(), batch["ids"].to_pylist(), strict=True):
                if sequence == key:
                    sha.update(b"," + ids.encode())
                else:
                    if sha:
                        done.append((key, sha.hexdigest()))
                    key, sha = sequence, hashlib.sha256(ids.encode())
            yield _digests(done)
        if sha:
            yield _digests([(key, sha.hexdigest())])

    def _digests(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({
            "sequence": pa.array([k for k, _ in rows], pa.binary()), "sha256": pa.array([x for _, x in rows], pa.string()),
        })

    parts = ends.sparkSession.sparkContext.defaultParallelism
    ranges = ends.repartitionByRange(parts, "sequence", "conv_id").sortWithinPartitions("sequence", "conv_id")
    texts = ranges.mapInArrow(join, "sequence binary, first long, ids string")
    return texts.repartition("sequence").sortWithinPartitions("sequence", "first").mapInArrow(digest, "sequence binary, sha256 string")
