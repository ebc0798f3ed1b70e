"""Corpus jobs over a folder of Parquet tables; each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os
from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdmark.llm import bpe, chat, exact_dedup, language_model, line_dedup, packing, quality, search, secret_scan, sharding, simhash, toxicity
from holdmark.llm.text import whole_text

SHARDS = 24


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def vocabulary() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_dedup.exact_duplicates(documents(spark, folder))


def shards_by_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes, equal texts together."""
    placed = sharding.shard_by_bytes(documents(spark, folder), SHARDS)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def shared_lines_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses because many documents share them, and a digest of what stays."""
    return line_dedup.drop_shared_lines(documents(spark, folder)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(whole_text(), 256).alias("kept_sha256")
    )


def _listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    kinds = F.array(*[F.lit(rule.kind) for rule in secret_scan.RULES])
    return F.array_join(
        F.transform(
            spans,
            lambda s: F.concat_ws(":", F.get(kinds, s["rule"]), s["start"].cast("string"), s["end"].cast("string")),
        ),
        ",",
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds credentials, with counts of the three basic kinds."""
    spans = F.col("secret_spans")
    base = [secret_scan.RULES.index(rule) for rule in (secret_scan.ASSIGN, secret_scan.ACCESS, secret_scan.HEX)]

    def count(rule: int) -> Column:
        return F.size(F.filter(spans, lambda s: s["rule"] == rule)).cast("long")

    return secret_scan.find_secrets(documents(spark, folder)).select(
        "doc_id",
        *[count(rule).alias(f"n_{secret_scan.RULES[rule].kind}") for rule in base],
        F.sha2(_listed(F.filter(spans, lambda s: s["rule"].isin(base))), 256).alias("base_sha256"),
        _listed(spans).alias("spans"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of training sequences of 2048 tokens."""
    pieces = packing.pack(documents(spark, folder), vocabulary())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of each document and the group of near-duplicates that it belongs to."""
    return simhash.near_duplicates(documents(spark, folder))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each document is toxic, with the probabilities of the labels in the chain."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = toxicity.score(documents(spark, folder), labels)
    return scored.select("doc_id", F.col("is_toxic").alias("toxic"), "p_toxic", "p_quality")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules, with the measures that the basic rules use."""
    judged = quality.judge(documents(spark, folder), measures=quality.MEASURES)
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", *quality.MEASURES, base_failed.alias("base_failed"), "kept")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text that they decode to."""
    encoded = bpe.encode_all(documents(spark, folder), vocabulary())
    return bpe.decode_all(encoded, vocabulary()).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probabilities of all documents under a model that has not seen one in seven of them."""
    docs = documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = language_model.score(docs, ~held_out)
    return scored.select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to find items that the corpus gives away."""
    return search.search(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """What can be read back from each formatted conversation: digests of its turns and of the text that is learned."""
    template = chat.INSTRUCTIONS
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, in_order boolean"
    names = [column.split()[0] for column in schema.split(", ")]

    def turns(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(c.to_pylist() for c in batch.columns))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv_id, rows in groupby(turns(batches), key=lambda row: row[0]):
            told, learned, n_turns, loss_chars, chars = sha256(), sha256(), 0, 0, 0
            for _, segments, in_order in rows:
                formatted = "".join(s["text"] for s in segments)
                chars += len(formatted)
                for role, text in template.parse(formatted):
                    told.update(f"{role}\n{text}\n".encode())
                    n_turns += 1
                for text in (template.unescape(s["text"]) for s in segments if s["learned"]):
                    learned.update(text.encode())
                    loss_chars += len(text)
            row = (conv_id, n_turns, told.hexdigest(), loss_chars, learned.hexdigest(), chars, in_order)
            yield pa.RecordBatch.from_pylist([dict(zip(names, row))])

    # Each conversation's turns come one after the other, in their order.
    return chat.format_conversations(conversations).select("conv_id", "segments", "in_order").mapInArrow(run, schema)
