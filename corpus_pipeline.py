"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns the documents that the next one
works on; the last returns the pieces of the training sequences.  run() writes every
stage's result below the session's shared folder and reads it back, so a lost executor
costs no more than the stage it was working on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdmark.llm import line_dedup, packing, secret_scan, simhash, toxicity
from holdmark.llm.queries import documents, vocabulary
from holdmark.llm.text import whole_text
from holdmark.sources.storage import new_work_path


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier chain doesn't call toxic; without a model, all.

    NULL and empty texts are judged like any other, and repeated rows stay or go together.
    """
    scored = toxicity.score(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    rejected = scored.where("is_toxic").select(_row(F.col("text_hash")).alias("rejected")).distinct()
    rows = _apart(docs)
    return _whole(rows.join(rejected, rows["row"] == rejected["rejected"], "left_anti"), docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without the long lines that many of them share; n_chars follows the text.

    Every row counts as a document, repeated ones too.  A NULL text stays NULL, an empty one empty.
    """
    return _whole(line_dedup.drop_shared_lines(_apart(docs)), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates; one row where it repeats.

    Texts without words, NULL ones too, are near-duplicates of each other.
    """
    rows = _apart(docs)
    groups = simhash.near_duplicates(rows, id_col="row")
    gone = groups.where(F.col("row") != F.col("component_id")).select(F.col("row").alias("gone")).distinct()
    return _whole(rows.join(gone, rows["row"] == gone["gone"], "left_anti").dropDuplicates(["row"]), docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a marker in place of every credential; n_chars follows the text.

    NULL texts stay as they are, and repeated rows are treated alike.
    """
    found = secret_scan.find_secrets(_apart(docs))
    return _whole(found.withColumn("text", secret_scan.redact(F.col("text"), F.col("secret_spans"))), docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of the training sequences, with their ids.

    NULL and empty texts are a piece of one token, and repeated rows are packed each for itself.
    """
    return packing.pack(docs, vocabulary()).withColumn("ids_crc32", F.crc32("ids"))


def _row(text_hash: Column | None = None) -> Column:
    """What tells rows apart where ids are missing or repeat: the id, missing ones last, and the text's hash."""
    text_hash = F.xxhash64(whole_text()) if text_hash is None else text_hash
    return F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), text_hash.alias("text"))


def _apart(docs: DataFrame) -> DataFrame:
    """doc_id, text and row (see _row), with all other columns in a struct, where no operator meets their names."""
    others = [c for c in docs.columns if c != "text"]
    return docs.select("doc_id", "text", _row().alias("row"), F.struct(*others).alias("others"))


def _whole(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of docs from rows that _apart made, with the text as it is now and its length."""
    now = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        now["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return rows.select(*[now.get(c, F.col("others")[c]).alias(c) for c in docs.columns])


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_shared_lines),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; the result is read from where the last one was written."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        path = new_work_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
