"""From raw documents to packed training sequences.

Each stage takes (spark, documents, folder of the tables) and returns the documents that it keeps, with
the same columns; the last returns the packed pieces.  A document is left out if it has no
recognisable language, if a near copy with a smaller id stays, or if it holds a benchmark passage.
Secrets are blotted out.  Each stage numbers the rows for itself, so documents without an id, or with one that
others share, are judged like all others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joinery.functions.frames import cut
from joinery.llm import credentials, decontaminate, language, packing, simhash
from joinery.llm.queries import document_evidence, read, tokenizer
from joinery.llm.rows import numbered


def _without(rows: DataFrame, number: str, numbers: DataFrame, documents: DataFrame) -> DataFrame:
    """The documents less the rows numbered in ``numbers``, which are stored first so that Spark knows their size."""
    return rows.join(cut(numbers.distinct()), number, "left_anti").select(*documents.columns)


def keep_languages(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Leave out documents whose language can't be told: no letters, or none of the known ones more likely than not.

    The known languages are those that documents declare; if none does, all stay.
    """
    rows, number = numbered(documents)
    evidence = document_evidence(rows.select(F.col(number).alias("doc_id"), "text", "lang", "source"))
    if evidence.where("declared IS NOT NULL").isEmpty():
        return rows.select(*documents.columns)
    found = language.identify(evidence, ["doc_id"]).where("language IS NULL OR probability < 0.5")
    return _without(rows, number, found.select(F.col("doc_id").alias(number)), documents)


def drop_near_copies(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies; those without an id come last."""
    rows, number = numbered(documents)
    found = cut(simhash.near_duplicates(rows.select(F.col(number).alias("doc_id"), "text"), shingle=3, distance=3).select(
        F.col("doc_id").alias(number), "component_id"))
    ids = rows.select(F.col(number).alias("_number"), "doc_id")
    first = found.join(ids, found[number] == ids["_number"]).groupBy("component_id").agg(F.min(F.struct(
        F.col("doc_id").isNull().alias("nameless"), "doc_id", number)).alias("first")).select(F.col(f"first.{number}"))
    return _without(rows, number, found.select(number).join(first, number, "left_anti"), documents)


def drop_benchmark_leaks(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that hold a passage of a benchmark item."""
    rows, number = numbered(documents)
    found = decontaminate.contaminated(rows.select(F.col(number).alias("doc_id"), "text"), read(spark, folder, "benchmark"))
    return _without(rows, number, found.select(F.col("doc_id").alias(number)), documents)


def blot_out_secrets(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Replace every secret in the texts by a mark."""
    return credentials.redact(documents)


def pack_sequences(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 1024 ids.

    Workers still hold memory from the stages before, so this takes less of it than packing alone would.
    """
    return packing.pack_documents(documents, tokenizer("byte_bpe_50k.json"), end_id=0, tokens=1024, segments=512,
                                  remember=1_000_000, pool=4096)


STAGES = [
    ("language", keep_languages),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", blot_out_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents; each result is stored before the next stage reads it."""
    documents = read(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        documents = cut(stage(spark, documents, folder))
    return STAGES[-1][1](spark, documents, folder)
