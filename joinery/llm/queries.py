"""Ready-made corpus jobs: each takes a session and the folder that holds the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joinery.llm import (credentials, decontaminate, infill, language, licenses, packing, scoring, sharding, simhash, tokens,
                         urls, vectors)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer(name: str) -> str:
    """The JSON definition of a tokenizer in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as Arrow files of equal-length token sequences, and check them by reading
    back: where each document starts, its number of ids and their checksum."""
    written = tokens.write_token_files(read(spark, folder, "documents"), tokenizer("word_bpe_49k.json"), 1)
    return tokens.read_documents(spark, written).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def pack_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 1024 ids: one row per piece of a document."""
    packed = packing.pack_documents(read(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"), end_id=0,
                                    tokens=1024, segments=512)
    return packed.select("doc_id", "start", F.col("tokens").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def shard_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """All documents over 16 shards of nearly equal bytes, with each one's place in its shard."""
    placed = sharding.shard_documents(read(spark, folder, "documents"), shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near copies that it belongs to."""
    found = simhash.near_duplicates(read(spark, folder, "documents"), shingle=3, distance=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's number of near copies with the same label, and the group it belongs to."""
    return vectors.near_vectors(read(spark, folder, "embeddings"), cosine=0.98)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, also with words replaced."""
    return decontaminate.contaminated(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's secrets: how many of each plain kind, and where all of them stand."""
    found = credentials.find_secrets(read(spark, folder, "documents"))
    plain = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's licence notices: fixed phrases, their places, all labels and a score."""
    return licenses.detect_licences(read(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the texts labelled as good, by cross-entropy difference."""
    good = read(spark, folder, "labels").where("quality = 1").select("doc_id")
    return scoring.score_documents(read(spark, folder, "documents"), good)


def document_evidence(documents: DataFrame) -> DataFrame:
    """Documents as texts with evidence: the declared language and, as their host, the source."""
    return documents.select("doc_id", "text", language.declared_language("lang").alias("declared"),
                            F.col("source").alias("host"), F.lit(None).cast("string").alias("suffix"))


def text_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document and web page (one of doc_id and page_id is null) and its probability."""
    pages = language.web_texts(read(spark, folder, "pages")).select("page_id", "text", "declared", "host", "suffix")
    texts = document_evidence(read(spark, folder, "documents")).unionByName(pages, allowMissingColumns=True)
    return language.identify(texts, ["doc_id", "page_id"])


#: Hand-kept rules for web addresses.  Of those that fit, the longest decides.
SITE_RULES = (("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
              ("block", "net", "/es/"), ("block", "net", "/fr/"))


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep every web page, by its address: hand-kept rules first, then what is learnt from them."""
    return urls.judge_urls(read(spark, folder, "pages"), SITE_RULES)


def infill_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle example: how it was cut, and checksums of it and of the text restored."""
    made = infill.fill_in_middle(read(spark, folder, "documents"), seed=7, cut=100, suffix_first=50)
    return made.select("doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(infill.restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
