"""The corpus operators applied to a folder of tables: each query takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftcast.llm import (credentials, jaccard_join, kd_shards, mixing, neighbours, packing, periodic, quality, repeats, toxicity,
                           warc, whitening)
from shiftcast.session import scratch_path
from shiftcast.sources.tables import read_table

#: A third of the labelled documents never trains a model, so that it can be measured on them.
HELD_OUT = "crc32(encode(cast(doc_id as string), 'UTF-8')) % 3 = 1"


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place the token ids of all documents in training sequences."""
    return packing.pack(read_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document by the quality rules."""
    return quality.quality_verdicts(read_table(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC files and report every record as read back from them."""
    folder = warc.write_pages(read_table(spark, tables_dir, "pages"), scratch_path(spark, "warc"))
    return warc.read_pages(spark, folder, with_html=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def toxicity_model(spark: SparkSession, tables_dir: str) -> toxicity.Network:
    """Train on labelled documents that are not held out."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    return toxicity.train(toxicity.training_sample(docs, labels, f"not ({HELD_OUT})"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_documents(docs, toxicity_model(spark, tables_dir))
    return scored.select("doc_id", F.expr(HELD_OUT).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= toxicity.TOXIC_SCORE).cast("int").alias("predicted"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal all documents into 24 shards of nearly equal bytes."""
    dealt = kd_shards.kd_shards(read_table(spark, tables_dir, "documents"))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the five nearest vectors to every fiftieth one."""
    return neighbours.nearest_neighbours(read_table(spark, tables_dir, "embeddings"), "vec_id % 50 = 0")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus and describe what is left of every document."""
    return repeats.remove_repeats(read_table(spark, tables_dir, "documents"))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the size of its shingle set and the smallest doc_id that near-duplicate links lead to."""
    return jaccard_join.jaccard_components(read_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decide how many words of each document a mix by source weights takes."""
    return mixing.plan_mix(read_table(spark, tables_dir, "documents"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Project all embeddings on their four main axes. Squared deviations beyond the range of a long are null."""
    whitened = whitening.whiten(read_table(spark, tables_dir, "embeddings"))
    return whitened.withColumn("deviation", F.expr("try_cast(deviation as long)"))


def loop_report(docs: DataFrame) -> DataFrame:
    """Per document the number of its word-for-word loops, the longest one, and digests of all loops and of the text without them."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("before"), (-r["period"]).alias("short"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return periodic.collapse_runs(docs).withColumn("top", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("top.before")).alias("start"), "top.length",
        (-F.col("top.short")).alias("period"), F.expr("1000 * top.length div -top.short").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))


def document_credentials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the credentials that rules find in every document, and list all spans as kind:start:end."""
    kinds = list(credentials.RULES)
    name = F.array(*map(F.lit, kinds))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(name, s["kind"]), s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("by_rule", lambda s: s["kind"] == kind)).cast("long")
    return credentials.find_credentials(read_table(spark, tables_dir, "documents")).select(
        "doc_id", *(count(k).alias(f"n_{kind}") for k, kind in enumerate(kinds)), F.sha2(listed("by_rule"), 256).alias("base_sha256"),
        listed(F.array_sort(F.concat("by_rule", "by_format"))).alias("spans"))
