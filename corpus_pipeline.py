"""Corpus preparation from raw documents to packed training sequences.

Each stage reads what the one before kept, written as Parquet, and returns documents; the last returns where every
piece of every document lies in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftcast.llm import jaccard_join, mixing, packing, queries, repeats, toxicity
from shiftcast.session import materialize
from shiftcast.sources.tables import read_table


def with_unique_ids(docs: DataFrame) -> DataFrame:
    """Give rows without a doc_id, and all but one of the rows that share one, ids that no other row has.

    The other rows keep theirs. ``docs`` must give the same rows each time it is read.
    """
    counts = docs.groupBy("doc_id").agg(F.count("*").alias("n"))
    unclear = F.col("doc_id").isNull() | (F.col("n") > 1)
    found = counts.agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"), F.sum(F.when(unclear, F.col("n"))).alias("rows")).first()
    if not found["rows"]:
        return docs
    kind = docs.schema["doc_id"].dataType
    limit = 1 << (31 if kind.simpleString() == "int" else 63)
    new = 0 if found["most"] is None else found["most"] + 1
    if new + found["rows"] > limit:
        new = found["least"] - found["rows"]
        if new < -limit:
            raise ValueError("no free range of ids for the rows without a doc_id of their own")

    repeated = counts.where("doc_id is not null and n > 1").select("doc_id")
    rows = materialize(docs.where("doc_id is null").unionByName(docs.join(repeated, "doc_id", "left_semi").select(docs.columns))
                       .withColumn("_row", F.monotonically_increasing_id()), "documents-without-own-id")
    owners = rows.where("doc_id is not null").groupBy("doc_id").agg(F.min("_row").alias("_row")).select("_row", F.lit(True).alias("_owner"))
    task = F.shiftright("_row", 33)  # the upper bits of a row's number are its task, the lower ones its place there
    earlier = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = rows.groupBy(task.alias("_task")).agg(F.count("*").alias("_n")).select(
        "_task", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    number = F.lit(new).cast("long") + F.col("_before") + F.col("_row").bitwiseAND(F.lit((1 << 33) - 1))
    named = (rows.join(owners, "_row", "left").withColumn("_task", task).join(F.broadcast(tasks), "_task")
             .withColumn("doc_id", F.when(F.col("_owner"), F.col("doc_id")).otherwise(number).cast(kind)))
    own = docs.where("doc_id is not null").join(repeated, "doc_id", "left_anti")
    return own.select(docs.columns).unionByName(named.select(docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity network rejects. It learns from the folder's labels.

    The later stages tell documents apart by doc_id, so each gets one of its own here.
    """
    scored = toxicity.score_documents(with_unique_ids(docs), queries.toxicity_model(spark, sf_dir))
    return scored.where(F.col("toxicity") < toxicity.TOXIC_SCORE).select(docs.columns)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates keep the document with the smallest id. All texts without words are kept."""
    kept = jaccard_join.jaccard_components(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur earlier in the corpus out of the texts; drop documents of which nothing is left."""
    cut = repeats.remove_repeats(docs, keep_text=True).where("n_removed > 0").select(F.col("doc_id").alias("_id"), "kept_text")
    text = F.coalesce("kept_text", "text")
    return _with_text(docs.join(cut, F.col("doc_id") == F.col("_id"), "left").where("kept_text is null or kept_text != ''"), text, docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources get their weights."""
    return _with_text(mixing.apply_mix(docs, mixing.plan_mix(docs)), F.col("text"), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' token ids in training sequences."""
    return packing.pack(docs)


def _with_text(docs: DataFrame, text, columns: list[str]) -> DataFrame:
    """Set the text and, where the table has it, its length."""
    docs = docs.withColumn("text", text)
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return docs.select(columns)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_per_group),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
