"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes the session, the documents that the
step before it kept and the folder with the other tables; all but the last return the
columns of ``documents``. Each result is written as Parquet before the next step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from portolan.llm.boilerplate import drop_site_boilerplate
from portolan.llm.decontamination import benchmark_overlap
from portolan.llm.jobs import TOXIC_FROM, table, toxicity_model
from portolan.llm.near_duplicates import near_duplicate_groups
from portolan.llm.packing import pack_documents
from portolan.llm.storage import stored
from portolan.llm.tokens import tokenizer_file
from portolan.llm.toxicity import toxicity_score
from portolan.session import work_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject."""
    return docs.filter(toxicity_score(toxicity_model(spark, folder), F.col("text")) < TOXIC_FROM)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that their source repeats; n_chars follows the new text.

    A source holds many sites, so a line on one in a hundred of its documents is a repeated one.
    """
    kept = drop_site_boilerplate(docs.withColumn("site", F.col("source")), max_ratio=0.01, keep_pure=True)
    changed = F.when(F.col("n_dropped") > 0, F.char_length("text").cast("long")).otherwise(F.col("n_chars"))
    return kept.withColumn("n_chars", changed).select(docs.columns)


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add ``row_key``: doc_id or, for rows that share or lack one, a negative number from its id and text."""
    shared = stored(docs.groupBy(F.col("doc_id").alias("shared_id")).agg(F.count("*").alias("n")).filter("n > 1 or shared_id is null"), "shared-ids")
    if shared.isEmpty():
        return docs.withColumn("row_key", F.col("doc_id"))
    own = -F.xxhash64("doc_id", "text").bitwiseAND(F.lit((1 << 63) - 1)) - 1
    return (docs.join(shared, F.col("doc_id").eqNullSafe(F.col("shared_id")), "left")
            .select(*docs.columns, F.when(F.col("n").isNull(), F.col("doc_id")).otherwise(own).alias("row_key")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles, and one of equal rows.

    Rows with the same doc_id and other texts are documents of their own.
    """
    keyed = with_row_key(docs)
    groups = near_duplicate_groups(keyed.select(F.col("row_key").alias("doc_id"), "text"), shingle_words=5, percent=80)
    kept = keyed.join(groups.filter("not kept").select(F.col("doc_id").alias("row_key")).distinct(), "row_key", "left_anti")
    # Equal rows have one key, so none of them goes as the copy of another. Only they have negative ones.
    return kept.filter("row_key >= 0").union(kept.filter("row_key < 0").dropDuplicates(["row_key"])).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of ten words of a benchmark item."""
    keyed = with_row_key(docs)
    found = benchmark_overlap(keyed.select(F.col("row_key").alias("doc_id"), "text"), table(spark, folder, "benchmark"), 10)
    return keyed.join(found.filter("n_hit > 0").select(F.col("doc_id").alias("row_key")), "row_key", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places of all token ids in sequences of 1,024."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), 1024)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        path = f"{work_folder(spark, 'corpus')}/{name.replace(' ', '-')}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
