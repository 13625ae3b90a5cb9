"""Exact duplicates by sorting the texts themselves.

Sampled splitters deal the normalised texts out by range, an external sort in
each range puts equal texts next to each other, and comparing neighbours in full
finds the groups; no text is judged equal by a hash. Every text also carries a
slice number drawn from its identifier, so the copies of a very frequent text
are sorted in as many ranges as there are shuffle partitions. What is then known
of a slice (its size and best identifier) is small, and is merged by digest.

Texts are equal when identical after lower-casing A-Z; null counts as empty.
Of equal texts the row with the largest identifier stays (null is the smallest);
of repeated rows with that identifier, one stays. An empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.llm.common import lower_ascii, materialize, partitions, table


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``keep_id`` (whose row stays),
    ``group_size``, ``kept`` and ``text_sha256`` of the normalised text."""
    slices = partitions(docs.sparkSession)
    ident = F.struct(F.col(id_col).alias("id"))
    runs = (
        docs.select(
            lower_ascii(F.col(text_col)).alias("content"),
            F.pmod(F.xxhash64(id_col), F.lit(slices)).alias("slice"),
            ident.alias("doc"),
        )
        .withColumn("opening", F.substring("content", 1, 64))  # splitters stay small
        .repartitionByRange("opening", "slice")
        .sortWithinPartitions("opening", "content", "slice")
        .groupBy("opening", "content", "slice")
        .agg(F.sort_array(F.collect_list("doc"), asc=False).alias("docs"))
        .select(F.sha2("content", 256).alias("text_sha256"), "slice", "docs")
    )
    runs = materialize(runs, "exact-duplicates")
    groups = (
        runs.groupBy("text_sha256")
        .agg(
            F.max(F.col("docs")[0]).alias("keep"),
            F.sum(F.size("docs").cast("long")).alias("group_size"),
            F.collect_list("slice").alias("slices"),
        )
        .select("text_sha256", "keep", "group_size", F.explode("slices").alias("slice"))
    )
    return (
        runs.join(groups, ["text_sha256", "slice"])
        .select("text_sha256", "keep", "group_size", F.posexplode("docs").alias("place", "doc"))
        .select(
            F.col("doc.id").alias("doc_id"),
            F.col("keep.id").alias("keep_id"),
            "group_size",
            ((F.col("place") == 0) & F.col("doc").eqNullSafe(F.col("keep"))).alias("kept"),
            "text_sha256",
        )
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    kept = exact_duplicates(docs, id_col, text_col).where("kept").select(F.struct("doc_id", "text_sha256").alias("_kept"))
    keyed = docs.withColumn("_kept", F.struct(F.col(id_col).alias("doc_id"), F.sha2(lower_ascii(F.col(text_col)), 256).alias("text_sha256")))
    return keyed.join(kept, "_kept", "left_semi").dropDuplicates(["_kept"]).drop("_kept")


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which row of ``documents`` stays for each exact text, for every row."""
    return exact_duplicates(table(spark, data_dir, "documents"))
