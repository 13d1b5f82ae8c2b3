"""Find documents with identical texts by merging sorted digest runs up a tree.

Each row becomes a SHA-256 digest and its id. The digests are dealt in turn to as many runs as the
session has shuffle partitions; every round merges ``fan_in`` runs into one and keeps, of each text, the
identifier that stays and the number of rows, until one run (itself spread over the cluster by
digest) is left. The answer then goes back down the same tree. A text that a third of all rows
share therefore never has more than ``fan_in`` rows, or the rows of one starting run, under one
key. Only built-in DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citygrid.llm.frames import stored, table

DIGEST = ["text_sha256", "n_bytes"]


def exact_groups(docs: DataFrame, keep: str = "smallest", fan_in: int = 16) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are identical; null counts as empty. ``keep`` names the id that stays
    of equal texts, "smallest" or "largest". ``group_size`` counts all rows. Rows that repeat both
    id and text all come back, with the same answer. A row without a ``doc_id`` stays only if no equal row has an id,
    and then has a null ``keep_id``.
    """
    best = {"smallest": F.min, "largest": F.max}[keep]
    runs = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    text = F.coalesce(docs["text"], F.lit(""))
    rows = docs.select(docs["doc_id"].alias("doc_id"), F.sha2(text, 256).alias("text_sha256"), F.octet_length(text).alias("n_bytes"))
    level = stored(rows.withColumn("run", F.monotonically_increasing_id() % runs), "digests")
    levels = [level]
    merged = level.groupBy(*DIGEST, "run").agg(best("doc_id").alias("best"), F.count("*").alias("size"))
    levels.append(merged)
    while runs > 1:
        runs = -(-runs // fan_in)
        merged = merged.groupBy(*DIGEST, F.floor(F.col("run") / fan_in).alias("run")).agg(best("best").alias("best"), F.sum("size").alias("size"))
        levels.append(merged)
    answer = levels.pop().select(*DIGEST, "run", F.col("best").alias("keep_id"), F.col("size").alias("group_size"))
    while len(levels) > 1:
        below = levels.pop().select(*DIGEST, "run", F.floor(F.col("run") / fan_in).alias("up"))
        answer = below.join(answer.withColumnRenamed("run", "up"), [*DIGEST, "up"]).drop("up")
    return level.join(answer, [*DIGEST, "run"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with identical texts; the largest id of each group stays."""
    return exact_groups(table(spark, folder, "documents"), keep="largest")


#: The same groups by a window over each text.
EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
