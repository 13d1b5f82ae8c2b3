"""Turn a raw document table into packed training sequences.

The stages, each a function of (session, documents, folder of the tables): drop documents that
the quality classifier rejects; cut passages of lines that repeat; keep one document of each
group of near copies; drop documents that hold benchmark text; pack the rest into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citygrid.llm.decontaminate import drop_contaminated
from citygrid.llm.frames import stored, table
from citygrid.llm.line_dedup import cut_repeated_lines
from citygrid.llm.near_dedup import drop_near_copies
from citygrid.llm.packing import pack
from citygrid.llm.quality import drop_poor
from citygrid.llm.tokens import vocabulary


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_poor(docs, table(spark, folder, "labels"))


def no_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return cut_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def no_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_near_copies(docs)


def no_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_contaminated(docs, table(spark, folder, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return pack(docs, vocabulary("word_bpe_49k.json"), end=0, fold=True)


STAGES = [
    ("quality", good_quality),
    ("line_dedup", no_repeated_lines),
    ("near_dedup", no_near_copies),
    ("decontamination", no_benchmark_text),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; each stage's rows are written and read again."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
