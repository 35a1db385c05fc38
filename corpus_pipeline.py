"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, tables_dir), where docs is what the stage before it kept, and returns a
DataFrame. All but the last return the columns of documents: doc_id, text, lang, source, n_chars.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm import line_duplicates, line_frequency, near_duplicates, sequence_packing, source_mixing
from eventlake.llm.store import stored
from eventlake.session import configure
from eventlake.sources.tables import table_path


def _with_text(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns, with n_chars brought up to date where it is one of them."""
    counted = docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in columns else docs
    return counted.select(*columns)


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject, and from the others lines common to their source."""
    base = stored(line_frequency.measured_by_host(docs), "measures")
    kept = line_frequency.judged(base).where("kept").withColumn("text", line_frequency.without_boilerplate())
    return _with_text(kept, docs.columns)


def repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines that an earlier document or line holds, up to one edit."""
    return _with_text(line_duplicates.without_repeated_lines(docs), docs.columns)


def near_duplicate_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its runs of five words."""
    groups = near_duplicates.near_duplicate_groups(docs)
    return docs.join(groups.where("not kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take from each source the words that its target weight asks for, some twice."""
    return _with_text(source_mixing.mixed_documents(docs), docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the mix into training sequences of a few permitted lengths."""
    return sequence_packing.packed_sequences(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", quality_rules),
    ("repeated_lines", repeated_lines),
    ("near_duplicates", near_duplicate_documents),
    ("source_mix", source_mix),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written to the checkpoint folder and reread."""
    docs = configure(spark).read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name)
    return STAGES[-1][1](spark, docs, tables_dir)
