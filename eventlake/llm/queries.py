"""Reports of the corpus operators over a folder of tables: one function each, (spark, tables_dir) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm import (
    html_text,
    inner_product_search,
    line_duplicates,
    line_frequency,
    near_duplicates,
    personal_data,
    repeated_passages,
    sequence_packing,
    source_mixing,
    token_alignment,
    toxicity,
    url_filter,
    whitening,
)
from eventlake.llm.store import stored
from eventlake.session import configure
from eventlake.sources.tables import table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return configure(spark).read.parquet(table_path(tables_dir, name))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents pass the base rules and hold enough text beside lines common to their source."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    base = stored(line_frequency.measured_by_host(documents).drop("text", "source"), "measures")
    return line_frequency.judged(base).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def repeated_passage_removals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes removed from each document because an earlier one holds the same 50 bytes."""
    cut = repeated_passages.without_repeated_passages(_table(spark, tables_dir, "documents"), length=50)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by 80 % equal pairs of words, each led by its smallest doc_id."""
    return near_duplicates.near_duplicate_groups(_table(spark, tables_dir, "documents"), words=2, percent=80)


# Verdicts that hold whatever the classifier says; the longest fitting rule wins.
SITE_RULES = [
    url_filter.UrlRule("com", "/", "allow"),
    url_filter.UrlRule("example.com", "/en/", "block"),
    url_filter.UrlRule("www.example.com", "/en/", "allow"),
    url_filter.UrlRule("net", "/es/", "block"),
    url_filter.UrlRule("net", "/fr/", "block"),
]


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest inner products for every fiftieth embedding, over whole-number vectors."""
    vectors = stored(inner_product_search.quantised(_table(spark, tables_dir, "embeddings")), "vectors")
    return inner_product_search.top_inner_products(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def training_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences of 256 to 2,048 words."""
    return sequence_packing.packed_sequences(_table(spark, tables_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines that an earlier one holds, up to one edit."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_duplicates.without_repeated_lines(documents).select("doc_id", "n_removed_lines", "text")


def source_mix_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a weighted mix of all sources takes of each document."""
    return source_mixing.taken_words(_table(spark, tables_dir, "documents"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, by site rules or else by the URL classifier."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url")
    model = url_filter.train(url_filter.labelled_urls(spark))
    return url_filter.judge_urls(pages, SITE_RULES, model).select("page_id", "host", "path", "rule", "verdict")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the fifth of the labels held out."""
    documents = _table(spark, tables_dir, "documents")
    labels = _table(spark, tables_dir, "labels").where(~toxicity.held_out())
    scores = toxicity.toxicity_scores(documents, toxicity.train_on_labels(documents, labels))
    return scores.select(
        "doc_id", toxicity.held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    extracted = html_text.extracted_text(_table(spark, tables_dir, "pages"))
    return extracted.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def token_overlaps(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and of a piece vocabulary overlap in each document.

    The vocabulary files lie in `tokenizer_dir`, by default the folder named by TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    vocabularies = [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return token_alignment.aligned_tokens(_table(spark, tables_dir, "documents"), *vocabularies)


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: identifiers of known form, counted and digested, and all spans."""
    found = personal_data.personal_data(_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base", 256).alias("base_sha256"), "spans"
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the 16 leading principal components, each scaled to variance one."""
    vectors = whitening.whole_numbers(_table(spark, tables_dir, "embeddings"), scale=64, offset=1_000_000)
    return whitening.whitened(stored(vectors, "vectors"), size=16)
