"""Quality rules for documents, with boilerplate found by how many documents of a host share a line.

Everything runs in SQL expressions. A line that many different documents of one host hold is
boilerplate; a document that consists of little else is rejected. Copies of one text must not turn
its own lines into boilerplate, so documents are told apart by the lowest hash among their runs of
four words, which copies with a few edits mostly share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm.store import stored

SPACES = r"[\x20\x09-\x0D]+"
NO_SYMBOLS = "[^#*$%&|<>]+"
REPEAT_WORDS = 8

# Base rules: fewest words, and most words in repeated 8-word windows, in percent.
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30

# A line is boilerplate above this share of its host's different documents, and above this many.
MOST_DOCUMENTS_PERCENT = 0.5
MOST_DOCUMENTS = 10
# A document is depleted if boilerplate leaves less than this share of its words.
LEAST_LEFT_PERCENT = 20


_MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_ADDED = {*_MEASURES, "host", "identity", "lines", "base_failed", "boilerplate", "kept"}


def words_of(text: Column) -> Column:
    """The words of a text: runs of characters other than ASCII white space."""
    trimmed = F.trim(text, F.lit(" \t\n\x0b\f\r"))
    return F.when(trimmed != "", F.split(trimmed, SPACES)).otherwise(F.array().cast("array<string>"))


def line_key(line: Column) -> Column:
    """Hash of a line in lower case, without white space at its ends."""
    return F.xxhash64(F.lower(F.trim(line, F.lit(" \t\r"))))


def _paired(hashes: str, offset: int) -> str:
    """SQL: each hash combined with the one `offset` places on (null past the end)."""
    return f"zip_with({hashes}, slice({hashes}, {offset + 1}, greatest(size({hashes}) - {offset}, 0)), (a, b) -> xxhash64(a, b))"


# Words covered by windows whose hash occurs twice or more: sort (hash, place), keep places with an equal
# neighbour, then add up how far each window reaches before the next one starts. `transform` over a
# one-element array binds a value to a name, so that it is computed once.
_REPEATED = f"""
CASE WHEN size(array_distinct(windows)) = size(windows) THEN 0L ELSE
  transform(array(array_sort(transform(windows, (h, i) -> struct(h AS h, i AS i)))), s ->
    transform(array(array_sort(transform(
        filter(s, (x, k) -> (k > 0 AND s[greatest(k - 1, 0)].h = x.h) OR (k + 1 < size(s) AND s[least(k + 1, size(s) - 1)].h = x.h)),
        x -> x.i))), p ->
      aggregate(zip_with(p, slice(p, 2, size(p)), (a, b) -> coalesce(least(b - a, {REPEAT_WORDS}), {REPEAT_WORDS})),
        0L, (total, reach) -> total + reach))[0])[0] END
"""


def measured(documents: DataFrame) -> DataFrame:
    """Add the base measures to `documents`, and `identity`, a hash that copies with a few edits mostly share.

    n_words and word_chars count words and their characters; n_symbols the characters ``#*$%&|<>``;
    n_dup_lines the lines with a word that equal an earlier line; n_repeat_words the words inside
    8-word windows that occur twice or more in the text; `lines` holds the hash and length
    of each line with a word. A null text has no words.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    with_words = documents.select("*", words_of(text).alias("_words"), lines.alias("_lines"))
    hashed = with_words.withColumn("_hashes", F.transform("_words", lambda word: F.xxhash64(word)))
    pairs = hashed.withColumn("_pairs", F.expr(_paired("_hashes", 1)))
    fours = pairs.withColumn("_fours", F.expr(_paired("_pairs", 2)))
    eights = fours.withColumn("_eights", F.expr(_paired("_fours", 4)))
    windows = eights.withColumn("windows", F.expr(f"slice(_eights, 1, greatest(size(_words) - {REPEAT_WORDS - 1}, 0))"))
    return windows.select(
        *documents.columns,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, NO_SYMBOLS, "")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.expr(_REPEATED).alias("n_repeat_words"),
        F.coalesce(F.array_min("_fours"), F.lit(0)).alias("identity"),
        F.transform(
            "_lines", lambda line: F.struct(line_key(line).alias("key"), F.length(line).alias("chars"))
        ).alias("lines"),
    )


def boilerplate_lines(measured_documents: DataFrame) -> DataFrame:
    """Per host, the hashes of the lines above its limits: host, boilerplate (array).

    A line counts once for each different document. A host has at most 200 times as many such lines as
    a document has lines on average, as each must stand in half a percent of the host's documents.
    """
    documents = measured_documents.select("host", "identity", F.explode(F.array_distinct("lines.key")).alias("line"))
    sizes = documents.select("host", "identity").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("documents"))
    shared = (
        documents.distinct().groupBy("host", "line").agg(F.count(F.lit(1)).alias("holders"))
        .where(F.col("holders") > MOST_DOCUMENTS)
    )
    above = shared.join(sizes, "host").where(100 * F.col("holders") > MOST_DOCUMENTS_PERCENT * F.col("documents"))
    return above.groupBy("host").agg(F.collect_list("line").alias("boilerplate"))


def measured_by_host(documents: DataFrame, host: str = "source") -> DataFrame:
    """`documents` with the base measures and a column `host` (null as the empty string).

    Columns of `documents` with a name that the measures or `judged` use are replaced.
    """
    own = documents.select(*[c for c in documents.columns if c not in _ADDED or c == host])
    return measured(own.withColumn("host", F.coalesce(F.col(host).cast("string"), F.lit(""))))


def judged(base: DataFrame) -> DataFrame:
    """Add each document's verdict to a stored table of `measured_by_host`.

    - base_failed: fewer than 20 words, or over 30 % of them in repeated windows;
    - boilerplate: hashes of the lines that too many different documents of its host hold;
    - kept: not base_failed, and at least a fifth of the text outside such lines.

    Rows are judged one by one, so repeated rows fare alike.
    """
    known = F.coalesce("boilerplate", F.array().cast("array<long>"))
    marked = base.join(stored(boilerplate_lines(base), "boilerplate"), "host", "left").withColumn("boilerplate", known)
    chars = lambda lines: F.aggregate(lines, F.lit(0).cast("long"), lambda total, line: total + line["chars"])
    left = chars(F.filter("lines", lambda line: ~F.array_contains("boilerplate", line["key"])))
    failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    )
    return marked.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (100 * left >= LEAST_LEFT_PERCENT * chars(F.col("lines")))
    )


def without_boilerplate(text: str = "text", boilerplate: str = "boilerplate") -> Column:
    """The text without the lines whose hash is in `boilerplate`."""
    return F.array_join(F.filter(F.split(text, "\n"), lambda line: ~F.array_contains(boilerplate, line_key(line))), "\n")
