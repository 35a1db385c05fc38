"""Remove lines that equal an earlier line, or differ from one by a single character.

Everything runs in SQL expressions. Two lines are one edit apart if deleting a character from one or
from both gives the same string, so lines are joined on hashes of such deletions. A line can only have
a partner if another line has the same first or the same last half; all others skip the deletions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm.key_filter import likely_matches
from eventlake.llm.store import stored

LEAST_CHARS = 30  # of lines one edit apart; in shorter ones a character often tells them apart, as in "Part 1" and "Part 2"


def _lines(documents: DataFrame) -> DataFrame:
    """Every line that is not blank: doc_id, place (line number), line (trimmed), key (its hash)."""
    lines = documents.select("doc_id", F.posexplode(F.split("text", "\n")).alias("place", "line"))
    trimmed = F.trim("line", F.lit(" \t\r"))
    return (
        lines.select("doc_id", "place", trimmed.alias("line"))
        .where(F.length("line") > 0)
        .withColumn("key", F.xxhash64("line"))
    )


def _halves() -> Column:
    """Hashes of the first and last half, for the line's own length and one less.

    Of two lines one edit apart, one half is equal; the longer line meets the shorter one's halves.
    """
    halves = [
        F.xxhash64(F.lit(side), F.expr(f"{side}(line, greatest((length(line) - {less}) div 2, 1))"))
        for side in ("left", "right")
        for less in (1, 2)
    ]
    return F.array_distinct(F.array(*halves))


def _close_pairs(different: DataFrame, lines: DataFrame) -> DataFrame:
    """Keys of lines one edit from an earlier one, among the `different` lines (key, first, halves).

    Texts are fetched from `lines` only for lines that share a half with another.
    """
    halves = different.select("key", F.explode("halves").alias("half"))
    shared = stored(halves.groupBy("half").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("half"), "shared-halves")
    sharing = stored(
        halves.join(shared, "half").select("key").distinct().join(different.select("key", "first"), "key"), "candidates"
    )
    candidates = stored(
        likely_matches(lines, sharing, "key")
        .join(sharing, "key")
        .where(F.struct("doc_id", "place") == F.col("first"))
        .select("key", "first", "line")
        .dropDuplicates(["key"]),
        "candidate-lines",
    )
    # Place 0 is the line itself; place i the line without its i-th character.
    deletion = (
        "transform(sequence(0, length(line)), i -> struct(i AS at, "
        "xxhash64(if(i = 0, line, concat(left(line, i - 1), substring(line, i + 1)))) AS rest))"
    )
    deletions = stored(
        candidates.select("key", "first", F.explode(F.expr(deletion)).alias("d")).select("key", "first", "d.at", "d.rest"),
        "deletions",
    )
    # Equal after a deletion at the same place: one character was replaced. Few are, so the earliest is sought among those.
    spot = ["rest", "at"]
    equal = deletions.where("at > 0").groupBy(*spot).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(*spot)
    alike = stored(deletions.where("at > 0").join(stored(equal, "equal-deletions"), spot), "replacements")
    earliest = alike.groupBy(*spot).agg(F.min(F.struct("first", "key")).alias("best"))
    replaced = alike.join(earliest, spot).select("key", F.col("best.key").alias("other"))
    # One line is the other after a deletion: one character was added or lost.
    whole = deletions.where("at = 0").select("rest", F.col("key").alias("shorter"))
    added = stored(deletions.where("at > 0").join(whole, "rest").select("key", "shorter").distinct(), "additions")
    pairs = (
        replaced.unionByName(added.select("key", F.col("shorter").alias("other")))
        .unionByName(added.select(F.col("shorter").alias("key"), F.col("key").alias("other")))
        .where("key <> other")
        .distinct()
    )
    return (
        stored(pairs, "close-lines")
        .join(candidates.select("key", "line", "first"), "key")
        .join(candidates.select(F.col("key").alias("other"), F.col("line").alias("near"), F.col("first").alias("before")), "other")
        .where((F.levenshtein("line", "near") <= 1) & (F.col("before") < F.col("first")))
        .select("key")
        .distinct()
    )


def without_repeated_lines(documents: DataFrame, least_chars: int = LEAST_CHARS) -> DataFrame:
    """Remove lines that equal an earlier line, or from `least_chars` characters on differ from one by a single edit.

    Blank lines stay. Lines are compared without white space at their ends, in order of doc_id and place. The earliest
    stays; a line also goes if the earlier one it resembles goes itself. Returns the columns of
    `documents` with the new text, and n_removed_lines. A document whose lines all go stays with an
    empty text; null texts and rows without doc_id are unchanged. Rows that share a doc_id have the same
    line numbers removed, so an exact repetition of a row is kept like the first.
    """
    lines = _lines(documents.where("doc_id is not null"))
    place = F.struct("doc_id", "place")
    halves = F.when(F.length("line") >= least_chars, _halves())
    firsts = stored(
        lines.select("key", place.alias("place"), halves.alias("halves"))
        .groupBy("key")
        .agg(F.min("place").alias("first"), F.any_value("halves").alias("halves")),
        "different-lines",
    )
    close = _close_pairs(firsts, lines).withColumn("close", F.lit(True))
    owners = stored(firsts.select("key", "first").join(close, "key", "left").fillna(False, ["close"]), "line-owners")
    removed = (
        lines.drop("line").join(owners, "key").where(F.col("close") | (place != F.col("first")))
        .groupBy("doc_id")
        .agg(F.collect_set("place").alias("removed_lines"))
    )
    own = [c for c in documents.columns if c not in ("removed_lines", "n_removed_lines")]
    left = F.filter(F.split("text", "\n"), lambda line, at: ~F.array_contains("removed_lines", at))
    return (
        documents.select(*own).join(removed, "doc_id", "left")
        .withColumn("text", F.when(F.col("removed_lines").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")))
        .select(*own, F.coalesce(F.size("removed_lines"), F.lit(0)).alias("n_removed_lines"))
    )
