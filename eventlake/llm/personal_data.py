"""Personal data in texts: identifiers of known form, and others found by the words before them.

Plain patterns find e-mail addresses, IP addresses, card and phone numbers. These seed a search for
identifiers written otherwise: the one to three words before a seed form lexical contexts, and a context that
mostly precedes identifiers of one kind vouches for whatever else of a similar look follows it. Contexts and
identifiers score each other over a few passes, so that newly found ones lend weight to further contexts.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm.store import stored
from eventlake.llm.text_bytes import BYTE_CODES, SpanHashes, lower_ascii, text_slices, word_bounds

KINDS = ("email", "ip", "card", "phone")
CONTEXT_WORDS = 3

# The optional rest keeps each search linear: a run that no identifier follows is passed over as a whole.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP = re.compile(r"[0-9]+((?:\.[0-9]+){3})?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Looks of identifiers that the plain patterns leave out, and the kinds that a context may give them.
_NUMBER = re.compile(r"[0-9](?:[ ().\-/]{0,3}[0-9])+")
_HEX_GROUPS = re.compile(r"[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){3,7}")
_SPELT_EMAIL = re.compile(
    r"[A-Za-z0-9._%+-]+((?:@| ?[\[({]at[\])}] ?)[A-Za-z0-9-]+(?:(?:\.| ?[\[({]dot[\])}] ?)[A-Za-z0-9-]+)*)?"
)
_SPELT_AT = re.compile(r"@|[\[({]at[\])}]")

_LETTERS = re.compile(r"[A-Za-z\x80-\U0010ffff]+")
_IS_LETTER = np.zeros(256, dtype=bool)
_IS_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

# Size of the filter that tells tasks which contexts to count: bits, as a power of two (8 MB).
_FILTER_BITS = 26

_SPANS = (
    "doc_id long, n_email long, n_ip long, n_card long, n_phone long, "
    "base array<struct<kind: int, start: int, end: int>>, "
    "seen array<struct<seed: int, looks: int, start: int, end: int, value: string, contexts: array<long>>>"
)


def _digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def _luhn(digits: str) -> bool:
    doubled = [int(digit) * 2 for digit in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(n - 9 if n > 9 else n for n in doubled)) % 10 == 0


def known_identifiers(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of every identifier of known form, by kind, then start; kinds are numbered as in KINDS."""
    found = []
    if "@" in text:
        found += [(0, *match.span()) for match in _EMAIL.finditer(text) if match[1]]
    for match in _IP.finditer(text):
        if match[1] and all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in match[0].split(".")):
            found.append((1, *match.span()))
    for match in _CARD.finditer(text):
        if 16 <= match.end() - match.start() <= 37:
            digits = _digits(match[0])
            if 16 <= len(digits) <= 19 and _luhn(digits):
                found.append((2, *match.span()))
    if "+" in text:
        found += [(3, *match.span()) for match in _PHONE.finditer(text) if 8 <= len(_digits(match[0])) <= 15]
    return found


def lookalikes(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """(looks, start, end) of strings that could be identifiers, beside the known ones; looks has a bit per kind."""
    found = []
    if _SPELT_AT.search(text):
        found += [(1, *match.span()) for match in _SPELT_EMAIL.finditer(text) if match[1]]
    if ":" in text:
        found += [(2, *match.span()) for match in _HEX_GROUPS.finditer(text)]
    for match in _NUMBER.finditer(text):
        if match.end() - match.start() >= 7:
            size = len(_digits(match[0]))
            if 7 <= size <= 19:
                found.append((8 * (size <= 15) + 4 * (size >= 12), *match.span()))
    starts = [start for start, _ in sorted(span[1:] for span in known)]
    reach = list(accumulate((end for _, end in sorted(span[1:] for span in known)), max))
    kept, last = [], 0
    for looks, start, end in sorted(found, key=lambda span: span[1:]):
        glued = text[start - 1 : start].isalnum() or text[end : end + 1].isalnum() or text[start - 1 : start] in ("=", "_", "+")
        earlier = bisect_left(starts, end)  # known spans that begin before this one ends
        if not glued and start >= last and not (earlier and reach[earlier - 1] > start):
            kept.append((looks, start, end))
            last = end
    return kept


def _words_before(text: str, start: int) -> str:
    """The last words before a position, if the last one is close to it."""
    first = max(start - 100, 0)
    words = [match for match in _LETTERS.finditer(text, first, start) if match.start() > first or not first]
    close = words and start - words[-1].end() <= 4
    return " ".join(match[0] for match in words[-CONTEXT_WORDS:]) if close else ""


def _word_hashes(column: pa.Array) -> Iterator[tuple[SpanHashes, np.ndarray]]:
    """Hashes over the sequence of words (runs of letters, A-Z in lower case) of each run of texts, and the texts' first words."""
    for _, data, offsets in text_slices(column):
        letters = np.where(_IS_LETTER[data], lower_ascii(data), np.uint8(0x20))
        starts, ends, first = word_bounds(letters, offsets)
        yield SpanHashes(SpanHashes(BYTE_CODES[letters]).of(starts, ends)), first


def _contexts(befores: list[str]) -> list[list[int]]:
    """Hashes of the last one, two and three words of each string."""
    found = []
    for hashes, first in _word_hashes(pa.array(befores, pa.string())):
        for begin, end in zip(first[:-1], first[1:], strict=True):
            starts = np.arange(end - 1, max(end - CONTEXT_WORDS, begin) - 1, -1)
            found.append(hashes.of(starts, np.full(len(starts), end)).view(np.int64).tolist())
    return found


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, spans, befores = [], [], []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            text = text.as_py() or ""
            known = known_identifiers(text)
            counts = np.bincount([kind for kind, _, _ in known], minlength=len(KINDS)).tolist()
            seen = [(kind, 0, start, end) for kind, start, end in known]
            seen += [(-1, *span) for span in lookalikes(text, known)]
            befores += [_words_before(text, start) for _, _, start, _ in seen]
            rows.append([doc_id, *counts, known, seen])
            spans.append([(text[start:end].lower() if looks in (0, 1, 2) else _digits(text[start:end])) for _, looks, start, end in seen])
        contexts = iter(_contexts(befores))
        names = [name for name in ("doc_id", *(f"n_{kind}" for kind in KINDS), "base", "seen")]
        for row, values in zip(rows, spans, strict=True):
            row[5] = [dict(zip(("kind", "start", "end"), span, strict=True)) for span in row[5]]
            row[6] = [
                dict(zip(("seed", "looks", "start", "end"), span, strict=True)) | {"value": value, "contexts": next(contexts)}
                for span, value in zip(row[6], values, strict=True)
            ]
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), _span_types(), strict=True)], names
        )


def _span_types() -> list[pa.DataType]:
    place = [("start", pa.int32()), ("end", pa.int32())]
    seen = [("seed", pa.int32()), ("looks", pa.int32()), *place, ("value", pa.string()), ("contexts", pa.list_(pa.int64()))]
    return [pa.int64()] * 5 + [pa.list_(pa.struct([("kind", pa.int32()), *place])), pa.list_(pa.struct(seen))]


def _filter_of(contexts: DataFrame) -> np.ndarray:
    """A bit for every context's lowest hash bits, set where `contexts` holds one; at most 2^_FILTER_BITS bits."""
    place = F.col("context").bitwiseAND((1 << _FILTER_BITS) - 1)
    parts = contexts.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )
    # A part holds the places from (part - 1) * 32768 + 1 on; place 0 belongs to part 0.
    bits = np.zeros((1 << _FILTER_BITS) + (1 << 16), dtype=bool)
    for part, packed in parts.collect():
        values = np.unpackbits(np.frombuffer(packed, np.uint8), bitorder="little")
        first = (part - 1) * len(values) + 1 if part else 0
        bits[first : first + len(values)] |= values.astype(bool)
    return np.packbits(bits[: 1 << _FILTER_BITS], bitorder="little")


def _count_contexts(wanted) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """How often each wanted word sequence stands in the texts; a few unwanted ones slip through the filter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = wanted.value
        for batch in batches:
            found = []
            for hashes, first in _word_hashes(batch.column(0)):
                text = np.repeat(np.arange(len(first) - 1), np.diff(first))
                for size in range(1, CONTEXT_WORDS + 1):
                    starts = np.flatnonzero(text[: max(len(text) - size + 1, 0)] == text[size - 1 :])
                    context = hashes.of(starts, starts + size)
                    place = context & np.uint64((1 << _FILTER_BITS) - 1)
                    found.append(context[(bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1])
            contexts, uses = np.unique(np.concatenate(found), return_counts=True) if found else (np.empty(0, np.uint64), np.empty(0, np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(contexts.view(np.int64)), pa.array(uses)], ["context", "uses"])

    return run


def _discovered(documents: DataFrame, seen: DataFrame, least: int, confidence: float, passes: int) -> DataFrame:
    """(value, looks, kind) of lookalikes that good contexts vouch for; `seen` has a row per string and context."""
    links = seen.groupBy("context", "seed", "looks", "value").agg(F.count(F.lit(1)).alias("uses"))
    links = stored(links, "context-links")
    by_context = links.groupBy("context").agg(F.count(F.lit(1)).alias("values"), F.sum("uses").alias("filled"))
    frequent = stored(by_context.where(F.col("values") >= least), "contexts")
    wanted = documents.sparkSession.sparkContext.broadcast(_filter_of(frequent))
    totals = documents.select("text").mapInArrow(_count_contexts(wanted), "context long, uses long")
    totals = totals.groupBy("context").agg(F.sum("uses").alias("uses"))
    # A context followed by other things too often can't reach the confidence, whatever its identifiers score.
    slots = F.col("values") + F.greatest(F.col("uses") - F.col("filled"), F.lit(0))
    good = frequent.join(totals, "context").select("context", slots.alias("slots"), "values")
    good = good.where(F.col("values") >= confidence * F.col("slots")).drop("values")
    links = stored(links.drop("uses").join(good, "context"), "good-links")

    seeds = links.where("seed >= 0").select("context", "slots", "value", F.col("seed").alias("kind"), F.lit(1.0).alias("score"))
    unknown = links.where("seed < 0").select("context", "slots", "value", "looks")
    scored = None
    for _ in range(passes):
        voices = seeds
        if scored is not None:
            voices = seeds.unionByName(unknown.join(scored, ["value", "looks"]).drop("looks"))
        trusted = (
            voices.groupBy("context", "slots", "kind")
            .agg(F.sum("score").alias("score"), F.count(F.lit(1)).alias("voices"))
            .where((F.col("voices") >= least) & (F.col("score") >= confidence * F.col("slots")))
            .select("context", "kind", F.least(F.col("score") / F.col("slots"), F.lit(0.999)).alias("trust"))
        )
        fits = F.col("looks").bitwiseAND(F.expr("shiftleft(1, kind)")) != 0
        doubt = F.exp(F.sum(F.log(1 - F.col("trust"))))
        scored = stored(
            unknown.join(trusted, "context").where(fits).groupBy("value", "looks", "kind").agg((1 - doubt).alias("score")),
            "identifier-scores",
        )
    best = F.max_by("kind", F.struct("score", -F.col("kind")))
    return scored.where(F.col("score") >= confidence).groupBy("value", "looks").agg(best.alias("kind"))


def _written(spans: Column) -> Column:
    """Spans as `kind:start:end`, comma-joined, by kind, then start."""
    kinds = F.array(*map(F.lit, KINDS))
    text = F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["end"]))
    return F.array_join(text, ",")


def personal_data(documents: DataFrame, least: int = 3, confidence: float = 0.5, passes: int = 3) -> DataFrame:
    """Identifiers in each document (doc_id, text; other columns are ignored), with positions in characters.

    Returns doc_id; n_email, n_ip, n_card and n_phone, the identifiers of known form; base, their spans as
    `kind:start:end`; spans, these and the ones found by context. A context of one to three words counts if at
    least `least` different identifiers follow it and make up the share `confidence` of all that follows it in
    the corpus, each weighted by its own score; copies of a text add nothing to its weight. Null and empty
    texts have no spans. Repeated rows are returned as often, each with its own spans, if their doc_id is unique.
    """
    found = stored(documents.select("doc_id", "text").mapInArrow(_find, _SPANS), "identifiers")
    seen = found.select("doc_id", F.explode("seen").alias("span")).select("doc_id", "span.*")
    values = _discovered(documents, seen.withColumn("context", F.explode("contexts")), least, confidence, passes)
    span = F.struct("kind", "start", "end")
    more = seen.where("seed < 0").join(values, ["value", "looks"]).groupBy("doc_id").agg(F.collect_set(span).alias("more"))
    joined = found.drop("seen").join(more, "doc_id", "left")
    every = F.concat("base", F.coalesce("more", F.array().cast("array<struct<kind: int, start: int, end: int>>")))
    return joined.select(
        "doc_id", *(f"n_{kind}" for kind in KINDS), _written(F.col("base")).alias("base"), _written(every).alias("spans")
    )
