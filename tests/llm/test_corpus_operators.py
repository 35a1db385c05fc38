"""Corpus operators against plain Python versions, round trips and odd rows."""

import re
import time
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from eventlake.llm import (
    html_text,
    inner_product_search,
    line_duplicates,
    line_frequency,
    near_duplicates,
    repeated_passages,
    sequence_packing,
    source_mixing,
    toxicity,
    url_filter,
)
from eventlake.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_quality_measures(documents, no_documents, rows):
    judged = line_frequency.judged(line_frequency.measured_by_host(documents)).collect()
    for row in judged:
        text = rows[row.doc_id][1] or ""
        words = WORD.findall(text)
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        repeated = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert (row.n_dup_lines, row.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
    assert line_frequency.judged(line_frequency.measured_by_host(no_documents)).count() == 0


def test_lines_common_to_a_host_are_boilerplate(spark):
    own = [" ".join(f"w{n}x{k}" for k in range(30)) for n in range(40)]
    texts = [(n, f"{text}\nAll rights reserved here", "h") for n, text in enumerate(own)]
    texts += [(100 + n, own[0], "h") for n in range(40)]  # copies do not make their own lines boilerplate
    documents = spark.createDataFrame(texts, "doc_id long, text string, source string")
    judged = line_frequency.judged(line_frequency.measured_by_host(documents))
    cleaned = judged.select("doc_id", "kept", line_frequency.without_boilerplate().alias("text")).collect()
    assert all(row.kept and "rights" not in row.text for row in cleaned)
    assert {row.text for row in cleaned} == set(own)


def test_repeated_passages_are_cut_to_the_byte(documents, no_documents, rows):
    texts = {n: (text or "").encode() for n, text, *_ in rows}
    first = {}
    for n, text in texts.items():
        for at in range(len(text) - 49):
            first.setdefault(text[at : at + 50], n)
    for row in repeated_passages.without_repeated_passages(documents).collect():
        text = texts[row.doc_id]
        gone = bytearray(len(text))
        for at in range(len(text) - 49):
            if first[text[at : at + 50]] < row.doc_id:
                gone[at : at + 50] = b"\1" * 50
        assert bytes(row.kept) == bytes(byte for byte, cut in zip(text, gone) if not cut)
        assert row.n_removed == sum(gone) and row.n_spans == len(re.findall(b"\1+", bytes(gone)))
    assert repeated_passages.without_repeated_passages(no_documents).count() == 0


def test_near_duplicate_groups(documents, no_documents, rows):
    sets, label = {}, {}
    for n, text, *_ in rows:
        words = WORD.findall((text or "").lower())
        sets[n] = set(zip(words, words[1:])) if len(words) > 1 else {tuple(words)} - {()}
        label[n] = n
    for a in sets:
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                old, new = sorted((label[a], label[b]), reverse=True)
                label = {n: new if x == old else x for n, x in label.items()}
    found = near_duplicates.near_duplicate_groups(documents, words=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        n: (len(sets[n]), label[n], label[n] == n) for n in sets
    }
    assert near_duplicates.near_duplicate_groups(no_documents).count() == 0


def test_components_of_a_long_path_and_a_star(spark):
    links = [(n, n + 1) for n in range(20)] + [(100, 101 + n) for n in range(30)] + [(7, 7), (None, 3)]
    labels = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {row.node: row.label for row in labels} == {n: 0 for n in range(21)} | {n: 100 for n in range(100, 131)}
    assert len(labels) == 52


def test_nearest_vectors_are_exact_with_ties(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(700, 6)).astype("float32")
    points[50:90] = points[0]
    table = [(n, p.tolist(), "clash") for n, p in enumerate(points)] + [(900, None, ""), (901, [1.0, None], ""), (902, [float("nan")] * 6, "")]
    vectors = inner_product_search.quantised(spark.createDataFrame(table, "vec_id long, embedding array<float>, rank string"))
    found = inner_product_search.top_inner_products(vectors, vectors.where("vec_id % 50 = 0"), k=5).collect()
    whole = np.floor(256 * points.astype(float))
    expected = set()
    for query in range(0, 700, 50):
        scores = whole @ whole[query]
        order = [n for n in np.lexsort((np.arange(700), -scores)) if n != query][:5]
        expected |= {(query, rank, n, int(scores[n])) for rank, n in enumerate(order, 1)}
    assert {tuple(row) for row in found} == expected


def test_packing_is_lossless_and_fits(documents, no_documents, rows):
    lengths = (16, 64, 256)
    packed = sequence_packing.packed_sequences(documents, lengths).toPandas()
    texts = packed.sort_values("first_word").groupby("doc_id").text.apply("".join).to_dict()
    assert texts == {n: text for n, text, *_ in rows if WORD.search(text or "")}
    for _, pieces in packed.sort_values("place").groupby("sequence_id"):
        used = pieces.n_words.sum()
        assert pieces.place.to_list() == (pieces.n_words.cumsum() - pieces.n_words).to_list()
        assert pieces.sequence_length.iloc[0] == min(length for length in lengths if length >= used)
    assert sequence_packing.packed_sequences(no_documents).count() == 0


def test_lines_one_edit_apart_keep_the_earliest(spark):
    line = "the quick brown fox jumps over the lazy dog"
    texts = [line, line.replace("quick", "quack"), line + "s", line[1:], line.replace("quick", "slick"), "short", "short", None, ""]
    frame = spark.createDataFrame([(n, text, "clash") for n, text in enumerate(texts)], "doc_id long, text string, place string")
    left = {row.doc_id: row.text for row in line_duplicates.without_repeated_lines(frame).collect()}
    assert left == {n: "" if n in (1, 2, 3, 6) else text for n, text in enumerate(texts)}


def test_short_lines_go_only_if_equal(spark):
    texts = ["Part 1\n\nRead more", "Part 2\n\nRead more ", "Part 1\nx\nx\n \n"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    left = {row.doc_id: (row.text, row.n_removed_lines) for row in line_duplicates.without_repeated_lines(frame).collect()}
    assert left == {0: (texts[0], 0), 1: ("Part 2\n", 1), 2: ("x\n \n", 2)}


def test_mix_meets_targets_and_repeats_itself(spark):
    rows = [(n, "word " * (n % 90), "abcd"[n % 4] if n % 5 else None) for n in range(3000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = source_mixing.taken_words(documents).toPandas().sort_values("doc_id")
    assert (taken.taken <= 2 * taken["size"]).all() and len(taken) == 3000
    taken["source"] = [str(rows[n][2]) for n in taken.doc_id]
    by_source = taken.groupby("source").agg(taken=("taken", "sum"), target=("target", "first"))
    assert (abs(by_source.taken / by_source.target - 1) < 0.02).all()
    assert abs(by_source.target.sum() - 1.5 * taken["size"].sum()) < 1
    again = source_mixing.taken_words(documents.repartition(7)).toPandas().sort_values("doc_id")
    assert again.taken.to_list() == taken.taken.to_list()
    mixed = source_mixing.mixed_documents(documents)
    words = mixed.groupBy("doc_id").agg(F.sum(F.size(F.split(F.trim("text"), " +"))).alias("n")).collect()
    assert {row.doc_id: row.n for row in words} == {row.doc_id: row.taken for row in taken.itertuples() if row.taken}


def test_url_rules_and_classifier(spark):
    urls = ["HTTP://WWW.Casino-Slots.example.org/en/1?x#y", "https://news.example.org/en/9", "http://a.shop.example/x/1", "no url", None]
    rules = [url_filter.UrlRule("shop.example", "/", "allow"), url_filter.UrlRule("a.shop.example", "/x/", "block")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = url_filter.judge_urls(pages, rules, url_filter.train(url_filter.labelled_urls(spark))).orderBy("page_id").collect()
    assert [(r.host, r.path) for r in found] == [
        ("www.casino-slots.example.org", "/en/1"), ("news.example.org", "/en/9"), ("a.shop.example", "/x/1"), ("", ""), ("", "")
    ]
    assert [r.verdict for r in found][:3] == ["block", "allow", "block"] and found[2].rule == "a.shop.example/x/"


def test_toxicity_on_held_out_texts(spark):
    # Invented texts; a few mild insults mark the toxic ones.
    rng = np.random.default_rng(1)
    calm, rude = [f"{a}{b}" for a in "table river green stone paper".split() for b in "abcdefgh"], ["idiot", "worthless", "stupid"]
    texts = [" ".join(rng.choice(calm + rude * (5 * (n % 2)), 80)) for n in range(400)]
    documents = spark.createDataFrame([*enumerate(texts), (400, None), (401, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(n, n % 2) for n in range(400)], "doc_id long, toxic int")
    model = toxicity.train_on_labels(documents, labels.where(~toxicity.held_out()))
    scores = {row.doc_id: row.score for row in toxicity.toxicity_scores(documents, model).collect()}
    tested = [row.doc_id for row in labels.where(toxicity.held_out()).collect()]
    assert np.mean([(scores[n] >= 0.5) == n % 2 for n in tested]) > 0.95
    assert scores[400] < 0.5 and scores[401] < 0.5


def test_toxic_text_is_found_behind_clean_ones(spark):
    """Invented texts; a few mild insults mark the toxic ones, which stand behind up to eight clean ones."""
    draws = np.random.default_rng(8)
    plain = ["".join(draws.choice(list("aeinorstlu"), draws.integers(2, 9))) for _ in range(3000)]
    clean = [" ".join(draws.choice(plain, 150)) for _ in range(900)]
    insults = ["blockhead", "numbskull", "dimwit", "nitwit"]
    bad = [" ".join(word if n % 30 else draws.choice(insults) for n, word in enumerate(text.split())) for text in clean[:350]]
    model = toxicity.train(clean[350:800] + bad[:300], [False] * 450 + [True] * 300)
    for before in (0, 1, 3, 8):
        long = [" ".join([*draws.choice(clean[800:], before), text]) for text in bad[300:]]
        ordinary = [" ".join(draws.choice(clean[800:], before + 1)) for _ in range(50)]
        scores = model.scorer()(pa.array(long + ordinary))
        assert (scores[:50] >= 0.5).mean() > 0.9 and (scores[50:] >= 0.5).mean() < 0.1


def test_toxic_words_count_inside_compounds():
    # Invented texts with a mild insult.
    rng = np.random.default_rng(1)
    calm = [f"{a}{b}" for a in "table river green stone paper".split() for b in "abcdefgh"]
    texts = [" ".join(rng.choice(calm + ["idiot", "worthless"] * (5 * (n % 2)), 80)) for n in range(100)]
    model = toxicity.train(texts, [n % 2 == 1 for n in range(100)])
    plain = " ".join(rng.choice(calm, 80))
    harmless, compound = model.scorer()(pa.array([plain, plain + " vollidiot" * 30]))
    assert harmless < 0.5 <= compound


def test_main_text_of_pages():
    article = "<html><head><title>T</title></head><body><nav><a>Menu</a></nav><article><header><h1>Head</h1></header><p>One &amp; <b>two<br>three</p><div class='comments'><p>me too</p></div></article><footer>(c)</footer>"
    assert html_text.main_text(article) == "Head\n\nOne & two three"
    long = "A sentence of some length, with a comma. " * 5
    plain = f"<body><ul><li>Home<li>News</ul><div><p>{long}<p>{long}</div><form>Mail</form><script>x='</p>'</script>"
    assert html_text.main_text(plain) == f"{long.strip()}\n\n{long.strip()}"
    assert html_text.main_text("") == ""
    for rest in ("<script>let a = 1;", "<script>'</b>' + 1", "<script>a</script >", "<!-- left open", "<style>p {"):
        assert html_text.main_text(f"<p>{long}</p>{rest}") == long.strip()
    begun = time.monotonic()
    assert html_text.main_text(f"<p>{long}</p>" + "<a href=x " * 20_000).startswith(long.strip())
    assert time.monotonic() - begun < 1


def test_main_text_beside_cards_and_inside_layout_elements():
    story = "A sentence of some length, with a comma. " * 5
    text = f"{story.strip()}\n\n{story.strip()}"
    cards = "<article><h3>Card</h3><p>Read this too.</p></article>" * 4
    assert html_text.main_text(f"<body><div><h1>Head</h1><p>{story}<p>{story}</div><div>{cards}</div>") == f"Head\n\n{text}"
    article = f"<article><p>{story}<p>{story}</article><div class='sidebar'><p>{story}</div>"
    for name in ("content-sidebar-wrap", "layout has-sidebar", "sidebar-layout"):
        assert html_text.main_text(f"<body><div class='{name}'>{article}</div><p>Imprint") == text
    assert html_text.main_text(f"<body><div class='sidebar-layout'><div><p>{story}<p>{story}</div></div>") == text
    assert html_text.main_text(f"<html><head><meta charset='utf-8'><title>T</title><body>{article}") == text
    assert html_text.main_text(f"<body><form action='/'><div><p>{story}<p>{story}</div></form>") == text


def test_groups_of_many_edited_copies_stay_whole(spark):
    base = [f"w{n}" for n in range(60)]
    texts = [" ".join(w if (n * 7 + k * 13) % 61 else f"e{n}" for k, w in enumerate(base)) for n in range(300)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = defaultdict(set)
    for row in near_duplicates.near_duplicate_groups(frame, words=2).collect():
        sets[row.component_id].add(row.doc_id)
    assert len(sets) == 1


def test_another_seed_mixes_other_words_in_equal_numbers(spark):
    text = " ".join(f"w{n}" for n in range(640))
    documents = spark.createDataFrame([(n, text, "ab"[n % 4 == 0]) for n in range(60)], "doc_id long, text string, source string")
    one, other = ({r.doc_id: (r.source_size, r.taken) for r in source_mixing.taken_words(documents, seed).collect()} for seed in (1, 2))
    assert one != other
    for source_size in {size for size, _ in one.values()}:
        assert len({sum(taken for size, taken in mix.values() if size == source_size) for mix in (one, other)}) == 1


def test_block_order_visits_every_block_of_very_large_sources(spark):
    blocks = 10**13 + 7
    slots = [*range(100), *range(blocks - 100, blocks)]
    step, shift = 1_000_000_007, 123_456_789_012
    placed = spark.createDataFrame([(s, blocks, step, shift) for s in slots], "slot long, blocks long, step long, shift long").select(
        "slot", source_mixing._permuted(*map(F.col, ("slot", "blocks", "step", "shift"))).alias("place")
    )
    assert {tuple(r) for r in placed.collect()} == {(s, (s * step + shift) % blocks) for s in slots}
