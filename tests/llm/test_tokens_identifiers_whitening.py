"""Token alignment, personal data and whitening against plain Python versions, on small and odd rows."""

import hashlib
import os
import re
import time
import tracemalloc
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from eventlake.llm import personal_data, token_alignment, whitening

# Made-up texts: control strings as plain text, an unencodable mark, copies, odd white space, several scripts.
ODD_TEXTS = ["a <|endoftext|> b <s>", "under ▁ mark", "  two  spaces\n\n\ttab ", "漢字 \U0001f600é café", "café", "café"]


@pytest.fixture(scope="module")
def vocabulary_files():
    folder = os.environ["TOKENIZER_DIR"]
    return [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def spans_of(tokens):
    end = 0
    for token in tokens:
        yield end, end + len(token)
        end += len(token)


def test_tokens_are_aligned_by_byte(spark, rows, no_documents, vocabulary_files):
    a_side = Tokenizer.from_file(vocabulary_files[0])
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_file=vocabulary_files[1])
    a_bytes, b_bytes = token_alignment.byte_level_tokens(a_side), token_alignment.piece_tokens(b_side)
    texts = dict(enumerate([text for _, text, *_ in rows] + ODD_TEXTS))
    expected, links = {}, {}
    for n, text in texts.items():
        a = a_side.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_side.encode(text) if text else []
        if b"".join(a_bytes[i] for i in a) != b"".join(b_bytes[i] for i in b):
            a, b = [], []
        a_spans, b_spans = list(spans_of(a_bytes[i] for i in a)), list(spans_of(b_bytes[i] for i in b))
        links[n] = []
        for i, (start, end) in zip(a, a_spans, strict=True):
            links[n] += [(i, j) for j, (low, high) in zip(b, b_spans, strict=True) if low < end and start < high]
        ends = sorted({end for _, end in a_spans} & {end for _, end in b_spans})
        groups, low = [], 0
        for high in ends:
            sides = [[str(i) for i, (_, end) in zip(ids, spans, strict=True) if low < end <= high] for ids, spans in ((a, a_spans), (b, b_spans))]
            groups.append("|".join(map(",".join, sides)))
            low = high
        expected[n] = (len(a), len(b), ";".join(groups))
    assert expected[len(rows) + 1] == (0, 0, "") and expected[len(rows)][0] > 0
    counts = Counter(pair for pairs in links.values() for pair in pairs)
    highest = {}
    for (_, b), count in counts.items():
        highest[b] = max(count, highest.get(b, 0))

    documents = spark.createDataFrame([(n, text, "clash") for n, text in texts.items()], "doc_id long, text string, chunk string").repartition(3)
    found = token_alignment.aligned_tokens(documents, *vocabulary_files).collect()
    assert len(found) == len(texts)
    for row in found:
        n_a, n_b, groups = expected[row.doc_id]
        own = links[row.doc_id]
        assert (row.n_a, row.n_b, row.n_links) == (n_a, n_b, len(own))
        assert row.n_groups == (groups.count(";") + 1 if groups else 0)
        assert row.groups_sha256 == (hashlib.sha256(groups.encode()).hexdigest() if groups else "")
        assert row.n_best == sum(counts[pair] == highest[pair[1]] for pair in own)
        assert row.count_sum == sum(counts[pair] for pair in own)
    written = {row.doc_id: row.groups for row in token_alignment.token_groups(documents, *vocabulary_files).collect()}
    assert written == {n: groups for n, (_, _, groups) in expected.items()}
    assert token_alignment.aligned_tokens(no_documents, *vocabulary_files).count() == 0


EMAIL, IP, CARD, PHONE = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
)


def passes_luhn(digits):
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def plain_spans(text):
    spans = [("email", m) for m in re.finditer(EMAIL, text)]
    spans += [("ip", m) for m in re.finditer(IP, text) if max(int(part) for part in m[0].split(".")) <= 255]
    for kind, pattern, sizes in (("card", CARD, range(16, 20)), ("phone", PHONE, range(8, 16))):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if len(digits) in sizes and (kind == "phone" or passes_luhn(digits)):
                spans.append((kind, m))
    return ",".join(f"{kind}:{m.start()}:{m.end()}" for kind, m in spans)


# Made-up identifiers, well and badly formed, beside each other.
PIECES = [
    "a.b@c.example.com", "x@y", "@a.b", "a@b.c_d@e.f", "a@@b.c", "1.2.3.4", "1.2.3.4.5.6.7.8", "300.1.1.1", "0001.02.3.255", "1.2.3",
    "4111 1111 1111 1111", "4111-1111-1111-1112", "41111111111111111111111", "+1 (555) 010-9999", "+1", "++44 20", "+1 2 3 4 5 6 7 8 ",
    "\U0001f600", "word", "-", " ", " ", "\n", "+", ".", "9", "%_x", "5500 0000 0000 0004",
]


def test_encoding_many_texts_holds_little_more_than_their_ids(vocabulary_files):
    with open(vocabulary_files[0], encoding="utf-8") as vocabulary, open(vocabulary_files[1], "rb") as model:
        aligner = token_alignment.TokenAligner(vocabulary.read(), model.read())
    texts = [" ".join(f"{n * k % 9973:x}" for k in range(200)) for n in range(400)]
    tracemalloc.start()
    try:
        a, b = aligner.encode(texts)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 40 * (len(a.ids) + len(b.ids))


def test_known_identifiers_equal_the_plain_patterns(spark, no_documents):
    draws = np.random.default_rng(3)
    texts = ["".join(draws.choice(PIECES, draws.integers(1, 12))) for _ in range(1500)] + [None, "", "1" * 5000 + ".1.1.1"]
    documents = spark.createDataFrame([(n, text) for n, text in enumerate(texts)], "doc_id long, text string").repartition(3)
    for row in personal_data.personal_data(documents).collect():
        text = texts[row.doc_id] or ""
        expected = plain_spans(text) if len(text) < 5000 else ""
        assert row.base == expected, text
        assert set(filter(None, row.base.split(","))) <= set(row.spans.split(","))
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [expected.count(kind) for kind in personal_data.KINDS]
    assert personal_data.personal_data(no_documents).count() == 0


def test_contexts_reveal_identifiers_of_other_forms(spark):
    """Made-up notes: a context seen before phone numbers marks a local number; before other things it marks none."""
    texts = [f"Please ring me on +1 (555) 010-{1000 + n} today" for n in range(6)]
    texts += [f"write to user{n}@mail.example.com soon" for n in range(6)]
    texts += [f"the price of item{'abcdefgh'[n % 8]} was low" for n in range(40)]
    texts += ["of +1 (555) 010-2000", "of +1 (555) 010-2001", "of +1 (555) 010-2002"]
    local, spelt, plain = len(texts), len(texts) + 1, len(texts) + 2
    texts += ["Please ring me on 555 010 7788 today", "write to jane.roe [at] mail [dot] example [dot] com soon", "a total of 555 010 7788 8 units, ring me on Monday"]
    documents = spark.createDataFrame([(n, text) for n, text in enumerate(texts)], "doc_id long, text string")
    spans = {row.doc_id: row.spans for row in personal_data.personal_data(documents).collect()}
    assert spans[local] == "phone:18:30"
    assert spans[spelt] == "email:9:51"
    assert spans[plain] == ""
    assert all(spans[n].count(":") == 2 * (n < 12 or n >= 52) for n in range(local))


def test_long_texts_are_searched_in_linear_time():
    begun = time.monotonic()
    for text in ("a" * 400_000, "1 " * 200_000, "1." * 200_000, "+1" + "(" * 400_000, "a@" * 200_000, "12:" * 130_000):
        personal_data.lookalikes(text, personal_data.known_identifiers(text))
    assert time.monotonic() - begun < 10


def test_whitening_equals_a_dense_decomposition(spark):
    draws = np.random.default_rng(11)
    values = (draws.standard_normal((300, 9)) @ np.diag([9, 5, 5, 3, 2, 1, 1, 1, 0])).round(3)
    vectors = [(n, [float(x) for x in row], "clash") for n, row in enumerate(values)]
    vectors += [(400 + n, vectors[0][1], "copy") for n in range(50)]
    vectors += [(500, None, ""), (501, [1.0, None] + [0.0] * 7, ""), (502, [float("nan")] * 9, ""), (503, [float("inf")] * 9, ""), (504, [], ""), (505, [1.0], "")]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<float>, vector string").repartition(4)
    found = whitening.whitened(whitening.whole_numbers(table, scale=64, offset=1_000_000), size=16).toPandas()

    x = {n: np.floor(64 * np.float32(vector).astype(float)).astype(int) + 1_000_000 for n, vector, _ in vectors[:350]}
    fit = np.array(sorted({tuple(row) for row in x.values()}))
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    covariance = centred.T @ centred / n
    eigenvalues = np.linalg.eigvalsh(covariance)[::-1]
    assert set(found["vec_id"]) == set(x) and len(found) == 8 * len(x) and (found["n"] == n).all()
    assert found["identity_error"].max() < 1e-9
    wide = found.pivot(index="vec_id", columns="component", values="whitened")
    share = found.groupby("component")["explained"].first().to_numpy()
    np.testing.assert_allclose(share, eigenvalues[:8] / np.trace(covariance), rtol=1e-9)
    # Projections times their deviations, squared and summed, give back each vector's distance from the mean.
    for vec_id, own in wide.iterrows():
        distance = ((x[vec_id] - sums / n) ** 2).sum()
        np.testing.assert_allclose((own.to_numpy() ** 2 * eigenvalues[:8]).sum(), distance, rtol=1e-6)
    deviation = found.groupby("vec_id")["deviation"].first()
    assert all(deviation[k] == sum((n * int(c) - int(s)) ** 2 for c, s in zip(v, sums, strict=True)) for k, v in x.items())


def test_whitening_of_hardly_any_vectors(spark):
    for vectors in ([], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        table = spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
        assert whitening.whitened(whitening.whole_numbers(table, scale=64, offset=0)).count() == 0


def test_equal_eigenvalues_get_vectors_at_right_angles():
    rotation = np.linalg.qr(np.random.default_rng(2).standard_normal((12, 12)))[0]
    matrix = rotation @ np.diag([7.0, 7, 7, 4, 4, 1, 1, 1, 1, 0, 0, 0]) @ rotation.T
    for symmetric in (matrix, np.diag(np.arange(12.0)), np.eye(12)):
        values, vectors = whitening.principal_components(symmetric, 12)
        np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
        np.testing.assert_allclose(symmetric @ vectors, vectors * values, atol=1e-12)
