"""Texts that a join would drop are dropped before they are shuffled, and no match is lost."""

from eventlake.llm import key_filter, line_duplicates


def test_no_match_is_lost_and_few_others_pass(spark):
    rows = spark.range(-10_000, 10_000).selectExpr("id AS key", "'text' AS text")
    wanted = spark.range(-10_000, 10_000, 7).selectExpr("id AS key").union(spark.sql("SELECT CAST(null AS long)"))
    found = key_filter.likely_matches(rows, wanted, "key")
    assert found.columns == rows.columns
    keys = [row.key for row in found.collect()]
    assert set(range(-10_000, 10_000, 7)) <= set(keys)
    assert len(keys) == len(set(keys)) < 3_000


def test_only_lines_that_may_have_a_partner_are_shuffled(spark, monkeypatch):
    passed = []

    def counted(rows, wanted, key):
        found = key_filter.likely_matches(rows, wanted, key)
        passed.append(found.count())
        return found

    monkeypatch.setattr(line_duplicates, "likely_matches", counted)
    # Made-up lines: each is unlike all others, but for one pair that differs by a character.
    lines = [f"{n * 7919:032b} {n} {n * 104729:032b}" for n in range(1, 500)]
    texts = [(n, line) for n, line in enumerate([*lines, lines[0][:-1] + "x"])]
    found = line_duplicates.without_repeated_lines(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {row.doc_id for row in found if row.n_removed_lines} == {499}
    assert passed[0] < 250


def test_texts_without_a_candidate_are_dropped_before_the_shuffle(spark):
    from eventlake.llm.near_duplicates import candidate_texts

    threshold = "spark.sql.autoBroadcastJoinThreshold"
    previous = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as for tables too large to be sent to every task
    try:
        texts = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d")], "doc_id long, text string")
        found = candidate_texts(texts, spark.createDataFrame([(1,), (1,), (3,)], "doc_id long"))
        plan = found._jdf.queryExecution().sparkPlan().toString()
        assert 0 <= plan.index("SortMergeJoin") < plan.index("BroadcastHashJoin")
        assert sorted(row.text for row in found.collect()) == ["a", "b"]
    finally:
        spark.conf.set(threshold, previous)
