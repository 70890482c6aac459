"""Stages of the corpus preparation on texts made up for the tests."""

import os

import corpus_pipeline

# Names that the stages use themselves.
CLASHING = ["row_id", "n_words", "kept", "tolerant", "found", "doc", "host", "spans", "share", "component_id"]


def words(name, n=60):
    return " ".join(f"{name}{i}" for i in range(n))


def made_up(spark, rows):
    """Documents with clashing extra columns, each holding its row's text reversed."""
    schema = "doc_id long, text string, source string, n_chars long, " + ", ".join(f"{name} string" for name in CLASHING)
    return spark.createDataFrame([(doc_id, text, "host", len(text or ""), *[str(text)[::-1]] * len(CLASHING)) for doc_id, text in rows], schema)


def test_near_duplicates_are_judged_by_row(spark, scratch):
    first, second, third, fourth = map(words, "abcd")
    rows = [(9, first), (9, first), (2, second), (5, second), (5, third), (4, f"{fourth} end"), (3, fourth), (None, first), (7, ""), (8, None)]
    docs = made_up(spark, rows).repartition(3)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, scratch)
    expected = made_up(spark, [(9, first), (2, second), (5, third), (3, fourth), (None, first), (7, ""), (8, None)])
    assert kept.columns == docs.columns and sorted(map(str, kept.collect())) == sorted(map(str, expected.collect()))


def test_filtering_stages_keep_clean_rows_unchanged(spark, scratch):
    benchmark = [(1, words("item", 30)), (2, words("other", 30)), (3, None)]
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    clean = [(1, words("a")), (2, words("b")), (2, words("b")), (None, words("c", 3000))]
    docs = made_up(spark, [*clean, (4, "too short"), (5, ""), (6, None), (7, "spam " * 90)])
    judged = corpus_pipeline.apply_quality_rules(spark, docs, scratch)
    assert judged.columns == docs.columns and sorted(map(str, judged.collect())) == sorted(map(str, made_up(spark, clean).collect()))
    docs = made_up(spark, [*clean, (5, ""), (6, None), (8, f"{words('x')} {benchmark[0][1]} {words('y')}")])
    free = corpus_pipeline.drop_benchmark_leaks(spark, docs, scratch)
    assert free.columns == docs.columns and sorted(map(str, free.collect())) == sorted(map(str, made_up(spark, [*clean, (5, ""), (6, None)]).collect()))


def test_people_are_masked_in_the_text_alone(spark, scratch):
    docs = made_up(spark, [(1, "write to a.b@c.example now"), (2, None), (3, "")])
    masked = {row.doc_id: row for row in corpus_pipeline.mask_people(spark, docs, scratch).collect()}
    assert (masked[1].text, masked[1].n_chars, masked[1].spans) == ("write to <EMAIL> now", 20, "write to a.b@c.example now"[::-1])
    assert (masked[2].text, masked[3].text) == (None, "")


def test_all_stages_run_one_after_the_other(spark, scratch):
    made_up(spark, [(i, words(f"t{i % 20}x", 80)) for i in range(40)]).write.parquet(os.path.join(scratch, "documents.parquet"))
    spark.createDataFrame([(1, words("t3x", 80))], "item_id long, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    packed = corpus_pipeline.run(spark, scratch).collect()
    assert sorted(row.doc_id for row in packed if row.piece == 0) == [i for i in range(20) if i != 3]


def test_empty_tables_pass_every_stage(spark, scratch):
    spark.createDataFrame([(1, words("item", 30))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, made_up(spark, []), scratch).count() == 0
