from wicketline import session
from wicketline.llm import exact_dedup

SCHEMA = "doc_id bigint, text string, keep_id string"


def found(spark, rows, index):
    result = exact_dedup.deduplicate(spark.createDataFrame(rows, SCHEMA), index)
    return {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in result.collect()}


def test_longest_original_then_smallest_id_stays_and_later_copies_go(spark):
    index = exact_dedup.DigestIndex(spark, session.run_dir(spark, "digest_index"), buckets=4)
    rows = [(1, "a b", "x"), (2, "a  b\t", "x"), (3, " ab \n", None), (4, None, "x"), (5, " \x0b", "x"), (6, "a\u00a0b", "x")]
    first = found(spark, rows, index)
    assert first == {1: (2, 3, False), 2: (2, 3, True), 3: (2, 3, False),
                     4: (5, 2, False), 5: (5, 2, True), 6: (6, 1, True)}
    assert found(spark, rows, index) == first
    assert found(spark, [(7, "ab" + " " * 9, "x"), (8, "new", "x")], index) == {7: (2, 1, False), 8: (8, 1, True)}
    assert index.rows().count() == 4
    # Another session that opens the same folder goes on with it.
    spark.sql(f"DROP TABLE {index.name}")
    again = exact_dedup.DigestIndex(spark, index.path, buckets=4)
    assert again.rows().count() == 4


def test_empty_table(spark):
    index = exact_dedup.DigestIndex(spark, session.run_dir(spark, "digest_index"), buckets=2)
    assert found(spark, [], index) == {}
