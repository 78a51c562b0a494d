"""Exact duplicates against grouping texts in plain Python, over several deliveries."""

import hashlib
import re

import pytest

from ledgerline.llm.digest_index import DigestIndex
from ledgerline.session import work_dir

SCHEMA = "doc_id long, text string, digest string, row int"


def digest(text):
    return hashlib.sha256(re.sub(r"[\x20\x09-\x0D]", "", text or "").encode()).hexdigest()


def plain(rows, known=None):
    """``doc_id: (keep_id, group_size, kept, digest)`` of one delivery after the ``known`` texts."""
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(digest(text), []).append((-len(text or ""), doc_id))
    keep = {k: (known or {}).get(k, min(v)[1]) for k, v in groups.items()}
    return {i: (keep[digest(text)], len(groups[digest(text)]), keep[digest(text)] == i, digest(text)) for i, text in rows}, keep


@pytest.fixture
def index(spark):
    return DigestIndex(spark, work_dir(spark, "index"), 5)


def add(spark, index, rows, delivery):
    docs = spark.createDataFrame([(*x, "clash", 3) for x in rows], SCHEMA).repartition(3)
    return sorted((tuple(x) for x in index.add(docs, delivery).collect()), key=str)


def flat(expected):
    return sorted(((i, *x) for i, x in expected.items()), key=str)


FIRST = [(5, "a b"), (3, "ab"), (4, "a\t b\n"), (9, "ab\x0b  "), (1, None), (2, ""), (6, " \r\n"), (7, "a b"), (8, "A b"), (-3, "long " * 9000), (10, "é"), (11, "é")]


def test_longest_then_smallest_stays(spark, index):
    expected, _ = plain(FIRST)
    assert expected[3][0] == 4 and expected[1][0] == 6
    assert add(spark, index, FIRST, "monday") == flat(expected)


def test_a_later_delivery_meets_the_stored_texts(spark, index):
    _, known = plain(FIRST)
    add(spark, index, FIRST, "monday")
    second = [(20, "a b          "), (21, "new"), (22, "n e w"), (23, None)]
    expected, _ = plain(second, known)
    assert [expected[i][2] for i in (20, 21, 22, 23)] == [False, False, True, False]
    stored = index.entries().count()
    for _ in range(2):  # the second time as after a failure
        assert add(spark, index, second, "tuesday") == flat(expected)
        assert index.entries().count() == stored + 1
    assert add(spark, index, FIRST, "monday") == flat(plain(FIRST)[0])


def test_the_index_outlives_its_session(spark):
    folder = work_dir(spark, "index")
    add(spark, DigestIndex(spark, folder, 5), FIRST, "monday")
    other = spark.newSession()
    spark.sql(f"DROP TABLE {DigestIndex(spark, folder, 5).table}")
    assert DigestIndex(other, folder, 5).entries().count() == len({digest(text) for _, text in FIRST})


def test_the_index_is_not_shuffled(spark, index):
    add(spark, index, FIRST, "monday")
    left = spark.createDataFrame([(b"x",)], "digest binary").repartition(5, "digest")
    plan = left.join(index.entries().hint("merge"), "digest", "left_anti")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and plan.count("Exchange") == 1


def test_repeated_rows_and_an_empty_table(spark, index):
    rows = add(spark, index, [(1, "a"), (1, "a"), (None, "b"), (None, "b")], "monday")
    assert [x[3] for x in rows if x[0] == 1].count(True) == 1 and all(x[1:3] == (1, 2) for x in rows if x[0] == 1)
    assert add(spark, index, [], "tuesday") == []
    assert index.entries().count() == 2
