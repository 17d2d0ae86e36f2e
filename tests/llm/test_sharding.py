"""Tests for k-d tree sharding."""

import random
import zlib
from collections import Counter

from earnspan.llm.sharding import shard_documents, write_shards
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import make_df, get_physical_plan, rows_of


def test_partitions_grid_into_quadrants(spark):
    rows = [(8 * x + y, f"{x}{y}", x, y) for x in range(8) for y in range(8)]
    docs = make_df(spark, "doc_id long, text string, x int, y int", rows)
    assignments = shard_documents(
        docs, target_bytes=16 * 18, dimensions=["x", "y"], bins=4
    )
    expected = [(doc_id, 2 * (x // 4) + y // 4) for doc_id, _, x, y in rows]
    assert rows_of(assignments.select("doc_id", "shard")) == expected
    assert "Python" not in get_physical_plan(assignments)


def test_balances_shards_despite_duplicate_text_skew(spark):
    rng = random.Random(0)
    texts = [generate_text(rng, rng.randint(5, 30)) for _ in range(1500)] * 2 + [
        generate_text(rng, 20)
    ] * 1500
    rows = [
        (n, text, rng.choice("eeefd"), rng.choice("aabc"))
        for n, text in enumerate(texts)
    ]
    assignments = (
        shard_documents(documents(spark, rows), shards=5)
        .toPandas()
        .sort_values("doc_id")
    )
    shards = assignments.groupby("shard")
    assert list(shards.groups) == [0, 1, 2, 3, 4]
    assert (
        abs(shards["size"].sum() - assignments["size"].sum() / 5)
        <= 2 * assignments["size"].max()
    ).all()
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in shards.slot)
    assert (
        assignments.shard.iloc[:1500].tolist()
        == assignments.shard.iloc[1500:3000].tolist()
    )


def test_assigns_and_writes_each_edge_case_row_exactly_once(spark, tmp_path):
    docs = documents(spark, make_edge_case_rows())
    assignments = shard_documents(docs, shards=2)
    encoded = [
        (doc_id, (text or "").encode()) for doc_id, text, *_ in make_edge_case_rows()
    ]
    expected = [(doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in encoded]
    assert Counter(row[:3] for row in assignments.collect()) == Counter(expected)

    write_shards(docs, assignments, str(tmp_path / "shards"))
    output_df = spark.read.parquet(str(tmp_path / "shards"))
    assert rows_of(output_df.drop("shard", "slot")) == rows_of(
        docs.drop("shard", "slot")
    )
    assert output_df.select("shard", "slot").distinct().count() == len(expected)


def test_empty_input_returns_no_rows(spark):
    assert shard_documents(documents(spark, []), shards=3).count() == 0
