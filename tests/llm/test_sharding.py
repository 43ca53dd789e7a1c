import random
from collections import Counter, defaultdict
from itertools import accumulate

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from barlake.llm.sharding import assign_balanced_shards, text_size, write_shards
from barlake.session import temporary_default_conf
from tests.llm.support import documents
from tests.support import collect_sorted_rows


def test_shard_boundaries_follow_cumulative_size(spark, tmp_path):
    texts = [
        None,
        "",
        "é" * 9000,
        *("x" * random.Random(i).randrange(400) for i in range(900)),
    ]
    sizes = [len((text or "").encode()) + 1 for text in texts]
    shards = [
        (2 * end - size) * 8 // (2 * sum(sizes))
        for size, end in zip(sizes, accumulate(sizes))
    ]
    docs = documents(spark, enumerate(texts), ["shard", "position", "size", "row"])
    with temporary_default_conf(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        sharded = assign_balanced_shards(docs, 8, text_size(), ["doc_id"])
        write_shards(sharded, str(tmp_path / "shards"))
    assert collect_sorted_rows(sharded, "doc_id", "shard", "slot") == [
        (i, s, i - shards.index(s)) for i, s in enumerate(shards)
    ]
    files = sorted(tmp_path.glob("shards/*/*.parquet"))
    assert [
        text for file in files for text in pq.read_table(file)["text"].to_pylist()
    ] == texts


def test_colocates_small_groups_and_splits_hot_key(spark):
    texts = (
        [f"{i:030}" for i in range(100) for _ in range(7)]
        + ["hot" * 10] * 400
        + ["long" * 60]
    )
    rows = [*enumerate(texts), *[(None, "hot" * 10)] * 100]
    sharded_rows = assign_balanced_shards(
        documents(spark, rows), 8, text_size(), ["doc_id"], F.col("text")
    ).collect()
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for row in sharded_rows:
        shard_sizes[row.shard] += len(row.text) + 1
        slots_by_shard[row.shard].append(row.slot)
        shards_by_text[row.text].add(row.shard)
    assert len(sharded_rows) == len(rows)
    assert all(
        abs(shard_sizes[shard] - shard_sizes.total() / 8) <= 241 for shard in range(8)
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        "hot" * 10
    ]


def test_fewer_rows_than_shards(spark):
    assert collect_sorted_rows(
        assign_balanced_shards(
            documents(spark, [(1, None)]), 8, text_size(), ["doc_id"]
        )
    ) == [(1, None, 4, 0)]
    assert (
        assign_balanced_shards(
            documents(spark, []), 8, text_size(), ["doc_id"], F.col("text")
        ).count()
        == 0
    )
