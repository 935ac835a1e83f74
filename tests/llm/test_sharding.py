import os
import re
import zlib
from collections import Counter, defaultdict

import pytest

from faultscope.llm.queries import NUM_SHARDS, document_shards
from faultscope.llm.sharding import (
    SlotMap,
    assign_shards,
    balance_slots,
    with_positions,
    write_shards,
)
from tests.llm.support import run_sql, sample_dir, spark_hash, table

pytestmark = pytest.mark.side_by_side


def records(spark, num_rows, text_expr="string(id)"):
    size_expr = "1 + pmod(hash(id), 100) AS size"
    return spark.range(0, num_rows, 1, 2).selectExpr(
        "id AS doc_id", f"{text_expr} AS text", size_expr
    )


def assert_balanced_and_contiguous(rows, num_shards, within):
    loads = Counter()
    positions_by_shard = defaultdict(list)
    for row in rows:
        loads[row.shard] += row["size"]
        positions_by_shard[row.shard].append(row.position)
    assert sorted(loads) == list(range(num_shards))
    assert all(
        abs(load * num_shards / loads.total() - 1) <= within for load in loads.values()
    )
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


def test_adding_shard_limits_data_movement_and_retains_old_versions(spark, folder):
    df = records(spark, 20_000)
    old_map = balance_slots(df, folder, 8)
    assert balance_slots(df, folder, 8) == old_map
    new_map = balance_slots(df, folder, 9)
    assert (old_map.version, new_map.version) == (1, 2)
    assert (SlotMap.load(spark, folder, 1), SlotMap.load(spark, folder)) == (
        old_map,
        new_map,
    )

    rows = with_positions(df, new_map).collect()
    moved_slots = set(new_map.moved_slots(old_map))
    assert_balanced_and_contiguous(rows, 9, within=0.01)
    moved_bytes = sum(row["size"] for row in rows if row.virtual_slot in moved_slots)
    assert moved_bytes < 1.05 / 9 * sum(row["size"] for row in rows)


def test_rebalances_after_shard_removal_and_skewed_growth(spark, folder):
    df = records(spark, 20_000)
    old_map = balance_slots(df, folder, 6)
    skewed_df = df.union(
        assign_shards(df, old_map).filter("shard = 0").select(*df.columns)
    )
    rows = with_positions(skewed_df, balance_slots(skewed_df, folder, 5)).collect()
    assert_balanced_and_contiguous(rows, 5, within=0.01)


def test_hot_key_is_split_and_flagged_only_when_enabled(spark, folder):
    df = records(spark, 12_000, "if(id % 3 = 0, 'hot', string(id div 10))")
    unsplit_df = assign_shards(df, balance_slots(df, f"{folder}/whole", 8))
    assert unsplit_df.select("text", "shard").distinct().count() == 1201
    assert unsplit_df.filter("is_spread").count() == 0

    slot_map = balance_slots(df, f"{folder}/spread", 8, spread_over_bytes=50_000)
    rows = with_positions(df, slot_map).collect()
    assert_balanced_and_contiguous(rows, 8, within=0.01)
    shards_per_key = Counter(
        text for text, _ in {(row.text, row.shard) for row in rows}
    )
    assert shards_per_key.pop("hot") == 8
    assert set(shards_per_key.values()) == {1}
    assert all(row.is_spread == (row.text == "hot") for row in rows)


def test_migrating_moved_slots_reproduces_new_layout(spark, folder):
    df = records(spark, 18_000, "if(id < 300, 'heavy', string(id))")
    old_map = balance_slots(df, folder, 24)
    new_map = balance_slots(df, folder, 40, spread_over_bytes=1000)
    reassignments = {
        slot: new_map.shard_of_slot[slot] for slot in new_map.moved_slots(old_map)
    }
    before, after = (
        assign_shards(df, slot_map).collect() for slot_map in (old_map, new_map)
    )
    assert [reassignments.get(row.virtual_slot, row.shard) for row in before] == [
        r.shard for r in after
    ]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_shard_assignments_match_reference_slot_map(spark, scale):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/{scale}"
    texts = dict(run_sql("SELECT doc_id, encode(text) FROM documents", data_dir))
    slots = {}
    sizes = Counter()
    loads = [0] * NUM_SHARDS
    shard_by_slot = {}
    for text in texts.values():
        slots[text] = spark_hash(spark_hash(text)) % 4096
        sizes[slots[text]] += len(text) + 8
    for slot in sorted(sizes, key=lambda slot: (-sizes[slot], slot)):
        shard_by_slot[slot] = loads.index(min(loads))
        loads[shard_by_slot[slot]] += sizes[slot]
    shards = dict(document_shards(spark, data_dir).select("doc_id", "shard").collect())
    assert shards == {
        doc_id: shard_by_slot[slots[text]] for doc_id, text in texts.items()
    }


def test_handles_edge_case_rows_and_column_name_collisions(spark, folder):
    rows = [
        (None, None, None),
        (1, "", -5),
        (2, "x" * 10**6, 10**6),
        (3, "a", 1),
        (3, "a", 1),
    ]
    schema = (
        "doc_id int, text string, size int, shard string, position string, count string"
    )
    df = table(spark, [(*row, "s", "p", "c") for row in rows], schema)
    sharded_rows = with_positions(df, balance_slots(df, folder, 1)).collect()
    assert Counter(row[:3] for row in sharded_rows) == Counter(rows)
    assert sorted(row[3:6] for row in sharded_rows) == [(0, n, "c") for n in range(5)]


def test_slot_map_from_empty_input_distributes_new_records(spark, folder):
    slot_map = balance_slots(records(spark, 0), f"{folder}/map", 4)
    assert Counter(slot_map.shard_of_slot) == dict.fromkeys(range(4), 1024)
    assert with_positions(records(spark, 0), slot_map).collect() == []
    write_shards(records(spark, 2000), slot_map, f"{folder}/shards")
    counts = dict(
        spark.read.parquet(f"{folder}/shards").groupBy("shard").count().collect()
    )
    assert sum(counts.values()) == 2000 and min(counts.values()) > 400


def test_shards_sample_data_without_python_udfs(spark):
    result = document_shards(spark, sample_dir())
    assert not re.search(
        "Python|Arrow|RDD", result._jdf.queryExecution().executedPlan().toString()
    )
    rows = result.withColumnRenamed("slot", "position").collect()
    assert_balanced_and_contiguous(rows, NUM_SHARDS, within=0.01)
    texts = run_sql(
        "SELECT doc_id, encode(text) FROM documents ORDER BY 1", sample_dir()
    )
    assert sorted(row[:3] for row in rows) == [
        (n, len(t) + 8, zlib.crc32(t)) for n, t in texts
    ]
