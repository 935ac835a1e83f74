"""Sharding through fixed virtual slots, using only built-in Spark functions.

Each record is permanently hashed to one of thousands of slots. A small, versioned map assigns each
slot to a shard. Rebalancing or changing the shard count updates that map, so only the records in
reassigned slots have to be copied.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultscope.llm.frames import hash_bucket, long_array, temp_column_name
from faultscope.sinks.commits import Folder

NUM_SLOTS = 4096
SKEW_TOLERANCE = 0.01

_LANES_PER_SLOT = 256


@dataclass(frozen=True)
class SlotMap:
    """One version of the map from slots to shards.

    Records with the same ``group_col`` share a slot, except for the ``spread_groups`` chosen in the
    first version, which are salted with ``id_col`` across all slots. Later versions never change a
    record's slot.
    """

    id_col: str
    group_col: str
    shards: int
    shard_of_slot: tuple[int, ...]
    spread_groups: tuple[int, ...] = ()
    version: int = 0

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, version: int | None = None
    ) -> "SlotMap":
        """Read a version of the map stored at ``path``, defaulting to the latest."""
        folder = Folder(spark, path)
        commit = (
            folder.last_commit() if version is None else folder.read_commit(version)
        )
        if not commit.content:
            raise FileNotFoundError(f"no slot map is stored at {path}")
        tuple_fields = {
            name: tuple(commit.content[name])
            for name in ("shard_of_slot", "spread_groups")
        }
        return cls(**commit.content | tuple_fields)

    @property
    def is_spread(self) -> Column:
        """Whether a record belongs to one of the ``spread_groups``."""
        return F.array_contains(
            long_array(self.spread_groups), F.xxhash64(self.group_col)
        )

    @property
    def slot(self) -> Column:
        """The slot of a record."""
        group_hash = F.xxhash64(self.group_col)
        key = F.when(self.is_spread, F.xxhash64(group_hash, self.id_col)).otherwise(
            group_hash
        )
        return F.pmod(key, F.lit(len(self.shard_of_slot))).cast("int")

    def moved_slots(self, previous: "SlotMap") -> list[int]:
        """List the slots assigned to a different shard than in ``previous``."""
        pairs = zip(self.shard_of_slot, previous.shard_of_slot, strict=True)
        return [
            slot
            for slot, (new_shard, old_shard) in enumerate(pairs)
            if new_shard != old_shard
        ]


def balance_slots(
    records: DataFrame,
    path: str,
    num_shards: int,
    id_col: str = "doc_id",
    group_col: str = "text",
    size_col: str = "size",
    num_slots: int = NUM_SLOTS,
    tolerance: float = SKEW_TOLERANCE,
    spread_over_bytes: int | None = None,
) -> SlotMap:
    """Commit and return the next version of the map at ``path``, balancing bytes across shards.

    An existing map keeps its columns and slots, and slots move only if a shard was removed or
    deviates from its target size by more than ``tolerance``. An unchanged map is not committed.

    Groups are not split, so a group larger than the target size skews its shard. To salt groups
    above a size threshold instead, pass ``spread_over_bytes`` when creating the first version.

    Null or negative sizes count as 0, null keys form one group, and duplicate rows are all counted.
    Ties go to the lower index. With empty input, slots are distributed evenly. The driver collects
    only one sum per slot and the hash of each group to salt.
    """
    total_size = F.sum(F.greatest(F.col(size_col).cast("long"), F.lit(0))).alias(
        "bytes"
    )
    folder = Folder(records.sparkSession, path)
    commit = folder.last_commit()
    current = SlotMap(id_col, group_col, 0, (-1,) * num_slots)
    if commit.number:
        current = SlotMap.load(records.sparkSession, path, commit.number)
    elif spread_over_bytes is not None:
        group_sizes = records.groupBy(F.xxhash64(group_col)).agg(total_size)
        skewed_groups = dict(
            group_sizes.filter(F.col("bytes") > spread_over_bytes).collect()
        )
        current = replace(current, spread_groups=tuple(sorted(skewed_groups)))
    if not 1 <= num_shards <= len(current.shard_of_slot):
        raise ValueError("shards must be from 1 to the number of slots")

    slot_sizes = dict(records.groupBy(current.slot).agg(total_size).collect())
    shard_of_slot = _rebalance_slots(
        current.shard_of_slot, Counter(slot_sizes), num_shards, tolerance
    )
    updated = replace(current, shards=num_shards, shard_of_slot=shard_of_slot)
    if updated != current:
        updated = replace(updated, version=commit.number + 1)
        folder.commit(commit, asdict(updated))
    return updated


def assign_shards(records: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add or replace ``virtual_slot``, ``shard`` and ``is_spread`` without a shuffle."""
    shard = long_array(slot_map.shard_of_slot)[slot_map.slot].cast("int")
    new_columns = {
        "virtual_slot": slot_map.slot,
        "shard": shard,
        "is_spread": slot_map.is_spread,
    }
    return records.withColumns(new_columns)


def with_positions(records: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Apply :func:`assign_shards` and add each record's zero-based ``position`` in its shard.

    Records are ordered by slot, so each slot is a contiguous range of its shard, and then by a hash
    of their id; duplicate rows get consecutive positions. Each bucket (1/256 of a slot) is sorted
    independently and offset by the cumulative row count of the preceding buckets.
    """
    bucket_col = temp_column_name()
    offset_col = temp_column_name()
    sharded = assign_shards(records, slot_map)
    bucket_in_slot = hash_bucket(_LANES_PER_SLOT, F.lit("lane"), slot_map.id_col)
    sharded = sharded.withColumn(
        bucket_col, sharded.virtual_slot.cast("long") * _LANES_PER_SLOT + bucket_in_slot
    )
    preceding_rows = F.sum("count").over(
        Window.partitionBy("shard").orderBy(bucket_col)
    ) - F.col("count")
    offsets = (
        sharded.groupBy("shard", bucket_col)
        .count()
        .select(bucket_col, preceding_rows.alias(offset_col))
    )
    bucket_window = Window.partitionBy(bucket_col).orderBy(
        slot_map.id_col, F.xxhash64(slot_map.group_col)
    )
    position = F.col(offset_col) + F.row_number().over(bucket_window) - 1
    return (
        sharded.join(offsets, bucket_col)
        .withColumn("position", position)
        .drop(bucket_col, offset_col)
    )


def write_shards(records: DataFrame, slot_map: SlotMap, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard, with each file sorted by slot."""
    sharded = assign_shards(records, slot_map).hint("rebalance", "shard")
    sharded.sortWithinPartitions("shard", "virtual_slot").write.partitionBy(
        "shard"
    ).parquet(path)


def _rebalance_slots(
    shard_of_slot: Sequence[int], slot_sizes: Counter, num_shards: int, tolerance: float
) -> tuple[int, ...]:
    """Evict slots from overloaded shards, then greedily assign the free slots, largest first."""
    target_load = slot_sizes.total() / num_shards
    loads = Counter(dict.fromkeys(range(num_shards), 0))
    for slot, shard in enumerate(shard_of_slot):
        loads[shard] += slot_sizes[slot]
    if set(shard_of_slot) == set(range(num_shards)):
        if all(
            abs(load - target_load) <= tolerance * target_load
            for load in loads.values()
        ):
            return tuple(shard_of_slot)

    # Balance empty slots by count, since they will receive records later.
    empty_quota = -(
        sum(not slot_sizes[slot] for slot in range(len(shard_of_slot))) // -num_shards
    )
    loads, empty_counts, assignments = [0] * num_shards, [0] * num_shards, {}

    def assign_slot(slot: int, shard: int) -> None:
        assignments[slot] = shard
        loads[shard] += slot_sizes[slot]
        empty_counts[shard] += not slot_sizes[slot]

    largest_first = sorted(
        range(len(shard_of_slot)), key=lambda slot: -slot_sizes[slot]
    )
    for slot in largest_first:
        if 0 <= (shard := shard_of_slot[slot]) < num_shards:
            fits = loads[shard] == 0 or loads[shard] + slot_sizes[slot] <= target_load
            if fits if slot_sizes[slot] else empty_counts[shard] < empty_quota:
                assign_slot(slot, shard)
    for slot in largest_first:
        if slot not in assignments:
            usage = loads if slot_sizes[slot] else empty_counts
            assign_slot(slot, usage.index(min(usage)))
    return tuple(assignments[slot] for slot in range(len(shard_of_slot)))
