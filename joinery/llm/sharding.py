"""Spread records over shards through a fixed number of virtual slots.

A record's hash decides its slot for good.  Only the map from slots to shards is ever edited, and
it is stored with a version, so that moving data between shards, or adding one, means moving whole
slots and nothing else.  Everything here is DataFrame work; what one task gathers is the list of
slots, whose length is fixed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from joinery.functions.frames import cut
from joinery.session import new_output_dir

SLOTS = 8192


def slot_of(*columns: str, slots: int = SLOTS) -> Column:
    """The virtual slot of a record, from the columns that identify it (nulls are skipped)."""
    return F.pmod(F.xxhash64(*columns), F.lit(slots)).cast("int")


def slot_sizes(records: DataFrame, slots: int = SLOTS) -> DataFrame:
    """(virtual_slot, bytes, records) from records with ``virtual_slot`` and ``size``; empty slots count too, so that
    a map made from them has a shard for every later record."""
    held = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("records"))
    every = records.sparkSession.range(slots).select(F.col("id").cast("int").alias("virtual_slot"))
    return every.join(held, "virtual_slot", "left").fillna(0)


def plan_slots(sizes: DataFrame, shards: int) -> DataFrame:
    """A first map (virtual_slot, bytes, records, shard): each slot, the largest first, goes to the
    shard that holds the fewest bytes so far.  Shard totals differ by at most one slot."""
    listed = sizes.agg(F.sort_array(F.collect_list(F.struct("bytes", "virtual_slot", "records")),
                                    asc=False).alias("slots"))
    return _place(listed.withColumn("loads", F.array_repeat(F.lit(0).cast("long"), shards)))


def rebalance(slot_map: DataFrame, sizes: DataFrame, shards: int) -> DataFrame:
    """The map edited for today's sizes and number of shards, moving few slots.

    A shard keeps its slots, the largest first, up to an equal share of all bytes; slots beyond
    that, new slots and those of shards that are gone go to the emptiest shards.
    """
    held = sizes.join(slot_map.select("virtual_slot", "shard"), "virtual_slot", "left").withColumn(
        "shard", F.when(F.col("shard") < shards, F.col("shard")))
    share = sizes.agg((F.sum("bytes") / shards).alias("share"))
    so_far = Window.partitionBy("shard").orderBy(F.desc("bytes"), "virtual_slot").rowsBetween(
        Window.unboundedPreceding, 0)
    held = held.withColumn("filled", F.sum("bytes").over(so_far)).join(F.broadcast(share)).withColumn(
        "stays", F.col("shard").isNotNull() & (F.col("filled") <= F.col("share")))
    kept = held.where("stays").select("virtual_slot", "bytes", "records", "shard")
    loads = kept.groupBy("shard").agg(F.sum("bytes").alias("load")).agg(
        F.map_from_entries(F.collect_list(F.struct("shard", "load"))).alias("load"))
    moved = held.where("NOT stays").agg(F.sort_array(F.collect_list(
        F.struct("bytes", "virtual_slot", "records")), asc=False).alias("slots"))
    start = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)),
                        lambda i: F.coalesce(F.try_element_at("load", i), F.lit(0).cast("long")))
    return kept.unionByName(_place(moved.join(F.broadcast(loads)).withColumn("loads", start)))


def _place(listed: DataFrame) -> DataFrame:
    """Deal ``slots`` one after another to the shard with the smallest of ``loads``."""
    def deal(state, slot):
        shard = F.array_position(state["loads"], F.array_min(state["loads"])).cast("int") - 1
        loads = F.transform(state["loads"], lambda load, i: F.when(
            i == shard, load + slot["bytes"]).otherwise(load))
        return F.struct(loads.alias("loads"), F.concat(state["shards"], F.array(shard)).alias("shards"))

    start = F.struct(F.col("loads"), F.array().cast("array<int>").alias("shards"))
    dealt = F.aggregate("slots", start, deal, lambda state: state["shards"])
    return listed.select(F.explode(F.arrays_zip(F.col("slots"), dealt.alias("shard"))).alias("x")).select(
        "x.slots.virtual_slot", "x.slots.bytes", "x.slots.records", "x.shard")


def publish_map(slot_map: DataFrame, folder: str, version: int) -> DataFrame:
    """Store the map as one version of the table in ``folder`` and read it back."""
    path = f"{folder}/version={version}"
    slot_map.coalesce(1).write.parquet(path)
    return slot_map.sparkSession.read.parquet(path)


def positions(records: DataFrame, slot_map: DataFrame, order: list[str]) -> DataFrame:
    """Add ``shard`` and ``slot``, the record's place in its shard counted from 0.

    A shard is its virtual slots one after another: places are counted within each virtual slot,
    and the records of the shard's earlier slots are added from the map, so no task sorts a shard.
    """
    earlier = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(
        Window.unboundedPreceding, -1)
    first = slot_map.select("virtual_slot", "shard",
                            F.coalesce(F.sum("records").over(earlier), F.lit(0)).alias("first"))
    place = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(*order)) - 1
    return records.withColumn("place", place).join(first, "virtual_slot").withColumn(
        "slot", (F.col("first") + F.col("place")).cast("long")).drop("first", "place")


def shard_documents(documents: DataFrame, shards: int = 16) -> DataFrame:
    """One row per document: its bytes, checksum, virtual slot, shard and place in the shard.

    Shards hold nearly equal numbers of bytes (the UTF-8 text and one end byte; a null text counts
    as empty).  The slot comes from the id and the text together, so rows without an id spread too;
    rows that repeat exactly share a slot.  An empty table gives no rows.
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit("").cast("binary"))
    records = cut(documents.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                                   F.crc32(text).alias("text_crc32")).withColumn(
        "virtual_slot", slot_of("doc_id", "text_crc32")))
    folder = new_output_dir(documents.sparkSession, "slot-map")
    slot_map = publish_map(plan_slots(slot_sizes(records), shards), folder, 1)
    return positions(records, slot_map, ["doc_id", "text_crc32", "size"])
