"""Divide a corpus into shards of equal size that keep equal texts together.

Balanced label propagation: a shard is a label, and documents with the same text
are neighbours. Documents take the label that most of their neighbours have. As
copies of a text are all neighbours of each other, they agree at once, so what is
left is the balance: from the number of groups of each label and size, largest
first, it is planned how many keep their shard and how many go to another with
room for them. A group is divided only if no shard can hold it whole. Documents
without neighbours then fill what is left, so shards end up with equal numbers.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.llm.lineage import cut


def _per_shard(values: dict[int, int], shard: Column) -> Column:
    """The value of a row's shard."""
    return F.coalesce(*(F.when(shard == s, F.lit(v).cast("long")) for s, v in values.items()))


def _numbered(rows: DataFrame, key: Column, name: str, facts: DataFrame | None = None) -> DataFrame:
    """``rows`` with a number from 0 without gaps among those with the same key.

    ``rows`` has a unique long ``row`` whose upper bits name the partition it was
    made in. Numbers are dealt within each partition and shifted by the counts of
    the partitions before, so no key is sorted in one task. ``facts`` adds columns
    by ``_key`` and leaves out rows whose key it lacks; it is joined to the counts,
    so a frequent key stays spread.
    """
    rows = rows.withColumn("_key", key).withColumn("_part", F.shiftright("row", 33))
    counts = rows.groupBy("_key", "_part").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("_key").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_key", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    if facts is not None:
        offsets = offsets.join(facts, "_key")
    within = F.row_number().over(Window.partitionBy("_key", "_part").orderBy("row")) - 1
    return rows.withColumn(name, within).join(offsets, ["_key", "_part"]).withColumn(name, F.col(name) + F.col("_before")).drop("_key", "_part", "_before")


def plan_moves(groups: dict[tuple[int, int], int], room: dict[int, int]) -> dict[tuple[int, int], list[tuple[int, int]]]:
    """Where groups go, by label and size; ``groups`` has the number of each kind.

    The documents of a kind stand in a line, group by group. The result cuts it
    into pieces, each given by its end and its shard. ``room`` is reduced by what
    is placed.
    """
    plan = {}
    for (label, size), count in sorted(groups.items(), key=lambda kind: (-kind[0][1], kind[0][0])):
        pieces, end = [], 0
        while left := count * size - end:
            group = left % size or size
            fitting = [s for s in room if room[s] >= group]
            if fitting:
                shard = label if label in fitting and group == size else min(fitting, key=room.get)
                taken = group + min(left - group, room[shard] - group) // size * size
            else:
                shard = max(room, key=room.get)
                taken = room[shard]
            room[shard] -= taken
            end += taken
            pieces.append((end, shard))
        plan[label, size] = pieces
    return plan


def propagate(linked: DataFrame, room: dict[int, int]) -> DataFrame:
    """``row`` and ``shard`` for those of ``linked(row, hub)`` that share their hub with others.

    ``room`` has the free places of each shard, and is reduced by those taken.
    """
    spark = linked.sparkSession
    start = F.pmod(F.shiftright("row", 33), F.lit(len(room))).cast("int")
    here = linked.groupBy("hub", start.alias("shard")).agg(F.count("*").alias("near"))
    # ties between shards fall differently for each hub, so that no shard draws them all
    rank = F.struct("near", F.xxhash64("hub", "shard"), "shard")
    groups = here.groupBy("hub").agg(F.max(rank)["shard"].alias("label"), F.sum("near").alias("size")).where("size > 1")
    groups = cut(groups.withColumn("row", F.monotonically_increasing_id()))
    kinds = {(r["label"], r["size"]): r["count"] for r in groups.groupBy("label", "size").count().collect()}
    plan = [(*kind, pieces) for kind, pieces in plan_moves(kinds, room).items()]
    pieces = spark.createDataFrame(plan, "label int, size long, pieces array<struct<end: long, shard: int>>")
    ordered = _numbered(groups, F.struct("label", "size"), "group").join(F.broadcast(pieces), ["label", "size"])
    facts = ordered.select(F.col("hub").alias("_key"), (F.col("group") * F.col("size")).alias("first"), "pieces")
    copies = _numbered(linked, F.col("hub"), "copy", facts)
    piece = F.get(F.filter("pieces", lambda p: p["end"] > F.col("first") + F.col("copy")), F.lit(0))
    return cut(copies.select("row", piece["shard"].alias("shard")))


def balanced_shards(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``size`` (UTF-8 bytes plus 1),
    ``text_crc32``, ``shard`` and ``slot``, its number within the shard.

    Shards hold equal numbers of documents, or one more for the first few. Null
    texts count as empty in size and checksum and have no neighbours. Repeated
    rows are documents of their own.
    """
    text = F.col(text_col)
    rows = cut(
        docs.select(
            F.col(id_col).alias("doc_id"),
            (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
            F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
            F.when(text.isNotNull(), F.xxhash64(text)).alias("hub"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    total = rows.count()
    quotas = {s: total // shards + (s < total % shards) for s in range(shards)}
    room = dict(quotas)
    placed = propagate(rows.where("hub is not null").select("row", "hub"), room)
    settled = _numbered(placed, F.col("shard"), "slot")
    ends = dict(zip(room, accumulate(room.values())))
    others = _numbered(rows.join(placed, "row", "left_anti").select("row"), F.lit(0), "place")
    shard = F.coalesce(*(F.when(F.col("place") < end, F.lit(s)) for s, end in ends.items()))
    filled = others.withColumn("shard", shard).select(
        "row", "shard", (F.col("place") - _per_shard({s: ends[s] - quotas[s] for s in quotas}, F.col("shard"))).alias("slot")
    )
    return rows.join(settled.unionByName(filled), "row").select("doc_id", "size", "text_crc32", "shard", "slot")
