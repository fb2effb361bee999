"""Even shards that keep linked documents together, by label propagation under quotas.

Equal texts move as one. Different texts are linked by the long lines that they share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.llm.storage import keep

#: Parts into which any group is dealt for counting, so that no task holds a whole one.
PARTS = 1024


def _part(*columns: str | Column, parts: int = PARTS) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(parts)).cast("int")


def _number(df: DataFrame, group: str, order: list[str], name: str, bounded: bool) -> DataFrame:
    """``df`` with gapless numbers ``name`` from 0 within each ``group``; ``bounded`` if there are few groups."""
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df = df.withColumn("part", _part(*order, parts=4 * tasks))
    before = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = df.groupBy(group, "part").count().select(
        group, "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    own = F.row_number().over(Window.partitionBy(group, "part").orderBy(*order)) - 1
    return df.withColumn("own", own).join(F.broadcast(sizes) if bounded else sizes, [group, "part"]).withColumn(
        name, F.col("earlier") + F.col("own")).drop("part", "earlier", "own")


def _pack(groups: DataFrame, quota: dict[int, int]) -> tuple[DataFrame, dict[int, int]]:
    """Places (``hub``, ``shard``, ``n`` documents) of ``groups`` (``hub``, ``n``), and the room left in each shard.

    Large groups come first, the largest in front: each goes whole to the emptiest shard, or to as few as hold
    it. The small ones are laid in a row that is cut in proportion to the room left. The few groups at
    the cuts then go to the emptiest shard too, so a group is split only where no shard has room for it.
    """
    spark, room = groups.sparkSession, dict(quota)
    # Fewer than 16 groups a shard can be larger than this.
    limit = sum(quota.values()) // (16 * len(quota))
    placed = []

    def place(hub: bytes, n: int) -> None:
        while n:
            shard = max(room, key=room.get)
            m = min(n, room[shard])
            placed.append((hub, shard, m))
            room[shard] -= m
            n -= m

    for hub, n in sorted(((bytes(r.hub), r.n) for r in groups.where(F.col("n") > limit).collect()), key=lambda g: (-g[1], g[0])):
        place(hub, n)

    small = groups.where(F.col("n") <= limit).withColumn("part", _part("hub"))
    sums = {r.part: r.m for r in small.groupBy("part").agg(F.sum("n").alias("m")).collect()}
    total, space = sum(sums.values()), sum(room.values())
    if total:
        starts, low = [], 0
        for part, m in sorted(sums.items()):
            starts.append((part, low))
            low += m
        within = F.coalesce(F.sum("n").over(Window.partitionBy("part").orderBy("hub").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        at = small.withColumn("within", within).join(F.broadcast(spark.createDataFrame(starts, "part int, start long")), "part").withColumn(
            "from", F.col("start") + F.col("within"))
        spans, low, upto = [], 0, 0
        for shard, free in list(room.items()):
            upto += free
            high = total * upto // space
            spans.append(F.struct(F.lit(shard).alias("shard"), (F.least(F.col("from") + F.col("n"), F.lit(high)) - F.greatest("from", F.lit(low))).alias("n")))
            room[shard] -= high - low
            low = high
        dealt = keep(at.select("hub", F.filter(F.array(*spans), lambda x: x["n"] > 0).alias("spans")), "places")
        cut = sorted((bytes(r.hub), r.spans) for r in dealt.where(F.size("spans") > 1).collect())
        for hub, shares in cut:
            for share in shares:
                room[share.shard] += share.n
            place(hub, sum(share.n for share in shares))
        whole = dealt.where(F.size("spans") == 1).select("hub", F.inline("spans"))
    places = spark.createDataFrame(placed, "hub binary, shard int, n long")
    return (whole.unionByName(places) if total else places), room


def _spread_over_line(links: DataFrame, sums: dict[str, Column]) -> DataFrame:
    """``links`` with ``sums`` over each whole line; a line's rows stay dealt to parts, so none is a hot key."""
    parts = links.groupBy("line", "part").agg(*(F.sum(c).alias(name) for name, c in sums.items()))
    lines = parts.groupBy("line").agg(*(F.sum(name).alias(name) for name in sums))
    return links.join(parts.select("line", "part").join(lines, "line"), ["line", "part"])


def shared_lines(texts: DataFrame, sizes: DataFrame, least_bytes: int, most: int) -> DataFrame:
    """Links ``hub``, ``line``, ``part``, ``n`` of ``texts`` (``hub``, ``text``) to lines of at least ``least_bytes`` that others have.

    ``sizes`` has the number ``n`` of documents of each ``hub``. A line in more than ``most`` documents, which
    no shard could hold together, links nothing.
    """
    lines = F.filter(F.split("text", "[\\r\\n]+"), lambda line: F.octet_length(line) >= least_bytes)
    links = texts.select("hub", F.explode(F.transform(lines, lambda line: F.xxhash64(line))).alias("line")).distinct()
    links = links.join(sizes, "hub").withColumn("part", _part("hub"))
    found = _spread_over_line(links, {"texts": F.lit(1), "documents": F.col("n")})
    return found.where((F.col("texts") > 1) & (F.col("documents") <= most)).select("hub", "line", "part", "n")


def _admit(wishes: dict[tuple[int, int], list[tuple[int, int]]], room: dict[int, int]) -> list[tuple[int, int, int]]:
    """The last part of each move (``shard``, ``target``) that fits, taking parts in turn so that shards can swap."""
    taken = dict.fromkeys(wishes, 0)
    moved = True
    while moved:
        moved = False
        for (shard, target), parts in wishes.items():
            k = taken[shard, target]
            if k < len(parts) and parts[k][1] <= room[target]:
                room[target] -= parts[k][1]
                room[shard] += parts[k][1]
                taken[shard, target] += 1
                moved = True
    return [(*pair, wishes[pair][k - 1][0]) for pair, k in taken.items() if k]


def propagate(places: DataFrame, links: DataFrame, room: dict[int, int], rounds: int) -> tuple[DataFrame, dict[int, int]]:
    """Move texts of ``places`` (``hub``, ``shard``, ``n``) to the shards of those they share lines with.

    In each round, half of the texts may ask for the shard where most of their neighbours are, every line
    having one vote to divide. Wishes are granted while the target has ``room``. Texts that lie in several shards
    stay. Returns the new places and the room left. Only sums by shard and part reach the driver.
    """
    spark, shards = places.sparkSession, sorted(room)
    fixed = places.groupBy("hub").count().where("count > 1").select("hub")
    for number in range(rounds):
        at = links.join(places.join(fixed, "hub", "left_anti").select("hub", "shard"), "hub")
        own = {s: F.when(F.col("shard") == s, F.col("n")).otherwise(0) for s in shards}
        near = _spread_over_line(at, {f"in_{s}": c for s, c in own.items()} | {"documents": F.col("n")})
        # Whole numbers, so that the order of the sums changes nothing.
        votes = near.groupBy("hub", "shard", "n").agg(F.array(*(
            F.sum(F.floor((F.col(f"in_{s}") - own[s]) * 1_000_000 / F.greatest(F.col("documents") - F.col("n"), F.lit(1))))
            for s in shards)).alias("votes"))
        target = (F.array_position("votes", F.array_max("votes")) - 1).cast("int")
        wishes = keep(votes.where(F.array_max("votes") > F.get("votes", F.col("shard"))).where(F.pmod(F.xxhash64("hub", F.lit(number)), F.lit(2)) == 0)
                      .select("hub", "shard", target.alias("target"), "n", _part("hub", F.lit(-number)).alias("part")), "wishes")
        sums: dict[tuple[int, int], list[tuple[int, int]]] = {}
        for r in wishes.groupBy("shard", "target", "part").agg(F.sum("n").alias("n")).orderBy("shard", "target", "part").collect():
            sums.setdefault((r.shard, r.target), []).append((r.part, r.n))
        granted = _admit(sums, room)
        if granted:
            last = F.broadcast(spark.createDataFrame(granted, "shard int, target int, last int"))
            moves = wishes.join(last, ["shard", "target"]).where("part <= last").select("hub", "target")
            places = keep(places.join(moves, "hub", "left").select("hub", F.coalesce("target", "shard").alias("shard"), "n"), "places")
    return places, room


def shard_documents(docs: DataFrame, shards: int = 8, least_bytes: int = 80, rounds: int = 6) -> DataFrame:
    """Deal ``docs`` (``doc_id``, ``text``) to shards whose row counts differ by one at most.

    Documents with equal texts are linked, and so are those that share a line of ``least_bytes`` or more. Returns
    per row ``doc_id``, ``size`` (UTF-8 bytes and 1), ``text_crc32`` (0 for a null text, which links with
    nothing), ``shard`` and ``slot`` (gapless from 0). Linked texts are packed by their counts first, then
    move towards their neighbours for ``rounds`` rounds; documents without links fill the shards up. Repeated rows
    are documents of their own, other columns are ignored, and an empty table gives an empty result.
    """
    data = F.col("text").cast("binary")
    hub = F.unhex(F.md5(data)).alias("hub")
    rows = keep(docs.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.coalesce(F.crc32(data), F.lit(0)).cast("long").alias("text_crc32"), hub), "documents")
    total = rows.count()
    sizes = keep(rows.where("hub is not null").groupBy("hub").agg(F.count("*").alias("n")), "sizes")
    links = keep(shared_lines(docs.where("text is not null").select(hub, "text"), sizes, least_bytes, total // shards), "links")
    groups = keep(sizes.join(links.select("hub").distinct().withColumn("linked", F.lit(True)), "hub", "left")
                  .where("n > 1 or linked").select("hub", "n"), "groups")
    packed, room = _pack(groups, {s: total // shards + (s < total % shards) for s in range(shards)})
    linked, room = propagate(keep(packed, "places"), links, room, rounds)

    # Documents without links are numbered on their own and placed by literal limits: they share no join key.
    hubs = groups.select("hub").withColumn("linked", F.lit(True))
    rows = rows.join(hubs, "hub", "left").withColumn("linked", F.coalesce("linked", F.lit(False)))
    order = ["doc_id", "text_crc32", "size"]
    upto = F.sum("n").over(Window.partitionBy("hub").orderBy("shard"))
    ranges = linked.select("hub", F.struct(upto.alias("upto"), "shard").alias("range")).groupBy("hub").agg(
        F.sort_array(F.collect_list("range")).alias("ranges"))
    found = F.filter("ranges", lambda r: r["upto"] > F.col("rank"))[0]["shard"]
    together = _number(rows.where("linked"), "hub", order, "rank", bounded=False).join(ranges, "hub")
    shard, end = F.lit(None).cast("int"), sum(room.values())
    for s, n in sorted(room.items(), reverse=True):
        shard = F.when(F.col("rank") < end, s).otherwise(shard)
        end -= n
    alone = _number(rows.where("not linked"), "linked", order, "rank", bounded=True)
    columns = ["doc_id", "size", "text_crc32"]
    placed = keep(together.select(*columns, found.alias("shard")).unionByName(alone.select(*columns, shard.alias("shard"))), "placed")
    return _number(placed, "shard", order, "slot", bounded=True).select(*columns, "shard", F.col("slot").cast("long").alias("slot"))
