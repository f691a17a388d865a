"""Sharding by balanced label propagation.

Documents with equal texts are linked. They start spread over all shards; in
each round, the members of a group of links move towards the shard where most
of their neighbours are, into free room or in exchange for members of other
groups. Unlinked documents do not mind where they go and fill the room that is
left, so the shards' row counts differ by one at most. Members of one group in
one shard are interchangeable, so rounds work on one count per group and shard,
however large a group is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profitlens.llm.tables import running_total, saved


def _interval(intervals: Column, place: Column) -> Column:
    """The shard of the first interval that ends after ``place``."""
    return F.element_at(F.filter(intervals, lambda x: x["until"] > place), 1)["shard"]


def _spread(groups: DataFrame, shards: int) -> DataFrame:
    """Deal the members of all groups (link, size) to the shards in turn: rows (link, size, shard, members)."""
    dealt = running_total(groups, [], ["link"], F.col("size"), "first")
    turn = F.pmod(F.col("shard") - F.col("first"), F.lit(shards))
    return (
        dealt.withColumn("shard", F.explode(F.array(*map(F.lit, range(shards)))))
        .withColumn("members", F.floor((F.col("size") - turn + shards - 1) / shards).cast("long"))
        .where("members > 0")
        .select("link", "size", "shard", "members")
    )


def _wishes(state: DataFrame, turn: int) -> DataFrame:
    """Moves that would bring members to most of their neighbours: (link, size, source, shard, members). Ties fall otherwise in each turn."""
    best = F.max(F.struct("members", F.xxhash64("link", "shard", F.lit(turn)).alias("tie"), "shard"))["shard"]
    homes = state.groupBy("link").agg(best.alias("home"), F.count("*").alias("parts")).where("parts > 1").select("link", "home")
    return state.join(homes, "link").where("shard <> home").select("link", "size", F.col("shard").alias("source"), F.col("home").alias("shard"), "members")


def _flows(wanted: dict[tuple[int, int], int], room: list[int]) -> dict[tuple[int, int], int]:
    """How many of the wanted moves (source, shard) can be made at once: into room, or around a cycle of shards that swap members."""
    left, room, made = dict(wanted), list(room), {}
    for source, shard in wanted:
        while left[source, shard]:
            paths, reached = [[source, shard]], {shard}
            for path in paths:  # grows while it is read, so the shortest way is found first
                if path[-1] == source or room[path[-1]] > 0:
                    break
                for (start, end), n in left.items():
                    if start == path[-1] and n and end not in reached:
                        reached.add(end)
                        paths.append([*path, end])
            else:
                break
            steps = list(zip(path, path[1:]))
            n = min(left[step] for step in steps)
            if path[-1] != source:
                n = min(n, room[path[-1]])
                room[path[-1]] -= n
                room[source] += n
            for step in steps:
                left[step] -= n
                made[step] = made.get(step, 0) + n
    return made


def _places(sizes: dict[int, int], room: list[int]) -> list[tuple[int, int, int, list[tuple[int, int]]]]:
    """Places for groups, given as counts by size: (size, first, until, [(shard, members), ...]) for the groups of a size by number.

    Groups larger than any room come first, then the others from the largest
    on, whole; those that fit nowhere share what is left at the end.
    """
    room, places, late = list(room), [], []

    def shared(size: int, number: int) -> None:
        parts, rest = [], size
        while rest:
            fitting = [shard for shard, free in enumerate(room) if free >= rest]
            shard = min(fitting, key=room.__getitem__) if fitting else room.index(max(room))
            n = min(rest, room[shard])
            parts.append((shard, n))
            room[shard] -= n
            rest -= n
        places.append((size, number, number + 1, parts))

    largest = max(room)
    for size, count in sorted(sizes.items(), reverse=True):
        number = 0
        while size > largest and number < count:
            shared(size, number)
            number += 1
        for shard in sorted(range(len(room)), key=room.__getitem__):
            n = min(count - number, room[shard] // size)
            if n:
                places.append((size, number, number + n, [(shard, size)]))
                room[shard] -= n * size
                number += n
        late += [(size, n) for n in range(number, count)]
    for size, number in late:
        shared(size, number)
    return places


def _counts(frame: DataFrame, *keys: str, value: Column) -> dict:
    """Totals by shard, by two shards or by size: few rows."""
    return {row[0] if len(keys) == 1 else tuple(row[:-1]): row[-1] for row in frame.groupBy(*keys).agg(value).collect()}


def _room(state: DataFrame, capacities: list[int]) -> list[int]:
    used = _counts(state, "shard", value=F.sum("members"))
    return [capacity - used.get(shard, 0) for shard, capacity in enumerate(capacities)]


def _gathered(state: DataFrame, capacities: list[int]) -> DataFrame:
    """Place groups anew that are still cut, or all groups if only that leaves fewer cuts."""
    parts = state.groupBy("link", "size").agg(F.count("*").alias("parts"))
    cut = saved(parts.where("parts > 1"), "cut")
    cuts = cut.agg(F.sum(F.col("parts") - 1)).first()[0]
    if not cuts:
        return state
    whole = state.join(cut, "link", "left_anti")
    best = None
    for groups, kept in ((cut, whole), (parts, state.limit(0))):
        places = _places(_counts(groups, "size", value=F.count("*")), _room(kept, capacities))
        left = sum((until - first) * (len(shards) - 1) for _, first, until, shards in places)
        if left < cuts:
            cuts, best = left, (groups, kept, places)
        if not cuts:
            break
    if best is None:
        return state
    groups, kept, places = best
    rows = [(size, first, until, shard, n) for size, first, until, shards in places for shard, n in shards]
    table = state.sparkSession.createDataFrame(rows, "size long, first long, until long, shard int, members long")
    numbered = running_total(groups.select("link", "size"), ["size"], ["link"], name="number")
    placed = numbered.join(F.broadcast(table), "size").where("number >= first and number < until")
    return saved(kept.select("link", "size", "shard", "members").unionAll(placed.select("link", "size", "shard", "members")), "gathered")


def propagate(groups: DataFrame, capacities: list[int]) -> DataFrame:
    """Shards of linked documents: rows (link, size, shard, members) for groups (link, size).

    Members move into free room or swap places with members of other groups,
    small groups first, until nothing moves: each move leaves a group less
    spread, so this ends. Groups that are cut even then are placed anew.
    """
    state, turn = saved(_spread(groups, len(capacities)), "spread"), 0
    while True:
        wishes = saved(_wishes(state, turn), "wishes")
        flows = _flows(_counts(wishes, "source", "shard", value=F.sum("members")), _room(state, capacities))
        if not flows:
            return _gathered(state, capacities)
        allowed = F.create_map(*(F.lit(x) for (source, shard), n in flows.items() for x in (source * len(capacities) + shard, n)))
        queued = running_total(wishes, ["source", "shard"], ["size", "link"], F.col("members"))
        free = F.coalesce(allowed[F.col("source") * len(capacities) + F.col("shard")], F.lit(0)) - F.col("before")
        moves = saved(queued.withColumn("members", F.least(F.col("members"), free)).where("members > 0"), "moves")
        left = moves.select("link", "size", F.col("source").alias("shard"), -F.col("members"))
        joined = moves.select("link", "size", "shard", "members")
        state = saved(state.unionAll(left).unionAll(joined).groupBy("link", "size", "shard").agg(F.sum("members").alias("members")).where("members > 0"), "state")
        turn += 1


def assign_shards(documents: DataFrame, shards: int = 16) -> DataFrame:
    """Per document: doc_id, size, text_crc32, law, shard, slot and grown_shard.

    The law is ``rows``: shard row counts differ by one at most. Size is the
    text's UTF-8 bytes plus 1. Slots number a shard's rows from 0 without gaps.
    A null text counts as empty; empty texts are equal texts. Repeated rows
    are placed one by one; other columns are ignored; no rows give no rows.
    ``grown_shard`` is null, as this law moves rows when a shard is added.
    """
    text = F.coalesce("text", F.lit(""))
    slim = saved(documents.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("link")), "texts")
    groups = saved(slim.groupBy("link").agg(F.count("*").alias("size")).where("size > 1"), "groups")
    rows = slim.count()
    capacities = [rows // shards + (shard < rows % shards) for shard in range(shards)]
    state = propagate(groups, capacities)

    used = {r["shard"]: r["n"] for r in state.groupBy("shard").agg(F.sum("members").alias("n")).collect()}  # a row per shard
    room, until = [], 0
    for shard, capacity in enumerate(capacities):
        until += capacity - used.get(shard, 0)
        room.append(F.struct(F.lit(until).cast("long").alias("until"), F.lit(shard).alias("shard")))
    ends = F.sort_array(F.collect_list(F.struct("shard", "members")))
    intervals = state.groupBy("link").agg(ends.alias("parts")).select(
        "link",
        F.transform("parts", lambda x, i: F.struct(F.aggregate(F.slice("parts", 1, i + 1), F.lit(0).cast("long"), lambda a, p: a + p["members"]).alias("until"), x["shard"].alias("shard"))).alias("intervals"),
    )
    linked = slim.join(intervals, "link", "left").withColumn("link", F.when(F.col("intervals").isNotNull(), F.col("link")).otherwise(0)).withColumn("linked", F.col("intervals").isNotNull())
    placed = running_total(linked, ["linked", "link"], ["doc_id", "text_crc32"], name="place").withColumn("shard", _interval(F.coalesce("intervals", F.array(*room)), F.col("place")))
    numbered = running_total(placed.select("doc_id", "size", "text_crc32", "shard"), ["shard"], ["doc_id", "text_crc32", "size"], name="slot")
    return numbered.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
