"""Mix the sources of a corpus to target weights by entropy balancing.

Each source has a target number of words.  Document rates are the ones closest
to taking every document once (in relative entropy) that meet the targets:
``rate = exp(tilt * size)``, at most ``most``, with one tilt per source, found
by Newton steps on the convex dual.  Rates are then rounded into whole copies.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripcast.config import work_dir
from tripcast.llm.text import WORD

#: A source's expected words differ from its target by this share at most.
TOLERANCE = 1e-6
#: Steps in which rounding is corrected; a step moves about 1 / 4096 of a source.
ROUNDING_STEPS = 4096
#: A source this close to its target, as a share of it, isn't corrected further.
NEAR = 1e-3
#: Groups that a gap is filled from, and turns without any fitting group before it stays.
GROUPS, IDLE_TURNS = 64, 3
#: Figures of up to so many sources are sent to every executor; beyond, they are joined by shuffle.
BROADCAST_SOURCES = 100_000


def capped_targets(sizes: Sequence[float], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Share ``total`` by weight, no target above ``most`` times its size.

    What a full source cannot take is shared among the others by weight,
    until no target is above its limit.
    """
    targets, left, open_sources = [0.0] * len(sizes), float(total), [i for i, w in enumerate(weights) if w > 0]
    while open_sources:
        rate = left / sum(weights[i] for i in open_sources)
        full = [i for i in open_sources if weights[i] * rate > most * sizes[i]]
        for i in full or open_sources:
            targets[i] = float(most * sizes[i] if full else weights[i] * rate)
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_sources = [i for i in open_sources if i not in set(full)]
    return targets


def _per_source(rows: DataFrame, sources: int) -> DataFrame:
    """A table of one row per source, joined without moving documents where it is small.

    A source may hold a third of all documents, which a shuffle by source would
    put into one task.
    """
    return F.broadcast(rows) if sources <= BROADCAST_SOURCES else rows


def _rate(most: float) -> Column:
    """Copies to expect of a document, from its source's ``tilt`` and ``mean_size``."""
    tilted = F.exp(F.least(F.col("tilt") * F.col("size") / F.col("mean_size"), F.lit(math.log(most))))
    return F.least(tilted, F.lit(float(most)))


def _balance(cells: DataFrame, sources: list[dict], most: float) -> None:
    """Set each source's ``tilt`` so that its rates add up to its target.

    One pass over the table of (source, size, documents) adds up value and
    slope of every source's dual; Newton steps that leave the bracket around
    the solution are replaced by its middle.
    """
    spark = cells.sparkSession
    for s in sources:
        full = s["target"] >= most * s["source_size"] * (1 - TOLERANCE)
        none = s["target"] <= 0
        s |= {"tilt": 700.0 * (full - none) if s["source_size"] else 0.0, "low": -math.inf, "high": math.inf}
        s["done"] = full or none or not s["source_size"]
    while open_sources := [s for s in sources if not s["done"]]:
        tilts = spark.createDataFrame(
            [(s["number"], s["tilt"], s["mean_size"]) for s in open_sources], "number int, tilt double, mean_size double"
        )
        taken = F.col("documents") * F.col("size") * _rate(most)
        slope = F.when(_rate(most) < most, taken * F.col("size") / F.col("mean_size")).otherwise(0.0)
        sums = cells.join(_per_source(tilts, len(sources)), "number").groupBy("number").agg(F.sum(taken).alias("taken"), F.sum(slope).alias("slope"))
        found = {r.number: r for r in sums.collect()}
        for s in open_sources:
            taken_now, slope_now = found[s["number"]].taken, found[s["number"]].slope
            miss = taken_now - s["target"]
            s["done"] = abs(miss) <= TOLERANCE * s["target"]
            if s["done"]:
                continue
            s["high" if miss > 0 else "low"] = s["tilt"]
            step = s["tilt"] - miss / slope_now if slope_now else math.inf
            if not s["low"] < step < s["high"]:
                low = s["low"] if s["low"] > -math.inf else 2 * min(s["high"], -1.0)
                high = s["high"] if s["high"] < math.inf else 2 * max(s["low"], 1.0)
                step = (low + high) / 2
            s["done"] = s["high"] - s["low"] < 1e-12
            s["tilt"] = step


def mix_sources(
    docs: DataFrame,
    weigh: Callable[[list], list[float]],
    share: float = 1.5,
    most: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Say how many copies of each document the mix takes.

    ``weigh`` gets all sources in code-point order, null last, and returns a
    weight for each.  The mix holds ``share`` times all words, shared by
    weight, and no source or document more than ``most`` times over.

    Returns one row per row of ``docs``: ``doc_id``, ``source``, ``size``
    (words), ``source_size``, ``target`` (of its source), ``copies`` and
    ``taken`` (``copies * size``).  Null and empty texts have size 0 and are
    taken once.  Copies depend on ids and sizes alone, so reruns agree; rows
    that repeat an id are taken alike.  An empty table gives an empty result.

    One row per source comes to the driver, since weights are set for each.
    """
    spark = docs.sparkSession
    work_dir(spark)
    sized = docs.select(
        F.col(id_col).alias("doc_id"),
        F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    ).checkpoint()
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents")).collect()
    totals.sort(key=lambda r: (r.source is None, r.source))
    weights = weigh([r.source for r in totals])
    total = share * sum(r.source_size for r in totals)
    targets = capped_targets([r.source_size for r in totals], weights, total, most)
    sources = [
        {"number": i, "source": r.source, "source_size": r.source_size, "target": t,
         "mean_size": max(r.source_size / r.documents, 1e-9)}
        for i, (r, t) in enumerate(zip(totals, targets))
    ]
    kind = sized.schema["source"].dataType.simpleString()
    names = spark.createDataFrame([(s["source"], s["number"]) for s in sources], f"name {kind}, number int")
    numbered = sized.join(_per_source(names, len(sources)), sized.source.eqNullSafe(names.name)).drop("name")
    cells = numbered.groupBy("number", "size").agg(F.count("*").alias("documents")).checkpoint()
    _balance(cells, sources, most)

    plan = spark.createDataFrame(
        [(s["number"], s["source_size"], s["target"], s["tilt"], s["mean_size"]) for s in sources],
        "number int, source_size long, target double, tilt double, mean_size double",
    )
    # A document's own fixed fraction decides which way its rate is rounded.
    fraction = F.pmod(F.xxhash64("doc_id", "size"), F.lit(1 << 30)) / float(1 << 30)
    rated = numbered.join(_per_source(plan, len(sources)), "number").withColumn("level", F.when(F.col("size") == 0, 1.0).otherwise(_rate(most) + fraction))
    rounded = rated.withColumn("copies", F.floor("level")).withColumn("rest", F.col("level") - F.floor("level"))
    return _corrected(rounded, most, len(sources)).select(
        "doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")
    )


def _corrected(rounded: DataFrame, most: int, sources: int) -> DataFrame:
    """Move documents by one copy until each source meets its target.

    First those nearest to their next step move, as many as bring the source
    closest. One large document may leave it far off. Then others that fit
    into what is missing follow, in random order, until the source misses
    ``NEAR`` of its target or less, or less than any document that can still
    move. Rows that repeat an id and a size move together or not at all.
    """
    missing = rounded.groupBy("number").agg((F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("missing"))
    rounded = rounded.join(_per_source(missing, sources), "number")
    up = F.col("missing") > 0
    movable = (F.col("size") > 0) & F.when(up, F.col("copies") < most).otherwise(F.col("copies") > 0)
    distance = F.when(up, 1 - F.col("rest")).otherwise(F.col("rest"))
    rounded = rounded.withColumn("step", F.when(movable, F.floor(distance * ROUNDING_STEPS)))
    steps = rounded.where("step is not null").groupBy("number", "step").agg(
        F.sum("size").alias("words"), F.abs(F.first("missing")).alias("gap")
    )
    # Per source at most ROUNDING_STEPS + 1 rows.
    so_far = F.sum("words").over(Window.partitionBy("number").orderBy("step"))
    best = (
        steps.withColumn("off", F.abs(so_far - F.col("gap")))
        .where(F.col("off") < F.col("gap"))
        .groupBy("number")
        .agg(F.min_by("step", "off").alias("last_step"))
    )
    moved = _moved(rounded.join(_per_source(best, sources), "number", "left")).drop("missing", "step", "last_step")
    idle = 0
    for turn in count():
        off = moved.groupBy("number").agg(F.first("target").alias("target"), F.sum(F.col("copies") * F.col("size")).alias("words"))
        gaps = off.select("number", (F.col("target") - F.col("words")).alias("missing")).where(F.abs("missing") > NEAR * F.col("target"))
        open_gaps = [(r.number, r.missing) for r in gaps.collect()]
        if not open_gaps or idle == IDLE_TURNS:
            break
        spark, moved = moved.sparkSession, moved.checkpoint()
        known = _per_source(spark.createDataFrame(open_gaps, "number int, missing double"), sources)
        fits = movable & (F.col("size") <= F.abs("missing"))
        fitting = moved.join(known, "number").where(fits)
        rooms = [tuple(r) for r in fitting.groupBy("number").agg(F.first("missing"), F.sum("size")).collect()]
        if not rooms:
            break
        # Groups of a small part of the gap each; twice the gap is enough to choose from.
        place = F.pmod(F.xxhash64("doc_id", "size", F.lit(turn)), F.lit(1 << 30)) / float(1 << 30)
        group = F.floor(place * GROUPS * F.col("fitting") / F.abs("missing"))
        known = _per_source(spark.createDataFrame(rooms, "number int, missing double, fitting long"), sources)
        stepped = moved.join(known, "number", "left").withColumn("step", F.when(fits & (group < 2 * GROUPS), group))
        words = stepped.where("step is not null").groupBy("number", "step").agg(F.sum("size").alias("words"), F.first("missing").alias("missing"))
        last = words.withColumn("words", so_far).where(F.col("words") <= F.abs("missing")).groupBy("number").agg(F.max("step").alias("last_step"))
        lasts = [tuple(r) for r in last.collect()]
        idle = 0 if lasts else idle + 1
        known = _per_source(spark.createDataFrame(lasts, "number int, last_step long"), sources)
        moved = _moved(stepped.join(known, "number", "left")).drop("missing", "fitting", "step", "last_step")
    return moved


def _moved(stepped: DataFrame) -> DataFrame:
    """One copy more, or less where too many are taken, up to each source's last step."""
    chosen = F.coalesce(F.col("step") <= F.col("last_step"), F.lit(False))
    change = F.when(chosen, F.when(F.col("missing") > 0, 1).otherwise(-1)).otherwise(0)
    return stepped.withColumn("copies", (F.col("copies") + change).cast("long"))


def cycle_weights(*weights: float) -> Callable[[list], list[float]]:
    """Weights that repeat over the ordered sources."""
    return lambda sources: [float(weights[i % len(weights)]) for i in range(len(sources))]


def take_mix(docs: DataFrame, weigh: Callable[[list], list[float]], share: float = 1.5, most: int = 2) -> DataFrame:
    """The mixed corpus itself: every row of ``docs`` as often as the mix takes it.

    Texts that share an id, or have none, are counted apart; rows that repeat
    id, text and source are taken alike. Columns are those of ``docs``.
    """
    key = F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash"), F.col("source").alias("source"))
    keyed = docs.select(key.alias("key"), "text", "source")
    copies = mix_sources(keyed, weigh, share, most, id_col="key").groupBy("doc_id").agg(F.max("copies").cast("int").alias("copies"))
    copies = copies.select("doc_id.*", "copies").where("copies > 0")
    packed = docs.select(key.alias("key"), F.struct("*").alias("row"))
    same = packed.key.id.eqNullSafe(copies.id) & (packed.key.text_hash == copies.text_hash) & packed.key.source.eqNullSafe(copies.source)
    return packed.join(copies, same).select(F.explode(F.array_repeat("row", F.col("copies"))).alias("row")).select("row.*")
