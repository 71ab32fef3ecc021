"""Mix sources to target weights by balanced sampling with the cube method."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from functools import reduce
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from webtrace.llm.tables import row_key, stored, unused_names
from webtrace.llm.texts import word_count
from webtrace.operators.ordering import ordered_scan

CELL_ROWS = 20_000
SETTLED = 1e-9


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeat: float = 3) -> DataFrame:
    """Words to take from each source: columns ``source``, ``source_size``, ``source_rows``, ``target``.

    Sources in the order of their names' code points, a null source last, get the weights in turn and
    share the sum of all sizes by them. No target exceeds ``max_repeat`` times its source's size; what
    is cut off goes to the others by weight. So there is one level for which every target is the
    smaller of its bound and ``level * weight``; it rises until the targets use up the sum.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("source_rows"))
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                        ((F.col("_rank") - 1) % len(weights) + 1).cast("int"))
    ranked = stored(ordered_scan(sources, [], ["source"], rank_col="_rank").withColumn("_weight", turn)
                    .withColumn("_bound", F.col("source_size") * float(max_repeat)))
    total, level = ranked.agg(F.sum("source_size")).first()[0] or 0, 0.0
    while total:
        bounded = F.col("_bound") <= level * F.col("_weight")
        used, free = ranked.agg(F.sum(F.when(bounded, F.col("_bound")).otherwise(0.0)),
                                F.sum(F.when(bounded, 0.0).otherwise(F.col("_weight")))).first()
        if not free or (total - used) / free <= level:
            break
        level = (total - used) / free
    return ranked.select("source", "source_size", "source_rows",
                         F.least("_bound", level * F.col("_weight")).alias("target"))


def cube_flight(chances: list[float], sizes: list[float], random: Random) -> list[int]:
    """Settle inclusion chances to 0 or 1 in place, all but at most two, whose positions it returns.

    Three open chances can always be moved together without changing their sum (documents taken) or
    their sum weighted by size (words taken). The move goes one way or the other until one of them
    reaches 0 or 1, with odds that leave every chance as it was on average. Sizes come in descending
    order. Documents join from the large end; only where the largest has more than twice the words of the
    next does the third come from the small end, since two alike could hardly move a much larger one.
    """
    open_: list[int] = []
    large, small = 0, len(chances) - 1
    while True:
        while len(open_) < 3 and large <= small:
            if len(open_) == 2 and open_[1] < large and sizes[open_[0]] > 2 * sizes[open_[1]]:
                unit, small = small, small - 1
            else:
                unit, large = large, large + 1
            if SETTLED < chances[unit] < 1 - SETTLED:
                open_ = sorted([*open_, unit])
        if len(open_) < 3:
            return open_
        a, b, c = open_
        if sizes[a] == sizes[b]:
            move = (1.0, -1.0, 0.0)
        else:
            move = (sizes[c] - sizes[b], sizes[a] - sizes[c], sizes[b] - sizes[a])
        moved = [(k, m) for k, m in zip(open_, move) if m]
        up = min((1 - chances[k]) / m if m > 0 else chances[k] / -m for k, m in moved)
        down = min(chances[k] / m if m > 0 else (1 - chances[k]) / -m for k, m in moved)
        step = up if random.random() * (up + down) < down else -down
        for k, m in moved:
            chances[k] += step * m
        open_ = [k for k in open_ if SETTLED < chances[k] < 1 - SETTLED]


def land(chances: list[float], sizes: list[float], open_: list[int], due: float) -> None:
    """Settle the last open chances so that the documents taken come near ``due`` words.

    The one or two go the way that comes nearest. What is still missing or too much then is made up by
    exchanging documents taken for others of nearly the right size, which keeps their number.
    """
    fixed = sum(c * s for k, (c, s) in enumerate(zip(chances, sizes)) if k not in open_)
    ways = [[way >> i & 1 for i in range(len(open_))] for way in range(1 << len(open_))]
    way = min(ways, key=lambda w: abs(fixed + sum(t * sizes[k] for t, k in zip(w, open_)) - due))
    for k, taken in zip(open_, way):
        chances[k] = float(taken)
    over = fixed + sum(t * sizes[k] for t, k in zip(way, open_)) - due
    sides = [sorted((sizes[k], k) for k, c in enumerate(chances) if round(c) == side) for side in (0, 1)]
    gives, takes = (sides[1], sides[0]) if over > 0 else (sides[0], sides[1])  # larger documents go from the first to the second
    for size, k in reversed(gives):
        at = bisect_left(takes, (size - abs(over), -1))
        if at < len(takes) and takes[at][0] < size:
            smaller, other = takes.pop(at)
            chances[k], chances[other] = chances[other], chances[k]
            over = abs(over) - (size - smaller)


def _fly(rows: DataFrame, id_col: str, seed: int, last: bool) -> DataFrame:
    """Run the flight in every cell of every source, and land where a source has come down to one cell."""
    def run(table: pa.Table) -> pa.Table:
        # Large documents first: those left open at the end are small, and so is the error in words.
        table = table.sort_by([("size", "descending"), (id_col, "ascending")])
        chances, sizes = table["chance"].to_pylist(), table["size"].to_pylist()
        due = sum(c * s for c, s in zip(chances, sizes))
        open_ = cube_flight(chances, sizes, Random(f"{seed} {table['source'][0]} {table['cell'][0]} {last}"))
        if last:
            land(chances, sizes, open_, due)
        chances = [round(p) if not SETTLED < p < 1 - SETTLED else p for p in chances]
        return table.set_column(table.schema.get_field_index("chance"), "chance", pa.array(chances, pa.float64()))
    return rows.groupBy("source", "cell").applyInArrow(run, rows.schema)


def plan_mix(df: DataFrame, weights: Sequence[float], max_repeat: int = 3, seed: int = 0, id_col: str = "doc_id",
             text_col: str = "text", source_col: str = "source", cell_rows: int = CELL_ROWS) -> DataFrame:
    """Decide how many times each document goes into a mix of the sources as large as all of them together.

    Returns one row per input row: id, ``size`` (words), ``source_size``, ``target`` (words its source
    should give, see ``source_targets``) and ``copies`` (0 to ``max_repeat``). A document gets the whole part
    of ``target / source_size`` copies, and one more with the rest as its chance; the cube method draws
    these together, so that a source's words and documents come near the expected. A large source is
    drawn in cells of about ``cell_rows`` documents; the two or fewer documents that a cell leaves open are
    drawn again together. The same rows and seed give the same mix.

    Documents without words are drawn like others. A null source is a source of its own.
    """
    sizes = stored(df.select(F.col(id_col), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")))
    targets = source_targets(sizes, weights, max_repeat)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    cells = F.ceil(F.col("source_rows") / cell_rows)
    rows = (sizes.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("whole", F.floor(rate)).withColumn("chance", rate - F.floor(rate))
            .withColumn("cells", cells).withColumn("cell", F.pmod(F.xxhash64(id_col, "size", F.lit(seed)), cells))
            .drop("_source", "source_rows"))
    settled = (F.col("chance") <= SETTLED) | (F.col("chance") >= 1 - SETTLED)
    done, left = [rows.where(settled)], rows.where(~settled)
    while (most := left.agg(F.max("cells")).first()[0]) is not None:
        flown = stored(_fly(left, id_col, seed, last=most == 1))
        done.append(flown.where(settled))
        fewer = F.ceil(2 * F.col("cells") / cell_rows)
        left = (flown.where(~settled).withColumn("cells", fewer)
                .withColumn("cell", F.pmod(F.xxhash64(id_col, "size", F.lit(seed)), fewer)))
    return reduce(DataFrame.unionByName, done).select(
        id_col, "size", "source_size", "target", (F.col("whole") + F.round("chance")).cast("int").alias("copies"))


def take_mix(df: DataFrame, weights: Sequence[float], max_repeat: int = 3, seed: int = 0, id_col: str = "doc_id",
             text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mixed rows of ``df``, each as often as ``plan_mix`` takes it, with the columns of ``df``.

    Rows are told apart by id, text and source, so that rows that share an id, or have none, are each taken as
    planned. Those equal in all three divide the copies planned for them evenly: which of equal rows
    comes more often makes no difference.
    """
    row, name, total, rows, place, copy = unused_names(df, "row", "name", "copies", "rows", "place", "copy")
    keyed = df.withColumn(row, row_key(id_col, text_col, source_col))
    plan = (plan_mix(keyed, weights, max_repeat, seed, row, text_col, source_col).groupBy(F.col(row).alias(name))
            .agg(F.sum("copies").alias(total), F.count(F.lit(1)).alias(rows)).where(F.col(total) > 0))
    share = F.floor(F.col(total) / F.col(rows))
    # Equal rows are numbered only where their copies do not divide evenly.
    joined = keyed.join(plan, F.col(row) == F.col(name))
    even = joined.where(F.col(total) % F.col(rows) == 0).withColumn(copy, share)
    order = Window.partitionBy(name).orderBy(F.lit(0))
    uneven = (joined.where(F.col(total) % F.col(rows) != 0).withColumn(place, F.row_number().over(order))
              .withColumn(copy, share + (F.col(place) <= F.col(total) % F.col(rows)).cast("long")).drop(place))
    return (even.unionByName(uneven).where(F.col(copy) > 0)
            .withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(copy).cast("int")))).select(df.columns))
