"""Groups of things joined by chains of links, and groups of places joined by short distances."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanlens.operators.places import EARTH_KM, great_circle_km, on_sphere
from spanlens.storage import stage

_AXES = ("x", "y", "z")
#: Times that cubes are cut into quarters along each axis before single positions are compared.
CUTS = 3


def linked_groups(links: DataFrame) -> DataFrame:
    """For every member of `links` (a, b) one member that stands for its group: columns member, leader.

    In each round everyone moves to the neighbour that comes first in an order drawn anew, and
    the links move along. About half of the members remain each time, also along chains, so the
    rounds grow with the logarithm of the longest chain. Members may be of any type with an order.
    """
    links = stage(links.select("a", "b").where("a != b").distinct(), "links")
    moves: list[DataFrame] = []
    while not links.isEmpty():

        def drawn(c: str, turn: int = len(moves)) -> Column:
            return F.struct(F.xxhash64(F.lit(turn), F.col(c)).alias("draw"), F.col(c).alias("to"))

        first = links.union(links.select("b", "a")).groupBy("a").agg(F.min(drawn("b")).alias("first"))
        move = stage(first.select(F.col("a").alias("at"), F.least(drawn("a"), "first")["to"].alias("to")), "moves")
        moves.append(move)
        for end in ("a", "b"):
            links = links.join(move, links[end] == move["at"]).drop(end, "at").withColumnRenamed("to", end)
        links = stage(links.select("a", "b").where("a != b").distinct(), "links")
    if not moves:
        return links.select(F.col("a").alias("member"), F.col("b").alias("leader"))
    # Resolved from the last, smallest round back to the first.
    leaders = moves[-1].select(F.col("at").alias("member"), F.col("to").alias("leader"))
    for move in reversed(moves[:-1]):
        joined = move.join(leaders, F.col("to") == F.col("member"), "left")
        leaders = stage(joined.select(F.col("at").alias("member"), F.coalesce("leader", "to").alias("leader")), "leaders")
    return leaders


def _boxes(positions: DataFrame, cuts: int) -> DataFrame:
    """Occupied cubes after some cuts, with the cube they were cut from and the extent of their positions."""
    at = [F.shiftright(f"i{a}", 2 * (CUTS - cuts)).alias(a) for a in _AXES]
    rows = positions.select("area", *_AXES, F.struct("area", *at).alias("box"))
    ends = [f(a).alias(f"{name}_{a}") for a in _AXES for name, f in (("low", F.min), ("high", F.max))]
    boxes = rows.groupBy("box").agg(*ends)
    above = F.struct("box.area", *[F.shiftright(F.col(f"box.{a}"), 2).alias(a) for a in _AXES])
    return boxes.select("box", above.alias("above"), F.struct(*[f"{n}_{a}" for a in _AXES for n in ("low", "high")]).alias("span"))


def _judged(pairs: DataFrame, reach: float) -> DataFrame:
    """Drop pairs of boxes that are out of reach; `sure` marks those that lie within reach as a whole."""
    apart, across = F.lit(0.0), F.lit(0.0)
    for a in _AXES:
        over = F.col(f"span_a.low_{a}") - F.col(f"span_b.high_{a}")
        under = F.col(f"span_b.low_{a}") - F.col(f"span_a.high_{a}")
        apart += F.greatest(over, under, F.lit(0.0)) ** 2
        across += F.least(over, under) ** 2
    # Rounding errors are far smaller than the margin, and what lies inside it is compared exactly.
    pairs = pairs.where(apart <= reach**2 * (1 + 1e-9))
    return pairs.withColumn("sure", across <= reach**2 * (1 - 1e-9)).drop("span_a", "span_b")


def group_places(places: DataFrame, within_km: float) -> DataFrame:
    """Join places of one area by chains of steps of at most `within_km`: adds the column `place_group`.

    `places` has area, lat and lon, all valid. Cubes on the sphere are so small that all places
    in one belong together; only cubes are linked. Whether two cubes hold places within reach is
    told from the extent of their contents where possible. Doubtful pairs are cut into smaller
    cubes, and only what is still in doubt at the end is compared place by place. So crowded
    areas do not compare all their places with each other.
    """
    reach = 2 * math.sin(within_km / (2 * EARTH_KM))
    side = reach / math.sqrt(3) * (1 - 1e-9)
    index = {f"i{a}": F.floor(F.col(a) / (side / 4**CUTS)) for a in _AXES}
    cube = F.struct("area", *[F.shiftright(f"i{a}", 2 * CUTS).alias(a) for a in _AXES])
    positions = stage(on_sphere(places.select("area", "lat", "lon").distinct()).withColumns(index), "positions")

    roots = stage(_boxes(positions, 0), "boxes")
    steps = [(x, y, z) for x in range(-2, 3) for y in range(-2, 3) for z in range(-2, 3) if (x, y, z) > (0, 0, 0)]
    step = F.explode(F.array(*[F.struct(*[F.lit(i).alias(a) for i, a in zip(s, _AXES)]) for s in steps]))
    beside = F.struct("a.area", *[(F.col(f"a.{c}") + F.col(f"step.{c}")).alias(c) for c in _AXES])
    ours = roots.select(F.col("box").alias("a"), F.col("span").alias("span_a"), step.alias("step")).withColumn("b", beside)
    pairs = ours.drop("step").join(roots.select(F.col("box").alias("b"), F.col("span").alias("span_b")), "b")
    pairs = stage(_judged(pairs, reach).withColumns({"root_a": F.col("a"), "root_b": F.col("b")}), "box-pairs")
    roots_of = ["root_a", "root_b"]
    links = [pairs.where("sure").select(*roots_of)]
    for cuts in range(1, CUTS + 1):
        open_pairs = pairs.where("NOT sure").join(links[-1], roots_of, "left_anti").select(*roots_of, "a", "b")
        parts = _boxes(positions, cuts)
        for end in ("a", "b"):
            part = parts.select(F.col("above").alias(end), F.col("box").alias(f"part_{end}"), F.col("span").alias(f"span_{end}"))
            open_pairs = open_pairs.join(part, end).drop(end).withColumnRenamed(f"part_{end}", end)
        pairs = stage(_judged(open_pairs, reach), "box-pairs")
        links.append(pairs.where("sure").select(*roots_of).distinct())
    last = pairs.where("NOT sure").join(links[-1], roots_of, "left_anti")
    smallest = F.struct("area", *[F.col(f"i{a}").alias(a) for a in _AXES])
    for end in ("a", "b"):
        last = last.join(positions.select(smallest.alias(end), F.struct("lat", "lon").alias(f"at_{end}")), end)
    km = great_circle_km(*[F.col(c) for c in ("at_a.lat", "at_a.lon", "at_b.lat", "at_b.lon")])
    links.append(last.where(km <= within_km).select(*roots_of).distinct())
    found = links[0]
    for more in links[1:]:
        found = found.union(more)
    leaders = linked_groups(found.toDF("a", "b"))
    grouped = positions.select("area", "lat", "lon", cube.alias("member")).join(leaders, "member", "left")
    grouped = grouped.select("area", "lat", "lon", F.coalesce("leader", "member").alias("place_group"))
    return places.join(grouped, ["area", "lat", "lon"])
