"""Assign rows to shards by a weighted hash tree of regions, racks and shards.

At each level every child draws an exponential number from the row's key and
the child's own name, divided by the child's weight; the smallest draw wins.
A child therefore receives keys in proportion to its weight, and a change of
one weight moves keys only into or out of that child: draws of its siblings do
not depend on it. All of it is one column expression, without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import materialise_in_order, number_within


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree: its number, where it stands and its share of the data."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def even_tree(shards: int, racks_per_region: int = 2, shards_per_rack: int = 2) -> list[Shard]:
    """Shards 0 to `shards` - 1 of equal weight, filling racks and regions in turn."""
    per_region = racks_per_region * shards_per_rack
    return [Shard(i, f"region-{i // per_region}", f"rack-{i // shards_per_rack}") for i in range(shards)]


def add_shard(tree: list[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree with one more shard, in a region of its own.

    A new region takes keys from all others and passes them to its only shard,
    so no key moves between the shards that were there before. A shard added
    to an existing region would also draw keys into its neighbours.
    """
    number = max(s.number for s in tree) + 1
    return [*tree, Shard(number, f"region-of-{number}", f"rack-of-{number}", weight)]


def _draw(key: Column, level: str, name: str, weight: float) -> Column:
    bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(level), F.lit(name)), 11)
    return -F.log((bits + F.lit(0.5)) / F.lit(float(2**53))) / F.lit(float(weight))


def _winner(key: Column, level: str, choices: list[tuple[str, float, Column]]) -> Column:
    """The value of the choice with the smallest draw; ties go to the smaller value."""
    if len(choices) == 1:
        return choices[0][2]
    return F.array_min(F.array(*(F.struct(_draw(key, level, n, w).alias("draw"), v.alias("to")) for n, w, v in choices)))["to"]


def shard_of(key: Column, tree: list[Shard]) -> Column:
    """The shard number of a key; shards of weight 0 receive nothing. Null is a key like any other."""
    live = [s for s in tree if s.weight > 0]
    if not live:
        raise ValueError("the tree has no shard with a positive weight")

    def descend(shards: list[Shard], levels: list[str]) -> Column:
        if not levels:
            return _winner(key, "shard", [(str(s.number), s.weight, F.lit(s.number)) for s in shards])
        level, names = levels[0], {}
        for s in shards:
            names.setdefault(getattr(s, level), []).append(s)
        order = sorted(names)
        below = [descend(names[n], levels[1:]) for n in order]
        if len(order) == 1:
            return below[0]
        chosen = _winner(key, level, [(n, sum(s.weight for s in names[n]), F.lit(i)) for i, n in enumerate(order)])
        return F.element_at(F.array(*below), chosen + 1)

    return descend(live, ["region", "rack"])


def shard_documents(docs: DataFrame, tree: list[Shard], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Place documents on the shards of `tree` and number the rows of each shard.

    Returns doc_id, size (UTF-8 bytes of the text plus 1; 1 for a null text),
    text_crc32, shard, slot (from 0 without gaps in each shard) and
    grown_shard, the shard after one more of weight 1 joins. The key alone
    decides, so repeated ids share a shard and a null id has one too; an empty
    table gives an empty result. Other columns are not carried along.
    """
    body = F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8")
    rows = docs.select(
        F.col(doc_id).alias("doc_id"),
        (F.octet_length(body) + 1).cast("long").alias("size"),
        F.crc32(body).alias("text_crc32"),
        F.coalesce(shard_of(F.col(doc_id), tree), F.lit(-1)).alias("shard"),
        shard_of(F.col(doc_id), add_shard(tree)).alias("grown_shard"),
    )
    return number_within(materialise_in_order(rows, "shards"), ["shard"], "slot")
