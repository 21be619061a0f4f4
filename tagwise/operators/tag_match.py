"""The people who fit sets of tags best.

A popular tag links a large part of all people with a large part of all sets, so rows
joined by tag would grow with the square of the tables.  People and sets are dealt
into blocks instead; every two blocks meet in one task, which adds up the weights set by
set, of people who have a chance, and passes on only the best people of each.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwise.operators.topk import top_n_per_group
from tagwise.session import checkpoint

#: People and sets in a block, on average.
BLOCK_PEOPLE, BLOCK_SETS = 50_000, 10_000
#: People are looked up one by one if they are fewer than one in so many.
FEW = 8


class _Tag:
    """The people of a block who have one tag, in order, with their weights."""

    def __init__(self, people: np.ndarray, weights: np.ndarray):
        self.people, self.weights, self.rising = people, weights, np.argsort(weights, kind="stable")

    def weight_at(self, place: int) -> float:
        """The weight at a place from the top, 1 being the largest; 0 if there are fewer people."""
        return self.weights[self.rising[-place]] if place <= len(self.people) else 0.0

    def reaching(self, least: float) -> np.ndarray:
        """The people whose weight is ``least`` or more."""
        return self.people[self.rising[np.searchsorted(self.weights, least, sorter=self.rising):]]

    def weights_of(self, people: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.people, people), len(self.people) - 1)
        return np.where(self.people[at] == people, self.weights[at], 0.0)


def _totals(tags: list[_Tag], n: int, people: int, barred: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """(people, total weights on ``tags``), in order of people, of all who can be among the best ``n``.

    The weights on one tag show a total that ``n`` people reach at least.  Whoever reaches it too
    has an equal share of it on some tag, so only those people need to be added up.
    """
    least = math.floor(max(tag.weight_at(n + len(barred)) for tag in tags))
    likely = [tag.reaching(least / len(tags)) for tag in tags]
    if sum(map(len, likely)) * FEW > people:
        total = np.bincount(np.concatenate([tag.people for tag in tags]), np.concatenate([tag.weights for tag in tags]), people)
        total[barred] = 0
        return np.arange(people), total
    found = np.setdiff1d(np.concatenate(likely), barred)
    return found, sum(tag.weights_of(found) for tag in tags)


def _best_of_block(n: int):
    def run(block: pa.Table) -> pa.Table:
        rows = block.to_pandas()
        sets, people = rows[rows["person"].isna()], rows[rows["person"].notna()]
        keys_out, people_out, totals_out = [], [], []
        if len(sets) and len(people):
            people = people.iloc[np.argsort([p.encode() for p in people["person"]], kind="stable")]
            names = people["person"].to_numpy(dtype=object)
            tags, weights = np.concatenate(list(people["tags"])), np.concatenate(list(people["weights"]))
            owners = np.repeat(np.arange(len(people)), people["tags"].map(len))
            order = np.argsort(tags, kind="stable")
            known, starts = np.unique(tags[order], return_index=True)
            linked = {tag: _Tag(owners[part], weights[part]) for tag, part in zip(known.tolist(), np.split(order, starts[1:]))}
            barred: dict[str, list[int]] = {}
            for at, keys in enumerate(people["barred"]):
                for key in keys if keys is not None else ():
                    barred.setdefault(key, []).append(at)
            for key, wanted in zip(sets["key"], sets["tags"]):
                parts = [linked[tag] for tag in wanted.tolist() if tag in linked]
                if not parts:
                    continue
                likely, total = _totals(parts, n, len(names), barred.get(key, []))
                total = total.astype(np.int64)
                found = np.flatnonzero(total)
                if len(found) > n:  # the n-th best total, and all people who reach it
                    found = found[total[found] >= np.partition(total[found], len(found) - n)[len(found) - n]]
                best = found[np.argsort(-total[found], kind="stable")[:n]]
                keys_out += [key] * len(best)
                people_out += names[likely[best]].tolist()
                totals_out += total[best].tolist()
        return pa.table([pa.array(keys_out, pa.string()), pa.array(people_out, pa.string()), pa.array(totals_out, pa.int64())],
                        names=["key", "person", "total"])
    return run


def best_by_tags(sets: DataFrame, people: DataFrame, n: int) -> DataFrame:
    """(key, rank, person, total): up to ``n`` people per set with the largest total weight on its tags.

    ``sets`` holds (``key``, ``place``, ``tags``), each tag once; ``people`` holds (``person``, ``place``, ``tags``, ``weights``,
    ``barred``), each tag once with a weight that is not negative, and keys that the person is kept out of, or NULL.  Only equal places
    meet.  Totals of 0 do not count, and ties go to the lower person.
    Both sides are saved first, as they are counted before they are dealt out.
    """
    sets, people = checkpoint(sets), checkpoint(people)
    across, down = max(1, math.ceil(sets.count() / BLOCK_SETS)), max(1, math.ceil(people.count() / BLOCK_PEOPLE))

    def dealt(side: DataFrame, by: str, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return side.withColumns({own: F.pmod(F.xxhash64(by), F.lit(blocks)).cast("int"),
                                 other: F.explode(F.sequence(F.lit(0), F.lit(others - 1)))})
    both = dealt(sets, "key", "across", across, "down", down).unionByName(
        dealt(people.where("person is not null"), "person", "down", down, "across", across), allowMissingColumns=True)
    best = both.groupBy("place", "across", "down").applyInArrow(_best_of_block(n), "key string, person string, total long")
    once = best.groupBy("key", "person").agg(F.max("total").alias("total"))  # people may live in several places
    return top_n_per_group(once, ["key"], [F.desc("total"), F.asc("person")], n).select("key", "rank", "person", "total")
