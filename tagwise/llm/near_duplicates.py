"""Near-duplicate documents by a chosen-path similarity join over word shingles.

Documents are sets of five-word shingles.  Equal sets collapse to one class
first, so copies cost nothing further.  Independent trees then send every class
to the node of one of its minwise tokens; nodes that are still large branch on
minwise tokens that their tree has not used yet, and small nodes are compared exhaustively by sketches.
Classes whose sketches look alike are gathered, and the links among them are
confirmed on their full shingle sets.

With nine trees a pair with similarity 0.8 shares no node with a chance below
one in a million, also if all its nodes branch at every level.  Work on a group of texts that are all alike but not equal
grows with the square of the group's size, spread over tasks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwise.llm.components import connected_components
from tagwise.llm.tables import block_pairs, clustered, read_table, saved, sorted_groups
from tagwise.llm.words import mix, shingle_hashes, texts_of, word_hashes

#: Words in a shingle.
WIDTH = 5
#: Minwise tokens in a sketch, and independent trees.
TOKENS, TREES = 64, 9
#: Children that a member of a large node joins, and levels of nodes.  The tokens of the first
#: two levels are all different; those of the third are different within each tree.
CHILDREN, LEVELS = 3, 3
#: Members compared in one task: by sketches, and by full sets.
NODE_ROWS, SET_ROWS = 4096, 2048
#: Equal tokens of a sketch from which a pair is checked.  A pair with
#: similarity 0.8 has fewer with a chance of about one in a hundred thousand.
TOKENS_ALIKE = 36

_MULTIPLIERS = mix(np.arange(101, 101 + TOKENS, dtype=np.uint64)) | np.uint64(1)


def _sets(data, offsets) -> list[np.ndarray]:
    words, bounds = word_hashes(data, offsets)
    shingles, bounds = shingle_hashes(words, bounds, WIDTH)
    return [np.unique(shingles[a:b]) for a, b in zip(bounds, bounds[1:])]


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in texts_of(batches):
        sets = _sets(data, offsets)
        sizes = np.array([len(s) for s in sets])
        full = np.flatnonzero(sizes)
        tokens = np.zeros((len(sets), TOKENS), np.uint64)
        if len(full):
            joined = np.concatenate(sets)
            starts = (np.cumsum(sizes) - sizes)[full]
            for k, factor in enumerate(_MULTIPLIERS):
                tokens[full, k] = np.minimum.reduceat(joined * factor, starts)
        digests = np.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets]).view(np.int64).reshape(-1, 2) \
            if len(sets) else np.zeros((0, 2), np.int64)
        short = (mix(tokens) >> np.uint64(32)).astype(np.uint32)
        yield pa.record_batch({
            "doc_id": rows.column("doc_id").cast(pa.int64()),
            "n_shingles": pa.array(sizes.astype(np.int64)),
            "digest_a": pa.array(digests[:, 0].copy()), "digest_b": pa.array(digests[:, 1].copy()),
            "nodes": pa.array(list(mix(tokens[:, :TREES]).view(np.int64)), pa.list_(pa.int64())),
            "sketch": pa.array([row.tobytes() for row in short], pa.binary())})


def _forest(ids: np.ndarray, linked: np.ndarray) -> tuple[list, list]:
    """Edges that join each set of connected rows to its first row."""
    unseen, a, b = np.ones(len(ids), bool), [], []
    for i in range(len(ids)):
        if not unseen[i]:
            continue
        unseen[i], frontier = False, np.array([i])
        while len(frontier):
            found = np.flatnonzero(linked[frontier].any(axis=0) & unseen)
            unseen[found] = False
            a.extend([ids[i]] * len(found))
            b.extend(ids[found])
            frontier = found
    return a, b


def _edge_batches(pairs: Iterator[tuple[list, list]]) -> Iterator[pa.RecordBatch]:
    a, b = [], []
    for more_a, more_b in pairs:
        a += more_a
        b += more_b
        if len(a) > 10_000:
            yield pa.record_batch({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
            a, b = [], []
    yield pa.record_batch({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the members of a node whose sketches agree in enough tokens."""
    def nodes():
        for group in sorted_groups(batches, ["node", "pair"]):
            ids = group.column("rep").to_numpy()
            sketch = np.frombuffer(b"".join(group.column("sketch").to_pylist()), np.uint32).reshape(len(ids), TOKENS)
            equal = np.zeros((len(ids), len(ids)), np.uint8)
            for column in np.ascontiguousarray(sketch.T):
                equal += column[:, None] == column
            yield _forest(ids, equal >= TOKENS_ALIKE)
    yield from _edge_batches(nodes())


def linked_sets(sets: list[np.ndarray], percent: int, columns: int = 4096) -> np.ndarray:
    """Which sets have 100 * intersection >= percent * union, as a square matrix."""
    sizes = np.array([len(s) for s in sets])
    values, place, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.cumsum(counts > 1) - 1
    owner = np.repeat(np.arange(len(sets)), sizes)
    keep = counts[place] > 1
    place, owner = shared[place[keep]], owner[keep]
    order = np.argsort(place, kind="stable")
    place, owner = place[order], owner[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(place[-1]) + 1 if len(place) else 0, columns):
        a, b = np.searchsorted(place, [first, first + columns])
        block = np.zeros((len(sets), min(columns, int(place[-1]) + 1 - first)), np.float32)
        block[owner[a:b], place[a:b] - first] = 1
        common += block @ block.T
    return (100 + percent) * common.astype(np.int64) >= percent * (sizes[:, None] + sizes)


def _confirmed(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def clusters():
            for group in sorted_groups(batches, ["cluster", "pair"]):
                sets = [np.frombuffer(s, np.uint64) for s in group.column("shingles").to_pylist()]
                yield _forest(group.column("rep").to_numpy(), linked_sets(sets, percent))
        yield from _edge_batches(clusters())
    return run


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in texts_of(batches):
        yield pa.record_batch([*rows.columns, pa.array([s.tobytes() for s in _sets(data, offsets)], pa.binary())],
                              names=[*rows.schema.names, "shingles"])


def _sized(members: DataFrame, key: str) -> DataFrame:
    sizes = members.groupBy(key).agg(F.count("*").alias("size")).where("size > 1")
    return members.join(sizes, key)


def _candidate_edges(classes: DataFrame) -> DataFrame:
    """Edges between classes that meet in a node of some tree and have like sketches."""
    members = saved(_sized(classes.select("rep", F.posexplode("nodes").alias("place", "node")), "node"), "tree")
    leaves = members.where(F.col("size") <= NODE_ROWS)
    used, width = TREES, TREES
    for _ in range(1, LEVELS):
        large = members.where(F.col("size") > NODE_ROWS).drop("size")
        if large.isEmpty():
            break
        # each member of a large node joins a child for each of the tokens that belong to the node's place in its tree
        width *= CHILDREN
        places = [F.col("place") * CHILDREN + i for i in range(CHILDREN)]
        tokens = [F.substring("sketch", (place % (TOKENS - used) + used) * 4 + 1, 4) for place in places]
        children = F.array(*[F.struct(place.alias("place"), F.xxhash64("node", place, token).alias("node"))
                             for place, token in zip(places, tokens)])
        members = saved(_sized(large.join(classes.select("rep", "sketch"), "rep").select("rep", F.inline(children)), "node"), "tree")
        leaves = leaves.union(members.where(F.col("size") <= NODE_ROWS).select(leaves.columns))
        used += width
    leaves = leaves.union(members.where(F.col("size") > NODE_ROWS).select(leaves.columns)).drop("place")
    tasks = block_pairs(leaves.withColumn("row_hash", F.xxhash64("rep")), "node", "size", NODE_ROWS)
    return (clustered(tasks.join(classes.select("rep", "sketch"), "rep"), "node", "pair")
            .mapInArrow(_alike, "a long, b long"))


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Component of near-duplicates for every row of ``docs`` (``doc_id``, ``text``).

    Texts are lower-cased (A-Z) and split at ASCII white space.  Two documents
    are linked if the intersection of their sets of five-word shingles has at
    least ``percent`` percent of the union's size; a text of fewer words is one
    shingle.  Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    id reachable over links) and ``kept`` (whether that is the row's own id).
    Null and blank texts have no shingles and stay alone.  Rows with a null id
    are returned with a null component and kept.  Other columns are ignored.
    """
    sketches = saved(docs.select("doc_id", "text").mapInArrow(
        _sketches, "doc_id long, n_shingles long, digest_a long, digest_b long, nodes array<long>, sketch binary"),
        "sketches")
    full = sketches.where("n_shingles > 0 and doc_id is not null")
    reps = full.groupBy("digest_a", "digest_b").agg(F.min("doc_id").alias("rep"))
    classes = saved(full.join(reps.select(F.col("rep").alias("doc_id")), "doc_id", "left_semi")
                    .dropDuplicates(["doc_id"]).select(F.col("doc_id").alias("rep"), "nodes", "sketch"), "classes")
    clusters = saved(_sized(connected_components(_candidate_edges(classes))
                            .select(F.col("id").alias("rep"), F.col("component").alias("cluster")), "cluster"), "clusters")
    tasks = block_pairs(clusters.withColumn("row_hash", F.xxhash64("rep")), "cluster", "size", SET_ROWS)
    sets = (docs.select(F.col("doc_id").cast("long").alias("rep"), "text").join(clusters.select("rep"), "rep")
            .mapInArrow(_shingle_sets, "rep long, shingles binary"))
    links = clustered(tasks.join(sets, "rep"), "cluster", "pair").mapInArrow(_confirmed(percent), "a long, b long")
    components = connected_components(links).select(F.col("id").alias("rep"), "component")
    labels = reps.join(components, "rep", "left").select(
        "digest_a", "digest_b", F.coalesce("component", "rep").alias("label"))
    own = F.when(F.col("n_shingles") > 0, F.col("label")).otherwise(F.col("doc_id"))
    return (sketches.select("doc_id", "n_shingles", "digest_a", "digest_b")
            .join(labels, ["digest_a", "digest_b"], "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), own).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True))))


def keep_one_of_each_group(docs: DataFrame, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near-duplicates of a document with a smaller id; all columns stay.

    Rows with a null id come after all others, each as a document of its own.  Rows
    that share an id stay or go together.
    """
    number = "document number"
    unnamed = saved(docs.where("doc_id is null").withColumn(number, F.lit(2 ** 63 - 1) - F.monotonically_increasing_id()), "unnamed")
    rows = docs.where("doc_id is not null").withColumn(number, F.col("doc_id").cast("long")).union(unnamed)
    dropped = near_duplicates(rows.select(F.col(number).alias("doc_id"), "text"), percent).where("not kept")
    return rows.join(dropped.select(F.col("doc_id").alias(number)), number, "left_anti").select(*docs.columns)


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicates among all documents at a similarity of 0.85."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), percent=85)
