"""Near-duplicate vectors by tiled comparison along principal components.

Unit vectors are rotated so that their leading coordinates carry most of the
variance. A grid over the first few of them bounds which vectors can be close,
and each grid cell is dealt into tiles of limited size. Two tiles are compared a
block of coordinates at a time: the product so far plus the product of the
remaining norms bounds the cosine, and a pair is dropped once that bound falls
below the threshold. Pairs that last are decided by their cosine in double
precision. A tile pair returns counts and one link per vector, never its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.components import connected_components
from marquee.session import checkpoint_dir

THRESHOLD = 0.93
TILE_ROWS = 1024
GRID_DIMS = 3
BLOCK = 16
SLACK = 1e-9
CHUNK_PAIRS = 1 << 17


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of a list column as doubles, padded with zeros to ``width``."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    lengths = np.asarray(column.value_lengths())
    out = np.zeros((len(column), width))
    out[np.arange(width) < lengths[:, None]] = flat
    return out


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def _moments(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    total = np.zeros((width, width))
    for batch in batches:
        u = _unit(_matrix(batch["vector"], width))
        total += u.T @ u
    i, j = np.indices(total.shape)
    yield pa.record_batch({"i": i.ravel(), "j": j.ravel(), "value": total.ravel()})


def _cells(batches: Iterator[pa.RecordBatch], width: int, axes, reach: float) -> Iterator[pa.RecordBatch]:
    leading = axes.value[:, :GRID_DIMS]
    for batch in batches:
        at = np.floor(_unit(_matrix(batch["vector"], width)) @ leading / reach).astype(np.int64)
        yield pa.record_batch([*batch.columns, *(pa.array(at[:, k]) for k in range(at.shape[1]))],
                              names=[*batch.schema.names, *(f"c{k}" for k in range(at.shape[1]))])


def _tile(table: pa.Table) -> pa.Table:
    """One row that holds a tile's ids, copies and vectors."""
    vectors = table["vector"].combine_chunks()
    return pa.table({
        "tile": table["tile"][:1],
        "ids": pa.array([table["id"].to_numpy().astype(np.int64).tobytes()], pa.binary()),
        "copies": pa.array([table["copies"].to_numpy().astype(np.int64).tobytes()], pa.binary()),
        "vectors": pa.array([vectors.flatten().to_numpy().astype(np.float64).tobytes()], pa.binary()),
    })


def _close(a: np.ndarray, b: np.ndarray, axes: np.ndarray, threshold: float, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Rows i of ``a`` and j of ``b`` (i < j within one tile) whose cosine reaches the threshold."""
    ua, ub = _unit(a), _unit(b)
    pa_, pb = ua @ axes, ub @ axes
    rest = lambda p, k: np.sqrt(np.maximum(0, (p[:, k:] ** 2).sum(1)))
    so_far = pa_[:, :BLOCK] @ pb[:, :BLOCK].T
    may = so_far + np.outer(rest(pa_, BLOCK), rest(pb, BLOCK)) >= threshold - SLACK
    if same:
        may = np.triu(may, 1)
    rows, cols = np.nonzero(may)
    found = []
    for at in range(0, len(rows), CHUNK_PAIRS):
        i, j = rows[at:at + CHUNK_PAIRS], cols[at:at + CHUNK_PAIRS]
        product = so_far[i, j]
        for k in range(BLOCK, axes.shape[1], BLOCK):
            product = product + np.einsum("ij,ij->i", pa_[i, k:k + BLOCK], pb[j, k:k + BLOCK])
            last = product + rest(pa_, k + BLOCK)[i] * rest(pb, k + BLOCK)[j] >= threshold - SLACK
            i, j, product = i[last], j[last], product[last]
        exact = np.einsum("ij,ij->i", ua[i], ub[j]) >= threshold
        found.append((i[exact], j[exact]))
    return tuple(np.concatenate([f[k] for f in found] or [rows[:0]]) for k in (0, 1))


def _roots(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The smallest row reachable from each of n rows over the links i to j."""
    root = np.arange(n)
    while len(i):
        low = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        np.minimum.at(new, root[i], low)
        np.minimum.at(new, root[j], low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    return root


def _links(batches: Iterator[pa.RecordBatch], width: int, axes, threshold: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            read = lambda name, kind=np.int64: np.frombuffer(row[name], kind)
            same = row["tile_a"] == row["tile_b"]
            ids = [read("ids_a"), read("ids_b")]
            copies = [read("copies_a"), read("copies_b")]
            a, b = (read(k, np.float64).reshape(len(i), -1) for k, i in zip(("vectors_a", "vectors_b"), ids, strict=True))
            i, j = _close(a, b, axes.value[:a.shape[1]], threshold, same)
            shift = 0 if same else len(a)
            n = len(a) if same else len(a) + len(b)
            node = ids[0] if same else np.concatenate(ids)
            count = np.bincount(i, copies[1][j], n) + np.bincount(j + shift, copies[0][i], n)
            order = np.argsort(node, kind="stable")
            rank = np.argsort(order, kind="stable")
            root = node[order][_roots(n, rank[i], rank[j + shift])][rank]
            hit = count > 0
            yield pa.record_batch({"id": node[hit], "links": count[hit].astype(np.int64), "root": root[hit]})


def _axes(spark, vectors: DataFrame, width: int):
    """Principal axes of all unit vectors, by falling variance, as a broadcast matrix."""
    rows = (
        vectors.select("vector").mapInArrow(lambda it: _moments(it, width), "i long, j long, value double")
        .groupBy("i", "j").agg(F.sum("value").alias("value")).toArrow()
    )
    moments = np.zeros((width, width))
    moments[rows["i"].to_numpy(), rows["j"].to_numpy()] = rows["value"].to_numpy()
    return spark.sparkContext.broadcast(np.linalg.eigh((moments + moments.T) / 2)[1][:, ::-1].copy())


def near_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                 threshold: float = THRESHOLD, tile_rows: int = TILE_ROWS) -> DataFrame:
    """One row per vector: its id, n_links, component_id and kept.

    Vectors link when their labels are equal and their cosine is ``threshold``
    (over 0) or more. n_links counts the other vectors linked directly,
    component_id is the smallest id reachable by links, kept marks the vector
    with that id. Vectors with a null label, and vectors that are null, empty,
    zero or hold a null or non-finite component, link with nothing; vectors of
    different lengths never link. Ids must be unique. Other columns are ignored;
    an empty table gives an empty result.
    """
    spark = table.sparkSession
    checkpoint_dir(spark)
    rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                        F.col(label_col).alias("label"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("label").isNotNull() & F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    vectors = usable.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")).checkpoint()
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 1
    axes = _axes(spark, vectors, width)

    reach = float(np.sqrt(max(0.0, 2 - 2 * threshold))) + SLACK
    grid = [f"c{k}" for k in range(min(GRID_DIMS, width))]
    cell = ["label", "length", *grid]
    placed = vectors.withColumn("length", F.size("vector")).mapInArrow(
        lambda it: _cells(it, width, axes, reach),
        f"label {dict(rows.dtypes)['label']}, vector array<double>, id long, copies long, length int, "
        + ", ".join(f"{c} long" for c in grid))
    cells = placed.groupBy(*cell).agg(F.ceil(F.count(F.lit(1)) / tile_rows).cast("int").alias("parts")).checkpoint()
    name = lambda part: F.struct(*cell, part.cast("int").alias("part"))
    tiles = (
        placed.join(cells, cell).withColumn("tile", name(F.pmod(F.xxhash64("id"), "parts")))
        .select("tile", "id", "copies", "vector")
    )
    tile_type = dict(tiles.dtypes)["tile"]
    tiles = tiles.groupBy("tile").applyInArrow(_tile, f"tile {tile_type}, ids binary, copies binary, vectors binary").checkpoint()

    steps = F.explode(F.array(*(F.struct(*(F.lit(s // 3**k % 3 - 1).alias(f"s{k}") for k in range(len(grid))))
                                for s in range(3 ** len(grid) // 2, 3 ** len(grid)))))
    beside = cells.withColumn("step", steps).select(
        "label", "length", *((F.col(c) + F.col(f"step.s{k}")).alias(c) for k, c in enumerate(grid)),
        F.struct(*cell).alias("from"), F.col("parts").alias("from_parts"))
    pairs = (
        beside.join(cells, cell)
        .withColumn("part_a", F.explode(F.sequence(F.lit(0), F.col("from_parts") - 1)))
        .withColumn("part_b", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .where((F.col("from") != F.struct(*cell)) | (F.col("part_a") <= F.col("part_b")))
        .select(F.struct("from.*", F.col("part_a").alias("part")).alias("tile_a"), name(F.col("part_b")).alias("tile_b"))
    )
    side = lambda s: tiles.select(*(F.col(c).alias(f"{c}_{s}") for c in tiles.columns))
    links = (
        pairs.join(side("a"), "tile_a").join(side("b"), "tile_b")
        .mapInArrow(lambda it: _links(it, width, axes, threshold), "id long, links long, root long").checkpoint()
    )
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(links, "id", "root")
    resolved = (
        vectors.join(counts, "id", "left").join(groups, F.col("id") == F.col("node"), "left")
        .select("label", "vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                F.coalesce("component", "id").alias("component_id"))
    )
    out = rows.join(resolved, ["label", "vector"], "left")
    component = F.coalesce("component_id", "id")
    return out.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                      component.alias("component_id"), (component == F.col("id")).alias("kept"))
