"""Near duplicates by SimHash fingerprints.

A fingerprint has 64 bits; each is set if it is set in more than half of
the hashes of the text's shingles. Similar texts get fingerprints that
differ in few bits.

Close pairs are found by the pigeonhole principle: with the bits cut into
``distance + 3`` blocks, two fingerprints that differ in at most
``distance`` bits agree in at least three whole blocks. Distinct
fingerprints are grouped by every choice of three blocks, and only within
such a group the differing bits are counted. A group gives the links of a
spanning tree, not all its pairs, so thousands of near copies stay cheap.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from crmframe.llm.common import broadcast_up_to, text_or_empty
from crmframe.operators.components import connected_components

SHARED_BLOCKS = 3

# Document ids that are broadcast at most; beyond, Spark shuffles.
BROADCAST_ROWS = 1_000_000


def fingerprint(text: str, shingle_words: int = 3, seed: int = 42) -> int:
    """The 64-bit SimHash of one text, as a signed number.

    A-Z are lower-cased; words end at ASCII white space. A text with fewer
    words than a shingle is one shingle; one without words gives 0.
    """
    words = text.encode("utf-8").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words))))
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(s, seed) for s in shingles]), np.uint8).reshape(-1, 8)
    count = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 8192):
        count += np.unpackbits(hashes[start:start + 8192], axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * count > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 3) -> DataFrame:
    """``id, fingerprint`` (a long) of every row; a null text counts as empty."""
    @arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return docs.select(F.col(id_col).alias("id"), of(text_or_empty(text_col)).alias("fingerprint"))


def _block_keys(distance: int) -> list:
    """One key column per choice of shared blocks: the chosen bits, and which choice it is."""
    blocks = distance + SHARED_BLOCKS
    edges = [round(64 * k / blocks) for k in range(blocks + 1)]
    masks = []
    for chosen in combinations(range(blocks), SHARED_BLOCKS):
        mask = sum((1 << edges[b + 1]) - (1 << edges[b]) for b in chosen)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    return [F.struct(F.lit(k).cast("short").alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
            for k, m in enumerate(masks)]


def _tree_links(fps: np.ndarray, distance: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """A spanning forest of the fingerprints that differ in at most ``distance`` bits."""
    via, found = [], []
    left = fps
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            pivot = reached.pop()
            near = np.bitwise_count(left ^ pivot) <= distance
            if near.any():
                new = left[near]
                left = left[~near]
                reached.extend(new)
                found.append(new)
                via.append(np.full(len(new), pivot))
    return via, found


def _links(distance: int):
    """Read rows sorted by group; emit each group's links once it is complete."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_key, held = None, []

        def close(via: list, found: list) -> None:
            if len(held) > 1 or held and len(held[0]) > 1:
                v, f = _tree_links(np.concatenate(held), distance)
                via.extend(v)
                found.extend(f)

        for batch in batches:
            via, found = [], []
            columns = [batch.column(name).to_numpy(zero_copy_only=False) for name in ("choice", "bits", "tile")]
            fps = batch.column("fingerprint").to_numpy().view(np.uint64)
            if not len(fps):
                continue
            new = np.zeros(len(fps), bool)
            new[0] = True
            for c in columns:
                new[1:] |= c[1:] != c[:-1]
            starts = np.flatnonzero(new)
            ends = np.append(starts[1:], len(fps))
            # Groups of one row inside a batch have no links; only the first and last may go on.
            busy = ends - starts > 1
            busy[[0, -1]] = True
            for start, end in zip(starts[busy], ends[busy]):
                key = tuple(c[start] for c in columns)
                if key != held_key:
                    close(via, found)
                    held_key, held = key, []
                held.append(fps[start:end])
            if via:
                yield _as_batch(via, found)
        via, found = [], []
        close(via, found)
        if via:
            yield _as_batch(via, found)
    return run


def _as_batch(via: list[np.ndarray], found: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in (found, via)], ["node", "value"])


def close_links(distinct: DataFrame, distance: int = 3, group_rows: int = 20000) -> DataFrame:
    """Links that connect all of ``distinct`` (``fingerprint``) within ``distance`` bits.

    Output: ``node, value``, two fingerprints per link. A group larger than
    ``group_rows`` is cut into tiles and every pair of tiles compared in a
    task of its own, so no task holds an unbounded group.
    """
    keyed = distinct.select("fingerprint", F.explode(F.array(*_block_keys(distance))).alias("key"))
    keyed = keyed.select("fingerprint", "key.choice", "key.bits")
    large = (keyed.groupBy("choice", "bits").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > group_rows)
             .select("choice", "bits", F.ceil(F.col("rows") / group_rows).cast("int").alias("tiles")))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("tiles") - 1),
                        lambda other: F.least(own, other) * F.col("tiles") + F.greatest(own, other))
    tiled = (keyed.join(large, ["choice", "bits"], "left")
             .select("fingerprint", "choice", "bits", F.explode(F.when(F.col("tiles").isNull(), F.array(F.lit(-1))).otherwise(pairs)).alias("tile")))
    return (tiled.repartition("choice", "bits", "tile").sortWithinPartitions("choice", "bits", "tile")
            .mapInArrow(_links(distance), "node long, value long"))


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked by at most ``distance`` bits.

    Output, one row per input row: ``id``, ``fingerprint`` (long),
    ``component_id`` (smallest id that can be reached over links, the own
    one included). Texts without words share fingerprint 0 and are linked
    like any others. Null ids are grouped but never name a group unless it
    has no other id. An empty table gives an empty result.
    """
    marked = fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    links = close_links(distinct.select("fingerprint"), distance).checkpoint()
    edges = links.union(links.select(F.col("value").alias("node"), "value"))
    joined = connected_components(edges.select("node"), edges).select(F.col("node").alias("fingerprint"), "component")
    named = (distinct.join(joined, "fingerprint", "left")
             .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    # Dealt out anew without a key, so that the join below shuffles both
    # sides itself and can split a fingerprint that very many rows share.
    groups = named.join(smallest, "component").select("fingerprint", "component_id")
    groups = groups.repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return marked.join(groups, "fingerprint").select("id", "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """``docs`` with one row left of each group of near copies, that of the smallest id.

    Rows that share an id are one document: one of them stays, or none.
    Rows without an id have nothing that tells them apart and all stay.
    Only ids are gathered to decide; texts are shuffled for it only if more
    than ``BROADCAST_ROWS`` ids have to go.
    """
    groups = near_copies(docs, id_col, text_col, shingle_words, distance).checkpoint()
    own = F.col("id").alias(id_col)
    dropped = groups.where(F.col("id") != F.col("component_id")).select(own).distinct().checkpoint()
    repeated = (groups.where(F.col("id") == F.col("component_id")).groupBy(own).count()
                .where("count > 1").select(id_col).checkpoint())
    left = docs.join(broadcast_up_to(dropped, BROADCAST_ROWS), id_col, "left_anti")
    if repeated.isEmpty():
        return left
    several = broadcast_up_to(repeated, BROADCAST_ROWS)
    return (left.join(several, id_col, "left_anti")
            .union(left.join(several, id_col, "left_semi").dropDuplicates([id_col])))
