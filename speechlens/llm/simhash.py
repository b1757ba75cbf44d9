"""Near duplicates by SimHash: fingerprints that differ in few bits are linked, and links make groups.

Two fingerprints of 64 bits that differ in at most ``d`` bits agree fully in at
least ``blocks - d`` of their blocks. Joining on every choice of so many blocks
therefore finds every close pair, and each found pair is verified by its
Hamming distance. Only distinct fingerprints take part, so copies cost nothing.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speechlens.llm.common import map_rows, stored
from speechlens.llm.graph import connected_components

HASH_SEED = 42
# Shingles whose bits are counted at a time, so that a very long text needs no more memory than a short one.
SHINGLES_AT_ONCE = 1 << 15


def _other_hashes(hashes: np.ndarray, turn: int) -> np.ndarray:
    """Other hashes of the same shingles, by mixing those there are (the SplitMix64 generator's steps)."""
    mixed = hashes + np.uint64(turn * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def fingerprints(text: str | None, shingle: int = 3, prints: int = 1) -> np.ndarray:
    """SimHashes of a text as unsigned 64-bit numbers.

    A-Z are lower-cased and words end at ASCII white space. A bit is set if it
    is set in over half the hashes of all word shingles, repeats included. A
    text with fewer words than a shingle has one shingle of all its words; one
    without words has fingerprint 0. Every further fingerprint takes other
    hashes of the same shingles.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(prints, np.uint64)
    line = b" ".join(words)
    spaces = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    width = min(shingle, len(words))
    starts = np.concatenate([[0], spaces + 1])[: len(words) - width + 1]
    ends = np.concatenate([spaces, [len(line)]])[width - 1 :]
    counts = np.zeros((prints, 64), np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(starts), SHINGLES_AT_ONCE):
        spans = zip(starts[at : at + SHINGLES_AT_ONCE].tolist(), ends[at : at + SHINGLES_AT_ONCE].tolist(), strict=True)
        hashes = np.array([digest(line[s:e], HASH_SEED) for s, e in spans], "<u8")
        for turn in range(prints):
            bits = _other_hashes(hashes, turn) if turn else hashes
            counts[turn] += np.unpackbits(bits.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return np.packbits(counts * 2 > len(starts), axis=1, bitorder="little").view("<u8")[:, 0]


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The first SimHash of a text."""
    return int(fingerprints(text, shingle)[0])


def with_fingerprints(
    docs: DataFrame, shingle: int = 3, id: str = "doc_id", text: str = "text", prints: int = 1
) -> DataFrame:
    """(id, ``fingerprint``, ``others``) of every row; a fingerprint's bits are stored in a signed long."""

    def start():
        def hashed(rows):
            found = np.array([fingerprints(t, shingle, prints) for t in rows[text].to_pylist()], np.uint64).reshape(-1, prints)
            return {id: rows[id], "fingerprint": found[:, 0].view(np.int64), "others": list(found[:, 1:].view(np.int64))}

        return hashed

    kind = docs.schema[id].dataType.simpleString()
    return map_rows(docs.select(id, text), f"`{id}` {kind}, fingerprint bigint, others array<bigint>", start)


def _distance(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def fingerprint_links(prints: DataFrame, max_bits: int = 2, blocks: int = 5, crowded: int = 64) -> DataFrame:
    """Links between distinct fingerprints (column ``fingerprint``) that join all pairs within ``max_bits`` bits.

    With a column ``turn``, only fingerprints of the same turn are compared.
    Returns pairs (``a``, ``b``, and ``turn`` if given), each within the
    distance, whose connected groups are those of all close pairs. Where up to
    ``crowded`` fingerprints share blocks, all their close pairs are found by
    the join. More crowded ones are linked through what lies between them
    instead: a pair within two bits has a common neighbour at one bit from
    both, so every crowded fingerprint names itself and its 64 neighbours, and
    those who name the same one (never more than 65) are linked. That costs 65
    rows for each, however large the crowd. It needs ``max_bits`` of 2; other
    distances join crowded blocks like the rest.
    """
    turn = ["turn"] if "turn" in prints.columns else []
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = []
    for chosen in combinations(range(blocks), blocks - max_bits):
        mask = sum((1 << edges[i + 1]) - (1 << edges[i]) for i in chosen)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    keyed = prints.select(
        *turn,
        F.col("fingerprint").alias("f"),
        F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks])).alias("choice", "block"),
    )
    key = [*turn, "choice", "block"]
    shared = keyed.groupBy(*key).agg(F.count("*").alias("n")).where("n > 1")
    keyed = stored(keyed.join(shared, key), "blocks")

    joined = keyed if max_bits != 2 else keyed.where(F.col("n") <= crowded)
    pairs = (
        joined.withColumnRenamed("f", "a")
        .join(joined.select(*key, F.col("f").alias("b")), key)
        .where((F.col("a") < F.col("b")) & (_distance("a", "b") <= max_bits))
        .select(*turn, "a", "b")
    )
    if max_bits != 2:
        return pairs.distinct()
    flips = [0] + [1 << i if i < 63 else -(1 << 63) for i in range(64)]
    between = (
        keyed.where(F.col("n") > crowded)
        .select(*turn, "f")
        .distinct()
        .select(*turn, "f", F.explode(F.array(*[F.col("f").bitwiseXOR(F.lit(m)) for m in flips])).alias("common"))
        .groupBy(*turn, "common")
        .agg(F.collect_set("f").alias("near"))
        .where(F.size("near") > 1)
        .select(*turn, F.array_min("near").alias("a"), F.explode("near").alias("b"))
        .where((F.col("a") < F.col("b")) & (_distance("a", "b") <= max_bits))
    )
    return pairs.union(between).distinct()


def _links_of_others(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (``a``, ``b``) between first fingerprints whose texts are close by any of their other ones.

    The texts that share one of these are linked to the smallest first
    fingerprint among them, which also stands for them in further links.
    """
    each = stored(prints.select("fingerprint", F.posexplode("others").alias("turn", "other")).distinct(), "other-fingerprints")
    named = stored(each.groupBy("turn", "other").agg(F.min("fingerprint").alias("a"), F.count("*").alias("n")), "other-owners")
    same = each.join(named.where("n > 1"), ["turn", "other"]).where("a <> fingerprint").select("a", F.col("fingerprint").alias("b"))
    close = fingerprint_links(named.select("turn", F.col("other").alias("fingerprint")), max_bits, blocks=max_bits + 2)
    for end in ("a", "b"):
        owner = named.select("turn", F.col("other").alias(end), F.col("a").alias(f"owner_{end}"))
        close = close.join(owner, ["turn", end])
    return same.union(close.select("owner_a", "owner_b")).where("a <> b").distinct()


def near_duplicate_groups(
    docs: DataFrame, shingle: int = 3, max_bits: int = 2, id: str = "doc_id", text: str = "text", prints: int = 1
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or over others.

    Returns (id, ``fingerprint``, ``component_id``) for every row, where
    ``component_id`` is the smallest id in its group. With several ``prints``,
    every text has so many fingerprints by different hashes, and one pair of
    them within ``max_bits`` bits is a link. A single fingerprint finds one in
    six copies with a hundredth of their words changed, twenty find nine in ten.

    Null and empty texts have fingerprint 0 and are linked like any other. A
    null id keeps its row and names no group unless all ids of the group are
    null; repeated rows are each returned. An empty table gives an empty result.
    """
    found = stored(with_fingerprints(docs, shingle, id, text, prints), "fingerprints")
    owners = stored(found.groupBy("fingerprint").agg(F.min(id).alias("first")), "owners")
    links = fingerprint_links(owners.select("fingerprint"), max_bits)
    if prints > 1:
        links = links.union(_links_of_others(found, max_bits))
    members = owners.join(
        connected_components(links).withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    ).withColumn("component", F.coalesce("component", "fingerprint"))
    # Stored on both sides, so that Spark can split the join where one group has very many fingerprints.
    members = stored(members, "members")
    smallest = stored(members.groupBy("component").agg(F.min("first").alias("component_id")), "smallest")
    groups = members.join(smallest, "component").select("fingerprint", "component_id")
    return found.join(groups, "fingerprint").select(id, "fingerprint", "component_id")
