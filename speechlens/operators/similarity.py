"""Similarity joins over sets and vectors without comparing all pairs.

Documents are identified by one key column ``doc``, a number or a string. Rows
of pairs outnumber all others, so the key should be short.

* Exact Jaccard join: prefix filtering. Terms are ordered rarest first; two
  sets with similarity at least t must share a term among the first
  ``|A| - ceil(t |A|) + 1`` terms of each, so only those prefix terms are
  joined, candidates are cut by the size bound, and survivors are verified
  exactly against the full sets.
* Exact Euclidean join: every 1-Lipschitz function of a vector (its norm, its
  projection on a unit vector) moves by no more than the distance, so two
  vectors closer than r lie in the same or adjacent cells of width r in each
  such coordinate. Vectors are gridded on three coordinates and only
  neighbouring cells are joined, then distances are computed exactly.
* MinHash signatures and banded candidate pairs, the approximate Jaccard join.
* Random-projection buckets with random offsets and AND-bands, the approximate
  Euclidean join.
* Blocked cosine: documents are cut into blocks of bounded size, block pairs
  become groups, and each group multiplies two dense blocks in NumPy, keeping
  either every pair or the top k per row.

Every candidate generator is followed by exact verification, so no returned
pair is false and every distance is exact.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from speechlens.operators.relational import dense_index
from speechlens.session import materialize

# From candidate pairs, their documents, the numbers of each document's terms and the number of terms to a value for each pair.
Measure = Callable[[pd.DataFrame, pd.DataFrame, list[np.ndarray], int], np.ndarray]
SKETCH_WORDS = 8
NORM_PARTS = 16

# ---------------------------------------------------------------- set joins


def _measured(candidates: DataFrame, vectors: DataFrame, measure: Measure, name: str, block_size: int = 500) -> DataFrame:
    """``(doc_a, doc_b, <name>)``: ``measure`` of each candidate pair, with one row of ``vectors`` for each document.

    Documents are cut into blocks, and a group compares the candidates between
    two blocks. A document is sent to each block that it has candidates in,
    not to each candidate, so many similar documents cost little more than few.
    """
    candidates = materialize(candidates.select("doc_a", "doc_b"))
    each = F.explode(F.array("doc_a", "doc_b")).alias("doc")
    blocks = max(8, -(-candidates.select(each).distinct().count() // block_size))
    a, b = (F.pmod(F.xxhash64(c), F.lit(blocks)) for c in ("doc_a", "doc_b"))
    keyed = candidates.select(F.least(a, b).alias("low"), F.greatest(a, b).alias("high"), "doc_a", "doc_b")
    needed = keyed.select(F.col("low").alias("one"), F.col("high").alias("other"), each).distinct()
    needed = needed.join(vectors.hint("merge"), "doc")

    def run(pairs: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        terms, numbers = np.unique(np.concatenate([np.empty(0, np.int64), *held["terms"]]), return_inverse=True)
        columns = np.split(numbers, np.cumsum(held["terms"].map(len).to_numpy(dtype=int)))[:-1]
        return pairs[["doc_a", "doc_b"]].assign(**{name: measure(pairs, held, columns, len(terms))})

    schema = T.StructType([*candidates.schema.fields, T.StructField(name, T.DoubleType())])
    return keyed.groupBy("low", "high").cogroup(needed.groupBy("one", "other")).applyInPandas(run, schema)


def _jaccard() -> Measure:
    def measure(pairs: pd.DataFrame, held: pd.DataFrame, columns: list[np.ndarray], n_terms: int) -> np.ndarray:
        sets = dict(zip(held["doc"], columns, strict=True))
        marked = np.zeros(n_terms, dtype=bool)
        out = np.zeros(len(pairs))
        others = pairs["doc_b"].to_numpy()
        for doc, places in pairs.groupby("doc_a").indices.items():
            marked[sets[doc]] = True
            for i in places:
                other = sets[others[i]]
                shared = np.count_nonzero(marked[other])
                out[i] = shared / (len(sets[doc]) + len(other) - shared)
            marked[sets[doc]] = False
        return out

    return measure


def _euclidean() -> Measure:
    def measure(pairs: pd.DataFrame, held: pd.DataFrame, columns: list[np.ndarray], n_terms: int) -> np.ndarray:
        place = {doc: i for i, doc in enumerate(held["doc"])}
        # The last row is that of documents without terms.
        dense = np.zeros((len(held) + 1, n_terms))
        for i, (at, weights) in enumerate(zip(columns, held["weights"], strict=True)):
            dense[i, at] = weights
        out = np.zeros(len(pairs))
        others = np.array([place.get(doc, -1) for doc in pairs["doc_b"]], dtype=int)
        for doc, places in pairs.groupby("doc_a").indices.items():
            apart = dense[others[places]] - dense[place.get(doc, -1)]
            out[places] = np.sqrt(np.einsum("ij,ij->i", apart, apart))
        return out

    return measure


def verify_jaccard(candidates: DataFrame, sets: DataFrame) -> DataFrame:
    """``(doc_a, doc_b, similarity)`` exact Jaccard similarity of candidate pairs that share a term.

    Terms are compared by a 64-bit hash.
    """
    vectors = sets.groupBy("doc").agg(F.collect_list(F.xxhash64("term")).alias("terms"))
    return _measured(candidates, vectors, _jaccard(), "similarity").where(F.col("similarity") > 0)


def _sketches(sets: DataFrame) -> DataFrame:
    """``(doc, size, sketch)``: a set's size and 512 bits, each the parity of the number of terms that hash to it.

    A term that only one of two sets has flips one bit, so two sketches never
    differ in more bits than the sets differ in terms.
    """
    h = F.xxhash64(F.lit(3), "term")
    bit = F.expr("shiftleft(1L, cast(pmod(_h, 64) AS int))")
    word = F.pmod(F.shiftright("_h", 6), F.lit(SKETCH_WORDS))
    words = [F.bit_xor(F.when(word == i, bit).otherwise(F.lit(0).cast("long"))) for i in range(SKETCH_WORDS)]
    return sets.select("doc", h.alias("_h")).groupBy("doc").agg(F.count(F.lit(1)).alias("size"), F.array(*words).alias("sketch"))


def prefix_candidates(sets: DataFrame, min_similarity: float, pair_filter: Column | None = None) -> DataFrame:
    """Candidate pairs ``(doc_a, doc_b)`` with ``doc_a < doc_b`` for Jaccard >= ``min_similarity``.

    No pair at or above the threshold is missed. ``pair_filter`` may drop
    pairs that must never be reported (it sees ``doc_a`` and ``doc_b``).
    """
    doc_freq = sets.groupBy("term").agg(F.count(F.lit(1)).alias("_df"))
    ranked = sets.join(doc_freq, "term").withColumn(
        "_pos", F.row_number().over(Window.partitionBy("doc").orderBy("_df", "term"))
    )
    sized = ranked.join(_sketches(sets), "doc")
    # The prefix is made one term longer than the bound whenever floating point
    # could round ceil(t * size) up, which can only add candidates.
    prefix_len = F.col("size") - F.ceil(F.col("size") * F.lit(min_similarity) - F.lit(1e-9)) + 1
    prefix = sized.where(F.col("_pos") <= prefix_len)
    a = prefix.select(F.col("doc").alias("doc_a"), "term", F.col("size").alias("_sa"), F.col("_pos").alias("_pa"), F.col("sketch").alias("_ka"))
    b = prefix.select(F.col("doc").alias("doc_b"), "term", F.col("size").alias("_sb"), F.col("_pos").alias("_pb"), F.col("sketch").alias("_kb"))
    cand = a.join(b, "term").where(F.col("doc_a") < F.col("doc_b"))
    # Positional filter: at the first term two sets share, they can share no
    # more than that term and what follows it in either set.
    possible = 1 + F.least(F.col("_sa") - F.col("_pa"), F.col("_sb") - F.col("_pb"))
    needed = F.lit(min_similarity / (1 + min_similarity)) * (F.col("_sa") + F.col("_sb"))
    cand = cand.where(possible >= needed - F.lit(1e-9))
    # Size filter: J(A, B) <= min(|A|, |B|) / max(|A|, |B|).
    cand = cand.where(
        F.least("_sa", "_sb") >= F.lit(min_similarity) * F.greatest("_sa", "_sb") - F.lit(1e-9)
    )
    # Sketch filter: similar sets differ in few terms, so their sketches differ in few bits.
    apart = sum(F.bit_count(F.col("_ka")[i].bitwiseXOR(F.col("_kb")[i])) for i in range(SKETCH_WORDS))
    most = F.lit((1 - min_similarity) / (1 + min_similarity)) * (F.col("_sa") + F.col("_sb"))
    cand = cand.where(apart <= most + F.lit(1e-6))
    if pair_filter is not None:
        cand = cand.where(pair_filter)
    return cand.select("doc_a", "doc_b").distinct()


def jaccard_join(sets: DataFrame, min_similarity: float, strict: bool = False, pair_filter: Column | None = None) -> DataFrame:
    """Exact Jaccard self-join of ``(doc, term)`` sets: pairs with similarity >= (or >) the bound."""
    sims = verify_jaccard(prefix_candidates(sets, min_similarity, pair_filter), sets)
    keep = F.col("similarity") > min_similarity if strict else F.col("similarity") >= min_similarity
    return sims.where(keep)


def minhash_signatures(sets: DataFrame, num_hashes: int = 100, seed: int = 0) -> DataFrame:
    """``(doc, signature)``: for hash function i, the least seeded 64-bit hash over the set's terms.

    All minima are columns of one partial aggregate, so each task forwards one
    row per document and no document's terms are gathered.
    """
    least = [F.min(F.xxhash64(F.lit(i + seed), F.col("term"))) for i in range(num_hashes)]
    return sets.groupBy("doc").agg(F.array(*least).alias("signature"))


def band_shape(min_similarity: float, num_hashes: int, max_miss: float = 1e-6) -> tuple[int, int]:
    """``(bands, rows)`` with the most rows per band whose miss rate at ``min_similarity`` is below ``max_miss``.

    A pair of similarity s agrees on a band of r rows with probability s**r
    and is missed by all b bands with probability (1 - s**r)**b. More rows per
    band mean fewer dissimilar candidates. For 100 hashes and s = 0.9 this
    gives 20 bands of 5 (miss rate about 2e-8).
    """
    best = (num_hashes, 1)
    for rows in range(1, num_hashes + 1):
        bands = num_hashes // rows
        if (1 - min_similarity**rows) ** bands <= max_miss:
            best = (bands, rows)
    return best


def minhash_candidates(signatures: DataFrame, bands: int = 20, rows: int = 5) -> DataFrame:
    """Pairs ``doc_a < doc_b`` whose signatures agree on all rows of at least one band.

    Choose ``bands`` and ``rows`` with :func:`band_shape`; dissimilar pairs
    rarely collide on a whole band.
    """
    banded = signatures.select(
        "doc",
        F.posexplode(
            F.transform(
                F.sequence(F.lit(0), F.lit(bands - 1)),
                lambda b: F.xxhash64(F.slice(F.col("signature"), b * rows + 1, rows)),
            )
        ).alias("band", "bucket"),
    )
    a = banded.select(F.col("doc").alias("doc_a"), "band", "bucket")
    b = banded.select(F.col("doc").alias("doc_b"), "band", "bucket")
    return a.join(b, ["band", "bucket"]).where(F.col("doc_a") < F.col("doc_b")).select("doc_a", "doc_b").distinct()


# ------------------------------------------------------------- vector joins


def _gaussian(seed: Column, term: Column) -> Column:
    """A standard normal value fixed by (seed, term), by Box-Muller on two hashes."""
    u1 = (F.pmod(F.xxhash64(seed, term, F.lit(1)), F.lit(1 << 30)) + 0.5) / float(1 << 30)
    u2 = (F.pmod(F.xxhash64(seed, term, F.lit(2)), F.lit(1 << 30)) + 0.5) / float(1 << 30)
    return F.sqrt(-2.0 * F.ln(u1)) * F.cos(2.0 * math.pi * u2)


def random_directions(vocab: DataFrame, tables: int, seed: int) -> DataFrame:
    """``(table, term, r)``: for each table a random unit vector over the vocabulary terms.

    Size is tables x vocabulary terms, both bounded parameters.
    """
    raw = vocab.select("term", F.explode(F.sequence(F.lit(0), F.lit(tables - 1))).alias("table")).withColumn(
        "g", _gaussian(F.col("table") + F.lit(seed * 100003), F.col("term"))
    )
    norms = raw.groupBy("table").agg(F.sqrt(F.sum(F.col("g") * F.col("g"))).alias("_n"))
    return raw.join(norms, "table").select("table", "term", (F.col("g") / F.col("_n")).alias("r"))


def projections(weights: DataFrame, docs: DataFrame, directions: DataFrame, tables: int) -> DataFrame:
    """``(doc, table, p)``: dot product of each document vector with each of ``tables`` directions; 0 for empty docs.

    A term's coefficients in all directions are one vector, so a posting stays
    one row and each task forwards one weighted vector sum per document.
    """
    by_table = F.array_sort(F.collect_list(F.struct("table", "r")))
    coefficients = directions.groupBy("term").agg(array_to_vector(F.transform(by_table, lambda x: x["r"])).alias("_r"))
    dots = weights.join(coefficients, "term").groupBy("doc").agg(Summarizer.sum(F.col("_r"), F.col("weight")).alias("_p"))
    dots = dots.select("doc", vector_to_array("_p").alias("_p"))
    none = F.array_repeat(F.lit(0.0), tables)
    return docs.select("doc").join(dots, "doc", "left").select("doc", F.posexplode(F.coalesce("_p", none)).alias("table", "p"))


def euclidean_verify(candidates: DataFrame, weights: DataFrame) -> DataFrame:
    """``(doc_a, doc_b, distance)``: exact Euclidean distance of candidate pairs over a bounded vocabulary.

    Differences are taken term by term, so equal vectors have distance 0;
    subtracting a dot product from the norms would leave rounding errors.
    """
    entry = F.collect_list(F.struct(F.xxhash64("term").alias("term"), F.col("weight").cast("double").alias("weight")))
    vectors = weights.groupBy("doc").agg(entry.alias("_v")).select("doc", F.col("_v.term").alias("terms"), F.col("_v.weight").alias("weights"))
    return _measured(candidates, vectors, _euclidean(), "distance")


def squared_norms(weights: DataFrame, docs: DataFrame) -> DataFrame:
    sq = weights.groupBy("doc").agg(F.sum(F.col("weight") * F.col("weight")).alias("sq"))
    return docs.select("doc").join(sq, "doc", "left").select("doc", F.coalesce("sq", F.lit(0.0)).alias("sq"))


def euclidean_join(weights: DataFrame, docs: DataFrame, vocab: DataFrame, radius: float, seed: int = 7) -> DataFrame:
    """Exact Euclidean self-join: every pair ``doc_a < doc_b`` with distance < ``radius``.

    Grid coordinates are the norm and two random projections, all
    1-Lipschitz, so close pairs sit in neighbouring cells of width ``radius``;
    each document probes its 27 neighbouring cells.
    """
    norms = squared_norms(weights, docs)
    proj = projections(weights, docs, random_directions(vocab, 2, seed), 2)
    coords = (
        proj.groupBy("doc")
        .agg(F.map_from_entries(F.collect_list(F.struct("table", "p"))).alias("_m"))
        .join(norms, "doc", "right")
        .select(
            "doc",
            F.floor(F.sqrt("sq") / radius).alias("c0"),
            F.floor(F.coalesce(F.col("_m")[0], F.lit(0.0)) / radius).alias("c1"),
            F.floor(F.coalesce(F.col("_m")[1], F.lit(0.0)) / radius).alias("c2"),
        )
    )
    offsets = F.array(*[F.lit(o) for o in (-1, 0, 1)])
    probes = coords.select(
        F.col("doc").alias("doc_a"),
        F.explode(
            F.flatten(
                F.transform(
                    offsets,
                    lambda x: F.flatten(
                        F.transform(
                            offsets,
                            lambda y: F.transform(
                                offsets,
                                lambda z: F.struct(
                                    (F.col("c0") + x).alias("c0"), (F.col("c1") + y).alias("c1"), (F.col("c2") + z).alias("c2")
                                ),
                            ),
                        )
                    ),
                )
            )
        ).alias("cell"),
    ).select("doc_a", "cell.c0", "cell.c1", "cell.c2")
    cand = probes.join(coords.withColumnRenamed("doc", "doc_b"), ["c0", "c1", "c2"]).where(F.col("doc_a") < F.col("doc_b"))
    return euclidean_verify(cand.select("doc_a", "doc_b"), weights).where(F.col("distance") < radius)


def projection_buckets(
    weights: DataFrame, docs: DataFrame, vocab: DataFrame, tables: int = 300, bucket_length: float = 5.0, seed: int = 11
) -> DataFrame:
    """``(doc, table, bucket)``: ``floor((x . r_t + u_t) / bucket_length)`` for random unit r_t and offset u_t."""
    proj = projections(weights, docs, random_directions(vocab, tables, seed), tables)
    offset = (F.pmod(F.xxhash64(F.lit(seed), F.col("table")), F.lit(1 << 30)) / float(1 << 30)) * bucket_length
    return proj.select("doc", "table", F.floor((F.col("p") + offset) / bucket_length).alias("bucket"))


def part_norms(weights: DataFrame, docs: DataFrame) -> DataFrame:
    """``(doc, norms)``: the lengths of 16 pieces of each vector, whose terms are dealt out by a hash.

    Seen as vectors themselves, they are never further apart than the documents.
    """
    part, square = F.pmod(F.xxhash64("term"), F.lit(NORM_PARTS)), F.col("weight") * F.col("weight")
    lengths = [F.sqrt(F.sum(F.when(part == i, square).otherwise(0.0))) for i in range(NORM_PARTS)]
    found = weights.groupBy("doc").agg(F.array(*lengths).alias("norms"))
    none = F.array_repeat(F.lit(0.0), NORM_PARTS)
    return docs.select("doc").join(found, "doc", "left").select("doc", F.coalesce("norms", none).alias("norms"))


def projection_candidates(buckets: DataFrame, norms: DataFrame, radius: float, bands: int = 20, rows: int = 3) -> DataFrame:
    """Pairs ``doc_a < doc_b`` that share every bucket of at least one band of ``rows`` tables.

    A pair at distance d shares a table's bucket with probability at least
    ``1 - d / bucket_length``; with buckets of length 5 and d < 1, 20 bands of
    3 miss such a pair with probability below 1e-6. Pairs whose ``norms``, as
    :func:`part_norms` gives them, are over ``radius`` apart are left out.
    """
    # The norms are rounded, so a pair just inside the radius needs some room.
    width = radius + 1e-6
    keyed = (
        buckets.where(F.col("table") < bands * rows)
        .withColumn("band", F.floor(F.col("table") / rows))
        .groupBy("doc", "band")
        .agg(F.xxhash64(F.array_sort(F.collect_list(F.struct("table", "bucket")))).alias("key"))
        .join(norms.withColumn("cell", F.floor(F.sqrt(sum(F.col("norms")[i] ** 2 for i in range(NORM_PARTS))) / width)), "doc")
    )
    # Whole vectors' lengths are a radius apart at most, too, so only neighbouring cells of them are joined.
    around = F.explode(F.array(*[F.col("cell") + i for i in (-1, 0, 1)])).alias("cell")
    a = keyed.select(F.col("doc").alias("doc_a"), "band", "key", around, F.col("norms").alias("_na"))
    b = keyed.select(F.col("doc").alias("doc_b"), "band", "key", "cell", F.col("norms").alias("_nb"))
    apart = F.sqrt(sum((F.col("_na")[i] - F.col("_nb")[i]) ** 2 for i in range(NORM_PARTS)))
    pairs = a.join(b, ["band", "key", "cell"]).where((F.col("doc_a") < F.col("doc_b")) & (apart < width))
    return pairs.select("doc_a", "doc_b").distinct()


# ----------------------------------------------------------- blocked cosine

_PAIR_SCHEMA = T.StructType(
    [
        T.StructField("i", T.LongType()),
        T.StructField("j", T.LongType()),
        T.StructField("similarity", T.DoubleType()),
    ]
)


def _block_products(top_k: int | None, vocab_size: int):
    """Group function: cosine of every row of one block with every row of the other.

    Rows with ``term_index`` -1 only announce a document, so documents without
    vocabulary terms take part. Zero vectors give NaN in the all-pairs mode and
    are left out of top-k lists.
    """

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        ids = np.sort(pdf["i"].unique())
        pos = pd.Series(np.arange(len(ids)), index=ids)
        terms = pdf[pdf["term_index"] >= 0]
        mat = np.zeros((len(ids), vocab_size))
        mat[pos.loc[terms["i"]].to_numpy(), terms["term_index"].to_numpy()] = terms["weight"].to_numpy()
        norms = np.linalg.norm(mat, axis=1)
        own = pdf.drop_duplicates("i").set_index("i")["blk"].reindex(ids).to_numpy()
        if top_k is not None:
            live = norms > 0
            ids, mat, norms, own = ids[live], mat[live], norms[live], own[live]
        first, second = int(pdf["pair_lo"].iloc[0]), int(pdf["pair_hi"].iloc[0])
        with np.errstate(divide="ignore", invalid="ignore"):
            unit = mat / norms[:, None]
        rows_a = np.where(own == first)[0]
        rows_b = np.where(own == second)[0]
        sims = unit[rows_a] @ unit[rows_b].T
        ia = np.repeat(ids[rows_a], len(rows_b))
        jb = np.tile(ids[rows_b], len(rows_a))
        flat = sims.ravel()
        keep = ia != jb
        if first == second:
            keep &= ia < jb
        out = pd.DataFrame({"i": ia[keep], "j": jb[keep], "similarity": flat[keep]})
        if top_k is None:
            return out
        both = pd.concat([out, out.rename(columns={"i": "j", "j": "i"})], ignore_index=True)
        both["r"] = both["similarity"].round(9)
        both = both.sort_values(["i", "r", "j"], ascending=[True, False, True])
        return both.groupby("i", sort=False).head(top_k)[["i", "j", "similarity"]]

    return run


def blocked_cosine(
    weights: DataFrame,
    vocab: DataFrame,
    docs: DataFrame,
    block_size: int = 256,
    top_k: int | None = None,
) -> DataFrame:
    """Cosine between documents, computed block pair by block pair.

    ``weights`` is ``(doc, term, weight)`` over ``vocab`` terms. Returns
    ``(doc_a, doc_b, similarity)``: every pair ``doc_a < doc_b`` of non-zero
    vectors when ``top_k`` is None, else each document's best ``top_k``
    partners per block pair (merge them with a ranked window for a global top
    k). A group holds two blocks of at most ``block_size`` dense rows over the
    bounded vocabulary; each weight row is sent to one group per block.
    """
    indexed = dense_index(docs.select("doc").distinct(), ["doc"], "i")
    n_blocks = indexed.select(F.ceil(F.count(F.lit(1)) / block_size)).scalar()
    vocab_size = vocab.select(F.count(F.lit(1))).first()[0]
    rows = (
        weights.join(indexed, "doc")
        .join(F.broadcast(vocab.select("term", "term_index")), "term")
        .select("i", "term_index", "weight")
        .unionByName(indexed.select("i", F.lit(-1).alias("term_index"), F.lit(0.0).alias("weight")))
        .withColumn("blk", F.floor(F.col("i") / block_size))
    )
    spread = rows.withColumn("other", F.explode(F.sequence(F.lit(0), n_blocks - 1))).select(
        "i",
        "term_index",
        "weight",
        "blk",
        F.least("blk", "other").alias("pair_lo"),
        F.greatest("blk", "other").alias("pair_hi"),
    )
    pairs = spread.groupBy("pair_lo", "pair_hi").applyInPandas(
        _block_products(top_k, max(int(vocab_size), 1)), _PAIR_SCHEMA
    )
    back_a = indexed.select(F.col("i"), F.col("doc").alias("doc_a"))
    back_b = indexed.select(F.col("i").alias("j"), F.col("doc").alias("doc_b"))
    return pairs.join(back_a, "i").join(back_b, "j").select("doc_a", "doc_b", "similarity")
