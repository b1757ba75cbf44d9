"""Who speaks alike: similarity joins over member-party profiles, parties, members and speeches.

A member-party profile is all of one member's speeches under one party, as a
TF-IDF vector over a 5,000-term vocabulary; a member who changed party has two
profiles. Exact joins use prefix filtering (Jaccard) and a Lipschitz grid
(Euclidean); the hashed variants (MinHash bands, random-projection buckets)
find candidates approximately and then verify them exactly, so they never
return a false pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speechlens.functions.text import tokens
from speechlens.operators.relational import dense_index, half_split, top_k_per_group
from speechlens.operators.similarity import (
    band_shape,
    blocked_cosine,
    euclidean_join,
    euclidean_verify,
    jaccard_join,
    minhash_candidates,
    minhash_signatures as signatures_of,
    part_norms,
    projection_buckets as buckets_of,
    projection_candidates,
    verify_jaccard,
)
from speechlens.operators.weights import document_tfidf
from speechlens.plans.common import TOKENS_SQL
from speechlens.session import materialize
from speechlens.sources.tables import distinct_versions, speeches

JACCARD_DISTANCE = 0.1
EUCLIDEAN_DISTANCE = 1.0
NEAR_DUPLICATE_SIMILARITY = 0.8
MIN_DISTINCT_TOKENS = 10
NEIGHBOURS = 5
PROFILE = ["member_name", "political_party"]


def profile_vectors(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(weights, docs, vocab)`` of member-party profiles, keyed by a ``doc`` struct."""
    rows = speeches(spark, data_dir, ["member_name", "political_party", "speech_processed"]).where(
        F.col("member_name").isNotNull()
    )
    weights, vocab = document_tfidf(rows, PROFILE)
    doc = F.struct(*PROFILE).alias("doc")
    return (
        weights.select(doc, "term", "weight"),
        rows.select(*PROFILE).distinct().select(doc),
        vocab,
    )


def numbered_vectors(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(weights, profiles, vocab)`` with profiles numbered in their order and terms by their place in the vocabulary.

    Speeches take their profile's number before their words are counted, so
    neither words nor pairs carry names. There is one profile for each member
    and party, so the table of numbers is sent to the speeches.
    """
    rows = speeches(spark, data_dir, ["member_name", "political_party", "speech_processed"]).where(
        F.col("member_name").isNotNull()
    )
    profiles = materialize(dense_index(rows.select(F.struct(*PROFILE).alias("doc")).distinct(), ["doc"], "i"))
    numbered = rows.select(F.struct(*PROFILE).alias("doc"), "speech_processed").join(F.broadcast(profiles), "doc")
    weights, vocab = document_tfidf(numbered.select("i", "speech_processed"), ["i"])
    vocab = materialize(vocab)
    weights = weights.join(F.broadcast(vocab.select("term", "term_index")), "term")
    return (
        weights.select(F.col("i").alias("doc"), F.col("term_index").alias("term"), "weight"),
        profiles,
        vocab.select(F.col("term_index").alias("term")),
    )


def _profile_sets(weights: DataFrame) -> DataFrame:
    return weights.where(F.col("weight") > 0).select("doc", "term")


def _named_pairs(pairs: DataFrame, profiles: DataFrame, value: str) -> DataFrame:
    first = profiles.select(F.col("i").alias("a"), F.col("doc").alias("doc_a"))
    second = profiles.select(F.col("i").alias("b"), F.col("doc").alias("doc_b"))
    numbers = pairs.select(F.col("doc_a").alias("a"), F.col("doc_b").alias("b"), value)
    return numbers.join(first, "a").join(second, "b").select(
        F.col("doc_a.member_name").alias("member_a"),
        F.col("doc_a.political_party").alias("party_a"),
        F.col("doc_b.member_name").alias("member_b"),
        F.col("doc_b.political_party").alias("party_b"),
        value,
    )


def _jaccard_distance_pairs(pairs: DataFrame, max_distance: float) -> DataFrame:
    with_distance = pairs.withColumn("distance", 1 - F.col("similarity"))
    return with_distance.where(F.col("distance") < max_distance)


def similar_members_jaccard(spark: SparkSession, data_dir: str, max_distance: float = JACCARD_DISTANCE) -> DataFrame:
    """Profile pairs whose sets of weighted terms lie within Jaccard distance 0.1 (exact)."""
    weights, profiles, _ = numbered_vectors(spark, data_dir)
    # The candidate bound sits a hair below 1 - max_distance so that a pair
    # just inside the distance after floating-point subtraction is never pruned.
    pairs = jaccard_join(_profile_sets(weights), 1 - max_distance - 1e-9)
    return _named_pairs(_jaccard_distance_pairs(pairs, max_distance), profiles, "distance")


def similar_members_euclidean(spark: SparkSession, data_dir: str, max_distance: float = EUCLIDEAN_DISTANCE) -> DataFrame:
    """Profile pairs whose TF-IDF vectors lie within Euclidean distance 1 (exact)."""
    weights, profiles, vocab = numbered_vectors(spark, data_dir)
    numbers = profiles.select(F.col("i").alias("doc"))
    return _named_pairs(euclidean_join(weights, numbers, vocab, max_distance), profiles, "distance")


def similar_members_halves(spark: SparkSession, data_dir: str, max_distance: float = JACCARD_DISTANCE) -> DataFrame:
    """Jaccard-similar pairs between the first and the second half of the ordered profile list only."""
    weights, profiles, _ = numbered_vectors(spark, data_dir)
    second = half_split(profiles, "i").where(F.col("half") == "B").agg(F.min("i")).first()[0] or 0
    # Pairs within a half are left out before their sets are compared.
    across = (F.col("doc_a") < second) & (F.col("doc_b") >= second)
    pairs = jaccard_join(_profile_sets(weights), 1 - max_distance - 1e-9, pair_filter=across)
    return _named_pairs(_jaccard_distance_pairs(pairs, max_distance), profiles, "distance")


def similar_members_minhash(spark: SparkSession, data_dir: str, max_distance: float = JACCARD_DISTANCE) -> DataFrame:
    """Approximate Jaccard join: MinHash band collisions, verified exactly."""
    weights, profiles, _ = numbered_vectors(spark, data_dir)
    sets = _profile_sets(weights)
    bands, rows = band_shape(1 - max_distance, 100)
    candidates = minhash_candidates(signatures_of(sets, 100), bands, rows)
    return _named_pairs(_jaccard_distance_pairs(verify_jaccard(candidates, sets), max_distance), profiles, "distance")


def similar_members_projection(spark: SparkSession, data_dir: str, max_distance: float = EUCLIDEAN_DISTANCE) -> DataFrame:
    """Approximate Euclidean join: random-projection bucket collisions, verified exactly."""
    weights, profiles, vocab = numbered_vectors(spark, data_dir)
    numbers = profiles.select(F.col("i").alias("doc"))
    buckets = buckets_of(weights, numbers, vocab, tables=60, bucket_length=5.0)
    candidates = projection_candidates(buckets, part_norms(weights, numbers), max_distance, bands=20, rows=3)
    verified = euclidean_verify(candidates, weights)
    return _named_pairs(verified.where(F.col("distance") < max_distance), profiles, "distance")


def minhash_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """100-value MinHash signature of each profile's set of positively weighted terms."""
    weights, _, _ = profile_vectors(spark, data_dir)
    sig = signatures_of(_profile_sets(weights), 100)
    return sig.select(F.col("doc.member_name").alias("member_name"), F.col("doc.political_party").alias("political_party"), "signature")


def projection_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket of each profile under 300 random projections of bucket length 5."""
    weights, docs, vocab = profile_vectors(spark, data_dir)
    b = buckets_of(weights, docs, vocab, tables=300, bucket_length=5.0)
    return b.select(
        F.col("doc.member_name").alias("member_name"),
        F.col("doc.political_party").alias("political_party"),
        F.col("table").cast("int").alias("table"),
        F.col("bucket").cast("long").alias("bucket"),
    )


def near_duplicate_speeches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of different speeches whose cleaned texts share at least 80% of their word sets.

    The join runs over distinct word sets, not speeches: speeches with the
    same set (copies under other ids, repeated procedural texts) are one
    document there, keyed by a 128-bit hash of the sorted set,
    so each set comparison is made once however many speeches share it.
    Speech pairs are expanded only at the end; speeches sharing a set pair at
    similarity 1.
    """
    versions = distinct_versions(speeches(spark, data_dir, ["speech_id", "loaded_at", "speech_processed"]))
    keyed = (
        versions.select("speech_id", F.array_sort(F.array_distinct(tokens("speech_processed"))).alias("words"))
        .where(F.size("words") >= MIN_DISTINCT_TOKENS)
        .withColumn("doc", F.md5(F.array_join("words", " ")))
    )
    keyed = materialize(keyed)
    members = keyed.select("doc", "speech_id").distinct()
    sets = keyed.select("doc", "words").dropDuplicates(["doc"]).select("doc", F.explode("words").alias("term"))
    across = jaccard_join(sets, NEAR_DUPLICATE_SIMILARITY)
    pairs_across = (
        across.join(members.select(F.col("doc").alias("doc_a"), F.col("speech_id").alias("id_a")), "doc_a")
        .join(members.select(F.col("doc").alias("doc_b"), F.col("speech_id").alias("id_b")), "doc_b")
        .where(F.col("id_a") != F.col("id_b"))
        .select("id_a", "id_b", "similarity")
    )
    within = (
        members.select("doc", F.col("speech_id").alias("id_a"))
        .join(members.select("doc", F.col("speech_id").alias("id_b")), "doc")
        .where(F.col("id_a") < F.col("id_b"))
        .select("id_a", "id_b", F.lit(1.0).alias("similarity"))
    )
    ids = pairs_across.unionByName(within).select(
        F.least("id_a", "id_b").alias("speech_id_a"), F.greatest("id_a", "id_b").alias("speech_id_b"), "similarity"
    )
    return ids.groupBy("speech_id_a", "speech_id_b").agg(F.max("similarity").alias("similarity"))


def party_pair_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine similarity of the TF-IDF profiles of every pair of parties."""
    rows = speeches(spark, data_dir, ["political_party", "speech_processed"]).where(F.col("political_party").isNotNull())
    weights, vocab = document_tfidf(rows, ["political_party"])
    docs = rows.select(F.col("political_party").alias("doc")).distinct()
    sims = blocked_cosine(weights.withColumnRenamed("political_party", "doc"), vocab, docs, top_k=None)
    return sims.select(
        F.col("doc_a").alias("party_a"),
        F.col("doc_b").alias("party_b"),
        F.when(~F.isnan("similarity"), F.col("similarity")).alias("similarity"),
    )


def member_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's five most similar other members by cosine of TF-IDF profiles."""
    rows = speeches(spark, data_dir, ["member_name", "speech_processed"]).where(F.col("member_name").isNotNull())
    weights, vocab = document_tfidf(rows, ["member_name"])
    docs = rows.select(F.col("member_name").alias("doc")).distinct()
    best = blocked_cosine(weights.withColumnRenamed("member_name", "doc"), vocab, docs, top_k=NEIGHBOURS + 5)
    best = best.where(~F.isnan("similarity"))
    ranked = top_k_per_group(best, ["doc_a"], [F.round("similarity", 9).desc(), F.col("doc_b").asc()], NEIGHBOURS)
    return ranked.select(
        F.col("doc_a").alias("member_name"), F.col("rank").cast("int"), F.col("doc_b").alias("neighbour"), "similarity"
    )


_PROFILE_W_SQL = f"""
s AS (SELECT * FROM speeches WHERE member_name IS NOT NULL),
docs AS (SELECT DISTINCT member_name, political_party FROM s),
n AS (SELECT count(*) AS n FROM docs),
pid AS (SELECT member_name, political_party,
          row_number() OVER (ORDER BY member_name, political_party NULLS FIRST) - 1 AS pid FROM docs),
p AS (SELECT member_name, political_party, term, count(*) AS tf
      FROM (SELECT member_name, political_party, unnest({TOKENS_SQL}) AS term FROM s) GROUP BY ALL),
st AS (SELECT term, sum(tf) AS tf, count(*) AS df FROM p GROUP BY term),
vocab AS (SELECT term, ln((n.n + 1)::DOUBLE / (df + 1)) AS idf FROM st, n
          WHERE df >= 3 ORDER BY tf DESC, term LIMIT 5000),
w AS (SELECT pid.pid, p.term, p.tf * vocab.idf AS weight FROM p JOIN vocab USING (term)
      JOIN pid ON pid.member_name = p.member_name AND pid.political_party IS NOT DISTINCT FROM p.political_party)"""

_JACCARD_PAIRS_SQL = f"""
WITH {_PROFILE_W_SQL},
sets AS (SELECT pid, term FROM w WHERE weight > 0),
sz AS (SELECT pid, count(*) AS size FROM sets GROUP BY pid),
inter AS (SELECT a.pid AS pa, b.pid AS pb, count(*) AS i FROM sets a JOIN sets b ON a.term = b.term AND a.pid < b.pid
          GROUP BY ALL),
pairs AS (SELECT pa, pb, 1 - i / (sa.size + sb.size - i) AS distance FROM inter
          JOIN sz sa ON sa.pid = pa JOIN sz sb ON sb.pid = pb),
named AS (SELECT x.member_name AS member_a, x.political_party AS party_a, y.member_name AS member_b,
            y.political_party AS party_b, distance, pa, pb, (SELECT count(*) FROM pid) AS total
          FROM pairs JOIN pid x ON x.pid = pa JOIN pid y ON y.pid = pb WHERE distance < {{max_distance}})"""


def jaccard_pairs_sql(max_distance: float = JACCARD_DISTANCE) -> str:
    return _JACCARD_PAIRS_SQL.replace("{max_distance}", repr(max_distance)) + """
SELECT member_a, party_a, member_b, party_b, distance FROM named"""


def halves_pairs_sql(max_distance: float = JACCARD_DISTANCE) -> str:
    return _JACCARD_PAIRS_SQL.replace("{max_distance}", repr(max_distance)) + """
SELECT member_a, party_a, member_b, party_b, distance FROM named WHERE pa < total // 2 AND pb >= total // 2"""


SIMILAR_MEMBERS_JACCARD_SQL = jaccard_pairs_sql()
SIMILAR_MEMBERS_HALVES_SQL = halves_pairs_sql()

_EUCLIDEAN_SQL = f"""
WITH {_PROFILE_W_SQL},
q AS (SELECT pid.pid, coalesce(sum(weight * weight), 0) AS sq FROM pid LEFT JOIN w USING (pid) GROUP BY pid.pid),
dots AS (SELECT a.pid AS pa, b.pid AS pb, sum(a.weight * b.weight) AS dot
         FROM w a JOIN w b ON a.term = b.term AND a.pid < b.pid GROUP BY ALL),
pairs AS (SELECT qa.pid AS pa, qb.pid AS pb,
            sqrt(greatest(0, qa.sq + qb.sq - 2 * coalesce(d.dot, 0))) AS distance
          FROM q qa JOIN q qb ON qa.pid < qb.pid LEFT JOIN dots d ON d.pa = qa.pid AND d.pb = qb.pid)
SELECT x.member_name AS member_a, x.political_party AS party_a, y.member_name AS member_b,
  y.political_party AS party_b, distance
FROM pairs JOIN pid x ON x.pid = pa JOIN pid y ON y.pid = pb WHERE distance < {{max_distance}}"""


def euclidean_pairs_sql(max_distance: float = EUCLIDEAN_DISTANCE) -> str:
    return _EUCLIDEAN_SQL.replace("{max_distance}", repr(max_distance))


SIMILAR_MEMBERS_EUCLIDEAN_SQL = euclidean_pairs_sql()

NEAR_DUPLICATE_SPEECHES_SQL = f"""
WITH v AS (SELECT DISTINCT ON (speech_id, loaded_at) speech_id, loaded_at, speech_processed FROM speeches),
sets AS (SELECT DISTINCT speech_id, loaded_at, unnest({TOKENS_SQL}) AS term FROM v),
sz AS (SELECT speech_id, loaded_at, count(*) AS size FROM sets GROUP BY ALL HAVING count(*) >= 10),
s2 AS (SELECT sets.* FROM sets JOIN sz USING (speech_id, loaded_at)),
inter AS (SELECT a.speech_id AS ia, a.loaded_at AS la, b.speech_id AS ib, b.loaded_at AS lb, count(*) AS i
          FROM s2 a JOIN s2 b ON a.term = b.term AND a.speech_id < b.speech_id GROUP BY ALL),
sims AS (SELECT ia, ib, i / (za.size + zb.size - i) AS similarity FROM inter
         JOIN sz za ON za.speech_id = ia AND za.loaded_at = la JOIN sz zb ON zb.speech_id = ib AND zb.loaded_at = lb)
SELECT ia AS speech_id_a, ib AS speech_id_b, max(similarity) AS similarity FROM sims
WHERE similarity >= 0.8 GROUP BY ia, ib"""


def _entity_cosine_sql(entity: str) -> str:
    return f"""
s AS (SELECT * FROM speeches WHERE {entity} IS NOT NULL),
docs AS (SELECT DISTINCT {entity} AS d FROM s),
n AS (SELECT count(*) AS n FROM docs),
p AS (SELECT {entity} AS d, term, count(*) AS tf
      FROM (SELECT {entity}, unnest({TOKENS_SQL}) AS term FROM s) GROUP BY ALL),
st AS (SELECT term, sum(tf) AS tf, count(*) AS df FROM p GROUP BY term),
vocab AS (SELECT term, ln((n.n + 1)::DOUBLE / (df + 1)) AS idf FROM st, n
          WHERE df >= 3 ORDER BY tf DESC, term LIMIT 5000),
w AS (SELECT p.d, p.term, p.tf * vocab.idf AS weight FROM p JOIN vocab USING (term)),
nrm AS (SELECT d, sqrt(sum(weight * weight)) AS norm FROM w GROUP BY d),
dots AS (SELECT a.d AS da, b.d AS db, sum(a.weight * b.weight) AS dot
         FROM w a JOIN w b ON a.term = b.term AND a.d <> b.d GROUP BY ALL),
sims AS (SELECT x.d AS da, y.d AS db,
           CASE WHEN na.norm > 0 AND nb.norm > 0 THEN coalesce(dots.dot, 0) / (na.norm * nb.norm) END AS similarity
         FROM docs x JOIN docs y ON x.d <> y.d
         LEFT JOIN nrm na ON na.d = x.d LEFT JOIN nrm nb ON nb.d = y.d
         LEFT JOIN dots ON dots.da = x.d AND dots.db = y.d)"""


PARTY_PAIR_SIMILARITY_SQL = f"""
WITH {_entity_cosine_sql("political_party")}
SELECT da AS party_a, db AS party_b, similarity FROM sims WHERE da < db"""

MEMBER_NEAREST_NEIGHBOURS_SQL = f"""
WITH {_entity_cosine_sql("member_name")},
rk AS (SELECT da, db, similarity,
         row_number() OVER (PARTITION BY da ORDER BY round(similarity, 9) DESC, db) AS rank
       FROM sims WHERE similarity IS NOT NULL)
SELECT da AS member_name, CAST(rank AS INTEGER) AS rank, db AS neighbour, similarity FROM rk WHERE rank <= 5"""
