"""Secrets in texts, told apart by who else has them.

Patterns find candidates; the corpus decides what they are. A credential that
stands in the texts of many owners is an example copied from documentation. One
that only a single owner has looks like a live credential.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speechlens.llm.common import add_columns, stored, unused

# Kind, pattern, group that holds the secret, least length of the secret. Matches that are too short are dropped
# after matching, so they still use up their text.
BASE_KINDS = [
    ("assign", re.compile(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
]
FURTHER_KINDS = [
    ("bearer", re.compile(r"\bBearer\x20+([A-Za-z0-9._~+/=-]{20,})"), 1, 20),
    ("github", re.compile(r"\bgh[pousr]_[A-Za-z0-9]{36,}"), 0, 40),
    ("jwt", re.compile(r"\beyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"), 0, 28),
    ("private_key", re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----"), 0, 1),
    ("url_password", re.compile(r"://[^\s:/@]+:([^\s:/@]{6,})@"), 1, 6),
]
KINDS = [*BASE_KINDS, *FURTHER_KINDS]

# A secret that this many owners have is a copied example.
SHARED_OWNERS = 3


def find_secrets(text: str | None) -> list[tuple[int, int, int, str]]:
    """(start, number of the kind, end, secret) of every match, by start and then kind; code points, end exclusive."""
    if not text:
        return []
    return sorted(
        (m.start(), kind, m.end(), m[group])
        for kind, (_, pattern, group, least) in enumerate(KINDS)
        for m in pattern.finditer(text)
        if len(m[group]) >= least
    )


def scan_secrets(
    docs: DataFrame,
    text: str = "text",
    repository: str = "doc_id",
    owner: str = "source",
    shared_owners: int = SHARED_OWNERS,
) -> DataFrame:
    """Find secrets in every row's whole text and judge them by their spread over the corpus.

    Adds ``secrets``, an array of (kind, start, end, owners, repositories,
    live) by start: how many distinct owners and repositories have the same
    secret, and whether fewer than ``shared_owners`` owners do. Secrets are
    compared by a 128-bit hash and are not part of the result. A null text has
    no secrets; a null owner or repository counts as one of its own. The text
    column is dropped; all other columns and all rows are kept.
    """

    def start():
        def scan(rows):
            found = [
                [{"kind": KINDS[k][0], "at": a, "end": e, "secret": s} for a, k, e, s in find_secrets(t)]
                for t in rows[text].to_pylist()
            ]
            return {"secrets": found}

        return scan

    found = add_columns(docs, "secrets array<struct<kind:string, at:bigint, end:bigint, secret:string>>", start)
    hashed = F.transform(
        "secrets",
        lambda s: F.struct(
            s["kind"].alias("kind"), s["at"].alias("start"), s["end"].alias("end"),
            F.substring(F.sha2(s["secret"], 256), 1, 32).alias("hash"),
        ),
    )
    row, known_here = unused(docs, "_row", "_known")
    found = stored(found.drop(text).withColumn("secrets", hashed).withColumn(row, F.monotonically_increasing_id()), "secrets")
    each = found.select(
        row,
        F.col(owner).alias("owner"),
        F.col(repository).alias("repository"),
        F.posexplode("secrets").alias("_at", "s"),
    ).select(row, "_at", "owner", "repository", "s.hash")

    def spread(of: str, name: str) -> DataFrame:
        return each.groupBy("hash", of).agg(F.lit(1).alias("one")).groupBy("hash").agg(F.count("*").alias(name))

    known = spread("owner", "owners").join(spread("repository", "repositories"), "hash")
    judged = (
        each.select(row, "_at", "hash")
        .join(known, "hash")
        .groupBy(row)
        .agg(F.array_sort(F.collect_list(F.struct("_at", "owners", "repositories"))).alias(known_here))
    )
    merged = F.zip_with(
        "secrets",
        known_here,
        lambda s, k: F.struct(
            s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), k["owners"].alias("owners"),
            k["repositories"].alias("repositories"), (k["owners"] < shared_owners).alias("live"),
        ),
    )
    return (
        found.join(judged, row, "left")
        .withColumn(known_here, F.coalesce(known_here, F.array().cast("array<struct<_at:int,owners:bigint,repositories:bigint>>")))
        .withColumn("secrets", merged)
        .drop(row, known_here)
    )
