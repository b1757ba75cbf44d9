"""Removal of repeated passages by windows of three consecutive lines.

Every window of three lines that hold text is hashed. Where the same window
stands in the corpus more than once, all occurrences but the first are covered,
and covered lines are removed. Single lines that happen to be equal stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speechlens.llm.common import stored, unused

WINDOW = 3
WHITE = " \t\r\f\v"


def remove_repeated_lines(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every three-line passage from all places but its first.

    The first place is the one with the smallest id and then the smallest line
    number; a null id comes before all others. Where a later place overlaps the
    first, only the lines after it are removed. Lines are compared without the
    white space around them, and lines of white space are passed over. The
    text is replaced, ``removed_lines`` lists the numbers (from 0) of the lines
    taken out, and all rows and other columns are kept, also where no text is
    left. Texts with fewer than three lines, empty and null texts stay as they
    are. Rows that repeat both id and text count as one document and get the
    same result.
    """
    version = F.xxhash64(F.col(text))
    lines = F.filter(
        F.transform(F.split(text, "\n", -1), lambda line, i: F.struct(i.alias("at"), F.btrim(line, F.lit(WHITE)).alias("line"))),
        lambda s: F.length(s["line"]) > 0,
    )
    hashed = F.transform(lines, lambda s: F.struct(s["at"].alias("at"), F.md5(s["line"]).alias("hash")))
    several = docs.select(F.col(id).alias("id"), version.alias("version"), hashed.alias("l")).where(F.size("l") >= WINDOW)
    # The lines that follow each line, by shifted copies of the array.
    shifted = [F.slice("l", i + 1, F.size("l") - (WINDOW - 1)) for i in range(WINDOW)]
    windows = several.select("id", "version", F.explode(F.arrays_zip(*[s.alias(f"l{i}") for i, s in enumerate(shifted)])).alias("w"))
    parts = [F.col("w").getField(f"l{i}") for i in range(WINDOW)]
    windows = windows.select(
        F.unhex(F.md5(F.concat(*[p["hash"] for p in parts]))).alias("window"),
        F.struct("id", "version", parts[0]["at"].alias("first"), parts[-1]["at"].alias("last")).alias("place"),
    )
    windows = stored(windows.distinct(), "windows")
    repeated = windows.groupBy("window").agg(F.min("place").alias("kept"), F.count("*").alias("n")).where("n > 1")
    same_text = F.col("place.id").eqNullSafe(F.col("kept.id")) & (F.col("place.version") == F.col("kept.version"))
    covered = (
        windows.join(repeated, "window")
        .where("place <> kept")
        .select("place.*", F.when(same_text, F.greatest("place.first", F.col("kept.last") + 1)).otherwise(F.col("place.first")).alias("begin"))
        .where("begin <= last")
        .select("id", "version", F.explode(F.sequence("begin", "last")).alias("line"))
        .groupBy("id", "version")
        .agg(F.array_sort(F.collect_set("line")).alias("removed_lines"))
    )
    covered = stored(covered, "covered")
    other_id, other_version = unused(docs, "_id", "_version")
    everything = F.split(text, "\n", -1)
    left = F.array_except(F.sequence(F.lit(0), F.size(everything) - 1), F.col("removed_lines"))
    return (
        docs.drop("removed_lines")
        .join(
            # Never broadcast: what is removed grows with the corpus, so the join is the same at every size.
            covered.withColumnsRenamed({"id": other_id, "version": other_version}).hint("merge"),
            F.col(id).eqNullSafe(F.col(other_id)) & (version == F.col(other_version)),
            "left",
        )
        .withColumn(
            text,
            F.when(F.col("removed_lines").isNull(), F.col(text)).otherwise(
                F.array_join(F.transform(left, lambda i: F.get(everything, i)), "\n")
            ),
        )
        .select(
            *[F.col(f"`{c}`") for c in docs.columns if c != "removed_lines"],
            F.coalesce("removed_lines", F.array().cast("array<int>")).alias("removed_lines"),
        )
    )
