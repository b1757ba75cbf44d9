"""Language identification: multinomial naive Bayes over hashed character trigrams."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from speechlens.llm.common import add_columns, map_rows

# Trigrams are counted in this many buckets for each language.
BUCKETS = 1 << 15
# Documents that are read for each language at most, chosen by a hash of their text.
TRAINING_DOCS = 2000
UNDETERMINED = "und"
# ASCII characters that are no letters count as a space.
_PLAIN = np.array([c if chr(c).isalpha() else 32 for c in range(128)], np.uint32)


def trigram_buckets(text: str) -> np.ndarray:
    """The bucket of every character trigram of the lower-cased text."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    codes = np.where(codes < 128, _PLAIN[np.minimum(codes, 127)], codes)
    mixed = codes[:-2] * np.uint32(2654435761) + codes[1:-1] * np.uint32(2246822519) + codes[2:] * np.uint32(3266489917)
    mixed ^= mixed >> np.uint32(15)
    return (mixed * np.uint32(668265263)) >> np.uint32(17)


class LanguageModel:
    """Log probabilities of every bucket (one column for each language) and of the languages themselves."""

    def __init__(self, languages: list[str], counts: np.ndarray, docs: np.ndarray):
        self.languages = languages
        smooth = counts + 0.5
        self.log_probabilities = np.log(smooth / smooth.sum(0)).astype(np.float32)
        self.prior = np.log(docs / docs.sum())

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The most probable language of each text and its posterior probability."""
        names, scores = [], []
        for text in texts:
            if not self.languages or not text or not any(map(str.isalpha, text)):
                names.append(UNDETERMINED)
                scores.append(0.0)
                continue
            used, times = np.unique(trigram_buckets(text), return_counts=True)
            points = self.prior + times @ self.log_probabilities[used].astype(np.float64)
            best = int(points.argmax())
            names.append(self.languages[best])
            scores.append(float(1 / np.exp(points - points[best]).sum()))
        return names, scores


def fit_language_model(
    docs: DataFrame, text: str = "text", lang: str = "lang", max_docs: int = TRAINING_DOCS
) -> LanguageModel:
    """Fit the model on the labelled rows, about ``max_docs`` whole texts of each language at most.

    A text takes part by a hash of its own content, so the choice does not
    depend on how the table is stored. Rows without text or language are not
    used. Without any labelled row the model knows no language.
    """
    docs = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(
        F.col(text).alias("text"), F.col(lang).alias("lang")
    )
    sizes = {r["lang"]: r["n"] for r in docs.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0))
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, max_docs / sizes[k]))])
    chosen = docs.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))

    def start():
        def count(rows):
            found: dict[str, np.ndarray] = {}
            for text, lang in zip(rows["text"].to_pylist(), rows["lang"].to_pylist(), strict=True):
                counts = np.bincount(trigram_buckets(text), minlength=BUCKETS)
                found[lang] = found[lang] + counts if lang in found else counts
            used = {k: np.flatnonzero(v) for k, v in found.items()}
            return {
                "lang": [k for k, at in used.items() for _ in at],
                "bucket": np.concatenate([[], *used.values()]).astype(np.int32),
                "n": np.concatenate([[], *(found[k][at] for k, at in used.items())]).astype(np.int64),
            }

        return count

    rows = map_rows(chosen, "lang string, bucket int, n bigint", start).groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    table = rows.toPandas()
    counts = np.zeros((BUCKETS, len(languages)))
    counts[table["bucket"], table["lang"].map({k: i for i, k in enumerate(languages)})] = table["n"]
    return LanguageModel(languages, counts, np.array([sizes[k] for k in languages], float))


def predict_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row, from its whole text alone.

    Null texts and texts without a letter get "und" and score 0. Columns of
    these names are replaced; repeated rows are each answered.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        return lambda rows: dict(zip(("lang_pred", "score"), known.value.predict(rows[text].to_pylist()), strict=True))

    return add_columns(docs, "lang_pred string, score double", start)


def held_out_accuracy(predicted: Column, truth: Column) -> Column:
    """Share of rows with a known language whose prediction is right."""
    return F.avg(F.when(truth.isNotNull(), (predicted == truth).cast("double")))
