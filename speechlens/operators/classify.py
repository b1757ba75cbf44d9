"""Party classification with MLlib: a random forest over category codes and TF-IDF words.

Every encoder is fitted on training rows only: the category indexers, the
vocabulary and its IDF. Values unseen in training get the indexers' extra
code. The label and any row index are never features. The train/test split
comes from a seeded hash of the speech id, so reruns and repartitioning give
the same split and all rows of a speech land on one side.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes, RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speechlens.operators.relational import dense_index
from speechlens.operators.topics import TfidfFeaturizer
from speechlens.operators.weights import fit_vocabulary, slice_term_stats
from speechlens.session import materialize

LABEL = "political_party"
FOREST_TREES = 20
FOREST_DEPTH = 5
FOREST_SEED = 5043


@dataclass
class PartyModel:
    pipeline: PipelineModel
    featurizer: TfidfFeaturizer
    labels: list[str]

    def predict(self, df: DataFrame) -> DataFrame:
        return self.predict_from_words(self.featurizer.transform(df, output="words"))

    def predict_from_words(self, df: DataFrame) -> DataFrame:
        """Predict rows whose text already stands as a vector in ``words``."""
        # The first stage codes the true label, which rows to be scored need not have.
        scored = PipelineModel(self.pipeline.stages[1:]).transform(df)
        decode = IndexToString(inputCol="prediction", outputCol="predicted_party", labels=self.labels)
        return decode.transform(scored)

    def save(self, path: str) -> None:
        """Save the fitted pipeline and the training vocabulary with its IDF."""
        self.pipeline.write().save(f"{path}/pipeline")
        self.featurizer.save(SparkSession.getActiveSession(), f"{path}/vocabulary")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PartyModel":
        """A model that :meth:`save` wrote, ready to score speeches it has never seen."""
        pipeline = PipelineModel.load(f"{path}/pipeline")
        return cls(pipeline, TfidfFeaturizer.load(spark, f"{path}/vocabulary"), list(pipeline.stages[0].labels))


def train_vocabulary(train: DataFrame, text: str = "speech_processed") -> TfidfFeaturizer:
    docs = train.where(F.col(text).isNotNull())
    n_docs = docs.select(F.count(F.lit(1))).scalar()
    return TfidfFeaturizer.from_vocabulary(fit_vocabulary(slice_term_stats(docs, [], text), n_docs))


def fit_party_forest(train: DataFrame, categorical: list[str], numeric: Sequence[str] = ()) -> PartyModel:
    """Random forest on indexed categorical and plain numeric columns plus TF-IDF words, all fitted on ``train``.

    ``maxBins`` is derived from the largest number of codes among the
    categorical columns, so every category can get its own bin.
    """
    featurizer = train_vocabulary(train)
    label_indexer = StringIndexer(inputCol=LABEL, outputCol="label", stringOrderType="frequencyDesc")
    indexers = StringIndexer(
        inputCols=categorical,
        outputCols=[f"{c}_code" for c in categorical],
        handleInvalid="keep",
        stringOrderType="frequencyDesc",
    )
    widest = train.agg(*[F.count_distinct(c).alias(c) for c in categorical]).first()
    max_bins = max(32, max(widest) + 2)
    assembler = VectorAssembler(inputCols=[*(f"{c}_code" for c in categorical), *numeric, "words"], outputCol="features")
    forest = RandomForestClassifier(
        numTrees=FOREST_TREES, maxDepth=FOREST_DEPTH, maxBins=max_bins, seed=FOREST_SEED, labelCol="label"
    )
    pipeline = Pipeline(stages=[label_indexer, indexers, assembler, forest])
    fitted = pipeline.fit(featurizer.transform(train, output="words"))
    return PartyModel(fitted, featurizer, list(fitted.stages[0].labels))


def fit_text_classifier(train: DataFrame) -> PartyModel:
    """Multinomial naive Bayes on TF-IDF words alone, vocabulary and IDF fitted on ``train``."""
    featurizer = train_vocabulary(train)
    label_indexer = StringIndexer(inputCol=LABEL, outputCol="label", stringOrderType="frequencyDesc")
    bayes = NaiveBayes(featuresCol="words", labelCol="label", smoothing=1.0, modelType="multinomial")
    pipeline = Pipeline(stages=[label_indexer, bayes])
    fitted = pipeline.fit(featurizer.transform(train, output="words"))
    return PartyModel(fitted, featurizer, list(fitted.stages[0].labels))


def majority_label(train: DataFrame) -> str:
    """The most frequent training party; ties go to the first in binary string order."""
    return train.groupBy(LABEL).count().orderBy(F.desc("count"), F.asc(LABEL)).first()[LABEL]


def shuffled_accuracy(
    model: PartyModel, test: DataFrame, features: Sequence[str], id: str, rounds: int = 5, text: str = "speech_processed"
) -> DataFrame:
    """``(feature, accuracy, shuffled_accuracy, loss)``: what the model's accuracy on ``test`` owes to each feature.

    In every round the test rows stand in a random order, and each takes the
    feature's value from the row before it (the first from the last). What is
    lost without the feature's own values, on average, is its loss. All rounds
    and features are predicted in one pass; ``id`` must name the rows. Each
    text is turned into its words' weights once, however often it is predicted.
    """
    held = ["words" if c == text else c for c in features]
    test = materialize(model.featurizer.transform(test, text, "words").select(*dict.fromkeys([id, LABEL, "words", *held])))
    accuracy = F.avg((F.col(LABEL) == F.col("predicted_party")).cast("double"))
    whole = model.predict_from_words(test).agg(accuracy).first()[0]
    mixed = None
    for turn in range(rounds):
        order = test.withColumn("_order", F.xxhash64(F.lit(turn), id))
        order = dense_index(order, ["_order", id], "_place")
        n = order.select(F.count(F.lit(1))).scalar()
        donors = order.select(((F.col("_place") + 1) % n).alias("_place"), F.struct(*held).alias("_donor"))
        each = order.join(donors, "_place").select("*", F.explode(F.array(*map(F.lit, features))).alias("feature"))
        own = {
            h: F.when(F.col("feature") == c, F.col(f"_donor.{h}")).otherwise(F.col(h)).alias(h)
            for c, h in zip(features, held, strict=True)
        }
        each = each.select("feature", LABEL, *({"words": F.col("words")} | own).values())
        mixed = each if mixed is None else mixed.union(each)
    found = model.predict_from_words(mixed).groupBy("feature").agg(accuracy.alias("shuffled_accuracy"))
    return found.select(
        "feature",
        F.lit(whole).cast("double").alias("accuracy"),
        "shuffled_accuracy",
        (F.lit(whole) - F.col("shuffled_accuracy")).alias("loss"),
    )
