"""A quality score for documents from a factorisation machine.

The features of a text are its hashed words, a few figures about its form and
the stated number of characters. Besides a weight, every feature has a short
vector, and the product of two features' vectors weighs their meeting in one
text, so the model knows that capitals are harmless in a heading and a bad
sign beside many marks. Scoring needs no pass over pairs: the sum over all
pairs is half the squared sum less the sum of squares.

Labels other than 0 and 1 are ignored, and so are repeated ones. Null texts
are scored as empty ones.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import HashingTF, Normalizer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlab.llm.storage import written
from reviewlab.session import checkpoint_dir
from reviewlab.sources.tables import read_table

WORD_BUCKETS = 512
FACTORS = 4
ROUNDS = 60
MAX_LABELLED = 10_000
LIKELY_GOOD = 0.3

FORM = ["upper_case", "marks", "symbols", "digits", "word_length", "new_words", "new_lines", "length", "stated_length"]


def with_text_features(docs: DataFrame) -> DataFrame:
    """Replace ``text`` and ``n_chars`` by ``words`` and the figures in ``FORM``, each from 0 to about 1."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = docs.withColumn("text", text).withColumn("size", F.greatest(F.length("text"), F.lit(1)))
    docs = docs.withColumn("words", F.array_remove(F.split(F.lower("text"), r"\s+"), ""))
    lines = F.split("text", "\n")
    n_words = F.greatest(F.size("words"), F.lit(1))
    figures = {
        "upper_case": F.regexp_count("text", F.lit(r"\p{Lu}")) / F.col("size"),
        "marks": F.least(F.regexp_count("text", F.lit(r"[^\p{L}\p{N}\s]")) / n_words / 4, F.lit(1.0)),
        "symbols": F.least(F.regexp_count("text", F.lit(r"[#*$%&|<>=~^_\\]")) / n_words, F.lit(1.0)),
        "digits": F.regexp_count("text", F.lit(r"\p{N}")) / F.col("size"),
        "word_length": F.least(F.col("size") / n_words / 20, F.lit(1.0)),
        "new_words": F.size(F.array_distinct("words")) / n_words,
        "new_lines": F.size(F.array_distinct(lines)) / F.size(lines),
        "length": F.log1p("size") / 20,
        "stated_length": F.log1p(F.greatest(F.coalesce(F.col("n_chars").cast("double"), F.lit(0.0)), F.lit(0.0))) / 20,
    }
    return docs.withColumns(figures).drop("text", "n_chars", "size")


def fit_quality_model(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> PipelineModel | float:
    """Learn from the documents that ``labels`` (doc_id, quality) covers.

    At most ``max_labelled`` labelled documents are used, drawn by a hash of
    their id. Without examples of both classes there is nothing to tell
    apart; the result is then the share of good ones, 0.5 without any.
    """
    checkpoint_dir(docs.sparkSession)
    labels = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", F.col("quality").cast("double").alias("label"))
    sample = labels.distinct().orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_labelled)
    examples = docs.select("doc_id", "text", "n_chars").join(F.broadcast(sample), "doc_id")
    examples = written(with_text_features(examples).drop("doc_id"), "quality-examples")
    shares = {r["label"]: r["count"] for r in examples.groupBy("label").count().collect()}
    if len(shares) < 2:
        return next(iter(shares), 0.5)
    stages = [
        HashingTF(numFeatures=WORD_BUCKETS, binary=True, inputCol="words", outputCol="buckets"),
        Normalizer(inputCol="buckets", outputCol="unit"),
        VectorAssembler(inputCols=FORM, outputCol="figures"),
        StandardScaler(withMean=True, inputCol="figures", outputCol="form"),
        VectorAssembler(inputCols=["form", "unit"], outputCol="features"),
        FMClassifier(factorSize=FACTORS, maxIter=ROUNDS, stepSize=0.03, regParam=0.01, seed=7),
    ]
    return Pipeline(stages=stages).fit(examples)


def score_quality(docs: DataFrame, model: PipelineModel | float, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of each document with the chance, from 0 to 1, that it is a good one."""
    if isinstance(model, float):
        return docs.select(*keep, F.lit(model).alias("score"))
    rows = with_text_features(docs.select(F.struct(*keep).alias("kept"), "text", "n_chars"))
    return model.transform(rows).select("kept.*", vector_to_array("probability")[1].alias("score"))


def document_quality_scores_job(spark: SparkSession, base: str) -> DataFrame:
    """Score every document with a model learned from four fifths of the labelled ones."""
    docs = read_table(spark, base, "documents", ["doc_id", "text", "n_chars"])
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    labels = read_table(spark, base, "labels", ["doc_id", "quality"]).where(~held_out)
    scored = score_quality(docs.withColumn("held_out", held_out), fit_quality_model(docs, labels), ["doc_id", "held_out"])
    return scored.withColumn("predicted", (F.col("score") >= LIKELY_GOOD).cast("int"))
