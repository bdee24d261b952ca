"""Models learned from the feed with Spark ML: language identification and relevance.

Features are built in the JVM (character n-grams and words of the cleaned text, hashed into
a fixed-size vector), and models are Spark ML estimators, so training and scoring are
distributed like any other job. Each fitted pipeline is saved to a folder and can be loaded
with ``PipelineModel.load`` to score new statuses.

Held-out rows are chosen by a hash of the status id: every fifth bucket is kept for testing.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, SQLTransformer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedflow.context import checkpointed
from feedflow.functions import text as T

LANGUAGES = ("en", "es", "fr", "de", "pt", "th", "ja")


def is_held_out(status_id: F.Column) -> F.Column:
    """True for the fifth of status ids kept out of training."""
    return F.pmod(F.xxhash64(status_id), F.lit(5)) == 0


def _char_grams_sql() -> str:
    """SQL that turns ``text`` into ``grams``: words plus character 1- to 3-grams of the
    cleaned, link-free text padded with spaces."""
    return """
    SELECT *,
      concat(
        split(t, ''),
        regexp_extract_all(t, '(?s)(?=(..)).', 1),
        if(length(t) < 3, array(t), regexp_extract_all(t, '(?s)(?=(...)).', 1)),
        transform(filter(split(t, ' '), w -> w != ''), w -> concat('w:', w))
      ) AS grams
    FROM (SELECT *, concat(' ', clean_text, ' ') AS t FROM __THIS__)
    """


def _with_clean_text(df: DataFrame) -> DataFrame:
    no_mentions = F.regexp_replace(T.clean_text("text"), r"[@#][A-Za-z0-9_]+", " ")
    return df.withColumn("clean_text", F.regexp_replace(no_mentions, " +", " "))


def language_pipeline(labels: list[str], num_features: int = 1 << 18) -> Pipeline:
    """Character n-gram naive Bayes language classifier predicting ``predicted_lang``."""
    return Pipeline(
        stages=[
            SQLTransformer(statement=_char_grams_sql()),
            HashingTF(inputCol="grams", outputCol="features", numFeatures=num_features),
            NaiveBayes(smoothing=0.1, modelType="multinomial"),
            IndexToString(inputCol="prediction", outputCol="predicted_lang", labels=labels),
        ]
    )


def identify_languages(current: DataFrame, model_dir: str) -> tuple[DataFrame, float]:
    """Train on current statuses with a known language, score every status with string text.

    Returns (``status_id``, ``predicted_lang``, ``confidence``) rows and the held-out accuracy.
    The fitted pipeline is saved to ``model_dir``.
    """
    with_text = current.filter(F.col("text").isNotNull()).select("status_id", "text", "lang")
    # Parsed once; training and scoring read the texts many times.
    texts = _with_clean_text(checkpointed(with_text))
    known = texts.filter(F.col("lang").isin(list(LANGUAGES)))
    train = known.filter(~is_held_out(F.col("status_id")))
    if train.limit(1).count() == 0:
        raise ValueError("no status with a known language to learn from")
    indexer = StringIndexer(inputCol="lang", outputCol="label").fit(train)
    model = language_pipeline(indexer.labels).fit(indexer.transform(train))
    model.write().overwrite().save(model_dir)
    scored = PipelineModel.load(model_dir).transform(texts)
    # Scored once, for the result and for the accuracy.
    result = checkpointed(
        scored.select(
            "status_id",
            "predicted_lang",
            F.array_max(vector_to_array("probability")).alias("confidence"),
            "lang",
        )
    )
    held = result.filter(F.col("lang").isin(list(LANGUAGES)) & is_held_out(F.col("status_id")))
    accuracy = held.agg(
        F.avg((F.col("lang") == F.col("predicted_lang")).cast("double"))
    ).first()[0]
    return result.drop("lang"), accuracy if accuracy is not None else float("nan")


def majority_labels(labels: DataFrame) -> DataFrame:
    """Per status: the majority of its non-null judgements; ties are left out."""
    judged = labels.filter(F.col("relevant").isNotNull())
    votes = judged.groupBy("status_id").agg(
        F.count_if(F.col("relevant")).alias("pos"), F.count(F.lit(1)).alias("n")
    )
    return votes.filter(F.col("pos") * 2 != F.col("n")).select(
        "status_id", (F.col("pos") * 2 > F.col("n")).cast("double").alias("label")
    )


def relevance_pipeline(num_features: int = 1 << 18) -> Pipeline:
    """Logistic regression on which whole words a status holds, hashtags included.

    Parts of words would blur a topic word with others that contain it. The penalty sets the
    weights of most words to zero, as labels are few."""
    words = f"""
    SELECT *, array_distinct(regexp_extract_all(lower(text), '{T.WORD_CHAR}+', 0)) AS words
    FROM __THIS__
    """.replace("\\", "\\\\")
    return Pipeline(
        stages=[
            SQLTransformer(statement=words),
            HashingTF(inputCol="words", outputCol="features", numFeatures=num_features, binary=True),
            LogisticRegression(maxIter=50, regParam=0.03, elasticNetParam=0.7),
        ]
    )


def score_relevance(
    current: DataFrame, labels: DataFrame, model_dir: str
) -> tuple[DataFrame, float, int]:
    """Train on labelled current statuses, score every status with string text.

    Returns (``status_id``, ``relevant_prob``) rows, the held-out accuracy and the number of
    held-out statuses. The fitted pipeline is saved to ``model_dir``.
    """
    # Parsed once; training and scoring read the texts many times.
    texts = checkpointed(current.filter(F.col("text").isNotNull()).select("status_id", "text"))
    labelled = texts.join(majority_labels(labels), "status_id")
    train = labelled.filter(~is_held_out(F.col("status_id")))
    if train.limit(1).count() == 0:
        raise ValueError("no labelled status with text to learn from")
    model = relevance_pipeline().fit(train)
    model.write().overwrite().save(model_dir)
    scored = PipelineModel.load(model_dir).transform(texts)
    result = scored.select(
        "status_id", vector_to_array("probability")[1].alias("relevant_prob")
    )
    held = labelled.filter(is_held_out(F.col("status_id"))).select("status_id", "label")
    check = held.join(result, "status_id").agg(
        F.avg(((F.col("relevant_prob") >= 0.5).cast("double") == F.col("label")).cast("double")),
        F.count(F.lit(1)),
    ).first()
    return result, (check[0] if check[0] is not None else float("nan")), check[1]
