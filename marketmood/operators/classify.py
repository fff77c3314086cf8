"""Three-class text sentiment: a linear model over words in their order, fitted by Spark ML.

Single words say most, but "not good" is no praise. A first model over single
words tells which of them speak for or against; the second one also sees every
word together with the sign of the word after it, and so learns what "not",
"very" or "no" do to any such word, also to one they never preceded in training.

The model is an ordinary saved pipeline, so it is trained once, loaded by path
and applied inside the executors' JVMs.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, HashingTF, Normalizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LABELS = ("negative", "neutral", "positive")
WORD_PATTERN = "[a-z0-9']+"
WORD_FEATURES = 1 << 16
# L1 strengths: most words, and most pairs even more so, say nothing about sentiment.
WORD_PENALTY, PENALTY = 0.006, 0.012
ITERATIONS = 50
# The words of the first model, and how far a weight must lie from zero, in
# standard deviations of all weights, to count as a sign.
VOCABULARY, SIGN_LIMIT = 20_000, 0.3


def _with_words(df: DataFrame, text_col: str, max_tokens: int | None) -> DataFrame:
    words = F.regexp_extract_all(F.lower(F.coalesce(F.col(text_col), F.lit(""))), F.lit(WORD_PATTERN), 0)
    return df.withColumn("_words", words if max_tokens is None else F.slice(words, 1, max_tokens))


def _regression(penalty: float) -> LogisticRegression:
    return LogisticRegression(featuresCol="_features", labelCol="_class", predictionCol="_prediction",
                              probabilityCol="_probability", rawPredictionCol="_raw", family="multinomial",
                              regParam=penalty, elasticNetParam=1.0, maxIter=ITERATIONS)


def signed_words(rows: DataFrame) -> tuple[list[str], list[str]]:
    """The words that speak for a positive text, and those for a negative one."""
    known = rows.filter(F.size("_words") > 0)
    if known.isEmpty():
        return [], []
    counted, _, model = Pipeline(stages=[CountVectorizer(inputCol="_words", outputCol="_counts", vocabSize=VOCABULARY),
                                         Normalizer(inputCol="_counts", outputCol="_features"), _regression(WORD_PENALTY)]).fit(known).stages
    weights = model.coefficientMatrix.toArray()
    if len(weights) <= LABELS.index("positive"):
        return [], []
    lean = weights[LABELS.index("positive")] - weights[LABELS.index("negative")]
    limit = SIGN_LIMIT * lean.std()
    words = np.array(counted.vocabulary, object)
    return sorted(words[lean > limit]), sorted(words[lean < -limit])


def _in_order(positive: list[str], negative: list[str]) -> SQLTransformer:
    """``_tokens``: the words, and each word with the sign of the next one."""
    def listed(words):
        return ", ".join(json.dumps(w) for w in words) or "NULL"

    sign = f"CASE WHEN w IN ({listed(positive)}) THEN ' +' WHEN w IN ({listed(negative)}) THEN ' -' END"
    pairs = f"transform(_words, (w, i) -> CASE WHEN i > 0 THEN concat(get(_words, i - 1), {sign}) END)"
    return SQLTransformer(statement=f"SELECT *, concat(_words, array_compact({pairs})) AS _tokens FROM __THIS__")


def fit_text_classifier(examples: DataFrame, text_col: str = "text", label_col: str = "label") -> PipelineModel:
    """Fit on texts whose ``label_col`` is one of ``LABELS``; other rows are left out."""
    labels = F.array(*[F.lit(x) for x in LABELS])
    rows = (_with_words(examples.filter(F.col(label_col).isin(*LABELS)), text_col, None)
            .select("_words", (F.array_position(labels, F.col(label_col)) - 1).cast("double").alias("_class")))
    return Pipeline(stages=[
        _in_order(*signed_words(rows)),
        HashingTF(inputCol="_tokens", outputCol="_counts", numFeatures=WORD_FEATURES),
        Normalizer(inputCol="_counts", outputCol="_features"),
        _regression(PENALTY),
    ]).fit(rows)


def classify_texts(df: DataFrame, model: PipelineModel, text_col: str = "text",
                   max_tokens: int | None = None) -> DataFrame:
    """``df`` with ``prediction`` (a label), ``probabilities`` (label to share) and
    ``confidence`` (the largest share).

    ``max_tokens`` cuts each text to its first words; a NULL text is an empty
    one. A class that the training rows lacked has probability 0.
    """
    scored = model.transform(_with_words(df, text_col, max_tokens))
    shares = vector_to_array("_probability")
    scored = scored.withColumn("_shares", F.array(*[F.coalesce(F.get(shares, F.lit(i)), F.lit(0.0))
                                                    for i in range(len(LABELS))]))
    labels = F.array(*[F.lit(x) for x in LABELS])
    top = F.array_max("_shares")
    return scored.withColumns({
        "prediction": F.element_at(labels, F.array_position("_shares", top).cast("int")),
        "probabilities": F.map_from_arrays(labels, F.col("_shares")),
        "confidence": top,
    }).drop("_words", "_tokens", "_counts", "_features", "_raw", "_probability", "_prediction", "_shares")
