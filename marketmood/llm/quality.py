"""Score the quality of texts with a byte network trained on labelled ones."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmood.llm import bytenet
from marketmood.llm.common import carried


def score_quality(docs: DataFrame, labelled: DataFrame, text: str = "text", label: str = "quality", key: str = "doc_id",
                  per_label: int = 4000, carry: list[str] | None = None) -> DataFrame:
    """``row`` (struct of the carried columns) and ``score``, the probability of label 1, per document.

    The network learns from at most ``per_label`` texts of each label in
    ``labelled`` (keys and labels); a score looks at nothing but the text. Null texts score as
    empty ones. Without labelled texts of both kinds, every score is the share
    of label 1 among those there are, or 0.5.
    """
    known = bytenet.training_texts(docs, labelled, label, key, text, per_label, pieces=4)
    labels = known["label"].to_numpy(dtype=np.int64)
    rows = docs.select(carried(docs, carry).alias("row"), docs[text].alias("text"))
    if len(set(labels)) < 2:
        return rows.select("row", F.lit(float(labels.mean()) if len(labels) else 0.5).alias("score"))
    net = bytenet.train(list(known["text"]), labels, 2, balance=0.5)
    return rows.select("row", F.element_at(bytenet.probabilities(net, F.col("text")), 2).alias("score"))
