"""Name the language of texts with a byte network trained on labelled ones."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmood.llm import bytenet
from marketmood.llm.common import carried, uncarried

UNKNOWN = "und"


def identify(docs: DataFrame, labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
             per_language: int = 1500, carry: list[str] | None = None) -> DataFrame:
    """``row`` (struct of the carried columns), ``language`` and ``score`` (its probability) per document.

    The network learns from at most ``per_language`` texts of each language in
    ``labelled`` (keys and labels); a score looks at nothing but the text. Null texts and texts
    without a letter are ``und`` with score 0, and so is everything when no
    labelled text exists.
    """
    known = bytenet.training_texts(docs, labelled, lang, key, text, per_language, pieces=4)
    names = sorted(known["label"].unique())
    has_letter = F.coalesce(docs[text].rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(carried(docs, carry).alias("row"), F.when(has_letter, docs[text]).alias("text"))
    if not names:
        return rows.select("row", F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("score"))
    net = bytenet.train(list(known["text"]), np.searchsorted(names, known["label"]), len(names), balance=1)
    scored = rows.withColumn("p", bytenet.probabilities(net, F.col("text")))
    best = F.array_max("p")
    named = F.element_at(F.array(*[F.lit(n) for n in names]), F.array_position("p", best).cast("int"))
    unread = F.col("text").isNull()
    return scored.select("row", F.when(unread, UNKNOWN).otherwise(named).alias("language"),
                         F.when(unread, 0.0).otherwise(best).alias("score"))


def in_known_languages(docs: DataFrame, lang: str = "lang", **options) -> DataFrame:
    """``docs`` without those of unknown language; a missing ``lang`` is filled in.

    The network learns from the rows whose language is given.
    """
    named = identify(docs, docs.where(docs[lang].isNotNull()), lang=lang, **options)
    return uncarried(named.where(F.col("language") != UNKNOWN), "row",
                     {lang: F.coalesce(F.col("row")[lang], F.col("language"))})
