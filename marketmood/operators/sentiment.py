"""Lexicon sentiment scoring as Spark jobs.

A lexicon table (token, kind, weight) with kinds ``word`` (a valence),
``booster`` (an intensity increment) and ``negator`` (a factor) drives two
scorers: a mean word polarity for short posts, and a four-part rule-based
valence (neg, neu, pos, compound) for longer texts. Each text is tokenised
into an array, its tokens are looked up in the lexicon, and one pass over the
found entries, in token order, scores the text inside its row. However large
the lexicon, the same pass adds up the same values in the same order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmood.functions.text import polarity_to_label
from marketmood.operators.lookup import with_dictionary

# Polarity rules for short posts: a negator before a word (or before the
# booster in front of it) multiplies the word's value by this factor, and the
# mean value is divided by the scale below before clipping to [-1, 1].
POLARITY_NEGATION = -0.5
POLARITY_SCALE = 4.0

# Valence rules for longer texts (published rule-based valence scoring):
# booster damping at distances 1, 2 and 3; the emphasis added for a word in
# capitals inside mixed-case text; the factor for "but" before and after; the
# emphasis per exclamation mark and its cap; the compound normalisation alpha.
VALENCE_BOOSTER_DAMPING = (1.0, 0.95, 0.9)
VALENCE_CAPS_INCREMENT = 0.733
VALENCE_BUT_BEFORE, VALENCE_BUT_AFTER = 0.5, 1.5
VALENCE_EXCLAMATION_INCREMENT, VALENCE_EXCLAMATION_CAP = 0.292, 4
VALENCE_ALPHA = 15.0


ENTRY = "struct<kind:string,weight:double>"


def _with_entries(df: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add ``_ent``: the lexicon entry (kind and weight, or NULL) of each token in ``_tok``."""
    entries = lexicon.select("token", F.struct("kind", "weight").cast(ENTRY).alias("entry"))
    packed, look_up = with_dictionary(df, entries, "token", "entry")
    return packed.select(*df.columns, F.transform("_tok", look_up).alias("_ent"))


def _polarity_value(word, before, before2) -> F.Column:
    """The value of one token given the lexicon entries of it and the two
    tokens before it (structs of kind and weight, NULL when absent)."""
    boosted = F.coalesce(before["kind"] == "booster", F.lit(False))
    negated = (F.coalesce(before["kind"] == "negator", F.lit(False))
               | (boosted & F.coalesce(before2["kind"] == "negator", F.lit(False))))
    value = F.when(word["kind"] == "word", word["weight"])
    value = F.when(boosted, value * (1 + before["weight"])).otherwise(value)
    return F.when(negated, value * POLARITY_NEGATION).otherwise(value)


def _polarity(mean) -> F.Column:
    return F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.coalesce(mean / POLARITY_SCALE, F.lit(0.0))))


def micropost_polarity(posts: DataFrame, lexicon: DataFrame, id_col: str = "post_id",
                       text_col: str = "clean_text", carry_cols=()) -> DataFrame:
    """Mean lexicon polarity per text, in [-1, 1], and its sign label.

    Tokens are lower-cased runs of ASCII letters. A word token has its
    weight; a booster right before it multiplies by (1 + booster weight); a
    negator right before it, or right before that booster, multiplies by -0.5.
    polarity = mean word value / 4, clipped; no word gives 0. Values are
    summed in token order.
    """
    carry = list(carry_cols)
    tokens = F.regexp_extract_all(F.lower(F.col(text_col)), F.lit("[a-z]+"), 0)
    staged = _with_entries(posts.select(id_col, *carry, tokens.alias("_tok")), lexicon)
    # One left-to-right pass whose accumulator carries the running sum and count
    # and the two entries before the token. Each input is referenced once, so
    # when a filter on the label is pushed below the dedup, its copy of the
    # score costs one pass.
    none = F.lit(None).cast(ENTRY)
    start = F.struct(F.lit(0.0).alias("s"), F.lit(0).alias("n"), none.alias("p1"), none.alias("p2"))

    def step(acc, e):
        v = _polarity_value(e, acc["p1"], acc["p2"])
        return F.struct((acc["s"] + F.coalesce(v, F.lit(0.0))).alias("s"),
                        (acc["n"] + F.when(v.isNotNull(), 1).otherwise(0)).alias("n"),
                        e.alias("p1"), acc["p1"].alias("p2"))

    mean = F.aggregate("_ent", start, step, lambda acc: F.when(acc["n"] > 0, acc["s"] / acc["n"]))
    out = staged.select(id_col, *carry, _polarity(mean).alias("polarity"))
    return out.withColumn("label", polarity_to_label("polarity"))


def _valence_value(word, before, caps, pos, mixed, but) -> F.Column:
    """The valence of one token from the lexicon entries of it and of the
    three tokens before it (structs of kind and weight, NULL when absent),
    its capitals flag and position, and the text's mixed-case flag and
    first "but" position."""
    base = F.when(word["kind"] == "word", word["weight"])
    sign = F.when(base < 0, -1.0).otherwise(1.0)
    v = base + F.when(mixed & F.coalesce(caps, F.lit(False)), sign * VALENCE_CAPS_INCREMENT).otherwise(0.0)
    for entry, damp in zip(before, VALENCE_BOOSTER_DAMPING):
        v = v + F.when(entry["kind"] == "booster", sign * entry["weight"] * damp).otherwise(0.0)
    for entry in before:
        v = v * F.when(entry["kind"] == "negator", entry["weight"]).otherwise(1.0)
    v = (F.when((but >= 0) & (pos < but), v * VALENCE_BUT_BEFORE)
         .when((but >= 0) & (pos > but), v * VALENCE_BUT_AFTER)
         .otherwise(v))
    return F.coalesce(v, F.lit(0.0))


def valence_scores(docs: DataFrame, lexicon: DataFrame, id_col: str, text_col: str = "text",
                   carry_cols=()) -> DataFrame:
    """Four-part rule-and-lexicon valence per text: neg, neu, pos, compound.

    Rules: word valences summed; boosters up to three tokens before a word
    add their weight (damped by distance, signed by the word); negators up to
    three tokens before multiply by their factor; a word in capitals inside
    mixed-case text gains emphasis; values before the first "but" are halved
    and after it raised by half; each '!' (up to four) adds emphasis. compound
    is s / sqrt(s^2 + alpha) rounded to 4 places; pos, neg and neu are shares
    of the positive mass, negative mass and neutral-token count, rounded to 3.
    An empty or NULL text scores zeros. ``carry_cols`` (small, constant per
    text) ride along with the scores, so no join back to the texts is needed.
    """
    carry = [c for c in carry_cols if c != id_col]
    text = F.coalesce(F.col(text_col), F.lit(""))
    staged = docs.select(
        id_col, *carry,
        F.regexp_extract_all(text, F.lit("[A-Za-z']+"), 0).alias("_raw"),
        F.least(F.lit(VALENCE_EXCLAMATION_CAP), F.length(F.regexp_replace(text, "[^!]", ""))).alias("_bangs"),
    )

    def is_caps(t):
        return (t == F.upper(t)) & (F.length(t) > 1) & t.rlike("[A-Z]")

    staged = staged.select(
        id_col, *carry, "_bangs",
        F.transform("_raw", lambda t: F.regexp_replace(F.lower(t), "'", "")).alias("_tok"),
        F.transform("_raw", is_caps).alias("_caps"),
    ).withColumn(
        "_mixed", F.exists("_caps", lambda c: c) & F.exists("_caps", lambda c: ~c)
    ).withColumn("_but", F.array_position("_tok", "but") - 1)
    return _valence_parts(_valence_sums(_with_entries(staged, lexicon), id_col, carry), id_col, carry)


def _valence_sums(staged: DataFrame, id_col, carry) -> DataFrame:
    """Per text: the value sum, positive and negative masses, neutral count."""
    ent, caps = F.col("_ent"), F.col("_caps")

    def value(e, i):
        before = [F.when(i >= d, F.element_at(ent, i - d + 1)) for d in (1, 2, 3)]
        return _valence_value(e, before, F.element_at(caps, i + 1), i, F.col("_mixed"), F.col("_but"))

    valued = staged.select(id_col, *carry, "_bangs", F.transform(ent, value).alias("_v"))

    def total(pick):
        return F.aggregate(F.filter("_v", pick), F.lit(0.0), lambda acc, v: acc + v)

    return valued.select(
        id_col, *carry, "_bangs",
        total(lambda v: F.lit(True)).alias("_s"),
        F.aggregate(F.filter("_v", lambda v: v > 0), F.lit(0.0), lambda acc, v: acc + v + 1).alias("_pos_mass"),
        F.aggregate(F.filter("_v", lambda v: v < 0), F.lit(0.0), lambda acc, v: acc + v - 1).alias("_neg_mass"),
        F.size(F.filter("_v", lambda v: v == 0)).alias("_neutral"))


def _valence_parts(sums: DataFrame, id_col, carry) -> DataFrame:
    """neg, neu, pos and compound from the per-text sums and '!' count."""
    s = F.col("_s")
    emph = F.col("_bangs") * VALENCE_EXCLAMATION_INCREMENT
    s_emph = F.when(s > 0, s + emph).when(s < 0, s - emph).otherwise(s)
    compound = F.round(s_emph / F.sqrt(s_emph * s_emph + VALENCE_ALPHA), 4)
    pos_mass, neg_mass = F.col("_pos_mass"), F.col("_neg_mass")
    pos_boost = pos_mass > F.abs(neg_mass)
    neg_boost = pos_mass < F.abs(neg_mass)
    pos_mass, neg_mass = (F.when(pos_boost, pos_mass + emph).otherwise(pos_mass),
                          F.when(neg_boost, neg_mass - emph).otherwise(neg_mass))
    total = pos_mass + F.abs(neg_mass) + F.col("_neutral")

    def share(m):
        return F.coalesce(F.round(F.abs(F.try_divide(m, total)), 3), F.lit(0.0))

    return sums.select(
        id_col, *carry,
        share(neg_mass).alias("neg"),
        share(F.col("_neutral").cast("double")).alias("neu"),
        share(pos_mass).alias("pos"),
        F.coalesce(compound, F.lit(0.0)).alias("compound"),
    )
