"""Likely codes out of the whole dictionary, by what an admission's notes name.

Most codes are far too rare for a classifier of their own. A note that names a code's title
says much, however, and what that is worth is learned for all codes together: each code has
a probability for admissions that name it and one for all others, and rare codes lean on
the average of all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from notecoder.operators import cohort
from notecoder.operators.joins import broadcast_if_small
from notecoder.operators.mentions import named_titles, plain_titles

# So many admissions does the average of all codes count for in the rates of each.
PRIOR_ADMISSIONS = 5
_KEY = [*cohort.ADMISSION, "icd9_code"]


def named_codes(notes: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``subject_id, hadm_id, icd9_code``: dictionary codes whose title an admission's notes name."""
    titles = plain_titles(dictionary.where("icd9_code IS NOT NULL"))
    return named_titles(notes, titles.select("title")).join(broadcast_if_small(titles), "title").select(
        *cohort.ADMISSION, F.explode("icd9_codes").alias("icd9_code")).distinct()


def fit_code_rates(admissions: DataFrame, named: DataFrame, diagnoses: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``icd9_code, long_title, if_named, otherwise``: how likely each dictionary code is.

    ``admissions`` are those to learn from. Without any, a named code has 0.5 and others 0.
    A name never makes its code less likely.
    """
    codes = dictionary.where("icd9_code IS NOT NULL").groupBy("icd9_code").agg(F.min("long_title").alias("long_title"))
    cells = (named.withColumn("named", F.lit(1)).join(
        diagnoses.select(*_KEY).distinct().withColumn("coded", F.lit(1)), _KEY, "full")
        .join(admissions, cohort.ADMISSION, "left_semi"))
    counts = codes.join(cells.groupBy("icd9_code").agg(
        F.count("named").alias("names"), F.count("coded").alias("coded"),
        F.count_if(F.col("named") == F.col("coded")).alias("both")), "icd9_code", "left").fillna(0, ["names", "coded", "both"])
    n = admissions.count()
    names, coded, both, n_codes = counts.agg(
        *[F.coalesce(F.sum(c), F.lit(0)) for c in ("names", "coded", "both")], F.count(F.lit(1))).first()
    usual = both / names if names else 0.5
    unnamed = (coded - both) / max(n * n_codes - names, 1)
    otherwise = (F.col("coded") - F.col("both") + PRIOR_ADMISSIONS * unnamed) / (n - F.col("names") + PRIOR_ADMISSIONS)
    if_named = (F.col("both") + PRIOR_ADMISSIONS * usual) / (F.col("names") + PRIOR_ADMISSIONS)
    return counts.select("icd9_code", "long_title", F.greatest(if_named, otherwise).alias("if_named"), otherwise.alias("otherwise"))


def suggest_codes(admissions: DataFrame, named: DataFrame, rates: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` likeliest codes of each admission: ``rank, icd9_code, long_title, score``.

    Only named codes and the ``k`` likeliest others can be among them, so no admission
    meets the whole dictionary.
    """
    common = rates.orderBy(F.desc("otherwise"), "icd9_code").limit(k).select("icd9_code").collect()
    always = F.array(*[F.lit(r["icd9_code"]) for r in common]).cast("array<string>")
    candidates = named.join(admissions, cohort.ADMISSION, "left_semi").withColumn("named", F.lit(True)).unionByName(
        admissions.select(*cohort.ADMISSION, F.explode(always).alias("icd9_code"), F.lit(False).alias("named")))
    best = Window.partitionBy(*cohort.ADMISSION).orderBy(F.desc("score"), "icd9_code")
    return (candidates.groupBy(*_KEY).agg(F.max("named").alias("named"))
            .join(broadcast_if_small(rates), "icd9_code")
            .withColumn("score", F.when(F.col("named"), F.col("if_named")).otherwise(F.col("otherwise")))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select(*cohort.ADMISSION, "rank", "icd9_code", "long_title", "score"))
