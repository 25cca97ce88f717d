"""Feature groups for the per-code classifiers.

Every feature is computed per note inside the JVM: hashed term vectors of
the diagnosis-focused text (unigrams and bigrams), hashed terms of the model
sections, section flags, scaled section counts and dictionary mentions (one
flag per vocabulary code whose long title occurs in the cleaned text).  Only
the IDF weights and the count scaler are fitted, and only on training rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import IDF, HashingTF, StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notecoder.functions import text as tx
from notecoder.plans.text import SECTION_NAMES, featured_text
from notecoder.session import work_folder

# Sections whose text is fed to the model.
MODEL_SECTIONS = ["CHIEF_COMPLAINT", "HISTORY_OF_PRESENT_ILLNESS", "ASSESSMENT", "DISCHARGE_DIAGNOSIS"]
# Raise it when notes get other features, so that saved models are trained again.
FEATURES_VERSION = 3
TEXT_FEATURES = 1 << 15
SECTION_FEATURES = 1 << 13
GROUPS = ("use_main_text", "use_section_texts", "use_binary_indicators", "use_numerical_features",
          "use_code_mentions")


def _prefixed(words: Column, prefix: str) -> Column:
    return F.transform(words, lambda word: F.concat(F.lit(prefix), word))


def with_model_tokens(df: DataFrame, titles: list[str | None],
                      text_column: str = "clinical_weighted_text") -> DataFrame:
    """Add token arrays, flags, counts and dictionary mentions to featured notes."""
    terms = df.select("*", tx.terms(text_column).alias("_terms"))
    t = F.col("_terms")
    bigrams = F.transform(F.sequence(F.lit(1), F.greatest(F.size(t) - 1, F.lit(1))),
                          lambda i: F.concat_ws(" ", F.element_at(t, i), F.element_at(t, i + 1)))
    main = F.concat(t, F.when(F.size(t) > 1, bigrams).otherwise(F.array().cast("array<string>")))
    section_tokens = F.concat(*[_prefixed(tx.terms(f"section_{s}"), f"{s}:") for s in MODEL_SECTIONS])
    lowered = F.lower(F.col("summary_snippet_clean"))
    mentions = F.array(*[(lowered.contains(title.lower()) if title else F.lit(False)).cast("double")
                         for title in titles]) if titles else F.array().cast("array<double>")
    flags = F.array(*[F.col(f"has_{s}").cast("double") for s in SECTION_NAMES])
    counts = F.array(*[F.log1p(F.col(f"section_{s}_{k}")) for s in SECTION_NAMES
                       for k in ("length", "words")])
    return terms.select(
        "*", main.alias("main_tokens"), section_tokens.alias("section_tokens"),
        array_to_vector(mentions).alias("mention_vec"), array_to_vector(flags).alias("flag_vec"),
        array_to_vector(counts).alias("count_vec")).drop("_terms")


def feature_pipeline(groups: dict[str, bool]) -> Pipeline:
    """Hashing, IDF and scaling stages, assembled into ``features``.

    The IDF and scaler stages are the only fitted parts; callers fit the
    pipeline on training rows only.
    """
    stages, inputs = [], []
    if groups.get("use_main_text", True):
        stages += [HashingTF(inputCol="main_tokens", outputCol="main_tf", numFeatures=TEXT_FEATURES),
                   IDF(inputCol="main_tf", outputCol="main_tfidf")]
        inputs.append("main_tfidf")
    if groups.get("use_section_texts", True):
        stages += [HashingTF(inputCol="section_tokens", outputCol="section_tf",
                             numFeatures=SECTION_FEATURES),
                   IDF(inputCol="section_tf", outputCol="section_tfidf")]
        inputs.append("section_tfidf")
    if groups.get("use_binary_indicators", True):
        inputs.append("flag_vec")
    if groups.get("use_numerical_features", True):
        stages.append(StandardScaler(inputCol="count_vec", outputCol="count_scaled",
                                     withMean=False, withStd=True))
        inputs.append("count_scaled")
    if groups.get("use_code_mentions", True):
        inputs.append("mention_vec")
    stages.append(VectorAssembler(inputCols=inputs, outputCol="features"))
    return Pipeline(stages=stages)


def section_vectors(df: DataFrame, num_features: int = SECTION_FEATURES) -> DataFrame:
    """One hashed term-count vector per extracted section."""
    out = df
    for s in SECTION_NAMES:
        tokens = f"_tok_{s}"
        out = out.withColumn(tokens, tx.terms(f"section_{s}"))
        out = HashingTF(inputCol=tokens, outputCol=f"tf_{s}", numFeatures=num_features).transform(out)
        out = out.drop(tokens)
    return out


def assemble(df: DataFrame, titles: list[str | None], groups: dict[str, bool],
             fit_on: DataFrame | None = None, key: str = "row_id") -> tuple[DataFrame, PipelineModel]:
    """Featured notes to ``key`` and one ``features`` vector each; the fitted stages are
    fitted on ``fit_on`` (training rows) when given, else on ``df``.

    Every fitted stage reads all rows, so the text work ends in a written table of term
    counts, flags and section counts that all of them share."""
    stages = feature_pipeline(groups).getStages()
    hashing = [s for s in stages if isinstance(s, HashingTF)]
    vectors = [key, *[s.getOutputCol() for s in hashing], "mention_vec", "flag_vec", "count_vec"]

    def counted(notes: DataFrame) -> DataFrame:
        path = work_folder(df.sparkSession, "feature-counts")
        PipelineModel(hashing).transform(with_model_tokens(notes, titles)).select(*vectors).write.parquet(path)
        return df.sparkSession.read.parquet(path)

    rows = counted(df)
    fitted = Pipeline(stages=[s for s in stages if s not in hashing]).fit(rows if fit_on is None else counted(fit_on))
    return fitted.transform(rows), PipelineModel([*hashing, *fitted.stages])


__all__ = ["featured_text", "with_model_tokens", "feature_pipeline", "assemble", "section_vectors",
           "MODEL_SECTIONS", "GROUPS"]
