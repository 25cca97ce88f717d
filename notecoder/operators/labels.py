"""Label vocabulary, multi-label encodings and class weights.

The vocabulary is bounded by the top-k code set, so it is the one thing that
is brought to the driver: as a Python list it becomes literal arrays and
maps inside the plan, keeping every encoding a per-row expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from notecoder.operators.joins import broadcast_if_small

IMBALANCE_EPS = 1e-6


def label_set(codes: Column | str = "icd9_codes", sep: str = ", ") -> Column:
    """Delimited codes to their distinct non-empty labels, ascending."""
    col = F.col(codes) if isinstance(codes, str) else codes
    pieces = F.filter(F.split(F.coalesce(col, F.lit("")), sep), lambda x: x != "")
    return F.array_sort(F.array_distinct(pieces))


def with_labels(samples: DataFrame) -> DataFrame:
    return samples.withColumn("labels", label_set())


def label_vocabulary(samples: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Distinct labels with ``lexical_idx`` (string order), ``frequency_idx``
    (samples carrying it, descending, ties by code), ``n_samples`` and title."""
    counts = (samples.select(F.explode(label_set()).alias("icd9_code"))
              .groupBy("icd9_code").agg(F.count(F.lit(1)).alias("n_samples")))
    lexical = Window.orderBy("icd9_code")
    frequency = Window.orderBy(F.desc("n_samples"), F.asc("icd9_code"))
    vocab = counts.select(
        "icd9_code", (F.row_number().over(lexical) - 1).cast("int").alias("lexical_idx"),
        (F.row_number().over(frequency) - 1).cast("int").alias("frequency_idx"), "n_samples")
    titles = dictionary.select("icd9_code", "long_title")
    return titles.join(broadcast_if_small(vocab), "icd9_code", "right").select(
        "icd9_code", "lexical_idx", "frequency_idx", "n_samples", "long_title")


def vocabulary_list(vocab: DataFrame, order: str = "lexical_idx") -> list[str]:
    """The vocabulary codes as a list in the given order (bounded by top-k)."""
    return [r.icd9_code for r in vocab.select("icd9_code", order).orderBy(order).collect()]


def vocabulary_titles(vocab: DataFrame) -> dict[str, str | None]:
    return {r.icd9_code: r.long_title for r in vocab.select("icd9_code", "long_title").collect()}


def multi_hot(labels: Column | str, vocabulary: list[str]) -> Column:
    """0/1 vector over ``vocabulary``; repeats collapse, unknown labels are ignored."""
    col = F.col(labels) if isinstance(labels, str) else labels
    return F.array(*[F.array_contains(col, F.lit(c)).cast("int") for c in vocabulary])


def one_hot_columns(df: DataFrame, labels: str, vocabulary: list[str],
                    prefix: str = "ICD9_") -> DataFrame:
    """One ``ICD9_<code>`` flag per code, whole-code match."""
    return df.withColumns({f"{prefix}{c}": F.array_contains(F.col(labels), F.lit(c)).cast("int")
                           for c in vocabulary})


def select_label_columns(df: DataFrame, prefix: str = "ICD9_") -> list[str]:
    """Names of the per-code flag columns, in column order."""
    return [c for c in df.columns if c.startswith(prefix)]


def drop_label_columns(df: DataFrame, prefix: str = "ICD9_", extra: tuple[str, ...] = ("text_labels",)) -> DataFrame:
    """``df`` without its per-code flag columns and derived label columns."""
    return df.drop(*select_label_columns(df, prefix), *[c for c in extra if c in df.columns])


def flags_to_vector(df: DataFrame, prefix: str = "ICD9_") -> Column:
    """Flag columns found by prefix, in column order, as one array."""
    return F.array(*[F.col(c) for c in df.columns if c.startswith(prefix)])


def decode(flags: Column, vocabulary: list[str]) -> Column:
    """0/1 vector back to the codes set to 1, in vocabulary order."""
    codes = F.array(*[F.lit(c) for c in vocabulary])
    pairs = F.arrays_zip(codes.alias("c"), flags.alias("f"))
    return F.transform(F.filter(pairs, lambda p: p["f"] == 1), lambda p: p["c"])


def descriptions(labels: Column, vocabulary: list[str], titles: dict[str, str | None]) -> Column:
    """Titles of the vocabulary codes a sample carries, in vocabulary order."""
    entries = F.array(*[F.struct(F.lit(c).alias("c"), F.lit(titles.get(c)).cast("string").alias("t"))
                        for c in vocabulary])
    carried = F.filter(entries, lambda e: F.array_contains(labels, e["c"]))
    return F.transform(carried, lambda e: e["t"])


def lookup_descriptions(codes: Column, titles: dict[str, str | None]) -> Column:
    """Code list to title list; a code with no title raises an error."""
    mapping = F.create_map(*[x for c, t in titles.items() if t is not None
                             for x in (F.lit(c), F.lit(t))])
    return F.transform(codes, lambda c: F.coalesce(
        F.try_element_at(mapping, c),
        F.raise_error(F.concat(F.lit("no description for code "), c))))


def label_counts(train: DataFrame, vocab: DataFrame) -> DataFrame:
    """Per vocabulary label: training samples carrying it and those that do not."""
    n_train = train.count()
    pos = (train.select(F.explode(label_set()).alias("icd9_code"))
           .groupBy("icd9_code").agg(F.count(F.lit(1)).alias("pos")))
    joined = pos.join(F.broadcast(vocab.select("icd9_code")), "icd9_code", "right")
    return joined.select("icd9_code", F.coalesce("pos", F.lit(0)).cast("long").alias("pos"),
                         (F.lit(n_train) - F.coalesce("pos", F.lit(0))).cast("long").alias("neg"))


def imbalance_weights(counts: DataFrame, eps: float = IMBALANCE_EPS) -> DataFrame:
    """``neg / (pos + eps)`` per label; an unseen label gets about ``N / eps``."""
    return counts.select("icd9_code", (F.col("neg") / (F.col("pos") + F.lit(eps))).alias("weight"))


def balanced_class_weights(train: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Balanced weights where a sample's class is its first label in vocabulary
    order (index 0 when it has none): ``N / (L * class count)``, null for a
    class no training sample has."""
    n_train = train.count()
    size = len(vocabulary)
    index = F.create_map(*[x for i, c in enumerate(vocabulary) for x in (F.lit(c), F.lit(i))])
    known = F.filter(label_set(), lambda c: F.array_contains(F.array(*[F.lit(c) for c in vocabulary]), c))
    first = F.when(F.size(known) > 0, F.try_element_at(index, F.array_min(known))).otherwise(F.lit(0))
    per_class = train.select(first.alias("class_idx")).groupBy("class_idx").agg(
        F.count(F.lit(1)).alias("_n"))
    spark = train.sparkSession
    classes = spark.createDataFrame([(c, i) for i, c in enumerate(vocabulary)],
                                    "icd9_code string, class_idx int")
    joined = per_class.join(F.broadcast(classes), "class_idx", "right")
    return joined.select("icd9_code", F.col("class_idx").cast("int"),
                         (F.lit(float(n_train)) / (F.lit(size) * F.col("_n"))).alias("weight"))
