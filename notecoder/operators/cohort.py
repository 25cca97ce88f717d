"""Cohort operators: pick discharge summaries, find the top codes, pair notes
with their admissions' codes and collapse them into labelled rows.

Scale notes.  Code counting is a partial-then-final aggregate.  The top-code
set and the dictionary rows of those codes are bounded by ``k`` and are the
only broadcasts.  Notes and code lists meet in one join on the admission key;
equal snippets are grouped before that join so note text crosses the network
once, and each admission's code list is built once however many notes share
it.  The long-stay patient spreads over many admission keys, so no single
task owns its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from notecoder.functions.keys import sample_id as sample_id_col

DISCHARGE_SUMMARY = "Discharge summary"
TOP_K = 20
SNIPPET_CHARS = 5000
ADMISSION = ["subject_id", "hadm_id"]
GROUP = ["subject_id", "hadm_id", "summary_snippet"]
# Strings that stand in for a missing partner when code and title lists are paired.
MISSING_CODE = "No corresponding ICD9"
MISSING_TITLE = "No corresponding diagnosis"


# ---------------------------------------------------------------- filters

def filter_category(notes: DataFrame, category: str = DISCHARGE_SUMMARY) -> DataFrame:
    """Notes whose category equals ``category`` exactly (case and spaces count)."""
    return notes.where(F.col("category") == F.lit(category))


def drop_error_notes(notes: DataFrame) -> DataFrame:
    """Keep notes whose ``iserror`` is null; a flag of 0 is dropped like 1."""
    return notes.where(F.col("iserror").isNull())


def snippet(notes: DataFrame, max_chars: int | None = SNIPPET_CHARS,
            column: str = "text", out: str = "summary_snippet") -> DataFrame:
    """Add the first ``max_chars`` code points of ``column``; ``None`` keeps all."""
    value = F.col(column) if max_chars is None else F.substring(F.col(column), 1, max_chars)
    return notes.withColumn(out, value)


# ---------------------------------------------------------------- code counts

def code_frequency(diagnoses: DataFrame) -> DataFrame:
    """Rows per code over all assignments; null is a group of its own."""
    return diagnoses.groupBy("icd9_code").agg(F.count(F.lit(1)).alias("n"))


def top_codes(diagnoses: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` commonest non-null codes with ``rank`` from 1, ties by code.

    The sort is a top-k (``TakeOrderedAndProject``) over one row per code, and
    the rank window runs on those ``k`` rows only.
    """
    top = (code_frequency(diagnoses.where(F.col("icd9_code").isNotNull()))
           .orderBy(F.desc("n"), F.asc("icd9_code")).limit(k))
    order = Window.orderBy(F.desc("n"), F.asc("icd9_code"))
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "icd9_code", "n")


def top_code_list(diagnoses: DataFrame, k: int = TOP_K) -> list[str]:
    """The top codes in rank order, as a list of at most ``k`` strings."""
    return [r.icd9_code for r in top_codes(diagnoses, k).orderBy("rank").collect()]


def ranked_code_report(diagnoses: DataFrame, dictionary: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top codes with rank, count and titles; a code without a title keeps nulls."""
    top = top_codes(diagnoses, k)
    titles = dictionary.select("icd9_code", "short_title", "long_title")
    return (titles.join(F.broadcast(top), "icd9_code", "right")
            .select("rank", "icd9_code", "n", "short_title", "long_title"))


# ---------------------------------------------------------------- joins

def join_diagnoses(notes: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Many-to-many inner equi-join on patient and admission; null keys drop out."""
    return notes.join(diagnoses, ADMISSION)


def note_diagnosis_pairs(notes: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Every discharge summary beside every diagnosis row of its admission."""
    left = filter_category(notes).select(F.col("row_id").alias("note_row_id"), *ADMISSION)
    right = diagnoses.select(F.col("row_id").alias("diagnosis_row_id"), *ADMISSION,
                             "seq_num", "icd9_code")
    return join_diagnoses(left, right).select(
        "note_row_id", "diagnosis_row_id", "subject_id", "hadm_id", "seq_num", "icd9_code")


def restrict_to_codes(diagnoses: DataFrame, codes: DataFrame) -> DataFrame:
    """Diagnosis rows whose code is in ``codes`` (a small, bounded code table)."""
    return diagnoses.join(F.broadcast(codes.select("icd9_code")), "icd9_code", "left_semi")


def attach_titles(df: DataFrame, dictionary: DataFrame, broadcast: bool = False) -> DataFrame:
    """Inner join on the exact code; rows whose code has no dictionary row drop."""
    titles = dictionary.select("icd9_code", "long_title")
    if broadcast:
        titles = F.broadcast(titles)
    return df.join(titles, "icd9_code")


def describe_codes(codes: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Left join of a small code table to its titles; unknown codes keep null."""
    titles = dictionary.select("icd9_code", "short_title", "long_title")
    return titles.join(F.broadcast(codes), "icd9_code", "right")


# ---------------------------------------------------------------- labelled rows

def admission_code_lists(diagnoses: DataFrame, dictionary: DataFrame,
                         codes: DataFrame | None = None) -> DataFrame:
    """One row per admission with its titled ``(seq_num, icd9_code, long_title)``
    entries, sorted by seq_num (nulls first) then code.

    With ``codes`` the diagnoses and the dictionary are first cut to those
    codes, so the dictionary side is bounded by the code table and broadcast.
    """
    if codes is not None:
        diagnoses = restrict_to_codes(diagnoses, codes)
        dictionary = restrict_to_codes(dictionary, codes)
    titled = attach_titles(diagnoses.select(*ADMISSION, "seq_num", "icd9_code"),
                           dictionary, broadcast=codes is not None)
    return titled.groupBy(*ADMISSION).agg(F.array_sort(F.collect_list(
        F.struct("seq_num", "icd9_code", "long_title"))).alias("entries"))


def snippet_groups(notes: DataFrame, max_chars: int | None = SNIPPET_CHARS) -> DataFrame:
    """Equal snippets of one admission grouped, with ``n_copies`` notes each.

    Rows are dealt out by admission, so the join with the admission's codes needs no
    second shuffle of the text.
    """
    snipped = snippet(notes.select(*ADMISSION, "text"), max_chars).drop("text").repartition(*ADMISSION)
    return snipped.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("n_copies"))


def label_rows(groups: DataFrame, code_lists: DataFrame, group_cols=GROUP) -> DataFrame:
    """Join snippet groups to their admission's code list and render the lists.

    Every note of a group pairs with every entry, so the sorted entry list is
    repeated ``n_copies`` times element by element, which keeps the
    ``(seq_num, code)`` order of the fully paired rows.
    """
    joined = groups.join(code_lists, ADMISSION)
    entries = F.flatten(F.transform(F.col("entries"),
                                    lambda e: F.array_repeat(e, F.col("n_copies").cast("int"))))
    return (joined
            .withColumn("_all", entries)
            .select(*group_cols,
                    F.array_join(F.transform("_all", lambda e: e["icd9_code"]), ", ").alias("icd9_codes"),
                    F.array_join(F.transform("_all", lambda e: e["long_title"]), "; ").alias("diagnoses"),
                    (F.size("entries") * F.col("n_copies")).cast("long").alias("code_count")))


def collapse_labels(notes: DataFrame, diagnoses: DataFrame, dictionary: DataFrame,
                    codes: DataFrame | None = None,
                    max_chars: int | None = SNIPPET_CHARS) -> DataFrame:
    """One row per patient, admission and snippet with delimited code and title
    lists and ``code_count``; every note-diagnosis pair counts."""
    groups = snippet_groups(filter_category(notes), max_chars)
    return label_rows(groups, admission_code_lists(diagnoses, dictionary, codes))


def build_labelled(notes: DataFrame, diagnoses: DataFrame, dictionary: DataFrame,
                   k: int = TOP_K, max_chars: int | None = SNIPPET_CHARS,
                   cap: int | None = None, drop_errors: bool = False,
                   dedupe: bool = False) -> DataFrame:
    """The labelled dataset: discharge summaries with their admissions' top-k
    codes and titles, one row per patient, admission and snippet.

    ``drop_errors`` removes notes whose ``iserror`` is set before pairing;
    ``dedupe`` counts each diagnosis row once per group however many notes
    share the snippet; ``cap`` keeps the first rows by the order key.
    """
    top = top_codes(diagnoses, k).select("icd9_code")
    selected = filter_category(notes)
    if drop_errors:
        selected = drop_error_notes(selected)
    groups = snippet_groups(selected, max_chars)
    if dedupe:
        groups = groups.withColumn("n_copies", F.lit(1).cast("long"))
    rows = label_rows(groups, admission_code_lists(diagnoses, dictionary, top))
    rows = rows.withColumn("sample_id", sample_id_col())
    if cap is not None:
        rows = cap_rows(rows, cap)
    return rows


def build_labelled_all_codes(notes: DataFrame, diagnoses: DataFrame, dictionary: DataFrame,
                             max_chars: int = 4000) -> DataFrame:
    """Every titled code, grouped on the full note text, cut to ``max_chars`` after.

    Groups are keyed by the md5 of the full text, so only the cut text is
    shuffled; two groups may then share a snippet and rows may repeat.
    """
    selected = filter_category(notes).select(
        *ADMISSION, F.md5(F.col("text")).alias("_text_key"),
        F.substring("text", 1, max_chars).alias("summary_snippet")).repartition(*ADMISSION)
    groups = selected.groupBy(*ADMISSION, "_text_key").agg(
        F.first("summary_snippet").alias("summary_snippet"),
        F.count(F.lit(1)).alias("n_copies"))
    rows = label_rows(groups, admission_code_lists(diagnoses, dictionary),
                      group_cols=[*ADMISSION, "summary_snippet"])
    return rows.drop("code_count")


def code_cooccurrence(diagnoses: DataFrame) -> DataFrame:
    """Pairs of codes that admissions have together, against what chance would give.

    ``lift`` is 1 for codes that meet as often as independent ones. Pairs are made
    within one admission, whose different codes are few, and counted where they arise.
    """
    coded = diagnoses.where("hadm_id is not null and icd9_code is not null").groupBy("hadm_id").agg(
        F.array_sort(F.collect_set("icd9_code")).alias("codes"))
    admissions = F.broadcast(coded.agg(F.count(F.lit(1)).alias("n")))
    single = coded.select(F.explode("codes").alias("code")).groupBy("code").count()
    pairs = coded.select("codes", F.posexplode("codes").alias("at", "code_a")).select(
        "code_a", F.explode(F.slice("codes", F.col("at") + 2, F.size("codes"))).alias("code_b")
    ).groupBy("code_a", "code_b").agg(F.count(F.lit(1)).alias("admissions_both"))
    for side in ("a", "b"):
        pairs = pairs.join(single.select(F.col("code").alias(f"code_{side}"),
                                         F.col("count").alias(f"admissions_{side}")), f"code_{side}")
    return pairs.join(admissions).select(
        "code_a", "code_b", "admissions_a", "admissions_b", "admissions_both",
        (F.col("admissions_both") * F.col("n") / (F.col("admissions_a") * F.col("admissions_b"))).alias("lift"))


def diagnosis_count(diagnoses: DataFrame) -> DataFrame:
    """Non-null codes per admission, repeats included; may be 0."""
    return diagnoses.groupBy(*ADMISSION).agg(F.count("icd9_code").alias("diagnosis_count"))


# ---------------------------------------------------------------- order and limits

ORDER_KEY = ["subject_id", "hadm_id", "sample_id"]


def cap_rows(df: DataFrame, n: int = 50000) -> DataFrame:
    """The first ``n`` rows by the order key, as a top-k without a global sort."""
    return df.orderBy(*ORDER_KEY).limit(n)


def holdout_tail(df: DataFrame, n: int = 20) -> DataFrame:
    """Mark the last ``n`` rows by the order key ``holdout`` and the rest ``main``."""
    tail = (df.select(*ORDER_KEY)
            .orderBy(*[F.desc(c) for c in ORDER_KEY]).limit(n)
            .withColumn("part", F.lit("holdout")))
    return (df.join(F.broadcast(tail), ORDER_KEY, "left")
            .withColumn("part", F.coalesce(F.col("part"), F.lit("main")))
            .select(*df.columns, "part"))


def preview(df: DataFrame, order_by: list[str], n: int = 5, offset: int = 0) -> DataFrame:
    """Rows ``offset`` to ``offset + n`` in a stable order."""
    return df.orderBy(*order_by).offset(offset).limit(n)


def pair_codes_with_titles(labelled: DataFrame) -> DataFrame:
    """Code and title lists unpacked into pairs by position, shorter side padded."""
    codes = F.split(F.col("icd9_codes"), ", ")
    titles = F.split(F.col("diagnoses"), "; ")
    zipped = labelled.select("sample_id", F.posexplode(F.arrays_zip(
        codes.alias("code"), titles.alias("title"))).alias("pos", "pair"))
    return zipped.select(
        "sample_id", F.col("pos").cast("int").alias("pos"),
        F.coalesce(F.col("pair.code"), F.lit(MISSING_CODE)).alias("icd9_code"),
        F.coalesce(F.col("pair.title"), F.lit(MISSING_TITLE)).alias("title"))


def top_code_flags(notes: DataFrame, diagnoses: DataFrame, codes: list[str]) -> DataFrame:
    """One 0/1 flag per discharge summary and code of ``codes`` (whole-code match)."""
    code_table = diagnoses.sparkSession.createDataFrame([(c,) for c in codes], "icd9_code string")
    present = (restrict_to_codes(diagnoses, code_table)
               .groupBy(*ADMISSION).agg(F.collect_set("icd9_code").alias("_codes")))
    code_array = F.array(*[F.lit(c) for c in codes])
    flagged = filter_category(notes).select("row_id", *ADMISSION).join(present, ADMISSION, "left")
    return flagged.select("row_id", F.explode(F.transform(code_array, lambda c: F.struct(
        c.alias("icd9_code"),
        F.coalesce(F.array_contains("_codes", c), F.lit(False)).cast("int").alias("flag")))).alias("f")
    ).select("row_id", "f.icd9_code", "f.flag")
