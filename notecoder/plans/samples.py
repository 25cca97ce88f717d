"""Jobs over labelled samples: sampling, splits, the label vocabulary, label
encodings and class weights.

Samples are the rows of the labelled dataset; a sample's labels are the
distinct codes of its ``icd9_codes``.  The key columns of the samples are
checkpointed once per job, so the several actions of a split (a count, the
prefix counts, the boundary ranking) do not recompute the labelled plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notecoder.operators import labels as lb
from notecoder.operators import splits
from notecoder.plans.labelled import LABELLED_CTE, labelled_dataset
from notecoder.session import checkpoint_root
from notecoder.sources import tables

# ------------------------------------------------------------------ SQL

SAMPLES_CTE = f"""{LABELLED_CTE},
samples AS (SELECT sample_id, subject_id, hadm_id,
                   list_sort(list_distinct(list_filter(string_split(icd9_codes, ', '), lambda x: x <> '')))
                     AS labels
            FROM labelled),
split AS (SELECT *, CASE WHEN row_number() OVER (ORDER BY md5('42:' || sample_id), sample_id)
                              <= (count(*) OVER () + 9) // 10
                         THEN 'validation' ELSE 'train' END AS split
          FROM samples),
train AS (SELECT * FROM split WHERE split = 'train'),
vocab AS (SELECT code AS icd9_code, count(*) AS n_samples
          FROM (SELECT unnest(labels) AS code FROM samples) GROUP BY code),
lex AS (SELECT icd9_code, (row_number() OVER (ORDER BY icd9_code) - 1)::INTEGER AS class_idx FROM vocab),
pos AS (SELECT code AS icd9_code, count(*) AS pos
        FROM (SELECT unnest(labels) AS code FROM train) GROUP BY code),
counts AS (SELECT v.icd9_code, coalesce(p.pos, 0)::BIGINT AS pos,
                  ((SELECT count(*) FROM train) - coalesce(p.pos, 0))::BIGINT AS neg
           FROM vocab v LEFT JOIN pos p USING (icd9_code))"""

SAMPLE_ROWS_SQL = f"""
WITH {SAMPLES_CTE}
SELECT sample_id, subject_id, hadm_id FROM samples
ORDER BY md5('42:' || sample_id), sample_id LIMIT 3000
"""

TRAIN_VALIDATION_SPLIT_SQL = f"""
WITH {SAMPLES_CTE}
SELECT sample_id, split FROM split
"""

PATIENT_SPLIT_SQL = f"""
WITH {SAMPLES_CTE}
SELECT sample_id, subject_id,
       CASE WHEN ('0x' || substr(md5('42:' || subject_id::VARCHAR), 1, 8))::BIGINT < 429496729.6
            THEN 'validation' ELSE 'train' END AS split
FROM samples
"""

LABEL_VOCABULARY_SQL = f"""
WITH {SAMPLES_CTE},
ranked AS (SELECT icd9_code, (row_number() OVER (ORDER BY icd9_code) - 1)::INTEGER AS lexical_idx,
                  (row_number() OVER (ORDER BY n_samples DESC, icd9_code) - 1)::INTEGER AS frequency_idx,
                  n_samples::BIGINT AS n_samples
           FROM vocab)
SELECT r.icd9_code, r.lexical_idx, r.frequency_idx, r.n_samples, d.long_title
FROM ranked r LEFT JOIN d_icd_diagnoses d USING (icd9_code)
"""

LABEL_COUNTS_SQL = f"""
WITH {SAMPLES_CTE}
SELECT icd9_code, pos, neg FROM counts
"""

IMBALANCE_WEIGHTS_SQL = f"""
WITH {SAMPLES_CTE}
SELECT icd9_code, neg / (pos + 1e-6) AS weight FROM counts
"""

BALANCED_CLASS_WEIGHTS_SQL = f"""
WITH {SAMPLES_CTE},
cls AS (SELECT coalesce(l.class_idx, 0) AS class_idx, count(*) AS n
        FROM train t LEFT JOIN lex l ON l.icd9_code = t.labels[1] GROUP BY 1)
SELECT lex.icd9_code, lex.class_idx,
       (SELECT count(*) FROM train)::DOUBLE / ((SELECT count(*) FROM lex) * cls.n) AS weight
FROM lex LEFT JOIN cls USING (class_idx)
"""

MULTI_HOT_LABELS_SQL = f"""
WITH {SAMPLES_CTE},
v AS (SELECT list(icd9_code ORDER BY icd9_code) AS codes FROM vocab)
SELECT sample_id, labels, list_transform(v.codes, lambda c: list_contains(labels, c)::INTEGER) AS y
FROM samples CROSS JOIN v
"""

FLAGS_TO_DESCRIPTIONS_SQL = f"""
WITH {SAMPLES_CTE},
v AS (SELECT list({{'c': icd9_code, 't': d.long_title}} ORDER BY icd9_code) AS entries
      FROM vocab LEFT JOIN d_icd_diagnoses d USING (icd9_code))
SELECT sample_id,
       list_transform(list_filter(v.entries, lambda e: list_contains(labels, e.c)), lambda e: e.t)
         AS text_labels
FROM samples CROSS JOIN v
"""


# ------------------------------------------------------------------ jobs

def sample_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key columns and codes of the labelled samples, checkpointed once."""
    checkpoint_root(spark)
    keys = labelled_dataset(spark, source_dir).select("sample_id", "subject_id", "hadm_id", "icd9_codes")
    return keys.checkpoint()


def split_samples(spark: SparkSession, source_dir: str) -> DataFrame:
    """Samples with their labels and the repeatable ``split`` column."""
    return splits.smallest_hash_split(lb.with_labels(sample_keys(spark, source_dir)))


def vocabulary(spark: SparkSession, source_dir: str, samples: DataFrame | None = None) -> DataFrame:
    samples = samples if samples is not None else sample_keys(spark, source_dir)
    return lb.label_vocabulary(samples, tables.dictionary(spark, source_dir))


def sample_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    keys = labelled_dataset(spark, source_dir).select("sample_id", "subject_id", "hadm_id")
    return splits.sample_rows(keys, 3000)


def train_validation_split_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return split_samples(spark, source_dir).select("sample_id", "split")


def patient_split_job(spark: SparkSession, source_dir: str) -> DataFrame:
    keys = labelled_dataset(spark, source_dir).select("sample_id", "subject_id")
    return splits.threshold_split(keys, 0.1, 42, key="subject_id").select("sample_id", "subject_id", "split")


def label_vocabulary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return vocabulary(spark, source_dir)


def _train_and_vocab(spark: SparkSession, source_dir: str):
    samples = split_samples(spark, source_dir)
    vocab = vocabulary(spark, source_dir, samples).checkpoint()
    return samples.where(F.col("split") == splits.TRAIN), vocab


def label_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    train, vocab = _train_and_vocab(spark, source_dir)
    return lb.label_counts(train, vocab)


def imbalance_weights_job(spark: SparkSession, source_dir: str) -> DataFrame:
    train, vocab = _train_and_vocab(spark, source_dir)
    return lb.imbalance_weights(lb.label_counts(train, vocab))


def balanced_class_weights_job(spark: SparkSession, source_dir: str) -> DataFrame:
    train, vocab = _train_and_vocab(spark, source_dir)
    return lb.balanced_class_weights(train, lb.vocabulary_list(vocab))


def multi_hot_labels_job(spark: SparkSession, source_dir: str) -> DataFrame:
    samples = lb.with_labels(sample_keys(spark, source_dir))
    codes = lb.vocabulary_list(vocabulary(spark, source_dir, samples))
    return samples.select("sample_id", "labels", lb.multi_hot("labels", codes).alias("y"))


def flags_to_descriptions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    samples = lb.with_labels(sample_keys(spark, source_dir))
    vocab = vocabulary(spark, source_dir, samples)
    codes, titles = lb.vocabulary_list(vocab), lb.vocabulary_titles(vocab)
    return samples.select("sample_id", lb.descriptions(F.col("labels"), codes, titles).alias("text_labels"))
