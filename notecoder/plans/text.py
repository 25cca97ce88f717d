"""Text jobs over discharge summaries: light cleaning, placeholder tags,
whitespace normalisation, sections with flags and counts, weighted text,
TF-IDF term weights and phrase signals.

All of them are map-only over the notes except TF-IDF, whose document
frequencies are a grouped count per term joined back on a salted key, so a
term present in every note does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notecoder.functions import text as tx
from notecoder.operators import cohort
from notecoder.operators.joins import salted_join, spread_for_cpu
from notecoder.sources import tables

SECTION_NAMES = list(tx.SECTIONS)

# ------------------------------------------------------------------ SQL

_SPACE = tx.UNICODE_SPACE


def _strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^[{_SPACE}]+|[{_SPACE}]+$', '', 'g')"


SOURCE_CTE = """src AS (SELECT row_id, coalesce(text, '') AS t
        FROM noteevents WHERE category = 'Discharge summary')"""



def _tag_sql(m: str) -> str:
    return (f"CASE WHEN regexp_full_match({m}, '\\[\\*\\*\\d{{4}}-\\d{{1,2}}-\\d{{1,2}}\\*\\*\\]') THEN '[DATE]' "
            + " ".join(f"WHEN contains(lower({m}), '{k}') THEN '{tag}'" for k, tag in tx.TAG_RULES)
            + " ELSE '[DEIDENTIFIED]' END")



TAGGED_CTE = f"""{SOURCE_CTE},
marked AS (SELECT row_id, t, regexp_extract_all(t, '{tx.MARKER}') AS found,
                  regexp_split_to_array(t, '{tx.MARKER}') AS pieces FROM src),
tagged AS (SELECT row_id, len(found) AS marker_count,
                  array_to_string(list_transform(range(len(found)), lambda i:
                      pieces[i + 1] || {_tag_sql('found[i + 1]')}), '')
                  || pieces[len(pieces)] AS tagged_text
           FROM marked)"""

CLEAN_CTE = f"""{TAGGED_CTE},
clean AS (SELECT row_id, regexp_replace(regexp_replace(regexp_replace(tagged_text,
              '[ \\t\\r]+', ' ', 'g'), ' ?\\n[ \\n]*', chr(10), 'g'), '^[ \\n]+|[ \\n]+$', '', 'g') AS c
          FROM tagged)"""


def _section_sql(name: str) -> str:
    opener = "|".join(tx.SECTIONS[name])
    stopper = "|".join(tx.ALL_HEADERS)
    pattern = f"(?ims)^[ \\t]*(?:{opener})[ \\t]*:(.*?)(?:^[ \\t]*(?:{stopper})[ \\t]*:|\\z)"
    return _strip_sql(f"regexp_extract(c, '{pattern}', 1)")


SECTIONS_CTE = f"""{CLEAN_CTE},
sections AS (SELECT row_id, c, {', '.join(f'{_section_sql(n)} AS section_{n}' for n in SECTION_NAMES)}
             FROM clean)"""

CLEAN_TEXT_SIMPLE_SQL = f"""
WITH {SOURCE_CTE}
SELECT row_id, {_strip_sql("replace(replace(t, chr(10), ' '), '  ', ' ')")} AS clean_text FROM src
"""

STANDARDIZE_PLACEHOLDERS_SQL = f"""
WITH {TAGGED_CTE}
SELECT row_id, tagged_text, marker_count::INTEGER AS marker_count FROM tagged
"""

NORMALIZE_WHITESPACE_SQL = f"""
WITH {CLEAN_CTE}
SELECT row_id, c AS summary_snippet_clean FROM clean
"""

EXTRACT_SECTIONS_SQL = f"""
WITH {SECTIONS_CTE}
SELECT row_id, {', '.join(f'section_{n}' for n in SECTION_NAMES)} FROM sections
"""

SECTION_METRICS_SQL = f"""
WITH {SECTIONS_CTE},
long AS ({' UNION ALL '.join(f"SELECT row_id, '{n}' AS section, section_{n} AS s FROM sections" for n in SECTION_NAMES)})
SELECT row_id, section, (length(s) > 0)::INTEGER AS has_section, length(s)::INTEGER AS length,
       len(regexp_extract_all(s, '\\S+'))::INTEGER AS words
FROM long
"""

WEIGHTED_CLINICAL_TEXT_SQL = f"""
WITH {SECTIONS_CTE},
joined AS (SELECT row_id, c, concat_ws(' ', {', '.join(f"nullif(section_{n}, '')" for n in tx.WEIGHTED_ORDER)}) AS w
           FROM sections)
SELECT row_id, CASE WHEN w = '' THEN c ELSE w END AS clinical_weighted_text FROM joined
"""

TFIDF_FEATURES_SQL = f"""
WITH {CLEAN_CTE},
n_docs AS (SELECT count(*) AS n FROM clean),
tokens AS (SELECT row_id, unnest(regexp_extract_all(lower(c), '[a-z0-9]+')) AS term FROM clean),
tf AS (SELECT row_id, term, count(*)::BIGINT AS tf FROM tokens GROUP BY row_id, term),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term)
SELECT tf.row_id, tf.term, tf.tf, ln((n_docs.n + 1.0) / (df.df + 1.0)) AS idf,
       tf.tf * ln((n_docs.n + 1.0) / (df.df + 1.0)) AS weight
FROM tf JOIN df USING (term) CROSS JOIN n_docs
"""

PHRASE_FEATURES_SQL = f"""
WITH {CLEAN_CTE},
w AS (SELECT row_id, regexp_extract_all(lower(c), '\\S+') AS words FROM clean),
sizes AS (SELECT unnest([3, 4, 5]) AS n),
starts AS (SELECT row_id, words, n, unnest(range(1, len(words) - n + 2)) AS i FROM w CROSS JOIN sizes)
SELECT DISTINCT row_id, n::INTEGER AS n, array_to_string(words[i:i + n - 1], ' ') AS phrase FROM starts
"""


# ------------------------------------------------------------------ operators

def discharge_text(notes: DataFrame) -> DataFrame:
    """Discharge summaries as ``row_id, text``; null text counts as empty."""
    selected = cohort.filter_category(notes).select("row_id", "text")
    return spread_for_cpu(selected, "row_id").select("row_id", tx.or_empty("text").alias("text"))


def with_clean_text(notes: DataFrame) -> DataFrame:
    """Add ``summary_snippet_clean``: retagged markers and normalised spacing."""
    return notes.withColumn("summary_snippet_clean", tx.clean_summary("text"))


def with_sections(df: DataFrame, column: str = "summary_snippet_clean") -> DataFrame:
    """Add one ``section_X`` column per section of the cleaned text."""
    cut = df.withColumn("_cut", tx.cut_at_headers(column))
    return cut.withColumns({f"section_{n}": tx.section(F.col("_cut"), n) for n in SECTION_NAMES}).drop("_cut")


def with_section_flags(df: DataFrame) -> DataFrame:
    """Add ``has_X``, ``section_X_length`` and ``section_X_words`` per section."""
    cols = {}
    for n in SECTION_NAMES:
        s = F.col(f"section_{n}")
        cols[f"has_{n}"] = (F.length(s) > 0).cast("int")
        cols[f"section_{n}_length"] = F.length(s).cast("int")
        cols[f"section_{n}_words"] = tx.word_count(s)
    return df.withColumns(cols)


def with_weighted_text(df: DataFrame, column: str = "summary_snippet_clean") -> DataFrame:
    sections = {n: F.col(f"section_{n}") for n in SECTION_NAMES}
    return df.withColumn("clinical_weighted_text", tx.weighted_text(sections, column))


def section_metrics(df: DataFrame) -> DataFrame:
    """Long form: one row per note and section with flag, length and words."""
    entries = F.array(*[F.struct(F.lit(n).alias("section"), F.col(f"section_{n}").alias("s"))
                        for n in SECTION_NAMES])
    long = df.select("row_id", F.explode(entries).alias("e"))
    s = F.col("e.s")
    return long.select("row_id", F.col("e.section").alias("section"),
                       (F.length(s) > 0).cast("int").alias("has_section"),
                       F.length(s).cast("int").alias("length"), tx.word_count(s).alias("words"))


def tfidf(df: DataFrame, column: str = "summary_snippet_clean", key: str = "row_id",
          salt_buckets: int = 16) -> DataFrame:
    """Term frequency, ``idf = ln((N + 1) / (df + 1))`` and their product per
    document and term.  N is the number of documents, df a term's number of
    documents containing it."""
    n_docs = df.count()
    tf = (df.select(key, F.explode(tx.terms(column)).alias("term"))
          .groupBy(key, "term").agg(F.count(F.lit(1)).alias("tf")))
    doc_freq = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    idf = doc_freq.select("term", F.log((F.lit(n_docs) + 1.0) / (F.col("df") + 1.0)).alias("idf"))
    joined = salted_join(tf, idf, "term", salt_buckets)
    return joined.select(key, "term", "tf", "idf", (F.col("tf") * F.col("idf")).alias("weight"))


def phrases(df: DataFrame, column: str = "summary_snippet_clean", key: str = "row_id",
            sizes=(3, 4, 5)) -> DataFrame:
    """Distinct word n-grams per document, deduplicated inside each row so no
    shuffle is needed."""
    tokens = F.col("_words")
    grams = F.array(*[F.struct(F.lit(n).alias("n"), F.array_distinct(tx.ngrams(tokens, n)).alias("p"))
                      for n in sizes])
    per_size = df.select(key, tx.words(column).alias("_words")).select(key, F.explode(grams).alias("g"))
    return per_size.select(key, F.col("g.n").cast("int").alias("n"),
                           F.explode("g.p").alias("phrase"))


def featured_text(notes: DataFrame) -> DataFrame:
    """Discharge summaries with clean text, sections, flags, counts and weighted text."""
    return with_weighted_text(with_section_flags(with_sections(with_clean_text(discharge_text(notes)))))


# ------------------------------------------------------------------ jobs

def _notes(spark: SparkSession, source_dir: str) -> DataFrame:
    return discharge_text(tables.notes(spark, source_dir))


def clean_text_simple_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _notes(spark, source_dir).select("row_id", tx.clean_text_simple("text").alias("clean_text"))


def standardize_placeholders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _notes(spark, source_dir).select(
        "row_id", tx.standardize_placeholders("text").alias("tagged_text"),
        F.size(tx.markers("text")).cast("int").alias("marker_count"))


def normalize_whitespace_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return with_clean_text(_notes(spark, source_dir)).select("row_id", "summary_snippet_clean")


def extract_sections_job(spark: SparkSession, source_dir: str) -> DataFrame:
    df = with_sections(with_clean_text(_notes(spark, source_dir)))
    return df.select("row_id", *[f"section_{n}" for n in SECTION_NAMES])


def section_metrics_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return section_metrics(with_sections(with_clean_text(_notes(spark, source_dir))))


def weighted_clinical_text_job(spark: SparkSession, source_dir: str) -> DataFrame:
    df = with_weighted_text(with_sections(with_clean_text(_notes(spark, source_dir))))
    return df.select("row_id", "clinical_weighted_text")


def tfidf_features_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return tfidf(with_clean_text(_notes(spark, source_dir)))


def phrase_features_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return phrases(with_clean_text(_notes(spark, source_dir)))
