"""Column expressions for note text: cleaning, placeholder tags and sections.

All rules run inside the JVM as regular expressions and higher-order array
functions, so they stay in whole-stage code generation and need no Python
worker.  Apply them in this order: placeholders, whitespace, sections, then
flags, counts and weighted text.  The light ``clean_text_simple`` erases the
line breaks that sections need, so it is never applied before them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() removes: ASCII controls, the file/group/record
# /unit separators and Unicode space separators.
UNICODE_SPACE = ("\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f \\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}"
                 "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}")
_SPACES = "".join(c for c in map(chr, range(0x3001)) if c.isspace())

# A de-identification marker: '[**', anything but ']', then '**]'.
MARKER = r"\[\*\*[^\]]*\*\*\]"
DATE_MARKER = r"^\[\*\*\d{4}-\d{1,2}-\d{1,2}\*\*\]$"
# Typed tags, tried in this order; the first whose keyword the marker contains wins.
TAG_RULES = [("hospital", "[HOSPITAL]"), ("name", "[NAME]"), ("phone", "[PHONE]"),
             ("state", "[STATE]")]
DATE_TAG = "[DATE]"
OTHER_TAG = "[DEIDENTIFIED]"

# The eight sections, each with the header spellings that open it.
SECTIONS = {
    "CHIEF_COMPLAINT": ["Chief Complaint"],
    "HISTORY_OF_PRESENT_ILLNESS": ["History of Present Illness"],
    "HOSPITAL_COURSE": ["Hospital Course", "Brief Hospital Course"],
    "PAST_MEDICAL_HISTORY": ["Past Medical History"],
    "DISCHARGE_DIAGNOSIS": ["Discharge Diagnosis", "Discharge Diagnoses"],
    "ASSESSMENT": ["Assessment"],
    "ASSESSMENT_AND_PLAN": ["Assessment and Plan"],
    "IMPRESSION": ["Impression"],
}
# Other headers that end a section.
OTHER_HEADERS = [
    "Admission Date", "Date of Birth", "Service", "Allergies", "Attending",
    "Major Surgical or Invasive Procedure", "Review of Systems", "Social History",
    "Family History", "Physical Exam", "Pertinent Results", "Medications on Admission",
    "Discharge Medications", "Discharge Disposition", "Facility", "Discharge Condition",
    "Discharge Instructions", "Followup Instructions",
]
# Order in which sections are joined into the diagnosis-focused text.
WEIGHTED_ORDER = ["DISCHARGE_DIAGNOSIS", "CHIEF_COMPLAINT", "ASSESSMENT", "ASSESSMENT_AND_PLAN",
                  "IMPRESSION", "HISTORY_OF_PRESENT_ILLNESS", "HOSPITAL_COURSE",
                  "PAST_MEDICAL_HISTORY"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def or_empty(text) -> Column:
    """Null text as the empty string."""
    return F.coalesce(_col(text), F.lit(""))


def strip_unicode(text) -> Column:
    """Remove leading and trailing white space as Python's ``str.strip`` does."""
    return F.btrim(_col(text), F.lit(_SPACES))


def clean_text_simple(text) -> Column:
    """Newlines to spaces, one left-to-right pass of double spaces to one, strip.

    Three or four spaces therefore leave two; carriage returns and tabs stay.
    """
    one_pass = F.replace(F.replace(or_empty(text), F.lit("\n"), F.lit(" ")), F.lit("  "), F.lit(" "))
    return strip_unicode(one_pass)


def marker_tag(marker: Column) -> Column:
    """The typed tag for one whole marker string."""
    lowered = F.lower(marker)
    rule = F.when(marker.rlike(DATE_MARKER), F.lit(DATE_TAG))
    for keyword, tag in TAG_RULES:
        rule = rule.when(lowered.contains(keyword), F.lit(tag))
    return rule.otherwise(F.lit(OTHER_TAG))


def markers(text) -> Column:
    """The markers of a text, left to right."""
    return F.regexp_extract_all(or_empty(text), F.lit(MARKER), 0)


def standardize_placeholders(text) -> Column:
    """Replace every marker with its typed tag; other text is unchanged.

    The text is split around the markers and re-joined with each marker's
    tag, so all markers are classified in one pass.
    """
    body = or_empty(text)
    # Zip first so the lambda reads struct fields, not the split expression
    # (an outer expression inside a lambda is re-evaluated per element).
    # The last piece has no marker after it.
    pairs = F.arrays_zip(markers(body).alias("m"), F.split(body, MARKER, -1).alias("p"))
    return F.array_join(F.transform(pairs, lambda e: F.when(e["m"].isNull(), e["p"]).otherwise(
        F.concat(e["p"], marker_tag(e["m"])))), "")


def normalize_whitespace(text) -> Column:
    """Runs of spaces, tabs and carriage returns to one space; line breaks with
    surrounding blanks to one newline; spaces and newlines stripped at the ends."""
    spaced = F.regexp_replace(or_empty(text), "[ \\t\\r]+", " ")
    lines = F.regexp_replace(spaced, " ?\\n[ \\n]*", "\n")
    return F.btrim(lines, F.lit(" \n"))


def clean_summary(text) -> Column:
    """Placeholders retagged, then whitespace normalised: ``summary_snippet_clean``."""
    return normalize_whitespace(standardize_placeholders(text))


def _alternation(headers: list[str]) -> str:
    return "|".join(headers)


ALL_HEADERS = [h for names in SECTIONS.values() for h in names] + OTHER_HEADERS


# Any header at the start of a line, up to its colon.
HEADER = f"(?dim)^[ \\t]*({_alternation(ALL_HEADERS)})[ \\t]*:"


def cut_at_headers(clean_text) -> Column:
    """The headers of a text, in lower case, and its pieces: one before the first header
    and one after each."""
    body = or_empty(clean_text)
    return F.struct(F.transform(F.regexp_extract_all(body, F.lit(HEADER), 1), F.lower).alias("headers"),
                    F.split(body, HEADER, -1).alias("pieces"))


def section(cut: Column, name: str) -> Column:
    """The stripped text after the first header of section ``name``, or ``''``.

    ``cut`` should be a column of ``cut_at_headers``, so that a text is searched once for all sections.
    """
    spellings = [F.nullif(F.array_position(cut["headers"], h.lower()), F.lit(0)) for h in SECTIONS[name]]
    first = F.least(*spellings) if len(spellings) > 1 else spellings[0]
    return strip_unicode(F.coalesce(F.get(cut["pieces"], first.cast("int")), F.lit("")))


def word_count(text) -> Column:
    """Number of maximal runs of non-white-space characters."""
    return F.size(F.regexp_extract_all(or_empty(text), F.lit("\\S+"), 0)).cast("int")


def weighted_text(sections: dict[str, Column], clean_text) -> Column:
    """Non-empty sections joined by one space in diagnostic order, else the text."""
    parts = [F.nullif(sections[name], F.lit("")) for name in WEIGHTED_ORDER]
    joined = F.concat_ws(" ", *parts)
    return F.when(joined == "", or_empty(clean_text)).otherwise(joined)


def terms(text) -> Column:
    """Lower-cased maximal runs of ``[a-z0-9]``."""
    return F.regexp_extract_all(F.lower(or_empty(text)), F.lit("[a-z0-9]+"), 0)


def words(text) -> Column:
    """Lower-cased maximal runs of non-white-space characters."""
    return F.regexp_extract_all(F.lower(or_empty(text)), F.lit("\\S+"), 0)


def ngrams(tokens: Column, n: int) -> Column:
    """The ``n``-token phrases of a token array, joined by one space.

    ``tokens`` should be a column reference: it is read inside a lambda.
    """
    count = F.size(tokens) - F.lit(n - 1)
    starts = F.when(count > 0, F.sequence(F.lit(1), count)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.array_join(F.slice(tokens, i, n), " "))
