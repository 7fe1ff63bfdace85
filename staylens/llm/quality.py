"""Line-first quality rules: clean each line, then judge what is left of the document.

Every line is held against rules for punctuation, navigation and boilerplate.
Failing lines are removed, and a document that loses too much of its text that
way is rejected.  Documents with too few words or too much repetition are
rejected first.  All rules are DataFrame expressions on one row, so there is
no shuffle and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8  # words; a power of two

# A line fails on punctuation with this many marks, if they also exceed this share of its words.
MARKS = SYMBOLS + "!?~^=_{}[]\\"
MIN_MARKS, MAX_MARK_SHARE = 4, 0.4
# A line is navigation when it has this many separators and few words between them.
SEPARATORS = "|»›•·"
MIN_SEPARATORS, MAX_WORDS_BETWEEN = 3, 3
# Phrases of notices and page furniture, which make a short line boilerplate.
BOILERPLATE = (
    r"(?i)\b(all rights reserved|terms of (use|service)|privacy policy|accept (all )?cookies|cookie policy"
    r"|licensed under|released under|is licensed|subscribe to our|sign up for|log in to|click here|read more)\b"
)
MAX_BOILERPLATE_CHARS = 200
# A document is rejected when its removed lines held more than this share of its word characters.
MAX_LOST_SHARE = 0.5


def _any_of(characters: str) -> str:
    """A pattern for any of these characters."""
    return "[" + "".join(f"\\x{{{ord(c):x}}}" for c in characters) + "]"


def _count(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _decorated(line: Column) -> Column:
    """Whether a line fails on punctuation or navigation."""
    marks, separators = _count(line, MARKS), _count(line, SEPARATORS)
    # Runs of white space are rare enough inside a line for single spaces to count its words.
    words = _count(F.trim(line), " ") + 1
    return ((marks >= MIN_MARKS) & (marks > words * MAX_MARK_SHARE)) | (
        (separators >= MIN_SEPARATORS) & (words <= separators * (MAX_WORDS_BETWEEN + 1)))


def _boilerplate(line: Column) -> Column:
    return (F.length(line) <= MAX_BOILERPLATE_CHARS) & line.rlike(BOILERPLATE)


def _repeated_words(windows: Column) -> Column:
    """Words covered by the windows that occur more than once; ``windows`` holds (hash, position), sorted."""
    same = lambda x, i: F.get(windows, i)["h"] == x["h"]
    twice = F.filter(windows, lambda x, i: F.coalesce(same(x, i - 1), F.lit(False)) | F.coalesce(same(x, i + 1), F.lit(False)))
    return F.sort_array(F.transform(twice, lambda x: x["i"]))


def _covered(starts: Column) -> Column:
    ahead = F.transform(starts, lambda s, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - s, F.lit(WINDOW))))
    return F.aggregate(ahead, F.lit(0).cast("long"), lambda total, n: total + n)


def assess(docs: DataFrame) -> DataFrame:
    """Add a struct column ``quality`` beside each input row, which is kept whole in the struct column ``doc``.

    ``quality`` holds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept and clean_text (the text without its failing lines).  Null
    texts count as empty and are rejected; repeated rows are judged alike; extra
    columns stay inside ``doc``, so their names can't clash.
    """
    text = F.coalesce("doc.text", F.lit(""))
    rows = docs.select(F.struct("*").alias("doc"))
    rows = rows.select("doc", F.array_remove(F.split(text, "[ \\t-\\r]+"), "").alias("words"))
    rows = rows.select(
        "doc", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("runs"),
    )
    carried = ["doc", "n_words", "word_chars"]
    length = 1
    while length < WINDOW:  # hashes of runs of words join into hashes of runs twice as long
        later = F.slice("runs", F.lit(length + 1), F.size("runs"))
        rows = rows.select(*carried, F.zip_with("runs", later, lambda x, y: F.xxhash64(x, y)).alias("runs"))
        length *= 2
    whole = F.greatest(F.col("n_words") - (WINDOW - 1), F.lit(0)).cast("int")
    rows = rows.select(*carried, F.slice("runs", F.lit(1), whole).alias("windows"))
    repeats = F.size("windows") > F.size(F.array_distinct("windows"))
    places = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    rows = rows.select(*carried, F.when(repeats, places).alias("w"))
    rows = rows.select(*carried, F.when(F.col("w").isNotNull(), _repeated_words(F.col("w"))).alias("at"))
    repeated = F.coalesce(F.when(F.col("at").isNotNull(), _covered(F.col("at"))), F.lit(0).cast("long"))

    # Most texts hold none of the marks that rules count, which one quick search tells.
    rows = rows.select(
        *carried, repeated.alias("n_repeat_words"), F.split(text, "\n").alias("lines"),
        text.rlike(_any_of(MARKS + SEPARATORS)).alias("marked"))
    rows = rows.select(
        *carried, "n_repeat_words", F.filter("lines", lambda x: F.btrim(x, F.lit(SPACE)) != "").alias("full"),
        F.when(F.col("marked"), _count(text, SYMBOLS)).otherwise(0).cast("long").alias("n_symbols"),
        F.size("lines").alias("n_lines"),
        F.filter("lines", lambda x: ~(F.col("marked") & _decorated(x)) & ~_boilerplate(x)).alias("good"),
    )
    whole_text = F.size("good") == F.col("n_lines")
    rows = rows.select(
        *carried, "n_repeat_words", "n_symbols",
        (F.size("full") - F.size(F.array_distinct("full"))).cast("long").alias("n_dup_lines"),
        F.when(~whole_text, F.array_join("good", "\n")).alias("cleaned"))
    clean = F.coalesce("cleaned", text)
    left = F.coalesce(F.length(F.translate("cleaned", SPACE, "")), F.col("word_chars"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    # A condition on a row number stops Spark from moving a filter on the verdict below these steps,
    # where it would compute all of them again for every word.
    kept = ~failed & (left >= F.col("word_chars") * (1 - MAX_LOST_SHARE)) & (F.monotonically_increasing_id() >= 0)
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return rows.select("doc", F.struct(*measures, failed.alias("base_failed"), kept.alias("kept"), clean.alias("clean_text")).alias("quality"))


def quality_report(docs: DataFrame) -> DataFrame:
    """doc_id and the measures and verdict of ``assess``, one row per input row."""
    return assess(docs).select("doc.doc_id", "quality.*").drop("clean_text")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their failing lines removed and the input's columns."""
    passed = assess(docs).where("quality.kept")
    return passed.select(*(
        F.col("quality.clean_text").alias("text") if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns))
