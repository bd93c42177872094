"""Quality rules: counts over a text's words and lines, and how far it is from its language.

The first rules reject texts that are short or repeat themselves.  The others
compare two histograms of a text, one of character classes and one of common
words, to those of its language, by Jensen-Shannon distance.  A language's
reference is the average over its documents that pass the first rules, so it is
measured on the corpus itself.  Everything is a column expression.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.text import stored
from ledgerline.sources.tables import table_path

#: Common words of each language; a histogram has one bin for each and one for all other words.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "a", "in", "is", "that", "for", "on", "with", "was"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "ist"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un"],
}

#: Characters that count as symbols.
SYMBOLS = "#*$%&|<>"

#: Classes of characters, as what a regular expression removes to leave only the class.
CLASSES = {"upper": r"[^\p{Lu}]+", "digit": r"[^\p{Nd}]+", "accented": r"[\x00-\x7F]+", "mark": r"[\p{L}\p{Nd}\x09-\x0D\x20]+"}


@dataclass(frozen=True)
class Limits:
    """When a text is rejected."""

    least_words: int = 20
    repeated: float = 0.3
    window: int = 8
    least_chars: int = 200
    class_distance: float = 0.28
    least_common: int = 100
    word_distance: float = 0.28


def let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, also where lambdas refer to it."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column, window: int) -> Column:
    """Words inside runs of ``window`` words that occur twice or more in the array."""
    repeats = lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), _covered(h, window)).otherwise(0)
    return let(run_hashes(F.transform(words, lambda w: F.xxhash64(w)), window), repeats).cast("long")


def run_hashes(hashes: Column, length: int) -> Column:
    """A hash of every run of ``length`` elements, from two overlapping runs half as long."""
    if length == 1:
        return hashes
    half = (length + 1) // 2

    def pairs(h: Column) -> Column:
        n = F.greatest(F.size(h) - (length - half), F.lit(0))
        return F.zip_with(F.slice(h, 1, n), F.slice(h, length - half + 1, n), lambda x, y: F.xxhash64(x, y))

    return let(run_hashes(hashes, half), pairs)


def _covered(hashes: Column, window: int) -> Column:
    ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    twice = lambda all_: F.filter(
        F.transform(all_, lambda x, k: F.when((F.get(all_, k - 1)["h"] == x.h) | (F.get(all_, k + 1)["h"] == x.h), x.i)), F.isnotnull)
    places = F.array_sort(let(ordered, twice))
    start = F.struct(F.lit(-window).alias("last"), F.lit(0).alias("n"))
    step = lambda a, i: F.struct(i.alias("last"), (a.n + F.least(F.lit(window), i - a.last)).alias("n"))
    return F.aggregate(places, start, step)["n"]


def common_counts(words: Column, lang: Column) -> Column:
    """How often each common word of the text's language occurs, then all other words; NULL for other languages."""
    def times(found: Column, word: str) -> Column:
        return F.size(F.filter(found, lambda w: w == word))

    def count(own: list[str]) -> Column:
        known = F.filter(words, lambda w: w.isin(own))
        return let(known, lambda k: F.array(*[times(k, word) for word in own], F.size(words) - F.size(k)))

    out = F.lit(None)
    for code, own in COMMON_WORDS.items():
        out = F.when(lang == code, count(own)).otherwise(out)
    return out


def text_features(docs: DataFrame, text: str, lang: str, keep: list[str], limits: Limits) -> DataFrame:
    """``row`` (the columns in ``keep``), the counts the rules use, and both histograms of every text."""
    raw = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text"),
                      F.col(lang).alias("lang"))
    split = raw.withColumn("words", F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), ""))
    left = lambda chars: F.length(F.translate("text", chars, ""))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    length = F.length("text").cast("long")
    counted = split.select(
        "row", "lang", length.alias("n_chars"), F.size("words").cast("long").alias("n_words"),
        left(" \t\n\x0b\x0c\r").cast("long").alias("word_chars"), (length - left(SYMBOLS)).alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words"), limits.window).alias("n_repeat_words"),
        common_counts(F.col("words"), F.col("lang")).alias("common"),
        F.array(*[F.length(F.regexp_replace("text", p, "")) for p in CLASSES.values()]).alias("classes"))
    plain = F.col("word_chars") - F.aggregate("classes", F.lit(0).cast("long"), lambda a, x: a + x)
    counted = counted.withColumn("classes", F.concat("classes", F.array((F.col("n_chars") - F.col("word_chars")), F.greatest(plain, F.lit(0)))))
    failed = (F.col("n_words") < limits.least_words) | (100 * F.col("n_repeat_words") > round(100 * limits.repeated) * F.col("n_words"))
    return counted.withColumn("base_failed", failed)


def shares(counts: Column) -> Column:
    return let(F.aggregate(counts, F.lit(0.0), lambda a, x: a + x), lambda n: F.transform(counts, lambda x: F.when(n > 0, x / n).otherwise(0.0)))


def language_references(features: DataFrame) -> DataFrame:
    """Average histograms of each language's documents that pass the first rules."""
    def mean(column: str, bins: int) -> Column:
        return F.array(*[F.avg(F.get(column, F.lit(i))) for i in range(bins)])

    passed = features.where("not base_failed and common is not null").select(
        "lang", shares(F.col("classes")).alias("classes"), shares(F.col("common")).alias("common"))
    bins = 1 + max(map(len, COMMON_WORDS.values()))
    return passed.groupBy("lang").agg(mean("classes", len(CLASSES) + 2).alias("class_reference"), mean("common", bins).alias("word_reference"))


def distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms of shares: 0 for equal ones, 1 for disjoint ones."""
    part = lambda a, b: F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
    total = F.aggregate(F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a)), F.lit(0.0), lambda a, x: a + x)
    return F.sqrt(F.greatest(total / 2, F.lit(0.0)))


def judge(docs: DataFrame, text: str = "text", lang: str = "lang", keep: list[str] | None = None, limits: Limits = Limits()) -> DataFrame:
    """``row`` (the columns in ``keep``), the counts, both distances, ``base_failed`` and ``kept`` for every document.

    NULL and empty texts have no words and fail the first rules.  Distances count only for
    texts long enough to have a histogram, and only in the languages of ``COMMON_WORDS``; other
    texts and those without a language are judged by the first rules alone.
    """
    features = stored(text_features(docs, text, lang, keep or ["doc_id"], limits), "text-features")
    references = stored(language_references(features), "language-references")
    known = features.alias("f").join(references.alias("r"), F.col("f.lang") == F.col("r.lang"), "left").select(
        "f.*", distance(shares(F.col("classes")), F.col("class_reference")).alias("class_distance"),
        distance(shares(F.col("common")), F.col("word_reference")).alias("word_distance"))
    far = ((F.col("n_chars") >= limits.least_chars) & (F.col("class_distance") > limits.class_distance)) | (
        (F.col("n_words") >= limits.least_common) & (F.col("word_distance") > limits.word_distance))
    return known.withColumn("kept", ~F.col("base_failed") & ~F.coalesce(far, F.lit(False))).drop("lang", "common", "classes")


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts, distances and the verdict for every document."""
    judged = judge(spark.read.parquet(table_path(source_dir, "documents")))
    return judged.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                         "class_distance", "word_distance")
