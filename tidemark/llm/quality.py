"""Quality rules: repetition counts, and distance of a text's make-up from its language's.

A document is described by two histograms: the share of its characters in each class
(lower case, upper case, digits, punctuation, symbols, white space) and the share of its words
that are each of the languages' most common words. The reference of a language with listed
common words is the mean histogram of its documents that pass the base rules. A document is
rejected when its Jensen-Shannon distance from its language's reference exceeds a limit, or from
every reference if its language has none; a text too short for a histogram to mean anything is not
judged by that histogram.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.expressions import bind, total, words_of
from tidemark.session import run_folder

#: Frequent function words of each language.
COMMON_WORDS: dict[str, tuple[str, ...]] = {
    "en": ("the", "of", "and", "to", "in", "a", "is", "that", "for", "it"),
    "de": ("der", "die", "und", "in", "den", "von", "zu", "das", "mit", "ist"),
    "fr": ("de", "la", "le", "et", "les", "des", "en", "un", "que", "est"),
    "es": ("de", "la", "que", "el", "en", "y", "los", "un", "las", "es"),
}

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Characters and words from which on a histogram is judged.
MIN_CLASS_CHARS = 200
MIN_COMMON_WORDS = 100
#: Greatest distance (0 to 1) from the language's reference.
MAX_CLASS_DISTANCE = 0.25
MAX_WORD_DISTANCE = 0.29


def repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found at least twice, the first one included."""
    windows = F.transform(
        words, lambda w, i: F.struct(F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i"))
    )
    windows = F.slice(windows, 1, F.greatest(F.size(words) - 2, F.lit(0)))

    def same(ordered: Column, x: Column, k: Column) -> Column:
        return F.coalesce(F.get(ordered, k)["h"] == x["h"], F.lit(False))

    def covered(starts: Column) -> Column:
        return total(F.transform(starts, lambda i, k: F.least(F.lit(3), F.coalesce(F.get(starts, k + 1) - i, F.lit(3)))))

    def count(found: Column) -> Column:
        again = bind(
            F.sort_array(found),
            lambda s: F.sort_array(
                F.transform(F.filter(s, lambda x, k: same(s, x, k - 1) | same(s, x, k + 1)), lambda x: x["i"])
            ),
        )
        distinct = F.size(F.array_distinct(F.transform(found, lambda x: x["h"])))
        return F.when(distinct == F.size(found), F.lit(0).cast("bigint")).otherwise(bind(again, covered))

    return bind(windows, count)


def _shares(counts: Sequence[Column]) -> Column:
    """Counts as an array of shares; all zero where there is nothing."""
    return bind(
        F.array(*[c.cast("double") for c in counts]),
        lambda a: bind(F.greatest(total(a, "double"), F.lit(1.0)), lambda n: F.transform(a, lambda x: x / n)),
    )


def distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms: 0 for equal ones, 1 for disjoint ones."""

    def half(a: Column, b: Column) -> Column:
        return total(
            F.zip_with(a, b, lambda x, y: F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(F.lit(0.0))), "double"
        )

    return F.sqrt(F.greatest((half(p, q) + half(q, p)) / 2, F.lit(0.0)))


def measure(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    common_words: Mapping[str, Sequence[str]] = COMMON_WORDS,
) -> DataFrame:
    """Counts and histograms of every whole text, one row per row of ``docs``."""
    pool = sorted({w for ws in common_words.values() for w in ws})
    text = F.coalesce(F.col(text_col), F.lit(""))
    base = docs.select(
        F.col(id_col).alias("doc_id"),
        F.col(lang_col).cast("string").alias("lang"),
        F.char_length(text).alias("n_chars"),
        words_of(F.col(text_col)).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        # Most characters are lower-case letters and blanks; the classes below are counted on the rest.
        F.regexp_replace(text, r"[a-zß-öø-ÿ\x20]+", "").alias("rest"),
    )
    counted = base.select(
        "doc_id",
        "lang",
        "n_chars",
        F.size("words").cast("bigint").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
        F.char_length("rest").alias("n_rest"),
        *[
            F.char_length(F.regexp_replace("rest", f"[^{chars}]+", "")).cast("bigint").alias(name)
            for name, chars in (
                ("n_symbols", "#*$%&|<>"),
                ("n_upper", r"\p{Lu}"),
                ("n_digits", r"\p{Nd}"),
                ("n_breaks", r"\x09-\x0D"),
                ("n_points", r".,;:!?'\"()\-"),
            )
        ],
        # Two blanks between words let each word be cut out with the blanks around it.
        F.concat(
            F.lit(" "), F.array_join(F.filter(F.transform("words", F.lower), lambda w: w.isin(pool)), "  "), F.lit(" ")
        ).alias("common"),
    )
    blanks = F.col("n_chars") - F.col("word_chars")
    other = F.col("n_rest") - F.col("n_upper") - F.col("n_digits") - F.col("n_breaks") - F.col("n_points")
    lower = F.col("n_chars") - F.col("n_rest") - blanks + F.col("n_breaks")
    hits = [
        (F.char_length("common") - F.char_length(F.replace("common", F.lit(f" {w} "), F.lit("")))) / (len(w) + 2)
        for w in pool
    ]
    found = reduce(lambda a, b: a + b, hits)
    return counted.select(
        "doc_id", "lang", "n_chars", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        _shares([lower, F.col("n_upper"), F.col("n_digits"), F.col("n_points"), other, blanks]).alias("classes"),
        _shares([*hits, F.col("n_words") - found]).alias("commons"),
    )


def references(measured: DataFrame, languages: Collection[str] = tuple(COMMON_WORDS)) -> DataFrame:
    """Mean histograms of each of ``languages`` over all of its documents that pass the base rules."""
    means = []
    for name in ("classes", "commons"):
        parts = measured.where(~F.col("base_failed") & F.col("lang").isin(*languages)).select(
            "lang", F.posexplode(name).alias("at", "share")
        )
        by_class = parts.groupBy("lang", "at").agg(F.avg("share").alias("share"))
        means.append(
            by_class.groupBy("lang").agg(
                F.transform(F.array_sort(F.collect_list(F.struct("at", "share"))), lambda x: x["share"]).alias(name)
            )
        )
    return means[0].join(means[1], "lang")


def quality_rules(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    common_words: Mapping[str, Sequence[str]] = COMMON_WORDS,
) -> DataFrame:
    """One verdict per document: the base counts, ``base_failed``, both distances and ``kept``.

    A null or empty text has zero counts and fails the base rules. Repeated rows are judged one
    by one. Only languages in ``common_words`` have references, so that odd texts can't set a
    standard of their own under a new tag. A document whose language is null or has no reference is
    held against the nearest one; to judge a further language by its own, list its common words.
    Without any reference the distances are null and reject nothing.
    """
    spark = docs.sparkSession
    measured = measure(docs, id_col, text_col, lang_col, common_words).withColumn(
        "base_failed",
        (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")),
    )
    # The texts are read once; what is measured is small and read twice.
    at = run_folder(spark, "quality_measures")
    measured.write.parquet(at)
    measured = spark.read.parquet(at)
    known = references(measured, common_words).agg(
        F.collect_list(F.struct(F.col("lang").alias("of"), "classes", "commons")).alias("known")
    )
    own = F.filter("known", lambda r: r["of"] == F.col("lang"))
    held = F.when(F.size(own) > 0, own).otherwise(F.col("known"))

    def nearest(name: str) -> Column:
        return F.array_min(F.transform("held", lambda r: distance(F.col(name), r[name])))

    judged = measured.crossJoin(F.broadcast(known)).withColumn("held", held).withColumns(
        {"class_distance": nearest("classes"), "word_distance": nearest("commons")}
    )
    far = ((F.col("n_chars") >= MIN_CLASS_CHARS) & (F.col("class_distance") > MAX_CLASS_DISTANCE)) | (
        (F.col("n_words") >= MIN_COMMON_WORDS) & (F.col("word_distance") > MAX_WORD_DISTANCE)
    )
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~F.coalesce(far, F.lit(False))).alias("kept"), "class_distance", "word_distance",
    )
