"""Quality rules for whole texts: repetition, and distance from what a language looks like.

Every text is measured once, within its own row.  Sums over all texts of a language
that pass the plain rules are its reference: how characters fall into classes, and
how often its common words occur.  A text far from its reference by Jensen-Shannon
distance is rejected, if it is long enough for the histogram to mean something.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.llm.rows import with_results
from shopstream.sinks.tables import stage

#: Characters between words.
SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"
#: Classes of characters; each takes what the ones before it leave.
CLASSES = {"lower": "[a-z]+", "space": r"\s+", "upper": "[A-Z]+", "other letters": r"\p{L}+", "digits": r"\p{N}+",
           "sentence marks": r"[.,;:!?'\"()-]+"}
#: Common words of the languages that have a word reference.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "it", "for", "on", "was", "with", "as", "be"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "une", "que", "est", "pour", "dans", "qui", "pas"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "auf", "ist", "nicht", "ein"],
    "es": ["de", "la", "que", "el", "en", "y", "los", "se", "del", "las", "un", "por", "con", "no", "una"],
}
#: Characters and words that a text needs before its histograms are judged.
MIN_CHARACTERS, MIN_WORDS = 200, 100
#: Jensen-Shannon distances (0 to 1) from which a text is rejected.
MAX_CLASS_DISTANCE, MAX_WORD_DISTANCE = 0.25, 0.27


def _repeated_words(windows: str) -> Column:
    """Words covered by three-word windows that occur twice or more, from (hash, place) in order of hash."""
    w = F.col(windows)
    hash_at = lambda i: F.get(w, i)["hash"]
    places = F.filter(F.transform(w, lambda x, i: F.when(
        (hash_at(i - 1) == x["hash"]) | (hash_at(i + 1) == x["hash"]), x["at"])), lambda p: p.isNotNull())
    return F.size(F.array_distinct(F.flatten(F.transform(places, lambda p: F.array(p, p + 1, p + 2)))))


def measure_quality(documents: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """Counts that the rules rest on, as column ``measures`` beside the given ones.

    All in one pass over the rows; a null text has no words.
    """
    rows = with_results(documents, _t=F.coalesce(F.col(text), F.lit("")), _lang=F.col(lang))
    rows = rows.withColumn("_words", F.filter(F.split("_t", SPACE + "+"), lambda w: w != ""))
    words = F.col("_words")
    lines = F.filter(F.split("_t", "\n"), lambda x: F.regexp_replace(x, SPACE + "+", "") != "")
    hashes = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
                         lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    rows = rows.withColumns({"_lines": lines, "_hashes": hashes})
    twice = F.size(F.array_distinct("_hashes")) < F.size("_hashes")
    rows = rows.withColumn("_windows", F.when(twice, F.sort_array(F.transform(
        "_hashes", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))))
    left = "_t"
    for i, pattern in enumerate(CLASSES.values()):
        rows = rows.withColumn(f"_left{i}", F.regexp_replace(left, pattern, ""))
        left = f"_left{i}"
    lengths = [F.length("_t"), *[F.length(f"_left{i}") for i in range(len(CLASSES))]]
    classes = F.array(*[a - b for a, b in zip(lengths, lengths[1:])], lengths[-1])
    common = reduce(lambda rest, x: F.when(F.col("_lang") == x[0], F.filter(words, lambda w: F.lower(w).isin(x[1])))
                    .otherwise(rest), COMMON_WORDS.items(), F.lit(None).cast("array<string>"))
    rows = rows.withColumns({"_classes": classes, "_common": common})
    times = lambda common: F.size(F.filter("_common", lambda w: F.lower(w) == common))
    by_language = reduce(lambda rest, x: F.when(F.col("_lang") == x[0], F.array(*map(times, x[1]))).otherwise(rest),
                         COMMON_WORDS.items(), F.lit(None).cast("array<int>"))
    symbols = reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), SYMBOLS, F.col("_t"))
    measures = F.struct(
        F.col("_lang").alias("lang"), F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        (F.length("_t") - F.length(symbols)).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.col("_windows").isNull(), 0).otherwise(_repeated_words("_windows")).cast("long").alias("n_repeat_words"),
        F.col("_classes").alias("classes"), by_language.alias("common"))
    return with_results(rows, measures=measures).select(
        *[f"`{c}`" for c in documents.columns if c.lower() != "measures"], "measures")


def _distance(counts: Column, reference: Column) -> Column:
    """Jensen-Shannon distance of two histograms, null if either is missing or empty."""
    total = lambda a: F.aggregate(a, F.lit(0.0), lambda s, x: s + x)
    shares = lambda a: F.transform(a, lambda x: F.try_divide(x.cast("double"), total(a)))
    part = lambda p, m: F.when(p > 0, p * F.log2(p / m)).otherwise(0.0)
    both = F.zip_with(shares(counts), shares(reference), lambda p, q: (part(p, (p + q) / 2) + part(q, (p + q) / 2)) / 2)
    return F.sqrt(F.greatest(total(both), F.lit(0.0)))


def judge_quality(measured: DataFrame) -> DataFrame:
    """Verdicts on stored rows with ``measures``: what ``measure_quality`` returns, written and read.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed`` (under 50 words, or over half of them in repeated windows),
    ``class_distance``, ``word_distance`` and ``kept``.  Texts without a language, or of
    one without common words, are judged by the classes of all texts or of their
    language.  Repeated rows are judged alike, and an empty table gives an empty result.
    """
    m = F.col("measures")
    failed = (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])
    sums = lambda name, n: F.array(*[F.sum(F.get(m[name], F.lit(i))).cast("double") for i in range(n)])
    common = max(map(len, COMMON_WORDS.values()))
    # Stored first: with its size known, it is sent to all tasks and the rows stay where they are.
    references = stage(measured.where(~failed).groupBy(m["lang"].alias("_of")).agg(
        sums("classes", len(CLASSES) + 1).alias("_class_sums"),
        sums("common", common).alias("_word_sums"), F.sum(m["n_words"]).cast("double").alias("_all_words")),
        "quality-references")
    joined = measured.join(references, m["lang"].eqNullSafe(F.col("_of")), "left")
    with_rest = lambda counts, total: F.concat(counts, F.array(total - F.aggregate(counts, F.lit(0.0), lambda s, x: s + x)))
    words = F.transform(m["common"], lambda x: x.cast("double"))
    class_distance = F.when(F.aggregate(m["classes"], F.lit(0), lambda s, x: s + x) >= MIN_CHARACTERS,
                            _distance(F.transform(m["classes"], lambda x: x.cast("double")), F.col("_class_sums")))
    word_distance = F.when((m["n_words"] >= MIN_WORDS) & m["common"].isNotNull(), _distance(
        with_rest(words, m["n_words"].cast("double")), with_rest(F.col("_word_sums"), F.col("_all_words"))))
    judged = joined.withColumns({"_class_distance": class_distance, "_word_distance": word_distance})
    far = ((F.coalesce("_class_distance", F.lit(0.0)) > MAX_CLASS_DISTANCE)
           | (F.coalesce("_word_distance", F.lit(0.0)) > MAX_WORD_DISTANCE))
    return with_results(
        judged, **{c: m[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")},
        base_failed=failed, class_distance=F.col("_class_distance"), word_distance=F.col("_word_distance"),
        kept=~failed & ~far).drop("measures", "_of", "_class_sums", "_word_sums", "_all_words", "_class_distance",
                                  "_word_distance")
