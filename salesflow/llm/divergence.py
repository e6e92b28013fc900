"""Documents whose characters and words are distributed unlike their language's.

Every document gets two histograms: characters by class, and words, with a
class for each of the most common function words of some languages and one for
all other words.  A reference for each language comes from its documents that
pass the basic rules.  Jensen-Shannon distances tell how far a document is from
a language, and it is judged by the nearest one.

Words are compared twice: class by class, and by the share of common words
alone, which tells more in a short text.  Chance moves a histogram of n words by
about 1 / sqrt(n), so word distances are multiplied by sqrt(n) before they meet
their limits, and the limits come from each language's own documents.

Everything is built from Spark's own expressions.  Texts are read once and
never shuffled; only the histograms are stored and summed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.llm.tables import stored

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Fewer characters than this are not compared.
MIN_CHARACTERS = 400
MAX_CHARACTER_DISTANCE = 0.2
# From this length on, style and topic move a word histogram more than chance.
STEADY_WORDS = 1000
# A scaled word distance may exceed the upper quartile of its language's own
# documents by this many times the range between their quartiles.
QUARTILE_RANGES = 2
# Scaled distances (class by class, common words) that chance alone can reach; no limit is
# lower, even if a language has few documents or mostly copies of one.
CHANCE_DISTANCES = (3.0, 1.5)

# Letters a to z are the first class; these patterns match the others.
OTHER_CLASSES = {
    "upper": r"[A-Z]+",
    "digit": r"[0-9]+",
    "stop": r"[.,;:'\"()\-]+",
    "mark": r"[!?]+",
    "symbol": r"[#*$%&|<>@=+/\\^_`{}\[\]~]+",
    "beyond ASCII": r"[^\x00-\x7F]+",
}

# The most frequent function words of English, German, French and Spanish.
COMMON_WORDS = [
    "the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "was", "on", "are", "as", "with", "be",
    "der", "die", "und", "den", "das", "von", "zu", "mit", "ist", "sich", "des", "auf", "ein", "eine", "nicht", "dem",
    "le", "la", "les", "et", "du", "un", "une", "est", "pour", "que", "qui", "dans", "par", "sur", "pas", "au",
    "el", "los", "las", "y", "del", "se", "con", "por", "para", "su", "al", "lo", "como", "más", "no", "o",
]



def text_counts(docs: DataFrame) -> DataFrame:
    """doc_id, lang and the counts of every text; null texts count as empty.

    n_words, word_chars (characters in words), n_symbols, n_dup_lines (lines
    with a word that repeat an earlier line), n_repeat_words (words in
    three-word windows that occur twice or more), and the histograms
    characters and common_words.  Windows are compared by a 64-bit hash of
    their words."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counted = docs.select(
        "doc_id",
        "lang",
        F.array_remove(F.split(text, WHITE_SPACE), "").alias("words"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
    )
    # Few characters are left without a to z, so the classes are counted there.
    joined = F.array_join("words", "")
    counted = counted.withColumns({"word_chars": F.length(joined), "rest": F.regexp_replace(joined, "[a-z]+", "")})
    length_without = lambda pattern: F.length(F.regexp_replace("rest", pattern, ""))
    # One character for each common word, so that counting is a text search.
    marks = "".join(chr(ord("0") + i) for i in range(len(COMMON_WORDS)))
    coded = F.array_join(
        F.transform(
            F.filter("words", lambda w: w.isin(COMMON_WORDS)),
            lambda w: F.substring(F.lit(marks), F.array_position(F.lit(COMMON_WORDS), w).cast("int"), F.lit(1)),
        ),
        "",
    )
    at = F.col("words")
    windows = F.when(
        F.size(at) >= 3,
        F.transform(
            F.sequence(F.lit(0), F.size(at) - 3), lambda i: F.xxhash64(F.get(at, i), F.get(at, i + 1), F.get(at, i + 2))
        ),
    ).otherwise(F.array().cast("array<bigint>"))
    counted = counted.withColumns({"windows": windows, "coded": coded})
    hashes = F.col("windows")
    return counted.select(
        "doc_id",
        "lang",
        F.size("words").cast("long").alias("n_words"),
        F.col("word_chars").cast("long"),
        (F.length("rest") - length_without(f"[{SYMBOLS}]+")).cast("long").alias("n_symbols"),
        "n_dup_lines",
        F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0))
        .otherwise(repeated_words(hashes))
        .cast("long")
        .alias("n_repeat_words"),
        F.array(
            F.col("word_chars") - F.length("rest"), *(F.length("rest") - length_without(p) for p in OTHER_CLASSES.values())
        ).alias("characters"),
        F.transform(
            F.split(F.lit(marks), ""), lambda m: F.length("coded") - F.length(F.replace(F.col("coded"), m, F.lit("")))
        ).alias("common_words"),
    )


def repeated_words(windows: Column) -> Column:
    """Words covered by three-word windows whose hash occurs twice or more."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def positions(order: Column) -> Column:
        same = lambda x, j: (x.h == F.get(order, j - 1).h) | (x.h == F.get(order, j + 1).h)
        return F.sort_array(F.transform(F.filter(order, lambda x, j: F.coalesce(same(x, j), F.lit(False))), lambda x: x.i))

    def covered(starts: Column) -> Column:
        # a window adds the words up to the next window, three at most
        steps = F.transform(starts, lambda s, j: F.least(F.lit(3), F.coalesce(F.get(starts, j + 1) - s, F.lit(3))))
        return F.aggregate(steps, F.lit(0), lambda a, x: a + x)

    let = lambda value, use: F.element_at(F.transform(F.array(value), use), 1)
    return let(placed, lambda order: let(positions(order), covered))


def shares(histogram: Column) -> Column:
    """A histogram's counts as shares of their sum; zeros if it is empty."""
    total = F.aggregate(histogram, F.lit(0.0), lambda a, x: a + x)
    divide = lambda t: F.transform(histogram, lambda x: F.when(t > 0, x / t).otherwise(0.0))
    return F.element_at(F.transform(F.array(total), divide), 1)


def jensen_shannon(p: Column, reference: list[float]) -> Column:
    """Jensen-Shannon distance (0 to 1) of an array of shares from fixed ones."""

    def term(x: Column, q: Column) -> Column:
        both = x * F.log2(2 * x / (x + q)) + q * F.log2(2 * q / (x + q))
        return F.when(q <= 0, x).when(x > 0, both).otherwise(q)

    terms = F.zip_with(p, F.array(*map(F.lit, reference)), term)
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda a, x: a + x) / 2))


def fails_base() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def references(counts: DataFrame) -> dict[str, tuple[list[float], list[float]]]:
    """Shares of character classes and word classes per language.

    The share of a character class is its median over the documents, which odd
    ones don't move; that of a word class is its part of all words."""
    medians = (F.percentile_approx(F.get("characters", F.lit(i)), 0.5) for i in range(1 + len(OTHER_CLASSES)))
    sums = (F.sum(F.get("word_classes", F.lit(i))) for i in range(len(COMMON_WORDS) + 1))
    # One short row for each language.
    rows = counts.groupBy("lang").agg(F.array(*medians).alias("characters"), F.array(*sums).alias("words")).collect()
    part = lambda values: [x / max(sum(values), 1e-9) for x in values]
    return {r.lang: (part(r.characters), part(r.words)) for r in rows}


def word_distances(reference: list[float]) -> tuple[Column, Column]:
    """Distances from a language's word classes: class by class, and by the share of common words."""
    other = F.get("words", F.lit(len(COMMON_WORDS)))
    return (
        jensen_shannon(F.col("words"), reference),
        jensen_shannon(F.array(1 - other, other), [1 - reference[-1], reference[-1]]),
    )


def length_scale() -> Column:
    return F.sqrt(F.least(F.col("n_words"), F.lit(STEADY_WORDS)))


def word_limits(counts: DataFrame, known: dict[str, tuple[list[float], list[float]]]) -> dict[str, list[float]]:
    """The largest scaled word distances that each language's own documents make usual."""
    own = [F.lit(None).cast("double")] * len(CHANCE_DISTANCES)
    for lang, (_, words) in known.items():
        own = [F.when(F.col("lang") == lang, d).otherwise(o) for d, o in zip(word_distances(words), own, strict=True)]
    quartiles = (F.percentile_approx(d * length_scale(), [0.25, 0.75]) for d in own)
    rows = counts.groupBy("lang").agg(F.array(*quartiles).alias("quartiles")).collect()
    limit = lambda low, high, chance: max(high + QUARTILE_RANGES * (high - low), chance)
    return {r.lang: [limit(*q, chance) for q, chance in zip(r.quartiles, CHANCE_DISTANCES, strict=True)] for r in rows}


def judge_distribution(docs: DataFrame) -> DataFrame:
    """Counts of every document with base_failed, its distances and kept.

    docs needs doc_id, text and lang; other columns are ignored.  lang only
    serves to build the references and limits.  kept is false if the basic
    rules fail, or if the nearest language is farther than its limits.  A
    comparison that the text is too short for, or for which no reference
    exists, rejects nothing.  Repeated rows are judged alike; an empty table
    gives an empty result."""
    counts = stored(text_counts(docs), "text-counts")
    other = F.col("n_words") - F.aggregate("common_words", F.lit(0), lambda a, x: a + x)
    counts = counts.withColumn("word_classes", F.concat("common_words", F.array(other)))
    counts = counts.withColumns({"characters": shares(F.col("characters")), "words": shares(F.col("word_classes"))})
    usable = counts.where(~fails_base() & F.col("lang").isNotNull())
    known = references(usable)
    nearest = F.lit(None).cast("struct<overall:double,characters:double,words:double>")
    if known:
        limits = word_limits(usable, known)

        def distances(lang: str) -> Column:
            characters, words = known[lang]
            by_class, common = word_distances(words)
            return F.struct(
                F.when(F.col("word_chars") >= MIN_CHARACTERS, jensen_shannon(F.col("characters"), characters)).otherwise(0.0).alias("c"),
                *(F.when(F.col("n_words") >= MIN_WORDS, d).otherwise(0.0).alias(n) for n, d in (("w", by_class), ("s", common))),
                *(F.lit(x).alias(n) for n, x in zip(("most_w", "most_s"), limits[lang], strict=True)),
            )

        overall = lambda d: F.greatest(
            d.c / MAX_CHARACTER_DISTANCE, d.w * length_scale() / d.most_w, d.s * length_scale() / d.most_s
        ).alias("overall")
        nearest = F.array_min(
            F.transform(F.array(*map(distances, known)), lambda d: F.struct(overall(d), d.c.alias("characters"), d.w.alias("words")))
        )
    judged = counts.withColumn("nearest", nearest).withColumn("base_failed", fails_base())
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce(F.col("nearest.overall") <= 1, F.lit(True))).alias("kept"),
        F.col("nearest.characters").alias("character_distance"),
        F.col("nearest.words").alias("word_distance"),
    )
