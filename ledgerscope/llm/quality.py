"""Quality rules for texts, by how far their letters and words diverge from their language.

Every text gets two histograms: its characters by class, and its occurrences of
common words, which are the most frequent words of every labelled language. The
same histograms over all texts of a language are that language's reference. A text passes if, for some language, the Jensen-Shannon
distance to its reference stays within a limit. Short texts are not judged by a
histogram that they cannot fill.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import stored

#: The most frequent words of a language that count as common.
COMMON_WORDS = 12
#: A language has a reference if its labelled texts have so many words, and if its common words make up this share of
#: them. Scripts without blanks between words stay below the share.
MIN_LANGUAGE_WORDS, MIN_COMMON_SHARE = 1000, 0.05

#: Character classes as bodies of regular-expression brackets. Lower-case letters, white space and all
#: other characters are three more classes.
CHARACTER_CLASSES = [r"\p{Lu}", r"\p{Nd}", r".,;:!?'\-", r"#*$%&|<>", r"{}\[\]\\/=+_~^@"]

#: The class that ``n_symbols`` counts.
SYMBOLS = 3

#: Characters and words from which on a text is judged by each histogram.
MIN_CHARACTERS, MIN_WORDS = 200, 100
#: Largest distances, from 0 for equal histograms to 1 for disjoint ones, that a text may have.
MAX_CHARACTER_DISTANCE, MAX_WORD_DISTANCE = 0.3, 0.7
#: The word distance of clean texts has two parts: style, which stays at any length, and chance, which falls with the
#: square root of the number of words.
STYLE_DISTANCE, CHANCE_DISTANCE = 0.2, 7.0

BREAKS = r"\x20\x09-\x0D"
#: Words in a window that may repeat; a power of two.
WINDOW = 8


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def word_list(text: Column) -> Column:
    """Maximal runs of characters other than blanks, tabs and line breaks; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[{BREAKS}]+"), "")


def common_words(docs: DataFrame, text_col: str, lang_col: str) -> dict[str, dict[str, int]]:
    """How often each common word occurs in each language that has a reference.

    All languages have the same words: those that are common in any of them.
    """
    known = docs.where(F.col(lang_col).isNotNull()).select(F.col(lang_col).cast("string").alias("lang"), F.lower(text_col).alias("text"))
    words = known.select("lang", F.explode(word_list(F.col("text"))).alias("word"))
    counts = stored(words.groupBy("lang", "word").agg(F.count("*").alias("n")))
    totals = {row["lang"]: row["n"] for row in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    lettered = counts.where(F.col("word").rlike(r"^[\p{L}\p{M}]+$"))
    most: dict[str, dict[str, int]] = {}
    for row in lettered.withColumn("place", F.row_number().over(order)).where(F.col("place") <= COMMON_WORDS).orderBy("lang", "place").collect():
        most.setdefault(row["lang"], {})[row["word"]] = row["n"]
    usable = [x for x in most if totals[x] >= MIN_LANGUAGE_WORDS and sum(most[x].values()) >= MIN_COMMON_SHARE * totals[x]]
    found = {lang: dict.fromkeys((word for x in usable for word in most[x]), 0) for lang in usable}
    if found:
        for row in counts.where(F.col("lang").isin(usable) & F.col("word").isin(list(found[usable[0]]))).collect():
            found[row["lang"]][row["word"]] = row["n"]
    return found


def repeated_words(words: Column, size: int = WINDOW) -> Column:
    """Words in windows of ``size`` consecutive words that occur twice or more, first occurrences included."""

    def covered(windows: Column) -> Column:
        pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def places(p: Column) -> Column:
            twins = F.zip_with(p, F.slice(p, 2, F.size(p)), lambda a, b: a["h"] == b["h"])  # null for the last
            marked = F.zip_with(
                p, F.concat(F.array(F.lit(False)), twins), lambda a, twin: F.struct(a["i"].alias("i"), twin.alias("before"))
            )
            either = F.zip_with(marked, twins, lambda a, after: F.when(a["before"] | F.coalesce(after, F.lit(False)), a["i"]))
            return F.sort_array(F.array_compact(either))

        def union(at: Column) -> Column:
            steps = F.zip_with(at, F.slice(at, 2, F.size(at)), lambda a, b: F.least(F.coalesce(b - a, F.lit(size)), F.lit(size)))
            return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

        return let(let(pairs, places), union)

    def doubled(hashes: Column, have: int) -> Column:
        return let(hashes, lambda h: F.zip_with(h, F.slice(h, have + 1, F.size(h)), lambda a, b: F.xxhash64(a, b)))

    hashes, have = F.transform(words, lambda word: F.xxhash64(word)), 1
    while have < size:  # a window of 2n words joins two windows of n
        hashes, have = doubled(hashes, have), 2 * have
    found = let(F.slice(hashes, 1, F.size(words) - (size - 1)), lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)))
    return F.when(F.size(words) > size, found).otherwise(F.lit(0)).cast("long")


def text_statistics(
    docs: DataFrame, listed: list[str], id_col: str = "doc_id", text_col: str = "text", lang_col: str | None = "lang"
) -> DataFrame:
    """Counts of every text, and its two histograms, the second one over the words ``listed``.

    Returns (id, lang, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, characters, common_words). A null text counts as empty.
    """
    text = F.coalesce(F.col("_text"), F.lit(""))
    words = F.col("_words")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{BREAKS}]"))
    common = F.filter(F.transform(words, F.lower), lambda w: w.isin(listed))
    read = docs.select(
        F.col(id_col).alias("_id"), F.col(text_col).alias("_text"), (F.col(lang_col) if lang_col else F.lit(None)).cast("string").alias("lang")
    )
    # A Generate keeps later steps from repeating the split.
    split = read.select("*", F.explode(F.array(word_list(F.col("_text")))).alias("_words"))
    # Most characters are lower-case letters and blanks; the other classes are counted in what remains without them.
    rest = F.regexp_replace(text, rf"[\p{{Ll}}{BREAKS}]+", "")
    word_chars = F.length(F.array_join(words, ""))

    def classes(rest: Column) -> Column:
        counts = F.array(*(F.length(rest) - F.length(F.regexp_replace(rest, f"[{body}]+", "")) for body in CHARACTER_CLASSES))
        others = lambda n: F.length(rest) - F.aggregate(n, F.lit(0), lambda a, b: a + b)
        return let(counts, lambda n: F.concat(n, F.array(others(n))))

    return split.select(
        F.col("_id").alias(id_col),
        "lang",
        F.size(words).cast("long").alias("n_words"),
        word_chars.cast("long").alias("word_chars"),
        let(lines, lambda kept: F.size(kept) - F.size(F.array_distinct(kept))).cast("long").alias("n_dup_lines"),
        repeated_words(words).alias("n_repeat_words"),
        let(rest, lambda r: F.struct(F.length(r).alias("n"), classes(r).alias("counts"))).alias("_rest"),
        F.length(text).alias("_length"),
        let(
            common,
            lambda found: F.transform(F.array(*map(F.lit, listed)).cast("array<string>"), lambda w: F.size(found) - F.size(F.array_remove(found, w))),
        ).alias("common_words"),
    ).select(
        id_col, "lang", "n_words", "word_chars", F.col("_rest.counts")[SYMBOLS].cast("long").alias("n_symbols"), "n_dup_lines", "n_repeat_words",
        F.concat(
            F.array((F.col("word_chars") - F.col("_rest.n")).cast("int"), (F.col("_length") - F.col("word_chars")).cast("int")),
            F.col("_rest.counts"),
        ).alias("characters"),
        "common_words",
    )


def language_references(statistics: DataFrame, common: dict[str, dict[str, int]]) -> list[tuple[list[float], list[float]]]:
    """Character and common-word shares over all texts of each language in ``common``."""
    sums = F.array(*(F.sum(F.col("characters")[i]) for i in range(len(CHARACTER_CLASSES) + 3)))
    rows = statistics.where(F.col("lang").isin(list(common))).groupBy("lang").agg(sums.alias("characters")).orderBy("lang").collect()
    shares = lambda counts: [n / sum(counts) for n in counts]
    return [(shares(row["characters"]), shares(common[row["lang"]].values())) for row in rows]


def divergence(counts: Column, reference: list[float]) -> Column:
    """Jensen-Shannon distance of a histogram to reference shares, to base 2: from 0 to 1. Empty histograms are at 1."""
    total = F.aggregate(counts, F.lit(0), lambda a, b: a + b)

    def part(p: Column, q: Column) -> Column:
        half = (p + q) / 2
        side = lambda x: F.when(x > 0, x * F.log2(x / half)).otherwise(0.0)
        return side(p) + side(q)

    def distance(n: Column) -> Column:
        parts = F.zip_with(counts, F.array(*map(F.lit, reference)), lambda c, q: part(c / n, q))
        return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(parts, F.lit(0.0), lambda a, b: a + b) / 2))

    return F.when(total > 0, let(total, distance)).otherwise(1.0)


def word_limit(n_words: Column) -> Column:
    """The largest word distance that a text of so many words may have."""
    return F.least(F.lit(MAX_WORD_DISTANCE), F.sqrt(STYLE_DISTANCE**2 + CHANCE_DISTANCE**2 / n_words))


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str | None = "lang") -> DataFrame:
    """Judge every text by fixed limits and by its divergence from all languages.

    Returns (id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, character_distance, word_distance, kept). ``base_failed``
    marks texts of fewer than 20 words, null ones included, and those with over
    30 % of their words in repeated windows. The distances are those to the
    nearest language. They are null for texts labelled with a language that has
    no reference, and for all texts if none has; then only the fixed limits
    decide.
    """
    common = common_words(docs, text_col, lang_col) if lang_col else {}
    found = stored(text_statistics(docs, list(next(iter(common.values()), {})), id_col, text_col, lang_col))
    references = language_references(found, common) if common else []
    comparable = F.col("lang").isNull() | F.col("lang").isin(list(common))
    nearest = lambda column, side: (
        F.when(comparable, F.array_min(F.array(*(divergence(F.col(column), r[side]) for r in references))))
        if references
        else F.lit(None).cast("double")
    )
    judged = found.select(
        id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        ((F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))).alias("base_failed"),
        nearest("characters", 0).alias("character_distance"),
        nearest("common_words", 1).alias("word_distance"),
    )
    far = ((F.col("word_chars") >= MIN_CHARACTERS) & (F.col("character_distance") > MAX_CHARACTER_DISTANCE)) | (
        (F.col("n_words") >= MIN_WORDS) & (F.col("word_distance") > word_limit(F.nullif("n_words", F.lit(0))))
    )
    return judged.withColumn("kept", ~F.col("base_failed") & ~F.coalesce(far, F.lit(False)))
