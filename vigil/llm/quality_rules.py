"""Quality rules whose cutoffs come with a guarantee.

Fixed base rules reject very short and very repetitive texts.  The other rules
reject documents in which a trait, such as the share of symbols, is too strong.
How strong is decided per language on labelled documents: a cutoff is allowed
only if an exact binomial test shows that it rejects few good documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F, Window

from vigil.session import reliable_checkpoint

LANGUAGES = ("en", "de", "fr", "es")

# Traits that rules look at, on a scale of 0 to 1.
TRAITS = ("symbols", "capitals", "repeated_words", "repeated_lines", "long_words", "short_words")
LEVELS = 100

_WINDOW = 5
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _covered_words(windows: Column) -> Column:
    """Words in the windows (hashes by position) that occur more than once."""
    ordered = F.sort_array(F.transform(windows, lambda window, at: F.struct(window.alias("window"), at.alias("at"))))

    def positions(places: Column) -> Column:
        def repeated(place: Column, n: Column) -> Column:
            before, after = F.get(places, n - 1), F.get(places, n + 1)
            return F.coalesce(before["window"] == place["window"], F.lit(False)) | F.coalesce(after["window"] == place["window"], F.lit(False))

        return F.sort_array(F.transform(F.filter(places, repeated), lambda place: place["at"]))

    def cover(state: Column, at: Column) -> Column:
        return F.struct((at + _WINDOW).alias("end"), (state["words"] + at + _WINDOW - F.greatest(state["end"], at)).alias("words"))

    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("words"))
    # Arguments of a lambda are worked out once.
    found = F.transform(F.array(ordered), positions)[0]
    return F.aggregate(found, start, cover, lambda state: state["words"])


def with_text_counts(docs: DataFrame, name: str = "__counts") -> DataFrame:
    """``docs`` (text and others) plus ``name``, a struct of longs:

    n_words, words being runs of anything but ASCII white space; word_chars, their
    characters; n_symbols, of #*$%&|<>; n_dup_lines, lines with a word that equal
    an earlier one; n_repeat_words, words in five-word windows that occur more than
    once; n_capitals and n_lines, lines with a word.  All are 0 for null texts.
    """
    columns = docs.columns
    text = F.coalesce("text", F.lit(""))
    steps = docs.select(*columns, text.alias("__text"), F.split(text, "[ \\t-\\r]", -1).alias("__parts"))
    steps = steps.select(
        *columns, "__text", (F.length("__text") - F.size("__parts") + 1).alias("__chars"),
        F.filter("__parts", lambda part: part != "").alias("__words"),
        F.filter(F.split("__text", "\n", -1), lambda line: line.rlike("[^ \\t-\\r]")).alias("__lines"))
    steps = steps.select(*columns, "__text", "__chars", "__lines", F.size("__words").alias("__n"),
                         F.transform("__words", lambda word: F.xxhash64(word)).alias("__hashes"))
    windows = F.transform("__hashes", lambda word, at: F.xxhash64(word, *(F.get("__hashes", at + n) for n in range(1, _WINDOW))))
    steps = steps.select(*columns, "__text", "__chars", "__lines", "__n",
                         F.when(F.col("__n") >= _WINDOW, F.slice(windows, F.lit(1), F.greatest(F.col("__n") - _WINDOW + 1, F.lit(0))))
                         .otherwise(F.array().cast("array<bigint>")).alias("__windows"))
    repeats = F.when(F.size(F.array_distinct("__windows")) == F.size("__windows"), 0).otherwise(_covered_words(F.col("__windows")))
    counts = F.struct(*(value.cast("long").alias(key) for key, value in {
        "n_words": F.col("__n"), "word_chars": F.col("__chars"),
        "n_symbols": F.regexp_count("__text", F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size("__lines") - F.size(F.array_distinct("__lines")),
        "n_repeat_words": repeats,
        "n_capitals": F.regexp_count("__text", F.lit("\\p{Lu}")), "n_lines": F.size("__lines")}.items()))
    # A generator keeps later filters from working the counts out a second time.
    return steps.select(*columns, F.explode(F.array(counts)).alias(name))


def _base_failed(counts: Column) -> Column:
    return (counts["n_words"] < 10) | (100 * counts["n_repeat_words"] > 20 * counts["n_words"])


def trait_levels(counts: Column) -> Column:
    """The level of each trait, from 0 to LEVELS, in the order of TRAITS."""
    share = lambda part, whole: F.when(counts[whole] > 0, counts[part] / counts[whole]).otherwise(0.0)
    word_length = share("word_chars", "n_words") / 20
    values = (share("n_symbols", "word_chars"), share("n_capitals", "word_chars"), share("n_repeat_words", "n_words"),
              share("n_dup_lines", "n_lines"), word_length, 1 - word_length)
    return F.array(*(F.least(F.greatest(F.ceil(value * LEVELS), F.lit(0)), F.lit(LEVELS)).cast("int") for value in values))


def allowed_errors(n: Column, rate: float, doubt: float) -> Column:
    """The most errors in ``n`` trials that still show, by the exact binomial
    test, an error rate below ``rate`` but for a chance of ``doubt``; -1 if even
    no error would not show it."""
    from math import log

    odds = log(rate) - log(1 - rate)
    first = n * log(1 - rate)

    def add(state: Column, k: Column) -> Column:
        chance = state["log"] + F.log((n - k + 1) / k) + odds
        below = state["below"] + F.exp(chance)
        return F.struct(chance.alias("log"), below.alias("below"), F.when(below <= doubt, k).otherwise(state["most"]).alias("most"))

    start = F.struct(first.alias("log"), F.exp(first).alias("below"),
                     F.when(F.exp(first) <= doubt, F.lit(0)).otherwise(-1).alias("most"))
    trials = F.sequence(F.lit(1), F.greatest(F.ceil(n * rate), F.lit(1)).cast("int"))
    return F.aggregate(trials, start, add, lambda state: state["most"])


def rule_cutoffs(judged: DataFrame, languages: Sequence[str] = LANGUAGES, false_rejections: float = 0.05,
                 doubt: float = 0.05, worth: float = 10.0) -> DataFrame:
    """(language, cutoffs): for each language in ``judged`` (lang, levels, good)
    the highest level of each trait that is accepted, null where no rule applies.

    All rules together reject at most ``false_rejections`` of the good documents
    of a language, but for a chance of ``doubt`` over all languages, which is
    divided by their number.

    One test covers all rules of a language.  If it allows k wrong rejections, k + 1
    good documents may mark the ends of what is accepted, each the most extreme one
    left in some trait: the share of good documents beyond all these ends is
    distributed as beyond k + 1 ends of a single trait (tolerance regions after
    Tukey).  The ends are dealt to the traits in turn, so with few labels the first
    traits alone have rules.  More lenient cutoffs need no test of their own.  Of
    those allowed, the one with the most bad documents rejected wins, a good one
    counting as ``worth`` bad ones.  Languages that are not listed are pooled under
    an empty name, so there is a row for each listed one and one more at most.
    """
    counted = (judged.select(_language(languages).alias("language"), "good", F.posexplode("levels").alias("trait", "level"))
               .groupBy("language", "trait", "level")
               .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")))
    rule = Window.partitionBy("language", "trait")
    above = rule.orderBy(F.desc("level")).rowsBetween(Window.unboundedPreceding, -1)
    # At most LEVELS + 1 rows for each rule from here on.
    tried = counted.select("language", "trait", "level", F.sum("good").over(rule).alias("all_good"),
                           *(F.coalesce(F.sum(kind).over(above), F.lit(0)).alias(kind) for kind in ("good", "bad")))
    sizes = tried.groupBy("language").agg(F.max("all_good").alias("n"))
    limits = sizes.select("language", allowed_errors(F.col("n"), false_rejections, doubt / (len(languages) + 1)).alias("most"))
    ends = F.floor((F.col("most") + len(TRAITS) - F.col("trait")) / len(TRAITS))
    best = (tried.join(limits, "language").withColumn("gain", F.col("bad") - worth * F.col("good"))
            .where((F.col("good") < ends) & (F.col("gain") > 0))
            .groupBy("language", "trait").agg(F.max(F.struct("gain", "level"))["level"].alias("level")))
    cutoff = lambda trait: F.max(F.when(F.col("trait") == trait, F.col("level")))
    return best.groupBy("language").agg(F.array(*map(cutoff, range(len(TRAITS)))).alias("cutoffs"))


def _language(languages: Sequence[str]) -> Column:
    return F.when(F.col("lang").isin(*languages), F.col("lang")).otherwise("")


def _judged(counted: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled documents that pass the base rules.  Without a quality label a
    document says nothing about the rules."""
    known = labels.where("quality is not null").groupBy("doc_id").agg((F.min("quality") == 1).alias("good"))
    return (counted.where(~_base_failed(F.col("__counts")))
            .select("doc_id", "lang", trait_levels(F.col("__counts")).alias("levels")).join(known, "doc_id"))


def _with_verdict(counted: DataFrame, cutoffs: DataFrame, languages: Sequence[str]) -> DataFrame:
    """``counted`` plus __kept.  ``cutoffs`` has len(languages) + 1 rows at most
    and goes to every task."""
    exceeded = F.exists(F.zip_with("__levels", "__cutoffs", lambda level, cutoff: level > cutoff),
                        lambda over: F.coalesce(over, F.lit(False)))
    return (counted.withColumn("__language", _language(languages)).withColumn("__levels", trait_levels(F.col("__counts")))
            .join(F.broadcast(cutoffs.select(F.col("language").alias("__language"), F.col("cutoffs").alias("__cutoffs"))),
                  "__language", "left")
            .withColumn("__kept", ~_base_failed(F.col("__counts")) & ~F.coalesce(exceeded, F.lit(False))))


def quality_verdicts(docs: DataFrame, labels: DataFrame, languages: Sequence[str] = LANGUAGES, **limits: float) -> DataFrame:
    """The counts, base_failed and kept of every row of ``docs`` (doc_id, text,
    lang), with cutoffs learned from ``labels`` (doc_id, quality 0 or 1).

    Null and empty texts fail the base rules.  Repeated rows and null ids keep
    their rows; a document labelled twice is good if all its labels say so.  With
    too few labels for a guarantee only the base rules apply.  ``limits`` are
    those of rule_cutoffs.
    """
    counted = reliable_checkpoint(with_text_counts(docs.select("doc_id", "lang", "text")).drop("text"))
    cutoffs = rule_cutoffs(_judged(counted, labels), languages, **limits)
    counts = F.col("__counts")
    return _with_verdict(counted, cutoffs, languages).select(
        "doc_id", *(counts[name].alias(name) for name in _COUNTS), _base_failed(counts).alias("base_failed"),
        F.col("__kept").alias("kept"))


def keep_good(docs: DataFrame, labels: DataFrame, languages: Sequence[str] = LANGUAGES, **limits: float) -> DataFrame:
    """The rows of ``docs`` (doc_id, text, lang and others) that pass all rules,
    as quality_verdicts judges them."""
    cutoffs = reliable_checkpoint(rule_cutoffs(
        _judged(with_text_counts(docs.select("doc_id", "lang", "text")), labels), languages, **limits))
    return _with_verdict(with_text_counts(docs), cutoffs, languages).where("__kept").select(*docs.columns)
