"""Quality rules whose cutoffs bound the loss of good documents.

A rule rejects a document whose signal exceeds a cutoff. Each cutoff is chosen
on labelled documents, separately for every stratum (language), so that with
probability ``1 - risk`` no stratum loses more than ``max_loss`` of its good
documents. For every stratum, rule and candidate cutoff, the exact binomial
probability of seeing so few rejected good documents, were the true loss at
its limit, must not exceed the risk. The risk is shared out over strata and
rules (Bonferroni); within a rule stricter cutoffs are tried only after laxer
ones have passed, which costs no further risk. Of the cutoffs that pass, the
one that rejects the most bad documents beyond the good ones is taken; where
none passes or helps, the rule rejects nothing.

Everything runs as DataFrame expressions. Words are runs of characters other
than space and U+0009 to U+000D.

Edge cases: a null text has no words. A document without a stratum belongs to
the stratum "". Equal texts count once among the labelled documents, since the
bound needs independent ones; labels that disagree about one text or document
count as bad. Without labels nothing is rejected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The white space between words; the space itself first.
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: Words in a window; a window found twice marks repetition.
WINDOW = 8

#: Signals and their candidate cutoffs, from lax to strict.
RULES: dict[str, tuple[float, ...]] = {
    "symbols_per_word": (2.0, 1.0, 0.7, 0.5, 0.35, 0.25, 0.18, 0.12, 0.08, 0.05),
    "duplicate_lines": (0.7, 0.5, 0.4, 0.3, 0.2, 0.15, 0.1, 0.05),
    "repeated_words": (0.29, 0.25, 0.2, 0.15, 0.1, 0.07, 0.05, 0.03),
    "echoed_words": (0.7, 0.5, 0.4, 0.3, 0.2, 0.15, 0.1, 0.07),
}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it occurs."""
    return F.transform(F.array(value), body)[0]


def _repeated(words: Column) -> Column:
    """Number of words inside windows that occur twice or more."""
    def windows(hashes: Column) -> Column:
        # Element by element: slice() would copy the whole array each time.
        starts = F.sequence(F.lit(0), F.size(hashes) - WINDOW)
        return F.transform(starts, lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(WINDOW))))

    def starts_of_repeats(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return _let(
            ordered,
            lambda s: F.sort_array(F.transform(
                F.filter(s, lambda x, k: F.coalesce(F.get(s, k - 1)["h"] == x["h"], F.lit(False))
                         | F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False))),
                lambda x: x["i"],
            )),
        )

    def covered(starts: Column) -> Column:
        """Words in the union of the windows that begin at ``starts``."""
        return F.aggregate(
            starts,
            F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")),
            lambda a, i: F.struct(
                (a["words"] + i + WINDOW - F.greatest(a["end"], i)).alias("words"), (i + WINDOW).alias("end")
            ),
            lambda a: a["words"],
        )

    return F.when(
        F.size(words) > WINDOW,
        _let(
            _let(F.transform(words, lambda w: F.xxhash64(w)), windows),
            lambda found: F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0)).otherwise(
                covered(starts_of_repeats(found))
            ),
        ),
    ).otherwise(F.lit(0))


def _count(text: Column, characters: str) -> Column:
    """Occurrences of the characters; plain replacement scans bytes."""
    return sum(F.length(text) - F.length(F.replace(text, F.lit(c), F.lit(""))) for c in characters)


def _words(text: Column) -> Column:
    for space in SPACES[1:]:
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def measure(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Counts and rule signals of every text, beside the columns ``keep``."""
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    counted = docs.select(
        *keep,
        F.xxhash64(body).alias("text_hash"),
        _count(body, SYMBOLS).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.struct(
            F.size(x).alias("all"), (F.size(x) - F.size(F.array_distinct(x))).alias("again")
        )).alias("_lines"),
        _let(_words(body), lambda w: F.struct(
            F.size(w).alias("all"),
            F.length(F.array_join(w, "")).alias("chars"),
            _repeated(w).alias("repeated"),
            F.size(F.filter(w, lambda x, i: F.coalesce(F.get(w, i - 1) == x, F.lit(False)))).alias("echoed"),
        )).alias("_words"),
    )
    per_word = lambda n: F.coalesce(F.try_divide(n, F.col("_words.all")), F.lit(0.0)).cast("double")
    return counted.select(
        *keep,
        "text_hash",
        F.col("_words.all").cast("long").alias("n_words"),
        F.col("_words.chars").cast("long").alias("word_chars"),
        "n_symbols",
        F.col("_lines.again").cast("long").alias("n_dup_lines"),
        F.col("_words.repeated").cast("long").alias("n_repeat_words"),
        per_word(F.col("n_symbols")).alias("symbols_per_word"),
        F.coalesce(F.try_divide("_lines.again", "_lines.all"), F.lit(0.0)).cast("double").alias("duplicate_lines"),
        per_word(F.col("_words.repeated")).alias("repeated_words"),
        per_word(F.col("_words.echoed")).alias("echoed_words"),
    )


def base_failed() -> Column:
    """Too short, or more than 30 in 100 words lie in repeated windows."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def binomial_tail(rejected: Column, good: Column, loss: float) -> Column:
    """Exact probability of at most ``rejected`` among ``good`` at rate ``loss``
    (1 where that many are to be expected anyway)."""
    odds = F.log(F.lit(loss / (1 - loss)))
    first = good * F.log(F.lit(1 - loss))
    terms = F.aggregate(
        F.when(rejected > 0, F.sequence(F.lit(1).cast("long"), rejected)).otherwise(F.array().cast("array<long>")),
        F.struct(first.alias("log"), F.exp(first).alias("sum")),
        lambda a, i: _let(
            a["log"] + F.log((good - i + 1) / i) + odds, lambda log: F.struct(log.alias("log"), (a["sum"] + F.exp(log)).alias("sum"))
        ),
        lambda a: a["sum"],
    )
    return F.when(rejected >= good * loss, F.lit(1.0)).otherwise(terms)


def labelled_signals(measured: DataFrame, labels: DataFrame, stratum: str = "stratum") -> DataFrame:
    """Signals of the labelled documents that pass the base rules, once per
    stratum and text. ``labels`` has doc_id and quality (1: good)."""
    good = labels.groupBy("doc_id").agg((F.min("quality") == 1).alias("good")).where("good IS NOT NULL")
    return (
        measured.where(~base_failed())
        .join(good, "doc_id")
        .groupBy(stratum, "text_hash")
        .agg(F.min("good").alias("good"), *(F.max(name).alias(name) for name in RULES))
    )


def choose_cutoffs(
    labelled: DataFrame, stratum: str = "stratum", good: str = "good", max_loss: float = 0.02, risk: float = 0.05
) -> DataFrame:
    """One row per stratum with ``cutoffs``, a map from rule to cutoff.

    ``labelled`` holds the signals of documents that pass the base rules, and
    whether each is good.
    """
    levels = F.array(*(
        F.struct(F.lit(name).alias("rule"), sum((F.col(name) > c).cast("int") for c in cuts).alias("level"))
        for name, cuts in RULES.items()
    ))
    counts = (
        labelled.select(stratum, good, F.explode(levels).alias("r"))
        .groupBy(stratum, "r.rule", "r.level")
        .agg(F.count_if(F.col(good)).alias("good"), F.count_if(~F.col(good)).alias("bad"))
    )
    # A document at level n exceeds the n strictest cutoffs, the smallest ones.
    cuts = F.create_map(*(x for name, c in RULES.items() for x in (F.lit(name), F.array(*map(F.lit, sorted(c))))))
    whole = Window.partitionBy(stratum, "rule")
    above = whole.orderBy(F.desc("level")).rowsBetween(Window.unboundedPreceding, 0)
    tests = len(RULES) * max(1, labelled.select(stratum).distinct().count())
    tested = (
        counts.select(
            stratum, "rule", "level",
            F.sum("good").over(above).alias("lost"),
            F.sum("bad").over(above).alias("caught"),
            F.sum("good").over(whole).alias("all_good"),
        )
        .where("level > 0")
        .where(binomial_tail(F.col("lost"), F.col("all_good"), max_loss / len(RULES)) <= risk / tests)
        .where("caught > lost")
    )
    return (
        tested.groupBy(stratum, "rule")
        .agg(F.max_by("level", F.struct(F.col("caught") - F.col("lost"), F.col("level"))).alias("level"))
        .select(stratum, "rule", F.get(cuts[F.col("rule")], F.col("level") - 1).alias("cutoff"))
        .groupBy(stratum)
        .agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))
    )


def rejected_by(cutoffs: str = "cutoffs") -> Column:
    """Names of the rules that reject a measured document."""
    return F.array_compact(F.array(*(
        F.when(F.col(name) > F.col(cutoffs)[name], F.lit(name)) for name in RULES
    )))


def judge(measured: DataFrame, cutoffs: DataFrame, stratum: str = "stratum") -> DataFrame:
    """Add base_failed, rejected_by and kept to measured documents."""
    return (
        measured.join(cutoffs, stratum, "left")
        .withColumn("base_failed", base_failed())
        .withColumn("rejected_by", F.coalesce(rejected_by(), F.array().cast("array<string>")))
        .withColumn("kept", ~F.col("base_failed") & (F.size("rejected_by") == 0))
        .drop("cutoffs")
    )
