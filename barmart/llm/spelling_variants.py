"""Words that differ in one letter, grouped under their most frequent spelling.

Each word is marked with a terminator and turned into all its rotations.  A
letter at the end of a rotation can be left out: what remains is a prefix
shared with every word that has another letter there, and it is the whole
rotation of the word without that letter.  So after sorting the prefixes, words
one edit apart stand in one group, which holds at most one word for each letter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barmart.llm.stash import stash
from barmart.operators.numbering import number_rows

_RUNS = "[A-Za-z\\u00C0-\\u00FF]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_END = "$"
_LONG = 100


def _with_slips(doc_id: Column, run: Column, every: int) -> Column:
    """The run without one letter where a hash of id and run is divisible by ``every``; a null id leaves it whole."""
    h = F.crc32(F.concat(doc_id.cast("string"), F.lit(":"), run))
    at = (h % F.length(run)).cast("int")
    return F.when(h % every == 0, F.concat(F.substring(run, F.lit(1), at), F.substring(run, at + 2, F.length(run)))).otherwise(run)


def vocabulary(docs: DataFrame, shortest: int = 6, least: int = 5, slip_every: int | None = 199) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, of words with ``shortest`` letters that occur ``least`` times.

    Words are runs of Latin letters with A-Z in lower case.  With
    ``slip_every``, about one run in so many loses a letter first, chosen by a
    hash of the document's id and the run, which gives known misspellings to
    measure by; ``None`` takes the texts as they are.
    """
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(_RUNS), 0)).alias("run"))
    runs = runs.where(F.length("run") >= shortest).select("doc_id", F.translate("run", _UPPER, _LOWER).alias("run"))
    word = F.col("run") if slip_every is None else _with_slips(F.col("doc_id"), F.col("run"), slip_every)
    return runs.select(word.alias("word")).where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)


def neighbours(words: DataFrame) -> DataFrame:
    """``place``, ``n_near`` and ``best`` of each word with another one edit away, given ``word`` and its ``place``.

    ``n_near`` counts those words and ``best`` is the smallest place among them.
    """
    marked, at = F.concat("word", F.lit(_END)), F.col("at")
    turned = words.select("place", marked.alias("marked"), F.explode(F.sequence(F.lit(0), F.length("word"))).alias("at"))
    rotation = F.concat(F.substring("marked", at + 1, F.length("marked")), F.substring("marked", F.lit(1), at))
    letter, before = F.substring("marked", at, F.lit(1)), F.substring("marked", at - 1, F.lit(1))
    # Of equal letters in a row only the first counts as left out, so that each pair of words counts once.
    whole = F.struct(F.col("rotation").alias("prefix"), F.lit(False).alias("cut"), F.lit(True).alias("first"))
    short = F.expr("substring(rotation, 1, length(rotation) - 1)")
    cut = F.struct(short.alias("prefix"), F.lit(True).alias("cut"), ((at == 1) | (letter != before)).alias("first"))
    prefixes = turned.withColumn("rotation", rotation).select("place", F.inline(F.when(at == 0, F.array(whole)).otherwise(F.array(whole, cut))))
    # A digest stands for long prefixes; it has no terminator, so it equals no other prefix.
    prefixes = prefixes.withColumn("prefix", F.when(F.length("prefix") > _LONG, F.md5("prefix")).otherwise(F.col("prefix")))
    group = Window.partitionBy("prefix").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    scanned = prefixes.repartitionByRange("prefix").select(
        "place", "cut", "first",
        F.count_if("cut").over(group).alias("cuts"),
        F.count_if(F.col("cut") & F.col("first")).over(group).alias("firsts"),
        F.count_if(~F.col("cut")).over(group).alias("wholes"),
        F.nth_value("place", 1).over(group).alias("top"),
        F.nth_value("place", 2).over(group).alias("second"),
    )
    same_length = F.col("cuts") - 1 + F.when(F.col("first"), F.col("wholes")).otherwise(0)
    met = F.when(F.col("cut"), same_length).otherwise(F.col("firsts"))
    other = F.when(F.col("top") == F.col("place"), F.col("second")).otherwise(F.col("top"))
    return scanned.where("second IS NOT NULL").groupBy("place").agg(F.sum(met).alias("n_near"), F.min(other).alias("best"))


def _roots(links: DataFrame) -> DataFrame:
    """Follow ``place`` to ``up`` as far as it goes; each round doubles the steps taken."""
    links = stash(links, "forms")
    while True:
        further = links.select(F.col("place").alias("up"), F.col("up").alias("beyond"))
        moved = stash(links.join(further, "up", "left").select("place", F.coalesce("beyond", "up").alias("up"), "beyond"), "forms")
        links = moved.select("place", "up")
        if moved.where("beyond IS NOT NULL").isEmpty():
            return links


def spelling_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """Every word with its more frequent spelling, for distinct words and their counts ``n``.

    ``n_near`` is the number of words one inserted, deleted or replaced letter
    away.  ``form`` is the most frequent of them (the first in code-point order
    on ties) if it occurs at least ``ratio`` times as often, else null, with
    its count ``form_n``.  ``root`` follows the forms to the last one, or is the
    word itself.  The work for one word grows with the square of its length.
    """
    # Places follow falling counts, so the smallest place among neighbours is the most frequent one.
    words = stash(words.select((-F.col("n")).alias("less"), "word", "n"), "words")
    words = stash(number_rows(words, ["less", "word"], "place", 0).select("place", "word", "n"), "places")
    target = words.select(F.col("place").alias("best"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    near = stash(neighbours(words), "neighbours")
    forms = words.join(near, "place").join(target, "best").where(F.col("form_n") >= ratio * F.col("n"))
    forms = stash(forms.select("place", "best", "form", "form_n"), "forms")
    last = words.select(F.col("place").alias("up"), F.col("word").alias("root"))
    roots = _roots(forms.select("place", F.col("best").alias("up"))).join(last, "up").select("place", "root")
    found = words.join(near.select("place", "n_near"), "place", "left").join(forms.drop("best").join(roots, "place"), "place", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
