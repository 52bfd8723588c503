"""Licences in texts: runs of words compared with templates by the Dice coefficient of their word pairs.

Two sets of word pairs with a and b members have a coefficient of at most
2 * min(a, b) / (a + b). So only the templates of which a text holds enough
pairs are laid over it, and a text without any is read once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.llm.license_texts import NOTICES, TEXTS


def _once(value: Column, then: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once for all its uses in ``then``."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def word_pairs(text: Column) -> Column:
    """The pairs of neighbouring words in their order, in lower case and without punctuation, as hashes."""
    def pairs(words: Column) -> Column:
        return F.transform(F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))), lambda word, i: F.xxhash64(F.get(words, i), word))

    return _once(F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), ""), pairs)


def _runs(pairs: Column, template: Column, threshold: float) -> Column:
    """The runs of a text that match a template: as many pairs as it has, from each one on that both have."""
    def run(start: Column) -> Column:
        def score(own: Column) -> Column:
            shared = F.size(F.array_intersect(own, template.pairs))
            return F.struct(start.alias("start"), (start + template.length).alias("stop"), template.license.alias("license"),
                            shared.alias("shared"), (2 * shared / (F.size(own) + F.size(template.pairs))).alias("score"))

        return _once(F.array_distinct(F.slice(pairs, start + 1, template.length)), score)

    starts = F.transform(pairs, lambda pair, i: F.when(F.array_contains(template.pairs, pair), i))
    return F.filter(F.transform(F.array_compact(starts), run), lambda found: found.score >= threshold - 1e-9)


def _apart(runs: Column) -> Column:
    """Go through runs by start; of one and the last kept one that it overlaps, the one that shares more pairs stays."""
    def step(kept: Column, run: Column) -> Column:
        last = F.get(kept, F.size(kept) - 1)
        better = (run.shared > last.shared) | (run.shared == last.shared) & (run.score > last.score)
        return (F.when((F.size(kept) == 0) | (run.start >= last.stop), F.concat(kept, F.array(run)))
                .when(better, F.concat(F.slice(kept, 1, F.size(kept) - 1), F.array(run))).otherwise(kept))

    return F.aggregate(F.array_sort(runs), F.filter(runs, lambda run: F.lit(False)), step)


def find_licenses(docs: DataFrame, templates: list[tuple[str, str]] = [*NOTICES, *TEXTS], threshold: float = 0.8) -> DataFrame:
    """The licences that each document names: doc_id, license, notices and score, one row for each pair.

    Takes doc_id and text. Line breaks and punctuation do not matter. A template is laid over a text
    wherever a word pair of the text is also one of its own, and compared with as many pairs as it has. It matches if the
    coefficient is ``threshold`` or more. Of two matches that overlap, the one with more pairs of its template counts, then the
    higher coefficient, then the one that starts first, is shorter or comes first by name. notices is the number of matches,
    score their highest coefficient. Documents without a match, also NULL and empty texts, have no row. Rows that
    repeat a doc_id add up.
    """
    spark = docs.sparkSession
    known = spark.createDataFrame(templates, "license string, text string").select("license", word_pairs(F.col("text")).alias("pairs"))
    known = known.filter(F.size("pairs") > 0).collect()
    if not known:
        return docs.select("doc_id", F.lit("").alias("license"), F.lit(0).cast("long").alias("notices"), F.lit(0.0).alias("score")).limit(0)

    def constant(hashes: set[int]) -> Column:
        return F.split(F.lit(" ".join(map(str, sorted(hashes)))), " ").cast("array<long>")

    bound = threshold / (2 - threshold)
    laid = F.array(*(F.struct(F.lit(row.license).alias("license"), F.lit(len(row.pairs)).alias("length"), constant(set(row.pairs)).alias("pairs"),
                              F.lit(bound * len(set(row.pairs)) - 1e-9).alias("least")) for row in known))

    def matches(pairs: Column) -> Column:
        def fitting(held: Column) -> Column:
            return F.filter(laid, lambda template: (F.size(held) >= template.least) & (F.size(F.array_intersect(held, template.pairs)) >= template.least))

        held = F.array_intersect(pairs, constant(set().union(*(row.pairs for row in known))))
        return _once(F.flatten(F.transform(_once(held, fitting), lambda template: _runs(pairs, template, threshold))), _apart)

    # The outer form keeps Spark from computing the matches a second time to filter by them.
    found = docs.select("doc_id", F.explode_outer(_once(word_pairs(F.col("text")), matches)).alias("run")).filter("run IS NOT NULL")
    return found.groupBy("doc_id", F.col("run.license").alias("license")).agg(F.count("*").alias("notices"), F.max("run.score").alias("score"))
