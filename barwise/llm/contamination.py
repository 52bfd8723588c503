"""Benchmark items inside training documents, found by containment of word shingles.

Items are short and documents long, so their overall similarity says little.
What counts is the share of an item's shingles that a document holds. Items
are partitioned by size: one with n shingles keeps its lowest (1 - threshold) * n + 1
shingle hashes, a minimum-hash sketch. A document that holds ``threshold`` of the item holds
one of those at least. Documents are looked up by all of their shingles, whatever
their length, and each hit is then verified on the full sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.llm.joins import broadcast_if_small
from barwise.session import stored

SHINGLE_WORDS = 5


def word_hashes(text: Column) -> Column:
    """Hashes of the lower-case words between white space and ASCII punctuation."""
    found = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\s\p{Punct}]+"), "")
    return F.transform(found, lambda word: F.xxhash64(word))


def shingle_hashes(text: Column, length: int = SHINGLE_WORDS) -> Column:
    """Hashes of all runs of ``length`` words; shorter texts have none."""
    def runs(words: Column) -> Column:
        run = F.transform(F.sequence(F.lit(0), F.size(words) - length),
                          lambda i: F.xxhash64(*[F.get(words, i + offset) for offset in range(length)]))
        return F.when(F.size(words) >= length, run).otherwise(F.array().cast("array<bigint>"))

    # As the element of an array, the words are computed once and not for each run.
    return F.flatten(F.transform(F.array(word_hashes(text)), runs))


def contaminated(docs: DataFrame, items: DataFrame, threshold: float = 0.8, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Pairs of a document and a benchmark item of which it holds ``threshold`` or more.

    Takes doc_id and text of ``docs`` and item_id and text of ``items``. Returns
    doc_id, item_id and containment, the share of the item's different shingles
    found in the document, once for every input row of the document. Items that are
    NULL or have fewer words than a shingle are too short to be evidence and match
    nothing. Repeated items count once for each item_id. Rows without an id are matched like others.
    """
    sized = items.select("item_id", F.array_distinct(shingle_hashes(F.col("text"), shingle_words)).alias("shingles"))
    sized = stored(sized.filter(F.size("shingles") > 0).distinct().withColumn("item", F.xxhash64("item_id", "shingles")), "items")
    needed = F.floor((1 - threshold) * F.size("shingles") + 1e-9).cast("int") + 1
    sketches = stored(sized.select("item", F.explode(F.slice(F.array_sort("shingles"), 1, needed)).alias("shingle")), "item-sketches")

    keyed = docs.select("doc_id", "text").withColumn("key", F.xxhash64("text"))
    looked_up = keyed.select("key", F.explode(shingle_hashes(F.col("text"), shingle_words)).alias("shingle"))
    hits = stored(looked_up.join(broadcast_if_small(sketches), "shingle").select("key", "item").distinct(), "hits")

    texts = keyed.join(broadcast_if_small(hits.select("key").distinct()), "key", "left_semi")
    pairs = texts.withColumn("held", shingle_hashes(F.col("text"), shingle_words)).drop("text").join(hits, "key").join(sized, "item")
    share = F.size(F.array_intersect("shingles", "held")) / F.size("shingles")
    return pairs.select("doc_id", "item_id", share.alias("containment")).filter(F.col("containment") >= threshold - 1e-9)
