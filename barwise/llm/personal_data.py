"""Personal data in texts: by pattern, and by the words before it.

Addresses and numbers of known forms are found by pattern. They then serve as
seeds: the two words before an identifier are a cue, such as "badge number". Cues
and the values after them form a graph. A cue is good if it is mostly followed by identifiers,
and by ones that are known or stand after other good cues; a value is as good as its
best cue. After some rounds, what looks like an identifier after a good cue is taken for one, whatever its form.

All steps are column expressions, joins and aggregates.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.llm.joins import broadcast_if_small
from barwise.session import stored

# For each kind what a text must hold to be searched, and the pattern. Each pattern matches what its plain form in the
# comment does. Possessive loops (++) and looks behind keep the search linear in very long words; \G lets a match
# start where the last one ended.
PATTERNS = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": ("@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    "ip": (r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    # [0-9]([ -]?[0-9])+
    "card": (r"[0-9][\x20-]?[0-9]", r"[0-9](?:[\x20-]?[0-9])++"),
    # \+[0-9][ ().0-9-]+[0-9]
    "phone": (r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]"),
}
#: The kind of what is found by the words before it, and the same for words that may be identifiers: with four digits or more.
OTHER = "other"
LOOKALIKE = (r"[0-9]", r"(?<![\p{L}0-9])(?<![\p{L}0-9][._/-])(?=[\p{L}0-9])(?:[\p{L}._/-]*+[0-9]){4,}+(?:[._/-]*+\p{L}++)*+")
#: Different values that a cue needs, the rounds of scoring, and the score from which a cue is trusted.
CUE_VALUES, ROUNDS, GOOD_CUE = 5, 3, 0.5

_MATCHES = "array<struct<start:int,end:int,value:string,cue:string>>"
_BLOCK = 64


def _sums_before(lengths: Column) -> Column:
    """For each number of an array the sum of those before it, in blocks so that long arrays stay cheap."""
    def total(part: Column) -> Column:
        return F.aggregate(part, F.lit(0), lambda a, b: a + b)

    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(lengths) - 1) / _BLOCK).cast("int")),
                         lambda i: F.struct(total(F.slice(lengths, F.lit(1), i * _BLOCK)).alias("before"), F.slice(lengths, i * _BLOCK + 1, F.lit(_BLOCK)).alias("own")))
    return F.flatten(F.transform(blocks, lambda block: F.transform(block.own, lambda _, i: block.before + total(F.slice(block.own, F.lit(1), i)))))


def _cue(before: Column) -> Column:
    """The last two words of a text, in lower case and without punctuation, or NULL."""
    found = F.regexp_extract_all(F.lower(F.right(before, F.lit(80))), F.lit(r"\p{L}+"), F.lit(0))
    return F.when(F.size(found) > 1, F.array_join(F.slice(found, F.lit(-2), F.lit(2)), " "))


def _with_matches(texts: DataFrame, name: str, pattern: str, hint: str) -> DataFrame:
    """Add an array of start, end, value and cue: the matches in the column text, from the left, that do not overlap."""
    names = texts.columns
    found = texts.select("*", F.when(F.col("text").rlike(hint), F.regexp_extract_all("text", F.lit(pattern), F.lit(0))).alias("_values"))
    some = F.size("_values") > 0
    # There is one gap more than values, the one behind the last value.
    gaps = F.slice(F.split("text", pattern, -1), F.lit(1), F.size("_values"))
    found = found.select("*", F.when(some, gaps).alias("_gaps"))
    lengths = F.zip_with("_gaps", "_values", lambda gap, value: F.length(gap) + F.length(value))
    found = found.select("*", F.when(some, _sums_before(lengths)).alias("_before"))

    def place(part: Column) -> Column:
        start = part.before + F.length(part.gap)
        return F.struct(start.alias("start"), (start + F.length(part.value)).alias("end"), part.value.alias("value"), _cue(part.gap).alias("cue"))

    parts = F.arrays_zip(F.col("_before").alias("before"), F.col("_gaps").alias("gap"), F.col("_values").alias("value"))
    return found.select(*names, F.coalesce(F.transform(parts, place), F.array().cast(_MATCHES)).alias(name))


def _passes_luhn(digits: Column) -> Column:
    """Whether every second digit from the right, doubled, and the others add up to a multiple of ten."""
    reverse = F.transform(F.split(F.reverse(digits), ""), lambda digit: digit.cast("int"))
    doubled = F.transform(reverse, lambda digit, i: F.when(i % 2 == 1, 2 * digit - F.when(digit > 4, 9).otherwise(0)).otherwise(digit))
    return F.aggregate(doubled, F.lit(0), lambda a, b: a + b) % 10 == 0


def _is_valid(kind: str, match: Column) -> Column:
    value, digits = match.value, F.regexp_replace(match.value, "[^0-9]", "")
    if kind == "ip":
        return ~value.rlike(r"(?:^|\.)0*(?:[1-9][0-9]{3,}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9])(?:\.|$)")
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), _passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def score_cues(links: DataFrame, uses: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """The columns cue and score, from 0 to 1.

    ``links`` has one row for each cue and value after it: cue, value, times (how often) and known
    (whether the value was found by pattern). ``uses`` has the column uses, how often each cue occurs at all.
    """
    shares = links.groupBy("cue").agg(F.sum("times").alias("followed")).join(uses, "cue")
    shares = broadcast_if_small(stored(shares.select("cue", (F.col("followed") / F.col("uses")).alias("share")), "cue-shares"))
    trusted = links.select("cue", "value", "known", F.col("known").cast("double").alias("trust"))
    while True:
        scores = trusted.groupBy("cue").agg(F.avg("trust").alias("trust")).join(shares, "cue")
        scores = stored(scores.select("cue", (F.col("trust") * F.least("share", F.lit(1.0))).alias("score")), "cue-scores")
        rounds -= 1
        if rounds <= 0:
            return scores
        # Values of known forms stay trusted; the others are as good as their best cue.
        unknown = links.filter("not known").select("cue", "value", "known")
        best = unknown.join(broadcast_if_small(scores), "cue").groupBy("value").agg(F.max("score").alias("trust"))
        trusted = links.filter("known").select("cue", "value", "known", F.lit(1.0).alias("trust")).union(unknown.join(best, "value").select("cue", "value", "known", "trust"))


def _uses(found: DataFrame, cues: DataFrame) -> DataFrame:
    """How often each cue stands in the texts."""
    words = found.select(F.regexp_extract_all(F.lower("row.text"), F.lit(r"\p{L}+"), F.lit(0)).alias("words")).filter(F.size("words") > 1)
    pairs = F.zip_with("words", F.slice("words", F.lit(2), F.size("words")), lambda first, last: F.concat(first, F.lit(" "), last))
    used = words.select(F.explode(pairs).alias("cue")).join(broadcast_if_small(cues.select("cue")), "cue")
    return used.groupBy("cue").agg(F.count("*").alias("uses"))


def _good_cues(found: DataFrame) -> DataFrame:
    """Cues that are mostly followed by identifiers."""
    def links_of(kind: str) -> Column:
        return F.transform(kind, lambda match: F.struct(match.cue.alias("cue"), match.value.alias("value"), F.lit(kind != OTHER).alias("known")))

    links = found.select(F.explode(F.flatten(F.array(*map(links_of, (*PATTERNS, OTHER))))).alias("link")).select("link.*").filter("cue is not null")
    links = stored(links.groupBy("cue", "value").agg(F.count("*").alias("times"), F.max("known").alias("known")), "cue-values")
    often = links.groupBy("cue").agg(F.count("*").alias("values"), F.max("known").alias("seeded"), F.sum("times").alias("followed"))
    often = stored(often.filter(F.col("values") >= CUE_VALUES), "cues")
    if often.filter("seeded").isEmpty():
        return often.select("cue").limit(0)

    # Most cues are common words, and the texts that have identifiers show it. More uses only lower a share, so
    # what is too common there already needs no count in the other texts.
    matched = F.size(F.concat(*[F.col(kind).start for kind in (*PATTERNS, OTHER)])) > 0
    uses = _uses(found.filter(matched), often)
    open_ = often.join(uses, "cue").filter(F.col("followed") >= GOOD_CUE * F.col("uses")).select("cue", "uses")
    open_ = stored(open_, "open-cues")
    if open_.isEmpty():
        return open_.select("cue")
    uses = open_.union(_uses(found.filter(~matched), open_)).groupBy("cue").agg(F.sum("uses").alias("uses"))
    return score_cues(stored(links.join(broadcast_if_small(open_.select("cue")), "cue"), "cue-links"), uses).filter(F.col("score") >= GOOD_CUE).select("cue")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add the column spans to ``docs``, which has a column text: kind, start and end of all personal data in it.

    The kinds are email, ip, card and phone, found by pattern, and other: words with four digits or more that
    stand after a cue learnt from these texts and overlap none of the former. Starts and ends count characters; ends are
    exclusive. Spans are ordered by kind as listed, then start. Spans of different kinds may overlap.

    NULL and empty texts have no spans. Equal texts get equal spans, and each repeated row counts when cues are
    scored. A column named spans is replaced, others stay as they are. Texts without data of known forms give no cues.
    """
    kept = docs.drop("spans")
    found = kept.select(F.struct(*[F.col(f"`{name}`") for name in kept.columns]).alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    for kind, (hint, pattern) in (PATTERNS | {OTHER: LOOKALIKE}).items():
        found = _with_matches(found, kind, pattern, hint)
    valid = [F.filter(kind, partial(_is_valid, kind)).alias(kind) for kind in PATTERNS]
    found = found.select(F.monotonically_increasing_id().alias("id"), "row", *valid, OTHER)
    known = F.flatten(F.array(*PATTERNS))
    apart = F.filter(OTHER, lambda word: ~F.exists(known, lambda match: (match.start < word.end) & (word.start < match.end)))
    found = stored(found.select("id", "row", *PATTERNS, apart.alias(OTHER)), "personal-data")

    words = found.select("id", F.explode(OTHER).alias("word")).select("id", "word", "word.cue")
    words = words.join(broadcast_if_small(_good_cues(found)), "cue").groupBy("id").agg(F.array_sort(F.collect_list("word")).alias("learnt"))
    all_found = found.join(broadcast_if_small(stored(words, "learnt-data")), "id", "left")

    def spans_of(kind: str, matches: str) -> Column:
        return F.transform(F.coalesce(matches, F.array().cast(_MATCHES)), lambda match: F.struct(F.lit(kind).alias("kind"), match.start.alias("start"), match.end.alias("end")))

    spans = [spans_of(kind, kind) for kind in PATTERNS]
    return all_found.select("row.*", F.flatten(F.array(*spans, spans_of(OTHER, "learnt"))).alias("spans"))
