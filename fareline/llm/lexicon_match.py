"""Document fingerprints by I-Match: hashes of a text's terms from a lexicon and from random parts of it.

The lexicon holds the terms whose inverse document frequency lies in a band:
words that many texts have say little, and words that hardly any other text has
(misspellings, ids) change first when a text is edited.  A text's terms from the
lexicon, distinct and sorted, are hashed as a whole, and once for each of many
random lexicon subsets.  An edit changes only the hashes of subsets that hold a
changed term, so the share of equal ones tells how alike two texts are.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.llm.lookup import HashTable, once

LEVELS = 12  # lexicon subsets of level k hold one in 2 ** (k + 5) terms
PARTS = 16  # subsets of a level
WHOLE = 16  # hexadecimal digits of the hash of all terms; each subset has two more
SPARSE = 10  # a level tells something while no more of its subsets are in use


def terms(text: Column) -> Column:
    """Distinct terms of a text as 64-bit hashes: lower-cased runs of letters and digits."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.array_distinct(F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w)))


def fit_lexicon(docs: DataFrame, min_share: float = 0.001, max_share: float = 0.05) -> HashTable:
    """The terms that at least ``min_share`` and at most ``max_share`` of all texts have, and at least two.

    Document frequencies are counted over all rows, whole texts.  As every term
    stands in ``min_share`` of the texts, the lexicon has at most the mean number
    of distinct terms of a text divided by ``min_share``, however many texts
    there are; so it can go to the driver and to every task.
    """
    texts = docs.select(F.col("text").cast("string").alias("text"))
    n = texts.count()
    frequencies = texts.select(F.explode(terms(F.col("text"))).alias("term")).groupBy("term").count()
    band = frequencies.where(F.col("count").between(max(2, min_share * n), max(2, max_share * n))).select("term")
    return HashTable(band.toPandas()["term"].to_numpy(np.int64))


def fingerprint(text: Column, lexicon: HashTable) -> Column:
    """A text's fingerprint: 16 hexadecimal digits for all its terms and two for each lexicon subset.

    A subset's digits are 00 if the text has none of its terms.  A text without
    any term of the lexicon is judged by all its terms.  Texts with equal terms
    have equal fingerprints; NULL counts as the empty text.
    """
    def subset(members: Column) -> Column:
        code = F.pmod(F.xxhash64(members), F.lit(255)) + 1
        return F.when(F.size(members) == 0, "00").otherwise(F.lpad(F.lower(F.hex(code)), 2, "0"))

    def level(state: Column, k: Column) -> Column:
        # Half of the terms that are left belong to this level, by one bit of their hash; four others name the subset.
        drawn = F.filter(state["left"], lambda t: F.getbit(t, k) == 1)
        parts = F.transform(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda p: subset(
            F.filter(drawn, lambda t: F.shiftrightunsigned(t, LEVELS).bitwiseAND(PARTS - 1) == p)))
        return F.struct(F.filter(state["left"], lambda t: F.getbit(t, k) == 0).alias("left"),
                        F.concat(state["digits"], F.array_join(parts, "")).alias("digits"))

    def digits(used: Column) -> Column:
        start = F.struct(used.alias("left"), F.lpad(F.lower(F.hex(F.xxhash64(used))), WHOLE, "0").alias("digits"))
        return F.aggregate(F.sequence(F.lit(0), F.lit(LEVELS - 1)), start, level, lambda s: s["digits"])

    def known(found: Column) -> Column:
        return once(lexicon.members(found), lambda held: F.when(F.size(held) > 0, held).otherwise(found))

    return once(once(F.array_sort(terms(text)), known), digits)


def likeness(one: Column, other: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1: the share of equal subset hashes.

    Only sparse levels count, whose subsets hold about one term of either text;
    the share then estimates how many of their terms both texts have.
    """
    def compare(both: Column) -> Column:
        def level(state: Column, k: Column) -> Column:
            at = F.lit(WHOLE + 1) + k * PARTS * 2
            pairs = F.transform(F.sequence(at, at + PARTS * 2 - 2, F.lit(2)), lambda i: F.struct(
                *(F.substring(both[x], i, F.lit(2)).alias(x) for x in ("a", "b"))))
            return once(F.filter(pairs, lambda x: (x["a"] != "00") | (x["b"] != "00")), lambda used: F.when(
                F.size(used) > SPARSE, state).otherwise(F.struct(
                    (state["used"] + F.size(used)).alias("used"),
                    (state["same"] + F.size(F.filter(used, lambda x: x["a"] == x["b"]))).alias("same"))))

        none = F.struct(F.lit(0).alias("used"), F.lit(0).alias("same"))
        share = F.aggregate(F.sequence(F.lit(0), F.lit(LEVELS - 1)), none, level,
                            lambda s: F.coalesce(F.try_divide(s["same"], s["used"]), F.lit(0.0)))
        return F.when(both["a"] == both["b"], 1.0).otherwise(share)

    return once(F.struct(one.alias("a"), other.alias("b")), compare)


def fingerprint_documents(docs: DataFrame, lexicon: HashTable | None = None, **band) -> DataFrame:
    """Every row of ``docs`` as a struct ``doc`` with the fingerprint of its text.

    The lexicon comes from the same documents unless given.  NULL and blank
    texts share the fingerprint of no terms; repeated rows repeat; no column
    name can clash.
    """
    lexicon = lexicon or fit_lexicon(docs, **band)
    return docs.select(F.struct("*").alias("doc"), fingerprint(F.col("text").cast("string"), lexicon).alias("fingerprint"))
