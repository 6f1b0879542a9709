"""Fingerprints of texts by consistent weighted sampling.

A text is a set of words weighted by how often it has them. Each of a
fingerprint's samples draws one word and a level of its weight, always the same
for the same text. Two texts have equal samples as often as their generalised
Jaccard similarity says: the sum of the smaller weights over that of the larger.

For a sample, a word has two gamma variates (r and c) and a uniform one (b),
all fixed by hashing. Its weight is rounded down to a level on a grid of step r
and offset b, on a scale of logarithms, and the word with the least
``c / exp(level + r)`` is drawn. That cost differs for each word and level, so it
stands for both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES = 32
# Long words, and texts without spaces, count in pieces of so many characters.
_PIECE = r"[^\x20\x09-\x0D]{1,16}"
_DIGITS = 4


def _cost(word: Column, weight: Column, number: int) -> Column:
    """Logarithm of a word's cost in one sample; ``weight`` is a logarithm too."""
    drawn = F.xxhash64(word, F.lit(number))

    def uniform(shift: int, bits: int) -> Column:
        part = F.shiftrightunsigned(drawn, shift).bitwiseAND((1 << bits) - 1)
        return (part + F.lit(0.5)) * F.lit(2.0 ** -bits)

    r = -F.log(uniform(52, 12) * uniform(40, 12))
    c = -F.log(uniform(30, 10) * uniform(20, 10))
    b = uniform(0, 20)
    return F.log(c) - r * (F.floor(weight / r + b) - b + 1)


def _weighted_words(texts: DataFrame, key: list[str], text: str) -> DataFrame:
    pieces = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_PIECE), F.lit(0))
    words = texts.select(*key, F.explode_outer(pieces).alias("_word")).select(
        *key, F.xxhash64("_word").alias("_word"))
    return words.groupBy(*key, "_word").agg(F.count(F.lit(1)).alias("_times"))


def common_costs(texts: DataFrame, key: list[str], text: str = "text", most: int = 32_768
                 ) -> DataFrame:
    """Costs of the ``most`` commonest words of some texts, each with its number in a text.

    They save ``fingerprints`` most logarithms, and don't change its result. A
    sample of the texts will do. The table takes 9 MB at most.
    """
    common = (_weighted_words(texts, key, text).groupBy("_word", "_times")
              .agg(F.count(F.lit(1)).alias("_texts"))
              .orderBy(F.desc("_texts"), "_word", "_times").limit(most))
    return common.select("_word", "_times", *[
        _cost(F.col("_word"), F.log("_times"), k).alias(f"_{k}") for k in range(SAMPLES)])


def fingerprints(texts: DataFrame, key: list[str], common: DataFrame, text: str = "text"
                 ) -> DataFrame:
    """``key`` with ``fingerprint``, 128 hexadecimal digits, for each key.

    Words stand between ASCII white space; case and punctuation count. Equal
    texts have equal fingerprints. NULL, empty and wordless texts are alike and
    differ from all others. Rows that share a key count as one text; NULL is a
    key like any other. ``common`` comes from ``common_costs``. A table already
    distributed by some of the key columns isn't shuffled.
    """
    words = _weighted_words(texts, key, text).join(F.broadcast(common), ["_word", "_times"], "left")
    drawn = words.groupBy(*key).agg(*[
        F.min(F.coalesce(f"_{k}", _cost(F.col("_word"), F.log("_times"), k))).alias(f"_{k}")
        for k in range(SAMPLES)])
    digits = [F.lpad(F.hex(F.xxhash64(f"_{k}").bitwiseAND(0xFFFF)), _DIGITS, "0")
              for k in range(SAMPLES)]
    return drawn.select(*key, F.lower(F.concat(*digits)).alias("fingerprint"))


def likeness(one: Column, other: Column) -> Column:
    """Estimated generalised Jaccard similarity of two texts by their fingerprints.

    The standard error is 0.09 at most. NULL if either fingerprint is.
    """
    def digits(of: Column, k: int) -> Column:
        return F.substring(of, k * _DIGITS + 1, _DIGITS)

    equal = F.lit(0)
    for k in range(SAMPLES):
        equal = equal + (digits(one, k) == digits(other, k)).cast("int")
    return equal / F.lit(float(SAMPLES))
