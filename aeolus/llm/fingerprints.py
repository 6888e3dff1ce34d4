"""Fingerprints of texts by consistent weighted sampling.

Every word of a text has its count as weight. For each of a fingerprint's samples,
a word draws two gamma numbers and a uniform one from its own hash, which make up
a value that depends on word and weight alone; the smallest value is the sample.
Two texts agree in a sample as often as their generalised Jaccard similarity says:
the sum of the smaller counts over the sum of the larger ones.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES = 36
DIGITS = 4  # hexadecimal digits of one sample


def sample_value(term: Column, log_weight: Column, sample: int) -> Column:
    """Logarithm of a weighted term's value in one sample; null for a null weight.

    A gamma number of shape 2 is minus the logarithm of two uniform numbers'
    product. The four uniform numbers have 12 bits of one hash each, the rest of
    it shifts the weight's grid.
    """
    drawn = F.xxhash64(term, F.lit(sample))
    uniform = lambda bit: F.shiftrightunsigned(drawn, bit).bitwiseAND(F.lit(4095)) + 1
    gamma = lambda bit: F.lit(24 * math.log(2) + 1e-9) - F.log((uniform(bit) * uniform(bit + 12)).cast("double"))
    r, beta = gamma(0), F.shiftrightunsigned(drawn, 48) / F.lit(65536.0)
    return F.log(gamma(24)) - r * (F.floor(log_weight / r + beta) - beta + 1)


def weighted_fingerprints(texts: DataFrame, keys: list[str], text: str = "text", samples: int = SAMPLES) -> DataFrame:
    """``keys`` and ``fingerprint`` for each distinct key of ``texts``.

    A fingerprint is a string with four hexadecimal digits for each sample. It
    covers the whole text (of all rows with the key, where several share it), as
    words between ASCII white space. Null, empty and blank texts have all zeros;
    an empty table gives an empty one. Other columns are left out. Rows already
    partitioned by one of the keys aren't shuffled again.
    """
    words = F.explode_outer(F.split(F.translate(F.col(text), "\t\n\x0b\x0c\r", "     "), " "))
    weight = F.when(F.col("cws_term") != 0, F.log(F.count(F.lit(1)).cast("double")))
    terms = (texts.select(*keys, words.alias("cws_word"))
             .select(*keys, F.when(F.col("cws_word") != "", F.xxhash64("cws_word")).otherwise(0).alias("cws_term"))
             .groupBy(*keys, "cws_term").agg(weight.alias("cws_weight")))
    least = [F.min(sample_value(F.col("cws_term"), F.col("cws_weight"), i)).alias(f"cws_{i}") for i in range(samples)]
    digits = [F.when(F.col(f"cws_{i}").isNull(), "0" * DIGITS)
              .otherwise(F.lpad(F.hex(F.pmod(F.xxhash64(f"cws_{i}"), F.lit(16 ** DIGITS - 1)) + 1), DIGITS, "0"))
              for i in range(samples)]
    return terms.groupBy(*keys).agg(*least).select(*keys, F.lower(F.concat(*digits)).alias("fingerprint"))


def likeness(a: Column, b: Column, samples: int = SAMPLES) -> Column:
    """Share of samples in which two fingerprints agree: 0 to 1."""
    at = lambda print_, i: F.substring(print_, i * DIGITS + 1, DIGITS)
    same = [F.when(at(a, i) == at(b, i), 1).otherwise(0) for i in range(samples)]
    return sum(same[1:], same[0]) / F.lit(float(samples))
