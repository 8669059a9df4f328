"""Language identification by rank-order profiles.

The profile of a language lists its most frequent letter n-grams in order of
frequency.  A document gets the same kind of list, and the language whose list
is nearest by out-of-place distance wins: the sum, over the document's n-grams,
of how far each one's rank lies from its rank in the language's profile.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

PROFILE = 400  # n-grams of a profile, of documents and of languages
UNKNOWN = "und"
_BITS = 21  # of a code point; three fit into a key


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point, itself if it is a letter, else 0."""
    codes = np.zeros(sys.maxunicode + 1, dtype=np.int64)
    codes[[c for c in range(sys.maxunicode + 1) if unicodedata.category(chr(c))[0] == "L"]] = 1
    return codes * np.arange(sys.maxunicode + 1)


def letter_grams(text: str) -> np.ndarray:
    """Keys of all letters, pairs and triples of ``text`` in lower case; one 0 stands for what is between words."""
    codes = _letters()[np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)]
    codes = np.concatenate([[0], codes, [0]])
    codes = codes[np.concatenate([[True], (codes[1:] != 0) | (codes[:-1] != 0)])]
    one = codes[codes > 0]
    two = codes[:-1] << _BITS | codes[1:]
    three = codes[:-2] << 2 * _BITS | codes[1:-1] << _BITS | codes[2:]
    return np.concatenate([one, two[two >= 1 << _BITS], three[codes[1:-1] > 0]])


def _profile(text: str) -> np.ndarray:
    """The most frequent n-grams of a text, most frequent first; ties go to the smaller key."""
    keys, counts = np.unique(letter_grams(text), return_counts=True)
    return keys[np.argsort(-counts, kind="stable")[:PROFILE]]


def learn_profiles(df: DataFrame, text: str, language: str) -> DataFrame:
    """``language``, ``gram`` and ``rank`` (from 0) of the PROFILE most frequent n-grams of each language.

    All rows count, except those with a null text or language.
    """
    rows = df.select(F.col(language).alias("language"), F.col(text).alias("text")).dropna()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            frame = batch.to_pandas()
            for name, texts in frame.groupby("language")["text"]:
                for some in _portions(texts):
                    keys, counts = np.unique(np.concatenate([letter_grams(t) for t in some]), return_counts=True)
                    yield pa.RecordBatch.from_pydict({"language": pa.array([name] * len(keys), pa.string()), "gram": keys, "n": counts})

    grams = rows.mapInArrow(count, "language string, gram long, n long").groupBy("language", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(W.partitionBy("language").orderBy(F.desc("n"), "gram")) - 1
    return grams.withColumn("rank", rank).where(F.col("rank") < PROFILE).select("language", "gram", "rank")


def _portions(texts: pd.Series, characters: int = 2_000_000) -> Iterator[list[str]]:
    some, n = [], 0
    for t in texts:
        some.append(t)
        n += len(t)
        if n >= characters:
            yield some
            some, n = [], 0
    if some:
        yield some


def predict_language(df: DataFrame, text: str, profiles: DataFrame) -> Column:
    """A column with the struct ``language``, ``score`` for the texts of ``df``.

    ``score`` is 1 if document and language rank the same n-grams alike and 0 if
    they share none.  A text that is null or has no letter is ``und`` with score
    0, and so is every text if there are no profiles.  Ties go to the language
    that comes first by name.
    """
    known = profiles.orderBy("language", "rank").toPandas()  # PROFILE rows for each language
    names = sorted(known["language"].unique())
    grams = np.unique(known["gram"].to_numpy(dtype=np.int64))
    ranks = np.full((len(grams) + 1, len(names)), -1, dtype=np.int64)
    for k, name in enumerate(names):
        own = known[known["language"] == name]
        ranks[np.searchsorted(grams, own["gram"]), k] = own["rank"]

    def nearest(document: str | None) -> tuple[str, float]:
        own = _profile(document) if document and names else grams[:0]
        if not len(own):
            return UNKNOWN, 0.0
        at = np.searchsorted(grams, own)
        at[at < len(grams)] = np.where(grams[at[at < len(grams)]] == own[at < len(grams)], at[at < len(grams)], len(grams))
        there = ranks[at]
        apart = np.where(there < 0, PROFILE, np.abs(there - np.arange(len(own))[:, None])).sum(axis=0)
        best = int(np.argmin(apart))
        return names[best], 1.0 - apart[best] / (PROFILE * len(own))

    @F.pandas_udf("language string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([nearest(t) for t in texts], columns=["language", "score"])

    # Marked so that a filter on the result isn't pushed below it, which would run the prediction twice.
    return predict.asNondeterministic()(F.col(text))
