"""Fill-in-the-middle training texts: a text's middle part moves to its end, between markers.

Texts are cut between units: runs of ASCII letters, and single characters
otherwise.  Units are found eight bytes at a time.  UTF-8 is viewed as 64-bit
words, arithmetic marks the last byte of each unit, the marks of a word are
counted at once, and a running count leads to the word that holds a wanted unit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARKERS = ("<P>", "<S>", "<M>")  # before prefix, suffix and middle
_TOP = np.uint64(0x8080808080808080)  # top bit of each byte


def _every(byte: int) -> np.uint64:
    return np.uint64(byte * 0x0101010101010101)


def _letters(words: np.ndarray) -> np.ndarray:
    """Top bit of each byte that holds an ASCII letter."""
    low = (words | _every(0x20)) & ~_TOP  # lower case; no sum below carries into the next byte
    return (low + _every(0x80 - ord("a"))) & ~(low + _every(0x7F - ord("z"))) & ~words & _TOP


def _continuing(words: np.ndarray) -> np.ndarray:
    """Top bit of each byte that continues a character (binary 10......)."""
    return words & ~(words << np.uint64(1)) & _TOP


def _next_byte(marks: np.ndarray) -> np.ndarray:
    """Marks moved to the byte before them, across words."""
    moved = marks >> np.uint64(8)
    moved[:-1] |= marks[1:] << np.uint64(56)
    return moved


def unit_ends(text: bytes) -> np.ndarray:
    """Words of ``text`` (little-endian, filled up with zeros) with the top bit set in the last byte of each unit."""
    words = np.frombuffer(text + bytes(-len(text) % 8), dtype="<u8")
    letters = _letters(words)
    ends = ~(letters & _next_byte(letters)) & ~_next_byte(_continuing(words)) & _TOP
    if len(text) % 8:
        ends[-1] &= np.uint64((1 << 8 * (len(text) % 8)) - 1)
    return ends


def cut_after(ends: np.ndarray, counts: np.ndarray, unit: int) -> int:
    """Bytes up to and including the ``unit``-th unit (0: none); ``counts`` is the running count of ``ends``."""
    if unit == 0:
        return 0
    word = int(np.searchsorted(counts, unit))
    marks = int(ends[word])
    for _ in range(unit - 1 - (int(counts[word - 1]) if word else 0)):
        marks &= marks - 1
    return 8 * word + (marks & -marks).bit_length() // 8


def _cuts(texts: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    """Units of a text, and the bytes before the earlier and the later of two random cuts."""
    for batch in texts:
        rows = []
        for text, one, other in zip(*batch):
            if not text:
                rows.append((0, 0, 0))
                continue
            ends = unit_ends(text.encode())
            counts = np.cumsum(np.bitwise_count(ends), dtype=np.int64)
            n = int(counts[-1])
            rows.append((n, *(cut_after(ends, counts, unit) for unit in sorted((int(one) % (n + 1), int(other) % (n + 1))))))
        yield pd.DataFrame(rows, columns=["n", "first", "second"], dtype="int64")


def move_middles(df: DataFrame, key: str, text: str, seed: int = 1, plain: int = 10, suffix_first: int = 20) -> DataFrame:
    """Add ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` to every row.

    Both cuts and the form follow from a digest of ``seed`` and the row's key, so
    that a rerun gives the same texts.  ``plain`` percent of the texts stay as
    they are.  Of the others, ``suffix_first`` percent have the form ``spm``
    (suffix, prefix, middle) and the rest ``psm`` (prefix, suffix, middle).
    Empty texts and those that hold a marker are always ``plain``; their
    ``prefix_chars`` and ``middle_chars`` are null.

    A null text counts as empty, a null key as an empty one; rows of equal key
    are cut by the same numbers.  Existing columns of the new names are replaced.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    draw = lambda i: F.conv(F.substring(digest, 8 * i - 7, 8), 16, 10).cast("long")
    body = F.coalesce(F.col(text), F.lit(""))
    data = body.cast("binary")
    part = lambda start, end=None: F.substring(data, start + 1, (F.octet_length(body) if end is None else end) - start).cast("string")
    before, suffix, middle = (F.lit(m) for m in MARKERS)
    marked = body.contains(MARKERS[0]) | body.contains(MARKERS[1]) | body.contains(MARKERS[2])

    cuts = F.pandas_udf(_cuts, "n long, first long, second long")
    cut = df.withColumn("_cut", cuts(F.col(text), draw(1), draw(2)))
    first, second = F.col("_cut.first").cast("int"), F.col("_cut.second").cast("int")
    cut = cut.withColumns({
        "_form": F.when((body == "") | marked | (draw(3) % 100 >= 100 - plain), "plain").when(draw(4) % 100 < suffix_first, "spm").otherwise("psm"),
        "_parts": F.struct(part(F.lit(0), first).alias("prefix"), part(first, second).alias("middle"), part(second).alias("suffix"))})
    form, parts = F.col("_form"), F.col("_parts")
    psm = F.concat(before, parts.prefix, suffix, parts.suffix, middle, parts.middle)
    spm = F.concat(suffix, parts.suffix, before, parts.prefix, middle, parts.middle)
    own = ("n", "form", "prefix_chars", "middle_chars", "output")
    return cut.select(*[c for c in df.columns if c not in own], F.col("_cut.n").alias("n"), form.alias("form"),
                      F.when(form != "plain", F.char_length(parts.prefix)).cast("long").alias("prefix_chars"),
                      F.when(form != "plain", F.char_length(parts.middle)).cast("long").alias("middle_chars"),
                      F.when(form == "plain", body).when(form == "psm", psm).otherwise(spm).alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The text that ``move_middles`` made ``output`` from."""
    parts = F.split(output, "|".join(MARKERS), -1)  # an empty string before the first marker, then the three parts
    piece = lambda i: F.get(parts, F.lit(i))
    return (F.when(form == "psm", F.concat(piece(1), piece(3), piece(2)))
            .when(form == "spm", F.concat(piece(2), piece(3), piece(1))).otherwise(output))
