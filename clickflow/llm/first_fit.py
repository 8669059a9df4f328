"""First-fit decreasing packing of tokenised documents, in random groups.

Documents are dealt at random into groups of bounded size, and each group is
packed by itself in one task: longest document first, each into the first
sequence with enough room, which a tournament tree over the free room of all
sequences finds without trying them one by one.  A sequence that stays short
(as a rule a group's last one) is cut into sequences whose lengths are powers of
two, which need no padding.
"""

from __future__ import annotations

import json
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import stage

GROUP_TOKENS = 4_000_000  # tokens a group should have
REMEMBERED = 500_000  # words whose ids a task keeps; beyond that it starts over
_LATIN = regex.compile("[!-~¡-įı-ſ]*")  # visible characters that have one lower-case form and never combine


def word_ranks(model: dict, end: bytes) -> dict[bytes, int]:
    """Byte strings and ids of a tokenizer model that marks the ends of words; ``end`` stands for the mark."""
    # Such models write visible Latin-1 characters as they are and the other bytes as characters from 256 on.
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in visible)}
    mark = model["end_of_word_suffix"]
    plain = {word: i for word, i in model["vocab"].items() if not word.startswith("<|")}
    return {bytes(byte_of[c] for c in word.removesuffix(mark)) + end * word.endswith(mark): i for word, i in plain.items()}


class _Encoder(dict):
    """Token ids, as little-endian 32-bit integers, by part of a text between white space.

    Words of plain Latin characters run through a faster encoder with the same
    merges, in which a zero byte ends each word.  Everything else goes through the
    tokenizer.
    """

    def __init__(self, tokenizer_json: str):
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        content = json.loads(tokenizer_json)
        self.words = regex.compile(content["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.merges = Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=word_ranks(content["model"], b"\0"), special_tokens={})

    def __missing__(self, part: str) -> bytes:
        if _LATIN.fullmatch(part):
            ids = self.merges.encode_ordinary("".join([word + "\0" for word in self.words.findall(part.lower())]))
        else:
            ids = self.tokenizer.encode(part, add_special_tokens=False).ids
        found = array("I", ids).tobytes()
        if len(self) >= REMEMBERED:
            self.clear()
        if len(part) <= 64:
            self[part] = found
        return found

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if any(s in text for s in self.special):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def encode_documents(df: DataFrame, text: str, tokenizer_json: str, capacity: int, end_id: int) -> DataFrame:
    """Documents as pieces of at most ``capacity`` tokens; only the last piece of a document can be shorter.

    Returns the columns of ``df`` without ``text``, and ``start``, ``length``,
    ``doc_tokens`` (with ``end_id``, which follows each document) and ``ids``
    (little-endian 32-bit integers).  ``tokenizer_json`` is the content of a
    tokenizer file whose words never cross white space.
    """
    shared = df.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = np.array([end_id], dtype="<u4").tobytes()

    @F.pandas_udf("binary")
    def encoded(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _Encoder(shared.value)
        for batch in texts:
            yield pd.Series([encoder.encode(t) + end for t in batch], dtype=object)

    size = (F.octet_length("_ids") / 4).cast("long")
    starts = F.sequence(F.lit(0).cast("long"), size - 1, F.lit(capacity).cast("long"))
    own = {"start", "length", "ids", "doc_tokens"}
    return (df.withColumn("_ids", encoded(F.col(text))).withColumn("_start", F.explode(starts))
            .select(*[c for c in df.columns if c != text and c not in own], F.col("_start").alias("start"),
                    F.least(size - F.col("_start"), F.lit(capacity)).alias("length"), size.alias("doc_tokens"),
                    F.substring("_ids", (4 * F.col("_start") + 1).cast("int"), F.lit(4 * capacity)).alias("ids")))


def first_fit_decreasing(sizes: list[int], capacity: int) -> list[list[int]]:
    """Numbers of the items in each bin."""
    leaves = 1 << (2 * sum(sizes) // capacity + 1).bit_length()  # first fit leaves at most one bin half empty
    free = [capacity] * (2 * leaves)  # free[n] is the most room in a bin below node n; node 1 is the root
    bins: list[list[int]] = [[] for _ in range(leaves)]
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        node = 1
        while node < leaves:
            node *= 2
            if free[node] < sizes[item]:
                node += 1
        bins[node - leaves].append(item)
        free[node] -= sizes[item]
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
    return [b for b in bins if b]


def place_items(sizes: list[int], capacity: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Places (item, first token, tokens, sequence, offset) of all items.

    A sequence with more than one part in 64 free is cut into powers of two.
    """
    sequence = 0
    for items in first_fit_decreasing(sizes, capacity):
        used = sum(sizes[i] for i in items)
        whole = 64 * (capacity - used) <= capacity
        room = capacity if whole else 1 << used.bit_length() - 1
        offset = 0
        for item in items:
            first = 0
            while first < sizes[item]:
                n = min(sizes[item] - first, room - offset)
                yield item, first, n, sequence, offset
                first, offset, used = first + n, offset + n, used - n
                if offset == room and used:
                    sequence, offset, room = sequence + 1, 0, 1 << used.bit_length() - 1
        sequence += 1


def pack_first_fit(df: DataFrame, text: str, tokenizer_json: str, capacity: int, end_id: int, with_ids: bool = False) -> DataFrame:
    """Tokenise the documents and place every token in a sequence of at most ``capacity`` tokens.

    Returns a row per piece: the columns of ``df`` without ``text``, then
    ``start`` (tokens of its document before it), ``length``, ``ids_crc32``,
    ``doc_tokens``, ``sequence_id`` and ``offset``; ``with_ids`` adds the token
    ids, as little-endian 32-bit integers.  Existing columns of these names are replaced.

    A null text counts as empty and takes one token, the ``end_id``.  Repeated
    rows are packed like any others.
    """
    pieces = encode_documents(df, text, tokenizer_json, capacity, end_id)
    pieces = stage(pieces.withColumn("_piece", F.monotonically_increasing_id()), "tokens")  # random groups need fixed numbers
    kept = [c for c in pieces.columns if c not in ("_piece", "ids", "start", "length", "doc_tokens")]
    full = F.col("length") == capacity
    tokens = pieces.where(~full).agg(F.sum("length")).first()[0] or 0
    groups = 1 + tokens // GROUP_TOKENS

    def pack(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("_piece")
        places = np.array(list(place_items(table["length"].to_pylist(), capacity)), dtype=np.int64)
        item, first, n, sequence, offset = places.T
        ids, found = table["ids"], table.take(pa.array(item))
        cut = [ids[i].as_py()[4 * a:4 * (a + b)] for i, a, b in zip(item.tolist(), first.tolist(), n.tolist())]
        columns = {c: found[c] for c in kept} | {
            "start": found["start"].to_numpy() + first, "length": n, "ids_crc32": [zlib.crc32(c) for c in cut],
            "doc_tokens": found["doc_tokens"], "sequence_id": sequence * groups + key[0].as_py(), "offset": offset}
        return pa.table(columns | ({"ids": cut} if with_ids else {}))

    kind = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema if f.name in kept)
    kind += ", start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long" + ", ids binary" * with_ids
    packed = (pieces.where(~full).withColumn("_group", F.pmod(F.xxhash64("_piece"), F.lit(groups)))
              .groupBy("_group").applyInArrow(pack, kind.lstrip(", ")))
    # A full piece is a sequence by itself and need not be moved.
    alone = pieces.where(full).select(*kept, "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                                      (-1 - F.col("_piece")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"),
                                      *(["ids"] if with_ids else []))
    return packed.unionByName(alone)
