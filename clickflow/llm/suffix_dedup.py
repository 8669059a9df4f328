"""Removal of repeated passages, found by sorting suffixes.

Each byte covered by a ``LENGTH``-byte string that also starts earlier in the
corpus is removed.  Only suffixes that can matter are sorted:

1. Every window of LENGTH bytes belongs to its anchor, the GRAM-byte string of
   least hash inside it.  Neighbouring windows with the same anchor form a
   stretch.  Equal windows have equal anchors, so only stretches that share an
   anchor need a comparison, and a stretch that occurs as a whole before is a
   repeat at once.
2. The other stretches that share an anchor meet in one task.  There their
   suffixes from the anchor on, and their reversed prefixes, are sorted by
   deep-shallow sorting: word by word to a shallow depth, then by a blind trie
   for each group that is still tied.  Common-prefix lengths of neighbours in
   both orders tell which windows are equal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from .frames import stage, whole_buckets

LENGTH = 100
GRAM = 32
HOT_ANCHOR = 20_000  # stretches around one anchor; beyond that their windows are dealt out one by one
_BUFFER = 250_000  # bytes hashed at once
_SHALLOW = 32  # bytes; a multiple of 8
_BASE = 0x9E3779B97F4A7C15
_PLACE = np.uint64((1 << 24) - 1)


def _powers(base: int) -> np.ndarray:
    steps = np.full(_BUFFER + 4 * LENGTH, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    step = 1
    while step * 2 <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    rest = width - step
    return np.minimum(values[:-rest], values[rest:]) if rest else values


class _Stretches:
    """Finds the stretches of texts; holds the powers that the rolling hashes need."""

    columns = ["gram", "body", "doc", "start", "windows", "anchor"]

    def __init__(self):
        self.up, self.down = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))

    def of(self, docs: list[int], texts: list[bytes]) -> np.ndarray:
        """Columns as above; ``start`` is a byte position in the text, ``anchor`` one in the stretch."""
        found, parts, size = [], [], 0
        for doc, text in zip(docs, texts):
            for begin in range(0, len(text) - LENGTH + 1, _BUFFER):
                part = text[begin:begin + _BUFFER + LENGTH - 1]
                if size + len(part) > _BUFFER + LENGTH and parts:
                    found.append(self._hashed(parts))
                    parts, size = [], 0
                parts.append((doc, begin, part))
                size += len(part)
        if parts:
            found.append(self._hashed(parts))
        return np.concatenate(found, axis=1) if found else np.empty((6, 0), dtype=np.int64)

    def _hashed(self, parts: list[tuple[int, int, bytes]]) -> np.ndarray:
        data = np.frombuffer(b"".join(p for _, _, p in parts), dtype=np.uint8)
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data + np.uint64(1)) * self.up[:len(data)], out=sums[1:])
        grams = (sums[GRAM:] - sums[:-GRAM]) * self.down[:len(data) - GRAM + 1]
        grams ^= grams >> np.uint64(32)
        grams *= np.uint64(0xD6E8FEB86659FD93)
        grams ^= grams >> np.uint64(32)
        # The place in the low bits makes the leftmost of equal grams the anchor.
        anchor = _sliding_min(grams & ~_PLACE | np.arange(len(grams), dtype=np.uint64), LENGTH - GRAM + 1)
        ends = np.cumsum([len(p) for _, _, p in parts])
        starts = ends - [len(p) for _, _, p in parts]
        part = np.repeat(np.arange(len(parts)), ends - starts)[:len(anchor)]
        inside = np.arange(len(anchor)) + LENGTH <= ends[part]
        cuts = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (part[1:] != part[:-1]) | (inside[1:] != inside[:-1])]))
        windows = np.diff(np.append(cuts, len(anchor)))
        cuts, windows = cuts[inside[cuts]], windows[inside[cuts]]
        place = (anchor[cuts] & _PLACE).astype(np.int64)
        body = (sums[cuts + windows + LENGTH - 1] - sums[cuts]) * self.down[cuts]
        body ^= windows.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
        owner = part[cuts]
        docs, begins = np.array([d for d, _, _ in parts]), np.array([b for _, b, _ in parts])
        return np.stack([grams[place].view(np.int64), body.view(np.int64), docs[owner], cuts - starts[owner] + begins[owner], windows, place - cuts])


def _repeats(keys: list[np.ndarray], doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by ``keys`` and position, and for each place in it whether the same keys occur at an earlier position."""
    order = np.lexsort([start, doc, *keys[::-1]])
    new = np.concatenate([[True], np.any([k[order][1:] != k[order][:-1] for k in keys], axis=0)])[:len(order)]
    first = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    return order, (doc[order] != doc[first]) | (start[order] != start[first])


def _merged(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unite touching ranges of a document; the ends must not fall as the starts rise."""
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], end[order]
    new = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (start[1:] > end[:-1])])[:len(doc)])
    return doc[new], start[new], end[np.append(new[1:], len(doc)) - 1] if len(doc) else end


def _any_task(n: int) -> np.ndarray:
    """Keys for ranges that are already known and need no comparison."""
    return np.random.default_rng(n).integers(-(1 << 62), 1 << 62, n)


def _stretch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first of equal stretches of a batch, and the ranges (``covered``) of the others."""
    finder = _Stretches()
    for batch in batches:
        found = finder.of(batch["doc"].to_pylist(), [t or b"" for t in batch["text"].cast(pa.binary()).to_pylist()])
        order, repeat = _repeats([found[0], found[1]], found[2], found[3])
        kept, more = found[:, order[~repeat]], found[:, order[repeat]]
        yield pa.RecordBatch.from_arrays([*map(pa.array, kept), pa.array(np.zeros(kept.shape[1], bool))], [*_Stretches.columns, "covered"])
        doc, start, end = _merged(more[2], more[3], more[3] + more[4] + LENGTH - 1)
        spread = _any_task(len(doc))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (spread, spread, doc, start, end - start - LENGTH + 1, np.zeros_like(doc), np.ones(len(doc), bool))],
                                         [*_Stretches.columns, "covered"])


class BlindTrie:
    """Orders equally long byte strings, comparing whole strings once for each of them.

    Inner nodes know only where their strings differ first.  A new string goes
    down by those bytes alone, is compared with the leaf it meets, and is put in
    where the two part.
    """

    def __init__(self):
        self.root = None  # (depth, {byte: child}) or a list of equal strings' numbers

    def add(self, number: int, key: bytes, keys) -> None:
        if self.root is None:
            self.root = [number]
            return
        node = self.root
        while isinstance(node, tuple):
            depth, children = node
            node = children.get(key[depth]) or next(iter(children.values()))
        other = keys(node[0])
        if other == key:
            node.append(number)
            return
        differ = int.from_bytes(key) ^ int.from_bytes(other)
        common = len(key) - (differ.bit_length() + 7) // 8
        above, node = None, self.root
        while isinstance(node, tuple) and node[0] < common:
            above, node = node, node[1][key[node[0]]]
        if isinstance(node, tuple) and node[0] == common:
            node[1][key[common]] = [number]
            return
        fork = (common, {other[common]: node, key[common]: [number]})
        if above is None:
            self.root = fork
        else:
            above[1][key[above[0]]] = fork

    def in_order(self) -> list[int]:
        found, todo = [], [self.root]
        while todo:
            node = todo.pop()
            if isinstance(node, tuple):
                todo += [node[1][b] for b in sorted(node[1], reverse=True)]
            elif node:
                found += node
        return found


def sort_strings(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the byte strings in ``rows`` and the common prefix of each with the one before it."""
    words = np.ascontiguousarray(rows[:, :_SHALLOW]).view(">u8").astype(np.uint64)
    order = np.lexsort(words.T[::-1])
    words = words[order]
    tied = np.flatnonzero(np.concatenate([[True], (words[1:] != words[:-1]).any(axis=1), [True]]))
    key = lambda i: rows[i].tobytes()
    for a, b in zip(tied[:-1][np.diff(tied) > 1].tolist(), tied[1:][np.diff(tied) > 1].tolist()):
        trie = BlindTrie()
        for i in order[a:b].tolist():
            trie.add(i, key(i), key)
        order[a:b] = trie.in_order()
    common = np.zeros(len(rows), dtype=np.int64)
    for k in range(1, len(rows), 50_000):
        differ = rows[order[k:k + 50_000]] != rows[order[k - 1:k - 1 + 50_000][:len(order[k:k + 50_000])]]
        common[k:k + 50_000] = np.where(differ.any(axis=1), differ.argmax(axis=1), rows.shape[1])
    return order, common


def _padded(strings: list[bytes], width: int) -> np.ndarray:
    return np.frombuffer(b"".join(s.ljust(width, b"\0") for s in strings), dtype=np.uint8).reshape(-1, width)


def repeated_ranges(doc: np.ndarray, start: np.ndarray, windows: np.ndarray, anchor: np.ndarray, body: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """First window, and last, of each stretch that equals a window at an earlier position; (1, 0) if none does."""
    right_order, right = sort_strings(_padded([b[a:a + LENGTH] for a, b in zip(anchor.tolist(), body)], LENGTH))
    left_order, left = sort_strings(_padded([b[:a][::-1] for a, b in zip(anchor.tolist(), body)], LENGTH))
    low, high = np.full(len(doc), LENGTH), np.full(len(doc), -1)
    same_right, same_left = np.empty(len(doc), dtype=np.int64), np.empty(len(doc), dtype=np.int64)
    for before in range(LENGTH - GRAM + 1):  # bytes of the window before its anchor
        here = np.flatnonzero((anchor - windows < before) & (before <= anchor))
        if len(here) < 2:
            continue
        same_right[right_order] = np.cumsum(right < LENGTH - before)
        same_left[left_order] = np.cumsum(left < before)
        order, repeat = _repeats([same_right[here], same_left[here]], doc[here], (start + anchor)[here])
        hit = here[order[repeat]]
        low[hit] = np.minimum(low[hit], anchor[hit] - before)
        high[hit] = np.maximum(high[hit], anchor[hit] - before)
    return low, high


def _cut_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bytes of the wanted stretches; those of hot anchors window by window, equal ones of a batch once.

    The other copies in the batch are known as repeats: their ranges follow without bytes.
    """
    names = ["gram", "doc", "start", "windows", "anchor", "body"]
    for batch in batches:
        rows: list[tuple] = []
        single: dict[bytes, list[tuple[int, int]]] = {}
        for doc, text, wanted in zip(batch["doc"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist(), batch["wanted"].to_pylist()):
            for w in wanted:
                body = text[w["start"]:w["start"] + w["windows"] + LENGTH - 1]
                if not w["hot"]:
                    rows.append((w["gram"], doc, w["start"], w["windows"], w["anchor"], body))
                    continue
                for k in range(w["windows"]):
                    single.setdefault(body[k:k + LENGTH], []).append((doc, w["start"] + k))
        more: list[tuple[int, int]] = []
        for body, places in single.items():
            gram = int.from_bytes(hashlib.blake2b(body, digest_size=8).digest(), signed=True)
            first = min(places)
            rows.append((gram, *first, 1, 0, body))
            more += [p for p in places if p != first]
        doc, start = np.array(more, dtype=np.int64).reshape(-1, 2).T
        doc, start, end = _merged(doc, start, start + LENGTH)
        rows += [(*r, 0, None) for r in zip(*(x.tolist() for x in (_any_task(len(doc)), doc, start, end - start - LENGTH + 1)))]
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows) if rows else [[]] * 6, [pa.int64()] * 5 + [pa.binary()])], names)


def _compare_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in whole_buckets(batches, ["gram"], 20_000):
        known = table.filter(pc.is_null(table["body"]))
        start = known["start"].to_numpy()
        yield pa.RecordBatch.from_pydict({"doc": known["doc"].to_numpy(), "start": start, "end": start + known["windows"].to_numpy() + LENGTH - 1})
        table = table.filter(pc.is_valid(table["body"]))
        if not table.num_rows:
            continue
        doc, start, windows, anchor = (table[c].to_numpy() for c in ("doc", "start", "windows", "anchor"))
        low, high = repeated_ranges(doc, start, windows, anchor, table["body"].to_pylist())
        hit = high >= 0
        yield pa.RecordBatch.from_pydict({"doc": doc[hit], "start": (start + low)[hit], "end": (start + high)[hit] + LENGTH})


def repeated_spans(df: DataFrame, key: str, text: str) -> DataFrame:
    """``doc``, ``start`` and ``end`` of byte ranges to remove; ranges of a document may overlap.

    A position is earlier if its key is smaller, or its place in the same text.
    Rows with a null key or text have no ranges; repeated rows count once.
    """
    texts = _texts(df, key, text)
    place = W.partitionBy("gram").orderBy("body", "doc", "start")
    same = W.partitionBy("gram", "body").orderBy("doc", "start")
    rows = texts.mapInArrow(_stretch_rows, "gram long, body long, doc long, start long, windows long, anchor long, covered boolean")
    marked = (rows.withColumn("others", F.first("body").over(place.rowsBetween(W.unboundedPreceding, W.unboundedFollowing))
                              != F.last("body").over(place.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)))
              .withColumn("first", F.first(F.struct("doc", "start")).over(same))
              .withColumn("covered", F.col("covered") | (F.col("first") != F.struct("doc", "start"))))
    marked = stage(marked.where("covered or others").drop("others", "first"), "stretches")
    known = marked.where("covered").select("doc", "start", (F.col("start") + F.col("windows") + LENGTH - 1).alias("end"))

    open_ = marked.where("not covered")
    hot = open_.groupBy("gram").count().where(F.col("count") > HOT_ANCHOR).select("gram", F.lit(True).alias("hot"))
    wanted = (open_.join(hot, "gram", "left").groupBy("doc")
              .agg(F.collect_set(F.struct("gram", "start", "windows", "anchor", F.coalesce("hot", F.lit(False)).alias("hot"))).alias("wanted")))
    # Which copy keeps its bytes depends on the batches: all ranges come from one pass, and a repeated task sees the same order.
    bodies = texts.join(wanted, "doc").select("doc", "text", "wanted").sortWithinPartitions("doc").mapInArrow(
        _cut_stretches, "gram long, doc long, start long, windows long, anchor long, body binary")
    found = (bodies.repartition("gram").sortWithinPartitions("gram")
             .mapInArrow(_compare_stretches, "doc long, start long, end long"))
    return known.unionByName(found)


def _texts(df: DataFrame, key: str, text: str) -> DataFrame:
    return df.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text")).where("doc is not null")


def _keep(text: str | None, spans) -> tuple[bytes, int, int]:
    """Remaining bytes, number of bytes removed, number of runs removed."""
    data = (text or "").encode()
    runs: list[list[int]] = []
    for a, b in sorted((s["start"], s["end"]) for s in spans) if spans is not None else ():
        if runs and a <= runs[-1][1]:
            runs[-1][1] = max(b, runs[-1][1])
        else:
            runs.append([a, b])
    edges = [0, *(x for run in runs for x in run), len(data)]
    kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
    return kept, len(data) - len(kept), len(runs)


def remove_repeats(df: DataFrame, key: str, text: str, with_text: bool = True) -> DataFrame:
    """For each row of ``df`` with a key: ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256``, all of UTF-8 bytes.

    ``with_text`` adds ``kept_text``, the remaining text without characters that
    were cut in half.  A null text counts as empty, and its ``kept_text`` is null.
    Texts under LENGTH bytes stay as they are.
    """
    spans = (repeated_spans(df, key, text).groupBy(F.col("doc"))
             .agg(F.collect_list(F.struct("start", "end")).alias("spans")))
    kind = "n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept_text string" * with_text

    @F.pandas_udf(kind)
    def kept(texts: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        rows = []
        for t, r in zip(texts, ranges):
            rest, removed, runs = _keep(t, r)
            row = (len(rest) + removed, removed, runs, hashlib.sha256(rest).hexdigest())
            rows.append((*row, None if t is None else rest.decode(errors="ignore")) if with_text else row)
        return pd.DataFrame(rows, columns=[c.split()[0] for c in kind.split(", ")])

    return (_texts(df, key, text).join(spans, "doc", "left")
            .select(F.col("doc").alias(key), kept("text", "spans").alias("kept")).select(key, "kept.*"))
