"""Token counts with a whole-token shortcut.

Most words of a text are single tokens.  Which vocabulary strings really encode
alone as one token is proved once, by encoding each of them; words found there
count as 1 and only the rest run through the tokenizer's merges.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_END = "</w>"
REMEMBERED = 1_000_000  # words whose counts a task keeps; beyond that it starts over


def whole_tokens(tokenizer_json: str) -> frozenset[str]:
    """Vocabulary strings, without word-end mark, that the model encodes as exactly one token."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    words = [w[: -len(WORD_END)] if w.endswith(WORD_END) else w for w in tokenizer.get_vocab(with_added_tokens=False)]
    return frozenset(w for w in words if w and len(tokenizer.model.tokenize(w)) == 1)


class _Counter(dict):
    """Tokens by white-space separated part of a text, computed when first asked for."""

    def __init__(self, tokenizer_json: str, whole: frozenset[str]):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.whole = whole
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")

    def __missing__(self, part: str) -> int:
        text = self.tokenizer.normalizer.normalize_str(part) if self.tokenizer.normalizer else part
        n = 0
        for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text):
            n += 1 if word in self.whole else len(self.tokenizer.model.tokenize(word))
        if len(self) >= REMEMBERED:
            self.clear()
        if len(part) <= 64:
            self[part] = n
        return n

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        n = 0
        if self.special.search(text):
            n = len(self.special.findall(text))  # each special string is a token by itself
            text = self.special.sub(" ", text)
        return n + sum(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def count_tokens(df: DataFrame, text: str, tokenizer_json: str, limit: int = 2048) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) to every row.

    ``tokenizer_json`` is the content of a tokenizer file whose words never cross
    white space.  Special strings inside a text count as one token each, as the
    tokenizer does by default; none are added.  A null text counts as empty; a
    column that already has one of the new names is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast((tokenizer_json, whole_tokens(tokenizer_json)))

    @F.pandas_udf("long")
    def tokens(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _Counter(*shared.value)
        for batch in texts:
            yield batch.map(counter.count, na_action=None).astype("int64")

    return df.withColumns({"n_bytes": F.coalesce(F.octet_length(text), F.lit(0)).cast("long"), "n_tokens": tokens(F.col(text))}
                          ).withColumn("over_limit", F.col("n_tokens") > limit)
