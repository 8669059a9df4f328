"""URL filter: allow and block rules, then a character language-model ratio for all other URLs.

Two variable-order Markov models over characters, one of accepted and one of
rejected URLs, are compared: the score of a URL is the mean over its characters
of ``log P_accepted - log P_rejected``.  Every context of up to ``ORDER``
characters that the training URLs hold is kept, so the models grow with the
corpus.  Probabilities of a context are smoothed with those of the context that
is one character shorter.  The cut between both verdicts is calibrated on URLs
that took no part in the counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from .frames import stage

SYMBOLS = "abcdefghijklmnopqrstuvwxyz0123456789/.-_~%:=*"  # any other character counts as *
ORDER = 4
COMMON = 1e-5  # share of all characters from which a gram is looked up without a shuffle
SMOOTHING = 4.0
START = "^" * ORDER
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, in lower case; else empty."""
    return F.translate(_url_part(url, 1), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return _url_part(url, 2)


def _url_part(url: Column, part: int) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", part), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule ``host/path`` that covers the URL's host (or a parent domain) and begins its path."""
    cases = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        cases.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*cases, F.lit(None).cast("string"))


@dataclass
class UrlModel:
    """``contexts``: one row per context with a weight for each symbol; ``cut``: least score that is allowed."""

    contexts: DataFrame
    cut: float


def _grams(df: DataFrame, address: str) -> DataFrame:
    """One row per character of ``address``: ``gram`` is the character after its ORDER predecessors."""
    plain = F.regexp_replace(F.translate(F.col(address), UPPER, LOWER), rf"[^{SYMBOLS[:-1].replace('-', '')}-]", "*")
    padded = F.concat(F.lit(START), plain)
    return df.withColumn("gram", F.explode(F.regexp_extract_all(padded, F.lit(f"(?=(.{{{ORDER + 1}}}))"), F.lit(1))))


def _with_contexts(grams: DataFrame) -> DataFrame:
    """Each gram once per context length, with ``symbol`` as a position in SYMBOLS."""
    context = F.transform(F.sequence(F.lit(0), F.lit(ORDER)), lambda k: F.substring(F.col("gram"), F.lit(ORDER + 1) - k, k))
    return (grams.withColumn("symbol", F.instr(F.lit(SYMBOLS), F.substring("gram", ORDER + 1, 1)))
            .withColumn("context", F.explode(context)).drop("gram"))


def fit_url_model(labelled: DataFrame, address: str, accepted: str) -> UrlModel:
    """Fit on URLs with a boolean ``accepted``; rows with a null in either column are ignored.

    Without URLs of both kinds there is nothing to tell apart, and every score is 0.
    """
    rows = labelled.select(F.col(address).alias("address"), F.col(accepted).alias("accepted")).dropna()
    held_out = F.pmod(F.xxhash64("address"), F.lit(5)) == 0
    count = lambda flag: F.sum(F.when(flag, F.col("n")).otherwise(0)).cast("double")
    grams = _grams(rows.where(~held_out), "address").groupBy("gram", "accepted").agg(F.count("*").alias("n"))
    counts = (_with_contexts(grams).groupBy("context", "symbol")
              .agg(count(F.col("accepted")).alias("yes"), count(~F.col("accepted")).alias("no")))
    by_symbol = F.map_from_entries(F.collect_list(F.struct("symbol", F.struct("yes", "no"))))  # at most len(SYMBOLS) entries
    tables = stage(counts.groupBy("context").agg(by_symbol.alias("seen"), F.sum("yes").alias("yes"), F.sum("no").alias("no")),
                   "url-contexts")

    symbols = F.array(*[F.lit(i + 1) for i in range(len(SYMBOLS))])
    even = F.transform(symbols, lambda s: F.lit(1.0 / len(SYMBOLS)))

    def smoothed(kind: str, shorter: Column) -> Column:
        return F.zip_with(symbols, shorter, lambda s, p: (F.coalesce(F.col("seen")[s][kind], F.lit(0.0)) + SMOOTHING * p)
                          / (F.col(kind) + SMOOTHING))

    ratio = lambda yes, no: F.zip_with(yes, no, lambda a, b: F.log(a / b))
    level = tables.where("context = ''").select("context", smoothed("yes", even).alias("p_yes"), smoothed("no", even).alias("p_no"))
    level = level.withColumn("weights", ratio(F.col("p_yes"), F.col("p_no")))
    levels = [level]
    for k in range(1, ORDER + 1):
        shorter = level.select(F.col("context").alias("parent"), F.col("p_yes").alias("q_yes"), F.col("p_no").alias("q_no"))
        level = (tables.where(F.length("context") == k).withColumn("parent", F.substring("context", 2, ORDER))
                 .join(shorter, "parent")
                 .select("context", smoothed("yes", F.col("q_yes")).alias("p_yes"), smoothed("no", F.col("q_no")).alias("p_no"), "q_yes", "q_no"))
        # What this context adds to the shorter one's log ratio: a URL's score is then a plain sum over all contexts found.
        gain = F.zip_with(ratio(F.col("p_yes"), F.col("p_no")), ratio(F.col("q_yes"), F.col("q_no")), lambda a, b: a - b)
        level = level.select("context", "p_yes", "p_no", gain.alias("weights"))
        levels.append(level)
    weights = levels[0].select("context", "weights")
    for level in levels[1:]:
        weights = weights.unionByName(level.select("context", "weights"))
    model = UrlModel(stage(weights, "url-model"), 0.0)
    return UrlModel(model.contexts, _calibrated_cut(score_urls(rows.where(held_out), "address", model).join(
        rows.where(held_out).groupBy("address").agg(count_of("accepted").alias("yes"), count_of("accepted", False).alias("no")), "address")))


def count_of(flag: str, value: bool = True) -> Column:
    return F.count_if(F.col(flag) == value)


def _calibrated_cut(scored: DataFrame) -> float:
    """The score that best keeps accepted and drops rejected URLs, halfway between the neighbouring steps of 0.01.

    Ties go to the step nearest 0.
    """
    steps = (scored.groupBy(F.floor(F.col("score") * 100).alias("step"))
             .agg(F.sum("yes").alias("yes"), F.sum("no").alias("no")))
    below = W.orderBy("step").rowsBetween(W.unboundedPreceding, -1)  # scores are bounded by the smoothing: a few thousand steps
    whole = W.partitionBy(F.lit(0))
    right = (1 - F.coalesce(F.sum("yes").over(below), F.lit(0)) / F.sum("yes").over(whole)
             + F.coalesce(F.sum("no").over(below), F.lit(0)) / F.sum("no").over(whole))
    kinds = scored.agg(F.sum("yes"), F.sum("no")).first()
    if not kinds[0] or not kinds[1]:
        return 0.0
    lower = F.coalesce(F.lag("step").over(W.orderBy("step")) + 1, "step")
    best = steps.select("step", lower.alias("lower"), right.alias("right")).orderBy(F.desc("right"), F.abs("step"), "step").first()
    return (best["step"] + best["lower"]) / 200


def score_urls(df: DataFrame, address: str, model: UrlModel) -> DataFrame:
    """``address`` and ``score`` for each different non-empty address of ``df``."""
    grams = _grams(df.select(F.col(address).alias("address")), "address")
    weights = stage(_gram_weights(grams, model), "url-grams")
    least = (weights.agg(F.sum("n")).first()[0] or 0) * COMMON
    # Grams that many URLs share would meet in one task; there are at most 1 / COMMON of them.
    common = weights.where(F.col("n") >= least).select("gram", "weight")
    rare = weights.where(F.col("n") < least).select("gram", "weight")
    found = grams.join(F.broadcast(common), "gram", "left")
    rest = found.where("weight is null").drop("weight").join(rare, "gram")
    return (found.where("weight is not null").select("address", "weight").unionByName(rest.select("address", "weight"))
            .groupBy("address").agg(F.avg("weight").alias("score")))


def _gram_weights(grams: DataFrame, model: UrlModel) -> DataFrame:
    """``gram``, its number ``n`` and its ``weight``, the sum over all contexts found, for each different gram."""
    kinds = grams.groupBy("gram").agg(F.count("*").alias("n"))
    parts = _with_contexts(kinds.withColumn("whole", F.col("gram")))
    short = F.length("context") <= 2  # few contexts, each with very many grams
    found = (parts.where(short).join(F.broadcast(model.contexts.where(short)), "context", "left")
             .unionByName(parts.where(~short).join(model.contexts.where(~short), "context", "left")))
    weight = F.coalesce(F.element_at("weights", F.col("symbol")), F.lit(0.0))
    return found.groupBy(F.col("whole").alias("gram")).agg(F.first("n").alias("n"), F.sum(weight).alias("weight"))


def filter_urls(df: DataFrame, url: str, rules: dict[str, str]) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``score`` and ``verdict`` (allow or block) to every row.

    ``rules`` maps ``host/path`` to a verdict; the longest fitting rule decides.
    The URLs that rules decide are the examples from which the two models learn,
    and the models decide all others; they see whole URLs, with what follows ``?``
    or ``#``.  A null URL, or one without ``://``, has an
    empty host and path, a null score, and is blocked.  Repeated rows are judged
    alike; columns of ``df`` with one of the new names are replaced.
    """
    kept = [c for c in df.columns if c not in ("host", "path", "rule", "score", "verdict")]
    parts = df.withColumns({"_host": url_host(F.col(url)), "_path": url_path(F.col(url))})
    parts = parts.withColumn("_rule", matching_rule(F.col("_host"), F.col("_path"), rules))
    rest = F.regexp_extract(F.col(url), r"(?s)^.*?://(.*)", 1)
    parts = parts.withColumn("_address", F.when(rest != "", F.col(url)).otherwise(""))
    by_rule = F.coalesce(*[F.when(F.col("_rule") == r, F.lit(v)) for r, v in rules.items()], F.lit(None).cast("string"))
    parts = parts.withColumn("_ruled", by_rule)
    model = fit_url_model(parts.where("_rule is not null").select("_address", (F.col("_ruled") == "allow").alias("_ok")),
                          "_address", "_ok")
    scores = score_urls(parts.select("_address").distinct(), "_address", model).withColumnRenamed("address", "_address")
    judged = F.when(F.col("score") >= model.cut, F.lit("allow")).otherwise(F.lit("block"))
    return parts.drop("score").join(scores, "_address", "left").select(
        *kept, F.col("_host").alias("host"), F.col("_path").alias("path"), F.col("_rule").alias("rule"),
        "score", F.coalesce("_ruled", judged).alias("verdict"))
