"""Text quality by an interpolated, modified Kneser-Ney n-gram model.

The model predicts each byte of a text from the three before it and is trained
on trusted texts.  Counts, continuation counts and probabilities are tables
keyed by n-gram, spread over the cluster and joined on their keys.  A text's
perplexity is put together from the probabilities of its distinct n-grams.  No
text is scored by a model that has seen it: texts are dealt into folds, and
each fold has a model of the trusted texts in the others.  A text is rejected
if its perplexity is above nearly all trusted texts of its language.  The
fewer these are, the more the limit follows the distance from their median
that nearly all trusted texts of any language keep.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arboreal.llm.common import SLICE_ROWS, cut, map_texts, read_table, sized_broadcast

ORDER = 4

#: Share of unseen trusted texts that the threshold of a language keeps.
KEPT_SHARE = 0.995

#: A language's own quantile weighs as much as the margin shared by all when so many of its trusted texts lie above it.
TEXTS_ABOVE = 5

#: Texts are dealt into so many folds; each is scored by a model of the trusted texts in the other folds.
FOLDS = 5

#: Rows up to which trusted ids are broadcast, and probabilities, which have a number for each fold; larger tables are shuffled.
BROADCAST_ROWS, BROADCAST_GRAMS = 4_000_000, 1_000_000

_GRAM = (1 << 8 * ORDER) - 1


def _grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at each byte of each text, and the text's number; line ends stand before a text."""
    parts = [(t or "").encode() for t in texts]
    lengths = np.fromiter(map(len, parts), np.int64, len(parts))
    data = np.frombuffer(b"".join(b"\n" * (ORDER - 1) + p for p in parts), np.uint8).astype(np.uint64)
    grams = np.zeros(max(0, len(data) - ORDER + 1), np.uint64)
    for i in range(ORDER):
        grams = grams << np.uint64(8) | data[i : i + len(grams)]
    starts = np.cumsum(lengths + ORDER - 1)[:-1]
    between = (starts[:, None] - np.arange(1, ORDER)).ravel()
    return np.delete(grams, between), np.repeat(np.arange(len(parts), dtype=np.uint64), lengths)


def _names(name: str, folds: int) -> list[str]:
    return [name] if folds == 1 else [f"{name}{k}" for k in range(folds)]


def count_grams(texts: DataFrame, folds: int = 1) -> DataFrame:
    """Every n-gram of the texts with its count in trusted ones, 0 if only others have it: (gram, n).

    ``texts`` has the columns text and trusted, and fold if there is more than
    one; each fold then has its own count: (gram, n0, n1, ...).  Each task adds
    up its own texts first, so what is shuffled follows the distinct n-grams of
    a task.
    """
    names, bits = _names("n", folds), np.uint64(folds.bit_length())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, counts = np.zeros(0, np.uint64), np.zeros((0, folds + 1), np.int64)
        for whole in batches:
            for start in range(0, whole.num_rows, SLICE_ROWS):
                batch = whole.slice(start, SLICE_ROWS)
                found, owner = _grams(batch.column(0).to_pylist())
                column = np.array(batch.column(1).to_pylist(), np.uint64)[owner.astype(np.int64)]
                marked, n = np.unique(found << bits | column, return_counts=True)
                new, column = marked >> bits, (marked & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
                both = np.union1d(grams, new)
                added = np.zeros((len(both), folds + 1), np.int64)
                added[np.searchsorted(both, grams)] = counts
                added[np.searchsorted(both, new), column] += n
                grams, counts = both, added
        yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), *(pa.array(counts[:, k + 1]) for k in range(folds))], names=["gram", *names])

    column = F.when(F.col("trusted"), F.col("fold") + 1 if folds > 1 else F.lit(1)).otherwise(0).cast("int")
    rows = texts.select("text", column).mapInArrow(run, ", ".join(f"{x} long" for x in ["gram", *names]))
    return rows.groupBy("gram").agg(*[F.sum(n).alias(n) for n in names])


def _discounts(level: DataFrame, names: list[str]) -> list[tuple[float, float, float]]:
    """Each model's discounts for counts of one, two and more, from how many n-grams have counts 1 to 4."""
    found = level.agg(*[F.count_if(F.col(n) == i) for n in names for i in range(1, 5)]).first()
    return [_discounts_of(*found[at : at + 4]) for at in range(0, len(found), 4)]


def _discounts_of(n1: int, n2: int, n3: int, n4: int) -> tuple[float, float, float]:
    if not (n1 and n2 and n3 and n4):
        return 0.5, 0.75, 0.9  # too few counts to estimate from
    y = n1 / (n1 + 2 * n2)
    return tuple(min(max(i - (i + 1) * y * more / some, 0.05), i - 0.05) for i, some, more in ((1, n1, n2), (2, n2, n3), (3, n3, n4)))


def train(grams: DataFrame, folds: int = 1) -> DataFrame:
    """Log probability of every n-gram in ``grams`` (gram, n), seen in training or not: (gram, logp).

    With more than one fold, each column of counts (n0, n1, ...) gives a model
    of its own (logp0, logp1, ...); all are trained in the same joins.
    """
    names, lows = _names("n", folds), _names("low", folds)
    levels = [cut(grams)]
    for order in range(ORDER - 1, 0, -1):
        shorter = F.col("gram").bitwiseAND((1 << 8 * order) - 1).alias("gram")
        levels.append(cut(levels[-1].groupBy(shorter).agg(*[F.count_if(F.col(n) > 0).alias(n) for n in names])))
    lower: DataFrame | None = None
    for order, level in enumerate(reversed(levels), 1):
        taken = {}
        for n, (one, two, more) in zip(names, _discounts(level, names), strict=True):
            taken[n] = F.when(F.col(n) == 0, 0.0).when(F.col(n) == 1, one).when(F.col(n) == 2, two).otherwise(more)
        keyed = level.select("gram", *names, F.shiftright("gram", 8).alias("context"), F.col("gram").bitwiseAND((1 << 8 * (order - 1)) - 1).alias("shorter"))
        sums = [x for n in names for x in (F.sum(n).alias(f"total_{n}"), F.sum(taken[n]).alias(f"spare_{n}"))]
        keyed = keyed.join(keyed.groupBy("context").agg(*sums), "context")
        keyed = keyed.withColumns({low: F.lit(1 / 256) for low in lows}) if lower is None else keyed.join(lower, "shorter")
        chances = []
        for n, low in zip(names, lows, strict=True):
            seen = (F.col(n) - taken[n] + F.col(f"spare_{n}") * F.col(low)) / F.col(f"total_{n}")
            chances.append(F.when(F.col(f"total_{n}") > 0, seen).otherwise(F.col(low)).alias(low))
        lower = keyed.select(F.col("gram").alias("shorter"), *chances)
    logs = [F.log(low).alias(logp) for low, logp in zip(lows, _names("logp", folds), strict=True)]
    return cut(lower.select(F.col("shorter").alias("gram"), *logs))


def fold_of(id_col: str) -> Column:
    """The fold of a text, by a checksum of its id."""
    return (F.crc32(F.col(id_col).cast("string")) % FOLDS).cast("int")


def perplexities(docs: DataFrame, model: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Perplexity per byte of each text that has any, by the model of its fold: (id, perplexity)."""

    def work(texts: list[str | None]) -> list:
        grams, owner = _grams(texts)
        keys, n = np.unique(owner << np.uint64(8 * ORDER) | grams, return_counts=True)
        ends = np.searchsorted(keys >> np.uint64(8 * ORDER), np.arange(len(texts) + 1))
        packed = n.astype(np.int64) << 8 * ORDER | (keys & np.uint64(_GRAM)).astype(np.int64)
        return [pa.ListArray.from_arrays(ends.astype(np.int32), packed)]

    packed = map_texts(docs, id_col, text_col, {"packed": ("array<bigint>", pa.list_(pa.int64()))}, work)
    each = packed.select(id_col, F.explode("packed").alias("p"))
    each = each.select(id_col, F.col("p").bitwiseAND(_GRAM).alias("gram"), F.shiftright("p", 8 * ORDER).alias("times"))
    scored = each.join(sized_broadcast(model, BROADCAST_GRAMS), "gram")
    sums = scored.groupBy(id_col).agg(F.sum("times").alias("times"), *[F.sum(F.col("times") * F.col(x)).alias(x) for x in _names("logp", FOLDS)])
    own = F.element_at(F.array(*_names("logp", FOLDS)), fold_of(id_col) + 1)
    return sums.select(id_col, F.exp(-own / F.col("times")).alias("perplexity"))


def judge_quality(
    docs: DataFrame, trusted: DataFrame, kept_share: float = KEPT_SHARE, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """Whether each document reads like the trusted ones: (id, lang, perplexity, threshold, kept).

    ``trusted`` has the ids of trusted documents.  A language without trusted
    documents uses the quantile of all together.  A document is kept unless
    its perplexity is above the threshold, so null and empty texts are kept,
    and so is everything if nothing is trusted.  Rows with the same id share
    one perplexity; a null id has none.
    """
    ids = sized_broadcast(trusted.select(F.col(id_col)).where(F.col(id_col).isNotNull()).distinct().withColumn("_good", F.lit(True)), BROADCAST_ROWS)
    marked = docs.select(id_col, F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang")).join(ids, id_col, "left")
    good = F.coalesce("_good", F.lit(False))
    counts = count_grams(marked.select("text", good.alias("trusted"), fold_of(id_col).alias("fold")), FOLDS)
    names = _names("n", FOLDS)
    others = [sum((F.col(x) for x in names if x != n), F.lit(0)).alias(n) for n in names]
    model = train(counts.select("gram", *others), FOLDS)
    scores = cut(perplexities(docs.where(F.col(id_col).isNotNull()), model, id_col, text_col))
    rows = marked.select(id_col, "lang", good.alias("sets")).join(scores, id_col, "left")
    return _with_thresholds(cut(rows), kept_share).select(id_col, "lang", "perplexity", "threshold", "kept")


def _with_thresholds(rows: DataFrame, kept_share: float) -> DataFrame:
    def level(value: Column, share: float = kept_share) -> Column:
        return F.percentile_approx(value, share, 10_000)

    log, n = F.log("perplexity"), F.col("texts")
    known = rows.where("sets and perplexity is not null")
    by_lang = cut(known.groupBy(F.col("lang").alias("_lang")).agg(F.count("*").alias("texts"), level(log, 0.5).alias("middle"), level(log).alias("own")))
    own = sized_broadcast(by_lang, BROADCAST_ROWS)
    # A median of n texts lies nearer to them than to new ones: the first root widens their distances, the second the margin.
    apart = known.join(own, F.col("lang") == F.col("_lang")).where(n > 1).select(((log - F.col("middle")) * F.sqrt(n / (n - 1))).alias("apart"))
    overall, margin = known.agg(level(log)).first()[0], apart.agg(level(F.col("apart"))).first()[0]
    shared = F.col("middle") + F.lit(margin).cast("double") * F.sqrt(1 + math.pi / 2 / n)
    above = n * (1 - kept_share)
    blended = (F.col("own") * above + shared * TEXTS_ABOVE) / (above + TEXTS_ABOVE)
    limit = F.exp(F.coalesce(blended, F.col("own"), F.lit(overall).cast("double")))
    joined = rows.join(own, F.col("lang") == F.col("_lang"), "left").withColumn("threshold", limit)
    return joined.withColumn("kept", F.coalesce(F.col("perplexity") <= F.col("threshold") * (1 + 1e-9), F.lit(True)))


def trusted_documents(labels: DataFrame) -> DataFrame:
    """Ids of documents labelled as good and not as toxic."""
    return labels.where("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id")


def run_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity and verdict of every document, by a model of the well-labelled ones."""
    return judge_quality(read_table(spark, folder, "documents"), trusted_documents(read_table(spark, folder, "labels")))
