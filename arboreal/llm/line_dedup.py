"""Removal of lines that repeat an earlier line, by an exact set-similarity join.

A line is the set of its runs of five words.  Two lines match if their sets
have a Jaccard similarity of at least 0.8.  With every set ordered by rarity,
two matching lines share a run within their first few (the prefix), at places
that leave room for enough common runs after it.  Only such pairs are verified.

Equal lines are settled first, so that each text of a line is searched once.
Runs that occur in a single prefix are dropped next; what is left is small
unless lines do repeat.  The join then takes two steps, so that the variants of
one line are not compared all with all: every line meets the earliest line that
has the same run in its prefix, and only lines without a match meet the others.

Everything is built from DataFrame functions; no Python runs in the tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arboreal.llm.common import cut, read_table, sized_broadcast

RUN_WORDS, MIN_SIMILARITY = 5, 0.8

#: Rows up to which a table of runs, lines or changed documents is broadcast.
BROADCAST_ROWS = 1_000_000

#: 64-bit words that mark which runs a line has.
MARK_WORDS = 8

#: Letters from which on words count as equally long.
LONGEST = 24

#: The top byte of a number holds a length, the rest a hash.
_HASH_BITS = 56
_HASH = (1 << _HASH_BITS) - 1


def _lines(docs: DataFrame) -> DataFrame:
    lines = docs.select("doc", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return lines.select("doc", "line_no", "line", F.xxhash64("line").alias("key"))


def _sized(length: Column, value: Column) -> Column:
    return F.shiftleft(length.cast("long"), _HASH_BITS).bitwiseOR(value.bitwiseAND(_HASH))


def _runs(words: Column) -> Column:
    """Numbers that stand for the distinct runs of a column of hashed words, rarest first.

    A run is taken as rare if its first word is long, as common words are
    short.  The order decides how many pairs are verified, not which match.
    """

    def run(first: Column, i: Column) -> Column:
        others = [F.get(words, i + k) for k in range(1, RUN_WORDS)]
        return _sized(LONGEST - F.shiftright(first, _HASH_BITS), F.xxhash64(first, *others))

    several = F.transform(F.slice(words, F.lit(1), F.size(words) - (RUN_WORDS - 1)), run)
    return F.sort_array(F.array_distinct(F.when(F.size(words) < RUN_WORDS, F.array(F.xxhash64(words))).otherwise(several)))


def _with_runs(lines: DataFrame) -> DataFrame:
    """The lines, which must have words, with their runs instead of their text."""
    hashed = F.transform(F.array_remove(F.split("line", " "), ""), lambda w: _sized(F.least(F.length(w), F.lit(LONGEST)), F.xxhash64(w)))
    others = [c for c in lines.columns if c != "line"]
    return lines.select(*others, hashed.alias("words")).select(*others, _runs(F.col("words")).alias("runs"))


def _needed(n: Column, m: Column, similarity: float) -> Column:
    """Runs that sets of n and m runs share at least if they are similar enough."""
    return F.ceil((n + m) * (similarity / (1 + similarity)) - 1e-6)


def _sets(keys: DataFrame, single: DataFrame) -> DataFrame:
    """The runs of the lines with the given keys: (key, runs).  ``single`` has each text of a line once."""
    wanted = sized_broadcast(cut(keys.distinct()), BROADCAST_ROWS)
    runs = _with_runs(single.join(wanted, "key").select("key", "line"))
    # The low half of each number is enough to tell the runs of two lines apart.
    return cut(runs.select("key", F.transform("runs", lambda r: r.bitwiseAND(0x7FFFFFFF).cast("int")).alias("runs")))


def _marks(runs: Column) -> Column:
    """A bit set for each run, in a few 64-bit words."""

    def word(k: Column) -> Column:
        mine = F.filter(runs, lambda r: F.pmod(r, F.lit(MARK_WORDS)) == k)
        return F.aggregate(mine, F.lit(0).cast("long"), lambda bits, r: bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.floor(r / MARK_WORDS).cast("int") % 64)))

    return F.transform(F.sequence(F.lit(0), F.lit(MARK_WORDS - 1)), word)


def _verified(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Keys of the pairs (key, other) whose sets of runs are similar enough."""
    both = pairs.join(sets, "key").join(sets.select(F.col("key").alias("other"), F.col("runs").alias("more")), "other")
    common = F.size(F.array_intersect("runs", "more"))
    return both.where(common >= _needed(F.size("runs"), F.size("more"), similarity)).select("key").distinct()


def repeated_lines(docs: DataFrame, similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Lines of ``docs`` (doc, text) that match an earlier one: (doc, line_no).

    Lines are ordered by document id, then by place.  Lines without words
    never match.
    """
    lines = _lines(docs).where(F.trim("line") != "")
    at = F.struct("doc", "line_no")
    equal = lines.groupBy("key").agg(F.min(at).alias("first"), F.count("*").alias("copies")).where("copies > 1")
    equal = cut(equal.select("key", "first"))
    single = lines.join(sized_broadcast(equal, BROADCAST_ROWS), "key", "left").where(F.col("first").isNull() | (F.col("first") == at))
    single = single.select("key", "doc", "line_no", "line")

    n = F.size("runs")
    prefix = F.slice("runs", F.lit(1), (n - F.ceil(n * similarity - 1e-6) + 1).cast("int"))
    heads = cut(_with_runs(single).select("key", "doc", "line_no", n.alias("n"), prefix.alias("prefix")))
    shared = cut(heads.select(F.explode("prefix").alias("run")).groupBy("run").count().where("count > 1").select("run"))
    spread = heads.select("key", at.alias("at"), "n", F.posexplode("prefix").alias("i", "run"))
    spread = cut(spread.join(sized_broadcast(shared, BROADCAST_ROWS), "run"))

    room = F.least(F.col("n") - F.col("i"), F.col("m") - F.col("j"))
    fits = (F.col("key") != F.col("other")) & (room >= _needed(F.col("n"), F.col("m"), similarity))
    other = spread.select("run", F.col("at").alias("before"), F.col("key").alias("other"), F.col("n").alias("m"), F.col("i").alias("j"))
    least = F.min(F.struct("before", "other", "m", "j")).alias("lead")
    lead = cut(other.groupBy("run").agg(least, F.count("*").alias("members")).select("run", "lead.other", "lead.m", "lead.j", "members"))
    pairs = cut(spread.join(lead, "run").where(fits).select("key", "other").distinct())
    near = cut(_verified(pairs, _sets(pairs.select("key").union(pairs.select("other")), single), similarity))

    # Lines without a match yet meet the others, where a run has more than its earliest line and one other.
    # Sets whose marks differ in more bits than similar sets differ in runs are told apart within the join,
    # so hardly any pair comes out of it.
    crowded = lead.where("members > 2").select("run", F.col("other").alias("lead"))
    rest = cut(spread.join(crowded, "run").where(F.col("key") != F.col("lead")).drop("lead"))
    left = cut(rest.join(sized_broadcast(near, BROADCAST_ROWS), "key", "left_anti"))
    active = rest.join(left.select("run").distinct(), "run", "left_semi")
    active = active.select("run", F.col("at").alias("before"), F.col("key").alias("other"), F.col("n").alias("m"), F.col("i").alias("j"))
    sets = _sets(left.select("key").union(active.select("other")), single)
    marks = cut(sets.select("key", _marks(F.col("runs")).alias("marks")))
    left = left.join(marks, "key")
    active = active.join(marks.select(F.col("key").alias("other"), F.col("marks").alias("more")), "other")
    apart = sum((F.bit_count(F.get("marks", F.lit(k)).bitwiseXOR(F.get("more", F.lit(k)))) for k in range(MARK_WORDS)), F.lit(0))
    alike = apart <= F.col("n") + F.col("m") - 2 * _needed(F.col("n"), F.col("m"), similarity)
    more = _verified(cut(left.join(active, "run").where((F.col("before") < F.col("at")) & fits & alike).select("key", "other").distinct()), sets, similarity)

    near = cut(near.union(more).withColumn("near", F.lit(True)))
    marked = lines.select("doc", "line_no", "key").join(sized_broadcast(equal, BROADCAST_ROWS), "key", "left")
    marked = marked.join(sized_broadcast(near, BROADCAST_ROWS), "key", "left")
    return marked.where(F.col("near") | (F.col("first") != at)).select("doc", "line_no")


def _line_bits(lines: DataFrame) -> DataFrame:
    """Each document's lines (doc, line_no) as bits, 64 to a number: (doc, bits).

    Whether a line is among them is then looked up at once, however many there are.
    """
    word = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("line_no") % 64))
    words = lines.groupBy("doc", F.shiftright("line_no", 6).alias("at")).agg(word.alias("word"))
    found = words.groupBy("doc").agg(F.map_from_entries(F.collect_list(F.struct("at", "word"))).alias("found"), F.max("at").alias("last"))
    return found.select("doc", F.transform(F.sequence(F.lit(0), F.col("last")), lambda k: F.try_element_at("found", k)).alias("bits"))


def drop_repeated_lines(docs: DataFrame, similarity: float = MIN_SIMILARITY, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the lines that match an earlier line of any document.

    Lines end at a line feed and words at a blank; a line of fewer than five
    words matches only the same words.  The first line of each group stays,
    and so do blank lines.  A text whose lines all go becomes empty; null
    texts stay null, and texts of documents without an id stay as they are.
    Rows with the same id lose the same lines.  Other columns are untouched;
    an empty table gives none.
    """
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("string").alias("text")).where("doc is not null and text is not null")
    gone = cut(_line_bits(repeated_lines(texts, similarity)))
    # Packed into one column, the columns of ``docs`` can have any names.
    rows = docs.select(F.col(id_col).alias("doc"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    kept = F.filter(F.split(F.col("row")[text_col], "\n"), lambda line, i: F.call_function("shiftright", F.coalesce(F.get("bits", F.floor(i / 64).cast("int")), F.lit(0).cast("long")), i % 64).bitwiseAND(1) == 0)
    text = F.when(F.col("bits").isNull(), F.col("row")[text_col]).otherwise(F.array_join(kept, "\n"))
    joined = rows.join(sized_broadcast(gone, BROADCAST_ROWS), "doc", "left")
    return joined.select(*[(text if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns])


def run_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the lines left after removing repeats across the corpus."""
    return drop_repeated_lines(read_table(spark, folder, "documents")).select("doc_id", "text")
