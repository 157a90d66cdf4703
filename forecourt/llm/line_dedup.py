"""Near-duplicate lines: an exact set-similarity join over the words of lines.

A line goes when an earlier line, in the order of ``doc_id`` and place in the text, has
the same words but for a tenth: the Jaccard similarity of their sets of words is
``SIMILARITY`` or more.  Callers can spare lines of fewer than ``min_chars`` characters.

Lines with equal text are matched first, and only the first of them is compared further.  Lines of up to ``FEW_WORDS`` distinct words are
similar only if they have the same ones, so they meet under the hash of all their words.
Of the others, words are ordered from rare to frequent.  Two similar lines share two words among the first few (prefix filter), at
places that leave room for the overlap they need (positional filter), and are about
as long (length filter).  Bits that each word flips rule out most of the pairs left.
Each line is compared with the earliest line that shares
such words; only lines without a match there meet the rest, so large groups of
similar lines cost no more than their size.

Words are told apart by 55 bits of their hash, case included.  Null and empty texts have no lines.  Rows without a ``doc_id`` stay whole and match nothing.  Rows
with the same ``doc_id`` count as one document.  Everything runs in DataFrame functions.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm.storage import keep

SIMILARITY = 0.9
FEW_WORDS = math.ceil(SIMILARITY / (1 - SIMILARITY) - 1e-9) - 1  # a word more or less is too much for them
BUCKETS = 1 << 16
BLANKS = "\t\x0b\f\r"
HASH_BITS = 55


def lines_of(docs: DataFrame, min_chars: int = 0) -> DataFrame:
    """``doc_id``, ``line_no`` (from 0) and ``line``, for lines with words that are long enough."""
    # With spaces as the only blanks, splitting needs no regular expression, which takes most of the time.
    text = reduce(lambda text, blank: F.replace(text, F.lit(blank), F.lit(" ")), BLANKS, F.col("text"))
    rows = docs.filter("doc_id is not null").select("doc_id", F.posexplode(F.split(text, "\n")).alias("line_no", "line"))
    rows = rows.filter(F.length("line") >= min_chars) if min_chars else rows
    return rows.withColumn("line", F.btrim("line")).filter("line != ''")


def split_words() -> Column:
    return F.array_remove(F.split("line", " "), "")


def word_ranks(lines: DataFrame) -> Column:
    """A constant array: for each bucket of words how frequent they are, from 0 to 250.

    Words are counted in a fixed number of buckets, so the array's size is bounded.
    Frequent words fill their bucket; which rare words share one hardly matters.
    """
    words = lines.select(F.explode(F.split("line", " ")).alias("word")).filter("word != ''")
    counts = words.groupBy(F.pmod(F.xxhash64("word"), F.lit(BUCKETS)).alias("bucket")).agg(F.count(F.lit(1)).alias("words"))
    ranks = [0] * BUCKETS
    for row in counts.select("bucket", F.least(F.lit(250), F.floor(8 * F.log2(F.col("words") + 1))).alias("rank")).collect():
        ranks[row.bucket] = row["rank"]
    # The optimizer reads this text once.  A column or a subquery would copy the array into every row.
    # Plans hold and print the array, so its numbers are short.
    return F.split(F.lit(",".join(map(str, ranks))), ",").cast("array<bigint>")


def with_words(lines: DataFrame, ranks: Column) -> DataFrame:
    """The lines with ``words``, the sorted keys of their distinct words, rare ones first, and their number."""

    def key(h: Column) -> Column:
        # Arrays of numbers that can't be null sort several times as fast.
        rank = F.coalesce(F.get(ranks, h.bitwiseAND(BUCKETS - 1).cast("int")), F.lit(0))
        return F.shiftleft(rank, HASH_BITS).bitwiseOR(h)

    # Hashed in a step of its own: within one, each use of the hash would compute it again.
    # Repeats go last, where they are told apart as plain numbers.
    hashes = F.transform(split_words(), lambda word: F.xxhash64(word).bitwiseAND((1 << HASH_BITS) - 1))
    words = F.array_distinct(F.sort_array(F.transform(hashes, key)))
    return lines.withColumn("words", words).withColumn("n_words", F.size("words"))


def parity(words: str) -> Column:
    """64 bits; each word flips one of them.  Two lines differ in at least as many words as bits."""
    bit = lambda word: F.call_function("shiftleft", F.lit(1).cast("long"), word.bitwiseAND(63).cast("int"))
    return F.aggregate(words, F.lit(0).cast("long"), lambda bits, word: bits.bitwiseXOR(bit(word)))


def may_match() -> Column:
    """Whether a line and another one (``n_words``, ``place`` and ``parity``, and the same after "other ") can be similar
    if the word at these places is the first or second that they share: a filter by length, position and parity."""
    n_a, n_b, place_a, place_b = F.col("n_words"), F.col("other n_words"), F.col("place"), F.col("other place")
    needed = (n_a + n_b) * (SIMILARITY / (1 + SIMILARITY)) - 1e-9
    differing = F.bit_count(F.col("parity").bitwiseXOR(F.col("other parity")))
    near = (F.least(n_a, n_b) >= SIMILARITY * F.greatest(n_a, n_b) - 1e-9) & (F.least(n_a - place_a, n_b - place_b) + 1 >= needed)
    return near & (differing <= n_a + n_b - 2 * needed)


def among(rows: DataFrame, key: Column, wanted: DataFrame) -> DataFrame:
    """The rows whose ``key`` is in ``wanted`` (one column), and few others: a bitmap of bounded size tells them apart in the scan."""
    bits = 1 << 22
    place = lambda value: F.pmod(F.xxhash64(value), F.lit(bits))
    word = wanted.select(place(F.col(wanted.columns[0])).alias("place")).groupBy(F.shiftright("place", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("bits"))
    every = rows.sparkSession.range(bits >> 6).withColumnRenamed("id", "word").join(word, "word", "left")
    ordered = F.array_sort(F.collect_list(F.struct("word", F.coalesce("bits", F.lit(0)).alias("bits"))))
    table = keep(every.agg(ordered.getField("bits").alias("bits")), "wanted-bits").scalar()
    return rows.filter(F.getbit(F.get(table, F.shiftright(place(key), 6).cast("int")), F.pmod(place(key), F.lit(64)).cast("int")) == 1)


def only_lines(docs: DataFrame, wanted: DataFrame, min_chars: int = 0) -> DataFrame:
    """The lines named in ``wanted`` (column ``id``).  Documents without any aren't split into lines."""
    docs = among(docs, F.col("doc_id"), wanted.select("id.doc_id"))
    lines = lines_of(docs, min_chars).withColumn("id", F.struct("doc_id", "line_no"))
    return among(lines, F.col("id"), wanted).join(wanted, "id", "left_semi")


def share_enough(pairs: DataFrame) -> DataFrame:
    """Pairs ``id``, ``earlier`` that were met as often as ``needed``."""
    met = pairs.groupBy("id", "earlier").agg(F.count(F.lit(1)).alias("met"), F.min("needed").alias("needed"))
    return met.filter("met >= needed").select("id", "earlier")


def similar(pairs: DataFrame, docs: DataFrame, ranks: Column, min_chars: int = 0) -> DataFrame:
    """Of the pairs ``id``, ``earlier``, those that are similar enough, with their ``similarity``."""
    wanted = keep(pairs.select(F.explode(F.array("id", "earlier")).alias("id")).distinct(), "wanted-lines")
    sets = keep(with_words(only_lines(docs, wanted, min_chars), ranks).select("id", "words").dropDuplicates(["id"]), "word-sets")
    left = sets.select("id", F.col("words").alias("words_a"))
    right = sets.select(F.col("id").alias("earlier"), F.col("words").alias("words_b"))
    both = F.size(F.array_intersect("words_a", "words_b"))
    rows = pairs.join(left, "id").join(right, "earlier").select("id", "earlier", both.alias("overlap"), (F.size("words_a") + F.size("words_b")).alias("words"))
    similarity = F.col("overlap") / (F.col("words") - F.col("overlap"))
    return rows.select("id", "earlier", similarity.alias("similarity")).filter(F.col("similarity") >= SIMILARITY - 1e-9)


def repeated_lines(docs: DataFrame, min_chars: int = 0) -> DataFrame:
    """The lines that repeat an earlier one: ``doc_id``, ``line_no``, the earliest match
    that was found (``match_doc_id``, ``match_line_no``) and its ``similarity``."""
    lines = lines_of(docs, min_chars)
    ranks = word_ranks(lines)

    # The words under which a line must meet a similar one; few words only meet as a whole.
    # Short hashes take less room.  Where two words share one, more lines are compared and none is missed.
    prefix = F.slice("words", 1, (F.col("n_words") - F.ceil(F.col("n_words") * SIMILARITY - 1e-9) + 2).cast("int"))
    prefix = F.when(F.col("n_words") <= FEW_WORDS, F.array(F.hash("words"))).otherwise(F.transform(prefix, lambda word: F.hash(word)))
    text_key = [F.xxhash64("line").alias("text_key"), F.hash("line").alias("text_check")]
    lines = with_words(lines.select("doc_id", "line_no", "line", *text_key), ranks)
    lines = lines.select("doc_id", "line_no", "text_key", "text_check", "n_words", parity("words").alias("parity"), prefix.alias("prefix"))

    # Lines with equal text: all but the first go, and the first stands for them.
    same_text = Window.partitionBy("text_key", "text_check").orderBy("doc_id", "line_no")
    lines = lines.withColumns({"first": F.first(F.struct("doc_id", "line_no")).over(same_text), "copy": F.row_number().over(same_text) > 1})
    lines = lines.withColumn("prefix", F.when(~F.col("copy"), F.col("prefix")))
    lines = keep(lines.drop("text_key", "text_check"), "lines")
    equal = lines.filter("copy").select(F.struct("doc_id", "line_no").alias("id"), F.col("first").alias("earlier"), F.lit(1.0).alias("similarity")).filter("id != earlier")

    # Each of the others under the words of its prefix.
    line = ["doc_id", "line_no", "n_words", "place", "parity"]
    cells = lines.filter("not copy").select("doc_id", "line_no", "n_words", "parity", F.posexplode("prefix").alias("place", "word"))
    same_word = Window.partitionBy("word")
    cells = cells.select("word", *line, F.min(F.struct(line)).over(same_word).alias("first"), F.count(F.lit(1)).over(same_word).alias("lines"))
    cells = keep(cells.filter("lines > 1").drop("lines"), "shared-words")

    def candidates(rows: DataFrame) -> DataFrame:
        """Pairs of a line and an earlier one (columns that begin with "other ") that share enough words."""
        earlier = F.struct(F.col("other doc_id").alias("doc_id"), F.col("other line_no").alias("line_no"))
        needed = F.when(F.col("n_words") <= FEW_WORDS, 1).otherwise(2)
        return share_enough(rows.select(F.struct("doc_id", "line_no").alias("id"), earlier.alias("earlier"), needed.alias("needed")))

    # Cheap comparisons of numbers come first, as they are made for every pair of lines under a word.
    is_earlier = may_match() & F.expr("`other doc_id` < doc_id or `other doc_id` = doc_id and `other line_no` < line_no")
    pairs = keep(candidates(cells.select(*line, *(F.col(f"first.{c}").alias(f"other {c}") for c in line)).filter(is_earlier)), "first-pairs")
    found = keep(similar(pairs, docs, ranks, min_chars), "first-matches")
    matched = found.select("id.doc_id", "id.line_no").distinct()
    others = cells.select(F.col("word").alias("other word"), *(F.col(c).alias(f"other {c}") for c in line))
    rest = cells.drop("first").join(matched, ["doc_id", "line_no"], "left_anti").join(others, (F.col("word") == F.col("other word")) & is_earlier)
    rest = candidates(rest).join(pairs, ["id", "earlier"], "left_anti")
    more = similar(keep(rest, "other-pairs"), docs, ranks, min_chars)
    best = equal.unionByName(found).unionByName(more).groupBy("id").agg(F.min(F.struct("earlier", "similarity")).alias("match"))
    return best.select("id.doc_id", "id.line_no", F.col("match.earlier.doc_id").alias("match_doc_id"), F.col("match.earlier.line_no").alias("match_line_no"), "match.similarity")


def drop_repeated_lines(docs: DataFrame, min_chars: int = 0, max_lost: float = 1.0, min_words: int = 1) -> DataFrame:
    """The documents without the lines that repeat earlier ones, with all their columns.

    ``n_chars``, where there is such a column, is counted anew.  A document goes as a whole
    if it loses more than ``max_lost`` of its words in this way, as near copies do, or
    keeps fewer than ``min_words``.  Documents that lose no line stay.
    """
    lost = repeated_lines(docs, min_chars).groupBy("doc_id").agg(F.collect_list("line_no").alias("lost lines"))
    rows = docs.join(keep(lost, "repeated-lines"), "doc_id", "left")
    left = F.array_join(F.filter(F.split("text", "\n"), lambda line, k: ~F.array_contains("lost lines", k)), "\n")
    changed = F.col("lost lines").isNotNull()
    words = lambda text: F.regexp_count(text, F.lit("[^ \t\n\x0b\f\r]+"))
    rows = rows.withColumns({"text": F.when(changed, left).otherwise(F.col("text")), "words before": F.when(changed, words("text"))})
    rows = rows.filter(~changed | (words("text") >= F.greatest(F.lit(min_words), F.col("words before") * (1 - max_lost))))
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return rows.select(*docs.columns)
