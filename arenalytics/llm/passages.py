"""Remove passages that documents share, whatever lines they are made of.

From every line on, the fewest lines that hold enough words make a window, and
so do those back from every line. Equal passages have equal windows wherever
they stand, and the windows of a passage cover all its lines. So a line goes if
it is in a window that an earlier place has too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arenalytics.llm import documents
from arenalytics.llm.narrowing import split_by_slot
from arenalytics.session import checkpoint_root, work_path

#: Repeated lines in a row with fewer words than this stay.
LEAST_WORDS = 20


def words_in(text: Column) -> Column:
    """The number of words between white space."""
    return F.regexp_count(text, F.lit(r"[^ \t-\r]+"))


def windows_of(text: Column, least_words: int = LEAST_WORDS) -> Column:
    """The windows of a text: numbers of the first and last line, and the lines themselves. Both have words."""
    numbered = F.transform(F.split(text, "\n", -1), lambda line, i: F.struct(i.alias("i"), words_in(line).alias("n"), line.alias("line")))

    def reach(line: Column, following: Column) -> Column:
        """The number of the line at which ``line`` and those ``following`` it have enough words, or null."""
        start = F.struct(line.n.alias("n"), line.i.alias("i"))
        more = lambda: F.aggregate(following, start, lambda sofar, x: F.when(sofar.n >= least_words, sofar).otherwise(
            F.struct((sofar.n + x.n).alias("n"), x.i.alias("i"))), lambda all_of: F.when(all_of.n >= least_words, all_of.i))
        return F.when(line.n >= least_words, line.i).otherwise(more())

    def spans(worded: Column) -> Column:
        """Each line has a word, so that no window has more than ``least_words`` of them."""
        ahead = F.transform(worded, lambda line, k: F.struct(line.i.alias("start"), reach(line, F.slice(worded, k + 2, least_words)).alias("end")))
        back = F.transform(worded, lambda line, k: F.struct(reach(line, F.reverse(F.slice(
            worded, F.greatest(k - least_words, F.lit(0)) + 1, F.least(k, F.lit(least_words))))).alias("start"), line.i.alias("end")))
        return F.filter(F.array_union(ahead, back), lambda span: span.start.isNotNull() & span.end.isNotNull())

    # Arrays bound once by a one-element transform, so that they aren't computed again for each line.
    return F.flatten(F.transform(F.array(numbered), lambda lines: F.flatten(F.transform(
        F.array(F.filter(lines, lambda line: line.n > 0)), lambda worded: F.transform(spans(worded), lambda span: F.struct(
            span.start.alias("start"), span.end.alias("end"),
            F.array_join(F.transform(F.slice(lines, span.start + 1, span.end - span.start + 1), lambda line: line.line), "\n").alias("lines")))))))


def drop_repeats(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """Return the rows of ``docs`` without repeated passages in ``text``, and with ``n_removed``, the lines each has lost.

    A passage is a run of whole lines with ``least_words`` words or more. The
    first copy stays: that of the smallest id, then the earliest in its text.
    Passages count as equal if the SHA-256 digests of their bytes are. A null or
    empty text stays as it is. Rows with the same id and text count as one
    document and stay alike. A column ``n_removed`` of ``docs`` is replaced.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    version = F.xxhash64(F.col(text))
    path = work_path(spark, "windows")
    (docs.select(F.col(doc_id).alias("id"), version.alias("version"), F.explode(windows_of(F.col(text), least_words)).alias("window"))
     .select("id", "version", "window.start", "window.end", F.xxhash64("window.lines").alias("hash"), F.unhex(F.sha2("window.lines", 256)).alias("digest"))
     .write.parquet(path))
    windows = spark.read.parquet(path)
    place = F.struct("id", "version", "start")
    shared = windows.groupBy("hash").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last").select("hash")
    windows, _ = split_by_slot(windows, F.col("hash"), shared, F.col("hash"))
    firsts = windows.groupBy("digest").agg(F.min(F.struct("id", "version", "start", "end")).alias("first"), F.max(place).alias("last")).where(
        "struct(first.id, first.version, first.start) < last").select("digest", "first").checkpoint()
    # Where a copy overlaps the first one in the same text, only what is beyond the first goes.
    same_text = F.col("id").eqNullSafe(F.col("first.id")) & (F.col("version") == F.col("first.version"))
    repeats = windows.join(firsts, "digest").where(~(same_text & (F.col("start") == F.col("first.start")))).select(
        "id", "version", F.when(same_text, F.greatest("start", F.col("first.end") + 1)).otherwise(F.col("start")).alias("start"), "end").distinct()
    # What stays are the gaps between the repeats, and what follows the last of them.
    before = F.coalesce(F.max("end").over(Window.partitionBy("id", "version").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)), F.lit(-1))
    gap = F.when(F.col("start") > F.col("before") + 1, F.struct((F.col("before") + 1).alias("start"), (F.col("start") - F.col("before") - 1).alias("n")))
    removed = repeats.withColumn("before", before).groupBy("id", "version").agg(
        F.array_sort(F.collect_list(gap)).alias("gaps"), F.max("end").alias("end")).checkpoint()
    docs = docs.drop("n_removed")
    touched, others = split_by_slot(docs, version, removed, F.col("version"))
    # The document stays whole in one column, so that its own columns may have any name.
    rest = touched.select(F.struct("*").alias("d"), version.alias("text_version")).join(
        removed.alias("r"), F.col(f"d.{doc_id}").eqNullSafe(F.col("r.id")) & (F.col("text_version") == F.col("r.version")), "left")
    left = F.transform(F.array(F.split(F.col(f"d.{text}"), "\n", -1)), lambda lines: F.concat(
        F.flatten(F.transform("r.gaps", lambda gap: F.slice(lines, gap.start + 1, gap.n))), F.slice(lines, F.col("r.end") + 2, F.size(lines))))[0]
    kept_lines = F.aggregate("r.gaps", F.lit(0), lambda n, gap: n + gap.n)
    n_removed = F.col("r.end") + 1 - kept_lines
    cleaned = rest.select(
        *(F.when(F.col("r.end").isNull(), F.col(f"d.{c}")).otherwise(F.array_join(left, "\n")).alias(c) if c == text else F.col(f"d.`{c}`") for c in docs.columns),
        F.coalesce(n_removed, F.lit(0)).alias("n_removed"))
    return cleaned.unionByName(others.withColumn("n_removed", F.lit(0)))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without passages that an earlier document has."""
    return drop_repeats(documents.read(spark, data_dir).select("doc_id", "text"))
