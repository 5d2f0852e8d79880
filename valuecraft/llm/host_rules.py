"""Quality rules for documents, with a second verdict on the host they came from.

Each document is measured with array functions inside its own row and fails the
base rules when it is too short or repeats itself. Failures are then counted per
host. A host's failure rate is shrunk towards the rate of all hosts by a beta
prior fitted to them, so a few bad documents do not condemn a small host, and
documents of a host that still fails too often are rejected with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuecraft.llm.tables import stored

SPACE = r"[\x20\x09-\x0D]+"
NOT_SPACE = r"[^\x20\x09-\x0D]"
WINDOW = 5


def _repeats(i_th, i: Column, n: Column) -> Column:
    """Whether the i-th of n sorted windows has an equal neighbour."""
    here = i_th(i).h
    return (((i > 0) & (i_th(F.greatest(i - 1, F.lit(0))).h == here))
            | ((i < n - 1) & (i_th(F.least(i + 1, n - 1)).h == here)))


def measure(docs: DataFrame, *carried: str) -> DataFrame:
    """The ``carried`` columns and the text's measures, one row per document.

    - ``n_words``, ``word_chars``: words between ASCII white space and their code points
    - ``n_symbols``: characters of ``#*$%&|<>``
    - ``n_dup_lines``: lines with a word that equal an earlier line
    - ``n_repeat_words``: words inside a 5-word window that occurs twice or more
    - ``base_failed``: under 10 words, or over a fifth of them repeated

    A null or blank text has no words and fails.
    """
    text = F.coalesce("text", F.lit(""))
    split = docs.select(
        *carried,
        F.filter(F.split(text, SPACE), lambda w: w != "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(NOT_SPACE)).alias("lines"),
        F.char_length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"))
    starts = F.sequence(F.lit(0), F.size("words") - WINDOW)
    hashed = split.select(
        *carried, "n_symbols",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("words") >= WINDOW, F.transform(
            starts, lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW)]))).alias("windows"))
    # most texts repeat no window, and only the others need the sort
    ordered = hashed.withColumn("windows", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    at = F.transform(F.filter(
        F.transform("windows", lambda x, i: F.struct(
            x.i.alias("i"), _repeats(lambda k: F.get("windows", k), i, F.size("windows")).alias("twice"))),
        lambda x: x.twice), lambda x: x.i)
    covered = F.aggregate(
        F.sort_array(at), F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
        lambda s, i: F.struct((s.n + F.least(F.lit(WINDOW), i - s["last"])).alias("n"), i.alias("last")),
        lambda s: s.n)
    counted = ordered.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return counted.select(*carried, "n_words", "word_chars", "n_symbols", "n_dup_lines",
                          "n_repeat_words", failed.alias("base_failed"))


def failing_hosts(measured: DataFrame, max_rate: float) -> DataFrame:
    """Hosts (``source``) whose shrunk failure rate exceeds ``max_rate``.

    The prior's mean and weight come from the mean and spread of all hosts' rates.
    Hosts with few documents spread by chance alone, so that part of the spread is
    subtracted first. Hosts that differ no more than by chance give the prior the
    weight of 100 documents, so a large host that keeps failing still stands out.
    """
    hosts = (measured.filter(F.col("source").isNotNull()).groupBy("source")
             .agg(F.count("*").alias("n"), F.count_if("base_failed").alias("failed")))
    hosts = stored(hosts, "hosts")
    rate = F.col("failed") / F.col("n")
    mean, spread, chance = (x or 0.0 for x in hosts.agg(F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("n"))).first())
    widest = mean * (1 - mean)  # the spread if every host failed always or never
    real = (spread / widest - chance) / (1 - chance) if widest > 0 and chance < 1 else 0.0
    weight = min(100.0, max(1.0, 1 / real - 1)) if real > 0 else 100.0
    shrunk = (F.col("failed") + mean * weight) / (F.col("n") + weight)
    return hosts.filter(shrunk > max_rate).select("source")


def judge_documents(docs: DataFrame, max_host_rate: float = 0.5) -> DataFrame:
    """The measures of every document with ``kept``: it passed the base rules, and
    its host did not fail too often. Without a ``source`` only its own text counts.
    Only ``doc_id``, ``text`` and ``source`` are read. An empty table stays empty.
    """
    measured = stored(measure(docs, "doc_id", "source"), "measures")
    bad = failing_hosts(measured, max_host_rate).withColumn("bad_host", F.lit(True))
    return (measured.join(bad, "source", "left")
            .withColumn("kept", ~F.col("base_failed") & F.col("bad_host").isNull())
            .select(*measured.columns, "kept"))


def judged_documents(spark, sf_dir: str) -> DataFrame:
    """The verdict on every document."""
    return judge_documents(spark.read.parquet(f"{sf_dir}/documents.parquet")).drop("source")


def keep_well_formed(spark, docs: DataFrame, sf_dir: str, max_host_rate: float = 0.5) -> DataFrame:
    """Documents that pass the rules. Each row is judged by itself, so ids may repeat or be null."""
    rows = docs.select(F.struct("*").alias("doc"), "text", "source")
    measured = stored(measure(rows, "doc", "source").select("doc", "source", "base_failed"), "measured")
    bad = failing_hosts(measured, max_host_rate)
    return measured.filter(~F.col("base_failed")).join(bad, "source", "left_anti").select("doc.*")
