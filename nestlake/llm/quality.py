"""Quality rules with host verdicts.

Each document is measured with SQL expressions alone. Failures are added up per host,
and each host's failure rate is shrunk towards the corpus rate with a beta prior fitted
to all hosts, so a host with few documents is not condemned by one bad page. A document
stays when it passes all rules and its host passes too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestlake.llm.common import carrying, col, let, small_side, staged, without
from nestlake.sources.tables import read_table

SPACES = "[ \\t-\\r]+"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MAX_SYMBOL_PERCENT = 10
MAX_DUP_LINE_PERCENT = 50
MAX_HOST_RATE = 0.5
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _doubled(hashes: Column, step: int) -> Column:
    """Hashes of spans twice as long: each one combined with the one ``step`` further on."""
    return let(hashes, lambda h: F.zip_with(h, F.slice(h, F.lit(step + 1), F.size(h)), lambda a, b: F.xxhash64(a, b)))


def _covered(windows: Column) -> Column:
    """Words covered by windows whose hash occurs more than once.

    Sorting (hash, position) pairs puts equal windows side by side. The positions of
    those are sorted again, and each adds its width up to the next one's start.
    """
    def starts(pairs: Column) -> Column:
        after = F.zip_with(pairs, F.slice(pairs, F.lit(2), F.size(pairs)),
                           lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False)))
        return let(after, lambda same: F.sort_array(F.filter(
            F.zip_with(pairs, F.zip_with(same, F.concat(F.array(F.lit(False)), same), lambda x, y: x | y),
                       lambda p, repeated: F.when(repeated, p["at"])), lambda at: at.isNotNull())))

    pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    return let(let(pairs, starts), lambda at: F.aggregate(
        F.zip_with(at, F.slice(at, F.lit(2), F.size(at)),
                   lambda a, b: F.least(F.lit(WINDOW), F.coalesce(b - a, F.lit(WINDOW)))),
        F.lit(0), lambda total, width: total + width))


def _all_differ(hashes: Column) -> Column:
    return F.size(F.array_distinct(hashes)) == F.size(hashes)


def _repeat_words(words: Column) -> Column:
    """A repeated window holds repeated 4-word spans, so most texts are settled by those."""
    def from_spans(spans: Column) -> Column:
        windows = F.slice(_doubled(spans, 4), F.lit(1), F.size(spans) - (WINDOW - 1))
        return F.when(_all_differ(F.slice(spans, F.lit(1), F.size(spans) - 3)), F.lit(0)).otherwise(
            let(windows, lambda w: F.when(_all_differ(w), F.lit(0)).otherwise(_covered(w))))

    return F.when(F.size(words) < WINDOW, F.lit(0)).otherwise(let(_doubled(_doubled(words, 1), 2), from_spans))


def measures(text: Column) -> Column:
    """Struct of ``MEASURES`` and ``n_lines`` for a text; a null text has no words.

    Words are runs without ASCII white space. ``word_chars`` counts their code points,
    ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines`` the lines with a word that
    equal an earlier line, and ``n_repeat_words`` the words inside 8-word windows found
    twice or more in the text. ``n_lines`` counts the lines with a word.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \\t-\\r]"))
    words = F.array_remove(F.split(text, SPACES), "")
    return let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeat_words(w).cast("long").alias("n_repeat_words"),
        F.size(lines).cast("long").alias("n_lines")))


def base_failed(m: Column) -> Column:
    """Too few words, or too large a share of them in repeated windows."""
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])


def rules_failed(m: Column) -> Column:
    """The base rules, too many symbols for the words, or too large a share of repeated lines.

    The length of words is no rule, as scripts without spaces have very long ones.
    """
    return (base_failed(m) | (100 * m["n_symbols"] > MAX_SYMBOL_PERCENT * m["n_words"])
            | (100 * m["n_dup_lines"] > MAX_DUP_LINE_PERCENT * m["n_lines"]))


def host_verdicts(checked: DataFrame, host: str, failed: Column, max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """One row per host: documents, failures, shrunk failure rate and whether it passes.

    The prior's mean is the corpus failure rate, and its weight follows from how far the
    hosts' own rates spread around it. Rates of small hosts also spread by chance, so that part
    is taken off first; where nothing is left, every host has the corpus rate. Only three
    numbers reach the driver. Documents without a host form one host.
    """
    hosts = checked.groupBy(col(host).alias("host")).agg(
        F.count(F.lit(1)).alias("documents"), F.sum(failed.cast("long")).alias("failures"))
    hosts = staged(hosts, "host-failures")
    total, count, documents = hosts.agg(F.sum("failures") / F.sum("documents"), F.count(F.lit(1)), F.sum("documents")).first()
    total = total or 0.0
    spread = hosts.agg(F.sum(F.col("documents") * F.pow(F.col("failures") / F.col("documents") - F.lit(total), 2))
                       / F.sum("documents")).first()[0] or 0.0
    spread -= total * (1 - total) * (count - 1) / (documents or 1)  # what chance alone would give
    weight = max(total * (1 - total) / spread - 1, 1.0) if spread > 0 else 1e12
    rate = (F.col("failures") + F.lit(total * weight)) / (F.col("documents") + F.lit(weight))
    return hosts.withColumn("failure_rate", rate).withColumn("host_passes", F.col("failure_rate") <= max_rate)


def judge(docs: DataFrame, text_col: str = "text", host_col: str = "source",
          max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """Add the measures, ``base_failed``, ``failure_rate`` of the host and ``kept``.

    ``kept`` and the host's rate count every rule, ``base_failed`` only the base rules. The
    text is left out and every other column stays; one with the name of a result is
    replaced. A null or empty text fails the base rules. Repeated rows are judged one by
    one. An empty table gives an empty result.
    """
    added = (*MEASURES, "base_failed", "failure_rate", "kept")
    return carrying(docs, [text_col, host_col], added, lambda rows: _judge(rows, text_col, host_col, max_rate))


def _judge(docs: DataFrame, text_col: str, host_col: str, max_rate: float) -> DataFrame:
    added = (*MEASURES, "base_failed", "failure_rate", "kept")
    measured = staged(docs.select(*without(docs, text_col, host_col, *added), col(host_col).alias("_host"),
                                  measures(col(text_col)).alias("_m")), "measured")
    failed = rules_failed(F.col("_m"))
    verdicts = small_side(host_verdicts(measured, "_host", failed, max_rate), "host-verdicts")
    joined = measured.join(verdicts, F.col("_host").eqNullSafe(F.col("host")))
    return joined.select(*without(docs, text_col, host_col, *added), F.col("_host").alias(host_col),
                         *[F.col("_m")[m].alias(m) for m in MEASURES], base_failed(F.col("_m")).alias("base_failed"),
                         "failure_rate", (~failed & F.col("host_passes")).alias("kept"))


def keep_good(docs: DataFrame, text_col: str = "text", host_col: str = "source",
              max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """The documents that ``judge`` keeps, with their columns as they were.

    Texts never pass a shuffle: the host verdicts come from a first pass, and a second one
    filters the documents where they are read.
    """
    return carrying(docs, [text_col, host_col], (), lambda rows: _keep_good(rows, text_col, host_col, max_rate))


def _keep_good(docs: DataFrame, text_col: str, host_col: str, max_rate: float) -> DataFrame:
    failed = let(measures(col(text_col)), rules_failed)
    verdicts = small_side(host_verdicts(docs.select(col(host_col), failed.alias("_failed")), host_col,
                                        F.col("_failed"), max_rate)
                          .where("host_passes").select(F.col("host").alias("_host")), "good-hosts")
    return docs.where(~failed).join(verdicts, col(host_col).eqNullSafe(F.col("_host")), "left_semi")


def run_host_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict for every document."""
    judged = judge(read_table(spark, folder, "documents"))
    return judged.select("doc_id", *MEASURES, "base_failed", "kept", "source", "failure_rate")
