"""Quality rules for documents and for the hosts they come from.

Every document is measured on its own: words, symbols, repeated lines and
repeated passages. A host whose documents mostly break the rules is distrusted
as a whole, and its other documents go too. A host with few documents says
little about itself, so its failure rate is drawn towards the rate usual among
all hosts: the rates are taken to follow a beta distribution whose two
parameters are estimated from the hosts, and they count like documents seen
before the host's own.

All of it is Spark expressions. No text is shuffled, only the measures are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.llm.lineage import stored

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOL = r"[#*$%&|<>]"
#: A host with more than one in so many of all documents is hot; there can only be as many such hosts.
HOT_SHARE = 1000


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _covered(starts: Column, size: int) -> Column:
    """How many places the windows of ``size`` that begin at ``starts`` (ascending) cover together."""

    def add(seen: Column, start: Column) -> Column:
        end = start + size
        return F.struct((seen["places"] + end - F.greatest(seen["end"], start)).alias("places"), end.alias("end"))

    return F.aggregate(starts, F.struct(F.lit(0).alias("places"), F.lit(0).alias("end")), add, lambda seen: seen["places"])


def _repeated_words(words: Column, size: int = 3) -> Column:
    """The number of words in windows of ``size`` words that stand twice or more in ``words``."""

    def among(hashes: Column) -> Column:
        # a hash gives its upper bits to the window's place, so that plain numbers are sorted; whole hashes are compared
        bits = F.length(F.bin(F.size(hashes)))
        places = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
        packed = F.transform(hashes, lambda h, i: F.call_function("shiftleft", h, bits).bitwiseOR(i.cast("long")))

        def repeated(order: Column) -> Column:
            def same(i: Column, j: Column) -> Column:
                return F.get(hashes, F.get(order, i)) == F.get(hashes, F.get(order, j))

            return F.filter(order, lambda _, i: F.coalesce(same(i, i + 1), F.lit(False)) | ((i > 0) & same(i, F.greatest(i - 1, F.lit(0)))))

        order = _let(places, lambda mask: F.transform(F.sort_array(packed), lambda p: p.bitwiseAND(mask).cast("int")))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), _covered(F.sort_array(_let(order, repeated)), size)).otherwise(0)

    windows = F.slice(words, 1, F.greatest(F.size(words) - (size - 1), F.lit(0)))
    return _let(F.transform(windows, lambda w, i: F.xxhash64(w, *(F.get(words, i + k) for k in range(1, size)))), among)


def measures(text: Column) -> Column:
    """A struct of ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line) and ``n_repeat_words``
    (words in three-word passages that stand twice or more in the text). Null is an empty text."""
    whole = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    return _let(
        F.regexp_extract_all(whole, F.lit(WORD), 0),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(whole, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
            _let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
        ),
    )


def broken_rules(min_words: int = 50, max_repeated_percent: int = 50) -> Column:
    """Whether a document's measures break a rule: too few words, or too many of them in repeated passages."""
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))


def beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """The parameters (a, b) of the beta distribution that the failure rates of ``hosts(host, n, failed)`` follow.

    Estimated from the rates' mean and their spread beyond what chance alone gives hosts of
    these sizes (method of moments). The two together weigh between 1 and 10,000 documents;
    without any failure, or with nothing else, a prior of one document holds the mean.
    """
    n, failed = F.col("n").cast("double"), F.col("failed").cast("double")
    k, total, bad, squares, spread = hosts.agg(
        F.count(F.lit(1)), F.sum(n), F.sum(failed), F.sum(n * n), F.sum(failed * failed / n)
    ).first()
    if not k:
        return 0.5, 0.5
    mean = bad / total
    unexplained = total - squares / total - (k - 1)
    share = 1.0  # of the spread that lies between hosts
    if 0 < mean < 1 and unexplained > 0:
        share = ((spread - bad * mean) / (mean * (1 - mean)) - (k - 1)) / unexplained
    weight = min(max(1 / max(share, 1e-9) - 1, 1.0), 1e4)
    return mean * weight, (1 - mean) * weight


def judge(
    docs: DataFrame,
    max_host_rate: float = 0.5,
    min_words: int = 50,
    max_repeated_percent: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, the fields of :func:`measures`, ``base_failed``,
    ``host``, ``host_rate`` and ``kept``.

    ``base_failed`` tells whether the document itself breaks a rule, ``host_rate`` the share of
    documents that do so on its host, drawn towards the usual one. ``kept`` is false for
    documents that break a rule and for all documents of hosts whose rate is above
    ``max_host_rate``. Documents without a host are judged by themselves and have a null
    ``host_rate``. Repeated rows count and come back each time; other columns are not read.
    """
    measured = stored(
        docs.select(F.col(id_col).alias("doc_id"), F.col(host_col).alias("host"), measures(F.col(text_col)).alias("m"))
        .select("doc_id", "host", "m.*")
        .withColumn("base_failed", broken_rules(min_words, max_repeated_percent)),
        "measures",
    )
    hosts = stored(
        measured.where(F.col("host").isNotNull()).groupBy("host").agg(F.count(F.lit(1)).alias("n"), F.count_if("base_failed").alias("failed")), "hosts"
    )
    a, b = beta_prior(hosts)
    rated = hosts.select("host", "n", ((F.col("failed") + a) / (F.col("n") + a + b)).alias("host_rate"))
    # the verdicts of hot hosts, at most HOT_SHARE of them, go to every task; all other hosts are small enough to join by shuffling
    bound = measured.count() / HOT_SHARE
    hot = F.broadcast(rated.where(F.col("n") > bound).drop("n"))
    small = rated.where(F.col("n") <= bound).drop("n")
    hosted = measured.where(F.col("host").isNotNull())
    joined = (
        hosted.join(hot, "host")
        .unionByName(hosted.join(hot, "host", "left_anti").join(small, "host"))
        .unionByName(measured.where(F.col("host").isNull()).withColumn("host_rate", F.lit(None).cast("double")))
    )
    trusted = F.coalesce(F.col("host_rate") <= max_host_rate, F.lit(True))
    return joined.select(*measured.columns, "host_rate", (~F.col("base_failed") & trusted).alias("kept"))
