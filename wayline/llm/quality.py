"""Quality rules: text statistics, and lines that too many texts of a host repeat.

Menus, notices and other boilerplate recur over the documents of a host.  The
operator hashes every normalised line, counts per host the distinct texts that
hold it, removes lines above a limit, and rejects documents that lose most of
their words that way.  The limit is a share of the host's texts, so that ordinary
lines don't become boilerplate just because a host is large; very short lines,
such as headings and brackets, recur in any text and stay.  The first holder of a line (by hash of its text) keeps
it, so one full version of a heavily copied text always survives, and exact
copies count as one text.  Everything runs as built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayline.llm.text import SPACE_PATTERN, SPACES, fingerprint, line_key, lines, words
from wayline.session import materialise

WINDOW = 3
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words (all long).

    ``n_repeat_words`` counts the words that lie in three-word windows found at
    least twice in the text.  Sorted (window, position) pairs put equal windows
    side by side, so each text costs a sort and no shuffle.  Null text counts as
    having no words.  Columns of the same names are replaced.
    """
    out = docs.withColumns({"_words": words(F.col(text)), "_lines": _worded_lines(text)})
    out = out.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": F.coalesce(F.regexp_count(text, F.lit("[#*$%&|<>]")), F.lit(0)).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "_hashes": F.transform("_words", lambda w: F.xxhash64(w)),
        }
    ).drop("_words", "_lines")
    windows = F.transform(
        F.slice("_hashes", 1, F.greatest(F.size("_hashes") - (WINDOW - 1), F.lit(0))),
        lambda h, i: F.xxhash64(h, F.get("_hashes", i + 1), F.get("_hashes", i + 2)),
    )
    out = out.withColumn("_windows", windows).drop("_hashes")
    paired = F.sort_array(F.transform("_windows", lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
    out = out.withColumn(
        "_sorted", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), paired)
    ).drop("_windows")
    again = F.filter(
        "_sorted",
        lambda x, i: (F.get("_sorted", i - 1)["w"] == x["w"]) | (F.get("_sorted", i + 1)["w"] == x["w"]),
    )
    start = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
    covered = F.aggregate(
        F.sort_array(F.transform(again, lambda x: x["i"])),
        start,
        lambda acc, i: F.struct(
            (acc["n"] + F.least(F.lit(WINDOW), i - acc["last"])).alias("n"), i.alias("last")
        ),
        lambda acc: acc["n"],
    )
    out = out.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("_sorted")
    # Explode keeps a later filter on these columns from being pushed down, where every step above
    # would be inlined into the lambdas and run once per word.
    found = F.explode(F.array(F.struct(*STATISTICS)))
    return out.withColumn("_found", found).drop(*STATISTICS).select("*", "_found.*").drop("_found")


def repeated_lines(docs: DataFrame, text: str, host: str, max_texts: int, max_texts_percent: float) -> DataFrame:
    """Lines that too many distinct texts of one host hold: (line, keeper).

    Too many are more than ``max_texts`` and more than ``max_texts_percent`` of
    the host's distinct texts.  Very short lines are never among them.

    A text enters once per distinct line, so a line that a third of all
    documents share is first counted inside each task.  Every text also enters
    once for its host, which counts the host's texts in the same pass.
    """
    counted_lines = F.array_distinct(
        F.transform(F.filter(lines(F.col(text)), _is_long_enough), lambda line: _line_id(line, host))
    )
    # The entry for the host itself begins with the host's hash.
    held = docs.select(
        _text_id(text, host).alias("text_id"),
        F.xxhash64(host).alias("host"),
        F.explode(F.array_append(counted_lines, fingerprint(F.col(host)))).alias("line"),
    )
    counted = held.distinct().groupBy("host", "line").agg(F.count("*").alias("n"), F.min("text_id").alias("keeper"))
    often = materialise(counted.where(F.col("n") > max_texts), "repeated-lines")
    is_host = F.col("line.a") == F.col("host")
    hosts = often.where(is_host).select("host", F.col("n").alias("n_texts"))
    too_many = 100 * F.col("n") > max_texts_percent * F.col("n_texts")
    return often.where(~is_host).join(hosts, "host").where(too_many).select("line", "keeper")


def apply_quality_rules(
    docs: DataFrame,
    text: str = "text",
    host: str = "source",
    min_words: int = 50,
    max_repeat_percent: int = 50,
    max_texts: int = 20,
    max_texts_percent: float = 1,
    max_removed_percent: int = 50,
) -> DataFrame:
    """Judge every document and clean its text.

    Adds the columns of :func:`text_statistics` and

    * ``base_failed``: fewer than ``min_words`` words, or more than
      ``max_repeat_percent`` of them in repeated three-word windows;
    * ``clean_text``: the text without the lines that more than ``max_texts``
      distinct texts of its host, and more than ``max_texts_percent`` of them,
      hold (null stays null); lines of one or two words and fewer than 20
      characters stay;
    * ``kept``: false if the base rules fail or the removed lines held more than
      ``max_removed_percent`` of the words.

    There is one result row per input row, repeated rows included.  Documents
    without a host are counted together as one host.
    """
    common = repeated_lines(docs, text, host, max_texts, max_texts_percent)
    rows = docs.select(_text_id(text, host).alias("text_id"), F.posexplode(lines(F.col(text))).alias("pos", "value"), host)
    rows = rows.select("text_id", "pos", F.size(words(F.col("value"))).alias("n"), _line_id(F.col("value"), host).alias("line"))
    removed = (
        rows.where("n > 0")
        .join(common, "line")
        .where(F.col("text_id") != F.col("keeper"))
        .groupBy("text_id")
        .agg(F.collect_set(F.struct("pos", "n")).alias("_removed"))
        .withColumnRenamed("text_id", "_text_id")
    )
    judged = text_statistics(docs, text).withColumn("_id", _text_id(text, host))
    judged = judged.join(removed, F.col("_id") == F.col("_text_id"), "left")
    lost = F.coalesce(F.aggregate("_removed", F.lit(0), lambda n, x: n + x["n"]), F.lit(0))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    positions = F.transform("_removed", lambda x: x["pos"])
    clean = F.array_join(F.filter(lines(F.col(text)), lambda _, i: ~F.array_contains(positions, i)), "\n")
    return judged.withColumns(
        {
            "base_failed": failed,
            "kept": ~failed & (100 * lost <= max_removed_percent * F.col("n_words")),
            "clean_text": F.when(F.col("_removed").isNull(), F.col(text)).otherwise(clean),
        }
    ).drop("_id", "_text_id", "_removed")


def _text_id(text: str, host: str) -> Column:
    return fingerprint(F.col(host), F.col(text))


def _line_id(line: Column, host: str) -> Column:
    return fingerprint(F.col(host), line_key(line))


def _is_long_enough(line: Column) -> Column:
    """At least three words or 20 characters; languages without spaces write long lines as one word."""
    trimmed = F.btrim(line, F.lit(SPACES))
    return (F.length(trimmed) >= 20) | (F.size(F.split(trimmed, SPACE_PATTERN)) >= 3)


def _worded_lines(text: str) -> Column:
    return F.filter(lines(F.col(text)), lambda line: F.length(F.btrim(line, F.lit(SPACES))) > 0)
