"""Line-first quality rules: judge every line, drop the failing ones, then the document.

All work is done by SQL expressions on the row itself, so nothing is shuffled and a text
of any length costs time in proportion to its length (times a logarithm where it repeats).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What separates words: space and the control characters tab to carriage return.
BLANKS = r"[\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"

#: A mark that ends a sentence, maybe inside closing quotes or brackets.
SENTENCE_END = r"""[.!?:;…。！？]["'”’»)\]]*[\x20\x09-\x0D]*$"""
#: Signs before a blank: separators of menu entries, or decoration such as `word###` and `WORD!!`.
SIGNS = r"(?:[#*$%&<>|»•·]|!!|\?\?)[\x20\x09-\x0D]"
#: Phrases of site furniture; only short lines are judged by them.
BOILERPLATE = (
    "cookie policy|accept cookies|accept all cookies|enable javascript|privacy policy|terms of use|terms of service"
    "|all rights reserved|sign in|sign up|log in|subscribe now|subscribe to our|click here|read more|lorem ipsum"
)
#: Lines of at least so many characters need no end of sentence, since texts are also cut inside sentences.
OPEN_LINE = 60
#: Lines longer than this are not searched for site furniture, as prose may mention it.
SHORT_LINE = 200

WINDOW = 8


def line_passes(line: Column, open_line: int = OPEN_LINE, short_line: int = SHORT_LINE) -> Column:
    """Whether one line is prose: an end of sentence, few stray signs, no site furniture.

    A line of `open_line` characters or more passes without an end, and only lines of up to
    `short_line` are searched for site furniture. Lines with a stray sign for every 24 characters are menus or decoration.
    """
    length = F.length(line)
    return (
        ((length >= open_line) | F.substring(line, -8, 8).rlike(SENTENCE_END))
        & (F.regexp_count(line, F.lit(SIGNS)) * 24 <= length)
        & ~((length <= short_line) & F.lower(line).rlike(BOILERPLATE))
    )


def _repeated_words(hashes: str) -> list[tuple[str, Column]]:
    """Steps that count the words in windows found twice or more; the last is the count."""
    get = lambda array, index: F.get(F.col(array), index)
    # A hash of two neighbours, then of four, then of eight words; the last ones run past the end.
    join = lambda array, step: F.transform(array, lambda h, i: F.xxhash64(h, get(array, i + step)))
    repeats_of = lambda array: F.size(F.array_distinct(array)) < F.size(array)
    # Without a repeated window of four words there is none of eight.
    windows = F.when(
        (F.size(hashes) >= WINDOW) & repeats_of("lq_fours"),
        F.slice(join("lq_fours", 4), F.lit(1), F.size(hashes) - (WINDOW - 1)),
    )
    # Sorted with their places, equal windows are neighbours.
    ordered = F.when(repeats_of("lq_windows"), F.sort_array(F.transform("lq_windows", lambda w, i: F.struct(w.alias("w"), i.alias("i")))))
    places = F.sort_array(
        F.transform(
            F.filter(
                "lq_ordered",
                lambda e, i: (e["w"] == F.when(i > 0, get("lq_ordered", i - 1)["w"])).eqNullSafe(True)
                | (e["w"] == get("lq_ordered", i + 1)["w"]).eqNullSafe(True),
            ),
            lambda e: e["i"],
        )
    )
    covered = F.aggregate(
        F.transform("lq_places", lambda p, i: F.least(F.lit(WINDOW), F.coalesce(get("lq_places", i + 1) - p, F.lit(WINDOW)))),
        F.lit(0),
        lambda total, n: total + n,
    )
    return [
        ("lq_pairs", join(hashes, 1)),
        ("lq_fours", join("lq_pairs", 2)),
        ("lq_windows", windows),
        ("lq_ordered", ordered),
        ("lq_places", places),
        ("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")),
    ]


def judge(
    docs: DataFrame, text_col: str = "text", max_lost: float = 0.5, open_line: int = OPEN_LINE, short_line: int = SHORT_LINE
) -> DataFrame:
    """Add measures and a verdict to every document.

    `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` and `n_repeat_words` describe the
    whole text. `base_failed` is true for fewer than 20 words or if over 30 in 100 words lie
    in repeated 8-word windows. `clean_text` is the text without failing lines and `kept`
    is false if `base_failed`, or if those lines held more than `max_lost` of the letters.
    `open_line` and `short_line` are those of `line_passes`.
    A NULL text counts as empty and is not kept. Columns of these names are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    has_word = lambda line: line.rlike(r"[^\x20\x09-\x0D]")
    steps = [
        ("lq_words", F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, BLANKS + "+"))),
        ("lq_lines", F.filter(F.split(text, "\n"), has_word)),
        ("lq_hashes", F.transform("lq_words", lambda w: F.xxhash64(w))),
        ("n_words", F.size("lq_words").cast("long")),
        ("word_chars", F.length(F.array_join("lq_words", "")).cast("long")),
        ("n_symbols", (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long")),
        ("n_dup_lines", (F.size("lq_lines") - F.size(F.array_distinct("lq_lines"))).cast("long")),
        *_repeated_words("lq_hashes"),
        ("base_failed", (F.col("n_words") < 20) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 30)),
        ("clean_text", F.array_join(F.filter("lq_lines", lambda line: line_passes(line, open_line, short_line)), "\n")),
        # Always true, yet Spark moves no later filter below it, where each step would be computed over and over.
        ("kept", (F.spark_partition_id() >= 0) & ~F.col("base_failed") & (F.length("clean_text") >= F.length(trimmed) * (1 - max_lost))),
    ]
    judged = docs
    for name, value in steps:
        judged = judged.withColumn(name, value)
    return judged.drop(*[name for name, _ in steps if name.startswith("lq_")])


def clean(docs: DataFrame, text_col: str = "text", max_lost: float = 0.5) -> DataFrame:
    """The documents that `judge` keeps, without their failing lines; columns as in `docs`."""
    kept = judge(docs, text_col, max_lost).where("kept")
    return kept.select(*[F.col("clean_text").alias(c) if c == text_col else F.col(c) for c in docs.columns])
