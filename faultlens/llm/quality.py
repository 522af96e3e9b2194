"""Quality rules for documents, applied as a short-circuit cascade.

Every rule is a column expression over the whole text that says whether the
text is rejected. Which rules reject a text does not depend on their order,
but the work does: a text that one rule rejects is not shown to the next. The
cascade therefore times each rule and counts what it rejects on a bounded
sample, and runs the rules with the most rejections per second first. The
sample decides only the order, never a verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .expressions import let
from .storage import stored

SPACE = r"\x20\x09-\x0D"
MIN_WORDS = 50
SAMPLE_ROWS = 1_000
TIMED_CHARACTERS = 5_000_000
TIMED_RUNS = 2
MAX_REPEATS = 1_000


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def _words(text: Column) -> Column:
    return F.filter(F.split(text, f"[{SPACE}]+"), lambda word: word != "")


def n_symbols(text: Column) -> Column:
    """Characters that are markup or decoration rather than prose."""
    return _count(text, r"[#*$%&|<>]")


def _lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))


def n_duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    return let(_lines(text), lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("long")


def _repeated_words(words: Column) -> Column:
    """Words inside 3-word windows that occur more than once."""
    hashes = F.transform(
        F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))),
        lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)),
    )

    def repeated_starts(ordered: Column) -> Column:
        """Positions of the windows whose hash equals a neighbour's in hash order."""

        def same(window: Column, i: Column) -> Column:
            before, after = F.get(ordered, i - 1), F.get(ordered, i + 1)
            return (window["hash"] == before["hash"]) | (window["hash"] == after["hash"])

        return F.sort_array(F.transform(F.filter(ordered, same), lambda window: window["at"]))

    def covered(starts: Column) -> Column:
        """Each window adds its words that the window before it does not hold."""
        gaps = F.transform(starts, lambda at, i: F.least(F.lit(3), F.coalesce(at - F.get(starts, i - 1), F.lit(3))))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    def count(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        repeats = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(repeats, let(let(ordered, repeated_starts), covered)).otherwise(F.lit(0))

    return let(hashes, count).cast("long")


def measures(text: Column) -> Column:
    """Struct of n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words; all 0 for a null text."""
    text = F.coalesce(text, F.lit(""))
    return let(
        _words(text),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            n_symbols(text).alias("n_symbols"),
            n_duplicate_lines(text).alias("n_dup_lines"),
            _repeated_words(words).alias("n_repeat_words"),
        ),
    )


Measured = Mapping[str, Column]


@dataclass(frozen=True)
class Rule:
    """A named test; ``rejects`` maps a non-null text and its measures to a boolean."""

    name: str
    rejects: Callable[[Column, Measured], Column]


BASE_RULES = (
    Rule("few words", lambda text, m: m["n_words"] < MIN_WORDS),
    Rule("repeated words", lambda text, m: 100 * m["n_repeat_words"] > 50 * m["n_words"]),
)
STYLE_RULES = (
    Rule("symbols", lambda text, m: 10 * m["n_symbols"] > m["n_words"]),
    Rule("word length", lambda text, m: ~m["word_chars"].between(2 * m["n_words"], 20 * m["n_words"])),
    Rule("repeated lines", lambda text, m: 2 * m["n_dup_lines"] > F.size(_lines(text))),
    Rule("exclamations", lambda text, m: 2 * _count(text, "[!?]") > m["n_words"]),
    Rule("capitals", lambda text, m: 2 * _count(text, r"\p{Lu}") > m["word_chars"]),
    Rule("few letters", lambda text, m: 2 * F.length(F.regexp_replace(text, r"\P{L}+", "")) < m["word_chars"]),
)


def _on_demand(text: Column) -> dict[str, Column]:
    """Each measure as an expression of its own, so that only the rules that run pay for it."""
    return {
        "n_words": _count(text, f"[^{SPACE}]+"),
        "word_chars": F.length(F.regexp_replace(text, f"[{SPACE}]+", "")).cast("long"),
        "n_symbols": n_symbols(text),
        "n_dup_lines": n_duplicate_lines(text),
        "n_repeat_words": let(_words(text), _repeated_words),
    }


def _rule_seconds(sample: DataFrame, rejections: Sequence[Column], repeats: int) -> list[float]:
    """The time that each test takes over ``repeats`` passes of the sample, without the time to read the sample.

    The least of a few runs counts, as anything else on the machine only adds time.
    """
    rows = sample.select("*", F.explode(F.sequence(F.lit(1), F.lit(repeats))))

    def least(test: Column) -> float:
        seconds = []
        for _ in range(TIMED_RUNS):
            began = time.perf_counter()
            rows.agg(F.count_if(test)).collect()
            seconds.append(time.perf_counter() - began)
        return min(seconds)

    reading = least(F.length(sample.columns[0]) < 0)
    return [max(least(test) - reading, 0.001) for test in rejections]


def order_rules(
    documents: DataFrame, rules: Sequence[Rule], text_col: str = "text", sample_rows: int = SAMPLE_ROWS
) -> list[Rule]:
    """``rules`` by rejections per second on at most ``sample_rows`` rows, the best first.

    Rejections are counted among the rows that the rules placed before leave
    over. Rules are timed over ``TIMED_CHARACTERS`` of text or more, a small
    sample being read repeatedly, so that their own work outweighs a job's start.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    measured = _on_demand(text)
    rejections = [rule.rejects(text, measured) for rule in rules]
    # One task reads rows until it has enough; a plain limit would read as many from every partition.
    sample = stored(documents.select(text_col).coalesce(1).limit(sample_rows), "rule-sample")
    rejected = sample.select(F.length(text).alias("size"), *[r.alias(f"r{i}") for i, r in enumerate(rejections)]).collect()
    repeats = min(MAX_REPEATS, 1 + TIMED_CHARACTERS // max(1, sum(row.size for row in rejected)))
    seconds = _rule_seconds(sample, rejections, repeats) if rejected else [1.0] * len(rules)
    order, left = [], list(range(len(rules)))
    while left:
        best = max(left, key=lambda i: sum(row[i + 1] for row in rejected) / seconds[i])
        if not any(row[best + 1] for row in rejected):
            best = min(left, key=seconds.__getitem__)
        order.append(rules[best])
        left.remove(best)
        rejected = [row for row in rejected if not row[best + 1]]
    return order


def cascade(rules: Sequence[Rule], text: Column, measured: Measured | None = None) -> Column:
    """True if no rule rejects the text; later rules run only on texts that the earlier ones pass."""
    text = F.coalesce(text, F.lit(""))
    measured = measured or _on_demand(text)
    verdict = F.lit(True)
    for rule in reversed(rules):
        verdict = F.when(rule.rejects(text, measured), False).otherwise(verdict)
    return verdict


def judge(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id_col, the five measures, base_failed and kept.

    base_failed: the text is too short or more than half made of repeated word
    sequences. kept: no style rule rejects it either. A null or empty text has
    no words, so it fails. Repeated rows are judged each; other columns are ignored.
    """
    rules = order_rules(documents, STYLE_RULES, text_col)
    rows = documents.select(id_col, F.col(text_col).alias("_text"), measures(F.col(text_col)).alias("_m"))
    measured = {name: F.col(f"_m.{name}") for name in rows.schema["_m"].dataType.names}
    sound = cascade(BASE_RULES, F.col("_text"), measured)
    return rows.select(
        id_col,
        "_m.*",
        (~sound).alias("base_failed"),
        F.when(sound, cascade(rules, F.col("_text"), measured)).otherwise(False).alias("kept"),
    )


def keep_good(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``documents`` that no base or style rule rejects.

    Words are counted once per text, as most rules need the count; the dearer
    measures are taken only when their rule's turn comes.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rules = order_rules(documents, BASE_RULES + STYLE_RULES, text_col)
    counts = let(
        _words(text),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"), F.length(F.array_join(words, "")).cast("long").alias("word_chars")
        ),
    )
    passes = let(
        counts,
        lambda m: cascade(rules, text, _on_demand(text) | {"n_words": m["n_words"], "word_chars": m["word_chars"]}),
    )
    return documents.filter(passes)
