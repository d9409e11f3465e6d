"""Rule-based quality of documents: a threshold table as one projection.

Every measure is a built-in expression over the text's words and lines, and
every rule of the table bounds one measure. No user functions run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from resaleflow.llm.words import WHITE_SPACE, words

# Frequent short words of English, German, Spanish and French.
STOP_WORDS = (
    "a an and are as at be by for from in is it of on or that the this to was with "
    "auf das dem den der des die ein eine für im in ist mit nicht sich und von zu "
    "al como con de del el en es la las lo los no para por que se su un una y "
    "au avec ce dans de des du elle en est et il la le les ne par pas pour que qui sur une"
).split()


@dataclass(frozen=True)
class Rule:
    """A document passes if ``least`` <= measure <= ``most``."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None


RULES = (
    Rule("few_words", "n_words", least=50),
    Rule("repeated_words", "repeated_share", most=0.5),
    Rule("short_words", "mean_word_chars", least=2.5),
    Rule("long_words", "mean_word_chars", most=15),
    Rule("symbols", "symbol_share", most=0.2),
    Rule("no_stop_words", "stop_word_share", least=0.04),
    Rule("repeated_lines", "repeated_line_share", most=0.4),
)


def measure_texts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the measures that rules can name, and their counts."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    split = docs.withColumns({"_words": words(text), "_lines": lines})
    last_window = F.greatest(F.size("_words") - 2, F.lit(0))
    windows = F.transform(F.slice("_words", F.lit(1), last_window), lambda w, at: F.xxhash64(w, F.get("_words", at + 1), F.get("_words", at + 2)))
    hashed = split.withColumns({"_windows": windows, "n_words": F.size("_words").cast("long")})
    # Sorting brings equal windows together with their places. Most texts repeat
    # no window and need none of this.
    placed = F.transform("_windows", lambda h, at: F.struct(h.alias("hash"), at.cast("long").alias("place")))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    ordered = hashed.withColumn("_placed", F.when(repeats, F.sort_array(placed)).otherwise(F.slice(placed, 1, 0)))

    def twice(window: Column, at: Column) -> Column:
        same = [F.coalesce(F.get("_placed", at + step)["hash"] == window["hash"], F.lit(False)) for step in (-1, 1)]
        return same[0] | same[1]

    found = ordered.withColumn("_places", F.sort_array(F.transform(F.filter("_placed", twice), lambda window: window["place"])))
    covered = F.transform("_places", lambda p, at: F.least(F.lit(3).cast("long"), F.coalesce(F.get("_places", at + 1) - p, F.lit(3).cast("long"))))
    counts = {
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": (F.size(F.split(text, r"[#*$%&|<>]")) - 1).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.aggregate(covered, F.lit(0).cast("long"), lambda total, n: total + n),
        "_stop_words": F.size(F.filter("_words", lambda w: F.lower(w).isin(*sorted(set(STOP_WORDS))))),
    }
    per_word = lambda c: F.coalesce(F.try_divide(F.col(c), F.col("n_words")), F.lit(0.0))
    measures = {
        "repeated_share": per_word("n_repeat_words"),
        "mean_word_chars": per_word("word_chars"),
        "symbol_share": per_word("n_symbols"),
        "stop_word_share": per_word("_stop_words"),
        "repeated_line_share": F.coalesce(F.try_divide(F.col("n_dup_lines"), F.size("_lines")), F.lit(0.0)),
    }
    return found.withColumns(counts).withColumns(measures).drop("_words", "_lines", "_windows", "_placed", "_places", "_stop_words")


def failed_rules(rules: tuple[Rule, ...] = RULES) -> Column:
    """Names of the rules that a measured document breaks."""
    broken = []
    for rule in rules:
        value = F.col(rule.measure)
        outside = F.lit(False)
        if rule.least is not None:
            outside = outside | (value < rule.least)
        if rule.most is not None:
            outside = outside | (value > rule.most)
        broken.append(F.when(outside, F.lit(rule.name)))
    return F.array_compact(F.array(*broken))


def judge_documents(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Counts, the names of broken rules and the verdict for every document.

    ``base_failed`` marks texts of fewer than 50 words or with over half of
    their words in repeated three-word windows; such texts are never kept.
    Null texts have no words. Each row is judged alone, so repeated rows get equal
    verdicts, and an empty table stays empty.
    """
    measured = measure_texts(docs.select("doc_id", "text"))
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.withColumns({"base_failed": base, "failed": failed_rules(rules)}).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~base & (F.size("failed") == 0)).alias("kept"), "failed",
    )
