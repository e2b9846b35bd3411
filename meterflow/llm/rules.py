"""Quality rules: a table of thresholds compiled into one projection.

Everything here is a Spark column expression; no Python runs on the rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.texts import SPACE_CHARS, let, word_array

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in is that for with this are was on as by it be from or at an not "
    "le la les de des du et en un une est que qui dans pour sur par au avec pas "
    "der die das und zu den von mit sich des auf ist im dem nicht ein eine als auch "
    "el los las y del se por con una su al lo como no"
).split()


@dataclass(frozen=True)
class Rule:
    """A document fails when ``measure`` is below ``least`` or above ``most``."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None


#: Measures are columns that ``measures`` makes.
RULES = (
    Rule("word_length", "mean_word_chars", least=1.5, most=20),
    Rule("symbols", "symbols_per_word", most=0.5),
    Rule("stop_words", "stop_word_ratio", least=0.01),
    Rule("repeated_lines", "dup_line_ratio", most=0.5),
    Rule("bullet_lines", "bullet_line_ratio", most=0.9),
)


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of eight words found twice or more in the text."""
    count = F.size(words)

    def covered(starts: Column) -> Column:
        """Words under windows at ``starts``, ascending: each adds what the next leaves free."""
        following = F.slice(starts, 2, F.size(starts))
        return F.aggregate(
            F.zip_with(
                starts,
                following,
                lambda a, b: F.coalesce(F.least(b - a, F.lit(WINDOW_WORDS)), F.lit(WINDOW_WORDS)),
            ),
            F.lit(0),
            lambda total, x: total + x,
        )

    def repeated(hashes: Column) -> Column:
        placed = F.array_sort(
            F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        )

        def starts(ordered: Column) -> Column:
            def twin(x: Column, at: Column) -> Column:
                before = F.get(ordered, at - 1)["h"]
                after = F.get(ordered, at + 1)["h"]
                return F.coalesce(before == x["h"], F.lit(False)) | F.coalesce(
                    after == x["h"], F.lit(False)
                )

            return F.array_sort(F.transform(F.filter(ordered, twin), lambda x: x["i"]))

        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            let(let(placed, starts), covered)
        )

    def windows(word_hashes: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), count - WINDOW_WORDS + 1),
            lambda i: F.xxhash64(F.slice(word_hashes, i, WINDOW_WORDS)),
        )

    hashes = let(F.transform(words, lambda w: F.xxhash64(w)), windows)
    return F.when(count <= WINDOW_WORDS, F.lit(0)).otherwise(let(hashes, repeated))


def _line_measures(text: Column) -> Column:
    """Lines with a word, those equal to an earlier one, and those that begin with a bullet."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(
        lines,
        lambda x: F.struct(
            F.size(x).alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"),
            F.size(F.filter(x, lambda line: line.rlike(r"^\s*[-*•]\s"))).alias("n_bullets"),
        ),
    )


def measures(text: Column) -> Column:
    """Counts and ratios of one text as a struct; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    stop = F.array(*[F.lit(w) for w in sorted(set(STOP_WORDS))])

    def of_words(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
            F.size(F.array_intersect(F.transform(words, lambda w: F.lower(w)), stop)).alias(
                "n_stop_words"
            ),
        )

    def counted(w: Column, lines: Column) -> Column:
        chars = F.length(F.translate(text, SPACE_CHARS, "")).cast("long")
        symbols = (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long")
        words = F.greatest(w["n_words"], F.lit(1))
        all_lines = F.greatest(lines["n_lines"], F.lit(1))
        # Distinct stop words, against the distinct ones that a text of this length could hold.
        return F.struct(
            w["n_words"].alias("n_words"),
            chars.alias("word_chars"),
            symbols.alias("n_symbols"),
            lines["n_dup_lines"].cast("long").alias("n_dup_lines"),
            w["n_repeat_words"].alias("n_repeat_words"),
            (chars / words).alias("mean_word_chars"),
            (symbols / words).alias("symbols_per_word"),
            (w["n_stop_words"] / F.least(words, F.lit(len(set(STOP_WORDS))))).alias(
                "stop_word_ratio"
            ),
            (lines["n_dup_lines"] / all_lines).alias("dup_line_ratio"),
            (lines["n_bullets"] / all_lines).alias("bullet_line_ratio"),
        )

    return let(
        F.struct(let(word_array(text), of_words).alias("w"), _line_measures(text).alias("l")),
        lambda both: counted(both["w"], both["l"]),
    )


def failed_rules(measured: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Names of the rules that the measures break, in the table's order."""
    broken = []
    for rule in rules:
        value = measured[rule.measure]
        fails = F.lit(False)
        if rule.least is not None:
            fails = fails | (value < rule.least)
        if rule.most is not None:
            fails = fails | (value > rule.most)
        broken.append(F.when(fails, F.lit(rule.name)))
    return F.array_compact(F.array(*broken))


def apply_rules(
    docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES, into: str = "quality"
) -> DataFrame:
    """Add a struct column ``into`` with every measure, ``base_failed``, ``failed`` and ``kept``.

    ``base_failed`` marks texts of under 20 words and texts in which over 30 % of
    the words lie in repeated eight-word windows.  ``kept`` is true when neither
    that nor any rule of the table fails.  Null and empty texts fail the base.
    Other columns pass through unchanged; a column already named ``into`` is replaced.
    """

    def judged(m: Column) -> Column:
        base = (m["n_words"] < 20) | (100 * m["n_repeat_words"] > 30 * m["n_words"])
        names = (
            "n_words word_chars n_symbols n_dup_lines n_repeat_words mean_word_chars "
            "symbols_per_word stop_word_ratio dup_line_ratio bullet_line_ratio"
        ).split()
        failed = failed_rules(m, rules)
        return F.struct(
            *[m[name].alias(name) for name in names],
            base.alias("base_failed"),
            failed.alias("failed"),
            (~base & (F.size(failed) == 0)).alias("kept"),
        )

    return docs.withColumn(into, let(measures(F.col(text)), judged))
